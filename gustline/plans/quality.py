"""Data-quality and fleet-screening jobs over the raw feeds and the hourly power."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.operators.speed_summaries import add_days, period_quantiles, stored_summaries
from gustline.plans.common import CLEAN_WIND_SQL, PRICES_SQL, mean_speeds, ramp_hours, ramp_sql, zone_prices
from gustline.session import new_run_dir
from gustline.sources.orders import latest_orders
from gustline.sources.sinks import write_csv
from gustline.sources.tables import read_table
from gustline.plans.common import first_cell_speeds

#: Relative accuracy of approximate quantiles (rank error about 1 / accuracy).
QUANTILE_ACCURACY = 10_000
#: Relative standard deviation of approximate distinct counts.
DISTINCT_RSD = 0.01


def coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, usable values, first and last hour and missing hours per farm (raw feed)."""
    w = read_table(spark, data_dir, "wind_obs")
    agg = w.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("u100").alias("n_u100"),
        F.count_if(F.col("v100").isNotNull() & ~F.isnan("v100")).alias("n_v100"),
        F.min("valid_time").alias("first_time"),
        F.max("valid_time").alias("last_time"),
        F.count_distinct("valid_time").alias("n_hours"))
    span = (F.unix_seconds("last_time") - F.unix_seconds("first_time")) / 3600
    return agg.withColumn("missing_hours", (F.floor(span) + 1 - F.col("n_hours")).cast("long"))


def missing_hour_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken run of hours without any row of a farm, between its first and last hour, to order them again."""
    hours = read_table(spark, data_dir, "wind_obs").select("site_id", "valid_time").distinct()
    following = F.lead("valid_time").over(Window.partitionBy("site_id").orderBy("valid_time"))
    hour, n_hours = F.expr("INTERVAL 1 HOUR"), (F.unix_seconds("_next") - F.unix_seconds("valid_time")) / 3600 - 1
    return (hours.withColumn("_next", following).withColumn("n_hours", n_hours.cast("long")).filter("n_hours > 0")
            .select("site_id", (F.col("valid_time") + hour).alias("first_missing"), (F.col("_next") - hour).alias("last_missing"), "n_hours"))


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late wind rows per farm and day of data, and the largest lag in hours."""
    w = read_table(spark, data_dir, "wind_obs")
    lag = (F.unix_micros("received_at") - F.unix_micros("valid_time")) / F.lit(3_600_000_000.0)
    return (w.withColumn("_lag", lag)
            .groupBy("site_id", F.to_date("valid_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("_lag") > 24).alias("n_late_24h"),
                 F.count_if(F.col("_lag") > 48).alias("n_late_48h"),
                 F.max("_lag").alias("max_lag_h")))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of hourly mean speed per farm."""
    q = F.percentile_approx("wind_speed_ms", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (mean_speeds(spark, data_dir).groupBy("site_id")
            .agg(F.count(F.lit(1)).alias("n_hours"), q.alias("_q"))
            .select("site_id", "n_hours", F.col("_q")[0].alias("p10_ms"),
                    F.col("_q")[1].alias("p50_ms"), F.col("_q")[2].alias("p90_ms")))


def speed_quantiles_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed percentiles per farm and month, quarter and year from daily summaries, which are written."""
    folder = new_run_dir(spark, "speed_summaries", data_dir)
    add_days(mean_speeds(spark, data_dir), folder)
    return period_quantiles(stored_summaries(spark, folder))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of day-ahead price per zone and month."""
    q = F.percentile_approx("price_eur_mwh", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (zone_prices(spark, data_dir).groupBy("zone_id", F.month("ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_hours"), q.alias("_q"))
            .select("zone_id", "month", "n_hours", F.col("_q")[0].alias("p05_eur_mwh"),
                    F.col("_q")[1].alias("p50_eur_mwh"), F.col("_q")[2].alias("p95_eur_mwh")))


def zone_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-ahead price shape per zone, month of year and UTC hour of day.

    Hours, mean, lowest and highest price and the share of negative-price
    hours for each hour of the day: when in the day an electrolyzer can buy
    power cheaply, month by month.  The same month of different years is
    merged.
    """
    price = F.col("price_eur_mwh")
    agg = zone_prices(spark, data_dir).groupBy(
        "zone_id", F.month("ts").alias("month"), F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_hours"), F.avg(price).alias("mean_eur_mwh"),
        F.min(price).alias("min_eur_mwh"), F.max(price).alias("max_eur_mwh"),
        F.count_if(price < 0).alias("_neg"))
    return agg.select("zone_id", "month", "hour", "n_hours", "mean_eur_mwh", "min_eur_mwh", "max_eur_mwh",
                      (100.0 * F.col("_neg") / F.col("n_hours")).alias("negative_pct"))


def approx_distinct_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct grid cells and hours per farm (HyperLogLog sketches)."""
    w = read_table(spark, data_dir, "wind_obs")
    return w.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(F.xxhash64("latitude", "longitude"), DISTINCT_RSD).alias("approx_cells"),
        F.approx_count_distinct("valid_time", DISTINCT_RSD).alias("approx_hours"))


def wind_speed_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per 1 m/s speed bin per farm (first-cell speed) and their share."""
    bins = (first_cell_speeds(spark, data_dir)
            .groupBy("site_id", F.floor("wind_speed_ms").cast("int").alias("bin_ms"))
            .agg(F.count(F.lit(1)).alias("n_hours")))
    total = F.sum("n_hours").over(Window.partitionBy("site_id"))
    return bins.withColumn("share", F.col("n_hours") / total)


def capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy over what capacity could give in the observed hours, per farm and month."""
    agg = (ramp_hours(spark, data_dir)
           .groupBy("site_id", F.month("ts").alias("month"))
           .agg(F.count(F.lit(1)).alias("n_hours"), F.sum("power_mw").alias("energy_mwh"),
                F.max("capacity_mw").alias("_cap")))
    cf = F.when(F.col("_cap") != 0, F.col("energy_mwh") / (F.col("_cap") * F.col("n_hours")))
    return agg.select("site_id", "month", "n_hours", "energy_mwh", cf.alias("capacity_factor"))


def order_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order hours issued more than once, flipped, or holding invalid decisions, per farm and day."""
    o = read_table(spark, data_dir, "dispatch_orders")
    invalid = F.col("store_decision").isNull() | ~F.col("store_decision").isin(0, 1)
    per_hour = o.groupBy("site_id", "order_date", "hour").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max((F.col("store_decision") == 0).cast("int")).alias("_has0"),
        F.max((F.col("store_decision") == 1).cast("int")).alias("_has1"),
        F.count_if(invalid).alias("_invalid"))
    revised = F.col("_n") > 1
    per_day = per_hour.groupBy("site_id", F.col("order_date").alias("day")).agg(
        F.count_if(revised).alias("n_revised"),
        F.count_if(revised & (F.col("_has0") == 1) & (F.col("_has1") == 1)).alias("n_flipped"),
        F.sum("_invalid").cast("long").alias("n_invalid"))
    return per_day.filter((F.col("n_revised") > 0) | (F.col("n_flipped") > 0) | (F.col("n_invalid") > 0))


def decision_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of STORE orders per farm, day and hour of day; cells without an order are 0."""
    kept = (latest_orders(read_table(spark, data_dir, "dispatch_orders")).filter("valid")
            .select("site_id", F.col("order_date").alias("day"), "hour",
                    F.col("store_decision").cast("double").alias("_d")))
    cells = kept.groupBy("site_id", "day", "hour").agg(F.avg("_d").alias("_share"))
    days = kept.select("site_id", "day").distinct()
    spine = days.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    return (spine.join(cells, ["site_id", "day", "hour"], "left")
            .select("site_id", "day", "hour", F.coalesce("_share", F.lit(0.0)).alias("store_share")))


def wind_speed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly speed per farm with UTC hour of day, date and month."""
    s = mean_speeds(spark, data_dir)
    return s.select("site_id", F.col("ts").alias("valid_time"), F.col("wind_speed_ms").alias("wind_speed"),
                    F.hour("ts").alias("hour"), F.to_date("ts").alias("day"), F.month("ts").alias("month"))


def wind_speed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly wind-speed file set (header, sorted by farm and time) and read it back."""
    rows = wind_speed_rows(spark, data_dir)
    path = write_csv(rows, new_run_dir(spark, "wind_speed_export", data_dir) + "/wind_speed",
                     sort_by=["site_id", "valid_time"])
    return (spark.read.schema(rows.schema).option("header", True)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))


# ---- SQL statements of the same results (DuckDB dialect), used to check the jobs ----

_NOT_NAN_V = "v100 IS NOT NULL AND lower(CAST(v100 AS VARCHAR)) NOT LIKE '%nan%'"

COVERAGE_PROFILE_SQL = f"""
SELECT site_id, count(*) AS n_rows, count(u100) AS n_u100, count(*) FILTER (WHERE {_NOT_NAN_V}) AS n_v100,
       min(valid_time) AS first_time, max(valid_time) AS last_time, count(DISTINCT valid_time) AS n_hours,
       CAST(floor(epoch(max(valid_time)) / 3600 - epoch(min(valid_time)) / 3600) + 1
            - count(DISTINCT valid_time) AS BIGINT) AS missing_hours
FROM wind_obs GROUP BY site_id"""

MISSING_HOUR_RUNS_SQL = """
SELECT site_id, min(missing) AS first_missing, max(missing) AS last_missing, count(*) AS n_hours
FROM (SELECT site_id, missing, missing - row_number() OVER (PARTITION BY site_id ORDER BY missing) * INTERVAL 1 HOUR AS run
      FROM (SELECT site_id, unnest(generate_series(min(valid_time), max(valid_time), INTERVAL 1 HOUR)) AS missing
            FROM wind_obs GROUP BY site_id) h
      WHERE NOT EXISTS (SELECT 1 FROM wind_obs w WHERE w.site_id = h.site_id AND w.valid_time = h.missing))
GROUP BY site_id, run"""

LATE_DELIVERY_REPORT_SQL = """
SELECT site_id, CAST(valid_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE lag > 24) AS n_late_24h, count(*) FILTER (WHERE lag > 48) AS n_late_48h,
       max(lag) AS max_lag_h
FROM (SELECT *, (epoch_us(received_at) - epoch_us(valid_time)) / 3600000000.0 AS lag FROM wind_obs)
GROUP BY ALL"""

WIND_SPEED_DISTRIBUTION_SQL = f"""WITH {CLEAN_WIND_SQL}, b AS (
  SELECT site_id, CAST(floor(wind_speed_ms) AS INTEGER) AS bin_ms, count(*) AS n_hours
  FROM first_speed GROUP BY ALL)
SELECT site_id, bin_ms, n_hours, n_hours / sum(n_hours) OVER (PARTITION BY site_id) AS share FROM b"""

CAPACITY_FACTOR_SQL = f"""WITH {CLEAN_WIND_SQL}, r AS (
  SELECT s.site_id, s.ts, f.capacity_mw, {ramp_sql('s.wind_speed_ms', 'f.capacity_mw')} AS power_mw
  FROM first_speed s JOIN farm_sites f USING (site_id))
SELECT site_id, month(ts) AS month, count(*) AS n_hours, sum(power_mw) AS energy_mwh,
       CASE WHEN max(capacity_mw) <> 0 THEN sum(power_mw) / (max(capacity_mw) * count(*)) END AS capacity_factor
FROM r GROUP BY ALL"""

ORDER_REVISIONS_SQL = """
WITH h AS (
  SELECT site_id, order_date, hour, count(*) AS n,
         bool_or(store_decision = 0) AS has0, bool_or(store_decision = 1) AS has1,
         count(*) FILTER (WHERE store_decision IS NULL OR store_decision NOT IN (0, 1)) AS inv
  FROM dispatch_orders GROUP BY ALL),
d AS (
  SELECT site_id, order_date AS day, count(*) FILTER (WHERE n > 1) AS n_revised,
         count(*) FILTER (WHERE n > 1 AND coalesce(has0, false) AND coalesce(has1, false)) AS n_flipped,
         CAST(sum(inv) AS BIGINT) AS n_invalid
  FROM h GROUP BY ALL)
SELECT * FROM d WHERE n_revised > 0 OR n_flipped > 0 OR n_invalid > 0"""

ORDERS_SQL = """
latest_orders AS (
  SELECT *, store_decision IN (0, 1) AS valid FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, order_date, hour
                                 ORDER BY issued_at DESC, store_decision DESC NULLS LAST) AS rn
    FROM dispatch_orders) WHERE rn = 1
)"""

DECISION_HEATMAP_SQL = f"""WITH {ORDERS_SQL},
k AS (SELECT site_id, order_date AS day, hour, CAST(store_decision AS DOUBLE) AS d
      FROM latest_orders WHERE coalesce(valid, false)),
spine AS (SELECT DISTINCT site_id, day, unnest(range(0, 24)) AS hour FROM k)
SELECT s.site_id, s.day, CAST(s.hour AS INTEGER) AS hour, coalesce(avg(k.d), 0.0) AS store_share
FROM spine s LEFT JOIN k ON k.site_id = s.site_id AND k.day = s.day AND k.hour = s.hour
GROUP BY s.site_id, s.day, s.hour"""

WIND_SPEED_EXPORT_SQL = f"""WITH {CLEAN_WIND_SQL}
SELECT site_id, ts AS valid_time, wind_speed_ms AS wind_speed, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(month(ts) AS INTEGER) AS month FROM mean_speed"""

ZONE_PRICE_PROFILE_SQL = f"""WITH {PRICES_SQL}
SELECT zone_id, CAST(month(ts) AS INTEGER) AS month, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n_hours,
       avg(price_eur_mwh) AS mean_eur_mwh, min(price_eur_mwh) AS min_eur_mwh, max(price_eur_mwh) AS max_eur_mwh,
       100.0 * count(*) FILTER (WHERE price_eur_mwh < 0) / count(*) AS negative_pct
FROM prices GROUP BY ALL"""
