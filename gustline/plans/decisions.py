"""STORE/SELL labels, the decision files and the order-gated strategy comparison.

Labels: an hour is STORE when its price is below the threshold (25 EUR/MWh by
default), computed on curve-based farm power joined to zone prices.  The
comparison dispatches the electrolyzer by the operators' orders and the net
breakeven, against selling everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.calendar import seasonal_factor
from gustline.operators import dispatch as D
from gustline.plans.common import CURVE_SQL, PRICES_SQL, curve_hours, scenarios, zone_prices
from gustline.plans.quality import ORDERS_SQL
from gustline.session import new_run_dir
from gustline.sources.decisions import decision_table, read_decision_table, write_decision_table
from gustline.sources.orders import valid_orders
from gustline.sources.sinks import write_csv
from gustline.sources.tables import read_table

STORE_THRESHOLD_EUR_MWH = 25.0
STRIDE_TARGET = 1000


def label_rows(power_prices: DataFrame, threshold: float = STORE_THRESHOLD_EUR_MWH) -> DataFrame:
    """Add month, seasonal factor, the 0/1 label and its text to hourly power and price rows."""
    label = F.when(F.col("price_eur_mwh") < threshold, F.lit(1)).otherwise(F.lit(0))
    return (power_prices.withColumn("month", F.month("ts"))
            .withColumn("seasonal_factor", seasonal_factor("month"))
            .withColumn("label", label)
            .withColumn("decision_text", F.when(F.col("label") == 1, F.lit("STORE"))
                        .when(F.col("label") == 0, F.lit("SELL"))))


def power_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curve power per farm and hour joined to its zone price; incomplete rows drop."""
    power = curve_hours(spark, data_dir).select("site_id", "ts", F.col("farm_mw").alias("farm_power_mw"))
    zones = read_table(spark, data_dir, "farm_sites").select("site_id", "zone_id")
    prices = zone_prices(spark, data_dir).select("zone_id", "ts", "price_eur_mwh")
    return (power.join(zones, "site_id").join(prices, ["zone_id", "ts"])
            .na.drop(subset=["farm_power_mw", "price_eur_mwh"])
            .select("site_id", "ts", "farm_power_mw", "price_eur_mwh"))


def store_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly STORE/SELL label and seasonal factor per farm (the classifier's features)."""
    return label_rows(power_price_rows(spark, data_dir)).select(
        "site_id", "ts", "farm_power_mw", "price_eur_mwh", "month", "seasonal_factor", "label",
        "decision_text")


def store_hour_rows(labels: DataFrame) -> DataFrame:
    return labels.filter(F.col("label") == 1).select(
        "site_id", F.col("ts").alias("valid_time"), "price_eur_mwh")


def store_day_rows(labels: DataFrame) -> DataFrame:
    return (labels.filter(F.col("label") == 1)
            .groupBy("site_id", F.to_date("ts").alias("store_day"))
            .agg(F.count(F.lit(1)).alias("n_store_hours")))


def _csv_round_trip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_csv(df, path)
    return (spark.read.schema(df.schema).option("header", True)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))


def store_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write time and price of every STORE hour as a CSV file set; return it read back."""
    rows = store_hour_rows(store_labels(spark, data_dir))
    path = new_run_dir(spark, "store_hours", data_dir) + "/store_hours"
    return _csv_round_trip(spark, rows, path)


def store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the UTC dates with at least one STORE hour per farm; return them read back."""
    rows = store_day_rows(store_labels(spark, data_dir))
    path = new_run_dir(spark, "store_days", data_dir) + "/store_days"
    return _csv_round_trip(spark, rows, path)


def decision_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the decision table (UTC date, hour, power, price, label) and read it back checked."""
    table = decision_table(store_labels(spark, data_dir))
    path = write_decision_table(table, new_run_dir(spark, "decision_export", data_dir) + "/decisions")
    return read_decision_table(spark, path).select(
        "site_id", "date", "hour", "farm_power_MW", "price_EUR_MWh", "store_decision")


def smoothed_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred three-row mean of price along each farm's hours; NULL at both ends."""
    frame = Window.partitionBy("site_id").orderBy("ts").rowsBetween(-1, 1)
    labels = store_labels(spark, data_dir)
    smooth = F.when(F.count("price_eur_mwh").over(frame) == 3, F.avg("price_eur_mwh").over(frame))
    return labels.select("site_id", "ts", "price_eur_mwh", smooth.alias("smoothed_price"))


def daily_decisions(spark: SparkSession, data_dir: str,
                    threshold: float = STORE_THRESHOLD_EUR_MWH) -> DataFrame:
    """Per farm and UTC day: energy, mean price, seasonal factor and a label on the mean price."""
    d = (store_labels(spark, data_dir).groupBy("site_id", F.to_date("ts").alias("day"))
         .agg(F.count(F.lit(1)).alias("n_hours"), F.sum("farm_power_mw").alias("energy_mwh"),
              F.avg("price_eur_mwh").alias("mean_price_eur_mwh")))
    return (d.withColumn("month", F.month("day"))
            .withColumn("seasonal_factor", seasonal_factor("month"))
            .withColumn("label", F.when(F.col("mean_price_eur_mwh") < threshold, 1).otherwise(0)))


# ---- order-gated dispatch ----------------------------------------------------------

def ordered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Farm power and price for the hours that hold a valid operator order."""
    orders = valid_orders(read_table(spark, data_dir, "dispatch_orders")).select(
        "site_id", "ts", "store_decision")
    return power_price_rows(spark, data_dir).join(orders, ["site_id", "ts"])


def decision_rows(rows: DataFrame, scen: DataFrame) -> DataFrame:
    return D.decision_dispatch(rows, scen, power="farm_power_mw")


HOURLY_DECISION_COLUMNS = [
    "site_id", "ts", "scenario_id", "store_decision", "electrolyzer_mw", "sold_mw", "h2_kg",
    "revenue_electricity_eur", "revenue_h2_eur", "var_om_cost_eur", "import_cost_eur", "net_eur",
    "sell_only_eur"]


def decision_dispatch_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly order-gated dispatch with O&M and net revenue per farm and scenario."""
    return decision_rows(ordered_rows(spark, data_dir), scenarios(spark, data_dir)).select(
        *HOURLY_DECISION_COLUMNS)


def with_cumulative(dispatched: DataFrame) -> DataFrame:
    """Running totals of sell-only and hybrid net revenue per farm and scenario."""
    w = (Window.partitionBy("site_id", "scenario_id").orderBy("ts")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (dispatched.withColumn("cum_sell_only_eur", F.sum("sell_only_eur").over(w))
            .withColumn("cum_hybrid_eur", F.sum("net_eur").over(w))
            .withColumn("cum_delta_eur", F.col("cum_hybrid_eur") - F.col("cum_sell_only_eur")))


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals over time of sell-only and hybrid net revenue."""
    d = decision_rows(ordered_rows(spark, data_dir), scenarios(spark, data_dir))
    return with_cumulative(d).select("site_id", "scenario_id", "ts", "cum_sell_only_eur",
                                     "cum_hybrid_eur", "cum_delta_eur")


def stride_rows(rows: DataFrame, keys: list[str], target: int = STRIDE_TARGET) -> DataFrame:
    """Every N-th row per key in time order, N = max(1, floor(rows / target)), from row 0."""
    w = Window.partitionBy(*keys).orderBy("ts")
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    stride = F.greatest(F.lit(1), F.floor(n / target))
    return (rows.withColumn("_i", F.row_number().over(w) - 1).withColumn("_n", stride)
            .filter(F.col("_i") % F.col("_n") == 0).drop("_i", "_n"))


def stride_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thin each farm and scenario's cumulative rows to about 1000 for charts."""
    return stride_rows(cumulative_revenue(spark, data_dir), ["site_id", "scenario_id"]).select(
        "site_id", "scenario_id", "ts", "cum_sell_only_eur", "cum_hybrid_eur")


def order_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per farm, scenario and UTC month: agreement of operator orders with the price label.

    Counts the ordered hours, those where the operator's STORE/SELL order
    matches the scenario's price-threshold label and both kinds of
    disagreement, and values the disagreements as the net revenue of
    order-gated dispatch minus that of label-gated dispatch.  ``month`` is the
    first day of the UTC month.
    """
    rows = ordered_rows(spark, data_dir).withColumn("month", F.trunc("ts", "month"))
    out = D.order_label_agreement(rows, scenarios(spark, data_dir), ["site_id", "month"])
    return out.select("site_id", "scenario_id", "month",
                      *[c for c in out.columns if c not in ("site_id", "scenario_id", "month")])


def strategy_comparison_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole comparison job.

    Writes the decision table (operators' valid orders with power and price),
    re-reads it with column checks, dispatches every scenario, writes the
    hourly comparison rows with cumulative totals and returns the totals per
    farm and scenario.
    """
    run = new_run_dir(spark, "strategy_comparison_study", data_dir)
    table = decision_table(ordered_rows(spark, data_dir), decision="store_decision")
    path = write_decision_table(table, f"{run}/decisions")
    rows = read_decision_table(spark, path).select(
        "site_id", "ts", F.col("farm_power_MW").alias("farm_power_mw"),
        F.col("price_EUR_MWh").alias("price_eur_mwh"), "store_decision")
    hourly = with_cumulative(decision_rows(rows, scenarios(spark, data_dir)))
    hourly.write.mode("errorifexists").parquet(f"{run}/hourly_comparison")
    hourly = spark.read.parquet(f"{run}/hourly_comparison")
    return D.strategy_totals(hourly)


# ---- SQL statements of the same results (DuckDB dialect), used to check the jobs ----

LABELS_SQL = CURVE_SQL + "," + PRICES_SQL + """,
labels AS (
  SELECT c.site_id, c.ts, c.turbine_kw / 1000.0 * c.n_turbines AS farm_power_mw, p.price_eur_mwh,
         CAST(month(c.ts) AS INTEGER) AS month,
         CASE WHEN month(c.ts) IN (12, 1, 2) THEN 1.2 WHEN month(c.ts) IN (3, 4, 5) THEN 0.9
              WHEN month(c.ts) IN (6, 7, 8) THEN 0.8 ELSE 1.0 END AS seasonal_factor,
         CASE WHEN p.price_eur_mwh < 25 THEN 1 ELSE 0 END AS label
  FROM curve_hourly c JOIN farm_sites f USING (site_id)
  JOIN prices p ON p.zone_id = f.zone_id AND p.ts = c.ts
  WHERE p.price_eur_mwh IS NOT NULL
)"""

STORE_LABELS_SQL = f"""WITH {LABELS_SQL}
SELECT *, CASE WHEN label = 1 THEN 'STORE' ELSE 'SELL' END AS decision_text FROM labels"""

STORE_HOURS_SQL = f"""WITH {LABELS_SQL}
SELECT site_id, ts AS valid_time, price_eur_mwh FROM labels WHERE label = 1"""

STORE_DAYS_SQL = f"""WITH {LABELS_SQL}
SELECT site_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS store_day, count(*) AS n_store_hours
FROM labels WHERE label = 1 GROUP BY ALL"""

DECISION_EXPORT_SQL = f"""WITH {LABELS_SQL}
SELECT site_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour,
       farm_power_mw AS farm_power_MW, price_eur_mwh AS price_EUR_MWh, label AS store_decision
FROM labels"""

SMOOTHED_PRICE_SQL = f"""WITH {LABELS_SQL}
SELECT site_id, ts, price_eur_mwh,
       CASE WHEN count(price_eur_mwh) OVER w = 3 THEN avg(price_eur_mwh) OVER w END AS smoothed_price
FROM labels WINDOW w AS (PARTITION BY site_id ORDER BY ts ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)"""

DAILY_DECISIONS_SQL = f"""WITH {LABELS_SQL}, d AS (
  SELECT site_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_hours,
         sum(farm_power_mw) AS energy_mwh, avg(price_eur_mwh) AS mean_price_eur_mwh
  FROM labels GROUP BY ALL)
SELECT *, CAST(month(day) AS INTEGER) AS month,
       CASE WHEN month(day) IN (12, 1, 2) THEN 1.2 WHEN month(day) IN (3, 4, 5) THEN 0.9
            WHEN month(day) IN (6, 7, 8) THEN 0.8 ELSE 1.0 END AS seasonal_factor,
       CASE WHEN mean_price_eur_mwh < 25 THEN 1 ELSE 0 END AS label
FROM d"""

DECISION_DISPATCH_SQL = LABELS_SQL + "," + ORDERS_SQL + """,
ordered AS (
  SELECT l.site_id, l.ts, l.farm_power_mw, l.price_eur_mwh, o.store_decision
  FROM labels l JOIN latest_orders o ON o.site_id = l.site_id
   AND l.ts = CAST(o.order_date AS TIMESTAMP) + o.hour * INTERVAL 1 HOUR
  WHERE coalesce(o.valid, false)
),
ddx AS (
  SELECT o.*, s.scenario_id, s.h2_price_eur_kg, s.var_om_eur_kg, s.kwh_per_kg,
         CASE WHEN o.store_decision = 1
                AND (s.strict_decision OR o.price_eur_mwh
                     <= ((s.h2_price_eur_kg - s.var_om_eur_kg) / s.kwh_per_kg) * 1000.0)
                AND (least(o.farm_power_mw, s.electrolyzer_mw) >= s.electrolyzer_mw * s.min_load_frac
                     OR s.allow_grid_import)
              THEN least(o.farm_power_mw, s.electrolyzer_mw) ELSE 0.0 END AS el
  FROM ordered o CROSS JOIN h2_scenarios s
),
dd AS (
  SELECT site_id, ts, scenario_id, store_decision, el AS electrolyzer_mw, farm_power_mw - el AS sold_mw,
         el * 1000.0 / kwh_per_kg AS h2_kg,
         (farm_power_mw - el) * price_eur_mwh AS revenue_electricity_eur,
         el * 1000.0 / kwh_per_kg * h2_price_eur_kg AS revenue_h2_eur,
         el * 1000.0 / kwh_per_kg * var_om_eur_kg AS var_om_cost_eur,
         0.0 AS import_cost_eur,
         (farm_power_mw - el) * price_eur_mwh + el * 1000.0 / kwh_per_kg * h2_price_eur_kg
           - el * 1000.0 / kwh_per_kg * var_om_eur_kg - 0.0 AS net_eur,
         farm_power_mw * price_eur_mwh AS sell_only_eur
  FROM ddx
)"""

DECISION_DISPATCH_HOURLY_SQL = f"WITH {DECISION_DISPATCH_SQL} SELECT * FROM dd"

CUMULATIVE_REVENUE_SQL = f"""WITH {DECISION_DISPATCH_SQL}
SELECT site_id, scenario_id, ts, sum(sell_only_eur) OVER w AS cum_sell_only_eur,
       sum(net_eur) OVER w AS cum_hybrid_eur, sum(net_eur) OVER w - sum(sell_only_eur) OVER w AS cum_delta_eur
FROM dd WINDOW w AS (PARTITION BY site_id, scenario_id ORDER BY ts
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

STRIDE_SAMPLE_SQL = f"""WITH {DECISION_DISPATCH_SQL}, c AS (
  SELECT site_id, scenario_id, ts, sum(sell_only_eur) OVER w AS cum_sell_only_eur,
         sum(net_eur) OVER w AS cum_hybrid_eur,
         row_number() OVER (PARTITION BY site_id, scenario_id ORDER BY ts) - 1 AS i,
         greatest(1, floor(count(*) OVER (PARTITION BY site_id, scenario_id) / 1000)) AS n
  FROM dd WINDOW w AS (PARTITION BY site_id, scenario_id ORDER BY ts
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT site_id, scenario_id, ts, cum_sell_only_eur, cum_hybrid_eur FROM c WHERE i % n = 0"""

STRATEGY_COMPARISON_STUDY_SQL = f"""WITH {DECISION_DISPATCH_SQL}
SELECT site_id, scenario_id, count(*) AS hours, sum(sell_only_eur) AS sell_only_eur,
       sum(net_eur) AS hybrid_eur, sum(net_eur) - sum(sell_only_eur) AS delta_eur
FROM dd GROUP BY ALL"""

ORDER_LABEL_AGREEMENT_SQL = f"""WITH {LABELS_SQL}, {ORDERS_SQL},
ordered AS (
  SELECT l.site_id, l.ts, l.farm_power_mw, l.price_eur_mwh, o.store_decision
  FROM labels l JOIN latest_orders o ON o.site_id = l.site_id
   AND l.ts = CAST(o.order_date AS TIMESTAMP) + o.hour * INTERVAL 1 HOUR
  WHERE coalesce(o.valid, false)
),
x AS (
  SELECT o.site_id, CAST(date_trunc('month', o.ts) AS DATE) AS month, s.scenario_id, o.farm_power_mw AS p,
         o.price_eur_mwh AS pr, o.store_decision AS ord,
         CASE WHEN o.price_eur_mwh < s.store_threshold_eur_mwh THEN 1 ELSE 0 END AS lab,
         s.strict_decision OR o.price_eur_mwh <= ((s.h2_price_eur_kg - s.var_om_eur_kg) / s.kwh_per_kg) * 1000.0
           AS price_ok,
         least(o.farm_power_mw, s.electrolyzer_mw) >= s.electrolyzer_mw * s.min_load_frac OR s.allow_grid_import
           AS load_ok,
         least(o.farm_power_mw, s.electrolyzer_mw) AS take,
         s.kwh_per_kg, s.h2_price_eur_kg, s.var_om_eur_kg
  FROM ordered o CROSS JOIN h2_scenarios s
),
y AS (
  SELECT *, CASE WHEN ord = 1 AND price_ok AND load_ok THEN take ELSE 0.0 END AS el_o,
            CASE WHEN lab = 1 AND price_ok AND load_ok THEN take ELSE 0.0 END AS el_l
  FROM x
)
SELECT site_id, scenario_id, month, count(*) AS ordered_hours, count(*) FILTER (WHERE ord = lab) AS agree_hours,
       100.0 * count(*) FILTER (WHERE ord = lab) / count(*) AS agreement_pct,
       count(*) FILTER (WHERE ord = 1 AND lab = 0) AS store_order_sell_label_hours,
       count(*) FILTER (WHERE ord = 0 AND lab = 1) AS sell_order_store_label_hours,
       sum((p - el_o) * pr + el_o * 1000.0 / kwh_per_kg * (h2_price_eur_kg - var_om_eur_kg)) AS order_net_eur,
       sum((p - el_l) * pr + el_l * 1000.0 / kwh_per_kg * (h2_price_eur_kg - var_om_eur_kg)) AS label_net_eur,
       sum((p - el_o) * pr + el_o * 1000.0 / kwh_per_kg * (h2_price_eur_kg - var_om_eur_kg))
         - sum((p - el_l) * pr + el_l * 1000.0 / kwh_per_kg * (h2_price_eur_kg - var_om_eur_kg))
         AS order_minus_label_eur
FROM y GROUP BY site_id, scenario_id, month"""
