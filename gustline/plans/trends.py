"""Production trend job: curve-based energy per day and month, trend fits and metrics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.operators.segments import PENALTY, level_periods
from gustline.operators.trends import fit_metrics, poly_fit
from gustline.plans.common import CURVE_SQL, curve_hours
from gustline.plans.quality import wind_speed_rows
from gustline.session import new_run_dir
from gustline.sources.sinks import write_csv, write_parquet


def daily_rows(curve: DataFrame) -> DataFrame:
    """Energy per farm and UTC day, with the day's 0-based position among its days."""
    d = curve.groupBy("site_id", F.to_date("ts").alias("day")).agg(F.sum("farm_mw").alias("energy_mwh"))
    w = Window.partitionBy("site_id").orderBy("day")
    return d.withColumn("day_index", (F.row_number().over(w) - 1).cast("int"))


def monthly_rows(curve: DataFrame) -> DataFrame:
    """Energy and hours per farm and month number 1-12 (years merge)."""
    return curve.groupBy("site_id", F.month("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_hours"), F.sum("farm_mw").alias("energy_mwh"))


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy per farm with the day's position."""
    return daily_rows(curve_hours(spark, data_dir)).select("site_id", "day", "day_index", "energy_mwh")


def energy_level_shifts(spark: SparkSession, data_dir: str, penalty: float = PENALTY) -> DataFrame:
    """Periods of lasting level in each farm's daily energy, so that no trend is fitted across a shift."""
    return level_periods(daily_energy(spark, data_dir), penalty)


def month_of_year_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per farm and month number."""
    return monthly_rows(curve_hours(spark, data_dir)).select("site_id", "month", "n_hours", "energy_mwh")


def _monthly_fit(spark: SparkSession, data_dir: str, degree: int) -> DataFrame:
    m = monthly_rows(curve_hours(spark, data_dir))
    return poly_fit(m, ["site_id"], "month", "energy_mwh", degree, name="fitted_mwh")


def monthly_linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight line of monthly energy on month number per farm, fitted values and residuals."""
    f = _monthly_fit(spark, data_dir, 1)
    return f.select("site_id", "month", "energy_mwh", "fitted_mwh",
                    (F.col("energy_mwh") - F.col("fitted_mwh")).alias("residual_mwh"))


def monthly_poly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cubic (or lower, given few months) of monthly energy on month number per farm."""
    f = _monthly_fit(spark, data_dir, 3)
    return f.select("site_id", "month", "degree", "fitted_mwh",
                    (F.col("energy_mwh") - F.col("fitted_mwh")).alias("residual_mwh"))


def daily_linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight line of daily energy on the day's position per farm, with the fit's R2."""
    d = daily_rows(curve_hours(spark, data_dir))
    f = poly_fit(d, ["site_id"], "day_index", "energy_mwh", 1, name="fitted_mwh")
    m = fit_metrics(f, ["site_id"], "energy_mwh", "fitted_mwh").select("site_id", "r2")
    return f.join(m, "site_id").select("site_id", "day", "fitted_mwh", "r2")


def daily_poly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cubic (or lower) of daily energy on the day's position per farm."""
    d = daily_rows(curve_hours(spark, data_dir))
    f = poly_fit(d, ["site_id"], "day_index", "energy_mwh", 3, name="fitted_mwh")
    return f.select("site_id", "day", "degree", "fitted_mwh")


def degree_errors(daily: DataFrame, max_degree: int) -> DataFrame:
    """Errors of the trends of degree 1 to ``max_degree`` per farm, on the days they were fitted to and on held-out days.

    Every fourth day is held out.  A degree needs at least two fitted days more than itself; a farm with fewer than
    four days has no rows.  ``is_best`` marks the degree with the least error on held-out days, ties to the lowest.
    """
    days = daily.select("site_id", "day_index", "energy_mwh", F.when(F.col("day_index") % 4 == 3, 0.0).otherwise(1.0).alias("used"))
    error = (F.col("energy_mwh") - F.col("fitted_mwh")) ** 2
    used = F.col("used") == 1
    fits = [poly_fit(days, ["site_id"], "day_index", "energy_mwh", d, weight="used", name="fitted_mwh").groupBy("site_id").agg(
        F.lit(d).alias("degree"), F.count_if(used).alias("n_fit"), F.count_if(~used).alias("n_holdout"),
        F.sqrt(F.avg(F.when(used, error))).alias("fit_rmse_mwh"), F.sqrt(F.avg(F.when(~used, error))).alias("holdout_rmse_mwh"))
        for d in range(1, max_degree + 1)]
    best = Window.partitionBy("site_id").orderBy("holdout_rmse_mwh", "degree")
    return (reduce(DataFrame.unionByName, fits).where((F.col("degree") + 1 < F.col("n_fit")) & (F.col("n_holdout") > 0))
            .withColumn("is_best", F.row_number().over(best) == 1))


def trend_degree_selection(spark: SparkSession, data_dir: str, max_degree: int = 6) -> DataFrame:
    """Which polynomial degree predicts each farm's daily energy best on days it was not fitted to."""
    daily = write_parquet(daily_rows(curve_hours(spark, data_dir)), new_run_dir(spark, "trend_degree_selection", data_dir) + "/daily")
    return degree_errors(spark.read.parquet(daily), max_degree)


def hourly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear and cubic fits of hourly farm power on month number, one value per hour.

    Least squares over hourly rows with x = month equals least squares over
    the monthly means weighted by their hour counts, so the fit runs on at most
    twelve weighted points per farm and is joined back to the hours.
    """
    curve = curve_hours(spark, data_dir).withColumn("month", F.month("ts"))
    means = curve.groupBy("site_id", "month").agg(F.count(F.lit(1)).cast("double").alias("_w"),
                                                  F.avg("farm_mw").alias("_mean"))
    lin = poly_fit(means, ["site_id"], "month", "_mean", 1, weight="_w", name="linear_fit_mw")
    cub = poly_fit(means, ["site_id"], "month", "_mean", 3, weight="_w", name="cubic_fit_mw")
    fits = lin.select("site_id", "month", "linear_fit_mw").join(
        cub.select("site_id", "month", "cubic_fit_mw"), ["site_id", "month"])
    return curve.join(fits, ["site_id", "month"]).select(
        "site_id", "ts", "farm_mw", "linear_fit_mw", "cubic_fit_mw")


def production_trend_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole trend job.

    Writes the wind-speed file (time, speed, hour, day, month) and monthly
    energy with both fitted values; returns R2, RMSE and MAE per farm and model.
    """
    run = new_run_dir(spark, "production_trend_study", data_dir)
    write_csv(wind_speed_rows(spark, data_dir), f"{run}/wind_speed")
    monthly = monthly_rows(curve_hours(spark, data_dir))
    write_parquet(monthly, f"{run}/monthly_energy")
    monthly = spark.read.parquet(f"{run}/monthly_energy")
    lin = poly_fit(monthly, ["site_id"], "month", "energy_mwh", 1, name="linear_mwh")
    cub = poly_fit(monthly, ["site_id"], "month", "energy_mwh", 3, name="cubic_mwh")
    both = lin.select("site_id", "month", "energy_mwh", "linear_mwh").join(
        cub.select("site_id", "month", "cubic_mwh"), ["site_id", "month"])
    write_parquet(both, f"{run}/monthly_fits")
    both = spark.read.parquet(f"{run}/monthly_fits")
    metrics = [fit_metrics(both, ["site_id"], "energy_mwh", col).withColumn("model", F.lit(model))
               for model, col in (("linear", "linear_mwh"), ("cubic", "cubic_mwh"))]
    return metrics[0].unionByName(metrics[1]).select(
        "site_id", "model", F.col("n_points").alias("n_months"), "r2", "rmse", "mae")


# ---- SQL statements of the same results (DuckDB dialect), used to check the jobs ----
# Only the straight-line fits; the cubic ones are checked against NumPy in tests.

MONTHLY_LINEAR_TREND_SQL = f"""WITH {CURVE_SQL}, m AS (
  SELECT site_id, CAST(month(ts) AS INTEGER) AS month, sum(turbine_kw / 1000.0 * n_turbines) AS energy_mwh
  FROM curve_hourly GROUP BY ALL),
f AS (SELECT site_id, regr_slope(energy_mwh, month) AS b, regr_intercept(energy_mwh, month) AS a,
             avg(energy_mwh) AS mean FROM m GROUP BY site_id)
SELECT site_id, month, energy_mwh, coalesce(a + b * month, mean) AS fitted_mwh,
       energy_mwh - coalesce(a + b * month, mean) AS residual_mwh
FROM m JOIN f USING (site_id)"""
