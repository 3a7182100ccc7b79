"""Quantiles of any period from stored daily summaries, without reading the feed again.

A day's summary is a KLL sketch of its hourly values and their number.  Sketches merge, so those of a month, a year or any
range of dates give its quantiles, within a rank error of well under 1 %.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Size of the sketches; a sketch of fewer values than this keeps them all.
SKETCH_K = 800
SUMMARIES = "site_id long, day date, n_hours long, sketch binary"
QUANTILES = {"p10_ms": 0.1, "p50_ms": 0.5, "p90_ms": 0.9}
PERIODS = ("month", "quarter", "year")


def daily_summaries(speeds: DataFrame) -> DataFrame:
    """One summary per farm and UTC day of (site_id, ts, wind_speed_ms) rows."""
    return speeds.groupBy("site_id", F.to_date("ts").alias("day")).agg(
        F.count("wind_speed_ms").alias("n_hours"), F.kll_sketch_agg_double("wind_speed_ms", SKETCH_K).alias("sketch"))


def stored_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The summaries below ``folder``; none before the first were added."""
    try:
        return spark.read.schema(SUMMARIES).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SUMMARIES)


def add_days(speeds: DataFrame, folder: str) -> None:
    """Append the summaries of those farms and days that ``folder`` lacks; ``speeds`` must hold whole days."""
    known = stored_summaries(speeds.sparkSession, folder).select("site_id", "day")
    new = speeds.withColumn("day", F.to_date("ts")).join(known, ["site_id", "day"], "left_anti")
    daily_summaries(new).write.mode("append").parquet(folder)


def merged_quantiles(summaries: DataFrame, *keys: str) -> DataFrame:
    """Number of values and their 10th, 50th and 90th percentile per key, over all the days given."""
    merged = summaries.filter("n_hours > 0").groupBy(*keys).agg(F.sum("n_hours").alias("n_hours"), F.kll_merge_agg_double("sketch", SKETCH_K).alias("_all"))
    return merged.select(*keys, "n_hours", *(F.kll_sketch_get_quantile_double("_all", F.lit(q)).alias(name) for name, q in QUANTILES.items()))


def period_quantiles(summaries: DataFrame) -> DataFrame:
    """The quantiles of every month, quarter and year that holds a value; ``period_start`` is its first date."""
    periods = F.explode(F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in PERIODS)))
    return merged_quantiles(summaries.select("*", periods.alias("_p")).select("*", "_p.*").drop("_p"), "site_id", "period", "period_start")
