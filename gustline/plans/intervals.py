"""Job for markets with prices of any interval length: dispatch per interval, and its gain over dispatch per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gustline.operators import intervals as V
from gustline.sources.sinks import write_parquet


def interval_study(power: DataFrame, intervals: DataFrame, scenarios: DataFrame, target: str) -> DataFrame:
    """Baseline, hydrogen and uplift per farm and scenario; the dispatch table of all intervals is written below ``target``."""
    spark = power.sparkSession
    parts = spark.read.parquet(write_parquet(V.priced_parts(power, intervals), f"{target}/parts"))
    by_interval = spark.read.parquet(write_parquet(V.dispatched(parts, scenarios), f"{target}/dispatch"))
    return V.interval_gain(by_interval, V.dispatched(V.hourly_means(parts), scenarios))
