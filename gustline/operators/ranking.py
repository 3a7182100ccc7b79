"""Ranks and running totals over a global order, without a task that sorts everything."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.operators.dims import checked_broadcast
from gustline.sources.sinks import write_parquet


def running_totals(rows: DataFrame, group: str, order: list[str], value: str, target: str) -> DataFrame:
    """Adds ``rank`` and ``cumulative_<value>`` within each group, in ascending order of unique ``order`` columns.

    Rows are dealt to tasks by ranges of the order and written to ``target`` with their range's number.  Ranks and sums
    are taken within a range, and the few totals of the earlier ranges are added.
    """
    ranged = rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id())
    ranged = rows.sparkSession.read.parquet(write_parquet(ranged, target))
    inside = Window.partitionBy(group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_value"))
    totals = totals.select(group, "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows"), F.coalesce(F.sum("_value").over(earlier), F.lit(0.0)).alias("_value"))
    return (ranged.join(checked_broadcast(totals), [group, "_range"])
            .withColumn("rank", (F.count(F.lit(1)).over(inside) + F.col("_rows")).cast("int"))
            .withColumn(f"cumulative_{value}", F.sum(value).over(inside) + F.col("_value")).drop("_range", "_rows", "_value"))
