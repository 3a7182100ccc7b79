"""Turbine standstills as a share of each hour.

A standstill changes the number of turbines down in the hours it starts and ends in.  These changes, two per edge, are
summed over time along a farm's hours, so long and open standstills are never expanded into hours.  Changes are whole
microseconds: the running sum is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.operators.dims import checked_broadcast

HOUR = 3_600_000_000
#: End, in microseconds, of a standstill that goes on.
OPEN_END = 2**62


def standstills(outages: DataFrame, sites: DataFrame) -> DataFrame:
    """Spans per turbine that do not overlap: ``site_id, turbine_no, start, end`` in microseconds.

    Ignores rows that end before they start and turbines that the farm does not have.
    """
    known = outages.join(checked_broadcast(sites.select("site_id", "n_turbines")), "site_id").where(
        F.col("turbine_no").between(1, F.col("n_turbines")) & (F.col("end_at").isNull() | (F.col("end_at") > F.col("start_at"))))
    longest = known.groupBy("site_id", "turbine_no", F.unix_micros("start_at").alias("start")).agg(
        F.max(F.coalesce(F.unix_micros("end_at"), F.lit(OPEN_END))).alias("end"))
    earlier = Window.partitionBy("site_id", "turbine_no").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return longest.withColumn("start", F.greatest("start", F.max("end").over(earlier))).where("start < end")


def with_turbines_down(hourly: DataFrame, spans: DataFrame) -> DataFrame:
    """Adds ``turbines_down`` to a farm's hours: the sum over its turbines of the share of the hour each stands still."""
    edges = spans.select("site_id", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("sign")))))
    into = F.pmod("at", F.lit(HOUR))
    changes = edges.where(F.col("at") < OPEN_END).select("site_id", F.inline(F.array(
        F.struct(F.timestamp_micros(F.col("at") - into).alias("ts"), (F.col("sign") * (HOUR - into)).alias("_change")),
        F.struct(F.timestamp_micros(F.col("at") - into + HOUR).alias("ts"), (F.col("sign") * into).alias("_change")))))
    changes = changes.groupBy("site_id", "ts").agg(F.sum("_change").alias("_change"))
    so_far = Window.partitionBy("site_id").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (hourly.withColumn("_hour", F.lit(True)).unionByName(changes, allowMissingColumns=True)
            .withColumn("turbines_down", F.coalesce(F.sum("_change").over(so_far), F.lit(0)) / HOUR)
            .where("_hour").drop("_hour", "_change"))
