"""Grid congestion: hourly redispatch per region, grid stress, curtailed farm output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hourly_spine(bounds: DataFrame, keys: list[str], lo: str = "_lo", hi: str = "_hi",
                 step: str = "INTERVAL 1 HOUR", name: str = "ts") -> DataFrame:
    """Every instant from ``lo`` to ``hi`` (inclusive) per key, one row each."""
    return bounds.select(*keys, F.explode(F.sequence(lo, hi, F.expr(step))).alias(name))


def redispatch_hourly(rows: DataFrame) -> DataFrame:
    """Mean curtailment per region and UTC hour; every hour from first to last, empty hours 0."""
    hourly = (rows.groupBy("region_id", F.date_trunc("hour", "ts").alias("ts"))
              .agg(F.avg("curtailment_mw").alias("_mean"), F.count(F.lit(1)).alias("_n")))
    bounds = hourly.groupBy("region_id").agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))
    spine = hourly_spine(bounds, ["region_id"])
    return (spine.join(hourly, ["region_id", "ts"], "left")
            .select("region_id", "ts",
                    F.coalesce("_mean", F.lit(0.0)).alias("curtailment_mw"),
                    F.coalesce("_n", F.lit(0)).cast("long").alias("n_rows")))


def grid_stress(hourly: DataFrame) -> DataFrame:
    """Hourly curtailment over the region's most negative hourly value (-1 if that is 0).

    The minimum is a per-region aggregate joined back, so no region's series
    has to sit in one window partition.
    """
    m = hourly.groupBy("region_id").agg(F.min("curtailment_mw").alias("_min"))
    m = m.withColumn("_min", F.when(F.col("_min") == 0, F.lit(-1.0)).otherwise(F.col("_min")))
    return (hourly.join(m, "region_id")
            .select("region_id", "ts", "curtailment_mw",
                    (F.col("curtailment_mw") / F.col("_min")).alias("grid_stress")))


def curtailed_power(farm_hours: DataFrame, sites: DataFrame, stress: DataFrame) -> DataFrame:
    """Farm output after the region's ordered curtailment, and the energy lost.

    Every farm hour is kept (left join); hours without stress get 0.  With
    stress > 0 the output is capped at ``capacity * (1 - stress)``; a stress
    above 1 gives a negative output, which is kept.
    """
    regions = sites.select("site_id", "region_id")
    s = stress.select("region_id", "ts", "grid_stress")
    x = (farm_hours.join(regions, "site_id")
         .join(s, ["region_id", "ts"], "left")
         .withColumn("grid_stress", F.coalesce("grid_stress", F.lit(0.0))))
    actual = F.when(F.col("grid_stress") > 0,
                    F.least(F.col("power_mw"), F.col("capacity_mw") * (1.0 - F.col("grid_stress")))
                    ).otherwise(F.col("power_mw"))
    return (x.withColumn("actual_mw", actual)
            .withColumn("lost_mw", F.col("power_mw") - F.col("actual_mw")))


def curtailment_totals(curtailed: DataFrame, keys: list) -> DataFrame:
    """Potential and lost energy per key and the curtailment rate in percent."""
    agg = curtailed.groupBy(*keys).agg(F.sum("power_mw").alias("potential_mwh"),
                                       F.sum("lost_mw").alias("lost_mwh"))
    return agg.withColumn("rate_pct", F.when(F.col("potential_mwh") != 0,
                                             100.0 * F.col("lost_mwh") / F.col("potential_mwh")))
