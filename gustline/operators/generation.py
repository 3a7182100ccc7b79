"""Farm power from wind speed: the linear ramp and the turbine power curve."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.physics import ramp_power
from gustline.operators.dims import checked_broadcast


def with_ramp_power(speeds: DataFrame, sites: DataFrame) -> DataFrame:
    """Join farm capacity and add ``power_mw`` by the linear ramp.

    Speeds of sites without a farm record drop (inner join).
    """
    caps = sites.select("site_id", "capacity_mw")
    return (speeds.join(caps, "site_id")
            .withColumn("power_mw", ramp_power("wind_speed_ms", "capacity_mw")))


def curve_segments(curves: DataFrame) -> DataFrame:
    """Segments between consecutive knots of each curve.

    ``x0 <= v < x1`` interpolates linearly from ``y0`` to ``y1``; the last knot
    is a closed segment of length 0 so that a speed exactly on it gets its value.
    """
    knots = curves.select("curve_id", "wind_speed_ms", "power_kw").dropDuplicates(
        ["curve_id", "wind_speed_ms"])
    w = Window.partitionBy("curve_id").orderBy("wind_speed_ms")
    seg = (knots.withColumn("x1", F.lead("wind_speed_ms").over(w))
           .withColumn("y1", F.lead("power_kw").over(w)))
    seg = seg.select(
        "curve_id",
        F.col("wind_speed_ms").alias("x0"),
        F.coalesce("x1", "wind_speed_ms").alias("x1"),
        F.col("power_kw").alias("y0"),
        F.coalesce("y1", "power_kw").alias("y1"),
        F.col("x1").isNull().alias("is_last"))
    # Each segment is listed under every whole-m/s bin it touches, so a speed
    # meets only the one or two segments of its own bin in an equi-join.
    first, last = F.floor("x0"), F.greatest(F.floor("x0"), F.ceil("x1") - 1)
    return seg.withColumn("bin", F.explode(F.sequence(first, last)))


def with_curve_power(speeds: DataFrame, sites: DataFrame, curves: DataFrame) -> DataFrame:
    """Add ``turbine_kw`` (interpolated curve) and ``farm_mw`` (times turbines).

    Sites without a curve or a farm record drop.  Speeds outside the knot range
    give 0.  The curve table is a small fixed dimension and is broadcast; the
    lookup is an equi-join on (curve, whole-m/s bin) plus the range test.
    """
    seg = checked_broadcast(curve_segments(curves))
    farm = sites.filter(F.col("curve_id").isNotNull()).select("site_id", "curve_id", "n_turbines")
    s = speeds.join(farm, "site_id").withColumn("_bin", F.floor("wind_speed_ms"))
    v = F.col("wind_speed_ms")
    cond = ((s["curve_id"] == seg["curve_id"]) & (s["_bin"] == seg["bin"]) & (v >= seg["x0"])
            & ((v < seg["x1"]) | (seg["is_last"] & (v == seg["x0"]))))
    joined = s.join(seg, cond, "left")
    slope = F.when(seg["x1"] > seg["x0"], (seg["y1"] - seg["y0"]) / (seg["x1"] - seg["x0"])) \
        .otherwise(F.lit(0.0))
    kw = F.coalesce(seg["y0"] + slope * (v - seg["x0"]), F.lit(0.0))
    return (joined.withColumn("turbine_kw", kw)
            .withColumn("farm_mw", F.col("turbine_kw") / 1000.0 * s["n_turbines"])
            .drop(seg["curve_id"]).drop("x0", "x1", "y0", "y1", "is_last", "bin", "_bin"))
