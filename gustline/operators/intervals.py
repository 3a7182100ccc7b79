"""Dispatch on market prices whose intervals have any length and may cross full hours.

An interval meets the hours it touches by an equality join: it is listed once for each of them, and counts there by the
time it overlaps the hour.  So neither side is compared with all rows of the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.operators import dispatch as D


def priced_parts(power: DataFrame, intervals: DataFrame) -> DataFrame:
    """Parts of farm hours with one price: ``site_id, ts, part_start, hours, power_mw, price_eur_mwh``.

    ``power`` holds site_id, zone_id, ts and power_mw, which lasts the hour from ``ts``; ``intervals`` zone_id, start_at,
    end_at and price_eur_mwh.  Intervals of a zone must not overlap each other; those without length count nowhere.
    """
    last = F.col("end_at") - F.expr("INTERVAL 1 MICROSECOND")
    touched = intervals.filter("end_at > start_at").withColumn("ts", F.explode(F.sequence(F.date_trunc("hour", "start_at"), last, F.expr("INTERVAL 1 HOUR"))))
    start = F.greatest("start_at", "ts")
    end = F.least("end_at", F.col("ts") + F.expr("INTERVAL 1 HOUR"))
    hours = (F.unix_micros(end) - F.unix_micros(start)) / 3.6e9
    parts = touched.select("zone_id", "ts", start.alias("part_start"), hours.alias("hours"), "price_eur_mwh")
    return power.join(parts, ["zone_id", "ts"]).select("site_id", "ts", "part_start", "hours", "power_mw", "price_eur_mwh")


def hourly_means(parts: DataFrame) -> DataFrame:
    """The same hours with the mean price of their parts, weighted by time."""
    price = (F.sum(F.col("price_eur_mwh") * F.col("hours")) / F.sum("hours")).alias("price_eur_mwh")
    return parts.groupBy("site_id", "ts").agg(F.sum("hours").alias("hours"), F.first("power_mw").alias("power_mw"), price)


def dispatched(parts: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Each part dispatched on its own price, with baseline, uplift and hydrogen by its length."""
    rows = D.price_dispatch(parts, scenarios)
    baseline = F.col("power_mw") * F.col("price_eur_mwh")
    uplift = F.col("grid_revenue_eur") + F.col("h2_revenue_eur") - baseline
    return rows.select("site_id", "scenario_id", *[c for c in ("part_start", "ts") if c in parts.columns], "hours", "electrolyzer_mw",
                       (baseline * F.col("hours")).alias("baseline_eur"), (F.col("h2_kg") * F.col("hours")).alias("h2_kg"),
                       (uplift * F.col("hours")).alias("uplift_eur"))


def interval_gain(by_interval: DataFrame, by_hour: DataFrame) -> DataFrame:
    """Totals per farm and scenario, and what dispatch per interval adds to dispatch per hour."""
    key = ["site_id", "scenario_id"]
    totals = by_interval.groupBy(*key).agg(*(F.sum(c).alias(c) for c in ("baseline_eur", "h2_kg", "uplift_eur")))
    hourly = by_hour.groupBy(*key).agg(F.sum("uplift_eur").alias("hourly_uplift_eur"))
    return totals.join(hourly, key).withColumn("gain_eur", F.col("uplift_eur") - F.col("hourly_uplift_eur"))
