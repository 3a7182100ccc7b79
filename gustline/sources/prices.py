"""Parsing of exported day-ahead price files.

Each export row is either kept or rejected with one reason:
``units`` (empty time text: the units row under the header), ``bad_time``
(text in none of the accepted layouts) or ``no_price`` (no day-ahead price).
Kept rows are averaged per zone and UTC hour, since overlapping exports repeat
the last day of the previous month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.timeparse import price_export_instant, stripped


def classify_price_rows(ticks: DataFrame) -> DataFrame:
    """Add ``ts`` (UTC instant or NULL) and ``reason`` (NULL for kept rows)."""
    text = stripped("date_text")
    ts = price_export_instant("date_text")
    reason = (F.when(F.col("date_text").isNull() | (text == ""), F.lit("units"))
              .when(ts.isNull(), F.lit("bad_time"))
              .when(F.col("day_ahead_eur_mwh").isNull(), F.lit("no_price")))
    return ticks.withColumn("ts", ts).withColumn("reason", reason)


def price_rejects(ticks: DataFrame) -> DataFrame:
    """Rejected rows with their original columns and the reason."""
    return classify_price_rows(ticks).filter(F.col("reason").isNotNull()).drop("ts")


def reject_counts(ticks: DataFrame) -> DataFrame:
    """Rejected rows per zone, source file and reason."""
    return (price_rejects(ticks).groupBy("zone_id", "source_file", "reason")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def hourly_prices(ticks: DataFrame) -> DataFrame:
    """One day-ahead price per zone and instant: ``zone_id, ts, price_eur_mwh, n_rows``."""
    kept = classify_price_rows(ticks).filter(F.col("reason").isNull())
    return (kept.groupBy("zone_id", "ts")
            .agg(F.avg("day_ahead_eur_mwh").alias("price_eur_mwh"),
                 F.count(F.lit(1)).alias("n_rows")))
