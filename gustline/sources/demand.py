"""Hydrogen demand that buyers announce, with later changes applied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hourly_demand(demand: DataFrame) -> DataFrame:
    """Demand per farm and hour, summed over its buyers: ``site_id, ts, demand_kg``.

    Of a buyer's rows for an hour, the one sent last counts, ties to the larger amount.  Rows without an amount are
    ignored.
    """
    latest = (demand.where("demand_kg IS NOT NULL").groupBy("site_id", "offtaker_id", "delivery_hour")
              .agg(F.max(F.struct("sent_at", "demand_kg"))["demand_kg"].alias("demand_kg")))
    return latest.groupBy("site_id", F.col("delivery_hour").alias("ts")).agg(F.sum("demand_kg").alias("demand_kg"))
