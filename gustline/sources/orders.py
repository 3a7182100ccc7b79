"""Operator dispatch orders: one valid order per site and UTC hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.calendar import hour_instant

ORDER_KEY = ["site_id", "order_date", "hour"]


def latest_orders(orders: DataFrame) -> DataFrame:
    """The latest-issued order per site, date and hour.

    Ties on ``issued_at`` go to the larger decision, NULL decisions last.
    Adds ``ts`` (the UTC hour the order is for) and ``valid`` (decision is 0/1).
    """
    w = Window.partitionBy(*ORDER_KEY).orderBy(
        F.col("issued_at").desc(), F.col("store_decision").desc_nulls_last())
    return (orders.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_rank")
            .withColumn("ts", hour_instant("order_date", "hour"))
            .withColumn("valid", F.coalesce(F.col("store_decision").isin(0, 1), F.lit(False))))


def valid_orders(orders: DataFrame) -> DataFrame:
    """Hours whose chosen order is STORE (1) or SELL (0): ``site_id, ts, store_decision``."""
    return (latest_orders(orders).filter("valid")
            .select("site_id", "ts", "order_date", "hour", "store_decision"))
