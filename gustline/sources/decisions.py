"""The decision table file: UTC date, hour, farm power, price and STORE decision per farm.

It is written by the classifier job and read back by the strategy comparison;
reading checks the columns and casts strictly, so bad text fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.calendar import hour_instant

#: Columns every decision table must hold (site_id identifies the farm).
REQUIRED = ["date", "hour", "farm_power_MW", "price_EUR_MWh", "store_decision"]
TYPES = {"site_id": "bigint", "date": "date", "hour": "int", "farm_power_MW": "double",
         "price_EUR_MWh": "double", "store_decision": "int"}


def decision_table(rows: DataFrame, power: str = "farm_power_mw", price: str = "price_eur_mwh",
                   decision: str = "label") -> DataFrame:
    """Decision rows from hourly rows with ``site_id, ts`` and the named columns."""
    return rows.select("site_id", F.to_date("ts").alias("date"), F.hour("ts").alias("hour"),
                       F.col(power).alias("farm_power_MW"), F.col(price).alias("price_EUR_MWh"),
                       F.col(decision).cast("int").alias("store_decision"))


def write_decision_table(table: DataFrame, path: str) -> str:
    """Write as CSV with a header, in no particular row order."""
    table.write.mode("errorifexists").option("header", True).csv(path)
    return path


def read_decision_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a decision table back, check its columns and cast them strictly.

    Fails naming the missing columns; a value that does not parse as its type
    fails the read (ANSI cast).  Adds ``ts`` rebuilt from date and hour.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    cols = [c.strip() for c in raw.columns]
    raw = raw.toDF(*cols)
    missing = [c for c in REQUIRED if c not in cols]
    if missing:
        raise ValueError(f"decision table {path} lacks columns {missing}; found {cols}")
    typed = raw.select(*[F.trim(F.col(c)).cast(t).alias(c) for c, t in TYPES.items() if c in cols])
    return typed.withColumn("ts", hour_instant("date", "hour"))
