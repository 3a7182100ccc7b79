"""Wind deliveries appended to a plain Parquet table, from which the current rows are derived.

Of all deliveries of a cell and hour the latest usable one counts (ties to the larger u100, then v100).  That is a
maximum over an ordering, so batches may come in any order and more than once: a batch that was appended but not yet
recorded is simply appended again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.sources.schemas import WIND_OBS
from gustline.sources.wind import WIND_COLUMNS, latest_deliveries, usable_wind

BATCHES = "batch long"


def _stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """A folder of the table; empty while it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_deliveries(deliveries: DataFrame, folder: str) -> None:
    """Append the usable deliveries by date, only the latest of each cell and hour in this batch."""
    latest = latest_deliveries(usable_wind(deliveries)).select(*WIND_COLUMNS, F.to_date("valid_time").alias("valid_date"))
    latest.hint("rebalance", "valid_date").write.mode("append").partitionBy("valid_date").parquet(f"{folder}/deliveries")


def current_wind(spark: SparkSession, folder: str) -> DataFrame:
    """The latest delivery of every cell and hour, with ``wind_speed_ms``."""
    return latest_deliveries(_stored(spark, f"{folder}/deliveries", WIND_OBS))


def append_pending(wind: DataFrame, folder: str, batch_days: int = 7) -> list[int]:
    """Append the batches of ``received_at`` that are not recorded yet, in one pass, and record them; their numbers.

    A batch covers ``batch_days`` and must be complete when it is first appended.
    """
    spark = wind.sparkSession
    tagged = wind.withColumn("batch", F.floor(F.unix_seconds("received_at") / (batch_days * 86_400)).cast("long"))
    done = _stored(spark, f"{folder}/batches", BATCHES)
    pending = [row["batch"] for row in tagged.select("batch").distinct().join(done, "batch", "left_anti").collect()]
    if pending:
        append_deliveries(tagged.where(F.col("batch").isin(pending)), folder)
        spark.createDataFrame([(batch,) for batch in pending], BATCHES).write.mode("append").parquet(f"{folder}/batches")
    return sorted(pending)
