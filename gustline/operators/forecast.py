"""Day-ahead forecasts of hourly values from the same hours of earlier days.

A forecast for an hour may use nothing observed in the 24 hours before it.  Its inputs are the values of the same hour
of day one and seven days earlier, their mean over the last seven days, and the calendar.  One regression per value is
fitted over all farms at once, so a farm with a short history is forecast as well.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TEST_SHARE = 0.25
DAY_SECONDS = 86_400
CALENDAR = ["_sin1", "_cos1", "_sin2", "_cos2", "_weekend"]


def first_test_hour(hourly: DataFrame, share: float = TEST_SHARE):
    """The first of the latest ``share`` of the distinct hours; None without hours."""
    hours = hourly.select("ts").distinct()
    tested = math.ceil(share * hours.count())
    found = hours.orderBy(F.desc("ts")).limit(tested).agg(F.min("ts")).first()
    return found[0]


def with_history(hourly: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Adds per value the one of a day earlier, of a week earlier and the mean of the last week, all at the same hour.

    Hours are matched by time, so gaps give nulls and never shift a value.  All values share one shuffle.
    """
    day = F.floor(F.unix_seconds("ts") / DAY_SECONDS)
    rows = hourly.withColumn("_day", day).withColumn("_second", F.unix_seconds("ts") % DAY_SECONDS)
    past = Window.partitionBy(key, "_second").orderBy("_day")
    added = {}
    for value in values:
        added[f"{value}_day"] = F.avg(value).over(past.rangeBetween(-1, -1))
        added[f"{value}_same_weekday"] = F.avg(value).over(past.rangeBetween(-7, -7))
        added[f"{value}_week"] = F.avg(value).over(past.rangeBetween(-7, -1))
    angle = F.col("_second") * (2 * math.pi / DAY_SECONDS)
    calendar = [F.sin(angle), F.cos(angle), F.sin(2 * angle), F.cos(2 * angle), F.weekday("ts").isin(5, 6).cast("double")]
    return rows.withColumns({**added, **dict(zip(CALENDAR, calendar))}).drop("_day", "_second")


def inputs(value: str) -> list[str]:
    return [f"{value}_day", f"{value}_same_weekday", f"{value}_week"]


def filled(history: DataFrame, value: str, usual: float) -> DataFrame:
    """Missing inputs replaced by the week's mean, and that by the usual value."""
    week = F.coalesce(f"{value}_week", F.lit(usual))
    return history.withColumns({name: F.coalesce(name, week) for name in inputs(value)})


def fit(history: DataFrame, value: str, before) -> tuple[PipelineModel, float] | None:
    """The regression of one value on its inputs over the hours up to ``before``, and its mean there; None without hours."""
    known = history.where(F.col("ts") <= F.lit(before)).where(F.col(value).isNotNull())
    usual = known.agg(F.avg(value)).first()[0]
    if usual is None:
        return None
    assembler = VectorAssembler(inputCols=[*inputs(value), *CALENDAR], outputCol="_inputs")
    regression = LinearRegression(featuresCol="_inputs", labelCol=value, predictionCol=f"{value}_forecast", regParam=1e-6, solver="normal")
    rows = assembler.transform(filled(known, value, usual)).select("_inputs", value)
    return PipelineModel([assembler, regression.fit(rows)]), usual


def predict(history: DataFrame, value: str, fitted: tuple[PipelineModel, float] | None) -> DataFrame:
    """Adds ``<value>_forecast``; without a model it repeats the week's mean, or 0."""
    if fitted is None:
        return history.withColumn(f"{value}_forecast", F.coalesce(f"{value}_week", F.lit(0.0)))
    model, usual = fitted
    kept = history.withColumnRenamed(f"{value}_day", "_observed").withColumn(f"{value}_day", F.col("_observed"))
    return model.transform(filled(kept, value, usual)).drop("_inputs", f"{value}_day").withColumnRenamed("_observed", f"{value}_day")


def forecast_errors(forecasts: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Root mean square errors per key of each forecast and of repeating the value of a day earlier, where there is one."""
    def error(value: str, guess: str) -> F.Column:
        both = F.when(F.col(f"{value}_day").isNotNull(), F.pow(F.col(value) - F.col(guess), F.lit(2)))
        return F.sqrt(F.avg(both))

    measures = [c for v in values for c in (error(v, f"{v}_forecast").alias(f"{v}_rmse"), error(v, f"{v}_day").alias(f"{v}_repeat_rmse"))]
    return forecasts.groupBy(key).agg(F.count(F.lit(1)).alias("n_hours"), *measures)
