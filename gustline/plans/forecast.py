"""Forecast job: each farm's hourly power and price a day ahead, so that STORE or SELL can be decided in advance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators import dispatch as D
from gustline.operators import forecast as P
from gustline.operators.dims import checked_broadcast
from gustline.plans.common import hourly_facts, scenarios
from gustline.session import new_run_dir
from gustline.sources.sinks import write_parquet
from gustline.sources.tables import read_table

SHARE, PRICE = "power_share", "price_eur_mwh"


def day_ahead_forecasts(hourly: DataFrame, sites: DataFrame, target: str) -> DataFrame:
    """Forecasts of the latest quarter of the hours, written below ``target`` with the fitted models and their errors.

    Models learn from the hours up to a day before the first forecast hour.  Power is learned as a share of capacity
    and stays between none and all of it.
    """
    capacity = checked_broadcast(sites.select("site_id", "capacity_mw"))
    share = F.when(F.col("capacity_mw") > 0, F.col("power_mw") / F.col("capacity_mw")).otherwise(0.0)
    rows = hourly.select("site_id", "ts", "power_mw", PRICE).join(capacity, "site_id").withColumn(SHARE, share)
    history = P.with_history(rows, "site_id", [SHARE, PRICE])
    spark = hourly.sparkSession
    history = spark.read.schema(history.schema).parquet(write_parquet(history, f"{target}/history"))
    start = P.first_test_hour(history)
    tested = history.where(F.col("ts") >= F.lit(start))
    for value in (SHARE, PRICE):
        fitted = P.fit(history, value, start - dt.timedelta(days=1)) if start else None
        if fitted:
            fitted[0].save(f"{target}/models/{value}")
        tested = P.predict(tested, value, fitted)
    tested = tested.withColumn(f"{SHARE}_forecast", F.least(F.greatest(f"{SHARE}_forecast", F.lit(0.0)), F.lit(1.0)))
    names = [f"{value}{part}" for value in (SHARE, PRICE) for part in ("", "_day", "_forecast")]
    tested = tested.select("site_id", "ts", "power_mw", "capacity_mw", *names)
    tested = spark.read.schema(tested.schema).parquet(write_parquet(tested, f"{target}/forecasts"))
    write_parquet(P.forecast_errors(tested, "site_id", [SHARE, PRICE]), f"{target}/errors")
    return tested


def decided_hours(forecasts: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Earnings of every hour and scenario if STORE or SELL is decided on each of several prices.

    A decision is STORE if its price is below the gross breakeven; without a price it is SELL.  What it earns depends on
    the observed power and price.
    """
    rows = D.price_dispatch(forecasts.withColumn("_stored_at", F.lit(float("-inf"))), scenarios, price="_stored_at")
    limit = checked_broadcast(scenarios.select("scenario_id", D.gross_breakeven(F.col("h2_price_eur_kg"), F.col("kwh_per_kg")).alias("breakeven")))
    sold = F.col("power_mw") * F.col(PRICE)
    stored = (F.col("power_mw") - F.col("electrolyzer_mw")) * F.col(PRICE) + F.col("h2_revenue_eur")
    prices = {"day_before": f"{PRICE}_day", "forecast": f"{PRICE}_forecast", "hindsight": PRICE}
    store = {name: F.coalesce(F.col(price) < F.col("breakeven"), F.lit(False)) for name, price in prices.items()}
    return rows.join(limit, "scenario_id").select(
        "site_id", "scenario_id", "ts", store["forecast"].alias("store_on_forecast"), sold.alias("sell_only_eur"),
        *(F.when(chosen, stored).otherwise(sold).alias(f"{name}_eur") for name, chosen in store.items()))


def forecast_value_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """What deciding a day ahead on forecast prices earns per farm and scenario, against selling all, yesterday's prices
    and hindsight; the hourly decisions are written."""
    run = new_run_dir(spark, "forecast_value_study", data_dir)
    forecasts = day_ahead_forecasts(hourly_facts(spark, data_dir), read_table(spark, data_dir, "farm_sites"), run)
    decided = spark.read.parquet(write_parquet(decided_hours(forecasts, scenarios(spark, data_dir)), f"{run}/decisions"))
    names = ("sell_only_eur", "day_before_eur", "forecast_eur", "hindsight_eur")
    return decided.groupBy("site_id", "scenario_id").agg(F.count(F.lit(1)).alias("hours"), *(F.sum(name).alias(name) for name in names))


def day_ahead_forecast_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed and forecast power and price of every farm over the latest quarter of the hours."""
    run = new_run_dir(spark, "day_ahead_forecast_study", data_dir)
    found = day_ahead_forecasts(hourly_facts(spark, data_dir), read_table(spark, data_dir, "farm_sites"), run)
    power = (F.col(f"{SHARE}_forecast") * F.col("capacity_mw")).alias("forecast_power_mw")
    return found.select("site_id", "ts", "power_mw", power, PRICE, F.col(f"{PRICE}_forecast").alias("forecast_price_eur_mwh"))
