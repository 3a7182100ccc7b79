"""How far an electrolyzer's value depends on the year's wind and prices.

One year of data is one draw of the weather.  Other years are simulated from it: each month is refilled with runs of
successive days of the same month, so that seasons and spells of calm or storm stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators import dispatch as D
from gustline.operators import finance as V
from gustline.operators.dims import checked_broadcast
from gustline.plans.common import hourly_facts, scenarios
from gustline.plans.economics import KEYS

#: Days that a simulated year takes over in one run.
RUN_DAYS = 7
#: Simulated years per farm and scenario; a percentile is then off by about half a point.
SIMULATED_YEARS = 10_000


def simulated_years(months: Iterable[np.ndarray], years: int, rng: np.random.Generator, run_days: int = RUN_DAYS) -> np.ndarray:
    """Yearly sums of daily values, each month refilled by runs from random starts that wrap at the month's end.

    A month keeps its number of days, so its last run may be shorter.
    """
    total = np.zeros(years)
    for days in months:
        so_far = np.concatenate([[0.0], np.cumsum(np.resize(days, len(days) + run_days))])
        whole, rest = divmod(len(days), run_days)
        for length, runs in ((run_days, whole), (rest, 1)):
            start = rng.integers(len(days), size=(runs, years))
            total += (so_far[start + length] - so_far[start]).sum(axis=0)
    return total


def value_at_risk(daily: DataFrame, scen: DataFrame, seed: int = 1, years: int = SIMULATED_YEARS) -> DataFrame:
    """NPV as the data has it, percentiles of the simulated NPVs and the share of losses, per farm and scenario.

    ``daily`` holds site_id, scenario_id, day and uplift_eur.  The draws depend on the seed, the farm and the scenario
    alone, not on how rows are spread over tasks.
    """
    annuity = V.annuity_factor(F.col("wacc"), F.col("lifetime_years")).alias("annuity")
    terms = scen.select("scenario_id", annuity).join(V.electrolyzer_costs(scen).select("scenario_id", "capex_eur", "opex_eur"), "scenario_id")

    def simulate(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        annuity, capex, opex = rows[["annuity", "capex_eur", "opex_eur"]].iloc[0]
        months = [m.to_numpy() for _, m in rows.groupby("month")["uplift_eur"]]
        sums = simulated_years(months, years, np.random.default_rng([seed, *(int(k) % 2**32 for k in key)]))
        values = annuity * (np.append(sums, rows["uplift_eur"].sum()) - opex) - capex
        drawn = values[:-1]
        return pd.DataFrame([[*key, values[-1], *np.percentile(drawn, [10, 50, 90]), (drawn < -0.01).mean()]])

    return daily.withColumn("month", F.date_format("day", "yyyy-MM")).join(checked_broadcast(terms), "scenario_id").groupBy(*KEYS).applyInPandas(
        simulate, "site_id long, scenario_id long, npv_eur double, p10_eur double, p50_eur double, p90_eur double, loss_share double")


def investment_risk_study(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """How far the electrolyzer's NPV can fall or rise with the year's wind and prices, per farm and scenario."""
    scen = scenarios(spark, data_dir)
    uplift = F.col("grid_revenue_eur") + F.col("h2_revenue_eur") - F.col("power_mw") * F.col("price_eur_mwh")
    daily = D.price_dispatch(hourly_facts(spark, data_dir), scen).groupBy(*KEYS, F.to_date("ts").alias("day")).agg(F.sum(uplift).alias("uplift_eur"))
    return value_at_risk(daily, scen, seed)
