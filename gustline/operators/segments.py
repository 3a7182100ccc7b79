"""Optimal cuts of a series into periods of constant level, by dynamic programming over the last cut."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The search runs in Python workers; shipping this module by value lets workers run it without the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PENALTY = 5.0
#: Costs closer than this share of the whole series' squared differences count as equal.
TIE = 1e-10
PERIODS = "site_id long, period_no int, first_day date, last_day date, n_days long, mean_mwh double, change_mwh double"


def best_cuts(values: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """First positions of the periods after the first one.

    They minimise the squared differences from each period's mean plus, for each cut, ``penalty * ln(n)`` times the
    variance.  Ties go to fewer periods, then to earlier cuts.
    """
    n, spread = len(values), values.std()
    if n < 2 or spread <= 1e-12 * np.abs(values).max():
        return []
    scaled = (values - values.mean()) / spread
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (scaled, scaled**2))
    each, cost, cuts = penalty * np.log(n), np.zeros(n + 1), [()]
    cost[0] = -each
    for end in range(1, n + 1):
        start = np.arange(end)
        inside = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = cost[:end] + np.maximum(inside, 0.0) + each
        cost[end] = total.min()
        equal = np.flatnonzero(total <= cost[end] + TIE * n)
        cuts.append(min(((*cuts[i], int(i)) if i else () for i in equal), key=lambda found: (len(found), found)))
    return list(cuts[n])


def level_periods(daily: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Periods of lasting level per farm from (site_id, day, energy_mwh): first and last day, days, mean and change.

    Days follow each other as they are present; gaps don't count.  One task handles the days of one farm.
    """
    series = daily.filter("energy_mwh is not null").groupBy("site_id").agg(F.array_sort(F.collect_list(F.struct("day", "energy_mwh"))).alias("days"))

    def periods(rows: pd.DataFrame) -> pd.DataFrame:
        days, values = list(rows["day"].iloc[0]), np.asarray(rows["energy_mwh"].iloc[0], float)
        bounds = [0, *best_cuts(values, penalty), len(values)]
        means = np.array([values[a:b].mean() for a, b in zip(bounds, bounds[1:])])
        return pd.DataFrame({
            "site_id": rows["site_id"].iloc[0], "period_no": range(1, len(bounds)), "first_day": [days[a] for a in bounds[:-1]],
            "last_day": [days[b - 1] for b in bounds[1:]], "n_days": np.diff(bounds), "mean_mwh": means, "change_mwh": np.diff(means, prepend=np.nan)})

    found = series.select("site_id", F.col("days.day").alias("day"), F.col("days.energy_mwh").alias("energy_mwh")).groupBy("site_id").applyInPandas(periods, PERIODS)
    return found.withColumn("change_mwh", F.when(F.col("period_no") > 1, F.col("change_mwh")))
