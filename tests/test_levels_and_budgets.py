"""Level shifts against brute force, ranked budgets against the same rule in NumPy, dispatch on prices of any interval."""

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import close
from gustline.operators import intervals as V
from gustline.operators.segments import best_cuts, level_periods
from gustline.plans import investment as N
from gustline.plans import trends as TR


def cheapest_cuts(values, penalty):
    """The best of all ways to cut the series; ties go to fewer, then to earlier cuts."""
    n, each = len(values), penalty * math.log(len(values)) * np.var(values)
    def cost(cuts):
        bounds = [0, *cuts, n]
        return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(bounds, bounds[1:])) + each * len(cuts)
    options = [cuts for k in range(n) for cuts in combinations(range(1, n), k)]
    best = min(map(cost, options))
    return list(next(cuts for cuts in options if cost(cuts) <= best + 1e-9 * max(np.var(values), 1e-9) * n))


def test_cuts_match_all_possible_ones():
    rng = np.random.default_rng(2)
    for case in range(120):
        values = rng.integers(0, 4, rng.integers(1, 11)).astype(float) * rng.choice([1, 1e-3, 1e4])
        penalty = float(rng.choice([0.1, 0.5, 2]))
        assert best_cuts(values, penalty) == (cheapest_cuts(values, penalty) if len(values) > 1 and values.std() else []), values


def test_planted_shifts_are_found(spark, sf001):
    rng, first = np.random.default_rng(3), dt.date(2024, 1, 1)
    levels = np.repeat([100.0, 60.0, 130.0], [80, 50, 70]) + rng.normal(0, 8, 200)
    rows = [(1, first + dt.timedelta(days=2 * i), float(v)) for i, v in enumerate(levels)] + [(2, first, 5.0)]
    found = level_periods(spark.createDataFrame(rows, "site_id long, day date, energy_mwh double")).orderBy("site_id", "period_no").collect()
    assert [(r.site_id, r.period_no, r.n_days) for r in found] == [(1, 1, 80), (1, 2, 50), (1, 3, 70), (2, 1, 1)]
    assert found[0].change_mwh is None and close(found[1].change_mwh, found[1].mean_mwh - found[0].mean_mwh)
    assert found[1].first_day == first + dt.timedelta(days=160)
    days = {r[0]: r[1] for r in TR.daily_energy(spark, sf001).groupBy("site_id").count().collect()}
    assert {r[0]: r[1] for r in TR.energy_level_shifts(spark, sf001).groupBy("site_id").sum("n_days").collect()} == days


@pytest.mark.parametrize("budget", [None, 0.0, 900.0])
def test_funding_follows_the_greedy_rule(spark, tmp_path, budget):
    rng = np.random.default_rng(4)
    rows = [(s, i, 1.0, float(rng.integers(0, 20)), float(rng.integers(0, 5))) for s in (1, 2) for i in range(300)]
    table = spark.createDataFrame(rows, "scenario_id long, site_id long, size_mw double, capex_eur double, npv_eur double").repartition(8)
    found = {(r.scenario_id, r.site_id): r for r in N.funded_farms(table, str(tmp_path / "ranked"), budget).collect()}
    assert len(found) == len(rows)
    for s in (1, 2):
        own = sorted((r for r in rows if r[0] == s), key=lambda r: (-math.inf if r[3] == 0 else -r[4] / r[3], r[1]))
        spent, limit = 0.0, sum(r[3] for r in own) / 4 if budget is None else budget
        for rank, r in enumerate(own, 1):
            spent += r[3]
            got = found[s, r[1]]
            assert (got.rank, got.funded) == (rank, spent <= limit + 0.01) and close(got.cumulative_capex_eur, spent)


def test_budget_study_covers_all_candidates(spark, sf001):
    found = N.investment_budget_study(spark, sf001)
    assert found.count() == N.electrolyzer_sizing_study(spark, sf001).where("is_best and size_mw > 0").count()


def test_intervals_count_by_their_overlap(spark):
    at = lambda minutes: dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minutes)
    power = spark.createDataFrame([(1, 1, at(60 * h), 10.0 + h) for h in range(4)], "site_id long, zone_id long, ts timestamp, power_mw double")
    schema = "zone_id long, start_at timestamp, end_at timestamp, price_eur_mwh double"
    whole = [(1, at(0), at(90), 20.0), (1, at(90), at(100), 150.0), (1, at(100), at(240), 60.0), (1, at(240), at(240), 9.0), (2, at(0), at(60), 1.0)]
    cut = [(z, a + i * (b - a) / 5, a + (i + 1) * (b - a) / 5, p) for z, a, b, p in whole for i in range(5)]
    parts, finer = (V.priced_parts(power, spark.createDataFrame(rows, schema)) for rows in (whole, cut))
    total = lambda rows: rows.agg(F.sum(F.col("hours") * F.col("power_mw") * F.col("price_eur_mwh")), F.sum("hours")).first()
    want = 10 * 20 + 11 * (20 / 2 + 150 / 6 + 60 / 3) + (12 + 13) * 60
    assert all(close(a, b) for found in (parts, finer, V.hourly_means(parts)) for a, b in zip(total(found), (want, 4.0)))
