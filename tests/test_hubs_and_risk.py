"""Shared electrolyzers agree with SQL; simulated years agree with the exact distribution of a small case."""

import datetime as dt
from itertools import product

import numpy as np
import pytest

from compare import assert_same_rows
from gustline.plans import economics as E
from gustline.plans import hubs, risk


def test_shared_electrolyzers_match_sql(spark, sf001, duck001):
    found = hubs.shared_electrolyzer_study(spark, sf001)
    assert assert_same_rows(found, duck001, hubs.SHARED_ELECTROLYZER_SQL) > 0
    for r in found.collect():
        assert min(r.shared_npv_eur, r.separate_npv_eur) >= 0
        assert r.n_sites > 1 or r.gain_eur == pytest.approx(0, abs=0.01)


def test_farms_that_take_turns_gain_by_sharing(spark, sf001, tmp_path):
    hours = [dt.datetime(2024, 1, 1) + dt.timedelta(hours=h) for h in range(48)]
    rows = [(1, site, h, 10.0 if i % 2 == site % 2 else 0.0, 1.0) for i, h in enumerate(hours) for site in (1, 2)]
    rows += [(2, 3, h, 10.0, 1.0) for h in hours]
    hourly = spark.createDataFrame(rows, "zone_id long, site_id long, ts timestamp, power_mw double, price_eur_mwh double")
    sites = spark.createDataFrame([(i, 10.0) for i in (1, 2, 3)], "site_id long, capacity_mw double")
    scen = E.scenarios(spark, sf001).limit(1)
    found = {r.zone_id: r for r in hubs.hub_gains(hourly, sites, scen, str(tmp_path / "run")).collect()}
    assert found[1].n_sites == 2 and found[1].gain_eur > 0
    assert found[1].shared_size_mw == 10 and found[1].separate_size_mw == 20
    assert found[2].gain_eur == pytest.approx(0, abs=0.01)


def test_simulated_years_match_all_possible_years():
    months = [np.array([5.0, -1.0, 0.0, 2.0, 40.0, 3.0, 1.0, -7.0, 9.0]), np.array([1.0, 2.0, 4.0])]
    sums = []
    for first, second in product(range(9), range(9)):
        sums.append(sum(months[0][(first + i) % 9] for i in range(7)) + sum(months[0][(second + i) % 9] for i in range(2)) + 7)
    drawn = risk.simulated_years(months, 20_000, np.random.default_rng(3))
    assert set(np.round(drawn, 6)) == set(np.round(sums, 6))
    for share in (10, 50, 90):
        low, high = np.percentile(sums, [share - 3, share + 3])
        assert low - 1e-6 <= np.percentile(drawn, share) <= high + 1e-6


def test_risk_surrounds_the_plain_value(spark, sf001):
    found = {(r.site_id, r.scenario_id): r for r in risk.investment_risk_study(spark, sf001, seed=4).collect()}
    plain = E.net_present_value(spark, sf001).collect()
    assert len(found) == len(plain) > 0
    for r in plain:
        other = found[r.site_id, r.scenario_id]
        assert other.npv_eur == pytest.approx(r.npv_eur, rel=1e-9, abs=0.01)
        assert other.p10_eur <= other.p50_eur <= other.p90_eur and 0 <= other.loss_share <= 1
    again = risk.investment_risk_study(spark, sf001, seed=4).collect()
    assert all(r.p50_eur == pytest.approx(found[r.site_id, r.scenario_id].p50_eur, rel=1e-9) for r in again)
