"""Investment jobs agree with independent SQL statements, and with each other where their inputs make them equal."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from gustline.operators.trends import poly_fit
from gustline.plans import investment as N
from gustline.plans.economics import economics_study
from gustline.plans.trends import degree_errors

CASES = [
    (N.market_day_settlement, N.MARKET_DAY_SETTLEMENT_SQL),
    (N.multi_year_appraisal_study, N.MULTI_YEAR_APPRAISAL_SQL),
    (N.recovery_investment_study, N.RECOVERY_INVESTMENT_SQL),
    (N.electrolyzer_sizing_study, N.ELECTROLYZER_SIZING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck001, job, sql):
    assert assert_same_rows(job(spark, sf001).drop("irr"), duck001, sql) > 0


def test_market_days_of_clock_changes(spark):
    hours = [dt.datetime(2024, 3, 30, 23) + dt.timedelta(hours=h) for h in range(23)]
    hours += [dt.datetime(2024, 10, 26, 22) + dt.timedelta(hours=h) for h in range(25)]
    hourly = spark.createDataFrame([(1, h, 2.0, -1.0) for h in hours], "site_id long, ts timestamp, power_mw double, price_eur_mwh double")
    found = {str(r.market_day): (r.n_hours, r.day_hours, r.negative_hours) for r in N.market_days(hourly, "Europe/Berlin").collect()}
    assert found == {"2024-03-31": (23, 23, 23), "2024-10-27": (25, 25, 25)}
    assert {r.day_hours for r in N.market_days(hourly).collect()} == {24}


def test_given_years_replace_the_hours(spark):
    totals = spark.createDataFrame([(17520, 10.0, 4.0, 2.0)], "hours long, uplift_eur double, h2_kg double, opportunity_cost_eur double")
    assert N.per_year(totals).first()[1:] == (5.0, 2.0, 1.0, 2.0)
    assert N.per_year(totals, 4).first()[1:] == (2.5, 1.0, 0.5, 4.0)


def test_fit_of_a_high_degree(spark):
    points = spark.range(20).select(F.lit(1).alias("k"), "id", (F.pow("id", F.lit(5)) - 3 * F.col("id")).alias("y"))
    fitted = poly_fit(points, ["k"], "id", "y", 5).collect()
    assert max(abs(r.fitted - r.y) for r in fitted) < 1e-3


def test_degree_errors_match_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(5)
    y = 50 + 30 * np.sin(np.arange(60) / 9) + rng.normal(0, 2, 60)
    days = spark.createDataFrame([(1, i, float(v)) for i, v in enumerate(y)] + [(2, i, 1.0) for i in range(3)],
                                 "site_id long, day_index int, energy_mwh double")
    found = {r.degree: r for r in degree_errors(days, 6).collect()}
    x, held = np.arange(60), np.arange(60) % 4 == 3
    errors = {}
    for degree in range(1, 7):
        fit = np.polynomial.Polynomial.fit(x[~held], y[~held], degree)
        errors[degree] = np.sqrt(np.mean((fit(x[held]) - y[held]) ** 2))
        assert found[degree].holdout_rmse_mwh == pytest.approx(errors[degree])
        assert found[degree].fit_rmse_mwh == pytest.approx(np.sqrt(np.mean((fit(x[~held]) - y[~held]) ** 2)))
        assert (found[degree].n_fit, found[degree].n_holdout) == (45, 15)
    assert len(found) == 6 and [d for d, r in found.items() if r.is_best] == [min(errors, key=errors.get)]


def test_without_redispatch_files_nothing_is_curtailed(spark, sf001, tmp_path):
    for name in ("wind_obs", "farm_sites", "price_ticks", "h2_scenarios"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf001}/{name}.parquet")
    found = {(r.site_id, r.scenario_id): r for r in N.recovery_investment_study(spark, str(tmp_path)).collect()}
    plain = economics_study(spark, sf001).collect()
    assert len(found) == len(plain) > 0
    for r in plain:
        other = found[r.site_id, r.scenario_id]
        assert (other.lost_mwh, other.recovered_mwh) == (0, 0)
        assert (other.uplift_eur, other.npv_eur) == pytest.approx((r.uplift_eur, r.npv_eur), abs=1e-3)
