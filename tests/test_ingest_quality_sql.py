"""Ingest, congestion and quality jobs agree with independent SQL statements."""

import bisect

import pytest

from compare import assert_same_rows
from gustline.plans import congestion as C
from gustline.plans import ingest as I
from gustline.plans import quality as Q

CASES = [
    (I.ingest_wind_obs, I.INGEST_WIND_OBS_SQL),
    (I.ingest_price_exports, I.INGEST_PRICE_EXPORTS_SQL),
    (I.price_export_rejects, I.PRICE_EXPORT_REJECTS_SQL),
    (I.local_time_view, I.LOCAL_TIME_VIEW_SQL),
    (C.ingest_redispatch, C.INGEST_REDISPATCH_SQL),
    (C.redispatch_hourly, C.REDISPATCH_HOURLY_SQL),
    (C.grid_stress, C.GRID_STRESS_SQL),
    (C.curtailed_power_hourly, C.CURTAILED_POWER_HOURLY_SQL),
    (C.monthly_curtailment, C.MONTHLY_CURTAILMENT_SQL),
    (C.congestion_study, C.CONGESTION_STUDY_SQL),
    (C.congestion_first_dispatch, C.CONGESTION_FIRST_DISPATCH_SQL),
    (C.curtailment_recovery_monthly, C.CURTAILMENT_RECOVERY_MONTHLY_SQL),
    (Q.coverage_profile, Q.COVERAGE_PROFILE_SQL),
    (Q.late_delivery_report, Q.LATE_DELIVERY_REPORT_SQL),
    (Q.missing_hour_runs, Q.MISSING_HOUR_RUNS_SQL),
    (Q.wind_speed_distribution, Q.WIND_SPEED_DISTRIBUTION_SQL),
    (Q.zone_price_profile, Q.ZONE_PRICE_PROFILE_SQL),
    (Q.capacity_factor, Q.CAPACITY_FACTOR_SQL),
    (Q.order_revisions, Q.ORDER_REVISIONS_SQL),
    (Q.decision_heatmap, Q.DECISION_HEATMAP_SQL),
    (Q.wind_speed_export, Q.WIND_SPEED_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck001, job, sql):
    n = assert_same_rows(job(spark, sf001), duck001, sql)
    assert n > 0


def test_missing_runs_add_up_to_missing_hours(spark, sf001):
    runs = {r[0]: r[1] for r in Q.missing_hour_runs(spark, sf001).groupBy("site_id").sum("n_hours").collect()}
    assert runs == {r.site_id: r.missing_hours for r in Q.coverage_profile(spark, sf001).collect() if r.missing_hours}


@pytest.mark.parametrize("job,exact,key,marks", [
    (Q.approx_speed_quantiles, "SELECT site_id, list(wind_speed_ms ORDER BY wind_speed_ms) FROM mean_speed GROUP BY 1", ["site_id"], [0.1, 0.5, 0.9]),
    (Q.approx_price_quantiles, "SELECT zone_id, month(ts), list(price_eur_mwh ORDER BY price_eur_mwh) FROM prices GROUP BY 1, 2", ["zone_id", "month"], [0.05, 0.5, 0.95])])
def test_approximate_quantiles_are_near_their_ranks(spark, sf001, duck001, job, exact, key, marks):
    from gustline.plans.common import CLEAN_WIND_SQL, PRICES_SQL
    values = {row[:-1]: row[-1] for row in duck001.execute(f"WITH {CLEAN_WIND_SQL}, {PRICES_SQL} {exact}").fetchall()}
    rows = job(spark, sf001).collect()
    assert {tuple(r[k] for k in key) for r in rows} == set(values)
    for r in rows:
        ordered = values[tuple(r[k] for k in key)]
        assert r["n_hours"] == len(ordered)
        for mark, found in zip(marks, r[len(key) + 1:]):
            low, high = bisect.bisect_left(ordered, found - 1e-9), bisect.bisect_right(ordered, found + 1e-9)
            assert low / len(ordered) - 0.01 <= mark <= high / len(ordered) + 0.01


def test_approximate_counts_are_near_the_exact_ones(spark, sf001, duck001):
    exact = {r[0]: r[1:] for r in duck001.execute("SELECT site_id, count(DISTINCT (latitude, longitude)), count(DISTINCT valid_time) FROM wind_obs GROUP BY 1").fetchall()}
    rows = Q.approx_distinct_cells(spark, sf001).collect()
    assert len(rows) == len(exact)
    assert all(abs(found - want) <= max(1, 0.05 * want) for r in rows for found, want in zip(r[2:], exact[r.site_id]))


def test_period_quantiles_from_daily_summaries(spark, sf001, duck001, tmp_path):
    from gustline.operators import speed_summaries as S
    from gustline.plans.common import CLEAN_WIND_SQL, mean_speeds
    exact = {}
    for period in S.PERIODS:
        rows = duck001.execute(f"WITH {CLEAN_WIND_SQL} SELECT site_id, CAST(date_trunc('{period}', ts) AS DATE), list(wind_speed_ms ORDER BY wind_speed_ms) FROM mean_speed GROUP BY 1, 2")
        exact |= {(site, period, start): values for site, start, values in rows.fetchall()}
    found = Q.speed_quantiles_by_period(spark, sf001).collect()
    assert {tuple(r[:3]) for r in found} == set(exact)
    for r in found:
        values, error = exact[tuple(r[:3])], max(0.01, 1 / r.n_hours)
        assert r.n_hours == len(values) and r.p10_ms <= r.p50_ms <= r.p90_ms
        for mark, v in zip((0.1, 0.5, 0.9), r[4:]):
            assert bisect.bisect_left(values, v - 1e-9) / len(values) <= mark + error and bisect.bisect_right(values, v + 1e-9) / len(values) >= mark - error
    speeds, folder = mean_speeds(spark, sf001), str(tmp_path / "days")
    S.add_days(speeds.where("ts < '2024-02-10'"), folder)
    S.add_days(speeds, folder)
    S.add_days(speeds, folder)
    assert sorted(r[:4] for r in S.period_quantiles(S.stored_summaries(spark, folder)).collect()) == sorted(r[:4] for r in found)
