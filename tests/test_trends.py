"""Trend fits agree with NumPy least squares and with SQL for straight lines."""

import numpy as np
import pytest

from compare import assert_same_rows, close
from gustline.operators.trends import fit_metrics, poly_fit
from gustline.plans import trends as TR


def test_worked_example_line_and_cubic(spark):
    pts = spark.createDataFrame([(1, float(x), float(x ** 3)) for x in range(1, 5)],
                                "site_id long, x double, y double")
    lin = {r.x: r.f for r in poly_fit(pts, ["site_id"], "x", "y", 1, name="f").collect()}
    for x in range(1, 5):
        assert close(lin[x], 20.8 * x - 27, abs_=1e-9)
    m = fit_metrics(poly_fit(pts, ["site_id"], "x", "y", 1, name="f"), ["site_id"], "y", "f").first()
    assert close(m.r2, 0.905105, rel=1e-5) and close(m.rmse, 7.529940, rel=1e-6) and close(m.mae, 7.5)
    cub = poly_fit(pts, ["site_id"], "x", "y", 3, name="f").collect()
    assert all(close(r.f, r.y, abs_=1e-8) for r in cub)
    mc = fit_metrics(poly_fit(pts, ["site_id"], "x", "y", 3, name="f"), ["site_id"], "y", "f").first()
    assert close(mc.r2, 1.0) and mc.rmse < 1e-8


def test_degree_capped_by_points_and_constant_series(spark):
    pts = spark.createDataFrame([(1, 1.0, 5.0), (1, 2.0, 9.0), (2, 3.0, 4.0), (3, 1.0, 2.0), (3, 2.0, 2.0)],
                                "site_id long, x double, y double")
    rows = {(r.site_id, r.x): r for r in poly_fit(pts, ["site_id"], "x", "y", 3, name="f").collect()}
    assert rows[(1, 1.0)].degree == 1 and close(rows[(1, 2.0)].f, 9.0)
    assert rows[(2, 3.0)].degree == 0 and close(rows[(2, 3.0)].f, 4.0)
    m = {r.site_id: r for r in fit_metrics(poly_fit(pts, ["site_id"], "x", "y", 3, name="f"),
                                           ["site_id"], "y", "f").collect()}
    assert m[3].r2 == 1.0


def test_fits_match_numpy_on_real_days(spark, sf001):
    d = TR.daily_energy(spark, sf001).toPandas()
    got = TR.daily_poly_trend(spark, sf001).toPandas()
    for site, g in d.groupby("site_id"):
        deg = min(3, g.day_index.nunique() - 1)
        coef = np.polyfit(g.day_index.astype(float), g.energy_mwh, deg)
        want = dict(zip(g.day, np.polyval(coef, g.day_index.astype(float))))
        mine = got[got.site_id == site]
        assert len(mine) == len(g)
        for day, f in zip(mine.day, mine.fitted_mwh):
            assert abs(f - want[day]) <= 1e-6 * max(1.0, abs(want[day]))


def test_hourly_trend_equals_fit_over_hours(spark, sf001):
    h = TR.hourly_trends(spark, sf001).toPandas()
    h["month"] = h.ts.dt.month
    for site, g in list(h.groupby("site_id"))[:4]:
        deg = min(3, g.month.nunique() - 1)
        coef = np.polyfit(g.month.astype(float), g.farm_mw, deg)
        assert np.allclose(g.cubic_fit_mw, np.polyval(coef, g.month.astype(float)), rtol=1e-6, atol=1e-6)
        coef1 = np.polyfit(g.month.astype(float), g.farm_mw, min(1, deg))
        assert np.allclose(g.linear_fit_mw, np.polyval(coef1, g.month.astype(float)), rtol=1e-6, atol=1e-6)


def test_monthly_line_matches_sql(spark, sf001, duck001):
    assert assert_same_rows(TR.monthly_linear_trend(spark, sf001), duck001, TR.MONTHLY_LINEAR_TREND_SQL) > 0


def test_production_trend_study(spark, sf001):
    rows = TR.production_trend_study(spark, sf001).collect()
    assert {r.model for r in rows} == {"linear", "cubic"}
    for r in rows:
        assert r.r2 <= 1.0 + 1e-9 and r.rmse >= 0 and r.mae >= 0
