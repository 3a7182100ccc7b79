"""Day-ahead forecasts: better than repeating the day before, and blind to what is not known a day ahead."""

import datetime as dt
import math

from pyspark.sql import functions as F

from compare import close
from gustline.plans.common import hourly_facts, scenarios
from gustline.plans.forecast import day_ahead_forecast_study, day_ahead_forecasts, forecast_value_study
from gustline.sources.tables import read_table


def _error(rows, one, two):
    return math.sqrt(rows.agg(F.avg(F.pow(F.col(one) - F.col(two), F.lit(2)))).first()[0])


def test_forecasts_beat_the_day_before(spark, sf001, tmp_path):
    hourly = hourly_facts(spark, sf001)
    found = day_ahead_forecasts(hourly, read_table(spark, sf001, "farm_sites"), str(tmp_path / "run"))
    hours = sorted(r.ts for r in hourly.select("ts").distinct().collect())
    start = hours[-math.ceil(len(hours) / 4)]
    assert found.count() == hourly.where(F.col("ts") >= F.lit(start)).count()
    before = hourly.select("site_id", (F.col("ts") + F.expr("interval 24 hours")).alias("ts"), F.col("power_mw").alias("old_power"), F.col("price_eur_mwh").alias("old_price"))
    both = found.join(before, ["site_id", "ts"]).withColumn("old_share", F.col("old_power") / F.col("capacity_mw"))
    assert both.where("abs(old_share - power_share_day) > 1e-9 or abs(old_price - price_eur_mwh_day) > 1e-9").count() == 0
    assert _error(both, "power_share", "power_share_forecast") <= _error(both, "power_share", "old_share")
    assert _error(both, "price_eur_mwh", "price_eur_mwh_forecast") <= _error(both, "price_eur_mwh", "old_price")
    errors = spark.read.parquet(str(tmp_path / "run" / "errors"))
    assert errors.count() == found.select("site_id").distinct().count()
    study = day_ahead_forecast_study(spark, sf001)
    assert study.where("forecast_price_eur_mwh is null or forecast_power_mw is null or forecast_power_mw < 0").count() == 0


def test_later_hours_do_not_change_a_forecast(spark, tmp_path):
    start = dt.datetime(2024, 1, 1)
    rows = [(s, start + dt.timedelta(hours=h), 5.0 + 4 * math.sin(h / 7 + s), 50.0 + 20 * math.sin(h / 4)) for s in (1, 2) for h in range(960) if (s + h) % 41]
    hourly = spark.createDataFrame(rows, "site_id long, ts timestamp, power_mw double, price_eur_mwh double")
    sites = spark.createDataFrame([(1, 10.0), (2, 9.5)], "site_id long, capacity_mw double")
    hour = start + dt.timedelta(hours=800)
    known = F.col("ts") <= F.lit(hour - dt.timedelta(hours=24))
    changed = hourly.withColumn("power_mw", F.when(known, F.col("power_mw")).otherwise(1.0)).withColumn("price_eur_mwh", F.when(known, F.col("price_eur_mwh")).otherwise(-400.0))
    names = ["site_id", "power_share_forecast", "price_eur_mwh_forecast"]
    one, two = (sorted(tuple(r) for r in day_ahead_forecasts(h, sites, str(tmp_path / n)).where(F.col("ts") == F.lit(hour)).select(*names).collect()) for h, n in ((hourly, "one"), (changed, "two")))
    assert len(one) == 2 and one == two


def test_forecasts_without_any_history(spark, tmp_path):
    hourly = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 2.0, 3.0)], "site_id long, ts timestamp, power_mw double, price_eur_mwh double")
    sites = spark.createDataFrame([(1, 10.0)], "site_id long, capacity_mw double")
    assert [r.power_share_forecast for r in day_ahead_forecasts(hourly, sites, str(tmp_path / "one")).collect()] == [0.0]
    assert day_ahead_forecasts(hourly.limit(0), sites, str(tmp_path / "none")).count() == 0


def test_hindsight_is_the_most_that_decisions_earn(spark, sf001):
    found = forecast_value_study(spark, sf001).collect()
    terms = {r.scenario_id: r for r in scenarios(spark, sf001).collect()}
    tested = day_ahead_forecast_study(spark, sf001).select("site_id", "ts", "power_mw", "price_eur_mwh", "forecast_price_eur_mwh").collect()
    before = {(r.site_id, r.ts): r.price_eur_mwh for r in hourly_facts(spark, sf001).collect()}
    want = {}
    for r in tested:
        prices = (None, before.get((r.site_id, r.ts - dt.timedelta(days=1))), r.forecast_price_eur_mwh, r.price_eur_mwh)
        for s in terms.values():
            size = min(r.power_mw, s.electrolyzer_mw) if r.power_mw >= s.electrolyzer_mw * s.min_load_frac else 0.0
            worth = 1000 / s.kwh_per_kg * s.h2_price_eur_kg
            sums = want.setdefault((r.site_id, s.scenario_id), [0.0] * 4)
            for i, price in enumerate(prices):
                taken = size if price is not None and price < worth else 0.0
                sums[i] += (r.power_mw - taken) * r.price_eur_mwh + taken * worth
    assert len(found) == len(want)
    for r in found:
        assert all(close(a, b, abs_=1e-3) for a, b in zip(r[3:], want[r.site_id, r.scenario_id]))
        assert max(r[3:6]) <= r.hindsight_eur + 1e-3
