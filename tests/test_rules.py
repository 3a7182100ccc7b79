"""Worked examples and invariants of the hourly rules, on small rows built here."""

import datetime as dt

import pytest

from compare import close
from gustline.functions.calendar import seasonal_factor
from gustline.functions.physics import ramp_power
from gustline.operators import dispatch as D
from gustline.operators import finance as V
from gustline.operators import market as M
from gustline.operators.generation import with_curve_power
from gustline.plans.decisions import label_rows, stride_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

SCEN = ("scenario_id long, scenario_name string, h2_price_eur_kg double, var_om_eur_kg double, "
        "electrolyzer_mw double, min_load_frac double, kwh_per_kg double, capex_eur_kw double, "
        "opex_frac double, wacc double, lifetime_years int, strict_decision boolean, "
        "allow_grid_import boolean, tank_t double, initial_fill_frac double, demand_kg_h double, "
        "store_threshold_eur_mwh double, target_reliability double")


def scen(spark, sid=1, price=5.0, strict=False, imp=False, wacc=0.07, mw=50.0):
    return spark.createDataFrame([(sid, "s", price, 0.2, mw, 0.1, 52.2, 1800.0, 0.02, wacc, 20, strict, imp,
                                   50.0, 0.5, 700.0, 25.0, 0.95)], SCEN)


def hours(spark, rows, extra=""):
    t0 = dt.datetime(2024, 1, 1)
    data = [(1, t0 + dt.timedelta(hours=i), *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "site_id long, ts timestamp, power_mw double, price_eur_mwh double" + extra)


def test_ramp(spark):
    df = spark.createDataFrame([(v,) for v in (2.9, 3.0, 8.0, 13.0, 24.9, 25.0)], "v double")
    got = [r[0] for r in df.select(ramp_power("v", F.lit(210.0))).collect()]
    assert got == [0.0, 0.0, 105.0, 210.0, 210.0, 0.0]


def test_curve_interpolation(spark):
    kw = [0, 0, 22, 134, 302, 552, 906, 1370, 1950, 2586, 3071, 3266, 3298] + [3300] * 11 + [0]
    curve = spark.createDataFrame([(1, float(i + 1), float(p)) for i, p in enumerate(kw)][::-1],
                                  "curve_id long, wind_speed_ms double, power_kw double")
    sites = spark.createDataFrame([(1, 1, 51)], "site_id long, curve_id long, n_turbines int")
    speeds = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, i), v) for i, v in
                                    enumerate([0.5, 2.5, 7.5, 14.0, 24.5, 25.0, 26.0])],
                                   "site_id long, ts timestamp, wind_speed_ms double")
    got = [r.farm_mw for r in with_curve_power(speeds, sites, curve).orderBy("ts").collect()]
    for g, w in zip(got, [0, 0.561, 58.038, 168.3, 84.15, 0, 0]):
        assert close(g, w, abs_=1e-9)


def test_breakevens(spark):
    s = spark.createDataFrame([(1, 5.0, 0.2, 52.2), (2, 6.7, 0.2, 52.2)],
                              "scenario_id long, h2_price_eur_kg double, var_om_eur_kg double, kwh_per_kg double")
    got = {r.scenario_id: r for r in D.breakeven_prices(s).collect()}
    assert close(got[1].gross_breakeven_eur_mwh, 95.785441) and close(got[2].gross_breakeven_eur_mwh, 128.352490)
    assert close(got[1].net_breakeven_eur_mwh, 91.954023)


def test_price_dispatch_examples_and_invariants(spark):
    be = (1000 / 52.2) * 5.0
    rows = [(100.0, 20.0), (100.0, be), (4.9, -10.0), (5.0, -10.0), (0.0, -30.0), (80.0, 200.0)]
    got = D.price_dispatch(hours(spark, rows), scen(spark)).orderBy("ts").collect()
    assert close(got[0].grid_revenue_eur, 1000) and close(got[0].h2_kg, 957.854406)
    assert close(got[0].h2_revenue_eur, 4789.272031)
    assert got[1].h2_kg == 0 and close(got[1].grid_revenue_eur, 100 * be)
    assert close(got[2].grid_revenue_eur, -49) and got[2].h2_kg == 0
    assert close(got[3].grid_revenue_eur, 0, abs_=1e-12) and close(got[3].h2_kg, 95.785441)
    for r in got:
        sold = r.power_mw - r.electrolyzer_mw
        assert close(sold + r.electrolyzer_mw, r.power_mw)
        uplift = r.grid_revenue_eur + r.h2_revenue_eur - r.power_mw * r.price_eur_mwh
        assert uplift >= -1e-9


@pytest.mark.parametrize("kw,price,decision,expected", [
    ({}, 20.0, 1, 5597.701149), ({}, 20.0, 0, 2000.0),
    ({}, 93.0, 1, 9300.0), ({"strict": True}, 93.0, 1, 9247.701149),
])
def test_decision_dispatch_examples(spark, kw, price, decision, expected):
    h = hours(spark, [(100.0, price, decision)], ", store_decision int")
    r = D.decision_dispatch(h, scen(spark, **kw)).first()
    assert close(r.net_eur, expected)


def test_decision_dispatch_minimum_load_and_import(spark):
    h = hours(spark, [(4.0, 20.0, 1)], ", store_decision int")
    assert close(D.decision_dispatch(h, scen(spark)).first().net_eur, 80.0)
    assert close(D.decision_dispatch(h, scen(spark, imp=True)).first().net_eur, 367.816092)
    at_p = ((5.0 - 0.2) / 52.2) * 1000
    h2 = hours(spark, [(100.0, at_p, 1)], ", store_decision int")
    assert D.decision_dispatch(h2, scen(spark)).first().electrolyzer_mw == 50.0


def test_congestion_first_equals_price_dispatch_without_stress(spark):
    rows = [(100.0, 20.0), (30.0, 120.0), (4.0, 10.0), (60.0, -5.0)]
    h = hours(spark, rows).withColumn("actual_mw", F.col("power_mw")).withColumn("lost_mw", F.lit(0.0))
    c = {r.ts: r for r in D.congestion_first_dispatch(h, scen(spark)).collect()}
    p = D.price_dispatch(hours(spark, rows), scen(spark)).collect()
    for r in p:
        assert close(c[r.ts].h2_kg, r.h2_kg) and close(c[r.ts].grid_revenue_eur, r.grid_revenue_eur)


def test_labels_and_season(spark):
    h = hours(spark, [(1.0, 24.99), (1.0, 25.0)]).withColumnRenamed("power_mw", "farm_power_mw")
    assert [r.label for r in label_rows(h).orderBy("ts").collect()] == [1, 0]
    m = spark.createDataFrame([(i,) for i in range(1, 13)], "m int")
    assert [r[0] for r in m.select(seasonal_factor("m")).collect()] == \
        [1.2, 1.2, 0.9, 0.9, 0.9, 0.8, 0.8, 0.8, 1.0, 1.0, 1.0, 1.2]


def test_market_kpis(spark):
    h = hours(spark, [(100.0, 40.0), (0.0, 100.0), (50.0, -20.0), (0.0, -5.0)])
    b = M.baseline_revenue(h).first()
    assert b.revenue_eur == 3000.0
    c = M.capture_price(hours(spark, [(100.0, 40.0), (0.0, 100.0), (50.0, -20.0)])).first()
    assert close(c.capture_price_eur_mwh, 20) and close(c.cannibalization_eur_mwh, 20)
    n = M.negative_revenue_hours(h).first()
    assert n.n_hours == 1 and n.revenue_eur == -1000.0


def test_smoothing_and_stride(spark):
    h = hours(spark, [(0.0, p) for p in (10.0, 20.0, 60.0, 10.0)])
    frame = Window.partitionBy("site_id").orderBy("ts").rowsBetween(-1, 1)
    sm = [r[0] for r in h.select(F.when(F.count("price_eur_mwh").over(frame) == 3,
                                        F.avg("price_eur_mwh").over(frame))).orderBy(h.ts).collect()]
    assert sm == [None, 30.0, 30.0, None]
    t0 = dt.datetime(2024, 1, 1)
    big = spark.createDataFrame([(1, 1, t0 + dt.timedelta(hours=i)) for i in range(8784)],
                                "site_id long, scenario_id long, ts timestamp")
    assert stride_rows(big, ["site_id", "scenario_id"]).count() == 1098


def test_finance_examples(spark):
    s = scen(spark)
    costs = V.electrolyzer_costs(s).first()
    assert costs.capex_eur == 90_000_000 and close(costs.opex_eur, 1_800_000)
    assert close(costs.crf, 0.094392926) and close(costs.annualized_capex_eur, 8_495_363.32)
    up = spark.createDataFrame([(1, 1, 10_960_000.0, 6_000_000.0, 20_000_000.0)],
                               "site_id long, scenario_id long, uplift_eur double, h2_kg double, "
                               "opportunity_cost_eur double")
    assert close(V.simple_payback(up, s).first().payback_years, 8.211679)
    lc = V.levelized_cost(up, s).first()
    assert close(lc.lcoh_eur_kg, 5.049227) and close(lc.margin_eur_kg, -0.049227, rel=1e-5)
    flows = V.cash_flows(up, s)
    assert close(V.net_present_value(flows).first().npv_eur, 7_041_170.49)
    irr = V.internal_rate_of_return(flows).first().irr
    assert abs(irr - 0.079902) < 1e-6
    npv_at_irr = sum(r.cash_flow_eur / (1 + irr) ** r.year for r in flows.collect())
    assert abs(npv_at_irr) < 1e-3


def test_irr_without_root_and_zero_wacc(spark):
    s = scen(spark, wacc=0.0)
    assert close(V.electrolyzer_costs(s).first().crf, 1 / 20)
    up = spark.createDataFrame([(1, 1, 1_000_000.0), (2, 1, 0.0)], "site_id long, scenario_id long, uplift_eur double")
    got = {r.site_id: r.irr for r in V.internal_rate_of_return(V.cash_flows(up, s)).collect()}
    assert got[1] is None and got[2] is None
    zero = scen(spark, mw=0.0)
    up0 = spark.createDataFrame([(1, 1, 0.0)], "site_id long, scenario_id long, uplift_eur double")
    assert V.internal_rate_of_return(V.cash_flows(up0, zero)).first().irr is None


def test_curtailment_recovery_worked_example(spark):
    # (potential, deliverable, price): a congested cheap hour, an expensive hour without
    # curtailment, curtailment below the minimum load, and a negative output at a negative price.
    rows = [(100.0, 60.0, 50.0), (30.0, 30.0, 200.0), (10.0, 7.0, 120.0), (50.0, -5.0, -10.0)]
    t0 = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [(1, t0 + dt.timedelta(hours=i), p, a, p - a, pr) for i, (p, a, pr) in enumerate(rows)],
        "site_id long, ts timestamp, power_mw double, actual_mw double, lost_mw double, price_eur_mwh double")
    r = D.curtailment_recovery(df, scen(spark), ["site_id"]).collect()[0]
    h2_value = 1000.0 / 52.2 * 5.0
    assert r.hours == 4 and close(r.potential_mwh, 190.0) and close(r.lost_mwh, 98.0)
    # 40 MWh of hour 1 and 50 MWh (the electrolyzer size) of hour 4; hour 3 stays below 5 MW.
    assert close(r.recovered_mwh, 90.0) and close(r.recovered_pct, 100.0 * 90.0 / 98.0)
    assert close(r.recovered_h2_kg, 90.0 * 1000.0 / 52.2)
    # Hour 1: 40 curtailed + 10 drawn from the 60 deliverable; hour 4: 50 curtailed.
    assert close(r.congestion_first_uplift_eur, (50 * 50.0 + 50 * h2_value - 60 * 50.0) + 50 * h2_value)
    # Price-only runs only in hour 1 (50 of the 60 deliverable); hour 4 is below minimum load.
    assert close(r.price_only_uplift_eur, 10 * 50.0 + 50 * h2_value - 60 * 50.0)
    assert close(r.recovery_gain_eur, r.congestion_first_uplift_eur - r.price_only_uplift_eur)


def test_scenario_variants_vary_one_parameter(spark):
    from gustline.operators import scenarios as SV
    base = scen(spark, sid=3).unionByName(scen(spark, sid=7, price=6.7, mw=0.0))
    got = SV.scenario_variants(base).collect()
    per = 1 + len(SV.SENSITIVITY_PARAMETERS) * len(SV.SENSITIVITY_FACTORS)
    assert len(got) == 2 * per and len({r.scenario_id for r in got}) == 2 * per
    originals = {r.scenario_id: r for r in base.collect()}
    for r in got:
        o = originals[r.base_scenario_id]
        changed = [p for p in SV.SENSITIVITY_PARAMETERS if not close(r[p], o[p])]
        if r.parameter == "base":
            assert r.factor == 1.0 and r.value is None and changed == []
        else:
            # A zero-sized electrolyzer stays zero whatever the factor.
            assert changed == ([r.parameter] if o[r.parameter] != 0 else [])
            assert close(r[r.parameter], o[r.parameter] * r.factor) and close(r.value, r[r.parameter])
        assert r.wacc == o.wacc and r.kwh_per_kg == o.kwh_per_kg


@pytest.mark.parametrize("wacc", [0.07, 0.0])
def test_breakeven_capex_gives_zero_npv(spark, wacc):
    s = scen(spark, wacc=wacc)
    uplift = spark.createDataFrame([(1, 1, 9.0e6), (2, 1, -1.0e6)], "site_id long, scenario_id long, uplift_eur double")
    got = {r.site_id: r for r in V.breakeven_capex(uplift, s).collect()}
    for site, r in got.items():
        # Re-appraise the same farm with the break-even CAPEX per kW: its NPV is zero.
        at_breakeven = s.withColumn("capex_eur_kw", F.lit(r.breakeven_capex_eur_kw))
        flows = V.cash_flows(uplift.filter(F.col("site_id") == site), at_breakeven)
        npv = V.net_present_value(flows).collect()[0].npv_eur
        assert close(npv, 0.0, abs_=1e-3)
    assert got[1].breakeven_capex_eur > 0 > got[2].breakeven_capex_eur
    if wacc == 0.0:
        assert got[1].annuity_factor == 20.0


def test_rate_of_return_of_a_long_project(spark):
    from gustline.operators.finance import internal_rate_of_return
    rows = [(1, 1, y, -1000.0 if y == 0 else 100.0) for y in range(61)] + [(2, 1, y, -1000.0 if y == 0 else 10.0) for y in range(61)]
    flows = spark.createDataFrame(rows, "site_id long, scenario_id long, year int, cash_flow_eur double")
    for r in internal_rate_of_return(flows).collect():
        yearly = 100.0 if r.site_id == 1 else 10.0
        assert abs(sum(yearly / (1 + r.irr) ** y for y in range(1, 61)) - 1000.0) < 1e-4


def test_rate_of_return_exists_whenever_something_is_repaid(spark):
    from gustline.operators.finance import internal_rate_of_return
    cases = [(100.0, 0.00005, 1, -0.9999995), (100.0, 50.0, 1, -0.5), (1.0, 1e9, 1, 1e9 - 1), (100.0, 1e-6, 40, None), (90e6, 9.16e6, 20, 0.079902), (100.0, -1.0, 5, None)]
    rows = [(i, 1, y, -capex if y == 0 else net) for i, (capex, net, years, _) in enumerate(cases) for y in range(years + 1)]
    found = {r.site_id: r.irr for r in internal_rate_of_return(spark.createDataFrame(rows, "site_id long, scenario_id long, year int, cash_flow_eur double")).collect()}
    for i, (capex, net, years, rate) in enumerate(cases):
        if net < 0:
            assert found[i] is None
            continue
        assert abs(sum(net / capex / (1 + found[i]) ** y for y in range(1, years + 1)) - 1) < 1e-5
        assert rate is None or abs(found[i] - rate) < 1e-6 * max(1, rate)


def test_white_space_around_times_is_ignored(spark):
    from gustline.functions.timeparse import price_export_instant
    from gustline.sources.prices import classify_price_rows
    rows = [("\t2024-03-31T03:00+02:00 \t",), ("2024-03-31T03:00+02:00",)]
    got = spark.createDataFrame(rows, "t string").select(price_export_instant("t")).distinct().collect()
    assert len(got) == 1 and got[0][0] is not None
    blank = spark.createDataFrame([("\t", 1.0)], "date_text string, day_ahead_eur_mwh double")
    assert classify_price_rows(blank).first().reason == "units"


def test_hourly_table_keeps_wide_site_ids(spark, sf001):
    from gustline.plans.economics import build_hourly_table
    assert dict(build_hourly_table(spark, sf001).dtypes)["site_id"] == "bigint"


def test_redispatch_without_curtailment_column_fails(spark, sf001, tmp_path):
    import pytest
    from gustline.plans.congestion import ingest_redispatch
    log = spark.read.parquet(f"{sf001}/redispatch_log.parquet").drop("load_decrease", "load_decrease_mw")
    log.write.parquet(str(tmp_path / "redispatch_log.parquet"))
    with pytest.raises(ValueError, match="curtailment"):
        ingest_redispatch(spark, str(tmp_path))


def test_large_partition_is_written_by_several_tasks(spark, tmp_path):
    from gustline.sources.sinks import write_parquet
    from pyspark.sql import functions as F
    rows = spark.range(400_000).select(F.lit(1).alias("day"), F.sha2(F.col("id").cast("string"), 256).alias("value")).repartition(8)
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "4m")
    try:
        write_parquet(rows, str(tmp_path / "days"), partition_by=["day"])
    finally:
        spark.conf.set(key, before)
    assert len(list((tmp_path / "days" / "day=1").glob("*.parquet"))) > 2


def test_one_task_writes_a_top_folder_whole(spark, tmp_path):
    """A folder with many folders below is moved in one step when it comes from one task."""
    from gustline.sources.sinks import write_parquet
    rows = spark.range(0, 240).selectExpr("id % 4 AS site_id", "id % 12 AS month", "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_parquet(rows, str(tmp_path / "hours"), partition_by=["site_id", "month"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for site in range(4):
        files = list((tmp_path / "hours" / f"site_id={site}").glob("month=*/part-*.parquet"))
        assert len(files) == 3 and len({f.name[:10] for f in files}) == 1
