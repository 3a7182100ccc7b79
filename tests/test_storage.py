"""Tank ledger: worked example, block-size independence and agreement with SQL."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import close
from gustline.operators import storage as S


def _flows(spark, inflows, key=(1, 1)):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(key[0], key[1], t0 + dt.timedelta(hours=i), float(x)) for i, x in enumerate(inflows)]
    return spark.createDataFrame(rows, "site_id long, scenario_id long, ts timestamp, inflow_kg double")


def _params(spark):
    return spark.createDataFrame([(1, 1000.0, 700.0, 500.0)],
                                 "scenario_id long, cap_kg double, demand_kg_h double, start_kg double")


def test_tank_sizes_are_not_shuffled_one_by_one(spark):
    """A sweep over many sizes moves one row per block, not one per block and size."""
    sweep = S.unmet_by_capacity(_flows(spark, [0, 900, 2000]), _params(spark), [10.0, 20.0, 30.0],
                                ["site_id", "scenario_id"], ["scenario_id"])
    dealt = [x for x in sweep._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in x]
    assert dealt and not [x for x in dealt if "capacity_t" in x]


def test_sweep_deals_hours_once(spark):
    """Openings and totals of all sizes need no shuffle beyond the one that puts hours in order."""
    sweep = S.unmet_by_capacity(_flows(spark, [0, 900, 2000]), _params(spark), [10.0, 20.0], ["site_id", "scenario_id"], ["scenario_id"])
    assert sweep._jdf.queryExecution().executedPlan().toString().count("hashpartitioning") == 1


@pytest.mark.parametrize("block_hours", [1, 2, 24])
def test_worked_example(spark, block_hours):
    led = S.bounded_ledger(_flows(spark, [0, 900, 2000, 700, 0, 0]), _params(spark),
                           ["site_id", "scenario_id"], ["scenario_id"], block_hours=block_hours)
    got = sorted(led.collect(), key=lambda r: r.ts)
    assert [r.storage_level_kg for r in got] == [0, 200, 1000, 1000, 300, 0]
    assert [r.unmet_demand_kg for r in got] == [200, 0, 0, 0, 0, 400]
    assert [r.overflow_kg for r in got] == [0, 0, 500, 0, 0, 0]
    rel = S.reliability(led, ["site_id", "scenario_id"], _params(spark), ["scenario_id"]).first()
    assert close(rel.reliability_pct, 85.714286, rel=1e-6)
    assert close(rel.reliability_8760_pct, 99.990215, rel=1e-6)


def test_levels_go_on_from_batch_to_batch(spark):
    """Two tanks whose rows alternate, in batches that end within a day."""
    rows = _flows(spark, [0, 900, 2000, 700, 0, 0]).withColumn("hour_number", F.row_number().over(Window.orderBy("ts")))
    rows = rows.drop("scenario_id").crossJoin(spark.createDataFrame([(1,), (2,)], "scenario_id long"))
    params = _params(spark).union(spark.createDataFrame([(2, 1000.0, 0.0, 0.0)], "a long, b double, c double, d double"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        led = S.ledger_in_order(rows, params, ["site_id", "scenario_id"], ["scenario_id"], ["site_id"]).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    levels = {k: [r.storage_level_kg for r in sorted(led, key=lambda r: r.ts) if r.scenario_id == k] for k in (1, 2)}
    assert levels == {1: [0, 200, 1000, 1000, 300, 0], 2: [0, 900, 1000, 1000, 1000, 1000]}


def test_block_size_does_not_change_levels(spark):
    import random
    rnd = random.Random(7)
    inflows = [rnd.choice([0.0, 0.0, 300.0, 900.0, 2500.0]) for _ in range(200)]
    base = {r.ts: r for r in S.bounded_ledger(_flows(spark, inflows), _params(spark),
                                              ["site_id", "scenario_id"], ["scenario_id"], 1).collect()}
    for bh in (5, 24, 168):
        for r in S.bounded_ledger(_flows(spark, inflows), _params(spark),
                                  ["site_id", "scenario_id"], ["scenario_id"], bh).collect():
            b = base[r.ts]
            assert close(r.storage_level_kg, b.storage_level_kg, abs_=1e-6)
            assert close(r.unmet_demand_kg, b.unmet_demand_kg, abs_=1e-6)


@pytest.mark.parametrize("block_hours", [1, 7, 24, 168])
def test_sweep_matches_step_by_step_walk(spark, block_hours):
    import random
    rnd = random.Random(11)
    t0 = dt.datetime(2024, 1, 1)
    series = {
        (1, 1): [rnd.choice([0.0, 0.0, 350.0, 900.0, 2400.0, 30000.0]) for _ in range(500)],
        (2, 1): [rnd.choice([0.0, 700.0, 1400.0]) for _ in range(300)],
        (3, 1): [5000.0],
    }
    rows = []
    for (site, sc), xs in series.items():
        # Site 2 skips a day of hours: the walk runs over the rows present, in time order.
        hours = [i if site != 2 or i < 100 else i + 24 for i in range(len(xs))]
        rows += [(site, sc, t0 + dt.timedelta(hours=h), x) for h, x in zip(hours, xs)]
    flows = spark.createDataFrame(rows, "site_id long, scenario_id long, ts timestamp, inflow_kg double")
    demand = spark.createDataFrame([(1, 700.0)], "scenario_id long, demand_kg_h double")
    caps = [0.0, 0.5, 10.0, 40.0]
    got = {(r.site_id, r.capacity_t): r for r in S.unmet_by_capacity(
        flows, demand, caps, ["site_id", "scenario_id"], ["scenario_id"], block_hours).collect()}
    assert len(got) == len(series) * len(caps)
    for (site, _), xs in series.items():
        for c in caps:
            cap = c * 1000.0
            level, unmet = cap / 2.0, 0.0
            for x in xs:
                n = level + x - 700.0
                unmet += max(-n, 0.0)
                level = min(max(n, 0.0), cap)
            r = got[(site, c)]
            assert r.hours == len(xs) and close(r.unmet_kg, unmet, abs_=1e-6)


def test_ledger_matches_step_by_step_walk_on_random_flows(spark):
    import random
    rnd = random.Random(5)
    t0 = dt.datetime(2024, 1, 1)
    cases = []
    for key in range(1, 7):
        n = rnd.choice([1, 2, 23, 24, 25, 200])
        cap = rnd.choice([0.0, 500.0, 1000.0, 20000.0])
        start = rnd.choice([0.0, cap / 2.0, cap])
        flows = [rnd.choice([0.0, 0.0, 100.0, 699.0, 700.0, 1500.0, 50000.0]) for _ in range(n)]
        cases.append((key, cap, start, flows))
    rows = [(k, k, t0 + dt.timedelta(hours=3 * i), x) for k, _, _, xs in cases for i, x in enumerate(xs)]
    flows_df = spark.createDataFrame(rows, "site_id long, scenario_id long, ts timestamp, inflow_kg double")
    params = spark.createDataFrame([(k, cap, 700.0, start) for k, cap, start, _ in cases],
                                   "scenario_id long, cap_kg double, demand_kg_h double, start_kg double")
    for bh in (1, 24, 72):
        got = {}
        for r in S.bounded_ledger(flows_df, params, ["site_id", "scenario_id"], ["scenario_id"], bh).collect():
            got.setdefault(r.site_id, []).append(r)
        for k, cap, start, xs in cases:
            led = sorted(got[k], key=lambda r: r.ts)
            assert len(led) == len(xs)
            level = start
            for r, x in zip(led, xs):
                net = level + x - 700.0
                level = min(max(net, 0.0), cap)
                assert close(r.storage_level_kg, level, abs_=1e-6)
                assert close(r.unmet_demand_kg, max(-net, 0.0), abs_=1e-6)
                assert close(r.overflow_kg, max(net - cap, 0.0), abs_=1e-6)
