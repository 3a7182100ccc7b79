"""Turbine standstills: shares of hours by hand, and the whole job against SQL."""

import datetime as dt

from compare import assert_same_rows
from gustline.operators.outages import standstills, with_turbines_down
from gustline.plans import availability as A


def test_shares_of_hours(spark):
    def at(hour, minute=0):
        return dt.datetime(2024, 1, 1, hour, minute)

    sites = spark.createDataFrame([(1, 2), (2, 1)], "site_id long, n_turbines int")
    outages = spark.createDataFrame([
        (1, 1, at(0, 30), at(2, 15)),   # half an hour, an hour, a quarter
        (1, 1, at(0, 45), at(1, 30)),   # within the one above
        (1, 1, at(2, 0), at(2, 30)),    # adds a quarter
        (1, 2, at(3, 15), None),        # stands to the end
        (1, 2, at(5, 0), at(5, 30)),    # within the open one
        (1, 3, at(0, 0), at(6, 0)),     # no such turbine
        (1, 1, at(5, 0), at(4, 0)),     # ends before it starts
        (3, 1, at(0, 0), None),         # no such farm
    ], "site_id long, turbine_no int, start_at timestamp, end_at timestamp")
    hours = spark.createDataFrame([(s, at(h)) for s in (1, 2) for h in range(6)], "site_id long, ts timestamp")
    found = with_turbines_down(hours, standstills(outages, sites)).orderBy("site_id", "ts").collect()
    assert [r.turbines_down for r in found] == [0.5, 1.0, 0.5, 0.75, 1.0, 1.0] + [0.0] * 6


def test_outage_losses_match_sql(spark, sf001, duck001):
    found = A.outage_loss_study(spark, sf001)
    assert assert_same_rows(found, duck001, A.OUTAGE_LOSS_SQL) > 0
    assert found.where("NOT (0 <= lost_mwh AND lost_mwh <= potential_mwh)").count() == 0
    assert found.where("lost_mwh > 0").count() > 0
