"""Decision table file: exact round trip, named missing columns, failure on bad text."""

import datetime as dt
import os
import tempfile

import pytest

from gustline.sources.decisions import decision_table, read_decision_table, write_decision_table


def _rows(spark):
    t0 = dt.datetime(2024, 10, 26, 22)
    data = [(1, t0 + dt.timedelta(hours=i), 10.0 * i + 0.123456789, -3.5 + i, i % 2) for i in range(6)]
    return spark.createDataFrame(data, "site_id long, ts timestamp, farm_power_mw double, "
                                       "price_eur_mwh double, label int")


def test_round_trip_is_exact(spark):
    rows = _rows(spark)
    path = write_decision_table(decision_table(rows), tempfile.mkdtemp(prefix="dec-") + "/t")
    back = read_decision_table(spark, path)
    got = sorted((r.site_id, r.ts, r.farm_power_MW, r.price_EUR_MWh, r.store_decision) for r in back.collect())
    want = sorted((r.site_id, r.ts, r.farm_power_mw, r.price_eur_mwh, r.label) for r in rows.collect())
    assert got == want


def _csv(text):
    folder = tempfile.mkdtemp(prefix="dec-")
    with open(os.path.join(folder, "part.csv"), "w") as f:
        f.write(text)
    return folder


def test_missing_columns_are_named(spark):
    folder = _csv("site_id,date,hour,farm_power_MW\n1,2024-01-01,3,5.0\n")
    with pytest.raises(ValueError, match="price_EUR_MWh.*store_decision"):
        read_decision_table(spark, folder)


def test_bad_text_fails(spark):
    # made-up table with a corrupted hour value
    folder = _csv("site_id,date,hour,farm_power_MW,price_EUR_MWh,store_decision\n1,2024-01-01,x3,5.0,20,1\n")
    with pytest.raises(Exception):
        read_decision_table(spark, folder).collect()
