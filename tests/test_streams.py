"""Merge and streaming jobs: agreement with SQL, batch independence and restarts."""

import datetime as dt
import math
import os
import tempfile

import pytest
from gustline.sources.deliveries import append_deliveries, append_pending, current_wind
from gustline.sources.schemas import WIND_OBS
from gustline.sources.wind import latest_deliveries, usable_wind

T0 = dt.datetime(2024, 3, 1)


def _h(hours, minutes=0):
    return T0 + dt.timedelta(hours=hours, minutes=minutes)


# Made-up deliveries for the tests: revisions, exact copies, a tie on received_at,
# null and NaN components, and a delivery far past the lateness limit.
FEED = [
    [(1, _h(0), 55.0, 7.0, 3.0, 4.0, _h(2)), (1, _h(0), 55.0, 7.25, 6.0, 8.0, _h(2)),
     (1, _h(1), 55.0, 7.0, None, 4.0, _h(3)), (2, _h(0), 54.0, 8.0, 10.0, 0.0, _h(1))],
    [(1, _h(0), 55.0, 7.0, 5.0, 12.0, _h(30)), (1, _h(0), 55.0, 7.0, 5.0, 12.0, _h(30)),
     (2, _h(0), 54.0, 8.0, 11.0, float("nan"), _h(31)), (1, _h(1), 55.0, 7.0, 1.0, 1.0, _h(31)),
     (1, _h(1), 55.0, 7.0, 2.0, 1.0, _h(31))],
    [(1, _h(0), 55.0, 7.25, 20.0, 0.0, _h(90)), (2, _h(100), 54.0, 8.0, 8.0, 6.0, _h(101)),
     (1, _h(120), 55.0, 7.0, 9.0, 0.0, _h(121))],
]


def _write_feed(spark, parts):
    folder = tempfile.mkdtemp(prefix="feed-")
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, WIND_OBS).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    flat = os.path.join(folder, "flat")
    os.makedirs(flat)
    for i in range(len(parts)):
        src = os.path.join(folder, f"part{i}")
        name = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        os.link(os.path.join(src, name), os.path.join(flat, f"w{i}.parquet"))
    return flat


def _rows(df):
    out = set()
    for r in df.collect():
        out.add(tuple(None if isinstance(v, float) and math.isnan(v) else
                      (round(v, 9) if isinstance(v, float) else v) for v in r))
    return out


def _expected(spark, parts):
    allrows = spark.createDataFrame([r for p in parts for r in p], WIND_OBS)
    return latest_deliveries(usable_wind(allrows))


def test_merge_any_batches_matches_whole_input(spark):
    want = _rows(_expected(spark, FEED).select("site_id", "valid_time", "latitude", "longitude",
                                                "u100", "v100", "received_at"))
    for order in ([0, 1, 2], [2, 0, 1]):
        t = tempfile.mkdtemp(prefix="tbl-")
        for b in [*order, 1]:
            append_deliveries(spark.createDataFrame(FEED[b], WIND_OBS), t)
        got = _rows(current_wind(spark, t).select("site_id", "valid_time", "latitude", "longitude", "u100", "v100",
                                    "received_at"))
        assert got == want


def test_recorded_batches_are_appended_once(spark):
    folder, feed = tempfile.mkdtemp(prefix="tbl-"), spark.createDataFrame([r for rows in FEED for r in rows], WIND_OBS)
    assert current_wind(spark, folder).count() == 0
    early = append_pending(feed.where("received_at < timestamp '2024-03-03'"), folder, 1)
    late = append_pending(feed, folder, 1)
    assert early and late and not set(early) & set(late)
    assert append_pending(feed, folder, 1) == []
    assert _rows(current_wind(spark, folder)) == _rows(_expected(spark, FEED))
