"""CSV export readers: header layouts, units rows, junk rows and clock changes."""

import datetime as dt
import os
import tempfile

import pytest

from compare import close
from gustline.operators.congestion import grid_stress, redispatch_hourly
from gustline.sources.csv_exports import read_price_csv, read_redispatch_csv
from gustline.sources.export_folder import import_exports
from gustline.sources.prices import hourly_prices
from gustline.sources.redispatch import redispatch_rows


def _folder(files: dict) -> str:
    folder = tempfile.mkdtemp(prefix="exports-")
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    return folder


# Made-up redispatch exports: a units row, a junk row, an empty hour, the other
# header spelling with reordered and padded columns, and both clock changes.
REDISPATCH = {
    "redispatch_7_2024_01.csv": (
        "Date (GMT+1),DE (TenneT) Load decrease (current-induced)\n"
        ",Energy (MWh)\n"
        "2024-01-01T01:00+01:00,-100\n"
        "2024-01-01T01:15+01:00,-300\n"
        "not a date,-999\n"
        "2024-01-01T03:00+01:00,-400\n"),
    "redispatch_7_2024_03_mw.csv": (
        " DE (TenneT) Load decrease (current-induced) [MW] , Date (GMT+1) \n"
        "[MW],\n"
        "-50,2024-03-31T01:45+01:00\n"
        "-70,2024-03-31T03:00+02:00\n"
        "-20,2024-10-27T02:30+02:00\n"
        "-40,2024-10-27T02:30+01:00\n"),
}


def test_redispatch_files_bind_columns_by_name(spark):
    rows = redispatch_rows(read_redispatch_csv(spark, _folder(REDISPATCH)))
    got = sorted((r.ts, r.curtailment_mw, r.region_id) for r in rows.collect())
    assert [(t, v) for t, v, _ in got] == [
        (dt.datetime(2024, 1, 1, 0, 0), -100.0), (dt.datetime(2024, 1, 1, 0, 15), -300.0),
        (dt.datetime(2024, 1, 1, 2, 0), -400.0), (dt.datetime(2024, 3, 31, 0, 45), -50.0),
        (dt.datetime(2024, 3, 31, 1, 0), -70.0), (dt.datetime(2024, 10, 27, 0, 30), -20.0),
        (dt.datetime(2024, 10, 27, 1, 30), -40.0)]
    assert {r for _, _, r in got} == {7}


def test_resample_and_stress_worked_example(spark):
    files = {"redispatch_7_2024_01.csv": REDISPATCH["redispatch_7_2024_01.csv"]}
    hourly = redispatch_hourly(redispatch_rows(read_redispatch_csv(spark, _folder(files))))
    got = {r.ts: r for r in grid_stress(hourly).collect()}
    assert [got[dt.datetime(2024, 1, 1, h)].curtailment_mw for h in range(3)] == [-200.0, 0.0, -400.0]
    assert [got[dt.datetime(2024, 1, 1, h)].grid_stress for h in range(3)] == [0.5, 0.0, 1.0]


def test_redispatch_without_value_column_fails(spark):
    folder = _folder({"redispatch_1_x.csv": "Date (GMT+1),Something else\n2024-01-01T01:00+01:00,-1\n"})
    with pytest.raises(ValueError, match="curtailment"):
        read_redispatch_csv(spark, folder)


# Made-up price exports: a market file with a units row and a simple file whose
# price column is found by name; one row has no offset (UTC wall time).
PRICES = {
    "prices_3_2024_03.csv": (
        "Date (GMT+1),Intraday (DE),Day Ahead Auction (DE-LU)\n"
        ",EUR/MWh,EUR/MWh\n"
        "2024-03-31T01:00+01:00,60,50.5\n"
        "2024-03-31T03:00+02:00,61,-5\n"
        "Summe,,-999\n"),
    "prices_4_2024_03.csv": (
        "Date (GMT+1), Price_EUR/MW \n"
        "2024-03-31 00:00:00,25\n"
        "2024-03-31 01:00:00+01:00,24.99\n"),
}


def test_price_files(spark):
    folder = _folder({"prices_3_2024_03.csv": PRICES["prices_3_2024_03.csv"]})
    market = hourly_prices(read_price_csv(spark, folder, price_header="Day Ahead Auction (DE-LU)"))
    assert sorted((r.ts, r.price_eur_mwh) for r in market.collect()) == [
        (dt.datetime(2024, 3, 31, 0, 0), 50.5), (dt.datetime(2024, 3, 31, 1, 0), -5.0)]
    folder = _folder({"prices_4_2024_03.csv": PRICES["prices_4_2024_03.csv"]})
    simple = hourly_prices(read_price_csv(spark, folder)).collect()
    assert len(simple) == 1 and simple[0].n_rows == 2 and close(simple[0].price_eur_mwh, 24.995)
    assert simple[0].zone_id == 4


def test_price_file_without_price_column_fails(spark):
    folder = _folder({"prices_1_x.csv": "Date (GMT+1),Volume\n2024-01-01T01:00+01:00,3\n"})
    with pytest.raises(ValueError, match="price column"):
        read_price_csv(spark, folder)


def test_wide_files_and_files_without_header(spark, tmp_path):
    import pytest
    from gustline.sources.csv_exports import TIME_HEADER, read_price_csv
    names = [TIME_HEADER, *(f"column {i}" for i in range(80)), "Price (EUR/MWh)"]
    row = ["2024-01-01T00:00+01:00", *("0" for _ in range(80)), "12.5"]
    (tmp_path / "prices_4_wide.csv").write_text(",".join(names) + "\n" + ",".join(row) + "\n")
    got = read_price_csv(spark, str(tmp_path)).collect()
    assert [(r.zone_id, r.day_ahead_eur_mwh) for r in got] == [(4, 12.5)]
    (tmp_path / "prices_5_other.csv").write_text("Zeit,Price (EUR/MWh)\n2024-01-01T00:00+01:00,3\n")
    with pytest.raises(ValueError, match="prices_5_other"):
        read_price_csv(spark, str(tmp_path)).collect()


# Made-up exports: one file each of prices and redispatch in its own layout, an empty one and one without a time column.
MIXED = {
    "redispatch_7_2024_01.csv": REDISPATCH["redispatch_7_2024_03_mw.csv"],
    "prices_3_2024_01.csv": (
        'Load,"Day Ahead Price (EUR/MWh, DE)", Date (GMT+1) ,Intraday Price (EUR)\n'
        ",EUR,,EUR\n"
        "1,-5.5,2024-01-01T01:00+01:00,9\n"
        "1,7,2024-01-01 01:00:00,9\n"
        "1,7,2024-01-01 01:00:00,9\n"
        "1,,2024-01-01 02:00:00,9\n"),
    "notes.csv": "note\nfirst\nsecond\n",
    "empty_4_.csv": "",
}


def test_folder_of_mixed_exports_is_imported(spark, tmp_path):
    folder = _folder(MIXED)
    report = import_exports(spark, folder, str(tmp_path / "one"), strict=False)
    hour = lambda *at: dt.datetime(2024, *at)
    assert sorted(tuple(r) for r in report.collect()) == [
        ("price", 3, "prices_3_2024_01.csv", 5, 3, hour(1, 1, 0), hour(1, 1, 1), 8.5),
        ("redispatch", 7, "redispatch_7_2024_01.csv", 5, 4, hour(3, 31, 0, 45), hour(10, 27, 1, 30), -180.0),
        ("unknown", 0, "empty_4_.csv", 0, 0, None, None, None),
        ("unknown", 0, "notes.csv", 2, 0, None, None, None)]
    prices = spark.read.parquet(str(tmp_path / "one" / "prices"))
    assert sorted((r.zone_id, r.price_eur_mwh) for r in prices.collect()) == [(3, -5.5), (3, 7.0), (3, 7.0)]


def test_strict_import_names_text_and_file(spark, tmp_path):
    assert import_exports(spark, _folder(MIXED), str(tmp_path / "fine"), strict=True).count() == 4
    junk = {**MIXED, "redispatch_7_2024_02.csv": REDISPATCH["redispatch_7_2024_01.csv"]}
    with pytest.raises(ValueError, match="'not a date' in redispatch_7_2024_02.csv"):
        import_exports(spark, _folder(junk), str(tmp_path / "bad"), strict=True)


def test_empty_folder_gives_empty_typed_tables(spark, tmp_path):
    assert import_exports(spark, _folder({}), str(tmp_path / "none")).collect() == []
    assert spark.read.parquet(str(tmp_path / "none" / "prices")).columns == ["zone_id", "ts", "price_eur_mwh", "source_file"]
    assert read_price_csv(spark, _folder({})).dtypes[0] == ("zone_id", "bigint")
    assert hourly_prices(read_price_csv(spark, _folder({}))).count() == redispatch_rows(read_redispatch_csv(spark, _folder({}))).count() == 0
