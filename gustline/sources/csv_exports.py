"""Readers for the CSV files that market and grid operators export.

A folder of monthly files is read in one scan.  Files may order their columns
differently, pad header names with blanks, or spell a column in more than one
way, so columns are bound by name per file, never by position across files:
each file's header row is found by its content, the positions of the wanted
columns are taken from it (a small table, one row per file), and every data
row picks its values from those positions.  The units row under the header
and junk rows carry no parseable time and are dropped later by the parsers.

The result has the columns of the ``price_ticks`` or ``redispatch_log``
tables, so the same cleaning jobs apply to files and to tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.operators.dims import checked_broadcast

# Header of the time column in price and redispatch exports.
TIME_HEADER = "Date (GMT+1)"
# Header of the day-ahead price column in the market export.
DAY_AHEAD_HEADER = "Day Ahead Auction (DE-LU)"
# The two spellings of the redispatch curtailment column (MW, negative = curtailment).
CURTAILMENT_HEADERS = ("DE (TenneT) Load decrease (current-induced)",
                       "DE (TenneT) Load decrease (current-induced) [MW]")
# Substrings that together identify a price column when no header is named.
PRICE_HEADER_PARTS = ("Price", "EUR")


def _positional(spark: SparkSession, folder: str, file_glob: str) -> DataFrame:
    """Every row of every file as an array of trimmed fields, as wide as the widest line."""
    lines = spark.read.option("pathGlobFilter", file_glob).text(folder)
    width = lines.agg(F.max(F.size(F.split("value", ",")))).first()[0] or 1
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width)])
    raw = (spark.read.schema(schema).option("header", False).option("mode", "PERMISSIVE")
           .option("pathGlobFilter", file_glob).csv(folder))
    return raw.select(F.col("_metadata.file_path").alias("source_file"),
                      F.array(*[F.trim(F.col(f"c{i}")) for i in range(width)]).alias("fields"))


def _is_header(fields: str = "fields") -> F.Column:
    """True for a file's header row (array_contains is NULL when absent among NULLs)."""
    return F.coalesce(F.array_contains(fields, TIME_HEADER), F.lit(False))


def _headers(rows: DataFrame) -> DataFrame:
    """One header row per file: the row holding the time column's header.  Fails naming files that have none."""
    heads = rows.groupBy("source_file").agg(F.max(F.when(_is_header(), F.col("fields"))).alias("header"))
    lost = [r["source_file"] for r in heads.filter("header IS NULL").limit(5).collect()]
    if lost:
        raise ValueError(f"no column {TIME_HEADER!r} in {lost}")
    return heads


def _pick(position: str, cast: str | None = None) -> F.Column:
    """The field at a per-file position (NULL where the file lacks the column)."""
    text = f"CASE WHEN {position} > 0 THEN try_element_at(fields, CAST({position} AS INT)) END"
    return F.expr(f"try_cast({text} AS {cast})" if cast else text)


def _key_from_name(pattern: str) -> F.Column:
    found = F.regexp_extract(F.col("source_file"), pattern, 1)
    return F.when(found != "", found.cast("long"))


def read_redispatch_csv(spark: SparkSession, folder: str, region_id: int | None = None,
                        region_pattern: str = r"redispatch_(\d+)_", file_glob: str = "*.csv") -> DataFrame:
    """Redispatch exports under ``folder`` as rows of the ``redispatch_log`` table.

    The region is ``region_id`` or, if not given, the number the file name
    holds (``region_pattern``).  Fails if no file has either spelling of the
    curtailment column; a file missing it contributes rows without a value.
    An empty folder gives no rows.
    """
    rows = _positional(spark, folder, file_glob)
    pos = _headers(rows).select(
        "source_file",
        F.array_position("header", TIME_HEADER).alias("_t"),
        F.array_position("header", CURTAILMENT_HEADERS[0]).alias("_v1"),
        F.array_position("header", CURTAILMENT_HEADERS[1]).alias("_v2"))
    if pos.head(1) and not pos.filter((F.col("_v1") > 0) | (F.col("_v2") > 0)).head(1):
        raise ValueError(f"no file under {folder} has a curtailment column {list(CURTAILMENT_HEADERS)}")
    data = rows.filter(~_is_header()).join(checked_broadcast(pos), "source_file")
    region = F.lit(region_id).cast("long") if region_id is not None else _key_from_name(region_pattern)
    return data.select(region.alias("region_id"), _pick("_t").alias("date_text"),
                       _pick("_v1", "double").alias("load_decrease"),
                       _pick("_v2", "double").alias("load_decrease_mw"), "source_file")


def read_price_csv(spark: SparkSession, folder: str, zone_id: int | None = None,
                   price_header: str | None = None, zone_pattern: str = r"prices_(\d+)_",
                   file_glob: str = "*.csv") -> DataFrame:
    """Price exports under ``folder`` as rows of the ``price_ticks`` table.

    The price column is ``price_header`` if named, else the first header that
    contains both "Price" and "EUR" (case-sensitive).  Fails naming the headers
    seen if no file has a price column.  An empty folder gives no rows.
    """
    rows = _positional(spark, folder, file_glob)
    if price_header is not None:
        price_pos = F.array_position("header", price_header)
    else:
        a, b = PRICE_HEADER_PARTS
        price_pos = F.array_position(
            F.transform("header", lambda h: F.coalesce(h.contains(a) & h.contains(b), F.lit(False))),
            F.lit(True))
    heads = _headers(rows)
    pos = heads.select("source_file", F.array_position("header", TIME_HEADER).alias("_t"),
                       price_pos.alias("_p"))
    if pos.head(1) and not pos.filter(F.col("_p") > 0).head(1):
        seen = [h for r in heads.limit(3).collect() for h in r.header if h]
        raise ValueError(f"no price column under {folder}; headers seen include {seen}")
    data = rows.filter(~_is_header()).join(checked_broadcast(pos), "source_file")
    zone = F.lit(zone_id).cast("long") if zone_id is not None else _key_from_name(zone_pattern)
    return data.select(zone.alias("zone_id"), _pick("_t").alias("date_text"),
                       _pick("_p", "double").alias("day_ahead_eur_mwh"),
                       F.lit(None).cast("double").alias("intraday_eur_mwh"), "source_file")
