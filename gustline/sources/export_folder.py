"""Import of a folder of exported price and redispatch files with differing headers.

A catalogue holds one row per file: what the file is, by its headers, and where its time and value columns stand.  All
files are then read in one scan, and every row picks its fields by the positions of its own file.  Files without rows
or without a usable header stay in the catalogue, so the report accounts for every file of the folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.dims import checked_broadcast
from gustline.sources.csv_exports import CURTAILMENT_HEADERS, PRICE_HEADER_PARTS, TIME_HEADER
from gustline.sources.prices import classify_price_rows
from gustline.sources.redispatch import parse_redispatch
from gustline.sources.sinks import write_parquet

PRICE, REDISPATCH, UNKNOWN = "price", "redispatch", "unknown"
#: Commas that separate fields: those with an even number of quotation marks behind them.
FIELD_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
#: The owner (zone or region) and the name of a file, taken from its path.
OWNER_PATTERN = r"_(\d+)_[^/]*$"
NAME_PATTERN = r"([^/]+)$"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", True).text(folder)


def _header_fields(line: Column) -> Column:
    """Header names of a line without quotation marks and surrounding white space."""
    return F.transform(F.split(line, FIELD_COMMA), lambda h: F.trim(F.regexp_replace(h, r'^\s*"|"\s*$|^\s+|\s+$|\uFEFF', "")))


def file_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """``path, kind, time_at, value_at`` of every file under ``folder``; positions count from 1, 0 if there is none.

    The header is the line that holds the time column's name.  A curtailment column makes a file a redispatch export;
    else the first column whose name contains "Price" and "EUR" makes it a price export.
    """
    lines = _lines(spark, folder).select(F.input_file_name().alias("path"), "value")
    heads = lines.filter(F.col("value").contains(TIME_HEADER)).select("path", _header_fields(F.col("value")).alias("header"))
    heads = heads.filter(F.array_contains("header", TIME_HEADER)).groupBy("path").agg(F.max("header").alias("header"))
    curtailment = [F.array_position("header", name) for name in CURTAILMENT_HEADERS]
    price = F.array_position(F.transform("header", lambda h: h.contains(PRICE_HEADER_PARTS[0]) & h.contains(PRICE_HEADER_PARTS[1])), F.lit(True))
    found = heads.select("path", F.array_position("header", TIME_HEADER).alias("time_at"),
                         F.coalesce(*(F.nullif(at, F.lit(0)) for at in curtailment)).alias("_curtailed"), F.nullif(price, F.lit(0)).alias("_priced"))
    files = spark.createDataFrame([(path,) for path in _lines(spark, folder).inputFiles()], "path string")
    kind = F.when(F.col("_curtailed").isNotNull(), REDISPATCH).when(F.col("_priced").isNotNull(), PRICE).otherwise(UNKNOWN)
    return files.join(found, "path", "left").select(
        "path", kind.alias("kind"), F.coalesce("time_at", F.lit(0)).cast("int").alias("time_at"),
        F.coalesce("_curtailed", "_priced", F.lit(0)).cast("int").alias("value_at"))


def export_rows(spark: SparkSession, folder: str, catalogue: DataFrame, owner_pattern: str = OWNER_PATTERN,
                name_pattern: str = NAME_PATTERN) -> DataFrame:
    """``kind, owner_id, source_file, date_text, value`` of all rows under ``folder`` but the headers.

    Only the columns up to the last one that any file needs are parsed.
    """
    width = catalogue.agg(F.max(F.greatest("time_at", "value_at"))).first()[0] or 1
    schema = ", ".join(f"c{i} string" for i in range(1, width + 1))
    reader = spark.read.schema(schema).options(recursiveFileLookup=True, ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=True)
    fields = (reader.csv(folder)
              .select(F.input_file_name().alias("path"), F.array(*(f"c{i}" for i in range(1, width + 1))).alias("fields")))
    rows = fields.join(checked_broadcast(catalogue), "path")
    date_text = F.when(F.col("time_at") > 0, F.trim(F.get("fields", F.col("time_at") - 1)))
    value = F.when(F.col("value_at") > 0, F.trim(F.get("fields", F.col("value_at") - 1)).try_cast("double"))
    header = F.coalesce(F.regexp_replace(date_text, r"^\s+|\s+$|\uFEFF", "") == TIME_HEADER, F.lit(False))
    return (rows.filter(~header)
            .select("kind", *file_key(owner_pattern, name_pattern), date_text.alias("date_text"), value.alias("value")))


def file_key(owner_pattern: str, name_pattern: str) -> list[Column]:
    """``owner_id`` (0 in unknown files and where the path names none) and ``source_file`` from a file's path."""
    owner = F.regexp_extract("path", owner_pattern, 1).try_cast("long")
    return [F.when(F.col("kind") == UNKNOWN, 0).otherwise(F.coalesce(owner, F.lit(0))).cast("long").alias("owner_id"),
            F.regexp_extract("path", name_pattern, 1).alias("source_file")]


def _fail_on_bad_times(rows: DataFrame) -> None:
    """Raise ``ValueError`` naming the first time texts that do not parse, and their files."""
    bad = rows.filter("reason = 'bad_time' AND trim(date_text) != ''").select("date_text", "source_file").limit(5).collect()
    if bad:
        raise ValueError("unparseable time text: " + ", ".join(f"{r['date_text']!r} in {r['source_file']}" for r in bad))


def import_exports(spark: SparkSession, folder: str, target: str, strict: bool = False, owner_pattern: str = OWNER_PATTERN,
                   name_pattern: str = NAME_PATTERN) -> DataFrame:
    """Write the typed tables ``prices``, ``redispatch`` and ``report`` below ``target`` and return the report.

    ``prices`` holds zone_id, ts, price_eur_mwh and source_file, ``redispatch`` region_id, ts, curtailment_mw and
    source_file: the rows that the ingest jobs keep, repeats included.  The report has one row per file: rows below the
    header (in an unknown file, its first row), kept rows, their first and last instant and the sum of their values.  An
    empty folder gives empty tables.  Files of one owner and name are reported as one.  With
    ``strict``, time text that does not parse is an error; units rows have none.
    """
    catalogue = file_catalogue(spark, folder)
    write_parquet(catalogue, f"{target}/catalogue")
    catalogue = spark.read.schema(catalogue.schema).parquet(f"{target}/catalogue")
    data = export_rows(spark, folder, catalogue, owner_pattern, name_pattern)
    prices = classify_price_rows(data.filter(F.col("kind") == PRICE).withColumnRenamed("value", "day_ahead_eur_mwh"))
    curtailed = parse_redispatch(data.filter(F.col("kind") == REDISPATCH).withColumnRenamed("value", "load_decrease"))
    if strict:
        _fail_on_bad_times(prices.select("date_text", "source_file", "reason").union(curtailed.select("date_text", "source_file", "reason")))
    kept = F.col("reason").isNull()
    write_parquet(prices.filter(kept).select(F.col("owner_id").alias("zone_id"), "ts", F.col("day_ahead_eur_mwh").alias("price_eur_mwh"), "source_file"), f"{target}/prices")
    write_parquet(curtailed.filter(kept).select(F.col("owner_id").alias("region_id"), "ts", "curtailment_mw", "source_file"), f"{target}/redispatch")

    def table(name: str, owner: str, value: str) -> DataFrame:
        schema = f"{owner} long, ts timestamp, {value} double, source_file string"
        return spark.read.schema(schema).parquet(f"{target}/{name}").toDF("owner_id", "ts", "value", "source_file")

    key = ["kind", "owner_id", "source_file"]
    values = (table("prices", "zone_id", "price_eur_mwh").withColumn("kind", F.lit(PRICE))
              .unionByName(table("redispatch", "region_id", "curtailment_mw").withColumn("kind", F.lit(REDISPATCH))))
    totals = values.groupBy(*key).agg(F.count(F.lit(1)).alias("n_kept"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.sum("value").alias("value_sum"))
    counts = data.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
    counts = counts.withColumn("n_rows", F.when(F.col("kind") == UNKNOWN, F.col("n_rows") - 1).otherwise(F.col("n_rows")))
    report = (catalogue.select("kind", *file_key(owner_pattern, name_pattern)).distinct().join(counts, key, "left").join(totals, key, "left")
              .select(*key, F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("n_kept", F.lit(0)).alias("n_kept"), "first_ts", "last_ts", "value_sum"))
    write_parquet(report, f"{target}/report")
    return spark.read.schema(report.schema).parquet(f"{target}/report")
