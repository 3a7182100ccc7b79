"""Parsing of grid-operator redispatch logs.

Files spell the curtailment column in two ways; the value is taken from
whichever is filled.  Values are MW, negative for curtailment, and keep their
sign and unit.  Units rows and junk rows carry no parseable time and drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.timeparse import redispatch_instant

#: Header spellings of the curtailment column, in order of preference.
VALUE_COLUMNS = ("load_decrease", "load_decrease_mw")


def curtailment_value(df: DataFrame) -> F.Column:
    """The curtailment value from the spellings present; fails if none is."""
    present = [c for c in VALUE_COLUMNS if c in df.columns]
    if not present:
        raise ValueError(
            f"redispatch input has none of the curtailment columns {list(VALUE_COLUMNS)}; "
            f"columns are {df.columns}")
    return F.coalesce(*[F.col(c).cast("double") for c in present])


def parse_redispatch(log: DataFrame) -> DataFrame:
    """Add ``ts`` and ``curtailment_mw`` and a drop ``reason`` (NULL for kept rows)."""
    ts = redispatch_instant("date_text")
    value = curtailment_value(log)
    reason = (F.when(ts.isNull(), F.lit("bad_time"))
              .when(value.isNull(), F.lit("no_value")))
    return log.withColumn("ts", ts).withColumn("curtailment_mw", value).withColumn("reason", reason)


def redispatch_rows(log: DataFrame) -> DataFrame:
    """Kept rows: ``region_id, ts, curtailment_mw, source_file``; repeats stay."""
    return (parse_redispatch(log).filter(F.col("reason").isNull())
            .select("region_id", "ts", "curtailment_mw", "source_file"))
