"""Parsing of the text timestamps found in exported CSV files.

Exports carry local wall time with an explicit UTC offset; a few rows carry no
offset and are UTC wall time.  Parsing is strict: text must match one of the
accepted layouts exactly, or the result is NULL and the row is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts of price exports, as regular expressions.
PRICE_T_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}[+-]\d{2}:\d{2}$"
PRICE_SPACE_OFFSET = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"
PRICE_SPACE_UTC = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# Redispatch exports: 'T' or a blank between date and time, seconds optional,
# offset required.
REDISPATCH_FORM = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2})?[+-]\d{2}:\d{2}$"


def stripped(text: Column | str) -> Column:
    """The text without white space of any kind at its ends."""
    return F.regexp_replace(F.col(text) if isinstance(text, str) else text, r"(?U)^\s+|\s+$", "")


def _ts(text: Column, pattern: str) -> Column:
    return F.try_to_timestamp(text, F.lit(pattern))


def price_export_instant(date_text: Column | str) -> Column:
    """UTC instant of a price-export time text, NULL when it does not parse."""
    t = stripped(date_text)
    return (F.when(t.rlike(PRICE_T_OFFSET), _ts(t, "yyyy-MM-dd'T'HH:mmXXX"))
            .when(t.rlike(PRICE_SPACE_OFFSET), _ts(t, "yyyy-MM-dd HH:mm:ssXXX"))
            .when(t.rlike(PRICE_SPACE_UTC),
                  _ts(F.concat(t, F.lit("+00:00")), "yyyy-MM-dd HH:mm:ssXXX")))


def redispatch_instant(date_text: Column | str) -> Column:
    """UTC instant of a redispatch time text, NULL when it does not parse."""
    t = stripped(date_text)
    norm = F.regexp_replace(t, " ", "T")
    return (F.when(t.rlike(REDISPATCH_FORM),
                   F.coalesce(_ts(norm, "yyyy-MM-dd'T'HH:mmXXX"),
                              _ts(norm, "yyyy-MM-dd'T'HH:mm:ssXXX"))))
