"""Calendar expressions on UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Europe/Berlin"


def seasonal_factor(month: Column | str) -> Column:
    """Seasonal demand factor: Dec-Feb 1.2, Mar-May 0.9, Jun-Aug 0.8, else 1.0."""
    m = F.col(month) if isinstance(month, str) else month
    return (F.when(m.isin(12, 1, 2), F.lit(1.2))
            .when(m.isin(3, 4, 5), F.lit(0.9))
            .when(m.isin(6, 7, 8), F.lit(0.8))
            .otherwise(F.lit(1.0)))


def month_label(ts: Column | str) -> Column:
    """Three-letter English month name, 'Jan' to 'Dec'."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "MMM")


def local_wall_time(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Wall-clock time of an instant in ``zone``, as a timestamp without zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.from_utc_timestamp(c, zone).cast("timestamp_ntz")


def hour_instant(day: Column | str, hour: Column | str) -> Column:
    """Instant of ``hour`` hours after UTC midnight of ``day``."""
    d = F.col(day) if isinstance(day, str) else day
    h = F.col(hour) if isinstance(hour, str) else hour
    return F.timestamp_seconds(F.unix_date(d).cast("long") * 86400 + h.cast("long") * 3600)
