"""Wind and power expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Linear ramp of the economics studies: cut-in, rated and cut-out speed in m/s.
CUT_IN_MS = 3.0
RATED_MS = 13.0
CUT_OUT_MS = 25.0


def wind_speed(u: Column | str = "u100", v: Column | str = "v100") -> Column:
    """Magnitude of the wind vector (m/s)."""
    u, v = F.col(u) if isinstance(u, str) else u, F.col(v) if isinstance(v, str) else v
    return F.sqrt(u * u + v * v)


def usable_components(u: str = "u100", v: str = "v100") -> Column:
    """True when both wind components are present and are numbers (not NaN)."""
    return (F.col(u).isNotNull() & F.col(v).isNotNull()
            & ~F.isnan(F.col(u)) & ~F.isnan(F.col(v)))


def ramp_power(speed: Column | str, capacity: Column | str,
               cut_in: float = CUT_IN_MS, rated: float = RATED_MS,
               cut_out: float = CUT_OUT_MS) -> Column:
    """Farm power (MW) by the linear ramp.

    0 below cut-in, linear from cut-in to rated, capacity up to cut-out and 0
    from cut-out on.
    """
    v = F.col(speed) if isinstance(speed, str) else speed
    cap = F.col(capacity) if isinstance(capacity, str) else capacity
    return (F.when(v < cut_in, F.lit(0.0))
            .when(v < rated, (v - cut_in) / (rated - cut_in) * cap)
            .when(v < cut_out, cap)
            .otherwise(F.lit(0.0)))
