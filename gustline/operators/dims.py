"""Dimension tables joined to facts.

A dimension is broadcast only after its row count is checked against a bound;
beyond the bound the join is left to the planner (sort-merge, re-planned by
adaptive execution), so a dimension that grows with the fleet cannot exhaust
executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest dimension (rows) that is broadcast explicitly.
BROADCAST_ROW_LIMIT = 200_000


def checked_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``dim`` if it has at most ``max_rows`` rows, else return it as is."""
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim
