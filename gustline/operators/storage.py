"""Hydrogen tank ledger: a running stock with a floor of 0 and a ceiling of capacity.

Each hour ``n = level + inflow - demand``; ``unmet = max(-n, 0)``,
``overflow = max(n - cap, 0)`` and the new level is ``min(max(n, 0), cap)``.

A clamped running sum cannot be written as a window sum, because every clamp
changes all later levels.  But one step ``x -> clamp(x + d, 0, cap)`` composed
with another is again of the form ``x -> clamp(x + a, lo, hi)``, so the ledger
is a prefix scan over such triples:

1. a key's rows are cut into blocks (24 hours by default) and each block is
   folded into its triple ``(a, lo, hi)``;
2. a block's opening level is the key's start level pushed through the
   triples of the earlier blocks;
3. blocks are replayed from their opening levels, all at once.

Each key's hours must lie in one partition, in time order.  They stream through
these steps batch by batch: a key has one row an hour at most, so none outgrows
a task, and only its last level is carried on.  A sweep over many tank sizes
needs totals only: it takes step 1 for all sizes at once and no replay.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from gustline.operators.dims import checked_broadcast

# The block walks run in Python workers; shipping this module by value
# lets workers run it without the package being installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_HOURS = 24



def block_arrays(flows: DataFrame, keys: list[str], block_hours: int = BLOCK_HOURS,
                 values: tuple[str, ...] = ("inflow_kg",)) -> DataFrame:
    """Per key and time block, the block's rows (``ts`` and the values) sorted by time."""
    block = F.floor(F.unix_seconds("ts") / F.lit(block_hours * 3600)).cast("long")
    present = F.col("ts").isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    return flows.filter(present).groupBy(*keys, block.alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("ts", *values))).alias("rows"))


def bounded_ledger(flows: DataFrame, params: DataFrame, keys: list[str], param_key: list[str],
                   block_hours: int = BLOCK_HOURS) -> DataFrame:
    """Hour-by-hour ledger per key.

    ``flows``: ``keys, ts, inflow_kg`` with ``ts`` unique per key and
    ``inflow_kg`` not NULL.
    ``params``: ``param_key, cap_kg, demand_kg_h, start_kg``.
    Returns ``keys, ts, inflow_kg, storage_level_kg, unmet_demand_kg, overflow_kg``.
    """
    return ledger_in_order(in_time_order(flows, keys), params, keys, param_key, keys, block_hours)


def in_time_order(rows: DataFrame, keys: list[str], values: tuple[str, ...] = ()) -> DataFrame:
    """The rows with a time and all keys, numbered per key by time, then by ``values``, in ``hour_number``.

    The window leaves each key's rows in one partition and in this order, which joins with broadcast tables keep.
    """
    number = F.row_number().over(Window.partitionBy(*keys).orderBy("ts", *values))
    return rows.na.drop(subset=[*keys, "ts"]).withColumn("hour_number", number)


def ledger_in_order(flows: DataFrame, params: DataFrame, keys: list[str], param_key: list[str],
                    dealt_by: list[str], block_hours: int = BLOCK_HOURS) -> DataFrame:
    """The hourly ledger (see ``bounded_ledger``) of flows that ``in_time_order`` numbered per ``dealt_by``.

    Rows of several keys may alternate.  They stream through the walk in Arrow
    batches; from batch to batch only each key's last level is kept.
    """
    rows = flows.join(checked_broadcast(params.select(*param_key, "cap_kg", "demand_kg_h", "start_kg")), param_key)
    rows = rows.select(*keys, "ts", F.col("inflow_kg").cast("double").alias("inflow_kg"), "hour_number", "cap_kg", "demand_kg_h", "start_kg")
    # Costs nothing where the rows still are in order; where a join has changed it, this restores it.
    rows = rows.sortWithinPartitions(*dealt_by, "ts")
    added = ["storage_level_kg", "unmet_demand_kg", "overflow_kg"]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels: dict[tuple, float] = {}
        for batch in batches:
            if batch.num_rows:
                kept = batch.select([*keys, "ts", "inflow_kg"])
                found = walk_batch(batch, keys, levels, block_hours)
                yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, found)], [*kept.schema.names, *added])

    schema = StructType([*rows.select(*keys, "ts", "inflow_kg").schema, *(StructField(c, DoubleType()) for c in added)])
    return rows.mapInArrow(walk, schema)


class KeyedBlocks:
    """The rows of a batch by key and in order, each key's flows cut into blocks, which are the rows of a matrix."""

    def __init__(self, batch: pa.RecordBatch, keys: list[str], block_hours: int) -> None:
        owner = np.zeros(batch.num_rows, np.int64)
        for k in keys:
            codes = batch.column(k).dictionary_encode()
            owner = np.unique(owner * len(codes.dictionary) + codes.indices.to_numpy(), return_inverse=True)[1]
        self.batch, self.order = batch, np.lexsort((batch.column("hour_number").to_numpy(), owner))
        self.sizes = np.bincount(owner)
        self.starts = np.cumsum(self.sizes) - self.sizes
        first = pa.array(self.order[self.starts])
        self.names = list(zip(*(batch.column(k).take(first).to_pylist() for k in keys)))
        place = np.arange(len(self.order)) - np.repeat(self.starts, self.sizes)
        self.blocks = -(-self.sizes // block_hours)
        self.first_block = np.cumsum(self.blocks) - self.blocks
        self.cell = np.repeat(self.first_block, self.sizes) + place // block_hours, place % block_hours
        shape = self.blocks.sum(), min(block_hours, self.sizes.max())
        self.flow, self.present = np.zeros(shape), np.zeros(shape, bool)
        self.flow[self.cell] = batch.column("inflow_kg").to_numpy(zero_copy_only=False)[self.order]
        self.present[self.cell] = True

    def per_key(self, column: str) -> np.ndarray:
        """A column that is the same in all rows of a key."""
        return self.batch.column(column).to_numpy(zero_copy_only=False)[self.order[self.starts]]

    def steps(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Keys that have a first, second, ... block, and the rows of these blocks in the matrix."""
        for step in range(self.blocks.max()):
            live = np.flatnonzero(self.blocks > step)
            yield live, self.first_block[live] + step


def walk_batch(batch: pa.RecordBatch, keys: list[str], levels: dict[tuple, float], block_hours: int) -> np.ndarray:
    """Level, unmet demand and overflow of each row; ``levels`` holds the last level per key and is brought up to date."""
    b = KeyedBlocks(batch, keys, block_hours)
    level = np.array([levels.get(name, start) for name, start in zip(b.names, b.per_key("start_kg"))])
    demand, cap = np.repeat(b.per_key("demand_kg_h"), b.blocks), np.repeat(b.per_key("cap_kg"), b.blocks)
    a, lo, hi, _, _ = block_summaries(b.flow, b.present, demand, cap[:, None])
    opening = np.zeros(len(b.flow))
    for live, at in b.steps():
        opening[at] = level[live]
        level[live] = np.minimum(np.maximum(level[live] + a[at], lo[at, 0]), hi[at, 0])
    walked = block_replay(b.flow, b.present, demand, cap, opening)[:, b.cell[0], b.cell[1]]
    levels.update(zip(b.names, walked[0, b.starts + b.sizes - 1].tolist()))
    out = np.empty(walked.shape)
    out[:, b.order] = walked
    return out


def block_summaries(x: np.ndarray, present: np.ndarray, demand: np.ndarray, caps_kg: np.ndarray):
    """Per block and tank capacity: the clamp triple and the unmet demand from empty and full.

    ``x``: hourly inflows (kg, time order), one block per row; ``present``: which hours exist;
    ``demand``: kg/h per block; ``caps_kg``: capacities, shape ``(m,)`` for
    the same sizes in every block or ``(blocks, 1)`` for one size per block.
    The walk runs hour by hour over all blocks and capacities of the batch at
    once.  Returns ``a`` (per block) and ``lo, hi, u0, ucap`` (blocks x sizes).
    """
    n = len(x)
    cap = np.broadcast_to(np.atleast_2d(caps_kg), (n, np.atleast_2d(caps_kg).shape[1]))
    dem = demand[:, None]
    lo, hi = np.zeros(cap.shape), cap.copy()
    u0, ucap = np.zeros(cap.shape), np.zeros(cap.shape)
    a = np.zeros(n)
    for j in range(x.shape[1]):
        step, on = x[:, j:j + 1], present[:, j:j + 1]
        n_lo, n_hi = lo + step - dem, hi + step - dem
        u0 += np.where(on, np.maximum(-n_lo, 0.0), 0.0)
        ucap += np.where(on, np.maximum(-n_hi, 0.0), 0.0)
        lo = np.where(on, np.minimum(np.maximum(n_lo, 0.0), cap), lo)
        hi = np.where(on, np.minimum(np.maximum(n_hi, 0.0), cap), hi)
        a = np.where(on[:, 0], a + step[:, 0] - demand, a)
    return a, lo, hi, u0, ucap


def block_replay(x: np.ndarray, present: np.ndarray, demand: np.ndarray, caps_kg: np.ndarray, opening: np.ndarray) -> np.ndarray:
    """Level, unmet demand and overflow (3 x blocks x hours) of each block from its opening level."""
    level = opening.astype(float).copy()
    out = np.zeros((3,) + x.shape)
    for j in range(x.shape[1]):
        net = level + x[:, j] - demand
        level = np.where(present[:, j], np.minimum(np.maximum(net, 0.0), caps_kg), level)
        out[0, :, j] = level
        out[1, :, j] = np.maximum(-net, 0.0)
        out[2, :, j] = np.maximum(net - caps_kg, 0.0)
    return out


def unmet_by_capacity(flows: DataFrame, params: DataFrame, capacities: list[float],
                      keys: list[str], param_key: list[str],
                      block_hours: int = BLOCK_HOURS) -> DataFrame:
    """Total unmet demand and hours per key and tank capacity (a what-if sweep).

    ``capacities``: tank sizes in tonnes; each starts half full, or as full as
    the column ``fill_frac`` of ``params`` says.
    ``params``: ``param_key, demand_kg_h``.  ``inflow_kg`` must not be NULL.

    A block's total unmet demand, as a function of its opening level ``x`` in
    ``[0, cap]``, is ``max(U0 - x, Ucap)`` with ``U0`` the unmet from an empty
    tank and ``Ucap`` from a full one: a higher opening level saves one unit of
    shortfall per unit until the level path reaches the ceiling before the
    floor, after which the paths are the same.  So one walk over each block's
    rows gives, for every size, its clamp triple, ``U0`` and ``Ucap``; the
    openings come from the triples as in the ledger, and no block is replayed.

    Levels of all sizes are carried on together, so nothing is shuffled per size.
    """
    return unmet_in_order(in_time_order(flows, keys), params, capacities, keys, param_key, keys, block_hours)


def unmet_in_order(flows: DataFrame, params: DataFrame, capacities: list[float], keys: list[str], param_key: list[str],
                   dealt_by: list[str], block_hours: int = BLOCK_HOURS) -> DataFrame:
    """The sweep of ``unmet_by_capacity`` over flows that ``in_time_order`` numbered per ``dealt_by``."""
    fill = F.col("fill_frac") if "fill_frac" in params.columns else F.lit(0.5)
    rows = flows.join(checked_broadcast(params.select(*param_key, "demand_kg_h", fill.alias("fill_frac"))), param_key)
    rows = rows.select(*keys, "ts", F.col("inflow_kg").cast("double").alias("inflow_kg"), "hour_number", "demand_kg_h", "fill_frac")
    rows = rows.sortWithinPartitions(*dealt_by, "ts")
    caps_kg = np.array(capacities, float) * 1000.0

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, tuple[np.ndarray, np.ndarray, int]] = {}
        for batch in batches:
            if batch.num_rows:
                sweep_batch(batch, keys, totals, caps_kg, block_hours)
        if totals:
            names = [pa.array(np.repeat(np.array(k), len(caps_kg)), batch.schema.field(c).type) for c, k in zip(keys, zip(*totals))]
            unmet, hours = np.concatenate([t[1] for t in totals.values()]), np.repeat([t[2] for t in totals.values()], len(caps_kg))
            found = [np.tile(caps_kg / 1000.0, len(totals)), unmet, hours]
            yield pa.RecordBatch.from_arrays([*names, *map(pa.array, found)], [*keys, "capacity_t", "unmet_kg", "hours"])

    schema = StructType([*rows.select(*keys).schema, StructField("capacity_t", DoubleType()), StructField("unmet_kg", DoubleType()),
                         StructField("hours", LongType())])
    return rows.mapInArrow(sweep, schema)


def sweep_batch(batch: pa.RecordBatch, keys: list[str], totals: dict[tuple, tuple[np.ndarray, np.ndarray, int]],
                caps_kg: np.ndarray, block_hours: int) -> None:
    """Brings ``totals`` up to date: per key the levels and the unmet demand of all tank sizes, and the hours so far."""
    b = KeyedBlocks(batch, keys, block_hours)
    before = [totals.get(name, (fill * caps_kg, np.zeros(len(caps_kg)), 0)) for name, fill in zip(b.names, b.per_key("fill_frac"))]
    level, unmet = (np.array([t[i] for t in before]) for i in (0, 1))
    a, lo, hi, u0, ucap = block_summaries(b.flow, b.present, np.repeat(b.per_key("demand_kg_h"), b.blocks), caps_kg)
    for live, at in b.steps():
        unmet[live] += np.maximum(u0[at] - level[live], ucap[at])
        level[live] = np.minimum(np.maximum(level[live] + a[at, None], lo[at]), hi[at])
    hours = [t[2] + int(n) for t, n in zip(before, b.sizes)]
    totals.update(zip(b.names, zip(level, unmet, hours)))


def reliability(ledger: DataFrame, keys: list[str], demand: DataFrame, param_key: list[str],
                period_hours: int = 8760) -> DataFrame:
    """Share of demand met per key: over the observed hours and over ``period_hours``."""
    agg = ledger.groupBy(*keys).agg(F.count(F.lit(1)).alias("hours"),
                                    F.sum("unmet_demand_kg").alias("shortfall_kg"))
    x = agg.join(checked_broadcast(demand.select(*param_key, "demand_kg_h")), param_key)
    total = F.col("demand_kg_h") * F.col("hours")
    ref = F.col("demand_kg_h") * float(period_hours)
    return x.select(
        *keys, "hours", "shortfall_kg",
        (total - F.col("shortfall_kg")).alias("delivered_kg"),
        F.when(total != 0, 100.0 * (total - F.col("shortfall_kg")) / total).alias("reliability_pct"),
        F.when(ref != 0, 100.0 * (ref - F.col("shortfall_kg")) / ref).alias("reliability_8760_pct"))
