"""Near-duplicate vectors through a pivot-permutation index.

Every vector is described by its nearest reference vectors (pivots), in order of distance.  Inverted lists hold the
vectors under their first few pivots.  Two vectors of a list are compared if they share enough of their nearest
pivots, and linked if their cosine reaches the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.components import connected_components, stored
from gustline.llm.texts import table
from gustline.session import new_run_dir

COSINE = 0.95
DESCRIBED, LISTED, SHARED = 8, 3, 2
BLOCK = 2000


def unit(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of unit length in double precision; scaled first, so tiny and huge values keep their direction."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spread_out(points: np.ndarray, closest: float = 0.7) -> np.ndarray:
    """The points without those close to an earlier one, so a dense group of vectors does not get many pivots."""
    kept = np.zeros((0, points.shape[1]))
    for start in range(0, len(points), 256):
        part = points[start : start + 256]
        part = part[(part @ kept.T).max(axis=1, initial=-1) < closest]
        close, fine = part @ part.T >= closest, []
        for i in range(len(part)):
            if not close[i, fine].any():
                fine.append(i)
        kept = np.concatenate([kept, part[fine]])
    return kept


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest linked position of each of ``size`` positions, given links between them."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def compare_block(width: int, limit: float):
    """Links within one inverted list, or between two blocks of it: per vector its links' weight and a linked root."""
    result = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by("node")
        columns = {c: group[c].to_numpy() for c in ("node", "copies", "block", "list", "first", "second")}
        vectors = unit(group["vector"].combine_chunks(), width)
        pivots = group["pivots"].combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)
        distinct, place = np.unique(pivots, return_inverse=True)
        place = place.reshape(pivots.shape)
        one, two = columns["first"][0], columns["second"][0]
        left = np.flatnonzero(columns["block"] == one)
        right = np.flatnonzero(columns["block"] == two)
        marks = np.zeros((2, len(vectors), len(distinct)), np.float32)
        for kind, used in enumerate((DESCRIBED, LISTED)):
            np.put_along_axis(marks[kind], place[:, :used], 1, axis=1)
        earlier = marks[1][:, distinct < columns["list"][0]]
        shared = marks[0][left] @ marks[0][right].T
        compared = (shared >= min(SHARED, pivots.shape[1])) & (earlier[left] @ earlier[right].T == 0)
        if one == two:
            compared &= left[:, None] < right[None, :]
        a, b = np.nonzero(compared & (vectors[left] @ vectors[right].T >= limit))
        a, b = left[a], right[b]
        links = np.bincount(a, columns["copies"][b], len(vectors)) + np.bincount(b, columns["copies"][a], len(vectors))
        root, found = local_roots(len(vectors), a, b), np.flatnonzero(links)
        rows = [columns["node"][found], links[found].astype(np.int64), columns["node"][root[found]]]
        return pa.Table.from_arrays([pa.array(r, pa.int64()) for r in rows], schema=result)

    return compare


def near_vectors(vectors: DataFrame, limit: float = COSINE) -> DataFrame:
    """(id, n_links, component_id, kept) for (id, vector) rows.

    Equal vectors are joined to one node first, so many copies cost no more than one.  The number of pivots grows
    with the square root of the number of distinct vectors, which keeps the inverted lists short; a list longer than
    a block is compared block against block, in separate tasks.  Vectors that are null, zero, or hold null or
    non-finite components, or whose length is not the usual one, link with nothing.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "near_vectors")
    rows = vectors.toDF("id", "vector").select("id", F.col("vector").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    width = rows.where(usable).agg(F.mode(F.size("vector"), True)).first()[0] or 1
    keyed = rows.withColumn("node", F.when(usable & (F.size("vector") == width), F.xxhash64("vector")))
    copies = keyed.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("id").alias("least_id"), F.first("vector").alias("vector"))
    nodes = stored(copies, f"{folder}/nodes")

    pivots = 4 * isqrt(nodes.count()) + 1
    chosen = nodes.select("node", "vector").orderBy(F.xxhash64("node"), "node").limit(pivots).toArrow()
    reference = spread_out(unit(chosen["vector"].combine_chunks(), width)) if chosen.num_rows else np.zeros((0, width))
    described = min(DESCRIBED, len(reference))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                closeness = unit(part.column("vector"), width) @ reference.T
                nearest = np.argpartition(-closeness, described - 1, axis=1)[:, :described]
                order = np.take_along_axis(-closeness, nearest, axis=1).argsort(axis=1, kind="stable")
                names = np.take_along_axis(nearest, order, axis=1).astype(np.int32)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(names.ravel()), described).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], ["node", "copies", "vector", "pivots"])

    index = nodes.select("node", "copies", "vector").mapInArrow(describe, "node long, copies long, vector array<double>, pivots array<int>")
    listed = stored(index.withColumn("list", F.explode(F.slice("pivots", 1, LISTED))), f"{folder}/index")
    blocks = listed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = listed.join(F.broadcast(blocks), "list").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    cells = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "node", "copies", "vector", "pivots", "list", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")
    )
    found = stored(
        cells.groupBy("list", "first", "second").applyInArrow(compare_block(width, limit), "node long, links long, root long"),
        f"{folder}/links",
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    joined = nodes.select("node", "copies", "least_id").join(links, "node", "left").join(parts, "node", "left")
    joined = joined.withColumn("component", F.coalesce("component", "node"))
    least = joined.groupBy("component").agg(F.min("least_id").alias("component_id"))
    linked = joined.where("copies > 1 or links > 0").join(least, "component")
    linked = linked.select("node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    return (
        keyed.select("id", "node")
        .join(linked, "node", "left")
        .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").cast("long").alias("component_id"))
        .withColumn("kept", F.col("id") == F.col("component_id"))
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all embeddings by cosine: vec_id, n_links, component_id, kept (the smallest id stays)."""
    return near_vectors(table(spark, data_dir, "embeddings").select("vec_id", "embedding")).withColumnRenamed("id", "vec_id")
