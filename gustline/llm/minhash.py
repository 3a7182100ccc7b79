"""Near-duplicate texts: DartMinHash signatures of word shingles, banded joining and exact verification.

An element of weight w owns a region w wide.  Hashed darts fall on the region at random ranks, each aimed at one
coordinate of the signature; the earliest dart of a coordinate gives its value.  The darts depend on the element
alone, so two weighted sets agree in a coordinate with the probability of their weighted Jaccard similarity.  Only
the earliest darts are thrown, about as many as there are coordinates, whatever the number of elements.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType

from gustline.llm.components import connected_components, stored
from gustline.llm.texts import slices, table
from gustline.session import new_run_dir

WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 20, 6
WORD = re.compile(r"\w+")
MOST_CACHED = 400_000
LEADER_ROUNDS = 2
BLOCK, BLOCK_BYTES = 500, 8_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fraction(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers above 0 and below 1."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owners: np.ndarray, sets: int, coordinates: int) -> np.ndarray:
    """Signatures (sets, coordinates) of weighted sets; ``owners`` numbers the set of each element.

    Every set needs an element of positive weight.  A unit of weight receives darts at exponential steps of rank;
    darts beyond the weight's fractional part miss.
    """
    layers = np.ceil(weights).astype(np.int64)
    at = np.repeat(np.arange(len(elements)), layers)
    layer = np.arange(len(at)) - np.repeat(np.cumsum(layers) - layers, layers)
    region = mix(elements[at] + layer.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    width, owner = np.minimum(weights[at] - layer, 1.0), owners[at]
    total = np.bincount(owners, weights, sets)
    furthest = coordinates * (np.log(coordinates) + 3) / total
    out, pending = np.zeros((sets, coordinates), np.uint64), np.ones(sets, bool)
    while pending.any():
        live = np.flatnonzero(pending[owner])
        rank, count, thrown = np.zeros(len(live)), 0, []
        while len(live):
            count += 1
            dart = mix(region[live] + np.uint64(count * 0xD1342543DE82EF95 % 2**64))
            rank = rank - np.log(fraction(dart))
            near = rank <= furthest[owner[live]]
            live, rank, dart = live[near], rank[near], mix(dart[near] + np.uint64(1))
            hit = fraction(mix(dart + np.uint64(2))) <= width[live]
            thrown.append((owner[live][hit] * coordinates + (dart[hit] % np.uint64(coordinates)).astype(np.int64), rank[hit], dart[hit]))
        cell, rank, dart = (np.concatenate(x) for x in zip(*thrown))
        order = np.argsort(cell + rank / furthest[cell // coordinates] / 1.001)
        cell = cell[order]
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        cell = cell[first]
        out.ravel()[cell] = dart[order[first]]
        filled = np.bincount(cell // coordinates, minlength=sets) == coordinates
        pending &= ~filled
        furthest = furthest * 2
    return out


class Shingler:
    """Hashes of the word shingles of texts; hashes of recent words are cached, up to a bound."""

    def __init__(self, words: int = WORDS) -> None:
        self.words = words
        self.known: dict[str, int] = {"": 0}
        self.hashes = np.zeros(1, np.uint64)

    def shingles(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Shingles of all texts and the texts' offsets.  A text of fewer words is one shingle; one without words has none."""
        if len(self.known) > MOST_CACHED:
            self.known, self.hashes = {"": 0}, self.hashes[:1]
        known, found, lengths, added = self.known, [], [], []
        for text in texts:
            words = WORD.findall(text.lower())
            if words:
                words += [""] * (self.words - len(words))
            numbers = list(map(known.get, words))
            if None in numbers:
                for word in words:
                    if word not in known:
                        known[word] = len(known)
                        added.append(xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass")))
                numbers = list(map(known.get, words))
            found += numbers
            lengths.append(len(numbers))
        self.hashes = np.concatenate([self.hashes, np.array(added, np.uint64)])
        values, sizes = self.hashes[np.array(found, np.int64)], np.array(lengths, np.int64)
        rolled = np.zeros(max(len(values) - self.words + 1, 0), np.uint64)
        for i in range(self.words):
            rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + values[i : i + len(rolled)]
        ends = np.cumsum(sizes)
        counts = np.maximum(sizes - self.words + 1, 0)
        bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - (ends - sizes), counts)
        return mix(rolled[at]), bounds


def text_signatures(texts: DataFrame) -> DataFrame:
    """(node, bands, shingles) for (node, text) rows: band keys, and sorted 32-bit shingle hashes, repeats included."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            at = 0
            for part in slices(batch.column("text")):
                nodes = batch.column("node").slice(at, len(part))
                at += len(part)
                found, bounds = shingler.shingles(part)
                sizes = np.diff(bounds)
                some = np.flatnonzero(sizes)
                if not len(some):
                    continue
                owners = np.repeat(np.arange(len(some)), sizes[some])
                yield signed(nodes, some, found, bounds, owners)

    def signed(nodes: pa.Array, some: np.ndarray, found: np.ndarray, bounds: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
        ordered = np.sort((owners.astype(np.uint64) << np.uint64(44)) | (found >> np.uint64(20)))
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        weights = np.diff(first, append=len(ordered)).astype(np.float64)
        elements = ordered[first] & np.uint64(2**44 - 1)
        signature = dart_signatures(elements, weights, (ordered[first] >> np.uint64(44)).astype(np.int64), len(some), BANDS * BAND_ROWS)
        bands = np.zeros((len(some), BANDS), np.uint64)
        for row in range(BAND_ROWS):
            bands = mix(bands + signature.reshape(len(some), BANDS, BAND_ROWS)[:, :, row])
        bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
        short = (ordered >> np.uint64(12) & np.uint64(2**32 - 1)).astype("<u4")
        texts = [short[s:e].tobytes() for s, e in zip(bounds[some], bounds[some + 1])]
        keys = pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([nodes.take(pa.array(some)), keys, pa.array(texts, pa.binary())], ["node", "bands", "shingles"])

    return texts.mapInArrow(sign, "node long, bands array<long>, shingles binary")


@F.arrow_udf(DoubleType())
def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of two columns of sorted shingle hashes."""
    out = []
    for a, b in zip(left.to_pylist(), right.to_pylist()):
        one, two = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
        both = np.sort(np.concatenate([numbered(one), numbered(two)]))
        shared = int((both[1:] == both[:-1]).sum())
        out.append(shared / (len(one) + len(two) - shared))
    return pa.array(out, pa.float64())


def numbered(ordered: np.ndarray) -> np.ndarray:
    """Sorted hashes made distinct by the number of their repeat."""
    first = np.searchsorted(ordered, ordered)
    return (ordered.astype(np.uint64) << np.uint64(32)) + (np.arange(len(ordered)) - first).astype(np.uint64)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of equal keys from batches that are sorted by key."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows])
        cuts = np.flatnonzero(np.diff(rows[key].to_numpy())) + 1
        for start, end in zip([0, *cuts[:-1]], cuts):
            yield rows.slice(start, end - start)
        rest = rows.slice(cuts[-1] if len(cuts) else 0)
    if rest is not None and rest.num_rows:
        yield rest


def crossing_links(nodes: np.ndarray, components: np.ndarray, texts: list[bytes], limit: float) -> set[tuple[int, int]]:
    """Links between texts of different components, at most one per text and component.

    Every text outside the commonest component is compared with all others at once, by marking its shingles.
    """
    keys = [numbered(np.frombuffer(t, "<u4")) for t in texts]
    sizes = np.array([len(k) for k in keys])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    names, counts = np.unique(components, return_counts=True)
    found, marked = set(), np.zeros(len(distinct), np.int64)
    for i in np.flatnonzero(components != names[counts.argmax()]):
        own = place[starts[i] : starts[i] + sizes[i]]
        marked[own] = 1
        shared = np.add.reduceat(marked[place], starts)
        marked[own] = 0
        near = np.flatnonzero((shared / (sizes[i] + sizes - shared) >= limit) & (components != components[i]))
        _, first = np.unique(components[near], return_index=True)
        found |= {(int(nodes[i]), int(nodes[j])) for j in near[first]}
    return found


def blocks_of(texts: str, size: str) -> Column:
    """Number of blocks for so many texts of so many bytes in all."""
    return F.greatest(F.ceil(F.col(texts) / BLOCK), F.ceil(F.col(size) / BLOCK_BYTES), F.lit(1)).cast("int")


def comparison_cells(placed: DataFrame) -> DataFrame:
    """(node, component, cell) such that texts of one bucket but different components meet in a cell.

    ``placed`` holds (node, band, component, size).  Buckets of the same texts count once.  Texts outside a bucket's
    largest component go to one block each and meet all blocks of the bucket; those inside it need not meet each other,
    so they go only where the others are.  Both kinds are cut into blocks by number and by bytes.
    """
    same = [F.bit_xor(F.xxhash64("node", F.lit(seed))).alias(f"texts{seed}") for seed in (0, 1)]
    parts = placed.groupBy("band", "component").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"), *same)
    largest = F.max(F.struct("n", "bytes", "component")).alias("main")
    mixed = parts.groupBy("band").agg(
        largest, F.sum("n").alias("n"), F.sum("bytes").alias("bytes"), *(F.bit_xor(f"texts{seed}").alias(f"texts{seed}") for seed in (0, 1))
    )
    mixed = mixed.where("n > main.n").groupBy("n", "texts0", "texts1").agg(F.min(F.struct("band", "main", "bytes")).alias("b"))
    mixed = mixed.select("b.band", "b.main", (F.col("n") - F.col("b.main.n")).alias("n"), (F.col("b.bytes") - F.col("b.main.bytes")).alias("bytes"))
    mixed = mixed.select(
        "band", F.col("main.component").alias("main"), blocks_of("n", "bytes").alias("outer"), blocks_of("main.n", "main.bytes").alias("inner")
    )
    outside = F.col("component") != F.col("main")
    dealt = placed.join(mixed, "band").withColumn("block", F.pmod(F.xxhash64("node"), F.when(outside, F.col("outer")).otherwise(F.col("inner"))))

    def cell(kind: int, one: Column, two: Column) -> Column:
        return F.xxhash64("band", F.lit(kind), one.cast("int"), two.cast("int"))

    block, outer = F.col("block"), F.sequence(F.lit(0), F.col("outer") - 1)
    with_main = F.transform(F.sequence(F.lit(0), F.col("inner") - 1), lambda i: cell(0, block, i))
    with_others = F.transform(F.filter(outer, lambda o: o != block), lambda o: cell(1, F.least(block, o), F.greatest(block, o)))
    cells = F.when(outside, F.concat(with_main, with_others)).otherwise(F.transform(outer, lambda o: cell(0, o, block)))
    return dealt.select("node", "component", F.explode(cells).alias("cell"))


def likely_in(nodes: DataFrame) -> Column:
    """Condition on ``node`` that holds for all given nodes and for few others.

    Rows that fail it need not be shuffled to meet the given nodes.  Each node marks one bit among 16 to 32 per node, so
    the marks take 2 to 4 bytes a node.
    """
    places = 1 << max(16 * nodes.count(), 1024).bit_length()
    place = F.col("node").bitwiseAND(F.lit(places - 1))
    marks = np.zeros(places // 8, np.uint8)
    for batch in nodes.select(place.cast("int" if places <= 2**31 else "long").alias("place")).distinct().toArrow().to_batches():
        at = batch.column("place").to_numpy()
        np.bitwise_or.at(marks, at >> 3, (1 << (at & 7)).astype(np.uint8))

    @F.arrow_udf(BooleanType())
    def marked(found: pa.Array) -> pa.Array:
        at = found.to_numpy(zero_copy_only=False)
        return pa.array(marks[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1)

    return marked(F.coalesce(place, F.lit(0)))


def near_links(signed: DataFrame, folder: str, limit: float = SIMILARITY) -> DataFrame:
    """(node, component) of all texts linked by a similarity of at least ``limit``.

    ``signed`` holds (node, bands, shingles).  Texts that share a band key are candidates.  Comparing all pairs of a
    large group of copies would square its size, so two rounds first compare texts with one leader per bucket and
    join what is alike; texts whose lengths alone rule out the limit are not compared.  The last round covers the
    rest: in each bucket that still holds several components, texts of different components are compared.
    """
    buckets = signed.select("node", F.explode("bands").alias("band"))
    crowded = buckets.groupBy("band").agg(F.count("*").alias("size")).where("size > 1").select("band")
    buckets = stored(buckets.join(crowded, "band"), f"{folder}/buckets")
    candidates = buckets.select("node").distinct()
    texts = signed.where(likely_in(candidates)).join(candidates, "node", "left_semi").select("node", F.length("shingles").alias("size"), "shingles")
    texts = stored(texts, f"{folder}/shingles")
    nodes, texts = texts.select("node", "size"), texts.select("node", "shingles")
    parts, links = nodes.withColumn("component", F.col("node")), None
    for step in range(LEADER_ROUNDS):
        placed = buckets.join(parts, "node")
        order = F.xxhash64("node", F.lit(step)) if step else F.col("node")
        leaders = placed.groupBy("band").agg(F.min(F.struct(order.alias("order"), "node", "component", "size")).alias("leader"))
        pairs = placed.join(leaders, "band").where("component != leader.component")
        pairs = pairs.where(F.least("size", "leader.size") >= limit * F.greatest("size", "leader.size"))
        pairs = pairs.groupBy("node", *(["leader.component"] if step else [])).agg(F.min("leader.node").alias("leader"))
        pairs = pairs.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
        both = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
        found = stored(both.where(similarity("left", "right") >= limit).select("a", "b"), f"{folder}/links/{step}")
        links = found if links is None else links.union(found)
        parts = stored(all_parts(nodes, links), f"{folder}/parts/{step}")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "cell"):
            found = crossing_links(group["node"].to_numpy(), group["component"].to_numpy(), group["shingles"].to_pylist(), limit)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

    rest = comparison_cells(buckets.join(parts, "node")).join(texts, "node").repartition("cell").sortWithinPartitions("cell")
    return all_parts(nodes.select("node"), links.union(stored(rest.mapInArrow(compare, "a long, b long"), f"{folder}/links/rest")))


def all_parts(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component) of every node; one without links is its own component."""
    return nodes.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))


def with_node(documents: DataFrame) -> DataFrame:
    """Adds ``node``: a 64-bit hash that equal texts share; null for a null text."""
    return documents.withColumn("node", F.when(F.col("text").isNotNull(), F.xxhash64("text")))


def class_members(rows: DataFrame) -> DataFrame:
    """(node, class_id, chosen, repeats) of the texts in classes of two rows and more, from (doc_id, text, node) rows.

    ``chosen`` marks the one text of a class that holds its smallest id; ``repeats`` counts the text's rows with the
    smallest of its own ids.
    """
    folder = new_run_dir(rows.sparkSession, "duplicates")
    rows = rows.where("node is not null")
    signed = stored(text_signatures(rows.groupBy("node").agg(F.first("text").alias("text"))), f"{folder}/signed")
    copies = rows.groupBy("node", "doc_id").agg(F.count("*").alias("repeats")).groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "repeats")).alias("least"), F.sum("repeats").alias("copies")
    )
    placed = copies.join(near_links(signed, folder), "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = F.min(F.struct("least.unnamed", "least.doc_id", "node")).alias("first")
    classes = placed.groupBy("component").agg(first, F.sum("copies").alias("copies")).where("copies > 1").select("component", "first")
    return placed.join(classes, "component").select(
        "node", F.col("first.doc_id").alias("class_id"), (F.col("node") == F.col("first.node")).alias("chosen"), F.col("least.repeats").alias("repeats")
    )


def duplicate_classes(documents: DataFrame) -> DataFrame:
    """(doc_id, class_id, kept) of every (doc_id, text) row.

    A class holds equal texts and texts linked by near duplicates; its id is its smallest doc_id, and that row is
    kept.  A text without a word is a copy of equal texts only, a null text of nothing.  Rows that repeat both id and
    text are kept or not together; rows without an id are kept only outside classes.
    """
    rows = with_node(documents.toDF("doc_id", "text"))
    found = rows.select("doc_id", "node").join(class_members(rows), "node", "left")
    return found.select(
        "doc_id",
        F.when(F.col("chosen").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        (F.col("chosen").isNull() | (F.col("chosen") & F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(False)))).alias("kept"),
    )


def without_duplicates(documents: DataFrame) -> DataFrame:
    """The documents with one row of each class of copies; all columns stay.

    A class without any id keeps one of its rows as well.
    """
    rows = with_node(documents.select("doc_id", "text", F.struct(*documents.columns).alias("document")))
    members = stored(class_members(rows.select("doc_id", "text", "node")), new_run_dir(documents.sparkSession, "members"))
    first = F.col("chosen") & F.col("doc_id").eqNullSafe(F.col("class_id"))
    known = rows.withColumn("likely", likely_in(members))
    kept = known.where("likely").join(members, "node", "left").where(F.col("chosen").isNull() | (first & (F.col("repeats") == 1)))
    kept = known.where("NOT likely").select("document.*").union(kept.select("document.*"))
    repeated = members.where("chosen and repeats > 1")
    if repeated.isEmpty():
        return kept
    return kept.union(rows.join(repeated, "node").where(first).dropDuplicates(["node"]).select("document.*"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact and near copies among all documents (five-word shingles, similarity of 0.8 or more), by class."""
    return duplicate_classes(table(spark, data_dir, "documents").select("doc_id", "text"))
