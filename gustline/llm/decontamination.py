"""Finds benchmark passages in documents by q-gram filtering and banded alignment.

Texts are compared by their letters and digits in small letters.  A text holds a passage of an item if a stretch of
the item, as long as the item or ``PASSAGE`` characters, occurs in it with at most ``EDITS`` of its length as edits.
A stretch of m characters with e edits shares at least m - q + 1 - q * e of its q-grams with the text, all within e
diagonals.  Parts of a text without any window that such a stretch must fill are left at once; near the others, shared
q-grams are counted per item in overlapping diagonal bands, and stretches that reach the bound are aligned within the
band.  Items too short for that are found as whole words, unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.components import stored
from gustline.llm.minhash import mix
from gustline.llm.texts import code_points, per_text, table, text_column
from gustline.session import new_run_dir

Q = 8
EDITS = 0.08
PASSAGE = 100
SHORTEST = 40
WINDOW = SHORTEST - Q + 1
SLOTS = 22
BLOCK_CHARACTERS = 20_000_000


@lru_cache(maxsize=1)
def compared_characters() -> np.ndarray:
    """For each code point, whether it is a letter or digit of any script."""
    return np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000)


def normalized(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters and digits of all texts in small letters, the texts' offsets, and whether each character starts a word."""
    codes, bounds = code_points([t.lower() for t in texts])
    kept = compared_characters()[codes]
    inside = np.concatenate([[False], kept])
    inside[bounds] = False
    return codes[kept], np.concatenate([[0], np.cumsum(per_text(kept, bounds))]).astype(np.int64), ~inside[:-1][kept]


def grams(codes: np.ndarray) -> np.ndarray:
    """Hash of the q-gram that starts at each position, by doubling; the last positions have none."""
    x, width = codes.astype(np.uint64), 1
    while width < Q:
        x = x[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + x[width:]
        x ^= x >> np.uint64(29)
        width *= 2
    return x


def needed(length: int) -> int:
    """Q-grams that a passage of this length shares at least, within its edits."""
    return max(length - Q + 1 - Q * int(EDITS * length), 1)


def least_in_window() -> int:
    """Shared q-grams that some window of ``WINDOW`` positions holds in any passage within its edits.

    The densest of the windows that cover a passage holds at least its share, and one window misses only the
    positions outside it.
    """
    lengths = range(SHORTEST, PASSAGE + 1)
    return min(max(-(-needed(m) // -(-(m - Q + 1) // WINDOW)), needed(m) - (m - Q + 1 - WINDOW)) for m in lengths)


def occurs(item: np.ndarray, text: np.ndarray, lowest: int, starts: np.ndarray, length: int, most: int) -> bool:
    """Whether a stretch of the item from one of the starts occurs in the text with at most ``most`` edits.

    Only alignments within ``2 * most`` diagonals from the lowest one count; text position less item position is the
    diagonal.  All stretches are aligned at once, row by row, and leave when they exceed the edits.
    """
    width = 2 * most
    columns = np.arange(int(starts[0]), int(starts[-1]) + length + width) + lowest
    inside = (columns >= 0) & (columns < len(text))
    near = np.where(inside, text[np.clip(columns, 0, len(text) - 1)], -1).astype(np.int64)
    offsets, steps = starts - starts[0], np.arange(width)
    differ = np.stack([near[d : d + len(near) - width] != item[starts[0] : starts[-1] + length] for d in range(width)])
    sums = np.concatenate([np.zeros((width, 1), np.int64), np.cumsum(differ, axis=1)], axis=1)
    if (sums[:, offsets + length] - sums[:, offsets]).min() <= most:
        return True
    cost = np.zeros((len(starts), width), np.int64)
    for row in range(length):
        cost = cost + differ[:, offsets + row].T
        skipped = np.pad(previous[:, 1:] + 1, ((0, 0), (0, 1)), constant_values=length) if row else cost
        cost = np.minimum.accumulate(np.minimum(cost, skipped) - steps, axis=1) + steps
        live = cost.min(axis=1) <= most
        cost, offsets = cost[live], offsets[live]
        if not len(offsets):
            return False
        previous = cost
    return True


@dataclass(frozen=True)
class PassageIndex:
    """Q-grams of benchmark items: sorted hashes with their places, and a table that tells quickly if one is known."""

    item_ids: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    known: np.ndarray
    longest: int
    #: Ids of the short items, by their length and then their characters.
    phrases: dict[int, dict[bytes, set[int]]]

    def found(self, texts: list[str | None]) -> list[list[int]]:
        """Items of which each text holds a passage, and short items that it holds whole."""
        codes, bounds, starts = normalized([t or "" for t in texts])
        return [sorted(a | b) for a, b in zip(self.passages(codes, bounds), self.whole(codes, bounds, starts))]

    def whole(self, codes: np.ndarray, bounds: np.ndarray, starts: np.ndarray) -> list[set[int]]:
        """Short items that stand in each text from the start of a word to the end of one.

        Sums of mixed characters, equal for equal strings, tell which places to compare.
        """
        out: list[set[int]] = [set() for _ in bounds[1:]]
        if not self.phrases:
            return out
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes.astype(np.uint64)))])
        heads, edges = np.flatnonzero(starts), np.append(starts, True)
        text = np.searchsorted(bounds, heads, "right") - 1
        for length, items in self.phrases.items():
            fit = np.flatnonzero(heads + length <= bounds[text + 1])
            fit = fit[edges[heads[fit] + length]]
            wanted = [mix(np.frombuffer(item, codes.dtype).astype(np.uint64)).sum() for item in items]
            for at in fit[np.isin(sums[heads[fit] + length] - sums[heads[fit]], np.array(wanted, np.uint64))]:
                out[text[at]] |= items.get(codes[heads[at] : heads[at] + length].tobytes(), set())
        return out

    def passages(self, codes: np.ndarray, bounds: np.ndarray) -> list[set[int]]:
        """Longer items of which each text holds a passage."""
        out: list[set[int]] = [set() for _ in bounds[1:]]
        hashes = grams(codes)
        if not len(hashes) or not len(self.hashes):
            return out
        hit = self.known[hashes >> np.uint64(64 - SLOTS)]
        owner_end = np.repeat(bounds[1:], np.diff(bounds))[: len(hit)]
        hit &= np.arange(len(hit)) + Q <= owner_end
        sums = np.concatenate([[0], np.cumsum(hit)])
        dense = np.flatnonzero(sums[WINDOW:] - sums[:-WINDOW] >= least_in_window())
        near = np.zeros(len(hit) + 1, np.int64)
        np.add.at(near, np.maximum(dense - PASSAGE, 0), 1)
        np.add.at(near, np.minimum(dense + WINDOW + PASSAGE, len(hit)), -1)
        at = np.flatnonzero(hit & (np.cumsum(near)[:-1] > 0))
        first, last = np.searchsorted(self.hashes, hashes[at], "left"), np.searchsorted(self.hashes, hashes[at], "right")
        counts = last - first
        positions = np.repeat(at, counts)
        entries = self.places[np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)]
        item = np.searchsorted(self.bounds, entries, "right") - 1
        text = np.searchsorted(bounds, positions, "right") - 1
        lengths = np.minimum(np.diff(self.bounds), PASSAGE)
        most = (EDITS * lengths[item]).astype(np.int64)
        in_item = entries - self.bounds[item]
        diagonal = (positions - bounds[text]) - in_item + 2 * most * (self.longest + 1)
        for shift in (0, 1):
            band = (diagonal + shift * most) // (2 * most)
            order = np.lexsort((in_item, band, item, text))
            key = np.stack([text, item, band])[:, order]
            starts = np.flatnonzero(np.concatenate([[True], (key[:, 1:] != key[:, :-1]).any(axis=0)])) if len(order) else order
            sizes = np.diff(np.append(starts, len(order)))
            enough = sizes >= np.array([needed(int(m)) for m in lengths])[key[1, starts]]
            for start, size in zip(starts[enough], sizes[enough]):
                t, i, part = key[:, start].tolist()
                if i not in out[t]:
                    edits = int(most[order[start]])
                    lowest = 2 * edits * (part - self.longest - 1) - shift * edits
                    if self.held(i, codes[bounds[t] : bounds[t + 1]], lowest, in_item[order[start : start + size]]):
                        out[t].add(i)
        return [{int(self.item_ids[i]) for i in items} for items in out]

    def held(self, item: int, text: np.ndarray, lowest: int, shared: np.ndarray) -> bool:
        """Whether the text holds a passage of the item in a band, given the item's shared q-grams there, in order."""
        codes = self.codes[self.bounds[item] : self.bounds[item + 1]]
        length, shared = min(len(codes), PASSAGE), np.unique(shared)
        starts = np.arange(len(codes) - length + 1)
        counts = np.searchsorted(shared, starts + length - Q, "right") - np.searchsorted(shared, starts)
        starts = starts[counts >= needed(length)]
        return bool(len(starts)) and occurs(codes, text, lowest, starts, length, int(EDITS * length))


def passage_index(items: list[tuple[int, str]]) -> PassageIndex:
    """Index of (id, text) items; those with fewer than ``SHORTEST`` letters and digits are kept whole."""
    codes, bounds, _ = normalized([text for _, text in items])
    phrases: dict[int, dict[bytes, set[int]]] = {}
    for i in np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < SHORTEST)):
        phrase = codes[bounds[i] : bounds[i + 1]]
        phrases.setdefault(len(phrase), {}).setdefault(phrase.tobytes(), set()).add(items[i][0])
    fit = np.flatnonzero(np.diff(bounds) >= SHORTEST)
    codes = np.concatenate([np.zeros(0, codes.dtype), *(codes[bounds[i] : bounds[i + 1]] for i in fit)])
    bounds = np.concatenate([[0], np.cumsum(np.diff(bounds)[fit])]).astype(np.int64)
    hashes = grams(codes)
    places = np.flatnonzero(np.arange(len(hashes)) + Q <= np.repeat(bounds[1:], np.diff(bounds))[: len(hashes)])
    order = np.argsort(hashes[places], kind="stable")
    places = places[order]
    known = np.zeros(2**SLOTS, bool)
    known[hashes[places] >> np.uint64(64 - SLOTS)] = True
    item_ids, longest = np.array([items[i][0] for i in fit], np.int64), int(np.diff(bounds).max(initial=0))
    return PassageIndex(item_ids, codes, bounds, hashes[places], places, known, longest, phrases)


def benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(document, found): each row as a struct, with the sorted ids of the benchmark items of which ``text`` holds a passage.

    The benchmark is indexed in blocks of bounded size.  Each block is sent to the tasks in a pass of its own over the
    documents, whose result is written before the next.  Null items and those without a letter or digit are left out,
    repeated ones are reported once; a null text holds nothing.  Repeated documents stay repeated.
    """
    items = benchmark.select("item_id", "text").toDF("id", "text").dropna()
    blocks = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARACTERS) + 1
    rows = documents.select(F.struct(*documents.columns).alias("document"), F.lit(None).cast("array<long>").alias("found"))
    folder = new_run_dir(documents.sparkSession, "benchmark_items") if blocks > 1 else ""
    for block in range(blocks):
        if block:
            rows = stored(rows, f"{folder}/{block}")
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        index = passage_index([(row["id"], row["text"]) for row in own])
        find = text_column(lambda index=index: lambda texts: pa.array(index.found(texts), pa.list_(pa.int64())), "array<long>")
        found = find(F.col("document.text"))
        rows = rows.select("document", (F.array_union("found", found) if block else found).alias("found"))
    return rows.select("document", F.array_sort("found").alias("found"))


def without_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark; all columns stay."""
    return benchmark_items(documents, benchmark).where(F.size("found") == 0).select("document.*")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: doc_id, contaminated, item_ids.  Repeated rows stay repeated."""
    documents, benchmark = table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    found = benchmark_items(documents.select("doc_id", "text"), benchmark)
    return found.select("document.doc_id", (F.size("found") > 0).alias("contaminated"), F.col("found").alias("item_ids"))
