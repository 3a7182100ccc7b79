"""Language identification with hyperdimensional profiles.

Every letter owns a random vector of +1 and -1.  A letter trigram is bound by multiplying its letters' vectors,
each rotated by its place; a text is the bundle (sum) of its trigrams.  The prototype of a language is the bundle
of its training texts, and a text gets the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.texts import code_points, fold, letters, slices, table, text_column

#: Trigrams bound at once, which keeps memory from growing with the distinct trigrams of a text.
MOST_BOUND = 16_384
DIMENSIONS = 1024
SLOTS = 1024
UNKNOWN = "und"
RESULT = "lang_pred string, score double"


@lru_cache(maxsize=1)
def rotated_letters() -> np.ndarray:
    """Random letter vectors, rotated for the first, second and third place of a trigram; slot 0 is a word's edge."""
    base = np.random.default_rng(7).integers(0, 2, (SLOTS, DIMENSIONS), np.int8) * 2 - 1
    return np.stack([np.roll(base, place, axis=1) for place in range(3)])


def text_vectors(texts: list[str]) -> np.ndarray:
    """Unit bundle of each text's letter trigrams; zeros for a text without letters."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    codes, bounds = code_points([f" {t.lower()} " for t in texts])
    slots = np.where(letters()[codes], codes % (SLOTS - 1) + 1, 0).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    edge = np.concatenate([[0], slots[:-1]]) > 0
    edge[bounds[:-1]] = True
    kept = np.flatnonzero((slots > 0) | edge)
    slots, owner = slots[kept], owner[kept]
    grams = (slots[:-2] << 20) | (slots[1:-1] << 10) | slots[2:]
    inside = (slots[1:-1] > 0) & (owner[:-2] == owner[2:])
    keys, counts = np.unique((owner[:-2][inside] << 30) | grams[inside], return_counts=True)
    if not len(keys):
        return out
    distinct, place = np.unique(keys & (2**30 - 1), return_inverse=True)
    first, second, third = rotated_letters()
    edges = np.searchsorted(keys >> 30, np.arange(len(texts) + 1))
    for low in range(0, len(distinct), MOST_BOUND):
        block = distinct[low : low + MOST_BOUND]
        bound = (first[block >> 20] * second[block >> 10 & 1023] * third[block & 1023]).astype(np.float32)
        for i, (start, end) in enumerate(zip(edges, edges[1:])):
            own = place[start:end]
            a, b = np.searchsorted(own, (low, low + len(block)))
            for part in range(a, b, MOST_BOUND // 4):
                until = min(part + MOST_BOUND // 4, b)
                out[i] += counts[start + part : start + until].astype(np.float32) @ bound[own[part:until] - low]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class LanguageProfiles:
    """Language names and their unit prototypes, one row each."""

    languages: list[str]
    prototypes: np.ndarray

    def identify(self, texts: list[str | None]) -> pa.Array:
        vectors = text_vectors([t or "" for t in texts])
        known = vectors.any(axis=1) & bool(self.languages)
        cosines = vectors @ self.prototypes.T if self.languages else np.zeros((len(texts), 1), np.float32)
        best = cosines.argmax(axis=1) if len(texts) else np.zeros(0, int)
        names = [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
        scores = np.where(known, np.clip(cosines.max(axis=1, initial=0), 0, 1), 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    def column(self, text: Column) -> Column:
        """Struct of the predicted language and its cosine, for a text column."""
        return text_column(lambda: self.identify, RESULT)(text)


def learn_profiles(labelled: DataFrame, per_language: int = 1000, most_languages: int = 1000) -> LanguageProfiles:
    """Prototypes from rows of (id, text, lang).

    Fitted on about ``per_language`` texts of each of the ``most_languages`` commonest languages, picked by a hash
    of the id, so the work and what reaches the driver are bounded at any corpus size.  Null texts and languages
    are left out.
    """
    usable = labelled.toDF("id", "text", "lang").dropna(subset=["text", "lang"])
    counts = usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages).collect()
    if not counts:
        return LanguageProfiles([], np.zeros((0, DIMENSIONS), np.float32))
    rates = F.create_map(*(F.lit(x) for row in counts for x in (row["lang"], per_language / row["count"])))
    sample = usable.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < rates[F.col("lang")] * 1_000_000)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names, at = batch.column("lang").to_pylist(), 0
            for texts in slices(batch.column("text")):
                for name, vector in zip(names[at : at + len(texts)], text_vectors(texts)):
                    sums[name] = sums.get(name, 0) + vector
                at += len(texts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float32()))],
            ["lang", "bundle"],
        )

    total: dict[str, np.ndarray] = {}
    for row in sample.select("text", "lang").repartition(8).mapInArrow(bundle, "lang string, bundle array<float>").collect():
        total[row["lang"]] = total.get(row["lang"], 0) + np.array(row["bundle"], np.float32)
    languages = sorted(total)
    stacked = np.stack([total[x] / max(np.linalg.norm(total[x]), 1e-9) for x in languages]) if languages else np.zeros((0, DIMENSIONS))
    return LanguageProfiles(languages, stacked.astype(np.float32))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score (cosine with the language's prototype).

    Profiles are learned from the text and language of the documents outside the held-out third.  A text that is
    null or has no letter is ``und`` with score 0, as is every text if there is nothing to learn from.
    Repeated rows stay repeated; other columns are ignored.
    """
    documents = table(spark, data_dir, "documents")
    profiles = learn_profiles(documents.where(fold("doc_id", 3) != 1).select("doc_id", "text", "lang"))
    return documents.select(
        "doc_id",
        F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
        profiles.column(F.col("text")).alias("found"),
    ).select("doc_id", "held_out", "found.lang_pred", "found.score")
