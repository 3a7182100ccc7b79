"""Quality classifier: boosted trees over statistics of a document's characters, words and lines."""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.boosting import BoostedTrees, train
from gustline.llm.texts import code_points, fold, letters, per_text, table, text_column

CUTOFF = 0.3
SENTENCE_ENDS = (".", "!", "?", ":", ";", '"', "'")


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Bit set per code point: 1 letter, 2 upper case, 4 digit, 8 white space, 16 plain punctuation."""
    classes = letters().astype(np.uint8)
    basic = range(0x3000)
    classes[:0x3000] |= np.array([2 * chr(c).isupper() + 4 * chr(c).isdigit() + 8 * chr(c).isspace() for c in basic], np.uint8)
    classes[[ord(c) for c in ".,;:?!'\"()-"]] |= 16
    return classes


def word_statistics(text: str) -> list[float]:
    """Shares over the words and lines of one text."""
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    counts = Counter(words)
    return [
        len(words),
        len(counts) / n,
        max(counts.values(), default=0) / n,
        sum(c for c in counts.values() if c > 1) / n,
        len(lines) / n,
        len(set(lines)) / len(lines),
        max(map(len, lines)),
        sum(line.rstrip().endswith(SENTENCE_ENDS) for line in lines) / len(lines),
        sum(len(line) < 20 for line in lines) / len(lines),
    ]


def document_statistics(texts: list[str]) -> np.ndarray:
    """One row of statistics per text; an empty text has zero shares."""
    codes, bounds = code_points(texts)
    kind = character_classes()[codes]
    count = {bit: per_text(kind & bit > 0, bounds) for bit in (1, 2, 4, 8, 16)}
    symbols = per_text(kind == 0, bounds)
    repeated = per_text(np.concatenate([[False], codes[1:] == codes[:-1]])[: len(codes)], bounds)
    after_letter = per_text(np.concatenate([[False], (kind[1:] == 0) & (kind[:-1] & 17 > 0)])[: len(codes)], bounds)
    words = np.array([word_statistics(t) for t in texts], np.float64).reshape(len(texts), 9)
    chars, n = np.maximum(np.diff(bounds), 1), np.maximum(words[:, 0], 1)
    shares = [count[1] / chars, count[2] / np.maximum(count[1], 1), count[4] / chars, count[8] / chars, repeated / chars]
    per_word = [count[16] / n, symbols / n, after_letter / n, (chars - count[8]) / n]
    return np.column_stack([np.log1p(np.diff(bounds)), *shares, *per_word, np.log1p(words[:, 0]), words[:, 1:]])


def quality_score(model: BoostedTrees, text: Column) -> Column:
    """Score from 0 to 1 of a text column; a null text scores as an empty one."""

    def score(texts: list[str | None]) -> pa.Array:
        return pa.array(model.probability(document_statistics([t or "" for t in texts])), pa.float64())

    return text_column(lambda: score, "double")(text)


def known_labels(labels: DataFrame) -> DataFrame:
    """One row (labelled_id, label) per labelled id of (doc_id, label); the largest of several labels counts."""
    return labels.toDF("labelled_id", "label").dropna().groupBy("labelled_id").agg(F.max("label").alias("label"))


def picked_labels(rate: float) -> Column:
    """Whether a labelled id belongs to a share of all, by its hash, so the same ones at any corpus size."""
    return F.pmod(F.xxhash64("labelled_id"), F.lit(1_000_000)) < rate * 1_000_000


def labelled_sample(documents: DataFrame, labels: DataFrame, most_rows: int) -> DataFrame:
    """(text, label) of about ``most_rows`` labelled documents.

    ``labels`` holds (doc_id, label).  Rows are picked by a hash of the id, the same at any corpus size.  The
    picked ids are bounded, so they are broadcast and the documents are not shuffled.
    """
    known = known_labels(labels)
    picked = known.where(picked_labels(most_rows / max(known.count(), 1)))
    texts = documents.select(F.col("doc_id").alias("labelled_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(picked), "labelled_id").select("text", "label")


def learn_quality(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> BoostedTrees:
    """Trees fitted on about ``most_rows`` labelled documents; only their statistics reach the driver."""

    def statistics(texts: list[str | None]) -> pa.Array:
        return pa.array(document_statistics([t or "" for t in texts]).tolist(), pa.list_(pa.float64()))

    rows = (
        labelled_sample(documents, labels, most_rows)
        .select(text_column(lambda: statistics, "array<double>")(F.col("text")).alias("x"), F.col("label").cast("double").alias("y"))
        .toArrow()
    )
    x = np.array(rows["x"].to_pylist(), np.float64).reshape(-1, document_statistics([]).shape[1])
    return train(x, rows["y"].to_numpy())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score (higher is better), predicted (1 from a score of 0.3).

    Labels are learned outside the held-out fifth only.  Null and empty texts are scored alike; repeated rows stay
    repeated; without labels every text gets the same score.
    """
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = learn_quality(documents, labels.where(fold("doc_id", 5) != 0).select("doc_id", "quality"))
    return documents.select(
        "doc_id",
        F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        quality_score(model, F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= CUTOFF).cast("int"))
