"""Toxicity scores from a small convolutional text classifier, trained on all labelled documents.

A word's embedding is the mean of hashed table rows for the word and its first letters, so inflected forms of a
known word stay close to it.  Filters of several widths slide over the words, each keeps its few largest responses in
the text, so that one chance hit weighs less than several, and a logistic layer turns these into a score.  Cut-offs differ between languages: texts are grouped by their
short function words, and each group's scores are shifted so that its own best cut-off lands on the common one.

A first network is fitted on a few thousand documents.  Spark tasks then go on from it, each over its share of all other
labelled documents, and their changes are averaged.  Every document is scored just before a task learns from it, so
that the cut-offs too rest on all documents, none of them known to the network that scored it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.minhash import likely_in
from gustline.llm.quality import known_labels, picked_labels
from gustline.llm.texts import fold, slices, table, text_column

CUTOFF = 0.3
ROWS = 2**16
DIMENSIONS = 12
WIDTHS = (1, 2, 3)
FILTERS = 8
PEAKS = 3
STEMS = (4, 5, 6)
LANGUAGE_BINS = 64
LANGUAGE_GROUPS = 8
MOST_CACHED = 300_000
BATCH = 32
#: Labelled documents that one task learns from; each task returns a share as large as the words it has seen.
TASK_ROWS = 4000
#: Margins are counted in steps of 0.01 from -30 to 30.
MARGIN_STEPS = 100
MOST_MARGIN = 30
WORD = re.compile(r"[^\W\d_]+")


def word_rows(word: str) -> tuple[int, ...]:
    """Embedding rows of a word and its stems, then its bin among short words (the last bin: a longer word)."""
    own = zlib.crc32(word.encode("utf-8", "surrogatepass"))
    stems = (zlib.crc32(word[:n].encode("utf-8", "surrogatepass"), 1) for n in STEMS)
    return own % ROWS, *(s % ROWS for s in stems), own % LANGUAGE_BINS if len(word) <= 3 else LANGUAGE_BINS


class WordIndex:
    """Numbers the words of texts in order of appearance and keeps the embedding rows of each."""

    def __init__(self) -> None:
        self.known: dict[str, int] = {}
        self.rows = np.zeros((0, len(STEMS) + 2), np.int32)

    def numbers(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of every word of every text, and the texts' offsets; a text without words gets one empty word."""
        known, found, lengths, added = self.known, [], [], []
        for text in texts:
            words = WORD.findall(text.lower()) or [""]
            numbers = list(map(known.get, words))
            if None in numbers:
                for word in words:
                    if word not in known:
                        known[word] = len(known)
                        added.append(word_rows(word))
                numbers = list(map(known.get, words))
            found += numbers
            lengths.append(len(words))
        self.rows = np.concatenate([self.rows, np.array(added, np.int32).reshape(-1, len(STEMS) + 2)])
        return np.array(found, np.int64), np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


@dataclass
class TextConvolution:
    """The network's weights, the function-word centres of the language groups and their score shifts."""

    table: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    intercept: float
    centres: np.ndarray
    shifts: np.ndarray

    def embed(self, rows: np.ndarray) -> np.ndarray:
        return self.table[rows[:, :-1]].mean(axis=1)

    def responses(self, embedded: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """Response of each filter width at each word; a window ends with its text."""
        padded = np.concatenate([embedded, np.zeros((max(WIDTHS), DIMENSIONS), np.float32)])
        found = []
        for width, kernel in zip(WIDTHS, self.filters):
            out = embedded @ kernel[0]
            for step in range(1, width):
                shifted = padded[step : step + len(embedded)].copy()
                ends = np.concatenate([bounds[1:] - s - 1 for s in range(step)])
                shifted[ends[ends >= 0]] = 0
                out += shifted @ kernel[step]
            found.append(out)
        return found

    def margins(self, embedded: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        if len(bounds) == 1:
            return np.zeros(0)
        tops = peaks(np.concatenate(self.responses(embedded, bounds), axis=1), bounds)
        return sum(np.maximum(top + self.bias, 0) for top, _ in tops) @ self.weights + self.intercept

    def groups(self, bins: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return nearest(function_words(bins, bounds), self.centres)

    def probability(self, embedded: np.ndarray, bins: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(embedded, bounds) + self.shifts[self.groups(bins, bounds)], -30, 30)))


def peaks(responses: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's largest response per filter and where it stands, then the next smaller value, ``PEAKS`` times.

    Equal responses, as of a repeated word, count once; what a short text lacks is minus infinity.  ``responses`` is
    used up.
    """
    for _ in range(PEAKS):
        top = np.maximum.reduceat(responses, bounds[:-1], axis=0)
        at_top = responses == np.repeat(top, np.diff(bounds), axis=0)
        yield top, at_top
        responses[at_top] = -np.inf


def function_words(bins: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Unit histogram of each text's short words."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    cells = np.bincount(owner * (LANGUAGE_BINS + 1) + bins, minlength=(len(bounds) - 1) * (LANGUAGE_BINS + 1))
    counts = cells.reshape(-1, LANGUAGE_BINS + 1)[:, :-1].astype(np.float64)
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T).argmax(axis=1) if len(points) else np.zeros(0, np.int64)


def language_centres(points: np.ndarray) -> np.ndarray:
    """Directions of the main groups of short-word histograms (spherical k-means, spread-out start)."""
    centres = points[:1]
    while len(centres) < min(LANGUAGE_GROUPS, len(points)):
        centres = np.vstack([centres, points[(points @ centres.T).max(axis=1).argmin()]])
    for _ in range(10):
        group = nearest(points, centres)
        sums = np.stack([points[group == g].sum(axis=0) if (group == g).any() else centres[g] for g in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def best_shift(margins: np.ndarray, hits: np.ndarray, texts: np.ndarray) -> float:
    """What to add to margins so that the cut-off with the best F1 lands on the common cut-off.

    ``texts`` counts the texts at each margin, ``hits`` the toxic ones among them."""
    order = np.argsort(-margins)
    f1 = 2 * np.cumsum(hits[order]) / (np.cumsum(texts[order]) + max(hits.sum(), 1))
    at = int(f1.argmax())
    below = margins[order[at + 1]] if at + 1 < len(margins) else margins[order[at]] - 1
    middle = (margins[order[at]] + below) / 2
    return float(np.log(CUTOFF / (1 - CUTOFF)) - middle)


def group_shifts(group: np.ndarray, margins: np.ndarray, hits: np.ndarray, texts: np.ndarray, groups: int) -> np.ndarray:
    """The best shift of each language group; a group with few toxic texts gets that of all texts."""
    overall = best_shift(margins, hits, texts) if hits.any() else 0.0
    own = [group == g for g in range(groups)]
    return np.array([best_shift(margins[o], hits[o], texts[o]) if hits[o].sum() >= 10 else overall for o in own])


@dataclass
class Training:
    """A network and the squared gradients that its AdaGrad steps have summed up."""

    model: TextConvolution
    squares: list[np.ndarray]
    rate: float = 0.05

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> Training:
        width = len(WIDTHS) * FILTERS
        model = TextConvolution(
            rng.normal(0, 0.1, (ROWS, DIMENSIONS)).astype(np.float32),
            [rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS],
            np.zeros(width, np.float32),
            np.abs(rng.normal(0.3, 0.1, width)).astype(np.float32),
            -1.0,
            np.zeros((1, LANGUAGE_BINS)),
            np.zeros(1),
        )
        return cls(model, [np.full(a.shape, 1e-3, np.float32) for a in (model.table, *model.filters, model.bias, model.weights)])

    def step(self, array: np.ndarray, squares: np.ndarray, gradient: np.ndarray, at=slice(None)) -> None:
        squares[at] += gradient**2
        array[at] -= self.rate * gradient / np.sqrt(squares[at])

    def learn(self, own: np.ndarray, edges: np.ndarray, y: np.ndarray, balance: np.ndarray, heard: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """One step on the words that won the max pooling.  Returns the texts' margins before it and the changed table rows.

        ``own`` holds the embedding rows of all words, ``edges`` the texts' offsets, ``heard`` is false for dropped words."""
        model, (of_table, *of_filters, of_bias, of_weights) = self.model, self.squares
        embedded = model.embed(own)
        if heard is not None:
            embedded *= heard[:, None]
        found = model.responses(embedded, edges)
        ends, place = np.tile(edges[1:, None], (PEAKS, 1)), np.arange(len(own))[:, None]
        tops, at = [], []
        for top, at_top in peaks(np.concatenate(found, axis=1), edges):
            tops.append(np.maximum(top + model.bias, 0))
            at.append(np.minimum.reduceat(np.where(at_top, place, len(own)), edges[:-1], axis=0))
        at, pooled = np.concatenate(at), sum(tops)
        margins = pooled @ model.weights + model.intercept
        p = 1 / (1 + np.exp(-np.clip(margins, -30, 30)))
        error = ((p - y) * balance / len(y)).astype(np.float32)
        back = np.tile(error, PEAKS)[:, None] * model.weights * (np.concatenate(tops) > 0)
        touched, changes = [], []
        for k, w in enumerate(WIDTHS):
            columns = slice(k * FILTERS, (k + 1) * FILTERS)
            kernel = np.zeros_like(model.filters[k])
            for j in range(w):
                place = at[:, columns] + j
                inside = place < ends
                source = embedded[np.minimum(place, len(embedded) - 1)] * inside[..., None]
                kernel[j] = np.einsum("nf,nfd->df", back[:, columns], source)
                used = inside & (back[:, columns] != 0)
                change = back[:, columns, None] * model.filters[k][j].T[None]
                touched.append(own[place[used], :-1])
                changes.append(change[used])
            self.step(model.filters[k], of_filters[k], kernel)
        places, change = np.concatenate(touched), np.concatenate(changes) / (len(STEMS) + 1)
        distinct, inverse = np.unique(places, return_inverse=True)
        total = np.zeros((len(distinct), DIMENSIONS), np.float32)
        np.add.at(total, inverse.reshape(places.shape), change[:, None, :])
        self.step(model.table, of_table, total, distinct)
        self.step(model.weights, of_weights, error @ pooled)
        self.step(model.bias, of_bias, back.sum(axis=0))
        model.intercept -= self.rate * float(error.sum())
        return margins, distinct


def class_balance(y: np.ndarray, toxic_share: float) -> np.ndarray:
    """Weights that let toxic and other texts count alike."""
    return np.where(y > 0, 0.5 / max(toxic_share, 1e-3), 0.5 / max(1 - toxic_share, 1e-3))


def margin_counts(group: np.ndarray, margins: np.ndarray, y: np.ndarray, groups: int) -> np.ndarray:
    """Number of other and of toxic texts by language group and rounded margin."""
    steps = 2 * MOST_MARGIN * MARGIN_STEPS + 1
    at = np.rint((np.clip(margins, -MOST_MARGIN, MOST_MARGIN) + MOST_MARGIN) * MARGIN_STEPS).astype(np.int64)
    return np.bincount((group * steps + at) * 2 + (y > 0), minlength=groups * steps * 2).reshape(groups, steps, 2)


def train_convolution(
    index: np.ndarray, numbers: np.ndarray, bounds: np.ndarray, y: np.ndarray, steps: int = 1500, dropped: float = 0.2
) -> tuple[Training, np.ndarray]:
    """Fits a first network, with a share of the words dropped in each step so that no single rare word carries a text;
    calibrates on a tenth left aside, whose ``margin_counts`` are returned too.

    ``index`` holds each word's embedding rows, ``numbers`` the words of all texts in a row."""
    rng = np.random.default_rng(11)
    training = Training.fresh(rng)
    model = training.model
    if len(y) < 20 or y.min() == y.max():
        return training, margin_counts(*np.zeros((3, 0), np.int64), 1)
    aside = np.arange(len(y)) % 10 == 0
    balance = class_balance(y, y.mean())
    for _ in range(-(-steps * BATCH // len(y))):
        order = rng.permutation(np.flatnonzero(~aside))
        for start in range(0, len(order), BATCH):
            picked = order[start : start + BATCH]
            own = index[np.concatenate([numbers[bounds[i] : bounds[i + 1]] for i in picked])]
            edges = np.concatenate([[0], np.cumsum([bounds[i + 1] - bounds[i] for i in picked])]).astype(np.int64)
            training.learn(own, edges, y[picked], balance[picked], rng.random(len(own)) >= dropped)
    words = model.embed(index)
    parts = [(numbers[bounds[i] : bounds[i + 1]], bounds[i : i + 2] - bounds[i]) for i in range(len(y))]
    histograms = np.concatenate([function_words(index[own, -1], edges) for own, edges in parts])
    model.centres = language_centres(histograms)
    group = nearest(histograms, model.centres)[aside]
    margins = np.concatenate([model.margins(words[own], edges) for (own, edges), a in zip(parts, aside) if a])
    model.shifts = group_shifts(group, margins, y[aside], np.ones(len(margins)), len(model.centres))
    return training, margin_counts(group, margins, y[aside], len(model.centres))


def weight_rows(model: TextConvolution) -> np.ndarray:
    """All weights in rows as long as an embedding: the table, then filters, bias, output weights and intercept."""
    rest = np.concatenate([*(f.ravel() for f in model.filters), model.bias, model.weights, [model.intercept]])
    return np.concatenate([model.table, np.pad(rest, (0, -len(rest) % DIMENSIONS)).reshape(-1, DIMENSIONS)]).astype(np.float64)


def set_weights(model: TextConvolution, rows: np.ndarray) -> None:
    """Takes over weights laid out by ``weight_rows``."""
    model.table, rest = rows[:ROWS].astype(np.float32), rows[ROWS:].ravel()
    sizes = [f.size for f in model.filters] + [model.bias.size, model.weights.size, 1]
    *filters, bias, weights, intercept, _ = np.split(rest, np.cumsum(sizes))
    model.filters = [new.reshape(old.shape).astype(np.float32) for new, old in zip(filters, model.filters)]
    model.bias, model.weights, model.intercept = bias.astype(np.float32), weights.astype(np.float32), float(intercept[0])


SHARES = ["part string", "place int", "times double", *(f"v{i} double" for i in range(DIMENSIONS))]


def shares(part: str, place: np.ndarray, times: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """What a task adds to the sums of one part of the network, a row per place."""
    values = np.pad(values, ((0, 0), (0, DIMENSIONS - values.shape[1])))
    columns = [pa.array([part] * len(place), pa.string()), pa.array(place, pa.int32()), pa.array(times, pa.float64())]
    return pa.RecordBatch.from_arrays(columns + [pa.array(v, pa.float64()) for v in values.T.copy()], [c.split()[0] for c in SHARES])


def continued(start: Training, toxic_share: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that goes on from ``start`` over its (text, label) rows and returns its changes, margins and short words."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        training, index, centres = deepcopy(start), WordIndex(), start.model.centres
        before = weight_rows(start.model)
        times, counts, words = np.zeros(len(before)), 0, np.zeros((len(centres), LANGUAGE_BINS))
        for batch in batches:
            labels, first = batch.column("label").to_numpy(zero_copy_only=False).astype(np.float64), 0
            for texts in slices(batch.column("text")):
                if len(index.known) > MOST_CACHED:
                    index = WordIndex()
                numbers, bounds = index.numbers(texts)
                y, own, margins = labels[first : first + len(texts)], index.rows[numbers], []
                first += len(texts)
                for at in range(0, len(texts), BATCH):
                    edges, some = bounds[at : at + BATCH + 1], y[at : at + BATCH]
                    margin, changed = training.learn(own[edges[0] : edges[-1]], edges - edges[0], some, class_balance(some, toxic_share))
                    margins.append(margin)
                    times[changed] += 1
                    times[ROWS:] += 1
                histograms = function_words(own[:, -1], bounds)
                group = nearest(histograms, centres)
                np.add.at(words, group, histograms)
                counts = counts + margin_counts(group, np.concatenate(margins), y, len(centres))
        changed = np.flatnonzero(times)
        if len(changed):
            yield shares("weights", changed, times[changed], (weight_rows(training.model) - before)[changed] * times[changed, None])
            counts, words = counts.reshape(-1, 2), words.reshape(-1, 1)
            for part, values in (("margins", counts), ("words", words)):
                place = np.flatnonzero(values.any(axis=1))
                yield shares(part, place, np.ones(len(place)), values[place])

    return learn


def learn_from_all(start: Training, counts: np.ndarray, labelled: DataFrame, toxic_share: float) -> TextConvolution:
    """The network after Spark tasks went on from ``start`` over all rows of (text, label).

    A weight changes by the mean of the tasks' changes, each counted by the steps that touched it, so what one task alone
    has learned about a rare word stays whole.  The sums are made by Spark: what reaches the driver is as large as the
    network, however many tasks there are.  ``counts`` are the ``margin_counts`` of texts checked before.
    """
    summed = labelled.mapInArrow(continued(start, toxic_share), ", ".join(SHARES)).groupBy("part", "place")
    found = summed.agg(*(F.sum(c.split()[0]).alias(c.split()[0]) for c in SHARES[2:])).toArrow()

    def part(name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = found.filter(pc.equal(found["part"], name))
        return rows["place"].to_numpy(), rows["times"].to_numpy(), np.column_stack([rows[f"v{i}"].to_numpy() for i in range(DIMENSIONS)])

    model, groups = deepcopy(start.model), len(start.model.centres)
    weights = weight_rows(model)
    place, times, changes = part("weights")
    weights[place] += changes / times[:, None]
    set_weights(model, weights)
    place, _, words = part("words")
    sums = np.zeros(groups * LANGUAGE_BINS)
    sums[place] = words[:, 0]
    sums = sums.reshape(groups, LANGUAGE_BINS)
    model.centres = np.where(sums.any(axis=1, keepdims=True), sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9), model.centres)
    place, _, margins = part("margins")
    counts = counts.reshape(-1, 2).astype(np.float64)
    counts[place] += margins[:, :2]
    place = np.flatnonzero(counts.any(axis=1))
    group, at = np.divmod(place, len(counts) // groups)
    model.shifts = group_shifts(group, at / MARGIN_STEPS - MOST_MARGIN, counts[place, 1], counts[place].sum(axis=1), groups)
    return model


def with_labels(texts: DataFrame, known: DataFrame) -> DataFrame:
    """(text, label) of the texts (labelled_id, text) that have a label in ``known``.

    Only texts that may have one are shuffled, and none are sorted: labels are the small side of each partition.
    """
    node = F.xxhash64("labelled_id").alias("node")
    likely = texts.select("*", node).where(likely_in(known.select(node))).drop("node")
    return likely.join(known.hint("shuffle_hash"), "labelled_id").select("text", "label")


def learn_toxicity(documents: DataFrame, labels: DataFrame, first_rows: int = 8000) -> TextConvolution:
    """The network fitted on all labelled documents.

    About ``first_rows`` of them make the first network; their words reach the driver as table rows.  Spark tasks learn
    from all others.  ``labels`` holds (doc_id, label).
    """
    known = known_labels(labels)
    rows, toxic_share = known.agg(F.count("*"), F.coalesce(F.avg((F.col("label") > 0).cast("int")), F.lit(0.0))).first()
    first = picked_labels(first_rows / max(rows, 1))
    texts = documents.select(F.col("doc_id").alias("labelled_id"), F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(known.where(first)), "labelled_id").select("text", "label").toArrow()
    index, found, bounds = WordIndex(), [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for chunk in sample["text"].chunks:
        for part in slices(chunk):
            numbers, edges = index.numbers(part)
            found.append(numbers.astype(np.int32))
            bounds.append(edges[1:] + bounds[-1][-1])
    y = sample["label"].to_numpy().astype(np.float64)
    start, counts = train_convolution(index.rows, np.concatenate(found), np.concatenate(bounds), y)
    if rows <= first_rows:
        return start.model
    others = with_labels(texts.where(~first), known.where(~first)).coalesce(-(-(rows - first_rows) // TASK_ROWS))
    return learn_from_all(start, counts, others, toxic_share)


def toxicity_score(model: TextConvolution, text: Column) -> Column:
    """Score from 0 to 1 of a text column; a null text scores as an empty one."""

    def build():
        index, embedded = WordIndex(), np.zeros((0, DIMENSIONS), np.float32)

        def score(texts: list[str | None]) -> pa.Array:
            nonlocal index, embedded
            if len(index.known) > MOST_CACHED:
                index, embedded = WordIndex(), embedded[:0]
            numbers, bounds = index.numbers([t or "" for t in texts])
            embedded = np.concatenate([embedded, model.embed(index.rows[len(embedded) :])])
            scores = [np.zeros(0)]
            # A few texts at a time, so that the responses of all filters stay in the processor's cache.
            for at in range(0, len(texts), BATCH):
                edges = bounds[at : at + BATCH + 1]
                own = numbers[edges[0] : edges[-1]]
                scores.append(model.probability(embedded[own], index.rows[own, -1], edges - edges[0]))
            return pa.array(np.concatenate(scores), pa.float64())

        return score

    return text_column(build, "double")(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score (higher is more toxic), predicted (1 from a score of 0.3).

    Labels are learned outside the held-out quarter only.  Null and empty texts are scored alike; repeated rows stay
    repeated; without labels of both kinds the network stays untrained.
    """
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    learned = fold("doc_id", 4) != 2
    model = learn_toxicity(documents.where(learned), labels.where(learned).select("doc_id", "toxic"))
    return documents.select(
        "doc_id",
        F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        toxicity_score(model, F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= CUTOFF).cast("int"))
