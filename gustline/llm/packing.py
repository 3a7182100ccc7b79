"""Packs tokenized documents into training sequences of several context sizes, without padding.

Context sizes are powers of two, from the shortest to the longest.  A document that fills the longest window is cut
into such windows; what remains belongs to the tier of its length, the smallest context size that holds it.  Each tier
is packed into windows of its own size.  The longest remainder of a tier opens a window, and its gap is filled from
the shorter tiers with the longest piece that fits; the last gap is closed by cutting the shortest piece that is
longer.  The tiers take turns, so that the gaps of long windows do not use up the short documents.  Only what a task
has left at its end may go to windows below the shortest context size.  Windows are dealt to step groups so that each
group gets a like mix of context sizes, and of single documents and many short ones.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from gustline.llm.texts import slices, table

SHORTEST, LONGEST = 256, 2048
END_OF_DOCUMENT = np.array([1], "<u4").tobytes()
STEP_SEQUENCES = 32
SLICE_BYTES = 3_000_000
MOST_CACHED = 1_500_000
#: Control characters that Python counts as white space and the tokenizer does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, context int, step_group long"
)


class WordTokens:
    """Token ids of texts, as little-endian 32-bit bytes.

    The tokenizer drops white space and never joins what it separates, so ids are kept per word, up to a bound.  A
    word is known by its 128-bit digest and all ids lie in one array, which takes about 40 bytes a word.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.digests = np.zeros((2, 0), np.uint64)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def places(self, words: list[str]) -> np.ndarray:
        """Where each of the distinct words is kept; new ones are encoded and added in order of their digests."""
        digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64).reshape(-1, 2).T
        order = np.lexsort(digests[::-1])
        digests = digests[:, order]
        at = np.searchsorted(self.digests[0], digests[0])
        met = at < len(self.starts)
        met[met] = (self.digests[:, at[met]] == digests[:, met]).all(axis=0)
        new = np.flatnonzero(~met)
        found = self.encode([words[i] for i in order[new]])
        sizes = np.array([len(ids) for ids in found], np.int64)
        self.starts = np.insert(self.starts, at[new], len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at[new], sizes)
        self.digests = np.insert(self.digests, at[new], digests[:, new], axis=1)
        self.ids = np.concatenate([self.ids, *found])
        places = np.empty(len(order), np.int64)
        places[order] = at + np.cumsum(~met) - ~met
        return places

    def tokens(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        if len(self.starts) > MOST_CACHED:
            self.forget()
        whole = {i: self.encode([t])[0].tobytes() for i, t in enumerate(texts) if any(map(t.__contains__, SEPARATORS))}
        words = pc.utf8_split_whitespace(pa.array(["" if i in whole else t for i, t in enumerate(texts)], pa.string()))
        coded = words.flatten().dictionary_encode()
        at = self.places(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        sizes = self.sizes[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[at] - ends[:-1], sizes)]
        bounds = ends[words.offsets.to_numpy()].tolist()
        return [whole.get(i) or ids[start:end].tobytes() for i, (start, end) in enumerate(zip(bounds, bounds[1:]))]


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """The tokenizer of this worker process, so later tasks find the words of earlier ones."""
    return WordTokens(path)


class Packer:
    """Fills sequences with pieces (length, document, start); ``sequences`` holds those that are full."""

    def __init__(self, longest: int = LONGEST) -> None:
        self.longest = self.size = longest
        self.waiting: list[tuple[int, int, int]] = []
        self.tokens = 0
        self.sequences: list[list[tuple[int, int, int]]] = []

    def add(self, document: int, length: int) -> None:
        """Cuts full windows off a document; its remainder waits in order of length, which keeps the tiers apart."""
        full = length // self.longest * self.longest
        self.sequences += [[(self.longest, document, start)] for start in range(0, full, self.longest)]
        if length > full:
            self.put((length - full, document, full))

    def put(self, piece: tuple[int, int, int]) -> None:
        self.waiting.insert(bisect_left(self.waiting, piece), piece)
        self.tokens += piece[0]

    def take(self, at: int) -> tuple[int, int, int]:
        self.tokens -= self.waiting[at][0]
        return self.waiting.pop(at)

    def next_size(self) -> int:
        """Context size of the next tier below the last one that has a piece waiting, or else of the longest piece."""
        shorter = bisect_right(self.waiting, (self.size // 2, 1 << 62, 0)) if self.size > SHORTEST else 0
        length = self.waiting[shorter - 1][0] if shorter else self.waiting[-1][0]
        self.size = min(max(1 << (length - 1).bit_length(), SHORTEST), self.longest)
        return self.size

    def fill(self, size: int) -> None:
        """One sequence of exactly ``size`` tokens; at least as many must wait."""
        pieces, gap = [], size
        while gap:
            at = bisect_right(self.waiting, (gap, 1 << 62, 0)) - 1
            fits = at >= 0 and (self.waiting[at][0] == gap or self.waiting[at][0] * 8 >= gap or at + 1 == len(self.waiting))
            length, document, start = self.take(at if fits else at + 1)
            if length > gap:
                self.put((length - gap, document, start + gap))
                length = gap
            pieces.append((length, document, start))
            gap -= length
        self.sequences.append(pieces)

    def pack(self, last: bool = False) -> list[list[tuple[int, int, int]]]:
        """Full sequences so far; with ``last``, also smaller ones that hold all the rest."""
        while self.tokens >= self.longest:
            self.fill(self.next_size())
        while last and self.tokens:
            self.fill(min(self.next_size(), 1 << self.tokens.bit_length() - 1))
        done, self.sequences = self.sequences, []
        return done


def packed_sequences(documents: DataFrame, tokenizer: str, longest: int = LONGEST) -> DataFrame:
    """Pieces of all (doc_id, text) rows in sequences of at most ``longest`` tokens (a power of two).

    Per piece: where it starts in its document, its length and CRC-32 of its ids, the document's tokens, its sequence
    and offset there, the sequence's context size and its step group.  Each document ends with one end mark, so a null
    or empty text is a single token; repeated rows are packed each on their own.  Tasks pack their own rows as a
    stream: nothing is shuffled, and only remainders shorter than one sequence in total wait from batch to batch.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = word_tokens(tokenizer), Packer(longest)
        number = TaskContext.get().partitionId() << 33
        held: dict[int, tuple[int | None, bytes]] = {}
        count = 0

        def rows(last: bool) -> pa.RecordBatch:
            nonlocal number, held
            sequences, out = packer.pack(last), []
            groups = -(-len(sequences) // STEP_SEQUENCES)
            contexts = [sum(length for length, _, _ in pieces) for pieces in sequences]
            for rank, i in enumerate(sorted(range(len(sequences)), key=lambda i: (contexts[i], len(sequences[i])))):
                offset, context = 0, contexts[i]
                for length, document, start in sequences[i]:
                    doc_id, ids = held[document]
                    crc = zlib.crc32(memoryview(ids)[4 * start : 4 * (start + length)])
                    out.append((doc_id, start, length, crc, len(ids) // 4, number + i, offset, context, number + rank % groups))
                    offset += length
            number += len(sequences)
            held = {document: held[document] for _, document, _ in packer.waiting}
            names = [f.split()[0] for f in PIECES.split(", ")]
            columns = list(zip(*out)) or [()] * len(names)
            kinds = [pa.int32() if name == "context" else pa.int64() for name in names]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            at, doc_ids = 0, batch.column("doc_id").to_pylist()
            for texts in slices(batch.column("text"), SLICE_BYTES):
                for doc_id, ids in zip(doc_ids[at : at + len(texts)], words.tokens([t or "" for t in texts])):
                    held[count] = doc_id, ids + END_OF_DOCUMENT
                    packer.add(count, len(ids) // 4 + 1)
                    count += 1
                at += len(texts)
                yield rows(last=False)
        yield rows(last=True)

    return documents.select("doc_id", "text").mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens of the word-level vocabulary in TOKENIZER_DIR."""
    return packed_sequences(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
