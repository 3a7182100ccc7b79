"""Fill-in-the-middle examples from texts stored as seekable compressed frames.

A text is kept as independent zstandard frames of whole units (a word with the white space before it) and the running
count of units.  Only the frames that hold a cut are unpacked to cut them; all others move to their new place as they
are.  The frames of an example, one after the other, are themselves a valid zstandard stream.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from gustline.llm.texts import slices, table

FRAME_BYTES = 1 << 18
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 50, 80
SEED = 42
EXAMPLES = "n long, form string, prefix_chars long, middle_chars long, frames array<binary>"


def unit_ends(data: bytes) -> np.ndarray:
    """Where each unit ends in a UTF-8 text: after each word, and at the end of white space that closes the text."""
    codes = np.frombuffer(data, np.uint8)
    blank = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    return np.append(ends, len(data)) if data else ends


@lru_cache(maxsize=1)
def codecs() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


def packed(data: bytes) -> bytes:
    return codecs()[0].compress(data)


def unpacked(frame: bytes) -> bytes:
    return codecs()[1].decompress(frame)


def characters(data: bytes) -> int:
    """Code points of a UTF-8 text."""
    return len(data.decode())


class Frames:
    """A text as frames, with the units and characters up to the end of each."""

    def __init__(self, data: bytes) -> None:
        ends = unit_ends(data)
        last = np.flatnonzero(np.diff(ends // FRAME_BYTES, append=-1)) if len(ends) else ends
        bounds = [0, *ends[last].tolist()]
        self.units = [0, *(last + 1).tolist()]
        parts = [data[start:end] for start, end in zip(bounds, bounds[1:])]
        self.frames = [packed(part) for part in parts]
        self.characters = np.concatenate([[0], np.cumsum([characters(part) for part in parts])]).astype(int).tolist()

    def cut(self, unit: int) -> tuple[int, bytes, bytes, int]:
        """Whole frames before a unit count, the cut frame's two parts, and the characters up to the cut."""
        at = int(np.searchsorted(self.units, unit, "right")) - 1
        if self.units[at] == unit:
            return at, b"", b"", self.characters[at]
        data = unpacked(self.frames[at])
        end = int(unit_ends(data)[unit - self.units[at] - 1])
        return at, data[:end], data[end:], self.characters[at] + characters(data[:end])

    def split(self, first: int, second: int) -> tuple[list[bytes], list[bytes], list[bytes], int, int]:
        """Frames of prefix, middle and suffix between two unit counts, and the characters of the first two."""
        (one, head, rest, start), (two, body, tail, end) = self.cut(first), self.cut(second)
        after = one + bool(head)
        if one == two and head:
            middle = [packed(body[len(head) :])] if len(body) > len(head) else []
            suffix = tail
        else:
            middle = [*([packed(rest)] if rest else []), *self.frames[after:two], *([packed(body)] if body else [])]
            suffix = tail
        prefix = [*self.frames[:one], *([packed(head)] if head else [])]
        return prefix, middle, [*([packed(suffix)] if suffix else []), *self.frames[two + bool(body) :]], start, end - start


def example(doc_id: int | None, text: str | None, seed: int = SEED) -> tuple[int, str, int | None, int | None, list[bytes]]:
    """Units, form, characters of prefix and middle, and frames of one example."""
    data = (text or "").encode()
    stored = Frames(data)
    n = stored.units[-1]
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    one, two, plain, order = struct.unpack(">4I", digest[:16])
    if not data or plain % 100 >= PLAIN_PERCENT or any(mark in data for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, stored.frames
    prefix, middle, suffix, start, length = stored.split(*sorted((one % (n + 1), two % (n + 1))))
    head, tail = [packed(PREFIX), *prefix], [packed(SUFFIX), *suffix]
    form = "spm" if order % 100 < SUFFIX_FIRST_PERCENT else "psm"
    return n, form, start, length, [*(tail + head if form == "spm" else head + tail), packed(MIDDLE), *middle]


def restored(frames: Iterable[bytes], form: str) -> Iterator[bytes]:
    """The parts of the text that an example was made from, in order, unpacked one by one."""
    if form == "plain":
        yield from map(unpacked, frames)
        return
    parts: dict[bytes, list[bytes]] = {}
    for frame in frames:
        small = zstandard.frame_content_size(frame) == len(PREFIX)
        if small and (mark := unpacked(frame)) in (PREFIX, SUFFIX, MIDDLE):
            own = parts[mark] = []
        else:
            own.append(frame)
    for mark in (PREFIX, MIDDLE, SUFFIX):
        yield from map(unpacked, parts[mark])


def infilled(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """Fill-in-the-middle examples of (doc_id, text) rows: doc_id, n, form, prefix_chars, middle_chars, frames.

    Where the text is cut and how it is ordered depends on the seed and doc_id alone: as it is (plain), prefix, suffix,
    middle (psm) or suffix, prefix, middle (spm), each behind its mark.  Texts that hold a mark stay plain.  A null
    text counts as empty, a null id as no text in the seed; repeated rows stay repeated.
    """

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text")):
                ids = batch.column("doc_id").slice(at, len(texts))
                at += len(texts)
                columns = zip(*(example(doc_id, text, seed) for doc_id, text in zip(ids.to_pylist(), texts)))
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary())]
                arrays = [ids, *(pa.array(column, kind) for column, kind in zip(columns, kinds))]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", *(field.split()[0] for field in EXAMPLES.split(", "))])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(make, f"doc_id {id_type}, {EXAMPLES}")


@F.arrow_udf(StringType())
def example_text(frames: pa.Array) -> pa.Array:
    """The whole text of each example."""
    return pa.array([b"".join(map(unpacked, own)).decode() for own in frames.to_pylist()], pa.string())


@F.arrow_udf(StructType().add("output", "string").add("restored", "string"))
def digests(frames: pa.Array, form: pa.Array) -> pa.Array:
    """SHA-256 of each example and of the text restored from it, computed frame by frame."""

    def digest(parts: Iterable[bytes]) -> str:
        state = hashlib.sha256()
        for part in parts:
            state.update(part)
        return state.hexdigest()

    rows = zip(frames.to_pylist(), form.to_pylist())
    found = [{"output": digest(map(unpacked, own)), "restored": digest(restored(own, kind))} for own, kind in rows]
    return pa.array(found, pa.struct([("output", pa.string()), ("restored", pa.string())]))


def document_infills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents, by digest, with a digest of the text restored from each."""
    made = infilled(table(spark, data_dir, "documents")).withColumn("digest", digests("frames", "form"))
    output, source = F.col("digest.output").alias("output_sha256"), F.col("digest.restored").alias("restored_sha256")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", output, source)
