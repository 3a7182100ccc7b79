"""Shared helpers of the text operators: tables, fold numbers, Arrow columns cut by size, code points."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.session import share_package

SLICE_BYTES = 1_000_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    share_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(id_column: str, folds: int) -> Column:
    """crc32 of the id's text modulo ``folds``; null for a null id."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def slices(column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[list[str | None]]:
    """The column's texts in lists of about ``most_bytes``; a longer text stands alone, whole."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), np.int64)
    groups = np.cumsum(sizes) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(column)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield column.slice(start, end - start).to_pylist()


def text_column(build: Callable[[], Callable[[list[str | None]], pa.Array]], result: str) -> Callable[[Column], Column]:
    """A column function over texts: ``build`` makes the scorer once per task, which maps a list of texts to an array.

    Texts reach the scorer whole, in lists bounded by size, so memory does not grow with a partition.
    """

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = build()
        for batch in batches:
            parts = [scorer(texts) for texts in slices(batch)]
            yield pa.concat_arrays(parts) if parts else scorer([])

    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(score, result)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in a row, and the offsets where each text starts and the last one ends."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    return codes, np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)]).astype(np.int64)


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (one per code point) over each text."""
    totals = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return totals[bounds[1:]] - totals[bounds[:-1]]


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point, whether it is a letter of any script."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
