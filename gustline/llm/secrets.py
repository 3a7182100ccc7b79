"""Secret scanner: patterns of known credential forms, and sliding-window entropy for the rest.

Strings of credential-like characters are scanned with a window per character class.  The window's Shannon entropy
is kept up to date from the counts of the characters that enter and leave it.  Stretches above the class's limit are
reported unless an allow-list pattern fits the whole string.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.texts import table, text_column

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "entropy")
SHORTEST_VALUE = 6

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Characters of each class, what a run of them must hold, and the entropy, in bits, from which a window is random.  99 in 100
#: random windows of digits and letters of one case reach 3.4; long words do too, so digits must stand in two places.
CLASSES = (
    (re.compile(r"[0-9A-F]{20,}"), None, 3.2),
    (re.compile(r"[a-z0-9]{20,}"), re.compile(r"[0-9][a-z]+[0-9]"), 3.4),
    (re.compile(r"[A-Z0-9]{20,}"), re.compile(r"[0-9][A-Z]+[0-9]"), 3.4),
    (re.compile(r"[A-Za-z0-9]{20,}"), None, 3.9),
    (re.compile(r"[A-Za-z0-9+/_=-]{20,}"), None, 4.0),
)
SYMBOLS = "+/_=-"
MOST_ENCLOSED = 8
#: Harmless strings: UUIDs, plain words and paths or names made of words, numbers.
ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),
    re.compile(r"[A-Za-z]+"),
    re.compile(r"([A-Za-z]+|[0-9]{1,8})([+/_=-]+([A-Za-z]+|[0-9]{1,8}))*[+/_=-]*"),
    re.compile(r"[0-9+/_=-]+"),
)
TERMS = [0.0, *(n * log2(n) for n in range(1, WINDOW + 1))]
SPANS = "array<struct<kind: string, start: int, end: int>>"


def allowed(string: str) -> bool:
    """Whether the allow-list fits: one of its patterns, or a few characters between rows of symbols."""
    enclosed = string[0] in SYMBOLS and string[-1] in SYMBOLS and len(string.strip(SYMBOLS)) <= MOST_ENCLOSED
    return enclosed or any(pattern.fullmatch(string) for pattern in ALLOWED)


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, overlapping ones as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def random_stretches(text: str, limit: float) -> list[tuple[int, int]]:
    """Joined windows of the text whose entropy reaches the limit."""
    counts: dict[str, int] = {}
    total, found = 0.0, []
    for end, new in enumerate(text, 1):
        if end > WINDOW:
            old = text[end - WINDOW - 1]
            n = counts[old]
            total += TERMS[n - 1] - TERMS[n]
            counts[old] = n - 1
        n = counts.get(new, 0)
        total += TERMS[n + 1] - TERMS[n]
        counts[new] = n + 1
        if end >= WINDOW and log2(WINDOW) - total / WINDOW >= limit:
            if found and end - WINDOW <= found[-1][1]:
                found[-1] = (found[-1][0], end)
            else:
                found.append((end - WINDOW, end))
    return found


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every secret, in order; offsets count code points, the end is exclusive."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= SHORTEST_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = merged((start, end) for start, _, end in found)
    for candidate in CANDIDATE.finditer(text):
        if allowed(candidate.group()):
            continue
        stretches = {
            (candidate.start() + run.start() + s, candidate.start() + run.start() + e)
            for characters, held, limit in CLASSES
            for run in characters.finditer(candidate.group())
            if held is None or held.search(run.group())
            for s, e in random_stretches(run.group(), limit)
        }
        for s, e in merged(stretches):
            after = bisect_right(known, s, key=lambda span: span[1])
            if after == len(known) or known[after][0] >= e:
                found.append((s, 3, e))
    return sorted(found)


def find_secrets(text: Column) -> Column:
    """Secrets of a text column as an array of (kind, start, end), by start and then kind; a null text has none."""

    def scan(texts: list[str | None]) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        rows = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in secret_spans(t)] if t else [] for t in texts]
        return pa.array(rows, pa.list_(kind))

    return text_column(lambda: scan, SPANS)(text)


def redact_secrets(text: Column, mark: str = "[SECRET]") -> Column:
    """The text with every secret, or run of overlapping ones, replaced by a mark; null stays null."""

    def clean(text: str | None) -> str | None:
        out, at = [], 0
        for start, _, end in secret_spans(text) if text else []:
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join([*out, text[at:]]) if out else text

    return text_column(lambda: lambda texts: pa.array([clean(t) for t in texts], pa.string()), "string")(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern kind, a digest of the pattern spans, and all spans as text.

    Spans are written kind:start:end and joined by commas.  A null text counts as empty; repeated rows stay repeated.
    """
    scanned = table(spark, data_dir, "documents").select("doc_id", find_secrets(F.col("text")).alias("found"))

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    patterns = F.filter("found", lambda x: x["kind"] != "entropy")
    return scanned.select(
        "doc_id",
        *(number(kind) for kind in KINDS[:3]),
        F.sha2(joined(patterns), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )
