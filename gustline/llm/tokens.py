"""Token counts with a lasting cache, keyed by digests of the content and of the tokenizer's version.

Texts are joined to the counts stored for their content.  Of the rest, each distinct content is encoded once and its
count appended to the cache, which later runs over grown or changed tables then find.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from importlib.metadata import version

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.packing import word_tokens
from gustline.llm.texts import slices, table
from gustline.session import new_run_dir

MOST_TOKENS = 2048
ENTRIES = "content binary, n_tokens long"


def counter(path: str, by_word: bool) -> Callable[[list[str]], list[int]]:
    """Counts the tokens of texts by a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    if by_word:
        return lambda texts: [len(ids) // 4 for ids in word_tokens(path).tokens(texts)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer's file and the version of its library."""
    library = "sentencepiece" if path.endswith(".model") else "tokenizers"
    with open(path, "rb") as file:
        return hashlib.sha256(file.read() + f"{library} {version(library)}".encode()).hexdigest()


def content_digest(text: Column, by_word: bool) -> Column:
    """SHA-256 of a text; where white space only separates words, each run of it counts as one blank."""
    return F.unhex(F.sha2(F.regexp_replace(text, r"[ \t\n\x0B\f\r]+", " ") if by_word else text, 256))


def stored_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(content, n_tokens) of one cache folder, each content once; empty before the first run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    exists = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    entries = spark.read.schema(ENTRIES).parquet(folder) if exists else spark.createDataFrame([], ENTRIES)
    return entries.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def token_counts(texts: DataFrame, tokenizer: str, cache: str, by_word: bool = False) -> DataFrame:
    """(id, n_bytes, n_tokens) of (id, text) rows: UTF-8 bytes, and tokens of the whole text without begin or end marks.

    ``cache`` is a folder that all executors share; each tokenizer version has its own part of it.  ``by_word`` is for
    tokenizers that drop white space and never join what it separates.  A null text counts as empty; repeated rows stay
    repeated.  Contents stored twice, as by two runs at once, are read once.
    """
    spark, folder = texts.sparkSession, f"{cache}/{tokenizer_version(tokenizer)}"
    rows = texts.toDF("id", "text").withColumn("text", F.coalesce("text", F.lit("")))
    rows = rows.withColumn("content", content_digest(F.col("text"), by_word))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(tokenizer, by_word)
        for batch in batches:
            at = 0
            for part in slices(batch.column("text")):
                own = batch.column("content").slice(at, len(part))
                at += len(part)
                yield pa.RecordBatch.from_arrays([own, pa.array(count(part), pa.int64())], ["content", "n_tokens"])

    distinct = rows.groupBy("content").agg(F.first("text").alias("text"))
    misses = distinct.join(stored_counts(spark, folder), "content", "left_anti")
    misses.select("content", "text").mapInArrow(encode, ENTRIES).write.mode("append").parquet(folder)
    sizes = rows.select("id", F.octet_length("text").cast("long").alias("n_bytes"), "content")
    return sizes.join(stored_counts(spark, folder), "content").select("id", "n_bytes", "n_tokens")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document by the word-level vocabulary in TOKENIZER_DIR, and whether it is too long.

    The cache is new for each call; pass a lasting folder to ``token_counts`` to keep counts from run to run.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts(documents, tokenizer, new_run_dir(spark, "token_counts"), by_word=True)
    return counted.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > MOST_TOKENS).alias("over_limit"))
