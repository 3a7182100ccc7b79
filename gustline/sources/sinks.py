"""Writing job outputs.

Outputs go to folders the caller names; nothing here deletes a folder.  A run
writes into a fresh folder (see ``gustline.session.new_run_dir``) and reads
its result back, which also cuts the lineage of long jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  cluster: bool = True) -> str:
    """Write ``df`` as Parquet to a new folder ``path``.

    With ``partition_by``, rows are first gathered by the first of those
    columns, so that one task writes each top folder whole and the commit moves
    it in one step, however many folders it holds; adaptive execution splits a
    large folder's rows over several tasks.
    """
    writer_df = df.hint("rebalance", partition_by[0]) if (partition_by and cluster) else df
    w = writer_df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, sort_by: list[str] | None = None) -> str:
    """Write ``df`` as one CSV file set with a header, optionally range-sorted.

    ``orderBy`` range-partitions the rows, so the part files hold consecutive
    key ranges and read in order when listed by name.
    """
    out = df.orderBy(*sort_by) if sort_by else df
    (out.write.mode("errorifexists").option("header", True)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))
    return path
