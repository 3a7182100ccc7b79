"""Connected components of a large set of links, computed by joins and minima alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.session import new_run_dir


def stored(rows: DataFrame, folder: str) -> DataFrame:
    """The rows written to the shared folder and read back: cuts lineage and survives lost executors."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the (a, b) links; the component is its smallest node.

    Links are redirected to ever smaller neighbours, first at the far end, then at the near end, until every node
    links straight to its component's smallest.  The number of passes grows with the logarithm of the longest path.
    """
    folder = new_run_dir(links.sparkSession, "components")
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    pairs, before, step = stored(pairs, f"{folder}/0"), None, 0
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs.union(pairs.select("component", "component").distinct())
        before, step = state, step + 1
        both = pairs.union(pairs.select("component", "node"))
        least = both.groupBy("node").agg(F.min("component").alias("least")).withColumn("least", F.least("node", "least"))
        far = both.where("component > node").join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        far = far.where("node != component").distinct()
        least = far.groupBy("node").agg(F.min("component").alias("least"))
        near = far.join(least, "node").select(F.explode(F.array("node", "component")).alias("node"), F.col("least").alias("component"))
        pairs = stored(near.where("node != component").distinct(), f"{folder}/{step}")
