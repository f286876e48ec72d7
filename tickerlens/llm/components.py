"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.session import new_run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a fresh folder of the shared work space and read back, which cuts its lineage."""
    folder = new_run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def hot_joinable(df: DataFrame) -> DataFrame:
    """``df``, for use as one side of a join whose other side has hot keys.

    Adaptive execution splits a hot key only if both sides come from a shuffle made for the join; an
    aggregate, which is already grouped by its key, would keep the key in one task.
    """
    return df.hint("rebalance")


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node of a link; the component is named by its smallest node.

    Nodes are numbers. Each round points every node's larger, then its smaller neighbours at the smallest
    one (large-star and small-star, Kiveris and others, 2014), which needs a number of rounds that grows
    only with the logarithm of the graph. Repeated links and links of a node with itself change nothing.
    """
    edges = stored(_ordered(links.select(F.col(a).alias("hi"), F.col(b).alias("lo"))), "components")
    state = _fingerprint(edges)
    while True:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = _ordered(both.join(hot_joinable(least), "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")))
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        pairs = large.join(hot_joinable(least), "hi").select(F.explode(F.array(F.struct("hi", F.col("m").alias("lo")),
                                                                 F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("p"))
        edges = stored(_ordered(pairs.select("p.hi", "p.lo")), "components")
        before, state = state, _fingerprint(edges)
        if state == before:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
                edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())


def _ordered(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("hi", "lo").alias("hi"), F.least("hi", "lo").alias("lo")).where("hi > lo").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())
