"""Shards of near-equal bytes by Karmarkar-Karp differencing.

Rows with one text belong together and go to one shard. Every group starts as a partition of its own, with all
its bytes in one of the shards. Again and again the two partial partitions with the largest spread are
combined, the fullest shard of one with the emptiest of the other, so that spreads cancel out. Blocks of
groups do this in parallel; what they arrive at are partial partitions too, combined in the same way.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.llm.components import hot_joinable, stored

#: Partial partitions combined in one task.
FAN_IN = 20_000
#: Rows of a shard numbered in one task, about.
NUMBERED_TOGETHER = 50_000


def combine(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions (rows of sums for each shard) into one.

    Returns for every partition the place of each of its shards in the result, and the sums of the result.
    """
    n, shards = sums.shape
    parts = [row.tolist() for row in sums]
    heap = [(min(p) - max(p), i) for i, p in enumerate(parts)]
    heapq.heapify(heap)
    merged = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        fullest = sorted(range(shards), key=parts[a].__getitem__, reverse=True)
        emptiest = sorted(range(shards), key=parts[b].__getitem__)
        both = [parts[a][i] + parts[b][j] for i, j in zip(fullest, emptiest)]
        merged.append((a, fullest, b, emptiest))
        heapq.heappush(heap, (min(both) - max(both), len(parts)))
        parts.append(both)
    places = np.zeros((len(parts), shards), dtype=np.int32)
    places[-1] = np.arange(shards)
    for node in range(len(parts) - 1, n - 1, -1):
        a, fullest, b, emptiest = merged[node - n]
        places[a, fullest] = places[b, emptiest] = places[node]
    return places[:n], np.array(parts[-1])


def _size(text: Column) -> Column:
    return (F.octet_length(text) + 1).cast("long")


def place_texts(rows: DataFrame, shards: int) -> DataFrame:
    """``text_hash, shard`` for each distinct text of ``text_hash, size``."""
    groups = rows.groupBy("text_hash").agg(F.sum("size").alias("size"))
    count = groups.count()
    alone = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda i: F.when(i == 0, F.col("size")).otherwise(F.lit(0)).cast("long"))
    nodes = groups.select(F.col("text_hash").alias("node"), alone.alias("sums"))

    def join_up(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node")
        places, total = combine(np.stack(group["sums"].to_list()))
        return pd.DataFrame({"node": group["node"], "parent": key[0], "places": list(places), "total": [total.tolist()] + [None] * (len(group) - 1)})

    levels = []
    while count > 1 or not levels:
        count = -(-max(1, count) // FAN_IN)
        dealt = nodes.withColumn("parent", F.pmod(F.xxhash64("node"), F.lit(count)))
        joined = stored(dealt.groupBy("parent").applyInPandas(join_up, "node long, parent long, places array<int>, total array<long>"), "sharding")
        levels.append(joined.select("node", "parent", "places"))
        nodes = joined.where("total is not null").select(F.col("parent").alias("node"), F.col("total").alias("sums"))
    placed = levels[0].select("node", "parent", F.col("places")[0].alias("shard"))
    for level in levels[1:]:
        above = level.select(F.col("node").alias("_node"), F.col("parent").alias("_parent"), "places")
        placed = placed.join(above, F.col("parent") == F.col("_node")).select("node", F.col("_parent").alias("parent"), F.col("places")[F.col("shard")].alias("shard"))
    return placed.select(F.col("node").alias("text_hash"), "shard")


def add_shards(docs: DataFrame, shards: int = 16, text_col: str = "text") -> DataFrame:
    """``docs`` with ``shard``, such that shards have near-equal bytes; see ``balanced_shards``. A column ``shard`` is replaced."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    placed = stored(place_texts(docs.select(F.xxhash64(text).alias("text_hash"), _size(text).alias("size")), shards), "sharding")
    hashed = docs.drop("shard").withColumn("_text_hash", F.xxhash64(text))
    placed = placed.select(F.col("text_hash").alias("_placed_hash"), F.col("shard").alias("_shard"))
    joined = hashed.join(hot_joinable(placed), F.col("_text_hash") == F.col("_placed_hash"))
    return joined.withColumn("shard", F.col("_shard")).drop("_text_hash", "_placed_hash", "_shard")


def balanced_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col, size, text_crc32, text_hash, shard, slot``.

    ``size`` is the UTF-8 length of the text and 1 for the row. Equal texts share a shard; null counts as the
    empty text. ``slot`` numbers the rows of each shard from 0 without gaps. Repeated rows get a slot each.
    A group with more than its share of all bytes makes its shard larger than the rest. Other columns are
    ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(F.col(id_col).alias("id"), _size(text).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                              F.xxhash64(text).alias("text_hash")), "sharding")
    sharded = rows.join(hot_joinable(place_texts(rows, shards)), "text_hash")
    numbered = with_slots(sharded, "shard", ["id", "text_hash"], rows.count())
    return numbered.select(F.col("id").alias(id_col), "size", "text_crc32", "text_hash", "shard", "slot")


def with_slots(rows: DataFrame, shard_col: str, order: list[str], count: int) -> DataFrame:
    """``rows`` with ``slot``, their number within the shard: counted in parts, then moved up by the parts before."""
    parts = max(64, -(-count // NUMBERED_TOGETHER))
    dealt = stored(rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts))), "sharding")
    before = Window.partitionBy(shard_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(shard_col, "_part").agg(F.count(F.lit(1)).alias("n")).select(shard_col, "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy(shard_col, "_part").orderBy(*order)) - 1
    return dealt.withColumn("_own", own).join(starts, [shard_col, "_part"]).withColumn("slot", (F.col("_start") + F.col("_own")).cast("long")).drop("_part", "_own", "_start")
