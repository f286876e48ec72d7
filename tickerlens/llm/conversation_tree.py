"""The tree of all prefixes of conversations, built with ROLLUP.

Every distinct way in which conversations begin is a node. The turns of a conversation stand side by side, as ids
in eight columns, and ROLLUP over these aggregates all prefixes in one pass. Longer conversations go on in further
rows of eight, which are keyed by the node that the row before has reached. Sums over whole subtrees need no walk
through the tree: every node is named after the smallest conversation that passes it, so a conversation names an
unbroken path up to its end, and what it adds to the nodes above depends only on where that path begins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tickerlens.llm.components import hot_joinable, stored
from tickerlens.operators.registry import number_in_order

#: Turns side by side in one row.
WIDTH = 8
#: Rows of a conversation that running sums go through together; of very long conversations, each such part is a group.
_PART = 1024
_TURNS = [f"t{i}" for i in range(1, WIDTH + 1)]


class ConversationTree(NamedTuple):
    #: ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes`` for each node.
    nodes: DataFrame
    #: ``conv_id, node_conv_id, depth``: the node at which each conversation ends.
    ends: DataFrame


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                      role_col: str = "role", text_col: str = "text") -> ConversationTree:
    """The prefixes that conversations share, and how much text a store that keeps shared turns once saves.

    A node is a sequence of turns (role and text) with which conversations begin; ``conv_id`` is the smallest of
    them and ``depth`` the number of turns. The root has depth 0 and no parent. ``n_convs`` counts the
    conversations that begin so, ``n_leaves`` the nodes without children in the subtree, and ``saved_bytes`` what
    keeping each turn of the subtree once saves (UTF-8 bytes of texts).

    Turns are in order of ``turn_col``, null first; turns that tie are in an arbitrary order that depends on their
    content only. A null role or text counts as empty. Repeated rows are turns of their own. Rows without an id
    are left out. ``conversations`` may list ids of further conversations, which have no turns. Without any
    conversation there is no node. Other columns are ignored. Turns are told apart by 128 bits of hashes.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    # Stored, since numbering goes through its rows twice: to sample their order, and to sort them.
    light = stored(turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"), F.xxhash64(role, text).alias("u"),
        F.xxhash64(F.lit(1), text, role).alias("v"), F.octet_length(text).cast("long").alias("bytes")), "conversation-texts")
    spark = turns.sparkSession
    numbered = number_in_order(light, ["conv", "turn", "u", "v"], 0, "n", slices=int(spark.conf.get("spark.sql.shuffle.partitions")))
    first = numbered.groupBy("conv").agg(F.min("n").alias("first"))
    placed = numbered.join(hot_joinable(first), "conv").select("conv", (F.col("n") - F.col("first")).alias("p"), "u", "v", "bytes")
    placed = stored(placed.select("*", *_prints(F.col("p"), F.col("u"), F.col("v"))), "conversation-turns")

    counted = placed.select("conv", F.lit(1).cast("long").alias("turns"), "f1", "f2", "bytes")
    if conversations is not None:
        # Ids alone change no sum, and bring in the conversations without turns.
        none = [F.lit(0).cast("long").alias(c) for c in ("turns", "f1", "f2", "bytes")]
        counted = counted.unionByName(conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("conv"), *none))
    convs = stored(counted.groupBy("conv").agg(
        F.sum("turns").alias("depth"), F.bit_xor("f1").alias("k1"), F.bit_xor("f2").alias("k2"), F.sum("bytes").alias("bytes")), "conversations")
    silent = convs.where("depth = 0").select("conv", F.col("depth").alias("block"), "k1", "k2")
    blocks = stored(_blocks(placed).unionByName(silent, allowMissingColumns=True), "conversation-blocks")

    named = stored(_nodes(blocks), "conversation-nodes")
    # The nodes named after one conversation are a path; its first node hangs on another path.
    paths = named.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max("depth").alias("end"), F.min_by(F.struct("p1", "p2", "before"), "depth").alias("at"))
    shared = named.where("n_convs > 1").select(F.col("conv_id").alias("above"), F.col("depth").alias("_depth"), F.col("k1").alias("_k1"), F.col("k2").alias("_k2"))
    hung = (F.col("_depth") == F.col("top") - 1) & (F.col("_k1") == F.col("at.p1")) & (F.col("_k2") == F.col("at.p2"))
    paths = stored(paths.join(hot_joinable(shared), hung, "left").select("conv_id", "top", "end", "above", "at.before"), "conversation-paths")
    branches = paths.where("above is not null").groupBy(F.col("above").alias("conv_id"), (F.col("top") - 1).alias("depth")).agg(F.count("*").alias("branches"))

    # What a conversation's turns add to savings ends where its own path begins; without a path, at its end.
    ended = paths.join(branches.withColumnRenamed("depth", "end"), ["conv_id", "end"], "left")
    shares = convs.select("conv", "bytes").join(ended.withColumnRenamed("conv_id", "conv"), "conv", "left").select(
        "conv", F.coalesce("before", "bytes").alias("common"), (F.col("end").isNotNull() & F.col("branches").isNull()).cast("long").alias("leaf"))
    summed = _nodes(blocks.join(hot_joinable(shares), "conv"), {"n_leaves": "sum(leaf)", "common": "sum(common)"})
    joined = summed.withColumnRenamed("before", "_before").join(hot_joinable(paths), "conv_id").join(branches, ["conv_id", "depth"], "left")
    nodes = joined.select(
        "conv_id", "depth", F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("above")).alias("parent_conv_id"), "n_convs",
        (F.coalesce("branches", F.lit(0)) + (F.col("depth") < F.col("end")).cast("long")).alias("n_children"), "n_leaves",
        (F.col("common") - F.col("before") - (F.col("n_convs") - 1) * F.col("_before")).alias("saved_bytes"))
    ends = convs.select("conv", "depth", "k1", "k2").join(hot_joinable(named.select("conv_id", "depth", "k1", "k2")), ["depth", "k1", "k2"])
    return ConversationTree(nodes, ends.select(F.col("conv").alias("conv_id"), F.col("conv_id").alias("node_conv_id"), "depth"))


def _prints(place: Column, u: Column, v: Column) -> list[Column]:
    """Two fingerprints of a turn at its place; those of a prefix are the exclusive or of its turns'."""
    return [F.xxhash64(place, u, v).alias("f1"), F.xxhash64(v, u, place).alias("f2")]


def _blocks(placed: DataFrame) -> DataFrame:
    """``conv, block, k1, k2, t1 ... t8``: the turns side by side, and the fingerprints of all before them."""
    part = F.floor(F.col("p") / (WIDTH * _PART)).alias("part")
    rows = placed.select("*", part)
    sums = {"k1": F.bit_xor("f1"), "k2": F.bit_xor("f2"), "before": F.sum("bytes")}
    parts = rows.groupBy("conv", "part").agg(*[total.alias(name) for name, total in sums.items()])
    # What earlier parts of a very long conversation add up to; of others there are none.
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    outer = parts.select("conv", "part", F.bit_xor("k1").over(earlier).alias("o1"), F.bit_xor("k2").over(earlier).alias("o2"),
                         F.sum("before").over(earlier).alias("o3")).where("part > 0")
    own = Window.partitionBy("conv", "part").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    running = rows.select("conv", "part", "p", "u", "v", *[F.coalesce(total.over(own), F.lit(0)).alias(name) for name, total in sums.items()])
    running = running.join(outer, ["conv", "part"], "left")
    turn = F.struct("p", "u", "v", (F.col("before") + F.coalesce("o3", F.lit(0))).alias("before"),
                    *[F.col(k).bitwiseXOR(F.coalesce(o, F.lit(0))).alias(k) for k, o in (("k1", "o1"), ("k2", "o2"))])
    gathered = running.groupBy("conv", "part", F.floor(F.col("p") / WIDTH).alias("block")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    side_by_side = [F.when(F.size("turns") > i, F.struct(*[F.get("turns", F.lit(i))[c].alias(c) for c in ("u", "v", "before")])).alias(name)
                    for i, name in enumerate(_TURNS)]
    return gathered.select("conv", "block", F.col("turns")[0]["k1"].alias("k1"), F.col("turns")[0]["k2"].alias("k2"), *side_by_side)


def _nodes(blocks: DataFrame, sums: dict[str, str] | None = None) -> DataFrame:
    """``conv_id, depth, n_convs``, fingerprints of the prefix and of its parent, ``before`` (bytes before its last turn) and the ``sums``."""
    columns = ", ".join(_TURNS)
    extra = "".join(f", {total} AS {name}" for name, total in (sums or {}).items())
    rolled = blocks.sparkSession.sql(f"""
        SELECT block, k1, k2, {columns}, {WIDTH} - bit_count(grouping_id()) AS level, min(conv) AS conv_id, count(*) AS n_convs{extra}
        FROM {{blocks}} GROUP BY block, k1, k2, ROLLUP ({columns})""", blocks=blocks)
    # ROLLUP also goes on past the end of a conversation, and counts the node before a further row once more.
    filled = reduce(lambda a, b: a + b, [F.col(t).isNotNull().cast("int") for t in _TURNS])
    valid = rolled.where((filled == F.col("level")) & ((F.col("level") > 0) | (F.col("block") == 0)))
    prints = [_prints(F.col("block") * WIDTH + i, F.col(t)["u"], F.col(t)["v"]) for i, t in enumerate(_TURNS)]
    last = F.coalesce(*[F.col(t) for t in reversed(_TURNS)])
    depth = F.col("block") * WIDTH + F.col("level")

    def key(k: str, which: int) -> Column:
        return reduce(lambda a, b: a.bitwiseXOR(b), [F.when(F.col(t).isNotNull(), p[which]).otherwise(F.lit(0)) for t, p in zip(_TURNS, prints)], F.col(k))

    keyed = valid.select("conv_id", depth.alias("depth"), "n_convs", key("k1", 0).alias("k1"), key("k2", 1).alias("k2"), last.alias("last"), *(sums or {}))
    parent = _prints(F.col("depth") - 1, F.col("last.u"), F.col("last.v"))
    return keyed.select("conv_id", "depth", "n_convs", "k1", "k2", F.col("k1").bitwiseXOR(parent[0]).alias("p1"), F.col("k2").bitwiseXOR(parent[1]).alias("p2"),
                        F.coalesce("last.before", F.lit(0)).alias("before"), *(sums or {}))


def end_digests(ends: DataFrame) -> DataFrame:
    """``conv_id, depth, sha256`` for each node at which conversations end: of their ids, ascending, joined by commas.

    Compares trees of different runs without moving the lists. The ids are sorted and joined in parts, so that of
    a node where very many end, only the hashing itself is left to one task, which reads part after part.
    """
    rows = ends.select("node_conv_id", "depth", "conv_id")

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            groups = batch.groupby(["node_conv_id", "depth"], sort=False)["conv_id"]
            yield groups.agg(first="first", ids=lambda ids: ",".join(map(str, ids))).reset_index()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for conv, depth, ids in zip(batch["node_conv_id"].tolist(), batch["depth"].tolist(), batch["ids"]):
                if (conv, depth) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (conv, depth), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["conv_id", "depth", "sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["conv_id", "depth", "sha256"])

    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, "node_conv_id", "depth", "conv_id").sortWithinPartitions("node_conv_id", "depth", "conv_id")
    joined = ranged.mapInPandas(join, "node_conv_id long, depth long, first long, ids string")
    ordered = joined.repartition("node_conv_id", "depth").sortWithinPartitions("node_conv_id", "depth", "first")
    return ordered.mapInPandas(digest, "conv_id long, depth long, sha256 string")
