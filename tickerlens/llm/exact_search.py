"""Exact search for the largest inner products with an impact-ordered index.

The vectors are integers. An index block holds the components of some thousand vectors as postings, ordered by
descending impact (the magnitude of the component) and cut into segments of one quantised impact each. A search
adds up scores segment by segment. What the rest can still add is bounded by the norms of what is left, so
vectors that cannot reach the best k are ruled out; once few are left, these are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.llm.components import stored

#: Vectors in a block of the index, and queries that search it together.
INDEX_ROWS, QUERY_ROWS = 8192, 1024


def impact_segments(vectors: np.ndarray) -> list[np.ndarray]:
    """The postings of each quantised impact (power of two) as a matrix that is zero elsewhere, largest impact first."""
    level = np.frexp(np.abs(vectors).astype(np.float64))[1]
    return [np.where(level == x, vectors, 0) for x in np.unique(level[vectors != 0])[::-1]]


def best_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                  few: int = 8) -> list[tuple[int, int, int]]:
    """``query, id, score`` of the best ``k`` for each query, without its own id; ties go to smaller ids.

    Scoring stops early when at most ``few * k`` vectors for each query, on average, are not ruled out.
    """
    # Single precision is exact up to 2**24.
    largest = np.abs(queries).sum(axis=1).max(initial=0) * np.abs(vectors).max(initial=0)
    kind = np.float32 if largest < 2**24 else np.float64
    q, scores = queries.astype(kind), np.zeros((len(queries), len(vectors)), dtype=kind)
    own = query_ids[:, None] == ids[None, :]
    norms = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
    rest = vectors.astype(np.float64)
    possible = ~own
    for segment in impact_segments(vectors):
        scores += q @ segment.T.astype(kind)
        rest = rest - segment
        slack = (norms[:, None] * np.sqrt((rest**2).sum(axis=1))[None, :] * (1 + 1e-6)).astype(kind)
        sure = np.where(own, -np.inf, scores - slack)
        if len(ids) > k:
            reached = np.partition(sure, len(ids) - k, axis=1)[:, len(ids) - k]
            possible = ~own & (scores + slack >= reached[:, None])
        if possible.sum() <= few * k * len(queries):
            break
    found = []
    for i, row in enumerate(possible):
        at = np.flatnonzero(row)
        exact = vectors[at].astype(np.int64) @ queries[i].astype(np.int64)
        order = np.lexsort((ids[at], -exact))[:k]
        found += zip([query_ids[i]] * len(order), ids[at[order]].tolist(), exact[order].tolist())
    return found


def scaled(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` vectors with the largest integer inner product.

    Components are scaled and rounded down first. A query's own id is left out; ties go to the smaller id.
    Rows with a null id, and vectors that are null or hold null or non-finite components, take no part; a
    missing component counts as 0. A repeated id is one query, and as a candidate counts once for each row.
    Other columns are ignored.
    """
    both = []
    for table, together in ((vectors, INDEX_ROWS), (queries.dropDuplicates([id_col]), QUERY_ROWS)):
        rows = stored(table.select(F.col(id_col).cast("long").alias("id"), scaled(F.col(vector_col), scale).alias("v")).where("id is not null and v is not null"), "search")
        both.append((rows, -(-max(1, rows.count()) // together)))
    (index, index_blocks), (asked, query_blocks) = both
    width = index.agg(F.max(F.size("v"))).first()[0] or 0
    width = max(width, asked.agg(F.max(F.size("v"))).first()[0] or 0)

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        matrix = np.zeros((len(group), width), dtype=np.int64)
        for row, v in zip(matrix, group["v"]):
            row[:len(v)] = v
        return pd.DataFrame({"block": [key[0]], "ids": [group["id"].to_numpy(dtype=np.int64).tobytes()], "matrix": [matrix.tobytes()]})

    def packed(rows: DataFrame, blocks: int) -> DataFrame:
        dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        return dealt.groupBy("block").applyInPandas(pack, "block int, ids binary, matrix binary")

    def unpack(row: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        ids = np.frombuffer(row["ids"], dtype=np.int64)
        return ids, np.frombuffer(row["matrix"], dtype=np.int64).reshape(len(ids), width)

    def search(blocks: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(blocks) and len(asking):
            found = best_in_block(*unpack(blocks.iloc[0]), *unpack(asking.iloc[0]), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    # Every block of queries meets every block of the index once, each pair in a task of its own.
    left = packed(index, index_blocks).withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    right = packed(asked, query_blocks).withColumnRenamed("block", "query_block").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(index_blocks - 1))))
    found = left.groupBy("block", "query_block").cogroup(right.groupBy("block", "query_block")).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
