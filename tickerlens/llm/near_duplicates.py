"""Near-duplicate documents by HyperMinHash.

A document is its set of distinct word shingles. Its sketch splits the shingle hashes over buckets and
keeps of the smallest hash in each bucket only the number of leading zeros and some bits after them, two
bytes together. Bands of consecutive registers bring similar documents together as candidates; candidates
that hang together form a cluster. Within each cluster, in blocks, sketches give an estimate of the
similarity, and pairs that may reach the threshold are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.components import connected_components, hot_joinable, stored
from tickerlens.llm.wordhash import mix, shingles_by_text

BUCKETS = 256
_BUCKET_BITS = np.uint64(8)
_MANTISSA_BITS = 10
#: 36 bands of 7 registers miss a pair of similarity 0.85 with a chance of one in a million, one of 0.8 in 10,000.
BANDS, BAND_ROWS = 36, 7
_BAND_CODES = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_BAND_SALTS = mix(np.arange(1001, 1001 + BANDS, dtype=np.uint64))
#: For each register, a permutation of all buckets: the rank of each. An empty bucket borrows from the filled one of lowest rank.
_RANKS = mix(np.arange(BUCKETS * BUCKETS, dtype=np.uint64)).reshape(BUCKETS, BUCKETS).argsort(axis=1).argsort(axis=1).astype(np.uint8)
#: Chance that two different smallest hashes leave the same register: equal zeros (1/3) and equal mantissas.
_COLLISION = 2.0**-_MANTISSA_BITS / 3


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a sorted set of 64-bit hashes; 0 marks an empty bucket."""
    out = np.zeros(BUCKETS, dtype=np.uint16)
    if len(shingles):
        bucket = (shingles >> (np.uint64(64) - _BUCKET_BITS)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
        rest = (shingles[first] << _BUCKET_BITS) | np.uint64(1 << 7)
        zeros = 64 - np.frexp((rest >> np.uint64(11)).astype(np.float64))[1] - 11
        mantissa = (rest << (zeros + 1).astype(np.uint64)) >> np.uint64(64 - _MANTISSA_BITS)
        out[bucket[first]] = ((zeros + 1) << _MANTISSA_BITS) | mantissa.astype(np.int64)
    return out


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One key for each band of each sketch. Empty buckets first borrow a register, in an order that all share."""
    filled = sketches.copy()
    for row, own in zip(filled, sketches):
        empty, lenders = np.flatnonzero(own == 0), np.flatnonzero(own)
        if len(empty) and len(lenders):
            row[empty] = own[lenders[_RANKS[empty[:, None], lenders].argmin(axis=1)]]
    bands = filled[:, :BANDS * BAND_ROWS].astype(np.uint64).reshape(len(filled), BANDS, BAND_ROWS)
    return mix((bands * _BAND_CODES).sum(axis=2, dtype=np.uint64) ^ _BAND_SALTS).view(np.int64)


def links_in_block(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between members ``left`` and ``right`` of a block, enough to connect all that are similar.

    A pair is confirmed on the full sets unless it is already connected here, or its estimated similarity,
    corrected for colliding registers, lies more than five standard deviations under the threshold.
    """
    sketches = np.stack([registers(s) for s in sets])
    least = percent / 100
    pairs = []
    for i in left.tolist():
        others = right[right > i] if left is right else right
        used = (sketches[i] > 0) | (sketches[others] > 0)
        n = np.maximum(1, used.sum(axis=1))
        same = ((sketches[others] == sketches[i]) & used).sum(axis=1) / n
        estimate = (same - _COLLISION) / (1 - _COLLISION)
        possible = estimate >= least - 5 * np.sqrt(least * (1 - least) / n)
        pairs += zip((-estimate[possible]).tolist(), [i] * int(possible.sum()), others[possible].tolist())
    parent = list(range(len(sets)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    links = []
    for _, i, j in sorted(pairs):
        if (a := root(i)) != (b := root(j)):
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                parent[a] = b
                links.append((i, j))
    return links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per input row: ``id_col, text_hash, n_shingles, component_id, kept, group_id``.

    Documents whose shingle sets share at least ``percent`` of their union are linked; ``component_id`` is the
    smallest id that links lead to, and ``kept`` marks the row that has it. A-Z count as a-z. Fewer words
    than ``shingle`` make one shingle of all. Null texts and texts without words have no shingles, are
    linked with nothing and are kept. Null ids count as larger than all others. Repeated rows share a
    component and are marked alike; ``text_hash`` tells rows with one id and different texts apart.
    ``group_id`` numbers the groups (null without shingles).
    """
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t.encode("utf-8", "replace") for t in batch["text"]]
            sizes, ids, rows = [], [], []
            for s in shingles_by_text(texts, shingle, lower=True):
                sizes.append(len(s))
                ids.append(int(set_id(s)) if len(s) else None)
                rows.append(registers(s))
            keys = band_keys(np.stack(rows)) if rows else np.zeros((0, BANDS), dtype=np.int64)
            yield pd.DataFrame({"id": batch["id"], "text_hash": batch["text_hash"], "n_shingles": sizes,
                                "set_id": pd.array(ids, dtype="Int64"), "bands": list(keys)})

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    sketches = stored(rows.mapInPandas(sketch, f"id {kind}, text_hash long, n_shingles long, set_id long, bands array<long>"), "sketches")
    clusters = connected_components(_candidates(sketches), "set_id", "center")
    links = _confirmed_links(rows, sketches, clusters, shingle, percent)
    classes = connected_components(links, "a", "b")
    joined = sketches.drop("bands").join(hot_joinable(classes.withColumnRenamed("node", "set_id")), "set_id", "left")
    joined = joined.withColumn("class", F.coalesce("component", "set_id"))
    smallest = joined.where(F.col("class").isNotNull()).groupBy("class").agg(F.min("id").alias("component_id"))
    out = joined.join(hot_joinable(smallest), "class", "left")
    component = F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return out.select(F.col("id").alias(id_col), "text_hash", "n_shingles", component.alias("component_id"),
                      F.col("id").eqNullSafe(component).alias("kept"), F.col("class").alias("group_id"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                            percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id.

    Of rows that share that id, one stays. Rows whose text is null or has no word all stay.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle, percent).where("group_id is not null")
    first = groups.groupBy("group_id").agg(F.min(F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), "text_hash")).alias("first"))
    chosen = first.select(F.col("first.id").alias("_id"), F.col("first.text_hash").alias("_hash"))
    hashed = docs.withColumn("_text_hash", F.xxhash64(text_col))
    has_word = F.coalesce(F.col(text_col), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    one = hashed.where(has_word).join(chosen, (F.col("_text_hash") == F.col("_hash")) & F.col(id_col).eqNullSafe(F.col("_id")))
    return one.dropDuplicates([id_col, "_text_hash"]).select(docs.columns).unionByName(docs.where(~has_word))


def set_id(shingles: np.ndarray) -> np.int64:
    """A hash of a whole set."""
    return mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))], dtype=np.uint64)).view(np.int64)[0]


def _candidates(sketches: DataFrame) -> DataFrame:
    """``set_id, center``: every set that shares a band with others, linked to the smallest of them."""
    sets = sketches.where("set_id is not null").select("set_id", "bands").dropDuplicates(["set_id"])
    rows = sets.select("set_id", F.explode("bands").alias("band"))
    centers = rows.groupBy("band").agg(F.min("set_id").alias("center"), F.max("set_id").alias("last")).where("center < last")
    return rows.join(hot_joinable(centers.drop("last")), "band").where("set_id > center").select("set_id", "center").distinct()


def _confirmed_links(rows: DataFrame, sketches: DataFrame, clusters: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``a, b``: links confirmed on full sets, enough to connect every group.

    Each cluster is cut into blocks of about 64 sets (more, up to 4096, in clusters of over 2048), and every
    two blocks meet in a task of their own.
    """
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    blocks = F.least(F.ceil(F.col("size") / 64), F.greatest(F.lit(32), F.ceil(F.col("size") / 4096))).cast("int")
    members = clusters.join(hot_joinable(sizes), "component").select(F.col("node").alias("set_id"), F.col("component").alias("cluster"), blocks.alias("blocks"))
    # One row of the input stands for each set; its text is read again.
    chosen = sketches.groupBy("set_id").agg(F.min(F.struct("text_hash", "id")).alias("row"))
    chosen = chosen.join(members, "set_id").select("row.text_hash", F.col("row.id").alias("_id"), "set_id", "cluster", "blocks")
    texts = rows.join(chosen, (rows["text_hash"] == chosen["text_hash"]) & rows["id"].eqNullSafe(chosen["_id"]))
    texts = texts.select("set_id", "cluster", "blocks", "text")

    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = shingles_by_text([t.encode("utf-8", "replace") for t in batch["text"]], shingle, lower=True)
            yield batch.drop(columns="text").assign(shingles=[s.tobytes() for s in sets])

    sets = texts.mapInPandas(shingled, "set_id long, cluster long, blocks int, shingles binary")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(F.least("block", j).alias("i"), F.greatest("block", j).alias("j")))
    paired = sets.withColumn("block", own).withColumn("meet", F.explode(meets)).select("set_id", "cluster", "block", "meet.i", "meet.j", "shingles")

    def confirm(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        _, i, j = key
        group = group.drop_duplicates("set_id")
        left, right = np.flatnonzero(group["block"] == i), np.flatnonzero(group["block"] == j)
        ids, found = group["set_id"].to_numpy(), []
        if len(left) and len(right):
            sets = [np.frombuffer(s, dtype=np.uint64) for s in group["shingles"]]
            found = links_in_block(sets, left, left if i == j else right, percent)
        return pd.DataFrame({"a": [ids[x] for x, _ in found], "b": [ids[y] for _, y in found]}, dtype="int64")

    return paired.groupBy("cluster", "i", "j").applyInPandas(confirm, "a long, b long")
