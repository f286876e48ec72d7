"""Finding what recurs across a corpus: hashes counted over all documents, and the verdict brought back.

Documents are dealt over blocks. Each block sends its distinct hashes, packed and cut by range, to the tasks
that count them; those answer with one bit per hash. So a hash of eight bytes crosses the network once for
each block that has it, however often it occurs there, and the texts cross once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Aimed size of a block of texts in characters, and of the hashes counted in one task.
BLOCK_CHARS, RANGE_HASHES = 8_000_000, 1_000_000

#: For a list of texts, one array of hashes each.
Features = Callable[[list[bytes]], Iterator[np.ndarray]]
#: For a block of rows, their texts and, for each, which of its hashes recur: the rows to return.
Finish = Callable[[pd.DataFrame, list[bytes], list[np.ndarray]], pd.DataFrame]


def mark_recurring(docs: DataFrame, id_col: str, text_col: str, features: Features, finish: Finish, schema: str,
                   least: int = 2, per_document: bool = False) -> DataFrame:
    """Apply ``finish`` to all documents, told which of their hashes occur at least ``least`` times in all.

    ``per_document`` counts a hash once for each document instead of once for each occurrence. ``finish`` gets
    the columns ``id`` and ``text``; null texts are empty.
    """
    spark = docs.sparkSession
    chars = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(tasks, -(-chars // BLOCK_CHARS))
    ranges = max(tasks, -(-chars // (6 * RANGE_HASHES)))
    width = -(-(1 << 64) // ranges)
    limits = np.array([i * width for i in range(1, ranges)], dtype=np.uint64)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks)).cast("int").alias("block"))

    def count_block(texts: list[bytes]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        """The hashes of each text, and over all: distinct ones, where each hash is among them, and counts."""
        found = list(features(texts))
        counted = map(np.unique, found) if per_document else found
        distinct, counts = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *counted]), return_counts=True)
        return found, distinct, counts

    def send(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        _, distinct, counts = count_block(_encoded(group["text"]))
        cuts = [0, *np.searchsorted(distinct, limits).tolist(), len(distinct)]
        parts = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        # With a threshold of 2 a block that has a hash twice knows the answer itself.
        sizes = [np.minimum(counts[a:b], least).astype(np.uint8).tobytes() if least > 2 else b"" for _, a, b in parts]
        return pd.DataFrame({"part": [i for i, _, _ in parts], "block": key[0], "hashes": [distinct[a:b].tobytes() for _, a, b in parts], "counts": sizes})

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        own = [np.frombuffer(h, dtype=np.uint64) for h in group["hashes"]]
        together = np.concatenate(own)
        counts = np.frombuffer(b"".join(group["counts"]), dtype=np.uint8) if least > 2 else np.ones(len(together), dtype=np.uint8)
        order = np.argsort(together, kind="stable")
        ordered = together[order]
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        total = np.add.reduceat(counts[order].astype(np.int64), starts)
        recurs = np.empty(len(together), dtype=bool)
        recurs[order] = np.repeat(total >= least, np.diff(np.append(starts, len(ordered))))
        cuts = np.cumsum([len(x) for x in own])[:-1]
        return pd.DataFrame({"block": group["block"], "part": group["part"], "size": [len(x) for x in own],
                             "bits": [np.packbits(x).tobytes() for x in np.split(recurs, cuts)]})

    def conclude(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        texts = _encoded(group["text"])
        found, distinct, counts = count_block(texts)
        answers = answers.sort_values("part")
        bits = [np.unpackbits(np.frombuffer(b, dtype=np.uint8), count=n) for b, n in zip(answers["bits"], answers["size"])]
        recurs = np.concatenate([np.zeros(0, dtype=np.uint8), *bits]).astype(bool) | (counts >= least)
        marks = [recurs[np.searchsorted(distinct, f)] if len(f) else np.zeros(0, dtype=bool) for f in found]
        return finish(group, texts, marks)

    sent = rows.groupBy("block").applyInPandas(send, "part int, block int, hashes binary, counts binary")
    answers = sent.groupBy("part").applyInPandas(answer, "block int, part int, size long, bits binary")
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(conclude, schema)


def _encoded(texts: pd.Series) -> list[bytes]:
    return [t.encode("utf-8", "replace") for t in texts]
