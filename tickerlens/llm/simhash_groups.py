"""Near-duplicate documents by SimHash fingerprints and a hierarchical index in Gray order.

A fingerprint has a bit for each bit of the word shingles' hashes, set if most of them have it set, so similar
texts differ in few bits. To find all fingerprints that differ in at most a few, the 64 bits are cut into two more
fields than that; two fields must then be untouched. Fingerprints that agree on two fields meet in a group. Within
it they are sorted by Gray rank, which puts those that share bit patterns side by side. Each eight neighbours form
a node that keeps the bits on which all agree, each eight nodes one above, and so on. Comparing nodes from the top
adds up the differences seen so far, and whole groups are dropped once these are too many.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.components import connected_components, hot_joinable, stored

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Neighbours under one node; pairs of nodes whose children are compared at a time.
_FAN, _STEP = 8, 1 << 12
#: Fingerprints compared in one task; of larger groups every two parts of half this size meet.
GROUP = 1 << 15
_ALL = np.uint64((1 << 64) - 1)


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text: XXH64 (seed 42) of its word shingles, repeats included; 0 without words."""
    words = text.translate(_LOWER).split()
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words], dtype=np.int64) - 1
    starts = np.append(0, ends + 1)[:len(words)]
    count = max(min(1, len(words)), len(words) - shingle + 1)
    ends = ends[min(shingle, len(words)) - 1:] if count else ends
    set_bits = np.zeros(64, dtype=np.int64)
    for at in range(0, count, 1 << 16):
        spans = zip(starts[at:min(count, at + (1 << 16))].tolist(), ends[at:].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], dtype=">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > count).tobytes(), "big")


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """The position of each fingerprint in Gray order, in which neighbours differ in one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Fingerprints of one or more groups in Gray order, under nodes that hold the bits their members share."""

    def __init__(self, prints: np.ndarray, groups: np.ndarray):
        self.order = np.lexsort((gray_rank(prints), groups))
        self.prints, group = prints[self.order], groups[self.order]
        #: By level from the fingerprints up: shared bits, which bits these are, and first child and end of each node.
        self.levels = [(self.prints, np.full(len(prints), _ALL), None, None)]
        while len(group) and (group[1:] == group[:-1]).any():
            value, fixed = self.levels[-1][:2]
            new = np.append(True, group[1:] != group[:-1])
            place = np.arange(len(group)) - np.maximum.accumulate(np.where(new, np.arange(len(group)), 0))
            first = np.flatnonzero(place % _FAN == 0)
            shared = np.bitwise_and.reduceat(fixed, first) & ~(np.bitwise_or.reduceat(value, first) ^ np.bitwise_and.reduceat(value | ~fixed, first))
            self.levels.append((value[first] & shared, shared, first, np.append(first[1:], len(group))))
            group = group[first]
        self.component = np.arange(len(prints))

    def link(self, most: int) -> np.ndarray:
        """For each given fingerprint the number of one that stands for all that links of its group lead to.

        Two fingerprints are linked if they differ in at most ``most`` bits. Pairs of nodes whose members are all
        connected already are dropped as well, so groups of very many similar fingerprints stay cheap.
        """
        top = np.arange(len(self.levels[-1][0]))
        stack = [(len(self.levels) - 1, top, top)] if len(self.levels) > 1 else []
        self._label()
        place = np.arange(_FAN)
        while stack:
            level, a, b = stack.pop()
            if len(a) > _STEP:
                stack.append((level, a[_STEP:], b[_STEP:]))
                a, b = a[:_STEP], b[:_STEP]
            # What has been connected since this pair was found.
            apart = self._apart(level, a, b)
            a, b = a[apart], b[apart]
            first, end = self.levels[level][2:]
            value, fixed = self.levels[level - 1][:2]
            left, right = (np.minimum(first[x][:, None] + place, end[x][:, None] - 1) for x in (a, b))
            differing = value[left][:, :, None] ^ value[right][:, None, :]
            if level > 1:
                differing &= fixed[left][:, :, None] & fixed[right][:, None, :]
            near = np.bitwise_count(differing) <= most
            near &= (place < (end - first)[a][:, None])[:, :, None] & (place < (end - first)[b][:, None])[:, None, :]
            # A node meets itself: each two of its children once, and above the fingerprints each child itself.
            near &= (a != b)[:, None, None] | (place[:, None] < place + (level > 1))
            pair, i, j = np.nonzero(near)
            left, right = left[pair, i], right[pair, j]
            if level == 1:
                self._unite(left, right)
            elif len(left):
                stack.append((level - 1, left, right))
        out = np.empty(len(self.order), dtype=np.int64)
        out[self.order] = self.order[self.component]
        return out

    def _apart(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (self.labels[level][a] != self.labels[level][b]) | (self.labels[level][a] < 0)

    def _unite(self, a: np.ndarray, b: np.ndarray) -> None:
        a, b = self.component[a], self.component[b]
        a, b = a[a != b], b[a != b]
        if not len(a):
            return
        parent = np.arange(len(self.component))
        while len(a):
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            a, b = parent[a], parent[b]
            a, b = a[a != b], b[a != b]
        self.component = parent[self.component]
        self._label()

    def _label(self) -> None:
        """The component that all members of a node belong to; -1 if there are several."""
        self.labels = [self.component]
        for _, _, first, _ in self.levels[1:]:
            least, largest = np.minimum.reduceat(self.labels[-1], first), np.maximum.reduceat(self.labels[-1], first)
            self.labels.append(np.where(least == largest, least, -1))


def field_masks(most: int, untouched: int = 2) -> list[int]:
    """Masks of any ``untouched`` of ``most`` + ``untouched`` fields of the 64 bits: at most ``most`` differences miss one mask."""
    total = most + untouched
    cuts = [64 * i // total for i in range(total + 1)]
    fields = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(fields, untouched)]


def simhash_groups(docs: DataFrame, shingle: int = 4, most: int = 4, untouched: int = 2, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col, fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``most`` bits are linked; ``component_id`` is the smallest id
    that links lead to. A-Z count as a-z; words are separated by ASCII white space. Fewer words than ``shingle``
    make one shingle of all. Null texts and texts without words have the fingerprint zero and are linked like any
    other. Null ids count as larger than all others. Repeated rows are kept; other columns are ignored.

    Fingerprints are compared if they agree on ``untouched`` fields. That finds all links with any number; beyond
    some billion documents 3 makes less work than 2.
    """
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        found = [fingerprint(t.encode("utf-8", "replace"), shingle) if t else 0 for t in texts]
        return pd.Series(np.array(found, dtype=np.uint64).view(np.int64))

    rows = stored(docs.select(F.col(id_col).alias("id"), simhash(text_col).alias("print")), "simhash")
    prints = stored(rows.groupBy("print").agg(F.min("id").alias("id")), "fingerprints")
    classes = connected_components(_links(prints.select("print"), most, untouched), "a", "b").withColumnRenamed("node", "print")
    classed = prints.join(classes, "print", "left").select("print", "id", F.coalesce("component", "print").alias("class"))
    smallest = classed.groupBy("class").agg(F.min("id").alias("component_id"))
    named = classed.drop("id").join(hot_joinable(smallest), "class").select("print", "component_id")
    return rows.join(hot_joinable(named), "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _links(prints: DataFrame, most: int, untouched: int) -> DataFrame:
    """``a, b``: enough links between distinct fingerprints to connect all groups."""
    fields = F.array(*[F.col("print").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)) for m in field_masks(most, untouched)])
    keyed = prints.select("print", F.posexplode(fields).alias("mask", "pattern"))
    sizes = keyed.groupBy("mask", "pattern").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.when(F.col("size") > GROUP, F.ceil(2 * F.col("size") / GROUP)).otherwise(1).cast("int")
    met = keyed.join(hot_joinable(sizes), ["mask", "pattern"]).withColumn("parts", parts)
    met = met.withColumn("part", F.pmod(F.xxhash64("print"), "parts").cast("int"))
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("part")))
    met = met.withColumn("other", F.explode(others))
    group = F.xxhash64("mask", "pattern", F.least("part", "other"), F.greatest("part", "other"))
    dealt = met.select(group.alias("group"), "print").repartition("group").sortWithinPartitions("group")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Whole groups at a time, many small ones together."""
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= 8 * GROUP:
                rows = pd.concat(held)
                last = int(np.searchsorted(rows["group"], rows["group"].iloc[-1]))
                if last:
                    yield _linked(rows[:last], most)
                    held, size = [rows[last:]], len(rows) - last
                else:
                    held = [rows]
        if held:
            yield _linked(pd.concat(held), most)

    return dealt.mapInPandas(link, "a long, b long")


def _linked(rows: pd.DataFrame, most: int) -> pd.DataFrame:
    prints = rows["print"].to_numpy()
    to = GrayIndex(prints.view(np.uint64), rows["group"].to_numpy()).link(most)
    own = to != np.arange(len(to))
    return pd.DataFrame({"a": prints[own], "b": prints[to[own]]}).drop_duplicates()
