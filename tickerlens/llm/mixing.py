"""Mixing sources to target weights by pivotal dependent rounding.

To reach a source's target, each of its documents should be taken a fractional number of times. The whole part
is taken for sure. The fractions are rounded in pairs: two documents of about the same size pass mass from
one to the other, at random and without bias, until one of them holds 0 or 1 and is settled; the other goes on
to the next pair. Groups of documents of one size do so in parallel, and what each leaves over is combined in
turn, together with the words by which the settled ones missed their share. The last few documents of a source
differ in size; of several random roundings of these, the one that brings the whole source nearest to its
target is taken (rejective sampling). Documents that are long for their source's target are rounded before the
others, which then make up for the difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.llm.components import hot_joinable, stored

#: Documents, or leftovers, that are settled in one group.
FAN_IN = 512
#: Tables of sources up to this many rows are broadcast; larger ones are joined.
FEW_SOURCES = 10_000
#: Documents count as equally large within an eighth of a natural logarithm.
_BANDS = 8
#: Documents of more than one part in ``LONG`` of their source's target are long. They are rounded first.
LONG = 50
#: Roundings tried for the last documents of each source, at most one for each band of sizes.
TRIES = 64


def count_words(text: Column) -> Column:
    """Number of maximal runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, share: float = 1.0) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources, ordered by code point with null last, get ``weights`` in turn, and by these a part of ``share``
    times the total size. No target exceeds ``most`` times its source's size; what is cut off goes to the
    others by weight, until none is above (or all are at their limit).
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
    # Sources meet their limit in this order while the common level, target per weight, rises.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = F.col("source_size") * F.lit(float(most))
    rest = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighed.withColumns({"limit": limit, "level": rest / weight, "rank": F.row_number().over(order)})
    open_ = F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.struct("rank", "level"))
    level = F.min(open_).over(everything)["level"]
    return levels.select("source", "source_size", F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit"))).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, share: float = 1.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per input row: ``id_col, text_hash, source, size, source_size, target, copies``.

    ``copies`` is how often the mix takes the document, at most ``most`` times (rounded up); sizes are numbers
    of words. Null texts have size 0. Repeated rows count and are drawn each for itself. Runs over the same
    rows agree. Other columns are ignored.
    """
    sized = stored(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                               F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size")), "mixing")
    targets = stored(source_targets(sized, weights, most, share).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))), "mixing")
    long_ = F.col("size") * LONG > F.col("target")
    first = stored(_rounded(_at_rate(sized, targets).where(long_)), "mixing")
    # What the long documents have left of the target is for the others.
    taken = first.groupBy(F.col("doc.source").alias("_source")).agg(
        F.sum(F.col("copies") * F.col("doc.size")).alias("taken"), F.sum("doc.size").alias("long"))
    left = F.col("source_size") - F.col("long")
    rest = F.when(left > 0, F.greatest(F.lit(0.0), F.least(F.lit(float(most)), (F.col("target") - F.col("taken")) / left)))
    targets = targets.join(taken, F.col("source").eqNullSafe(F.col("_source")), "left").withColumn("rate", F.coalesce(rest, "rate"))
    second = _rounded(_at_rate(sized, stored(targets.select("source", "source_size", "target", "rate"), "mixing")).where(~long_))
    return first.unionByName(second).select(F.col("doc.id").alias(id_col), "doc.text_hash", "doc.source", "doc.size", "doc.source_size",
                                            "doc.target", "copies")


def _at_rate(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """The documents with the row of their source."""
    targets = F.broadcast(targets) if targets.count() <= FEW_SOURCES else hot_joinable(targets)
    return sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))


def _rounded(rows: DataFrame) -> DataFrame:
    """``doc, copies``: each document's ``rate`` rounded up or down, so that the words of each source hardly change."""
    # A document longer than the whole target would exceed it alone.
    part = F.when((F.col("rate") < 1) & (F.col("size") > F.col("target")), F.lit(0.0)).otherwise(F.col("rate"))
    sure = F.floor(part + 1e-9)
    doc = F.struct("id", "text_hash", "source", "size", "source_size", "target", sure.alias("sure"))
    salts = -(-max(1, rows.count()) // FAN_IN)
    items = rows.select("source", F.floor(F.log1p("size") * _BANDS).alias("band"),
                        F.pmod(F.xxhash64("id", "text_hash"), F.lit(salts)).alias("salt"),
                        F.greatest(F.lit(0.0), part - sure).alias("part"), F.lit(0.0).alias("owed"), doc.alias("doc"))
    settled = []
    while salts:
        groups = stored(_settle(items.withColumn("try", F.lit(0)), ["source", "band", "salt"]), "mixing")
        settled.append(groups.select(F.explode("state.settled").alias("s")).select("s.doc", "s.up"))
        salts = 0 if salts == 1 else -(-salts // FAN_IN)
        taken = F.aggregate("state.settled", F.lit(0.0), lambda sum_, x: sum_ + x["up"] * x["doc"]["size"])
        owed = F.col("mass") - taken - F.col("state.left.part") * F.col("state.left.doc.size")
        items = groups.select("source", "state.left.*", owed.alias("owed")).withColumn("salt", F.pmod("salt", F.lit(max(1, salts))))
    tries = _settle(items.withColumn("try", F.explode(F.sequence(F.lit(1), F.lit(TRIES)))), ["source"])
    last = F.struct(F.col("state.left.doc").alias("doc"), (_random(F.col("state.left.doc"), F.col("try")) < F.col("state.left.part")).cast("int").alias("up"))
    rounded = tries.select("source", "try", "mass", F.array_append("state.settled", last).alias("docs"))
    total = F.aggregate("docs", F.lit(0.0), lambda sum_, x: sum_ + x["up"] * x["doc"]["size"])
    best = rounded.groupBy("source").agg(F.min_by("docs", F.struct(F.abs(total - F.col("mass")), "try")).alias("docs"))
    settled.append(best.select(F.explode("docs").alias("s")).select("s.doc", "s.up"))
    every = settled[0]
    for more in settled[1:]:
        every = every.unionByName(more)
    return every.select("doc", (F.col("doc.sure") + F.col("up")).cast("int").alias("copies"))


def _random(*of: Column) -> Column:
    """A number from 0 to 1 that depends on its arguments alone."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _settle(items: DataFrame, keys: list[str]) -> DataFrame:
    """For each group and try: ``state.settled``, documents rounded to 0 or 1, and ``state.left``, one with a part
    left; ``mass`` is the size that all parts together stand for."""
    members = F.sort_array(F.collect_list(F.struct("band", F.col("doc.size").alias("size"), F.xxhash64("doc").alias("tie"), "salt", "part", "doc")))
    item = lambda x, part: F.struct(x["band"].alias("band"), x["salt"].alias("salt"), part.alias("part"), x["doc"].alias("doc"))

    def pair(state: Column, new: Column) -> Column:
        old, mass = state["left"], state["left"]["part"] + new["part"]
        draw = _random(old["doc"], new["doc"], F.col("try"))
        over = mass > 1
        # Up to 1 in all, one takes everything and the other is out; above, one is in and the other keeps the rest.
        old_settles = F.when(over, draw * (2 - mass) < 1 - new["part"]).otherwise(draw * mass >= old["part"])
        rest = F.when(over, mass - 1).otherwise(mass)
        done = F.struct(F.when(old_settles, old["doc"]).otherwise(new["doc"]).alias("doc"), over.cast("int").alias("up"))
        left = F.when(old_settles, item(new, rest)).otherwise(item(old, rest))
        return F.struct(F.array_append(state["settled"], done).alias("settled"), left.alias("left"))

    grouped = items.groupBy(*keys, "try").agg(members.alias("members"), F.sum(F.col("part") * F.col("doc.size") + F.col("owed")).alias("mass"))
    first = F.col("members")[0]
    none = F.filter(F.transform("members", lambda x: F.struct(x["doc"].alias("doc"), F.lit(0).alias("up"))), lambda x: F.lit(False))
    start = F.struct(none.alias("settled"), item(first, first["part"]).alias("left"))
    return grouped.select("source", "try", "mass", F.aggregate(F.slice("members", 2, F.size("members")), start, pair).alias("state"))


def take_copies(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them.

    Rows with one id, text and source count as one document with the copies of all of them.
    """
    taken = mix.groupBy(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash"), F.col("source").alias("_source")).agg(F.sum("copies").alias("_copies"))
    hashed = docs.withColumn("_text_hash", F.xxhash64(text_col)).dropDuplicates([id_col, "_text_hash", source_col])
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")) & F.col(source_col).eqNullSafe(F.col("_source"))
    joined = hashed.join(taken.where("_copies > 0"), same)
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(docs.columns)
