"""Which authors are influential: those whom influential authors mention or retweet.

Influence is shared out along mentions: an author passes 85% of it on to the authors mentioned, by the number of
posts that mention each. Everything else (the other 15%, and what authors without mentions hold) goes to all alike.
That even part is the same for everyone, so it is left out while the mentions are followed, and the result is scaled
to a total of 1 at the end. No step then needs a total over all authors, and authors whom nobody mentions need no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

PASSED_ON = 0.85
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _plain(name: Column) -> Column:
    """``name`` with ASCII capitals in lower case and all else unchanged."""
    return F.translate(name, _UPPER, _LOWER)


def mention_links(posts: DataFrame, directory: DataFrame) -> DataFrame:
    """``source, target, posts``: in how many posts an author of the directory mentions another one.

    A name means every author who has it. Deliveries of one post count once; mentions of oneself don't count.
    """
    names = F.explode(F.array_distinct(F.regexp_extract_all(_plain("text"), F.lit("@([a-z0-9_]+)"), F.lit(1))))
    said = (posts.filter(F.col("user_id").isNotNull() & F.col("tweet_id").isNotNull() & F.col("text").contains("@"))
            .select(F.col("user_id").alias("source"), "tweet_id", names.alias("name")).distinct())
    counts = said.groupBy("source", "name").agg(F.count(F.lit(1)).alias("posts"))
    known = counts.join(directory.select(F.col("user_id").alias("source")), "source", "left_semi")
    targets = directory.select(F.col("user_id").alias("target"), _plain("screen_name").alias("name"))
    return known.join(targets, "name").filter("source != target").select("source", "target", "posts")


def mention_shares(links: DataFrame) -> DataFrame:
    """``source, target, share``: the part of what a source passes on that each target gets.

    Kept in the executors, dealt and sorted by source, so that the steps which follow the mentions shuffle
    and sort only what authors hold, never the mentions themselves. Unpersist them when done.
    """
    totals = links.groupBy("source").agg(F.sum("posts").alias("total"))
    shares = links.join(totals, "source").select("source", "target", (F.col("posts") / F.col("total")).alias("share"))
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return shares.repartition(parts, "source").sortWithinPartitions("source").persist()


def pass_on(links: DataFrame, held: DataFrame | None) -> DataFrame:
    """What each mentioned author holds after one more step, and held ``before`` it.

    Both follow from the links in the same way, so the change is known without a further join.
    """
    if held is None:
        given = links.select("target", "share", F.lit(1.0).alias("holds"), F.lit(0.0).alias("before"))
    else:
        given = links.join(held.withColumnRenamed("target", "source"), "source", "left").select(
            "target", "share", F.coalesce("holds", F.lit(1.0)).alias("holds"), F.coalesce("before", F.lit(1.0)).alias("before"))
    return given.groupBy("target").agg(*[(1 + PASSED_ON * F.sum(F.col("share") * F.col(c))).alias(c) for c in ("holds", "before")])


def author_influence(links: DataFrame, directory: DataFrame, tracked: DataFrame, folder: str, tolerance: float = 1e-9,
                     steps_a_job: int = 3) -> DataFrame:
    """``user_id, screen_name, tracked, mentioned_by, score`` for every author of the directory; scores add up to 1.

    Steps are repeated until none changes an author's score by more than the ``tolerance``, relative to the score.
    The links and every few steps are written under ``folder``, a fresh one that all executors reach, so that a
    lost executor costs one job and plans stay short: long chains of steps take Spark more time to plan than to run.
    """
    spark = directory.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    links = stored(links, "links")
    shares = mention_shares(links)
    held, job, change = None, 0, 1.0
    while change > tolerance:
        for _ in range(steps_a_job):
            held = pass_on(shares, held)
        held = stored(held, f"held-{job}")
        change = held.agg(F.max(1 - F.col("before") / F.col("holds"))).first()[0] or 0.0
        job += 1
    shares.unpersist()

    mentions = links.groupBy("target").agg(F.count(F.lit(1)).alias("mentioned_by"))
    watched = tracked.select("user_id").distinct().withColumn("tracked", F.lit(True))
    rows = (directory.select("user_id", "screen_name").join(watched, "user_id", "left")
            .join(mentions.withColumnRenamed("target", "user_id"), "user_id", "left")
            .join(held.select(F.col("target").alias("user_id"), "holds"), "user_id", "left"))
    extra = held.agg(F.sum(F.col("holds") - 1)).first()[0] or 0.0
    total = directory.count() + extra
    return rows.select("user_id", "screen_name", F.coalesce("tracked", F.lit(False)).alias("tracked"),
                       F.coalesce("mentioned_by", F.lit(0).cast("long")).alias("mentioned_by"),
                       (F.coalesce("holds", F.lit(1.0)) / F.lit(total)).alias("score"))
