"""Post views: deduplicated posts and engagement per author.

The master holds every delivery of a post. A post's key is (tweet_date, tweet_id, user_id); the
deduplicated view keeps, per key, the largest value seen of each counter independently. Grouping
keeps NULL as a value of its own in every key part.

Scale notes: the dedup key is fine-grained (one group per post), so a hot author does not make a
hot group; the per-author roll-up that follows aggregates partially before its shuffle, sending one
row per author per task. Weekly filters sit on ``tweet_date``, a key column, so they are applied
before deduplication and prune day partitions of the master.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from tickerlens.functions.dates import trailing_week

POST_KEY = ["tweet_date", "tweet_id", "user_id"]


def normalize_posts(posts: DataFrame) -> DataFrame:
    """One row per (tweet_date, tweet_id, user_id) with the largest non-null counters, each on its own."""
    return (posts.groupBy(*POST_KEY)
            .agg(F.max("retweets").alias("retweets"), F.max("favorited").alias("favorited"))
            .select("tweet_date", "tweet_id", "retweets", "favorited", "user_id"))


def engagement_per_author(norm_posts: DataFrame, *by: str) -> DataFrame:
    """Posts (non-null ids), retweets and favourites per author (and ``by``); NULL author forms one row."""
    return (norm_posts.groupBy(*by, "user_id")
            .agg(F.count("tweet_id").alias("count_tweets"),
                 F.sum("retweets").alias("sum_retweets"),
                 F.sum("favorited").alias("sum_favorited")))


def posts_alltime(posts: DataFrame) -> DataFrame:
    """Lifetime engagement per author over deduplicated posts."""
    return engagement_per_author(normalize_posts(posts))


def posts_trailing_week(posts: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Master rows dated from ``as_of - 7`` to ``as_of - 1``; repeats kept."""
    return posts.filter(trailing_week("tweet_date", as_of))


def posts_weekly(posts: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Engagement per author over the trailing week; silent authors have no row."""
    return engagement_per_author(normalize_posts(posts_trailing_week(posts, as_of)))


def attach_usernames(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add ``screen_name`` from the user directory by exact ``user_id``; NULL when unknown.

    The directory has one row per user id, so the left join never multiplies rows. Spark picks a
    broadcast only when the directory's measured size is under the broadcast threshold.
    """
    names = directory.select("user_id", "screen_name")
    return df.join(names, "user_id", "left")


def posts_weekly_named(posts: DataFrame, directory: DataFrame, as_of: str | dt.date) -> DataFrame:
    weekly = posts_weekly(posts, as_of)
    return (attach_usernames(weekly, directory)
            .select("user_id", "screen_name", "count_tweets", "sum_retweets", "sum_favorited"))


def distinct_post_users(posts: DataFrame) -> DataFrame:
    """The distinct authors with post data (NULL included once)."""
    return posts.select("user_id").distinct()

