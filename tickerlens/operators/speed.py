"""Speed-layer rows: today's polled posts per author and the latest live quote per ticker.

Both roll-ups aggregate partially before their shuffle; a hot author or ticker contributes one
partial row per task, so hot keys do not overload a reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from tickerlens.functions.dates import as_date, epoch_seconds, utc_day, utc_day_bounds, utc_day_of_millis


def speed_posts(polls: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Statuses created on ``as_of`` (UTC) across all polls, deduplicated per (day, id, author) with the
    largest counters, then summed per author. Independent of poll order and repetition."""
    start, end = utc_day_bounds(as_of)
    today = polls.filter((F.col("created_at") >= start) & (F.col("created_at") < end))
    statuses = (today.groupBy(utc_day(F.col("created_at")).alias("day"), "id_str",
                              F.col("user.id_str").alias("user_id"))
                .agg(F.max("retweet_count").alias("retweets"), F.max("favorite_count").alias("favorited")))
    day = F.lit(as_date(as_of))
    return (statuses.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("count_tweets"), F.sum("retweets").alias("sum_retweets"),
                 F.sum("favorited").alias("sum_favorited"))
            .select("user_id", day.alias("min_date"), day.alias("max_date"),
                    "count_tweets", "sum_retweets", "sum_favorited"))


def speed_posts_compat(polls: DataFrame) -> DataFrame:
    """Each author's latest complete poll summarised whole, with no date filter and no dedup.

    A poll is the rows sharing (author, poll_ts); a poll with a NULL counter makes no update.
    """
    per_poll = (polls.groupBy(F.col("user.id_str").alias("user_id"), "poll_ts")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count("retweet_count").alias("n_rt"), F.count("favorite_count").alias("n_fav"),
                     F.min("created_at").alias("first"), F.max("created_at").alias("last"),
                     F.sum("retweet_count").alias("sum_retweets"), F.sum("favorite_count").alias("sum_favorited")))
    complete = per_poll.filter((F.col("n_rt") == F.col("rows")) & (F.col("n_fav") == F.col("rows")))
    latest = complete.groupBy("user_id").agg(F.max_by(
        F.struct("first", "last", "rows", "sum_retweets", "sum_favorited"), F.col("poll_ts")).alias("p"))
    return latest.select("user_id", utc_day(F.col("p.first")).alias("min_date"),
                         utc_day(F.col("p.last")).alias("max_date"),
                         F.col("p.rows").alias("count_tweets"), F.col("p.sum_retweets").alias("sum_retweets"),
                         F.col("p.sum_favorited").alias("sum_favorited"))


def latest_live_quotes(live: DataFrame) -> DataFrame:
    """Per lower-cased symbol, the usable live quote with the greatest ``landed_at``."""
    usable = live.filter(F.col("closeTime").isNotNull() & F.col("open").isNotNull() & F.col("close").isNotNull())
    fields = F.struct("landed_at", "closeTime", "open", "high", "low", "close", "latestVolume")
    latest = usable.groupBy(F.lower("symbol").alias("ticker")).agg(F.max_by(fields, F.col("landed_at")).alias("q"))
    return latest.select("ticker", "q.*")


def _as_one_day(latest: DataFrame, change) -> DataFrame:
    return latest.select(
        "ticker", utc_day_of_millis(F.col("closeTime")).alias("trading_day"),
        epoch_seconds(F.col("landed_at")).alias("received"),
        F.lit(1).cast("long").alias("count_trading_days"),
        F.col("open").alias("sum_day_open"), F.col("high").alias("max_day_high"),
        F.col("low").alias("min_day_low"), F.col("close").alias("sum_day_close"),
        change.alias("sum_day_change"), F.col("latestVolume").cast("double").alias("sum_day_volume"))


def speed_quotes(live: DataFrame) -> DataFrame:
    """The latest live quote per ticker as a one-day mergeable aggregate; change as a fraction."""
    change = F.try_divide(F.col("close") - F.col("open"), F.when(F.col("open") != 0, F.col("open")))
    return _as_one_day(latest_live_quotes(live), change)


def speed_quotes_compat(live: DataFrame) -> DataFrame:
    """As ``speed_quotes`` with the change in price units (close - open)."""
    return _as_one_day(latest_live_quotes(live), F.col("close") - F.col("open"))
