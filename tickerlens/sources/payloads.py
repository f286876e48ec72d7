"""Provider payloads landed on storage, flattened into wire records.

* Polled statuses: nested user, instants as timestamps.
* Live quotes: upper- or mixed-case symbols, the day as epoch milliseconds of the close.
* History backfills: one payload per ticker request holding an array of daily entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickerlens.functions.dates import epoch_seconds, five_years_back, strict_iso_date, utc_day, utc_day_of_millis, utc_iso_seconds


def flatten_statuses(polls: DataFrame) -> DataFrame:
    """Polled statuses as post wire records (text fields); a status seen in several polls repeats."""
    return polls.select(
        utc_iso_seconds(F.col("created_at")).alias("created_at"),
        F.date_format(utc_day(F.col("created_at")), "yyyy-MM-dd").alias("created_at_day"),
        F.col("id_str"), F.col("text"), F.col("retweet_count").alias("retweeted_count"),
        F.col("favorite_count"), F.col("user.id_str").alias("user_id"))


def live_quote_bars(live: DataFrame) -> DataFrame:
    """Live quotes with a close time as quote master rows stamped with their arrival time."""
    return live.filter(F.col("closeTime").isNotNull()).select(
        F.lower("symbol").alias("ticker"), utc_day_of_millis(F.col("closeTime")).alias("trading_day"),
        F.col("open").alias("day_open"), F.col("high").alias("day_high"), F.col("low").alias("day_low"),
        F.col("close").alias("day_close"), F.col("latestVolume").alias("day_volume"),
        epoch_seconds(F.col("landed_at")).alias("received"))


def history_bars(histories: DataFrame) -> DataFrame:
    """Backfill entries as quote master rows, limited to the five years before each payload arrived.

    Entries with an invalid day are dropped; every payload of a ticker contributes.
    """
    entries = histories.select("ticker", "landed_at", F.explode("days").alias("e"))
    arrived = utc_day(F.col("landed_at"))
    day = strict_iso_date(F.col("e.day"))
    bars = entries.select(
        "ticker", day.alias("trading_day"), F.col("e.open").alias("day_open"), F.col("e.high").alias("day_high"),
        F.col("e.low").alias("day_low"), F.col("e.close").alias("day_close"), F.col("e.volume").alias("day_volume"),
        epoch_seconds(F.col("landed_at")).alias("received"), arrived.alias("_arrived"))
    return bars.filter(F.col("trading_day").between(five_years_back(F.col("_arrived")), F.col("_arrived"))).drop("_arrived")
