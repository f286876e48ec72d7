"""Batch serving rows, batch/speed merges and the two weekly dashboards.

Batch rows cover the trailing week; speed rows cover today. Merges are full outer joins on the
key (one row per key in either layer). Counts and sums add, extremes take the larger high and the
smaller low. The ``*_compat`` variants reproduce the original dashboard arithmetic, which adds
every measure (extremes included) and counts placeholders as zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from tickerlens.functions.dates import as_date
from tickerlens.functions.display import fixed, round_half_even, safe_ratio, whole_with_commas
from tickerlens.schemas import POST_MEASURES, QUOTE_MEASURES
from tickerlens.sources.serving import cells_as_text, number, serving_rows
from tickerlens.sources.tables import null_safe_join

POST_SUMS = ["count_tweets", "sum_retweets", "sum_favorited"]
QUOTE_SUMS = ["count_trading_days", "sum_day_open", "sum_day_close", "sum_day_change", "sum_day_volume"]


def add_sides(a: Column, b: Column) -> Column:
    """Sum of the non-NULL sides; NULL when both are NULL."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


# ---------------------------------------------------------------- batch serving rows

def serving_posts(weekly: DataFrame, weekly_sent: DataFrame) -> DataFrame:
    """Weekly engagement per author with the week's total sentiment; NULL when the author is unscored
    and for the NULL author, which matches no sentiment row."""
    return (weekly.join(weekly_sent, "user_id", "left")
            .select("user_id", "count_tweets", "sum_retweets", "sum_favorited", "sum_sentiment"))


def serving_quotes(quotes_weekly: DataFrame) -> DataFrame:
    """Weekly quote statistics as the batch serving row; the volume sum becomes a double."""
    return quotes_weekly.withColumn("sum_day_volume", F.col("sum_day_volume").cast("double"))


# ---------------------------------------------------------------- merges over typed rows

def merge_post_rows(batch: DataFrame, speed: DataFrame) -> DataFrame:
    """Batch and speed post rows per author: engagement adds, sentiment is the batch's.

    Also returns ``batch_count_tweets``, the denominator of the dashboard's mean sentiment.
    """
    b = batch.select("user_id", *[F.col(c).alias(f"b_{c}") for c in POST_SUMS], "sum_sentiment")
    s = speed.select("user_id", *[F.col(c).alias(f"s_{c}") for c in POST_SUMS])
    j = null_safe_join(b, s, ["user_id"], "full")
    return j.select("user_id", *[add_sides(F.col(f"b_{c}"), F.col(f"s_{c}")).alias(c) for c in POST_SUMS],
                    "sum_sentiment", F.col("b_count_tweets").alias("batch_count_tweets"))


def merge_quote_rows(batch: DataFrame, speed: DataFrame) -> DataFrame:
    """Batch and speed quote rows per ticker: sums add, larger high, smaller low."""
    b = batch.select("ticker", *[F.col(c).alias(f"b_{c}") for c in QUOTE_MEASURES])
    s = speed.select("ticker", *[F.col(c).alias(f"s_{c}") for c in QUOTE_MEASURES])
    j = null_safe_join(b, s, ["ticker"], "full")
    out = {c: add_sides(F.col(f"b_{c}"), F.col(f"s_{c}")) for c in QUOTE_SUMS}
    out["max_day_high"] = F.greatest(F.col("b_max_day_high"), F.col("s_max_day_high"))
    out["min_day_low"] = F.least(F.col("b_min_day_low"), F.col("s_min_day_low"))
    return j.select("ticker", *[out[c].alias(c) for c in QUOTE_MEASURES])


# ---------------------------------------------------------------- merges over the serving store

def _covers(as_of: str | dt.date) -> Column:
    """Whether a speed post row covers ``as_of`` and no other day; false when a date is missing."""
    day = F.lit(as_date(as_of))
    return F.coalesce((F.col("min_date") == day) & (F.col("max_date") == day), F.lit(False))


def stored_post_rows(serving: DataFrame, as_of: str | dt.date) -> DataFrame:
    """``merge_post_rows`` of the stored batch rows and the stored speed rows that cover exactly ``as_of``."""
    batch = serving_rows(serving, "batch_posts").withColumnRenamed("key", "user_id")
    speed = serving_rows(serving, "speed_posts").filter(_covers(as_of)).withColumnRenamed("key", "user_id")
    return merge_post_rows(batch, speed)


def speed_rows_out_of_day(serving: DataFrame, as_of: str | dt.date) -> DataFrame:
    """The stored speed post rows that ``stored_post_rows`` leaves out, such as those of an earlier day."""
    stale = serving_rows(serving, "speed_posts").filter(~_covers(as_of))
    return stale.select(F.col("key").alias("user_id"), "pending", "min_date", "max_date", *POST_SUMS)


def merge_post_layers(serving: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Weekly batch rows plus speed rows that cover exactly ``as_of``; dates dropped."""
    return stored_post_rows(serving, as_of).select("user_id", *POST_SUMS, "sum_sentiment")


def merge_quote_layers(serving: DataFrame) -> DataFrame:
    """Weekly batch rows plus every speed row (stored speed rows carry no day).

    Batch rows add up changes as fractions of the open, stored speed rows hold the day's change in
    price units; it is turned into a fraction here.
    """
    batch = serving_rows(serving, "batch_quotes").withColumnRenamed("key", "ticker")
    speed = serving_rows(serving, "speed_quotes").withColumnRenamed("key", "ticker")
    fraction = safe_ratio(F.col("sum_day_change"), F.col("sum_day_open"))
    return merge_quote_rows(batch, speed.withColumn("sum_day_change", fraction))


def _merge_cells_compat(cells: DataFrame, batch_store: str, speed_store: str, measures: list[str],
                        key_name: str) -> DataFrame:
    """The original dashboard merge, computed from cells in one aggregation per key.

    The row takes its qualifiers from its batch cells if it has any, else from its speed cells;
    each such weekly qualifier is batch + speed with anything non-numeric counting 0. A key none of
    whose cells can be decoded keeps its row, without measures.
    """
    d = cells_as_text(cells).filter(F.col("store").isin(batch_store, speed_store))
    is_b = F.col("store") == batch_store
    weekly = F.col("horizon") == "weekly"
    num0 = F.coalesce(number(F.col("value")), F.lit(0.0))
    aggs = [F.bool_or(is_b & F.col("value").isNotNull()).alias("_has_batch")]
    for m in measures:
        hit = weekly & (F.col("qualifier") == m)
        aggs += [F.bool_or(is_b & hit).alias(f"_bq_{m}"), F.bool_or(~is_b & hit).alias(f"_sq_{m}"),
                 F.max(F.when(is_b & hit, num0)).alias(f"_bv_{m}"), F.max(F.when(~is_b & hit, num0)).alias(f"_sv_{m}")]
    g = d.groupBy("key").agg(*aggs)
    out = []
    for m in measures:
        has_q = F.when(F.col("_has_batch"), F.col(f"_bq_{m}")).otherwise(F.col(f"_sq_{m}"))
        total = F.coalesce(F.col(f"_bv_{m}"), F.lit(0.0)) + F.coalesce(F.col(f"_sv_{m}"), F.lit(0.0))
        out.append(F.when(has_q, total).alias(m))
    return g.select(F.col("key").alias(key_name), *out)


def merge_post_layers_compat(cells: DataFrame) -> DataFrame:
    return _merge_cells_compat(cells, "batch_posts", "speed_posts", POST_MEASURES, "user_id")


def merge_quote_layers_compat(cells: DataFrame) -> DataFrame:
    return _merge_cells_compat(cells, "batch_quotes", "speed_quotes", QUOTE_MEASURES, "ticker")


# ---------------------------------------------------------------- dashboards

def _with_names(df: DataFrame, directory: DataFrame) -> DataFrame:
    return df.join(directory.select("user_id", F.col("screen_name").alias("username")), "user_id", "left")


def weekly_post_report(merged: DataFrame, directory: DataFrame) -> DataFrame:
    """Display rows: counts truncated with separators, sentiment sum and mean with 3 decimals.

    The mean divides the batch sentiment sum by the batch post count (the speed layer has no scores).
    """
    mean = round_half_even(safe_ratio(F.col("sum_sentiment"), F.col("batch_count_tweets")), 3)
    return _with_names(merged, directory).select(
        "user_id", "username", *[whole_with_commas(F.col(c)).alias(c) for c in POST_SUMS],
        fixed(F.col("sum_sentiment"), 3).alias("sum_sentiment"), fixed(mean, 3).alias("sentiment"))


def weekly_post_report_compat(merged: DataFrame, directory: DataFrame) -> DataFrame:
    """The original display: the mean divides by the merged count, and every figure is truncated."""
    mean = round_half_even(safe_ratio(F.col("sum_sentiment"), F.col("count_tweets")), 3)
    return _with_names(merged, directory).select(
        "user_id", "username", *[whole_with_commas(F.col(c)).alias(c) for c in POST_MEASURES],
        fixed(mean, 3).alias("sentiment"))


def weekly_quote_report(merged: DataFrame) -> DataFrame:
    """Averages are sum over count rounded to 3 decimals, then shown with 3 (change), 2 (prices)
    or no decimals (volume, truncated with separators)."""
    def avg(c: str) -> Column:
        return round_half_even(safe_ratio(F.col(c), F.col("count_trading_days")), 3)
    return merged.select(
        "ticker",
        fixed(avg("sum_day_change"), 3).alias("avg_day_change"),
        fixed(avg("sum_day_open"), 2).alias("avg_day_open"),
        fixed(avg("sum_day_close"), 2).alias("avg_day_close"),
        fixed(F.col("max_day_high"), 2).alias("max_day_high"),
        fixed(F.col("min_day_low"), 2).alias("min_day_low"),
        whole_with_commas(avg("sum_day_volume")).alias("avg_day_volume"))


# ---------------------------------------------------------------- keyed upsert of serving rows

def upsert_rows(current: DataFrame, updates: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """Apply ``updates`` to ``current`` by ``key``.

    A key with an update takes each non-NULL updated measure, keeps its current value otherwise, and
    stops being pending; keys without an update keep every value and their pending flag.
    """
    c = current.select(key, F.col("pending").alias("c_pending"), *[F.col(m).alias(f"c_{m}") for m in measures])
    u = updates.select(key, F.lit(True).alias("_updated"), *[F.col(m).cast("double").alias(f"u_{m}") for m in measures])
    j = null_safe_join(c, u, [key], "full")
    upd = F.coalesce(F.col("_updated"), F.lit(False))
    return j.select(
        key, F.when(upd, F.lit(False)).otherwise(F.col("c_pending")).alias("pending"),
        *[F.when(upd, F.coalesce(F.col(f"u_{m}"), F.col(f"c_{m}"))).otherwise(F.col(f"c_{m}")).alias(m)
          for m in measures])
