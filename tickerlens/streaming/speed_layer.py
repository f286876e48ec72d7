"""The streaming speed layer.

For every micro-batch of polled statuses (or live quotes):

1. keep the rows of tracked authors (tickers), re-reading the registry each batch so new
   enrolments take effect without a restart;
2. publish them to the post (quote) topic as wire messages, into a ``publish=`` folder named after
   the stream and the batch id, so a replayed batch finds its messages there and adds no copies, and
   the topic can be shared with other publishers;
3. upsert the speed table keyed by author (ticker): rows of the keys the batch touched are
   recomputed and written as the version named after the batch id; readers take each key's newest
   row. Posts keep each status's largest counters in a second versioned table, from which an
   author's row is recomputed; quotes compare the batch's newest quote with the stored one.

Both merges are order-independent (maxima per status, latest arrival per ticker), so a late poll or
an old quote landing after a newer one changes nothing it should not, and a replayed batch leaves
the versions it has committed as they are.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from tickerlens.functions.dates import as_date, utc_day, utc_day_bounds
from tickerlens.operators.registry import tracked_only, tracked_quotes
from tickerlens.operators.speed import speed_quotes
from tickerlens.sources.messages import encode_quotes
from tickerlens.sources.payloads import flatten_statuses, live_quote_bars
from tickerlens.sources.tables import COMPACT_EVERY, KeyedTable, newest_rows
from tickerlens.sources.topics import publish
from tickerlens.streaming.sources import trigger_options

STATUS_STATE = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("id_str", T.StringType()),
    T.StructField("user_id", T.StringType()), T.StructField("retweets", T.LongType()),
    T.StructField("favorited", T.LongType())])

QUOTE_STATE = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("trading_day", T.DateType()), T.StructField("received", T.DoubleType()),
    T.StructField("count_trading_days", T.LongType()), T.StructField("sum_day_open", T.DoubleType()),
    T.StructField("max_day_high", T.DoubleType()), T.StructField("min_day_low", T.DoubleType()),
    T.StructField("sum_day_close", T.DoubleType()), T.StructField("sum_day_change", T.DoubleType()),
    T.StructField("sum_day_volume", T.DoubleType())])


def _status_maxima(polls: DataFrame, as_of: dt.date) -> DataFrame:
    start, end = utc_day_bounds(as_of)
    today = polls.filter((F.col("created_at") >= start) & (F.col("created_at") < end))
    return (today.groupBy(utc_day(F.col("created_at")).alias("day"), "id_str", F.col("user.id_str").alias("user_id"))
            .agg(F.max("retweet_count").alias("retweets"), F.max("favorite_count").alias("favorited")))


def _rollup_statuses(states: DataFrame, day: dt.date) -> DataFrame:
    """Per author: statuses of ``day`` deduplicated over all polls, with summed maxima."""
    statuses = (states.filter(F.col("day") == F.lit(day)).groupBy("day", "id_str", "user_id")
                .agg(F.max("retweets").alias("retweets"), F.max("favorited").alias("favorited")))
    return (statuses.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("count_tweets"), F.sum("retweets").alias("sum_retweets"),
                 F.sum("favorited").alias("sum_favorited"))
            .select("user_id", F.lit(day).alias("min_date"), F.lit(day).alias("max_date"), "count_tweets",
                    "sum_retweets", "sum_favorited"))


SPEED_POST_ROW = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("min_date", T.DateType()),
    T.StructField("max_date", T.DateType()), T.StructField("count_tweets", T.LongType()),
    T.StructField("sum_retweets", T.LongType()), T.StructField("sum_favorited", T.LongType())])


def _status_fold(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("day", "id_str", "user_id")
            .agg(F.max("retweets").alias("retweets"), F.max("favorited").alias("favorited")))


def _newest(*keys: str) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: newest_rows(rows, keys, KeyedTable.VERSION)


def _write_name(layer: str, checkpoint: str, batch_id: int) -> str:
    """A name for a batch's messages that no other stream uses: streams differ in their checkpoint."""
    return f"{layer}-{hashlib.sha256(checkpoint.encode()).hexdigest()[:12]}-{batch_id}"


def run_post_speed_layer(polls: DataFrame, load_tracked_users: Callable[[], DataFrame], post_topic: str,
                         statuses: KeyedTable, speed_rows: KeyedTable, checkpoint: str, as_of: str | dt.date,
                         trigger_seconds: float | None = 3600, compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Forward tracked statuses and upsert the per-author speed rows of ``as_of``.

    ``statuses`` keeps each status's largest counters seen so far (one version per batch);
    ``speed_rows`` is the served table keyed by author: each batch rewrites the rows of the authors it
    touched, recomputed from their statuses, and readers take each author's newest row.
    """
    day = as_date(as_of)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        tracked = tracked_only(batch, load_tracked_users()).persist()
        records = flatten_statuses(tracked)
        messages = records.select(F.to_json(F.struct(*records.columns), {"ignoreNullFields": "false"}).alias("value"))
        publish(messages, post_topic, name=_write_name("speed-posts", checkpoint, batch_id))
        statuses.write_version(_status_maxima(tracked, day), batch_id)
        touched = tracked.select(F.col("user.id_str").alias("user_id")).distinct()
        known = statuses.read_versions(STATUS_STATE).join(touched, "user_id", "left_semi")
        speed_rows.write_version(_rollup_statuses(known, day), batch_id)
        tracked.unpersist()
        statuses.compact_when_due(batch_id, compact_every, STATUS_STATE, _status_fold)
        speed_rows.compact_when_due(batch_id, compact_every, SPEED_POST_ROW, _newest("user_id"))

    return (polls.writeStream.queryName("post_speed_layer").foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger_seconds)).start())


def read_post_speed_rows(speed_rows: KeyedTable, as_of: str | dt.date) -> DataFrame:
    """The served speed post rows of ``as_of``: each author's newest row, unless it is of another day."""
    newest = speed_rows.latest_per_key(SPEED_POST_ROW, ["user_id"])
    return newest.filter(F.col("min_date") == F.lit(as_date(as_of)))


def run_quote_speed_layer(live: DataFrame, load_tracked_tickers: Callable[[], DataFrame], quote_topic: str,
                          table: KeyedTable, checkpoint: str, trigger_seconds: float | None = 3600,
                          compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Forward tracked live quotes and upsert the per-ticker speed rows.

    Each batch compares its newest quote per ticker with the stored row of that ticker and writes the
    one that landed last; a quote landing after a newer one never replaces it.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        tracked = tracked_quotes(batch, load_tracked_tickers()).persist()
        publish(encode_quotes(live_quote_bars(tracked)), quote_topic, name=_write_name("speed-quotes", checkpoint, batch_id))
        usable = tracked.filter(F.col("closeTime").isNotNull() & F.col("open").isNotNull() & F.col("close").isNotNull())
        landed = usable.groupBy(F.lower("symbol").alias("ticker")).agg(F.max("landed_at").alias("landed_at"))
        fresh = speed_quotes(tracked).join(landed, "ticker").select(*QUOTE_STATE.names)
        stored = table.latest_per_key(QUOTE_STATE, ["ticker"]).join(fresh.select("ticker"), "ticker", "left_semi")
        table.write_version(_newest_per_ticker(stored.unionByName(fresh)), batch_id)
        tracked.unpersist()
        table.compact_when_due(batch_id, compact_every, QUOTE_STATE, _newest("ticker"))

    return (live.writeStream.queryName("quote_speed_layer").foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger_seconds)).start())


def _newest_per_ticker(rows: DataFrame) -> DataFrame:
    fields = [c for c in QUOTE_STATE.names if c != "ticker"]
    newest = rows.groupBy("ticker").agg(F.max_by(F.struct(*fields), F.col("landed_at")).alias("q"))
    return newest.select("ticker", *[F.col(f"q.{c}").alias(c) for c in fields])


def read_quote_speed_rows(table: KeyedTable) -> DataFrame:
    """The served speed quote rows: each ticker's newest row, without its arrival time."""
    return table.latest_per_key(QUOTE_STATE, ["ticker"]).drop("landed_at")
