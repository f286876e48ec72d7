"""Deduplicated views maintained while a master table is read as a stream.

Each micro-batch is deduplicated on its own and written as one committed version of a keyed table;
readers deduplicate over all versions. This gives the right rows because both rules can be applied
to parts first: the largest counters per post, and the latest version per daily bar, ties kept. So no
state is kept between batches, a re-delivery may arrive any time later, and older versions arriving
late never win.

Both write through ``foreachBatch`` with the batch id as the version, which a replayed batch finds
committed and leaves as it is, so each row counts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, types as T
from pyspark.sql.streaming import StreamingQuery

from tickerlens.operators.posts import normalize_posts
from tickerlens.operators.quotes import BAR_KEY, normalize_quotes
from tickerlens.sources.tables import COMPACT_EVERY, KeyedTable, newest_rows
from tickerlens.streaming.sources import trigger_options

NORMALIZED_POSTS = T.StructType([
    T.StructField("tweet_date", T.DateType()), T.StructField("tweet_id", T.StringType()),
    T.StructField("retweets", T.LongType()), T.StructField("favorited", T.LongType()),
    T.StructField("user_id", T.StringType())])

NORMALIZED_QUOTES = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("trading_day", T.DateType()),
    T.StructField("received", T.DoubleType()), T.StructField("day_open", T.DoubleType()),
    T.StructField("day_high", T.DoubleType()), T.StructField("day_low", T.DoubleType()),
    T.StructField("day_close", T.DoubleType()), T.StructField("day_change", T.DoubleType()),
    T.StructField("day_volume", T.LongType())])


def _maintain(rows: DataFrame, deduplicate: Callable[[DataFrame], DataFrame], fold: Callable[[DataFrame], DataFrame],
              schema: T.StructType, table: KeyedTable, name: str, checkpoint: str, trigger_seconds: float | None,
              compact_every: int | None) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_version(deduplicate(batch), batch_id)
        table.compact_when_due(batch_id, compact_every, schema, fold)

    return (rows.writeStream.queryName(name).foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(trigger_seconds)).start())


def maintain_normalized_posts(posts: DataFrame, table: KeyedTable, checkpoint: str, trigger_seconds: float | None = 30,
                              compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Keep the deduplicated posts current; every ``compact_every`` batches the table is compacted."""
    return _maintain(posts, normalize_posts, normalize_posts, NORMALIZED_POSTS, table, "normalized_posts", checkpoint,
                     trigger_seconds, compact_every)


def read_normalized_posts(table: KeyedTable) -> DataFrame:
    """One row per post with its largest counters over all versions."""
    return normalize_posts(table.read_versions(NORMALIZED_POSTS))


def maintain_normalized_quotes(quotes: DataFrame, table: KeyedTable, checkpoint: str, trigger_seconds: float | None = 30,
                               compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Keep the latest bars current; every ``compact_every`` batches the table is compacted."""
    return _maintain(quotes, normalize_quotes, latest_bars, NORMALIZED_QUOTES, table, "normalized_quotes", checkpoint,
                     trigger_seconds, compact_every)


def latest_bars(rows: DataFrame) -> DataFrame:
    """Per bar, the rows with the greatest ``received`` among versioned rows, ties kept."""
    return newest_rows(rows, BAR_KEY, "received")


def read_normalized_quotes(table: KeyedTable) -> DataFrame:
    return latest_bars(table.read_versions(NORMALIZED_QUOTES)).drop(KeyedTable.VERSION)


def maintain_post_scores(posts: DataFrame, scores_path: str, checkpoint: str, trigger_seconds: float | None = 30,
                         scorer=None) -> StreamingQuery:
    """Append the score of every new master row to ``scores_path`` (``tweet_id, sentiment``), once.

    A delivery's score depends only on its text, so scoring as rows arrive replaces re-scoring the
    whole history on every batch refresh; the file sink's log makes each row appear exactly once.
    """
    from tickerlens.functions.scoring import lexicon_class
    from tickerlens.operators.sentiment import score_posts

    scores = score_posts(posts, scorer or lexicon_class)
    return (scores.writeStream.queryName("post_scores").format("parquet")
            .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger_seconds)).start(scores_path))
