"""One job per query: each reads the named tables under ``tables_dir`` and returns a DataFrame.

The jobs are thin: they load tables and compose operators; all logic lives in ``operators``.
Jobs that must write (topics, exports, snapshots, registries) do so under a fresh run folder in the
session's shared work folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickerlens.functions.learned import learn_word_weights, learned_scorer
from tickerlens.functions.scoring import lexicon_class
from tickerlens.operators import influence, pairs, posts as P, quotes as Q, registry as R, sentiment as S, serving as V, speed as SP
from tickerlens.operators.regression import sentiment_regression as blocked_regression
from tickerlens.operators.retention import retired_snapshots
from tickerlens.schemas import POST_WIRE, QUOTE_MEASURES, QUOTE_WIRE
from tickerlens.session import new_run_folder
from tickerlens.sources import messages as M, payloads as L, serving as SV, topics
from tickerlens.sources.tables import KeyedTable, read_table

#: Day the jobs report on when no ``as_of`` is given: the last day of the bundled master tables.
DEFAULT_AS_OF = dt.date(2025, 3, 3)
DEFAULT_USERS = ("880000000001", "880000000002", "880000000003")
DEFAULT_TICKERS = ("qzx", "vbq", "jxw")


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ------------------------------------------------------------------ posts

def normalize_posts(spark, tables_dir):
    """One row per post key (day, post id, author) with the largest retweet and favourite counts seen."""
    return P.normalize_posts(_t(spark, tables_dir, "posts"))


def posts_alltime(spark, tables_dir):
    """Lifetime posts, retweets and favourites per author over deduplicated posts."""
    return P.posts_alltime(_t(spark, tables_dir, "posts"))


def posts_weekly(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Posts, retweets and favourites per author over the week before ``as_of``."""
    return P.posts_weekly(_t(spark, tables_dir, "posts"), as_of)


def posts_trailing_week(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """The raw master rows of the week before ``as_of``, repeats kept."""
    return P.posts_trailing_week(_t(spark, tables_dir, "posts"), as_of)


def posts_weekly_named(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """The weekly author figures with the author's screen name for display."""
    return P.posts_weekly_named(_t(spark, tables_dir, "posts"), _t(spark, tables_dir, "user_directory"), as_of)


def distinct_post_users(spark, tables_dir):
    """The authors that have any post data."""
    return P.distinct_post_users(_t(spark, tables_dir, "posts"))


# ------------------------------------------------------------------ quotes

def normalize_quotes(spark, tables_dir):
    """The latest version(s) of each ticker's daily bar, with the intraday return."""
    return Q.normalize_quotes(_t(spark, tables_dir, "quotes"))


def quote_daily_returns(spark, tables_dir):
    """Every stored bar with its intraday return (close - open) / open."""
    return Q.quote_daily_returns(_t(spark, tables_dir, "quotes"))


def quotes_history_range(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Stored bars of the five calendar years ending on ``as_of``."""
    return Q.quotes_history_range(_t(spark, tables_dir, "quotes"), as_of)


def quotes_alltime(spark, tables_dir):
    """Lifetime mergeable statistics per ticker over the latest bar versions."""
    return Q.quotes_alltime(_t(spark, tables_dir, "quotes"))


def quotes_weekly(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Mergeable statistics per ticker over the week before ``as_of``."""
    return Q.quotes_weekly(_t(spark, tables_dir, "quotes"), as_of)


def distinct_quote_tickers(spark, tables_dir):
    """The tickers with at least one usable bar."""
    return Q.distinct_quote_tickers(_t(spark, tables_dir, "quotes"))


def quote_history_gaps(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Runs of market days missing from tracked tickers' five-year histories, to be backfilled."""
    return Q.quote_history_gaps(_t(spark, tables_dir, "tracked_tickers"), _t(spark, tables_dir, "quotes"), as_of)


# ------------------------------------------------------------------ sentiment

def clean_post_text(spark, tables_dir):
    """Every post row's text after the ten deletion passes (links, mentions, hashtags, markers)."""
    return S.clean_posts(_t(spark, tables_dir, "posts"))


def sentence_sentiments(spark, tables_dir):
    """Every sentence of every cleaned post with its sentiment class and label."""
    return S.sentence_sentiments(_t(spark, tables_dir, "posts"))


def main_sentiment(spark, tables_dir):
    """Each post row's longest sentence and its class."""
    return S.main_sentiment(_t(spark, tables_dir, "posts"))


def score_posts(spark, tables_dir):
    """Every post delivery scored on the five-step scale from -1 to 1."""
    return S.score_posts(_t(spark, tables_dir, "posts"))


def post_sentiment(spark, tables_dir):
    """Mean score of each post over all its deliveries."""
    return S.post_sentiment(S.score_posts(_t(spark, tables_dir, "posts")))


def posts_with_sentiment(spark, tables_dir):
    """Each deduplicated post with its author, day and mean score."""
    return S.scored_posts(_t(spark, tables_dir, "posts"))


def weekly_sentiment(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Total sentiment per author over the week before ``as_of``."""
    return S.weekly_sentiment(S.scored_week(_t(spark, tables_dir, "posts"), as_of), as_of)


def daily_sentiment(spark, tables_dir):
    """Mean sentiment per author and day over all history."""
    return S.daily_sentiment(S.scored_posts(_t(spark, tables_dir, "posts")))


def sentiment_returns(spark, tables_dir):
    """Each author's daily mean sentiment paired with every ticker's return of that day."""
    posts = _t(spark, tables_dir, "posts")
    quotes = pairs.bars_of_post_days(_t(spark, tables_dir, "quotes"), posts)
    return pairs.sentiment_returns(S.daily_sentiment(S.scored_posts(posts)), Q.normalize_quotes(quotes), quotes.count())


def sentiment_returns_selected(spark, tables_dir, user_ids: Sequence[str] = DEFAULT_USERS,
                               tickers: Sequence[str] = DEFAULT_TICKERS):
    """The pairs of chosen authors and tickers. The selection is applied to each side before the
    pairing, and both filters reach the scans. Only deliveries of the chosen authors' posts are scored."""
    posts, quotes = _t(spark, tables_dir, "posts"), _t(spark, tables_dir, "quotes")
    daily = S.daily_sentiment(S.scored_authors(posts, user_ids))
    chosen = quotes.filter(F.col("ticker").isin(list(tickers)))
    return pairs.select_pairs(pairs.sentiment_returns(daily, Q.normalize_quotes(chosen), chosen.count()), user_ids, tickers)


def sentiment_regression(spark, tables_dir):
    """Per author and ticker, the least-squares fit of daily return on daily sentiment."""
    posts = _t(spark, tables_dir, "posts")
    quotes = pairs.bars_of_post_days(_t(spark, tables_dir, "quotes"), posts)
    authors, tickers = (df.agg(F.approx_count_distinct(key)).first()[0] for df, key in ((posts, "user_id"), (quotes, "ticker")))
    return blocked_regression(S.daily_sentiment(S.scored_posts(posts)), Q.normalize_quotes(quotes), authors, tickers)


def sentiment_accuracy(spark, tables_dir, scorer_path: str | None = None):
    """How often the lexicon scorer and a learned one give held-out posts the class that people gave them.

    The learned scorer's word weights are stored at ``scorer_path`` (by default in a fresh run folder);
    ``functions.learned.learned_scorer`` turns them into a scorer for ``score_posts``.
    """
    run = new_run_folder(spark, "sentiment_accuracy")
    sentences = S.rated_sentences(_t(spark, tables_dir, "post_labels"), _t(spark, tables_dir, "posts"))
    sentences.write.parquet(f"{run}/rated")
    rated = spark.read.schema(sentences.schema).parquet(f"{run}/rated")
    scorer_path = scorer_path or f"{run}/scorer"
    learn_word_weights(rated.filter("NOT held_out")).write.parquet(scorer_path)
    model = learned_scorer(spark.read.parquet(scorer_path))
    return S.scorer_agreement(rated.filter("held_out"), {"lexicon": lexicon_class, "model": model})


def sentiment_leads_returns(spark, tables_dir):
    """Per ticker, how well the mood of all posts since its last trading day foretells its next return."""
    posts, quotes = _t(spark, tables_dir, "posts"), _t(spark, tables_dir, "quotes")
    return pairs.sentiment_leads_returns(S.scored_posts(posts), Q.normalize_quotes(quotes))


def author_influence(spark, tables_dir):
    """All known authors with the influence that mentions by others give them, to see whom to track next."""
    directory = _t(spark, tables_dir, "user_directory")
    return influence.author_influence(influence.mention_links(_t(spark, tables_dir, "posts"), directory), directory,
                                      _t(spark, tables_dir, "tracked_users"), new_run_folder(spark, "author_influence"))


# ------------------------------------------------------------------ batch serving and reports

def _batch_post_rows(spark, tables_dir, as_of, scores_path):
    posts = _t(spark, tables_dir, "posts")
    scores = spark.read.parquet(scores_path) if scores_path else None
    mood = S.weekly_sentiment(S.scored_week(posts, as_of, scores), as_of)
    return V.serving_posts(P.posts_weekly(posts, as_of), mood)


def publish_post_serving(spark, tables_dir, as_of=DEFAULT_AS_OF, store: str | None = None, scores_path: str | None = None):
    """Weekly batch post rows; replaces the batch post snapshot in ``store`` (a fresh run folder by default).

    ``scores_path`` names the scores kept by ``streaming.views.maintain_post_scores``; without it all
    deliveries of the week's posts are scored, also those of other days.
    """
    rows = _batch_post_rows(spark, tables_dir, as_of, scores_path)
    table = KeyedTable(spark, store or new_run_folder(spark, "batch_posts"))
    table.write_version(rows.withColumn("horizon", F.lit("weekly")), table.next_version())
    return table.latest(rows.schema.add("horizon", "string")).drop("horizon")


def publish_quote_serving(spark, tables_dir, as_of=DEFAULT_AS_OF, store: str | None = None):
    """Weekly batch quote rows (volume as a double); replaces the batch quote snapshot in ``store``."""
    rows = V.serving_quotes(Q.quotes_weekly(_t(spark, tables_dir, "quotes"), as_of))
    table = KeyedTable(spark, store or new_run_folder(spark, "batch_quotes"))
    table.write_version(rows.withColumn("horizon", F.lit("weekly")), table.next_version())
    return table.latest(rows.schema.add("horizon", "string")).drop("horizon")


def read_serving_cells(spark, tables_dir):
    """The raw serving store decoded into one typed row per store, key and horizon."""
    return SV.read_serving(_t(spark, tables_dir, "serving_cells"))


def merge_post_layers(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Weekly batch and today's speed post rows from the serving store, added per author."""
    return V.merge_post_layers(SV.read_serving(_t(spark, tables_dir, "serving_cells")), as_of)


def merge_post_layers_compat(spark, tables_dir):
    """The serving store's post layers merged with the original dashboard arithmetic."""
    return V.merge_post_layers_compat(_t(spark, tables_dir, "serving_cells"))


def merge_quote_layers(spark, tables_dir):
    """Weekly batch and speed quote rows from the serving store: sums add, extremes compare."""
    return V.merge_quote_layers(SV.read_serving(_t(spark, tables_dir, "serving_cells")))


def merge_quote_layers_compat(spark, tables_dir):
    """The serving store's quote layers merged with the original arithmetic (extremes added)."""
    return V.merge_quote_layers_compat(_t(spark, tables_dir, "serving_cells"))


def weekly_post_report(spark, tables_dir, as_of=DEFAULT_AS_OF, scores_path: str | None = None):
    """The weekly author dashboard: last week's batch figures plus today's polled posts.

    ``scores_path`` is as in ``publish_post_serving``.
    """
    batch = _batch_post_rows(spark, tables_dir, as_of, scores_path)
    speed = SP.speed_posts(_t(spark, tables_dir, "status_polls"), as_of)
    return V.weekly_post_report(V.merge_post_rows(batch, speed), _t(spark, tables_dir, "user_directory"))


def stored_post_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """The weekly author dashboard from the stored batch and speed rows; the masters are not read."""
    merged = V.stored_post_rows(SV.read_serving(_t(spark, tables_dir, "serving_cells")), as_of)
    return V.weekly_post_report(merged, _t(spark, tables_dir, "user_directory"))


def stored_quote_report(spark, tables_dir):
    """The weekly ticker dashboard from the stored batch and speed rows; the masters are not read."""
    return V.weekly_quote_report(merge_quote_layers(spark, tables_dir))


def retire_snapshots(spark, tables_dir):
    """Old view snapshots and table versions that no reader and no later version needs: ``snapshot_id, name, path, bytes``."""
    return retired_snapshots(_t(spark, tables_dir, "snapshots"), _t(spark, tables_dir, "snapshot_reads"))


def speed_rows_out_of_day(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Stored speed post rows that are not of ``as_of`` alone and so are missing from its dashboard."""
    return V.speed_rows_out_of_day(SV.read_serving(_t(spark, tables_dir, "serving_cells")), as_of)


def weekly_post_report_compat(spark, tables_dir):
    """The weekly author dashboard from the serving store, as originally computed."""
    merged = V.merge_post_layers_compat(_t(spark, tables_dir, "serving_cells"))
    return V.weekly_post_report_compat(merged, _t(spark, tables_dir, "user_directory"))


def weekly_quote_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """The weekly ticker dashboard: last week's statistics plus today's newest live quote."""
    batch = Q.quotes_weekly(_t(spark, tables_dir, "quotes"), as_of)
    speed = SP.speed_quotes(_t(spark, tables_dir, "live_quotes")).filter(
        F.col("trading_day") == F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)))
    return V.weekly_quote_report(V.merge_quote_rows(batch, speed))


def weekly_quote_report_compat(spark, tables_dir):
    """The weekly ticker dashboard from the serving store, as originally computed."""
    return V.weekly_quote_report(V.merge_quote_layers_compat(_t(spark, tables_dir, "serving_cells")))


# ------------------------------------------------------------------ speed layer (batch form)

def speed_posts(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Today's polled statuses per author, deduplicated across polls, as the speed row."""
    return SP.speed_posts(_t(spark, tables_dir, "status_polls"), as_of)


def speed_posts_compat(spark, tables_dir):
    """Each author's latest complete poll summarised whole, as the original speed layer did."""
    return SP.speed_posts_compat(_t(spark, tables_dir, "status_polls"))


def speed_quotes(spark, tables_dir):
    """Each ticker's most recently arrived live quote as a one-day mergeable aggregate."""
    return SP.speed_quotes(_t(spark, tables_dir, "live_quotes"))


def speed_quotes_compat(spark, tables_dir):
    """As ``speed_quotes`` with the change in price units, as the original speed layer did."""
    return SP.speed_quotes_compat(_t(spark, tables_dir, "live_quotes"))


def tracked_status_polls(spark, tables_dir):
    """Polled statuses of tracked authors only."""
    return R.tracked_only(_t(spark, tables_dir, "status_polls"), _t(spark, tables_dir, "tracked_users"))


# ------------------------------------------------------------------ messages and payloads

def decode_post_messages(spark, tables_dir):
    """The whole post topic decoded into master rows, keeping message offsets."""
    return M.decode_posts(_t(spark, tables_dir, "post_feed"))


def decode_quote_messages(spark, tables_dir):
    """The whole quote topic decoded into master rows, keeping message offsets."""
    return M.decode_quotes(_t(spark, tables_dir, "quote_feed"))


def post_message_rejects(spark, tables_dir):
    """Post-topic messages that cannot be decoded, unchanged."""
    return M.post_rejects(_t(spark, tables_dir, "post_feed"))


def quote_message_rejects(spark, tables_dir):
    """Quote-topic messages that cannot be decoded, unchanged."""
    return M.quote_rejects(_t(spark, tables_dir, "quote_feed"))


def encode_post_records(spark, tables_dir):
    """Master post rows serialised as wire JSON messages for re-publishing."""
    return M.encode_posts(_t(spark, tables_dir, "posts"))


def encode_quote_records(spark, tables_dir):
    """Master quote rows serialised as wire JSON messages for re-publishing."""
    return M.encode_quotes(_t(spark, tables_dir, "quotes"))


def _read_back(spark, topic, schema):
    parsed = topics.read_topic(spark, topic).select(F.from_json("value", schema).alias("m"))
    return parsed.select("m.*")


def land_status_polls(spark, tables_dir, topic: str | None = None):
    """Publish polled statuses as post messages and return the messages read back."""
    topic = topic or new_run_folder(spark, "post_topic")
    records = L.flatten_statuses(_t(spark, tables_dir, "status_polls"))
    sent = topics.publish(
        records.select(F.to_json(F.struct(*records.columns), {"ignoreNullFields": "false"}).alias("value")), topic)
    return _read_back(spark, sent, POST_WIRE)


def _publish_bars(spark, bars, topic):
    sent = topics.publish(M.encode_quotes(bars), topic)
    back = _read_back(spark, sent, QUOTE_WIRE)
    return back.select("ticker", F.to_date("date").alias("trading_day"), "day_open", "day_high", "day_low",
                       "day_close", "day_volume", "received")


def land_live_quotes(spark, tables_dir, topic: str | None = None):
    """Publish live quotes as quote messages and return the records read back."""
    return _publish_bars(spark, L.live_quote_bars(_t(spark, tables_dir, "live_quotes")),
                         topic or new_run_folder(spark, "quote_topic"))


def backfill_quote_history(spark, tables_dir, topic: str | None = None):
    """Publish five years of backfilled bars per payload and return the records read back."""
    return _publish_bars(spark, L.history_bars(_t(spark, tables_dir, "quote_histories")),
                         topic or new_run_folder(spark, "quote_topic"))


def export_posts_json(spark, tables_dir, path: str | None = None):
    """The post master written as JSON Lines, one folder per author; returns lines per folder."""
    return topics.export_json(_t(spark, tables_dir, "posts"), path or new_run_folder(spark, "posts_json"))


def export_quotes_json(spark, tables_dir, path: str | None = None):
    """The quote master written as JSON Lines, one folder per ticker; returns lines per folder."""
    return topics.export_quotes_json(_t(spark, tables_dir, "quotes"), path or new_run_folder(spark, "quotes_json"))


# ------------------------------------------------------------------ registry

def list_tracked_users(spark, tables_dir):
    """The author registry as stored."""
    return _t(spark, tables_dir, "tracked_users").select("id", "username", "user_id", "requested_at")


def list_tracked_tickers(spark, tables_dir):
    """The ticker registry as stored."""
    return _t(spark, tables_dir, "tracked_tickers").select("id", "ticker", "requested_at")


def upsert_speed_quotes(spark, tables_dir, store: str | None = None):
    """Apply the latest live quotes to the stored speed quote rows; written as a new complete snapshot."""
    current = V.serving_rows(SV.read_serving(_t(spark, tables_dir, "serving_cells")), "speed_quotes")
    current = current.withColumnRenamed("key", "ticker")
    updates = SP.speed_quotes(_t(spark, tables_dir, "live_quotes"))
    merged = V.upsert_rows(current, updates, "ticker", QUOTE_MEASURES)
    table = KeyedTable(spark, store or new_run_folder(spark, "speed_quotes"))
    table.write_version(merged, table.next_version())
    return table.latest(merged.schema)
