"""The nightly batch: new messages into the masters, all views recomputed, the serving snapshots replaced."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickerlens.operators import serving as V
from tickerlens.plans import streams
from tickerlens.plans.jobs import DEFAULT_AS_OF
from tickerlens.plans.refresh import refresh_views
from tickerlens.schemas import POST_MASTER, POST_MEASURES, QUOTE_MEASURES
from tickerlens.session import new_run_folder
from tickerlens.sources.tables import materialize_view, read_table
from tickerlens.streaming.sources import table_stream
from tickerlens.streaming.views import maintain_post_scores


def nightly_batch_run(spark: SparkSession, tables_dir: str, as_of: str | dt.date = DEFAULT_AS_OF,
                      root: str | None = None) -> DataFrame:
    """Run the whole batch for ``as_of`` and return the new weekly serving rows of authors and tickers.

    ``root`` keeps what the runs share: the messages taken in so far (rejected ones beside them), the
    score of every post delivery, the views and the serving snapshots. A later run with the same
    ``root`` takes in and scores only what has arrived since. Rows are told apart by ``store``; the
    measures of the other store are NULL.
    """
    root = root or new_run_folder(spark, "nightly")
    new_posts = streams.ingest_posts(spark, tables_dir, run=f"{root}/post_intake")
    new_quotes = streams.ingest_quotes(spark, tables_dir, run=f"{root}/quote_intake")
    posts = read_table(spark, tables_dir, "posts").select(*POST_MASTER.names).unionByName(new_posts)
    quotes = read_table(spark, tables_dir, "quotes").select(*new_quotes.columns).unionByName(new_quotes)

    scores = None
    for part, path in (("master", streams.table_path(tables_dir, "posts")), ("intake", f"{root}/post_intake/posts")):
        if part == "intake" and new_posts.isEmpty():
            continue
        query = maintain_post_scores(table_stream(spark, path, POST_MASTER), f"{root}/scores/{part}",
                                     f"{root}/score_checkpoints/{part}", trigger_seconds=None)
        query.awaitTermination()
        rows = spark.read.schema("tweet_id string, sentiment double").parquet(f"{root}/scores/{part}")
        scores = rows if scores is None else scores.unionByName(rows)

    views = refresh_views(posts, quotes, as_of, f"{root}/views", scores=scores)
    authors = materialize_view(V.serving_posts(views["posts_weekly"], views["posts_weekly_sentiment"]),
                               f"{root}/serving/batch_posts")
    tickers = materialize_view(V.serving_quotes(views["quotes_weekly"]), f"{root}/serving/batch_quotes")
    both = authors.withColumn("store", F.lit("batch_posts")).withColumnRenamed("user_id", "key").unionByName(
        tickers.withColumn("store", F.lit("batch_quotes")).withColumnRenamed("ticker", "key"), allowMissingColumns=True)
    return both.select("store", "key", *POST_MEASURES, *QUOTE_MEASURES)
