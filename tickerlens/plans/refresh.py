"""The batch refresh: recompute and replace the eight stored batch views for one ``as_of``.

Deduplicated posts and quotes are stored first and every other view is built from the stored copies,
which cuts the lineage and avoids recomputing the dedup for each view. The deduplicated posts are
partitioned by day, so the weekly views read only the seven days they need; the ``rebalance`` hint
lets adaptive execution write few, evenly sized files per day even when one day is much larger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickerlens.functions.dates import trailing_week
from tickerlens.operators import posts as P, quotes as Q, sentiment as S
from tickerlens.plans.jobs import DEFAULT_AS_OF
from tickerlens.session import new_run_folder
from tickerlens.sources.tables import materialize_view, read_table

VIEWS = ["posts_normalized", "posts_alltime", "posts_weekly", "quotes_normalized", "quotes_alltime",
         "quotes_weekly", "posts_sentiment", "posts_weekly_sentiment"]


def refresh_views(posts: DataFrame, quotes: DataFrame, as_of: str | dt.date, root: str,
                  scores: DataFrame | None = None) -> dict[str, DataFrame]:
    """Write the eight views under ``root`` and return readers over the stored copies.

    ``scores`` may be the table kept by ``streaming.views.maintain_post_scores``; it then serves as
    the stored score view and no delivery is scored again.
    """
    views: dict[str, DataFrame] = {}

    norm_posts = materialize_view(P.normalize_posts(posts), f"{root}/posts_normalized", partition_by=["tweet_date"])
    views["posts_normalized"] = norm_posts
    views["posts_alltime"] = materialize_view(P.engagement_per_author(norm_posts), f"{root}/posts_alltime")
    week_posts = norm_posts.filter(trailing_week("tweet_date", as_of))
    views["posts_weekly"] = materialize_view(P.engagement_per_author(week_posts), f"{root}/posts_weekly")

    norm_quotes = materialize_view(Q.normalize_quotes(quotes), f"{root}/quotes_normalized")
    views["quotes_normalized"] = norm_quotes
    views["quotes_alltime"] = materialize_view(Q.quote_statistics(norm_quotes), f"{root}/quotes_alltime")
    views["quotes_weekly"] = materialize_view(
        Q.quote_statistics(norm_quotes.filter(trailing_week("trading_day", as_of))), f"{root}/quotes_weekly")

    if scores is None:
        scores = materialize_view(S.score_posts(posts), f"{root}/posts_sentiment")
    views["posts_sentiment"] = scores
    with_sentiment = S.posts_with_sentiment(week_posts, S.post_sentiment(scores))
    views["posts_weekly_sentiment"] = materialize_view(S.weekly_sentiment(with_sentiment, as_of),
                                                       f"{root}/posts_weekly_sentiment")
    return views


def view_summary(views: dict[str, DataFrame]) -> DataFrame:
    """One row per stored view with its row count, computed by Spark from the stored files."""
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view"), "rows")
              for name, df in views.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def refresh_batch_views(spark: SparkSession, tables_dir: str, as_of: str | dt.date = DEFAULT_AS_OF,
                        root: str | None = None) -> DataFrame:
    """Recompute and replace the eight batch views under ``root``; returns each view's row count."""
    posts, quotes = read_table(spark, tables_dir, "posts"), read_table(spark, tables_dir, "quotes")
    views = refresh_views(posts, quotes, as_of, root or new_run_folder(spark, "batch_views"))
    return view_summary(views)
