"""The default merge of last week's batch rows with today's speed rows equals one aggregate over the
eight days, for quotes and for posts (engagement only; the speed layer has no sentiment)."""

import datetime as dt

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tests.compare import rows_of
from tickerlens.operators import posts as P, quotes as Q, serving as V, speed as SP
from tickerlens.schemas import LIVE_QUOTE, POST_MASTER, STATUS_POLL

AS_OF = dt.date(2025, 3, 3)
DAYS = [AS_OF - dt.timedelta(days=k) for k in range(0, 9)]
UTC = dt.timezone.utc

prices = st.sampled_from([0.0, 1.0, 2.5, 10.0, 12.25])


def _close(a, b):
    return a == pytest.approx(b, rel=1e-9, abs=1e-9) if isinstance(a, float) and isinstance(b, float) else a == b


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["aa", "bb"]), st.sampled_from(DAYS[1:]), prices, prices, prices, prices,
                          st.integers(0, 9)), max_size=10, unique_by=lambda r: (r[0], r[1])),
       st.lists(st.tuples(st.sampled_from(["aa", "bb", "cc"]), prices, prices, prices, prices, st.integers(0, 9)),
                max_size=3, unique_by=lambda r: r[0]))
def test_quote_merge_equals_one_aggregate(spark, bars, today):
    master = [(t, d, o, h, lo, c, v, 1.0) for t, d, o, h, lo, c, v in bars]
    close_ms = int(dt.datetime(AS_OF.year, AS_OF.month, AS_OF.day, 21, tzinfo=UTC).timestamp() * 1000)
    landed = dt.datetime(AS_OF.year, AS_OF.month, AS_OF.day, 22, tzinfo=UTC)
    live = [(landed, t.upper(), close_ms, o, h, lo, c, v) for t, o, h, lo, c, v in today]
    quotes_today = [(t, AS_OF, o, h, lo, c, v, 2.0) for t, o, h, lo, c, v in today]
    quotes = spark.createDataFrame(master, "ticker string, trading_day date, day_open double, day_high double, "
                                           "day_low double, day_close double, day_volume long, received double")
    live_df = spark.createDataFrame(live, LIVE_QUOTE)
    merged = V.merge_quote_rows(Q.quotes_weekly(quotes, AS_OF), SP.speed_quotes(live_df))
    eight = quotes.unionByName(spark.createDataFrame(quotes_today, quotes.schema)).filter(
        quotes.trading_day.between(DAYS[7], AS_OF))
    expected = Q.quote_statistics(Q.normalize_quotes(eight))
    got = {r[0]: r[1:] for r in rows_of(merged)}
    exp = {r[0]: r[1:] for r in rows_of(expected)}
    assert got.keys() == exp.keys()
    for k in got:
        assert all(_close(float(a) if a is not None else None, float(b) if b is not None else None)
                   for a, b in zip(got[k], exp[k])), (k, got[k], exp[k])


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(DAYS[1:]), st.integers(1, 6), st.integers(0, 9), st.integers(0, 9),
                          st.sampled_from(["u1", "u2"])), max_size=10, unique_by=lambda r: r[1]),
       st.lists(st.tuples(st.integers(7, 9), st.integers(0, 9), st.integers(0, 9), st.sampled_from(["u1", "u3"])),
                max_size=4, unique_by=lambda r: r[0]))
def test_post_merge_equals_one_aggregate(spark, week, today):
    master = [("t", d, str(i), "x", rt, fav, u) for d, i, rt, fav, u in week]
    posts = spark.createDataFrame(master, POST_MASTER)
    created = dt.datetime(AS_OF.year, AS_OF.month, AS_OF.day, 9, tzinfo=UTC)
    polls = [(created + dt.timedelta(hours=1), created, str(i), "x", rt, fav, (u, u)) for i, rt, fav, u in today]
    polls_df = spark.createDataFrame(polls, STATUS_POLL)
    batch = P.posts_weekly(posts, AS_OF).withColumn("sum_sentiment", F.lit(None).cast("double"))
    merged = V.merge_post_rows(batch, SP.speed_posts(polls_df, AS_OF)).drop("sum_sentiment", "batch_count_tweets")
    todays = spark.createDataFrame([("t", AS_OF, str(i), "x", rt, fav, u) for i, rt, fav, u in today], POST_MASTER)
    eight = posts.unionByName(todays)
    expected = P.engagement_per_author(P.normalize_posts(eight.filter(eight.tweet_date.between(DAYS[7], AS_OF))))
    assert sorted(rows_of(merged)) == sorted(rows_of(expected))
