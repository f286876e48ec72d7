"""Small hand-worked cases, including the surprising semantics of the original pipeline."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tickerlens.functions.text import clean_text
from tickerlens.operators import influence, posts as P, quotes as Q, registry as R, serving as V, speed as SP
from tickerlens.schemas import LIVE_QUOTE, POST_MASTER, QUOTE_MASTER
from tickerlens.sources.payloads import live_quote_bars

AS_OF = "2024-01-30"


def d(s):
    return dt.date.fromisoformat("2024-" + s)


# The post and quote rows below are made up for these tests.
@pytest.fixture(scope="module")
def posts(spark):
    rows = [("t", d("01-22"), "1", "x", 1, 1, "u1"), ("t", d("01-23"), "2", "x", 5, 2, "u1"),
            ("t", d("01-23"), "2", "x", 3, 9, "u1"), ("t", d("01-29"), "3", "x", 1200, 0, "u1"),
            ("t", d("01-30"), "4", "x", 7, 4, "u1"), ("t", d("01-25"), "5", "x", 0, 0, "u2")]
    return spark.createDataFrame(rows, POST_MASTER)


@pytest.fixture(scope="module")
def quotes(spark):
    rows = [("aaa", d("01-26"), 100.0, 104.0, 99.0, 101.0, 500, 1.0), ("aaa", d("01-26"), 100.0, 130.0, 95.0, 125.0, 1000, 2.0),
            ("aaa", d("01-29"), 128.0, 129.0, 90.0, 112.0, 3001, 3.0), ("bbb", d("01-29"), 0.0, 2.0, 0.0, 1.0, 10, 4.0),
            ("bbb", d("01-29"), 0.0, 2.0, 0.0, 1.0, 10, 4.0)]
    return spark.createDataFrame(rows, QUOTE_MASTER)


def test_dedup_maximises_each_counter_on_its_own(posts):
    rows = {r.tweet_id: (r.retweets, r.favorited) for r in P.normalize_posts(posts).collect()}
    assert len(rows) == 5 and rows["2"] == (5, 9)


def test_alltime_and_weekly_engagement(posts):
    alltime = {r.user_id: tuple(r[1:]) for r in P.posts_alltime(posts).collect()}
    assert alltime == {"u1": (4, 1213, 14), "u2": (1, 0, 0)}
    weekly = {r.user_id: tuple(r[1:]) for r in P.posts_weekly(posts, AS_OF).collect()}
    assert weekly == {"u1": (2, 1205, 9), "u2": (1, 0, 0)}


def test_batch_post_serving_row_with_sentiment(spark, posts):
    scores = spark.createDataFrame([("1", 1.0), ("2", 0.5), ("2", 1.0), ("3", -0.5), ("4", -1.0)], "tweet_id string, sentiment double")
    from tickerlens.operators import sentiment as S
    with_sent = S.posts_with_sentiment(P.normalize_posts(posts), S.post_sentiment(scores))
    rows = {r.user_id: tuple(r[1:]) for r in
            V.serving_posts(P.posts_weekly(posts, AS_OF), S.weekly_sentiment(with_sent, AS_OF)).collect()}
    assert rows == {"u1": (2, 1205, 9, 0.25), "u2": (1, 0, 0, None)}


def test_latest_bar_keeps_ties_and_weekly_statistics(quotes):
    norm = Q.normalize_quotes(quotes)
    assert norm.count() == 4
    stats = {r.ticker: tuple(r[1:]) for r in Q.quotes_weekly(quotes, AS_OF).collect()}
    assert stats["aaa"] == (2, 228.0, 130.0, 90.0, 237.0, pytest.approx(0.125), 4001)
    assert stats["bbb"] == (2, 0.0, 2.0, 0.0, 2.0, None, 20)


def test_influence_follows_mentions(spark, tmp_path):
    """Made-up posts: ann and cid mention bob, who mentions nobody; names ignore case, repeats and oneself don't count."""
    directory = spark.createDataFrame([("1", "Ann"), ("2", "bob"), ("3", "Cid"), ("4", "dee")], "user_id string, screen_name string")
    posts = spark.createDataFrame([("1", "a", "hi @BOB and @bob"), ("1", "a", "hi @BOB and @bob"), ("1", "b", "@ann @cid, @nobody"),
                                   ("3", "c", "mail@bob"), ("4", "d", "@bobby @"), (None, "e", "@dee"), ("9", "f", "@dee"), ("1", None, "@dee")],
                                  "user_id string, tweet_id string, text string")
    links = influence.mention_links(posts, directory)
    assert {tuple(r) for r in links.collect()} == {("1", "2", 1), ("1", "3", 1), ("3", "2", 1)}
    rows = {r.user_id: r for r in influence.author_influence(links, directory, directory.limit(1), f"{tmp_path}/a").collect()}
    held = {"1": 1.0, "4": 1.0, "3": 1 + 0.85 / 2, "2": 1 + 0.85 / 2 + 0.85 * (1 + 0.85 / 2)}
    assert {k: r.score for k, r in rows.items()} == pytest.approx({k: v / sum(held.values()) for k, v in held.items()})
    assert [rows[k].mentioned_by for k in "1234"] == [0, 2, 1, 0] and [rows[k].tracked for k in "1234"] == [True, False, False, False]
    alone = influence.author_influence(links.limit(0), directory, directory.limit(0), f"{tmp_path}/b").collect()
    assert [r.score for r in alone] == [0.25] * 4


CLEANING = [
    ("What a great day", "What a great day"),
    ("@bob the meeting is at noon #work", " the meeting is at noon"),
    ("rt @amy: good start to the week", ": good stato the week"),
    ("weak demand http://t.co/a1?x=1", "weak demand ?x=1"),
    ("#only @tags", ""),
    ("RT strong gains https//t.co/b2", "RT strong gains "),
    ("", ""),
    ("line one\nline two", "line oneline two"),
    ("HTTPS://x.y/z stays", "HTTPS://x.y/z stays"),
]


def test_cleaning_passes(spark):
    df = spark.createDataFrame([(t,) for t, _ in CLEANING] + [(None,)], "text string")
    got = [r[0] for r in df.select(clean_text(F.col("text"))).collect()]
    assert got == [c for _, c in CLEANING] + [None]


def _merged(spark, batch, speed):
    cols = "ticker string, count_trading_days double, sum_day_open double, max_day_high double, min_day_low double, " \
           "sum_day_close double, sum_day_change double, sum_day_volume double"
    return spark.createDataFrame(batch, cols), spark.createDataFrame(speed, cols)


def test_quote_report_default_and_compat(spark):
    b, s = _merged(spark, [("aaa", 2.0, 228.0, 130.0, 90.0, 237.0, 0.125, 4001.0)],
                   [("aaa", 1.0, 112.0, 141.0, 110.0, 140.0, 28 / 112, 2000.0)])
    row = V.weekly_quote_report(V.merge_quote_rows(b, s.withColumn("sum_day_change", F.lit(0.25)))).first()
    assert tuple(row[1:]) == ("0.125", "113.33", "125.67", "141.00", "90.00", "2,000")


def test_post_report_formats(spark):
    merged = spark.createDataFrame([("u1", 3, 1212, 13, 0.25, 2), ("u2", 1, 0, 0, None, 1)],
                                   "user_id string, count_tweets long, sum_retweets long, sum_favorited long, "
                                   "sum_sentiment double, batch_count_tweets long")
    directory = spark.createDataFrame([("u1", "Bob")], "user_id string, screen_name string")
    rows = {r.user_id: tuple(r[1:]) for r in V.weekly_post_report(merged, directory).collect()}
    assert rows["u1"] == ("Bob", "3", "1,212", "13", "0.250", "0.125")
    assert rows["u2"] == (None, "1", "0", "0", "N/A", "N/A")


def test_live_quote_day_and_latest_arrival_wins(spark):
    t = dt.datetime(2024, 1, 30, 21, 0, tzinfo=dt.timezone.utc)
    rows = [(t + dt.timedelta(minutes=5), "AAA", 1706572800000, 1.0, 2.0, 0.5, 1.5, 10),
            (t, "aaa", 1706572800000, 9.0, 9.0, 9.0, 9.0, 99)]
    live = spark.createDataFrame(rows, LIVE_QUOTE)
    bar = live_quote_bars(live.limit(1)).first()
    assert bar.ticker == "aaa" and bar.trading_day == dt.date(2024, 1, 30)
    speed = SP.speed_quotes(live).first()
    assert speed.sum_day_open == 1.0 and speed.sum_day_change == pytest.approx(0.5)


def test_ticker_admission(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    reqs = spark.createDataFrame([(1, "ticker", "AAA", t0), (2, "ticker", "Ccc", t0 + dt.timedelta(hours=1)),
                                  (3, "ticker", "ccc", t0 + dt.timedelta(hours=2)), (4, "ticker", "", t0)],
                                 "request_id long, kind string, name string, requested_at timestamp")
    registry = spark.createDataFrame([(7, "aaa", t0)], "id long, ticker string, requested_at timestamp")
    accepted, rejected = R.admit_tickers(reqs, registry)
    assert [(r.id, r.ticker) for r in accepted.collect()] == [(8, "ccc")]
    reasons = {r.request_id: r.reason for r in rejected.collect()}
    assert reasons == {1: "already tracked", 3: "repeat of an earlier request", 4: "empty name"}
    again, _ = R.admit_tickers(reqs, registry.unionByName(accepted))
    assert again.count() == 0


def test_consecutive_ids_span_slices(spark):
    df = spark.range(1000).selectExpr("id * 7 % 1000 AS k")
    got = [r.id for r in R.number_in_order(df, ["k"], 11, slices=5).orderBy("k").collect()]
    assert got == list(range(11, 1011))
