"""Jobs that chain several steps: a second run over the same inputs changes nothing. Posts are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tickerlens.functions.learned import learn_word_weights, learned_scorer
from tickerlens.operators.sentiment import scorer_agreement, score_posts
from tickerlens.plans.jobs import publish_post_serving, sentiment_accuracy, weekly_post_report
from tickerlens.plans.nightly import nightly_batch_run
from tickerlens.plans.tracking import onboard_tickers


def test_a_second_nightly_run_returns_the_same_rows(spark, sf001, tmp_path):
    first = sorted(map(repr, rows_of(nightly_batch_run(spark, sf001, root=str(tmp_path)))))
    taken = spark.read.parquet(f"{tmp_path}/post_intake/posts").count()
    scored = spark.read.parquet(f"{tmp_path}/scores/master").count()
    assert sorted(map(repr, rows_of(nightly_batch_run(spark, sf001, root=str(tmp_path))))) == first
    assert spark.read.parquet(f"{tmp_path}/post_intake/posts").count() == taken
    assert spark.read.parquet(f"{tmp_path}/scores/master").count() == scored


def test_stored_scores_give_the_same_weekly_rows(spark, sf001, tmp_path):
    score_posts(spark.read.parquet(f"{sf001}/posts.parquet")).write.parquet(f"{tmp_path}/scores")
    for job in (publish_post_serving, weekly_post_report):
        stored = rows_of(job(spark, sf001, scores_path=f"{tmp_path}/scores"))
        assert sorted(map(repr, stored)) == sorted(map(repr, rows_of(job(spark, sf001))))


def test_onboarding_loads_each_ticker_once(spark, sf001, tmp_path):
    rows = onboard_tickers(spark, sf001, root=str(tmp_path)).collect()
    loaded = spark.read.parquet(f"{tmp_path}/quotes")
    days = {r.ticker: r.n for r in loaded.groupBy("ticker").agg(F.count_distinct("trading_day").alias("n")).collect()}
    assert days == {r.ticker: r.trading_days for r in rows if r.trading_days}
    before = loaded.count()
    assert onboard_tickers(spark, sf001, root=str(tmp_path)).count() == 0
    assert spark.read.parquet(f"{tmp_path}/quotes").count() == before


def test_learned_scorer_follows_the_ratings(spark):
    draw = random.Random(5)
    words = {0: "awful", 1: "poor", 2: "plain", 3: "fine", 4: "superb"}
    rows = []
    for i in range(1500):
        cls = draw.randrange(5)
        noise = [f"word{draw.randrange(40)}" for _ in range(6)]
        rows.append((i % 4 == 0, cls, " ".join([*noise[:3], words[cls], *noise[3:]])))
    rated = spark.createDataFrame(rows, "held_out boolean, class int, sentence string")
    scorer = learned_scorer(learn_word_weights(rated.filter("NOT held_out")))
    agreement = scorer_agreement(rated.filter("held_out"), {"model": scorer}).collect()
    assert sum(r.agreeing for r in agreement) > 0.95 * sum(r.posts for r in agreement)
    posts = spark.createDataFrame([("1", "A superb day."), ("2", None)], "tweet_id string, text string")
    assert {tuple(r) for r in score_posts(posts, scorer).collect()} == {("1", 1.0), ("2", 0.0)}
    untrained = learned_scorer(learn_word_weights(rated.limit(0)))
    assert {r.s for r in rated.select(untrained(F.col("sentence")).alias("s")).distinct().collect()} == {2}


def test_both_scorers_are_judged_on_the_same_posts(spark, sf001):
    rows = sentiment_accuracy(spark, sf001).collect()
    lexicon, model = ({r["class"]: r.posts for r in rows if r.scorer == s} for s in ("lexicon", "model"))
    assert lexicon == model and set(lexicon) == {0, 1, 2, 3, 4}
