"""Sentiment of posts: cleaning, sentence classes, post scores and their roll-ups.

Every step is a column expression evaluated inside the scan's stage, so scoring adds no shuffle and
no Python round trip with the default scorer. A post takes the class of its longest sentence, so
only that sentence is scored. With an expensive scorer (a model behind a ``pandas_udf``), pass
``distinct_texts=True`` to ``score_posts``: each distinct cleaned text is then scored once and joined
back, which pays off when deliveries repeat the same text.

A post's mean score spans all its deliveries, whatever their day. Scoring happens map-side and only
``(tweet_id, partial mean)`` is shuffled. Weekly roll-ups first cut the master to the deliveries of
the week's posts, by a semi join on their ids, and score only these.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from tickerlens.functions.dates import trailing_week
from tickerlens.functions.scoring import Scorer, class_label, class_score, lexicon_class
from tickerlens.functions.text import clean_text, longest_sentence, split_sentences
from tickerlens.operators.posts import normalize_posts


def clean_posts(posts: DataFrame, *keep: str) -> DataFrame:
    """``tweet_id`` and the cleaned text of every master row, and the columns to ``keep``."""
    return posts.select(*keep, "tweet_id", clean_text(F.col("text")).alias("cleaned"))


def sentence_sentiments(posts: DataFrame, scorer: Scorer = lexicon_class) -> DataFrame:
    """One row per sentence of each cleaned post: position, sentence, class 0..4 and label."""
    sentences = clean_posts(posts).select("tweet_id", split_sentences(F.col("cleaned")).alias("sentences"))
    exploded = sentences.select("tweet_id", F.posexplode("sentences").alias("pos", "sentence"))
    classed = exploded.select("tweet_id", "pos", "sentence", scorer(F.col("sentence")).alias("cls"))
    return classed.withColumn("label", class_label(F.col("cls")))


def main_sentiment(posts: DataFrame, scorer: Scorer = lexicon_class, keep: Sequence[str] = ()) -> DataFrame:
    """Each post row with its longest sentence and that sentence's class (NULL when there is none)."""
    longest = clean_posts(posts, *keep).select(*keep, "tweet_id", longest_sentence(split_sentences(F.col("cleaned"))).alias("sentence"))
    return longest.select(*keep, "tweet_id", "sentence", scorer(F.col("sentence")).alias("cls"))


def score_posts(posts: DataFrame, scorer: Scorer = lexicon_class, distinct_texts: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Every master row's score in {-1, -0.5, 0, 0.5, 1}; 0 for NULL, empty or unscorable text.

    ``keep`` names further columns to return; it needs ``distinct_texts`` to be off.
    """
    if not distinct_texts:
        scored = main_sentiment(posts, scorer, keep)
        return scored.select(*keep, "tweet_id", class_score(F.col("cls")).alias("sentiment"))
    cleaned = clean_posts(posts)
    texts = cleaned.select("cleaned").distinct()
    classes = texts.select("cleaned", scorer(longest_sentence(split_sentences(F.col("cleaned")))).alias("cls"))
    joined = cleaned.join(classes, cleaned["cleaned"].eqNullSafe(classes["cleaned"]), "left")
    return joined.select("tweet_id", class_score(F.col("cls")).alias("sentiment"))


def post_sentiment(scores: DataFrame) -> DataFrame:
    """Mean score of each post over all its deliveries; NULL id forms one row."""
    return scores.groupBy("tweet_id").agg(F.avg("sentiment").alias("sentiment"))


def posts_with_sentiment(norm_posts: DataFrame, post_scores: DataFrame) -> DataFrame:
    """Each deduplicated post with a non-null id, carrying its author, day and mean score."""
    keyed = norm_posts.filter(F.col("tweet_id").isNotNull()).select("user_id", "tweet_id", "tweet_date")
    return (keyed.join(post_scores, "tweet_id", "inner")
            .select("user_id", "tweet_id", "sentiment", "tweet_date"))


def scored_posts(posts: DataFrame, scorer: Scorer = lexicon_class) -> DataFrame:
    """``posts_with_sentiment`` computed from the master in one plan."""
    return posts_with_sentiment(normalize_posts(posts), post_sentiment(score_posts(posts, scorer)))


def scored_week(posts: DataFrame, as_of: str | dt.date, scores: DataFrame | None = None) -> DataFrame:
    """``posts_with_sentiment`` of the trailing week, from the given ``scores`` of deliveries if there are any."""
    week = normalize_posts(posts.filter(trailing_week("tweet_date", as_of)))
    if scores is None:
        scores = score_posts(posts.join(week.select("tweet_id"), "tweet_id", "left_semi"))
    return posts_with_sentiment(week, post_sentiment(scores))


def scored_authors(posts: DataFrame, user_ids: Sequence[str]) -> DataFrame:
    """``posts_with_sentiment`` of the given authors; deliveries of their posts count whatever author they name."""
    own = normalize_posts(posts.filter(F.col("user_id").isin(list(user_ids))))
    return posts_with_sentiment(own, post_sentiment(score_posts(posts.join(own.select("tweet_id"), "tweet_id", "left_semi"))))


def weekly_sentiment(with_sentiment: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Sum (not mean) of scores per author over the trailing week."""
    return (with_sentiment.filter(trailing_week("tweet_date", as_of))
            .groupBy("user_id").agg(F.sum("sentiment").alias("sum_sentiment")))


def daily_sentiment(with_sentiment: DataFrame) -> DataFrame:
    """Mean score per author and day over all history."""
    return (with_sentiment.groupBy("user_id", "tweet_date")
            .agg(F.avg("sentiment").alias("avg_sentiment")))


def rated_sentences(labels: DataFrame, posts: DataFrame) -> DataFrame:
    """``held_out, class, sentence`` per rated post: the sentence that ``score_posts`` would have scored.

    Each post counts once however often it was delivered; ratings without a valid class or without a
    post are left out. Only rated posts' texts are shuffled.
    """
    rated = labels.filter(F.col("class").between(0, 4)).select("tweet_id", "class", "held_out")
    texts = (posts.select("tweet_id", "text").join(rated.select("tweet_id"), "tweet_id", "left_semi")
             .groupBy("tweet_id").agg(F.max("text").alias("text")))
    sentence = longest_sentence(split_sentences(clean_text(F.col("text"))))
    return rated.join(texts, "tweet_id").select("held_out", "class", sentence.alias("sentence"))


def scorer_agreement(rated: DataFrame, scorers: dict[str, Scorer]) -> DataFrame:
    """Per scorer and rated class, how many posts there are and how many got that class; no answer means neutral."""
    answers = F.array(*[F.struct(F.lit(name).alias("scorer"), F.coalesce(scorer(F.col("sentence")), F.lit(2)).alias("answer"))
                        for name, scorer in scorers.items()])
    each = rated.select("class", F.explode(answers).alias("a")).select("class", "a.*")
    counts = each.groupBy("scorer", "class").agg(F.count(F.lit(1)).alias("posts"),
                                                 F.count_if(F.col("answer") == F.col("class")).alias("agreeing"))
    return counts.withColumn("accuracy", F.col("agreeing") / F.col("posts"))
