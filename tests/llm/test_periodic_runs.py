"""Periodic runs against a plain search for them. All texts are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from tickerlens.llm.periodic_runs import find_periodic_runs, runs_in
from tickerlens.llm.wordhash import mix


def plain_runs(words: list, shortest: int) -> list[tuple[int, int, int]]:
    """Every stretch that repeats after a lag, with the smallest such lag."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - lag + 1):
            if i + lag < len(words) and words[i] == words[i + lag]:
                start = i if start is None else start
            elif start is not None:
                if i + lag - start >= max(shortest, 2 * lag):
                    found.setdefault((start, i + lag - start), lag)
                start = None
    return sorted(((start, length, lag) for (start, length), lag in found.items()), key=lambda r: (r[0], r[2]))


def random_words(rng: random.Random) -> list[int]:
    kinds = rng.choice([1, 2, 3, 6, 30, 200])
    words = [rng.randrange(kinds) for _ in range(rng.choice([0, 1, 5, 12, 13, 40, 100]))]
    if words and rng.random() < 0.5:
        at = rng.randrange(len(words))
        words += (words[at:at + rng.randrange(1, 20)] * 60)[:rng.randrange(60)]
    return words


def test_runs_match_a_plain_search():
    rng = random.Random(1)
    for _ in range(600):
        texts, shortest = [random_words(rng) for _ in range(rng.randrange(5))], rng.choice([2, 4, 12])
        bounds = np.cumsum([0] + [len(t) for t in texts])
        words = mix(np.array([w + 1 for t in texts for w in t], dtype=np.uint64))
        expected = [(start + first, length, lag) for t, first in zip(texts, bounds.tolist()) for start, length, lag in plain_runs(t, shortest)]
        assert list(map(tuple, runs_in(words, bounds, shortest).tolist())) == sorted(expected, key=lambda r: (r[0], r[2]))


def test_one_word_repeated_very_often_is_one_run():
    words = np.full(300_000, 7, dtype=np.uint64)
    assert runs_in(words, np.array([0, len(words)])).tolist() == [[0, 300_000, 1]]


def test_first_period_stays_and_odd_rows_are_kept(spark):
    rows = [(1, "say it \n" * 9 + "and stop"), (1, "say it \n" * 9 + "and stop"), (2, None), (3, ""), (4, " \t "), (None, "one two three"),
            ((1 << 60) + 1, "é " * 12), (5, "a b c d e f a b c d e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("x") for c in ("id", "runs", "found", "n_words")})
    found = sorted(((r.doc_id, r.text, r.n_words, [tuple(x) for x in r.runs]) for r in find_periodic_runs(docs).collect()), key=str)
    assert found == sorted([(1, "say it and stop", 20, [(0, 18, 2)])] * 2 + [
        (2, "", 0, []), (3, "", 0, []), (4, "", 0, []), (None, "one two three", 3, []), ((1 << 60) + 1, "é", 12, [(0, 12, 1)]),
        (5, "a b c d e f a b c d e", 11, [])], key=str)
    assert find_periodic_runs(docs.limit(0)).collect() == []
