"""The scorer is a parameter: a vectorised Python scorer and the distinct-text path agree with the default."""

from tests.compare import rows_of
from tickerlens.functions.scoring import pandas_lexicon_scorer
from tickerlens.operators import sentiment as S
from tickerlens.sources.tables import read_table


def _sorted(df):
    return sorted(rows_of(df), key=repr)


def test_pandas_scorer_matches_column_scorer(spark, odd):
    posts = read_table(spark, odd, "posts")
    assert _sorted(S.score_posts(posts, pandas_lexicon_scorer())) == _sorted(S.score_posts(posts))


def test_scoring_distinct_texts_once_gives_the_same_scores(spark, odd):
    posts = read_table(spark, odd, "posts")
    assert _sorted(S.score_posts(posts, distinct_texts=True)) == _sorted(S.score_posts(posts))
    assert _sorted(S.score_posts(posts, pandas_lexicon_scorer(), distinct_texts=True)) == _sorted(S.score_posts(posts))


def test_scores_stay_on_the_five_step_scale(spark, sf001):
    scores = S.score_posts(read_table(spark, sf001, "posts"))
    assert {r.sentiment for r in scores.select("sentiment").distinct().collect()} <= {-1.0, -0.5, 0.0, 0.5, 1.0}
