"""A sentiment scorer learned from posts that people have rated, kept as a small table of word weights."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, RegexTokenizer
from pyspark.sql import DataFrame, functions as F

from tickerlens.functions.scoring import CLASS_LABELS, Scorer

#: The weight of this entry applies to every sentence.
ALWAYS = ""
SCHEMA = "word string, weights array<double>"
WORD = "[^\\W\\d_]+"


def learn_word_weights(rated: DataFrame, words: int = 20_000, penalty: float = 0.03) -> DataFrame:
    """``word, weights`` with one weight per class, from ``sentence, class`` rows (classes 0 to 4).

    A multinomial logistic regression on word counts, over the ``words`` most frequent ones at most,
    which bounds the table and the model. Rows without a word or a valid class are left out; if none is
    left, every sentence will be neutral.
    """
    usable = rated.filter(F.col("sentence").rlike("(?U)" + WORD) & F.col("class").between(0, len(CLASS_LABELS) - 1))
    if usable.isEmpty():
        return rated.sparkSession.createDataFrame([(ALWAYS, [0.0, 0.0, 1.0, 0.0, 0.0])], SCHEMA)
    steps = Pipeline(stages=[
        RegexTokenizer(inputCol="sentence", outputCol="tokens", pattern="(?U)" + WORD, gaps=False),
        CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=words),
        LogisticRegression(labelCol="class", family="multinomial", regParam=penalty)])
    _, counts, fit = steps.fit(usable.select("sentence", F.col("class").cast("double").alias("class"))).stages
    table, base = fit.coefficientMatrix.toArray(), fit.interceptVector.toArray()
    # Classes above the greatest one in the rows have no weights of their own and are never chosen.
    rest = [-1e9] * (len(CLASS_LABELS) - len(base))
    rows = [(ALWAYS, [*base.tolist(), *rest])]
    rows += [(w, [*table[:, i].tolist(), *[0.0] * len(rest)]) for i, w in enumerate(counts.vocabulary)]
    return rated.sparkSession.createDataFrame(rows, SCHEMA)


def learned_scorer(word_weights: DataFrame) -> Scorer:
    """A scorer for ``score_posts`` and its like from the table of ``learn_word_weights``.

    The table, which ``words`` bounds, reaches each Python worker once; whole batches of sentences are scored together.
    """
    rows = word_weights.collect()
    model = word_weights.sparkSession.sparkContext.broadcast(
        ({r.word: i for i, r in enumerate(rows)}, np.array([r.weights for r in rows])))

    @F.pandas_udf("int")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        places, weights = model.value
        for sentences in batches:
            words = sentences.reset_index(drop=True).str.lower().str.findall(WORD).explode()
            known = words.map(places).dropna().astype("int64")
            totals = np.zeros((len(sentences), weights.shape[1]))
            np.add.at(totals, known.index.to_numpy(), weights[known.to_numpy()])
            classes = pd.Series((weights[places[ALWAYS]] + totals).argmax(axis=1), dtype="Int32")
            yield classes.mask(sentences.isna().to_numpy())

    return score
