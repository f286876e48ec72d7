"""Sentiment classes and the default scorer.

A scorer maps a sentence column to a class from 0 (very negative) to 4 (very positive); NULL means
scoring failed. The default is a lexicon scorer built from column expressions: tokens are the
lower-cased ``[a-z]+`` runs of the sentence, each known token carries a weight from -2 to 2, and
the class is 2 plus the clamped sum. Any other ``Column -> Column`` function can be passed instead,
for example a ``pandas_udf`` wrapping a trained model.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, functions as F

Scorer = Callable[[Column], Column]

# Class labels, from class 0 to class 4.
CLASS_LABELS = ("VNEGATIVE", "NEGATIVE", "NEUTRAL", "POSITIVE", "VPOSITIVE")

# Word weights of the default scorer (our own small market lexicon).
LEXICON: dict[str, int] = {
    "great": 2, "love": 2, "best": 2, "excellent": 2, "amazing": 2, "awesome": 2, "record": 2,
    "good": 1, "nice": 1, "strong": 1, "gain": 1, "gains": 1, "rally": 1, "beat": 1, "bullish": 1,
    "up": 1, "win": 1, "growth": 1, "solid": 1, "upside": 1, "happy": 1, "buy": 1, "green": 1,
    "bad": -1, "weak": -1, "down": -1, "drop": -1, "loss": -1, "miss": -1, "bearish": -1, "sell": -1,
    "risk": -1, "fear": -1, "worry": -1, "sad": -1, "ugly": -1, "decline": -1, "red": -1, "short": -1,
    "terrible": -2, "awful": -2, "hate": -2, "worst": -2, "disaster": -2, "horrible": -2, "crash": -2,
}


def lexicon_class(sentence: Column, lexicon: dict[str, int] | None = None) -> Column:
    """Class 0 to 4 of a sentence by summing lexicon weights of its tokens; NULL sentence gives NULL."""
    lex = lexicon or LEXICON
    weights = F.create_map(*[x for word, w in sorted(lex.items()) for x in (F.lit(word), F.lit(w))])
    tokens = F.regexp_extract_all(F.lower(sentence), F.lit("[a-z]+"), F.lit(0))
    total = F.aggregate(F.transform(tokens, lambda t: F.coalesce(F.try_element_at(weights, t), F.lit(0))),
                        F.lit(0), lambda acc, w: acc + w)
    return F.when(sentence.isNotNull(), F.greatest(F.lit(-2), F.least(F.lit(2), total)) + 2)


def class_label(cls: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in CLASS_LABELS]), cls.cast("int") + 1)


def class_score(cls: Column) -> Column:
    """Class 0..4 to -1, -0.5, 0, 0.5, 1; a missing class (failure, empty text) scores 0."""
    return F.coalesce((cls.cast("double") - 2.0) / 2.0, F.lit(0.0))


def pandas_lexicon_scorer(lexicon: dict[str, int] | None = None) -> Scorer:
    """The lexicon scorer as a vectorised ``pandas_udf``: the template for model-backed scorers.

    A trained model would be loaded once per Python worker (for example in a module-level cache)
    and applied to each Arrow batch of sentences; here the batch is scored with the same lexicon
    so the two paths can be compared.
    """
    weights = dict(lexicon or LEXICON)
    token = re.compile("[a-z]+")

    @F.pandas_udf("int")
    def score(sentences: pd.Series) -> pd.Series:
        def one(s):
            if s is None:
                return None
            total = sum(weights.get(t, 0) for t in token.findall(s.lower()))
            return 2 + max(-2, min(2, total))
        return sentences.map(one).astype("Int32")

    return score
