"""Toxic passages as maximum-scoring segments.

Every word has a score: the log-odds of meeting it in toxic rather than clean texts, smoothed by a
Dirichlet prior in proportion to the word's frequency in both. Words that the sample cannot tell apart
from chance, and unknown words, score slightly below zero. All disjoint segments of maximal total score
are then found in one pass over a text. By extreme-value theory the best of many chance segments in a
text of n words grows with log(n), so segment scores are taken relative to that; the best one, and the
significant ones together, are calibrated to the probability that people would call the text toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.samples import Calibration, labelled_sample
from tickerlens.llm.wordhash import Words, hash_bytes, pieces, shingles_by_text, split_words

#: A-Z become a-z, and ASCII punctuation separates words.
_FOLD = bytes.maketrans(bytes(range(65, 91)) + rb"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~""", bytes(range(97, 123)) + b" " * 32)


class Segment(NamedTuple):
    start: int  #: first word
    end: int  #: word after the last
    score: float


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """All maximal scoring segments (Ruzzo and Tompa), in linear time.

    Only words with positive scores are visited; what lies between two of them comes from running sums.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before it, sum after it, the last lower one
    for i in np.flatnonzero(scores > 0).tolist():
        start, before, after = i, total[i], total[i + 1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= after:
                found.append((start, i + 1, before, after, j))
                break
            start, before = found[j][0], found[j][2]
            del found[j:]
    return [Segment(start, end, float(after - before)) for start, end, before, after, _ in found]


#: Words are looked up whole, then by their first bytes, so that inflected forms share what is known of a stem.
_STEMS = (1 << 30, 6, 5, 4)
#: Words and stems of single texts that are held before they are counted.
_HELD = 1 << 20


class WordScores(NamedTuple):
    """Log-odds of telling words and stems, sorted by hash; ``other`` is the score of all other words."""

    words: np.ndarray
    odds: np.ndarray
    other: float

    @classmethod
    def fit(cls, texts: list[bytes], labels: np.ndarray, prior: float = 10.0, least_deviation: float = 4.0) -> WordScores:
        """Count in how many texts of either kind, near copies aside, each word and stem occurs.

        ``prior`` is the weight, in texts, of the Dirichlet prior that follows the frequency in all texts; on
        top of it every word gets half a text. ``least_deviation`` is how many standard deviations (root of
        the likelihood ratio statistic) the two frequencies must lie apart.
        """
        kinds = [_without_copies([t for t, y in zip(texts, labels.tolist()) if y == value]) for value in (1, 0)]
        counted = [_texts_with_word(kind) for kind in kinds]
        words = np.union1d(counted[0][0], counted[1][0])
        a, b = (_spread(words, *x) for x in counted)
        na, nb = (len(kind) + 1.0 for kind in kinds)
        common = (a + b) / (na + nb)
        odds = np.log((a + 0.5 + prior * common) / (na + prior)) - np.log((b + 0.5 + prior * common) / (nb + prior))
        ratio = a * np.log(np.maximum(a, 1e-9) / (common * na)) + b * np.log(np.maximum(b, 1e-9) / (common * nb))
        telling = np.sqrt(2 * np.maximum(ratio, 0)) >= least_deviation
        # All other words together are rarer in toxic texts, by the share of words that telling ones take there.
        toxic = telling & (odds > 0)
        other = min(-0.005, np.log1p(-(a[toxic].sum() + 0.5) / (a.sum() + 1)) - np.log1p(-(b[toxic].sum() + 0.5) / (b.sum() + 1)))
        return cls(words[telling], odds[telling], float(other))

    def of(self, words: Words) -> np.ndarray:
        scores = np.full(len(words.hashes), self.other)
        if len(self.words):
            unknown = np.arange(len(scores))
            for size in _STEMS:
                hashes = _stems(words, size, unknown)
                at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
                known = self.words[at] == hashes
                scores[unknown[known]] = self.odds[at[known]]
                unknown = unknown[~known]
        return scores


def _stems(words: Words, size: int, at: np.ndarray | slice = slice(None)) -> np.ndarray:
    """Hashes of the first ``size`` bytes of the words; of a stem and of an equally long whole word they are equal."""
    if size == _STEMS[0]:
        return words.hashes[at]
    starts = words.starts[at]
    return hash_bytes(words.raw, starts, np.minimum(starts + size, words.ends[at]))


def _without_copies(texts: list[bytes]) -> list[bytes]:
    """One text for each smallest shingle hash: of near copies, whose words would all seem telling, few remain."""
    smallest = [int(s[0]) if len(s) else 0 for s in shingles_by_text(texts, 5, lower=True)]
    return list(dict(zip(smallest, texts)).values())


def _texts_with_word(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words and stems, and the number of texts that hold each."""
    words, counts = np.zeros(0, dtype=np.uint64), np.zeros(0)
    held = [words]

    def merge() -> None:
        nonlocal words, counts
        seen, times = np.unique(np.concatenate(held), return_counts=True)
        both = np.union1d(words, seen)
        words, counts = both, _spread(both, words, counts) + _spread(both, seen, times)
        held[1:] = []

    for piece in pieces(texts):
        found = split_words([t.translate(_FOLD) for t in piece])
        stems = np.stack([_stems(found, size) for size in _STEMS], axis=1)
        held += [np.unique(stems[start:end]) for start, end in found.spans()]
        # Counted now and then, so that little more than the distinct words is held.
        if sum(map(len, held)) > _HELD:
            merge()
    merge()
    return words, counts


def _spread(words: np.ndarray, own: np.ndarray, counts: np.ndarray) -> np.ndarray:
    out = np.zeros(len(words))
    out[np.searchsorted(words, own)] = counts
    return out


class ToxicityModel:
    """Word scores and calibration, fitted on texts with labels 1 (toxic) and 0.

    The calibration sees each half of the texts with word scores learnt from the other half.
    """

    def __init__(self, texts: list[bytes], labels: np.ndarray, weights: np.ndarray):
        halves = [slice(0, None, 2), slice(1, None, 2)]
        features = []
        for own, other in (halves, halves[::-1]):
            self.word_scores = WordScores.fit(texts[other], labels[other])
            features.append(self.features(texts[own]))
        order = [np.concatenate([x[half] for half in halves]) for x in (labels, weights)]
        self.calibration = Calibration(np.concatenate(features), *order)
        self.word_scores = WordScores.fit(texts, labels)

    def segments(self, texts: list[bytes]) -> Iterator[tuple[int, list[Segment]]]:
        """For each text its number of words and its maximal segments."""
        for piece in pieces(texts):
            words = split_words([t.translate(_FOLD) for t in piece])
            scores = self.word_scores.of(words)
            for start, end in words.spans():
                yield end - start, maximal_segments(scores[start:end])

    def features(self, texts: list[bytes]) -> np.ndarray:
        return np.array([_summary(n, found) for n, found in self.segments(texts)], dtype=float).reshape(-1, 3)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return self.calibration(self.features(texts))


def _summary(n: int, found: list[Segment]) -> tuple[float, ...]:
    """What a text of ``n`` words is judged by: its best segment, and all segments, relative to chance."""
    scores = np.array([s.score for s in found])
    above = np.maximum(0.0, scores - chance_score(n))
    return scores.max(initial=0.0) - chance_score(n), np.sqrt(scores.max(initial=0.0)), np.log1p(above.sum())


def chance_score(n: int) -> float:
    """About the best segment score that chance gives in ``n`` words: scores are natural log-odds, so log(n)."""
    return float(np.log(n + 2.0))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows_per_class: int = 6000,
                 longest: int = 50_000) -> ToxicityModel:
    """Learn from at most ``rows_per_class`` texts of each label, none longer than ``longest`` characters."""
    return ToxicityModel(*labelled_sample(docs, labels, label, rows_per_class, longest))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``toxicity``, the probability that people would call the text toxic.

    ``toxic_passages`` lists the significant segments as first word, end and score (words are counted after
    punctuation is taken for spaces). A column of the input with either name is replaced. The whole text
    counts; null and empty texts get the score of the empty text. No shuffle: every task scores its own rows.
    """
    @F.pandas_udf("toxicity double, toxic_passages array<struct<start:int,end:int,score:double>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        found = list(model.segments([t.encode("utf-8", "replace") if t else b"" for t in texts]))
        features = np.array([_summary(*x) for x in found], dtype=float).reshape(-1, 3)
        passages = [[s._asdict() for s in segments if s.score > chance_score(n)] for n, segments in found]
        return pd.DataFrame({"toxicity": model.calibration(features), "toxic_passages": passages})

    scored = docs.withColumn("_toxic", score(F.col(text_col)))
    return scored.withColumns({"toxicity": F.col("_toxic.toxicity"), "toxic_passages": F.col("_toxic.toxic_passages")}).drop("_toxic")
