"""Text quality by compression.

Two zstandard dictionaries are built, one from good and one from bad labelled texts. A text that
resembles the good ones compresses better with the first dictionary. The difference of the two compressed
sizes, normalised by their sum and by the text's length, and how far the text compresses at all (which
tells repetition), are calibrated to the probability that people would mark the text as good.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.samples import Calibration, labelled_sample

DICTIONARY_BYTES = 112_640
LEVEL = 3


class CompressionClassifier:
    """Fitted on a list of texts with labels 1 (good) and 0 (bad); half make the dictionaries, half calibrate.

    A class with too few texts for a trained dictionary uses its texts themselves as the dictionary.
    """

    def __init__(self, texts: list[bytes], labels: np.ndarray, weights: np.ndarray):
        self.dictionaries = [_dictionary([t for t, y in zip(texts[::2], labels[::2]) if y == value]) for value in (1, 0)]
        self.calibration = Calibration(self.features(texts[1::2]), labels[1::2], weights[1::2])

    def features(self, texts: list[bytes]) -> np.ndarray:
        good, bad = (zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d) if d else None,
                                              write_content_size=False) for d in self.dictionaries)
        sizes = [(len(t), len(good.compress(t)), len(bad.compress(t))) for t in texts]
        n, g, b = np.array(sizes, dtype=float).reshape(-1, 3).T
        return np.column_stack([(g - b) / (g + b), (g - b) / (n + 50), np.log((n + 20) / (np.minimum(g, b) + 20)), np.log(n + 10)])

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return self.calibration(self.features(texts))


def _dictionary(texts: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[:DICTIONARY_BYTES]


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows_per_class: int = 3000,
                longest: int = 50_000) -> CompressionClassifier:
    """Learn from at most ``rows_per_class`` texts of each label, none longer than ``longest`` characters."""
    return CompressionClassifier(*labelled_sample(docs, labels, label, rows_per_class, longest))


def score_quality(docs: DataFrame, model: CompressionClassifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``score``, the probability that it is of good quality.

    The whole text counts. Null and empty texts get the score of the empty text; repeated rows are scored
    each; other columns are ignored. No shuffle: every task scores its own rows.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t.encode("utf-8", "replace") for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "score": model.scores(texts)})

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(score, f"id {kind}, score double").withColumnRenamed("id", id_col)
