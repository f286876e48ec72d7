"""Labelled training samples of bounded size, and the calibration shared by the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """A row's fold: CRC-32 of its key as text, modulo ``folds`` (null keys: of the empty text)."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int, longest: int,
                    id_col: str = "doc_id", text_col: str = "text") -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Texts with label 0 or 1, at most ``rows_per_class`` of each, in an order that does not depend on the run.

    Texts of more than ``longest`` characters, null texts and labels other than 0 and 1 are left out, so
    what reaches the driver is bounded by the two limits, whatever the size of the tables. Which rows
    are taken depends on a hash of the id; a repeated id counts once, with its largest label. The weights
    returned last restore the share that each label has among all labelled rows.
    """
    order = F.xxhash64("_id")
    ids = (labels.select(F.col(id_col).alias("_id"), F.col(label).alias("_label"))
           .where(F.col("_id").isNotNull() & F.col("_label").isin(0, 1)).groupBy("_id").agg(F.max("_label").alias("_label")))
    total = {row["_label"]: row["count"] for row in ids.groupBy("_label").count().collect()}
    chosen = [ids.where(F.col("_label") == value).orderBy(order, "_id").limit(rows_per_class) for value in (0, 1)]
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    texts = texts.where(F.col("_text").isNotNull() & (F.length("_text") <= longest))
    # At most 2 * rows_per_class ids are broadcast.
    found = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "_id").groupBy("_id", "_label").agg(F.min("_text").alias("_text"))
    table = found.select(order.alias("_order"), "_id", "_label", "_text").toPandas().sort_values(["_order", "_id"])
    classes = table["_label"].to_numpy(dtype=int)
    weights = np.array([total[y] / (classes == y).sum() for y in classes.tolist()], dtype=float)
    return [t.encode("utf-8", "replace") for t in table["_text"]], classes.astype(float), weights


class Calibration:
    """Logistic regression on a few features, fitted by Newton's method with a small ridge.

    Without both classes in the sample it returns the share of label 1 (0.5 with no rows at all).
    """

    def __init__(self, features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 1e-4, steps: int = 50):
        self.constant = float(np.average(labels, weights=weights)) if len(labels) else 0.5
        self.weights = None
        if len(set(labels.tolist())) < 2:
            return
        self.middle, self.spread = features.mean(axis=0), features.std(axis=0) + 1e-9
        x = self._design(features)
        w = np.zeros(x.shape[1])
        weights = weights / weights.mean()
        penalty = ridge * len(labels) * np.eye(len(w))
        penalty[-1, -1] = 0
        for _ in range(steps):
            p = _sigmoid(x @ w)
            slope = (x * (weights * p * (1 - p))[:, None]).T @ x + penalty + 1e-9 * np.eye(len(w))
            w = w + np.linalg.solve(slope, x.T @ (weights * (labels - p)) - penalty @ w)
        self.weights = w

    def _design(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([(features - self.middle) / self.spread, np.ones(len(features))])

    def __call__(self, features: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(features), self.constant)
        return _sigmoid(self._design(features) @ self.weights)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
