"""Removal of passages that occur more than once in a corpus.

Every window of a fixed number of words gets a Rabin-Karp hash; windows whose hash occurs again anywhere
are joined to maximal intervals, and the words in these are removed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tickerlens.llm.recurrence import mark_recurring
from tickerlens.llm.wordhash import windows_by_text


def intervals(marks: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal runs of words covered by the marked windows, as first word and end."""
    at = np.flatnonzero(marks)
    if not len(at):
        return []
    new = np.flatnonzero(at[1:] > at[:-1] + length) + 1
    starts, lasts = at[np.concatenate([[0], new])], at[np.concatenate([new - 1, [len(at) - 1]])]
    return list(zip(starts.tolist(), (lasts + length).tolist()))


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``text`` with single spaces between the words that stay, ``n_words``,
    ``n_removed`` and ``removed``, the intervals taken out (first word and end).

    Words are separated by ASCII white space and compared as they are. Every window counts, in the same
    document too, and all are judged on the input: no occurrence stays. Null and empty texts, and texts
    shorter than the window, lose nothing; copies of a text of at least one window lose all. Other columns
    are ignored.
    """
    def features(texts: list[bytes]):
        return (hashes for _, hashes in windows_by_text(texts, window))

    def finish(rows: pd.DataFrame, texts: list[bytes], marks: list[np.ndarray]) -> pd.DataFrame:
        out = []
        for text, marked in zip(texts, marks):
            words, removed = text.split(), intervals(marked, window)
            kept, at = [], 0
            for start, end in removed:
                kept += words[at:start]
                at = end
            kept += words[at:]
            out.append((b" ".join(kept).decode("utf-8", "replace"), len(words), len(words) - len(kept), [{"start": a, "end": b} for a, b in removed]))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed", "removed"]).assign(id=rows["id"].to_numpy())[
            ["id", "text", "n_words", "n_removed", "removed"]]

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, text string, n_words long, n_removed long, removed array<struct<start:int,end:int>>"
    return mark_recurring(docs, id_col, text_col, features, finish, schema).withColumnRenamed("id", id_col)
