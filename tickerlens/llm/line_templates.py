"""Removal of lines that follow a recurring template, such as notices, menus and log lines.

Lines are parsed by a tree of fixed depth, as log parsers do: by their number of tokens, then level by level by
their tokens from the left. A level has one token, in lines of more than ``LEVELS`` tokens several. Tokens with
digits always count as fields. Besides, any one or two levels may be fields that take every value, in lines of fewer
tokens than levels as long as two thirds of them stay fixed. So a line belongs to several leaves, each with its template. A template that many
documents share is boilerplate, and its lines are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tickerlens.llm.recurrence import mark_recurring
from tickerlens.llm.wordhash import Words, mix, pieces, range_hashes, split_words

LEVELS = 8
#: Levels that are fields in a template: none, one or two.
FIELDS = [chosen for n in range(3) for chosen in combinations(range(LEVELS), n)]
_CHOSEN = np.array([[level in chosen for chosen in FIELDS] for level in range(LEVELS)], dtype=np.int64)
_FIELD = np.uint64(0x5851F42D4C957F2D)


def _bounds(sizes: np.ndarray) -> np.ndarray:
    """For lines of ``sizes`` tokens, where each level begins, and the end."""
    return sizes[:, None] * np.arange(LEVELS + 1) // LEVELS


def _allowed(sizes: np.ndarray) -> np.ndarray:
    """For lines of ``sizes`` tokens, which of ``FIELDS`` they have templates for."""
    lengths = np.diff(_bounds(sizes), axis=1)
    empty = (lengths == 0).astype(np.int64) @ _CHOSEN > 0
    varying = lengths @ _CHOSEN
    sizes = sizes[:, None]
    fixed_enough = (sizes >= LEVELS) | (sizes > 3) & (3 * varying <= sizes)
    return ~_CHOSEN.any(axis=0) | ~empty & fixed_enough


def line_templates(texts: list[bytes]) -> Iterator[np.ndarray]:
    """For each text, the hashes of the templates of each of its lines that has tokens, in order."""
    for piece in pieces(texts):
        words = split_words(piece)
        first = _first_tokens(words)
        sizes = np.append(first[1:], len(words.hashes)) - first
        digits = np.concatenate([[0], np.cumsum((words.raw >= 48) & (words.raw <= 57))])
        tokens = np.where(digits[words.ends] > digits[words.starts], _FIELD, words.hashes)
        at = first[:, None] + _bounds(sizes)
        levels = mix(range_hashes(tokens, at[:, :-1], at[:, 1:]) + np.arange(1, LEVELS + 1, dtype=np.uint64) * _FIELD)
        # A template is the sum over its levels; a field adds only which level it is.
        changes = mix(np.arange(LEVELS, dtype=np.uint64) + _FIELD) - levels
        hashes = mix((mix(sizes.astype(np.uint64)) + levels.sum(axis=1))[:, None] + changes @ _CHOSEN.astype(np.uint64))
        allowed = _allowed(sizes)
        ends = np.concatenate([[0], np.cumsum(allowed.sum(axis=1))])[np.searchsorted(first, words.text_at)].tolist()
        hashes = hashes[allowed]
        yield from (hashes[a:b] for a, b in zip(ends, ends[1:]))


def _first_tokens(words: Words) -> np.ndarray:
    """Numbers of the tokens that begin a line or a text."""
    breaks = np.flatnonzero(words.raw == 10)
    after = np.concatenate([np.searchsorted(words.starts, breaks), words.text_at])
    return np.unique(after[after < len(words.starts)])


def drop_recurring_lines(docs: DataFrame, least: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``text`` without the lines whose template occurs in at least ``least``
    documents, ``n_lines`` and ``n_dropped``.

    A document counts once however often it has a template; copies of a document each count. Lines without tokens are neither counted nor dropped. Null texts are
    taken as empty. No occurrence of a recurring template stays. Other columns are ignored.
    """
    def finish(rows: pd.DataFrame, texts: list[bytes], marks: list[np.ndarray]) -> pd.DataFrame:
        out = []
        for text, marked in zip(texts, marks):
            lines = text.split(b"\n")
            sizes = np.array([len(line.split()) for line in lines])
            counts = _allowed(sizes[sizes > 0]).sum(axis=1)
            drop = np.zeros(len(lines), dtype=bool)
            if len(counts):
                drop[sizes > 0] = np.logical_or.reduceat(marked, np.cumsum(counts) - counts)
            kept = [line for line, dropped in zip(lines, drop.tolist()) if not dropped]
            out.append((b"\n".join(kept).decode("utf-8", "replace"), len(counts), int(drop.sum())))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"]).assign(id=rows["id"].to_numpy())[
            ["id", "text", "n_lines", "n_dropped"]]

    kind = docs.schema[id_col].dataType.simpleString()
    return mark_recurring(docs, id_col, text_col, line_templates, finish, f"id {kind}, text string, n_lines long, n_dropped long",
                          least=least, per_document=True).withColumnRenamed("id", id_col)
