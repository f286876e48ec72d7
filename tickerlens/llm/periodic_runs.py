"""Runs of words that repeat with a period, such as a phrase said over and over or a looping generator.

A run is a stretch of consecutive words in which every word equals the one a period before it, at least twice as
long as its shortest period, and which no neighbouring word continues. Every word of a run occurs in it at least
twice. So a word that is alone in its segment of a text belongs to no run and splits the segment. The parts are
split again until nothing changes. Of prose little is left, and what is left is scanned lag by lag: stretches
that match themselves some words later are found at regularly spaced anchors, then grown to their full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.wordhash import WindowSums, mix, pieces, split_words

#: Anchors compared at a time.
_STEP = 1 << 20


def surviving(words: np.ndarray, bounds: np.ndarray, shortest: int) -> np.ndarray:
    """Segments that may hold runs, as rows of first word and end, once rare words have split the texts.

    ``bounds`` are the first word of each text and the end of the last. After a split only words outside the
    largest part are looked at again, and those that have lost an equal word to another part: so the work
    stays within n log n.
    """
    n = len(words)
    # The nearest equal words before and after each word; n, which lies in no segment, if there is none.
    order = np.argsort(words, kind="stable")
    equal = words[order[1:]] == words[order[:-1]]
    before, after = np.full(n + 1, n), np.full(n + 1, n)
    before[order[1:][equal]] = order[:-1][equal]
    after[order[:-1][equal]] = order[1:][equal]
    starts, ends = bounds[:-1].copy(), bounds[1:].copy()
    segment = np.append(np.repeat(np.arange(len(starts)), ends - starts), -1)
    suspects = np.arange(n)
    while True:
        own = segment[suspects]
        alone = np.unique(suspects[(own >= 0) & (segment[before[suspects]] != own) & (segment[after[suspects]] != own)])
        if not len(alone):
            break
        alone = alone[np.argsort(segment[alone], kind="stable")]
        parents, first = np.unique(segment[alone], return_index=True)
        # The parts of each split segment: from each cut (or the segment's start) to the next (or its end).
        cuts_per = np.diff(np.append(first, len(alone)))
        part_start = np.insert(alone + 1, first, starts[parents])
        part_end = np.insert(alone, first + cuts_per, ends[parents])
        parent = np.repeat(np.arange(len(parents)), cuts_per + 1)
        size = part_end - part_start
        largest = np.lexsort((size, parent))[np.cumsum(cuts_per + 1) - 1]
        starts[parents], ends[parents] = part_start[largest], part_end[largest]
        segment[alone] = -1
        others = np.ones(len(size), dtype=bool)
        others[largest] = False
        others &= size > 0
        part_start, size = part_start[others], size[others]
        moved = _ranges(part_start, size)
        # Parts too short for a run are given up.
        kept = size >= shortest
        label = np.full(len(size), -1)
        label[kept] = len(starts) + np.arange(kept.sum())
        if kept.any():
            starts, ends = np.append(starts, part_start[kept]), np.append(ends, (part_start + size)[kept])
        segment[moved] = np.repeat(label, size)
        suspects = np.concatenate([moved, before[moved], after[moved]])
    used = np.unique(segment[:n])
    used = used[used >= 0]
    used = used[ends[used] - starts[used] >= shortest]
    return np.stack([starts[used], ends[used]], axis=1)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start ... start + size - 1`` of every pair, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.append(0, np.cumsum(sizes)[:-1]), sizes)


def runs_in(words: np.ndarray, bounds: np.ndarray, shortest: int = 12) -> np.ndarray:
    """All runs of at least ``shortest`` words as rows of start, length and period, by start, then period.

    ``words`` are hashes of the words of one or more texts, which begin at ``bounds``.
    """
    found = [np.zeros((0, 3), dtype=np.int64)]
    segments = surviving(words, bounds, shortest)
    if len(segments):
        # Longest first, so that a lag concerns the words before some point only. A word of its own ends each.
        size = segments[:, 1] - segments[:, 0]
        segments, size = segments[np.argsort(-size, kind="stable")], np.sort(size)[::-1]
        at = _ranges(segments[:, 0], size + 1)
        stops = np.cumsum(size + 1)
        line = words[np.minimum(at, len(words) - 1)]
        line[stops - 1] = mix(np.arange(1, len(stops) + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
        found += [np.stack([at[start], length, lag], axis=1) for start, length, lag in _lag_scan(line, size, stops, shortest)]
    runs = np.concatenate(found)
    # Multiples of the shortest period give the same stretch again.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _lag_scan(line: np.ndarray, sizes: np.ndarray, stops: np.ndarray, shortest: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Start, length and lag of every stretch of at least ``shortest`` words and two lags that repeats after a lag.

    The words that equal those one lag later number at least the lag. So windows of half that length, as far
    apart, include one that lies fully among them, and comparing hashes of windows finds every stretch.
    """
    sums = WindowSums(line)
    lags = np.arange(1, sizes[0] // 2 + 1)
    matching = np.maximum(lags, shortest - lags)
    step = np.maximum(1, matching // 2)
    width = matching - step + 1
    reach = stops[np.searchsorted(-sizes, -2 * lags, side="right") - 1]
    anchors = np.maximum(0, -(-(reach - lags - width) // step))
    total = np.cumsum(anchors)
    low = 0
    while low < len(lags):
        high = max(low + 1, int(np.searchsorted(total, (total[low - 1] if low else 0) + _STEP, side="right")))
        lag, gap, window = (np.repeat(x[low:high], anchors[low:high]) for x in (lags, step, width))
        anchor = (np.arange(len(lag)) - np.repeat(np.cumsum(anchors[low:high]) - anchors[low:high], anchors[low:high])) * gap
        same = sums.equal(anchor, anchor + lag, window)
        lag, anchor, gap = lag[same], anchor[same], gap[same]
        # Anchors that follow one another belong to the same stretch.
        new = np.append(True, (lag[1:] != lag[:-1]) | (anchor[1:] != anchor[:-1] + gap[1:]))[:len(lag)]
        lag, anchor = lag[new], anchor[new]
        right = _grow(lambda k: sums.equal(anchor, anchor + lag, k), len(line) - anchor - lag)
        left = _grow(lambda k: sums.equal(anchor - k, anchor + lag - k, k), anchor)
        length = left + right + lag
        runs = length >= np.maximum(shortest, 2 * lag)
        yield (anchor - left)[runs], length[runs], lag[runs]
        low = high


def _grow(holds, most: np.ndarray) -> np.ndarray:
    """For each row the largest number up to ``most`` for which ``holds``; it holds for all smaller ones."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        fits = holds(middle)
        low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
    return low


def find_periodic_runs(docs: DataFrame, shortest: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``text`` without the repetitions, ``n_words`` and ``runs``.

    ``runs`` lists every run of at least ``shortest`` words (``start`` and ``length`` in words, shortest
    ``period``) by start, then period. Of each run the first period stays in ``text``, unless another run
    drops it; the words left are joined by single spaces. Words are separated by ASCII white space and
    compared as they are. Null and empty texts have no words and no runs. Repeated rows are kept, and other
    columns are ignored. Texts are read whole, each in one task, without a shuffle.
    """
    @F.pandas_udf("text string, n_words long, runs array<struct<start:long,length:long,period:long>>")
    def find(texts: pd.Series) -> pd.DataFrame:
        out = []
        for piece in pieces([t.encode("utf-8", "replace") if t else b"" for t in texts]):
            words = split_words(piece)
            runs = runs_in(words.hashes, words.text_at, shortest)
            cuts = np.searchsorted(runs[:, 0], words.text_at)
            for text, (first, end), a, b in zip(piece, words.spans(), cuts[:-1].tolist(), cuts[1:].tolist()):
                own = runs[a:b] - [first, 0, 0]
                out.append((_collapsed(text, end - first, own), end - first,
                            [{"start": s, "length": n, "period": p} for s, n, p in own.tolist()]))
        return pd.DataFrame(out, columns=["text", "n_words", "runs"])

    return docs.select(F.col(id_col).alias("id"), find(text_col).alias("found")).select(F.col("id").alias(id_col), "found.*")


def _collapsed(text: bytes, n: int, runs: np.ndarray) -> str:
    """The words outside all runs or in the first period of each run around them."""
    words = text.split()
    if len(runs):
        dropped = np.zeros(n + 1, dtype=np.int64)
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(dropped[:n]) == 0).tolist()]
    return b" ".join(words).decode("utf-8", "replace")
