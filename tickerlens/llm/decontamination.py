"""Finding benchmark questions in documents, also with other numbers, names or units.

Texts become templates: a number, a unit after a number and a name inside a sentence each turn into a
placeholder of their kind; punctuation and case are dropped. Capitals tell names only roughly, so each text has
three views: capitalised words inside sentences are names, or all capitalised words are, or none. Documents and
benchmark items meet where they share a window of words of any view. A match then has to be consistent: along the matched stretch, equal values
in the item's slots must be equal in the document's.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.wordhash import hash_bytes, pieces, split_words, window_hashes

WINDOW = 8
#: A stretch of this many matching words gives a leak away, or the whole item if it is shorter.
STRETCH = 13
#: Items with fewer words outside slots could match by chance; only their exact words are looked for.
LEAST_LITERALS = 5
#: Characters of benchmark text looked for in one pass; a larger benchmark takes several passes.
PASS_CHARS = 20_000_000

#: Units of measure that may follow a number.
UNITS = (
    "mm cm dm m km in inch inches ft foot feet yd yard yards mile miles mg g kg t ton tons tonnes oz lb lbs pound pounds "
    "ml cl dl l litre litres liter liters gallon gallons s sec second seconds min minute minutes h hr hour hours day days "
    "week weeks month months year years metre metres meter meters kilometre kilometres kilometer kilometers gram grams "
    "kilogram kilograms dollar dollars cent cents euro euros percent degree degrees kmh mph w kw v a hz khz mhz ghz j kj cal kcal"
)

_WORDY = np.zeros(256, dtype=bool)
_WORDY[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ENDS_SENTENCE = np.zeros(256, dtype=bool)
_ENDS_SENTENCE[[ord(c) for c in ".!?:"]] = True
NUMBER, UNIT, NAME = (np.uint64(x) for x in (1, 2, 3))
_UNITS = np.sort(split_words([UNITS.encode()]).hashes)


def templates(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text its template, a code for each word, the words' own hashes, and the template with all capitalised words as names."""
    for piece in pieces(texts):
        words = split_words(piece)
        wordy = np.flatnonzero(_WORDY[words.raw])
        before = np.searchsorted(wordy, words.starts)
        after = np.searchsorted(wordy, words.ends)
        real = np.flatnonzero(after > before)
        starts, ends = wordy[before[real]], wordy[after[real] - 1] + 1
        values = hash_bytes(_LOWER[words.raw], starts, ends)
        digits = np.concatenate([[0], np.cumsum((words.raw >= 48) & (words.raw <= 57))])
        number = digits[ends] > digits[starts]
        text_at = np.searchsorted(real, words.text_at)
        # The first word of a text or line, or after the end of a sentence, is capitalised in any case.
        breaks = np.concatenate([[0], np.cumsum(words.raw == 10)])
        opens = np.ones(len(real), dtype=bool)
        opens[1:] = _ENDS_SENTENCE[words.raw[words.ends[real[1:] - 1] - 1]] | (breaks[starts[1:]] > breaks[starts[:-1]])
        opens[text_at[text_at < len(real)]] = True
        first = words.raw[starts]
        capital = ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (words.raw[np.minimum(starts + 1, len(words.raw) - 1)] < 0x9F))
        codes = np.where(capital & ~opens, NAME, values)
        at = np.minimum(np.searchsorted(_UNITS, values), len(_UNITS) - 1)
        unit = (_UNITS[at] == values) & np.concatenate([[False], number[:-1]])
        codes, named = (np.where(number, NUMBER, np.where(unit, UNIT, x)) for x in (codes, np.where(capital, NAME, values)))
        yield from ((codes[a:b], values[a:b], named[a:b]) for a, b in zip(text_at[:-1].tolist(), text_at[1:].tolist()))


def _views(codes: np.ndarray, values: np.ndarray, named: np.ndarray) -> list[np.ndarray]:
    """The template with names inside sentences, with all capitalised words as names, and without names; equal ones once."""
    if not (named == NAME).any():
        return [codes]
    return [codes, named, np.where(codes == NAME, values, codes)]


class BenchmarkIndex:
    """Template windows of benchmark items, by hash."""

    def __init__(self, ids: list, texts: list[bytes]):
        self.items = []
        places = defaultdict(set)
        for id_, (codes, values, named) in zip(ids, templates(texts)):
            if not len(codes):
                continue
            length = min(WINDOW, len(codes))
            views = _views(codes, values, named)
            if exact := bool((codes > NAME).sum() < LEAST_LITERALS):
                # All words have to match, so the first window is enough to find them.
                views = [values[:length]]
            for view in views:
                for offset, hash_ in enumerate(window_hashes(view, length).tolist()):
                    places[(exact, length), hash_].add((len(self.items), offset))
            self.items.append((id_, codes, values, named))
        self.places = dict(places)
        self.hashes = {n: np.sort(np.array([h for m, h in places if m == n], dtype=np.uint64)) for n in {m for m, _ in places}}

    def leaks(self, codes: np.ndarray, values: np.ndarray, named: np.ndarray) -> dict:
        """Items found in a text, with the length of the longest stretch that matches."""
        lines = set()
        views = _views(codes, values, named)
        for (exact, length), known in self.hashes.items():
            for view in [values] if exact else views:
                windows = window_hashes(view, length)
                if len(windows):
                    at = np.minimum(np.searchsorted(known, windows), len(known) - 1)
                    for start in np.flatnonzero(known[at] == windows).tolist():
                        lines |= {(exact, item, start - offset) for item, offset in self.places[(exact, length), int(windows[start])]}
        found: dict = {}
        for exact, item, shift in lines:
            id_, item_codes, item_values, item_named = self.items[item]
            a, b = max(0, -shift), min(len(item_codes), len(codes) - shift)
            own, other = item_values[a:b], values[a + shift:b + shift]
            if exact:
                stretch = len(item_codes) if np.array_equal(item_values, other) else 0
            else:
                # Literal words match by themselves too, where only one side took them for a name.
                same = (item_codes[a:b] == codes[a + shift:b + shift]) | (item_named[a:b] == named[a + shift:b + shift]) | (own == other)
                stretch = _longest_consistent(same, item_named[a:b], own, other)
            if stretch >= min(STRETCH, len(item_codes)):
                found[id_] = max(stretch, found.get(id_, 0))
        return found


def _longest_consistent(same: np.ndarray, codes: np.ndarray, item_values: np.ndarray, values: np.ndarray) -> int:
    """Length of the longest run of matching words in which each slot value of the item has one counterpart."""
    best, start, seen = 0, 0, {}
    for i in range(len(same)):
        if not same[i]:
            start, seen = i + 1, {}
            continue
        if codes[i] <= NAME:
            key, value = (int(codes[i]), int(item_values[i])), int(values[i])
            last_value, last = seen.get(key, (value, i))
            if last_value != value:
                # The run can only go on after the last place that contradicts this one.
                start = last + 1
                seen = {k: v for k, v in seen.items() if v[1] >= start}
            seen[key] = (value, i)
        best = max(best, i + 1 - start)
    return best


def _leak_finder(index: BenchmarkIndex, item_type: str) -> Callable:
    @F.pandas_udf(f"array<struct<item:{item_type},words:int>>")
    def find(texts: pd.Series) -> pd.Series:
        raw = [t.encode("utf-8", "replace") if t else b"" for t in texts]
        return pd.Series([[{"item": k, "words": v} for k, v in sorted(index.leaks(*x).items())] for x in templates(raw)], dtype=object)

    return find


def mark_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items that each whole text holds, and how many words match in a row.

    Items of few words besides numbers, units and names are found by their exact words, whatever the case. Null and
    empty texts hold none. Null items and items with a null id are not looked for; of a repeated id every text is. A
    column ``leaks`` of the input is replaced. The benchmark is looked for in passes of bounded size.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("item is not null and text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-max(1, chars) // PASS_CHARS)
    found = []
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == i).toPandas()
        index = BenchmarkIndex(part["item"].tolist(), [t.encode("utf-8", "replace") for t in part["text"]])
        found.append(_leak_finder(index, items.schema["item"].dataType.simpleString())(F.col(text_col)))
    return docs.withColumn("leaks", F.concat(*found))
