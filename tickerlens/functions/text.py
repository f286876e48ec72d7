"""Post text cleaning ahead of sentiment scoring.

Ten deletion passes run in order, each removing every leftmost non-overlapping match. They use
Java regular expressions, where ``\\w`` and ``\\s`` are ASCII-only and matching is case-sensitive, so
``RT`` and ``HTTPS`` stay while ``rt`` inside a word is deleted ("start to" becomes "stato").
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

# Link scheme and link body used by passes 7 to 10: "htt", "http" or "https", then URL characters.
_SCHEME = "(?:https?|http?)"
_URL_BODY = r"[\w/%.-]+"

# The ten deletion passes, in the order they are applied.
CLEANING_PASSES: tuple[str, ...] = (
    "\n",
    r"rt\s+",
    r"\s+@\w+",
    r"@\w+",
    r"\s+#\w+",
    r"#\w+",
    _SCHEME + "://" + _URL_BODY,
    _SCHEME + "://" + _URL_BODY + r"\s+",
    _SCHEME + "//" + _URL_BODY + r"\s+",
    _SCHEME + "//" + _URL_BODY,
)

# A literal every match of the pass must contain; rows without it skip that pass's regex scan.
PASS_TRIGGERS: tuple[str, ...] = ("\n", "rt", "@", "@", "#", "#", "htt", "htt", "htt", "htt")

# A sentence: a run of characters other than . ! ? followed by any closing punctuation.
SENTENCE = r"[^.!?]+[.!?]*"


def _guarded_pass(pattern: str, trigger: str | None):
    def apply(x: Column) -> Column:
        removed = F.regexp_replace(x, F.lit(pattern), F.lit(""))
        return removed if trigger is None else F.when(x.contains(trigger), removed).otherwise(x)
    return apply


def clean_text(text: Column, passes: Sequence[str] = CLEANING_PASSES,
               triggers: Sequence[str | None] | None = None) -> Column:
    """Apply the deletion passes in order; NULL text stays NULL. No trimming, no case change.

    Each pass runs its regex only on texts containing the pass's trigger literal (``triggers``;
    default ``PASS_TRIGGERS`` for the default passes, none for custom ones), which halves the cost
    with identical output. A pass reads the previous result three times (test, replace, keep), so it
    is written as a lambda over a one-element array: the previous result then appears once in the
    expression, and no optimizer rewrite (such as pushing a filter below the projection) can copy
    the chain into an expression that grows exponentially with the number of passes.
    """
    if triggers is None:
        triggers = PASS_TRIGGERS if tuple(passes) == CLEANING_PASSES else [None] * len(passes)
    out = text
    for pattern, trigger in zip(passes, triggers):
        out = F.element_at(F.transform(F.array(out), _guarded_pass(pattern, trigger)), 1)
    return out


def split_sentences(cleaned: Column) -> Column:
    """The trimmed, non-empty sentences of a text, in order (an empty array for NULL or blank text)."""
    raw = F.regexp_extract_all(F.coalesce(cleaned, F.lit("")), F.lit(SENTENCE), F.lit(0))
    return F.filter(F.transform(raw, lambda s: F.trim(s)), lambda s: F.length(s) > 0)


def longest_sentence(sentences: Column) -> Column:
    """The longest sentence in characters; the first one wins a tie. NULL for an empty array."""
    start = F.struct(F.lit(-1).alias("n"), F.lit(None).cast("string").alias("s"))
    best = F.aggregate(
        sentences, start,
        lambda acc, s: F.when(F.length(s) > acc["n"], F.struct(F.length(s).alias("n"), s.alias("s"))).otherwise(acc))
    return best["s"]
