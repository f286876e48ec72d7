"""Licence notices and licence texts in documents, by the Dice coefficient of word bigrams.

A passage is any run of consecutive lines and sentences: a sentence within a line, a line, a notice wrapped over
several lines, a paragraph, or the whole text. A coefficient of at least the threshold is only possible if a
document has most bigrams of the template, so few documents are looked at closely. There the bigrams in common,
counted up to each end of a line or sentence, bound the coefficient of every run.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GNU = ("This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published "
        "by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: Usual notices by which texts declare their licence: SPDX identifier and wording.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("GPL-3.0", _GNU.format(what="program", name="General Public License", version="3")),
    ("GPL-2.0", _GNU.format(what="program", name="General Public License", version="2")),
    ("LGPL-3.0", _GNU.format(what="library", name="Lesser General Public License", version="3")),
    ("LGPL-2.1", _GNU.format(what="library", name="Lesser General Public License", version="2.1")),
    ("AGPL-3.0", _GNU.format(what="program", name="Affero General Public License", version="3")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    *[(f"CC-{short}-{version}", wording) for version, reach in (("4.0", "International"), ("3.0", "Unported")) for short, long in _CC.items()
      for wording in (f"Licensed under CC {short} {version}.", f"This work is licensed under a Creative Commons {long} {version} {reach} License.")],
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]

#: Licences whose full texts are looked for as well.
FULL_TEXTS = ["AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0"]

#: Characters of templates looked for in one pass; more templates take several passes.
PASS_CHARS = 5_000_000
#: Of templates with up to this many bigrams, every run within the bound is compared in full, of longer ones the likeliest.
SHORT = 500
_WORD = r"[\p{L}\p{N}]+"
#: A passage may begin or end at a line break, after a sentence and at the marks that divide the parts of a footer.
_BREAK = r"\n|(?<=[.!?][\"')\]]?)\s|[|•·]"


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it, also within loops."""
    return F.transform(F.array(value), then)[0]


def bigrams(text: Column) -> Column:
    """Hashes of the word bigrams of a text, in order and without regard to case."""
    return _with(F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0), lambda words: F.zip_with(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b)))


def _numbered(pairs: Column) -> Column:
    """The bigrams with repeated ones numbered, so that each counts."""
    return _with(F.sort_array(pairs), lambda s: F.transform(s, lambda p, i: F.xxhash64(p, i - F.array_position(s, p))))


def default_templates(like: DataFrame) -> DataFrame:
    """``license, text`` of the usual notices and licence texts, in the session of ``like``."""
    texts = [(name, files(__package__).joinpath("license_texts", f"{name}.txt").read_text("utf-8")) for name in FULL_TEXTS]
    rows = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in NOTICES + texts])
    return like.sparkSession.range(1).select(F.inline(rows))


def _apart(runs: Column) -> Column:
    """The first of the sorted runs, and each further one that overlaps none taken before."""
    def take(kept: Column, run: Column) -> Column:
        overlaps = F.exists(kept, lambda k: (k["start"] < run["end"]) & (run["start"] < k["end"]))
        return F.when(overlaps, kept).otherwise(F.array_append(kept, run))

    return _with(F.sort_array(runs), lambda ordered: F.aggregate(ordered, F.slice(ordered, 1, 0), take))


def _passages(pairs: Column, ends: Column, t: Column, dice: float) -> Column:
    """Runs that are like template ``t``, none overlapping: ``minus_shared, minus_dice, license, start, end`` (in words).

    ``ends`` has 0 and the number of words up to the end of each line or sentence.
    """
    def count(sums: Column, k: Column) -> Column:
        """Bigrams in common before the end of part ``k``: with the one that leads into the next part, and without."""
        known = lambda pair: F.array_contains(t["distinct"], pair)
        inner = F.element_at(sums, -1)["all"] + F.size(F.filter(F.slice(pairs, ends[k - 1] + 1, ends[k] - ends[k - 1] - 1), known))
        leads_on = F.coalesce(known(F.get(pairs, ends[k] - 1)), F.lit(False)).cast("int")
        return F.array_append(sums, _with(inner, lambda n: F.struct((n + leads_on).alias("all"), n.alias("inner"))))

    def shared(start: Column, end: Column) -> Column:
        return F.size(F.array_intersect(_numbered(F.slice(pairs, start + 1, end - start - 1)), t["numbered"]))

    def runs(sums: Column) -> Column:
        parts = F.size(ends) - 1

        def likeness(i: Column, j: Column) -> Column:
            total = ends[j] - ends[i] - 1 + t["size"]
            bound = 2 * F.least(sums[j]["inner"] - sums[i]["all"], t["size"]) / total
            return _with(bound, lambda b: F.when((b >= dice) & (t["size"] <= SHORT), 2 * shared(ends[i], ends[j]) / total).otherwise(b))

        def best_from(i: Column) -> Column:
            last = F.least(parts, i + 1 + F.floor(t["size"] * (2 - dice) / dice + 1e-9).cast("int"))
            return F.array_min(F.transform(F.sequence(i + 1, last), lambda j: F.struct(
                (-likeness(i, j)).alias("minus"), ends[i].alias("start"), ends[j].alias("end"))))

        # A run that begins with a part that has nothing in common is less like the template than without it.
        starts = F.filter(F.sequence(F.lit(0), parts - 1), lambda i: sums[i + 1]["all"] > sums[i]["all"])
        return F.filter(F.transform(starts, best_from), lambda r: r["minus"] <= -dice)

    none = F.array(F.struct(F.lit(0).alias("all"), F.lit(0).alias("inner")))
    likely = _apart(_with(F.aggregate(F.sequence(F.lit(1), F.size(ends) - 1), none, count), runs))
    compared = F.transform(likely, lambda r: _with(shared(r["start"], r["end"]), lambda n: F.struct(
        (-n).alias("minus_shared"), (-2 * n / (r["end"] - r["start"] - 1 + t["size"])).alias("minus_dice"), t["license"].alias("license"),
        r["start"].alias("start"), r["end"].alias("end"))))
    return F.filter(compared, lambda r: r["minus_dice"] <= -dice)


def scan_licenses(docs: DataFrame, templates: DataFrame | None = None, dice: float = 0.9, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``id_col, license, dice, places``: the licences that a document declares or holds the text of.

    A run of consecutive lines and sentences declares a licence if its coefficient with one of the templates reaches
    ``dice``. Of overlapping runs the one with most in common with its template counts, of equals the one most like it, then the
    first by name. ``dice`` is the best coefficient of the document and ``places`` the number of such passages. Documents
    without a licence, null and empty texts give no row; rows with one id are taken together. Passages and templates of
    fewer than two words match nothing.
    """
    templates = default_templates(docs) if templates is None else templates
    known = templates.select("license", "text", bigrams(F.col("text")).alias("pairs")).where("text is not null")
    # Of a template's bigrams a passage can lack this part at most.
    lacking = F.floor(F.size("pairs") * (1 - dice / (2 - dice)) + 1e-9).cast("int")
    known = known.select("text", F.struct("license", F.size("pairs").alias("size"), F.array_distinct("pairs").alias("distinct"),
                                          _numbered(F.col("pairs")).alias("numbered"), lacking.alias("lacking")).alias("t")).where("t.size > 0")
    passes = -(-max(1, templates.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    rows = rows.withColumn("pairs", bigrams(F.col("text"))).withColumn("fitting", F.array().cast(f"array<{known.schema['t'].dataType.simpleString()}>"))
    for i in range(passes):
        part = known.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i)
        part = part.agg(F.collect_list("t").alias("templates"), F.array_distinct(F.flatten(F.collect_list("t.distinct"))).alias("vocabulary"))
        fits = lambda own: F.filter("templates", lambda t: (F.size(own) >= F.size(t["distinct"]) - t["lacking"]) & (
            F.size(F.array_intersect(t["distinct"], own)) >= F.size(t["distinct"]) - t["lacking"]))
        rows = rows.crossJoin(F.broadcast(part)).select("id", "text", "pairs", F.concat("fitting", _with(
            F.array_intersect("pairs", "vocabulary"), fits)).alias("fitting"))
    # An outer explode keeps the optimizer from computing the array a second time in a filter.
    rows = rows.select("id", "text", "pairs", F.explode_outer(F.filter(F.array("fitting"), lambda f: F.size(f) > 0)).alias("fitting")).where("fitting is not null")
    sizes = F.filter(F.transform(F.split("text", _BREAK), lambda part: F.regexp_count(part, F.lit(_WORD))), lambda n: n > 0)
    ends = F.aggregate(sizes, F.array(F.lit(0)), lambda sums, n: F.array_append(sums, F.element_at(sums, -1) + n))
    passages = _with(ends, lambda e: _apart(F.flatten(F.transform("fitting", lambda t: _passages(F.col("pairs"), e, t, dice)))))
    found = rows.select("id", F.explode_outer(passages).alias("best")).where("best is not null")
    found = found.groupBy("id", F.col("best.license").alias("license")).agg((-F.min("best.minus_dice")).alias("dice"), F.count(F.lit(1)).alias("places"))
    return found.withColumnRenamed("id", id_col)
