"""The corpus operators against brute force, round trips and held-out accuracy. All texts are made up for the tests."""

import collections
import hashlib
import os
import random
from importlib.resources import files

import numpy as np
import pytest

from tickerlens.llm import decontamination, jobs, licenses, line_templates, mixing, near_duplicates, sharding, toxicity, wordhash


def words_of(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def copies(spark):
    """Groups of copies with a few words changed, among other texts."""
    rng, rows = random.Random(5), []
    for group in range(12):
        base = words_of(group, rng.choice([4, 9, 60, 200]))
        for _ in range(12):
            text = list(base)
            for _ in range(rng.randrange(4)):
                text[rng.randrange(len(text))] = f"x{rng.randrange(1000)}"
            rows.append((len(rows), " ".join(text)))
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_shingles_match_a_plain_count():
    texts = ["A b a B c d e\x0bf g", "x y", "", " \n", "é è é è é è é è", "long" * 5000 + " a b c d"]
    for text, found in zip(texts, wordhash.shingles_by_text([t.encode() for t in texts], 5, lower=True)):
        w = text.lower().split()
        assert len(found) == len({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else ())


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_brute_force(copies, percent):
    rows = copies.collect()
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in (r.text.split() for r in rows)]
    parent = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if parent[i] != parent[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    found = near_duplicates.near_duplicates(copies, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), parent[i], parent[i] == i) for i in range(len(rows))}


@pytest.mark.parametrize("words", range(8, 13))
def test_short_texts_that_differ_by_a_last_word_share_a_band(words):
    texts = [" ".join(f"w{pair}x{i}" for i in range(n)).encode() for pair in range(3000) for n in (words, words + 1)]
    keys = near_duplicates.band_keys(np.stack([near_duplicates.registers(s) for s in wordhash.shingles_by_text(texts, 5)]))
    # At a similarity of 0.8, that of 8 and 9 words, one pair in 5,000 may share none.
    assert (~(keys[::2] == keys[1::2]).any(axis=1)).sum() <= (3 if words == 8 else 1)


def test_repeated_passages_match_brute_force(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    texts = [(r.text or "").encode().split() for r in docs]
    count = collections.Counter(tuple(w[i:i + 35]) for w in texts for i in range(len(w) - 34))
    want = collections.Counter()
    for row, w in zip(docs, texts):
        covered = {i + k for i in range(len(w) - 34) if count[tuple(w[i:i + 35])] > 1 for k in range(35)}
        want[row.doc_id, len(w), len(covered), hashlib.sha256(b" ".join(x for i, x in enumerate(w) if i not in covered)).hexdigest()] += 1
    assert collections.Counter(tuple(r)[:4] for r in jobs.documents_without_repeats(spark, odd).collect()) == want


def test_line_templates_generalise_fields(spark):
    varied = [f"Saved by user {name} on the old server at night with care" for name in "ann bob cyd dan eve".split()]
    counted = [f"page {i} of 90" for i in range(5)]
    rows = [(i, f"{'abcde'[i] * 4} is a line that {'fghij'[i] * 4} no other text {'klmno'[i] * 4}\n{a}\n\n{b}") for i, (a, b) in enumerate(zip(varied, counted))]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"), least=5).collect()
    assert {(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found} == {(i, t.split("\n")[0] + "\n", 3, 2) for i, t in rows}


def fits_template(line: list[str], fields: tuple[int, ...]) -> tuple:
    """The line with fields for the given eighths of its tokens and for numbers; made plainly, token by token."""
    level = [max(k for k in range(8) if len(line) * k // 8 <= i) for i in range(len(line))]
    varying = [level[i] in fields for i in range(len(line))]
    if fields and (len(line) < 8 and 3 * sum(varying) > len(line) or len(line) < 4 or not set(fields) <= set(level)):
        return ()
    return tuple("*" if v else "0" if any(c.isdigit() for c in w) else w for w, v in zip(line, varying))


def test_line_templates_match_brute_force(spark):
    rng, rows = random.Random(8), []
    names = [a + b for a in "bdfgk" for b in ("an", "el", "im", "on", "ut")]
    for i, name in enumerate(names):
        prose = " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(9))
        lines = [f"Posted by {name} in gardening forum", f"Saved by user {name} on the old server in {rng.choice(names)} tonight",
                 f"{name} has left the room", f"Seen {i} times", prose, " ".join(rng.choices("xyz", k=rng.randrange(1, 9)))]
        rows.append((i, "\n".join(lines)))
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"), least=10).collect()
    subsets = [(), *[(a,) for a in range(8)], *[(a, b) for a in range(8) for b in range(a)]]
    holders = {}
    for i, text in rows:
        for line in text.split("\n"):
            for fields in subsets:
                holders.setdefault(fits_template(line.split(), fields), set()).add(i)
    recurs = lambda line: any(t and len(holders[t]) >= 10 for t in (fits_template(line.split(), fields) for fields in subsets))
    assert {r.doc_id: r.text for r in found} == {i: "\n".join(x for x in text.split("\n") if not recurs(x)) for i, text in rows}
    assert all(text.split("\n")[4] in r.text and "forum" not in r.text and "tonight" not in r.text and "room" not in r.text
               for r, (_, text) in zip(sorted(found), rows))


def test_targets_are_shared_by_weight_up_to_the_limit(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 40), (None, 50)], "source string, size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes, (1, 2, 3), most=3.0).collect()}
    # b stops at 30; the other 170 go to a, c and null by 1, 3 and 1; c is then cut to 102 <= 120.
    assert targets == pytest.approx({"a": 34, "b": 30, "c": 102, None: 34})


def test_mix_reaches_targets_and_repeats(spark):
    rows = [(i, " ".join(words_of(i, 5 + i % 90)), f"s{i % 4}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs).toPandas()
    assert sorted(mix.doc_id) == list(range(3000)) and mix.copies.between(0, 3).all()
    for _, source in mix.assign(taken=mix.copies * mix["size"]).groupby("source"):
        assert source.taken.sum() == pytest.approx(source.target.iloc[0], rel=0.01)
    again = mixing.mix_sources(docs.repartition(7)).toPandas()
    assert dict(zip(mix.doc_id, mix.copies)) == dict(zip(again.doc_id, again.copies))
    taken = mixing.take_copies(docs, mixing.mix_sources(docs)).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in taken} == {i: n for i, n in zip(mix.doc_id, mix.copies) if n}


def test_small_sources_with_long_documents_reach_their_targets(spark, sf001):
    rows = jobs.source_mix(spark, sf001).toPandas()
    assert (rows.taken <= 3 * rows["size"]).all()
    for _, source in rows.groupby("source", dropna=False):
        assert source.taken.sum() == pytest.approx(source.target.iloc[0], rel=0.02)


def test_search_matches_brute_force(spark, sf001):
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    matrix = np.floor(np.array([r.embedding for r in vectors], dtype=float) * 64).astype(int)
    ids = [r.vec_id for r in vectors]
    want = set()
    for i, query in enumerate(ids):
        if query % 20 == 0:
            ranked = sorted((-int(s), v) for s, v in zip(matrix @ matrix[i], ids) if v != query)[:20]
            want |= {(query, rank, v, -s) for rank, (s, v) in enumerate(ranked, 1)}
    assert set(map(tuple, jobs.nearest_vectors(spark, sf001).collect())) == want


def test_shards_are_even_and_keep_texts_together(spark, sf001):
    shards = jobs.document_shards(spark, sf001).toPandas()
    by_shard = shards.groupby("shard")
    total = by_shard["size"].sum()
    assert len(total) == 16 and total.max() - total.min() <= 0.001 * total.mean()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in by_shard["slot"])
    assert shards.groupby("text_crc32")["shard"].nunique().max() == 1


def test_partial_partitions_combine_over_levels(spark, monkeypatch):
    monkeypatch.setattr(sharding, "FAN_IN", 10)
    docs = spark.createDataFrame([(i, "x" * (i * i % 997)) for i in range(700)], "doc_id long, text string")
    total = sharding.add_shards(docs, 5).selectExpr("shard", "length(text) + 1 as n").groupBy("shard").sum("n").toPandas()["sum(n)"]
    assert len(total) == 5 and total.max() - total.min() <= 0.02 * total.mean()


def test_leaks_with_other_numbers_names_and_units(spark):
    question = "Tom walks 12 km in 3 hours. How fast does Tom walk if he keeps the same pace all the way home?"
    other = "Yesterday Tom walks 12 km in 3 hours."
    index = decontamination.BenchmarkIndex([7], [f"A question. {question}".encode()])
    found = lambda text: index.leaks(*next(iter(decontamination.templates([text.encode()]))))
    assert found(f"Some text. {question} More text.")
    assert found("Before it. " + question.replace("12", "90").replace("km", "miles").replace("Tom", "Zoe"))
    assert not found(other) and not found("A text about nothing of the kind, with 12 km and 3 hours in it.")


def leaks_of(item: str, text: str) -> dict:
    return decontamination.BenchmarkIndex([1], [item.encode()]).leaks(*next(iter(decontamination.templates([text.encode()]))))


def test_leaks_in_other_case_and_with_other_names_at_sentence_starts():
    item = "Tom has 5 apples. Ann has 7 pears. How many fruits do they have?"
    assert leaks_of(item, "So. " + item.replace("Tom", "Bob").replace("Ann", "Sue")) == {1: 14}
    assert leaks_of(item, f"SOME TEXT. {item.upper()} MORE") == {1: 14} and leaks_of(item, f"Some Text {item.title()}") == {1: 14}
    names = "Tom has 5 red apples. Ann has 7 ripe pears. Tim has 9 blue plums. Eve has 4 figs."
    assert leaks_of(names, names.replace("Tom", "Bob").replace("Ann", "Sue").replace("Tim", "Joe").replace("Eve", "Kim")) == {1: 19}


@pytest.mark.parametrize("item", ["Who painted the Mona Lisa?", "What is 17 times 23?", "Add 1 2 3 4 5 6 7 8 9 10 11"])
def test_items_of_few_words_are_found_by_their_exact_words(item):
    assert leaks_of(item, f"A quiz. {item} Do you know?") == {1: len(item.split())} == leaks_of(item, item.upper())
    assert not leaks_of(item, item.replace("Lisa", "Vanna").replace("23", "24").replace("11", "12")) and not leaks_of(item, item[:-4])


def test_inconsistent_slots_end_a_match():
    item = "From here 5 boxes go up and 5 boxes go down the long stairs again"
    index = decontamination.BenchmarkIndex([1], [item.encode()])
    words = lambda text: index.leaks(*next(iter(decontamination.templates([text.encode()])))).get(1)
    assert words(item.replace("5", "8")) == 15
    assert words(item.replace("5", "8", 1)) is None


def test_maximal_segments_match_the_definition():
    rng = np.random.default_rng(3)

    def by_definition(scores, shift=0):
        """Take the best segment, then do the same on either side of it."""
        best = max(((scores[a:b].sum(), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        _, _, a, b = best
        return by_definition(scores[:a], shift) + [(a + shift, b + shift)] + by_definition(scores[b:], shift + b)

    for _ in range(60):
        scores = rng.normal(-0.3, 1, size=14)
        assert [(s.start, s.end) for s in toxicity.maximal_segments(scores)] == by_definition(scores)


def test_licence_notices_survive_small_changes(spark):
    rows = [(1, "Some text.\nreleased under the MIT license\nmore"), (2, "Licensed under the Apache License, Version 2.0"), (3, "The licence of this text is unknown."),
            (4, "This work is licensed under the GNU General Public License, version 2.")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (2, "Apache-2.0"), (4, "GPL-2.0")}


def test_full_licence_texts_are_found(spark):
    texts = {name: files(licenses.__package__).joinpath("license_texts", f"{name}.txt").read_text("utf-8") for name in licenses.FULL_TEXTS}
    rows = [row for name, text in texts.items() for row in (
        (f"{name} alone", text), (f"{name} within", f"A text about boats.\nIt has two lines.\n\n{text}\nMore about boats and the sea."),
        (f"{name} in a line", " ".join(text.split())))]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {(r.doc_id, r.license, r.places) for r in found if r.dice > 0.98} == {(i, i.split()[0], 1) for i, _ in rows}


def test_every_usual_notice_is_found(spark):
    rows = [(i, f"Some text about boats\n{notice}\nand more of it") for i, (_, notice) in enumerate(licenses.NOTICES)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.dice, r.places) for r in found} == {(i, name, 1.0, 1) for i, (name, _) in enumerate(licenses.NOTICES)}
    assert {"LicenseRef-All-Rights-Reserved", "CC-BY-SA-4.0", "CC-BY-NC-4.0"} <= {r.license for r in found}


def test_licence_notices_over_several_lines_and_within_lines(spark):
    header = "# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except\n# in compliance with the License.\n"
    rows = [(1, f"# Boats\n#\n{header}\nimport boats\n"), (2, "It floats. Released under the MIT License. It is a boat."),
            (3, "Boats float. All rights\nreserved. All rights reserved.\nThe end"), (4, "It was not released under the MIT License but sold.")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.places) for r in found} == {(1, "Apache-2.0", 1), (2, "MIT", 1), (3, "LicenseRef-All-Rights-Reserved", 2)}


def test_licence_scan_matches_brute_force(spark):
    """Against the best run from each line on, with templates and texts of few different words, so that bigrams repeat."""
    rng = random.Random(4)
    templates = [(f"L{i}", " ".join(rng.choices("abc", k=n))) for i, n in enumerate([2, 3, 6, 9, 14])]
    texts = []
    for _ in range(60):
        parts = [" ".join(rng.choices("abcd", k=rng.randrange(1, 5))) for _ in range(rng.randrange(4))]
        for _ in range(2):
            words = rng.choice(templates)[1].split()
            cut = rng.randrange(len(words))
            parts += [" ".join(words[:cut]), " ".join(words[cut:]), *rng.choices("abcd", k=rng.randrange(3))]
        texts.append("\n".join(parts))

    def apart(runs):
        kept = []
        for run in sorted(runs):
            if all(run[-1] <= k[-2] or k[-1] <= run[-2] for k in kept):
                kept.append(run)
        return kept

    pairs = lambda words: collections.Counter(zip(words, words[1:]))
    want = set()
    for i, text in enumerate(texts):
        words, ends = text.split(), [0]
        for part in text.split("\n"):
            ends += [ends[-1] + len(part.split())] if part.split() else []
        every = []
        for name, template in templates:
            size, runs = len(template.split()) - 1, []
            for k, a in enumerate(ends[:-1]):
                dice = lambda b: 2 * (pairs(words[a:b]) & pairs(template.split())).total() / (b - a - 1 + size)
                best = min((-dice(b), a, b) for b in ends[k + 1:])
                runs += [best] if best[0] <= -0.8 else []
            shared_of = {(a, b): round(-minus * (b - a - 1 + size) / 2) for minus, a, b in runs}
            every += [(-shared_of[a, b], minus, name, a, b) for minus, a, b in apart(runs)]
        best = apart(every)
        for name in {run[2] for run in best}:
            own = [run for run in best if run[2] == name]
            want.add((i, name, -min(run[1] for run in own), len(own)))
    docs, known = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(templates, "license string, text string")
    assert {tuple(r) for r in licenses.scan_licenses(docs, known, dice=0.8).collect()} == want and len(want) > 60


@pytest.mark.parametrize("job, label, least", [(jobs.quality_scores, "quality", 0.95), (jobs.toxicity_scores, "toxic", 0.95)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    tables = os.path.join(data_root, "sf0.1")
    rows = job(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert (rows.predicted == rows[label]).mean() >= least
