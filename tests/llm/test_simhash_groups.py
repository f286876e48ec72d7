"""SimHash groups against brute force. All texts are made up for the tests."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tickerlens.llm import simhash_groups as S


def plain_fingerprint(text: str, shingle: int = 4) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split()
    hashes = [xxhash.xxh64(" ".join(words[i:i + shingle]).encode(), seed=42).intdigest() for i in range(max(1, len(words) - shingle + 1))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(keys: list[int], groups: list[int], most: int) -> list[int]:
    """The smallest position that links lead to, for each key."""
    found = list(range(len(keys)))
    for i in range(len(keys)):
        for j in range(i):
            if groups[i] == groups[j] and found[i] != found[j] and (keys[i] ^ keys[j]).bit_count() <= most:
                low, high = sorted((found[i], found[j]))
                found = [low if f == high else f for f in found]
    return found


def clustered(rng: random.Random, n: int) -> list[int]:
    centers = [rng.getrandbits(64) for _ in range(6)]
    return list({rng.choice(centers) ^ sum(1 << b for b in {rng.randrange(64) for _ in range(rng.randrange(9))}) for _ in range(n)})


@pytest.mark.parametrize("text", ["A b c D e F g", "a b", "", " \n\t", "é è é è é è é", "word " * 70_000, "x"])
def test_fingerprints(text):
    assert S.fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("most", [0, 2, 4, 7])
@pytest.mark.parametrize("step", [2, 1 << 12])
def test_index_finds_all_links(most, step, monkeypatch):
    monkeypatch.setattr(S, "_STEP", step)
    rng = random.Random(most)
    for n in (0, 1, 2, 9, 300):
        keys = clustered(rng, n)
        groups = [rng.choice([5, 6]) for _ in keys]
        to = S.GrayIndex(np.array(keys, dtype=np.uint64), np.array(groups, dtype=np.int64)).link(most).tolist()
        expected = plain_components(keys, groups, most)
        assert len(set(zip(to, expected))) == len(set(to)) == len(set(expected))


def test_any_few_differences_leave_two_fields_untouched():
    rng = random.Random(1)
    for _ in range(2000):
        flips = sum({1 << rng.randrange(64) for _ in range(4)})
        assert all(any(not flips & mask for mask in S.field_masks(4, untouched)) for untouched in (1, 2, 3))


@pytest.mark.parametrize("group", [1 << 16, 8])
def test_groups_match_brute_force_also_where_large_ones_are_split(spark, group, monkeypatch):
    monkeypatch.setattr(S, "GROUP", group)
    rng, rows = random.Random(5), [(1, None), (2, ""), (3, " \t"), (None, "a row without an id"), (4, "one two"), (4, "one two")]
    for base in range(10):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice([5, 60, 200]))]
        for _ in range(15):
            text = [w if rng.random() > 0.02 else "other" for w in words]
            rows.append((1000 - len(rows), " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("x") for c in ("id", "print", "component_id", "group")})
    keys = [plain_fingerprint(text or "") for _, text in rows]
    found = plain_components(keys, [0] * len(keys), 4)
    smallest = {c: min((i for (i, _), f in zip(rows, found) if f == c and i is not None), default=None) for c in set(found)}
    expected = [(i, f"{key:016x}", smallest[c]) for (i, _), key, c in zip(rows, keys, found)]
    assert sorted(map(tuple, S.simhash_groups(docs).collect()), key=str) == sorted(expected, key=str)
    assert S.simhash_groups(docs.limit(0)).collect() == []
