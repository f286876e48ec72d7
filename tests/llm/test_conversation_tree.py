"""The tree of conversation prefixes against one built in plain Python. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tickerlens.llm.conversation_tree import conversation_tree, end_digests


def plain_tree(conversations: dict[int, tuple]) -> tuple[set, set]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].add(prefix)
    leaves, saved, nodes, ends = {}, {}, set(), set()
    for prefix in sorted(members, key=len, reverse=True):
        convs, below = members[prefix], children[prefix]
        leaves[prefix] = sum(leaves[c] for c in below) or 1
        saved[prefix] = sum(saved[c] for c in below) + ((len(convs) - 1) * len(prefix[-1][1].encode()) if prefix else 0)
        parent = min(members[prefix[:-1]]) if prefix else None
        nodes.add((min(convs), len(prefix), parent, len(convs), len(below), leaves[prefix], saved[prefix]))
        ending = sorted(c for c in convs if len(conversations[c]) == len(prefix))
        if ending:
            ends.add((min(convs), len(prefix), hashlib.sha256(",".join(map(str, ending)).encode()).hexdigest()))
    return nodes, ends


@pytest.fixture(scope="module")
def conversations():
    """Many short conversations with few different turns, copies, and two very long ones that part late."""
    rng = random.Random(3)
    found = {c * 7 % 1000 - 20: tuple((rng.choice(["user", "bot"]), rng.choice(["é", "yes", "no"])) for _ in range(rng.choice([0, 1, 2, 3, 7, 8, 9, 17])))
             for c in range(120)}
    long = tuple(("user", f"turn {i}") for i in range(300))
    return found | {2000: long, 2001: long[:260] + (("user", "another end"),), 2002: (), 2003: ()}


def test_tree_matches_a_plain_one(spark, conversations, monkeypatch):
    monkeypatch.setattr("tickerlens.llm.conversation_tree._PART", 4)
    rows = [(conv, i, role, text) for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(4).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({c: F.lit("x") for c in ("conv", "block", "t1", "n", "u", "bytes")})
    tree = conversation_tree(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    nodes, ends = plain_tree(conversations)
    found = list(map(tuple, tree.nodes.collect()))
    assert len(found) == len(nodes) and set(found) == nodes
    assert sorted(map(tuple, end_digests(tree.ends).collect())) == sorted(ends)


def test_odd_rows(spark):
    rows = [(1, None, "user", "a"), (1, 5, None, None), (2, 0, "user", "a"), (2, 1, "", ""), (None, 1, "user", "lost"), (3, 0, "user", "a"), (3, 0, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = sorted(map(tuple, conversation_tree(turns).nodes.collect()))
    assert found == [(1, 0, None, 3, 1, 2, 2), (1, 1, 1, 3, 2, 2, 2), (1, 2, 1, 2, 0, 1, 0), (3, 2, 1, 1, 0, 1, 0)]
    empty = conversation_tree(turns.limit(0))
    assert empty.nodes.collect() == [] and end_digests(empty.ends).collect() == []


def test_inputs_are_computed_once(spark):
    """Turns and ids may come from costly steps, such as joins and sorts of whole texts."""
    rows = [(conv, i, "user", f"turn {i}") for conv in range(20) for i in range(conv % 4)]

    def counted(df):
        seen = spark.sparkContext.accumulator(0)

        def count(batches):
            for batch in batches:
                seen.add(len(batch))
                yield batch

        return df.mapInPandas(count, df.schema), seen

    turns, seen_turns = counted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    conversations, seen_conversations = counted(spark.range(20).withColumnRenamed("id", "conv_id"))
    tree = conversation_tree(turns, conversations)
    assert tree.nodes.count() == 4 and tree.ends.count() == 20
    assert (seen_turns.value, seen_conversations.value) == (len(rows), 20)


def test_ids_may_be_repeated_null_or_without_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "bot", "b"), (4, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    conversations = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "conv_id long")
    tree = conversation_tree(turns, conversations)
    assert sorted(map(tuple, tree.nodes.collect())) == [(1, 0, None, 3, 1, 1, 1), (1, 1, 1, 2, 1, 1, 1), (1, 2, 1, 1, 0, 1, 0)]
    assert sorted(map(tuple, tree.ends.collect())) == [(1, 1, 2), (2, 1, 0), (4, 1, 1)]
