"""The trie of shared first turns against one built from Python tuples."""

import collections
import hashlib
import random

import pytest

from furrow.llm import list_ranking, prefix_trie
from furrow.operators import running


def plain_trie(conversations):
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
        ends[turns].append(c)
    children = collections.Counter(k[:-1] for k in members if k)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, inside in members.items():
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(inside) - 1) * len(node[-1][1].encode()) if node else 0
            leaves[node[:d]] += not children[node]
    digest = {k: hashlib.sha256(",".join(map(str, v)).encode()).hexdigest() for k, v in ends.items()}
    none = hashlib.sha256().hexdigest()
    return sorted((m[0], len(k), members[k[:-1]][0] if k else -1, len(m), children[k], leaves[k], saved[k], digest.get(k, none)) for k, m in members.items())


def test_trie_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(list_ranking, "SHORT", 20)
    monkeypatch.setattr(prefix_trie, "PIECE_BITS", 2)  # turns, siblings and arcs in many pieces
    rng = random.Random(6)
    # Made-up turns; the few different ones make conversations share openings.
    rows = [(c, t, rng.choice(["user", "user", None]), rng.choice(["hello", "hello", "é", "", None]), "x", 1) for c in range(0, 400, 3) for t in range(rng.choice([1, 2, 9]))]
    rows += [(1000 + i, 0, "user", "hello", "x", 1) for i in range(50)]
    rows += [(7000, t, "user", "long", "x", 1) for t in range(40)] + [(7001, None, "user", "first", "x", 1), (7001, 0, "a", "b", "x", 1), (7001, 0, "a", "a", "x", 1), (None, 1, "user", "no one", "x", 1), rows[0]]
    plain = collections.defaultdict(list)
    for c, t, role, text, *_ in rows:
        if c is not None:
            plain[c].append((t is not None, t or 0, role or "", text or ""))
    plain = {c: tuple(turn[2:] for turn in sorted(turns)) for c, turns in plain.items()}
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string, id int")
    without = spark.createDataFrame([(5000,), (5001,), (0,), (None,)], "conv_id long")
    found = prefix_trie.prefix_nodes(turns, without).fillna(-1, "parent_conv_id")
    assert sorted(map(tuple, found.collect())) == plain_trie({**plain, 5000: (), 5001: ()})
    assert prefix_trie.prefix_nodes(turns.limit(0)).count() == 0


@pytest.mark.parametrize("n", [1, 2, 500])
def test_list_positions(spark, monkeypatch, n):
    monkeypatch.setattr(list_ranking, "SHORT", 10)
    items = random.Random(n).sample(range(10**6), n)
    links = spark.createDataFrame(list(zip(items, [*items[1:], None])), "item long, next long")
    assert [r.item for r in list_ranking.positions(links).orderBy("position").collect()] == items
    assert [r.position for r in list_ranking.positions(links).orderBy("position").collect()] == list(range(n))


def test_running_sums_over_blocks(spark):
    rows = spark.range(100).selectExpr("id % 2 as k", "id", "id as total")
    found = running.running_sum(rows, ["k"], rows["id"] / 10 - rows["id"] / 10 % 1, [rows["id"]], ["total"]).collect()
    assert {(r.id, r.total) for r in found} == {(i, sum(range(i % 2, i + 1, 2))) for i in range(100)}
