"""Exact copies against a plain grouping of whole texts."""

import collections
import hashlib
import random
import re

from pyspark.sql import functions as F

from furrow.llm import exact_copies, lookup

SCHEMA = "doc_id long, text string, digest string, content string, size int, salt string"


def expected(rows):
    groups = collections.defaultdict(list)
    for row in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", row[1] or "")].append((-len(row[1] or ""), row[0] is None, row[0] or 0))
    out = collections.Counter()
    for row in rows:
        content = re.sub(r"[\x20\x09-\x0D]", "", row[1] or "")
        chars, missing, keep = min(groups[content])
        keep = None if missing else keep
        out[row[0], keep, len(groups[content]), (row[0], len(row[1] or "")) == (keep, -chars), hashlib.sha256(content.encode()).hexdigest()] += 1
    return out


def test_copies_equal_a_plain_grouping(spark):
    rng = random.Random(4)
    texts = [None, "", " \t\n\x0b\x0c\r", "a", "A", "a ", " a", "é a", "é a", "x" * 100_000, "x " * 50_000 + "x" * 50_000]
    texts += ["".join(rng.choices("ab \n", k=rng.randrange(8))) for _ in range(300)]
    rows = [(i, t, "d", "c", 1, "s") for i, t in enumerate(rng.sample(texts, len(texts)))]
    rows += [rows[5], (None, "a", None, None, None, None), (None, "only here", None, None, None, None), (-(1 << 63), "a", *rows[0][2:]), ((1 << 63) - 1, "b", *rows[0][2:])]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert collections.Counter(map(tuple, exact_copies.mark_copies(docs).collect())) == expected(rows)
    assert exact_copies.mark_copies(docs.limit(0)).count() == 0


def test_a_text_with_very_many_copies(spark):
    docs = spark.range(0, 60_000, 1, 40).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "the  same").otherwise(F.concat(F.lit("own "), F.col("id"))).alias("text"))
    found = exact_copies.mark_copies(docs)
    assert found.count() == 60_000
    assert {tuple(r) for r in found.where("group_size > 1").select("keep_id", "group_size").distinct().collect()} == {(0, 20_000)}
    assert found.where("kept").count() == 40_001


def test_lookup_serves_frequent_and_other_keys(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") < 2000, 0).otherwise(F.col("id")).alias("key"))
    table = spark.createDataFrame([(0, 2000, "many"), (3000, 1, "one"), (9999, 0, "none")], "key long, uses long, name string")
    found = lookup.lookup(rows, table, ["key"], "uses", 5000, F.col("id"))
    assert found.columns == ["id", "key", "uses", "name"]
    assert {r.name: r["count"] for r in found.groupBy("name").count().collect()} == {"many": 2000, "one": 1, None: 2999}
