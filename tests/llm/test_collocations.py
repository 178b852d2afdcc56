"""Phrases of two to five words against plain counts of every run of words."""

import collections
import random
import re

import numpy as np

from furrow.llm import collocations

LOWER = {c: c + 32 for c in range(65, 91)}


def plain_collocations(rows, least, top):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i : i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= f[p[i : i + k]]}
        scored = []
        for p in candidates.keys() - covered:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def test_collocations_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "FAMILIAR", 3)
    monkeypatch.setattr(collocations, "RANGE", 2000)  # several ranges, so that phrases lie across their cuts
    rng = random.Random(8)
    vocabulary = ["the", "The", "es", "en", "é", "is", "a", "of", "New", "York", "rare\x1fword", "x" * 300]
    ends = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "; "]
    rows = [("".join(rng.choice(vocabulary) + rng.choice(ends) for _ in range(rng.choice([0, 1, 5, 40, 400]))), rng.choice(["es", "en", None])) for _ in range(150)]
    rows += [(None, "en"), ("", None), (" . ", "only dots"), ("of the New York of the New York " * 300, "en"), *rows[:3]]
    docs = spark.createDataFrame([(*r, 1, "w") for r in rows], "text string, lang string, n int, words string")
    for least, top in ((20, 2000), (5, 30)):
        assert sorted(map(tuple, collocations.collocations(docs, least=least, top=top).collect())) == plain_collocations(rows, least, top)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_partition_sizes_are_phrase_counts():
    rng = np.random.default_rng(1)
    rows = rng.integers(1, 4, (500, 5))
    for d in range(1, 5):
        rows[rng.random(500) < 0.1, d:] = 0
    weights = rng.integers(1, 5, 500)
    plain = collections.Counter()
    for row, n in zip(rows.tolist(), weights.tolist()):
        for d in range(2, 6):
            if row[d - 1]:
                plain[tuple(row[:d])] += n
    found = {tuple(p.tolist()): n for p, n in collocations.frequent_phrases(rows, weights, 9)}
    assert found == {p: n for p, n in plain.items() if n >= 9}
