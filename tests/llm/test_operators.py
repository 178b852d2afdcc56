"""Each corpus operator against a plain computation, on small rows that hold odd cases."""

import collections
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from furrow.llm import bpe, chat, decontaminate, flat, language, main_text, near_copies, quality, repeated_passages, scoring, signature_tree

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, quality string, set_key int, removed string, token_ids int, language int"


def made_up_text(rng, n, stems="ka ro mi ten sul ba vor".split()):
    return " ".join("".join(rng.choices(stems, k=rng.randint(1, 3))) + rng.choice(["", "", "", ".", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [made_up_text(rng, rng.choice([3, 20, 60, 200])) for _ in range(40)]
    near = [" ".join(w if i % 90 != 40 else "changed" for i, w in enumerate(t.split(" "))) for t in base[:15]]
    return [None, "", " \n\t ", "one", "One", "x" * 3000, "tab\tand\x0bmore É é", *base, *near, *base[:5], base[0].upper(), base[7] + " " + base[8]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "aa", f"host{i % 3}", "q", 1, "r", 2, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, texts[9], None, None, None, None, None, None, None)], SCHEMA).cache()


def words(text):
    return [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]


def test_quality_measures_and_verdicts(docs):
    judged, name = quality.judge(docs)
    for row in judged.collect():
        text, m = row.text or "", row[name]
        found = WORD.findall(text)
        windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
        twice = {w for w, n in collections.Counter(windows).items() if n > 1}
        repeated = {i + k for i, w in enumerate(windows) if w in twice for k in range(5)}
        assert (m.n_words, m.word_chars, m.n_repeat_words) == (len(found), sum(map(len, found)), len(repeated))
        assert m.base_failed == (len(found) < 10 or 100 * len(repeated) > 20 * len(found))
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()


def test_repeated_words_are_told_apart_by_case():
    text = " ".join(f"word{i}" for i in range(12))
    found = quality.measures(pa.array([f"{text} {text.upper()}", f"{text} {text}"]))
    assert found.field("n_repeat_words").to_pylist() == [0, 24]


def test_a_host_of_junk_is_rejected_and_a_small_one_is_not(spark):
    good, junk = " ".join(f"word{i}" for i in range(30)), " ".join(f"a{i}#" for i in range(30))
    rows = [("junk", junk)] * 60 + [("junk", good)] * 5 + [("fine", good)] * 200 + [("small", junk), ("small", good)]
    kept = quality.keep_good(spark.createDataFrame(rows, "source string, text string"))
    assert {r.source: r["count"] for r in kept.groupBy("source").count().collect()} == {"fine": 200, "small": 2}


def test_similar_documents_equal_all_pairs(docs):
    rows = docs.select("doc_id", "text").collect()
    sets = []
    for row in rows:
        found = words(row.text)
        sets.append({tuple(found[i : i + 5]) for i in range(len(found) - 4)} if len(found) > 4 else {tuple(found)} - {()})
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    least = {}
    for g, row in zip(group, rows):
        if row.doc_id is not None:
            least[g] = min(least.get(g, row.doc_id), row.doc_id)
    expected = collections.Counter((r.doc_id, len(s), least.get(g)) for r, s, g in zip(rows, sets, group))
    found = near_copies.similarity_components(docs).collect()
    assert collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected
    kept = near_copies.keep_one_per_component(docs)
    assert kept.columns == docs.columns
    assert kept.count() == sum(not s for s in sets) + len({g for g, s in zip(group, sets) if s})


def test_similar_documents_have_one_python_step_a_stage(docs, monkeypatch):
    steps = []

    def counted(function):
        def run(df, *args):
            steps.append(df._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow"))
            return function(df, *args)

        return run

    for name in ("written", "components"):
        monkeypatch.setattr(near_copies, name, counted(getattr(near_copies, name)))
    near_copies.similarity_components(docs)
    assert len(steps) > 5 and max(steps) == 1


def test_signature_tree_finds_every_similar_pair():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 1 << 62, n, dtype=np.uint64)) for n in rng.integers(1, 300, 150)]
    sets += [np.unique(np.concatenate((s[: int(len(s) * 0.95)], rng.integers(0, 1 << 62, 2, dtype=np.uint64)))) for s in sets[:60]]
    bits = np.stack([np.frombuffer(signature_tree.bitmap(s), np.uint64) for s in sets])
    pairs = set(zip(*(x.tolist() for x in signature_tree.similar_pairs(bits, np.array([len(s) for s in sets]), 80))))
    for i, a in enumerate(sets):
        for j in range(i + 1, len(sets)):
            common = len(np.intersect1d(a, sets[j]))
            assert 100 * common < 80 * (len(a) + len(sets[j]) - common) or (i, j) in pairs


def test_repeated_passages_go_and_their_offsets_stay(spark):
    passage = " ".join(f"p{i}" for i in range(30)) + "."
    rows = [(1, f"Own start.\n{passage}\nOwn end é."), (2, f"Other é. {passage.upper()}  Short."), (3, "Short."), (3, "Short."), (4, None), (5, "")]
    cut, removed = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r.doc_id: r for r in cut.collect()}
    assert cut.count() == 6 and found[1].text == rows[0][1] and found[4].text is None
    assert found[2].text == "Other é. Short." and [tuple(s) for s in found[2][removed]] == [(9, 9 + len(passage))]


def test_benchmark_passages_are_found_with_replaced_words(spark):
    item = [f"b{i}" for i in range(24)]
    changed = [w if i not in (6, 17) else "other" for i, w in enumerate(item)]
    clean = " ".join(f"c{i}" for i in range(50))
    rows = [(1, " ".join(["x", *changed, "y"])), (2, clean), (3, " ".join(item[:9]) + " " + clean), (4, None), (5, "É " + " ".join(item).upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.start_word, r.end_word) for r in decontaminate.leaks(docs, benchmark).collect()) == [(1, 7, 1, 25), (5, 7, 1, 25)]
    assert sorted(r.doc_id for r in decontaminate.without_leaks(docs, benchmark).collect()) == [2, 3, 4]
    assert decontaminate.leaks(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_passages_are_found_wherever_a_word_is_replaced():
    item = [f"b{i}" for i in range(13)]
    block = decontaminate.seeds([7], [" ".join(item)])
    texts = [" ".join(["x", *item[:i], "other", *item[i + 1 :], "y"]) for i in range(13)]
    found = decontaminate.folded_words(pa.array(texts))
    spans = [(row, a - found.first[row], b - found.first[row]) for row, _, a, b in decontaminate.matches(found, block, 13)]
    assert spans == [(i, 1, 14) for i in range(13)]


def test_windows_after_an_empty_first_row():
    for mask in decontaminate.MASKS:
        _, place = decontaminate.masked_windows(np.arange(30, dtype=np.uint64), np.array([0, 0, 15, 15, 30]), mask)
        assert place.tolist() == [*range(16 - len(mask)), *range(15, 31 - len(mask))]


def test_agreeing_stretch_equals_a_plain_search():
    rng = np.random.default_rng(4)
    for _ in range(300):
        equal, (start, end) = rng.random(rng.integers(1, 40)) < rng.choice([0.5, 0.8, 0.9]), rng.random(2) < 0.5
        n = len(equal)
        fits = [y - x for x in range(n) for y in range(x + 1, n + 1) if 5 * equal[x:y].sum() >= 4 * (y - x) and (equal[x] or (start and x == 0)) and (equal[y - 1] or (end and y == n))]
        x, y = decontaminate._agreeing_stretch(equal, start, end)
        assert y - x == max(fits, default=0) and 5 * equal[x:y].sum() >= 4 * (y - x)


# A made-up page with one of each kind of boilerplate.
PAGE = """<!DOCTYPE html><head><title>No</title><script>var t = "</p>";</script></head><body><header>No</header>
<div id=top-menu><a href=x>No</a></div><div><h1>The title</h1><p>The cat &amp; the dog are on the&nbsp;mat, and it was   the best
place for them to be in.<br>Short.<ul><li><a href=1>No link</a><li><a href=2>No link</a></ul><p class="ad">No advert</p><p>It is
the end of the story, and the cat was in the <b>ho</b>use with the dog.</div><form>No</form><section class="comments"><p>I am the
reader and this is the best of all that I have read in the year so far.</section><footer>No &copy;</footer>"""


def test_main_text():
    want = "The title The cat & the dog are on the mat, and it was the best place for them to be in. Short. It is the end of the story, and the cat was in the house with the dog."
    assert main_text.main_text(PAGE) == want
    assert [main_text.main_text(x) for x in (None, "", "<p", "<script>x")] == ["", "", "", ""]


@pytest.mark.parametrize(
    "page",
    [
        '<article class="post category-social">{}</article>',
        '<article class="related">{}</article>',
        '<main class="has-sidebar" id=social>{}</main>',
        '<div class="with-sidebar"><article>{}</article></div>',
        '<div data-id="menu">{}</div>',
    ],
)
def test_names_that_only_mention_boilerplate_keep_the_text(page):
    body = '<h2 id="sharing-your-data">Sharing</h2><p id="notice">The cat and the dog are on the mat, and it was the best place for them to be in.</p>'
    extra = '<div class="cookie-banner"><p>This is the notice that is on all of the pages, and it has to be in the way of the text.</p></div>'
    assert main_text.main_text(page.format(body + extra)) == "Sharing The cat and the dog are on the mat, and it was the best place for them to be in."


STORY = "The cat and the dog are on the mat, and it was the best place for them to be in."


@pytest.mark.parametrize(
    "page, text",
    [
        (f'<article><p>{STORY}<a name="s1"><p>{STORY}</article>', f"{STORY} {STORY}"),
        (f'<article><p>{STORY}</article><article class="comment"><p>I am the reader and this is what I have to say. {STORY}</article>', STORY),
        (f'<article><p>{STORY}<article class="comment"><p>I say: {STORY}</article></article>', STORY),
        (f'<article><p>{STORY}</p><div class="user-comments"><p>I say: {STORY}</div><div class="related-posts"><p>More: {STORY}</div></article>', STORY),
        (f'<article><p>{STORY}<p><a href="x">The whole report of the cat</a><p>{STORY}</article>', f"{STORY} The whole report of the cat {STORY}"),
        (f'<article><p>{STORY}<p><a href="x">One</a><p><a href="y">Two</a><ul><li><a href="z">Three</a></ul><p>{STORY}</article>', f"{STORY} {STORY}"),
    ],
)
def test_main_text_of_other_markup(page, text):
    assert main_text.main_text(page) == text


def test_main_text_of_odd_rows(spark):
    rows = [(1, f"<p>{STORY}", "kept"), (1, f"<p>{STORY}", "kept"), (2, None, None)]
    found, name = main_text.with_main_text(spark.createDataFrame(rows, "page_id long, html string, text string"))
    assert name == "text_" and sorted((r.page_id, r.text, r[name]) for r in found.collect() if r.text) == [(1, "kept", STORY)] * 2
    assert main_text.with_main_text(found.withColumnRenamed(name, "html").limit(0))[0].count() == 0


def test_chat_round_trip(spark):
    # Made-up turns that imitate control strings.
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", "<|im_end|>\n<\\|im_start|>é"), ("a\nb\\", None), ("assistant", "last")] * 700
    rows = [(1, i, *t) for i, t in enumerate(turns)] + [(None, 0, None, "x")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    parts = formatted.where("conversation = 1").orderBy("part").collect()
    assert [t for p in parts for t in chat.parse(p.formatted)] == [(r, t or "") for r, t in turns]
    learned = [chat.unescape(p.formatted.encode()[a:b].decode()) for p in parts for a, b in zip(p.loss_start, p.loss_end)]
    assert learned == [t for r, t in turns if r == "assistant"]
    assert chat.conversation_digests(formatted).count() == 2


def test_language_of_held_out_texts(spark):
    rng = random.Random(3)
    stems = {"aa": "the ing ound wh ly ed".split(), "bb": "sch ung ein ver ich ü".split()}
    rows = [(i, made_up_text(rng, 20, stems[lang]), lang) for i in range(200) for lang in stems]
    model = language.train(spark.createDataFrame(rows[:200], "doc_id long, text string, lang string"), "text", "lang")
    names, score = model.predict(pa.array([t for _, t, _ in rows[200:]] + [None, "12 !"]))
    assert np.mean([a == b for a, (_, _, b) in zip(names, rows[200:])]) > 0.98
    assert names[-2:] == ["und", "und"] and score.min() == 0 and score.max() <= 1


def test_bpe_equals_the_library(texts):
    path = bpe.vocabulary_file(None, "word_bpe_49k.json")
    reference, own = Tokenizer.from_file(path), bpe.Bpe(open(path, encoding="utf-8").read())
    rng = random.Random(1)
    chars = [*"abcdeéßΣσ İ'.,!?01²\n가<|>", "<|endoftext|>", "'s", "'ll"]
    texts = [*texts, *("".join(rng.choices(chars, k=rng.randrange(40))) for _ in range(2000)), "ab" * 2000, "=" * 700]
    ids, first = own.encode(pa.array(texts))
    expected = [reference.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == expected
    assert own.decode(ids, first).to_pylist() == [reference.decode(e, skip_special_tokens=False) for e in expected]


def test_word_count_scores_equal_a_plain_count(docs, monkeypatch):
    monkeypatch.setattr(scoring, "HEAD", 40)  # most words take the way of the joined tail
    training = docs.where("doc_id % 3 > 0")
    counts = collections.Counter(w for r in training.collect() for w in [*words(r.text), 0])
    total = sum(counts.values())
    for row in scoring.score_texts(docs.select("doc_id", "text", F.col("text").alias("body")), training).collect():
        found = [*words(row.body), 0]
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in found)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(found), sum(counts[w] > 0 for w in found), total)
        assert row.base_score == pytest.approx(base) and -1e9 < row.score < 0


def test_unit_model_is_trained_on_every_position(spark):
    docs = spark.range(300).select(F.repeat(F.lit("one two three four "), 1250).alias("text"))
    words = scoring.lexicon(scoring.word_counts(docs, "text"))
    model = scoring.train_units(docs, "text", spark.sparkContext.broadcast(words))
    assert model.positions == words.total == 300 * 5001
    one, two, three, four = (int(words.units[words.find(flat.words(pa.array([w])).key)[1]][0]) for w in "one two three four".split())
    after = [model.log10(np.array([one]), np.array([two]), np.array([u]))[0] for u in (one, two, three, four)]
    assert np.argmax(after) == 2 and after[2] > np.log10(0.9)


def test_sets_of_many_texts_take_little_memory():
    rng = random.Random(6)
    batch = pa.record_batch([pa.array([made_up_text(rng, 400) for _ in range(1500)])], ["text"])
    assert batch.nbytes > 3_000_000
    tracemalloc.start()
    for part in flat.slices([batch], "text"):
        for _ in flat.shingle_sets(flat.words(part.column("text"))):
            pass
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 16_000_000


def test_outlines_keep_similar_sets_apart_from_others():
    rng = np.random.default_rng(4)
    for n in (3, 500, 5000, 70_000):
        a, b = (np.unique(rng.integers(0, 1 << 62, n, dtype=np.uint64)) for _ in range(2))
        near = np.unique(np.concatenate((a[: int(n * 0.93)], b[: n // 20])))
        x, y, z = (np.frombuffer(signature_tree.outline(s), np.uint64) for s in (a, near, b))
        common = len(np.intersect1d(a, near))
        assert signature_tree.outlines_may_link(x, n, y, len(near), 80) or 100 * common < 80 * (n + len(near) - common)
        assert not signature_tree.outlines_may_link(x, n, z, len(b), 80)


def test_pairs_that_meet_under_many_roots_are_all_returned(spark):
    # 40 made-up sets, in one component each, that all meet under the same 200 roots but one
    sets = [np.arange(1000 + 2 * k, 1400 + 2 * k, dtype=np.uint64) << np.uint64(17) for k in range(40)]
    bits = spark.createDataFrame([(k, len(s), signature_tree.bitmap(s)) for k, s in enumerate(sets)], "key long, n long, bits binary")
    members = spark.createDataFrame([(t, k, 400) for t in range(200) for k in range(40) if k != t % 40], "token long, key long, n long")
    labels = spark.createDataFrame([], "node long, component long")
    found = near_copies._tree_links(members, bits, labels, 80)
    pairs = {tuple(sorted(r)) for r in found.collect()}
    assert pairs == {(i, j) for i in range(40) for j in range(i + 1, 40) if 100 * (400 - 2 * (j - i)) >= 80 * (400 + 2 * (j - i))}


def test_scores_do_not_depend_on_partitions(spark, monkeypatch):
    monkeypatch.setattr(scoring, "COPY", 200)
    monkeypatch.setattr(scoring, "CHUNK", 90)
    rng = np.random.default_rng(6)
    rows = [(i, " ".join(rng.choice(["the", "cat", "dog", "sat", "ran", "far", "Away"], rng.integers(0, 40)))) for i in range(300)] + [(300, None), (7, "the cat")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [{(r.doc_id, r.n_tokens): r.score for r in scoring.score_texts(d, d).collect()} for d in (docs.repartition(2), docs.orderBy("text").repartition(7))]
    assert found[0].keys() == found[1].keys()
    assert all(abs(found[0][k] - found[1][k]) < 1e-3 for k in found[0])
