"""Phrases whose words occur together far more often than apart, for each language.

Every word of a text is a pointer to the suffix that starts there, cut after five words,
at punctuation or before a rare word.  Suffixes are routed by their leading words: sorted
ranges of them, cut where a sample says that they hold about equally many, go to one task
each.  There, :func:`frequent_phrases` sorts the pointers with a three-way quicksort, word
by word.  The size of an equal partition is the count of its phrase, and partitions that
are too small are given up at once.  Only phrases that lead up to a cut between two ranges
can occur on both sides of it, and their counts are added up at the end.

Words are 64-bit keys of (language, word) until the result names them.

Defined results for odd rows: a null text has no words; null languages are ``und``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm import flat
from furrow.llm.store import key_filter, may_hold, written

#: Words in the longest phrase, occurrences of the rarest one, and phrases listed per language.
LONGEST, LEAST, TOP = 5, 100, 2000
#: Bytes of text whose suffixes are merged before they are sent.
SLICE = 1 << 23
#: Suffixes in one range, the most ranges, and sampled suffixes for each range.
RANGE, MOST_RANGES, SAMPLED = 2_000_000, 10_000, 5000
#: The most words that are sent by rank instead of by key, 8 MB of keys.
FAMILIAR = 1 << 20

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?\n\x0b\x0c\r"]] = True
_IN_WORD = ~_BREAKS
_IN_WORD[[0x20, 0x09]] = False


def words(texts: pa.Array, langs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text bytes, and per word its start, end, key and whether it opens a piece of text."""
    data, offsets = flat.text_buffer(texts)
    inside = _IN_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    begins = inside[cuts[:-1]] if len(cuts) > 1 else np.zeros(0, bool)
    start, end = cuts[:-1][begins], cuts[1:][begins]
    first = np.searchsorted(start, offsets)
    lang_data, lang_at = flat.text_buffer(langs)
    # Mixed once more: the word "en" in the language "es" isn't the word "es" in "en".
    lang_keys = flat.mix(flat.run_keys(flat.byte_codes(lang_data), lang_at[:-1], lang_at[1:]))
    keys = flat.mix(flat.run_keys(flat.byte_codes(data, fold=True), start, end) + np.repeat(lang_keys, np.diff(first)))
    breaks = np.concatenate(([0], np.cumsum(_BREAKS[data])))
    opens = np.ones(len(start), bool)
    opens[1:] = breaks[start[1:]] != breaks[end[:-1]]
    opens[first[:-1][first[:-1] < len(start)]] = True
    return data, start, end, keys, opens


def word_counts(texts: DataFrame) -> DataFrame:
    """Rows (key, lang, word, n) for every word of each language."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, start, end, keys, _ = words(batch.column("text"), batch.column("lang"))
        found, first, n = np.unique(keys, return_index=True, return_counts=True)
        letters, lengths = flat.gather(data, start[first], end[first])
        letters = letters + 32 * ((letters >= 65) & (letters <= 90)).astype(np.uint8)
        at = np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
        named = pa.Array.from_buffers(pa.large_string(), len(found), [None, pa.py_buffer(at.tobytes()), pa.py_buffer(letters.tobytes())])
        offsets = flat.text_buffer(batch.column("text"))[1]
        lang = batch.column("lang").take(pa.array(np.searchsorted(offsets, start[first], "right") - 1))
        return pa.record_batch([pa.array(found.view(np.int64)), lang, named.cast(pa.string()), pa.array(n)], ["key", "lang", "word", "n"])

    counted = flat.map_slices(texts, "text", count, "key long, lang string, word string, n long", SLICE)
    return counted.groupBy("key", "lang", "word").agg(F.sum("n").alias("n"))


def suffixes(keys: np.ndarray, opens: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct words, and a row of :data:`LONGEST` of them for each suffix.

    Words are numbered from 1 in the order of their keys; 0 fills up a suffix that is cut
    at the end of its piece or before a word that isn't common.  One-word suffixes go.
    """
    found, number = np.unique(keys, return_inverse=True)
    number = np.where(may_hold(common, found)[number], number + 1, 0) if len(found) else number
    out = np.zeros((len(keys), LONGEST), np.int32)
    out[:, 0] = number
    goes_on = number > 0
    for d in range(1, min(LONGEST, len(keys))):
        goes_on = goes_on[:-1] & ~opens[d:] & (number[d:] > 0)
        out[: len(keys) - d, d] = np.where(goes_on, number[d:], 0)
    return found, out[out[:, 1] > 0] if len(keys) else out


def _sorted(rows: np.ndarray) -> np.ndarray:
    """The order of rows of small numbers, with as many of them packed in a key as fit."""
    bits = max(1, int(rows.max(initial=0)).bit_length())
    packed = []
    for at in range(0, rows.shape[1], 63 // bits):
        key = np.zeros(len(rows), np.int64)
        for column in rows.T[at : at + 63 // bits]:
            key = key << bits | column
        packed.append(key)
    return np.lexsort(packed[::-1])


def blocks(keys: np.ndarray, opens: np.ndarray, common: np.ndarray, cuts: np.ndarray):
    """Suffixes merged and cut into ranges: (range, words, rows of word numbers, counts).

    ``cuts`` holds a row of word keys for each boundary.  The boundaries are sorted
    together with the suffixes; a word between two known ones gets an odd number.
    """
    found, rows = suffixes(keys, opens, common)
    at = np.searchsorted(found, cuts)
    exact = found[np.minimum(at, len(found) - 1)] == cuts if len(found) else np.zeros(cuts.shape, bool)
    marks = np.where(cuts == 0, 0, 2 * at + 1 + exact).astype(np.int32)
    order = _sorted(np.concatenate((marks, 2 * rows)))
    suffix = order >= len(marks)
    in_range, rows = np.cumsum(~suffix)[suffix], rows[order[suffix] - len(marks)]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]).any(1) | (in_range[1:] != in_range[:-1])
    first = np.flatnonzero(new)
    counts, rows, in_range = np.diff(np.append(first, len(rows))), rows[first], in_range[first]
    edges = np.flatnonzero(np.diff(in_range, prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:]):
        used, numbers = np.unique(np.append(rows[a:b], 0), return_inverse=True)
        yield int(in_range[a]), found[used[1:] - 1], numbers[:-1].reshape(b - a, LONGEST), counts[a:b]


def frequent_phrases(rows: np.ndarray, counts: np.ndarray, least: int):
    """Yields (first words of a row, count) for every phrase of two words and more.

    A three-way quicksort of pointers to ``rows``, for all open partitions at once.  Each
    step compares one word with the partition's pivot; the equal part goes on with the
    next word.  A partition that counts less than ``least`` is given up.
    """
    pointers, lengths, depth = np.arange(len(rows)), np.array([len(rows)]), np.zeros(1, np.int64)
    while len(pointers):
        part = np.repeat(np.arange(len(lengths)), lengths)
        start = np.cumsum(lengths) - lengths
        pivot = rows[pointers[start + lengths // 2], depth]
        word = rows[pointers, depth[part]]
        side = 1 + (word > pivot[part]).astype(np.int64) - (word < pivot[part])
        slot = side * len(lengths) + part
        weight = np.bincount(slot, counts[pointers], 3 * len(lengths))
        pointers = np.concatenate([pointers[side == s] for s in range(3)])
        equal = np.arange(3 * len(lengths)) // len(lengths) == 1
        lengths = np.bincount(slot, minlength=3 * len(lengths))
        depth = np.tile(depth, 3) + equal
        start = np.cumsum(lengths) - lengths
        keep = (weight >= least) & ~(equal & (np.tile(pivot, 3) == 0))
        for i in np.flatnonzero(keep & equal & (depth > 1)):
            yield rows[pointers[start[i]], : depth[i]], int(weight[i])
        keep &= depth < rows.shape[1]
        pointers, lengths, depth = pointers[np.repeat(keep, lengths)], lengths[keep], depth[keep]


def _phrases_of_range(found: np.ndarray, rows: np.ndarray, counts: np.ndarray, cuts: np.ndarray, least: int):
    """(word keys, count) of the frequent phrases of a range and of all that lead up to its
    cuts; word number ``i`` in ``rows`` has the key ``found[i - 1]``."""
    shared = {tuple(cut[:d].tolist()) for cut in cuts for d in range(2, LONGEST + 1) if cut[d - 1]}
    for numbers, n in frequent_phrases(rows, counts, least):
        phrase = tuple(found[numbers - 1].tolist())
        if phrase not in shared:
            yield phrase, n
    number = {key: np.flatnonzero(found == np.uint64(key)) + 1 for phrase in shared for key in phrase}
    for phrase in shared:
        if all(len(number[key]) for key in phrase):
            n = int(counts[(rows[:, : len(phrase)] == np.concatenate([number[key] for key in phrase])).all(1)].sum())
            if n:
                yield phrase, n


def _packed(numbers: np.ndarray) -> bytes:
    """Small numbers as compressed planes of their four bytes."""
    return pa.compress(numbers.astype("<u4").reshape(-1, 1).view(np.uint8).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * n, "zstd"), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def _range_cuts(texts: DataFrame, common: np.ndarray, total: int) -> np.ndarray:
    """Word keys of the suffixes between ranges, from a sample of the texts; the sample
    decides only how evenly the ranges are filled."""
    ranges = min(MOST_RANGES, 1 + total // RANGE)
    none = np.zeros((0, LONGEST), np.uint64)
    if ranges == 1:
        return none

    def sampled(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, _, _, keys, opens = words(batch.column("text"), batch.column("lang"))
        found, rows = suffixes(keys, opens, common)
        picked = np.append(np.uint64(0), found)[rows[::50]].view(np.int64)
        return pa.record_batch(list(map(pa.array, picked.T.copy())), [f"w{d}" for d in range(LONGEST)])

    fraction = min(1.0, SAMPLED * ranges / total)
    drawn = flat.map_slices(texts.sample(fraction, seed=7), "text", sampled, ", ".join(f"w{d} long" for d in range(LONGEST)), SLICE).toArrow()
    if not drawn.num_rows:
        return none
    rows = np.stack([c.to_numpy() for c in drawn.columns], 1).view(np.uint64)
    rows = rows[np.lexsort(rows.T[::-1])]
    return np.unique(rows[np.arange(1, ranges) * len(rows) // ranges], axis=0)


def phrase_counts(texts: DataFrame, common: np.ndarray, familiar: np.ndarray, total: int, least: int) -> DataFrame:
    """Rows (words, n): every phrase of two words and more that occurs often enough.

    Tasks know the keys of the most frequent words, ``familiar``, and send their ranks;
    other words are sent with their keys.
    """
    cuts = _range_cuts(texts, common, total)
    names = ["range", "size", "words", "rows", "counts"]
    sorted_keys, rank = np.sort(familiar), np.argsort(familiar)

    def send(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, _, _, keys, opens = words(batch.column("text"), batch.column("lang"))
        out = []
        for r, used, rows, counts in blocks(keys, opens, common, cuts):
            at = np.minimum(np.searchsorted(sorted_keys, used), len(familiar) - 1)
            other = sorted_keys[at] != used
            number = np.where(other, len(familiar) + np.cumsum(other), rank[at] + 1)
            out.append((r, len(counts), used[other].tobytes(), _packed(np.append(0, number)[rows.T]), _packed(counts)))
        return pa.record_batch([pa.array([o[i] for o in out], t) for i, t in enumerate((pa.int64(), pa.int64(), *3 * [pa.binary()]))], names)

    def count(batches):
        for batch in flat.whole_groups(batches, 1):
            starts = flat.group_starts(batch, 1)
            for a, b in zip(starts, np.append(starts[1:], batch.num_rows)):
                here = batch.slice(a, b - a).to_pylist()
                others = [np.frombuffer(x["words"], np.uint64) for x in here]
                found = np.unique(np.concatenate(others))
                rows = np.empty((sum(x["size"] for x in here), LONGEST), np.int32)
                at = 0
                for x, other in zip(here, others):
                    numbers = _unpacked(x["rows"], LONGEST * x["size"]).reshape(LONGEST, -1).T
                    if len(other):
                        known = np.searchsorted(found, other) + len(familiar) + 1
                        numbers = np.where(numbers > len(familiar), known[np.maximum(numbers - len(familiar) - 1, 0)], numbers)
                    rows[at : at + x["size"]] = numbers
                    at += x["size"]
                counts, r = np.concatenate([_unpacked(x["counts"], x["size"]) for x in here]), here[0]["range"]
                phrases = list(_phrases_of_range(np.concatenate((familiar, found)), rows, counts, cuts[max(0, r - 1) : r + 1], least))
                keys = [np.array(p, np.uint64).view(np.int64) for p, _ in phrases]
                yield pa.record_batch([pa.array(keys, pa.list_(pa.int64())), pa.array([n for _, n in phrases], pa.int64())], ["words", "n"])

    sent = flat.map_slices(texts, "text", send, "range long, size long, words binary, rows binary, counts binary", SLICE)
    counted = sent.repartition(len(cuts) + 1, "range").sortWithinPartitions("range").mapInArrow(count, "words array<long>, n long")
    return counted.groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, top: int = TOP) -> DataFrame:
    """Rows (lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language
    among those that occur ``least`` times.

    A phrase of count ``a`` is cut in two where its parts, of counts ``l`` and ``r``, are the
    least surprising together: ``score`` is ``1000 * a * n / (l * r)``, rounded down, for
    ``n`` words in all.  A phrase that only ever occurs within a longer one is left out.
    """
    texts = docs.select(F.coalesce(text, F.lit("")).alias("text"), F.coalesce(lang, F.lit("und")).alias("lang"))
    counted = written(word_counts(texts), "words")
    known = counted.where(F.col("n") >= least)
    total = known.agg(F.sum("n")).first()[0] or 0
    familiar = known.orderBy(F.desc("n"), "key").limit(FAMILIAR).select("key").toArrow()["key"].to_numpy().view(np.uint64)
    phrases = phrase_counts(texts, key_filter(known, F.col("key")), familiar, total, least)
    phrases = written(phrases.unionByName(known.select(F.array("key").alias("words"), "n")), "phrases")

    longer = phrases.where("size(words) > 2").select(F.explode(F.expr("array(slice(words, 1, size(words) - 1), slice(words, 2, size(words) - 1))")).alias("words"), "n")
    longer = longer.groupBy("words").agg(F.max("n").alias("within"))
    own = phrases.where("size(words) > 1").join(longer, "words", "left").where("within is null or within < n").select("words", F.col("n").alias("a"))
    cut = own.select("words", "a", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cut = cut.withColumns({"left": F.expr("slice(words, 1, k)"), "rest": F.expr("slice(words, k + 1, size(words))")})
    cut = cut.join(phrases.select(F.col("words").alias("left"), F.col("n").alias("l")), "left").join(phrases.select(F.col("words").alias("rest"), F.col("n").alias("r")), "rest")
    sizes = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    cut = cut.join(known.join(sizes, "lang").select("key", "lang", "total"), F.col("words")[0] == F.col("key"))
    whole = "cast({} as decimal(18,0))".format
    score = F.expr(f"({whole('1000 * a')} * {whole('total')}) div ({whole('l')} * {whole('r')})")
    scored = cut.groupBy("lang", "total", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("c"))
    scored = scored.select("lang", "words", "a", "c.l", "c.r", F.col("total").alias("n"), "c.score")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    leading = scored.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top).drop("rank")
    spelled = leading.select("*", F.posexplode("words").alias("i", "key")).join(known.select("key", "word"), "key")
    values = ["lang", "words", "a", "l", "r", "n", "score"]
    spelled = spelled.groupBy(*values).agg(F.array_sort(F.collect_list(F.struct("i", "word"))).alias("parts"))
    spelled = spelled.withColumn("phrase", F.array_join(F.col("parts.word"), " "))
    ranked = spelled.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase"))).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
