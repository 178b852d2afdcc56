"""Language-model scores of texts: a log-bilinear model over word units, and word counts.

The probability of a word is that of its unit after the two units before it, times that
of the word within its unit.  Frequent words are units of their own; other words share a
unit with those of the same ending, and a unit has one more event for all words that
training didn't have.

* Counts of all words in all training texts are one grouped sum in Spark.  The frequent
  head of that table is broadcast; the long tail is joined.
* The unit model is log-bilinear: embeddings of the two context units add up to a
  prediction that is multiplied with the embedding of every unit.  Every position of every
  training text trains it, with noise-contrastive estimation in numpy.  Texts are dealt to
  copies of the model by a hash of their rows, and the copies are averaged after each round,
  so scores don't depend on how the table is partitioned.  The model is normalised over all
  units when it scores.

Tokens are words with ``A-Z`` lower-cased, and one end for each text.  Defined results for
odd rows: a null or empty text is its end alone; repeated rows are each scored; without
any training text, scores rest on the smoothing alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm import flat
from furrow.llm.language import held_out
from furrow.llm.store import written

#: Units: the end of a text, frequent words, and word endings.
FREQUENT, ENDINGS = 256, 256
UNITS = FREQUENT + ENDINGS
#: Words in the broadcast head of the count table.
HEAD = 500_000
#: Numbers in the embedding of a unit.
SIZE = 24
#: Training tokens for each copy of the unit model, and tokens that it shuffles at a time.
COPY, CHUNK = 1_000_000, 150_000
#: Copies that are added up at a time; at most as many sums are collected.
SUMS = 16
#: The key of the end of a text.
END = 0


def endings(found: flat.Words) -> np.ndarray:
    """The unit of each word's last three bytes."""
    code = np.zeros(len(found.end), np.uint64)
    for back in (1, 2, 3):
        byte = found.data[np.maximum(found.end - back, 0)] if len(found.data) else found.data
        byte = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
        code = code * np.uint64(257) + np.where(found.end - back >= found.start, byte, 0).astype(np.uint64)
    return (FREQUENT + flat.mix(code) % np.uint64(ENDINGS)).astype(np.int64)


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """Rows (key, unit, n) of every distinct token of ``docs``."""

    def run(batches):
        for batch in flat.slices(batches, text, 16 * flat.PIECE):
            found = flat.words(batch.column(text))
            keys, at, n = np.unique(found.key, return_index=True, return_counts=True)
            keys, unit, n = np.append(keys, np.uint64(END)).view(np.int64), np.append(endings(found)[at], 0), np.append(n, batch.num_rows)
            yield pa.record_batch([pa.array(keys), pa.array(unit), pa.array(n)], ["key", "unit", "n"])

    return docs.select(text).mapInArrow(run, "key long, unit long, n long").groupBy("key").agg(F.min("unit").alias("unit"), F.sum("n").alias("n"))


@dataclass
class Lexicon:
    """The head of the count table in key order, and how units divide among their words."""

    keys: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    total: int
    distinct: int
    #: Per unit, log10 of the share of one occurrence of a known word, and of all unknown words.
    known: np.ndarray
    unknown: np.ndarray
    #: Per unit, its share of all training tokens, smoothed.
    share: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        return (self.keys[place] == keys if len(self.keys) else np.zeros(len(keys), bool)), place


def lexicon(counts: DataFrame) -> Lexicon:
    head = counts.orderBy(F.desc("n"), "key").limit(HEAD).toArrow()
    keys, unit, n = (head[c].to_numpy() for c in ("key", "unit", "n"))
    keys = keys.view(np.uint64) if len(keys) else np.zeros(0, np.uint64)
    sums = counts.groupBy("unit").agg(F.sum("n").alias("n"), F.count_if(F.col("n") == 1).alias("once"), F.count("*").alias("words")).toArrow()
    total, once, words = np.zeros(UNITS), np.zeros(UNITS), np.zeros(UNITS, np.int64)
    for column, into in (("n", total), ("once", once), ("words", words)):
        into[sums["unit"].to_numpy()] = sums[column].to_numpy()
    unit = unit.copy()
    own = np.flatnonzero(keys != END)[: FREQUENT - 1]
    whole, distinct = int(total.sum()), int(words.sum())
    np.subtract.at(total, unit[own], n[own])
    unit[own] = 1 + np.arange(len(own))
    total[unit[own]], once[unit[own]] = n[own], 0
    new = (once + 0.5) / (total + 1)  # the share of words seen once foretells that of new ones
    new[:FREQUENT] = 0
    with np.errstate(divide="ignore"):
        known, unknown = np.log10((1 - new) / np.maximum(total, 1)), np.log10(new)
    order = np.argsort(keys)
    return Lexicon(keys[order], n[order], unit[order], whole, distinct, known, unknown, (total + 0.5) / (total + 0.5).sum())


def _tokens(found: flat.Words, words: Lexicon) -> tuple[np.ndarray, ...]:
    """Units of all tokens with their two context units, the words' places among them,
    and which words the lexicon has, and where."""
    held, place = words.find(found.key)
    unit = np.where(held, words.units[place] if len(words.units) else 0, endings(found))
    rows = len(found.first) - 1
    tokens = np.zeros(len(unit) + rows, np.int64)
    at = np.arange(len(unit)) + found.row()
    tokens[at] = unit
    before, second = np.zeros((2, len(tokens)), np.int64)
    before[1:], second[2:] = tokens[:-1], tokens[:-2]
    second[(found.first + np.arange(rows + 1))[:-1]] = 0
    return tokens, before, second, at, held, place


@dataclass
class LogBilinear:
    """Unit probabilities: softmax over units of (second[a] + last[b]) . out + bias."""

    second: np.ndarray
    last: np.ndarray
    out: np.ndarray
    bias: np.ndarray
    #: Positions of the training texts in a round.
    positions: int = 0

    @classmethod
    def of(cls, values: np.ndarray) -> LogBilinear:
        """The model whose parameters are views of one flat array."""
        *embeddings, bias = np.split(values, [UNITS * SIZE * k for k in (1, 2, 3)])
        return cls(*(x.reshape(UNITS, SIZE) for x in embeddings), bias)

    def normalise(self) -> None:
        """Store, for every context, the log of the sum over all units."""
        self.log_sum = np.empty((UNITS, UNITS), np.float32)
        for a in range(UNITS):
            score = (self.second[a] + self.last) @ self.out.T + self.bias
            top = score.max(1)
            self.log_sum[a] = top + np.log(np.exp(score - top[:, None]).sum(1))

    def log10(self, second: np.ndarray, last: np.ndarray, unit: np.ndarray) -> np.ndarray:
        score = np.einsum("ij,ij->i", self.second[second] + self.last[last], self.out[unit]) + self.bias[unit]
        return (score - self.log_sum[second, last]) / np.log(10)


def _sums(units: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sum of the rows of ``values`` that belong to each unit."""
    places = units[:, None] * SIZE + np.arange(SIZE)
    return np.bincount(places.ravel(), values.ravel(), UNITS * SIZE)


def learn(state: np.ndarray, windows: np.ndarray, share: np.ndarray, rng: np.random.Generator, noise: int = 64, batch: int = 2048, rate: float = 0.15) -> None:
    """Train ``state``, the parameters and their AdaGrad sums, on rows (second last, last, next) of units.

    Noise-contrastive estimation: tell each next unit from draws of the unigram
    distribution, a set of which every batch shares.
    """
    values, squares = state
    model = LogBilinear.of(values)
    log_noise = np.log(noise * share).astype(np.float32)
    for rows in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // batch)):
        a, b, c = windows[rows].T
        fake = rng.choice(UNITS, noise, p=share)
        context, out, drawn = model.second[a] + model.last[b], model.out[c], model.out[fake]
        real_score = np.einsum("ij,ij->i", context, out) + model.bias[c] - log_noise[c]
        fake_score = context @ drawn.T + (model.bias[fake] - log_noise[fake])
        up, down = 1 / (1 + np.exp(real_score)), -1 / (1 + np.exp(-fake_score))
        to_context = up[:, None] * out + down @ drawn
        to_out = _sums(c, up[:, None] * context) + _sums(fake, down.T @ context)
        to_bias = np.bincount(c, up, UNITS) + np.bincount(fake, down.sum(0), UNITS)
        step = np.concatenate((_sums(a, to_context), _sums(b, to_context), to_out, to_bias)).astype(np.float32)
        step *= 32 / max(len(rows), batch)
        squares += step * step
        values += rate * step / np.sqrt(squares)


def dealt_units(docs: DataFrame, text: str, words, copies: int) -> DataFrame:
    """Rows (part, place, units): the 16-bit units of each text, and the copy they train.

    Rows that are equal in all columns go to the same copy, others are spread evenly.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = flat.words(batch.column("text"))
        tokens = _tokens(found, words.value)[0].astype(np.uint16)
        bounds = 2 * (found.first + np.arange(len(found.first)))
        units = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(tokens)])
        return pa.record_batch([batch.column("part"), batch.column("place"), units], ["part", "place", "units"])

    hashed = [f"`{f.name}`" for f in docs.schema if "map<" not in f.dataType.simpleString()]
    rows = docs.select(F.xxhash64(*hashed).alias("place"), F.col(text).alias("text"))
    rows = rows.withColumn("part", F.pmod("place", F.lit(copies)))
    return written(flat.map_slices(rows, "text", run, "part long, place long, units binary"), "training-units")


def _chunks(batches):
    """The units of each part, in pieces that don't depend on the batches they came in."""
    part, waiting = None, np.zeros(0, np.uint16)
    for batch in batches:
        if not batch.num_rows:
            continue
        starts = np.append(flat.group_starts(batch, 1), batch.num_rows).tolist()
        for a, b in zip(starts, starts[1:]):
            if (own := batch.column("part")[a].as_py()) != part:
                if len(waiting):
                    yield part, waiting
                part, waiting = own, waiting[:0]
            waiting = np.append(waiting, flat.text_buffer(batch.column("units").slice(a, b - a))[0].view(np.uint16))
            while len(waiting) >= CHUNK:
                yield part, waiting[:CHUNK]
                waiting = waiting[CHUNK:]
    if len(waiting):
        yield part, waiting


def _windows(tokens: np.ndarray) -> np.ndarray:
    """Rows (second last, last, next) of units; a text starts after the end of the one before."""
    out = np.zeros((len(tokens), 3), np.int64)
    out[:, 2], out[1:, 1], out[2:, 0] = tokens, tokens[:-1], tokens[:-2]
    out[out[:, 1] == 0, 0] = 0
    return out


def _state_row(part: int, n: int, total: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array([part]), pa.array([n]), pa.array([total.tobytes()])], ["part", "n", "state"])


def _add_up(batches):
    """The sums of every ``SUMS`` parts in a row; rows come in the order of their parts."""
    group, n, total = None, 0, 0
    for batch in batches:
        for part, k, own in zip(batch.column("part").to_pylist(), batch.column("n").to_pylist(), batch.column("state")):
            if part // SUMS != group:
                if group is not None:
                    yield _state_row(group, n, total)
                group, n, total = part // SUMS, 0, 0
            n, total = n + k, total + np.frombuffer(own.as_buffer(), np.float64)
    if group is not None:
        yield _state_row(group, n, total)


def train_units(docs: DataFrame, text: str, words, rounds: int = 2) -> LogBilinear:
    """The unit model of all positions of ``docs``; ``words`` is their broadcast lexicon.

    In each round every copy is trained on its texts in a fixed order.  The next round
    starts from the mean of the copies, weighted by their positions.
    """
    start = np.random.default_rng(7).normal(0, 0.1, 3 * UNITS * SIZE)
    state = np.stack((np.append(start, np.log(words.value.share)), np.full(len(start) + UNITS, 1e-3))).astype(np.float32)
    schema = "part long, n long, state binary"
    copies = max(1, -(-words.value.total // COPY))
    units = dealt_units(docs, text, words, copies)
    positions = 0
    for k in range(rounds):
        begin = docs.sparkSession.sparkContext.broadcast(state)

        def run(batches, begin=begin, k=k):
            part, n, own = None, 0, None
            for at, tokens in _chunks(batches):
                if at != part:
                    if part is not None:
                        yield _state_row(part, n, own.ravel() * np.float64(n))
                    part, n, own, rng = at, 0, begin.value.copy(), np.random.default_rng([at, k])
                learn(own, _windows(tokens), words.value.share, rng)
                n += len(tokens)
            if part is not None:
                yield _state_row(part, n, own.ravel() * np.float64(n))

        sums, left = units.repartition("part").sortWithinPartitions("part", "place", "units").mapInArrow(run, schema), copies
        while left > SUMS:
            left = -(-left // SUMS)
            sums = sums.repartition(left, F.expr(f"part div {SUMS}")).sortWithinPartitions("part").mapInArrow(_add_up, schema)
        for total in _add_up(sums.toArrow().sort_by("part").to_batches()):
            positions = total.column("n")[0].as_py()
            state = (np.frombuffer(total.column("state")[0].as_buffer(), np.float64) / positions).reshape(state.shape).astype(np.float32)
    model = LogBilinear.of(state[0])
    model.positions = positions
    model.normalise()
    return model


def score_texts(docs: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, with n_tokens, n_known, train_tokens, base_score and score.

    ``base_score`` is the log10 probability under add-one smoothed word counts, ``score``
    that of the model.
    """
    context = docs.sparkSession.sparkContext
    counts = written(word_counts(training, text), "word-counts")
    words = lexicon(counts)
    shared = context.broadcast(words)
    units = context.broadcast(train_units(training, text, shared))
    carried = [c for c in docs.columns if c != text]
    measures = "n_tokens long, n_known long, base double, model double, rare array<struct<key:bigint,unknown:double>>"

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, words = flat.words(batch.column(text)), shared.value
        tokens, before, second, at, held, place = _tokens(found, words)
        n = np.zeros(len(tokens))
        n[at] = np.where(held, words.counts[place] if len(words.counts) else 0, 0)
        ends = np.ones(len(tokens), bool)
        ends[at] = False
        has_end, end_place = words.find(np.array([END], np.uint64))
        n[ends] = words.counts[end_place[0]] if has_end[0] else 0
        log = units.value.log10(second, before, tokens) + np.where(ends, 0, words.known[tokens] + np.log10(np.maximum(n, 1)))
        bounds = found.first + np.arange(len(found.first))
        total = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[bounds])
        rare = ~held
        spans = np.concatenate(([0], np.cumsum(rare)))[found.first].astype(np.int32)
        gap = (words.unknown - words.known)[tokens[at][rare]]
        later = pa.StructArray.from_arrays([pa.array(found.key[rare].view(np.int64)), pa.array(gap)], ["key", "unknown"])
        new = [pa.array(np.diff(bounds)), pa.array(total(n > 0).astype(np.int64)), pa.array(total(np.log10(n + 1))), pa.array(total(log)), pa.ListArray.from_arrays(spans, later)]
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), *new], [*(f"c{i}" for i in range(len(carried))), "n_tokens", "n_known", "base", "model", "rare"])

    kinds = "".join(f"c{i} {docs.schema[c].dataType.simpleString()}, " for i, c in enumerate(carried))
    first = written(flat.map_slices(docs, text, run, kinds + measures).withColumn("row", F.monotonically_increasing_id()), "head-scores")
    tail = first.select("row", F.inline("rare")).join(counts.select("key", "n"), "key", "left")
    tail = tail.groupBy("row").agg(F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("more_base"), F.sum(F.coalesce(F.log10("n"), "unknown")).alias("more_model"))
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    whole = first.join(tail, "row", "left")
    return whole.select(
        *(F.col(f"c{i}").alias(c) for i, c in enumerate(carried)),
        "n_tokens",
        plus("n_known", "more_known").alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"),
        (plus("base", "more_base") - F.col("n_tokens") * float(np.log10(words.total + words.distinct + 1))).alias("base_score"),
        plus("model", "more_model").alias("score"),
    )


def document_scores(spark, data_dir: str) -> DataFrame:
    """Scores of every document, from a model of six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    out = held_out(F.col("doc_id"), 7, 2)
    return score_texts(docs.withColumn("held_out", out), docs.where(~out))
