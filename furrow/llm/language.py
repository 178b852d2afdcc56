"""Language identification with unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.  The
probability of a word is the sum, over all ways to cut it into pieces, of the product of
their probabilities, which a forward pass computes for many words at once.  A text's
score is that of its words, and the posterior over languages is the result.

Piece probabilities are fitted by expectation maximisation on a sample of labelled texts
of bounded size (:class:`Training`); predictions cover every text as a whole.

Defined results for odd rows: a text without a letter (or null) is ``und`` with score 0;
ties go to the language that comes first in the alphabet; without any labelled text,
everything is ``und``.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.llm import flat
from furrow.llm.bpe import vocabulary_file
from furrow.llm.store import free_name

#: Bytes of the longest piece that is used.
LONGEST = 8
#: Distinct words whose scores a task remembers; beyond it, it starts over.
REMEMBERED = 1_000_000


@dataclass(frozen=True)
class Training:
    """Bounds of the labelled sample: texts for each language, about, and distinct words."""

    texts: int = 400
    words: int = 200_000
    rounds: int = 3


class Pieces:
    """Pieces of the vocabulary by length, as sorted hashes; ids count all of them through."""

    def __init__(self, tokens: list[bytes]):
        self.hashes, self.ids, n = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
        for size in range(1, LONGEST + 1):
            own = sorted({t for t in tokens if len(t) == size} | ({bytes([b]) for b in range(256)} if size == 1 else set()))
            codes = np.frombuffer(b"".join(own), np.uint8).reshape(-1, size)
            hashes = np.zeros(len(own), np.uint64)
            for k in range(size):
                hashes = self.extend(hashes, codes[:, k])
            order = np.argsort(hashes)
            self.hashes.append(hashes[order])
            self.ids.append(n + order)
            n += len(own)
        self.count = n

    @staticmethod
    def extend(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return (hashes + codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)

    def of(self, letters: np.ndarray) -> list[np.ndarray]:
        """For each length, the ids of the pieces at every start of equally long words, or -1."""
        width, out, hashes = letters.shape[1], [], np.zeros(letters.shape, np.uint64)
        for size in range(1, min(LONGEST, width) + 1):
            hashes = self.extend(hashes[:, : width - size + 1], letters[:, size - 1 :])
            place = np.minimum(np.searchsorted(self.hashes[size], hashes), len(self.hashes[size]) - 1)
            out.append(np.where(self.hashes[size][place] == hashes, self.ids[size][place], -1))
        return out


def _by_length(words: list[bytes]):
    """Positions and letters of the words of each length, a space put before each."""
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes):
        for own in np.array_split(np.flatnonzero(sizes == size), 1 + np.count_nonzero(sizes == size) * int(size) // 500_000):
            yield own, np.frombuffer(b"".join(b" " + words[i] for i in own), np.uint8).reshape(len(own), -1)


def _forward(ids: list[np.ndarray], chances: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
    """Log probability of each word under each language, and the sums up to each position.

    ``chances`` is (pieces + 1, languages); its last row is 0, for no piece.  Sums are
    rescaled on the way, so long words don't underflow, unless they are to be kept.
    """
    sums = [np.ones((len(ids[0]), chances.shape[1]))]
    scale = np.zeros_like(sums[0])
    for end in range(1, ids[0].shape[1] + 1):
        total = np.zeros_like(scale)
        for size in range(1, min(len(ids), end) + 1):
            total += sums[-size] * chances[ids[size - 1][:, end - size]]
        sums.append(total)
        if not keep:
            sums = sums[-LONGEST:]
            if end % 8 == 0:
                scale += np.log(total)
                sums = [s / total for s in sums]
    return np.log(sums[-1]) + scale, sums


def fit(words: list[bytes], counts: np.ndarray, pieces: Pieces, rounds: int) -> np.ndarray:
    """Piece probabilities (pieces + 1, languages) from counts (words, languages)."""
    short = [i for i, w in enumerate(words) if len(w) <= 40]  # longer ones say little
    words, counts = [words[i] for i in short], counts[short]
    groups = [(own, pieces.of(letters)) for own, letters in _by_length(words)]
    chances = np.full((pieces.count + 1, counts.shape[1]), 1 / pieces.count)
    for _ in range(rounds):
        chances[-1] = 0
        seen = np.full_like(chances, 0.01)
        for own, ids in groups:
            _, ahead = _forward(ids, chances, keep=True)
            width = ids[0].shape[1]
            behind = [None] * width + [np.ones_like(ahead[0])]
            for start in range(width - 1, -1, -1):
                total = np.zeros_like(ahead[0])
                for size in range(1, min(len(ids), width - start) + 1):
                    piece = ids[size - 1][:, start]
                    path = chances[piece] * behind[start + size]
                    total += path
                    share = ahead[start] * path / ahead[width] * counts[own]
                    for k in range(counts.shape[1]):
                        seen[:, k] += np.bincount(np.where(piece < 0, pieces.count, piece), share[:, k], len(seen))
                behind[start] = total
        chances = seen / seen[:-1].sum(0)
    chances[-1] = 0
    return chances


class Scorer:
    """A fitted model, with the scores of the words that this process has met."""

    def __init__(self, tokens: list[bytes], languages: list[str], chances: np.ndarray):
        self.pieces, self.languages, self.chances = Pieces(tokens), languages, chances
        self.forget()

    def forget(self) -> None:
        self.known, self.scores = np.zeros(0, np.uint64), np.zeros((0, len(self.languages)), np.float32)

    def of_words(self, found: flat.Words) -> np.ndarray:
        place = np.searchsorted(self.known, found.key)
        new = np.ones(len(place), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != found.key[inside]
        keys, at = np.unique(found.key[new], return_index=True)
        if not len(keys):
            return self.scores[place]
        if len(self.known) + len(keys) > REMEMBERED and len(self.known):
            self.forget()
            return self.of_words(found)
        at, data = np.flatnonzero(new)[at], found.data.tobytes()
        scores = np.empty((len(keys), len(self.languages)), np.float32)
        for own, letters in _by_length([data[a:b] for a, b in zip(found.start[at].tolist(), found.end[at].tolist())]):
            scores[own] = _forward(self.pieces.of(letters), self.chances)[0]
        into = np.searchsorted(self.known, keys)
        self.known, self.scores = np.insert(self.known, into, keys), np.insert(self.scores, into, scores, axis=0)
        return self.scores[place + np.searchsorted(keys, found.key)]

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        found = letter_words(column)
        total = np.concatenate((np.zeros((1, len(self.languages))), np.cumsum(self.of_words(found), 0, dtype=np.float64)))
        score = total[found.first[1:]] - total[found.first[:-1]]
        chance = np.exp(score - score.max(1, keepdims=True))
        best = chance.argmax(1)
        empty = np.diff(found.first) == 0
        names = ["und" if e else self.languages[b] for e, b in zip(empty, best)]
        return names, np.where(empty, 0.0, chance.max(1) / chance.sum(1))


def letter_words(column: pa.Array) -> flat.Words:
    """Lower-cased runs of letters."""
    return flat.words(pc.replace_substring_regex(pc.utf8_lower(column), r"[^\pL]+", " "))


def read_ranks(path: str | None) -> list[bytes]:
    """The tokens of a ``.tiktoken`` file: one base64 token and its rank a line."""
    with open(vocabulary_file(path, "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return [base64.b64decode(line.split()[0]) for line in file if line.strip()]


def train(docs: DataFrame, text: str, label: str, vocabulary: str | None = None, bounds: Training = Training()) -> Scorer | None:
    """A model from the labelled rows of ``docs``; None if there are none."""
    rows = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(F.col(label).alias("label"), F.col(text).alias("text"))
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not sizes:
        return None
    share = F.coalesce(*(F.when(F.col("label") == name, F.lit(bounds.texts / n)) for name, n in sizes.items()))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))
    words = sample.select("label", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word <> ''")
    counts = words.groupBy("word", "label").count().orderBy(F.desc("count"), "word", "label").limit(bounds.words).toArrow()
    languages, tokens = sorted(sizes), read_ranks(vocabulary)
    index = {w: i for i, w in enumerate(dict.fromkeys(counts["word"].to_pylist()))}
    table = np.zeros((len(index), len(languages)))
    for word, name, n in zip(*(counts[c].to_pylist() for c in ("word", "label", "count"))):
        table[index[word], languages.index(name)] = n
    return Scorer(tokens, languages, fit([w.encode() for w in index], table, Pieces(tokens), bounds.rounds))


def with_language(docs: DataFrame, model: Scorer | None, text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with a struct column (lang, score), and that column's name."""
    name = free_name(docs, "language")
    kind = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [*docs.columns, name]

    def run(batches):
        model = shared.value
        for batch in flat.slices(batches, text):
            found, score = model.predict(batch.column(text)) if model else (["und"] * batch.num_rows, np.zeros(batch.num_rows))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(score)], ["lang", "score"])], names)

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, kind)])), name


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to one fold of a keyed split; a null key never does."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


def document_languages(spark, data_dir: str) -> DataFrame:
    """The predicted language of every document, from a model of two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    out = held_out(F.col("doc_id"), 3, 1)
    model = train(docs.where(~out), "text", "lang")
    found, name = with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", out.alias("held_out"), F.col(name)["lang"].alias("lang_pred"), F.col(name)["score"].alias("score"))
