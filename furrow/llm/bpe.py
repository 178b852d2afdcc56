"""Byte-pair encoding and decoding of whole texts in batched numpy merge rounds.

The symbols of many words lie in one flat array.  A round looks every adjacent pair up
by binary search over the sorted pair keys, finds each word's lowest-ranked pair and
merges all its occurrences, so thousands of words advance at once.  Words recur, so a
task keeps the ids of those it has met, and a text is assembled from them by one gather.

Vocabularies are files of the ``tokenizers`` library with a BPE model over bytes, an
end-of-word suffix and lower-cased words.  Results equal that library's ``encode(text,
add_special_tokens=False)`` and ``decode(ids, skip_special_tokens=False)``.

Defined results for odd rows: a null text is encoded like an empty one, as no ids; the
names of special tokens inside a text become their ids, as in that library.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.llm import flat
from furrow.llm.store import free_name

#: Distinct words that a task remembers; beyond it, it starts over.
REMEMBERED = 1_000_000
#: A word with more symbols is merged on its own, in time that grows with its length only.
LONG = 256
_NO_RANK = np.int64(1) << 40


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    names = dict(zip(shown, map(chr, shown))) | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [names[b] for b in range(256)]


class KnownWords:
    """Ids of the words that this process has met, in the order of their keys."""

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.keys, self.spans, self.ids = np.zeros(0, np.uint64), np.zeros((0, 2), np.int64), np.zeros(0, np.uint32)

    def _places(self, wanted: np.ndarray) -> np.ndarray:
        """``np.searchsorted`` of hashes, which spread evenly: from where a key's first bits begin."""
        bits = max(1, len(self.keys).bit_length())
        at = np.searchsorted(self.keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))[wanted >> np.uint64(64 - bits)]
        keys = np.append(self.keys, ~np.uint64(0))
        behind = np.flatnonzero(keys[at] < wanted)
        while len(behind):
            at[behind] += 1
            behind = behind[keys[at[behind]] < wanted[behind]]
        return at

    def ids_of(self, found: flat.Words, encode) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and where those of each row begin.

        ``encode`` maps a list of new words to their ids and where each word's begin.
        """
        place = self._places(found.key)
        new = np.ones(len(place), bool)
        inside = place < len(self.keys)
        new[inside] = self.keys[place[inside]] != found.key[inside]
        keys, at = np.unique(found.key[new], return_index=True)
        if len(self.keys) + len(keys) > REMEMBERED and len(self.keys):
            self.forget()
            return self.ids_of(found, encode)
        if len(keys):
            at, data = np.flatnonzero(new)[at], found.data.tobytes()
            ids, bounds = encode([data[a:b].decode() for a, b in zip(found.start[at].tolist(), found.end[at].tolist())])
            bounds, into = bounds + len(self.ids), np.searchsorted(self.keys, keys)
            self.keys = np.insert(self.keys, into, keys)
            self.spans = np.insert(self.spans, into, np.stack((bounds[:-1], bounds[1:]), 1), axis=0)
            self.ids = np.concatenate((self.ids, ids))
            place = place + np.searchsorted(keys, found.key)
        ids, lengths = flat.gather(self.ids, *self.spans[place].T)
        return ids, np.concatenate(([0], np.cumsum(lengths)))[found.first]


class Bpe:
    """A vocabulary as arrays, and the words that this process has encoded with it."""

    def __init__(self, spec: str):
        config = json.loads(spec)
        model, suffix = config["model"], config["model"]["end_of_word_suffix"]
        kinds = [n["type"] for n in config["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or not suffix or kinds != ["NFC", "Replace", "Lowercase"] or config["decoder"]:
            raise ValueError("only BPE vocabularies of lower-cased words with an end-of-word suffix are supported")
        vocab, alphabet = model["vocab"], byte_alphabet()
        self.pattern = regex.compile(config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + r"|\n")
        self.inner = np.array([vocab[c] for c in alphabet])
        self.final = np.array([vocab[c + suffix] for c in alphabet])
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges])
        self.rank = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.rank]
        self.merged = np.array([vocab[a + b] for a, b in merges])[self.rank]
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        tokens = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in (vocab | self.special).items():
            tokens[i] = token.encode() + b" "
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_at = np.concatenate(([0], np.cumsum([len(t) for t in tokens])))
        self.known = KnownWords()

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair (or _NO_RANK) and its place among the sorted pairs."""
        pair = left << 32 | right
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[place] == pair, self.rank[place], _NO_RANK), place

    def merge(self, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the words ``symbols[first[i]:first[i + 1]]``, none empty; the same two arrays."""
        sizes = np.diff(first)
        word = np.repeat(np.arange(len(sizes)), sizes)
        done = []
        for w in np.flatnonzero(sizes > LONG):
            ids = self._merge_long(symbols[first[w] : first[w + 1]])
            done.append((np.full(len(ids), w), ids))
        short = sizes[word] <= LONG
        symbols, word = symbols[short], word[short]
        while len(symbols):
            rank, place = np.full(len(symbols), _NO_RANK), np.zeros(len(symbols), np.int64)
            rank[:-1], place[:-1] = self._ranks(symbols[:-1], symbols[1:])
            rank[:-1][word[:-1] != word[1:]] = _NO_RANK
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            over = lowest == _NO_RANK
            done.append((word[over], symbols[over]))
            hits = np.flatnonzero((rank == lowest) & ~over)
            # In a run like "aaa" hits overlap: every other one counts, from the left.
            begins = np.concatenate(([True], hits[1:] != hits[:-1] + 1))[: len(hits)]
            hits = hits[(np.arange(len(hits)) - np.maximum.accumulate(np.where(begins, np.arange(len(hits)), 0))) % 2 == 0]
            symbols[hits] = self.merged[place[hits]]
            keep = ~over
            keep[hits + 1] = False
            symbols, word = symbols[keep], word[keep]
        words, ids = (np.concatenate([d[k] for d in done]) if done else np.zeros(0, np.int64) for k in (0, 1))
        order = np.argsort(words, kind="stable")
        return ids[order], np.concatenate(([0], np.cumsum(np.bincount(words, minlength=len(sizes)))))

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """One long word: a queue of its pairs by rank and position over linked symbols."""
        ids, n = symbols.tolist(), len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank, place = self._ranks(symbols[:-1], symbols[1:])
        queue = [(int(r), i, ids[i], ids[i + 1], int(self.merged[p])) for i, (r, p) in enumerate(zip(rank, place)) if r < _NO_RANK]
        heapq.heapify(queue)
        while queue:
            _, i, left, right, merged = heapq.heappop(queue)
            j = after[i] if ids[i] == left else n
            if j >= n or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = merged, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    (r,), (p,) = self._ranks(np.array([ids[a]]), np.array([ids[b]]))
                    if r < _NO_RANK:
                        heapq.heappush(queue, (int(r), a, ids[a], ids[b], int(self.merged[p])))
        return np.array([x for x in ids if x >= 0])

    def _pieces(self, text: str) -> list[str]:
        # One character at a time, a capital sigma becomes a plain small one.
        return self.pattern.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def _encode_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words without white space, and where each word's ids begin."""
        index: dict[str, int] = {}
        stream: list[int] = []  # pieces by index, -1 after each word, -2 and below for special tokens
        special: list[int] = []
        if self.special_pattern is None or not self.special_pattern.search("\n".join(texts)):
            for piece in self._pieces("\n".join(texts) + "\n"):
                stream.append(-1 if piece == "\n" else index.setdefault(piece, len(index)))
        else:
            for word in texts:
                for part in self.special_pattern.split(word):
                    if part in self.special:
                        stream.append(-2 - len(special))
                        special.append(self.special[part])
                    else:
                        stream += [index.setdefault(p, len(index)) for p in self._pieces(part)]
                stream.append(-1)
        raw = [p.encode() for p in index]
        data = np.frombuffer(b"".join(raw), np.uint8)
        first = np.concatenate(([0], np.cumsum([len(r) for r in raw], dtype=np.int64)))
        symbols = self.inner[data]
        symbols[first[1:] - 1] = self.final[data[first[1:] - 1]]
        ids, at = self.merge(symbols, first)
        ids, at = np.concatenate((ids, special)).astype(np.uint32), np.concatenate((at, at[-1] + 1 + np.arange(len(special))))
        flow = np.array(stream)
        ends = np.flatnonzero(flow == -1)
        piece = np.where(flow < -1, len(index) - 2 - flow, flow)[flow != -1]
        out, lengths = flat.gather(ids, at[piece], at[piece + 1])
        total = np.concatenate(([0], np.cumsum(lengths)))
        return out, total[np.concatenate(([0], ends - np.arange(len(ends))))]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids begin."""
        found = flat.words(column, fold=False)
        return self.known.ids_of(found, self._encode_words)

    def decode(self, ids: np.ndarray, first: np.ndarray) -> pa.Array:
        """The texts of ids laid out like the result of :meth:`encode`."""
        data, lengths = flat.gather(self.token_bytes, self.token_at[ids], self.token_at[ids.astype(np.int64) + 1])
        ends = np.concatenate(([0], np.cumsum(lengths)))[first]
        raw = data.tobytes()
        return pa.array([raw[a : max(a, b - 1)].decode() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.string())


def packed(ids: np.ndarray, first: np.ndarray) -> pa.Array:
    """Ids of each text as little-endian unsigned 32-bit integers in one binary value."""
    offsets = pa.py_buffer((first * 4).astype(np.int32).tobytes())
    return pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, offsets, pa.py_buffer(ids.astype("<u4").tobytes())])


_loaded: dict[str, Bpe] = {}


def _bpe(spec: str) -> Bpe:
    """A vocabulary file's content, parsed once in a Python process."""
    if spec not in _loaded:
        _loaded.clear()
        _loaded[spec] = Bpe(spec)
    return _loaded[spec]


def vocabulary_file(path: str | None, name: str) -> str:
    """``path``, or the file ``name`` in the folder of the environment variable TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def _with_columns(docs: DataFrame, text: str, vocabulary: str | None, decode: bool) -> tuple[DataFrame, list[str]]:
    with open(vocabulary_file(vocabulary, "word_bpe_49k.json"), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    added = [free_name(docs, "token_ids"), free_name(docs, "decoded")][: 1 + decode]
    fields = [T.StructField(name, kind) for name, kind in zip(added, (T.BinaryType(), T.StringType()))]
    names = [*docs.columns, *added]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe = _bpe(shared.value)
        ids, first = bpe.encode(batch.column(text))
        new = [packed(ids, first), *([bpe.decode(ids, first)] if decode else [])]
        return pa.RecordBatch.from_arrays([*batch.columns, *new], names)

    return flat.map_slices(docs, text, run, T.StructType([*docs.schema.fields, *fields])), added


def encoded(docs: DataFrame, text: str = "text", vocabulary: str | None = None) -> tuple[DataFrame, str]:
    """``docs`` with the ids of its texts (see :func:`packed`), and that column's name."""
    coded, (ids,) = _with_columns(docs, text, vocabulary, decode=False)
    return coded, ids


def round_trip(docs: DataFrame, text: str = "text", vocabulary: str | None = None) -> tuple[DataFrame, str, str]:
    """``docs`` with its texts encoded and decoded again, and the names of the two columns."""
    coded, (ids, decoded) = _with_columns(docs, text, vocabulary, decode=True)
    return coded, ids, decoded


def encoded_documents(spark, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return token_digests(*round_trip(docs, vocabulary=vocabulary))


def token_digests(coded: DataFrame, ids: str, decoded: str) -> DataFrame:
    return coded.select(
        "doc_id",
        (F.length(ids) / 4).cast("long").alias("n_tokens"),
        F.sha2(F.col(ids), 256).alias("ids_sha256"),
        F.sha2(F.col(decoded), 256).alias("decoded_sha256"),
    )
