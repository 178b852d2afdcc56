"""Text columns as flat byte arrays: words, word keys and shingles with numpy.

An Arrow string column is one byte buffer with offsets.  Splitting it into words
and hashing them over the whole buffer costs a few nanoseconds per byte, where a
loop over Python strings would cost microseconds per word.

Words are runs of bytes other than space and ``\\t\\n\\v\\f\\r``.  Keys are 64-bit and,
unless asked otherwise, treat ``A-Z`` like ``a-z``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one numpy step works on; it bounds the memory of a task.
PIECE = 1 << 18
#: Words in a shingle.
SHINGLE = 5

IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

_EXACT_CODE = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_CODE = _EXACT_CODE.copy()
_FOLDED_CODE[65:91] = _EXACT_CODE[97:123]
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i < n``; kept and grown per process."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, PIECE), base, np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if n <= PIECE:
            _powers[base] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection on 64 bits)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """The words of a column: ``start``/``end`` are byte positions in ``data``,
    ``key`` their hashes, and row ``i`` has the words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    first: np.ndarray

    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def byte_codes(data: np.ndarray, fold: bool = False) -> np.ndarray:
    """A random 64-bit code for each byte; with ``fold``, ``A-Z`` have those of ``a-z``."""
    return (_FOLDED_CODE if fold else _EXACT_CODE)[data]


def words(column: pa.Array, fold: bool = True) -> Words:
    """The words of a column; with ``fold=False``, keys tell ``A-Z`` from ``a-z``."""
    data, offsets = text_buffer(column)
    inside = IS_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    begins = inside[cuts[:-1]] if len(cuts) > 1 else np.zeros(0, bool)
    start, end = cuts[:-1][begins], cuts[1:][begins]
    return Words(data, offsets, start, end, run_keys(byte_codes(data, fold), start, end), np.searchsorted(start, offsets))


def run_keys(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A polynomial hash of each run ``codes[start:end]``, from one running sum per piece.

    Runs must be in order and must not overlap.
    """
    out, at = np.empty(len(start), np.uint64), 0
    while at < len(start):
        origin = int(start[at])
        to = max(at + 1, int(np.searchsorted(end, origin + PIECE, "right")))
        n = int(end[to - 1]) - origin
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(codes[origin : origin + n] * _power_table(_BASE, n)[:n], out=total[1:])
        a, b = start[at:to] - origin, end[at:to] - origin
        out[at:to] = mix((total[b] - total[a]) * _power_table(_BASE_INVERSE, n)[a] + (b - a).astype(np.uint64))
        at = to
    return out


def window_keys(keys: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """A hash of every run of ``size`` consecutive keys; rows are not told apart."""
    n = max(0, len(keys) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + keys[k : k + n]
    return mix(total)


def shingle_sets(found: Words, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct shingles; a shorter text is one shingle, an empty one none."""
    windows = window_keys(found.key, size)
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        if b - a >= size:
            s = np.sort(windows[a : b - size + 1])
            yield s[np.concatenate(([True], s[1:] != s[:-1]))]
        elif b > a:
            yield window_keys(found.key[a:b], b - a) ^ np.uint64(b - a)
        else:
            yield np.zeros(0, np.uint64)


def gather(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values[start:end]`` of every span, one after another, and the spans' lengths."""
    lengths = end - start
    shift = np.repeat(start - (np.cumsum(lengths) - lengths), lengths)
    return values[shift + np.arange(len(shift))], lengths


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = PIECE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, at = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))), 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(total, total[at] + most, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def map_slices(df, column: str, function: Callable, schema: str, most: int = PIECE):
    """``mapInArrow`` with batches of bounded text size; ``function`` maps a batch to a batch."""

    def run(batches):
        for batch in slices(batches, column, most):
            yield function(batch)

    return df.mapInArrow(run, schema)


def group_starts(batch: pa.RecordBatch, keys: int) -> np.ndarray:
    """First rows of the runs of equal values in the first ``keys`` columns; null equals null."""
    changed = np.zeros(batch.num_rows, bool)
    changed[0] = True
    for column in batch.columns[:keys]:
        a, b = column[:-1], column[1:]
        differs = pc.fill_null(pc.not_equal(a, b), False).to_numpy(zero_copy_only=False)
        changed[1:] |= differs | (a.is_null().to_numpy(zero_copy_only=False) != b.is_null().to_numpy(zero_copy_only=False))
    return np.flatnonzero(changed)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Batches as one; their texts must fit in 2 GB, which Arrow's offsets can count."""
    whole = pa.Table.from_batches(parts).combine_chunks().to_batches()
    if len(whole) > 1:
        raise ValueError("a group of rows holds over 2 GB of text")
    return whole[0]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.RecordBatch]:
    """Rows sorted by their first ``keys`` columns, in batches that split no group."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = int(group_starts(batch, keys)[-1])
        goes_on = waiting and all(waiting[-1].column(k)[-1].as_py() == batch.column(k)[0].as_py() for k in range(keys))
        if last or not goes_on:
            done = [*waiting, batch.slice(0, last)]
            if sum(b.num_rows for b in done):
                yield _joined(done)
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield _joined(waiting)
