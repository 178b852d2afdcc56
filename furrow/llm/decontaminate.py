"""Documents that contain passages of a benchmark, found with spaced seeds.

A seed is a mask over neighbouring words that ignores some positions.  Hashing every
window of the benchmark and of the documents under the same masks finds passages in
which words were replaced: the masks in :data:`MASKS` meet every passage of 13 words with
one replaced word, and most with more.  Around each hit the two word sequences are laid
side by side, and the stretch in which at least four of five words agree must be
``min_words`` long, or as long as a shorter benchmark text.

The benchmark is taken in blocks of bounded size.  Each block is one pass over the
documents that needs no shuffle, so a common passage or a large source skews nothing.

Defined results for odd rows: null or empty texts match nothing, on either side; so do
benchmark texts of fewer words than a mask, which are too short to tell from ordinary
phrases; repeated rows are each judged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from furrow.llm import flat

#: Positions of a window that count (1) and that are ignored (0).
MASKS = ("1110011111", "1111100111", "110110110110")
#: Agreeing words, in percent, within a matched stretch.
PERCENT = 80
MIN_WORDS = 13
#: Characters of benchmark text in a block; a block is held by every task.
BLOCK_CHARS = 8_000_000

_PREFILTER_BITS = 20


@dataclass
class Seeds:
    """A block of benchmark texts: their words, and all masked windows in hash order."""

    ids: list
    key: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    place: np.ndarray
    known: np.ndarray


def folded_words(column: pa.Array) -> flat.Words:
    """The words of a column without regard to case, in any script."""
    return flat.words(pc.utf8_lower(column))


def masked_windows(found_key: np.ndarray, first: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every window that lies within one row."""
    n = max(0, len(found_key) - len(mask) + 1)
    total = np.full(n, MASKS.index(mask) + 1, np.uint64)
    for k, on in enumerate(mask):
        if on == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + found_key[k : k + n]
    inside = np.ones(n + len(mask), bool)
    for back in range(1, len(mask)):
        crossing = first[1:-1] - back
        inside[crossing[crossing >= 0]] = False
    place = np.flatnonzero(inside[:n])
    return flat.mix(total[place]), place


def seeds(ids: list, texts: list[str | None]) -> Seeds:
    found = folded_words(pa.array(texts, pa.string()))
    parts = [masked_windows(found.key, found.first, m) for m in MASKS]
    hashes, place = np.concatenate([h for h, _ in parts]), np.concatenate([p for _, p in parts])
    order = np.argsort(hashes, kind="stable")
    known = np.zeros(1 << _PREFILTER_BITS, bool)
    known[hashes >> np.uint64(64 - _PREFILTER_BITS)] = True
    return Seeds(ids, found.key, found.first, hashes[order], place[order], known)


def _agreeing_stretch(equal: np.ndarray, from_start: bool, to_end: bool) -> tuple[int, int]:
    """The longest stretch in which PERCENT of the words agree.

    It starts and ends on agreeing words, or at the item's own start and end where
    ``equal`` has them.
    """
    score = np.concatenate(([0], np.cumsum(np.where(equal, 100 - PERCENT, -PERCENT))))
    starts, ends = np.append(equal, False), np.append(False, equal)
    starts[0] |= from_start
    ends[-1] |= to_end
    # The best score of an end at each place or later; a start reaches the last one not below its own.
    best = np.maximum.accumulate(np.where(ends, score, -100 * len(score))[::-1])[::-1]
    reach = np.searchsorted(-best[1:], -score, "right")
    length = np.where(starts, reach - np.arange(len(score)), 0)
    at = int(np.argmax(length))
    return at, at + max(int(length[at]), 0)


def matches(found: flat.Words, block: Seeds, min_words: int) -> list[tuple[int, int, int, int]]:
    """(row, item, first word, end word) of every verified passage, one for each row and item."""
    hits = set()
    for mask in MASKS:
        hashes, place = masked_windows(found.key, found.first, mask)
        likely = block.known[hashes >> np.uint64(64 - _PREFILTER_BITS)]
        hashes, place = hashes[likely], place[likely]
        low, high = np.searchsorted(block.hashes, hashes, "left"), np.searchsorted(block.hashes, hashes, "right")
        for at, a, b in zip(place[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist()):
            hits.update((at - int(p), int(np.searchsorted(block.first, p, "right")) - 1, at) for p in block.place[a:b])
    best: dict[tuple[int, int], tuple[int, int]] = {}
    seen = set()
    for shift, item, at in sorted(hits):
        row = int(np.searchsorted(found.first, at, "right")) - 1
        if (row, item, shift) in seen:
            continue
        seen.add((row, item, shift))
        a, b = max(found.first[row], block.first[item] + shift), min(found.first[row + 1], block.first[item + 1] + shift)
        x, y = _agreeing_stretch(found.key[a:b] == block.key[a - shift : b - shift], a - shift == block.first[item], b - shift == block.first[item + 1])
        if y - x >= min(min_words, block.first[item + 1] - block.first[item]) and y - x > np.diff(best.get((row, item), (0, 0)))[0]:
            best[row, item] = (int(a + x), int(a + y))
    return [(row, item, *span) for (row, item), span in sorted(best.items())]


def _blocks(benchmark: DataFrame, id_column: str, text: str):
    """The benchmark's texts in blocks of about BLOCK_CHARS, one at a time."""
    rows = benchmark.select(id_column, text).where(F.col(text).isNotNull())
    total = rows.agg(F.sum(F.length(text))).first()[0] or 0
    n = -(-total // BLOCK_CHARS)
    for k in range(n):
        table = rows.where(F.pmod(F.xxhash64(id_column, text), F.lit(n)) == k).toArrow()
        yield seeds(table.column(id_column).to_pylist(), table.column(text).to_pylist())


def leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Rows (id, item, start_word, end_word): the longest passage of each item in each document."""
    names = [id_column, item_id, "start_word", "end_word"]
    schema = f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, `{item_id}` {benchmark.schema[item_id].dataType.simpleString()}, start_word long, end_word long"
    item_type = to_arrow_type(benchmark.schema[item_id].dataType)
    out = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batch: pa.RecordBatch, shared=shared) -> pa.RecordBatch:
            found = folded_words(batch.column(text))
            rows = matches(found, shared.value, min_words)
            ids = batch.column(id_column).take(pa.array([r[0] for r in rows], pa.int64()))
            columns = [ids, [shared.value.ids[r[1]] for r in rows], [int(r[2] - found.first[r[0]]) for r in rows], [int(r[3] - found.first[r[0]]) for r in rows]]
            return pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, (None, item_type, pa.int64(), pa.int64()))], names)

        out = out.unionByName(flat.map_slices(docs.select(id_column, text), text, run, schema))
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The rows of ``docs`` that hold no passage of the benchmark."""
    for block in _blocks(benchmark, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batch: pa.RecordBatch, shared=shared) -> pa.RecordBatch:
            keep = np.ones(batch.num_rows, bool)
            keep[np.array([r[0] for r in matches(folded_words(batch.column(text)), shared.value, min_words)], int)] = False
            return batch.filter(pa.array(keep))

        docs = flat.map_slices(docs, text, clean, docs.schema)
    return docs


def benchmark_leaks(spark, data_dir: str) -> DataFrame:
    """Every passage of ``benchmark`` found in ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
