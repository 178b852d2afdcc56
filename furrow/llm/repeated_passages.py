"""Removal of passages that repeat across documents, by hashing lines and sentences.

A unit is a line, or a sentence of a line; its digest ignores the case of ``A-Z`` and the
amount of white space.  Digests are grouped over all documents, and the occurrence with
the smallest (id, position) is the one to keep.  A later occurrence goes when it stands
in an unbroken run of repeated units with at least ``min_words`` words, so that short
phrases that any two documents may share stay where they are.

Defined results for odd rows: null and empty texts stay as they are; rows that repeat an
id are told apart by their text, and rows that repeat both are one document and lose the
same parts; a null id ranks first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.llm import flat
from furrow.llm.store import free_name, key_filter, may_hold, written

#: Words that an unbroken repeated run must have to be removed.
MIN_WORDS = 25

_STOP = np.zeros(256, bool)
_STOP[list(b".!?")] = True
_CHAR = np.ones(256, bool)
_CHAR[0x80:0xC0] = False
_SPANS = "array<struct<start:bigint,end:bigint>>"


def units(found: flat.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end word and digest of every line or sentence of a column."""
    if not len(found.key):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    lines = np.cumsum(found.data == 10, dtype=np.int64)
    last = _STOP[found.data[found.end - 1]]
    last[:-1] |= lines[found.start[1:]] > lines[found.end[:-1] - 1]
    last[found.first[1:][found.first[1:] > 0] - 1] = True
    end = np.flatnonzero(last) + 1
    start = np.concatenate(([0], end[:-1]))
    return start, end, flat.run_keys(found.key, start, end)


def _documents(found: flat.Words) -> np.ndarray:
    """A key of each row's whole word sequence."""
    return flat.run_keys(found.key, found.first[:-1], found.first[1:]).view(np.int64)


def _unit_rows(docs: DataFrame, id_column: str, text: str, only=None) -> DataFrame:
    """Rows (digest, id, doc, unit) of every unit, or of those that the filter ``only`` may hold."""
    id_type = docs.schema[id_column].dataType.simpleString()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = flat.words(batch.column(text))
        start, _, digest = units(found)
        row = np.searchsorted(found.first, start, "right") - 1
        unit = np.arange(len(start)) - np.searchsorted(start, found.first)[row]
        if only is not None:
            held = may_hold(only.value, digest)
            digest, row, unit = digest[held], row[held], unit[held]
        ids = batch.column(id_column).take(pa.array(row))
        return pa.record_batch([pa.array(digest.view(np.int64)), ids, pa.array(_documents(found)[row]), pa.array(unit.astype(np.int32))], ["digest", "id", "doc", "unit"])

    return flat.map_slices(docs.select(id_column, text), text, run, f"digest long, id {id_type}, doc long, unit int")


def later_units(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Per id, the units of its texts that also occur earlier: (id, later: [(doc, unit)])."""
    place = F.struct("id", "doc", "unit")
    firsts = _unit_rows(docs, id_column, text).groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    firsts = written(firsts.where("first < last").select("digest", "first"), "repeated-units")
    only = docs.sparkSession.sparkContext.broadcast(key_filter(firsts, F.col("digest")))
    again = _unit_rows(docs, id_column, text, only).join(firsts, "digest").where(place > F.col("first"))
    return again.groupBy("id").agg(F.collect_set(F.struct("doc", "unit")).alias("later"))


def repeated_spans(found: flat.Words, later: list[dict], min_words: int) -> list[list[tuple[int, int]]]:
    """Per row, the byte spans (of the whole buffer) to remove."""
    start, end, _ = units(found)
    first = np.searchsorted(start, found.first)
    names, out = _documents(found).tolist(), []
    for i, name in enumerate(names):
        again = sorted({x["unit"] for x in later[i] or () if x["doc"] == name})
        spans, a, b = [], first[i], first[i + 1]
        if again:
            flags = np.zeros(b - a + 2, np.int8)
            flags[np.array(again) + 1] = 1
            change = np.diff(flags)
            for x, y in zip(np.flatnonzero(change == 1), np.flatnonzero(change == -1)):
                u, v = start[a + x], end[a + y - 1]
                if v - u >= min_words:
                    spans.append((int(found.start[u]), int(found.end[v - 1])))
        out.append(spans)
    return out


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the spans and the white space after each."""
    parts, at = [], 0
    for a, b in spans:
        parts.append(text[at:a])
        at = len(text) - len(text[b:].lstrip(b" \t\n\v\f\r"))
    return b"".join([*parts, text[at:]])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> tuple[DataFrame, str]:
    """``docs`` with repeated passages cut from the text, and the name of an added column.

    That column lists the removed spans as code point offsets in the original text.
    """
    name, key = free_name(docs, "removed"), free_name(docs, "later_id")
    later = written(later_units(docs, id_column, text), "later-units").toDF(key, name)
    joined = docs.join(later, F.col(f"`{id_column}`").eqNullSafe(F.col(key)), "left").drop(key)
    schema = T.StructType([*docs.schema.fields, T.StructField(name, T._parse_datatype_string(_SPANS))])

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = batch.column(text)
        found = flat.words(column)
        spans = repeated_spans(found, batch.column(name).to_pylist(), min_words)
        chars = np.concatenate(([0], np.cumsum(_CHAR[found.data], dtype=np.int64)))
        texts, removed = column.to_pylist(), []
        for i, own in enumerate(spans):
            origin = int(found.offsets[i])
            if own:
                texts[i] = _without(texts[i].encode(), [(a - origin, b - origin) for a, b in own]).decode()
            removed.append([{"start": int(chars[a] - chars[origin]), "end": int(chars[b] - chars[origin])} for a, b in own])
        columns = dict(zip(batch.schema.names, batch.columns)) | {text: pa.array(texts, column.type), name: pa.array(removed, batch_type)}
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    batch_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return flat.map_slices(joined, text, cut, schema), name


def documents_without_repeats(spark, data_dir: str) -> DataFrame:
    """Every row of ``documents`` with its remaining text and the removed spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs)[0]
