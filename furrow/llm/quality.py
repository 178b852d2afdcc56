"""Quality rules judged per host.

Every document is measured and tested against a few rules.  One failing document
says little about where it came from, and so does a host with three documents; a
host most of whose documents fail is a source of junk.  Failure rates are therefore
shrunk towards the corpus-wide rate with a beta prior estimated from all hosts, and
the verdict on a host is joined back to each of its documents.

Defined results for odd rows: a null or empty text has no words and fails the base
rules; rows without a host form one host of their own; repeated rows are judged like
any other; columns other than id, text and host are carried along untouched.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.llm import flat
from furrow.llm.store import free_name, written

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CHAR = np.ones(256, bool)
_CHAR[0x80:0xC0] = False  # continuation bytes of UTF-8 start no code point
_WORD_CHAR = _CHAR & flat.IS_WORD


@dataclass(frozen=True)
class Rules:
    """Limits of the rules.  A document that breaks any of them counts against its host."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.1
    max_dup_lines_per_word: float = 0.05
    min_mean_word: float = 2.0
    max_mean_word: float = 20.0
    #: A host is rejected when its shrunk failure rate is above this.
    max_host_rate: float = 0.5


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeated_lines(text: str | None) -> int:
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _repeated_words(found: flat.Words) -> np.ndarray:
    """Per row, the words inside a five-word window that occurs at least twice in the row, in the same case."""
    windows, size = flat.window_keys(found.key), flat.SHINGLE
    out = np.zeros(len(found.first) - 1, np.int64)
    for i, (a, b) in enumerate(zip(found.first[:-1].tolist(), found.first[1:].tolist())):
        if b - a <= size:
            continue
        own = windows[a : b - size + 1]
        ordered = np.sort(own)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            hits = np.flatnonzero(np.isin(own, twice))
            change = np.zeros(b - a + 1, np.int64)
            change[hits] += 1
            change[hits + size] -= 1
            out[i] = np.count_nonzero(np.cumsum(change))
    return out


def measures(text: pa.Array) -> pa.StructArray:
    found = flat.words(text, fold=False)
    columns = (
        np.diff(found.first),
        _per_row(_WORD_CHAR[found.data], found.offsets),
        _per_row(_SYMBOL[found.data], found.offsets),
        np.array([_repeated_lines(t) for t in text.to_pylist()], np.int64),
        _repeated_words(found),
    )
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], MEASURES)


def with_measures(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with a struct column ``name`` of the :data:`MEASURES`."""
    schema = T.StructType(docs.schema.fields + [T.StructField(name, T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))])

    def add(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = measures(batch.column(text))
        return pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, name])

    return flat.map_slices(docs, text, add, schema)


def base_failed(m: Column, rules: Rules) -> Column:
    return (m["n_words"] < rules.min_words) | (100 * m["n_repeat_words"] > rules.max_repeat_percent * m["n_words"])


def any_failed(m: Column, rules: Rules) -> Column:
    n = m["n_words"]
    return (
        base_failed(m, rules)
        | (m["n_symbols"] > rules.max_symbols_per_word * n)
        | (m["n_dup_lines"] > rules.max_dup_lines_per_word * n)
        | ~m["word_chars"].between(rules.min_mean_word * n, rules.max_mean_word * n)
    )


def host_rates(hosts: DataFrame) -> DataFrame:
    """Add ``rate``, the posterior mean of each host's failure rate, to rows of (host, n, failed).

    The prior is a beta distribution with the mean and variance of the hosts' true
    rates: the variance seen between hosts, less what binomial noise explains.
    """
    spread = hosts.agg(
        F.count("*").alias("k"),
        F.sum("n").alias("n"),
        F.sum("failed").alias("f"),
        F.sum(F.col("n") * F.col("n")).alias("nn"),
        F.sum(F.col("failed") * F.col("failed") / F.col("n")).alias("ffn"),
    ).first()
    a, b = beta_prior(spread["k"], spread["n"] or 0, spread["f"] or 0, spread["nn"] or 0, spread["ffn"] or 0.0)
    return hosts.withColumn("rate", (F.col("failed") + F.lit(a)) / (F.col("n") + F.lit(a + b)))


def beta_prior(k: int, n: float, f: float, nn: float, ffn: float) -> tuple[float, float]:
    """Parameters of the prior from sums over hosts: count, rows, failures, n*n and f*f/n."""
    mean = (f + 0.5) / (n + 1)
    noise = mean * (1 - mean)
    between = 0.0
    if k > 1 and n * n > nn:
        between = (ffn - f * f / n - (k - 1) * noise) / (n - nn / n)
    # A prior worth one document at least, and a thousand at most where hosts hardly differ.
    strength = min(1000.0, max(1.0, noise / between - 1)) if between > 0 else 1000.0
    return mean * strength, (1 - mean) * strength


def judge(docs: DataFrame, text: str = "text", host: str = "source", rules: Rules = Rules(), carry: bool = True) -> tuple[DataFrame, str]:
    """``docs`` with a struct column of measures and verdicts, and that column's name.

    The struct has the measures, ``base_failed``, ``host_rate`` and ``kept``.  Texts are
    measured twice, once for the hosts and once for the rows, which costs less than
    shuffling or storing them.  With ``carry=False`` the text is left out of the result.
    """
    name = free_name(docs, "quality")
    slim = with_measures(docs.select(F.col(host).alias("host"), F.col(text).alias("text")), "text", "m").select("host", "m")
    hosts = slim.groupBy("host").agg(F.count("*").alias("n"), F.count_if(any_failed(F.col("m"), rules)).alias("failed"))
    rates = host_rates(written(hosts, "hosts")).select(F.col("host").alias(f"{name}_host"), F.col("rate").alias(f"{name}_rate"))
    measured = with_measures(docs, text, name)
    if not carry:
        measured = measured.drop(text)
    joined = measured.join(rates, F.col(host).eqNullSafe(F.col(f"{name}_host")), "left")
    m = F.col(name)
    failed = base_failed(m, rules)
    verdict = F.struct(
        *(m[x].alias(x) for x in MEASURES),
        failed.alias("base_failed"),
        F.col(f"{name}_rate").alias("host_rate"),
        (~failed & (F.col(f"{name}_rate") <= rules.max_host_rate)).alias("kept"),
    )
    return joined.withColumn(name, verdict).drop(f"{name}_host", f"{name}_rate"), name


def keep_good(docs: DataFrame, text: str = "text", host: str = "source", rules: Rules = Rules()) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and come from an accepted host."""
    judged, name = judge(docs, text, host, rules)
    return judged.where(F.col(name)["kept"]).select(*(f"`{c}`" for c in docs.columns))


def document_quality(spark, data_dir: str) -> DataFrame:
    """Measures and verdict of every row of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    judged, name = judge(docs, carry=False)
    return judged.select("doc_id", f"{name}.*")
