"""Sufficient statistics of a linear fit, for sparse features of any width.

Everything that least squares needs are sums over rows of products of two slots, the label
and the constant 1 among them.  Each task adds up the products that occur in its rows, and
only cells that aren't zero are shuffled and summed.  A one-hot design of thousands of
levels has few of them: no task ever holds a dense square of a wide design.

Rows can be dealt into groups, for example the folds of a cross-validation.  Statistics of
groups add up and subtract, so that fits on many subsets need one pass over the rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells that a task adds up in one flat array (32 MB); more are merged in sorted order.
FLAT_CELLS = 1 << 22


@dataclass
class GramStats:
    """Sums over ``n`` rows: cell ``k`` of X'X is ``value[k]`` at (``row[k]``, ``column[k]``),
    with ``row <= column``.  ``low``, ``high`` and ``nonzero`` describe the values of each slot."""

    n: int
    sum_x: np.ndarray
    sum_y: float
    sum_yy: float
    xty: np.ndarray
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    low: np.ndarray
    high: np.ndarray
    nonzero: np.ndarray

    @property
    def width(self) -> int:
        return len(self.sum_x)

    @property
    def varies(self) -> np.ndarray:
        """Slots that differ between rows; a rounded variance can't tell."""
        return (self.nonzero > 0) & ((self.nonzero < self.n) | (self.low < self.high))

    @property
    def xtx(self) -> np.ndarray:
        """X'X as a dense square, for designs of moderate width."""
        out = np.zeros((self.width, self.width))
        out[self.row, self.column] = self.value
        out[self.column, self.row] = self.value
        return out

    def deviations(self) -> np.ndarray:
        """Population standard deviation of each slot, exactly 0 where it is constant."""
        squares = np.zeros(self.width)
        diagonal = self.row == self.column
        squares[self.row[diagonal]] = self.value[diagonal]
        variance = squares / self.n - (self.sum_x / self.n) ** 2 if self.n else squares
        return np.where(self.varies, np.sqrt(np.clip(variance, 0.0, None)), 0.0)

    def centred(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Population covariance of x, covariance of x and y, means."""
        mx, my = self.sum_x / self.n, self.sum_y / self.n
        return self.xtx / self.n - np.outer(mx, mx), self.xty / self.n - mx * my, mx, my


def with_slots(stats: GramStats, slots: Iterable[int]) -> GramStats:
    """The same statistics for a fit that uses only some of the slots."""
    chosen = np.zeros(stats.width, bool)
    chosen[list(slots)] = True
    return replace(stats, nonzero=np.where(chosen, stats.nonzero, 0))


def squared_error(stats: GramStats, weights: np.ndarray, intercept: float) -> float:
    """Sum of ``(y - w.x - b)^2`` over the rows, without another pass over them."""
    twice = np.where(stats.row < stats.column, 2.0, 1.0)
    squares = (twice * stats.value * weights[stats.row]) @ weights[stats.column]
    cross = weights @ stats.xty + intercept * stats.sum_y - intercept * (weights @ stats.sum_x)
    return max(0.0, float(stats.sum_yy - 2 * cross + squares + stats.n * intercept**2))


def mapped(stats: GramStats, matrix: np.ndarray) -> GramStats:
    """Statistics of the features ``x @ matrix`` of the same rows."""
    xtx, sum_x = matrix.T @ stats.xtx @ matrix, stats.sum_x @ matrix
    squares = np.diag(xtx)
    # Constant features are told from varying ones by their variance here.
    varies = squares * stats.n - sum_x**2 > 1e-12 * squares * stats.n
    row, column = np.triu_indices(len(sum_x))
    return replace(stats, sum_x=sum_x, xty=stats.xty @ matrix, row=row, column=column, value=xtx[row, column], low=np.zeros(len(sum_x)), high=varies.astype(float), nonzero=varies * stats.n)


def combine(parts: Iterable[GramStats], width: int) -> GramStats:
    """The statistics of all rows of ``parts`` together."""
    parts = list(parts)
    total = empty_stats(width)
    if not parts:
        return total
    code = np.concatenate([p.row * width + p.column for p in parts])
    cells, at = np.unique(code, return_inverse=True)
    value = np.bincount(at, np.concatenate([p.value for p in parts]), len(cells))
    return GramStats(
        sum(p.n for p in parts), sum(p.sum_x for p in parts), sum(p.sum_y for p in parts), sum(p.sum_yy for p in parts), sum(p.xty for p in parts),
        cells // width, cells % width, value, np.min([p.low for p in parts], 0), np.max([p.high for p in parts], 0), sum(p.nonzero for p in parts),
    )


def empty_stats(width: int) -> GramStats:
    zero, none = np.zeros(width), np.zeros(0, np.int64)
    return GramStats(0, zero, 0.0, 0.0, zero, none, none, np.zeros(0), zero + np.inf, zero - np.inf, np.zeros(width, np.int64))


def _entries(x: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, slot and value of each stored entry of a column of sparse and dense vectors."""
    lengths = pc.fill_null(pc.list_value_length(x.field("values")), 0).to_numpy()
    row = np.repeat(np.arange(len(x)), lengths)
    slot = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    sparse = x.field("type").to_numpy() == 0
    slot[sparse[row]] = x.field("indices").filter(pa.array(sparse)).flatten().to_numpy()
    return row, slot, x.field("values").flatten().to_numpy()


def _products(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(cell, product) of every pair of non-zero entries of a row, and the (slot, value) entries.

    The label is slot ``width`` and the constant 1 slot ``width + 1``.
    """
    row, slot, value = _entries(batch.column("x"))
    some = value != 0
    n, every = batch.num_rows, np.arange(batch.num_rows)
    rows = np.concatenate((row[some], every, every))
    order = np.argsort(rows, kind="stable")
    slots = np.concatenate((slot[some], np.full(n, width), np.full(n, width + 1)))[order]
    values = np.concatenate((value[some], batch.column("y").to_numpy(), np.ones(n)))[order]
    end = np.cumsum(np.bincount(rows, minlength=n))[rows[order]]
    partners = end - np.arange(len(order))
    first = np.repeat(np.arange(len(order)), partners)
    second = first + np.arange(len(first)) - np.repeat(np.cumsum(partners) - partners, partners)
    group = np.repeat(batch.column("g").to_numpy(), np.bincount(rows, minlength=n))
    cell = (group[first] * (width + 2) + slots[first]) * (width + 2) + slots[second]
    return cell, values[first] * values[second], group * (width + 2) + slots, values


def grouped_statistics(df: DataFrame, width: int, group: Column, groups: int, features: str = "features", label: str = "label") -> list[GramStats]:
    """Statistics of each group 0 to ``groups - 1`` in one pass; rows outside them are left out.

    The driver receives the cells that aren't zero, at most ``width ** 2`` for each group.
    """
    k = width + 2

    def add_up(batches):
        flat = np.zeros(groups * k * k if groups * k * k <= FLAT_CELLS else 0)
        cells, sums = np.zeros(0, np.int64), np.zeros(0)
        low, high, nonzero = np.full(groups * k, np.inf), np.full(groups * k, -np.inf), np.zeros(groups * k, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            cell, product, slot, value = _products(batch, width)
            np.minimum.at(low, slot, value)
            np.maximum.at(high, slot, value)
            nonzero += np.bincount(slot, minlength=groups * k)
            if len(flat):
                flat += np.bincount(cell, product, len(flat))
            else:
                cells, at = np.unique(np.concatenate((cells, cell)), return_inverse=True)
                sums = np.bincount(at, np.concatenate((sums, product)), len(cells))
        if len(flat):
            cells = np.flatnonzero(flat)
            sums = flat[cells]
        seen = np.flatnonzero(nonzero)
        # Cells of slots are followed by one row for each slot, with a negative cell.
        columns = [np.concatenate((cells, -1 - seen)), np.concatenate((sums, np.zeros(len(seen)))), *(np.concatenate((np.zeros(len(cells)), a[seen])) for a in (low, high)), np.concatenate((np.zeros(len(cells), np.int64), nonzero[seen]))]
        yield pa.record_batch([pa.array(c) for c in columns], ["cell", "total", "low", "high", "nonzero"])

    rows = df.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y"), group.cast("long").alias("g")).where(F.col("g").between(0, groups - 1))
    summed = rows.mapInArrow(add_up, "cell long, total double, low double, high double, nonzero long").groupBy("cell")
    found = summed.agg(F.sum("total").alias("total"), F.min("low").alias("low"), F.max("high").alias("high"), F.sum("nonzero").alias("nonzero")).toArrow()
    cell, total, low, high, nonzero = (c.to_numpy() for c in found.columns)
    order = np.argsort(cell)
    cell, total, low, high, nonzero = (a[order] for a in (cell, total, low, high, nonzero))
    return [_group_stats(g, width, cell, total, low, high, nonzero) for g in range(groups)]


def _group_stats(g: int, width: int, cell, total, low, high, nonzero) -> GramStats:
    k, out = width + 2, empty_stats(width)
    a, b = np.searchsorted(cell, (g * k * k, (g + 1) * k * k))
    row, column = (cell[a:b] - g * k * k) // k, cell[a:b] % k
    value, inner = total[a:b], column < width
    of_label, of_one = np.zeros(width + 1), np.zeros(width + 2)
    of_label[row[column == width]] = value[column == width]
    of_one[row[column == width + 1]] = value[column == width + 1]
    slots = cell < 0
    slot = -1 - cell[slots] - g * k
    mine = (slot >= 0) & (slot < width)
    for into, values in ((out.low, low), (out.high, high), (out.nonzero, nonzero)):
        into[slot[mine]] = values[slots][mine]
    return GramStats(int(round(of_one[width + 1])), of_one[:width], float(of_one[width]), float(of_label[width]), of_label[:width], row[inner], column[inner], value[inner], out.low, out.high, out.nonzero)


def gram_statistics(df: DataFrame, width: int, features: str = "features", label: str = "label") -> GramStats:
    """Statistics of all rows, in one pass."""
    return grouped_statistics(df, width, F.lit(0), 1, features, label)[0]
