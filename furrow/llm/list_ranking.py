"""Positions in a linked list that is spread over all tasks.

Each step takes a third of the items out of the list: those with a greater hash than both
neighbours join the item before them.  No two neighbours can go in the same step, so one
join on unique keys does it.  Once the list is short, one task numbers it, and the items
that were taken out get their positions back in reverse order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.store import written

#: Items that one task numbers at once.
SHORT = 100_000


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Positions of the items of a short list, by pointer jumping towards its end."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    item, span = (table[c].to_numpy() for c in ("item", "span"))
    following = table["next"].fill_null(-1).to_numpy()
    order = np.argsort(item)
    at = np.minimum(np.searchsorted(item[order], following), len(item) - 1)
    jump = np.append(np.where(following >= 0, order[at], len(item)), len(item))
    left = np.append(span, 0)
    while (jump < len(item)).any():
        left, jump = left + left[jump], jump[jump]
    yield pa.record_batch([pa.array(item), pa.array(left.max() - left[:-1])], ["item", "position"])


def positions(links: DataFrame) -> DataFrame:
    """Rows (item, position) from rows (item, next) of one list; positions start at 0.

    Items are non-negative longs, and ``next`` is null for the last one.
    """
    rows = written(links.select("item", "next", F.lit(1).cast("long").alias("span")), "list")
    steps: list[DataFrame] = []
    while rows.count() > SHORT:
        level = F.lit(len(steps))
        rises = F.coalesce(F.xxhash64(level, "item") < F.xxhash64(level, "next"), F.lit(False))
        stays = rows.where(rises).select("item", F.col("next").alias("after"), "span")
        tops = rows.where(~rises).select(F.col("item").alias("top"), F.col("next").alias("top_next"), F.col("span").alias("top_span"))
        both = stays.join(tops, F.col("after") == F.col("top"), "full")
        alone = F.col("item").isNull()
        steps.append(
            written(
                both.select(
                    F.coalesce("item", "top").alias("item"),
                    F.when(F.col("top").isNull(), F.col("after")).otherwise(F.col("top_next")).alias("next"),
                    (F.coalesce("span", F.lit(0)) + F.coalesce("top_span", F.lit(0))).alias("span"),
                    F.when(~alone, F.col("top")).alias("joined"),
                    F.col("span").alias("offset"),
                ),
                "list",
            )
        )
        rows = steps[-1].select("item", "next", "span")
    found = rows.coalesce(1).mapInArrow(_numbered, "item long, position long")
    for step in reversed(steps):
        placed = step.select("item", "joined", "offset").join(found, "item")
        found = placed.selectExpr("inline(array(struct(item, position), struct(joined as item, position + offset as position)))").where("item is not null")
    return found
