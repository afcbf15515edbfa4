"""Place the items of linked lists, and tour trees along such lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

#: Items of a shortened list that one task places.
SHORT_LIST = 1 << 16


def _place_short_list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Double every item's step until it reaches the end."""
    parts = [batch for batch in batches if batch.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts)
    items = table["item"].combine_chunks()
    after = pc.index_in(table["next"].combine_chunks(), items)
    last = len(items)
    step = np.append(after.fill_null(last).to_numpy(zero_copy_only=False), last)
    left = np.append(table["steps"].to_numpy(), 0)
    while (step != last).any():
        left, step = left + left[step], step[step]
    yield pa.RecordBatch.from_pydict({"item": items, "left": pa.array(left[:-1], pa.int64())})


def places_from_end(links: DataFrame, short: int = SHORT_LIST) -> DataFrame:
    """``(item, left)``: how many items follow each item of a linked list of ``(item, next)``.

    ``next`` is null at the list's end. While the list has more than ``short`` items, each round takes
    out those whose coin shows heads and whose next item's shows tails: about a quarter, never two in a
    row. What is left is placed in one task, and the items taken out are put back, last round first.
    The work therefore grows with the list's length, and the rounds with its logarithm.
    """
    live = stored(links.select("item", "next", F.when(F.col("next").isNotNull(), F.lit(1)).otherwise(F.lit(0))
                               .cast("long").alias("steps")))
    taken: list[DataFrame] = []
    while live.count() > short:
        def heads(item: str, turn: int = len(taken)) -> Column:
            return F.xxhash64(item, F.lit(turn)) % 2 == 0
        out = F.col("next").isNotNull() & heads("item") & ~heads("next")
        taken.append(live.where(out))
        skips = taken[-1].select(F.col("item").alias("next"), F.col("next").alias("_next"), F.col("steps").alias("_steps"))
        live = stored(live.where(~out).join(skips, "next", "left")
                      .select("item", F.coalesce("_next", "next").alias("next"),
                              (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps")))
    schema = f"item {links.schema['item'].dataType.simpleString()}, left long"
    placed = stored(live.repartition(1).mapInArrow(_place_short_list, schema))
    for out in reversed(taken):
        after = placed.select(F.col("item").alias("next"), "left")
        back = out.join(after, "next").select("item", (F.col("left") + F.col("steps")).alias("left"))
        placed = stored(placed.unionByName(back))
    return placed
