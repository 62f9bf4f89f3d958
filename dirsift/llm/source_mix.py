"""Interleave sources so that every stretch of the corpus has the target weights.

Each source is cut into blocks of even size.  A source with weight w must have
delivered its j-th block between slot (j - 1) / w and slot j / w (Pfair
scheduling).  Serving the released block with the earliest deadline keeps every
source within one block of its share at any point.  One task serves the blocks
in turn; it sees the sizes of the sources only, never their documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import islice
from math import ceil, floor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirsift.operators.windows import blocked_running_sum
from dirsift.session import materialize

OTHER = "other"
#: Columns that say where a document stands in the mixed corpus.
PLACE = ("mix_source", "mix_block", "mix_slot", "mix_order")


def schedule_blocks(weights: list[float], blocks: list[int]) -> Iterator[tuple[int, int, int]]:
    """Number of the source, of its block (from 1) and of the slot for every block, earliest deadline first.

    Slots that only sources without further blocks could fill stay empty.
    """
    total = sum(weights)
    every = [total / w for w in weights]  # slots from block to block
    near = 1e-6  # keeps rounding errors from moving a whole slot
    ready = [(ceil(gap - near), i, 1) for i, gap in enumerate(every) if blocks[i] > 0]
    heapify(ready)
    waiting: list[tuple[int, int, int]] = []
    slot = 0
    while ready or waiting:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, i, j = heappop(waiting)
            heappush(ready, (ceil(j * every[i] - near), i, j))
        _, i, j = heappop(ready)
        yield i, j, slot
        if j < blocks[i]:
            heappush(waiting, (floor(j * every[i] + near), i, j + 1))
        slot += 1


def smoothed_weights(docs: DataFrame, source_col: str = "source", size: str = "1", power: float = 0.5) -> DataFrame:
    """The ``weight`` of every ``source``: its size to a power below one, which lifts small sources.

    Documents without a source count as the source "other".
    """
    sizes = docs.groupBy(F.coalesce(F.col(source_col).cast("string"), F.lit(OTHER)).alias("source")).agg(
        F.sum(F.expr(size)).cast("double").alias("size"))
    weight = F.pow(F.greatest("size", F.lit(1.0)), F.lit(power))
    return materialize(sizes.select("source", weight.alias("weight")), "weights")


def mix_sources(docs: DataFrame, weights: DataFrame | dict[str, float], id_col: str = "doc_id", source_col: str = "source",
                size: str = "1", block: int = 65536, frame: int = 1000) -> DataFrame:
    """Give every document its place in the mixed corpus.

    Adds ``mix_source``, ``mix_block`` (1-based within the source), ``mix_slot``
    and ``mix_order``, in place of columns that have these names.  Ordered by the last two, documents stand in target
    proportions for as long as each source lasts; then the others go on in
    theirs, so no document is left out or repeated.  ``size`` is an SQL
    expression for a document's size, in the unit of ``block``.  Sources
    without a weight, null included, share the weight of "other", or the least
    weight if it has none.  Slots are stored ``frame`` at a time.
    """
    if isinstance(weights, dict):
        weights = F.broadcast(docs.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()], "source string, weight double"))
    named = weights.select("source", F.col("source").alias("mix_source"))
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), F.col(source_col).cast("string").alias("source"), F.col(id_col).alias("id"),
        F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1 << 30)).alias("mix_order"),
        F.coalesce(F.expr(size), F.lit(0)).cast("long").alias("size"))
    rows = rows.join(named, "source", "left").withColumn("mix_source", F.coalesce("mix_source", F.lit(OTHER)))

    def serve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True)]
        least = min((w for _, _, w in found if w), default=1.0)
        served = schedule_blocks([w or least for _, _, w in found], [n for _, n, _ in found])
        while places := list(islice(served, frame)):
            sources, numbers, slots = zip(*places, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array([found[i][0] for i in sources], pa.string()), pa.array(numbers, pa.int64()),
                                              pa.array(slots, pa.int64())], ["mix_source", "mix_block", "mix_slot"])

    lasts = rows.groupBy("mix_source").agg((F.floor(F.sum("size") / block) + 1).alias("blocks"))
    sources = lasts.join(weights.select(F.col("source").alias("mix_source"), "weight"), "mix_source", "left").select("mix_source", "blocks", "weight")
    plan = materialize(sources.repartition(1).sortWithinPartitions("mix_source")
                       .mapInArrow(serve, "mix_source string, mix_block long, mix_slot long"), "schedule")

    summed = blocked_running_sum(rows, ["mix_source"], "mix_order", "size", "end", tie_cols=["id"], block_width=1 << 15)
    placed = (summed.withColumn("mix_block", F.floor(F.greatest(F.col("end") - F.col("size"), F.lit(0)) / block) + 1)
              .join(plan, ["mix_source", "mix_block"]))
    return placed.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in PLACE), *PLACE)


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The documents in mixed order, across and within partitions, without the columns that :func:`mix_sources` added."""
    return (mixed.repartitionByRange("mix_slot", "mix_order").sortWithinPartitions("mix_slot", "mix_order")
            .drop(*PLACE))
