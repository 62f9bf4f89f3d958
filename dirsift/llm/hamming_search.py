"""Exact nearest neighbours among binary codes by incremental multi-index hashing.

The codes are dealt out to shards.  In a shard every code is cut into segments,
as many as suit the number of codes, and each segment has a table of its
values.  A search looks up the segments one after another, then all of them at
one more bit of distance, and so on.  After segment ``j`` of ``m`` at radius
``r``, every code within ``m * r + j`` bits has been met; a search ends when its
k-th neighbour lies within that bound.  The best codes of all shards are merged.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations
from math import comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dirsift.session import materialize

BITS = 64
#: Codes of a shard, and queries that are answered in one piece.
SHARD, PIECE = 1 << 19, 1 << 16


def sign_code(vector: Column) -> Column:
    """A 64-bit code with a bit for each of the first 64 components above zero; null for null vectors."""
    bits = F.transform(F.slice(vector, 1, BITS), lambda x, i: F.when(x > 0, F.call_function(
        "shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


@lru_cache(64)
def flips(width: int, radius: int) -> np.ndarray:
    """All values of ``width`` bits with ``radius`` bits set."""
    places = np.fromiter((1 << b for c in combinations(range(width), radius) for b in c), np.uint64, comb(width, radius) * radius)
    return places.reshape(comb(width, radius), radius).sum(axis=1, dtype=np.uint64)


class SegmentTables:
    """The tables of one shard.  Of equally near codes, earlier ones come first."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.met = np.full(len(codes), -1)  # the last search that met each code
        parts = min(16, max(3, round(BITS / max(1.0, log2(len(codes))))))
        cuts = [BITS * i // parts for i in range(parts + 1)]
        self.segments = []
        for low, high in zip(cuts, cuts[1:], strict=False):
            values = self._values(codes, low, high - low)
            starts = np.concatenate([[0], np.cumsum(np.bincount(values.astype(np.int64), minlength=1 << (high - low)))])
            self.segments.append((low, high - low, np.argsort(values, kind="stable"), starts))

    @staticmethod
    def _values(codes: np.ndarray, low: int, width: int) -> np.ndarray:
        return (codes >> np.uint64(low)) & np.uint64((1 << width) - 1)

    def nearest(self, number: int, code: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of the ``k`` codes nearest to ``code``; ``number`` is that of the search."""
        wanted = min(k, len(self.codes))
        near, found = np.zeros(BITS + 1, np.int64), []
        for radius in range(BITS + 1):
            for j, (low, width, order, starts) in enumerate(self.segments):
                if radius <= width:
                    values = (self._values(code, low, width) ^ flips(width, radius)).astype(np.int64)
                    begin = starts[values]
                    size = starts[values + 1] - begin
                    places = order[np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())]
                    places = places[self.met[places] != number]
                    self.met[places] = number
                    distance = np.bitwise_count(self.codes[places] ^ code).astype(np.int64)
                    near += np.bincount(distance, minlength=BITS + 1)
                    found.append((distance, places))
                if near[:len(self.segments) * radius + j + 1].sum() >= wanted:
                    distance, places = map(np.concatenate, zip(*found, strict=True))
                    best = np.lexsort((places, distance))[:wanted]
                    return places[best], distance[best]
        raise AssertionError("all codes lie within 64 bits")


def _search_shards(k: int):
    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                codes, asked = (batch.column(c)[row].values.to_numpy().view(np.uint64) for c in ("codes", "asked"))
                tables = SegmentTables(codes)
                places, distances = zip(*(tables.nearest(i, code, k) for i, code in enumerate(asked)), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(asked, [len(p) for p in places]).view(np.int64)),
                     pa.array(codes[np.concatenate(places)].view(np.int64)), pa.array(np.concatenate(distances))], ["asked", "code", "distance"])
    return run


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "id", code_col: str = "code") -> DataFrame:
    """The ``k`` codes nearest to each query, by Hamming distance, then id.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``distance``.  A query that is
    itself among the codes finds itself.  Repeated queries are answered once.
    Rows with a null code neither search nor are found; with fewer than ``k``
    codes all are returned.  Every shard meets every piece of the queries, whose
    sizes are bounded.
    """
    known = codes.select(F.col(id_col).alias("id"), F.col(code_col).alias("code")).where("code IS NOT NULL")
    per_code = Window.partitionBy("code").orderBy("id")
    # Equal codes are equally near, so k of them answer any query.
    members = materialize(known.withColumn("n", F.row_number().over(per_code)).where(F.col("n") <= k), "members")
    index = members.where("n = 1").select("code", "id")
    asked = materialize(queries.select(F.col(id_col).alias("query_id"), F.col(code_col).alias("asked")).where("asked IS NOT NULL").distinct(), "asked")
    open_ = asked.select("asked").distinct()
    shards, n_asked = 1 + index.count() // SHARD, open_.count()
    pieces = max(1 + n_asked // PIECE, min(64, n_asked // 64))
    # By smallest id, so that of equally near codes those with the first members are kept.
    dealt = (index.groupBy(F.pmod(F.xxhash64("code"), F.lit(shards)).alias("shard"))
             .agg(F.array_sort(F.collect_list(F.struct("id", "code"))).alias("c")).select("shard", F.col("c.code").alias("codes")))
    asking = (open_.groupBy(F.pmod(F.xxhash64("asked"), F.lit(pieces)).alias("piece")).agg(F.collect_list("asked").alias("asked")))
    found = (materialize(dealt, "shards").crossJoin(materialize(asking, "pieces")).repartition("shard", "piece")
             .select("codes", "asked").mapInArrow(_search_shards(k), "asked long, code long, distance long"))
    nearest = Window.partitionBy("asked").orderBy("distance", "id")
    hits = (materialize(found, "found").join(members.select("id", "code"), "code")
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k))
    return asked.join(hits, "asked").select("query_id", "rank", "id", F.col("distance").cast("int").alias("distance"))
