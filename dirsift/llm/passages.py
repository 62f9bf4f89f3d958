"""Find the passages that stand more than once in a corpus, in linear time.

A document is a sequence of units (words or bytes).  Every window of
``length`` units is represented by one *anchor*: the ``probe`` units inside it
whose hash is smallest.  Equal windows have equal anchors at the same offset,
so only documents that share an anchor need a closer look:

1. Neighbouring windows with the same anchor form a *region*.  Anchors are
   counted over the corpus and those found once are dropped.
2. Equal regions are merged into one, with a count.  Every window of a merged
   region is repeated; a hot group of copies shrinks to one row here.
3. Anchors that stand in several different regions send the text of each
   region, once, to a comparison of the single windows.

All steps are equi-joins and counts; the number of rows follows the input.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dirsift.llm.frames import signed, whole_groups
from dirsift.session import materialize

BASE = 0x9E3779B97F4A7C15
#: Different regions of one anchor that are compared in one piece; beyond that its windows are dealt out.
CROWD = 4000

_powers = np.ones((2, 1), dtype=np.uint64)


def _powers_of_base(n: int) -> np.ndarray:
    """The first ``n`` powers of BASE and of its inverse, modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        factors = np.ones((2, 2 * n), dtype=np.uint64)
        factors[0, 1:], factors[1, 1:] = BASE, pow(BASE, -1, 1 << 64)
        _powers = np.cumprod(factors, axis=1, dtype=np.uint64)
    return _powers[:, :n]


def window_hashes(units: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` units."""
    up, down = _powers_of_base(len(units))
    sums = np.zeros(len(units) + 1, dtype=np.uint64)
    np.cumsum(units * up, out=sums[1:])
    hashes = (sums[size:] - sums[:-size]) * down[: len(units) - size + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def anchors(units: np.ndarray, length: int, probe: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each run of windows with one anchor: anchor hash, anchor position, first window, windows."""
    grams = window_hashes(units, probe)
    low = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    span, size = length - probe + 1, 1
    while size < span:
        step = min(size, span - size)
        low = np.minimum(low[:-step], low[step:])
        size += step
    at = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return grams[at[first]], at[first], first, np.diff(first, append=len(at))


def _find_regions(hashes_of: Callable, length: int, probe: int) -> Callable:
    def run(batches):
        for batch in batches:
            rows, found, regions = [], [], []
            for row, text in enumerate(batch.column("text")):
                units = hashes_of(text.as_py())
                if len(units) < length:
                    continue
                found.append(anchors(units, length, probe))
                first, n = found[-1][2:]
                regions += [xxhash.xxh3_64_intdigest(units[a:b]) for a, b in
                            zip(first.tolist(), (first + n + length - 1).tolist(), strict=True)]
                rows.append(np.full(len(first), row))
            if not rows:
                continue
            anchor, at, first, n = map(np.concatenate, zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(np.concatenate(rows))), signed(anchor), signed(regions),
                 pa.array(first.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array((at - first).astype(np.int32))],
                ["key", "anchor", "region", "first", "n", "lead"])
    return run


def _cut_regions(cut: Callable, length: int, probe: int) -> Callable:
    """The text of every asked region; the windows of crowded anchors are dealt out by their offset from the anchor."""
    offsets = length - probe + 1

    def run(batches):
        for batch in batches:
            rows, out = [], []
            texts = batch.column("text")
            for row, asked in enumerate(batch.column("asked").to_pylist()):
                piece = cut(texts[row].as_py())
                for a in asked:
                    shares = -(-a["crowd"] // CROWD)
                    width = max(1, offsets // shares)
                    end, start = a["first"] + a["n"], a["first"]
                    while start < end:
                        block = (a["first"] + a["lead"] - start) // width if shares > 1 else 0
                        stop = end if shares == 1 else min(end, a["first"] + a["lead"] - block * width + 1)
                        text = piece(start, stop + length - 1)
                        part = xxhash.xxh32_intdigest(text) % -(-shares // offsets) if width == 1 else 0
                        group = a["anchor"] if shares == 1 else xxhash.xxh3_64_intdigest(
                            f"{a['anchor']} {block} {part}") - (1 << 63)
                        out.append((group, start, stop - start, text))
                        rows.append(row)
                        start = stop
            if out:
                group, first, n, text = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(rows)), pa.array(group, pa.int64()), pa.array(first, pa.int32()),
                     pa.array(n, pa.int32()), pa.array(text, pa.binary())], ["key", "group", "first", "n", "text"])
    return run


def _compare(repeated: Callable, length: int) -> Callable:
    def run(batches):
        for table in whole_groups(batches, "group", 2000):
            first, n = (table.column(c).to_numpy().astype(np.int64) for c in ("first", "n"))
            flags = repeated(table, n)
            begins = np.cumsum(n) - n
            row = np.repeat(np.arange(len(n)), n)
            at = np.arange(len(row)) - begins[row] + first[row]
            hits = np.flatnonzero(flags)
            if not len(hits):
                continue
            new = np.flatnonzero((np.diff(hits, prepend=-2) != 1) | (np.diff(row[hits], prepend=-1) != 0))
            last = np.append(new[1:], len(hits)) - 1
            yield pa.RecordBatch.from_arrays(
                [table.column("key").combine_chunks().take(pa.array(row[hits[new]])),
                 pa.array(at[hits[new]].astype(np.int32)), pa.array((at[hits[last]] + length).astype(np.int32))],
                ["key", "start", "end"])
    return run


def repeated_spans(texts: DataFrame, hashes_of: Callable, cut: Callable, repeated: Callable,
                   length: int, probe: int, keep_first: bool = False) -> DataFrame:
    """Per ``key``, the spans of units covered by windows that stand elsewhere too.

    ``texts`` has ``key`` and ``text``.  ``hashes_of`` gives the unit hashes of a
    text, ``cut`` a function that returns the text between two units, and
    ``repeated`` flags the repeated windows of a table of regions.  With
    ``keep_first`` the earliest copy of a window, by key and place, is not
    reported.  Returns ``key`` and ``spans``, an array of (start, end), for the
    rows that have any; spans may touch or overlap.
    """
    key = texts.schema["key"]
    region = T.StructType([key, *(T.StructField(c, T.LongType()) for c in ("anchor", "region")),
                           *(T.StructField(c, T.IntegerType()) for c in ("first", "n", "lead"))])
    piece = T.StructType([key, T.StructField("group", T.LongType()), T.StructField("first", T.IntegerType()),
                          T.StructField("n", T.IntegerType()), T.StructField("text", T.BinaryType())])
    span = T.StructType([key, T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])

    found = texts.select("key", "text").mapInArrow(_find_regions(hashes_of, length, probe), region)
    # Stored first: only between two plain shuffles can Spark split the rows of a very common anchor.
    shared = materialize(found.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
    kept = materialize(found.join(shared, "anchor", "left_semi"), "regions")
    merged = materialize(kept.groupBy("anchor", "region").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "first", "n", "lead")).alias("at")), "merged")

    copied = merged.where("copies > 1").select("anchor", "region", "at")
    whole = kept.join(copied, ["anchor", "region"])
    if keep_first:
        whole = whole.where((F.col("key") != F.col("at.key")) | (F.col("first") != F.col("at.first")))
    whole = whole.select("key", F.col("first").alias("start"), (F.col("first") + F.col("n") + (length - 1)).alias("end"))

    crowd = merged.groupBy("anchor").agg(F.count("*").alias("crowd")).where("crowd > 1")
    asked = (merged.join(crowd, "anchor").select("at.key", F.struct("anchor", "at.first", "at.n", "at.lead", "crowd").alias("a"))
             .groupBy("key").agg(F.collect_list("a").alias("asked")))
    single = (texts.join(asked, "key").mapInArrow(_cut_regions(cut, length, probe), piece)
              .repartition("group").sortWithinPartitions("group")
              .mapInArrow(_compare(repeated, length), span))
    return (whole.unionByName(single).groupBy("key")
            .agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def merge_spans(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap joined."""
    merged: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [(a, b) for a, b in merged]
