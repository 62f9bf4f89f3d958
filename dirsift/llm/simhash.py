"""SimHash near-duplicates by the generalised pigeonhole principle.

Bits that agree or differ together go into one partition.  If two fingerprints
differ in at most ``distance`` bits, they differ in at most t(i) bits of some
partition i, whenever the thresholds plus one add up to ``distance`` + 1.  A
small dynamic programme spreads the thresholds so that the expected number of
probes and candidates is least, for the number of fingerprints at hand.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dirsift.llm.components import connected_components
from dirsift.llm.frames import keyed_texts, signed, whole_groups
from dirsift.session import materialize

#: Cost of comparing two fingerprints, as a share of the cost of shuffling one row.
PAIR_COST = 0.005


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles; A-Z count as a-z, no words give zero."""
    words = text.lower().split()  # of bytes, so only ASCII letters and white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[shingle - 1:].tolist(), strict=False)]
                      or [digest(joined, 42)], dtype=np.uint64)
    counts = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[part:part + (1 << 16), None].view(np.uint8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    return int(((2 * counts > len(hashes)).astype(np.uint64) << np.arange(64, dtype=np.uint64)).sum())


def _fingerprints(shingle: int):
    def run(batches):
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), signed(found)], ["key", "print"])
    return run


def _bits(prints: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(prints)[:, None].view(np.uint8), axis=1, bitorder="little")


def _count_bit_pairs(batches):
    total = np.zeros((64, 64), dtype=np.int64)
    for batch in batches:
        bits = _bits(batch.column("print").to_numpy(zero_copy_only=False)).astype(np.float32)
        total += (bits.T @ bits).astype(np.int64)
    i, j = np.indices(total.shape)
    yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (i, j, total)], ["i", "j", "n"])


def group_bits(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Cut 64 bits into ``parts`` groups of even size, correlated bits side by side.

    ``together`` counts how often two bits are both set, among ``n`` fingerprints.
    """
    share = np.diag(together) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together / n - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = set(range(64)), []
    for part in range(parts):
        size = (64 - sum(map(len, groups))) // (parts - part)
        group = [min(left)]
        left.remove(group[0])
        while len(group) < size:
            best = max(sorted(left), key=lambda b, g=group: related[b, g].sum())
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def allocate(together: np.ndarray, n: int, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """Thresholds (-1: not probed) for the groups with the least expected cost, and that cost."""
    share = np.diag(together) / n
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        within = [1.0]  # chance that two fingerprints differ in k bits of the group
        for b in group:
            differ = 2 * share[b] * (1 - share[b])
            within = [a * (1 - differ) + c * differ for a, c in zip([*within, 0], [0, *within], strict=True)]
        cost = [0.0]
        for t in range(min(distance, len(group)) + 1):
            probes = sum(comb(len(group), k) for k in range(t + 1))
            cost.append(n * probes + PAIR_COST * n * n / 2 * sum(within[:t + 1]))
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (spent, chosen) in best.items():
            for units, c in enumerate(cost):
                if used + units <= distance + 1:
                    option = (spent + c, [*chosen, units - 1])
                    step[used + units] = min(step.get(used + units, option), option)
        best = step
    return best[distance + 1]


def _probe(plan: list[tuple[list[int], int]]):
    """A row for each partition value that a fingerprint owns or comes near to."""
    masks = []
    for part, (group, reach) in enumerate(plan):
        whole = sum(1 << b for b in group)
        for k in range(reach + 1):
            masks += [(part, whole, sum(1 << b for b in flips)) for flips in combinations(group, k)]

    def run(batches):
        for batch in batches:
            prints = batch.column("print").to_numpy(zero_copy_only=False).view(np.uint64)
            for part, whole, flips in masks:
                bucket = (prints & np.uint64(whole)) ^ np.uint64(flips)
                bucket = (bucket + np.uint64(part + 1)) * np.uint64(0x9E3779B97F4A7C15)
                yield pa.RecordBatch.from_arrays([signed(bucket ^ (bucket >> np.uint64(32))), signed(prints)],
                                                 ["bucket", "print"])
    return run


def link_within(group: np.ndarray, prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Row pairs that connect all rows of a group that near fingerprints connect, one fewer than rows at most.

    ``group`` is sorted.  All pairs of a group are compared, in vectors; only
    those that join two parts not yet connected are returned.
    """
    n = len(group)
    root = np.arange(n)
    ends = np.searchsorted(group, group, side="right")
    rows, links, step = np.arange(n), [], 1
    while len(rows := rows[rows + step < ends[rows]]):
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= distance]
        near = near[root[near] != root[near + step]]
        for i in near.tolist():
            a, b = i, i + step
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((i, i + step))
        if len(near):
            while not np.array_equal(root, flat := root[root]):
                root = flat
        step += 1
    return links


def _link(distance: int):
    def run(batches):
        for table in whole_groups(batches, "bucket", 20_000):
            prints = table.column("print").to_numpy().view(np.uint64)
            links = np.array(link_within(table.column("bucket").to_numpy(), prints, distance), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([signed(prints[links[:, k]]) for k in (0, 1)], ["a", "b"])
    return run


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links that connect all distinct fingerprints within ``distance`` bits of each other, directly or by steps."""
    counted = prints.mapInArrow(_count_bit_pairs, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n").alias("n"))
    together = np.zeros((64, 64))
    for i, j, n in counted.collect():  # 4,096 rows
        together[i, j] = n
    total = max(1, prints.count())
    plans = []
    for parts in range(2, distance + 3):
        groups = group_bits(together, total, parts)
        cost, reach = allocate(together, total, groups, distance)
        plans.append((cost, parts, list(zip(groups, reach, strict=True))))
    plan = min(plans)[2]
    return (prints.mapInArrow(_probe(plan), "bucket long, print long")
            .repartition("bucket").sortWithinPartitions("bucket", "print")
            .mapInArrow(_link(distance), "a long, b long"))


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 3, distance: int = 3) -> DataFrame:
    """The near-duplicate group of every document.

    Documents whose fingerprints differ in ``distance`` bits or fewer are
    linked, and groups are what links connect.  Returns one row per input row:
    the id, ``fingerprint`` (16 hex digits), ``component_id``, the smallest id
    of the group, and ``first``, true for the document that has it.  Texts without words
    (null, empty) have fingerprint zero and are linked like any other.  A null id never
    names a group that has another id.
    """
    texts = keyed_texts(docs, id_col, text_col)
    schema = T.StructType([texts.schema["key"], T.StructField("print", T.LongType())])
    prints = materialize(texts.mapInArrow(_fingerprints(shingle), schema), "prints")
    order = F.struct(F.col("key.id").isNull().alias("none"), F.col("key.id").alias("id"), F.col("key.crc").alias("crc"))
    classes = materialize(prints.groupBy("print").agg(F.min(order).alias("least")), "classes")
    roots = connected_components(near_links(classes.select("print"), distance))
    placed = materialize(classes.join(roots, classes["print"] == roots["node"], "left")
                         .select("print", "least", F.coalesce("root", "print").alias("root")), "placed")
    groups = placed.groupBy("root").agg(F.min("least").alias("least"))
    named = placed.select("print", "root").join(groups, "root").select("print", "least")
    return prints.join(named, "print").select(
        F.col("key.id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("least.id").alias("component_id"), (order == F.col("least")).alias("first"),
        F.col("key.crc").alias("text_crc"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, distance: int = 3) -> DataFrame:
    """The input rows without near-duplicates: of each group the document with the smallest id stays.

    Rows equal in id and text count as one document and stay or go together.
    """
    first = (group_near_duplicates(docs, id_col, text_col, shingle, distance).where("first")
             .select(F.struct(F.col(id_col).alias("id"), F.col("text_crc").alias("crc")).alias("key")).distinct())
    crc = F.crc32(F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")))
    rows = docs.select(F.struct(F.col(id_col).alias("id"), crc.alias("crc")).alias("key"), F.struct(*docs.columns).alias("row"))
    return rows.join(first, "key", "left_semi").select(*(F.col("row")[c].alias(c) for c in docs.columns))
