"""Nearest codes equal a comparison with every code."""

import random

import numpy as np
import pytest

from dirsift.llm import hamming_search


@pytest.mark.parametrize("k", [1, 7])
def test_nearest(spark, k, monkeypatch):
    monkeypatch.setattr(hamming_search, "SHARD", 150)  # several shards and pieces
    monkeypatch.setattr(hamming_search, "PIECE", 3)
    rng = random.Random(k)
    seeds = [rng.getrandbits(64) for _ in range(40)]
    codes = [rng.choice(seeds) ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(9))) for _ in range(400)]
    codes = [c - (1 << 64) if c >> 63 else c for c in codes if c < 1 << 64] + [0, 0, 0]
    rows = [(i, c) for i, c in enumerate(codes)] + [(9000, None)]
    known = spark.createDataFrame(rows, "id long, code long")
    got = hamming_search.nearest_codes(known, known.where("id % 50 = 0").union(known.where("id % 100 = 0")), k=k).collect()
    mask = (1 << 64) - 1
    for q in range(0, len(codes), 50):
        want = sorted((((c ^ codes[q]) & mask).bit_count(), i) for i, c in enumerate(codes))[:k]
        assert sorted((r.rank, r.distance, r.id) for r in got if r.query_id == q) == [(n, *w) for n, w in enumerate(want, 1)]
    assert not [r for r in got if r.query_id == 9000 or r.id == 9000]


def test_few_and_no_codes(spark):
    known = spark.createDataFrame([(1, 5), (2, 4)], "id long, code long")
    assert hamming_search.nearest_codes(known, known, k=10).count() == 4
    assert hamming_search.nearest_codes(known.limit(0), known.limit(0)).count() == 0


def test_search_within_a_shard_equals_all_distances():
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 1 << 63, 5000).astype(np.uint64) * np.uint64(2) + rng.integers(0, 2, 5000).astype(np.uint64)
    tables = hamming_search.SegmentTables(codes)
    for i, code in enumerate([*codes[:20], *(codes[20:40] ^ np.uint64(0b1011))]):
        places, distances = tables.nearest(i, code, 10)
        away = np.bitwise_count(codes ^ code)
        want = np.lexsort((np.arange(len(codes)), away))[:10]
        assert places.tolist() == want.tolist() and distances.tolist() == away[want].tolist()
