"""Interleaving keeps every source within one block of its share."""

from pyspark.sql import functions as F

from dirsift.llm import source_mix
from tests.llm.rows import documents


def test_schedule_stays_within_a_block():
    for weights in ([5.0, 3.3, 0.001, 1.9], [n ** 0.5 for n in range(1, 21)], [0.4996, 0.4999, 0.0005], [100.0] + [0.37] * 300):
        served = [0] * len(weights)
        for at, (source, block, slot) in enumerate(source_mix.schedule_blocks(weights, [10 ** 6] * len(weights))):
            served[source] += 1
            assert (block, slot) == (served[source], at)
            if at % 97 == 0 or at < 500:
                assert all(abs(n - (at + 1) * w / sum(weights)) < 1 + 1e-6 for n, w in zip(served, weights, strict=True))
            if at == 60_000:
                break


def test_every_block_has_one_slot():
    served = list(source_mix.schedule_blocks([1.0, 1e-4, 2.0], [5, 40, 0]))
    assert sorted((i, j) for i, j, _ in served) == [(0, j) for j in range(1, 6)] + [(1, j) for j in range(1, 41)]
    assert all(a[2] < b[2] for a, b in zip(served, served[1:], strict=False))


def test_documents_follow_the_weights(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").when(F.col("id") % 2 == 0, "small")
                                    .alias("source"), F.lit("x").alias("mix_slot"))
    mixed = source_mix.mix_sources(docs, {"big": 0.5, "small": 0.3, "other": 0.2}, block=1, frame=10)
    order = [r.mix_source for r in mixed.orderBy("mix_slot", "mix_order").collect()]
    assert len(order) == 3000
    for n in range(1, 1500, 7):  # as long as every source lasts
        assert all(abs(order[:n].count(s) - w * n) < 1 + 1e-9 for s, w in (("big", 0.5), ("small", 0.3), ("other", 0.2)))


def test_every_source_has_its_own_weight(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.concat(F.lit("site"), F.col("id") % 1000).alias("source"))
    mixed = source_mix.mix_sources(docs, source_mix.smoothed_weights(docs), block=1)
    order = [r.mix_source for r in mixed.orderBy("mix_slot", "mix_order").collect()]
    assert all(len(set(order[n:n + 1000])) == 1000 for n in range(0, 6000, 1000))


def test_odd_tables(spark):
    docs = documents(spark, ["a", None, "b b", "b b"], [1, 2, None, None])
    mixed = source_mix.mix_sources(docs, source_mix.smoothed_weights(docs, size="length(text)"), size="length(text)")
    assert mixed.count() == 4
    assert source_mix.mix_sources(docs.limit(0), source_mix.smoothed_weights(docs.limit(0))).count() == 0
