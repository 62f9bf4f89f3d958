"""The stages hand on what they keep, over a folder with odd documents."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents


def test_stages(spark, scratch):
    good = [" ".join(f"{stem}{i}" for i in range(90)) for stem in ("oak", "elm", "ash")]
    shared = " ".join(f"shared{i}" for i in range(40))
    texts = [*good, good[0], f"{good[1]} {shared} more", f"{shared} {' '.join(f'fir{i}' for i in range(90))}", None, "", "too short"]
    documents(spark, texts).select("doc_id", "text", "source", "n_chars").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert {1, 3, 6} <= got.keys() <= {1, 2, 3, 5, 6}
    assert got[1].decoded == good[0]
    assert all(r.n_tokens == len(r.tokens) for r in got.values())
    assert sum(shared in r.decoded for r in got.values()) == 1  # one copy of a passage stays
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), scratch).columns == docs.columns


def test_encoding_keeps_the_mixed_order(spark, scratch):
    size = F.when(F.col("doc_id") < 300, 1).otherwise(40)  # the last files are the largest, which a scan reads first
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.expr("repeat(uuid(), 9)").alias("word"))
    docs = docs.select("doc_id", F.array_join(F.array_repeat("word", size), " ").alias("text"))
    docs.repartitionByRange(8, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{scratch}/mixed")
    corpus_pipeline.encode_documents(spark, spark.read.parquet(f"{scratch}/mixed"), scratch).write.parquet(f"{scratch}/tokens")
    rows = spark.read.parquet(f"{scratch}/tokens").select("doc_id", "place", "_metadata.file_name", "_metadata.row_index").collect()
    assert [r.doc_id for r in sorted(rows, key=lambda r: (r.file_name, r.row_index))] == list(range(400))
    assert all(r.place == r.doc_id + 1 for r in rows)
