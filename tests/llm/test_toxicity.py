"""Held-out accuracy on made-up insults, misspelt ones included."""

import random

from dirsift.llm import toxicity
from tests.llm.rows import documents


def texts_and_labels(n, insults, seed):
    rng = random.Random(seed)
    labels = [int(rng.random() < 0.3) for _ in range(n)]
    plain = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 8))) for _ in range(200)]
    return [" ".join(rng.choice(insults) if toxic and rng.random() < 0.1 or i == 3 and toxic else rng.choice(plain) for i in range(40))
            for toxic in labels], labels


def test_held_out(spark):
    texts, labels = texts_and_labels(400, ["blockhead", "dunderhead"], 1)
    docs = documents(spark, texts)
    marks = spark.createDataFrame(list(enumerate(labels, 1)) + [(None, 1), (2, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, marks)
    others, truth = texts_and_labels(200, ["blokhead", "blockheads", "dunderheaded"], 2)
    got = {r.doc_id: r for r in toxicity.score_toxicity(documents(spark, [*others, None, ""]), model).collect()}
    assert sum(got[i].predicted == t for i, t in enumerate(truth, 1)) >= 190
    assert got[201].score == got[202].score < 0.3
    assert len(got) == 202


def test_no_labels(spark):
    docs = documents(spark, ["a", None])
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score for r in toxicity.score_toxicity(docs, model).collect()] == [0.5, 0.5]
