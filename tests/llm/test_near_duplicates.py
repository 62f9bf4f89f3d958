"""Fingerprint groups equal a comparison of all pairs."""

import random

from dirsift.llm import simhash
from tests.llm.rows import documents, odd_texts


def near_texts():
    rng = random.Random(3)
    base = [rng.choice("abcdefghijklmnop") * rng.randrange(1, 4) for _ in range(300)]
    out = odd_texts(2)
    for _ in range(30):  # drifts away from the first text in small steps
        base[rng.randrange(300)] = "new"
        out.append(" ".join(base))
    return out


def components(ids, prints, distance):
    group = {i: {i} for i in ids}
    for a, p in zip(ids, prints, strict=True):
        for b, q in zip(ids, prints, strict=True):
            if (p ^ q).bit_count() <= distance and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
    return {i: min(group[i]) for i in ids}


def test_groups(spark):
    texts = near_texts()
    prints = [simhash.fingerprint((t or "").encode(), 3) for t in texts]
    want = components(range(1, len(texts) + 1), prints, 3)
    docs = documents(spark, texts)
    got = simhash.group_near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in enumerate(prints, 1)}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_odd_tables(spark):
    docs = documents(spark, ["a b c d", "a b c d", "a b c d", None], [None, 4, 4, None])
    got = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.group_near_duplicates(docs).collect()}
    assert got[None, "0" * 16] is None
    assert {v for k, v in got.items() if k[1] != "0" * 16} == {4}
    assert simhash.group_near_duplicates(docs.limit(0)).count() == 0
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
