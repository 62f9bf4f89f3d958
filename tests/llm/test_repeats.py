"""Repeated passages and strings equal a count of every window."""

import re
from collections import Counter

import pytest

from dirsift.llm import passages, substring_dedup, suffix_dedup
from tests.llm.rows import documents, odd_texts


def uncovered(sequences, length):
    """Per sequence, for each unit whether no repeated window covers it."""
    counts = Counter(tuple(s[i:i + length]) for s in sequences for i in range(len(s) - length + 1))
    for s in sequences:
        free = [True] * len(s)
        for i in range(len(s) - length + 1):
            if counts[tuple(s[i:i + length])] > 1:
                free[i:i + length] = [False] * length
        yield free


def ids_for(texts):
    """Ids with nulls and one that stands on two different texts."""
    return [None, None, 7, 7, *range(10, 6 + len(texts))]


@pytest.mark.parametrize("crowd", [4000, 2])
def test_passages(spark, monkeypatch, crowd):
    monkeypatch.setattr(passages, "CROWD", crowd)
    texts = odd_texts()
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    want = [(i, len(w), free.count(False), " ".join(x for x, f in zip(w, free) if f))
            for i, w, free in zip(ids_for(texts), words, uncovered(words, 6))]
    got = substring_dedup.remove_repeated_passages(documents(spark, texts, ids_for(texts)), length=6).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_strings(spark):
    texts = odd_texts(1)
    raw = [(t or "").encode() for t in texts]
    want = [(i, len(b), free.count(False), bytes(x for x, f in zip(b, free) if f))
            for i, b, free in zip(ids_for(texts), raw, uncovered(raw, 20))]
    done = suffix_dedup.remove_repeated_strings(documents(spark, texts, ids_for(texts)), length=20, keep_first=False)
    got = [(r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in done.collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_first_copy_stays(spark):
    copy = "a passage that stands twice"
    docs = documents(spark, [f"x {copy} y", f"u {copy} v", None])
    kept = {r.doc_id: bytes(r.kept).decode() for r in suffix_dedup.remove_repeated_strings(docs, length=12).collect()}
    assert kept == {1: f"x {copy} y", 2: "uv", 3: ""}


@pytest.mark.parametrize("crowd", [4000, 2])
def test_one_copy_of_each_passage_stays(spark, monkeypatch, crowd):
    monkeypatch.setattr(passages, "CROWD", crowd)
    texts = odd_texts(3)
    seen, want = set(), {}
    for i, text in enumerate(texts, 1):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        free = [True] * len(words)
        for k in range(len(words) - 5):
            window = tuple(words[k:k + 6])
            if window in seen:
                free[k:k + 6] = [False] * 6
            seen.add(window)
        want[i] = text if all(free) else " ".join(w for w, f in zip(words, free) if f)
    got = {r.doc_id: r.text for r in substring_dedup.strip_repeated_passages(documents(spark, texts), length=6).collect()}
    assert got == want
    assert sum(t != w for t, w in zip(texts, want.values())) > 5


def test_stripped_texts_keep_their_columns(spark):
    docs = documents(spark, ["a b c d  e", "z a b c d y", None])
    done = substring_dedup.strip_repeated_passages(docs, length=4, keep_first=False)
    assert done.columns == docs.columns
    assert {r.doc_id: r.text for r in done.collect()} == {1: "e", 2: "z y", 3: None}
    assert substring_dedup.strip_repeated_passages(docs.limit(0)).count() == 0
    assert suffix_dedup.remove_repeated_strings(docs.limit(0)).count() == 0
