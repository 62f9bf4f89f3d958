"""Quality measures equal a plain count, and the order of the rules never changes the verdict."""

import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from dirsift.llm import quality
from tests.llm.rows import documents, odd_texts

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words, seen, repeated = WORDS.findall(text or ""), set(), 0
    for line in (text or "").split("\n"):
        if WORDS.search(line):
            repeated += line in seen
            seen.add(line)
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(grams)
    covered = {i + k for i, g in enumerate(grams) if counts[g] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)


def test_measures(spark):
    texts = [*odd_texts(6), "a # b\na # b\n\n \n \nc", "x y z x y z x", "<a> | 50%"]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in quality.measure_quality(docs).collect()}
    for i, text in enumerate(texts, 1):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(text)
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert r.kept <= (not r.base_failed)
    assert sorted(r.doc_id for r in quality.keep_good(docs).collect()) == sorted(i for i, r in got.items() if r.kept)
    assert quality.measure_quality(docs.limit(0)).count() == 0


def test_order_does_not_matter(spark):
    docs = documents(spark, [*odd_texts(7), " ".join(f"word{i}" for i in range(80))])
    orders = [order for n, order in enumerate(permutations(quality.RULES)) if n % 40 == 0]
    verdicts = docs.select(*(quality.passes(F.col("text"), list(order)).alias(f"o{n}") for n, order in enumerate(orders))).collect()
    assert all(len(set(row)) == 1 for row in verdicts)
    assert verdicts[-1][0] is True
