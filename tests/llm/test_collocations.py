"""Collocations equal a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from dirsift.llm import quotient_filter as qf
from dirsift.llm.collocations import find_collocations
from tests.llm.rows import documents, odd_texts


def plain_collocations(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = "und" if lang is None else lang, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = []
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in phrases.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in phrases.items()):
                continue
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return out


@pytest.mark.parametrize("top", [2000, 7])
def test_equals_plain_count(spark, top):
    rng = random.Random(top)
    texts = odd_texts(7, 60) + ["New York, NEW YORK. new york! a\x1cb\x85c \xa0 d", "Der Fluß; der Fluß\rder Fluß\tder Fluß"] * 4
    texts += [" ".join(rng.choice(["san", "francisco", "bay", "area", "the", "ÉTÉ"]) for _ in range(40)) for _ in range(30)]
    langs = [rng.choice(["en", "fr", None, "", "und"]) for _ in texts]
    docs = documents(spark, texts).drop("lang")
    lang = spark.createDataFrame(list(enumerate(langs, 1)), "doc_id long, lang string")
    docs = docs.join(lang, "doc_id").repartition(3)
    got = find_collocations(docs, least=4, top=top)
    assert sorted(map(tuple, got.collect())) == sorted(plain_collocations(list(zip(langs, texts, strict=True)), 4, top))
    assert find_collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("longest", [2, 4])
@pytest.mark.parametrize("word", [8, 14, 16, 17, 31, 32])
def test_filters_lose_nothing(word, longest):
    rng = np.random.default_rng(word)
    words = rng.integers(0, min(40, 1 << word), 5000) * max(1, ((1 << word) - 1) // 40)
    words[:900] = words[0] or 1  # one count of more than 255
    layout = qf.Layout(longest, word, 3, 5)
    keys = [np.concatenate(k) for k in zip(*(qf.pack_ngrams(words, n, layout) for n in range(2, longest + 1)), strict=True)]
    halves = [qf.build_filters(*qf.summed(*(k[part::2] for k in keys)), layout) for part in (0, 1)]
    got = Counter()
    for number in range(8):
        left, right, counts = qf.merge_filters(number, [h[number] for h in halves if number in h], layout)
        got.update(dict(zip(map(tuple, qf.unpack_ngrams(left, right, layout).tolist()), counts.tolist(), strict=True)))
    want = Counter()
    for n in range(2, longest + 1):
        grams = [tuple(words[i:i + n].tolist()) for i in range(len(words) - n + 1)]
        want.update(g + (0,) * (longest - n) for g in grams if all(g))
    assert got == want
