"""The closest choice to a mistyped filter, compared with all choices."""

import random

from dirsift.operators.suggestions import closest_choices


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_equals_a_comparison_with_every_choice(spark):
    """Invented words of few letters, so that many choices are equally close; short, long and non-Latin ones too."""
    rng = random.Random(4)
    word = lambda longest: "".join(rng.choice("abcé😀") for _ in range(rng.randrange(1, longest)))
    choices = sorted({(f, word(12)) for f in ("x", "y") for _ in range(80)} | {("x", "a" * 40)})
    texts = {(f, word(16)) for f in ("x", "y") for _ in range(120)} | {("x", ""), ("x", "q" * 300), ("y", "a" * 38), ("x", "a" * 38), ("none", "a"), ("x", None)}
    got = closest_choices(spark.createDataFrame(sorted(texts, key=str), "facet string, text string"), spark.createDataFrame(
        [(f, k, i, k.upper()) for i, (f, k) in enumerate(choices)], "facet string, key string, place int, choice string"))
    want = []
    for f, t in texts:
        if f != "none" and t is not None:
            d, _, c = min((_distance(t, k), i, k.upper()) for i, (g, k) in enumerate(choices) if g == f)
            want.append((f, t, c, d))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert {d for *_, d in want} >= {0, 1, 2, 3, 5}
