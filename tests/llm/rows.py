"""Small invented corpora with the odd rows that real ones hold."""

import random

CLASHING = ["key", "rest", "spans", "row", "size", "words", "tokens", "print", "source", "mix_slot", "n_chars", "first", "score"]


def documents(spark, texts, ids=None):
    """Documents with extra columns that are named like the operators' own; ids count from 1 if not given."""
    ids = list(range(1, len(texts) + 1)) if ids is None else ids
    rows = [(i, t, *(f"{c}{n % 3}" for c in CLASHING)) for n, (i, t) in enumerate(zip(ids, texts, strict=True))]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{c} string" for c in CLASHING))


def odd_texts(seed=0, n=40):
    """Nulls, empty and blank texts, exact copies, shared passages and one long text."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["the", "river", "rose", "über", "Ünder", "bridge", "a", "of", "stone", "日本", "x"])
    passage = " ".join(word() for _ in range(14))
    texts = [None, "", "  \n\t", "one"]
    for i in range(n):
        text = " ".join(word() for _ in range(rng.randrange(1, 30)))
        texts.append(f"{text} {passage}\n{text[:20]}" if i % 5 == 0 else text)
    return [*texts, texts[6], texts[6], " ".join(word() for _ in range(3000))]
