"""Aligned tokens equal a plain count over all links, and runs merge like a counter."""

import hashlib
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from dirsift.llm import pair_runs
from dirsift.llm.byte_bpe import tokenizer_file
from dirsift.llm.token_alignment import align_tokenizers
from dirsift.llm.word_bpe import byte_letters
from tests.llm.rows import documents, odd_texts


def plain_alignment(texts):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    found = []
    for text in texts:
        a = library.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = pieces.encode(text or "")
        raw_a = [bytes(byte_of[c] for c in library.id_to_token(i)) for i in a]
        raw_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(raw_a) != (" " + text).encode() or b"".join(raw_b) != (" " + text).encode():
            found.append([])
            continue
        ends = [np.cumsum([len(x) for x in raw]).tolist() for raw in (raw_a, raw_b)]
        groups, shared = [([], [])], set(ends[0]) & set(ends[1])
        ia = ib = 0
        for end in sorted(shared):
            while ia < len(a) and ends[0][ia] <= end:
                groups[-1][0].append(a[ia])
                ia += 1
            while ib < len(b) and ends[1][ib] <= end:
                groups[-1][1].append(b[ib])
                ib += 1
            groups.append(([], []))
        found.append(groups[:-1])
    links = [Counter((x, y) for ga, gb in groups for x in ga for y in gb) for groups in found]
    held = Counter(p for link in links for p in link)
    best = Counter()
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    for groups, link in zip(found, links, strict=True):
        written = ";".join(f"{','.join(map(str, ga))}|{','.join(map(str, gb))}" for ga, gb in groups)
        yield (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(link.values()),
               sum(n for p, n in link.items() if held[p] == best[p[0]]), sum(n * held[p] for p, n in link.items()),
               hashlib.sha256(written.encode()).hexdigest() if groups else "")


def test_equals_plain_count(spark):
    rng = random.Random(3)
    strange = ["▁ literal", "<|endoftext|> </s>", "a\x00b \x85   x", "日本語の文 ßåå 🙂🙃👩‍👩‍👧", " ", "\n\n", "  lead", "x" * 700, "́‍" * 300,
               "".join(chr(rng.choice([rng.randrange(32, 0x3000), rng.randrange(0x10000, 0x10ffff)])) for _ in range(900))]
    texts = [*odd_texts(8), *strange, *(" ".join(rng.choice(["Token", "tokens", "aligned,", "über"]) for _ in range(50)) for _ in range(20))]
    docs = documents(spark, texts)
    want = [(i, *row) for i, row in enumerate(plain_alignment(texts), 1)]
    for block in (3 << 20, 500):
        got = align_tokenizers(docs, tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"), block=block)
        assert sorted(map(tuple, got.collect())) == want
    assert align_tokenizers(docs.limit(0), tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")).count() == 0


def test_runs_longer_than_a_frame(monkeypatch):
    monkeypatch.setattr(pair_runs, "FRAME", 7)
    rng = np.random.default_rng(1)
    want, runs = Counter(), []
    for _ in range(9):
        keys = np.unique(rng.integers(0, 90, 40))
        counts = rng.integers(1, 5, len(keys))
        want.update(dict(zip(keys.tolist(), counts.tolist(), strict=True)))
        runs.append(pair_runs.write_run(keys, counts))
    merged = pair_runs.store_run(pair_runs.merge_runs(runs))
    assert len(merged) > 5 and list(pair_runs.read_run(merged)) == sorted(want.items())
