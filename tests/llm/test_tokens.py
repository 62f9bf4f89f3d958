"""Token ids and counts equal those of the tokenizer libraries."""

import pyarrow as pa
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from dirsift.llm import byte_bpe, piece_bpe, word_bpe
from tests.llm.rows import documents, odd_texts

#: Made up to hold what tokenizers treat in special ways.
SPECIAL = ["it's  WE'LL   12345 <|endoftext|> x<|startoftext|>", "é é ΣΑΣ İ   　 ​ ok", "a" * 3000, "!?" * 900,
           "\n\n \r\n tab\t end ", "🙂🙃 👩‍👩‍👧 हिन्दी", "\x00\x01 \x1c\x85 x"]


def test_byte_tokens(spark):
    path = byte_bpe.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    texts = [*odd_texts(4), *SPECIAL]
    with open(path, "rb") as lines:
        ranks = byte_bpe.read_ranks(lines.read().splitlines())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = documents(spark, texts)
    done = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, path), path).collect()
    assert {r.doc_id: r.tokens for r in done} == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts, 1)}
    assert {r.doc_id: bytes(r.decoded) for r in done} == {i: (t or "").encode() for i, t in enumerate(texts, 1)}
    assert byte_bpe.encode_texts(docs.limit(0), path).count() == 0


def test_word_counts(spark):
    path = byte_bpe.tokenizer_file("word_bpe_49k.json")
    texts = [*odd_texts(5), *SPECIAL]
    library = Tokenizer.from_file(path)
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts, 1)}
    got = word_bpe.count_tokens(documents(spark, texts), path, limit=100).collect()
    assert {r.doc_id: r.n_tokens for r in got} == want
    assert all(r.over_limit == (r.n_tokens > 100) and r.n_bytes == len((texts[r.doc_id - 1] or "").encode()) for r in got)


def test_pieces(spark):
    path = byte_bpe.tokenizer_file("piece_bpe_32k.model")
    texts = [*odd_texts(6), *SPECIAL, "  two  spaces ", "▁ ▁▁x", "1234 5\t6", "日本語" * 40, "\ue000 \U0010ffff", "</s><s> <0x0A>"]
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = documents(spark, texts)
    encoded = piece_bpe.encode_pieces(docs, path)
    done = piece_bpe.decode_pieces(encoded.withColumn("decoded", encoded.doc_id), path).collect()
    want = {i: library.encode(t or "") for i, t in enumerate(texts, 1)}
    assert {r.doc_id: r.tokens for r in done} == want
    assert {r.doc_id: r.decoded for r in done} == {i: library.decode(ids) for i, ids in want.items()}
    assert all(r.merged for r in done)
    assert piece_bpe.decode_pieces(piece_bpe.encode_pieces(docs.limit(0), path), path).count() == 0


def test_ids_of_rows_are_lists():
    column = pa.array([[9], None, [], [2, 3], [4]], pa.list_(pa.int32()))
    assert piece_bpe.ids_of_rows(column) == column.to_pylist()
    assert piece_bpe.ids_of_rows(column.slice(1, 3)) == [None, [], [2, 3]]
    assert piece_bpe.ids_of_rows(column.slice(0, 0)) == []


def test_pieces_that_the_library_does_not_confirm():
    encoder = piece_bpe.PieceEncoder(sentencepiece.SentencePieceProcessor(model_file=byte_bpe.tokenizer_file("piece_bpe_32k.model")))
    encoder.order = {}  # as if nothing could be merged
    ids, merged = encoder.encode(["some words", ""])
    assert not merged and ids == [piece_bpe._packed(encoder.library.encode("some words")), b""] and not encoder
