"""Byte-level BPE encoding and decoding with numpy.

Texts are cut into pieces by the tokenizer's split pattern.  Pieces of equal
length form a matrix of symbols, one row each.  In every round each row merges
its leftmost pair of least rank; pair ranks come from a hash table, and rows
without a mergeable pair leave the matrix.
"""

from __future__ import annotations

import base64
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dirsift.llm.merging import merge_symbols

#: How texts are cut before merging; pieces are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int64(1) << 40
#: Bytes beyond which a single piece is merged with a heap: a matrix takes as many rounds as a row has merges.
LONG_PIECE = 400


def read_ranks(lines: list[bytes]) -> dict[bytes, int]:
    """The vocabulary of a rank file: base64 token and rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


class PairRanks:
    """Ranks of mergeable symbol pairs in an open hash table that looks up whole arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {(ranks[t[:i]] << 20) | ranks[t[i:]]: r for t, r in ranks.items() for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks}
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.values = np.full(1 << self.bits, NONE, dtype=np.int64)
        keys, values = (np.fromiter(x, np.int64, len(pairs)) for x in (pairs.keys(), pairs.values()))
        slots, self.depth = self._slots(keys), 0
        while len(keys):
            free = np.flatnonzero(self.keys[slots] == -1)
            _, one = np.unique(slots[free], return_index=True)
            placed = free[one]
            self.keys[slots[placed]], self.values[slots[placed]] = keys[placed], values[placed]
            rest = np.ones(len(keys), dtype=bool)
            rest[placed] = False
            keys, values, slots = keys[rest], values[rest], (slots[rest] + 1) & ((1 << self.bits) - 1)
            self.depth += 1

    @cached_property
    def ranks(self) -> dict[int, int]:
        """The same table for single look-ups, built only where a very long piece turns up."""
        used = self.keys >= 0
        return dict(zip(self.keys[used].tolist(), self.values[used].tolist(), strict=True))

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or NONE."""
        keys = ((left << 20) | right).ravel()
        out = np.full(len(keys), NONE)
        open_, slots = np.arange(len(keys)), self._slots(keys)
        for _ in range(self.depth):
            there = self.keys[slots]
            hit = there == keys[open_]
            out[open_[hit]] = self.values[slots[hit]]
            more = ~hit & (there != -1)
            open_, slots = open_[more], (slots[more] + 1) & ((1 << self.bits) - 1)
            if not len(open_):
                break
        return out.reshape(left.shape)


def merge_matrix(symbols: np.ndarray, pair_ranks: PairRanks) -> list[tuple[np.ndarray, np.ndarray]]:
    """Encode rows of equal length.  Returns (row numbers, token matrix) for each final length."""
    rows, done = np.arange(len(symbols)), []
    ranks = pair_ranks(symbols[:, :-1], symbols[:, 1:])
    while len(rows):
        if symbols.shape[1] == 1:
            done.append((rows, symbols))
            break
        at = ranks.argmin(axis=1)
        least = ranks[np.arange(len(rows)), at]
        over = least == NONE
        if over.any():
            done.append((rows[over], symbols[over]))
            rows, symbols, ranks, at, least = (x[~over] for x in (rows, symbols, ranks, at, least))
        n, width = symbols.shape
        line = np.arange(n)
        symbols[line, at] = least  # a merged symbol's id is its rank
        keep = np.ones((n, width), dtype=bool)
        keep[line, at + 1] = False
        symbols = symbols[keep].reshape(n, width - 1)
        ranks = ranks[keep[:, 1:]].reshape(n, width - 2)
        for shift in (-1, 0):
            near = np.flatnonzero((at + shift >= 0) & (at + shift < width - 2))
            place = at[near] + shift
            ranks[near, place] = pair_ranks(symbols[near, place], symbols[near, place + 1])
    return done


class Encoder:
    """Token ids of texts; ids of pieces are remembered up to a bounded number.

    Ids are held as the bytes of 32-bit integers, which take a fifth of the memory of Python lists.
    """

    def __init__(self, single: np.ndarray, pair_ranks: PairRanks, pattern: str = SPLIT_PATTERN, remember: int = 250_000):
        self.split = regex.compile(pattern).findall
        self.single, self.pair_ranks, self.known, self.remember = single, pair_ranks, {}, remember

    def learn(self, pieces: set[str]) -> None:
        by_length: dict[int, list[str]] = {}
        for piece in pieces:
            by_length.setdefault(len(piece.encode()), []).append(piece)
        for size, group in by_length.items():
            if size > LONG_PIECE:
                self.known.update((piece, self.merge_long(piece.encode())) for piece in group)
                continue
            for part in range(0, len(group), 1 << 15):
                block = group[part:part + (1 << 15)]
                matrix = self.single[np.frombuffer("".join(block).encode(), np.uint8)].reshape(-1, size)
                for rows, tokens in merge_matrix(matrix, self.pair_ranks):
                    ids, width = tokens.astype(np.int32).tobytes(), 4 * tokens.shape[1]
                    self.known.update(zip(map(block.__getitem__, rows.tolist()),
                                          [ids[i:i + width] for i in range(0, len(ids), width)], strict=True))

    def merge_long(self, raw: bytes) -> bytes:
        pairs = self.pair_ranks.ranks
        start = self.single[np.frombuffer(raw, np.uint8)].tolist()
        return np.array(merge_symbols(start, lambda a, b: (r := pairs.get((a << 20) | b)) is not None and (r, r) or None),
                        dtype=np.int32).tobytes()

    def encode(self, texts: list[str]) -> pa.ListArray:
        """A list of token ids for each text."""
        if len(self.known) > self.remember:
            self.known.clear()
        pieces = [self.split(text) for text in texts]
        self.learn(set().union(*pieces) - self.known.keys())
        ids = [b"".join(map(self.known.__getitem__, p)) for p in pieces]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def token_bytes(tokens: pa.ListArray, vocabulary: pa.BinaryArray) -> pa.BinaryArray:
    """The joined bytes of each list of token ids; null for a null list."""
    ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(tokens), 0).to_pylist()])
    words = vocabulary.take(tokens.flatten())
    if words.null_count:
        raise ValueError("token ids that the vocabulary does not have")
    _, places, data = words.buffers()
    joined = np.frombuffer(places, np.int32, len(words) + 1)[ends] if len(words) else np.zeros(len(ends), np.int32)
    texts = pa.Array.from_buffers(pa.binary(), len(tokens), [None, pa.py_buffer(joined.tobytes()), data or pa.py_buffer(b"")])
    return pc.if_else(tokens.is_valid(), texts, None)


def load_ranks(df: DataFrame, path: str) -> dict[bytes, int]:
    """Read a rank file by a path that Spark or, failing a scheme, the local machine can open."""
    if "://" not in path:
        with open(path, "rb") as lines:
            return read_ranks(lines.read().splitlines())
    return read_ranks([bytes(r["value"], "ascii") for r in df.sparkSession.read.text(path).collect()])


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def encode_texts(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``tokens`` of every text.  Null and empty texts have no tokens; every row is kept."""
    ranks = load_ranks(docs, rank_path)
    single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
    tables = docs.sparkSession.sparkContext.broadcast((single, PairRanks(ranks)))  # as large as the vocabulary

    def run(batches):
        encoder = Encoder(*tables.value)
        for batch in batches:
            for part in range(0, batch.num_rows, 256):
                piece = batch.slice(part, 256)
                ids = encoder.encode([t or "" for t in piece.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([piece.column(0), ids], [id_col, "tokens"])

    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    return rows.mapInArrow(run, T.StructType([rows.schema[0], T.StructField("tokens", T.ArrayType(T.IntegerType()))]))


def decode_tokens(encoded: DataFrame, rank_path: str, tokens_col: str = "tokens") -> DataFrame:
    """Add ``decoded``, the bytes that the tokens stand for (null for null tokens)."""
    names = {rank: token for token, rank in load_ranks(encoded, rank_path).items()}
    vocabulary = encoded.sparkSession.sparkContext.broadcast(
        pa.array([names.get(i) for i in range(max(names) + 1)], pa.binary()))  # one vocabulary

    def run(batches):
        for batch in batches:
            column = batch.schema.get_field_index(tokens_col)
            for part in range(0, batch.num_rows, 256):
                piece = batch.slice(part, 256)
                yield pa.RecordBatch.from_arrays([*piece.columns, token_bytes(piece.column(column), vocabulary.value)],
                                                 [*piece.schema.names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))
