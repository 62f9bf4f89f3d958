"""Encode and decode texts with merge-type SentencePiece vocabularies.

A text is cut into stretches that no piece of the vocabulary can span.  In each
stretch all adjacent symbol pairs that form a piece wait in an agenda ordered
by score; the best one, leftmost first, is merged until none is left.  Symbols
outside the vocabulary become byte pieces.  In every Arrow batch the stretches
not met before are checked against the sentencepiece library.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import accumulate
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What vocabularies write for a space.
SPACE = "▁"
#: Longest stretch that is remembered, in characters; longer ones are merged with a heap.
SHORT = 40
NEVER = math.inf


def read_model(df: DataFrame, path: str) -> bytes:
    """The bytes of a model file, by a path that Spark or, without a scheme, the local machine can open."""
    if "://" in path:
        return bytes(df.sparkSession.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


class PieceEncoder(dict):
    """Piece ids of texts; those of short stretches are remembered up to a bounded number."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor, remember: int = 250_000):
        super().__init__()
        self.library, self.new, self.older = model, [], {}
        names = {i: model.id_to_piece(i).replace(SPACE, " ") for i in range(model.get_piece_size())}
        self.bytes = {int(name[3:5], 16): i for i, name in names.items() if model.is_byte(i)}
        self.ids = {name: i for i, name in names.items()
                    if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.order = {name: -model.get_score(i) for name, i in self.ids.items() if len(name) > 1}
        self.unknown = model.unk_id()
        self.remember = remember
        self.stretches = self._pattern().findall

    def _pattern(self) -> re.Pattern:
        """Stretches begin at a space that follows something else, and around ASCII characters that stand in no longer piece."""
        if any(" " in name.lstrip(" ") for name in self.order):
            return re.compile(".+", re.DOTALL)
        used = set().union(*self.order)
        alone = "".join(re.escape(c) for c in map(chr, range(128)) if c != " " and c not in used)
        return re.compile(f"[{alone}]| *[^ {alone}]+| +" if alone else " *[^ ]+| +")

    def merge(self, stretch: str) -> bytes:
        """Ids of one stretch, as 32-bit integers."""
        symbols = self.merge_short(list(stretch)) if len(stretch) <= SHORT else self.merge_long(list(stretch))
        ids = array("i")
        for symbol in symbols:
            if (piece := self.ids.get(symbol)) is not None:
                ids.append(piece)
            else:
                ids.extend([self.bytes[b] for b in symbol.encode()] if self.bytes else [self.unknown])
        return ids.tobytes()

    def merge_short(self, symbols: list[str]) -> list[str]:
        """Merge with an agenda that is searched for its best pair, which is fastest for a few symbols."""
        order = self.order.get
        agenda = [order(pair, NEVER) for pair in map(add, symbols, symbols[1:])]
        while agenda and (best := min(agenda)) != NEVER:
            i = agenda.index(best)
            symbols[i:i + 2] = [pair := symbols[i] + symbols[i + 1]]
            del agenda[i]
            if i < len(agenda):
                agenda[i] = order(pair + symbols[i + 1], NEVER)
            if i:
                agenda[i - 1] = order(symbols[i - 1] + pair, NEVER)
        return symbols

    def merge_long(self, symbols: list[str]) -> list[str]:
        """Merge with a heap as agenda; the time grows as n log n."""
        order, n = self.order, len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(order[pair], i, pair) for i, pair in enumerate(map(add, symbols, symbols[1:])) if pair in order]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            if not symbols[i] or j == n or symbols[i] + symbols[j] != pair:
                continue  # one of the two has been merged since
            symbols[i], symbols[j], after[i] = pair, "", after[j]
            if (k := after[j]) < n:
                before[k] = i
                if (more := pair + symbols[k]) in order:
                    heappush(agenda, (order[more], i, more))
            if (h := before[i]) >= 0 and (more := symbols[h] + pair) in order:
                heappush(agenda, (order[more], h, more))
        return list(filter(None, symbols))

    def __missing__(self, stretch: str) -> bytes:
        if (ids := self.older.pop(stretch, None)) is None:
            ids = self.merge(stretch)
            self.new.append(stretch)
        if len(stretch) <= SHORT:
            self[stretch] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.stretches(" " + text.replace(SPACE, " ")))) if text else b""

    def encode(self, texts: list[str]) -> tuple[list[bytes], bool]:
        """The ids of each text, as 32-bit integers, and whether they are those of the library.

        The library encodes one text made of all stretches that are new in
        ``texts``.  If it disagrees, as under a model that normalises texts, the
        texts are encoded by the library alone.
        """
        if len(self) > self.remember:  # what is not met again before the next time is forgotten
            self.older = dict(self)
            self.clear()
        self.new = []
        ids = list(map(self._encode, texts))
        new, self.new = self.new, []
        unseen = "\n".join(["", *new])
        if not new or self._encode(unseen) == _packed(self.library.encode(unseen)):
            return ids, True
        self.clear()
        return list(map(_packed, self.library.encode(texts, num_threads=1))), False


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


@lru_cache(1)
def load_encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model; later tasks of the same Python worker find what earlier ones remembered."""
    return PieceEncoder(sentencepiece.SentencePieceProcessor(model_proto=model))


def id_lists(ids: list[bytes]) -> pa.ListArray:
    """Packed 32-bit ids as an Arrow column of lists."""
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def ids_of_rows(column: pa.ListArray) -> list[list[int] | None]:
    """The ids of each row as a list, null rows as None; all ids of the column are converted at once."""
    ids = column.flatten().to_numpy(zero_copy_only=False).tolist()
    sizes = column.value_lengths().to_pylist()
    ends = accumulate(size or 0 for size in sizes)
    return [None if size is None else ids[end - size:end] for size, end in zip(sizes, ends)]


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``tokens`` of every text, and ``merged``.

    ``merged`` is false where the library did not confirm the merges and its own
    ids are returned, as under a model that normalises texts.  Null and empty
    texts have no tokens.  Every input row gives one row, repeated ones
    included; other columns are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(docs, model_path))  # one vocabulary

    def run(batches):
        encoder = load_encoder(model.value)
        for batch in batches:
            for part in range(0, batch.num_rows, 256):
                piece = batch.slice(part, 256)
                ids, merged = encoder.encode([t or "" for t in piece.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([piece.column(0), id_lists(ids), pa.array([merged] * len(ids), pa.bool_())],
                                                 [id_col, "tokens", "merged"])

    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    return rows.mapInArrow(run, T.StructType([rows.schema[0], T.StructField("tokens", T.ArrayType(T.IntegerType())),
                                              T.StructField("merged", T.BooleanType())]))


def decode_pieces(encoded: DataFrame, model_path: str, tokens_col: str = "tokens") -> DataFrame:
    """Add ``decoded``, the text that the ids stand for (null for null tokens), in place of a column of that name."""
    model = encoded.sparkSession.sparkContext.broadcast(read_model(encoded, model_path))  # one vocabulary
    kept = [c for c in encoded.columns if c != "decoded"]

    def run(batches):
        library = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            for part in range(0, batch.num_rows, 256):
                piece = batch.slice(part, 256)
                tokens = ids_of_rows(piece.column(tokens_col))
                texts = iter(library.decode([t for t in tokens if t is not None]))
                decoded = pa.array([None if t is None else next(texts) for t in tokens], pa.string())
                yield pa.RecordBatch.from_arrays([*map(piece.column, kept), decoded], [*kept, "decoded"])

    schema = T.StructType([*(encoded.schema[c] for c in kept), T.StructField("decoded", T.StringType())])
    return encoded.select(*kept, *([] if tokens_col in kept else [tokens_col])).mapInArrow(run, schema)
