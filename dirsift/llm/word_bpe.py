"""Count the tokens of texts under a word-level BPE vocabulary.

A word's count is its number of initial symbols minus the merges that apply:
adjacent pairs wait in a heap, the one of lowest rank is popped again and
again, and a linked list joins its neighbours.  No token ids are produced.
"""

from __future__ import annotations

import json
import re
import unicodedata
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Unicode white space.
SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class TokenCounter(dict):
    """Token counts of strings without white space, remembered up to a bounded number."""

    def __init__(self, config: dict, remember: int = 1_000_000):
        super().__init__()
        self.remember = remember
        model, self.end = config["model"], config["model"]["end_of_word_suffix"]
        ids = model["vocab"]
        self.letters = [ids[c] for c in byte_letters()]
        self.last = [ids[c + self.end] for c in byte_letters()]
        pairs = (p.split(" ") if isinstance(p, str) else p for p in model["merges"])
        self.merges = {(ids[a] << 20) | ids[b]: (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.pieces = regex.compile(config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        special = sorted((t["content"] for t in config["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")

    def __missing__(self, chunk: str) -> int:
        if len(self) > self.remember:
            self.clear()
        self[chunk] = n = sum(map(self.count_piece, self.pieces(chunk)))
        return n

    def count_piece(self, piece: str) -> int:
        """Initial symbols minus merges."""
        raw, merges = piece.encode(), self.merges
        n = size = len(raw)
        symbols = [self.letters[b] for b in raw[:-1]] + [self.last[raw[-1]]]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = []
        for i in range(n - 1):
            if found := merges.get((symbols[i] << 20) | symbols[i + 1]):
                heap.append((found[0], i, found[1], symbols[i], symbols[i + 1]))
        heapify(heap)
        while heap:
            _, i, merged, left, right = heappop(heap)
            j = after[i]
            if j >= n or symbols[i] != left or symbols[j] != right:
                continue  # one of the two has been merged since
            size -= 1
            symbols[i], symbols[j], after[i] = merged, -1, after[j]
            if (k := after[j]) < n:
                before[k] = i
                if found := merges.get((merged << 20) | symbols[k]):
                    heappush(heap, (found[0], i, found[1], merged, symbols[k]))
            if (h := before[i]) >= 0 and (found := merges.get((symbols[h] << 20) | merged)):
                heappush(heap, (found[0], h, found[1], symbols[h], merged))
        return size

    def count(self, text: str) -> int:
        """Tokens of a text; the vocabulary's special strings count one each."""
        parts = self.special.split(text)
        n = len(parts) - 1
        for part in parts:
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            n += sum(map(self.__getitem__, filter(None, SPACE.split(plain))))
        return n


def count_tokens(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 2048) -> DataFrame:
    """Tokens of every text, and whether they exceed ``limit``.

    Returns the id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.  Null
    and empty texts have none of either; every input row gives one row.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        config = docs.sparkSession.sparkContext.broadcast(json.load(file))  # one vocabulary

    def run(batches):
        counter = TokenCounter(config.value)
        for batch in batches:
            counts = [counter.count(t.as_py() or "") for t in batch.column("_text")]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                                             [id_col, "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    schema = T.StructType([rows.schema[0], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return rows.mapInArrow(run, schema).withColumn("over_limit", F.col("n_tokens") > limit)
