"""Remove byte strings that a corpus holds more than once, by suffix order.

The suffixes of the regions that may repeat are sorted.  For each suffix, the
nearest neighbours in that order that stand earlier in the corpus (previous
and next smaller position) share the longest prefix with it; that is its
longest previous factor.  With positions reversed the same pass gives the
longest later factor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dirsift.llm.frames import keyed_texts
from dirsift.llm.passages import merge_spans, repeated_spans

#: A random 64-bit number for each byte value.
BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 64, 256, dtype=np.uint64)


def byte_hashes(text: bytes) -> np.ndarray:
    return BYTE_CODES[np.frombuffer(text, dtype=np.uint8)]


def suffix_order(suffixes: list[bytes]) -> tuple[list[int], list[int]]:
    """Suffixes of equal length in sorted order, and the prefix that each shares with the one before it."""
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    size = len(suffixes[0])
    rows = np.frombuffer(b"".join([suffixes[i] for i in order]), dtype=np.uint8).reshape(-1, size)
    differ = rows[1:] != rows[:-1]
    return order, [0, *np.where(differ.any(axis=1), differ.argmax(axis=1), size).tolist()]


def longest_previous_factor(position: list[int], shared: list[int]) -> list[int]:
    """For suffixes in sorted order, the longest prefix shared with a suffix at a smaller position.

    ``shared[i]`` is the prefix that suffixes i - 1 and i have in common.
    """
    longest = [0] * len(position)
    open_: list[tuple[int, int]] = []  # suffixes without a next smaller position yet, and their prefix with the one below
    for i, common in enumerate(shared):
        while open_ and position[open_[-1][0]] > position[i]:
            j, below = open_.pop()
            longest[j] = max(below, common)
            common = min(common, below)
        open_.append((i, common if open_ else 0))
    for j, below in open_:
        longest[j] = below
    return longest


def _repeated_bytes(length: int, keep_first: bool):
    def repeated(table: pa.Table, n: np.ndarray) -> np.ndarray:
        texts, first = table.column("text").to_pylist(), table.column("first").to_pylist()
        if keep_first:  # from here on the rows' order is that of the corpus
            keys = table.column("key").to_pylist()
            rank = sorted(range(len(texts)), key=lambda i: (keys[i]["id"] is not None, keys[i]["id"], keys[i]["crc"], first[i]))
        else:
            rank = range(len(texts))
        begins = np.cumsum(n) - n
        flat = np.concatenate([np.arange(begins[i], begins[i] + n[i]) for i in rank])
        suffixes = [texts[i][s:s + length] for i in rank for s in range(n[i])]
        order, shared = suffix_order(suffixes)
        found = np.array(longest_previous_factor(order, shared)) >= length
        if not keep_first:
            found |= np.array(longest_previous_factor([-p for p in order], shared)) >= length
        flags = np.zeros(len(flat), dtype=bool)
        flags[flat[np.array(order)[found]]] = True
        return flags
    return repeated


def _without_spans(batches):
    for batch in batches:
        out = []
        texts = batch.column("text")
        for row, spans in enumerate(batch.column("spans").to_pylist()):
            text = texts[row].as_py()
            kept, at, runs = [], 0, merge_spans(spans)
            for start, end in runs:
                kept.append(text[at:start])
                at = end
            kept = b"".join([*kept, text[at:]])
            out.append((len(text), len(text) - len(kept), len(runs), kept))
        n, removed, runs, kept = zip(*out, strict=True) if out else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), *(pa.array(x, pa.int64()) for x in (n, removed, runs)), pa.array(kept, pa.binary())],
            ["key", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            length: int = 200, keep_first: bool = True) -> DataFrame:
    """Drop every byte covered by a string of ``length`` bytes that the corpus holds more than once.

    With ``keep_first`` the earliest copy (by id, then place) stays; otherwise
    all copies go.  Strings are judged on the input and never span two rows.
    Returns one row per input row: the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (separate cuts) and ``kept``, the remaining bytes, which may
    begin or end inside a character.  A null text is empty.  Null and repeated
    ids are kept, each row with its own result; of rows equal in id and text,
    none counts as the earlier one and both lose what stands elsewhere.
    """
    texts = keyed_texts(docs, id_col, text_col)
    spans = repeated_spans(texts, byte_hashes, lambda text: lambda a, b: text[a:b],
                           _repeated_bytes(length, keep_first), length, max(1, length // 4), keep_first)
    schema = T.StructType([texts.schema["key"], *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")),
                           T.StructField("kept", T.BinaryType())])
    done = texts.join(spans, "key", "left").mapInArrow(_without_spans, schema)
    return done.selectExpr(f"key.id AS `{id_col}`", "n_bytes", "n_removed", "n_spans", "kept")
