"""Remove word passages that a corpus holds more than once, by level-wise doubling.

Windows of a few words are compared first.  Those repeated are extended to
twice their length and compared again, until the wanted length is reached or
no candidate survives.  The first level counts windows over the whole corpus;
the later ones run over the regions that it leaves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dirsift.llm.frames import keyed_texts
from dirsift.llm.passages import merge_spans, repeated_spans, window_hashes


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 150_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = WordHashes()


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the words of a text; white space is the six ASCII characters."""
    return np.array([_hashes[w] for w in text.split()], dtype=np.uint64)


def _cut_words(text: bytes):
    words = text.split()
    return lambda start, end: b" ".join(words[start:end])


def occurs_again(values: np.ndarray) -> np.ndarray:
    """True for each value that the array holds more than once."""
    _, which, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[which] > 1


def doubled_windows(units: np.ndarray, starts: np.ndarray, first: int, length: int) -> np.ndarray:
    """Those of ``starts`` whose window of ``length`` units starts at another of them too."""
    size, hashes = first, window_hashes(units, first)
    while len(starts):
        starts = starts[occurs_again(hashes[starts])]
        if size == length:
            break
        step = min(size, length - size)
        hashes = (hashes[:-step] ^ (hashes[:-step] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[step:]
        size += step
    return starts


def later_copies(table: pa.Table, row: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """False for the earliest of equal ``windows``, by key and place; ``row`` tells where in the table each stands."""
    keys, first = table.column("key").to_pylist(), table.column("first").to_pylist()
    ranked = sorted(range(len(keys)), key=lambda i: (keys[i]["id"] is not None, keys[i]["id"], keys[i]["crc"], first[i]))
    rank = np.empty(len(ranked), dtype=np.int64)
    rank[ranked] = np.arange(len(ranked))
    order = np.argsort(rank[row], kind="stable")
    later = np.ones(len(windows), dtype=bool)
    later[order[np.unique(windows[order], return_index=True)[1]]] = False
    return later


def _repeated_words(length: int, first: int, keep_first: bool):
    def repeated(table: pa.Table, n: np.ndarray) -> np.ndarray:
        units = word_hashes(b" ".join(table.column("text").to_pylist()))
        begins = np.cumsum(n + length - 1) - (n + length - 1)
        row = np.repeat(np.arange(len(n)), n)
        starts = begins[row] + np.arange(len(row)) - (np.cumsum(n) - n)[row]
        flags = np.isin(starts, doubled_windows(units, starts, first, length), assume_unique=True)
        if keep_first and flags.any():
            flags[flags] = later_copies(table, row[flags], window_hashes(units, length)[starts[flags]])
        return flags
    return repeated


def _without_spans(batches):
    for batch in batches:
        out = []
        texts = batch.column("text")
        for row, spans in enumerate(batch.column("spans").to_pylist()):
            words = texts[row].as_py().split()
            kept, at = [], 0
            for start, end in merge_spans(spans):
                kept += words[at:start]
                at = end
            kept += words[at:]
            out.append((len(words), len(words) - len(kept), b" ".join(kept)))
        n, removed, kept = zip(*out, strict=True) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays([batch.column("rest"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(kept, pa.binary())], ["rest", "n_words", "n_removed", "kept"])


def _cleaned(docs: DataFrame, id_col: str, text_col: str, length: int, others: list[str],
             keep_first: bool = False) -> DataFrame:
    first = max(1, -(-length // 4))
    texts = keyed_texts(docs, id_col, text_col, others)
    spans = repeated_spans(texts, word_hashes, _cut_words, _repeated_words(length, first, keep_first), length, first, keep_first)
    schema = T.StructType([texts.schema["rest"], T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept", T.BinaryType())])
    return texts.join(spans, "key", "left").mapInArrow(_without_spans, schema)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = 35) -> DataFrame:
    """Drop every word covered by a window of ``length`` words that also starts anywhere else.

    Windows are judged on the input, so all copies of a passage go.  Returns one
    row per input row: the id, ``n_words``, ``n_removed`` and ``kept``, the
    remaining words joined by one space.  A null text has no words.  Null and
    repeated ids are kept, each row with its own result; an empty table gives
    an empty result.  Other columns are not read.
    """
    return _cleaned(docs, id_col, text_col, length, [id_col]).select(
        F.col("rest")[id_col].alias(id_col), "n_words", "n_removed", F.col("kept").cast("string").alias("kept"))


def strip_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            length: int = 35, keep_first: bool = True) -> DataFrame:
    """The input with repeated passages taken out of its texts; texts without any stay as they are.

    With ``keep_first`` the earliest copy of a passage (by id, then place) stays,
    so no text is lost to the corpus; otherwise all copies go.  Null texts stay
    null.  Rows equal in id and text count as one copy: either all of them keep a passage or none.
    """
    done = _cleaned(docs, id_col, text_col, length, docs.columns, keep_first)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("rest")[text_col])
    return done.select(*(text.alias(c) if c == text_col else F.col("rest")[c].alias(c) for c in docs.columns))
