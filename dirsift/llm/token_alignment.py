"""Which tokens of two tokenizers stand for the same bytes, over a whole corpus.

Both token sequences of a text are cut wherever a token of each ends.  Tokens of
one such group are linked, all with all.  How many documents hold a linked pair
of ids is counted externally:

1. The pair records of a block of documents are dealt out by the last digits of
   the first side's id and written as sorted, compressed runs.
2. The runs of each digit are merged with a heap, first in parts, then as a
   whole.  Records come in order of the first side, so the highest count of each
   of its ids is known as soon as its last pair has passed.
3. The counts stream back past the same runs, and each block adds up what its
   documents get.

No task holds more than the distinct pairs of one digit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dirsift.llm.byte_bpe import SPLIT_PATTERN, load_ranks, token_bytes
from dirsift.llm.pair_runs import merge_runs, read_frame, store_run, write_run
from dirsift.llm.piece_bpe import SPACE, id_lists, read_model
from dirsift.session import materialize

#: Parts into which pairs are dealt by the first side's id.
DIGITS = 64
#: Links of a group beyond which equal ids are counted before they are paired.
WIDE = 256
NUMBERS = ("n_a", "n_b", "n_groups", "n_links")


class Side(NamedTuple):
    """One tokenizer: ids of texts as a column of lists, and the bytes of every id."""

    encode: Callable[[list[str]], pa.ListArray]
    vocabulary: pa.BinaryArray


def byte_side(ranks: dict[bytes, int]) -> Side:
    """A byte-level vocabulary, given a text with a space before it."""
    library = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    names = {rank: token for token, rank in ranks.items()}
    return Side(lambda texts: id_lists([np.array(library.encode_ordinary(" " + t), np.int32).tobytes() for t in texts]),
                pa.array([names.get(i, b"") for i in range(max(names) + 1)], pa.binary()))


def piece_side(model: bytes) -> Side:
    """A SentencePiece vocabulary, which puts the space there itself."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [(i, library.id_to_piece(i)) for i in range(library.get_piece_size())]
    return Side(lambda texts: id_lists([np.array(ids, np.int32).tobytes() for ids in library.encode(texts, num_threads=1)]),
                pa.array([bytes([int(n[3:5], 16)]) if library.is_byte(i) else n.replace(SPACE, " ").encode() for i, n in names], pa.binary()))


class Aligned(NamedTuple):
    """The groups of some texts, one after another."""

    ids: tuple[np.ndarray, np.ndarray]
    group: tuple[np.ndarray, np.ndarray]  # of each token
    sizes: tuple[np.ndarray, np.ndarray]  # tokens of each group
    text: np.ndarray  # of each group


def align(tokens: tuple[pa.ListArray, pa.ListArray], lengths: tuple[np.ndarray, np.ndarray]) -> Aligned:
    """Cut the tokens of texts at the byte offsets where tokens of both sides end; both sides have the same bytes."""
    ids = tuple(t.flatten().to_numpy() for t in tokens)
    ends = tuple(np.cumsum(n[i]) for n, i in zip(lengths, ids, strict=True))
    group, sizes = [], []
    for own, other in (ends, ends[::-1]):
        shared = other[np.minimum(np.searchsorted(other, own), len(other) - 1)] == own if len(own) else np.zeros(0, bool)
        group.append(np.cumsum(shared) - shared)
        sizes.append(np.bincount(group[-1]))
    text = np.repeat(np.arange(len(tokens[0])), pc.list_value_length(tokens[0]).to_numpy())
    first = np.cumsum(sizes[0]) - sizes[0]
    return Aligned(ids, tuple(group), tuple(sizes), text[first])


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def linked_pairs(found: Aligned, pair: Callable, span: int, links: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """How often each text links each pair: keys of text * span + pair, and counts.

    ``pair`` numbers the pairs of two arrays of ids below ``span``.
    """
    (a, b), (size_a, size_b) = found.ids, found.sizes
    start_a, start_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
    size = size_a * size_b
    wide = np.flatnonzero(size > WIDE)
    narrow = np.where(size > WIDE, 0, size)
    cuts = np.unique(np.searchsorted(np.cumsum(narrow), np.arange(links, int(narrow.sum()) + links, links)) + 1)
    keys, counts, begin = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for end in np.minimum(cuts, len(size)).tolist():
        group = np.repeat(np.arange(begin, end), narrow[begin:end])
        at = np.arange(len(group)) - np.repeat(np.cumsum(narrow[begin:end]) - narrow[begin:end], narrow[begin:end])
        key = found.text[group] * span + pair(a[start_a[group] + at // size_b[group]], b[start_b[group] + at % size_b[group]])
        one = summed(key, np.ones(len(key), np.int64))
        keys.append(one[0])
        counts.append(one[1])
        begin = end
    for g in wide.tolist():
        (ids_a, n_a), (ids_b, n_b) = (np.unique(ids[s[g]:s[g] + n[g]], return_counts=True)
                                      for ids, s, n in ((a, start_a, size_a), (b, start_b, size_b)))
        keys.append(found.text[g] * span + pair(np.repeat(ids_a, len(ids_b)), np.tile(ids_b, len(ids_a))))
        counts.append(np.outer(n_a, n_b).ravel())
    return summed(np.concatenate(keys), np.concatenate(counts))


def group_digests(found: Aligned, texts: int, numbers: pa.StringArray) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens.

    ``numbers`` has every id followed by a comma, a bar, a semicolon and nothing, in this order.
    """
    (a, b), (group_a, group_b), (size_a, size_b) = found.ids, found.group, found.sizes
    if not len(a):
        return [""] * texts
    every = len(numbers) // 4
    after_a, after_b = np.cumsum(size_a), np.cumsum(size_b)
    last = np.append(found.text[1:] != found.text[:-1], True)  # group of its text
    order = np.empty(len(a) + len(b), np.int64)
    place = np.arange(len(a))
    order[place + (after_b - size_b)[group_a]] = a + every * (place + 1 == after_a[group_a])
    place = np.arange(len(b))
    order[place + after_a[group_b]] = b + every * np.where(place + 1 == after_b[group_b], 2 + last[group_b], 0)
    _, ends, data = numbers.take(pa.array(order)).buffers()
    tokens = np.bincount(found.text, size_a + size_b, texts).astype(np.int64)
    cuts = np.frombuffer(ends, np.int64, len(order) + 1)[np.cumsum([0, *tokens])].tolist()
    written = memoryview(data)
    return [hashlib.sha256(written[i:j]).hexdigest() if j > i else "" for i, j in zip(cuts, cuts[1:], strict=False)]


def _read_blocks(sides: Callable[[], tuple[Side, Side]], size: int):
    """Align the texts of a partition in blocks of about ``size`` bytes."""
    def run(batches):
        a, b = sides()
        lengths = tuple(np.array(pc.binary_length(s.vocabulary), np.int64) for s in (a, b))
        n_a, n_b = map(len, lengths)
        numbers = pa.array([f"{i}{end}" for end in (",", "|", ";", "") for i in range(max(n_a, n_b))], pa.large_string())
        number = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            volume = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()) // size
            for cut in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(volume)) + 1):
                if not len(cut):
                    continue
                part = batch.slice(int(cut[0]), len(cut))
                texts = [t or "" for t in part.column("text").to_pylist()]
                tokens = [side.encode(texts) for side in (a, b)]
                want = pa.array([(" " + t).encode() if t else None for t in texts], pa.binary())
                same = [pc.fill_null(pc.equal(token_bytes(t, s.vocabulary), want), False) for t, s in zip(tokens, (a, b), strict=True)]
                exact = pc.and_(*same)
                rows = np.flatnonzero(exact.to_numpy(zero_copy_only=False))
                found = align(tuple(t.filter(exact) for t in tokens), lengths)
                span = DIGITS * n_a * n_b
                keys, links = linked_pairs(found, lambda x, y: ((x % DIGITS).astype(np.int64) * n_a + x) * n_b + y, span)
                pairs, which = np.unique(keys % span, return_inverse=True)
                digit = pairs // (n_a * n_b)
                held = np.bincount(which, minlength=len(pairs))
                bounds = np.searchsorted(digit, np.arange(DIGITS + 1)).tolist()
                runs = [{"digit": d, "run": write_run(pairs[i:j], held[i:j])} for d, (i, j) in enumerate(zip(bounds, bounds[1:], strict=False)) if j > i]

                def spread(values, rows=rows, n=len(cut)):
                    out = np.zeros(n, np.int64)
                    out[rows] = values
                    return pa.array(out)

                text = keys // span
                digests = np.full(len(cut), "", object)
                digests[rows] = group_digests(found, len(rows), numbers)
                totals = [np.bincount(found.text, w, len(rows)) for w in (*found.sizes, None)]
                docs = pa.StructArray.from_arrays(
                    [part.column("id"), *map(spread, (*totals, np.add.reduceat(links, np.searchsorted(text, np.arange(len(rows)))) if len(rows) else [])),
                     pa.array(digests, pa.string())], ["id", *NUMBERS, "groups_sha256"])
                uses = np.concatenate([rows[text], which, links]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([next(number)], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(cut)], pa.int32()), docs),
                     pa.array([zstandard.ZstdCompressor(level=1).compress(uses.tobytes())], pa.binary()),
                     pa.array([runs], pa.list_(pa.struct([("digit", pa.int32()), ("run", pa.list_(pa.binary()))])))],
                    ["block", "docs", "uses", "runs"])
    return run


def _grouped(batches, *columns: str):
    """Rows of a sorted partition, group by group, read as they come."""
    rows = (row for batch in batches for part in range(0, batch.num_rows, 64) for row in batch.slice(part, 64).to_pylist())
    return groupby(rows, itemgetter(*columns))


def _merge_digits(batches, open_runs: int = 256):
    """One run for all runs of a digit; no more than ``open_runs`` are merged at a time."""
    for digit, rows in _grouped(batches, "digit"):
        runs = []
        for row in rows:
            runs.append(row["run"])
            if len(runs) == open_runs:
                runs = [store_run(merge_runs(runs))]
        run = store_run(merge_runs(runs)) if len(runs) > 1 else runs[0]
        yield pa.RecordBatch.from_arrays([pa.array([digit], pa.int32()), pa.array([run], pa.list_(pa.binary()))], ["digit", "run"])


def mark_best(keys: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Twice each count, plus one where it is the highest of its first id; pairs of one first id stand together."""
    first = np.flatnonzero(np.diff(keys // width, prepend=-1))
    highest = np.repeat(np.maximum.reduceat(counts, first), np.diff(first, append=len(keys))) if len(first) else counts
    return 2 * counts + (counts == highest)


def _send_back(width: int):
    """Answer every run with the marked counts of its pairs; the merged run of a digit comes first."""
    def run(batches):
        for (_, digit), rows in _grouped(batches, "part", "digit"):
            keys, counts = map(np.concatenate, zip(*map(read_frame, next(rows)["run"]), strict=True))
            marked = mark_best(keys, counts, width)
            for row in rows:
                own = np.concatenate([read_frame(frame)[0] for frame in row["run"]])
                answer = zstandard.ZstdCompressor(level=1).compress(marked[np.searchsorted(keys, own)].tobytes())
                yield pa.RecordBatch.from_arrays([pa.array([row["block"]], pa.int64()), pa.array([digit], pa.int32()),
                                                  pa.array([answer], pa.binary())], ["block", "digit", "answer"])
    return run


def _add_up(batches):
    """What the documents of a block get from the counts of its pairs."""
    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        for row in range(batch.num_rows):
            docs = batch.column("docs")[row].values
            text, which, links = np.frombuffer(unpack.decompress(batch.column("uses")[row].as_py()), np.int64).reshape(3, -1)
            answers = [unpack.decompress(a) for a in batch.column("answers")[row].as_py() or ()]
            marked = np.frombuffer(b"".join(answers), np.int64)[which]
            out = np.zeros((2, len(docs)), np.int64)
            np.add.at(out[0], text, links * (marked & 1))
            np.add.at(out[1], text, links * (marked >> 1))
            yield pa.RecordBatch.from_arrays([*docs.flatten(), *map(pa.array, out)],
                                             [*(f.name for f in docs.type), "n_best", "count_sum"])


def align_tokenizers(docs: DataFrame, rank_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                     block: int = 3 << 20) -> DataFrame:
    """Align a byte-level vocabulary (side A) with a SentencePiece one (side B) in every text.

    Returns the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (linked
    pairs of tokens), ``n_best`` (links whose pair stands in as many documents
    as any pair of its A id), ``count_sum`` (these documents summed over the
    links) and ``groups_sha256``.  Null and empty texts, and those that a side
    does not reproduce byte by byte, have no tokens: zeros and an empty digest.
    Every input row counts as a document and gives one row; other columns are not read.
    """
    context = docs.sparkSession.sparkContext
    files = context.broadcast((load_ranks(docs, rank_path), read_model(docs, model_path)))  # two vocabularies
    width = len(piece_side(files.value[1]).vocabulary)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    doc = T.StructType([rows.schema["id"], *(T.StructField(c, T.LongType()) for c in NUMBERS), T.StructField("groups_sha256", T.StringType())])
    run = T.ArrayType(T.StructType([T.StructField("digit", T.IntegerType()), T.StructField("run", T.ArrayType(T.BinaryType()))]))
    blocks = materialize(rows.mapInArrow(_read_blocks(lambda: (byte_side(files.value[0]), piece_side(files.value[1])), block), T.StructType([
        T.StructField("block", T.LongType()), T.StructField("docs", T.ArrayType(doc)), T.StructField("uses", T.BinaryType()),
        T.StructField("runs", run)])), "blocks")

    parts = 4 + blocks.count() // 1024
    runs = blocks.select("block", F.pmod(F.xxhash64("block"), F.lit(parts)).alias("part"), F.inline("runs"))
    merged = (runs.select("digit", "part", "run").repartition("digit", "part").sortWithinPartitions("digit", "part")
              .select("digit", "run").mapInArrow(_merge_digits, "digit int, run array<binary>")
              .repartition("digit").sortWithinPartitions("digit").mapInArrow(_merge_digits, "digit int, run array<binary>"))
    counted = materialize(merged, "counted")
    everywhere = counted.select(F.lit(None).cast("long").alias("block"), "digit", "run",
                                F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))
    answers = (runs.unionByName(everywhere).repartition("digit", "part").sortWithinPartitions("part", "digit", F.asc_nulls_first("block"))
               .mapInArrow(_send_back(width), "block long, digit int, answer binary")
               .groupBy("block").agg(F.array_sort(F.collect_list(F.struct("digit", "answer"))).alias("a"))
               .select("block", F.col("a.answer").alias("answers")))  # one for each digit
    schema = T.StructType([*doc.fields, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    done = blocks.select("block", "docs", "uses").join(answers, "block", "left").drop("block").mapInArrow(_add_up, schema)
    return done.select(F.col("id").alias(id_col), *NUMBERS, "n_best", "count_sum", "groups_sha256")
