"""Word phrases that occur together more often than apart, counted per language.

1. The corpus is cut into blocks of texts.  A block is stored as numbers into its
   own list of words, with the counts of these.
2. Words that are frequent enough get a number for the whole corpus, and every
   block is translated by a join with its own words.  No task holds the vocabulary.
3. The word pairs of a block go into counting quotient filters, one for each range
   of keys.  Filters of one range are merged across blocks.
4. Longer phrases are counted in the same way where all their pairs are frequent.
   Tasks know this from a bit set of fixed size; pairs that share a bit by
   chance cost space, not correctness.
5. Phrases are scored by equi-joins of their parts with the counts.

Only words and phrases that reach the minimum count are joined: the parts of a
frequent phrase are at least as frequent as the phrase.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dirsift.llm import quotient_filter as qf
from dirsift.operators.windows import sorted_position
from dirsift.session import materialize

#: Stands for a character that ends a piece of text; UTF-8 never holds this byte.
BREAK = b"\xff"
#: Lower-cases A to Z and marks the characters between which phrases stand.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else 255 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
#: Language of texts without one.
UNKNOWN = "und"
#: The bit set of frequent pairs has 2 to the power of this many bits, 8 MB.
PAIR_BITS = 26


def _number_blocks(words: int):
    """Cut a partition into blocks of about ``words`` words, each with its own list of words."""
    def run(batches):
        number = count(TaskContext.get().partitionId() << 32)
        known, texts, size = None, [], 0

        def block():
            names = [(lang, word) for lang, own in known.items() for word in own]
            order = np.argsort(np.fromiter((i for own in known.values() for i in own.values()), np.int64, len(names)))
            sequence = np.concatenate(texts)
            lang, word = zip(*map(names.__getitem__, order.tolist()), strict=True) if names else ((), ())
            counts = np.bincount(sequence, minlength=len(names) + 1)[1:]
            return pa.RecordBatch.from_arrays(
                [pa.array([next(number)], pa.int64()),
                 *(pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), pa.array(v, t))
                   for v, t in ((lang, pa.string()), (pa.array(word, pa.binary()).cast(pa.string()), pa.string()), (counts, pa.int64()))),
                 pa.array([sequence.astype(np.int32).tobytes()], pa.binary())], ["block", "langs", "words", "counts", "sequence"])

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                if known is None:
                    next_id = count(1).__next__
                    known = defaultdict(lambda new=next_id: defaultdict(new))
                parts = text.as_py().translate(PLAIN).replace(BREAK, b" \xff ").split()
                own = known[lang]
                own[BREAK] = 0
                texts.append(np.fromiter(map(own.__getitem__, parts), np.int64, len(parts)))
                texts.append(np.zeros(1, np.int64))
                del own[BREAK]
                size += len(parts)
                if size >= words:
                    yield block()
                    known, texts, size = None, [], 0
        if known is not None:
            yield block()
    return run


def _translate_blocks(batches):
    """Replace the words of each block by their numbers in the corpus, or zero for rare ones."""
    for batch in batches:
        for row in range(batch.num_rows):
            sequence = np.frombuffer(batch.column("sequence")[row].as_py(), np.int32)
            ids = np.zeros(int(sequence.max(initial=0)) + 1, np.int64)
            ids[batch.column("places")[row].values.to_numpy()] = batch.column("ids")[row].values.to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array([ids[sequence].astype(np.uint32).tobytes()], pa.binary())], ["numbers"])


def _pair_bits(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The place of each word pair in a bit set."""
    mixed = ((first.astype(np.uint64) << np.uint64(32)) | second.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - PAIR_BITS)


def _mark_pairs(batches):
    """Eight-bit parts of the bit set of some word pairs."""
    for batch in batches:
        pairs = batch.column("ids").flatten().to_numpy().reshape(-1, 2)
        bits = _pair_bits(*pairs.T)
        yield pa.RecordBatch.from_arrays([pa.array((bits >> np.uint64(3)).astype(np.int64)),
                                          pa.array((1 << (bits & np.uint64(7)).astype(np.int32)).astype(np.int32))], ["place", "bits"])


def _filter_blocks(sizes: range, layout: qf.Layout, known=None):
    """Count the n-grams of the given sizes in every block; with ``known``, those whose pairs are in this bit set."""
    def run(batches):
        for batch in batches:
            for numbers in batch.column("numbers"):
                words = np.frombuffer(numbers.as_py(), np.uint32).astype(np.int64)
                pairs = None
                if known is not None:
                    bits = _pair_bits(words[:-1], words[1:])
                    pairs = (known.value[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1
                for n in sizes:
                    made = qf.build_filters(*qf.summed(*qf.pack_ngrams(words, n, layout, pairs)), layout)
                    if made:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(list(made), pa.int32()), *(pa.array(list(part), pa.binary()) for part in zip(*made.values(), strict=True))],
                            ["range", *qf.Filter._fields])
    return run


def _merge_ranges(layout: qf.Layout, least: int, held: int = 64):
    """Sum the filters of each range and return the n-grams found ``least`` times or more."""
    def found(number, filters):
        left, right, counts = qf.merge_filters(number, filters, layout)
        kept = counts >= least
        words = qf.unpack_ngrams(left[kept], right[kept], layout)
        length = (words > 0).sum(axis=1)
        ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *length]), pa.int32()), pa.array(words[words > 0], pa.int64()))
        return pa.RecordBatch.from_arrays([ids, pa.array(counts[kept], pa.int64())], ["ids", "n"])

    def run(batches):
        now, filters = None, []
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                number = row.pop("range")
                if number != now and filters:
                    yield found(now, filters)
                    filters = []
                now = number
                filters.append(qf.Filter(**row))
                if len(filters) == held:  # merged so far, so that memory follows the distinct keys of a range
                    filters = [qf.build_filters(*qf.merge_filters(now, filters, layout), layout)[now]]
        if filters:
            yield found(now, filters)
    return run


def count_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, longest: int = 4,
                  block_words: int = 1 << 20) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Words and phrases that occur ``least`` times or more in their language.

    Returns ``words`` (id, lang, word, n), ``phrases`` (ids, n; two to ``longest``
    words) and ``totals`` (lang, n), the occurrences of all words.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"),
                        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    blocks = materialize(texts.mapInArrow(_number_blocks(block_words),
                                          "block long, langs array<string>, words array<string>, counts array<long>, sequence binary"), "blocks")
    own = blocks.select("block", F.posexplode(F.arrays_zip("langs", "words", "counts")).alias("place", "w")).select(
        "block", (F.col("place") + 1).alias("place"), F.col("w.langs").alias("lang"), F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    everywhere = F.sum("n").over(Window.partitionBy("lang", "word"))  # over one row for each block that has the word
    shared = materialize(own.withColumn("n", everywhere).where(F.col("n") >= least), "shared")
    words = materialize(sorted_position(shared.select("lang", "word", "n").distinct(), ["lang", "word"], "id"), "words")
    size = words.agg(F.count("*").alias("words"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()

    ids = (shared.select("block", "place", "lang", "word").join(words.select("lang", "word", "id"), ["lang", "word"]).groupBy("block")
           .agg(F.collect_list(F.struct("place", "id")).alias("ids")))  # no more than the words of one block
    translated = materialize(blocks.select("block", "sequence").join(ids, "block").select(
        "sequence", F.col("ids.place").alias("places"), F.col("ids.id").alias("ids")).mapInArrow(_translate_blocks, "numbers binary"), "numbers")

    def counted_ngrams(sizes: range, known=None) -> DataFrame:
        layout = qf.layout_for(max(sizes, default=2), size["words"], size["n"])
        filters = translated.mapInArrow(_filter_blocks(sizes, layout, known), "range int, " + ", ".join(f"{part} binary" for part in qf.Filter._fields))
        merged = filters.repartition(min(1 << layout.range, 8192), "range").sortWithinPartitions("range").mapInArrow(_merge_ranges(layout, least), "ids array<long>, n long")
        return materialize(merged, "phrases")

    phrases = counted_ngrams(range(2, 3))
    marked = phrases.select("ids").mapInArrow(_mark_pairs, "place long, bits int").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    known = np.zeros(1 << (PAIR_BITS - 3), np.uint8)  # no more rows than this has bytes
    known[marked.column("place").to_numpy()] = marked.column("bits").to_numpy()
    phrases = phrases.unionByName(counted_ngrams(range(3, longest + 1), docs.sparkSession.sparkContext.broadcast(known)))
    return words, phrases, own.groupBy("lang").agg(F.sum("n").alias("n"))


def score_phrases(words: DataFrame, phrases: DataFrame, scale: int = 2_000_000) -> DataFrame:
    """Score every phrase at its weakest cut: ``scale`` times its count over the counts of both parts, rounded down.

    Adds ``l`` and ``r``, the counts of the parts; of equal cuts the first counts.
    """
    known = words.select(F.array("id").alias("ids"), "n").unionByName(phrases)
    places = F.sequence(F.lit(1), F.size("ids") - 1)
    cuts = phrases.select("ids", "n", F.explode(places).alias("k")).select(
        "ids", "n", "k", F.slice("ids", F.lit(1), F.col("k")).alias("first"), F.slice("ids", F.col("k") + 1, F.size("ids") - F.col("k")).alias("rest"))
    both = (cuts.join(known.select(F.col("ids").alias("first"), F.col("n").alias("l")), "first")
            .join(known.select(F.col("ids").alias("rest"), F.col("n").alias("r")), "rest"))
    wide = "CAST({} AS DECIMAL(19,0))"  # products may pass 64 bits
    score = F.expr(f"({wide.format('n')} * {wide.format(scale)}) DIV ({wide.format('l')} + {wide.format('r')})")
    return (both.withColumn("score", score).groupBy("ids", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("ids", "n", "cut.score", "cut.l", "cut.r"))


def drop_parts(scored: DataFrame, share: int = 80) -> DataFrame:
    """Leave out phrases of which ``share`` percent or more stand inside one longer phrase."""
    lengths = F.sequence(F.lit(2), F.size("ids") - 1)
    inner = F.flatten(F.transform(lengths, lambda n: F.transform(
        F.sequence(F.lit(1), F.size("ids") - n + 1), lambda i: F.slice("ids", i, n))))
    around = (scored.where(F.size("ids") > 2).select(F.explode(F.array_distinct(inner)).alias("ids"), F.col("n").alias("longer"))
              .groupBy("ids").agg(F.max("longer").alias("longer")))
    covered = F.expr(f"CAST(longer AS DECIMAL(19,0)) * 100 >= CAST(n AS DECIMAL(19,0)) * {int(share)}")
    return scored.join(around, "ids", "left").where(F.col("longer").isNull() | ~covered).drop("longer")


def find_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, longest: int = 4,
                      top: int = 2000, share: int = 80) -> DataFrame:
    """The ``top`` phrases of every language by score, then count, then phrase.

    Texts are lower-cased in A to Z; phrases stand within a piece of text, which
    ends at ``. , ; : ! ?`` and line ends.  Returns lang, rank (from 1), phrase,
    ``a`` (its count), ``l`` and ``r`` (those of its parts), ``n`` (all words of
    the language) and score.  Texts without a language count as "und"; null and
    empty texts have no words, and repeated rows count as often as they occur.
    Other columns are not read; an empty table gives an empty result.
    """
    words, phrases, totals = count_phrases(docs, text_col, lang_col, least, longest)
    kept = materialize(drop_parts(materialize(score_phrases(words, phrases), "scored"), share), "kept")
    named = kept.withColumn("id", F.col("ids")[0]).join(words.select("id", "lang"), "id").drop("id")
    # Phrases are written out only for those that can be among the first.
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"))
    near = materialize(named.withColumn("_r", F.rank().over(best)).where(F.col("_r") <= top).drop("_r"), "near")
    spelled = (near.select("ids", F.posexplode("ids").alias("at", "id")).join(words.select("id", "word"), "id")
               .groupBy("ids").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("w"))
               .select("ids", F.array_join(F.col("w.word"), " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (near.withColumnRenamed("n", "a").join(spelled, "ids").join(totals, "lang")
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
