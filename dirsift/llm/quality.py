"""Quality rules as a short-circuit cascade, built from SQL functions only.

Every rule says when a text is rejected.  The cost of each rule and the share
that it rejects are measured on a few rows, and the rules run in the order of
rejections per unit of cost, so most poor texts leave after a cheap test.  The
order never changes the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def count_symbols(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SYMBOL))


def count_repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(WORD))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def count_repeated_words(tokens: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the text."""
    def covered(grams: Column) -> Column:
        ordered = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        starts = let(ordered, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, k: (x["g"] == F.get(s, k - 1)["g"]) | (x["g"] == F.get(s, k + 1)["g"])),
            lambda x: x["i"])))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, i: F.struct((a["n"] + i + 3 - F.greatest(i, a["end"])).alias("n"), (i + 3).alias("end")),
            lambda a: a["n"])

    def of(w: Column) -> Column:
        grams = F.transform(F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
                            lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
        return let(grams, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(covered(g)))

    return let(tokens, of)


#: Name and condition of each rule; a text is rejected where the condition holds.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda t: F.size(words(t)) < 50,
    "repeated_words": lambda t: let(words(t), lambda w: 100 * count_repeated_words(w) > 50 * F.size(w)),
    "symbols": lambda t: 10 * count_symbols(t) > F.size(words(t)),
    "capitals": lambda t: 10 * F.regexp_count(t, F.lit(r"\p{Lu}{2,}")) > F.size(words(t)),
    "repeated_lines": lambda t: 2 * count_repeated_lines(t) > F.size(F.split(t, "\n")),
}


def order_rules(docs: DataFrame, text_col: str = "text", rules: dict | None = None, rows: int = 500) -> list[str]:
    """Rule names by rejections per second, measured on the first ``rows`` rows that Spark returns."""
    rules = rules or RULES
    worth = {}
    for name, rule in rules.items():
        sample = docs.select(F.coalesce(rule(F.col(text_col)), F.lit(True)).alias("rejected")).limit(rows)
        began = time.perf_counter()
        found = [r["rejected"] for r in sample.collect()]
        worth[name] = (sum(found) + 0.5) / (len(found) + 1) / (time.perf_counter() - began)
    return sorted(rules, key=worth.get, reverse=True)


def passes(text: Column, order: list[str], rules: dict | None = None) -> Column:
    """True where no rule rejects the text; later rules run only on texts that the earlier ones keep."""
    rules = rules or RULES
    verdict = F.when(text.isNull(), False)
    for name in order:
        verdict = verdict.when(rules[name](text), False)
    return verdict.otherwise(True)


def measure_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict of every text.

    Returns the id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (too short or repetitive) and ``kept``.
    A null or empty text has no words and fails.  Every input row gives one row,
    repeated ones included; other columns are not read.
    """
    more = {k: v for k, v in RULES.items() if k not in ("few_words", "repeated_words")}
    order = order_rules(docs, text_col, more)
    text = F.col(text_col)
    return (docs.select(F.col(id_col), text.alias("text"), words(text).alias("words"))
            .select(id_col, "text", F.size("words").cast("long").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    count_symbols(F.col("text")).cast("long").alias("n_symbols"),
                    count_repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
                    count_repeated_words(F.col("words")).cast("long").alias("n_repeat_words"))
            .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
            .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(passes(F.col("text"), order, more)))
            .drop("text"))


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text passes every rule, unchanged; rows with a null text go."""
    return docs.where(passes(F.col(text_col), order_rules(docs, text_col)))
