"""Counts, distinct counts, shares, facets and rankings over the directory.

Every operator aggregates first (partial aggregation on the map side, then one
shuffle on the grouping key) and ranks only the aggregated rows, so a hot
state or bank never lands whole in one task.  Values are compared exactly as
stored: case-sensitive, nulls left out, the empty string a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dirsift.functions.text import strip_ws

SENTINELS = {"state": "All States", "district": "All Districts", "bank": "All Banks"}


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows, duplicates included."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def overview_metrics(df: DataFrame, state="state", district="district", bank="bank") -> DataFrame:
    """Total rows and exact distinct non-null states, districts and banks.

    One aggregation; the three distinct counts share one scan through Expand.
    A column that does not exist gives a null count.
    """
    def distinct(c):
        return F.count_distinct(F.col(c)) if c in df.columns else F.lit(None).cast("long")
    return df.agg(
        F.count(F.lit(1)).alias("n_outlets"),
        distinct(state).alias("n_states"),
        distinct(district).alias("n_districts"),
        distinct(bank).alias("n_banks"),
    )


def overview_metrics_approx(df: DataFrame, state="state", district="district", bank="bank",
                            lg_config_k: int = 14) -> DataFrame:
    """Like :func:`overview_metrics` with distinct counts from HLL sketches.

    One pass with mergeable sketches.  With lg_config_k=14 the relative standard
    error is about 0.8%; small counts are held as exact coupon lists, so they
    come out exact.  Values get a one-character prefix because the sketch
    ignores empty strings, which count as a value here.
    """
    def approx(c):
        if c not in df.columns:
            return F.lit(None).cast("long")
        keyed = F.concat(F.lit("\u0001"), F.col(c))
        return F.hll_sketch_estimate(F.hll_sketch_agg(keyed, lg_config_k))
    return df.agg(
        F.count(F.lit(1)).alias("n_outlets"),
        approx(state).alias("n_states"),
        approx(district).alias("n_districts"),
        approx(bank).alias("n_banks"),
    )


def value_counts(df: DataFrame, col: str, value_name: str | None = None) -> DataFrame:
    """Rows per non-null value of ``col``: (value, n)."""
    name = value_name or col
    return (df.where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias(name)).agg(F.count(F.lit(1)).alias("n")))


def rank_counts(counts: DataFrame, value: str, partition=None, rank_name: str = "rank") -> DataFrame:
    """Add ``rank``: n descending, then value ascending (code point), per partition.

    Runs on aggregated counts, whose size is the number of distinct values.
    """
    w = Window.orderBy(F.desc("n"), F.asc(value))
    if partition:
        w = Window.partitionBy(*partition).orderBy(F.desc("n"), F.asc(value))
    return counts.withColumn(rank_name, F.row_number().over(w))


def top_k_categories(df: DataFrame, col: str, k: int = 10, value_name: str | None = None) -> DataFrame:
    """The k most frequent non-null values: (rank, value, n).

    The cut is a TakeOrderedAndProject (per-partition top-k, then a merge of
    k rows per partition); ranks are numbered on those k rows only.
    """
    name = value_name or col
    top = value_counts(df, col, name).orderBy(F.desc("n"), F.asc(name)).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc(name))))
    return ranked.select("rank", name, "n")


def count_labels(top: DataFrame, value: str, template: str = "%s: %d outlets") -> DataFrame:
    """One text label per (value, n) row: (rank, label)."""
    return top.select("rank", F.format_string(template, F.col(value), F.col("n")).alias("label"))


def category_share(df: DataFrame, col: str, value_name: str | None = None) -> DataFrame:
    """Rows per non-null value and its share of all non-null rows: (value, n, share, rank)."""
    name = value_name or col
    counts = value_counts(df, col, name)
    total = counts.agg(F.sum("n").alias("total"))
    shared = counts.crossJoin(F.broadcast(total)).select(
        name, "n", (F.col("n") / F.col("total")).alias("share"))
    return rank_counts(shared, name).select(name, "n", "share", "rank")


def category_share_within(df: DataFrame, group: str, col: str) -> DataFrame:
    """Per ``group`` value, rows per ``col`` value and its share within the group."""
    counts = (df.where(F.col(group).isNotNull() & F.col(col).isNotNull())
              .groupBy(group, col).agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy(group)
    shared = counts.withColumn("share", F.col("n") / F.sum("n").over(w))
    return rank_counts(shared, col, partition=[group]).select(group, col, "n", "share", "rank")


def top_k_within(df: DataFrame, group: str, col: str, k: int = 3) -> DataFrame:
    """Per ``group`` value, the k most frequent ``col`` values: (group, rank, col, n)."""
    counts = (df.where(F.col(group).isNotNull() & F.col(col).isNotNull())
              .groupBy(group, col).agg(F.count(F.lit(1)).alias("n")))
    ranked = rank_counts(counts, col, partition=[group])
    return ranked.where(F.col("rank") <= k).select(group, "rank", col, "n")


def facet_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values sorted by code point: (position, value)."""
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).alias("value")).distinct()
    return vals.withColumn("position", F.row_number().over(Window.orderBy("value"))).select("position", "value")


def facet_lists(df: DataFrame, columns=("state", "district", "bank")) -> DataFrame:
    """The sorted dropdown choices of every facet: (facet, position, value).

    One scan: the facet columns are unpivoted with ``inline`` and deduplicated
    together; positions are numbered per facet over distinct values only.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("facet"), F.col(c).alias("value")) for c in columns])
    vals = (df.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct())
    w = Window.partitionBy("facet").orderBy("value")
    return vals.select("facet", F.row_number().over(w).alias("position"), "value")


def dependent_facet_values(df: DataFrame, parent: str = "state", child: str = "district",
                           value: str | None = None) -> DataFrame:
    """Sorted distinct child values per parent value, matched case-sensitively.

    With ``value`` set, only that parent is kept (the dropdown after a choice).
    """
    pairs = df.where(F.col(parent).isNotNull() & F.col(child).isNotNull())
    if value is not None:
        pairs = pairs.where(F.col(parent) == F.lit(value))
    pairs = pairs.select(parent, child).distinct()
    w = Window.partitionBy(parent).orderBy(child)
    return pairs.select(parent, F.row_number().over(w).alias("position"), child)


def term_dictionary(df: DataFrame, roles=("district", "state"), order_col: str = "row_id") -> DataFrame:
    """Place-name terms per role: (role, term, canonical, first_row).

    term is the lower-cased value with white space stripped; canonical is the
    value at the smallest ``order_col`` that gives the term.  Rows are reduced to
    the distinct combinations of ``roles`` first.
    """
    pairs = F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("value")) for r in roles])
    rows = (df.groupBy(*roles).agg(F.min(order_col).alias("first_row")).select("first_row", F.inline(pairs))
            .where(F.col("value").isNotNull())
            .withColumn("term", strip_ws(F.lower("value")))
            .where(F.col("term") != ""))
    return rows.groupBy("role", "term").agg(
        F.min_by("value", "first_row").alias("canonical"),
        F.min("first_row").alias("first_row"))


def facet_hit_counts(df: DataFrame, columns=("state", "district", "bank")) -> DataFrame:
    """For every facet value, its exact count and the rows a one-filter search returns.

    A listed value always exists, so the search's exact step hits and returns
    the rows equal to it ignoring case; a value that switches the filter off
    (empty, or its sentinel) returns every row.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("facet"), F.col(c).alias("value")) for c in columns])
    exact = (df.select(F.inline(pairs)).where(F.col("value").isNotNull())
             .groupBy("facet", "value").agg(F.count(F.lit(1)).alias("n_listed")))
    exact = exact.withColumn("key", F.lower("value"))
    lowered = (exact.groupBy("facet", "key").agg(F.sum("n_listed").alias("n_ci")))
    total = df.agg(F.count(F.lit(1)).alias("total"))
    off = F.col("value") == F.lit("")
    for c, s in SENTINELS.items():
        off = off | ((F.col("facet") == c) & (F.col("value") == s))
    return (exact.join(lowered, ["facet", "key"])
            .crossJoin(F.broadcast(total))
            .select("facet", "value", "n_listed",
                    F.when(off, F.col("total")).otherwise(F.col("n_ci")).alias("n_search")))


def spelling_variants(df: DataFrame, roles=("state", "district", "bank"), order_col: str = "row_id") -> DataFrame:
    """Values that differ only in letter case: (role, term, spellings, canonical, n_outlets)."""
    pairs = F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("value")) for r in roles])
    rows = (df.select(F.col(order_col).alias("_order"), F.inline(pairs))
            .where(F.col("value").isNotNull()).withColumn("term", F.lower("value")))
    # Count each spelling first, so a hot spelling is one row before the term groups.
    per_spelling = rows.groupBy("role", "term", "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("_order").alias("_first"))
    grouped = per_spelling.groupBy("role", "term").agg(
        F.array_sort(F.collect_list("value")).alias("spellings"),
        F.min_by("value", "_first").alias("canonical"),
        F.sum("n").alias("n_outlets"))
    return grouped.where(F.size("spellings") >= 2).select("role", "term", "spellings", "canonical", "n_outlets")


def shared_district_names(df: DataFrame, district: str = "district", state: str = "state") -> DataFrame:
    """District names used under two or more states: (district, n_states, states, n_outlets)."""
    per_pair = (df.where(F.col(district).isNotNull())
                .groupBy(district, state).agg(F.count(F.lit(1)).alias("n")))
    grouped = per_pair.groupBy(district).agg(
        F.array_sort(F.collect_list(state)).alias("states"),
        F.sum("n").alias("n_outlets"))
    return (grouped.withColumn("n_states", F.size("states").cast("long"))
            .where(F.col("n_states") >= 2)
            .select(district, "n_states", "states", "n_outlets"))


def counts_by_group(df: DataFrame, group: str = "state", distinct_cols=("district", "bank")) -> DataFrame:
    """Per non-null group value: rows and distinct non-null values of other columns."""
    aggs = [F.count(F.lit(1)).alias("n_outlets")]
    aggs += [F.count_distinct(F.col(c)).alias(f"n_{c}s") for c in distinct_cols]
    return df.where(F.col(group).isNotNull()).groupBy(group).agg(*aggs)


def dimension_counts(df: DataFrame, columns=("state", "district", "bank")) -> DataFrame:
    """Rows per (dimension, value), nulls included, in one scan and one shuffle."""
    pairs = F.array(*[F.struct(F.lit(c).alias("dim"), F.col(c).alias("value")) for c in columns])
    return df.select(F.inline(pairs)).groupBy("dim", "value").agg(F.count(F.lit(1)).alias("n"))


def analytics_panels(df: DataFrame, top_k: int = 10, label_k: int = 5,
                     label_template: str = "%s: %d outlets") -> DataFrame:
    """Every number of the analytics page: (panel, item, n, share, rank, label).

    One scan of the directory feeds one grouped count per (dimension, value);
    the totals, distinct counts, top states and bank shares are all read off
    that small table, which is cached while the panels are built.
    """
    dims = dimension_counts(df).persist()
    total = (dims.where(F.col("dim") == "state").agg(F.sum("n").alias("n"))
             .select(F.lit("total").alias("panel"), F.lit(None).cast("string").alias("item"),
                     F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))
    distinct = (dims.where(F.col("value").isNotNull()).groupBy("dim")
                .agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit("distinct").alias("panel"), F.col("dim").alias("item"), "n"))
    distinct = (F.broadcast(df.sparkSession.createDataFrame([("state",), ("district",), ("bank",)], "item string"))
                .join(distinct, "item", "left")
                .select("panel", "item", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
                .withColumn("panel", F.lit("distinct")))
    states = dims.where((F.col("dim") == "state") & F.col("value").isNotNull()).select(
        F.col("value").alias("item"), "n")
    top = states.orderBy(F.desc("n"), F.asc("item")).limit(top_k)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("item"))))
    top = top.select(F.lit("top_state").alias("panel"), "item", "n",
                     F.lit(None).cast("double").alias("share"), "rank",
                     F.when(F.col("rank") <= label_k, F.format_string(label_template, "item", "n"))
                     .alias("label"))
    banks = dims.where((F.col("dim") == "bank") & F.col("value").isNotNull()).select(
        F.col("value").alias("item"), "n")
    bank_total = banks.agg(F.sum("n").alias("bank_total"))
    banks = rank_counts(banks.crossJoin(F.broadcast(bank_total)), "item").select(
        F.lit("bank").alias("panel"), "item", "n", (F.col("n") / F.col("bank_total")).alias("share"),
        "rank", F.lit(None).cast("string").alias("label"))
    no_rank = [F.lit(None).cast("double").alias("share"), F.lit(None).cast("int").alias("rank"),
               F.lit(None).cast("string").alias("label")]
    return (total.select("panel", "item", "n", *no_rank)
            .unionByName(distinct.select("panel", "item", "n", *no_rank))
            .unionByName(top).unionByName(banks))
