"""Cascading exact-then-partial search of the directory, for one or many requests.

A request has up to three filters, applied in the order state, district, bank,
each to the rows the step before kept.  A filter is off when null, empty or
exactly its sentinel ("All States", ...).  With v the lower-cased filter and c
the lower-cased column value (null read as empty), a step keeps the rows with
c = v if there is at least one such row among the rows it receives; otherwise
it keeps the rows where v matches in c as an unanchored regular expression (or,
in literal mode, occurs in c as a substring).  An exact hit therefore hides all
partial hits, and the choice is made per request on its own remaining rows.

How it runs at scale
--------------------
The outcome of a request depends only on the lower-cased key columns, so the
directory is first reduced to its key combinations with row counts (a partial
aggregation, then one shuffle).  Requests are reduced to distinct effective
filter triples.  An off filter is a wildcard: for every on/off pattern of the
triples the key combinations are re-aggregated with the off columns set to
null, and each step joins the surviving key prefixes of every triple to those
aggregates with null-safe equi-joins.  Regular expressions are tried once per
distinct column value that has the text they require, which an n-gram index
finds; plain text is found the same way.  What depends
on the directory alone is a :class:`DirectoryIndex` that many batches share.
Each step's survivors are checkpointed, which keeps plans small and cuts
lineage so a lost executor only recomputes one step.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dirsift.functions.text import is_valid_regex, norm_key
from dirsift.session import materialize

STEPS = ("state", "district", "bank")
SENTINELS = {"state": "All States", "district": "All Districts", "bank": "All Banks"}
BITS = {"state": 1, "district": 2, "bank": 4}
DEFAULT_ROLES = {"state": "state", "district": "district", "bank": "bank"}


def filter_is_off(value, step: str):
    """True when a submitted filter switches its step off."""
    v = F.col(value) if isinstance(value, str) else value
    return v.isNull() | (v == F.lit("")) | (v == F.lit(SENTINELS[step]))


def effective_filters(requests: DataFrame, columns=None, available=STEPS) -> DataFrame:
    """Add f_state, f_district, f_bank (lower-cased, null when off), pid and tkey.

    ``columns`` maps each step to the request column holding its filter (a
    missing entry means the filter is never set).  Steps not in ``available``
    (the directory lacks the column) are off.  ``pid`` is the bit pattern of
    the steps that are on; ``tkey`` is an exact text key of the triple.
    """
    columns = columns or {s: s for s in STEPS}
    out = requests
    for s in STEPS:
        src = columns.get(s)
        if src is None or s not in available:
            out = out.withColumn(f"f_{s}", F.lit(None).cast("string"))
        else:
            out = out.withColumn(f"f_{s}", F.when(filter_is_off(src, s), F.lit(None).cast("string"))
                                 .otherwise(F.lower(F.col(src))))
    pid = reduce(lambda a, b: a + b,
                 [F.when(F.col(f"f_{s}").isNotNull(), F.lit(BITS[s])).otherwise(F.lit(0)) for s in STEPS])
    return (out.withColumn("pid", pid)
            .withColumn("tkey", F.to_json(F.array(*[F.col(f"f_{s}") for s in STEPS]))))


def key_combinations(directory: DataFrame, roles=None) -> DataFrame:
    """Rows per distinct lower-cased (state, district, bank) key: k_state, k_district, k_bank, n."""
    roles = roles or DEFAULT_ROLES
    keys = [norm_key(roles[s]).alias(f"k_{s}") if roles[s] in directory.columns
            else F.lit("").alias(f"k_{s}") for s in STEPS]
    return directory.select(*keys).groupBy(*[f"k_{s}" for s in STEPS]).agg(F.count(F.lit(1)).alias("n"))


def _pattern_keys(keys: DataFrame, pids) -> DataFrame:
    """Key combinations re-aggregated per on/off pattern, off columns set to null."""
    parts = []
    for p in pids:
        on = [s for s in STEPS if p & BITS[s]]
        g = keys.groupBy(*[f"k_{s}" for s in on]).agg(F.sum("n").alias("n"))
        parts.append(g.select(F.lit(p).alias("pid"),
                              *[(F.col(f"k_{s}") if s in on else F.lit(None).cast("string")).alias(f"k_{s}")
                                for s in STEPS], "n"))
    return reduce(DataFrame.unionByName, parts)


#: What an expression may hold for :func:`required_runs` to read it: no flags, look-around, references or coded characters.
UNREAD = r"\(\?(?!:)|\\[a-zA-Z0-9&&[^dDsSwWbB]]"
#: Parts of an expression that stand for no certain text, in the order in which they are cut out.
UNCERTAIN = (
    r"\\.",                                            # a class such as \d, or an escaped character
    r"\[\^?[^\[\]]+\]",                               # a set of characters
    r"\([^()]*\)", r"\([^()]*\)", r"\([^()]*\)",       # groups, innermost first
    r"[^|\x{1}](?:[*?]|\{[^{}]*\})[+?]?",              # an optional or counted character
    r"(?:[*?+]|\{[^{}]*\})[+?]?",                      # what counts a part already cut out
    r"[.^$]",
)
CUT = "\x01"


def required_runs(pattern) -> "F.Column":
    """The longest literal text of each alternative of a regular expression, one of which every match contains.

    Null where an alternative has none or the expression uses more than sets,
    groups, counts and alternatives.
    """
    rest = pattern
    for part in UNCERTAIN:
        rest = F.regexp_replace(rest, part, CUT)
    longest = F.transform(F.split(rest, r"\|"), lambda one: F.array_max(F.transform(
        F.split(one, CUT), lambda run: F.struct(F.length(run).alias("n"), run.alias("run"))))["run"])
    readable = ~pattern.rlike(UNREAD) & ~rest.rlike(r"[\\\[\](){}]") & ~F.exists(longest, lambda run: run == "")
    return F.when(readable, longest)


def regex_matches(patterns: DataFrame, values: DataFrame) -> DataFrame:
    """Pairs (pattern, value) where the pattern, a valid Java regex, finds a match in value.

    Every pair is tried, in a nested-loop join.
    """
    return patterns.join(values, F.regexp_like(F.col("value"), F.col("pattern")))


def pattern_matches(patterns: DataFrame, values: DataFrame) -> DataFrame:
    """The pairs of :func:`regex_matches`, found through an index of the values.

    A match contains one of the expression's required runs of text; values that
    have one are looked up by n-grams, and only these are tried.  Plain text is
    its own run.  Only expressions without such a run, like ``.*``, meet every value.
    """
    read = materialize(patterns.select("pattern").distinct().withColumn("runs", required_runs(F.col("pattern"))), "expressions")
    runs = read.select("pattern", F.explode(F.array_distinct("runs")).alias("run"))
    near = literal_matches(runs.select(F.col("run").alias("pattern")).distinct(), values).withColumnRenamed("pattern", "run")
    tried = runs.join(near, "run").select("pattern", "value").distinct().where(F.regexp_like(F.col("value"), F.col("pattern")))
    others = read.where("runs IS NULL").select("pattern")
    return tried if others.isEmpty() else tried.unionByName(regex_matches(others, values))


def substring_hits(patterns: DataFrame, texts: DataFrame, id_col: str, text_col: str = "value",
                   gram: int = 3) -> DataFrame:
    """Pairs (pattern, id) where ``pattern`` occurs as a plain substring of the text with that id.

    Exact, without crossing patterns and texts.  Texts are cut into pieces that
    overlap by the longest pattern.  A pattern is looked up by the run of
    ``gram`` characters that the fewest pieces have (its whole text if it is
    shorter), so a beginning that many patterns share makes no hot key.
    Candidates are verified in the piece.  Time and space grow linearly with the texts.
    """
    def runs(column: str, n: int):
        starts_at = F.sequence(F.lit(1), F.greatest(F.length(column) - (n - 1), F.lit(1)))
        return F.transform(starts_at, lambda i: F.substring(F.col(column), i, F.lit(n)))

    asked = patterns.select("pattern").where(F.length("pattern") >= 1).distinct()
    found = asked.agg(F.max(F.length("pattern")).alias("longest"),
                      F.collect_set(F.least(F.length("pattern"), F.lit(gram))).alias("sizes")).collect()[0]
    if not found["sizes"]:
        return patterns.select("pattern", F.lit(None).cast(texts.schema[id_col].dataType).alias(id_col)).limit(0)
    step = max(256, 2 * found["longest"])
    cuts = F.transform(F.sequence(F.lit(1), F.greatest(F.length("_t"), F.lit(1)), F.lit(step)),
                       lambda i: F.substring(F.col("_t"), i, F.lit(step + found["longest"] - 1)))
    pieces = (texts.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_t")).where(F.length("_t") >= 1)
              .select("_id", F.posexplode(cuts).alias("_no", "_piece"))
              # Texts take little room in files but much work, so they are dealt out by number and not by size.
              .repartition(4 * texts.sparkSession.sparkContext.defaultParallelism, "_id", "_no"))
    options = materialize(asked.select("pattern", F.explode(F.array_distinct(runs("pattern", gram))).alias("key")), "options")
    starts_at = pieces.select("*", F.explode(F.sequence(F.lit(1), F.length("_piece"))).alias("_at"))
    keys = (starts_at.select("_id", "_no", F.explode(F.array(
        *(F.substring("_piece", F.col("_at"), F.lit(n)) for n in sorted(found["sizes"])))).alias("key"))
        .join(options.select("key").distinct(), "key", "left_semi"))  # runs that no pattern has are of no use

    held = keys.groupBy("key").count()
    # A pattern with a run that no piece has occurs nowhere.
    rarest = options.join(held, "key", "left").groupBy("pattern").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "key")).alias("least")).where("least.n > 0")
    starts = materialize(rarest.select("pattern", "least.key"), "starts")
    near = keys.join(starts, "key").select("_id", "_no", "pattern").distinct()
    return (near.join(pieces, ["_id", "_no"]).where(F.contains("_piece", "pattern"))
            .select("pattern", F.col("_id").alias(id_col)).distinct())


def literal_matches(patterns: DataFrame, values: DataFrame, gram: int = 3) -> DataFrame:
    """Pairs (pattern, value) where the pattern occurs in value as a plain substring."""
    return substring_hits(patterns, values.select(F.col("value").alias("_v"), "value"), "_v", "value",
                          gram).withColumnRenamed("_v", "value")


@dataclass
class CascadeResult:
    """Outcome of a cascade over many filter triples.

    ``triples``: one row per triple: tkey, pid, f_state, f_district, f_bank,
    status ('ok' or 'invalid_pattern'), invalid_step, invalid_pattern,
    n_matches, and per step <step>_mode, <step>_before, <step>_after.
    ``survivors``: final surviving key groups of ok triples: tkey, pid,
    k_state, k_district, k_bank (null where a filter was off), n.
    ``pids``: the on/off patterns present.
    """

    triples: DataFrame
    survivors: DataFrame
    pids: list


@dataclass
class DirectoryIndex:
    """What searches need of a directory: rows per key combination, and the first rows of each."""

    keys: DataFrame
    heads: DataFrame


def directory_index(directory: DataFrame, n: int = 5, order_col: str = "row_id", roles=None) -> DirectoryIndex:
    """Store the key combinations and their first ``n`` rows, for :func:`run_cascade` and :func:`first_rows`.

    The first ``n`` hits of any search are among the first ``n`` rows of the key combinations that it finds.
    """
    rows = _directory_keys(directory, roles)
    first = Window.partitionBy(*[f"k_{s}" for s in STEPS]).orderBy(order_col)
    heads = rows.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= n).select(*directory.columns)
    return DirectoryIndex(materialize(key_combinations(directory, roles), "keys"), materialize(heads, "heads"))


def run_cascade(directory: DataFrame, triples: DataFrame, regex: bool = True, roles=None,
                index: DirectoryIndex | None = None) -> CascadeResult:
    """Run the three-step search for every distinct triple of ``triples``.

    ``triples`` must carry tkey, pid, f_state, f_district, f_bank (see
    :func:`effective_filters`); duplicates are removed here.  With an ``index``
    of the directory its rows are not read.
    """
    spark = directory.sparkSession
    roles = roles or DEFAULT_ROLES
    fcols = [f"f_{s}" for s in STEPS]
    tri = materialize(triples.select("tkey", "pid", *fcols).dropDuplicates(["tkey"]), "triples")
    pids = sorted(r["pid"] for r in tri.select("pid").distinct().collect())
    keys = index.keys if index else materialize(key_combinations(directory, roles), "keys")
    total = keys.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    star = materialize(_pattern_keys(keys, [p for p in pids if p]), "pattern_keys") if any(pids) else None

    surv = tri.crossJoin(F.broadcast(total))          # every triple starts with all rows
    status = tri.crossJoin(F.broadcast(total.withColumnRenamed("n", "_total")))
    status = status.withColumn("alive", F.lit(True)).withColumn("_after", F.col("_total")).drop("_total")

    for i, s in enumerate(STEPS):
        f, k = f"f_{s}", f"k_{s}"
        prefix = [f"k_{p}" for p in STEPS[:i]]
        level = prefix + [k]
        on_surv = surv.where(F.col(f).isNotNull())
        off_surv = surv.where(F.col(f).isNull()).withColumn(k, F.lit(None).cast("string"))
        if star is not None:
            star_i = star.groupBy("pid", *level).agg(F.sum("n").alias("n"))
        else:
            star_i = spark.createDataFrame([], "pid int, " + ", ".join(f"{c} string" for c in level) + ", n long")
        # Exact step: the child of each surviving prefix whose key equals the filter.
        si = star_i.alias("si")
        exact_cond = reduce(lambda a, b: a & b,
                            [F.col("sv.pid") == F.col("si.pid"), F.col(f"si.{k}") == F.col(f"sv.{f}")] +
                            [F.col(f"sv.{c}").eqNullSafe(F.col(f"si.{c}")) for c in prefix])
        exact = (on_surv.drop("n").alias("sv").join(si, exact_cond)
                 .select("sv.tkey", "sv.pid", *[F.col(f"sv.{c}") for c in fcols],
                         *[F.col(f"sv.{c}") for c in prefix], F.col(f"si.{k}").alias(k), F.col("si.n").alias("n")))
        exact = materialize(exact, f"exact_{s}")
        has_exact = exact.select("tkey").distinct().withColumn("_exact", F.lit(True))
        st = status.join(has_exact, "tkey", "left")
        valid = is_valid_regex(F.col(f)) if regex else F.lit(True)
        mode = (F.when(~F.col("alive"), F.lit("skipped"))
                .when(F.col(f).isNull(), F.lit("off"))
                .when(F.col("_exact").isNotNull(), F.lit("exact"))
                .when(~valid, F.lit("invalid"))
                .otherwise(F.lit("partial")))
        st = st.withColumn(f"{s}_mode", mode).drop("_exact")
        partial_keys = st.where(F.col(f"{s}_mode") == "partial").select("tkey")
        psurv = on_surv.drop("n").join(partial_keys, "tkey", "left_semi")
        patterns = psurv.select(F.col(f).alias("pattern")).distinct()
        values = keys.select(F.col(k).alias("value")).distinct()
        matches = (pattern_matches if regex else literal_matches)(patterns, values)
        partial = (psurv.join(matches, F.col(f) == F.col("pattern")).alias("ps").join(
            star_i.alias("hk"),
            reduce(lambda a, b: a & b,
                   [F.col("ps.pid") == F.col("hk.pid"), F.col("ps.value") == F.col(f"hk.{k}")] +
                   [F.col(f"ps.{c}").eqNullSafe(F.col(f"hk.{c}")) for c in prefix]))
            .select("ps.tkey", "ps.pid", *[F.col(f"ps.{c}") for c in fcols],
                    *[F.col(f"ps.{c}") for c in prefix], F.col(f"hk.{k}").alias(k), F.col("hk.n").alias("n")))
        cols = ["tkey", "pid", *fcols, *level, "n"]
        surv = materialize(off_surv.select(*cols).unionByName(exact.select(*cols)).unionByName(partial.select(*cols)), f"survivors_{s}")
        after = surv.groupBy("tkey").agg(F.sum("n").alias("_sum"))
        st = (st.join(after, "tkey", "left")
              .withColumn(f"{s}_before", F.when(F.col("alive"), F.col("_after")))
              .withColumn(f"{s}_after", F.when(F.col(f"{s}_mode").isin("invalid", "skipped"), F.lit(None).cast("long"))
                          .otherwise(F.coalesce(F.col("_sum"), F.lit(0)).cast("long")))
              .withColumn("invalid_step", F.col("invalid_step") if "invalid_step" in st.columns else F.lit(None).cast("string"))
              .withColumn("invalid_step", F.when(F.col(f"{s}_mode") == "invalid", F.lit(s)).otherwise(F.col("invalid_step")))
              .withColumn("alive", F.col("alive") & (F.col(f"{s}_mode") != "invalid"))
              .withColumn("_after", F.col(f"{s}_after"))
              .drop("_sum"))
        status = materialize(st, f"status_{s}")

    pattern_of = F.coalesce(*[F.when(F.col("invalid_step") == s, F.col(f"f_{s}")) for s in STEPS])
    result = status.select(
        "tkey", "pid", *fcols,
        F.when(F.col("alive"), F.lit("ok")).otherwise(F.lit("invalid_pattern")).alias("status"),
        "invalid_step", pattern_of.alias("invalid_pattern"),
        F.when(F.col("alive"), F.col("_after")).alias("n_matches"),
        *[c for s in STEPS for c in (f"{s}_mode", f"{s}_before", f"{s}_after")])
    ok = result.where(F.col("status") == "ok").select("tkey")
    survivors = surv.join(ok, "tkey", "left_semi").select("tkey", "pid", *[f"k_{s}" for s in STEPS], "n")
    return CascadeResult(triples=result, survivors=survivors, pids=pids)


def _directory_keys(directory: DataFrame, roles=None) -> DataFrame:
    roles = roles or DEFAULT_ROLES
    out = directory
    for s in STEPS:
        out = out.withColumn(f"k_{s}", norm_key(roles[s]) if roles[s] in directory.columns else F.lit(""))
    return out


def matching_rows(result: CascadeResult, directory: DataFrame, roles=None) -> DataFrame:
    """Every (tkey, directory row) pair of the ok triples: the full hit lists.

    One equi-join per on/off pattern on that pattern's key columns; the output
    is exactly the hits, so its size is the size of the answer.
    """
    rows = _directory_keys(directory, roles)
    parts = []
    for p in result.pids:
        on = [f"k_{s}" for s in STEPS if p & BITS[s]]
        sv = result.survivors.where(F.col("pid") == p).select("tkey", *on)
        part = rows.join(sv, on) if on else rows.crossJoin(
            result.triples.where((F.col("pid") == 0) & (F.col("status") == "ok")).select("tkey"))
        parts.append(part.drop(*[f"k_{s}" for s in STEPS]))
    if not parts:
        return rows.drop(*[f"k_{s}" for s in STEPS]).withColumn("tkey", F.lit(None).cast("string")).limit(0)
    return reduce(DataFrame.unionByName, parts)


def gathered_rows(result: CascadeResult, directory: DataFrame, searches: DataFrame, per_task: int = 1_000_000,
                  roles=None) -> DataFrame:
    """The hit lists of :func:`matching_rows`, each in few partitions, for writing them out search by search.

    ``searches`` has tkey and the columns that stand beside the hits instead of
    it; other searches are left out.  Hits are never shuffled: a directory row
    moves once per on/off pattern, to the searches that find its key group, and
    is multiplied there.  So what is moved grows with the directory, however
    many searches share a row.  A key group with over ``per_task`` hits is split.
    """
    spark = directory.sparkSession
    group = ["pid", *[f"k_{s}" for s in STEPS]]
    # An off filter is read as empty here; pid tells it from an empty value.
    found = result.survivors.join(searches, "tkey").drop("tkey").fillna("", group[1:])
    hits = found.agg(F.coalesce(F.sum("n"), F.lit(0))).collect()[0][0]
    split = materialize(found.groupBy(*group).agg(F.ceil(F.sum("n") / per_task).alias("parts")).where("parts > 1"), "split")
    parts = F.coalesce("parts", F.lit(1))
    patterns = F.array(*[F.struct(F.lit(p).alias("pid"), *[
        (F.col(f"k_{s}") if p & BITS[s] else F.lit("")).alias(f"k_{s}") for s in STEPS]) for p in result.pids or [0]])
    rows = (_directory_keys(directory, roles).select(*directory.columns, F.inline(patterns))
            .join(F.broadcast(split), group, "left")  # at most one row per ``per_task`` hits
            .withColumn("part", F.pmod(F.xxhash64(*directory.columns), parts)).drop("parts"))
    found = (found.drop("n").join(F.broadcast(split), group, "left")
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("parts"))
    tasks, keys = max(hits // per_task + 1, spark.sparkContext.defaultParallelism), [*group, "part"]
    return rows.repartition(tasks, *keys).join(found.repartition(tasks, *keys), keys).drop(*keys)


def first_rows(result: CascadeResult, directory: DataFrame, n: int = 5, order_col: str = "row_id",
               roles=None) -> DataFrame:
    """The first ``n`` hits of every ok triple in ``order_col`` order, with rank 1..n.

    The directory is reduced to its first ``n`` rows per key group of each
    pattern (a group-limited window, limited again before the shuffle), so a
    triple only meets n rows per surviving group, never its whole hit list.
    """
    rows = _directory_keys(directory, roles)
    parts = []
    for p in result.pids:
        on = [f"k_{s}" for s in STEPS if p & BITS[s]]
        if on:
            w = Window.partitionBy(*on).orderBy(order_col)
            heads = rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")
            sv = result.survivors.where(F.col("pid") == p).select("tkey", *on)
            parts.append(heads.join(sv, on))
        else:
            heads = rows.orderBy(order_col).limit(n)
            ok0 = result.triples.where((F.col("pid") == 0) & (F.col("status") == "ok")).select("tkey")
            parts.append(heads.crossJoin(F.broadcast(ok0)))
    if not parts:
        return rows.withColumn("tkey", F.lit(None).cast("string")).withColumn("rank", F.lit(1)).limit(0)
    cand = reduce(DataFrame.unionByName, parts).drop(*[f"k_{s}" for s in STEPS])
    w = Window.partitionBy("tkey").orderBy(order_col)
    return cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def search_outlets(directory: DataFrame, state=None, district=None, bank=None,
                   regex: bool = True, roles=None) -> tuple[DataFrame, CascadeResult]:
    """One search: the matching directory rows, and the cascade's trace.

    Raises ValueError when a partial step is reached with an invalid pattern.
    """
    spark = directory.sparkSession
    req = spark.createDataFrame([(state, district, bank)], "state string, district string, bank string")
    roles = roles or DEFAULT_ROLES
    available = [s for s in STEPS if roles[s] in directory.columns]
    res = run_cascade(directory, effective_filters(req, available=available), regex=regex, roles=roles)
    bad = res.triples.where(F.col("status") != "ok").select("invalid_step", "invalid_pattern").collect()
    if bad:
        raise ValueError(f"invalid pattern {bad[0]['invalid_pattern']!r} in the {bad[0]['invalid_step']} filter")
    return matching_rows(res, directory, roles).drop("tkey"), res
