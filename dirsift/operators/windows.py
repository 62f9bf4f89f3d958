"""Running sums and positions that stay parallel inside very large groups.

A window partitioned by a group key puts the whole group in one task, which
fails when one file or one session holds a large share of all rows.  Here the
order key is cut into fixed-width blocks: totals per (group, block) form a
small table whose prefix sums give each block's starting offset, and the
window runs only inside a block, so no task sees more than one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dirsift.session import materialize


def blocked_running_sum(df: DataFrame, group_cols, order_col: str, value, out_col: str,
                        tie_cols=(), descending: bool = False, block_width: int = 1 << 16) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over rows of the same group up to and including this row.

    Rows are ordered by ``order_col`` (an integer), then ``tie_cols``, both
    descending when ``descending`` is set.  The result is exact and does not
    depend on partitioning.
    """
    group_cols = list(group_cols)
    val = F.col(value) if isinstance(value, str) else value
    key = -F.col(order_col) if descending else F.col(order_col)
    blk = F.floor(key / F.lit(block_width))
    tagged = df.withColumn("_blk", blk).withColumn("_val", val.cast("long"))
    totals = tagged.groupBy(*group_cols, "_blk").agg(F.sum("_val").alias("_bt"))
    prior = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_blk", F.coalesce(F.sum("_bt").over(prior), F.lit(0)).alias("_off"))
    orders = [F.desc(order_col)] if descending else [F.asc(order_col)]
    orders += [F.desc(c) if descending else F.asc(c) for c in tie_cols]
    inner = (Window.partitionBy(*group_cols, "_blk").orderBy(*orders)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (tagged.join(offsets, [*group_cols, "_blk"])
            .withColumn(out_col, F.col("_off") + F.sum("_val").over(inner))
            .drop("_blk", "_val", "_off"))


def blocked_position(df: DataFrame, group_cols, order_col: str, out_col: str = "position",
                     tie_cols=(), descending: bool = False, block_width: int = 1 << 16) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row within its group."""
    return blocked_running_sum(df, group_cols, order_col, F.lit(1), out_col, tie_cols, descending, block_width)


def sorted_position(df: DataFrame, order_cols, out_col: str = "position") -> DataFrame:
    """Add ``out_col``: the 1-based position of each row among all rows, in the order of ``order_cols``.

    The rows are sorted by range over many tasks and stored; a row's position is
    its place in its range plus the sizes of the ranges before.
    """
    stored = materialize(df.orderBy(*order_cols).withColumn("_at", F.monotonically_increasing_id()), "sorted")
    placed = stored.withColumn("_range", F.shiftright("_at", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_off"))
    return (placed.join(offsets, "_range")
            .withColumn(out_col, F.col("_off") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
            .drop("_at", "_range", "_off"))


def stored_position(stored: DataFrame, out_col: str = "position") -> DataFrame:
    """Add ``out_col``: the 1-based position of each row of a stored Parquet table, in the order in which it was written.

    ``stored`` must be the plain table: a scan reads its files in any order, so
    the position comes from each row's file and its place there.
    """
    rows = stored.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    before = Window.orderBy(F.regexp_extract("_file", r"part-(\d+)", 1).try_cast("long"), "_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_file").count().select("_file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_off"))
    return (rows.join(F.broadcast(offsets), "_file")  # one row per file
            .withColumn(out_col, F.col("_off") + F.col("_at") + 1)
            .drop("_file", "_at", "_off"))


def next_later(events: DataFrame, group: str, time: str, target, out_col: str, block_seconds: int = 86400) -> DataFrame:
    """Add ``out_col``: the least non-null ``target`` among the rows of the same group that are strictly later.

    ``target`` begins with the time, so that the least is the next one.  Windows
    run inside blocks of time; later blocks add their first target only, so a
    group that holds a large share of all rows is spread over many tasks.
    """
    at = F.unix_micros(time)
    tagged = events.withColumn("_at", at).withColumn("_target", target).withColumn("_blk", F.floor(at / F.lit(block_seconds * 1_000_000)))
    firsts = tagged.groupBy(group, "_blk").agg(F.min("_target").alias("_first"))
    after = Window.partitionBy(group).orderBy(F.desc("_blk")).rowsBetween(Window.unboundedPreceding, -1)
    inner = Window.partitionBy(group, "_blk").orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, -1)
    return (tagged.join(firsts.select(group, "_blk", F.min("_first").over(after).alias("_later")), [group, "_blk"])
            .withColumn(out_col, F.coalesce(F.min("_target").over(inner), "_later"))
            .drop("_at", "_target", "_blk", "_later"))
