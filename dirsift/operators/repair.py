"""Repairing CSV exports whose records were broken over several lines.

A record starts at a line that, with white space stripped from both ends,
begins with a double quote and a digit.  Every line belongs to the latest
start at or before it in its file; lines before a file's first start form
record 0 (titles, blank lines, the header).  A record is rebuilt as its first
line unchanged followed, for each later line, by one space and that line with
leading white space removed.  A final carriage return is part of the line
ending and is removed first.

Record numbers are running counts of starts per file, computed with a
blocked running sum, so one huge file is numbered by many tasks in parallel
and the result never depends on how the lines were split for reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirsift.functions.text import RECORD_START_PATTERN, drop_final_cr, lstrip_ws, strip_ws
from dirsift.operators.windows import blocked_running_sum

# One CSV field after its comma: a double-quoted value with doubled inner quotes, or a bare value.
# Possessive, so that a field of any length is matched without recursion.
CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'
#: Characters of a record beyond which it is not rebuilt.
MAX_RECORD_CHARS = 1 << 26
ROLE_WORDS = {"state": "STATE", "district": "DISTRICT", "bank": "BANK"}
# Display columns in the order a result table shows them.
DISPLAY_PREFERRED = ("NAME", "LOCATION", "ADDRESS", "DISTRICT", "STATE", "BANK", "PINCODE")


def tag_lines(lines: DataFrame, start_pattern: str = RECORD_START_PATTERN,
              block_width: int = 1 << 16) -> DataFrame:
    """Add ``text`` (line without final CR), ``is_start`` and ``record_no`` to (file, line_no, line)."""
    tagged = (lines.withColumn("text", drop_final_cr("line"))
              .withColumn("is_start", strip_ws("text").rlike(start_pattern)))
    return blocked_running_sum(tagged, ["file"], "line_no", F.col("is_start").cast("int"), "record_no",
                               block_width=block_width)


def oversized_records(tagged: DataFrame, max_chars: int = MAX_RECORD_CHARS) -> DataFrame:
    """Records that would be longer than ``max_chars``: file, record_no, n_lines and n_chars.

    Such a record is no record but a stretch of lines in which no start was
    recognised.  Sizes are summed before the shuffle, so its lines meet nowhere.
    """
    return (tagged.groupBy("file", "record_no").agg(F.count("*").alias("n_lines"), F.sum(F.length("text") + 1).alias("n_chars"))
            .where(F.col("n_chars") > max_chars))


def stitch_records(tagged: DataFrame, max_chars: int = MAX_RECORD_CHARS, oversized: DataFrame | None = None) -> DataFrame:
    """One row per (file, record_no): first_line_no, n_lines and the rebuilt record.

    The :func:`oversized_records` are left out before any lines are collected;
    callers that have stored them pass them as ``oversized``.
    """
    if oversized is None:
        oversized = oversized_records(tagged, max_chars)
    tagged = tagged.join(oversized.select("file", "record_no"), ["file", "record_no"], "left_anti")
    parts = tagged.select("file", "record_no", F.struct(
        "line_no", F.col("text").alias("first"), lstrip_ws("text").alias("rest")).alias("p"))
    grouped = parts.groupBy("file", "record_no").agg(
        F.array_sort(F.collect_list("p")).alias("ps"))
    return grouped.select(
        "file", "record_no",
        F.col("ps")[0]["line_no"].alias("first_line_no"),
        F.size("ps").alias("n_lines"),
        F.array_join(F.transform("ps", lambda x, i: F.when(i == 0, x["first"]).otherwise(x["rest"])), " ")
        .alias("record"))


def records_per_file(records: DataFrame) -> DataFrame:
    """Per file: lines, records, broken records, preamble lines and the longest record."""
    real = F.col("record_no") >= 1
    return records.groupBy("file").agg(
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.count(F.when(real, True)).alias("n_records"),
        F.count(F.when(real & (F.col("n_lines") >= 2), True)).alias("n_broken"),
        F.coalesce(F.sum(F.when(~real, F.col("n_lines"))), F.lit(0)).cast("long").alias("preamble_lines"),
        F.max(F.when(real, F.col("n_lines"))).cast("int").alias("max_record_lines"))


def split_csv_row(c) -> "F.Column":
    """Split one CSV line into its field values (quotes removed, doubled quotes undone)."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(CSV_FIELD_PATTERN), 1)  # so that an empty first field counts
    return F.transform(fields, lambda x: F.when(
        x.startswith('"') & x.endswith('"') & (F.length(x) >= 2),
        F.replace(x.substr(F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x))


def count_fields(record) -> "F.Column":
    """Fields of a CSV row: one more than its commas with an even number of double quotes before them."""
    outside = F.array_join(F.filter(F.split(record, '"'), lambda x, i: i % 2 == 0), "")
    return F.length(outside) - F.length(F.replace(outside, F.lit(","), F.lit(""))) + 1


def csv_records(lines: DataFrame, block_width: int = 1 << 16) -> DataFrame:
    """Records of well-formed CSV files as (file, record_no, record); the header is record 0.

    A line begins a record if the quotes before it in its file are balanced; other
    lines go on inside a quoted value, joined by a newline.  Lines of white space
    between records are skipped.
    """
    text = lines.select("file", "line_no", drop_final_cr("line").alias("text")).withColumn(
        "quotes", F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit(""))))
    counted = blocked_running_sum(text, ["file"], "line_no", "quotes", "so_far", block_width=block_width)
    begins = (F.col("so_far") - F.col("quotes")) % 2 == 0
    kept = counted.withColumn("begins", begins).where(~F.col("begins") | (strip_ws("text") != ""))
    numbered = blocked_running_sum(kept, ["file"], "line_no", F.col("begins").cast("int"), "n", block_width=block_width)
    return (numbered.groupBy("file", (F.col("n") - 1).alias("record_no"))
            .agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts"))
            .select("file", "record_no", F.array_join(F.col("parts.text"), "\n").alias("record")))


def file_headers(lines: DataFrame, start_pattern: str = RECORD_START_PATTERN) -> DataFrame:
    """Per file, its header: the first line that starts with a quote and is not a record start.

    Output: file, header_line_no, header (trimmed text), names (array of column names).
    """
    text = strip_ws(drop_final_cr("line"))
    cand = (lines.select("file", "line_no", text.alias("h"))
            .where(F.col("h").startswith('"') & ~F.col("h").rlike(start_pattern)))
    first = cand.groupBy("file").agg(F.min_by("h", "line_no").alias("header"),
                                     F.min("line_no").alias("header_line_no"))
    return first.withColumn("names", split_csv_row(F.col("header")))


def _name_contains(word: str, unless: str | None = None):
    """Predicate on one column name: upper-cased, it contains ``word`` (and not ``unless``)."""
    def pred(x):
        cond = F.upper(x).contains(word)
        return cond & ~F.upper(x).contains(unless) if unless else cond
    return pred


def _name_equals(word: str):
    """Predicate on one column name: upper-cased, it equals ``word``."""
    def pred(x):
        return F.upper(x) == F.lit(word)
    return pred


def header_roles(headers: DataFrame) -> DataFrame:
    """Per file and search role: the first and the last column name containing the role word.

    Names are compared upper-cased.  For the last state column, a name that
    also contains the district word is skipped (it is taken as a district).
    """
    rows = []
    for role, word in ROLE_WORDS.items():
        has = _name_contains(word)
        last_ok = _name_contains(word, unless="DISTRICT") if role == "state" else has
        rows.append(headers.select(
            "file", F.lit(role).alias("role"),
            F.try_element_at(F.filter("names", has), F.lit(1)).alias("first_column"),
            F.try_element_at(F.reverse(F.filter("names", last_ok)), F.lit(1)).alias("last_column")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def display_columns(headers: DataFrame, preferred=DISPLAY_PREFERRED) -> DataFrame:
    """Per file, the preferred display columns that exist, in preferred order and original spelling.

    When none exists, every column is shown in header order.
    """
    picks = F.array(*[F.try_element_at(F.filter("names", _name_equals(p)), F.lit(1)) for p in preferred])
    found = F.filter(picks, lambda x: x.isNotNull())
    chosen = F.when(F.size(found) > 0, found).otherwise(F.col("names"))
    return headers.select("file", F.posexplode(chosen).alias("pos", "column_name")).select(
        "file", (F.col("pos") + 1).cast("int").alias("position"), "column_name")
