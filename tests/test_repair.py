import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from dirsift.operators import repair
from dirsift.operators.windows import blocked_running_sum

FILE_A = ['"NO","NAME","ADDRESS"', '"1","Alpha Fuels","Ring', '    Road"', '"2","Beta', '',
          'Fuels","Main Road"', '"3","Gamma Fuels","Hill Road"']


def _lines(spark, files):
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no long, line string")


def test_stitch_records(spark):
    recs = repair.stitch_records(repair.tag_lines(_lines(spark, {"a.csv": FILE_A})))
    got = {r.record_no: (r.record, r.n_lines, r.first_line_no) for r in recs.collect()}
    assert got == {0: ('"NO","NAME","ADDRESS"', 1, 1), 1: ('"1","Alpha Fuels","Ring Road"', 2, 2),
                   2: ('"2","Beta  Fuels","Main Road"', 3, 4), 3: ('"3","Gamma Fuels","Hill Road"', 1, 7)}


def test_records_never_cross_files_and_cr_is_dropped(spark):
    files = {"a.csv": FILE_A, "b.csv": ['  continuation before a start\r', '"9","X\r', ' Y"\r']}
    recs = repair.stitch_records(repair.tag_lines(_lines(spark, files)))
    got = {(r.file, r.record_no): r.record for r in recs.collect()}
    assert got[("b.csv", 0)] == "  continuation before a start"
    assert got[("b.csv", 1)] == '"9","X Y"'
    assert len([k for k in got if k[0] == "a.csv"]) == 4


def test_block_width_does_not_change_numbering(spark):
    lines = _lines(spark, {"a.csv": FILE_A * 7, "b.csv": FILE_A[::-1] * 3})
    small = repair.tag_lines(lines, block_width=2).select("file", "line_no", "record_no")
    large = repair.tag_lines(lines).select("file", "line_no", "record_no")
    assert sorted(small.collect()) == sorted(large.collect())


def test_blocked_running_sum_equals_window(spark):
    df = spark.range(0, 500).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 499).alias("k"),
                                    (F.col("id") % 5).alias("v"))
    w = Window.partitionBy("g").orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, 0)
    want = sorted(df.withColumn("s", F.sum("v").over(w)).collect())
    got = sorted(blocked_running_sum(df, ["g"], "k", "v", "s", descending=True, block_width=16).collect())
    assert got == want


def test_headers_roles_and_display(spark):
    files = {"a.csv": ['Title line', '', '"S.NO","State Office","State","bank name"', '"1","x","y","z"'],
             "b.csv": ['"a","b"', '"1","2"']}
    heads = repair.file_headers(_lines(spark, files))
    roles = {(r.file, r.role): (r.first_column, r.last_column) for r in repair.header_roles(heads).collect()}
    assert roles[("a.csv", "state")] == ("State Office", "State")
    assert roles[("a.csv", "district")] == (None, None)
    assert roles[("a.csv", "bank")] == ("bank name", "bank name")
    disp = {}
    for r in repair.display_columns(heads).collect():
        disp.setdefault(r.file, []).append((r.position, r.column_name))
    assert sorted(disp["a.csv"]) == [(1, "State")]
    assert sorted(disp["b.csv"]) == [(1, "a"), (2, "b")]


def test_empty_fields_keep_their_place(spark):
    rows = [(",,a,\"b,\"\"c\"\"\",",), ("",), ("\"\",x",)]
    got = [r.f for r in spark.createDataFrame(rows, "r string").select(repair.split_csv_row(F.col("r")).alias("f")).collect()]
    assert got == [["", "", "a", 'b,"c"', ""], [""], ["", "x"]]
