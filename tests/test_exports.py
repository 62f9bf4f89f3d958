"""Loading, checking and exporting files, on small invented inputs."""

import os

import pytest

from dirsift.operators import repair
from dirsift.sources.versions import current_version, publish, read_published
from tests.fixtures import DIRECTORY_ROWS


def lines_of(spark, files):
    rows = [(f, n, line) for f, text in files.items() for n, line in enumerate(text.split("\n"), 1)]
    return spark.createDataFrame(rows, "file string, line_no long, line string")


OFFICE_FILES = {  # made up for the tests
    "a b+c.csv": '"No","NAME","State Office","Address"\r\n"1","Alpha ","North","12, Mill ""Old"" Road\n\n  Pune"\r\n \n"2","NA"\n"3","x","y","z","too many"\n"",""',
    "d.txt": '"Sr","pincode","District","name"\n"7","012345","Pune","Beta"',
}
LOADED = [("a b+c.csv", 1, "Alpha", '12, Mill "Old" Road\n\n  Pune', None, "North", None), ("a b+c.csv", 2, None, None, None, None, None),
          ("d.txt", 1, "Beta", None, "Pune", None, "012345")]


def write_tables(spark, folder):
    rows = [(*r, *[None] * 4) for r in DIRECTORY_ROWS]
    spark.createDataFrame(rows, "row_id long, name string, district string, state string, bank string, s_no string, "
                          "location string, address string, pincode string").write.parquet(f"{folder}/outlets.parquet")
    requests = [(1, 1, "Bihar", "Pune", None), (2, 1, "All States", "", "hill bank"), (3, 1, None, None, "HILL BANK"),
                (4, 2, None, "sonpur (", None), (4, 2, None, "sonpur (", None), (5, 3, None, None, None)]
    spark.createDataFrame(requests, "request_id long, session_id long, state string, district string, bank string").write.parquet(
        f"{folder}/search_requests.parquet")


TYPED_FILES = {  # made up for the tests
    "a.csv": '"No","Code","Open","Rate","NO","big","file"\n"1","007","TRUE","1.50","x","9223372036854775807","f"\n"-20","NA"," ","-3","y","9223372036854775808"\n1,2,3,4,5,6,7,8',
    "b.csv": '"rate","no","code","note",""\n"0","0","12",,"u"\n"","","","",""\n"1.","30"',
}


def test_a_new_version_replaces_the_one_before(spark, scratch):
    assert current_version(spark, scratch) is None
    first = publish(spark, scratch, lambda folder: spark.range(2).write.parquet(f"{folder}/t"))
    before = read_published(spark, scratch, "t")

    def broken(folder):
        spark.range(9).write.parquet(f"{folder}/t")
        raise RuntimeError("stopped midway")

    with pytest.raises(RuntimeError):
        publish(spark, scratch, broken)
    assert current_version(spark, scratch) == first
    publish(spark, scratch, lambda folder: spark.range(3).write.parquet(f"{folder}/t"))
    assert (before.count(), read_published(spark, scratch, "t").count()) == (2, 3)


def test_stretches_without_a_record_start_are_not_collected(spark):
    lines = lines_of(spark, {"a": '"1","x"\ny\n"2","' + "\n".join(["no start"] * 200)})
    tagged = repair.tag_lines(lines)
    assert [(r.record_no, r.record) for r in repair.stitch_records(tagged, max_chars=100).collect()] == [(1, '"1","x" y')]
    assert [tuple(r)[:3] for r in repair.oversized_records(tagged, max_chars=100).collect()] == [("a", 2, 200)]
