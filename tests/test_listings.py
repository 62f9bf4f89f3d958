"""Merging repeated outlets and adding delivered ones, on small invented rows."""

from dirsift.functions.text import single_spaced

COLUMNS = ("s_no", "name", "location", "address", "district", "state", "bank", "pincode")
SCHEMA = ", ".join(f"{c} string" for c in COLUMNS)


def outlet(name, address=None, district="Pune", bank="Hill Bank"):
    return (None, name, None, address, district, "Maharashtra", bank, None)


def directory(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in rows], f"row_id long, {SCHEMA}")


def test_single_spaced(spark):
    texts = ["a b", "a  b", " a\t\nb ", "é b", "é  b", "a\u2003\xa0b", "a\x1cb", "", "  ", None, " a b ", "a\nb", "a\x7fb\x00", "~!  ", "é"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(single_spaced("t").alias("t"))
    assert [r.t for r in rows.collect()] == ["a b", "a b", " a b ", "é b", "é b", "a b", "a b", "", " ", None,
                                             " a b ", "a b", "a\x7fb\x00", "~! ", "é"]


def place(state, district, bank="Hill Bank", name="x"):
    return (None, name, None, None, district, state, bank, None)


def arrived(spark, rows):
    """Delivered rows of file, record_no, name, district and state."""
    return spark.createDataFrame(rows, "file string, record_no long, name string, district string, state string").selectExpr(
        "*", *(f"CAST(NULL AS STRING) AS {c}" for c in ("location", "address", "bank", "pincode")))
