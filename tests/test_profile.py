import pytest

from dirsift.operators import profile
from dirsift.operators.clean import clean_directory
from tests.fixtures import directory


def test_overview_counts_case_sensitive(spark):
    r = profile.overview_metrics(directory(spark)).collect()[0]
    assert (r.n_outlets, r.n_states, r.n_districts, r.n_banks) == (10, 5, 8, 3)


def test_overview_approx_exact_when_small(spark):
    r = profile.overview_metrics_approx(directory(spark)).collect()[0]
    assert (r.n_outlets, r.n_states, r.n_districts, r.n_banks) == (10, 5, 8, 3)


def test_approx_counts_empty_string_as_value(spark):
    df = spark.createDataFrame([("a",), ("",), (None,), ("A",)], "state string")
    r = profile.overview_metrics_approx(df, "state", "x", "y").collect()[0]
    assert r.n_states == 3


def test_top_k_tie_break_by_value(spark):
    rows = profile.top_k_categories(directory(spark), "state", 2).orderBy("rank").collect()
    assert [(r.rank, r.state, r.n) for r in rows] == [(1, "Maharashtra", 3), (2, "Bihar", 2)]


def test_category_share(spark):
    rows = {r.bank: (r.n, round(r.share, 6), r.rank) for r in profile.category_share(directory(spark), "bank").collect()}
    assert rows == {"Hill Bank": (4, round(4 / 9, 6), 1), "East River Bank": (3, round(3 / 9, 6), 2),
                    "River Bank": (2, round(2 / 9, 6), 3)}


def test_dependent_facets_exact_case(spark):
    d = directory(spark)
    got = [r.district for r in profile.dependent_facet_values(d, value="Maharashtra").orderBy("position").collect()]
    assert got == ["Aurangabad", "PUNE", "Pune"]
    assert profile.dependent_facet_values(d, value="maharashtra").count() == 0


def test_term_dictionary_first_spelling(spark):
    rows = {(r.role, r.term): (r.canonical, r.first_row) for r in profile.term_dictionary(directory(spark)).collect()}
    assert rows[("district", "pune")] == ("Pune", 3)
    assert len([k for k in rows if k[0] == "district"]) == 7


def test_clean_tokens_trim_and_empty_rows(spark):
    raw = spark.createDataFrame([
        (1, "  Alpha  ", "NA", "　"),
        (2, "nan", None, "#N/A"),
        (3, " NA ", "x\ty", ""),
    ], "row_id long, a string, b string, c string")
    got = {r.row_id: (r.a, r.b, r.c) for r in clean_directory(raw).collect()}
    assert got == {1: ("Alpha", None, ""), 3: ("NA", "x\ty", None)}


def test_spelling_variants_and_shared_districts(spark):
    d = directory(spark)
    sv = {(r.role, r.term): (r.spellings, r.canonical, r.n_outlets) for r in profile.spelling_variants(d).collect()}
    assert sv == {("district", "pune"): (["PUNE", "Pune"], "Pune", 2)}
    sh = {r.district: (r.n_states, r.states, r.n_outlets) for r in profile.shared_district_names(d).collect()}
    assert sh == {"Aurangabad": (2, ["Bihar", "Maharashtra"], 2)}


def test_facet_hit_counts_merge_case(spark):
    rows = {(r.facet, r.value): (r.n_listed, r.n_search) for r in profile.facet_hit_counts(directory(spark)).collect()}
    assert rows[("district", "Pune")] == (1, 2)
    assert rows[("district", "PUNE")] == (1, 2)


def test_analytics_panels(spark):
    rows = profile.analytics_panels(directory(spark)).collect()
    total = [r for r in rows if r.panel == "total"][0]
    assert total.n == 10
    labels = [r.label for r in sorted([r for r in rows if r.panel == "top_state"], key=lambda r: r.rank)]
    assert labels[0] == "Maharashtra: 3 outlets"
    assert sum(r.share for r in rows if r.panel == "bank") == pytest.approx(1.0)


def test_no_python_udf_in_plans(spark):
    plan = profile.analytics_panels(directory(spark))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
