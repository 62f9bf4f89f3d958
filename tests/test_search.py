import random
import re

import pytest
from pyspark.sql import functions as F

from dirsift.functions.text import is_valid_regex
from dirsift.operators import search
from tests.fixtures import DIRECTORY_ROWS, directory

REQUESTS = [
    (1, "All States", None, None), (2, "DELHI", None, None), (3, "pradesh", None, None),
    (4, None, "delhi", None), (5, None, None, "river bank"), (6, "Maharashtra", None, "river bank"),
    (7, None, "kaimur (bhabua", None), (8, None, "^a.r", None), (9, "Bihar", "Pune", None),
    (10, None, "kaimur (", None), (11, "", "All Districts", "All Banks"), (12, "bihar", "KAIMUR (BHABUA", None),
]
EXPECTED = {1: list(range(1, 11)), 2: [1, 2], 3: [8, 9], 4: [1], 5: [1, 8], 6: [3], 7: [7],
            8: [5, 6, 8], 9: [], 11: list(range(1, 11)), 12: [7]}


def _run(spark, regex=True):
    d = directory(spark)
    req = spark.createDataFrame(REQUESTS, "request_id long, state string, district string, bank string")
    tr = search.effective_filters(req)
    res = search.run_cascade(d, tr, regex=regex)
    hits = search.matching_rows(res, d).groupBy("tkey").agg(F.array_sort(F.collect_list("row_id")).alias("ids"))
    out = tr.select("request_id", "tkey").join(res.triples, "tkey").join(hits, "tkey", "left")
    return {r.request_id: r for r in out.collect()}, res, tr


def test_cascade_matches_expected_rows(spark):
    got, _, _ = _run(spark)
    for rid, ids in EXPECTED.items():
        assert got[rid].status == "ok"
        assert (got[rid].ids or []) == ids, rid
        assert got[rid].n_matches == len(ids)
    assert got[10].status == "invalid_pattern"
    assert (got[10].invalid_step, got[10].invalid_pattern) == ("district", "kaimur (")


def test_literal_mode_never_fails(spark):
    got, _, _ = _run(spark, regex=False)
    assert got[10].status == "ok" and got[10].n_matches == 1
    assert got[8].n_matches == 0


def test_trace_counts(spark):
    got, _, _ = _run(spark)
    r = got[6]
    assert (r.state_mode, r.district_mode, r.bank_mode) == ("exact", "off", "partial")
    assert (r.state_before, r.state_after, r.district_after, r.bank_after) == (10, 3, 3, 1)
    r = got[10]
    assert (r.district_mode, r.bank_mode, r.district_after, r.bank_before) == ("invalid", "skipped", None, None)


def test_first_rows_in_directory_order(spark):
    _, res, tr = _run(spark)
    heads = search.first_rows(res, directory(spark), 2)
    got = {}
    for r in tr.select("request_id", "tkey").join(heads, "tkey").collect():
        got.setdefault(r.request_id, []).append((r.rank, r.row_id))
    assert sorted(got[1]) == [(1, 1), (2, 2)]
    assert sorted(got[8]) == [(1, 5), (2, 6)]
    assert 9 not in got


def test_gathered_rows_are_the_matching_rows(spark):
    _, res, tr = _run(spark)
    d = directory(spark).unionByName(directory(spark).where("row_id < 4"))
    names = res.triples.select("tkey", F.upper("tkey").alias("search"))
    columns = ["search", *d.columns]
    expected = sorted(map(repr, search.matching_rows(res, d).join(names, "tkey").select(columns).collect()))
    for per_task in (2, 1000):
        assert sorted(map(repr, search.gathered_rows(res, d, names, per_task).select(columns).collect())) == expected
    assert search.gathered_rows(search.run_cascade(d, tr.limit(0)), d, names).isEmpty()


def test_single_search_raises_on_reached_invalid_pattern(spark):
    d = directory(spark)
    with pytest.raises(ValueError):
        search.search_outlets(d, district="kaimur (")
    hits, _ = search.search_outlets(d, district="Kaimur (Bhabua")
    assert [r.row_id for r in hits.collect()] == [7]


def _brute(rows, req):
    names = {"state": 3, "district": 2, "bank": 4}
    sentinel = {"state": "All States", "district": "All Districts", "bank": "All Banks"}
    kept = list(rows)
    for step in ("state", "district", "bank"):
        v = req[step]
        if v is None or v == "" or v == sentinel[step]:
            continue
        v = v.lower()
        col = [(r, (r[names[step]] or "").lower()) for r in kept]
        exact = [r for r, c in col if c == v]
        if exact:
            kept = exact
        else:
            try:
                p = re.compile(v)
            except re.error:
                return None
            kept = [r for r, c in col if p.search(c)]
    return sorted(r[0] for r in kept)


def test_cascade_equals_brute_force_on_generated_requests(spark):
    # Made-up filters mixing exact values, fragments, regexes and case variants.
    values = ["delhi", "DELHI", "pradesh", "pur", "^a", "a.r", "bank", "hill", "pune", "PUNE", "bihar", "",
              None, "All States", "river", "e$", "x"]
    reqs, rid = [], 0
    for s in values[::2]:
        for d in values[1::3]:
            for b in values[::4]:
                rid += 1
                reqs.append((rid, s, d, b))
    d = directory(spark)
    req = spark.createDataFrame(reqs, "request_id long, state string, district string, bank string")
    tr = search.effective_filters(req)
    res = search.run_cascade(d, tr)
    hits = search.matching_rows(res, d).groupBy("tkey").agg(F.array_sort(F.collect_list("row_id")).alias("ids"))
    out = {r.request_id: r for r in tr.select("request_id", "tkey").join(res.triples, "tkey")
           .join(hits, "tkey", "left").collect()}
    for rid, s, dd, b in reqs:
        want = _brute(DIRECTORY_ROWS, {"state": s, "district": dd, "bank": b})
        assert want is not None
        assert (out[rid].ids or []) == want, (s, dd, b)


def test_indexed_expressions_find_what_trying_all_finds(spark):
    rng = random.Random(5)
    atoms = ["nor", "pur", "a", "b", ".", "\\d", "\\.", "[ab]", "[^x-z]", "(ab|pur)", "(?:nor)", "(n(o|p)r)", "(?=a)", "\\x61", "^", "$", " "]
    made = {"".join(rng.choice(atoms) + rng.choice(["", "", "", "*", "+", "?", "{2}", "{0,1}", "+?", "|"]) for _ in range(rng.randrange(1, 6)))
            for _ in range(400)} | {"garh|ganj", "^nor", "pur$", "ra.*ur", "x|", "sonpur", "a]", "a}b"}
    patterns = spark.createDataFrame([(p,) for p in made], "pattern string").where(is_valid_regex("pattern")).cache()
    values = spark.createDataFrame([("".join(rng.choice(["nor", "pur", "ab", "a", "b", "3", ".", " ", "garh", "x"]) for _ in range(rng.randrange(6))),)
                                    for _ in range(150)], "value string").distinct()
    got = sorted(map(tuple, search.pattern_matches(patterns, values).collect()))
    assert got == sorted(map(tuple, search.regex_matches(patterns, values).collect()))
    indexed = patterns.where(search.required_runs(F.col("pattern")).isNotNull())
    assert indexed.count() > 50


def test_required_runs(spark):
    want = {"garh|ganj": ["garh", "ganj"], "^nor": ["nor"], "ra.*ur": ["ur"], "colou?r": ["colo"], "(a|b)+cd{2}ef": ["ef"], "x|": None, ".*": None,
            "(?i)abc": None, "\\x61bc": None, "a[b|c]dd|ee": ["dd", "ee"], "plain text": ["plain text"], "ab+c": ["ab"]}
    rows = spark.createDataFrame([(p,) for p in want], "pattern string").select("pattern", search.required_runs(F.col("pattern")).alias("runs"))
    assert {r.pattern: r.runs for r in rows.collect()} == want


def test_shared_beginnings_give_no_hot_key(spark):
    names = [f"new{c}{d}x" for c in "abcdefghij" for d in "abcdefghij"]
    texts = spark.createDataFrame([(i, f"in new{n[3:]} or newest") for i, n in enumerate(names)], "id long, value string")
    hits = search.substring_hits(spark.createDataFrame([(n,) for n in [*names, "newzz", "w"]], "pattern string"), texts, "id")
    assert sorted(map(tuple, hits.collect())) == sorted([(n, i) for i, n in enumerate(names)] + [("w", i) for i in range(100)])
