from pyspark.sql import functions as F

from dirsift.operators import answers, entities, history, profile
from tests.fixtures import directory

# Made-up chat messages about the invented directory.
QUESTIONS = [(10, "find outlets in PUNE"), (20, "pump near new delhi"), (30, "where in uttar pradesh?"),
             (40, "station in indore or pune"), (50, "a linear diagram"), (60, "find pune bihar"),
             (70, "what is octane"), (80, "outlets near me")]


def _answers(spark):
    d = directory(spark)
    q = spark.createDataFrame([(i, 1, t) for i, t in QUESTIONS], "question_id long, session_id long, text string")
    dic = profile.term_dictionary(d)
    return answers.answer_questions(q, d, dic)


def test_answers(spark):
    got = {r.question_id: r for r in _answers(spark).collect()}
    want = {10: ("lookup", "Pune", None, 2), 20: ("lookup", "Delhi", "Delhi", 1),
            30: ("lookup", None, "Uttar Pradesh", 1), 40: ("lookup", "Pune", None, 2),
            50: ("lookup", "Agra", None, 1), 60: ("lookup", "Pune", "Bihar", 0),
            70: ("general", None, None, None), 80: ("lookup", None, None, 10)}
    for qid, (route, district, state, n) in want.items():
        r = got[qid]
        assert (r.route, r.district, r.state, r.n_matches) == (route, district, state, n), qid
    assert [p.row_id for p in got[80].preview] == [1, 2, 3, 4, 5]
    assert got[60].preview is None and got[60].reply == "No outlets found"
    assert got[70].reply is None and got[70].status is None


def test_log_clear_and_newest_first(spark):
    log = history.chat_log(_answers(spark))
    assert log.count() == 22
    assert log.where(F.col("kind") == "bot_df").count() == 6
    clears = spark.createDataFrame([(75, 1)], "clear_id long, session_id long")
    visible = history.history_after_clear(log, clears)
    rows = history.newest_first(visible).orderBy("position").collect()
    assert [(r.question_id, r.kind) for r in rows] == [(80, "bot_df"), (80, "bot"), (80, "user")]


def test_token_beats_substring_and_table_order(spark):
    d = spark.createDataFrame([(1, "Sona", "X"), (2, "Sona Kalan", "X")], "row_id long, district string, state string")
    q = spark.createDataFrame([(1, "pump in sona kalan"), (2, "pump in sonakalan")], "question_id long, text string")
    got = {r.question_id: (r.district, r.district_how) for r in
           entities.extract_entities(q, profile.term_dictionary(d)).collect()}
    assert got == {1: ("Sona", "token"), 2: ("Sona", "substring")}


def test_keyword_intent_inside_words(spark):
    q = spark.createDataFrame([(1, "explain linear pricing"), (2, "   "), (3, "FUEL STATION")],
                              "question_id long, text string")
    got = {r.question_id: r.is_lookup for r in entities.keyword_intent(q).collect()}
    assert got == {1: True, 2: False, 3: True}


def test_each_distinct_text_is_matched_once(spark, monkeypatch):
    """Made-up questions: a text that many people send costs no more than one."""
    from dirsift.operators import entities
    matched, match = [], entities.match_terms_token
    monkeypatch.setattr(entities, "match_terms_token", lambda texts, terms: matched.append(texts.count()) or match(texts, terms))
    asked = spark.createDataFrame([(i, "pumps in PUNE" if i % 2 else "Pumps in xpunex") for i in range(8)] + [(8, "thanks")], "question_id long, text string")
    terms = spark.createDataFrame([("district", "pune", "Pune", 3)], "role string, term string, canonical string, first_row long")
    found = {r.question_id: (r.district, r.district_how, r.state) for r in entities.extract_entities(asked, terms).collect()}
    assert found == {i: ("Pune", "token" if i % 2 else "substring", None) for i in range(8)} | {8: (None, None, None)}
    assert matched == [3]


def test_questions_with_one_search_share_a_preview(spark):
    d = directory(spark)
    q = spark.createDataFrame([(i, 1, "find Pune") for i in (1, 2, 3)] + [(4, 2, "what is octane")],  # made-up messages
                              "question_id long, session_id long, text string")
    answered, previews = answers.answers_and_previews(q, d, profile.term_dictionary(d))
    assert "preview" not in answered.columns and previews.count() == 1
    view = history.visible_history(history.light_log(answered), spark.createDataFrame([(2, 1)], "clear_id long, session_id long"), previews)
    got = [(r.session_id, r.position, r.question_id, r.kind, r.preview and [p.row_id for p in r.preview]) for r in view.collect()]
    assert sorted(got, key=lambda r: r[:2]) == [(1, 1, 3, "bot_df", [3, 4]), (1, 2, 3, "bot", None), (1, 3, 3, "user", None),
                                                (2, 1, 4, "bot", None), (2, 2, 4, "user", None)]
