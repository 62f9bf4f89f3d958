"""Answering chat questions from the directory.

A question is routed to ``lookup`` when it contains a lookup keyword, else to
``general`` (left for a separate answering service).  A lookup takes the
district and state the question names and runs the directory search with them
as district and state filters and no bank filter; naming no place matches the
whole directory.  Hit counts and five-row previews are computed once per
distinct (state, district) pair, never per question, so a popular place or a
question naming nothing costs the same as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirsift.functions.text import count_reply
from dirsift.operators import search
from dirsift.operators.entities import LOOKUP_KEYWORDS, extract_entities, keyword_intent
from dirsift.session import materialize

PREVIEW_COLUMNS = ("row_id", "name", "location", "address", "district", "state", "bank")
PREVIEW_TYPE = ("array<struct<row_id:bigint,name:string,location:string,address:string,"
                "district:string,state:string,bank:string>>")


def search_places(questions: DataFrame, directory: DataFrame, dictionary: DataFrame, keywords=LOOKUP_KEYWORDS,
                  preview_rows: int = 5, index: search.DirectoryIndex | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Route the questions and search for the places of the lookups, each distinct pair of places once.

    Returns the routed questions; per lookup its district, state, status, n_matches,
    reply and ``tkey``, the key of its search; and (tkey, preview) of every search with hits.
    """
    index = index or search.directory_index(directory, preview_rows)
    routed = keyword_intent(questions, keywords).withColumn(
        "route", F.when(F.col("is_lookup"), F.lit("lookup")).otherwise(F.lit("general")))
    lookups = routed.where(F.col("is_lookup")).select("question_id", "text")
    places = materialize(extract_entities(lookups, dictionary), "places")
    pairs = places.select("question_id", "state", "district").withColumn("bank", F.lit(None).cast("string"))
    req = search.effective_filters(pairs)
    res = search.run_cascade(directory, req.select("tkey", "pid", "f_state", "f_district", "f_bank"), index=index)
    heads = search.first_rows(res, index.heads, preview_rows)
    previews = (heads.groupBy("tkey").agg(F.array_sort(F.collect_list(
        F.struct("rank", *PREVIEW_COLUMNS))).alias("_p"))
        .select("tkey", F.expr("transform(_p, x -> struct(" + ", ".join(
            f"x.{c} AS {c}" for c in PREVIEW_COLUMNS) + "))").cast(PREVIEW_TYPE).alias("preview")))
    found = (req.select("question_id", "district", "state", "tkey").join(res.triples.select("tkey", "status", "n_matches"), "tkey")
             .withColumn("reply", F.when(F.col("status") == "ok", count_reply("n_matches"))))
    return routed, found, previews


def answers_and_previews(questions: DataFrame, directory: DataFrame, dictionary: DataFrame,
                         index: search.DirectoryIndex | None = None) -> tuple[DataFrame, DataFrame]:
    """The answers of :func:`answer_questions` with ``tkey`` instead of a preview, and (tkey, preview) once per search.

    Many questions share a search, so histories carry its key and take the preview at the end.
    """
    routed, found, previews = search_places(questions, directory, dictionary, index=index)
    answers = routed.select("question_id", "session_id", "text", "route").join(found, "question_id", "left")
    return answers, previews


def answer_questions(questions: DataFrame, directory: DataFrame, dictionary: DataFrame,
                     keywords=LOOKUP_KEYWORDS, preview_rows: int = 5,
                     index: search.DirectoryIndex | None = None) -> DataFrame:
    """Route, extract, search and reply for every question.

    ``questions`` must already be one row per question_id with non-empty text
    (see :func:`dirsift.operators.entities.distinct_questions`).  Output:
    question_id, session_id, text, route, district, state, status, n_matches,
    reply, preview.  Streams pass an ``index`` of the directory, built once with
    ``preview_rows`` rows.
    """
    routed, found, previews = search_places(questions, directory, dictionary, keywords, preview_rows, index)
    answered = found.join(previews, "tkey", "left").drop("tkey")
    return (routed.select("question_id", "session_id", "text", "route")
            .join(answered, "question_id", "left")
            .select("question_id", "session_id", "text", "route", "district", "state", "status",
                    "n_matches", "reply", "preview"))


def general_questions(questions: DataFrame, keywords=LOOKUP_KEYWORDS) -> DataFrame:
    """Questions that are not outlet lookups, as received, for a separate answering service."""
    return keyword_intent(questions, keywords).where(~F.col("is_lookup")).drop("is_lookup")


def lookup_demand(answers: DataFrame) -> DataFrame:
    """Lookups per extracted (district, state) pair, a null being its own value."""
    return (answers.where(F.col("route") == "lookup")
            .groupBy("district", "state").agg(
                F.count_distinct("question_id").alias("n_questions"),
                F.count_distinct("session_id").alias("n_sessions"),
                F.count(F.when((F.col("status") == "ok") & (F.col("n_matches") == 0), True)).alias("n_zero_hits")))


def zero_hit_lookups(answers: DataFrame) -> DataFrame:
    """Lookups whose search ran and found nothing."""
    return (answers.where((F.col("route") == "lookup") & (F.col("status") == "ok") & (F.col("n_matches") == 0))
            .select("question_id", "session_id", "text", "district", "state"))
