"""What users of the search form and the chat do after a search that found nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirsift.operators.windows import next_later
from dirsift.plans.chat import answers_table, questions
from dirsift.plans.search import distinct_requests, search_results
from dirsift.session import materialize


def find_recoveries(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """For every search that found nothing, the session's next search or question that found outlets.

    ``requests`` has request_id, session_id, at, status, n_matches and ``filtered``,
    whether a filter was on; ``answers`` has question_id, session_id, at, district,
    state and n_matches.  Searches and questions without a place find everything and don't count as a success.
    """
    found = F.coalesce(F.col("n_matches") > 0, F.lit(False))
    searches = requests.select("session_id", "at", F.col("request_id").alias("id"), F.lit("search").alias("by"),
                               (found & F.col("filtered")).alias("success"),
                               ((F.col("status") != "ok") | (F.col("n_matches") == 0)).alias("fruitless"))
    chats = answers.where(found & F.coalesce("district", "state").isNotNull()).select(
        "session_id", "at", F.col("question_id").alias("id"), F.lit("chat").alias("by"), F.lit(True).alias("success"), F.lit(False).alias("fruitless"))
    events = searches.unionByName(chats).where("success OR fruitless")
    success = F.when(F.col("success"), F.struct("at", (F.col("by") == "chat").alias("chat"), "id", "by"))  # searches come first
    return next_later(events, "session_id", "at", success, "next").where("fruitless").select(
        F.col("id").alias("request_id"), "session_id", F.col("next.by").alias("found_by"), F.col("next.id").alias("found_id"), F.col("next.at").alias("found_at"))


def recovered_searches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether users who find nothing get further, by the form or in the chat."""
    _, _, _, per_request = search_results(spark, base_dir)
    filtered = F.coalesce("f_state", "f_district", "f_bank").isNotNull()
    requests = per_request.select("request_id", "session_id", "status", "n_matches", filtered.alias("filtered")).join(
        distinct_requests(spark, base_dir).select("request_id", F.col("requested_at").alias("at")), "request_id")
    answers = materialize(answers_table(spark, base_dir).drop("preview", "text"), "answers").join(
        questions(spark, base_dir).select("question_id", F.col("asked_at").alias("at")), "question_id")
    return find_recoveries(requests, answers)
