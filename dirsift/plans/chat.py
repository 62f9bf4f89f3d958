"""Chat jobs: intent, place extraction, answers, hand-off, demand and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dirsift.operators import answers as ans
from dirsift.operators import entities, history, profile
from dirsift.plans.common import cleaned_directory, store_table, stored_directory
from dirsift.session import materialize
from dirsift.sources.tables import read_table


def questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chat questions, one per question_id, without null or empty texts."""
    return entities.distinct_questions(read_table(spark, base_dir, "chat_questions"))


def dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The places that questions can name, stored because matching reads them several times."""
    return materialize(profile.term_dictionary(cleaned_directory(spark, base_dir)), "dictionary")


def keyword_intent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each question asks to find outlets."""
    return entities.keyword_intent(questions(spark, base_dir)).select("question_id", "is_lookup")


def match_terms_token(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per question and role, the first-listed term equal to a whole word."""
    m = entities.match_terms_token(questions(spark, base_dir), dictionary(spark, base_dir))
    return m.select("question_id", "role", "term", "canonical")


def match_terms_substring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per question and role, the first-listed term occurring anywhere in the text."""
    m = entities.match_terms_substring(questions(spark, base_dir), dictionary(spark, base_dir))
    return m.select("question_id", "role", "term", "canonical")


def extract_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The district and state each question names, in the directory's spelling."""
    return entities.extract_entities(questions(spark, base_dir), dictionary(spark, base_dir))


def answers_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return ans.answer_questions(questions(spark, base_dir), *stored_directory(spark, base_dir))


def answer_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer every chat question and store the answers."""
    return store_table(answers_table(spark, base_dir), spark, "answer_questions", "answers")


def general_question_handoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the questions that are not outlet lookups for a separate answering service."""
    general = ans.general_questions(questions(spark, base_dir)).select(
        "question_id", "session_id", "asked_at", "text")
    return store_table(general, spark, "general_question_handoff", "general")


def lookup_demand_by_place(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often lookups name each (district, state) pair."""
    return ans.lookup_demand(materialize(answers_table(spark, base_dir), "answers"))


def zero_hit_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookups whose search found nothing."""
    return ans.zero_hit_lookups(materialize(answers_table(spark, base_dir), "answers"))


def chat_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chat log entries of all answered questions."""
    return history.chat_log(materialize(answers_table(spark, base_dir), "answers"))


def history_after_clear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log entries each session can still see after its latest clear."""
    log = history.chat_log(materialize(answers_table(spark, base_dir), "answers"))
    return history.history_after_clear(log, read_table(spark, base_dir, "chat_clears"))


def visible_chat_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every session's visible history, newest first, stored in session order so that one session is read from few files."""
    answers, previews = ans.answers_and_previews(questions(spark, base_dir), *stored_directory(spark, base_dir))
    log = history.light_log(materialize(answers, "answers"))
    view = history.visible_history(log, read_table(spark, base_dir, "chat_clears"), materialize(previews, "previews"))
    view = view.repartitionByRange("session_id", "position").sortWithinPartitions("session_id", "position")
    return store_table(view, spark, "visible_chat_history", "history")
