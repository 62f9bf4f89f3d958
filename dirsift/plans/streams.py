"""Streaming jobs run to completion over the tables of a data folder.

Each job reads its source table as a file stream (``availableNow``), keeps
its checkpoint and output in a fresh run folder, and returns the output
table once everything available has been processed.  The same functions in
:mod:`dirsift.streaming.jobs` run continuously when given a processing-time
trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirsift.plans.common import cleaned_directory, store_table, stored_directory
from dirsift.session import materialize, run_dir
from dirsift.streaming import jobs
from dirsift.streaming.sink import CommittedBatchSink


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` (a file or a folder of files) as a stream."""
    schema = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The brackets make the path a pattern: file streams read a single file only through one, and a folder either way.
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parque[t]")


def answer_question_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer the chat question stream into an append-only answers table."""
    out = run_dir(spark, "answer_question_stream")
    directory, dictionary = stored_directory(spark, base_dir)
    jobs.answer_stream(table_stream(spark, base_dir, "chat_questions"), directory, dictionary,
                       out, f"{out}/checkpoint", with_log=False)
    return CommittedBatchSink(out).read(spark, "answers", jobs.ANSWER_SCHEMA)


def chat_log_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grow the chat log from the chat question stream."""
    out = run_dir(spark, "chat_log_stream")
    directory, dictionary = stored_directory(spark, base_dir)
    jobs.answer_stream(table_stream(spark, base_dir, "chat_questions"), directory, dictionary,
                       out, f"{out}/checkpoint", with_log=True)
    return CommittedBatchSink(out).read(spark, "log", jobs.LOG_SCHEMA)


def search_request_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer the search submission stream into an append-only results table."""
    out = run_dir(spark, "search_request_stream")
    directory = materialize(cleaned_directory(spark, base_dir), "directory")
    jobs.search_stream(table_stream(spark, base_dir, "search_requests"), directory, out, f"{out}/checkpoint")
    return CommittedBatchSink(out).read(spark, "results", "request_id bigint, session_id bigint, status string, "
                                        "n_matches bigint, reply string")


def history_events(questions: DataFrame, clears: DataFrame) -> DataFrame:
    """One stream of questions and clears: kind, id, session_id, text."""
    q = questions.select(F.lit("question").alias("kind"), F.col("question_id").alias("id"), "session_id", "text")
    c = clears.select(F.lit("clear").alias("kind"), F.col("clear_id").alias("id"), "session_id",
                      F.lit(None).cast("string").alias("text"))
    return q.unionByName(c)


def visible_history_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep every session's visible history current from the question and clear streams."""
    out = run_dir(spark, "visible_history_stream")
    directory, dictionary = stored_directory(spark, base_dir)
    events = history_events(table_stream(spark, base_dir, "chat_questions"),
                            table_stream(spark, base_dir, "chat_clears"))
    jobs.history_stream(events, directory, dictionary, out, f"{out}/checkpoint")
    return store_table(jobs.read_history_view(spark, out), spark, "visible_history_stream", "view")


def usage_events(requests: DataFrame, questions: DataFrame) -> DataFrame:
    """One stream of searches and questions: channel, id, session_id, at, text, state, district, bank."""
    searches = requests.select(F.lit("search").alias("channel"), F.col("request_id").alias("id"), "session_id",
                               F.col("requested_at").alias("at"), F.lit(None).cast("string").alias("text"), "state", "district", "bank")
    chats = questions.select(F.lit("chat").alias("channel"), F.col("question_id").alias("id"), "session_id", F.col("asked_at").alias("at"),
                             "text", *[F.lit(None).cast("string").alias(c) for c in ("state", "district", "bank")])
    return searches.unionByName(chats)


def daily_usage_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep requests, sessions and fruitless requests per day and channel current from both streams."""
    out = run_dir(spark, "daily_usage_stream")
    directory, dictionary = stored_directory(spark, base_dir)
    events = usage_events(table_stream(spark, base_dir, "search_requests"), table_stream(spark, base_dir, "chat_questions"))
    jobs.usage_stream(events, directory, dictionary, out, f"{out}/checkpoint")
    return jobs.read_daily_usage(spark, out)


def repair_export_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair export lines as they land, appending finished records."""
    out = run_dir(spark, "repair_export_stream")
    jobs.repair_stream(table_stream(spark, base_dir, "outlet_lines"), out, f"{out}/checkpoint")
    return jobs.read_repaired(spark, out)
