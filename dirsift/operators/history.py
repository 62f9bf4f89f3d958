"""Chat history: the log of entries, clears, and the newest-first view.

Each answered question gives entry 0 (the user's text), entry 1 (the bot's
reply) and, only when the search had hits, entry 2 (the result preview).  A
clear hides every earlier entry of its session; ids of questions and clears
come from one increasing sequence, so "earlier" is "smaller id".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirsift.operators.answers import PREVIEW_TYPE
from dirsift.operators.windows import blocked_position

LOG_COLUMNS = ("session_id", "question_id", "entry_no", "kind", "text", "preview")


def chat_log(answers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Expand answers into log entries in one pass with ``inline``; columns in ``keep`` go along."""
    no_preview = F.lit(None).cast(PREVIEW_TYPE)
    entries = F.array(
        F.struct(F.lit(0).alias("entry_no"), F.lit("user").alias("kind"), F.col("text").alias("text"),
                 no_preview.alias("preview")),
        F.struct(F.lit(1).alias("entry_no"), F.lit("bot").alias("kind"), F.col("reply").alias("text"),
                 no_preview.alias("preview")),
        F.struct(F.lit(2).alias("entry_no"), F.lit("bot_df").alias("kind"),
                 F.lit(None).cast("string").alias("text"), F.col("preview").cast(PREVIEW_TYPE).alias("preview")))
    kept = F.filter(entries, lambda e: (e["entry_no"] < 2) | F.coalesce(F.col("n_matches") > 0, F.lit(False)))
    return answers.select("session_id", "question_id", *[F.col(c).alias(f"_{c}") for c in keep], F.inline(kept)).select(
        *LOG_COLUMNS, *[F.col(f"_{c}").alias(c) for c in keep])


def history_after_clear(log: DataFrame, clears: DataFrame) -> DataFrame:
    """Entries each session still sees: those after its latest clear, or all without one."""
    latest = clears.groupBy("session_id").agg(F.max("clear_id").alias("_last_clear"))
    return (log.join(latest, "session_id", "left")
            .where(F.col("_last_clear").isNull() | (F.col("question_id") > F.col("_last_clear")))
            .select(*log.columns))


def newest_first(visible: DataFrame, block_width: int = 1 << 16) -> DataFrame:
    """Number each session's entries from 1, newest question first, preview before reply before question."""
    ranked = blocked_position(visible, ["session_id"], "question_id", "position",
                              tie_cols=("entry_no",), descending=True, block_width=block_width)
    return ranked.select("session_id", "position", *[c for c in visible.columns if c != "session_id"])


def light_log(answers: DataFrame) -> DataFrame:
    """The chat log of ``answers`` without previews; ``shown`` says which one an entry takes.

    That is the key of its search, or for entries without a preview a text of their own, which spreads them evenly.
    """
    log = chat_log(answers.withColumn("preview", F.lit(None).cast(PREVIEW_TYPE)), ("tkey",)).drop("preview")
    return log.withColumn("shown", F.when(F.col("kind") == "bot_df", F.col("tkey")).otherwise(F.col("question_id").cast("string"))).drop("tkey")


def visible_history(log: DataFrame, clears: DataFrame, previews: DataFrame, source: tuple[str, ...] = ()) -> DataFrame:
    """The newest-first view of a :func:`light_log`.

    Entries are matched with clears and numbered without their previews, of which
    there is one per search (tkey, preview) and value of the columns ``source``.
    """
    view = newest_first(history_after_clear(log, clears))
    return (view.join(previews.withColumnRenamed("tkey", "shown"), ["shown", *source], "left")
            .select("session_id", "position", *LOG_COLUMNS[1:]))
