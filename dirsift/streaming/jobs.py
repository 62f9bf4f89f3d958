"""Streaming versions of the question, search and repair jobs.

Streams of questions and requests remove repeated deliveries with a keyed ``dropDuplicates``
(exact, held in the checkpointed state store, so it holds across restarts and
for arbitrarily late rows), then runs the batch operators of this library on
each micro-batch inside ``foreachBatch`` and appends to a
:class:`~dirsift.streaming.sink.CommittedBatchSink`.  Answers depend only on
the question and the fixed directory, so no other state is needed; record
repair keeps the lines of each file's still-open record as per-batch state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirsift.operators import answers as ans
from dirsift.operators import history, repair, search
from dirsift.operators.entities import distinct_questions
from dirsift.functions.text import count_reply, drop_final_cr
from dirsift.streaming.sink import CommittedBatchSink

LOG_SCHEMA = ("session_id bigint, question_id bigint, entry_no int, kind string, text string, preview "
              + ans.PREVIEW_TYPE)
ANSWER_SCHEMA = ("question_id bigint, session_id bigint, text string, route string, district string, "
                 "state string, status string, n_matches bigint, reply string, preview " + ans.PREVIEW_TYPE)
RECORD_SCHEMA = "file string, record_no bigint, first_line_no bigint, n_lines int, record string"
LINE_SCHEMA = "file string, line_no bigint, line string"


def _run(stream: DataFrame, handler, checkpoint: str, trigger_once: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if trigger_once:
        q.awaitTermination()
    return q


def _committed_before(sink: CommittedBatchSink, batch: DataFrame, batch_id: int) -> bool:
    """Whether a replayed batch is in the output already; it is then read through, so that its state is saved."""
    if not sink.holds(batch.sparkSession, batch_id):
        return False
    batch.write.format("noop").mode("overwrite").save()
    return True


def answer_stream(questions: DataFrame, directory: DataFrame, dictionary: DataFrame, out_dir: str,
                  checkpoint: str, with_log: bool = True, trigger_once: bool = True):
    """Answer a stream of chat questions into the ``answers`` (and ``log``) outputs of ``out_dir``."""
    sink, index = CommittedBatchSink(out_dir), search.directory_index(directory)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _committed_before(sink, batch, batch_id):
            return
        new = _stage(distinct_questions(batch), f"{out_dir}/_staging/questions-{batch_id}")
        outputs = {"answers": ans.answer_questions(new, directory, dictionary, index=index)}
        if with_log:
            outputs["log"] = lambda written: history.chat_log(written("answers"))
        sink.write_batch(batch_id, outputs)

    return _run(questions.dropDuplicates(["question_id"]), handle, checkpoint, trigger_once)


def _stage(df: DataFrame, path_prefix: str) -> DataFrame:
    """Store a batch result once so that several outputs read it without recomputing."""
    path = f"{path_prefix}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def search_stream(requests: DataFrame, directory: DataFrame, out_dir: str, checkpoint: str,
                  trigger_once: bool = True):
    """Answer a stream of search submissions into the ``results`` output of ``out_dir``."""
    sink, index = CommittedBatchSink(out_dir), search.directory_index(directory)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _committed_before(sink, batch, batch_id):
            return
        req = _stage(search.effective_filters(batch), f"{out_dir}/_staging/requests-{batch_id}")
        res = search.run_cascade(directory, req, index=index)
        out = (req.select("request_id", "session_id", "tkey").join(res.triples, "tkey")
               .select("request_id", "session_id", "status", "n_matches", count_reply("n_matches").alias("reply")))
        sink.write_batch(batch_id, {"results": out})

    return _run(requests.dropDuplicates(["request_id"]), handle, checkpoint, trigger_once)


def _history_sink(out_dir: str) -> CommittedBatchSink:
    return CommittedBatchSink(out_dir, divided={"log": "bucket", "clears": "bucket"})


def _session_bucket():
    """The folder of a session's entries and clears; one session is read from one of 64."""
    return F.pmod(F.xxhash64("session_id"), F.lit(64)).cast("int").alias("bucket")


def history_stream(events: DataFrame, directory: DataFrame, dictionary: DataFrame, out_dir: str,
                   checkpoint: str, trigger_once: bool = True):
    """Keep the visible chat history current from one stream of questions and clears.

    ``events`` has kind ('question' or 'clear'), id, session_id, text.  A batch
    appends its log entries and clears and reads nothing of earlier ones, so
    its work does not grow with the history.  :func:`read_history_view` shows
    what the sessions see.  Previews are stored once per search of a batch.
    """
    sink, index = _history_sink(out_dir), search.directory_index(directory)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _committed_before(sink, batch, batch_id):
            return
        batch = _stage(batch, f"{out_dir}/_staging/events-{batch_id}")
        qs = batch.where(F.col("kind") == "question").select(
            F.col("id").alias("question_id"), "session_id", "text")
        clears = batch.where(F.col("kind") == "clear").select(F.col("id").alias("clear_id"), "session_id")
        answered, previews = ans.answers_and_previews(distinct_questions(qs), directory, dictionary, index=index)
        sink.write_batch(batch_id, {"log": history.light_log(answered).select("*", _session_bucket()), "previews": previews,
                                    "clears": clears.select("*", _session_bucket())})

    return _run(events.dropDuplicates(["kind", "id"]), handle, checkpoint, trigger_once)


def read_history_view(spark: SparkSession, out_dir: str, sessions: list[int] | None = None) -> DataFrame:
    """What every session sees of its history now, newest first; for some ``sessions``, only their folders are read."""
    sink = _history_sink(out_dir)
    log = sink.read(spark, "log", "session_id bigint, question_id bigint, entry_no int, kind string, text string, shown string, bucket int",
                    keep_batch=True)
    previews = sink.read(spark, "previews", "tkey string, preview " + ans.PREVIEW_TYPE, keep_batch=True)
    clears = sink.read(spark, "clears", "clear_id bigint, session_id bigint, bucket int")
    if sessions is not None:
        asked = spark.createDataFrame([(s,) for s in sessions], "session_id long")
        buckets = [r["bucket"] for r in asked.select(_session_bucket()).distinct().collect()]
        log, clears = (df.where(F.col("bucket").isin(buckets)).join(F.broadcast(asked), "session_id", "left_semi")  # as long as the caller's list
                       for df in (log, clears))
    return history.visible_history(log.drop("bucket"), clears, previews, source=("batch",))


def _usage_sink(out_dir: str) -> CommittedBatchSink:
    return CommittedBatchSink(out_dir, divided={"sessions": "day"})


def usage_stream(events: DataFrame, directory: DataFrame, dictionary: DataFrame, out_dir: str,
                 checkpoint: str, trigger_once: bool = True):
    """Keep daily usage figures current from one stream of searches and questions.

    ``events`` has channel ('search' or 'chat'), id, session_id, at, text, state,
    district, bank.  A batch appends what each session did per day, and new
    ``figures`` for the days that it touches, however long ago; of earlier
    batches it reads these days alone.  :func:`read_daily_usage` shows the figures.
    """
    sink, index = _usage_sink(out_dir), search.directory_index(directory)
    day = F.expr("date_from_unix_date(CAST(floor(unix_seconds(at) / 86400) AS int))").alias("day")  # in UTC

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _committed_before(sink, batch, batch_id):
            return
        batch = _stage(batch, f"{out_dir}/_staging/usage-{batch_id}")
        searches = _stage(search.effective_filters(batch.where("channel = 'search'")), f"{out_dir}/_staging/searches-{batch_id}")
        found = searches.select("id", "tkey").join(search.run_cascade(directory, searches, index=index).triples, "tkey")
        asked = distinct_questions(batch.where("channel = 'chat'").withColumnRenamed("id", "question_id"))
        answered, _ = ans.answers_and_previews(asked.select("question_id", "session_id", "text"), directory, dictionary, index=index)
        outcomes = found.select(F.lit("search").alias("channel"), "id", "status", "n_matches").unionByName(
            answered.select(F.lit("chat").alias("channel"), F.col("question_id").alias("id"), "status", "n_matches"))
        fruitless = F.count_if((F.col("status") == "invalid_pattern") | (F.col("n_matches") == 0))
        sessions = _stage(batch.select("channel", "id", "session_id", day).join(outcomes, ["channel", "id"])
                          .groupBy("day", "channel", "session_id").agg(F.count("*").alias("n_requests"), fruitless.alias("n_no_hit")),
                          f"{out_dir}/_staging/sessions-{batch_id}")
        days = [r["day"] for r in sessions.select("day").distinct().collect()]
        earlier = sink.read(spark, "sessions", "day date, channel string, session_id bigint, n_requests bigint, n_no_hit bigint",
                            before=batch_id).where(F.col("day").isin(days))
        touched = sessions.select("day", "channel").distinct()
        figures = (earlier.unionByName(sessions).join(touched, ["day", "channel"], "left_semi").groupBy("day", "channel", "session_id")
                   .agg(F.sum("n_requests").alias("n_requests"), F.sum("n_no_hit").alias("n_no_hit"))
                   .groupBy("day", "channel").agg(F.sum("n_requests").alias("n_requests"), F.count("*").alias("n_sessions"),
                                                  F.sum("n_no_hit").alias("n_no_hit")))
        sink.write_batch(batch_id, {"sessions": sessions, "figures": figures})

    return _run(events.dropDuplicates(["channel", "id"]), handle, checkpoint, trigger_once)


def read_daily_usage(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current figures: per day and channel, those of the last batch that touched them."""
    figures = _usage_sink(out_dir).read(spark, "figures", "day date, channel string, n_requests bigint, n_sessions bigint, n_no_hit bigint",
                                        keep_batch=True)
    last = F.max_by(F.struct("n_requests", "n_sessions", "n_no_hit"), "batch").alias("last")
    return figures.groupBy("day", "channel").agg(last).select("day", "channel", "last.*")


def repair_stream(lines: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True,
                  block_width: int = 1 << 16):
    """Repair a stream of export lines into the ``records`` output of ``out_dir``.

    Lines of a file arrive once and in line_no order, possibly over several batches.
    State per batch: ``open`` (lines of each file's last, still-open record)
    and ``bases`` (each file's current record number).  A record is appended
    once it is followed by a start line; the open tails are read with
    :func:`read_repaired` when the stream has been consumed.
    """
    sink = CommittedBatchSink(out_dir, latest=("open", "bases"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _committed_before(sink, batch, batch_id):
            return
        prev = sink.last_committed(spark, before=batch_id)
        if prev is None:
            open_lines = spark.createDataFrame([], LINE_SCHEMA + ", record_no bigint")
            bases = spark.createDataFrame([], "file string, base bigint")
        else:
            open_lines = sink.read(spark, "open", LINE_SCHEMA + ", record_no bigint", keep_batch=True).where(
                F.col("batch") == prev).drop("batch")
            bases = sink.read(spark, "bases", "file string, base bigint", keep_batch=True).where(
                F.col("batch") == prev).drop("batch")
        new = repair.tag_lines(batch.select("file", "line_no", "line"), block_width=block_width)
        new = (new.join(bases, "file", "left")
               .withColumn("record_no", F.coalesce("base", F.lit(0)) + F.col("record_no"))
               .select("file", "line_no", "line", "record_no"))
        lines_now = _stage(open_lines.unionByName(new), f"{out_dir}/_staging/lines-{batch_id}")
        last = lines_now.groupBy("file").agg(F.max("record_no").alias("base"))
        all_bases = bases.join(last, "file", "left_anti").unionByName(last)
        tagged = (lines_now.join(last, "file")
                  .withColumn("is_open", F.col("record_no") == F.col("base")).drop("base"))
        done = tagged.where(~F.col("is_open")).withColumn("text", _text())
        still_open = tagged.where(F.col("is_open")).select("file", "line_no", "line", "record_no")
        sink.write_batch(batch_id, {
            "records": repair.stitch_records(done),
            "open": still_open,
            "bases": all_bases,
        })

    return _run(lines, handle, checkpoint, trigger_once)


def _text():
    return drop_final_cr("line")


def read_repaired(spark: SparkSession, out_dir: str) -> DataFrame:
    """Finished records plus each file's open record as it stands after the last batch."""
    sink = CommittedBatchSink(out_dir)
    done = sink.read(spark, "records", RECORD_SCHEMA)
    last = sink.last_committed(spark)
    if last is None:
        return done
    tail = (sink.read(spark, "open", LINE_SCHEMA + ", record_no bigint", keep_batch=True)
            .where(F.col("batch") == last).drop("batch").withColumn("text", _text()))
    return done.unionByName(repair.stitch_records(tail))
