"""Streams give the batch result in any batching, across restarts and repeated deliveries."""

import os

import pytest
from pyspark.sql import functions as F

from dirsift.operators import answers, profile, repair
from dirsift.operators.entities import distinct_questions
from dirsift.plans import chat
from dirsift.plans.common import cleaned_directory
from dirsift.streaming import jobs
from dirsift.streaming.sink import CommittedBatchSink
from tests import fixtures


def _drop(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files into ``folder`` (one file per part)."""
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(folder)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_answer_stream_resumes_from_its_checkpoint(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    q = spark.read.parquet(f"{base}/chat_questions.parquet")
    directory = cleaned_directory(spark, base).cache()
    dic = profile.term_dictionary(directory).cache()
    src, out, ck = (os.path.join(scratch, x) for x in ("in", "out", "ck"))
    first, rest = q.where("question_id % 3 = 0"), q.where("question_id % 3 <> 0")
    _drop(spark, q, f"{src}/a", [first.where("question_id % 2 = 0"), first.where("question_id % 2 = 1")])
    jobs.answer_stream(_stream(spark, src, q.schema), directory, dic, out, ck)
    _drop(spark, q, f"{src}/b", [rest, first.limit(20)])  # the last file delivers earlier questions again
    jobs.answer_stream(_stream(spark, src, q.schema), directory, dic, out, ck)
    got = CommittedBatchSink(out).read(spark, "answers", jobs.ANSWER_SCHEMA)
    want = answers.answer_questions(distinct_questions(q), directory, dic)
    assert _rows(got.select(*want.columns)) == _rows(want)
    with pytest.raises(Exception, match="a new checkpoint needs a new folder"):
        jobs.answer_stream(_stream(spark, src, q.schema), directory, dic, out, ck + "-other")


def _forget_commits(checkpoint, batch_id):
    """Undo Spark's record that a batch is over, as if the job had died just before writing it."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        os.remove(os.path.join(checkpoint, "commits", name))


def test_replayed_history_batch_changes_nothing(spark, scratch):
    directory = fixtures.directory(spark).cache()
    dic = profile.term_dictionary(directory).cache()
    events = spark.createDataFrame([("question", 1, 5, "find Pune"), ("question", 2, 5, "hello"), ("clear", 3, 6, None)],
                                   "kind string, id long, session_id long, text string")
    src, out, ck = (os.path.join(scratch, x) for x in ("in", "out", "ck"))
    _drop(spark, events, src, [events])
    run = lambda: jobs.history_stream(_stream(spark, src, events.schema), directory, dic, out, ck)
    run()
    view = _rows(jobs.read_history_view(spark, out))
    assert [(r[0], r[1], r[2], r[3]) for r in view] == [(5, 1, 2, 1), (5, 2, 2, 0), (5, 3, 1, 2), (5, 4, 1, 1), (5, 5, 1, 0)]
    _forget_commits(ck, 0)
    run()
    assert _rows(jobs.read_history_view(spark, out)) == view


def test_history_stream_stores_a_preview_once_per_search(spark, scratch):
    directory = fixtures.directory(spark).cache()
    events = spark.createDataFrame([("question", i, i % 2, "find Pune") for i in range(6)],  # made-up messages
                                   "kind string, id long, session_id long, text string")
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _drop(spark, events, src, [events.where("id < 3"), events.where("id >= 3")])
    jobs.history_stream(_stream(spark, src, events.schema), directory, profile.term_dictionary(directory), out, os.path.join(scratch, "ck"))
    assert CommittedBatchSink(out).read(spark, "previews").count() == 2  # one per batch
    shown = jobs.read_history_view(spark, out).where("kind = 'bot_df'").collect()
    assert [[p.row_id for p in r.preview] for r in shown] == [[3, 4]] * 6


def test_committed_sink_ignores_uncommitted_attempts(spark, scratch):
    sink = CommittedBatchSink(os.path.join(scratch, "sink"))
    df = spark.createDataFrame([(1,), (2,)], "x long")
    df.write.parquet(os.path.join(scratch, "sink", "t", "batch=0", "attempt=a-crashed"))
    sink.write_batch(0, {"t": df})
    sink.write_batch(1, {"t": df.limit(1)})
    assert sorted(r.x for r in sink.read(spark, "t").collect()) == [1, 1, 2]


def test_an_output_is_made_from_another_as_written(spark, scratch):
    sink = CommittedBatchSink(os.path.join(scratch, "sink"))
    sink.write_batch(0, {"t": spark.range(3).withColumn("x", F.uuid()), "u": lambda written: written("t").where("id > 0")})
    assert _rows(sink.read(spark, "u")) == _rows(sink.read(spark, "t").where("id > 0"))


def test_merged_batches_read_the_same_from_few_files(spark, scratch):
    sink = CommittedBatchSink(os.path.join(scratch, "sink"), divided={"t": "b"}, latest=("last",), merge_after=4)
    for batch in range(10):
        rows = spark.createDataFrame([(batch, batch % 2)], "x long, b int").coalesce(1)
        sink.write_batch(batch, {"t": rows, "last": rows})
        assert sorted(r.x for r in sink.read(spark, "t").collect()) == list(range(batch + 1))
        assert sink.last_committed(spark) == batch and sink.holds(spark, 0) and not sink.holds(spark, batch + 1)
    sink.write_batch(3, {"t": rows, "last": rows})  # a replay of a merged batch
    assert sorted(r.x for r in sink.read(spark, "t", before=9).collect()) == list(range(9))
    assert sink.read(spark, "last", keep_batch=True).where("batch < 7").count() == 0
    assert len(sink.read(spark, "t").inputFiles()) == 6  # two merged ones, two since, and the markers of these


def test_one_session_is_read_from_its_own_folders(spark, scratch):
    directory = fixtures.directory(spark).cache()
    dic = profile.term_dictionary(directory).cache()
    events = spark.createDataFrame([("question", i, i % 20, "find Pune") for i in range(60)] + [("clear", 100, 3, None)],
                                   "kind string, id long, session_id long, text string")
    src, out = (os.path.join(scratch, x) for x in ("in", "out"))
    _drop(spark, events, src, [events.where("id < 30"), events.where("id >= 30")])
    jobs.history_stream(_stream(spark, src, events.schema), directory, dic, out, os.path.join(scratch, "ck"))
    whole, part = jobs.read_history_view(spark, out), jobs.read_history_view(spark, out, sessions=[3, 5])
    assert _rows(part) == _rows(whole.where("session_id IN (3, 5)")) and part.count() == 9
    assert whole.select("session_id").distinct().count() == 19


def test_daily_usage_counts_late_and_repeated_events_once(spark, scratch):
    """Invented events: a late one, repeated deliveries in other batches, and a batch that runs again after a stop."""
    directory = fixtures.directory(spark).cache()
    dic = profile.term_dictionary(directory).cache()
    search_for = lambda i, session, at, state: ("search", i, session, at, None, state, None, None)
    ask = lambda i, session, at, text: ("chat", i, session, at, text, None, None, None)
    first = [search_for(1, 5, "2026-10-01 23:59:59", "Bihar"), search_for(2, 5, "2026-10-01 08:00:00", "Nowhere"),
             search_for(3, 6, "2026-10-02 00:00:00", "(("), ask(1, 5, "2026-10-01 09:00:00", "find Pune"), ask(2, 5, "2026-10-01 09:01:00", "")]
    second = [search_for(2, 5, "2026-10-01 08:00:00", "Nowhere"), search_for(4, 7, "2026-10-01 07:00:00", "Delhi"),
              ask(3, 8, "2026-10-02 09:00:00", "where is Agra in Bihar"), ask(4, 8, "2026-10-02 09:00:00", "hello")]
    names = "channel string, id long, session_id long, at string, text string, state string, district string, bank string"
    files = [spark.createDataFrame(rows, names).withColumn("at", F.to_timestamp("at")) for rows in (first, second)]
    src, out, ck = (os.path.join(scratch, x) for x in ("in", "out", "ck"))
    run = lambda: jobs.usage_stream(_stream(spark, src, files[0].schema), directory, dic, out, ck)
    _drop(spark, None, f"{src}/a", files[:1])
    run()
    assert [(str(r[0]), *r[1:]) for r in _rows(jobs.read_daily_usage(spark, out))] == [
        ("2026-10-01", "chat", 1, 1, 0), ("2026-10-01", "search", 2, 1, 1), ("2026-10-02", "search", 1, 1, 1)]
    _drop(spark, None, f"{src}/b", files[1:])
    run()
    want = [("2026-10-01", "chat", 1, 1, 0), ("2026-10-01", "search", 3, 2, 1), ("2026-10-02", "chat", 2, 1, 1), ("2026-10-02", "search", 1, 1, 1)]
    assert [(str(r[0]), *r[1:]) for r in _rows(jobs.read_daily_usage(spark, out))] == want
    _forget_commits(ck, 1)
    run()
    assert [(str(r[0]), *r[1:]) for r in _rows(jobs.read_daily_usage(spark, out))] == want


def test_repair_stream_equals_batch(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    lines = spark.read.parquet(f"{base}/outlet_lines.parquet")
    n = lines.count()
    cuts = [0, n // 5, n // 2, n // 2 + 1, n + 1]
    src = os.path.join(scratch, "lines")
    _drop(spark, lines, src, [lines.where((F.col("line_no") > cuts[i]) & (F.col("line_no") <= cuts[i + 1]))
                              for i in range(len(cuts) - 1)])
    out = os.path.join(scratch, "out")
    jobs.repair_stream(_stream(spark, src, lines.schema), out, os.path.join(scratch, "ck"), block_width=64)
    got = jobs.read_repaired(spark, out)
    want = repair.stitch_records(repair.tag_lines(lines))
    assert _rows(got) == _rows(want.select(*got.columns))
