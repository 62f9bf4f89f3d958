"""An append-only output table written from ``foreachBatch`` with exactly-once reads.

``foreachBatch`` is at-least-once: after a failure the same batch id is run
again.  Each run of a batch writes to its own attempt folder and, once that
write has succeeded, a commit marker names the attempt.  A batch that is
committed already is left alone, so a replay changes nothing and no file is
ever deleted or overwritten.  A folder belongs to one stream: batch numbers of
a stream with another checkpoint would mean other rows.

After a number of batches their rows are stored anew in few large files,
published as one version, and later batches go to a new folder.  Readers and
the stream open the last version and what came since, however long it has run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirsift.sources.versions import current_version, publish


def _stream_id(spark: SparkSession) -> str:
    """Id of the stream whose batch runs now; Spark keeps it in the stream's checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


def _table(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class Place(NamedTuple):
    """Where committed batches are: the merged ones, the last of them and its stream, and the folder of those since."""

    since: str
    merged: str | None = None
    batch: int = -1
    stream: str | None = None


class CommittedBatchSink:
    """Output tables of one streaming job, below ``path``.

    ``divided`` names a column by which an output is stored in folders, ``latest``
    the outputs of which only the last batch counts.  Batches are merged once
    there are ``merge_after`` of them.
    """

    def __init__(self, path: str, divided: dict[str, str] | None = None, latest: tuple[str, ...] = (), merge_after: int = 100):
        self.path = path.rstrip("/")
        self.divided, self.latest, self.merge_after = divided or {}, latest, merge_after

    def place(self, spark: SparkSession) -> Place:
        merged = current_version(spark, f"{self.path}/_merged")
        if merged is None:
            return Place(self.path)
        state = spark.read.parquet(f"{merged}/_state").first()
        return Place(f"{self.path}/since-{state['batch']}", merged, state["batch"], state["stream"])

    def holds(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether ``batch_id`` is committed.  Raises ValueError if another stream has written to this folder."""
        place = self.place(spark)
        commits = _table(spark, f"{place.since}/_commits")
        own, streams = _stream_id(spark), {place.stream} - {None}
        if commits is not None:
            streams |= {r["stream"] for r in commits.select("stream").distinct().limit(2).collect()}
        if streams - {own}:
            raise ValueError(f"{self.path} holds the output of stream {min(streams - {own})}; a new checkpoint needs a new folder")
        return batch_id <= place.batch or commits is not None and not commits.where(F.col("batch") == batch_id).isEmpty()

    def write_batch(self, batch_id: int, outputs: dict[str, DataFrame | Callable[[Callable[[str], DataFrame]], DataFrame]]) -> None:
        """Write every named output of ``batch_id``, then commit them together, unless it is committed already.

        An output may be given as a function.  It is called with a reader of the outputs
        before it by name, so that one output can be made from another as it was written.
        """
        spark = next(iter(outputs.values())).sparkSession
        if self.holds(spark, batch_id):
            return
        since, attempt = self.place(spark).since, "a-" + uuid.uuid4().hex
        paths = {name: f"{since}/{name}/batch={batch_id}/attempt={attempt}" for name in outputs}
        for name, df in outputs.items():
            self._write(df(lambda other: spark.read.parquet(paths[other])) if callable(df) else df, name, paths[name])
        spark.createDataFrame([(_stream_id(spark),)], "stream string").coalesce(1).write.parquet(
            f"{since}/_commits/batch={batch_id}/attempt={attempt}")
        if self.commits(spark).count() >= self.merge_after:
            self.merge(spark, list(outputs))

    def _write(self, df: DataFrame, name: str, path: str) -> None:
        column = self.divided.get(name)
        if column:
            df.hint("rebalance", column).write.partitionBy(column).parquet(path)
        else:
            df.write.parquet(path)

    def merge(self, spark: SparkSession, names: list[str]) -> None:
        """Publish the committed rows of the outputs ``names`` in few files; batches from now on are kept apart from them."""
        last = self.last_committed(spark)

        def write(folder: str) -> None:
            for name in names:
                rows = self.read(spark, name, keep_batch=True)
                rows = rows.where(F.col("batch") == last) if name in self.latest else rows
                self._write(rows if name in self.divided else rows.hint("rebalance"), name, f"{folder}/{name}")
            spark.createDataFrame([(last, _stream_id(spark))], "batch long, stream string").coalesce(1).write.parquet(f"{folder}/_state")

        publish(spark, f"{self.path}/_merged", write)

    def commits(self, spark: SparkSession, since: str | None = None) -> DataFrame:
        """One committed attempt for each batch that is not merged yet: (batch, attempt)."""
        markers = _table(spark, f"{since or self.place(spark).since}/_commits")
        if markers is None:
            return spark.createDataFrame([], "batch long, attempt string")
        return markers.groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def read(self, spark: SparkSession, name: str, schema: str | None = None,
             keep_batch: bool = False, before: int | None = None) -> DataFrame:
        """All committed rows of output ``name``, or those of the batches below ``before``."""
        place = self.place(spark)
        merged = _table(spark, f"{place.merged}/{name}") if place.merged else None
        recent = _table(spark, f"{place.since}/{name}")
        if recent is not None:
            recent = recent.join(self.commits(spark, place.since), ["batch", "attempt"], "left_semi").drop("attempt")
        found = [df.withColumn("batch", F.col("batch").cast("long")) for df in (merged, recent) if df is not None]
        if not found:
            if schema is None:
                raise ValueError(f"{self.path} has no output {name}")
            found = [spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("long"))]
        rows = found[0] if len(found) == 1 else found[0].unionByName(found[1])
        if before is not None:
            rows = rows.where(F.col("batch") < before)
        return rows if keep_batch else rows.drop("batch")

    def last_committed(self, spark: SparkSession, before: int | None = None) -> int | None:
        """The largest committed batch id (below ``before`` if given), or None."""
        place = self.place(spark)
        c = self.commits(spark, place.since)
        if before is not None:
            c = c.where(F.col("batch") < before)
        last = c.agg(F.max("batch").alias("b")).collect()[0]["b"]
        if last is None and place.batch >= 0 and (before is None or place.batch < before):
            return place.batch
        return last
