"""Small helpers shared by the corpus operators: row keys and Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_texts(docs: DataFrame, id_col: str, text_col: str, others: list[str] | None = None) -> DataFrame:
    """``key`` and ``text`` (UTF-8 bytes, null read as empty) of every row, and ``rest``, a struct of ``others``.

    The key holds the id and a checksum of the text, so null ids and ids that
    stand on rows with different texts still name one text each.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    return docs.select(F.struct(F.col(id_col).alias("id"), F.crc32(text).alias("crc")).alias("key"),
                       text.alias("text"), *([F.struct(*others).alias("rest")] if others else []))


def signed(values) -> pa.Array:
    """Unsigned 64-bit values as the bigint that Spark stores."""
    return pa.array(np.asarray(values, dtype=np.uint64).view(np.int64))


def whole_groups(batches: Iterable[pa.RecordBatch], column: str, rows: int) -> Iterator[pa.Table]:
    """Cut batches sorted by a bigint ``column`` into tables of about ``rows`` rows that split no group."""
    held: list[pa.RecordBatch] = []
    least = rows
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < least:
            continue
        table = pa.Table.from_batches(held)
        group = table.column(column).to_numpy()
        last = int(np.searchsorted(group, group[-1]))
        yield from _pieces(table.slice(0, last), group[:last], rows)
        held = table.slice(last).to_batches()
        least = max(rows, 2 * (table.num_rows - last))
    if held:
        table = pa.Table.from_batches(held)
        yield from _pieces(table, table.column(column).to_numpy(), rows)


def _pieces(table: pa.Table, group: np.ndarray, rows: int) -> Iterator[pa.Table]:
    start = 0
    while start < len(group):
        end = int(np.searchsorted(group, group[min(start + rows, len(group)) - 1], side="right"))
        yield table.slice(start, end - start)
        start = end
