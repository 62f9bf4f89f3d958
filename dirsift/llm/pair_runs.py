"""External counting of sorted records: compressed runs, merged with a heap.

A record is a key and a count.  A run is a list of zstd frames in order of the
keys, so that merging holds one frame of each run, however long the runs are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import merge
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import zstandard

#: Records of a frame.
FRAME = 1 << 15


def write_frame(keys: np.ndarray, counts: np.ndarray) -> bytes:
    steps = np.diff(keys, prepend=0).astype(np.int64)
    return zstandard.ZstdCompressor(level=1).compress(steps.tobytes() + counts.astype(np.int64).tobytes())


def read_frame(frame: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = np.frombuffer(zstandard.ZstdDecompressor().decompress(frame), np.int64).reshape(2, -1)
    return np.cumsum(steps), counts


def write_run(keys: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """A run of records that are in order."""
    return [write_frame(keys[i:i + FRAME], counts[i:i + FRAME]) for i in range(0, len(keys), FRAME)]


def read_run(frames: list[bytes]) -> Iterator[tuple[int, int]]:
    for frame in frames:
        yield from zip(*(part.tolist() for part in read_frame(frame)), strict=True)


def merge_runs(runs: Iterable[list[bytes]]) -> Iterator[tuple[int, int]]:
    """Every key of some runs, in order, with the sum of its counts."""
    for key, same in groupby(merge(*map(read_run, runs)), itemgetter(0)):
        yield key, sum(map(itemgetter(1), same))


def store_run(records: Iterator[tuple[int, int]]) -> list[bytes]:
    """Write a stream of records as a run, a frame at a time."""
    frames = []
    while part := list(islice(records, FRAME)):
        frames.append(write_frame(*np.array(part, dtype=np.int64).T))
    return frames
