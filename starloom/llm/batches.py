"""Arrow batches of texts as flat byte arrays, cut to a bounded size."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Ids sent to all tasks at once (about 20 MB); more of them are joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: Text bytes handled at once by the numpy code; one longer text is handled alone.
SLICE_BYTES = 2 << 20
#: The same where each byte is hashed, which takes a dozen arrays of eight bytes for
#: each.  A worker keeps much of what its largest slice took, also for later tasks.
HASHED_BYTES = 512 << 10


_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
_LETTER = np.array([c != 32 and not 9 <= c <= 13 for c in range(256)])
# A number for each byte, the same for A-Z as for a-z.
SIGNS = (np.random.default_rng(5).integers(1, 1 << 63, 256, np.int64).astype(np.uint64) | np.uint64(1))[_LOWER]
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    bases = (_BASE, pow(_BASE, -1, 1 << 64))
    up, down = (np.cumprod(np.full(1 << bits, b, np.uint64)) for b in bases)
    return up, down


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``count`` powers of the hash's base and of its inverse, modulo 2**64."""
    return _powers(max(HASHED_BYTES, count - 1).bit_length())


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly, equal ones alike."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, a number for each word's last two bytes, and the texts' bounds.

    Words are parted by ASCII white space, and A-Z count as a-z.
    """
    data, bounds = flat_bytes(column)
    letter = np.zeros(len(data) + 1, bool)
    letter[:-1] = _LETTER[data]
    starts, ends = letter[:-1].copy(), letter[:-1].copy()
    starts[1:] &= ~letter[:-2]
    ends &= ~letter[1:]
    # Words end with their text, even where the next one follows at once.
    inner = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    starts[inner], ends[inner - 1] = letter[inner], letter[inner - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    up, down = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(SIGNS[data] * up[: len(data)], out=sums[1:])
    hashes = mixed((sums[last + 1] - sums[first]) * down[first])
    endings = _LOWER[data[last]].astype(np.int64) * 7 + _LOWER[data[np.maximum(last - 1, first)]] * 31
    return hashes, endings, np.searchsorted(first, bounds)


@lru_cache(maxsize=8)
def _ship(application: str) -> None:
    """Runs once for each application; its name is only the key."""
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = os.path.join(tempfile.mkdtemp(prefix="package-"), "package")
    root, name = os.path.split(package)
    spark = SparkSession.builder.getOrCreate()
    spark.sparkContext.addPyFile(shutil.make_archive(archive, "zip", root, name))


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application.

    Functions in tasks can then import it, and keep what they remember from
    one task to the next, on clusters where it is not installed.
    """
    _ship(spark.sparkContext.applicationId)


def identified_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, the text as UTF-8 bytes (NULL: empty).

    Rows without a ``doc_id`` cannot be named in a result and are left out.
    """
    ship_package(docs.sparkSession)
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
    )


def sized(ids: DataFrame) -> DataFrame:
    """Ids to join texts with: sent to every task if they are few, so that the texts stay where they are.

    ``ids`` is evaluated twice, so it should be cheap to read.
    """
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values in a row, and the n + 1 bounds between them."""
    kind = "<i8" if pa.types.is_large_binary(column.type) else "<i4"
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[bounds[0] : bounds[-1]], bounds - bounds[0]


def binary_rows(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The runs of values between ``bounds`` as little-endian bytes, a row each."""
    width = values.dtype.itemsize
    buffers = [None, pa.py_buffer((bounds * width).astype("<i8")), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(pa.binary())


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``size`` bytes of text, or one row."""
    for batch in batches:
        _, bounds = flat_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
            last = max(last, first + 1)
            yield batch.slice(first, last - first)
            first = last
    pa.default_memory_pool().release_unused()  # the worker lives on for other tasks
