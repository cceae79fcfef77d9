"""Exact passages that occur earlier in the corpus, to the byte.

Ranking every byte's suffix by prefix doubling would sort hundreds of rows for
each kilobyte.  Instead, texts are cut where their own content says so: every
string of LENGTH bytes has an anchor, its substring of CORE bytes with the
smallest hash, and equal strings have equal anchors at equal places.  The
strings that share an anchor form a run.  Ranks are compared over growing
lengths: runs whose anchor is unique are done, runs that are equal as a whole
are repeats, and only for the others is each string compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.batches import HASHED_BYTES, flat_bytes, identified_texts, mixed, powers, sized, slices
from starloom.session import reliable_checkpoint

LENGTH = 100
CORE = 32
# Hashes take every byte for itself, whatever its case.
_SIGNS = np.random.default_rng(17).integers(1, 1 << 63, 256, np.int64).astype(np.uint64) | np.uint64(1)


class Hashes:
    """64-bit hashes of any substrings of some bytes."""

    def __init__(self, data: np.ndarray) -> None:
        up, self._down = powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_SIGNS[data] * up[: len(data)], out=self._sums[1:])

    def of(self, first: np.ndarray | slice, last: np.ndarray | slice) -> np.ndarray:
        return mixed((self._sums[last] - self._sums[first]) * self._down[first])


def runs_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, hash of the whole run, first string and number of strings of every run."""
    hashes, count = Hashes(data), len(data) - LENGTH + 1
    inside = np.zeros(max(count, 0) + 1, np.int64)
    starts, ends = bounds[:-1], bounds[1:] - LENGTH + 1
    long = ends > starts
    inside[starts[long]] += 1
    inside[ends[long]] -= 1
    inside = np.cumsum(inside[:-1]) > 0
    if not inside.any():
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none.view(np.uint64), none, none
    cores = hashes.of(slice(0, len(data) - CORE + 1), slice(CORE, len(data) + 1))
    # The place fills the low bits, so the first of equal cores is the smallest.
    bits = np.uint64(len(data).bit_length())
    least = cores >> bits << bits | np.arange(len(cores), dtype=np.uint64)
    width, reach = LENGTH - CORE + 1, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:count], least[width - reach : width - reach + count])
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = inside.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    stop = inside.copy()
    stop[:-1] &= (anchor[1:] != anchor[:-1]) | ~inside[1:]
    last = np.flatnonzero(stop)
    whole = mixed(hashes.of(first, last + LENGTH) + (anchor[first] - first).astype(np.uint64) * np.uint64(256) + (last - first).astype(np.uint64))
    return cores[anchor[first]], whole, first, last - first + 1


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, size=HASHED_BYTES):
        data, bounds = flat_bytes(batch.column("text"))
        core, whole, first, count = runs_of(data, bounds)
        text = np.searchsorted(bounds, first, side="right") - 1
        ids = batch.column("doc_id").to_numpy()[text]
        columns = (core.view(np.int64), whole.view(np.int64), ids, (first - bounds[text]).astype(np.int32), count.astype(np.int32))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["core", "whole", "doc_id", "first", "n"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, text, runs in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("runs").to_pylist(), strict=True):
            hashes = Hashes(np.frombuffer(text.as_buffer(), np.uint8))
            at = np.concatenate([np.arange(r["first"], r["first"] + r["n"]) for r in runs])
            names = hashes.of(at, at + LENGTH).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(np.full(len(at), doc_id)), pa.array(at.astype(np.int32))], ["name", "doc_id", "first"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Strings of LENGTH bytes that start earlier too: ``doc_id``, ``first`` and ``n``, for n strings from ``first`` on.

    Earlier means in a document with a smaller ``doc_id``, or before in the same.
    """
    texts = identified_texts(docs)
    runs = texts.mapInArrow(_anchored, "core long, whole long, doc_id long, first int, n int")
    group = Window.partitionBy("core")
    ordered = group.orderBy("whole", "doc_id", "first")
    runs = (
        runs.withColumn("again", F.coalesce(F.lag("whole").over(ordered) == F.col("whole"), F.lit(False)))
        .withColumn("least", F.min("whole").over(group))
        .withColumn("most", F.max("whole").over(group))
        .where(F.col("again") | (F.col("least") != F.col("most")))
        .select("doc_id", "first", "n", "again")
    )
    runs = reliable_checkpoint(runs)
    open_runs = runs.where(~F.col("again")).groupBy("doc_id").agg(F.collect_list(F.struct("first", "n")).alias("runs"))
    some = texts.join(sized(runs.where(~F.col("again")).select("doc_id").distinct()), "doc_id", "left_semi")
    strings = some.join(open_runs, "doc_id").mapInArrow(_strings, "name long, doc_id long, first int")
    earlier = F.row_number().over(Window.partitionBy("name").orderBy("doc_id", "first"))
    strings = strings.withColumn("place", earlier).where(F.col("place") > 1)
    return runs.where("again").select("doc_id", "first", "n").unionByName(strings.select("doc_id", "first", F.lit(1).alias("n")))


def _whole(text: bytes, gone: np.ndarray) -> np.ndarray:
    """Extend removed bytes to the characters that they belong to."""
    character = np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    return (np.bincount(character[gone], minlength=character[-1] + 1) > 0)[character]


def _cut(batches: Iterator[pa.RecordBatch], whole_characters: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
            text = text.as_py()
            if not spans:
                rows.append((len(text), 0, 0, text))
                continue
            edge = np.zeros(len(text) + 1, np.int64)
            np.add.at(edge, [s["first"] for s in spans], 1)
            np.add.at(edge, [s["first"] + s["n"] - 1 + LENGTH for s in spans], -1)
            gone = np.cumsum(edge[:-1]) > 0
            if whole_characters:
                gone = _whole(text, gone)
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            rows.append((len(text), len(text) - len(kept), int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])), kept))
        columns = zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in columns)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Every text without the bytes that repeat earlier ones.

    Columns: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept`` (the remaining bytes, which may cut a character
    in two unless ``whole_characters`` removes what is left of it).  NULL texts are empty; rows that share a ``doc_id`` need an order
    of their own before.
    """
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("first", "n")).alias("spans"))
    spans, texts = reliable_checkpoint(spans), identified_texts(docs)
    ids = sized(spans.select("doc_id"))
    # Only texts with repeats have to meet their spans.
    cut = texts.join(ids, "doc_id", "left_semi").join(spans, "doc_id")
    whole = texts.join(ids, "doc_id", "left_anti").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return cut.unionByName(whole).mapInArrow(
        lambda b: _cut(b, whole_characters), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
