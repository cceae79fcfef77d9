"""Packing of token pieces into fixed windows by a histogram of their lengths.

Non-negative least squares finds how often to repeat each shallow combination
of lengths that fills a window, so that together they use up the histogram.
Rounded down, they place most pieces; the rest is packed greedily, longest
first.  The plan speaks of lengths and counts only, so its size depends on the
window and not on the number of pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.batches import binary_rows, identified_texts, sized, slices
from starloom.llm.tokens import BATCH_BYTES, encoder, with_end
from starloom.session import staged_columns

#: Lengths are planned in steps of this many tokens, rounded up.
STEP = 8
#: Rounds of the least-squares solver; what it leaves is packed greedily.
SOLVER_ROUNDS = 300

_PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary"
_NUMBERS = ", _task long, _size long, _rank long"


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, window: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, size=BATCH_BYTES):
        ids, bounds = with_end(*encoder(tokenizer).encode(batch.column("text")), end_id)
        totals = np.diff(bounds)
        count = -(-totals // window)
        text = np.repeat(np.arange(len(totals)), count)
        start = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * window
        length = np.minimum(totals[text] - start, window)
        columns = [batch.column("doc_id").take(pa.array(text)), pa.array(start), pa.array(length), pa.array(totals[text])]
        columns.append(binary_rows(ids.astype("<u4"), np.append(0, np.cumsum(length))))
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int = 2, window: int = 4096) -> DataFrame:
    """Token ids of whole texts, cut into full windows and a rest.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit).
    ``end_id`` closes each document, so a NULL or empty text gives one piece of
    one id.  Rows without a ``doc_id`` are left out.
    """
    return identified_texts(docs).mapInArrow(
        lambda batches: _pieces(batches, tokenizer, end_id, window), _PIECE
    )


def combinations(bins: int) -> np.ndarray:
    """All ways to write ``bins`` as a sum of at most three positive sizes; unused places are 0."""
    largest, middle = np.meshgrid(np.arange(1, bins + 1), np.arange(bins + 1), indexing="ij")
    least = bins - largest - middle
    good = (least >= 0) & (least <= middle) & (middle <= largest)
    return np.stack([largest[good], middle[good], least[good]], axis=1)


def repeats(sizes: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts of combinations whose sum comes closest to the histogram.

    Accelerated projected gradient descent on the squared distance.
    """

    def used(x: np.ndarray) -> np.ndarray:
        total = np.bincount(sizes.ravel(), np.repeat(x, sizes.shape[1]), len(histogram))
        total[0] = 0
        return total

    def gain(residual: np.ndarray) -> np.ndarray:
        return residual[sizes].sum(axis=1)

    goal = histogram.astype(float)
    goal[0] = 0
    probe = np.ones(len(sizes))
    for _ in range(20):  # the largest eigenvalue bounds the step
        probe = gain(used(probe))
        norm = np.linalg.norm(probe)
        probe /= norm
    x = ahead = np.zeros(len(sizes))
    speed = 1.0
    for _ in range(SOLVER_ROUNDS):
        new = np.maximum(ahead + gain(goal - used(ahead)) / (1.02 * norm), 0)
        faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        ahead = new + (speed - 1) / faster * (new - x)
        x, speed = new, faster
    return x


def plan_windows(histogram: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces of each size in a window) and how many windows follow each.

    ``histogram[s]`` counts the pieces of size ``s``; its last size fills a
    window alone.  Every piece has a place in exactly one window.
    """
    bins, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    plan: list[tuple[dict[int, int], int]] = []

    def place(pattern: dict[int, int], times: int) -> None:
        if times > 0:
            plan.append((pattern, times))
            for size, count in pattern.items():
                left[size] -= count * times

    if left[1:].sum() > bins:
        sizes = combinations(bins)
        wanted = repeats(sizes, left)
        for k in np.argsort(-wanted, kind="stable")[: np.count_nonzero(wanted >= 0.5)].tolist():
            parts, counts = np.unique(sizes[k][sizes[k] > 0], return_counts=True)
            pattern = dict(zip(parts.tolist(), counts.tolist(), strict=True))
            place(pattern, min(round(wanted[k]), *(int(left[s]) // c for s, c in pattern.items())))
    while left[1:].any():
        room, pattern = bins, {}
        for size in np.flatnonzero(left)[::-1].tolist():
            if 0 < size <= room:
                pattern[size] = min(int(left[size]), room // size)
                room -= size * pattern[size]
        place(pattern, min(int(left[s]) // c for s, c in pattern.items()))
    return plan


def _numbered(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Add this task's number, each piece's size and its number among the task's pieces of that size."""
    task = TaskContext.get().partitionId()
    seen = np.zeros(-(-window // STEP) + 1, np.int64)
    for batch in batches:
        size = -(-batch.column("length").to_numpy() // STEP)
        order = np.argsort(size, kind="stable")
        first = np.searchsorted(size[order], size[order])
        rank = np.empty(len(size), np.int64)
        rank[order] = np.arange(len(size)) - first
        rank += seen[size]
        seen += np.bincount(size, minlength=len(seen))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(size), task)), pa.array(size), pa.array(rank)],
            [*batch.schema.names, "_task", "_size", "_rank"],
        )


def _placed(batches: Iterator[pa.RecordBatch], starts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size, rank = (batch.column(c).to_numpy() for c in ("_size", "_rank"))
        sequence = np.empty(len(size), np.int64)
        for s in np.unique(size).tolist():
            mine, ranges = size == s, starts[s]
            k = np.searchsorted(ranges[:, 0], rank[mine], side="right") - 1
            sequence[mine] = ranges[k, 1] + (rank[mine] - ranges[k, 0]) // ranges[k, 2]
        keep = [n for n in batch.schema.names if n not in ("_size", "_rank")]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in keep), pa.array(sequence)], [*keep, "sequence_id"])


def pack(pieces: DataFrame, window: int = 4096) -> DataFrame:
    """Place pieces of 1 to ``window`` tokens; add ``sequence_id`` and ``offset``.

    ``pieces`` has the columns ``doc_id``, ``start`` and ``length`` and may have
    others, but none of the two new names.  Equal rows get places of their own,
    and no pieces give no rows.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return _in_windows(pieces.mapInArrow(lambda b: _numbered(b, window), schema + _NUMBERS), schema, window)


def pack_texts(docs: DataFrame, tokenizer: str, end_id: int = 2, window: int = 4096) -> DataFrame:
    """The same as :func:`pack` for the pieces of :func:`cut_pieces`, which are numbered by the worker that cuts them."""
    numbered = identified_texts(docs).mapInArrow(
        lambda batches: _numbered(_pieces(batches, tokenizer, end_id, window), window), _PIECE + _NUMBERS
    )
    return _in_windows(numbered, _PIECE, window)


def _in_windows(numbered: DataFrame, schema: str, window: int) -> DataFrame:
    """Give numbered pieces, whose own columns ``schema`` has, their places."""
    columns = numbered.columns[:-3]
    # The numbers must not change below, and counting them should not read the ids.
    numbered = staged_columns(numbered)
    by_task = numbered.groupBy("_size", "_task").agg(F.count(F.lit(1)).alias("_count"))
    histogram = np.zeros(-(-window // STEP) + 1, np.int64)
    for size, count in by_task.groupBy("_size").agg(F.sum("_count")).collect():  # a row per size at most
        histogram[size] = count
    ranges: dict[int, list[tuple[int, int, int]]] = {}
    used, sequence = np.zeros(len(histogram), np.int64), 0
    for pattern, times in plan_windows(histogram):
        for size, count in pattern.items():
            ranges.setdefault(size, []).append((int(used[size]), sequence, count))
            used[size] += count * times
        sequence += times
    starts = {s: np.array(r) for s, r in ranges.items()}
    earlier = Window.partitionBy("_size").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("_size", "_task", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before"))
    ranked = (
        numbered.join(sized(before), ["_size", "_task"])
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
        .select(*columns, "_size", "_rank")
    )
    placed = ranked.mapInArrow(lambda b: _placed(b, starts), f"{schema}, sequence_id long")
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start")
    return placed.withColumn(
        "offset", F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")
    )
