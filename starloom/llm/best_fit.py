"""Packing of documents into as few sequences as possible, by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of its pieces' squared lengths).  Pieces are placed longest first, each into the
open sequence whose residual capacities suit it best; only if none has room
under every capacity, a new one is opened.

What a piece needs follows from its length alone.  So pieces of one length are
placed together, and sequences that were filled alike are one group with one
residual.  The plan is made from a histogram of lengths: its size depends on the
length of a sequence, not on the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.batches import ship_package, sized
from starloom.session import staged_columns


@dataclass(frozen=True)
class Capacities:
    """What one sequence holds at most.

    Without ``documents`` and ``attention``, a sequence may hold any pieces that
    its tokens allow.  ``weights`` say how much each residual counts in the choice.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], np.int64)


class Plan:
    """Places for all pieces of a histogram of lengths.

    ``runs[length]`` has a row for each run of equal pieces, in order: number of
    the first piece, first sequence, pieces in each sequence, offset there.
    """

    def __init__(self, histogram: np.ndarray, capacities: Capacities, rule: str = "norm") -> None:
        self._full, self._weights, self._rule = capacities.vector(), np.array(capacities.weights), rule
        lengths = np.flatnonzero(histogram)[::-1].tolist()
        self.sequences, self.runs = 0, {}
        # Groups of sequences that were filled alike: first sequence, how many, and their residual.
        self._groups, self._residual = np.zeros((0, 2), np.int64), np.zeros((0, 3), np.int64)
        for k, length in enumerate(lengths):
            need = np.array([length, 1, length * length], np.int64)
            if (need > self._full).any():
                raise ValueError(f"a piece of {length} tokens exceeds the capacities of a sequence")
            self.runs[length] = np.array(self._place(need, int(histogram[length])), np.int64)
            if k + 1 < len(lengths):  # groups without room for the shortest piece are closed
                least = np.array([lengths[-1], 1, lengths[-1] ** 2])
                room = (self._residual >= least).all(axis=1)
                self._groups, self._residual = self._groups[room], self._residual[room]

    def _best(self, need: np.ndarray) -> int:
        """The group to place a piece into, -1 for a new one."""
        room = np.flatnonzero((self._residual >= need).all(axis=1))
        if not len(room):
            return -1
        left, wanted = self._residual[room] / self._full, need / self._full
        if self._rule == "dot":  # most room where the piece needs most
            return int(room[np.argmax((left * wanted) @ self._weights)])
        return int(room[np.argmin(((left - wanted) ** 2) @ self._weights)])  # least room left over

    def _place(self, need: np.ndarray, count: int) -> list[tuple[int, int, int, int]]:
        runs, placed = [], 0
        while placed < count:
            group = self._best(need)
            if group < 0:
                left, first, size = self._full, self.sequences, None
            else:
                left, (first, size) = self._residual[group], self._groups[group].tolist()
            # By least room left, the next equal piece suits the same sequence best again.
            each = 1 if self._rule == "dot" and size else int((left // need).min())
            each = min(each, count - placed)
            taken = (count - placed) // each
            taken = taken if size is None else min(taken, size)
            runs.append((placed, first, each, int(self._full[0] - left[0])))
            placed += each * taken
            if size is None:
                self.sequences += taken
            elif taken == size:
                self._groups, self._residual = np.delete(self._groups, group, 0), np.delete(self._residual, group, 0)
            else:
                self._groups[group] = first + taken, size - taken
            self._groups = np.vstack([self._groups, (first, taken)])
            self._residual = np.vstack([self._residual, left - each * need])
        return runs

    def places(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given the number of each among those of its length."""
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for length in np.unique(lengths).tolist():
            mine, runs = lengths == length, self.runs[length]
            start, first, each, before = runs[np.searchsorted(runs[:, 0], numbers[mine], side="right") - 1].T
            behind = numbers[mine] - start
            sequence[mine], offset[mine] = first + behind // each, before + behind % each * length
        return sequence, offset


def _numbers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The number of each piece among its task's pieces of that length."""
    seen = np.zeros(0, np.int64)
    for batch in batches:
        lengths = batch.to_numpy()
        seen = np.pad(seen, (0, max(int(lengths.max(initial=0)) + 1 - len(seen), 0)))
        order = np.argsort(lengths, kind="stable")
        numbers = np.empty(len(lengths), np.int64)
        numbers[order] = np.arange(len(lengths)) - np.searchsorted(lengths[order], lengths[order])
        numbers += seen[lengths]
        seen += np.bincount(lengths, minlength=len(seen))
        yield pa.array(numbers)


def pack(pieces: DataFrame, capacities: Capacities = Capacities(), rule: str = "norm") -> DataFrame:
    """Place pieces of tokens; add ``sequence_id`` and ``offset``.

    ``pieces`` has a column ``length`` (1 to ``capacities.tokens``) and any others
    but the two new ones.  ``rule`` is ``norm`` (least residual left) or ``dot``
    (largest weighted dot product with the residual).  Equal rows get places of
    their own, and no pieces give no rows.  A piece beyond a capacity of its own
    is an error.
    """
    ship_package(pieces.sparkSession)
    number = F.arrow_udf(_numbers, "long")(F.col("length").cast("long"))
    # Numbers must not change below, and counting should read lengths alone.
    numbered = staged_columns(pieces.withColumns({"_number": number, "_task": F.spark_partition_id()}))
    by_task = numbered.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("_count"))
    counts = by_task.groupBy("length").agg(F.sum("_count")).collect()  # a row per length at most
    histogram = np.zeros(capacities.tokens + 1, np.int64)
    for length, count in counts:
        histogram[length] = count
    plan = Plan(histogram, capacities, rule)

    def placed(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        found = plan.places(lengths.to_numpy(), numbers.to_numpy())
        return pa.StructArray.from_arrays([pa.array(c) for c in found], ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "_task", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before"))
    place = F.arrow_udf(placed, "sequence_id long, offset long")(F.col("length").cast("long"), F.col("_number") + F.col("_before"))
    found = numbered.join(sized(before), ["length", "_task"]).withColumn("_place", place)
    return found.select(*pieces.columns, "_place.sequence_id", "_place.offset")
