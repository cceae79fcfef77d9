"""Streams over made-up raw rows that arrive in several batches."""

from __future__ import annotations

import pytest

from starloom.operators.keys import assign_dense_key
from starloom.operators.latest import latest_per_key


def test_ids_that_repeat_are_decided_before_they_are_numbered(spark):
    rows = spark.range(100).selectExpr("format_string('%02d', id % 20) AS name", "id AS at")
    keyed = assign_dense_key(rows, "name", "key", decide=lambda r: latest_per_key(r, "name", "at"))
    assert sorted(map(tuple, keyed.select("key", "name", "at").collect())) == [(k + 1, f"{k:02d}", 80 + k) for k in range(20)]
