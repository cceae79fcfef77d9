"""Relational building blocks of the loads."""

from starloom.operators.filters import require_non_blank, require_not_null
from starloom.operators.keys import assign_dense_key, dense_keys_of
from starloom.operators.latest import latest_per_key
from starloom.operators.lookup import enrich, hot_ids, lookup_key, lookup_keys
from starloom.operators.quality import (
    EmptyTableError,
    check_non_empty,
    count_rows,
    has_rows,
    non_empty_report,
    row_counts,
    sample_row,
)

__all__ = [
    "EmptyTableError",
    "assign_dense_key",
    "check_non_empty",
    "count_rows",
    "dense_keys_of",
    "enrich",
    "has_rows",
    "hot_ids",
    "latest_per_key",
    "lookup_key",
    "lookup_keys",
    "non_empty_report",
    "require_non_blank",
    "require_not_null",
    "row_counts",
    "sample_row",
]
