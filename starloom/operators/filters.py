"""Row filters used by the loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import non_blank


def require_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep rows where every listed column is non-NULL ('' passes)."""
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def require_non_blank(df: DataFrame, cols: str | list[str]) -> DataFrame:
    """Keep rows where every listed column is neither NULL nor '' (no trimming)."""
    cols = [cols] if isinstance(cols, str) else cols
    return df.where(reduce(lambda a, b: a & b, [non_blank(c) for c in cols]))
