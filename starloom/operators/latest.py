"""Latest row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key: str, order_col: str, tiebreak: list[str] | tuple[str, ...] = ()
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    ``order_col`` is compared as it is typed (text by code point for the
    purchase timestamp, so junk words beat digits and '' loses to any other
    text); NULL is lowest and still wins when it is the key's only value.
    Ties go to the row whose ``tiebreak`` values are smallest, in the given
    order, ascending with NULL last, so the result is deterministic.

    The rank-1 filter over a ``row_number`` window is planned with a partial
    group limit before the shuffle, so each map task forwards at most one row
    per key: a key holding a third of all rows costs no more shuffle than any
    other key.
    """
    order = [F.col(order_col).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
