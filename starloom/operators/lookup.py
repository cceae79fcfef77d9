"""Surrogate-key lookups that stay balanced when a few ids are very hot.

The fact joins every raw row to three dimensions on a natural id.  One
seller, product or buyer can hold a large share of all rows; a plain shuffle
join would send all of them to one task.  ``hot_ids`` finds such ids in one
pass with a frequent-items sketch, and ``lookup_key`` spreads their rows over ``salt_buckets``
join partitions, copying only the few matching dimension rows once per
bucket.  Cold ids join exactly as before.  A dimension of few rows goes to every
task instead, and the rows of the other side stay where they are: Spark learns
the size of a computed dimension only after it has shuffled both sides.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An id is hot when it holds at least this share of the rows.
HOT_MIN_SHARE = 0.01
# Join partitions a hot id's rows are spread over.
SALT_BUCKETS = 64


# Dimension rows sent to every task at once (an id and its key: about 60 bytes).
FEW_ROWS = 2_000_000


# Ids that a sketch tracks at most; its counts are off by a few rows in as many.
TRACKED_IDS = 10_000


def hot_ids(df: DataFrame, cols: list[str], min_share: float = HOT_MIN_SHARE) -> dict[str, list]:
    """Values holding at least about ``min_share`` of the rows, per column.

    One aggregation over ``df``, so give it rows that are cheap to read.  At most
    ``1 / min_share`` values of a column can hold such a share, so the result is
    small whatever the data.  Which ids are called hot only steers the join
    layout, never its result.
    """
    most = math.ceil(1 / min_share)
    top = [F.expr(f"approx_top_k(`{c}`, {most}, {TRACKED_IDS})").alias(c) for c in cols]
    found = df.agg(F.count(F.lit(1)).alias("_rows"), *top).first()
    least = max(2.0, min_share * found["_rows"])
    return {c: [t["item"] for t in found[c] or [] if t["item"] is not None and t["count"] >= least] for c in cols}


def sent_if_few(dim: DataFrame, most: int = FEW_ROWS) -> DataFrame:
    """``dim`` to join larger tables with: sent to every task if it has few rows, so that the others stay where they are.

    ``dim`` is evaluated twice, so it should be cheap to read.
    """
    return F.broadcast(dim) if dim.count() <= most else dim


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    id_col: str,
    key_col: str,
    hot: list[str] | None = None,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Inner-join ``df`` to ``dim`` on ``id_col``, adding ``key_col``.

    Rows whose id is absent from ``dim`` (including NULL) are dropped.  Ids in
    ``dim`` must be unique, so rows never multiply.
    """
    return enrich(df, dim, id_col, [key_col], hot, "inner", salt_buckets)


def enrich(
    df: DataFrame,
    dim: DataFrame,
    on: str,
    columns: list[str],
    hot: list | None = None,
    how: str = "inner",
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Join ``dim``'s ``columns`` to ``df`` by the unique key ``on``.

    ``how`` is 'inner' or 'left'.  Rows of ``df`` whose ``on`` value is in
    ``hot`` are spread over ``salt_buckets`` partitions by a deterministic
    hash of the row, and only the matching dimension rows are copied once
    per bucket, so a key holding a third of ``df`` is split across tasks.  None of
    that is needed for a dimension that every task gets, see :func:`sent_if_few`.
    """
    right = dim.select(on, *columns)
    if (few := sent_if_few(right)) is not right or not hot:
        return df.join(few, on, how)
    is_hot = F.col(on).isin(hot)
    # A recomputed task sends each row to the same bucket; equal rows of different tasks may go apart.
    salted = df.withColumn(
        "_salt",
        F.when(is_hot, F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), F.lit(salt_buckets))).otherwise(
            F.lit(0).cast("long")
        ),
    )
    buckets = F.array(*[F.lit(i).cast("long") for i in range(salt_buckets)])
    right_salted = right.select(
        on,
        *columns,
        F.explode(F.when(is_hot, buckets).otherwise(F.array(F.lit(0).cast("long")))).alias("_salt"),
    )
    return salted.join(right_salted, [on, "_salt"], how).drop("_salt")


def lookup_keys(
    df: DataFrame,
    lookups: list[tuple[DataFrame, str, str]],
    hot: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Chain :func:`lookup_key` over ``(dim, id_col, key_col)`` triples."""
    for dim, id_col, key_col in lookups:
        df = lookup_key(df, dim, id_col, key_col, (hot or {}).get(id_col))
    return df
