"""Dense surrogate keys in ascending text order, computed without one task.

A plain ``row_number() OVER (ORDER BY id)`` moves the whole table into a
single partition.  Here the rows are range-partitioned by the id, sorted
within each partition, and numbered locally; the partition sizes (one row per
partition) are turned into offsets and added back.  The ranged, numbered rows
are checkpointed to reliable storage first, because range bounds come from a
sample and must not change between counting and numbering.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import reliable_checkpoint

# monotonically_increasing_id() holds the partition index above bit 33 and the
# record number within the partition below it.
_RECORD_BITS = 33


def assign_dense_key(
    df: DataFrame,
    id_col: str,
    key_col: str,
    num_partitions: int | None = None,
    decide: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``key_col`` numbering the rows 1..N by ascending ``id_col``.

    ``id_col`` must be unique and non-NULL in ``df``; ties would get distinct
    keys in an unspecified order.  The result does not depend on how ``df``
    is partitioned or ordered.

    With ``decide``, ids may repeat in ``df``: it is given the rows when those of
    an id are in one partition, and makes one of them without another shuffle.
    """
    ranged = df.repartitionByRange(num_partitions, id_col) if num_partitions else df.repartitionByRange(id_col)
    if decide:
        ranged = decide(ranged)
    numbered = (
        ranged.sortWithinPartitions(id_col)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_pos",
            F.monotonically_increasing_id()
            - F.shiftleft(F.col("_part").cast("long"), _RECORD_BITS),
        )
    )
    numbered = reliable_checkpoint(numbered)
    # One row per non-empty partition: its exclusive prefix sum is the offset.
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    # The offsets table has one row per partition, so it is always small.
    keyed = numbered.join(F.broadcast(offsets), "_part").withColumn(
        key_col, (F.col("_offset") + F.col("_pos") + 1).cast("int")
    )
    return keyed.drop("_part", "_pos", "_offset")


def dense_keys_of(df: DataFrame, id_col: str, id_name: str = "id_value", key_name: str = "id_key") -> DataFrame:
    """Dense keys for the distinct non-blank values of one column."""
    ids = (
        df.where(F.col(id_col).isNotNull() & (F.col(id_col) != ""))
        .select(F.col(id_col).alias(id_name))
        .distinct()
    )
    return assign_dense_key(ids, id_name, key_name).select(id_name, key_name)
