"""Prefix scans over a global order without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import reliable_checkpoint


def max_before(df: DataFrame, order_cols: list[str], value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` over all rows earlier in order.

    Rows are range-partitioned by ``order_cols`` (which should identify a
    row) and checkpointed, so the partitions are fixed.  Each partition's
    maximum gives an exclusive prefix maximum over the partitions (one row
    per partition, broadcast); a window within each partition covers the rows
    before it there.  NULL values are ignored; ``out_col`` is NULL when no
    earlier row has a value.
    """
    ranged = reliable_checkpoint(
        df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols).withColumn(
            "_part", F.spark_partition_id()
        )
    )
    per_part = ranged.groupBy("_part").agg(F.max(value_col).alias("_pmax"))
    before_part = per_part.select(
        "_part",
        F.max("_pmax").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    within = Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_wmax", F.max(value_col).over(within))
        .join(F.broadcast(before_part), "_part")
        .withColumn(out_col, F.greatest("_before", "_wmax"))
        .drop("_part", "_before", "_wmax")
    )
