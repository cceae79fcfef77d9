"""Row counts, non-empty gates and one-row probes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class EmptyTableError(RuntimeError):
    """Raised by a gate when a table it checks holds no row."""

    def __init__(self, table: str):
        super().__init__(f"table {table} has no rows")
        self.table = table


def count_rows(df: DataFrame, alias: str = "total_rows") -> DataFrame:
    """One row holding the number of rows of ``df`` (0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def row_counts(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """One labelled count per table: ``table_name``, ``row_count``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables
    ]
    return reduce(DataFrame.unionAll, parts)


def has_rows(df: DataFrame, name: str) -> DataFrame:
    """One row: ``table_name`` and whether the table has any row.

    Only one row is ever read: the limit stops each scan after its first row.
    """
    return df.limit(1).agg((F.count(F.lit(1)) > 0).alias("has_rows")).select(
        F.lit(name).alias("table_name"), "has_rows"
    )


def non_empty_report(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """``has_rows`` for each table, in the given order."""
    return reduce(DataFrame.unionAll, [has_rows(df, name) for name, df in tables])


def check_non_empty(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """Like :func:`non_empty_report`, but raise at the first empty table.

    Tables are probed one at a time in order, so a failure stops before the
    later tables are read.
    """
    for name, df in tables:
        if not df.limit(1).take(1):
            raise EmptyTableError(name)
    spark = tables[0][1].sparkSession
    return spark.createDataFrame(
        [(name, True) for name, _ in tables], "table_name string, has_rows boolean"
    )


def sample_row(df: DataFrame, cols: list[str]) -> DataFrame:
    """One arbitrary row of ``df`` restricted to ``cols`` (none when empty)."""
    return df.select(*cols).limit(1)
