"""Periods in which an entity's attributes stayed the same, and which of them held at a moment.

One entity may hold a large share of all rows, so no step gathers all of its
rows in one task: both functions first work within an entity's single months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month(moment: Column | str) -> Column:
    """Months since year 0."""
    return F.year(moment) * 12 + F.month(moment)


def _changes(states: DataFrame, moment: str, *within: Column | str) -> DataFrame:
    """The first state of each group, and those that differ from the one before."""
    before = F.lag("_state").over(Window.partitionBy(*within).orderBy(moment))
    return states.withColumn("_before", before).where(~F.col("_state").eqNullSafe(F.col("_before"))).drop("_before")


def periods(rows: DataFrame, key: str, moment: str, attributes: list[str]) -> DataFrame:
    """One row per period that a ``key`` kept its ``attributes``.

    Columns: ``key``, ``version`` (1, 2, ... in time order), the attributes,
    ``valid_from`` and ``valid_to`` (the next ``valid_from``, NULL for the last).
    Where a key has several states at one moment, the smallest counts, compared
    by attribute in order, NULL last.  A state that returns starts a new period.
    Rows without a key or a moment are left out.
    """
    # A flag before each value puts NULL last.
    state = F.struct(*[F.struct(F.col(a).isNull().alias("missing"), F.col(a).alias("value")).alias(a) for a in attributes])
    states = rows.where(F.col(key).isNotNull() & F.col(moment).isNotNull()).groupBy(key, moment).agg(F.min(state).alias("_state"))
    # A month's later states can't start a period unless they differ within it, so few rows are left for the whole view.
    changes = _changes(_changes(states, moment, key, _month(moment)), moment, key)
    in_time = Window.partitionBy(key).orderBy(moment)
    return changes.select(
        key,
        F.row_number().over(in_time).alias("version"),
        *[F.col(f"_state.{a}.value").alias(a) for a in attributes],
        F.col(moment).alias("valid_from"),
        F.lead(moment).over(in_time).alias("valid_to"),
    )


def as_of(rows: DataFrame, versions: DataFrame, key: str, moment: str, attributes: list[str]) -> DataFrame:
    """Join to each row the ``attributes`` of its key's version at its moment.

    ``versions`` is what :func:`periods` returns.  Each version is listed under
    the months that it touches, and rows meet only those of their own month.  A
    row without a moment, or before its key's first version, is left out.
    """
    last = rows.agg(F.max(moment)).first()[0]
    started = versions.where(F.col("valid_from") <= F.lit(last).cast("timestamp_ntz"))
    until = F.coalesce(F.least("valid_to", F.lit(last).cast("timestamp_ntz")), F.lit(last).cast("timestamp_ntz"))
    listed = started.select(
        F.col(key).alias("_key"),
        F.explode(F.sequence(_month("valid_from"), _month(until))).alias("_month"),
        F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"),
        *attributes,
    )
    inside = (F.col("_from") <= F.col(moment)) & (F.col("_to").isNull() | (F.col(moment) < F.col("_to")))
    met = rows.join(listed, (F.col(key) == F.col("_key")) & (_month(moment) == F.col("_month")) & inside)
    return met.select(*rows.columns, *attributes)
