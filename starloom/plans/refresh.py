"""Warehouse refreshes: landed text or a correction batch into the stored star.

``load_star`` is the load: gate the raw table, provision the warehouse,
overwrite the four dimensions and then the fact (which reads the stored
dimensions back, so keys are computed once), audit the row counts and fail
at the first empty table.  The five overwrites are independent: a failure
midway can leave new dimensions beside an older fact, and rerunning the
refresh on the same input repairs it, since every table is replaced whole and
keys are a deterministic function of the input.

The upsert functions merge a correction batch into stored dimensions by the
latest-row rule without rereading ids the batch does not touch, and remap
the stored fact's keys to the renumbered dimensions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import non_blank
from starloom.operators.keys import assign_dense_key
from starloom.operators.latest import latest_per_key
from starloom.operators.lookup import enrich, hot_ids, sent_if_few
from starloom.operators.quality import check_non_empty, row_counts
from starloom.plans.star import (
    TS,
    Star,
    build_dim_date,
    build_entity_dim,
    build_fact_sales,
    fact_eligible,
)
from starloom.schemas import ENTITIES, RAW_TABLE, STAR_TABLES, EntitySpec
from starloom.session import reliable_checkpoint, staged_columns
from starloom.sources.landing import register_raw
from starloom.sources.warehouse import ensure_warehouse, overwrite_table, read_table, reset_warehouse


def stored_star(spark: SparkSession, db: str) -> Star:
    """The five stored star tables as DataFrames."""
    return Star(**{t: read_table(spark, db, t) for t in STAR_TABLES})


def audit(spark: SparkSession, db: str) -> DataFrame:
    """Row counts of the stored star, then the non-empty gate.

    The five counts are the audit's whole result, so they are collected and
    returned as a small local table that no later overwrite can change.
    """
    star = stored_star(spark, db)
    counts = [tuple(r) for r in row_counts(star.tables()).collect()]
    check_non_empty(star.tables())
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def load_star(spark: SparkSession, raw: DataFrame, db: str, root: str) -> DataFrame:
    """Replace the stored star with the star of ``raw``; return the row counts.

    Five loads read ``raw``, each its own columns, so it should be stored by column.
    """
    check_non_empty([(RAW_TABLE, raw)])
    ensure_warehouse(spark, db, root)
    overwrite_table(build_dim_date(raw), db, "dim_date")
    for spec in ENTITIES:
        overwrite_table(build_entity_dim(raw, spec), db, spec.table)
    dims = {spec.table: read_table(spark, db, spec.table) for spec in ENTITIES}
    fact = build_fact_sales(raw, dims["dim_customer"], dims["dim_product"], dims["dim_seller"])
    overwrite_table(fact, db, "fact_sales")
    return audit(spark, db)


def refresh_warehouse(spark: SparkSession, landing: str, db: str, root: str) -> DataFrame:
    """Full refresh: parse the landing folder and load the star from it."""
    # Text would be parsed anew by each of the loads.
    raw = staged_columns(register_raw(spark, landing, RAW_TABLE))
    return load_star(spark, raw, db, root)


def resume_refresh(spark: SparkSession, landing: str, db: str, root: str) -> DataFrame:
    """Rerun a refresh that stopped midway.

    Whatever the tables hold (an earlier refresh, nothing, or files of an
    interrupted write), all five are rebuilt together from the landing
    folder: each overwrite replaces every file in its table's folder, so no
    earlier or half-written row survives.
    """
    return refresh_warehouse(spark, landing, db, root)


def reset_star(spark: SparkSession, db: str, root: str) -> DataFrame:
    """Empty the stored star; return each table's rows before and after.

    Missing tables are created, and the raw table stays as it is.
    """
    ensure_warehouse(spark, db, root)
    before = {r["table_name"]: r["row_count"] for r in row_counts(stored_star(spark, db).tables()).collect()}
    reset_warehouse(spark, db, root)
    after = row_counts(stored_star(spark, db).tables()).collect()
    counts = [(r["table_name"], before[r["table_name"]], r["row_count"]) for r in after]
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_after bigint")


# --- correction batches ------------------------------------------------------


def merge_dimension(existing: DataFrame, old_raw: DataFrame, batch: DataFrame, spec: EntitySpec) -> DataFrame:
    """Type-1 upsert of ``batch`` into the stored dimension ``existing``.

    Equals the dimension built over ``old_raw`` plus ``batch``.  Only ids the
    batch carries are re-decided: their stored attributes are those of their
    latest old row, so with its time, the only thing looked up in ``old_raw``,
    they compete with the batch rows by the latest-row rule.  Every other id
    keeps its stored attributes.  Keys are renumbered over the merged ids, and
    the shuffle for that also brings each id's rows together.
    """
    return _merged(existing, old_raw, batch, spec).select(*spec.columns)


def _merged(existing: DataFrame, old_raw: DataFrame, batch: DataFrame, spec: EntitySpec) -> DataFrame:
    """:func:`merge_dimension` with each member's earlier key as ``_old``, NULL for a new one."""
    cols = [spec.id_col, TS, *spec.attributes]
    # At most one row per id, so that a very frequent one doesn't fill a task.
    incoming = latest_per_key(batch.where(non_blank(spec.id_col)).select(*cols), spec.id_col, TS, spec.attributes)
    touched = sent_if_few(batch.where(non_blank(spec.id_col)).select(spec.id_col).distinct())
    times = old_raw.where(non_blank(spec.id_col)).groupBy(spec.id_col).agg(F.max(TS).alias("_time"))
    stored = existing.select(spec.id_col, *spec.attributes, F.lit(True).alias("_stored"), F.col(spec.key_col).alias("_old"))
    sides = [stored, times.join(touched, spec.id_col, "left_semi"), incoming.withColumn("_stored", F.lit(False))]

    def decide(rows: DataFrame) -> DataFrame:
        same_id = Window.partitionBy(spec.id_col)
        time = F.when(F.col("_stored"), F.max("_time").over(same_id)).otherwise(F.col(TS))
        timed = rows.withColumns({TS: time, "_old": F.max("_old").over(same_id)})
        members = timed.where(F.col("_stored").isNotNull())  # the times have done their part
        return latest_per_key(members.select(*cols, "_old"), spec.id_col, TS, spec.attributes)

    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sides)
    return assign_dense_key(rows, spec.id_col, spec.key_col, decide=decide).select(*spec.columns, "_old")


def remap_fact(fact: DataFrame, new_keys: dict[str, DataFrame]) -> DataFrame:
    """Rewrite the fact's entity keys from the old numbering to the new one.

    ``new_keys`` has a table for each key column, with one row per old key: that
    key and its ``_new`` one.  Very frequent keys are salted, so a hot customer or
    seller does not load one task.
    """
    hot = hot_ids(fact, [spec.key_col for spec in ENTITIES])
    out = fact
    for spec in reversed(ENTITIES):  # the largest one last: small ones leave the rows where they are
        key = spec.key_col
        out = enrich(out, new_keys[key], key, ["_new"], hot[key]).drop(key).withColumnRenamed("_new", key)
    return out.select(*fact.columns)


def append_fact(
    old_fact: DataFrame,
    batch: DataFrame,
    new_keys: dict[str, DataFrame],
    new_dims: dict[str, DataFrame],
) -> DataFrame:
    """The fact over old rows plus ``batch``, keyed by the merged dimensions.

    Earlier fact rows keep their values with renumbered keys, see
    :func:`remap_fact`; each eligible batch row adds one row (re-sent rows are
    additions, not replacements).
    """
    remapped = remap_fact(old_fact, new_keys)
    added = build_fact_sales(batch, new_dims["dim_customer"], new_dims["dim_product"], new_dims["dim_seller"])
    return remapped.unionByName(added)


def upsert_star(spark: SparkSession, old_raw: DataFrame, batch: DataFrame, db: str) -> DataFrame:
    """Merge ``batch`` into the stored star ``db`` built from ``old_raw``.

    The three entity dimensions are merged and overwritten, the date
    dimension is rebuilt from both inputs' days, and the fact is rewritten
    with renumbered keys plus the batch's rows.  Returns the row counts.
    """
    old = stored_star(spark, db)
    # Each merge is materialised, with the old keys that the overwrite replaces
    # beside the new ones, so the fact is remapped without looking up any id.
    merged = {spec: _merged(old.dimension(spec), old_raw, batch, spec) for spec in ENTITIES}
    new_dims = {spec.table: rows.select(*spec.columns) for spec, rows in merged.items()}
    new_keys = {
        spec.key_col: rows.where(F.col("_old").isNotNull()).select(F.col("_old").alias(spec.key_col), F.col(spec.key_col).alias("_new"))
        for spec, rows in merged.items()
    }
    new_fact = append_fact(old.fact_sales, batch, new_keys, new_dims)
    staged_fact = reliable_checkpoint(new_fact)
    all_raw = old_raw.unionByName(batch)
    overwrite_table(build_dim_date(all_raw), db, "dim_date")
    for spec in ENTITIES:
        overwrite_table(new_dims[spec.table], db, spec.table)
    overwrite_table(staged_fact, db, "fact_sales")
    return audit(spark, db)


def resent_items(raw: DataFrame, batch: DataFrame) -> DataFrame:
    """Order items that ``batch`` sends again, with the rows and revenue on both sides.

    An appended fact counts such items twice.  Only rows that enter the fact
    count; rows with an empty order id name no order and are left out.  Both
    sides are summed in one aggregation, so no item's rows are paired up.
    """
    item = ["order_id", "product_id", "seller_id"]
    sides = [
        fact_eligible(rows).where(F.col("order_id") != "").select(*item, "item_revenue", F.lit(sent).alias("_resent"))
        for rows, sent in ((raw, False), (batch, True))
    ]
    sent = F.col("_resent")
    sums = reduce(DataFrame.unionAll, sides).groupBy(*item).agg(
        F.count_if(~sent).alias("earlier_rows"),
        F.count_if(sent).alias("batch_rows"),
        F.sum(F.when(~sent, F.col("item_revenue"))).alias("earlier_revenue"),
        F.sum(F.when(sent, F.col("item_revenue"))).alias("batch_revenue"),
    )
    return sums.where((F.col("earlier_rows") > 0) & (F.col("batch_rows") > 0))


def dimension_changes(before: Star, after: Star) -> DataFrame:
    """Members new in ``after`` or whose attributes changed (keys ignored)."""
    parts = []
    for spec in ENTITIES:
        a = after.dimension(spec).select(spec.id_col, *[F.col(c).alias(f"a_{c}") for c in spec.attributes])
        b = before.dimension(spec).select(
            spec.id_col, F.lit(True).alias("_seen"), *[F.col(c).alias(f"b_{c}") for c in spec.attributes]
        )
        same = reduce(lambda x, y: x & y, [F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")) for c in spec.attributes])
        change = F.when(F.col("_seen").isNull(), "new").when(~same, "changed")
        parts.append(
            a.join(b, spec.id_col, "left")
            .select(F.lit(spec.name).alias("dimension"), F.col(spec.id_col).alias("member_id"), change.alias("change"))
            .where(F.col("change").isNotNull())
        )
    return reduce(DataFrame.unionAll, parts)

