"""Star invariants and the quarantine of rows the fact leaves out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import is_blank
from starloom.operators.lookup import sent_if_few
from starloom.plans.star import STAR_CTES, TS, Star
from starloom.schemas import ENTITIES, RAW_NAMES
from starloom.session import staged_columns

# Reasons a raw row is left out of the fact, in the order they are tested.
REJECT_REASONS = [
    ("null_order_id", lambda: F.col("order_id").isNull()),
    ("null_timestamp", lambda: F.col(TS).isNull()),
    ("unknown_customer", lambda: is_blank("customer_id")),
    ("unknown_product", lambda: is_blank("product_id")),
    ("unknown_seller", lambda: is_blank("seller_id")),
]


def fact_rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw rows the fact drops, each with the first test it failed.

    The dimensions hold every non-blank id, so an unknown id means a NULL or
    '' id and no join is needed.  The fact's rows plus these rows are exactly
    the raw rows.
    """
    first, *rest = REJECT_REASONS
    reason = reduce(lambda acc, rc: acc.when(rc[1](), rc[0]), rest, F.when(first[1](), first[0]))
    return raw.select(*RAW_NAMES, reason.alias("reason")).where(F.col("reason").isNotNull())


def _scalar(df: DataFrame):
    return df.first()[0]


def fact_key_integrity(star: Star, raw: DataFrame) -> DataFrame:
    """Named checks of the star: dense keys, unique ids, resolvable keys, counts."""
    spark = raw.sparkSession
    checks: list[tuple[str, int]] = []
    for spec in ENTITIES:
        dim = star.dimension(spec)
        n_ids = _scalar(dim.agg(F.countDistinct(spec.id_col)))
        key = F.col(spec.key_col)
        in_range = key.isNotNull() & (key >= 1) & (key <= n_ids)
        stats = dim.agg(
            F.countDistinct(F.when(in_range, key)).alias("keys"),
            F.count(F.when(in_range, 1)).alias("in_range_rows"),
            F.count(F.when(~in_range | key.isNull(), 1)).alias("outside"),
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col(spec.id_col).isNull(), 1)).alias("null_ids"),
        ).first()
        dense = (n_ids - stats["keys"]) + stats["outside"] + (stats["in_range_rows"] - stats["keys"])
        unique = stats["rows"] - n_ids
        checks.append((f"{spec.name}_keys_dense", dense))
        checks.append((f"{spec.name}_ids_unique", unique))
    # Two checks read the fact, and only its keys.
    fact = staged_columns(star.fact_sales.select("date_key", *(spec.key_col for spec in ENTITIES)))
    flagged = fact
    for spec in reversed(ENTITIES):
        keys = star.dimension(spec).select(spec.key_col).distinct().withColumn(f"_in_{spec.name}", F.lit(True))
        flagged = flagged.join(sent_if_few(keys), spec.key_col, "left")
    days = F.broadcast(
        star.dim_date.where(F.col("date_key").isNotNull()).select("date_key").distinct().withColumn("_in_date", F.lit(True))
    )
    flagged = flagged.join(days, "date_key", "left")
    unresolved = flagged.where(
        F.col("_in_customer").isNull()
        | F.col("_in_product").isNull()
        | F.col("_in_seller").isNull()
        | (F.col("date_key").isNotNull() & F.col("_in_date").isNull())
    )
    checks.append(("fact_keys_resolve", unresolved.count()))
    eligible = raw.where(F.col("order_id").isNotNull() & F.col(TS).isNotNull())
    for spec in reversed(ENTITIES):
        eligible = eligible.join(sent_if_few(star.dimension(spec).select(spec.id_col)), spec.id_col, "left_semi")
    checks.append(("fact_count_matches", abs(fact.count() - eligible.count())))
    return spark.createDataFrame(
        [(name, v == 0, int(v)) for name, v in checks], "check_name string, passed boolean, violations bigint"
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB).

FACT_REJECTED_ROWS_SQL = f"""
SELECT {', '.join(RAW_NAMES)},
  CASE WHEN order_id IS NULL THEN 'null_order_id'
       WHEN order_purchase_timestamp IS NULL THEN 'null_timestamp'
       WHEN customer_id IS NULL OR customer_id = '' THEN 'unknown_customer'
       WHEN product_id IS NULL OR product_id = '' THEN 'unknown_product'
       WHEN seller_id IS NULL OR seller_id = '' THEN 'unknown_seller' END AS reason
FROM order_extract
WHERE order_id IS NULL OR order_purchase_timestamp IS NULL
   OR customer_id IS NULL OR customer_id = '' OR product_id IS NULL OR product_id = ''
   OR seller_id IS NULL OR seller_id = ''"""

FACT_KEY_INTEGRITY_SQL = STAR_CTES + """
SELECT check_name, violations = 0 AS passed, violations FROM (
  SELECT 'customer_keys_dense' AS check_name,
         (SELECT count(*) FROM dim_customer WHERE customer_key NOT BETWEEN 1 AND (SELECT count(DISTINCT customer_id) FROM dim_customer))
         + (SELECT count(*) - count(DISTINCT customer_key) FROM dim_customer) AS violations
  UNION ALL SELECT 'product_keys_dense',
         (SELECT count(*) FROM dim_product WHERE product_key NOT BETWEEN 1 AND (SELECT count(DISTINCT product_id) FROM dim_product))
         + (SELECT count(*) - count(DISTINCT product_key) FROM dim_product)
  UNION ALL SELECT 'seller_keys_dense',
         (SELECT count(*) FROM dim_seller WHERE seller_key NOT BETWEEN 1 AND (SELECT count(DISTINCT seller_id) FROM dim_seller))
         + (SELECT count(*) - count(DISTINCT seller_key) FROM dim_seller)
  UNION ALL SELECT 'customer_ids_unique', (SELECT count(*) - count(DISTINCT customer_id) FROM dim_customer)
  UNION ALL SELECT 'product_ids_unique', (SELECT count(*) - count(DISTINCT product_id) FROM dim_product)
  UNION ALL SELECT 'seller_ids_unique', (SELECT count(*) - count(DISTINCT seller_id) FROM dim_seller)
  UNION ALL SELECT 'fact_keys_resolve', (SELECT count(*) FROM fact_sales f
         WHERE f.customer_key NOT IN (SELECT customer_key FROM dim_customer)
            OR f.product_key NOT IN (SELECT product_key FROM dim_product)
            OR f.seller_key NOT IN (SELECT seller_key FROM dim_seller)
            OR (f.date_key IS NOT NULL AND f.date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)))
  UNION ALL SELECT 'fact_count_matches', abs((SELECT count(*) FROM fact_sales) - (SELECT count(*) FROM raw r
         WHERE r.order_id IS NOT NULL AND r.order_purchase_timestamp IS NOT NULL
           AND r.customer_id IN (SELECT customer_id FROM dim_customer)
           AND r.product_id IN (SELECT product_id FROM dim_product)
           AND r.seller_id IN (SELECT seller_id FROM dim_seller))))"""
