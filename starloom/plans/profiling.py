"""Profiles and data-quality findings over the raw extract.

All of these are aggregates with partial (map-side) aggregation, so a group
of copies or a city holding a third of all rows is reduced on every map task
before anything is shuffled.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.dates import calendar_columns, purchase_date
from starloom.functions.text import non_blank
from starloom.plans.star import DUCKDB_PURCHASE_DATE, TS
from starloom.schemas import ENTITIES, RAW_COLUMNS, RAW_NAMES, RAW_TEXT_COLUMNS
from starloom.session import ship_by_value

ship_by_value(__name__)


def extract_column_profile(raw: DataFrame) -> DataFrame:
    """Per column: NULL count, '' count (text only) and distinct non-NULL values."""
    stats = raw.agg(
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{c}") for c in RAW_NAMES],
        *[F.count(F.when(F.col(c) == "", 1)).alias(f"b_{c}") for c in RAW_TEXT_COLUMNS],
    )
    per_column = stats.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"n_{c}").alias("null_count"),
                        (F.col(f"b_{c}") if c in RAW_TEXT_COLUMNS else F.lit(None).cast("long")).alias("blank_count"),
                    )
                    for c in RAW_NAMES
                ]
            )
        ).alias("s")
    ).select("s.*")
    # (column, value) pairs: text and doubles kept in their own typed fields,
    # so doubles compare by value.
    values = raw.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        (F.col(c) if t.simpleString() == "string" else F.lit(None).cast("string")).alias("s"),
                        (F.col(c) if t.simpleString() == "double" else F.lit(None).cast("double")).alias("d"),
                    )
                    for c, t in RAW_COLUMNS
                ]
            )
        ).alias("v")
    ).select("v.*")
    distinct = (
        values.where(F.col("s").isNotNull() | F.col("d").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_count"))
    )
    return per_column.join(distinct, "column_name", "left").select(
        "column_name", "null_count", "blank_count", F.coalesce("distinct_count", F.lit(0)).alias("distinct_count")
    )


def extract_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Distinct rows occurring at least twice, with their number of copies."""
    return (
        raw.groupBy(*RAW_NAMES)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def attribute_drift(raw: DataFrame) -> DataFrame:
    """Dimension ids whose attribute tuples differ between raw rows."""
    parts = []
    for spec in ENTITIES:
        versions = (
            raw.where(non_blank(spec.id_col))
            .select(spec.id_col, *spec.attributes)
            .distinct()
            .groupBy(spec.id_col)
            .agg(F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") > 1)
        )
        parts.append(
            versions.select(F.lit(spec.name).alias("dimension"), F.col(spec.id_col).alias("member_id"), "versions")
        )
    return parts[0].unionAll(parts[1]).unionAll(parts[2])


def payment_reconciliation(raw: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Each order's payment against the sum of its item revenues."""
    per_order = (
        raw.where(non_blank("order_id"))
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum("item_revenue").alias("item_sum"),
            F.max("total_payment_value").alias("payment"),
        )
        .withColumn("difference", F.col("payment") - F.col("item_sum"))
    )
    status = (
        F.when(F.col("difference").isNull(), "missing")
        .when(F.abs(F.col("difference")) <= tolerance, "match")
        .when(F.col("difference") > 0, "overpaid")
        .otherwise("underpaid")
    )
    return per_order.select("order_id", "items", "item_sum", "payment", "difference", status.alias("status"))


def coordinate_quality_report(raw: DataFrame) -> DataFrame:
    """Rows with missing, out-of-range or (0, 0) customer or seller coordinates."""

    def side(name: str, lat: str, lng: str):
        la, ln = F.col(lat), F.col(lng)
        problem = (
            F.when(la.isNull() | ln.isNull(), "missing")
            .when((la < -90) | (la > 90) | (ln < -180) | (ln > 180), "out_of_range")
            .when((la == 0) & (ln == 0), "null_island")
        )
        return F.struct(
            F.lit(name).alias("side"), problem.alias("problem"), la.alias("latitude"), ln.alias("longitude")
        )

    sides = raw.select(
        "order_id",
        F.explode(
            F.array(side("customer", "cust_lat", "cust_lng"), side("seller", "seller_lat", "seller_lng"))
        ).alias("s"),
    )
    return sides.select("order_id", "s.*").where(F.col("problem").isNotNull())


def _city_key(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip(" ").lower())


city_key = F.pandas_udf(_city_key, T.StringType())


def city_spelling_variants(raw: DataFrame) -> DataFrame:
    """City keys (NFC, trimmed, lower-cased) written in two or more ways.

    Rows are first reduced to distinct (customer city, seller city) pairs
    with their row counts, and only distinct spellings go through Python to
    compute the Unicode key.
    """
    pairs = raw.groupBy("customer_city", "seller_city").agg(F.count(F.lit(1)).alias("n"))
    spellings = (
        pairs.select(F.explode(F.array("customer_city", "seller_city")).alias("spelling"))
        .where(F.col("spelling").isNotNull())
        .distinct()
    )
    keyed = spellings.select("spelling", city_key("spelling").alias("city_key"))
    variants = keyed.groupBy("city_key").agg(F.count(F.lit(1)).alias("spellings")).where(F.col("spellings") >= 2)
    ck = keyed.select(F.col("spelling").alias("customer_city"), F.col("city_key").alias("ck"))
    sk = keyed.select(F.col("spelling").alias("seller_city"), F.col("city_key").alias("sk"))
    per_pair = pairs.join(ck, "customer_city", "left").join(sk, "seller_city", "left")
    per_key = (
        per_pair.select(F.explode(F.array_distinct(F.array("ck", "sk"))).alias("city_key"), "n")
        .where(F.col("city_key").isNotNull())
        .groupBy("city_key")
        .agg(F.sum("n").alias("rows"))
    )
    return variants.join(per_key, "city_key").select("city_key", "spellings", "rows")


def category_translation(raw: DataFrame) -> DataFrame:
    """Native category to its most frequent non-blank English name."""
    rows = raw.where(F.col("product_category_name").isNotNull())
    counts = rows.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("rows"))
    names = (
        rows.where(non_blank("product_category_name_eng"))
        .groupBy("product_category_name", "product_category_name_eng")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("product_category_name").orderBy(F.col("n").desc(), F.col("product_category_name_eng"))
    best = (
        names.withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy("product_category_name")))
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("product_category_name", "product_category_name_eng", "variants")
    )
    return counts.join(best, "product_category_name", "left").select(
        "product_category_name",
        "rows",
        "product_category_name_eng",
        F.coalesce("variants", F.lit(0)).cast("long").alias("variants"),
    )


def calendar_parts_per_row(raw: DataFrame) -> DataFrame:
    """Every raw row with its date key and calendar attributes."""
    return raw.select("order_id", TS, *calendar_columns(purchase_date(TS)))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over the extract.

_PROFILE_PARTS = []
for _c, _t in RAW_COLUMNS:
    _blank = f"count(CASE WHEN {_c} = '' THEN 1 END)" if _c in RAW_TEXT_COLUMNS else "CAST(NULL AS BIGINT)"
    _PROFILE_PARTS.append(
        f"SELECT '{_c}' AS column_name, count(*) - count({_c}) AS null_count, {_blank} AS blank_count, "
        f"count(DISTINCT {_c}) AS distinct_count FROM order_extract"
    )
EXTRACT_COLUMN_PROFILE_SQL = "\nUNION ALL ".join(_PROFILE_PARTS)

EXTRACT_DUPLICATE_ROWS_SQL = (
    f"SELECT {', '.join(RAW_NAMES)}, count(*) AS copies FROM order_extract "
    f"GROUP BY ALL HAVING count(*) >= 2"
)

ATTRIBUTE_DRIFT_SQL = "\nUNION ALL ".join(
    f"SELECT '{e.name}' AS dimension, {e.id_col} AS member_id, count(*) AS versions FROM "
    f"(SELECT DISTINCT {e.id_col}, {', '.join(e.attributes)} FROM order_extract "
    f"WHERE {e.id_col} IS NOT NULL AND {e.id_col} <> '') GROUP BY {e.id_col} HAVING count(*) > 1"
    for e in ENTITIES
)

PAYMENT_RECONCILIATION_SQL = """
SELECT order_id, items, item_sum, payment, difference,
       CASE WHEN difference IS NULL THEN 'missing' WHEN abs(difference) <= 0.01 THEN 'match'
            WHEN difference > 0 THEN 'overpaid' ELSE 'underpaid' END AS status
FROM (SELECT order_id, count(*) AS items, sum(item_revenue) AS item_sum,
             max(total_payment_value) AS payment,
             max(total_payment_value) - sum(item_revenue) AS difference
      FROM order_extract WHERE order_id IS NOT NULL AND order_id <> '' GROUP BY order_id)"""

COORDINATE_QUALITY_REPORT_SQL = """
SELECT * FROM (
  SELECT order_id, 'customer' AS side,
         CASE WHEN cust_lat IS NULL OR cust_lng IS NULL THEN 'missing'
              WHEN cust_lat < -90 OR cust_lat > 90 OR cust_lng < -180 OR cust_lng > 180 THEN 'out_of_range'
              WHEN cust_lat = 0 AND cust_lng = 0 THEN 'null_island' END AS problem,
         cust_lat AS latitude, cust_lng AS longitude FROM order_extract
  UNION ALL
  SELECT order_id, 'seller',
         CASE WHEN seller_lat IS NULL OR seller_lng IS NULL THEN 'missing'
              WHEN seller_lat < -90 OR seller_lat > 90 OR seller_lng < -180 OR seller_lng > 180 THEN 'out_of_range'
              WHEN seller_lat = 0 AND seller_lng = 0 THEN 'null_island' END,
         seller_lat, seller_lng FROM order_extract)
WHERE problem IS NOT NULL"""

CITY_SPELLING_VARIANTS_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, customer_city, seller_city FROM order_extract),
v AS (SELECT rid, customer_city AS spelling FROM r WHERE customer_city IS NOT NULL
      UNION ALL SELECT rid, seller_city FROM r WHERE seller_city IS NOT NULL),
k AS (SELECT rid, spelling, lower(trim(nfc_normalize(spelling))) AS city_key FROM v)
SELECT city_key, count(DISTINCT spelling) AS spellings, count(DISTINCT rid) AS rows
FROM k GROUP BY city_key HAVING count(DISTINCT spelling) >= 2"""

CATEGORY_TRANSLATION_SQL = """
WITH r AS (SELECT * FROM order_extract WHERE product_category_name IS NOT NULL),
n AS (SELECT product_category_name, product_category_name_eng, count(*) AS n FROM r
      WHERE product_category_name_eng IS NOT NULL AND product_category_name_eng <> '' GROUP BY 1, 2),
b AS (SELECT product_category_name, product_category_name_eng,
             count(*) OVER (PARTITION BY product_category_name) AS variants,
             row_number() OVER (PARTITION BY product_category_name ORDER BY n DESC, product_category_name_eng) AS rn
      FROM n)
SELECT c.product_category_name, c.rows, b.product_category_name_eng, coalesce(b.variants, 0) AS variants
FROM (SELECT product_category_name, count(*) AS rows FROM r GROUP BY 1) c
LEFT JOIN (SELECT * FROM b WHERE rn = 1) b ON b.product_category_name = c.product_category_name"""

_D = DUCKDB_PURCHASE_DATE.format(ts="order_purchase_timestamp")

CALENDAR_PARTS_PER_ROW_SQL = f"""
SELECT order_id, order_purchase_timestamp,
       CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS VARCHAR) AS full_date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name, CAST(day(d) AS INTEGER) AS day,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, CAST(weekofyear(d) AS INTEGER) AS week_of_year
FROM (SELECT order_id, order_purchase_timestamp, {_D} AS d FROM order_extract)"""

DENSE_KEY_ASSIGNMENT_SQL = """
SELECT customer_unique_id AS id_value, CAST(row_number() OVER (ORDER BY customer_unique_id) AS INTEGER) AS id_key
FROM (SELECT DISTINCT customer_unique_id FROM order_extract
      WHERE customer_unique_id IS NOT NULL AND customer_unique_id <> '')"""

