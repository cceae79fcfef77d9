"""Where sellers were: their places over time, and sales by the place at the time of sale."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import purchase_moment
from starloom.functions.text import non_blank
from starloom.operators.periods import as_of, periods
from starloom.plans.star import DUCKDB_PURCHASE_DATE, TS, fact_eligible

PLACE = ["seller_city", "seller_state"]


def build_dim_seller_history(raw: DataFrame) -> DataFrame:
    """One row per period that a seller stayed at one place, from the rows that name a real moment."""
    rows = raw.where(non_blank("seller_id")).select("seller_id", *PLACE, purchase_moment(TS).alias("moment"))
    return periods(rows, "seller_id", "moment", PLACE)


def sales_by_seller_place_at_sale(raw: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Sales by the place that each seller had at the time, and how many items lie elsewhere by today's dimension.

    Fact rows without a moment form one more row, with ``dated`` false.
    """
    sales = fact_eligible(raw).select("seller_id", purchase_moment(TS).alias("moment"), "item_revenue")
    # Summed up by moment first, so that a busy seller's rows shrink before they move.
    sums = [F.sum("items").alias("items"), F.sum("revenue").alias("revenue")]
    sales = sales.groupBy("seller_id", "moment").agg(F.count(F.lit(1)).alias("items"), F.sum("item_revenue").alias("revenue"))
    placed = as_of(sales.where(F.col("moment").isNotNull()), build_dim_seller_history(raw), "seller_id", "moment", PLACE)
    placed = placed.groupBy("seller_id", *PLACE).agg(*sums)
    now = dim_seller.select("seller_id", *(F.col(c).alias(f"now_{c}") for c in PLACE))
    moved = ~reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"now_{c}")) for c in PLACE])
    elsewhere = F.sum(F.when(moved, F.col("items")).otherwise(0)).alias("items_elsewhere_now")
    dated = placed.join(now, "seller_id").groupBy(*PLACE).agg(F.count(F.lit(1)).alias("sellers"), elsewhere, *sums)
    undated = sales.where(F.col("moment").isNull()).groupBy("seller_id").agg(*sums)
    undated = undated.agg(F.count(F.lit(1)).alias("sellers"), *sums).where(F.col("sellers") > 0)
    undated = undated.select("*", *(F.lit(None).cast("string").alias(c) for c in PLACE), F.lit(None).cast("long").alias("items_elsewhere_now"))
    columns = [*PLACE, "items", "sellers", "revenue", "items_elsewhere_now"]
    return dated.select(F.lit(True).alias("dated"), *columns).unionByName(undated.select(F.lit(False).alias("dated"), *columns))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB).

_MOMENT = DUCKDB_PURCHASE_DATE.format(ts=TS).replace("CAST(try_cast(order_purchase_timestamp AS TIMESTAMP) AS DATE)", f"try_cast({TS} AS TIMESTAMP)")

_STATES = f"""states AS (
  SELECT seller_id, moment, seller_city, seller_state,
         lag((seller_city, seller_state)) OVER w AS before, row_number() OVER w AS place_no
  FROM (SELECT seller_id, {_MOMENT} AS moment, seller_city, seller_state,
               row_number() OVER (PARTITION BY seller_id, {_MOMENT} ORDER BY seller_city NULLS LAST, seller_state NULLS LAST) AS rn
        FROM order_extract WHERE seller_id <> '')
  WHERE rn = 1 AND moment IS NOT NULL
  WINDOW w AS (PARTITION BY seller_id ORDER BY moment))"""

SELLER_HISTORY_SQL = f"""WITH {_STATES}
SELECT seller_id, CAST(row_number() OVER w AS INTEGER) AS version, seller_city, seller_state,
       moment AS valid_from, lead(moment) OVER w AS valid_to
FROM states
WHERE place_no = 1 OR (seller_city, seller_state) IS DISTINCT FROM before
WINDOW w AS (PARTITION BY seller_id ORDER BY moment)"""

# A seller's place at a sale is its place at that moment, since the sale itself states one.
SALES_BY_PLACE_SQL = f"""WITH {_STATES}, sales AS (
  SELECT seller_id, item_revenue, {_MOMENT} AS moment FROM order_extract
  WHERE order_id IS NOT NULL AND {TS} IS NOT NULL AND customer_id <> '' AND product_id <> '' AND seller_id <> '')
SELECT moment IS NOT NULL AS dated, s.seller_city, s.seller_state, count(*) AS items,
       count(DISTINCT seller_id) AS sellers, sum(item_revenue) AS revenue,
       CASE WHEN moment IS NOT NULL THEN CAST(count(*) FILTER (
         (s.seller_city, s.seller_state) IS DISTINCT FROM (d.seller_city, d.seller_state)) AS BIGINT) END AS items_elsewhere_now
FROM sales LEFT JOIN states s USING (seller_id, moment) JOIN dim_seller d USING (seller_id)
GROUP BY moment IS NOT NULL, s.seller_city, s.seller_state"""
