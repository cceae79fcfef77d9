"""Sales reports over the star.

Every report takes a :class:`starloom.plans.star.Star`.  The fact is first
aggregated by the keys the report needs (a partial aggregate on each map
task, so a very hot customer or seller collapses before any shuffle), and
only then joined to the dimensions.  ``dim_date`` holds one row per calendar
day, so it is broadcast; the entity dimensions grow with the data and are
sent to every task only while they have few rows.

Sums skip NULL and are NULL when every value is NULL.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.geo import haversine_km
from starloom.operators.lookup import enrich
from starloom.plans.star import STAR_CTES, Star
from starloom.schemas import ENTITIES


def _dated(star: Star) -> DataFrame:
    return star.fact_measures.where(F.col("date_key").isNotNull())


def _days(star: Star, *cols: str) -> DataFrame:
    # One row per purchase day: bounded by the calendar, safe to broadcast.
    return F.broadcast(star.dim_date.where(F.col("date_key").isNotNull()).select("date_key", *cols))


def monthly_revenue(star: Star) -> DataFrame:
    """Items, distinct orders, revenue and freight per calendar month."""
    return (
        _dated(star)
        .join(_days(star, "year", "month"), "date_key")
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.countDistinct("order_id").alias("orders"),
            F.sum("item_revenue").alias("revenue"),
            F.sum("freight_value").alias("freight"),
        )
    )


def _per_product(star: Star) -> DataFrame:
    return star.fact_sales.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("item_revenue").alias("revenue"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_n"),
    )


def revenue_by_category(star: Star) -> DataFrame:
    """Items, revenue and average price per English category (exact text)."""
    return (
        _per_product(star)
        .join(star.dim_product.select("product_key", "product_category_name_eng"), "product_key")
        .groupBy("product_category_name_eng")
        .agg(
            F.sum("items").alias("items"),
            F.sum("revenue").alias("revenue"),
            (F.sum("price_sum") / F.sum("price_n")).alias("avg_price"),
        )
    )


def revenue_by_customer_state(star: Star) -> DataFrame:
    """Items, distinct customers and revenue per customer state (exact text)."""
    per_customer = star.fact_sales.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("items"), F.sum("item_revenue").alias("revenue")
    )
    return (
        per_customer.join(star.dim_customer.select("customer_key", "customer_state"), "customer_key")
        .groupBy("customer_state")
        .agg(
            F.sum("items").alias("items"),
            F.count(F.lit(1)).alias("customers"),
            F.sum("revenue").alias("revenue"),
        )
    )


def top_sellers_by_revenue(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the highest revenue, ranked 1..n."""
    per_seller = star.fact_sales.groupBy("seller_key").agg(
        F.sum("item_revenue").alias("revenue"), F.count(F.lit(1)).alias("items")
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("seller_id").asc()]
    top = (
        per_seller.join(star.dim_seller.select("seller_key", "seller_id", "seller_state"), "seller_key")
        .orderBy(*order)
        .limit(n)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "seller_id",
        "seller_state",
        "revenue",
        "items",
    )


def top_products_per_category(star: Star, n: int = 3) -> DataFrame:
    """The ``n`` best-selling products by item count within each category."""
    ranked = _per_product(star).join(
        star.dim_product.select("product_key", "product_id", "product_category_name_eng"), "product_key"
    )
    w = Window.partitionBy("product_category_name_eng").orderBy(F.col("items").desc(), F.col("product_id").asc())
    return (
        ranked.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("product_category_name_eng", "rank", "product_id", "items", "revenue")
    )


def _per_day(star: Star) -> DataFrame:
    return _dated(star).groupBy("date_key").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        F.sum("item_revenue").alias("revenue"),
        F.count("item_revenue").alias("revenue_n"),
    )


def daily_order_counts(star: Star) -> DataFrame:
    """Distinct orders, items and revenue per purchase day."""
    return _per_day(star).join(_days(star, "full_date"), "date_key").select(
        "full_date", "orders", "items", "revenue"
    )


def weekday_sales_profile(star: Star) -> DataFrame:
    """Items, revenue and mean item revenue per weekday (Sunday = 1)."""
    return (
        _per_day(star)
        .join(_days(star, "day_of_week"), "date_key")
        .groupBy("day_of_week")
        .agg(
            F.sum("items").alias("items"),
            F.sum("revenue").alias("revenue"),
            (F.sum("revenue") / F.sum("revenue_n")).alias("avg_item_revenue"),
        )
    )


def quarterly_revenue_growth(star: Star) -> DataFrame:
    """Revenue per quarter, the calendar-previous quarter's revenue and growth."""
    quarters = (
        _per_day(star)
        .join(_days(star, "year", "quarter"), "date_key")
        .groupBy("year", "quarter")
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("_q", F.col("year") * 4 + F.col("quarter") - 1)
    )
    prev = quarters.select((F.col("_q") + 1).alias("_q"), F.col("revenue").alias("prev_revenue"))
    return quarters.join(prev, "_q", "left").select(
        "year",
        "quarter",
        "revenue",
        "prev_revenue",
        F.when(F.col("prev_revenue") != 0, F.col("revenue") / F.col("prev_revenue") - 1).alias("growth"),
    )


def order_level_totals(star: Star) -> DataFrame:
    """One row per order: items, item revenue, payment and review counted once."""
    return (
        star.fact_sales.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum("item_revenue").alias("item_revenue"),
            F.max("total_payment_value").alias("payment"),
            F.max("review_score").alias("review_score"),
            F.countDistinct("customer_key").alias("customers"),
        )
    )


def seller_review_scores(star: Star) -> DataFrame:
    """Mean review per seller counting each (seller, order) once."""
    pairs = (
        star.fact_sales.where(F.col("order_id").isNotNull())
        .groupBy("seller_key", "order_id")
        .agg(F.max("review_score").alias("score"))
    )
    per_seller = pairs.groupBy("seller_key").agg(
        F.count("score").alias("rated_orders"),
        F.avg("score").alias("avg_review"),
        (F.sum(F.when(F.col("score") <= 2, 1).when(F.col("score").isNotNull(), 0)) / F.count("score")).alias(
            "low_share"
        ),
    )
    return per_seller.join(star.dim_seller.select("seller_key", "seller_id"), "seller_key").select(
        "seller_id", "rated_orders", "avg_review", "low_share"
    )


def sales_reporting_view(star: Star) -> DataFrame:
    """Each fact row with its date, customer, product and seller attributes."""
    hot = star.hot_keys()
    df = star.fact_sales.join(_days(star, "full_date", "year", "month"), "date_key", "left")
    df = enrich(df, star.dim_customer, "customer_key", ["customer_id", "customer_unique_id", "customer_state"], hot["customer_key"])
    df = enrich(df, star.dim_product, "product_key", ["product_id", "product_category_name_eng"], hot["product_key"])
    df = enrich(df, star.dim_seller, "seller_key", ["seller_id", "seller_state"], hot["seller_key"])
    return df.select(
        "order_id",
        "full_date",
        "year",
        "month",
        "customer_id",
        "customer_unique_id",
        "customer_state",
        "product_id",
        "product_category_name_eng",
        "seller_id",
        "seller_state",
        "price",
        "freight_value",
        "item_revenue",
        "total_payment_value",
        "review_score",
    )


def sales_cube(star: Star) -> DataFrame:
    """Items, distinct orders and revenue by month, category and state, with every subtotal.

    The ``all_`` columns are true where a row sums over that attribute, which
    tells such a NULL from a missing value.
    """
    date = F.col("date_key")
    month = F.when(date.isNotNull(), F.format_string("%04d-%02d", F.floor(date / 10000), F.floor(date / 100) % 100))
    # Rows of an order's product collapse on the map side before any join.
    lines = star.fact_sales.groupBy(month.alias("month"), "product_key", "customer_key", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("item_revenue").alias("revenue")
    )
    hot = star.hot_keys()
    products = star.dim_product.withColumnRenamed("product_category_name_eng", "category")
    customers = star.dim_customer.withColumnRenamed("customer_state", "state")
    lines = enrich(lines, products, "product_key", ["category"], hot["product_key"])
    lines = enrich(lines, customers, "customer_key", ["state"], hot["customer_key"])
    # All rows of an order are brought together once; from there its eight choices need no further shuffle.
    lines = lines.select("order_id", "month", "category", "state", "n", "revenue").repartition("order_id")
    names = {"month": "all_months", "category": "all_categories", "state": "all_states"}
    choices = [
        F.struct(*(F.lit(c not in kept).alias(flag) for c, flag in names.items()), *((F.col(c) if c in kept else F.lit(None).cast("string")).alias(c) for c in names))
        for size in range(len(names) + 1)
        for kept in combinations(names, size)
    ]
    cells = [*names.values(), *names]
    per_order = lines.select("order_id", "n", "revenue", F.explode(F.array(*choices)).alias("cell")).select("order_id", "n", "revenue", "cell.*")
    per_order = per_order.groupBy(*cells, "order_id").agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue"))
    cube = per_order.groupBy(*cells).agg(
        F.sum("n").alias("items"), F.count("order_id").alias("orders"), F.sum("revenue").alias("revenue")
    )
    return cube.select(
        "all_months", "all_categories", "all_states", "month", "category", "state", "items", "orders", "revenue"
    )


def state_pair_flows(star: Star) -> DataFrame:
    """Items, revenue and mean freight per (customer state, seller state)."""
    pairs = star.fact_sales.groupBy("customer_key", "seller_key").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("item_revenue").alias("revenue"),
        F.sum("freight_value").alias("freight_sum"),
        F.count("freight_value").alias("freight_n"),
    )
    return (
        pairs.join(star.dim_customer.select("customer_key", "customer_state"), "customer_key")
        .join(star.dim_seller.select("seller_key", "seller_state"), "seller_key")
        .groupBy("customer_state", "seller_state")
        .agg(
            F.sum("items").alias("items"),
            F.sum("revenue").alias("revenue"),
            (F.sum("freight_sum") / F.sum("freight_n")).alias("avg_freight"),
        )
    )


def customer_seller_distance(star: Star) -> DataFrame:
    """Great-circle km between the customer and the seller of each fact row."""
    hot = star.hot_keys()
    df = star.fact_sales.select("order_id", "customer_key", "seller_key")
    df = enrich(df, star.dim_customer, "customer_key", ["cust_lat", "cust_lng"], hot["customer_key"])
    df = enrich(df, star.dim_seller, "seller_key", ["seller_lat", "seller_lng"], hot["seller_key"])
    return df.select(
        "order_id",
        "customer_key",
        "seller_key",
        haversine_km(F.col("cust_lat"), F.col("cust_lng"), F.col("seller_lat"), F.col("seller_lng")).alias(
            "distance_km"
        ),
    )


def running_revenue_by_day(star: Star) -> DataFrame:
    """Daily revenue (0.0 when no value) and its running total in date order.

    The running window spans all days in one partition; there is one row per
    calendar day, so its size is bounded by the calendar, not the data.
    """
    days = _per_day(star).join(_days(star, "full_date"), "date_key").select(
        "full_date", F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue")
    )
    w = Window.orderBy("full_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("full_date", "revenue", F.sum("revenue").over(w).alias("cumulative_revenue"))


def seller_active_months(star: Star) -> DataFrame:
    """First and last selling month, active months and items per seller."""
    per_day = star.fact_sales.where(F.col("date_key").isNotNull()).groupBy("seller_key", "date_key").agg(F.count(F.lit(1)).alias("items"))
    months = per_day.join(_days(star, "full_date"), "date_key").withColumn(
        "month", F.substring("full_date", 1, 7)
    )
    per_seller = months.groupBy("seller_key").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.countDistinct("month").alias("active_months"),
        F.sum("items").alias("items"),
    )
    return per_seller.join(star.dim_seller.select("seller_key", "seller_id"), "seller_key").select(
        "seller_id", "first_month", "last_month", "active_months", "items"
    )


def unused_dimension_members(star: Star) -> DataFrame:
    """Members of the entity dimensions whose key no fact row uses."""
    # Members and the keys of fact rows meet in one aggregation, so that the fact is built once for all dimensions.
    keys = [F.struct(F.lit(e.name).alias("dimension"), F.lit(None).cast("string").alias("member_id"), F.col(e.key_col).alias("member_key")) for e in ENTITIES]
    uses = star.fact_sales.select(F.explode(F.array(*keys)).alias("used")).select("used.*", F.lit(True).alias("used"))
    members = [
        star.dimension(e).select(F.lit(e.name).alias("dimension"), F.col(e.id_col).alias("member_id"), F.col(e.key_col).alias("member_key"), F.lit(False).alias("used"))
        for e in ENTITIES
    ]
    found = reduce(DataFrame.unionAll, [*members, uses]).groupBy("dimension", "member_key").agg(
        F.max("member_id").alias("member_id"), F.max("used").alias("used")
    )
    return found.where(~F.col("used")).select("dimension", "member_id", "member_key")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over the star of the extract.

MONTHLY_REVENUE_SQL = STAR_CTES + """
SELECT d.year, d.month, count(*) AS items, count(DISTINCT f.order_id) AS orders,
       sum(f.item_revenue) AS revenue, sum(f.freight_value) AS freight
FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key
GROUP BY d.year, d.month"""

REVENUE_BY_CATEGORY_SQL = STAR_CTES + """
SELECT p.product_category_name_eng, count(*) AS items, sum(f.item_revenue) AS revenue,
       avg(f.price) AS avg_price
FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key
GROUP BY p.product_category_name_eng"""

REVENUE_BY_CUSTOMER_STATE_SQL = STAR_CTES + """
SELECT c.customer_state, count(*) AS items, count(DISTINCT f.customer_key) AS customers,
       sum(f.item_revenue) AS revenue
FROM fact_sales f JOIN dim_customer c ON c.customer_key = f.customer_key
GROUP BY c.customer_state"""

TOP_SELLERS_BY_REVENUE_SQL = STAR_CTES + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, seller_id) AS INTEGER) AS rank,
       seller_id, seller_state, revenue, items
FROM (SELECT s.seller_id, s.seller_state, sum(f.item_revenue) AS revenue, count(*) AS items
      FROM fact_sales f JOIN dim_seller s ON s.seller_key = f.seller_key
      GROUP BY s.seller_id, s.seller_state)
ORDER BY revenue DESC NULLS LAST, seller_id LIMIT 10"""

TOP_PRODUCTS_PER_CATEGORY_SQL = STAR_CTES + """
SELECT product_category_name_eng, rank, product_id, items, revenue FROM (
  SELECT p.product_category_name_eng, p.product_id, count(*) AS items, sum(f.item_revenue) AS revenue,
         CAST(row_number() OVER (PARTITION BY p.product_category_name_eng
                                 ORDER BY count(*) DESC, p.product_id) AS INTEGER) AS rank
  FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key
  GROUP BY p.product_category_name_eng, p.product_id)
WHERE rank <= 3"""

DAILY_ORDER_COUNTS_SQL = STAR_CTES + """
SELECT d.full_date, count(DISTINCT f.order_id) AS orders, count(*) AS items, sum(f.item_revenue) AS revenue
FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key
GROUP BY d.full_date"""

WEEKDAY_SALES_PROFILE_SQL = STAR_CTES + """
SELECT d.day_of_week, count(*) AS items, sum(f.item_revenue) AS revenue, avg(f.item_revenue) AS avg_item_revenue
FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key
GROUP BY d.day_of_week"""

QUARTERLY_REVENUE_GROWTH_SQL = STAR_CTES + """
, q AS (SELECT d.year, d.quarter, sum(f.item_revenue) AS revenue
        FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key GROUP BY d.year, d.quarter)
SELECT a.year, a.quarter, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN a.revenue / b.revenue - 1 END AS growth
FROM q a LEFT JOIN q b ON b.year * 4 + b.quarter = a.year * 4 + a.quarter - 1"""

ORDER_LEVEL_TOTALS_SQL = STAR_CTES + """
SELECT order_id, count(*) AS items, sum(item_revenue) AS item_revenue,
       max(total_payment_value) AS payment, max(review_score) AS review_score,
       count(DISTINCT customer_key) AS customers
FROM fact_sales WHERE order_id IS NOT NULL GROUP BY order_id"""

SELLER_REVIEW_SCORES_SQL = STAR_CTES + """
SELECT s.seller_id, count(score) AS rated_orders, avg(score) AS avg_review,
       CAST(count(CASE WHEN score <= 2 THEN 1 END) AS DOUBLE) / NULLIF(count(score), 0) AS low_share
FROM (SELECT seller_key, order_id, max(review_score) AS score FROM fact_sales
      WHERE order_id IS NOT NULL GROUP BY seller_key, order_id) x
JOIN dim_seller s ON s.seller_key = x.seller_key
GROUP BY s.seller_id"""

SALES_REPORTING_VIEW_SQL = STAR_CTES + """
SELECT f.order_id, d.full_date, d.year, d.month, c.customer_id, c.customer_unique_id, c.customer_state,
       p.product_id, p.product_category_name_eng, s.seller_id, s.seller_state,
       f.price, f.freight_value, f.item_revenue, f.total_payment_value, f.review_score
FROM fact_sales f
LEFT JOIN (SELECT * FROM dim_date WHERE date_key IS NOT NULL) d ON d.date_key = f.date_key
JOIN dim_customer c ON c.customer_key = f.customer_key
JOIN dim_product p ON p.product_key = f.product_key
JOIN dim_seller s ON s.seller_key = f.seller_key"""

STATE_PAIR_FLOWS_SQL = STAR_CTES + """
SELECT c.customer_state, s.seller_state, count(*) AS items, sum(f.item_revenue) AS revenue,
       avg(f.freight_value) AS avg_freight
FROM fact_sales f JOIN dim_customer c ON c.customer_key = f.customer_key
JOIN dim_seller s ON s.seller_key = f.seller_key
GROUP BY c.customer_state, s.seller_state"""

CUSTOMER_SELLER_DISTANCE_SQL = STAR_CTES + """
SELECT f.order_id, f.customer_key, f.seller_key,
       2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0,
         pow(sin((radians(s.seller_lat) - radians(c.cust_lat)) / 2), 2)
         + cos(radians(c.cust_lat)) * cos(radians(s.seller_lat))
           * pow(sin((radians(s.seller_lng) - radians(c.cust_lng)) / 2), 2))))) AS distance_km
FROM fact_sales f JOIN dim_customer c ON c.customer_key = f.customer_key
JOIN dim_seller s ON s.seller_key = f.seller_key"""

RUNNING_REVENUE_BY_DAY_SQL = STAR_CTES + """
SELECT full_date, revenue,
       sum(revenue) OVER (ORDER BY full_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM (SELECT d.full_date, coalesce(sum(f.item_revenue), 0.0) AS revenue
      FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key GROUP BY d.full_date)"""

SELLER_ACTIVE_MONTHS_SQL = STAR_CTES + """
SELECT s.seller_id, min(substr(d.full_date, 1, 7)) AS first_month, max(substr(d.full_date, 1, 7)) AS last_month,
       count(DISTINCT substr(d.full_date, 1, 7)) AS active_months, count(*) AS items
FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key
JOIN dim_seller s ON s.seller_key = f.seller_key
GROUP BY s.seller_id"""

UNUSED_DIMENSION_MEMBERS_SQL = STAR_CTES + """
SELECT 'customer' AS dimension, customer_id AS member_id, customer_key AS member_key FROM dim_customer
WHERE customer_key NOT IN (SELECT customer_key FROM fact_sales)
UNION ALL SELECT 'product', product_id, product_key FROM dim_product
WHERE product_key NOT IN (SELECT product_key FROM fact_sales)
UNION ALL SELECT 'seller', seller_id, seller_key FROM dim_seller
WHERE seller_key NOT IN (SELECT seller_key FROM fact_sales)"""
