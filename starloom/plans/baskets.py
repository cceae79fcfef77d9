"""Products bought together: exact counts of the orders that hold both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import non_blank
from starloom.plans.star import fact_eligible
from starloom.session import staged_columns

#: Orders with more products than this don't list their pairs.
CROWDED = 200
#: Tasks that share the pairs of two crowded orders.
SPLITS = 64


def _pairs_of_two(busy: DataFrame) -> DataFrame:
    """Product pairs that at least two crowded orders hold, each once."""
    first, second = (busy.select(F.col("order_id").alias(o), "product") for o in ("order_1", "order_2"))
    shared = first.join(second, "product").where(F.col("order_1") < F.col("order_2"))
    # Any two products that two orders share are a result, so the pairs are no more than asked for.
    split = F.pmod(F.xxhash64("product"), F.lit(SPLITS))
    left = shared.select("order_1", "order_2", F.col("product").alias("a"), split.alias("_split"))
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPLITS - 1).cast("long")))
    right = shared.select("order_1", "order_2", F.col("product").alias("b"), copies.alias("_split"))
    both = left.join(right, ["order_1", "order_2", "_split"]).where(F.col("a") < F.col("b"))
    return both.select("a", "b").distinct()


def pairs_in_groups(items: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``a``, ``b`` and ``orders`` for product pairs that at least two orders share.

    ``items`` has ``order_id`` and ``product``; repeats count once.  A product in
    one order only can't be in such a pair and goes first.  Orders of up to
    ``crowded`` products list their pairs.  Larger ones would list the square of
    their size, nearly all for nothing: they are only asked for pairs that are
    known from elsewhere, or that two of them share.
    """
    held = items.distinct()
    common = held.groupBy("product").count().where(F.col("count") > 1).select("product")
    held = staged_columns(held.join(common, "product", "left_semi"))
    large = held.groupBy("order_id").count().where(F.col("count") > crowded).select("order_id")
    busy = staged_columns(held.join(large, "order_id", "left_semi"))
    baskets = held.join(large, "order_id", "left_anti").groupBy("order_id").agg(F.sort_array(F.collect_list("product")).alias("p"))
    later = lambda k: F.slice("p", k + 2, F.greatest(F.size("p") - k - 1, F.lit(0)))
    listed = F.flatten(F.transform("p", lambda a, k: F.transform(later(k), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    counts = baskets.where(F.size("p") > 1).select(F.explode(listed).alias("pair")).groupBy("pair.a", "pair.b").agg(F.count(F.lit(1)).alias("orders"))
    if busy.isEmpty():
        return counts.where(F.col("orders") > 1)
    counts = staged_columns(counts)
    known = counts.select("a", "b").union(_pairs_of_two(busy)).distinct()
    holds_a = known.join(busy.select(F.col("product").alias("a"), "order_id"), "a")
    holds_both = holds_a.join(busy.select(F.col("product").alias("b"), "order_id"), ["b", "order_id"], "left_semi")
    more = holds_both.groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders"))
    total = counts.unionByName(more).groupBy("a", "b").agg(F.sum("orders").alias("orders"))
    return total.where(F.col("orders") > 1)


def product_pairs_in_orders(raw: DataFrame) -> DataFrame:
    """Pairs of different products that at least two orders of the sales fact hold together."""
    # Eligible rows are the fact's, and name the products without a lookup.
    items = fact_eligible(raw).where(non_blank("order_id")).select("order_id", F.col("product_id").alias("product"))
    return pairs_in_groups(items).toDF("product_a", "product_b", "orders")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over the star.

PRODUCT_PAIRS_SQL = """WITH held AS (
  SELECT DISTINCT order_id, product_id FROM fact_sales JOIN dim_product USING (product_key) WHERE order_id <> '')
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL HAVING count(*) > 1"""
