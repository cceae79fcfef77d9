"""Products to recommend to each person, learned from what all persons bought.

First, joins list candidates: products that others bought along with the
person's own, and the best-selling ones of the person's categories and of all.
Then factors of persons and products, learned by alternating least squares, rank
them.  No person is compared with all products.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.keys import assign_dense_key
from starloom.operators.lookup import sent_if_few
from starloom.plans.baskets import pairs_in_groups
from starloom.plans.star import Star
from starloom.session import ensure_checkpoint_dir, reliable_checkpoint, staged_columns

#: Candidates from each of a person's products, from each of its categories, and from all products.
CANDIDATES = 20
#: Categories whose lists are sent to all tasks at once (a few KB each); more of them are joined by a shuffle.
FEW_LISTS = 5_000


def purchases(star: Star) -> DataFrame:
    """``person`` (customer_unique_id), ``product_key`` and ``times``: the rows in which a person bought a product."""
    bought = star.fact_sales.groupBy("customer_key", "product_key").agg(F.count(F.lit(1)).alias("times"))
    persons = star.dim_customer.where(F.col("customer_unique_id") != "").select("customer_key", F.col("customer_unique_id").alias("person"))
    return bought.join(persons, "customer_key").groupBy("person", "product_key").agg(F.sum("times").alias("times"))


def _best(rows: DataFrame, by: str, *order) -> DataFrame:
    """The first CANDIDATES rows of each group."""
    return rows.withColumn("_rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("_rank") <= CANDIDATES).drop("_rank")


def candidates(bought: DataFrame, categories: DataFrame) -> tuple[list[int], DataFrame, DataFrame]:
    """Products worth ranking: for everybody, by ``category``, and by ``own`` for those who bought that one.

    No product is on two lists that one purchase leads to.
    """
    sold = bought.groupBy("product_key").agg(F.count(F.lit(1)).alias("persons")).join(categories, "product_key")
    sold = reliable_checkpoint(sold)
    order = [F.desc("persons"), F.asc("product_key")]
    overall = [r["product_key"] for r in sold.orderBy(*order).limit(CANDIDATES).collect()]
    others = ~F.col("product_key").isin(overall)
    by_category = reliable_checkpoint(_best(sold, "category", *order).where(others).select("category", "product_key"))
    pairs = pairs_in_groups(bought.select(F.col("number").alias("order_id"), F.col("product_key").alias("product")))
    pairs = staged_columns(pairs)
    both_ways = pairs.select(F.col("a").alias("own"), F.col("b").alias("product_key"), "orders").unionAll(pairs.select("b", "a", "orders"))
    # A pair counts for more if the other product is seldom bought without it.
    close = F.desc(F.col("orders") / F.sqrt("persons"))
    along = _best(both_ways.join(sold.select("product_key", "persons"), "product_key"), "own", close, "product_key").where(others)
    along = along.join(sold.select(F.col("product_key").alias("own"), "category"), "own")
    along = along.join(sent_if_few(by_category), ["category", "product_key"], "left_anti")
    return overall, by_category, along.select("own", "product_key")


def _ranked(learned: DataFrame, categories: DataFrame, model: ALSModel, count: int) -> DataFrame:
    """``number``, ``product_key``, ``worse`` (the negative score) and ``place`` of each person's best candidates.

    Candidates are scored beside the purchase that leads to them.  Of these only
    as many go on to the person as can still be among the best there once the
    person's ``owned`` products are taken out.
    """
    traits = model.itemFactors.toDF("product_key", "traits")
    overall, by_category, along = candidates(learned, categories)
    listed = F.collect_list(F.struct("product_key", "traits"))
    for_all = traits.where(F.col("product_key").isin(overall)).agg(listed.alias("for_all"))
    for_category = by_category.join(traits, "product_key").groupBy("category").agg(listed.alias("for_category"))
    for_own = along.join(traits, "product_key").groupBy(F.col("own").alias("product_key")).agg(listed.alias("for_own"))
    products = categories.join(for_own, "product_key", "left")
    bought = learned.join(model.userFactors.toDF("number", "taste"), "number").select("number", "owned", "product_key", "taste")
    bought = bought.join(products, "product_key").join(sent_if_few(reliable_checkpoint(for_category), FEW_LISTS), "category", "left")
    lists = F.concat(*(F.coalesce(c, F.array()) for c in ("for_own", "for_category", "for_all")))
    score = lambda c: reduce(Column.__add__, (F.col("taste")[k] * c["traits"][k] for k in range(model.rank)))
    scored = F.sort_array(F.transform(lists, lambda c: F.struct((-score(c)).alias("worse"), c["product_key"].alias("product_key"))))
    found = bought.crossJoin(F.broadcast(for_all)).select("number", "product_key", F.slice(scored, 1, F.col("owned").cast("int") + count).alias("found"))
    found = found.select("number", F.col("product_key").alias("own"), "found.product_key", "found.worse").repartition("number")
    # A purchase stands among the candidates without a score.
    own = F.array(F.struct(F.col("own").alias("product_key"), F.lit(None).cast("float").alias("worse")))
    each = found.select("number", F.explode(F.concat(F.arrays_zip("product_key", "worse"), own)).alias("c")).select("number", "c.*")
    new = each.groupBy("number", "product_key").agg(F.min("worse").alias("worse"), F.count_if(F.col("worse").isNull()).alias("bought"))
    place = F.row_number().over(Window.partitionBy("number").orderBy("worse", "product_key"))
    return new.where(F.col("bought") == 0).withColumn("place", place).where(F.col("place") <= count)


def recommend_products(star: Star, count: int = 10, rank: int = 16, seed: int = 1) -> DataFrame:
    """``customer_unique_id``, ``place`` (1 is best), ``product_id`` and ``score`` of up to ``count`` products per person.

    Persons without an id get none, and no one is recommended what they bought.
    """
    ensure_checkpoint_dir(star.fact_sales.sparkSession)  # the factors' lineage is cut there
    bought = staged_columns(purchases(star))
    if bought.isEmpty():
        return bought.select(F.col("person").alias("customer_unique_id"), F.lit(1).alias("place"), F.lit("").alias("product_id"), F.lit(0.0).alias("score"))
    persons = bought.groupBy("person").agg(F.count(F.lit(1)).alias("owned"))
    numbers = assign_dense_key(persons, "person", "number")
    # The square root keeps a corporate buyer's bulk orders from drowning all else.
    learned = staged_columns(bought.join(numbers, "person").select("number", "owned", "product_key", F.sqrt("times").alias("strength")))
    model = ALS(
        rank=rank, maxIter=10, regParam=0.05, alpha=20.0, implicitPrefs=True, seed=seed, checkpointInterval=2,
        userCol="number", itemCol="product_key", ratingCol="strength", coldStartStrategy="drop",
    ).fit(learned)
    categories = star.dim_product.select("product_key", F.coalesce("product_category_name_eng", F.lit("")).alias("category"))
    top = _ranked(learned, categories, model, count).join(numbers.select("number", "person"), "number")
    return top.join(sent_if_few(star.dim_product.select("product_key", "product_id")), "product_key").select(
        F.col("person").alias("customer_unique_id"), "place", "product_id", (-F.col("worse")).cast("double").alias("score")
    )
