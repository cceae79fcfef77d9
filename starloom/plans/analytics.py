"""Approximate aggregates, sampling, identity resolution and learned segments.

* Sketch-based aggregates (distinct counts, frequent items, quantiles)
  merge partial sketches from every map task, so memory per group is fixed
  whatever the group's size.
* ``customer_identity_groups`` finds connected components of the
  customer-id / person-id graph with the alternating large-star / small-star
  algorithm (Kiveris et al., SoCC 2014): O(log^2 n) rounds of joins and
  aggregates whatever the chain length, each round checkpointed.
* Models use Spark MLlib estimators, which train from distributed data.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.geo import haversine_km
from starloom.functions.text import non_blank
from starloom.operators.keys import assign_dense_key
from starloom.operators.lookup import enrich
from starloom.plans.star import Star
from starloom.session import reliable_checkpoint


def _days(star: Star, *cols: str) -> DataFrame:
    # One row per purchase day: bounded by the calendar, safe to broadcast.
    return F.broadcast(star.dim_date.where(F.col("date_key").isNotNull()).select("date_key", *cols))


# --- sketches and samples ---------------------------------------------------


def approx_distinct_customers_by_month(star: Star, log_entries: int = 14) -> DataFrame:
    """Estimated distinct persons per month, from one Theta sketch per month.

    A sketch holds at most 2 ** ``log_entries`` hashes and is exact below that.
    """
    hot = star.hot_keys()
    rows = star.fact_sales.where(F.col("date_key").isNotNull()).select("date_key", "customer_key")
    rows = rows.join(_days(star, "year", "month"), "date_key")
    rows = enrich(rows, star.dim_customer, "customer_key", ["customer_unique_id"], hot["customer_key"])
    persons = F.theta_sketch_estimate(F.theta_sketch_agg("customer_unique_id", log_entries))
    return rows.groupBy("year", "month").agg(persons.cast("long").alias("approx_persons"))


def approx_price_quantiles_by_category(star: Star, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th price percentiles per English category.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank
    error at most n / ``accuracy``) and merges map-side partial summaries.
    """
    hot = star.hot_keys()
    rows = enrich(
        star.fact_sales.select("product_key", "price"),
        star.dim_product,
        "product_key",
        ["product_category_name_eng"],
        hot["product_key"],
    )
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("product_category_name_eng")
        .agg(F.count("price").alias("n_prices"), q.alias("_q"))
        .select(
            "product_category_name_eng",
            "n_prices",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_top_sellers(star: Star, share: float = 0.01, tracked: int = 100_000) -> DataFrame:
    """Sellers holding more than ``share`` of the fact rows, with estimated item counts.

    One frequent-items sketch over all rows tracks at most ``tracked`` sellers.
    Fewer than ``1 / share`` sellers can hold such a share, so it lists them all.
    """
    top = F.expr(f"approx_top_k(seller_key, {math.ceil(1 / share)}, {tracked})")
    found = star.fact_sales.agg(top.alias("top"), F.count(F.lit(1)).alias("n"))
    found = found.select("n", F.explode("top").alias("t")).where(F.col("t.count") > share * F.col("n"))
    found = found.select(F.col("t.item").alias("seller_key"), F.col("t.count").alias("approx_items"))
    return star.dim_seller.join(F.broadcast(found), "seller_key").select("seller_id", "approx_items")


def sampled_revenue_estimate(star: Star, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Total revenue estimated from an independent per-row sample (Bernoulli)."""
    sample = star.fact_measures.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.coalesce(F.sum("item_revenue"), F.lit(0.0)) / fraction).alias("estimated_revenue"),
    )


# --- identity resolution -------------------------------------------------------


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).where(
        F.col("a") != F.col("b")
    ).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("m", "a"))
    return e.join(m, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(e: DataFrame) -> DataFrame:
    le = e.where(F.col("b") <= F.col("a"))
    m = le.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("m", "a"))
    emit = le.join(m, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    selfs = m.select("a", F.col("m").alias("b"))
    return emit.unionByName(selfs)


def connected_components(edges: DataFrame) -> DataFrame:
    """Component label (smallest node) for every node of an undirected graph.

    ``edges`` has columns ``a`` and ``b`` of one type that can be ordered.  Returns ``node``, ``label``.
    Rounds alternate large-star and small-star until the edge set is stable;
    each round's edges are checkpointed, cutting the lineage.
    """
    e = reliable_checkpoint(_undirected(edges))
    signature = None
    while True:
        e = reliable_checkpoint(_undirected(_small_star(_large_star(e))))
        h = F.xxhash64("a", "b")
        sig = tuple(e.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(F.pmod(h, F.lit(1 << 31)))).first())
        if sig == signature:
            break
        signature = sig
    labels = e.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("node"), F.least("a", "m").alias("label")
    )
    return labels


def customer_identity_groups(raw: DataFrame) -> DataFrame:
    """Groups of customer ids linked through shared person ids, transitively."""
    cid, pid = F.col("customer_id"), F.col("customer_unique_id")
    # Customer nodes sort before person nodes, so a group's smallest node is
    # its smallest customer id.
    customers = raw.where(non_blank(cid)).select(F.concat(F.lit("c:"), cid).alias("node")).distinct()
    links = (
        raw.where(non_blank(cid) & non_blank(pid))
        .select(F.concat(F.lit("c:"), cid).alias("a"), F.concat(F.lit("p:"), pid).alias("b"))
        .distinct()
    )
    # The rounds move short numbers in place of texts; they are in the order of the texts.
    nodes = assign_dense_key(customers.unionByName(links.select(F.col("b").alias("node"))).distinct(), "node", "number")
    for side in ("a", "b"):
        links = links.join(nodes.select(F.col("node").alias(side), F.col("number").alias(f"{side}_number")), side).drop(side)
    labels = connected_components(links.toDF("a", "b")).toDF("number", "label")
    labelled = nodes.join(labels, "number", "left").select("node", F.coalesce("label", "number").alias("label"))
    sizes = labelled.groupBy("label").agg(
        F.min("node").alias("first"),
        F.count(F.when(F.col("node").startswith("c:"), 1)).alias("group_size"),
        F.count(F.when(F.col("node").startswith("p:"), 1)).alias("persons"),
    )
    return (
        labelled.where(F.col("node").startswith("c:"))
        .join(sizes, "label")
        .select(
            F.expr("substring(node, 3)").alias("customer_id"),
            F.expr("substring(first, 3)").alias("group_id"),
            "group_size",
            "persons",
        )
    )


# --- learned segments and models ----------------------------------------------


def seller_geo_clusters(dim_seller: DataFrame, k: int = 12, seed: int = 11) -> DataFrame:
    """Regional seller clusters from coordinates (k-means on the unit sphere).

    Coordinates are turned into 3-D unit vectors so distances follow the
    globe.  Sellers with missing, out-of-range or (0, 0) coordinates get a
    NULL cluster.  Fewer places than ``k`` give fewer clusters.
    """
    lat, lng = F.col("seller_lat"), F.col("seller_lng")
    valid = (
        lat.isNotNull() & lng.isNotNull() & (F.abs(lat) <= 90) & (F.abs(lng) <= 180) & ~((lat == 0) & (lng == 0))
    )
    sellers = dim_seller.select("seller_id", "seller_lat", "seller_lng")
    points = sellers.where(valid).select(
        "seller_id",
        "seller_lat",
        "seller_lng",
        (F.cos(F.radians(lat)) * F.cos(F.radians(lng))).alias("x"),
        (F.cos(F.radians(lat)) * F.sin(F.radians(lng))).alias("y"),
        F.sin(F.radians(lat)).alias("z"),
    )
    n = points.count()
    if n == 0:
        return sellers.select(
            "seller_id", "seller_lat", "seller_lng",
            F.lit(None).cast("int").alias("cluster"),
            F.lit(None).cast("double").alias("center_lat"),
            F.lit(None).cast("double").alias("center_lng"),
            F.lit(None).cast("double").alias("distance_km"),
        )
    features = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(points)
    places = [tuple(r) for r in points.select("x", "y", "z").distinct().limit(2).collect()]
    if len(places) < 2:  # clustering needs two different places
        assigned, vectors = features.select("seller_id", F.lit(0).alias("cluster")), places
    else:
        model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
        assigned = model.transform(features).select("seller_id", F.col("cluster").cast("int"))
        vectors = [tuple(c) for c in model.clusterCenters()]
    # k centres : a small local table, broadcast to the sellers.
    centers = [
        (i, math.degrees(math.atan2(c[2], math.hypot(c[0], c[1]))), math.degrees(math.atan2(c[1], c[0])))
        for i, c in enumerate(vectors)
    ]
    spark = dim_seller.sparkSession
    center_df = F.broadcast(spark.createDataFrame(centers, "cluster int, center_lat double, center_lng double"))
    out = sellers.join(assigned, "seller_id", "left").join(center_df, "cluster", "left")
    return out.select(
        "seller_id",
        "seller_lat",
        "seller_lng",
        "cluster",
        "center_lat",
        "center_lng",
        haversine_km(F.col("seller_lat"), F.col("seller_lng"), F.col("center_lat"), F.col("center_lng")).alias(
            "distance_km"
        ),
    )


def rfm_segments(rfm: DataFrame, k: int = 4, seed: int = 5) -> DataFrame:
    """Segments of persons learned by k-means on scaled recency, frequency, value.

    ``rfm`` is :func:`starloom.plans.customers.customer_rfm`.  Frequency and
    value are log-scaled; a missing recency counts as the longest one seen
    and a missing value as 0.  Segments are numbered 1..k by descending mean
    value, so segment 1 holds the most valuable persons.
    """
    rfm = reliable_checkpoint(rfm.select("customer_unique_id", "recency_days", "frequency", "monetary"))  # several passes follow
    worst = rfm.agg(F.max("recency_days")).first()[0] or 0
    feats = rfm.select(
        "customer_unique_id",
        "recency_days",
        "frequency",
        "monetary",
        F.coalesce(F.col("recency_days"), F.lit(worst)).cast("double").alias("r"),
        F.log1p("frequency").alias("f"),
        F.log1p(F.greatest(F.coalesce("monetary", F.lit(0.0)), F.lit(0.0))).alias("m"),
    )
    # Clustering needs two different points; equal persons are one segment.
    if feats.select("r", "f", "m").distinct().limit(2).count() < 2:
        return feats.select("customer_unique_id", "recency_days", "frequency", "monetary", F.lit(1).alias("segment"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    scored = pipeline.fit(feats).transform(feats)
    rank = (
        scored.groupBy("cluster")
        .agg(F.avg("m").alias("_value"))
        .select("cluster", F.row_number().over(Window.orderBy(F.col("_value").desc())).cast("int").alias("segment"))
    )
    return scored.join(F.broadcast(rank), "cluster").select(
        "customer_unique_id", "recency_days", "frequency", "monetary", "segment"
    )


# Orders first purchased on or after this day form the holdout.
HOLDOUT_FROM = "2018-07-01"


def order_features(star: Star) -> DataFrame:
    """One row per order with a review: label and features known before review.

    Features: item count, price, freight and their ratio, payment, distinct
    sellers and products, customer-seller distance, same-state flag, states,
    and the calendar month and weekday of the first purchase day.
    """
    hot = star.hot_keys()
    f = star.fact_sales.where(non_blank("order_id"))
    f = f.join(_days(star, "full_date", "month", "day_of_week"), "date_key", "left")
    f = enrich(f, star.dim_customer, "customer_key", ["customer_state", "cust_lat", "cust_lng"], hot["customer_key"])
    f = enrich(f, star.dim_seller, "seller_key", ["seller_state", "seller_lat", "seller_lng"], hot["seller_key"])
    f = f.withColumn("distance", haversine_km(F.col("cust_lat"), F.col("cust_lng"), F.col("seller_lat"), F.col("seller_lng")))
    orders = f.groupBy("order_id").agg(
        F.max("review_score").alias("score"),
        F.min("full_date").alias("first_date"),
        F.count(F.lit(1)).alias("items"),
        F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"),
        F.max("total_payment_value").alias("payment"),
        # An order has few of them; distinct counts would shuffle each row three times.
        F.size(F.collect_set("seller_key")).alias("sellers"),
        F.size(F.collect_set("product_key")).alias("products"),
        F.avg("distance").alias("distance"),
        F.max(F.col("customer_state") == F.col("seller_state")).cast("double").alias("same_state"),
        F.min("customer_state").alias("customer_state"),
        F.min("seller_state").alias("seller_state"),
        F.min_by("month", "full_date").alias("month"),
        F.min_by("day_of_week", "full_date").alias("day_of_week"),
    )
    return orders.where(F.col("score").isNotNull()).select(
        "order_id",
        "first_date",
        F.when(F.col("score") <= 2, 1).otherwise(0).alias("label"),
        F.log1p(F.greatest(F.coalesce("price", F.lit(0.0)), F.lit(0.0))).alias("log_price"),
        F.log1p(F.greatest(F.coalesce("freight", F.lit(0.0)), F.lit(0.0))).alias("log_freight"),
        F.coalesce(F.col("freight") / F.when(F.col("price") > 0, F.col("price")), F.lit(0.0)).alias("freight_ratio"),
        F.log1p(F.greatest(F.coalesce("payment", F.lit(0.0)), F.lit(0.0))).alias("log_payment"),
        F.col("items").cast("double").alias("items"),
        F.col("sellers").cast("double").alias("sellers"),
        F.col("products").cast("double").alias("products"),
        F.log1p(F.coalesce("distance", F.lit(0.0))).alias("log_distance"),
        F.col("distance").isNull().cast("double").alias("no_distance"),
        F.coalesce("same_state", F.lit(0.0)).alias("same_state"),
        F.coalesce("customer_state", F.lit("?")).alias("customer_state"),
        F.coalesce("seller_state", F.lit("?")).alias("seller_state"),
        F.coalesce(F.col("month").cast("string"), F.lit("?")).alias("month"),
        F.coalesce(F.col("day_of_week").cast("string"), F.lit("?")).alias("day_of_week"),
    )


NUMERIC_FEATURES = [
    "log_price",
    "log_freight",
    "freight_ratio",
    "log_payment",
    "items",
    "sellers",
    "products",
    "log_distance",
    "no_distance",
    "same_state",
]
CATEGORICAL_FEATURES = ["customer_state", "seller_state", "month", "day_of_week"]


def low_review_model(star: Star, model_path: str | None = None) -> DataFrame:
    """Train a low-review classifier on earlier orders; score the holdout.

    Orders whose first purchase day is before ``HOLDOUT_FROM`` train a
    logistic regression over scaled numeric and one-hot categorical
    features; the fitted pipeline is saved to ``model_path`` when given.
    Returns ``order_id``, ``label`` and ``p_low`` for the holdout orders.
    """
    orders = reliable_checkpoint(order_features(star))
    train = orders.where(F.col("first_date") < HOLDOUT_FROM)
    holdout = orders.where(F.col("first_date") >= HOLDOUT_FROM)
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL_FEATURES],
        outputCols=[f"{c}_oh" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
    )
    pipeline = Pipeline(
        stages=[
            *indexers,
            encoder,
            VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="numeric"),
            StandardScaler(inputCol="numeric", outputCol="numeric_scaled", withMean=True, withStd=True),
            VectorAssembler(
                inputCols=["numeric_scaled", *[f"{c}_oh" for c in CATEGORICAL_FEATURES]], outputCol="features"
            ),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
        ]
    )
    model = pipeline.fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(holdout)
    return scored.select(
        "order_id", F.col("label").cast("int").alias("label"), vector_to_array("probability")[1].alias("p_low")
    )
