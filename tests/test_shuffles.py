"""What large tables are spared: shuffles of whole rows for small dimensions and for subtotals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.operators.lookup import enrich
from starloom.plans import analytics, demand, reports
from starloom.plans.star import Star, build_star
from starloom.schemas import RAW_NAMES, RAW_SCHEMA, STAR_SCHEMAS


@pytest.fixture
def sizes_unknown(spark):
    """As if Spark took every table for a large one."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_stay_where_they_are_for_a_small_dimension(spark, sizes_unknown):
    rows, dim = spark.range(50).withColumn("v", F.lit(1)), spark.range(40).withColumn("key", F.col("id") + 1)
    for hot in (None, [3]):
        found = enrich(rows, dim, "id", ["key"], hot)
        assert "SortMergeJoin" not in plan(found) and "hashpartitioning" not in plan(found)
        assert found.count() == 40


def test_subtotals_are_made_where_an_order_is(spark):
    """An order's rows are multiplied by the choices only after they were shuffled."""
    star = Star(**{name: spark.createDataFrame([], schema) for name, schema in STAR_SCHEMAS.items()})
    assert "Expand" not in plan(reports.sales_cube(star))


def _made_up_star(spark) -> Star:
    """Two persons' orders of two products; one customer has none."""
    usual = {"order_purchase_timestamp": "2018-01-01", "seller_id": "s", "item_revenue": 2.0}
    made = [
        {"order_id": "o1", "customer_id": "a", "customer_unique_id": "u", "product_id": "p", "product_category_name_eng": "toys"},
        {"order_id": "o1", "customer_id": "a", "customer_unique_id": "u", "product_id": "q"},
        {"order_id": "o2", "customer_id": "b", "customer_unique_id": "v", "product_id": "q", "order_purchase_timestamp": "2018-02-01"},
        {"customer_id": "c", "customer_unique_id": "w", "product_id": "q"},
    ]
    return build_star(spark.createDataFrame([tuple((usual | row).get(n) for n in RAW_NAMES) for row in made], RAW_SCHEMA))


@pytest.fixture
def read_once(spark):
    """Evaluates a report over the made-up star, and checks that no row of the fact was built twice."""

    def run(report) -> list[tuple]:
        star, seen = _made_up_star(spark), spark.sparkContext.accumulator(0)

        def count(_):
            seen.add(1)
            return True

        counted = star.fact_sales.where(F.udf(count, "boolean")("order_id"))
        found = report(Star(**dict(star.tables()) | {"fact_sales": counted})).collect()
        assert seen.value == 3
        return [tuple(row) for row in found]

    return run


def test_forecasts_read_the_fact_once(read_once):
    found = read_once(lambda star: demand.category_demand_forecast(star, "2018-03-01", 2))
    assert {(category, day) for category, day, _ in found} == {(c, d) for c in ("toys", None) for d in ("2018-03-01", "2018-03-02")}


def test_unused_members_read_the_fact_once(read_once):
    assert read_once(reports.unused_dimension_members) == [("customer", "c", 3)]


def test_an_order_is_not_shuffled_for_each_distinct_count(spark):
    star = _made_up_star(spark)
    assert "Expand" not in plan(analytics.order_features(star))
