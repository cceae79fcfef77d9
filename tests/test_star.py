"""The star builders: oracle comparison, edge cases and invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans import star as sp
from starloom.schemas import RAW_SCHEMA, STAR_SCHEMAS

from conftest import assert_same, duck

ORACLES = {
    "build_dim_date": (jobs.build_dim_date, sp.BUILD_DIM_DATE_SQL),
    "raw_row_count": (jobs.raw_row_count, sp.RAW_ROW_COUNT_SQL),
    "raw_extract_gate": (jobs.raw_extract_gate, sp.RAW_NON_EMPTY_SQL),
}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_star_matches_oracle(spark, sf001, name):
    fn, sql = ORACLES[name]
    assert_same(fn(spark, sf001), duck(sf001), sql)


def _raw_rows(spark, rows):
    """Raw rows from (order_id, ts, customer_id, customer_city, product_id, seller_id, price)."""
    full = []
    for oid, ts, cid, city, pid, sid, price in rows:
        r = {n: None for n in RAW_SCHEMA.names}
        r.update(
            order_id=oid,
            order_purchase_timestamp=ts,
            customer_unique_id="u",
            customer_id=cid,
            customer_city=city,
            customer_state="st",
            product_id=pid,
            product_category_name="cat",
            product_category_name_eng="cat_en",
            seller_id=sid,
            seller_city="sc",
            seller_state="ss",
            price=price,
        )
        full.append(tuple(r[n] for n in RAW_SCHEMA.names))
    return spark.createDataFrame(full, RAW_SCHEMA)


# Hand-made rows covering the load's edge cases (see the comment per row).
EDGE_ROWS = [
    ("o1", "2017-01-01 10:00:00", "c2", "old", "p1", "s1", 10.0),  # ISO week 52 in January
    ("o1", "2017-01-01 10:00:00", "c2", "old", "p1", "s1", 10.0),  # duplicate is kept
    ("o2", "2018-03-04 23:59:59", "c2", "new", "p2", "s1", 20.0),  # latest row wins
    ("o3", "2018-12-31 00:00:00", "c10", "b", "p1", "s2", 30.0),  # c10 sorts before c2
    ("o4", "2018-12-31 00:00:00", "c10", "a", "p1", "s2", None),  # tie goes to 'a'
    ("o5", "", "c2", "blank", "p1", "s1", 50.0),  # kept with NULL date key
    ("o6", None, "c3", "only", "p3", "s1", 60.0),  # in dimensions, not the fact
    (None, "2018-03-05 08:00:00", "c4", "x", "p1", "s1", 70.0),  # sets c4's city only
    ("", "2018-03-04 01:00:00", "c4", "y", "p1", "s1", 80.0),  # blank order id is kept
    ("o7", "2018-03-04 02:00:00", "", "z", "p1", "s1", 90.0),  # dropped: customer
    ("o8", "2018-03-04 03:00:00", "c4", "w", None, "s1", 100.0),  # dropped: product
    ("o9", "junk", "c5", "wrong", "p1", "s1", 110.0),  # all-NULL date row; junk wins
    ("o10", "2018-03-04 04:00:00", "c5", "real", "p1", "", 120.0),  # dropped: seller
]


def test_edge_cases(spark):
    star = sp.build_star(_raw_rows(spark, EDGE_ROWS))
    cust = sorted(tuple(r) for r in star.dim_customer.select("customer_key", "customer_id", "customer_city").collect())
    assert cust == [(1, "c10", "a"), (2, "c2", "new"), (3, "c3", "only"), (4, "c4", "x"), (5, "c5", "wrong")]
    assert sorted(tuple(r) for r in star.dim_product.select("product_key", "product_id").collect()) == [
        (1, "p1"),
        (2, "p2"),
        (3, "p3"),
    ]
    assert sorted(tuple(r) for r in star.dim_seller.select("seller_key", "seller_id").collect()) == [
        (1, "s1"),
        (2, "s2"),
    ]
    dates = sorted((tuple(r) for r in star.dim_date.collect()), key=repr)
    assert dates == sorted(
        [
            (20170101, "2017-01-01", 2017, 1, 1, "January", 1, 1, 52),
            (20180304, "2018-03-04", 2018, 1, 3, "March", 4, 1, 9),
            (20180305, "2018-03-05", 2018, 1, 3, "March", 5, 2, 10),
            (20181231, "2018-12-31", 2018, 4, 12, "December", 31, 2, 1),
            (None,) * 9,
        ],
        key=repr,
    )
    fact = sorted(
        (tuple(r) for r in star.fact_sales.select(
            "date_key", "customer_key", "product_key", "seller_key", "order_id", "price"
        ).collect()),
        key=repr,
    )
    assert fact == sorted(
        [
            (20170101, 2, 1, 1, "o1", 10.0),
            (20170101, 2, 1, 1, "o1", 10.0),
            (20180304, 2, 2, 1, "o2", 20.0),
            (20181231, 1, 1, 2, "o3", 30.0),
            (20181231, 1, 1, 2, "o4", None),
            (None, 2, 1, 1, "o5", 50.0),
            (20180304, 4, 1, 1, "", 80.0),
            (None, 5, 1, 1, "o9", 110.0),
        ],
        key=repr,
    )


def test_schemas_match_declared(spark, sf0001):
    star = sp.build_star(jobs._raw(spark, sf0001))
    for name, df in star.tables():
        assert [(f.name, f.dataType) for f in df.schema.fields] == [
            (f.name, f.dataType) for f in STAR_SCHEMAS[name].fields
        ]


def test_keys_dense_and_stable_under_repartitioning(spark, sf001):
    raw = jobs._raw(spark, sf001)
    a = sp.build_dim_customer(raw)
    b = sp.build_dim_customer(raw.repartition(13).orderBy(F.rand(5)))
    n = a.count()
    keys = a.agg(F.min("customer_key"), F.max("customer_key"), F.countDistinct("customer_key")).first()
    assert tuple(keys) == (1, n, n)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_hot_seller_is_salted_without_changing_rows(spark, sf001):
    raw = jobs._raw(spark, sf001)
    star = sp.build_star(raw)
    plain = sp.build_fact_sales(raw, star.dim_customer, star.dim_product, star.dim_seller, hot={})
    assert sorted(map(tuple, plain.collect()), key=repr) == sorted(map(tuple, star.fact_sales.collect()), key=repr)


def test_gate_raises_on_first_empty_table(spark):
    from starloom.operators.quality import EmptyTableError, check_non_empty

    only_blank_customer = _raw_rows(spark, [EDGE_ROWS[9]])
    star = sp.build_star(only_blank_customer)
    with pytest.raises(EmptyTableError) as err:
        check_non_empty([("raw_sales", only_blank_customer), *star.tables()])
    assert err.value.table == "dim_customer"
