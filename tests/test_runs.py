"""Runs that store tables keep apart from each other, and edge rows of single jobs."""

from __future__ import annotations

import glob
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from starloom import jobs
from starloom.functions.dates import purchase_date
from starloom.plans import analytics, guarded, refresh, reports
from starloom.plans.star import build_dim_customer, build_star
from starloom.schemas import CUSTOMER, RAW_NAMES, RAW_SCHEMA, STAR_SCHEMAS
from starloom.session import ensure_checkpoint_dir
from starloom.sources import landing, warehouse
from starloom.sources.extract import read_extract_with_delta

from conftest import rows


def _raw(spark, changes):
    """Made-up raw rows: the given fields, and plain values where they matter."""
    base = dict.fromkeys(RAW_NAMES) | {
        "order_id": "o", "order_purchase_timestamp": "2018-01-02 03:04:05", "customer_id": "c",
        "customer_unique_id": "u", "product_id": "p", "seller_id": "s", "price": 2.0, "item_revenue": 3.0,
    }
    return spark.createDataFrame([tuple((base | c)[n] for n in RAW_NAMES) for c in changes], RAW_SCHEMA)


def test_upserts_at_once_equal_a_load_of_everything(spark, sf0001):
    upserts = [jobs.upsert_dim_customer, jobs.upsert_dim_product, jobs.upsert_dim_seller]
    with ThreadPoolExecutor(3) as pool:
        got = list(pool.map(lambda f: f(spark, sf0001), upserts))
    star = build_star(read_extract_with_delta(spark, sf0001))
    for found, expected in zip(got, (star.dim_customer, star.dim_product, star.dim_seller), strict=True):
        assert rows(found.toPandas()) == rows(expected.select(found.columns).toPandas())


def test_a_merge_needs_only_the_times_of_old_rows(spark):
    """Latest rows win whichever side they are on, also with equal and missing times."""
    day = lambda n: {"order_purchase_timestamp": n and f"2018-01-0{n}"}
    seen = lambda name, city, n: {"customer_id": name, "customer_city": city} | day(n)
    old = _raw(spark, [seen("a", "x", 1), seen("a", "y", 3), seen("b", "x", 2), seen("c", "z", 2), seen("d", "k", None), seen("e", "o", 1)])
    batch = _raw(spark, [seen("a", "z", 2), seen("b", "y", 3), seen("c", "m", 2), seen("d", "j", None), seen("f", None, 1), seen("", "n", 1)])
    got = refresh.merge_dimension(build_dim_customer(old), old.select("customer_id", "order_purchase_timestamp"), batch, CUSTOMER)
    found = {r["customer_id"]: (r["customer_key"], r["customer_city"]) for r in got.collect()}
    assert found == {"a": (1, "y"), "b": (2, "y"), "c": (3, "m"), "d": (4, "j"), "e": (5, "o"), "f": (6, None)}
    assert rows(got.toPandas()) == rows(build_dim_customer(old.unionByName(batch)).toPandas())


def test_a_merge_keeps_the_old_keys_for_the_fact(spark):
    """A fact gets its new keys from them, without a look at any id."""
    old = _raw(spark, [{"customer_id": "b"}, {"customer_id": "d"}])
    batch = _raw(spark, [{"customer_id": "a"}, {"customer_id": "d"}, {"customer_id": "d", "customer_city": "x"}])
    got = refresh._merged(build_dim_customer(old), old, batch, CUSTOMER).collect()
    assert {r["customer_id"]: (r["_old"], r["customer_key"]) for r in got} == {"a": (None, 1), "b": (1, 2), "d": (2, 3)}


def test_refreshes_read_stored_rows_where_they_are(spark, tmp_path):
    """Rows that are stored by column already aren't written once more."""
    raw = _raw(spark, [{}])
    copies = lambda: glob.glob(f"{ensure_checkpoint_dir(spark).removeprefix('file:')}/staged-*")
    before = copies()
    guarded.refresh(spark, raw, str(tmp_path / "guarded"))
    refresh.load_star(spark, raw, "stored_rows", str(tmp_path / "stored"))
    assert copies() == before


def test_every_heavy_seller_is_listed(spark):
    raw = _raw(spark, [{"seller_id": f"s{k}"} for k in range(20)])
    got = analytics.approx_top_sellers(build_star(raw)).collect()
    assert {(r["seller_id"], r["approx_items"]) for r in got} == {(f"s{k}", 1) for k in range(20)}


def test_one_person_is_a_segment(spark):
    one = spark.createDataFrame([("u", 3, 1, 2.0)], "customer_unique_id string, recency_days int, frequency long, monetary double")
    assert [r["segment"] for r in analytics.rfm_segments(one).collect()] == [1]


def test_a_date_before_a_line_break_is_no_date(spark):
    df = spark.createDataFrame([("2018-01-02",), ("2018-01-02\n",)], "t string")
    assert [str(r[0]) for r in df.select(purchase_date("t")).collect()] == ["2018-01-02", "None"]


def test_text_with_a_nul_survives_landing(spark, tmp_path):
    raw = _raw(spark, [{"customer_city": "a\0b"}, {"customer_city": '"q" x'}, {"customer_city": ""}, {"customer_city": "a,b"}])
    rejected = landing.land_raw(raw, str(tmp_path / "landed"))
    got = landing.read_delimited(spark, str(tmp_path / "landed"))
    assert sorted(r["customer_city"] for r in got.collect()) == ["", '"q" x', "a\0b"]
    assert [r["customer_city"] for r in rejected.collect()] == ["a,b"]


def test_a_new_root_is_used(spark, tmp_path):
    one = spark.createDataFrame([], STAR_SCHEMAS["dim_seller"])
    for root in ("a", "b"):
        warehouse.ensure_warehouse(spark, "moved_star", str(tmp_path / root))
        warehouse.overwrite_table(one, "moved_star", "dim_seller")
        location = spark.sql("DESCRIBE TABLE EXTENDED moved_star.dim_seller").where(F.col("col_name") == "Location")
        assert f"/{root}/" in location.first()["data_type"]


def test_a_cube_tells_subtotals_from_missing_values(spark):
    raw = _raw(spark, [
        {"product_category_name_eng": "toys", "customer_state": "SP"},
        {"product_category_name_eng": "toys", "customer_state": "SP"},
        {"order_id": "o2", "customer_id": "c2", "product_id": "p2", "order_purchase_timestamp": "pending", "item_revenue": None},
    ])
    got = [tuple(r) for r in reports.sales_cube(build_star(raw)).collect()]
    assert len(got) == len(set(got)) == 15
    assert (True, True, True, None, None, None, 3, 2, 6.0) in got
    assert (False, False, False, "2018-01", "toys", "SP", 2, 1, 6.0) in got
    assert (False, False, False, None, None, None, 1, 1, None) in got
    assert (True, False, True, None, None, None, 1, 1, None) in got


def test_items_sent_again(spark):
    earlier = _raw(spark, [{}, {}, {"order_id": "only"}, {"order_id": ""}, {"order_id": "x", "customer_id": ""}])
    batch = _raw(spark, [{"item_revenue": None}, {"order_id": ""}, {"order_id": "x"}, {"order_id": "new"}])
    assert [tuple(r) for r in refresh.resent_items(earlier, batch).collect()] == [("o", "p", "s", 2, 1, 6.0, None)]


def test_reset_empties_the_star_for_good(spark, tmp_path):
    root = str(tmp_path)
    refresh.load_star(spark, _raw(spark, [{}, {}]), "emptied_star", root)
    spark.sql("DROP TABLE emptied_star.dim_seller")  # its files stay
    first = {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in refresh.reset_star(spark, "emptied_star", root).collect()}
    assert first == {"fact_sales": (2, 0)} | dict.fromkeys(("dim_date", "dim_customer", "dim_product", "dim_seller"), (1, 0))
    assert {r["rows_before"] for r in refresh.reset_star(spark, "emptied_star", root).collect()} == {0}


def test_months_before_the_year_1000_keep_their_digits(spark):
    raw = _raw(spark, [{"order_purchase_timestamp": "0999-01-02"}])
    assert {r["month"] for r in reports.sales_cube(build_star(raw)).collect()} == {None, "0999-01"}
