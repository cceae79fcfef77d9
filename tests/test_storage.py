"""Landed text and ORC warehouse: round trips, malformed lines, refresh rules."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.operators.latest import latest_per_key
from starloom.operators.quality import EmptyTableError, row_counts
from starloom.plans import refresh
from starloom.plans import star as sp
from starloom.schemas import RAW_NAMES, RAW_SCHEMA, STAR_TABLES
from starloom.session import reliable_checkpoint
from starloom.sources import landing, warehouse

from conftest import rows


def _write(path, text: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(text)


def test_parse_malformed_lines(spark, tmp_path):
    # Made-up landed files: two files, each with its own header line.
    _write(str(tmp_path / "a" / "one.csv"), b'h\nx,,1.5\ny,\\N,bad\n"p,q",2\nshort\nl,m,3,extra\nz,"",\n')
    _write(str(tmp_path / "a" / "b" / "two.csv"), b"HEADER\nw,k,9\r\n  \n")
    got = landing.read_delimited(spark, str(tmp_path), keep_source=True).select(
        "order_id", "order_purchase_timestamp", "customer_unique_id", "price", "source_file"
    )
    got = sorted((tuple(r) for r in got.collect()), key=repr)
    # The third field is a text column here; price (field 9) is missing.
    assert ("x", "", "1.5", None, "a/one.csv") in got
    assert ("y", None, "bad", None, "a/one.csv") in got
    assert ('"p', 'q"', "2", None, "a/one.csv") in got
    assert ("short", None, None, None, "a/one.csv") in got
    assert ("l", "m", "3", None, "a/one.csv") in got
    assert ("z", '""', "", None, "a/one.csv") in got
    assert ("w", "k", "9\r", None, "a/b/two.csv") in got
    assert ("  ", None, None, None, "a/b/two.csv") in got
    assert len(got) == 8


def test_numbers_parse_only_plain_decimals(spark, tmp_path):
    fields = ["o", "t", "u", "c", "p", "n", "e", "s"]
    lines = []
    for value in [" 12.5 ", "-7", "1.5E3", "1,5", "N/A", "", "\\N", "0x10", "NaN", "1d", "+.5"]:
        lines.append(",".join(fields + [value] + [""] * 14))
    _write(str(tmp_path / "f.csv"), ("h\n" + "\n".join(lines) + "\n").encode())
    prices = [r["price"] for r in landing.read_delimited(spark, str(tmp_path)).collect()]
    assert prices == [12.5, -7.0, 1500.0, 1.0, None, None, None, None, None, None, 0.5]


def _odd_raw(spark):
    # Made-up rows with values the landing format must carry exactly or reject.
    base = dict.fromkeys(RAW_NAMES)
    good = [
        {**base, "order_id": "a", "customer_city": " spaced ", "price": 0.1 + 0.2, "cust_lat": -0.0},
        {**base, "order_id": "", "product_category_name": '"quoted"', "review_score": 1e-300},
        {**base, "order_id": "b", "seller_city": "são paulo", "price": 123456789.123456789},
        {**base, "order_id": "#7", "customer_id": "# x"},
        {**base, "order_id": '"', "customer_id": "\t"},
        base,
    ]
    bad = [
        {**base, "order_id": "c", "customer_city": "a,b"},
        {**base, "order_id": "d", "seller_city": "x\ny"},
        {**base, "order_id": "\\N"},
        {**base, "order_id": "e", "price": float("nan")},
    ]
    df = spark.createDataFrame([tuple(r[n] for n in RAW_NAMES) for r in good + bad], RAW_SCHEMA)
    return df.repartition(3), good, bad


def test_land_round_trip_and_rejects(spark, tmp_path):
    df, good, bad = _odd_raw(spark)
    out = str(tmp_path / "landing")
    _write(os.path.join(out, "stale.csv"), b"h\nold,row\n")
    rejected = landing.land_raw(df, out)
    assert not os.path.exists(os.path.join(out, "stale.csv"))
    parts = glob.glob(os.path.join(out, "part-*"))
    assert parts
    for p in parts:
        with open(p, "rb") as fh:
            assert fh.readline().rstrip(b"\n") == landing.HEADER.encode()
    back = landing.read_delimited(spark, out)
    expect = spark.createDataFrame([tuple(r[n] for n in RAW_NAMES) for r in good], RAW_SCHEMA)
    assert rows(back.toPandas()) == rows(expect.toPandas())
    # Bit-exact doubles, not only close ones.
    got = {r["order_id"]: r for r in back.collect()}
    assert got["a"]["price"] == 0.1 + 0.2 and str(got["a"]["cust_lat"]) == "-0.0"
    assert got["b"]["price"] == 123456789.123456789
    assert sorted(r["order_id"] for r in rejected.collect()) == ["\\N", "c", "d", "e"]


def test_refresh_writes_snappy_orc_and_is_repeatable(spark, sf0001, tmp_path):
    land = str(tmp_path / "landing")
    landing.land_raw(jobs._raw(spark, sf0001), land)
    root = str(tmp_path / "wh")
    first = sorted(tuple(r) for r in refresh.refresh_warehouse(spark, land, "t_refresh", root).collect())
    snap = {t: sorted(map(tuple, warehouse.read_table(spark, "t_refresh", t).collect()), key=repr) for t in STAR_TABLES}
    files = glob.glob(os.path.join(root, "t_refresh.db", "fact_sales", "*.orc"))
    assert files and all(".snappy." in f for f in files)
    # A fresh catalog (as in a new session) finds the stored rows again.
    for t in STAR_TABLES:
        spark.sql(f"DROP TABLE t_refresh.{t}")
    warehouse.ensure_warehouse(spark, "t_refresh", root)
    assert warehouse.read_table(spark, "t_refresh", "fact_sales").count() == dict(first)["fact_sales"]
    second = sorted(tuple(r) for r in refresh.refresh_warehouse(spark, land, "t_refresh", root).collect())
    assert first == second
    for t in STAR_TABLES:
        assert sorted(map(tuple, warehouse.read_table(spark, "t_refresh", t).collect()), key=repr) == snap[t]
    expected = {r[0]: r[1] for r in row_counts(sp.build_star(jobs._raw(spark, sf0001)).tables()).collect()}
    assert dict(first) == expected


def test_empty_landing_fails_before_loading(spark, tmp_path):
    land = str(tmp_path / "landing")
    _write(os.path.join(land, "only_header.csv"), (landing.HEADER + "\n").encode())
    root = str(tmp_path / "wh")
    with pytest.raises(EmptyTableError) as err:
        refresh.refresh_warehouse(spark, land, "t_empty", root)
    assert err.value.table == "raw_sales"
    assert not os.path.exists(os.path.join(root, "t_empty.db", "fact_sales"))


def test_reset_discards_and_ensure_keeps(spark, sf0001, tmp_path):
    root = str(tmp_path / "wh")
    refresh.load_star(spark, jobs._raw(spark, sf0001), "t_reset", root)
    warehouse.ensure_warehouse(spark, "t_reset", root)
    assert warehouse.read_table(spark, "t_reset", "dim_seller").count() > 0
    listed = {r["tableName"] for r in warehouse.reset_warehouse(spark, "t_reset", root).collect()}
    assert set(STAR_TABLES) <= listed
    for t in STAR_TABLES:
        assert warehouse.read_table(spark, "t_reset", t).count() == 0


def test_overwrite_binds_by_position(spark, tmp_path):
    root = str(tmp_path / "wh")
    warehouse.ensure_warehouse(spark, "t_pos", root)
    df = spark.createDataFrame([(7, "x", "y", "z")], "a long, b string, c string, d string")
    warehouse.overwrite_table(df, "t_pos", "dim_product")
    r = warehouse.read_table(spark, "t_pos", "dim_product").first()
    assert tuple(r) == (7, "x", "y", "z")
    warehouse.overwrite_table(df.limit(0), "t_pos", "dim_product")
    assert warehouse.read_table(spark, "t_pos", "dim_product").count() == 0


def test_plans_avoid_python_udfs_and_single_partition_windows(spark, sf0001):
    star = sp.build_star(jobs._raw(spark, sf0001))
    for _, df in star.tables():
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        # The only single-partition step is over the size table (one row
        # per range partition), never over the dimension's rows.
        lines = plan.splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                assert "_part" in lines[i + 1]
    # The rank-1 window is limited on the map side, before the shuffle.
    raw = jobs._raw(spark, sf0001)
    rows_ = raw.where(F.col("seller_id").isNotNull()).select("seller_id", "order_purchase_timestamp", "seller_city")
    latest = latest_per_key(rows_, "seller_id", "order_purchase_timestamp", ["seller_city"])
    assert "WindowGroupLimit" in latest._jdf.queryExecution().executedPlan().toString()


def test_checkpoints_free_what_they_shuffled_and_restore_the_setting(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    stored = reliable_checkpoint(counts)
    again = reliable_checkpoint(counts.join(stored, "k"))  # the first frame can still be used
    assert again.count() == stored.count() == counts.count() == 7
    assert spark.conf.get(setting) == before
