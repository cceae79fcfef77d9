"""Approximate and learned queries against brute-force versions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from starloom import jobs
from starloom.plans import analytics
from starloom.plans import star as sp
from starloom.schemas import RAW_SCHEMA

from conftest import duck


def _union_find_groups(pairs, customers):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, p in pairs:
        ra, rb = find(("c", c)), find(("p", p))
        if ra != rb:
            parent[ra] = rb
    for c in customers:
        find(("c", c))
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    out = {}
    for members in comps.values():
        cs = sorted(m[1] for m in members if m[0] == "c")
        ps = [m for m in members if m[0] == "p"]
        for c in cs:
            out[c] = (cs[0], len(cs), len(ps))
    return out


def _raw(spark, rows):
    full = []
    for cid, pid in rows:
        r = dict.fromkeys(RAW_SCHEMA.names)
        r.update(customer_id=cid, customer_unique_id=pid, order_id="o", order_purchase_timestamp="2018-01-01")
        full.append(tuple(r[n] for n in RAW_SCHEMA.names))
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_identity_groups_long_chain_and_odd_ids(spark):
    # Made-up ids: a 60-link chain alternating customers and persons, a hub
    # person shared by many customers, blanks, a lone space and case variants.
    rows = []
    for i in range(60):
        rows.append((f"c{i:03d}", f"p{i:03d}"))
        rows.append((f"c{i + 1:03d}", f"p{i:03d}"))
    rows += [(f"h{i}", "hub") for i in range(30)]
    rows += [("solo", None), ("", "p-x"), (None, "p-y"), (" ", "p-space"), ("C000", "p-upper"), ("c000", "p-upper")]
    got = {r["customer_id"]: (r["group_id"], r["group_size"], r["persons"])
           for r in analytics.customer_identity_groups(_raw(spark, rows)).collect()}
    pairs = [(c, p) for c, p in rows if c not in (None, "") and p not in (None, "")]
    customers = [c for c, _ in rows if c not in (None, "")]
    assert got == _union_find_groups(pairs, customers)


def test_identity_groups_on_extract(spark, sf0001):
    raw = jobs._raw(spark, sf0001)
    got = {r["customer_id"]: (r["group_id"], r["group_size"], r["persons"])
           for r in analytics.customer_identity_groups(raw).collect()}
    rows = [(r["customer_id"], r["customer_unique_id"]) for r in raw.select("customer_id", "customer_unique_id").collect()]
    pairs = [(c, p) for c, p in rows if c not in (None, "") and p not in (None, "")]
    customers = [c for c, _ in rows if c not in (None, "")]
    assert got == _union_find_groups(pairs, customers)


STAR_SQL_FACT_PERSONS = sp.STAR_CTES + """
SELECT d.year, d.month, count(DISTINCT c.customer_unique_id) AS n
FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key JOIN dim_customer c ON c.customer_key = f.customer_key
GROUP BY 1, 2"""


def test_approx_distinct_within_bounds(spark, sf001, star_folder):
    got = {(r["year"], r["month"]): r["approx_persons"] for r in jobs.approx_distinct_customers_by_month(spark, sf001).collect()}
    exact = {(int(y), int(m)): int(n) for y, m, n in duck(sf001, star_folder).sql(STAR_SQL_FACT_PERSONS).fetchall()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_price_quantiles_rank_bounds(spark, sf001, star_folder):
    got = {r["product_category_name_eng"]: r for r in jobs.approx_price_quantiles_by_category(spark, sf001).collect()}
    prices = duck(sf001, star_folder).sql(sp.STAR_CTES + """
        SELECT p.product_category_name_eng, list(f.price ORDER BY f.price) FILTER (WHERE f.price IS NOT NULL)
        FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key GROUP BY 1""").fetchall()
    assert len(prices) == len(got)
    for cat, values in prices:
        values = values or []
        r = got[cat]
        assert r["n_prices"] == len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            if not values:
                assert r[col] is None
                continue
            target = math.ceil(q * len(values))
            tol = max(1, math.ceil(0.01 * len(values)))
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(x - target) for x in ranks) <= tol


def test_top_sellers_heavy_hitters(spark, sf001, star_folder):
    got = {r["seller_id"]: r["approx_items"] for r in jobs.approx_top_sellers(spark, sf001).collect()}
    counts = duck(sf001, star_folder).sql(sp.STAR_CTES + """
        SELECT s.seller_id, count(*) FROM fact_sales f JOIN dim_seller s ON s.seller_key = f.seller_key GROUP BY 1""").fetchall()
    n = sum(c for _, c in counts)
    for sid, c in counts:
        if c > 0.01 * n:
            assert sid in got and abs(got[sid] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert sid not in got


def test_sampled_revenue_bounds(spark, sf001, star_folder):
    r = jobs.sampled_revenue_estimate(spark, sf001).first()
    n = duck(sf001, star_folder).sql(sp.STAR_CTES + "SELECT count(*) FROM fact_sales").fetchall()[0][0]
    assert abs(r["sampled_rows"] - 0.01 * n) <= 5 * math.sqrt(0.01 * n)


def _auc(labels, scores):
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    pos = labels == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_low_review_model_holdout_auc(spark, sf001, tmp_path):
    pdf = jobs.low_review_model(spark, sf001, model_path=str(tmp_path / "model")).toPandas()
    assert pdf["p_low"].between(0, 1).all()
    assert set(pdf["label"].unique()) <= {0, 1}
    assert (tmp_path / "model").exists()
    assert _auc(pdf["label"].to_numpy(), pdf["p_low"].to_numpy()) >= 0.58


@pytest.mark.parametrize("name", ["seller_geo_clusters", "rfm_segments"])
def test_clusters_cover_members(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    rows = df.collect()
    key = "seller_id" if name == "seller_geo_clusters" else "customer_unique_id"
    assert len({r[key] for r in rows}) == len(rows)
