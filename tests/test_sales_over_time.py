"""Guarded refreshes, periods, product pairs, persons by period, forecasts and misspelt names on made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starloom.operators.periods import as_of, periods
from starloom.operators.quality import EmptyTableError
from starloom.plans import baskets, demand, guarded, places, recommend, spelling
from starloom.plans.star import Star, build_star
from starloom.schemas import RAW_SCHEMA, STAR_TABLES


def raw_rows(spark, rows: list[dict]):
    """Raw rows with invented values for the columns that a row doesn't give."""
    usual = {"order_id": "o", "order_purchase_timestamp": "2018-01-01", "customer_id": "c", "customer_unique_id": "u", "product_id": "p", "seller_id": "s"}
    full = [usual | r for r in rows]
    return spark.createDataFrame([tuple(r.get(n) for n in RAW_SCHEMA.names) for r in full], RAW_SCHEMA)


def contents(star: Star) -> list[list]:
    return [sorted(t.collect(), key=repr) for _, t in star.tables()]


def test_a_failed_refresh_keeps_all_five_tables(spark, tmp_path):
    folder = str(tmp_path / "star")
    assert guarded.current_star(spark, folder) is None
    good = raw_rows(spark, [{"customer_id": c, "order_purchase_timestamp": t} for c in "ab" for t in ("2018-01-01", "2018-01-02", "junk")])
    guarded.refresh(spark, good, folder)
    before, log = contents(guarded.current_star(spark, folder)), guarded.refresh_log(spark, folder).collect()
    bad = {
        "raw_sales": good.limit(0),
        "dim_date": good.withColumn("order_purchase_timestamp", F.lit("")),
        "dim_seller": good.withColumn("seller_id", F.lit("")),
        "fact_sales": good.withColumn("order_id", F.lit(None).cast("string")),
    }
    for table, raw in bad.items():
        with pytest.raises(EmptyTableError) as error:
            guarded.refresh(spark, raw, folder)
        assert error.value.table == table
    # A load that breaks off after some of its tables were written.
    breaks = good.withColumn("price", F.when(F.lit(True), F.raise_error(F.lit("lost"))).cast("double"))
    with pytest.raises(Exception, match="lost"):
        guarded.refresh(spark, breaks, folder)
    assert contents(guarded.current_star(spark, folder)) == before
    assert guarded.refresh_log(spark, folder).collect() == log
    guarded.refresh(spark, good.where("customer_id = 'a'"), folder)
    assert guarded.current_star(spark, folder).dim_customer.count() == 1


def test_refreshing_again_adds_to_the_log(spark, tmp_path):
    folder, raw = str(tmp_path / "star"), raw_rows(spark, [{}, {}, {"product_id": "q"}])
    logs = []
    for _ in range(3):
        guarded.refresh(spark, raw, folder)
        logs.append(sorted(guarded.refresh_log(spark, folder).collect()))
    assert logs[1][:5] == logs[0] and logs[2][:10] == logs[1] and len(logs[2]) == 15
    assert [[r["row_count"] for r in logs[2] if r["table_name"] == t] for t in STAR_TABLES] == [[1] * 3, [1] * 3, [2] * 3, [1] * 3, [3] * 3]
    times = sorted({r["refreshed_at"] for r in logs[2]})
    assert len(times) == 3 and [r["refreshed_at"] for r in logs[2]] == sorted(times * 5)
    guarded.refresh(spark, raw.limit(0), folder, allow_empty=True)
    assert guarded.refresh_log(spark, folder).where("refresh_no = 4 and row_count = 0").count() == 5


def test_late_additions_count_every_copy(spark):
    old = raw_rows(spark, [{"order_purchase_timestamp": d, "order_id": d} for d in ("2018-01-05", "2018-01-10 08:00:00", "junk")])
    days = ["2018-01-05", "2018-01-05", "2018-01-07 10:00:00", "2018-01-10", "2018-02-01", "", None]
    batch = raw_rows(spark, [{"order_purchase_timestamp": d, "order_id": "n", "customer_id": "a", "price": 1.0} for d in days])
    before, after = build_star(old), build_star(old.unionByName(batch))
    late = guarded.late_additions(batch, before, after)
    assert late.columns == after.fact_sales.columns
    assert sorted(r["date_key"] for r in late.collect()) == [20180105, 20180105, 20180107]
    assert {r["customer_key"] for r in late.collect()} == {1}  # 'a' comes before 'c' in the new numbering
    nothing = build_star(old.where("order_id = 'junk'"))
    assert guarded.late_additions(batch, nothing, after).count() == 0


def states_in_time(rows: list[tuple]) -> dict[str, list[tuple]]:
    """Each key's moments with the smallest state there, None last."""
    found: dict[str, dict] = {}
    order = lambda s: tuple((x is None, x or "") for x in s)
    for key, moment, *state in rows:
        if key is not None and moment is not None:
            mine = found.setdefault(key, {})
            mine[moment] = min(mine.get(moment, state), state, key=order)
    return {k: sorted(v.items()) for k, v in found.items()}


@pytest.fixture(scope="module")
def moves():
    """Moves of invented sellers; one has a third of all rows, and places return."""
    draw, start = random.Random(1), datetime(2017, 11, 20)
    places = [("a", "x"), ("a", None), ("b", "x"), (None, None)]
    keys = ["hot", "hot", "s1", "s2", "s3", None]
    return [(draw.choice(keys), start + timedelta(hours=draw.choice([1, 9, 200]) * draw.randrange(60)), *draw.choice(places)) for _ in range(500)] + [("s1", None, "a", "x")]


def test_periods_and_the_one_that_held(spark, moves):
    rows = spark.createDataFrame(moves, "k string, t timestamp_ntz, city string, state string")
    found = periods(rows, "k", "t", ["city", "state"])
    expected = []
    for key, states in states_in_time(moves).items():
        starts = [(t, s) for (t, s), (_, before) in zip(states, [(None, None), *states[:-1]], strict=True) if s != before]
        ends = [t for t, _ in starts[1:]] + [None]
        expected += [(key, n, *s, t, end) for n, ((t, s), end) in enumerate(zip(starts, ends, strict=True), 1)]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    # Every moment from a key's first one on meets exactly one version.
    asked = [(k, datetime(2017, 11, 1) + timedelta(hours=13 * h), h) for k in ("hot", "s1", "other") for h in range(1100)]
    met = as_of(spark.createDataFrame(asked, "k string, t timestamp_ntz, city int").withColumnRenamed("city", "n"), found, "k", "t", ["city", "state"])
    held = []
    for key, moment, n in asked:
        before = [s for t, s in states_in_time(moves).get(key, []) if t <= moment]
        held += [(key, moment, n, *before[-1])] if before else []
    assert sorted(map(tuple, met.collect()), key=repr) == sorted(held, key=repr)


def test_sales_without_a_moment_have_a_row_of_their_own(spark):
    raw = raw_rows(spark, [
        {"seller_city": "a", "seller_state": "x", "item_revenue": 1.0},
        {"order_purchase_timestamp": "2018-02-01 10:00:00", "seller_city": "b", "item_revenue": None},
        {"order_purchase_timestamp": "2018-02-01 10:00:00", "order_id": None, "seller_city": "b"},
        {"order_purchase_timestamp": "junk", "seller_city": "c", "item_revenue": 4.0},
        {"order_purchase_timestamp": None, "item_revenue": 9.0},
    ])
    got = places.sales_by_seller_place_at_sale(raw, build_star(raw).dim_seller).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([
        (True, "a", "x", 1, 1, 1.0, 1),
        (True, "b", None, 1, 1, None, 1),  # 'junk' is the latest text, so the dimension says 'c'
        (False, None, None, 1, 1, 4.0, None),
    ], key=repr)


def test_product_pairs_with_an_order_of_a_third_of_all_rows(spark):
    draw = random.Random(6)
    product = lambda: f"p{draw.randrange(400)}"
    held = {f"o{k}": {product() for _ in range(draw.choice([1, 2, 5, 9]))} for k in range(300)}
    held |= {"huge": {f"p{k}" for k in range(0, 400)} | {f"only{k}" for k in range(400)}, "large": {f"p{k}" for k in range(0, 400, 9)}, "next": {f"p{k}" for k in range(0, 400, 6)}}
    rows = [(o, p, 1) for o, some in held.items() for p in some] * 2
    items = spark.createDataFrame(rows, "order_id string, product string, n int").drop("n").repartition(5)
    counts = Counter(pair for some in held.values() for pair in combinations(sorted(some), 2))
    expected = sorted((*pair, n) for pair, n in counts.items() if n > 1)
    for crowded in (20, 1000):
        assert sorted(map(tuple, baskets.pairs_in_groups(items, crowded).collect())) == expected
    assert baskets.pairs_in_groups(items.limit(0)).count() == 0


def test_forecast_learns_weekdays_and_growth_from_the_past_alone(spark):
    start, draw = datetime(2018, 1, 1), random.Random(3)
    usual = lambda k: (12 if (start + timedelta(days=k)).weekday() == 5 else 4) * (1 + k / 300)
    sold = [(k, p) for k in range(200) for p, share in (("p", 1.0), ("q", 0.25)) for _ in range(round(share * usual(k) + draw.uniform(-1, 1)))]
    rows = [{"order_purchase_timestamp": str((start + timedelta(days=k)).date()), "product_id": p, "product_category_name_eng": {"p": "big"}.get(p)} for k, p in sold]
    later = [{"order_purchase_timestamp": "2018-07-20", "product_id": "new", "product_category_name_eng": "new"}] * 50
    first = str((start + timedelta(days=200)).date())
    got = demand.category_demand_forecast(build_star(raw_rows(spark, rows + later)), first, 28).toPandas()
    assert sorted(got["category"].map(str).unique()) == ["None", "big"] and len(got) == 56
    big = got[got["category"] == "big"].sort_values("full_date")["expected_items"].to_numpy()
    actual = [usual(200 + k) for k in range(28)]
    assert abs(big.sum() / sum(actual) - 1) < 0.15
    assert sum(abs(a - b) for a, b in zip(big, actual, strict=True)) < 0.2 * sum(actual)
    assert (got["expected_items"] >= 0).all()


def edits(a: str, b: str) -> int:
    """Edit distance by its definition, row by row."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_misspelt_names_equal_a_search_of_all_pairs(spark):
    draw = random.Random(8)
    name = lambda n: "".join(draw.choices("abé", k=n))
    places = {(draw.choice(["s", "t", None]), name(draw.randrange(1, 9))): draw.choice([1, 2, 9, 10, 20, 200]) for _ in range(150)}
    long = name(1500)
    places |= {("s", long): 30, ("s", long[:700] + "x" + long[702:]): 2, ("s", long[3:]): 1, ("t", long[1:]): 1}
    rows = [(s, " " + c.upper(), k) for (s, c), n in places.items() for k in range(n)] + [("s", None, 0), ("s", " ", 0)]
    customers = spark.createDataFrame(rows, "customer_state string, customer_city string, customer_key int")
    expected = []
    for (state, city), n in places.items():
        near = [(edits(city, c), -m, c) for (s, c), m in places.items() if s == state and c != city and m >= 10 * n and abs(len(c) - len(city)) < 3]
        if near and min(near)[0] <= 2:
            distance, _, right = min(near)
            expected.append((state, city, n, right, distance))
    got = spelling.misspelt_city_names(customers).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr) and len(got) > 20


def test_recommendations_hit_later_purchases_more_often_than_best_sellers(spark):
    """Invented persons of four tastes, the largest of which fills the best-sellers list."""
    draw, rows, later = random.Random(9), [], {}
    for person in range(400):
        taste = draw.choice([0, 0, 0, 1, 2, 3])
        likes = [f"t{taste}-{int(15 * draw.random() ** 2)}" for _ in range(8)]
        own = list(dict.fromkeys(likes))
        later[f"u{person}"] = own.pop()
        rows += [{"customer_id": f"c{person}-{k % 2}", "customer_unique_id": f"u{person}", "product_id": p, "order_id": f"o{person}-{k}"} for k, p in enumerate(own)]
    rows += [{"customer_id": "firm", "customer_unique_id": "firm", "product_id": f"t{t}-{k}", "order_id": "bulk"} for t in range(4) for k in range(14)] * 5
    got = recommend.recommend_products(build_star(raw_rows(spark, rows)), 5).toPandas()
    bought = {(r["customer_unique_id"], r["product_id"]) for r in rows}
    assert not bought & set(zip(got["customer_unique_id"], got["product_id"], strict=True))
    assert got.groupby("customer_unique_id")["place"].apply(lambda p: sorted(p) == list(range(1, len(p) + 1))).all()
    hits = sum(later.get(u) == p for u, p in zip(got["customer_unique_id"], got["product_id"], strict=True))
    sellers = [p for p, _ in Counter(p for _, p in bought).most_common()]
    plain = sum(later[u] in [p for p in sellers if (u, p) not in bought][:5] for u in later)
    assert hits > 1.5 * plain and hits > 0.3 * len(later)
    assert recommend.recommend_products(build_star(raw_rows(spark, rows[:0]))).count() == 0


def test_candidates_are_listed_by_product_not_by_person(spark):
    """Rows to be joined with purchases don't grow with the persons who share a taste."""
    bought = spark.range(500).selectExpr("cast(id as int) number", "explode(array(cast(id % 5 as int), cast(id % 7 + 30 as int))) product_key")
    categories = bought.select("product_key", (bought["product_key"] % 3).cast("string").alias("category")).distinct()
    overall, by_category, along = recommend.candidates(bought, categories)
    assert len(overall) == 12  # all products, so that the other lists have none to add
    assert by_category.count() == 0 and along.count() == 0
    more = spark.range(100, 160).selectExpr("cast(id % 2 as int) + 1000 number", "cast(id as int) product_key")
    more = more.union(more.selectExpr("number + 10", "product_key")).union(bought)
    categories = more.select("product_key", (more["product_key"] % 3).cast("string").alias("category")).distinct()
    overall, by_category, along = recommend.candidates(more, categories)
    listed = {(r["category"], r["product_key"]) for r in by_category.collect()}
    beside = [(r["own"], r["product_key"]) for r in along.collect()]
    assert 0 < len(beside) == len(set(beside)) <= 72 * recommend.CANDIDATES
    assert not {p for _, p in listed | set(beside)} & set(overall)
    assert not {(str(own % 3), p) for own, p in beside} & listed


def test_best_sellers_bought_before_cost_nobody_a_recommendation(spark):
    """Made-up persons who each own one or two of the 25 products that are listed for everybody or their category."""
    rows = [{"customer_id": f"c{k}", "customer_unique_id": f"u{k}", "product_id": f"p{(k * step) % 25}", "order_id": f"o{k}"} for k in range(50) for step in (1, 3)]
    got = recommend.recommend_products(build_star(raw_rows(spark, rows))).toPandas()
    assert (got.groupby("customer_unique_id").size() == 10).all() and got["customer_unique_id"].nunique() == 50
