"""Runnable jobs: each takes a session and a source folder, returns a DataFrame.

These are the entry points a scheduler or notebook calls.  A job reads the
extract tables from ``source_dir`` (see ``starloom.sources.extract``), builds
what it needs of the star with the plan functions, and returns the result
lazily unless it must store tables on the way.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.quality import (
    check_non_empty,
    count_rows,
    has_rows,
    non_empty_report,
    row_counts,
    sample_row,
)
from starloom.operators.keys import dense_keys_of
from starloom.plans import analytics, baskets, customers, demand, guarded, integrity, places, profiling, reach, recommend, refresh, reports
from starloom.plans import star as star_plans
from starloom.schemas import RAW_TABLE
from starloom.session import join_path, warehouse_root
from starloom.sources import landing as landing_io
from starloom.sources import warehouse
from starloom.streaming import late_rows
from starloom.sources.extract import (
    read_extract_delta,
    read_extract_lines,
    read_extract_with_delta,
    read_order_extract,
)


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_order_extract(spark, source_dir)


def _own(name: str) -> str:
    """A database or folder name for this run alone, so that runs never overwrite each other's."""
    return f"{name}_{uuid.uuid4().hex[:12]}"


def _star(spark: SparkSession, source_dir: str) -> star_plans.Star:
    return star_plans.build_star(_raw(spark, source_dir))


# --- the star tables -------------------------------------------------------


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension of the extract."""
    return star_plans.build_dim_date(_raw(spark, source_dir))


def build_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension of the extract."""
    return star_plans.build_dim_customer(_raw(spark, source_dir))


def build_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension of the extract."""
    return star_plans.build_dim_product(_raw(spark, source_dir))


def build_dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller dimension of the extract."""
    return star_plans.build_dim_seller(_raw(spark, source_dir))


def build_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact of the extract."""
    return _star(spark, source_dir).fact_sales


# --- audits and gates -------------------------------------------------------


def star_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One labelled row count per star table."""
    return row_counts(_star(spark, source_dir).tables())


def star_non_empty_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw table and star tables: whether each has a row (report form)."""
    raw = _raw(spark, source_dir)
    star = star_plans.build_star(raw)
    return non_empty_report([(RAW_TABLE, raw), *star.tables()])


def star_non_empty_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checking form of :func:`star_non_empty_gate`: raises at the first empty table."""
    raw = _raw(spark, source_dir)
    star = star_plans.build_star(raw)
    return check_non_empty([(RAW_TABLE, raw), *star.tables()])


def raw_extract_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the raw table has a row (report form)."""
    return has_rows(_raw(spark, source_dir), RAW_TABLE)


def raw_extract_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checking form of :func:`raw_extract_gate`: raises when the raw table is empty."""
    return check_non_empty([(RAW_TABLE, _raw(spark, source_dir))])


def raw_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of rows of the raw table."""
    return count_rows(_raw(spark, source_dir), "total_rows")


def sample_raw_row(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order_id of one arbitrary raw row."""
    return sample_row(_raw(spark, source_dir), ["order_id"])


# --- reports over the star --------------------------------------------------


def _report(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(_star(spark, source_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    job.__qualname__ = fn.__name__
    return job


monthly_revenue = _report(reports.monthly_revenue)
revenue_by_category = _report(reports.revenue_by_category)
revenue_by_customer_state = _report(reports.revenue_by_customer_state)
top_sellers_by_revenue = _report(reports.top_sellers_by_revenue)
top_products_per_category = _report(reports.top_products_per_category)
daily_order_counts = _report(reports.daily_order_counts)
weekday_sales_profile = _report(reports.weekday_sales_profile)
quarterly_revenue_growth = _report(reports.quarterly_revenue_growth)
order_level_totals = _report(reports.order_level_totals)
seller_review_scores = _report(reports.seller_review_scores)
sales_reporting_view = _report(reports.sales_reporting_view)
state_pair_flows = _report(reports.state_pair_flows)
sales_cube = _report(reports.sales_cube)
customer_seller_distance = _report(reports.customer_seller_distance)
running_revenue_by_day = _report(reports.running_revenue_by_day)
seller_active_months = _report(reports.seller_active_months)
unused_dimension_members = _report(reports.unused_dimension_members)
customer_repeat_rate = _report(customers.customer_repeat_rate)
customer_rfm = _report(customers.customer_rfm)
cohort_retention = _report(customers.cohort_retention)
new_vs_returning_by_month = _report(customers.new_vs_returning_by_month)


# --- profiles of the raw extract ---------------------------------------------


def _profile(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(_raw(spark, source_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    job.__qualname__ = fn.__name__
    return job


extract_column_profile = _profile(profiling.extract_column_profile)
extract_duplicate_rows = _profile(profiling.extract_duplicate_rows)
attribute_drift = _profile(profiling.attribute_drift)
payment_reconciliation = _profile(profiling.payment_reconciliation)
coordinate_quality_report = _profile(profiling.coordinate_quality_report)
city_spelling_variants = _profile(profiling.city_spelling_variants)
category_translation = _profile(profiling.category_translation)
calendar_parts_per_row = _profile(profiling.calendar_parts_per_row)
person_latest_profile = _profile(customers.person_latest_profile)


def dense_key_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense keys 1..N for the distinct non-blank person ids, in text order."""
    return dense_keys_of(_raw(spark, source_dir), "customer_unique_id")


def customer_city_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer id's cities over time and whether each is current."""
    raw = _raw(spark, source_dir)
    return customers.customer_city_versions(raw, star_plans.build_dim_customer(raw))


def build_dim_seller_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each seller's places over time, one row per period."""
    return places.build_dim_seller_history(_raw(spark, source_dir))


def sales_by_seller_place_at_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by the place that the seller had at the time of the sale."""
    raw = _raw(spark, source_dir)
    return places.sales_by_seller_place_at_sale(raw, star_plans.build_dim_seller(raw))


def product_pairs_in_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that at least two orders hold together."""
    return baskets.product_pairs_in_orders(_raw(spark, source_dir))


def active_persons_by_period(spark: SparkSession, source_dir: str, summaries: str | None = None) -> DataFrame:
    """Different persons in the 1, 7, 30, 90 and 365 days up to each day, from stored daily summaries alone."""
    summaries = summaries or join_path(warehouse_root(spark), _own("daily_persons"))
    reach.daily_persons(_star(spark, source_dir)).write.parquet(summaries)
    return reach.persons_by_period(spark.read.parquet(summaries))


def fact_key_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invariant checks of the star built from the extract."""
    raw = _raw(spark, source_dir)
    return integrity.fact_key_integrity(star_plans.build_star(raw), raw)


def fact_rejected_rows(
    spark: SparkSession, source_dir: str, root: str | None = None, db: str | None = None
) -> DataFrame:
    """Raw rows the fact leaves out, stored in the quarantine table and read back."""
    root, db = root or warehouse_root(spark), db or _own("sales_quarantine")
    rejected = integrity.fact_rejected_rows(_raw(spark, source_dir))
    schema = rejected.schema
    warehouse.ensure_warehouse(spark, db, root, {"fact_rejected_rows": schema})
    warehouse.overwrite_table(rejected, db, "fact_rejected_rows")
    return warehouse.read_table(spark, db, "fact_rejected_rows")


# --- landing and refreshes ----------------------------------------------------


def land_extract(spark: SparkSession, source_dir: str, landing: str | None = None) -> DataFrame:
    """Write the extract to the landing folder and read it back by the raw rules.

    Rows that the format cannot carry are stored beside it, in a folder
    whose name ends in ``_rejected``.
    """
    landing = landing or join_path(warehouse_root(spark), "landing", _own("order_extract"))
    rejected = landing_io.land_raw(_raw(spark, source_dir), landing)
    rejected.write.mode("overwrite").parquet(f"{landing.rstrip('/')}_rejected")
    return landing_io.read_delimited(spark, landing)


def malformed_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed data lines whose field count or numbers do not fit the schema."""
    return landing_io.malformed_lines(read_extract_lines(spark, source_dir))


def refresh_with_delta(
    spark: SparkSession, source_dir: str, root: str | None = None, db: str | None = None
) -> DataFrame:
    """Reload the stored star from the extract plus its correction batch."""
    root, db = root or warehouse_root(spark), db or _own("sales_star_delta")
    return refresh.load_star(spark, read_extract_with_delta(spark, source_dir), db, root)


def _upserted(spark: SparkSession, source_dir: str, root: str | None, db: str | None):
    root, db = root or warehouse_root(spark), db or _own("sales_star_upsert")
    raw = _raw(spark, source_dir)
    refresh.load_star(spark, raw, db, root)
    refresh.upsert_star(spark, raw, read_extract_delta(spark, source_dir), db)
    return refresh.stored_star(spark, db)


def upsert_dim_customer(spark: SparkSession, source_dir: str, root: str | None = None, db: str | None = None) -> DataFrame:
    """Customer dimension after merging the correction batch (type-1 upsert)."""
    return _upserted(spark, source_dir, root, db).dim_customer


def upsert_dim_product(spark: SparkSession, source_dir: str, root: str | None = None, db: str | None = None) -> DataFrame:
    """Product dimension after merging the correction batch (type-1 upsert)."""
    return _upserted(spark, source_dir, root, db).dim_product


def upsert_dim_seller(spark: SparkSession, source_dir: str, root: str | None = None, db: str | None = None) -> DataFrame:
    """Seller dimension after merging the correction batch (type-1 upsert)."""
    return _upserted(spark, source_dir, root, db).dim_seller


def append_fact_delta(spark: SparkSession, source_dir: str, root: str | None = None, db: str | None = None) -> DataFrame:
    """Sales fact after the correction batch, keyed by the merged dimensions."""
    return _upserted(spark, source_dir, root, db).fact_sales


def resent_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order items of the extract that the correction batch sends again."""
    return refresh.resent_items(_raw(spark, source_dir), read_extract_delta(spark, source_dir))


def reset_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the extract into a star of this run's own, then empty it again."""
    root, db = warehouse_root(spark), _own("sales_star_reset")
    refresh.load_star(spark, _raw(spark, source_dir), db, root)
    return refresh.reset_star(spark, db, root)


def refresh_audit_history(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """The refresh log after a load of the extract and one of the extract plus its correction batch."""
    folder = folder or join_path(warehouse_root(spark), _own("audited_star"))
    for raw in (_raw(spark, source_dir), read_extract_with_delta(spark, source_dir)):
        guarded.refresh(spark, raw, folder, allow_empty=True)
    return guarded.refresh_log(spark, folder).drop("load")


def late_fact_rows_since_last_refresh(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Fact rows that the correction batch adds for days before the last day of the load before it."""
    folder = folder or join_path(warehouse_root(spark), _own("late_rows_star"))
    before = guarded.refresh(spark, _raw(spark, source_dir), folder, allow_empty=True)
    after = guarded.refresh(spark, read_extract_with_delta(spark, source_dir), folder, allow_empty=True)
    return guarded.late_additions(read_extract_delta(spark, source_dir), before, after)


def dimension_changes_between_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entity members that are new or changed once the correction batch applies."""
    before = star_plans.build_star(_raw(spark, source_dir))
    after = star_plans.build_star(read_extract_with_delta(spark, source_dir))
    return refresh.dimension_changes(before, after)


def stream_late_row_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed lines whose purchase day lies more than 3 days before days seen earlier."""
    return late_rows.late_row_report(read_extract_lines(spark, source_dir))


# --- analytics ---------------------------------------------------------------

approx_distinct_customers_by_month = _report(analytics.approx_distinct_customers_by_month)
approx_price_quantiles_by_category = _report(analytics.approx_price_quantiles_by_category)
approx_top_sellers = _report(analytics.approx_top_sellers)
sampled_revenue_estimate = _report(analytics.sampled_revenue_estimate)
recommend_products = _report(recommend.recommend_products)
category_demand_forecast = _report(demand.category_demand_forecast)
customer_identity_groups = _profile(analytics.customer_identity_groups)


def seller_geo_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers grouped into regional clusters by their latest coordinates."""
    return analytics.seller_geo_clusters(star_plans.build_dim_seller(_raw(spark, source_dir)))


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons segmented by recency, frequency and value (k-means)."""
    return analytics.rfm_segments(customers.customer_rfm(_star(spark, source_dir)))


def low_review_model(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Low-review probabilities for holdout orders from a model trained on earlier ones.

    The fitted pipeline is saved under the warehouse root unless a path is given.
    """
    model_path = model_path or join_path(warehouse_root(spark), "models", _own("low_review"))
    return analytics.low_review_model(_star(spark, source_dir), model_path)
