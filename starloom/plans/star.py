"""The sales star: a date dimension, three entity dimensions and the fact.

Each builder takes the raw extract (23 columns, see ``starloom.schemas``) and
returns a DataFrame with the star table's columns in table order.

* ``build_dim_date``: one row per distinct purchase day of the non-blank
  timestamps; unparsable text adds one all-NULL row.
* ``build_entity_dim``: one row per non-blank natural id with the attributes
  of its latest row and a dense key in ascending id order.
* ``build_fact_sales``: one row per raw row with an order id and a timestamp
  (both non-NULL, '' passes) whose three ids resolve in the dimensions.

The SQL constants state the same results in DuckDB's dialect over a relation
``raw``; tests compare them with the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import calendar_columns, date_key, purchase_date
from starloom.functions.text import non_blank
from starloom.operators.keys import assign_dense_key
from starloom.operators.latest import latest_per_key
from starloom.operators.lookup import hot_ids, lookup_keys
from starloom.schemas import (
    CUSTOMER,
    ENTITIES,
    FACT_MEASURES,
    PRODUCT,
    SELLER,
    EntitySpec,
)

TS = "order_purchase_timestamp"


def build_dim_date(raw: DataFrame) -> DataFrame:
    """Date dimension: distinct purchase days with nine calendar attributes.

    Every attribute depends only on the day, so the days are deduplicated
    first (a partial aggregate on each map task) and expanded afterwards.
    """
    days = raw.where(non_blank(TS)).select(purchase_date(TS).alias("d")).distinct()
    return days.select(*calendar_columns("d"))


def build_entity_dim(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """Entity dimension: latest attributes per id plus a dense surrogate key."""
    rows = raw.where(non_blank(spec.id_col)).select(spec.id_col, TS, *spec.attributes)
    latest = latest_per_key(rows, spec.id_col, TS, spec.attributes).drop(TS)
    return assign_dense_key(latest, spec.id_col, spec.key_col).select(*spec.columns)


def build_dim_customer(raw: DataFrame) -> DataFrame:
    return build_entity_dim(raw, CUSTOMER)


def build_dim_product(raw: DataFrame) -> DataFrame:
    return build_entity_dim(raw, PRODUCT)


def build_dim_seller(raw: DataFrame) -> DataFrame:
    return build_entity_dim(raw, SELLER)


def fact_eligible(raw: DataFrame) -> DataFrame:
    """Raw rows that can enter the fact before the key lookups."""
    return raw.where(
        F.col("order_id").isNotNull()
        & F.col(TS).isNotNull()
        & non_blank("customer_id")
        & non_blank("product_id")
        & non_blank("seller_id")
    )


def build_fact_sales(
    raw: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_seller: DataFrame,
    hot: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Sales fact: four keys, the order id and five copied measures per row.

    ``hot`` maps an id column to its very frequent ids (see
    :func:`starloom.operators.lookup.hot_ids`); when omitted it is measured
    over ``raw``.  Rows are never merged: repeats stay repeats.
    """
    rows = fact_eligible(raw).select(
        date_key(purchase_date(TS)).alias("date_key"), "order_id", "customer_id", "product_id", "seller_id", *FACT_MEASURES
    )
    if hot is None:
        hot = hot_ids(rows, [e.id_col for e in ENTITIES])
    # The largest dimension comes last: by then the other ids are short keys.
    keyed = lookup_keys(
        rows,
        [
            (dim_seller, SELLER.id_col, SELLER.key_col),
            (dim_product, PRODUCT.id_col, PRODUCT.key_col),
            (dim_customer, CUSTOMER.id_col, CUSTOMER.key_col),
        ],
        hot,
    )
    return keyed.select(
        "date_key",
        "customer_key",
        "product_key",
        "seller_key",
        "order_id",
        *FACT_MEASURES,
    )


class Star:
    """The five star tables of one raw extract, built on first use.

    ``Star(raw=raw)`` derives every table from the raw rows when first
    asked for it; ``Star(dim_date=..., ..., fact_sales=...)`` wraps stored
    tables.  The entity dimensions are materialised by their key assignment,
    so the fact reads them back instead of recomputing the latest rows.
    """

    NAMES = ("dim_date", "dim_customer", "dim_product", "dim_seller", "fact_sales")

    def __init__(self, raw: DataFrame | None = None, **tables: DataFrame):
        unknown = set(tables) - set(self.NAMES)
        if unknown:
            raise TypeError(f"unknown star tables: {sorted(unknown)}")
        if raw is None and set(tables) != set(self.NAMES):
            raise TypeError("give the raw rows or all five tables")
        self._raw = raw
        self._tables = dict(tables)
        self._hot: dict[str, list[str]] | None = None
        self._hot_keys: dict[str, list[int]] | None = None

    def _table(self, name: str) -> DataFrame:
        if name not in self._tables:
            raw = self._raw
            if name == "dim_date":
                self._tables[name] = build_dim_date(raw)
            elif name == "fact_sales":
                self._tables[name] = build_fact_sales(raw, self.dim_customer, self.dim_product, self.dim_seller, self._hot_ids())
            else:
                spec = next(e for e in ENTITIES if e.table == name)
                self._tables[name] = build_entity_dim(raw, spec)
        return self._tables[name]

    def _hot_ids(self) -> dict[str, list[str]]:
        """Very frequent natural ids among the raw rows, found once."""
        if self._hot is None:
            self._hot = hot_ids(fact_eligible(self._raw), [e.id_col for e in ENTITIES])
        return self._hot

    def hot_keys(self) -> dict[str, list[int]]:
        """Very frequent surrogate keys of the fact, per key column, without evaluating its joins."""
        if self._hot_keys is None:
            if self._raw is None:  # a stored fact, read as it is
                self._hot_keys = hot_ids(self.fact_sales, [e.key_col for e in ENTITIES])
            else:
                named = {e: self.dimension(e).where(F.col(e.id_col).isin(self._hot_ids()[e.id_col])) for e in ENTITIES}
                self._hot_keys = {e.key_col: [r[0] for r in rows.select(e.key_col).collect()] for e, rows in named.items()}
        return self._hot_keys

    dim_date = property(lambda self: self._table("dim_date"))
    dim_customer = property(lambda self: self._table("dim_customer"))
    dim_product = property(lambda self: self._table("dim_product"))
    dim_seller = property(lambda self: self._table("dim_seller"))
    fact_sales = property(lambda self: self._table("fact_sales"))

    @property
    def fact_measures(self) -> DataFrame:
        """The fact's date key, order id and measures, without entity keys.

        Every eligible raw row resolves in dimensions built from the same
        rows, so when the star comes from raw rows these columns are read
        straight from them, without building dimensions or joining.
        """
        cols = ["date_key", "order_id", *FACT_MEASURES]
        if self._raw is None or "fact_sales" in self._tables:
            return self.fact_sales.select(*cols)
        return fact_eligible(self._raw).select(
            date_key(purchase_date(TS)).alias("date_key"), "order_id", *FACT_MEASURES
        )

    def tables(self) -> list[tuple[str, DataFrame]]:
        return [(name, self._table(name)) for name in self.NAMES]

    def dimension(self, spec: EntitySpec) -> DataFrame:
        return self._table(spec.table)


def build_star(raw: DataFrame) -> Star:
    """The star of one raw extract (tables are built when first used)."""
    return Star(raw=raw)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the star over a relation named ``raw``.

# Calendar date named by the purchase text, or NULL.
DUCKDB_PURCHASE_DATE = (
    "CASE WHEN regexp_full_match({ts}, "
    "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') "
    "THEN CAST(try_cast({ts} AS TIMESTAMP) AS DATE) END"
)

_D = DUCKDB_PURCHASE_DATE.format(ts="order_purchase_timestamp")


DIM_DATE_SQL = f"""
  SELECT DISTINCT
    CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
    CAST(d AS VARCHAR) AS full_date,
    CAST(year(d) AS INTEGER) AS year,
    CAST(quarter(d) AS INTEGER) AS quarter,
    CAST(month(d) AS INTEGER) AS month,
    monthname(d) AS month_name,
    CAST(day(d) AS INTEGER) AS day,
    CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
    CAST(weekofyear(d) AS INTEGER) AS week_of_year
  FROM (SELECT {_D} AS d FROM raw
        WHERE order_purchase_timestamp IS NOT NULL AND order_purchase_timestamp <> '')"""

# Reports state their results over the raw rows and the star's tables as views.
STAR_CTES = "WITH raw AS (SELECT * FROM order_extract)\n"

BUILD_DIM_DATE_SQL = STAR_CTES + DIM_DATE_SQL

RAW_ROW_COUNT_SQL = "SELECT count(*) AS total_rows FROM order_extract"

RAW_NON_EMPTY_SQL = "SELECT 'raw_sales' AS table_name, count(*) > 0 AS has_rows FROM order_extract"
