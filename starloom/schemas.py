"""Table schemas of the sales warehouse.

The raw extract is bound by position: column i of a landed line fills column
i of ``RAW_SCHEMA``.  Every column is nullable, as the extract is untrusted.
The star tables keep their declared column order, because loads overwrite
them by position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 23 columns of the raw extract, in physical order, with their types.
RAW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("order_id", T.StringType()),
    ("order_purchase_timestamp", T.StringType()),
    ("customer_unique_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("product_id", T.StringType()),
    ("product_category_name", T.StringType()),
    ("product_category_name_eng", T.StringType()),
    ("seller_id", T.StringType()),
    ("price", T.DoubleType()),
    ("freight_value", T.DoubleType()),
    ("item_revenue", T.DoubleType()),
    ("total_payment_value", T.DoubleType()),
    ("review_score", T.DoubleType()),
    ("cust_lat", T.DoubleType()),
    ("cust_lng", T.DoubleType()),
    ("cust_city", T.StringType()),
    ("cust_state", T.StringType()),
    ("customer_city", T.StringType()),
    ("customer_state", T.StringType()),
    ("seller_lat", T.DoubleType()),
    ("seller_lng", T.DoubleType()),
    ("seller_city", T.StringType()),
    ("seller_state", T.StringType()),
]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])
RAW_NAMES = [n for n, _ in RAW_COLUMNS]
RAW_TEXT_COLUMNS = [n for n, t in RAW_COLUMNS if isinstance(t, T.StringType)]
RAW_DOUBLE_COLUMNS = [n for n, t in RAW_COLUMNS if isinstance(t, T.DoubleType)]

# Name under which the parsed raw extract is registered.
RAW_TABLE = "raw_sales"

# Schema of the landed text lines table (one row per physical line).
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)


def _schema(ddl: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in ddl])


DIM_DATE_SCHEMA = _schema(
    [
        ("date_key", T.IntegerType()),
        ("full_date", T.StringType()),
        ("year", T.IntegerType()),
        ("quarter", T.IntegerType()),
        ("month", T.IntegerType()),
        ("month_name", T.StringType()),
        ("day", T.IntegerType()),
        ("day_of_week", T.IntegerType()),
        ("week_of_year", T.IntegerType()),
    ]
)

FACT_SALES_SCHEMA = _schema(
    [
        ("date_key", T.IntegerType()),
        ("customer_key", T.IntegerType()),
        ("product_key", T.IntegerType()),
        ("seller_key", T.IntegerType()),
        ("order_id", T.StringType()),
        ("price", T.DoubleType()),
        ("freight_value", T.DoubleType()),
        ("item_revenue", T.DoubleType()),
        ("total_payment_value", T.DoubleType()),
        ("review_score", T.DoubleType()),
    ]
)

# Measures copied unchanged from the raw row into the fact.
FACT_MEASURES = ["price", "freight_value", "item_revenue", "total_payment_value", "review_score"]


@dataclass(frozen=True)
class EntitySpec:
    """An entity dimension: one row per natural id with its latest attributes.

    ``name`` is the short name used in reports ('customer'), ``table`` the
    star table name, ``id_col`` the natural id, ``key_col`` the surrogate key
    and ``attributes`` the columns copied from the id's latest raw row, in
    table order (they also break ties between equally late rows).
    """

    name: str
    table: str
    id_col: str
    key_col: str
    attributes: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [self.key_col, self.id_col, *self.attributes]

    def schema(self) -> T.StructType:
        types = dict(RAW_COLUMNS)
        return _schema(
            [(self.key_col, T.IntegerType())]
            + [(c, types[c]) for c in (self.id_col, *self.attributes)]
        )


CUSTOMER = EntitySpec(
    "customer",
    "dim_customer",
    "customer_id",
    "customer_key",
    ("customer_unique_id", "customer_city", "customer_state", "cust_lat", "cust_lng"),
)
PRODUCT = EntitySpec(
    "product",
    "dim_product",
    "product_id",
    "product_key",
    ("product_category_name", "product_category_name_eng"),
)
SELLER = EntitySpec(
    "seller",
    "dim_seller",
    "seller_id",
    "seller_key",
    ("seller_city", "seller_state", "seller_lat", "seller_lng"),
)

ENTITIES = (CUSTOMER, PRODUCT, SELLER)

# Star tables in load order: dimensions before the fact.
STAR_TABLES = ["dim_date", "dim_customer", "dim_product", "dim_seller", "fact_sales"]

STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": DIM_DATE_SCHEMA,
    "dim_customer": CUSTOMER.schema(),
    "dim_product": PRODUCT.schema(),
    "dim_seller": SELLER.schema(),
    "fact_sales": FACT_SALES_SCHEMA,
}
