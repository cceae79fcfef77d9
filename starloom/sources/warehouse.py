"""The ORC warehouse: a catalog database whose star tables each own a folder.

Every table is created with an explicit ``LOCATION`` under the warehouse
root, so a new session (with a fresh catalog) re-creates the definitions and
finds the stored rows again.  Tables are written as Snappy-compressed ORC,
unpartitioned, one folder per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.schemas import STAR_SCHEMAS, STAR_TABLES
from starloom.session import join_path

ORC_OPTIONS = {"compression": "snappy"}


def database_path(root: str, db: str) -> str:
    return join_path(root, f"{db}.db")


def table_path(root: str, db: str, table: str) -> str:
    return join_path(database_path(root, db), table)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def write_orc(df: DataFrame, path: str) -> None:
    """Replace the folder's content with ``df`` as Snappy ORC."""
    df.write.mode("overwrite").options(**ORC_OPTIONS).orc(path)


def read_orc(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.orc(path)


def read_table(spark: SparkSession, db: str, table: str) -> DataFrame:
    """A stored table, as a DataFrame scan of its ORC files."""
    return spark.table(f"`{db}`.`{table}`")


def _plain(path: str) -> str:
    """A path without its local scheme and repeated slashes, for comparison."""
    return "/" + "/".join(p for p in path.removeprefix("file:").split("/") if p)


def create_table(spark: SparkSession, db: str, root: str, table: str, schema: T.StructType) -> None:
    """Define ``db.table`` over its folder under ``root``.

    A definition over another folder is replaced; the rows there stay.
    """
    if spark.catalog.tableExists(f"`{db}`.`{table}`"):
        described = spark.sql(f"DESCRIBE TABLE EXTENDED `{db}`.`{table}`").where("col_name = 'Location'").first()
        if _plain(described["data_type"]) != _plain(table_path(root, db, table)):
            spark.sql(f"DROP TABLE `{db}`.`{table}`")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{db}`.`{table}` ({_ddl(schema)}) USING ORC "
        f"OPTIONS (compression 'snappy') LOCATION '{table_path(root, db, table)}'"
    )


def ensure_warehouse(
    spark: SparkSession, db: str, root: str, tables: dict[str, T.StructType] | None = None
) -> None:
    """Create the database and every missing star table, keeping stored rows."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{database_path(root, db)}'")
    for name, schema in (tables or STAR_SCHEMAS).items():
        create_table(spark, db, root, name, schema)


def reset_warehouse(spark: SparkSession, db: str, root: str) -> DataFrame:
    """Drop and re-create the five star tables empty, then list the tables.

    A located table keeps its files when dropped, so each folder is first
    overwritten with an empty ORC table of the declared schema.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{database_path(root, db)}'")
    for name in STAR_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{name}`")
        write_orc(spark.createDataFrame([], STAR_SCHEMAS[name]), table_path(root, db, name))
    ensure_warehouse(spark, db, root)
    return spark.sql(f"SHOW TABLES IN `{db}`")


def overwrite_table(df: DataFrame, db: str, table: str) -> None:
    """``INSERT OVERWRITE``: replace all rows, binding columns by position.

    Columns are cast to the table's declared types; an empty ``df`` empties
    the table.
    """
    spark = df.sparkSession
    target = spark.table(f"`{db}`.`{table}`").schema
    if len(df.columns) != len(target.fields):
        raise ValueError(f"{table}: {len(df.columns)} columns given, {len(target.fields)} declared")
    aligned = df.select(
        *[F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, target.fields)]
    )
    aligned.write.insertInto(f"`{db}`.`{table}`", overwrite=True)
    spark.sql(f"REFRESH TABLE `{db}`.`{table}`")
