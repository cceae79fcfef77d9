"""Refreshes that never put a bad load in place of a good star.

Each refresh builds its five tables in a folder of their own, checks them, and
only then appends five rows to the refresh log, written as one file.  The star
that readers get is the one that the log names last, so all five tables switch
over at once, and a refresh that fails or is lost on the way leaves no trace
there.  The log is also the history of load sizes: no refresh changes or removes
an earlier row of it.

Folders of earlier and failed loads stay; nothing here deletes them.  Run one
refresh of a folder at a time.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, purchase_date
from starloom.operators.quality import check_non_empty, row_counts
from starloom.plans.star import TS, Star, build_dim_date, build_entity_dim, build_fact_sales, fact_eligible
from starloom.schemas import ENTITIES, RAW_TABLE, STAR_SCHEMAS, STAR_TABLES
from starloom.session import join_path
from starloom.sources.warehouse import write_orc

LOG_SCHEMA = "refresh_no int, refreshed_at timestamp, table_name string, row_count bigint, load string"


def refresh_log(spark: SparkSession, folder: str) -> DataFrame:
    """All refreshes that succeeded, five rows each: number, time, table, rows, and the load's folder."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(join_path(folder, "log"))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def current_star(spark: SparkSession, folder: str) -> Star | None:
    """The star of the last refresh that succeeded; None before the first."""
    last = refresh_log(spark, folder).orderBy(F.desc("refresh_no")).first()
    return None if last is None else _stored(spark, folder, last["load"])


def _stored(spark: SparkSession, folder: str, load: str) -> Star:
    return Star(**{name: spark.read.schema(STAR_SCHEMAS[name]).orc(join_path(folder, load, name)) for name in STAR_TABLES})


def refresh(spark: SparkSession, raw: DataFrame, folder: str, allow_empty: bool = False) -> Star:
    """Build the star of ``raw``, check it, and put it in place of the current one.

    Five loads read ``raw``, each its own columns, so it should be stored by column.
    Raises ``EmptyTableError`` at the first table without rows, the raw one
    included, and then leaves the current star as it is.  ``allow_empty`` leaves
    that check out.
    """
    def checked(name: str, table: DataFrame) -> DataFrame:
        if not allow_empty:
            check_non_empty([(name, table)])
        return table

    load = f"load-{uuid.uuid4().hex}"
    checked(RAW_TABLE, raw)

    def store(name: str, table: DataFrame) -> DataFrame:
        path = join_path(folder, load, name)
        write_orc(table, path)
        return checked(name, spark.read.schema(STAR_SCHEMAS[name]).orc(path))

    store("dim_date", build_dim_date(raw))
    dims = [store(spec.table, build_entity_dim(raw, spec)) for spec in ENTITIES]
    store("fact_sales", build_fact_sales(raw, *dims))
    star = _stored(spark, folder, load)
    counts = {r["table_name"]: r["row_count"] for r in row_counts(star.tables()).collect()}
    last = refresh_log(spark, folder).agg(F.max("refresh_no"), F.max("refreshed_at")).first()
    # Clocks may be set back; the log's times may not.
    now = max(datetime.now(), (last[1] or datetime.min) + timedelta(microseconds=1))
    rows = [((last[0] or 0) + 1, now, name, counts[name], load) for name in STAR_TABLES]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(join_path(folder, "log"))
    return star


def late_additions(batch: DataFrame, before: Star, after: Star) -> DataFrame:
    """Fact rows that ``batch`` adds for days before the last day of the star ``before``.

    ``after`` is the star that includes the batch; its keys are used.  Each row of
    the batch adds a fact row of its own, repeats too, so the batch's rows tell
    which fact rows are new, and only late ones are looked up.
    """
    last = before.dim_date.agg(F.max("date_key")).first()[0]
    late = fact_eligible(batch).where(date_key(purchase_date(TS)) < F.lit(last))
    return build_fact_sales(late, *(after.dimension(spec) for spec in ENTITIES))
