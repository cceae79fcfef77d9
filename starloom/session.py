"""Session helpers: where to cut lineage and where job outputs live.

The library leaves the caller's session settings as they are, except one: when
the session has no checkpoint folder and runs in local mode, a fresh local
folder is used.  On a cluster the folder must come from ``spark.checkpoint.dir``
(shared storage), so lineage cuts survive the loss of any executor.
"""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark import cloudpickle

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting one if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a shared folder: dense keys and iterative "
        "jobs cut their lineage with reliable checkpoints"
    )


#: Frees the shuffle files of a query once it has ended.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage.

    What was shuffled on the way is freed at once, as later steps read the
    stored rows: a job of many steps needs disk for one of them at a time.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # a new frame, as a frame keeps the setting it was made under
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def staged_columns(df: DataFrame) -> DataFrame:
    """Store ``df`` as Parquet in the reliable checkpoint folder, and read it from there."""
    path = join_path(ensure_checkpoint_dir(df.sparkSession), f"staged-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def warehouse_root(spark: SparkSession) -> str:
    """Default root for tables that jobs store: the session's warehouse folder."""
    return spark.conf.get("spark.sql.warehouse.dir")


def join_path(root: str, *parts: str) -> str:
    """Join a folder URI or path with sub-path parts."""
    out = root.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out


def ship_by_value(module_name: str) -> None:
    """Pickle the Python functions of ``module_name`` by value.

    Pandas UDFs and ``mapInPandas`` functions then run on executors that do
    not have this package installed.  Such functions must only refer to the
    standard library, pandas, numpy or pyarrow.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
