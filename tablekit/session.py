"""Session helpers: building a session, the shared work folder, size-checked broadcasts.

Every job that materialises an intermediate table or writes a result does so
under the shared folder the cluster names in ``spark.checkpoint.dir``; nothing
is written to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every session of this library wants: UTC wall clock, adaptive
# execution (coalescing, skew-join splitting, runtime broadcast choice) and
# Arrow for the few vectorised Python operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tablekit", extra: dict | None = None) -> SparkSession:
    """A session with the library's defaults; cluster jobs pass their own master."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the SQL settings the library relies on in an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, the same for every session that names it."""
    path = spark.sparkContext.getCheckpointDir()
    if path is None:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path is None:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    # Spark adds a folder of its own per session below the named one.
    return path.rstrip("/").rpartition("/")[0]


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, 'tables', 'click_features')``."""
    return "/".join([shared_dir(spark), "tablekit", *parts])


def dataset_path(spark: SparkSession, root: str, *parts: str) -> str:
    """A lasting path for what is built from the tables in ``root``, apart from other data sets."""
    return work_path(spark, *parts, hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path below the shared folder for one run's intermediate data."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the Parquet table at ``path`` and return its rows.

    The rows are read from a folder of this run, so they stay readable when a later run
    replaces the table.
    """
    rows = materialize(df, "tables")
    rows.write.mode("overwrite").parquet(path)
    return rows


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Cut a long lineage by writing to a fresh folder in the shared directory."""
    path = fresh_path(df.sparkSession, "stage", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast ``df`` only when it provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame is
    returned as is and the join falls back to a shuffled join, where adaptive
    execution may still pick a broadcast at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
