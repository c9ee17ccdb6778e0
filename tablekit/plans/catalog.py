"""Catalogue jobs: register the data set's tables as views, list their columns,
and run a caller's SQL text over them; audit a file archive against its index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.sources.tables import PROJECT_TABLES, read_table, register_tables, table_path


def table_catalog(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, column_name, position, data_type) for every registered table, as its files store it."""
    rows = []
    for name in register_tables(spark, root, PROJECT_TABLES):
        stored = spark.read.parquet(table_path(root, name)).schema
        for pos, field in enumerate(stored.fields, start=1):
            rows.append((name, field.name, pos, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string")


DEFAULT_QUERY = """
SELECT user_name, count(*) AS posts, max(retweets) AS most_retweets
FROM posts
WHERE text LIKE '%http%'
GROUP BY user_name
ORDER BY posts DESC, user_name
LIMIT 20
"""


def run_sql(spark: SparkSession, root: str, sql: str) -> DataFrame:
    """Register the tables of ``root`` under their names and run ``sql`` on them."""
    register_tables(spark, root, PROJECT_TABLES)
    return spark.sql(sql)


def sql_entry_query(spark: SparkSession, root: str, sql: str = DEFAULT_QUERY) -> DataFrame:
    return run_sql(spark, root, sql)


__all__ = ["read_table", "run_sql", "sql_entry_query", "table_catalog"]


def audit_archive(index: DataFrame, manifest: DataFrame) -> DataFrame:
    """Files, bytes and state of each document of an archive, from the files' names and sizes alone.

    ``index`` has doc_id and the ``expected_bytes`` of each document, ``manifest`` the bytes,
    doc_id and chars of each file. A document is 'missing' without files, 'repeated' with
    several, 'changed' if its one file has another size than expected, and else 'ok'.
    """
    found = manifest.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"), F.max(F.col("chars").cast("long")).alias("chars"))
    status = F.when(F.col("files") == 0, "missing").when(F.col("files") > 1, "repeated").when(
        F.col("bytes") != F.col("expected_bytes"), "changed").otherwise("ok")
    return index.join(found, "doc_id", "left").fillna(0, ["files", "bytes"]).select(
        "doc_id", "files", "bytes", "chars", status.alias("status"))
