"""Pieces the text operators share: reading tables, identifying rows, labelled samples, dropping rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.session import bounded_broadcast, materialize

# Texts per Arrow batch. Long texts count as one row each, so a batch of the
# default 10,000 rows could outgrow a Python worker.
BATCH_ROWS = 512


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the folder ``root``, read so that Python workers get small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def text_of(col: str) -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(col), F.lit(""))


def text_key(col: str) -> Column:
    """64 bits that tell rows of one id apart by their text."""
    return F.xxhash64(text_of(col))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                   usable: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(text, label 0 or 1) of at most about ``max_rows`` labelled documents.

    ``usable`` is a condition on the id that keeps held-out rows away. Beyond
    ``max_rows`` usable labels, ids are drawn by a seeded hash, so the same rows
    come back on every run. The drawn labels are few enough to broadcast, so the
    texts are never shuffled. Rows with a null label or text are left out.
    """
    rows = labels.where(F.col(label).isNotNull() & usable).select(
        F.col(id_col).alias("__id"), F.col(label).cast("int").alias("label"))
    total = rows.count()
    if total > max_rows:
        draw = F.pmod(F.xxhash64(F.lit(11), "__id"), F.lit(1 << 30)) / float(1 << 30)
        rows = rows.where(draw < max_rows / total)
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("__id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(rows), "__id").select("text", "label")


def without_rows(docs: DataFrame, gone: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` without the rows listed in ``gone`` (columns ``id`` and ``key``, the ``text_key``).

    The list is broadcast while it is short; a longer one is joined by a shuffle.
    """
    short = bounded_broadcast(materialize(gone.select(F.col("id").alias("__gone_id"), F.col("key").alias("__gone_key")), "gone"))
    match = F.col(id_col).eqNullSafe(F.col("__gone_id")) & (text_key(text_col) == F.col("__gone_key"))
    return docs.join(short, match, "left_anti")
