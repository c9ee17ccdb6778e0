"""Exact duplicates of whole texts, screened against an immutable snapshot of older rows.

The snapshot keeps one row per distinct text and a binary-fuse filter per bucket of
digests. Incoming texts are grouped among themselves first, so a text that arrives
a million times is looked up once. Digests that the filter rejects are new and never
touch the snapshot. The others join it and are compared by SHA-256 and byte length,
which stands for comparing the bytes without moving the texts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import fuse_filter
from tablekit.llm.common import read, text_key, text_of, without_rows
from tablekit.session import materialize

# Distinct texts per filter. One task builds or probes one bucket at a time.
BUCKET_KEYS = 200_000


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, key, digest, bytes, copies): one row per id and text, with its number of equal rows."""
    return docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("key"),
                       F.unhex(F.sha2(text_of(text_col), 256)).alias("digest"),
                       F.octet_length(text_of(text_col)).alias("bytes")
                       ).groupBy("id", "key", "digest", "bytes").agg(F.count(F.lit(1)).alias("copies"))


def text_groups(rows: DataFrame) -> DataFrame:
    """(digest, bytes, keep_id, group_size) of each distinct text; the largest id stays."""
    return rows.groupBy("digest", "bytes").agg(F.max("id").alias("keep_id"), F.sum("copies").alias("group_size"))


def build_filters(groups: DataFrame, buckets: int) -> DataFrame:
    """One binary-fuse filter for each bucket of the snapshot's digests."""
    def build(bucket: pd.DataFrame) -> pd.DataFrame:
        made = fuse_filter.build(bucket["hash"].to_numpy())
        return pd.DataFrame([(bucket["bucket"].iloc[0], *made)], columns=["bucket", *made._fields])

    return _hashed(groups, buckets).select("bucket", "hash").groupBy("bucket").applyInPandas(
        build, "bucket long, seed long, segment long, segments long, table binary")


def screen(groups: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The incoming groups that the snapshot may hold: all that it holds, and about one other in 256."""
    incoming = _hashed(groups, buckets)

    def probe(part: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if part.empty or held.empty:
            return part.iloc[:0]
        fuse = fuse_filter.FuseFilter(*held.drop(columns="bucket").iloc[0])
        return part[fuse_filter.contains(fuse, part["hash"].to_numpy())]

    return incoming.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(
        probe, incoming.schema).drop("bucket", "hash")


def _hashed(groups: DataFrame, buckets: int) -> DataFrame:
    return groups.withColumn("hash", F.xxhash64("digest")).withColumn("bucket", F.pmod("hash", F.lit(buckets)))


def exact_duplicates(rows: DataFrame, incoming: Column) -> DataFrame:
    """``rows`` of ``digests`` with keep_id, group_size and kept, one output row per document.

    ``incoming`` is true for the rows of the new batch; the others are the snapshot.
    The result does not depend on that split. Null texts are empty texts. Equal rows
    leave one row with ``kept``. A group whose ids are all null keeps one of its rows.
    """
    known = materialize(text_groups(rows.where(~incoming)), "snapshot")
    fresh = materialize(text_groups(rows.where(incoming)), "batch")
    buckets = 1 + max(known.count(), fresh.count()) // BUCKET_KEYS
    filters = materialize(build_filters(known, buckets), "filters")
    found = screen(fresh, filters, buckets).join(
        known.withColumnsRenamed({"keep_id": "known_id", "group_size": "known_size"}), ["digest", "bytes"])
    shared = materialize(found.select("digest", "bytes", F.greatest("keep_id", "known_id").alias("keep_id"),
                                      (F.col("group_size") + F.col("known_size")).alias("group_size")), "shared")
    within = known.unionByName(fresh).where("group_size > 1").join(shared, ["digest", "bytes"], "left_anti")
    groups = shared.unionByName(within)
    joined = rows.join(groups, ["digest", "bytes"], "left").select(
        "id", "key", "digest", F.coalesce("keep_id", "id").alias("keep_id"),
        F.coalesce("group_size", "copies").alias("group_size"), F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    return joined.withColumn("kept", F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).drop("copy")


def newer_half(rows: DataFrame) -> Column:
    """True for ids above the middle of the id range: the half that counts as the incoming batch."""
    low, high = rows.agg(F.min("id"), F.max("id")).first()
    return F.coalesce(F.col("id") > F.lit(((low or 0) + (high or 0)) // 2), F.lit(False))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, the one with the largest id."""
    rows = materialize(digests(docs, id_col, text_col), "digests")
    marked = exact_duplicates(rows, newer_half(rows))
    gone = marked.groupBy("id", "key").agg(F.bool_or("kept").alias("kept")).where("not kept")
    kept = without_rows(docs, gone, id_col, text_col)
    return kept if rows.where("copies > 1").isEmpty() else kept.dropDuplicates([id_col, text_col])


def document_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the equal document that stays and the size of its group of equal texts."""
    rows = materialize(digests(read(spark, root, "documents")), "digests")
    return exact_duplicates(rows, newer_half(rows)).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
