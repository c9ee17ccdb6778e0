"""Streaming jobs over landed files: current posts, each post's first fetch, hourly click
totals, and one discussion table from two feeds.

Every job runs with ``trigger(availableNow=True)``: it consumes what has landed,
saves its progress and stops, so a scheduler can run it after each delivery and a
failed run can simply be started again. Late rows are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.functions.time import trunc_ntz
from tablekit.sources.tables import SCHEMAS
from tablekit.streaming.tables import BATCH, FEED, batch_counts, reduce_latest, store_streams, stored_rows


def _file_stream(spark: SparkSession, landing: str, schema: T.StructType, fmt: str = "parquet",
                 max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(landing)


def post_upsert_stream(spark: SparkSession, landing: str, target: str, checkpoint: str, audit: str,
                       max_files: int | None = None) -> DataFrame:
    """The newest fetch of each post, from all fetch files landed so far.

    ``audit`` gets a row for each batch: posts held before, rows that arrived, posts held after.
    """
    stream = _file_stream(spark, landing, SCHEMAS["posts"], max_files=max_files)
    store_streams({"posts": stream}, target, checkpoint)
    rows = stored_rows(spark, target, stream.schema)
    batch_counts(rows, ["id"]).write.mode("overwrite").parquet(audit)
    return reduce_latest(rows.drop(FEED, BATCH), ["id"], "fetched_at")


def post_first_fetch_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                            max_files: int | None = None) -> DataFrame:
    """The first fetch of each post. It also wins when a later fetch landed before it."""
    stream = _file_stream(spark, landing, SCHEMAS["posts"], max_files=max_files)
    store_streams({"posts": stream}, target, checkpoint)
    return reduce_latest(stored_rows(spark, target, stream.schema), ["id"], "fetched_at", earliest=True).select(
        "id", "user_name", "date", "text", "retweets", "favorites", "fetched_at")


def click_hourly_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                        max_files: int | None = None) -> DataFrame:
    """Hourly clicks and attributions kept current as click files land.

    The running totals live in the streaming aggregation state (no watermark, so no late
    row is dropped). A batch stores the hours it changed, and an hour's last batch counts.
    """
    stream = _file_stream(spark, landing, SCHEMAS["click_log"], max_files=max_files)
    totals = stream.groupBy(trunc_ntz("click_time", "HOUR").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if(F.col("is_attributed") == 1).alias("attributed"))
    store_streams({"clicks": totals}, target, checkpoint, output_mode="update")
    return reduce_latest(stored_rows(spark, target, totals.schema), ["hour_start"], BATCH).drop(FEED, BATCH)


def discussion_stream(spark: SparkSession, posts_landing: str, comments_landing: str, target: str, checkpoint: str,
                      audit: str, max_files: int | None = None, link: str = "https://feed.example/") -> DataFrame:
    """One discussion table from two feeds with different layouts, posts and comments.

    Each feed is brought into the common layout while it streams. Of a post's fetches the
    newest counts. ``audit`` gets a row for each batch of a feed: entries held before, rows
    that arrived, entries held after.
    """
    posts = _file_stream(spark, posts_landing, SCHEMAS["posts"], max_files=max_files).select(
        F.concat(F.lit("p"), "id").alias("id"), F.col("text").alias("title"), F.concat(F.lit(link), "id").alias("url"),
        F.col("favorites").alias("score"), F.col("retweets").alias("comms_num"), F.col("date").alias("created"),
        F.coalesce("user_description", F.lit("")).alias("body"), F.col("fetched_at").alias("seen"))
    comments = _file_stream(spark, comments_landing, SCHEMAS["comments"], max_files=max_files).select(
        F.concat(F.lit("c"), "id").alias("id"), F.lit("Comment").alias("title"), F.lit("").alias("url"),
        F.col("toxicity_annotator_count").cast("long").alias("score"), F.lit(0).cast("long").alias("comms_num"),
        F.col("created_date").alias("created"), F.col("comment_text").alias("body"), F.col("created_date").alias("seen"))
    store_streams({"posts": posts, "comments": comments}, target, checkpoint)
    rows = stored_rows(spark, target, posts.schema)
    batch_counts(rows, ["id"]).write.mode("overwrite").parquet(audit)
    return reduce_latest(rows.drop(FEED, BATCH), ["id"], "seen").drop("seen")
