"""Tables that streams keep current: plain Parquet, one folder for each micro-batch.

A micro-batch is written under its number, so a replayed one takes the place of itself
and a run that stops halfway leaves nothing behind that a restart doesn't mend. Nothing is
merged while writing. Readers reduce the rows to one per key with an ordinary aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

# Columns that Spark reads from the folder names.
FEED, BATCH = "feed", "batch"


def read_table_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def reduce_latest(df: DataFrame, keys: Sequence[str], version: str, earliest: bool = False) -> DataFrame:
    """One row per key: the row with the greatest (or smallest) ``version``.

    ``max_by``/``min_by`` aggregate partially on the map side, so a key holding
    many rows is reduced before the shuffle.
    """
    pick = F.min_by if earliest else F.max_by
    row = pick(F.struct(*[F.col(c) for c in df.columns]), F.col(version)).alias("__row")
    return df.groupBy(*keys).agg(row).select("__row.*")


def store_streams(feeds: Mapping[str, DataFrame], target: str, checkpoint: str, output_mode: str = "append") -> None:
    """Store everything that is there now of each stream, all of one layout, in ``target``.

    Each feed is a query of its own with its own saved progress, so one that has ended,
    paused or failed doesn't hold up the others. A failure is raised once all have stopped.
    """
    def store(feed: str):
        return lambda batch, number: batch.write.mode("overwrite").parquet(f"{target}/{FEED}={feed}/{BATCH}={number}")

    queries = [stream.writeStream.foreachBatch(store(feed)).outputMode(output_mode).option(
        "checkpointLocation", f"{checkpoint}/{feed}").trigger(availableNow=True).start() for feed, stream in feeds.items()]
    failed = []
    for query in queries:
        try:
            query.awaitTermination()
        except Exception as error:
            failed.append(error)
    if failed:
        raise failed[0]


def stored_rows(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """All rows stored so far, with their ``feed`` and ``batch``; none if no batch has arrived yet."""
    layout = StructType(schema.fields).add(FEED, "string").add(BATCH, "long")
    rows = read_table_or_none(spark, target, layout)
    return spark.createDataFrame([], layout) if rows is None else rows


def batch_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each stored batch of a feed: keys held before it, rows it brought, and keys held after it."""
    first = rows.groupBy(FEED, *keys).agg(F.min(BATCH).alias(BATCH)).groupBy(FEED, BATCH).agg(F.count(F.lit(1)).alias("fresh"))
    brought = rows.groupBy(FEED, BATCH).agg(F.count(F.lit(1)).alias("new_rows"))
    upto = Window.partitionBy(FEED).orderBy(BATCH).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = F.sum(F.coalesce("fresh", F.lit(0))).over(upto)
    return brought.join(first, [FEED, BATCH], "left").withColumn("merged_count", held).select(
        FEED, BATCH, (F.col("merged_count") - F.coalesce("fresh", F.lit(0))).alias("old_count"), "new_rows", "merged_count")
