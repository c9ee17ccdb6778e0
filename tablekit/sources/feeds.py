"""News feeds: items of saved RSS files, merged into an archive without repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.session import fresh_path
from tablekit.streaming.tables import read_table_or_none

ITEM = "title string, pubDate string, guid string, link string, description string"
FIELDS = ["title", "pub_date", "guid", "link", "description"]


def read_feed_items(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct items of all feed files below a folder, texts unchanged; items that lack a field are skipped."""
    items = (spark.read.format("xml").schema(ITEM).option("rowTag", "item").option("ignoreSurroundingSpaces", False)
             .option("nullValue", "\0").option("recursiveFileLookup", True).load(folder))
    # Dates come as "Sat, 09 Jan 2027 10:00:00 GMT"; the weekday adds nothing.
    date = F.try_to_timestamp(F.regexp_extract("pubDate", r"(\d+ \w+ \d+ [\d:]+) GMT", 1), F.lit("dd MMM yyyy HH:mm:ss"))
    return items.withColumn("pub_date", date.cast("timestamp_ntz")).select(FIELDS).dropna().distinct()


def merge_items(items: DataFrame, archive: str, report: str) -> DataFrame:
    """Adds the items that the archive doesn't hold yet and returns the archive.

    New items are stored first and then appended, so a merge can be repeated. One row
    of ``report`` tells how many items there were before, how many are new, and the sum.
    """
    spark = items.sparkSession
    stored = read_table_or_none(spark, archive)
    before = 0 if stored is None else stored.count()
    new = items if stored is None else items.join(stored, FIELDS, "anti")
    staged = fresh_path(spark, "stage", "feed_items")
    new.write.parquet(staged)
    fresh = spark.read.parquet(staged)
    fresh.write.mode("append").parquet(archive)
    added = fresh.count()
    spark.range(1).select(F.lit(before).alias("before"), F.lit(added).alias("new"),
                          F.lit(before + added).alias("after")).write.mode("append").parquet(report)
    return spark.read.parquet(archive)
