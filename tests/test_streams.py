"""Stream jobs against the batch answer, with restarts and replays."""

import uuid

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tablekit.plans.posts import current_posts
from tablekit.session import work_path
from tablekit.sources.tables import read_table
from tablekit.streaming import jobs


def same_rows(a, b):
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def land(df, folder, files, key):
    df.repartition(files, key).write.mode("append").parquet(folder)


@pytest.fixture
def base(spark):
    return work_path(spark, "tests", uuid.uuid4().hex)


def upsert(spark, base, max_files):
    return jobs.post_upsert_stream(spark, f"{base}/landing", f"{base}/t", f"{base}/c", f"{base}/a", max_files)


def check_audit(spark, base, posts):
    audit = spark.read.parquet(f"{base}/a").orderBy("batch").collect()
    assert sum(r.new_rows for r in audit) == posts.count()
    assert [r.old_count for r in audit] == [0, *[r.merged_count for r in audit[:-1]]]
    assert audit[-1].merged_count == posts.select("id").distinct().count()


def test_posts_that_land_late_and_out_of_order(spark, sf, base):
    posts = read_table(spark, sf, "posts")
    late = F.dayofmonth("fetched_at") % 2 == 1
    land(posts.where(late), f"{base}/landing", 4, F.col("id"))
    upsert(spark, base, 2)
    land(posts.where(~late), f"{base}/landing", 4, F.col("id"))
    same_rows(upsert(spark, base, 2), current_posts(posts))
    same_rows(upsert(spark, base, 2), current_posts(posts))
    check_audit(spark, base, posts)


def test_a_batch_that_stops_halfway_counts_once(spark, sf, base, monkeypatch):
    posts = read_table(spark, sf, "posts")
    land(posts, f"{base}/landing", 4, F.to_date("fetched_at"))
    write = DataFrameWriter.parquet

    def stopping(writer, path, *args, **options):
        write(writer, path, *args, **options)
        if path.endswith("batch=1"):
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(DataFrameWriter, "parquet", stopping)
        upsert(spark, base, 1)
    same_rows(upsert(spark, base, 1), current_posts(posts))
    check_audit(spark, base, posts)


def discussion(posts, comments):
    """The batch answer over both whole tables."""
    newest = current_posts(posts).select(
        F.concat(F.lit("p"), "id"), "text", F.concat(F.lit("https://feed.example/"), "id"), "favorites", "retweets", "date",
        F.coalesce("user_description", F.lit("")))
    said = comments.select(F.concat(F.lit("c"), "id"), F.lit("Comment"), F.lit(""), F.col("toxicity_annotator_count").cast("long"),
                           F.lit(0).cast("long"), "created_date", "comment_text")
    return newest.union(said)


def test_two_feeds_make_one_table(spark, sf, base):
    posts, comments = read_table(spark, sf, "posts"), read_table(spark, sf, "comments")

    def run():
        return jobs.discussion_stream(spark, f"{base}/p", f"{base}/q", f"{base}/t", f"{base}/c", f"{base}/a", max_files=2)

    early = F.col("id") % 3 == 0
    land(posts.where(early), f"{base}/p", 3, F.col("fetched_at"))
    comments.limit(0).write.parquet(f"{base}/q")  # the second feed has not begun yet
    same_rows(run(), discussion(posts.where(early), comments.limit(0)))
    land(comments, f"{base}/q", 3, F.col("id"))
    same_rows(run(), discussion(posts.where(early), comments))
    land(posts.where(~early), f"{base}/p", 3, F.col("fetched_at"))
    got = run()
    assert got.columns == ["id", "title", "url", "score", "comms_num", "created", "body"]
    same_rows(got, discussion(posts, comments))
    held = spark.read.parquet(f"{base}/a").groupBy("feed").agg(F.max("merged_count"), F.sum("new_rows")).collect()
    assert {tuple(r) for r in held} == {("posts", posts.select("id").distinct().count(), posts.count()),
                                        ("comments", comments.count(), comments.count())}


def test_no_files_give_an_empty_table(spark, sf, base):
    read_table(spark, sf, "posts").limit(0).write.parquet(f"{base}/landing")
    assert upsert(spark, base, 1).count() == 0
