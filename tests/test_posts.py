import pytest
from pyspark.sql import functions as F

from tablekit.plans import posts as P
from tests.oracle import assert_matches_sql, assert_same_rows, duckdb_frame

CASES = [
    (P.post_latest_snapshot, P.POST_LATEST_SNAPSHOT_SQL),
    (P.post_author_overlap, P.POST_AUTHOR_OVERLAP_SQL),
    (P.post_fetch_audit, P.POST_FETCH_AUDIT_SQL),
    (P.post_top_values, P.POST_TOP_VALUES_SQL),
    (P.post_daily_activity, P.POST_DAILY_ACTIVITY_SQL),
    (P.post_hashtag_counts, P.POST_HASHTAG_COUNTS_SQL),
    (P.post_author_sentiment, P.POST_AUTHOR_SENTIMENT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(fn(spark, root), root, sql)


def test_missing_and_unique_profiles(spark, odd):
    miss = P.post_missing_profile(spark, odd).toPandas().set_index("column_name")
    exp = duckdb_frame(odd, "SELECT count(*) - count(user_location) AS m, count(*) AS n FROM posts")
    assert miss.loc["user_location", "missing"] == exp.m[0]
    assert miss.loc["hashtags", "data_type"] == "array<string>"
    uniq = P.post_unique_profile(spark, odd).toPandas().set_index("column_name")
    exp = duckdb_frame(odd, "SELECT count(DISTINCT id) d, count(DISTINCT hashtags) h, count(hashtags) hn FROM posts")
    assert uniq.loc["id", "distinct_values"] == exp.d[0]
    assert uniq.loc["hashtags", "distinct_values"] == exp.h[0] and uniq.loc["hashtags", "non_null"] == exp.hn[0]


def test_link_hosts(spark):
    # Made-up post texts for the test.
    rows = [(1, "see https://Example.com/a and http://x.org?q=1 end", "2026-01-01 00:00:00"),
            (2, "https://example.com:8080/p https:///nohost", "2026-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "id bigint, text string, f string").withColumn(
        "fetched_at", F.to_timestamp_ntz("f"))
    links = df.select("id", F.explode(P.T.runs("text", P.LINK)).alias("link"))
    hosts = sorted(r[0] for r in links.select(F.lower(F.regexp_extract("link", r"^https?://([^/?#:]*)", 1))).collect())
    assert hosts == ["", "example.com", "example.com", "x.org"]


def test_growth_fit_beats_log_line(spark, sf):
    got = P.post_hashtag_growth_fit(spark, sf).toPandas()
    series = P.hashtag_daily_cumulative(P._current(spark, sf)).toPandas()
    import numpy as np
    for _, r in got.iterrows():
        s = series[series.hashtag == r.hashtag]
        b, a = np.polyfit(s.t, np.log(s.y), 1)
        base = float(((s.y - np.exp(a) * np.exp(b * s.t)) ** 2).sum())
        assert r.sse <= base + 1e-9 and r.a > 0
