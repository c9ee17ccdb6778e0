"""Collected-post jobs: the current table (newest fetch per post), profiles,
activity, hashtags, links, sentiment, author overlap, collection audits,
latent topics and hashtag growth fits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions import text as T
from tablekit.operators import profile, reshape
from tablekit.session import materialize
from tablekit.sources.tables import SCHEMAS, read_table
from tablekit.streaming.tables import reduce_latest

# Default polarity lexicon for post sentiment (a caller may pass another).
LEXICON = {"good": 1, "nice": 1, "happy": 1, "fine": 1, "thanks": 1, "great": 2, "love": 2, "wonderful": 2,
           "best": 2, "bad": -1, "sad": -1, "angry": -1, "ugly": -1, "boring": -1, "awful": -2, "hate": -2,
           "terrible": -2, "stupid": -2, "idiot": -2, "worst": -2}
POST_COLUMNS = [f.name for f in SCHEMAS["posts"].fields]


def current_posts(posts: DataFrame) -> DataFrame:
    """One row per post id: the fetch with the greatest fetched_at."""
    return reduce_latest(posts, ["id"], "fetched_at")


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_posts(read_table(spark, root, "posts"))


def post_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row of the most recent collection day."""
    p = read_table(spark, root, "posts")
    last_day = p.select(F.max(F.to_date("fetched_at"))).scalar()
    return p.filter(F.to_date("fetched_at") == last_day).select("id", "user_name", "retweets", "favorites",
                                                                "fetched_at")


POST_LATEST_SNAPSHOT_SQL = """
SELECT id, user_name, retweets, favorites, fetched_at FROM posts
WHERE CAST(fetched_at AS DATE) = (SELECT max(CAST(fetched_at AS DATE)) FROM posts)
"""

CURRENT_POSTS_SQL = "SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1"


def post_author_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Authors active in the first calendar month present, later, or both."""
    c = _current(spark, root)
    first_month = c.select(F.min(F.trunc(F.to_date("date"), "month"))).scalar()
    early = F.trunc(F.to_date("date"), "month") == first_month
    g = c.groupBy("user_name").agg(F.max(early).alias("in_early"), F.max(~early).alias("in_late"))
    grp = F.when(F.col("in_early") & F.col("in_late"), "both").when(F.col("in_early"), "early_only") \
        .otherwise("late_only")
    return g.withColumn("group", grp)


POST_AUTHOR_OVERLAP_SQL = f"""
WITH c AS ({CURRENT_POSTS_SQL}),
f AS (SELECT min(date_trunc('month', date)) AS m FROM c),
g AS (SELECT user_name, bool_or(date_trunc('month', date) = m) AS in_early,
             bool_or(date_trunc('month', date) <> m) AS in_late FROM c, f GROUP BY user_name)
SELECT user_name, in_early, in_late,
  CASE WHEN in_early AND in_late THEN 'both' WHEN in_early THEN 'early_only' ELSE 'late_only' END AS "group" FROM g
"""


def post_fetch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per collection day: distinct posts held before, rows and ids arriving, and held after."""
    p = read_table(spark, root, "posts").withColumn("run_date", F.to_date("fetched_at"))
    firsts = p.groupBy("id").agg(F.min("run_date").alias("first_day")).groupBy("first_day").agg(
        F.count(F.lit(1)).alias("new_first"))
    runs = p.groupBy("run_date").agg(F.count(F.lit(1)).alias("new_rows"), F.count_distinct("id").alias("new_ids"))
    x = runs.join(firsts, runs.run_date == firsts.first_day, "left").fillna(0, ["new_first"])
    # One row per collection day: a running sum over days is bounded by the calendar.
    upto = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.withColumn("merged_count", F.sum("new_first").over(upto))
    return x.select("run_date", (F.col("merged_count") - F.col("new_first")).cast("long").alias("old_count"),
                    "new_rows", "new_ids", F.col("merged_count").cast("long"))


def post_engagement_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Posts, retweets and favourites known on each date and their increase over the date before.

    A post counts from its first fetch on, with the counters of its latest fetch so far. Only
    what a fetch changed is added up by date, so a post costs nothing on dates without one.
    """
    counters = ["retweets", "favorites"]
    states = read_table(spark, root, "posts").groupBy("id", F.to_date("fetched_at").alias("date")).agg(
        F.max_by(F.struct(*counters), "fetched_at").alias("state"))
    before = Window.partitionBy("id").orderBy("date")
    changes = states.withColumn("old", F.lag("state").over(before)).groupBy("date").agg(
        F.count_if(F.col("old").isNull()).alias("new_posts"),
        *[F.sum(F.col(f"state.{c}") - F.coalesce(F.col(f"old.{c}"), F.lit(0))).alias(f"new_{c}") for c in counters])
    changes = materialize(changes, "changes")
    dates = changes.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("date"))
    news = ["new_posts", *[f"new_{c}" for c in counters]]
    # One row for each date: a running sum over dates is bounded by the calendar.
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dates.join(changes, "date", "left").fillna(0, news).select(
        "date", *[F.sum(c).over(upto).alias(c.removeprefix("new_")) for c in news], *news)


POST_ENGAGEMENT_TIMELINE_SQL = """
WITH d AS (SELECT unnest(generate_series(min(fetched_at)::DATE, max(fetched_at)::DATE, INTERVAL 1 DAY))::DATE AS date FROM posts),
s AS (SELECT DISTINCT d.date, id, arg_max(retweets, fetched_at) AS r, arg_max(favorites, fetched_at) AS f
      FROM d JOIN posts ON fetched_at::DATE <= d.date GROUP BY d.date, id),
t AS (SELECT date, count(*) AS posts, sum(r)::BIGINT AS retweets, sum(f)::BIGINT AS favorites FROM s GROUP BY date)
SELECT *, posts - coalesce(lag(posts) OVER w, 0) AS new_posts, retweets - coalesce(lag(retweets) OVER w, 0) AS new_retweets,
  favorites - coalesce(lag(favorites) OVER w, 0) AS new_favorites FROM t WINDOW w AS (ORDER BY date)
"""


POST_FETCH_AUDIT_SQL = """
WITH p AS (SELECT id, CAST(fetched_at AS DATE) AS d FROM posts),
f AS (SELECT id, min(d) AS fd FROM p GROUP BY id),
r AS (SELECT d AS run_date, count(*) AS new_rows, count(DISTINCT id) AS new_ids FROM p GROUP BY d)
SELECT run_date, (SELECT count(*) FROM f WHERE fd < run_date) AS old_count, new_rows, new_ids,
  (SELECT count(*) FROM f WHERE fd <= run_date) AS merged_count FROM r
"""


def post_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.missing_profile(read_table(spark, root, "posts"))


def post_unique_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.unique_profile(read_table(spark, root, "posts"))


TOP_VALUE_COLUMNS = ["user_name", "user_location", "source", "user_verified", "is_retweet"]


def post_top_values(spark: SparkSession, root: str) -> DataFrame:
    return profile.top_value_profile(read_table(spark, root, "posts"), TOP_VALUE_COLUMNS)


POST_TOP_VALUES_SQL = " UNION ALL ".join(f"""
SELECT * FROM (SELECT '{c}' AS column_name,
  (SELECT lower_v FROM (SELECT v AS lower_v, count(*) n FROM (SELECT CAST({c} AS VARCHAR) v FROM posts)
     WHERE v IS NOT NULL GROUP BY v ORDER BY n DESC, v LIMIT 1)) AS top_value,
  (SELECT max(n) FROM (SELECT count(*) n FROM posts WHERE {c} IS NOT NULL GROUP BY {c})) AS top_count,
  100.0 * (SELECT max(n) FROM (SELECT count(*) n FROM posts WHERE {c} IS NOT NULL GROUP BY {c}))
    / nullif((SELECT count({c}) FROM posts), 0) AS top_percent)""" for c in TOP_VALUE_COLUMNS)


def post_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    c = _current(spark, root)
    g = c.groupBy(F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("user_name").alias("authors"),
        F.avg(F.col("is_retweet").cast("double")).alias("retweet_share"),
        F.coalesce(F.sum("favorites"), F.lit(0)).cast("long").alias("favorites_sum"),
        F.coalesce(F.sum("retweets"), F.lit(0)).cast("long").alias("retweets_sum"))
    return g.select("day", F.weekday("day").alias("weekday"), "posts", "authors", "retweet_share",
                    "favorites_sum", "retweets_sum")


POST_DAILY_ACTIVITY_SQL = f"""
WITH c AS ({CURRENT_POSTS_SQL})
SELECT CAST(date AS DATE) AS day, (isodow(CAST(date AS DATE)) - 1)::INT AS weekday, count(*) AS posts,
  count(DISTINCT user_name) AS authors, avg(is_retweet::INT::DOUBLE) AS retweet_share,
  coalesce(sum(favorites), 0)::BIGINT AS favorites_sum, coalesce(sum(retweets), 0)::BIGINT AS retweets_sum
FROM c GROUP BY 1, 2
"""


def post_hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    c = _current(spark, root).select("id", "user_name", F.explode("hashtags").alias("hashtag"))
    c = c.filter(F.col("hashtag").isNotNull())
    per_post = c.groupBy("hashtag", "id", "user_name").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("hashtag").agg(F.sum("n").cast("long").alias("uses"),
                                           F.count(F.lit(1)).alias("posts"),
                                           F.count_distinct("user_name").alias("authors"))


POST_HASHTAG_COUNTS_SQL = f"""
WITH c AS ({CURRENT_POSTS_SQL}), t AS (SELECT id, user_name, unnest(hashtags) AS hashtag FROM c)
SELECT hashtag, count(*) AS uses, count(DISTINCT id) AS posts, count(DISTINCT user_name) AS authors
FROM t WHERE hashtag IS NOT NULL GROUP BY hashtag
"""

LINK = r"https?://(?U)\S*"


def post_link_hosts(spark: SparkSession, root: str) -> DataFrame:
    c = _current(spark, root)
    links = c.select("id", F.explode(T.runs("text", LINK)).alias("link"))
    host = F.lower(F.regexp_extract("link", r"^https?://([^/?#:]*)", 1))
    h = links.select("id", host.alias("host")).filter(F.length("host") > 0)
    per_post = h.groupBy("host", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("host").agg(F.sum("n").cast("long").alias("links"), F.count(F.lit(1)).alias("posts"))


def sentiment_scores(df: DataFrame, text: str, lexicon: dict[str, int] = LEXICON) -> DataFrame:
    """Sum of lexicon values over the text's tokens and a Positive/Negative/Neutral label."""
    lex = F.create_map(*[F.lit(x) for kv in lexicon.items() for x in kv])
    vals = F.transform(T.lexicon_tokens(text), lambda t: F.coalesce(F.try_element_at(lex, t), F.lit(0)))
    score = F.aggregate(vals, F.lit(0), lambda acc, v: acc + v)
    label = F.when(score > 0, "Positive").when(score < 0, "Negative").otherwise("Neutral")
    return df.withColumn("score", score).withColumn("label", label)


def post_author_sentiment(spark: SparkSession, root: str) -> DataFrame:
    s = sentiment_scores(_current(spark, root), "text")
    return s.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("score").alias("mean_score"),
        F.avg((F.col("label") == "Positive").cast("double")).alias("positive_share"),
        F.avg((F.col("label") == "Negative").cast("double")).alias("negative_share"))


POST_AUTHOR_SENTIMENT_SQL = f"""
WITH c AS ({CURRENT_POSTS_SQL}),
l(term, v) AS (VALUES {", ".join(f"('{k}', {v})" for k, v in LEXICON.items())}),
t AS (SELECT id, user_name, unnest(regexp_extract_all(lower(text), '[\\p{{L}}'']+')) AS term FROM c),
s AS (SELECT c.id, c.user_name, coalesce(sum(l.v), 0) AS score FROM c LEFT JOIN t ON c.id = t.id
      LEFT JOIN l ON t.term = l.term GROUP BY c.id, c.user_name)
SELECT user_name, count(*) AS posts, avg(score) AS mean_score, avg((score > 0)::INT::DOUBLE) AS positive_share,
  avg((score < 0)::INT::DOUBLE) AS negative_share FROM s GROUP BY user_name
"""


def post_topics_lsa(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Truncated SVD of the (uncentred) post-term count matrix, computed by MLlib's
    distributed SVD over rows indexed by post id; each post's strongest component
    and its score (the row of U scaled by the singular values)."""
    from pyspark.mllib.linalg import Vectors as OldVectors
    from pyspark.mllib.linalg.distributed import IndexedRow, IndexedRowMatrix

    c = _current(spark, root).select("id", F.filter(T.word_tokens("text", 3),
                                                    lambda t: ~t.rlike(r"^\p{N}+$")).alias("tokens"))
    cv = CountVectorizer(inputCol="tokens", outputCol="tf", vocabSize=(1 << 31) - 1, minDF=2).fit(c)
    x = cv.transform(c).select("id", "tf")
    # The SVD makes one pass over the rows per iteration, so they are kept
    # (spilling to disk) instead of re-tokenised every pass.
    rows = x.rdd.map(lambda r: IndexedRow(int(r["id"]), OldVectors.fromML(r["tf"]))) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    svd = IndexedRowMatrix(rows).computeSVD(k, computeU=True)
    sing = [float(v) for v in svd.s.toArray()]
    u = svd.U.rows.map(lambda ir: (int(ir.index), [float(v) for v in ir.vector.toArray()]))
    scores = spark.createDataFrame(u, "id bigint, u array<double>").select(
        "id", F.zip_with("u", F.array(*[F.lit(v) for v in sing]), lambda a, b: a * b).alias("s"))
    mags = F.transform("s", lambda v: F.abs(v))
    pos = F.array_position(mags, F.array_max(mags))
    return scores.select("id", (pos - 1).cast("int").alias("topic"), F.element_at("s", pos.cast("int")).alias("score"))


def hashtag_daily_cumulative(current: DataFrame, min_dates: int = 5) -> DataFrame:
    """(hashtag, t, y): cumulative posts using the tag per day from its first day to
    the last post date in the table, for tags used on at least ``min_dates`` dates."""
    tags = current.select("id", F.to_date("date").alias("d"), F.explode("hashtags").alias("hashtag")) \
        .filter(F.col("hashtag").isNotNull()).dropDuplicates(["hashtag", "id"])
    daily = tags.groupBy("hashtag", "d").agg(F.count(F.lit(1)).alias("n"))
    last_day = current.select(F.max(F.to_date("date"))).scalar()
    spans = daily.groupBy("hashtag").agg(F.min("d").alias("first"), F.count(F.lit(1)).alias("dates")) \
        .filter(F.col("dates") >= min_dates)
    grid = spans.select("hashtag", "first", F.explode(F.sequence("first", last_day)).alias("d"))
    x = grid.join(daily, ["hashtag", "d"], "left").fillna(0, ["n"])
    run = Window.partitionBy("hashtag").orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return x.select("hashtag", F.datediff("d", "first").alias("t"),
                    F.sum("n").over(run).cast("double").alias("y"))


def _fit_exponential(pdf: pd.DataFrame) -> pd.DataFrame:
    """Least squares of y = a exp(b t) on the raw scale by damped Gauss-Newton,
    started from the straight-line fit of ln y; never worse than that start."""
    t = pdf["t"].to_numpy(float)
    y = pdf["y"].to_numpy(float)
    ok = y > 0
    slope, intercept = np.polyfit(t[ok], np.log(y[ok]), 1) if ok.sum() >= 2 else (0.0, np.log(max(y.max(), 1e-9)))
    a, b = float(np.exp(intercept)), float(slope)

    def sse(a_, b_):
        with np.errstate(over="ignore", invalid="ignore"):
            r = y - a_ * np.exp(b_ * t)
        v = float(np.sum(r * r))
        return v if np.isfinite(v) else np.inf

    best = sse(a, b)
    for _ in range(100):
        e = np.exp(b * t)
        r = y - a * e
        jac = np.column_stack([e, a * t * e])
        step, *_ = np.linalg.lstsq(jac, r, rcond=None)
        lam, improved = 1.0, False
        while lam > 1e-6:
            na, nb = a + lam * step[0], b + lam * step[1]
            cand = sse(na, nb)
            if na > 0 and cand < best:
                a, b, best, improved = na, nb, cand, True
                break
            lam /= 2
        if not improved or abs(step).max() < 1e-12:
            break
    horizon = float(t.max()) + 7
    return pd.DataFrame({"hashtag": [pdf["hashtag"].iloc[0]], "a": [a], "b": [b], "sse": [best],
                         "forecast": [a * np.exp(b * horizon)]})


def post_hashtag_growth_fit(spark: SparkSession, root: str) -> DataFrame:
    """Exponential growth per hashtag; each tag's short daily series is fitted in
    its own group (one row per day since its first use)."""
    series = hashtag_daily_cumulative(_current(spark, root))
    return series.groupBy("hashtag").applyInPandas(
        _fit_exponential, "hashtag string, a double, b double, sse double, forecast double")



def nested_post_schema():
    """Declared schema of a landed post document: user fields nested under 'user'."""
    from pyspark.sql import types as T2
    posts = {f.name: f.dataType for f in SCHEMAS["posts"].fields}
    user = T2.StructType([T2.StructField(n[len("user_"):], posts[n], True)
                          for n in posts if n.startswith("user_")])
    top = [T2.StructField(n, posts[n], True) for n in posts if not n.startswith("user_")]
    return T2.StructType(top + [T2.StructField("user", user, True)])


def read_nested_posts(spark: SparkSession, path: str) -> DataFrame:
    """Flatten landed post documents into the collected-posts layout."""
    from tablekit.sources.files import flatten, read_json_documents
    docs = read_json_documents(spark, path, nested_post_schema())
    flat = docs.select(*[c for c in docs.columns if c != "user"], *flatten(docs, "user", "user_"))
    return flat.select(*POST_COLUMNS)


def union_collectors(a: DataFrame, b: DataFrame) -> DataFrame:
    """Posts from two collectors aligned by name: b's full_text and created_at are
    text and date, and b lacks user_description."""
    from tablekit.sources.files import union_aligned
    cols = ["id", "user_name", "user_description", "date", "text", "fetched_at"]
    return union_aligned({"a": a, "b": b}, {"b": {"full_text": "text", "created_at": "date"}},
                         columns=cols, tag="collector")


def post_source_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Posting client against retweet flag over the current posts: contingency
    counts and each cell's share of its client."""
    return reshape.crosstab(_current(spark, root), "source", "is_retweet")


POST_SOURCE_CROSSTAB_SQL = """
WITH c AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
SELECT source, is_retweet, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER (PARTITION BY source) AS row_share
FROM c GROUP BY source, is_retweet
"""


def post_top_authors_monthly(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Monthly posts and words of the authors with the most posts, ties at the last place included."""
    posts = _current(spark, root).select("user_name", F.trunc("date", "month").alias("month"),
                                         F.size(T.runs("text", T.NON_SPACE_RUN)).alias("words"))
    totals = posts.groupBy("user_name").agg(F.count(F.lit(1)).alias("author_posts"))
    least = totals.orderBy(F.desc("author_posts")).limit(top).agg(F.min("author_posts").alias("least"))
    leaders = totals.join(F.broadcast(least), F.col("author_posts") >= F.col("least")).drop("least")
    monthly = posts.groupBy("user_name", "month").agg(F.count(F.lit(1)).alias("posts"), F.sum("words").alias("words"))
    return monthly.join(leaders, "user_name").select("user_name", "month", "posts", "words", "author_posts")


# Country of the usual spellings of a location, lower-cased and trimmed (a caller may pass others).
COUNTRIES = {
    "lagos": "Nigeria", "lagos, nigeria": "Nigeria", "abuja, nigeria": "Nigeria", "ibadan": "Nigeria",
    "port harcourt": "Nigeria", "london, england": "United Kingdom", "paris": "France", "paris, france": "France",
    "berlin": "Germany", "nairobi": "Kenya", "toronto, ontario": "Canada", "são paulo": "Brazil",
    "kraków, polska": "Poland", "new delhi, india": "India", "sydney, nsw": "Australia", "ljubljana": "Slovenia"}


def post_country_activity(spark: SparkSession, root: str, countries: dict[str, str] = COUNTRIES) -> DataFrame:
    """Current posts, their authors and engagement per country of the author's free-text location.

    Places without a country are 'Other', missing locations 'Unknown'.
    """
    place = F.lower(F.regexp_replace("user_location", r"(?U)^\s+|\s+$", ""))
    mapping = F.create_map(*[F.lit(x) for pair in countries.items() for x in pair])
    country = F.when(F.col("user_location").isNull(), "Unknown").otherwise(F.coalesce(mapping[place], F.lit("Other")))
    found = _current(spark, root).groupBy(country.alias("country")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("user_name").alias("authors"),
        F.sum("retweets").alias("retweets_sum"), F.sum("favorites").alias("favorites_sum"))
    # One row per country of the mapping at most, so one window over all of them is small.
    return found.withColumn("post_share", F.col("posts") / F.sum("posts").over(Window.partitionBy()))


POST_COUNTRY_ACTIVITY_SQL = f"""
WITH c AS ({CURRENT_POSTS_SQL}),
m(place, country) AS (VALUES {", ".join(f"('{p}', '{c}')" for p, c in COUNTRIES.items())})
SELECT CASE WHEN user_location IS NULL THEN 'Unknown' ELSE coalesce(m.country, 'Other') END AS country,
       count(*) AS posts, count(DISTINCT user_name) AS authors, sum(retweets) AS retweets_sum,
       sum(favorites) AS favorites_sum, count(*) / (SELECT count(*) FROM c) AS post_share
FROM c LEFT JOIN m ON lower(regexp_replace(user_location, '^\\s+|\\s+$', '', 'g')) = place
GROUP BY 1
"""
