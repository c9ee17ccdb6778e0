"""Movie-rating jobs: catalogue cleaning, leave-one-out splits, baseline,
neighbourhood, content, hybrid and latent-factor predictors, top-N lists and
their evaluation, fuzzy title matching and near-duplicate search.

Ratings stay long (user, movie, rating). Item-item sums over shared users come
from distributed block-matrix products over the (bounded) catalogue; per-user
work is bounded by the user's own ratings; nothing enumerates all pairs of a
user's or a movie's ratings.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from tablekit.operators.factorization import fit_factorization_machine
from tablekit.operators.metrics import regression_metrics
from tablekit.operators.ordering import dense_codes
from tablekit.operators.similarity import (block_top_k, gram_products, hyperplane_codes, lsh_candidates,
                                           segment_candidates)
from tablekit.session import bounded_broadcast, materialize
from tablekit.sources.tables import GENRES, read_table

CATALOGUE_BOUND = 100_000


def _ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movie_ratings")


def _movies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movies")


def genre_list() -> F.Column:
    """Names of the genre flags equal to 1, in catalogue column order (null flag = 0)."""
    return F.filter(F.array(*[F.when(F.col(g) == 1, F.lit(g)) for g in GENRES]), lambda x: x.isNotNull())


def movie_genre_labels(spark: SparkSession, root: str) -> DataFrame:
    m = _movies(spark, root).select("movie_id", genre_list().alias("genres"))
    return m.select("movie_id", "genres", F.array_join("genres", "|").alias("genre_text"),
                    F.size("genres").cast("int").alias("n_genres"))


MOVIE_GENRE_LABELS_SQL = "SELECT movie_id, list_filter([" + ", ".join(
    f"CASE WHEN {g} = 1 THEN '{g}' END" for g in GENRES) + "], lambda x: x IS NOT NULL) AS genres, " \
    "array_to_string(list_filter([" + ", ".join(f"CASE WHEN {g} = 1 THEN '{g}' END" for g in GENRES) + \
    "], lambda x: x IS NOT NULL), '|') AS genre_text, len(list_filter([" + ", ".join(
        f"CASE WHEN {g} = 1 THEN '{g}' END" for g in GENRES) + "], lambda x: x IS NOT NULL))::INT AS n_genres FROM movies"


def movie_title_parts(spark: SparkSession, root: str) -> DataFrame:
    """Clean name, year from a trailing ' (YYYY)', ', The' moved to the front, release date."""
    m = _movies(spark, root)
    has_year = F.col("title").rlike(r" \(\d{4}\)$")
    base = F.when(has_year, F.regexp_extract("title", r"^(.*) \(\d{4}\)$", 1)).otherwise(F.col("title"))
    base = F.trim(base)
    name = F.when(base.endswith(", The"), F.concat(F.lit("The "), F.expr("substring(__b, 1, char_length(__b) - 5)"))) \
        .otherwise(base)
    year = F.when(has_year, F.regexp_extract("title", r" \((\d{4})\)$", 1).cast("int"))
    release = F.try_to_timestamp(F.col("release_date"), F.lit("dd-MMM-yyyy")).cast("date")
    return m.withColumn("__b", base).select("movie_id", name.alias("name"), year.alias("year"), release.alias("release"))


MOVIE_TITLE_PARTS_SQL = r"""
WITH b AS (SELECT movie_id, title, regexp_matches(title, ' \(\d{4}\)$') AS hy,
  trim(CASE WHEN regexp_matches(title, ' \(\d{4}\)$') THEN regexp_extract(title, '^(.*) \(\d{4}\)$', 1) ELSE title END) AS b,
  release_date FROM movies)
SELECT movie_id, CASE WHEN suffix(b, ', The') THEN 'The ' || b[1:length(b) - 5] ELSE b END AS name,
  CASE WHEN hy THEN regexp_extract(title, ' \((\d{4})\)$', 1)::INT END AS year,
  try_strptime(release_date, '%d-%b-%Y')::DATE AS release FROM b
"""


def leave_one_out(ratings: DataFrame) -> DataFrame:
    """Adds split: each user's latest rating (ties to the greatest movie_id) is
    'held_out' when the user has at least two ratings; every other row is 'train'."""
    last = ratings.groupBy("user_id").agg(F.max(F.struct("unix_timestamp", "movie_id")).alias("__m"),
                                          F.count(F.lit(1)).alias("__n"))
    x = ratings.join(last, "user_id")
    held = (F.col("__n") >= 2) & (F.col("unix_timestamp") == F.col("__m.unix_timestamp")) & \
        (F.col("movie_id") == F.col("__m.movie_id"))
    return x.select("user_id", "movie_id", "rating", "unix_timestamp",
                    F.when(held, "held_out").otherwise("train").alias("split"))


def rating_leave_one_out(spark: SparkSession, root: str) -> DataFrame:
    return leave_one_out(_ratings(spark, root))


RATING_LEAVE_ONE_OUT_SQL = """
SELECT user_id, movie_id, rating, unix_timestamp,
  CASE WHEN count(*) OVER (PARTITION BY user_id) >= 2 AND row_number() OVER (PARTITION BY user_id
       ORDER BY unix_timestamp DESC, movie_id DESC) = 1 THEN 'held_out' ELSE 'train' END AS split
FROM movie_ratings
"""


def _split(spark, root):
    s = leave_one_out(_ratings(spark, root))
    return s.filter(F.col("split") == "train"), s.filter(F.col("split") == "held_out")


def movie_mean_predictions(train: DataFrame, held: DataFrame) -> DataFrame:
    means = train.groupBy("movie_id").agg(F.avg("rating").alias("mm"))
    fallback = F.lit(means.agg(F.avg("mm")).first()[0]).cast("double")
    return held.join(means, "movie_id", "left").select(
        "user_id", "movie_id", "rating", F.coalesce(F.col("mm"), fallback).alias("prediction"))


def movie_mean_baseline(spark: SparkSession, root: str) -> DataFrame:
    return movie_mean_predictions(*_split(spark, root))


MOVIE_MEAN_BASELINE_SQL = f"""
WITH s AS ({RATING_LEAVE_ONE_OUT_SQL}),
m AS (SELECT movie_id, avg(rating) AS mm FROM s WHERE split = 'train' GROUP BY movie_id),
f AS (SELECT avg(mm) AS fb FROM m)
SELECT user_id, movie_id, rating, coalesce(mm, fb) AS prediction FROM s LEFT JOIN m USING (movie_id), f
WHERE split = 'held_out'
"""


def leave_self_out_movie_mean(ratings: DataFrame) -> DataFrame:
    """Prediction per rating: mean of the movie's other ratings, else of all other ratings."""
    stats = ratings.groupBy("movie_id").agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n"))
    tot = ratings.agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n")).first()
    x = ratings.join(stats, "movie_id")
    pred = F.when(F.col("n") > 1, (F.col("s") - F.col("rating")) / (F.col("n") - 1)) \
        .otherwise(F.try_divide(F.lit(float(tot["s"] or 0)) - F.col("rating"), F.lit(float((tot["n"] or 0) - 1))))
    return x.select("user_id", "movie_id", "rating", pred.alias("prediction"))


def fraction_concordant(pred: DataFrame) -> float | None:
    """Mean over users of nc / (nc + nd) for pairs of the user's ratings with
    different true values; ties in prediction count as discordant.

    Counted without forming pairs. Ratings are coded in order, and two different codes
    part at one binary digit. Among a user's ratings that agree above a digit, those with
    a 1 there are the higher ones, so running counts of the 0s in order of prediction
    give the concordant pairs.
    """
    codes = materialize(dense_codes(pred, "rating"), "rating_codes")
    top = codes.agg(F.max("code")).first()[0]
    if not top:
        return None
    digits = F.array(*[F.struct(F.lit(d).alias("digit"), F.shiftright("code", d + 1).alias("above"),
                                F.shiftright("code", d).bitwiseAND(1).alias("one")) for d in range(top.bit_length())])
    parted = pred.join(bounded_broadcast(codes), "rating").select("user_id", "prediction", F.inline(digits))
    group = ["user_id", "digit", "above"]
    counts = parted.groupBy(*group, "prediction").agg(F.sum("one").alias("high"), F.sum(1 - F.col("one")).alias("low"))
    before = Window.partitionBy(*group).orderBy("prediction").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("lower_before", F.coalesce(F.sum("low").over(before), F.lit(0)))
    pairs = counts.groupBy(*group).agg(F.sum(F.col("high") * F.col("lower_before")).alias("concordant"),
                                       (F.sum("high") * F.sum("low")).alias("pairs"))
    per_user = pairs.groupBy("user_id").agg((F.sum("concordant") / F.nullif(F.sum("pairs"), F.lit(0))).alias("share"))
    return per_user.agg(F.avg("share")).first()[0]


def rating_accuracy_metrics(spark: SparkSession, root: str) -> DataFrame:
    pred = leave_self_out_movie_mean(_ratings(spark, root)).cache()
    fcp = fraction_concordant(pred)
    m = regression_metrics(pred, "rating", "prediction")
    return m.select(F.col("n").cast("long"), "rmse", "mae", F.lit(fcp).cast("double").alias("fcp"))


RATING_ACCURACY_METRICS_SQL = """
WITH st AS (SELECT movie_id, sum(rating) s, count(*) n FROM movie_ratings GROUP BY movie_id),
t AS (SELECT sum(rating) s, count(*) n FROM movie_ratings),
p AS (SELECT r.user_id, r.rating, CASE WHEN st.n > 1 THEN (st.s - r.rating) / (st.n - 1)
        ELSE (t.s - r.rating) / (t.n - 1) END AS pred FROM movie_ratings r JOIN st USING (movie_id), t),
pr AS (SELECT a.user_id, sum(CASE WHEN a.pred > b.pred THEN 1 ELSE 0 END)::DOUBLE AS nc, count(*) AS tot
       FROM p a JOIN p b ON a.user_id = b.user_id AND a.rating > b.rating GROUP BY a.user_id)
SELECT (SELECT count(*) FROM p) AS n, (SELECT sqrt(avg((pred - rating) ^ 2)) FROM p) AS rmse,
  (SELECT avg(abs(pred - rating)) FROM p) AS mae, (SELECT avg(nc / tot) FROM pr) AS fcp
"""


def _movie_genres(spark: SparkSession, root: str) -> DataFrame:
    m = _movies(spark, root).select("movie_id", genre_list().alias("genres"))
    return bounded_broadcast(m, CATALOGUE_BOUND)


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    r = _ratings(spark, root).join(_movie_genres(spark, root), "movie_id", "left")
    g = r.select("rating", F.explode(F.concat(F.array(F.lit("all")),
                                              F.coalesce("genres", F.array().cast("array<string>")))).alias("genre"))
    c = g.groupBy("genre", "rating").agg(F.count(F.lit(1)).alias("n"))
    return c.withColumn("percent", 100.0 * F.col("n") / F.sum("n").over(Window.partitionBy("genre"))) \
        .select("genre", "rating", "n", "percent")


RATING_DISTRIBUTION_SQL = """
WITH g AS (SELECT r.rating, unnest(['all'] || coalesce(list_filter([""" + ", ".join(
    f"CASE WHEN m.{g} = 1 THEN '{g}' END" for g in GENRES) + """], lambda x: x IS NOT NULL), [])) AS genre
  FROM movie_ratings r LEFT JOIN movies m USING (movie_id)),
c AS (SELECT genre, rating, count(*) AS n FROM g GROUP BY ALL)
SELECT genre, rating, n, 100.0 * n / sum(n) OVER (PARTITION BY genre) AS percent FROM c
"""


def item_cosine(ratings: DataFrame, min_ratings: int = 1) -> DataFrame:
    """(movie_id, neighbor_id, cosine, dot) for movies with at least ``min_ratings``
    ratings that share a user; norms over all of each movie's ratings."""
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("cnt"),
                                             F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("norm"))
    cand = counts.filter(F.col("cnt") >= min_ratings)
    # One row per catalogue movie; cached because the size checks and the join reuse it.
    codes = dense_codes(cand, "movie_id", "code").join(cand, "movie_id").cache()
    n = codes.count()
    if n == 0:
        return ratings.sparkSession.createDataFrame([], "movie_id long, neighbor_id long, cosine double, dot double")
    entries = ratings.join(bounded_broadcast(codes, CATALOGUE_BOUND), "movie_id")
    g = gram_products(entries, "user_id", "code", {"dot": (F.col("rating"), F.col("rating"))}, n)
    a = codes.select(F.col("code").alias("i"), F.col("movie_id"), F.col("norm").alias("na"))
    b = codes.select(F.col("code").alias("j"), F.col("movie_id").alias("neighbor_id"), F.col("norm").alias("nb"))
    x = g.filter(F.col("dot") > 0).join(bounded_broadcast(a, CATALOGUE_BOUND), "i") \
        .join(bounded_broadcast(b, CATALOGUE_BOUND), "j")
    return x.select("movie_id", "neighbor_id", (F.col("dot") / (F.col("na") * F.col("nb"))).alias("cosine"), "dot")


def movie_neighbors(spark: SparkSession, root: str, min_ratings: int = 20, k: int = 10) -> DataFrame:
    sims = item_cosine(_ratings(spark, root), min_ratings)
    w = Window.partitionBy("movie_id").orderBy(F.round("cosine", 12).desc(), F.col("neighbor_id"))
    return sims.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k) \
        .select("movie_id", "neighbor_id", "cosine", F.col("rank").cast("int"))


MOVIE_NEIGHBORS_SQL = """
WITH c AS (SELECT movie_id, sqrt(sum(rating * rating)) AS nrm FROM movie_ratings GROUP BY movie_id HAVING count(*) >= 20),
r AS (SELECT r.* FROM movie_ratings r JOIN c USING (movie_id)),
d AS (SELECT a.movie_id, b.movie_id AS neighbor_id, sum(a.rating * b.rating) AS dot FROM r a JOIN r b
      ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
s AS (SELECT d.movie_id, neighbor_id, dot / (ca.nrm * cb.nrm) AS cosine FROM d JOIN c ca ON d.movie_id = ca.movie_id
      JOIN c cb ON d.neighbor_id = cb.movie_id)
SELECT movie_id, neighbor_id, cosine, rank::INT AS rank FROM (SELECT *, row_number() OVER (PARTITION BY movie_id
  ORDER BY round(cosine, 12) DESC, neighbor_id) AS rank FROM s) WHERE rank <= 10
"""


def user_neighbor_recs(spark: SparkSession, root: str, k: int = 10, n: int = 10) -> DataFrame:
    """The n best movies per user by the mean rating of the user's k nearest users, without those the user has rated.

    Neighbours' and own ratings are shuffled together by user, so that one shuffle serves
    the means, the removal of rated movies and the ranks.
    """
    r = _ratings(spark, root)
    nb = block_top_k(r, "user_id", "movie_id", "rating", k).select("user_id", F.col("neighbor").alias("nb"))
    pop = r.groupBy("movie_id").agg(F.count(F.lit(1)).alias("popularity"))
    cand = nb.join(r.select(F.col("user_id").alias("nb"), "movie_id", "rating"), "nb").select(
        "user_id", "movie_id", "rating", F.lit(False).alias("rated"))
    own = r.where("user_id IS NOT NULL").select(
        "user_id", "movie_id", F.lit(None).cast("double").alias("rating"), F.lit(True).alias("rated"))
    scored = cand.unionByName(own).repartition("user_id").groupBy("user_id", "movie_id").agg(
        F.avg("rating").alias("score"), F.max("rated").alias("rated")).where("NOT rated")
    scored = scored.join(bounded_broadcast(pop, CATALOGUE_BOUND), "movie_id")
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("popularity").desc(), F.col("movie_id"))
    return scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n) \
        .select("user_id", F.col("rank").cast("int"), "movie_id", "score", "popularity")


USER_NEIGHBOR_RECS_SQL = """
WITH u AS (SELECT user_id, sqrt(sum(rating * rating)) AS nrm FROM movie_ratings GROUP BY 1),
d AS (SELECT a.user_id, b.user_id AS nb, sum(a.rating * b.rating) AS dot FROM movie_ratings a JOIN movie_ratings b
      ON a.movie_id = b.movie_id AND a.user_id <> b.user_id GROUP BY ALL),
s AS (SELECT d.user_id, nb, round(dot / (x.nrm * y.nrm), 12) AS sim FROM d JOIN u x ON d.user_id = x.user_id
      JOIN u y ON nb = y.user_id),
k AS (SELECT user_id, nb FROM s WHERE sim > 0 QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY sim DESC, nb) <= 10),
c AS (SELECT k.user_id, r.movie_id, avg(r.rating) AS score FROM k JOIN movie_ratings r ON r.user_id = k.nb
      WHERE NOT EXISTS (SELECT 1 FROM movie_ratings m WHERE m.user_id = k.user_id AND m.movie_id = r.movie_id) GROUP BY ALL),
p AS (SELECT movie_id, count(*) AS popularity FROM movie_ratings GROUP BY 1)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, popularity DESC, movie_id))::INT AS rank,
  movie_id, score, popularity FROM c JOIN p USING (movie_id) QUALIFY rank <= 10
"""


def popularity_top_n(ratings: DataFrame, movies: DataFrame | None, n: int = 10, min_ratings: int = 20) -> DataFrame:
    """Best unseen eligible movies per user by mean rating (ties: more ratings, then
    smaller movie_id).

    Every user shares one global order, so a user's answer lies within the first
    n + (the user's own rated eligible movies) positions: those candidates are
    generated per user, the seen ones removed, and n kept. Work is linear in the
    number of users plus ratings.
    """
    stats = ratings.groupBy("movie_id").agg(F.avg("rating").alias("score"), F.count(F.lit(1)).alias("cnt"))
    elig = stats.filter(F.col("cnt") >= min_ratings)
    order = F.struct(F.negative(F.col("score")).alias("a"), F.negative(F.col("cnt")).alias("b"),
                     F.col("movie_id").alias("c"))
    ranked = dense_codes(elig.select(order.alias("o")), "o", "pos").select(
        F.col("o.c").alias("movie_id"), (F.col("pos") + 1).alias("pos"))
    ranked = ranked.join(elig, "movie_id")
    if movies is not None:
        ranked = ranked.join(movies.select("movie_id", "title"), "movie_id", "left")
    else:
        ranked = ranked.withColumn("title", F.lit(None).cast("string"))
    ranked = bounded_broadcast(ranked, CATALOGUE_BOUND)
    users = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("deg"))
    seen_elig = ratings.join(ranked.select("movie_id"), "movie_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("s"))
    users = users.join(seen_elig, "user_id", "left").fillna(0, ["s"])
    cand = users.select("user_id", F.explode(F.sequence(F.lit(1), F.col("s") + n)).alias("pos"))
    cand = cand.join(ranked, "pos").join(ratings.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy("pos")
    return cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n) \
        .select("user_id", F.col("rank").cast("int"), "movie_id", "title", "score")


def recommend_top_n(spark: SparkSession, root: str, n: int = 10, min_ratings: int = 20) -> DataFrame:
    return popularity_top_n(_ratings(spark, root), _movies(spark, root), n, min_ratings)


RECOMMEND_TOP_N_SQL = """
WITH e AS (SELECT movie_id, avg(rating) AS score, count(*) AS cnt FROM movie_ratings GROUP BY movie_id HAVING count(*) >= 20),
u AS (SELECT DISTINCT user_id FROM movie_ratings),
c AS (SELECT u.user_id, e.* FROM u, e WHERE NOT EXISTS (SELECT 1 FROM movie_ratings r WHERE r.user_id = u.user_id
      AND r.movie_id = e.movie_id)),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, cnt DESC, movie_id) AS rank FROM c)
SELECT user_id, rank::INT AS rank, movie_id, m.title, score FROM k LEFT JOIN movies m USING (movie_id) WHERE rank <= 10
"""


def top_n_hit_metrics(spark: SparkSession, root: str, n: int = 10, min_ratings: int = 20,
                      liked: float = 4.0) -> DataFrame:
    train, held = _split(spark, root)
    lists = popularity_top_n(train, None, n, min_ratings)
    x = held.join(lists.select("user_id", "movie_id", "rank"), ["user_id", "movie_id"], "left")
    return x.agg(F.count(F.lit(1)).alias("users"),
                 F.avg(F.col("rank").isNotNull().cast("double")).alias("hit_rate"),
                 F.avg(F.when(F.col("rating") >= liked, F.col("rank").isNotNull().cast("double"))).alias("liked_hit_rate"),
                 F.avg(F.coalesce(1.0 / F.col("rank"), F.lit(0.0))).alias("arhr"))


def list_quality(lists: DataFrame, ratings: DataFrame, min_ratings: int = 20, good: float = 4.0,
                 by: list[str] | None = None) -> DataFrame:
    """Quality of top lists (user_id, rank, movie_id, score), for each value of the columns ``by``.

    Coverage is the share of users whose list holds a movie scored >= ``good``, diversity
    is 1 - the mean cosine of pairs within a list, and novelty the mean popularity rank.
    """
    by = by or []
    sims = item_cosine(ratings, min_ratings).select("movie_id", F.col("neighbor_id").alias("other"), "cosine")
    places = lists.select(*by, "user_id", "rank", "movie_id")
    pairs = places.join(places.withColumnsRenamed({"rank": "r2", "movie_id": "other"}), [*by, "user_id"]).filter(
        F.col("rank") < F.col("r2"))
    pop = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("c"))
    # Popularity rank 1 = most rated (ties by smaller movie_id), numbered without a global window.
    pop_rank = dense_codes(pop.select(F.struct(F.negative("c").alias("a"), F.col("movie_id").alias("m")).alias("o")),
                           "o", "p").select(F.col("o.m").alias("movie_id"), (F.col("p") + 1).alias("pop_rank"))

    def summary(df: DataFrame, *values) -> DataFrame:
        # A constant stands for the missing group when all lists are summed up together.
        return df.groupBy(*by, F.lit(1).alias("all")).agg(*values)

    per_user = lists.groupBy(*by, "user_id").agg(F.max(F.col("score") >= good).alias("covered"))
    out = summary(per_user, F.count(F.lit(1)).alias("users"), F.avg(F.col("covered").cast("double")).alias("coverage"))
    out = out.join(summary(pairs.join(sims, ["movie_id", "other"], "left"),
                           (1 - F.avg(F.coalesce("cosine", F.lit(0.0)))).alias("diversity")), [*by, "all"], "left")
    out = out.join(summary(lists.join(pop_rank, "movie_id"), F.avg("pop_rank").alias("novelty")), [*by, "all"], "left")
    return out.select(*by, "users", "coverage", F.coalesce("diversity", F.lit(1.0)).alias("diversity"), "novelty")


def list_quality_metrics(spark: SparkSession, root: str, n: int = 10, min_ratings: int = 20,
                         good: float = 4.0) -> DataFrame:
    """Coverage, diversity and novelty of the popularity lists."""
    r = _ratings(spark, root)
    return list_quality(materialize(popularity_top_n(r, None, n, min_ratings), "top_lists"), r, min_ratings, good)


def hybrid_predictions(ratings: DataFrame, w_movie: float = 0.5, w_user: float = 0.5) -> DataFrame:
    m = ratings.groupBy("movie_id").agg(F.sum("rating").alias("sm"), F.count(F.lit(1)).alias("nm"))
    u = ratings.groupBy("user_id").agg(F.sum("rating").alias("su"), F.count(F.lit(1)).alias("nu"))
    x = ratings.join(m, "movie_id").join(u, "user_id")
    pm = F.when(F.col("nm") > 1, (F.col("sm") - F.col("rating")) / (F.col("nm") - 1))
    pu = F.when(F.col("nu") > 1, (F.col("su") - F.col("rating")) / (F.col("nu") - 1))
    num = F.coalesce(w_movie * pm, F.lit(0.0)) + F.coalesce(w_user * pu, F.lit(0.0))
    den = F.when(pm.isNotNull(), w_movie).otherwise(0.0) + F.when(pu.isNotNull(), w_user).otherwise(0.0)
    return x.select("user_id", "movie_id", "rating", F.when(den > 0, num / den).alias("prediction"))


def hybrid_rating_predict(spark: SparkSession, root: str) -> DataFrame:
    return hybrid_predictions(_ratings(spark, root))


HYBRID_RATING_PREDICT_SQL = """
WITH m AS (SELECT movie_id, sum(rating) sm, count(*) nm FROM movie_ratings GROUP BY 1),
u AS (SELECT user_id, sum(rating) su, count(*) nu FROM movie_ratings GROUP BY 1),
x AS (SELECT r.user_id, r.movie_id, r.rating, CASE WHEN nm > 1 THEN (sm - rating) / (nm - 1) END pm,
        CASE WHEN nu > 1 THEN (su - rating) / (nu - 1) END pu FROM movie_ratings r JOIN m USING (movie_id) JOIN u USING (user_id))
SELECT user_id, movie_id, rating, CASE WHEN pm IS NULL AND pu IS NULL THEN NULL
  ELSE (coalesce(0.5 * pm, 0) + coalesce(0.5 * pu, 0)) / ((pm IS NOT NULL)::INT * 0.5 + (pu IS NOT NULL)::INT * 0.5) END AS prediction
FROM x
"""


def _signature() -> F.Column:
    """Genre flags as a bit mask (first genre most significant), null flags as 0."""
    bits = [F.when(F.col(g) == 1, F.lit(1 << (len(GENRES) - 1 - i))).otherwise(F.lit(0)) for i, g in enumerate(GENRES)]
    return sum(bits[1:], bits[0]).cast("long")


def content_predictions(ratings: DataFrame, movies: DataFrame, k: int = 40) -> DataFrame:
    """Per rating: sim-weighted mean of the user's ratings of the k other rated
    movies with the most shared genres (sim > 0, ties by smaller movie_id).

    Similarity depends only on the two genre signatures, so the top list is built once
    per user and signature. A user's ratings meet in one row and are never shuffled again.
    """
    sig = bounded_broadcast(movies.select("movie_id", _signature().alias("sig")), CATALOGUE_BOUND)
    um = ratings.join(sig, "movie_id", "left").fillna(0, ["sig"])
    people = um.groupBy("user_id").agg(F.collect_list(F.struct("sig", "movie_id", "rating")).alias("rated"))
    targets = people.select("user_id", "rated", F.explode(F.array_distinct("rated.sig")).alias("tsig"))

    def shared(e: F.Column) -> F.Column:
        return F.bit_count(F.col("tsig").bitwiseAND(e["sig"]))

    near = F.transform(F.filter("rated", lambda e: shared(e) > 0), lambda e: F.struct(
        F.negative(shared(e)).alias("far"), e["movie_id"].alias("mid"), e["rating"].alias("r")))
    lists = targets.select("user_id", F.slice(F.sort_array(near), 1, k + 1).alias("l"),
                           F.filter("rated", lambda e: e["sig"] == F.col("tsig")).alias("mine"))
    t = lists.select("user_id", "l", F.inline("mine"))
    others = F.slice(F.filter("l", lambda e: e["mid"] != F.col("movie_id")), 1, k)
    num = F.aggregate(others, F.lit(0.0), lambda acc, e: acc - e["far"] * e["r"])
    den = F.aggregate(others, F.lit(0.0), lambda acc, e: acc - e["far"].cast("double"))
    return t.select("user_id", "movie_id", "rating", F.when(den > 0, num / den).alias("prediction"))


def content_rating_predict(spark: SparkSession, root: str, k: int = 40) -> DataFrame:
    return content_predictions(_ratings(spark, root), _movies(spark, root), k)


def item_pearson(train: DataFrame) -> DataFrame:
    """(movie_id, neighbor_id, sim): Pearson correlation over co-rating users from
    six block-matrix products (counts, sums, sums of squares, cross products)."""
    codes = dense_codes(train, "movie_id", "code").cache()
    n = codes.count()
    e = train.join(bounded_broadcast(codes, CATALOGUE_BOUND), "movie_id")
    one, r = F.lit(1.0), F.col("rating")
    g = gram_products(e, "user_id", "code", {
        "n": (one, one), "sx": (r, one), "sy": (one, r), "sxx": (r * r, one), "syy": (one, r * r), "sxy": (r, r)}, n)
    num = F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")
    den = F.sqrt((F.col("n") * F.col("sxx") - F.col("sx") ** 2) * (F.col("n") * F.col("syy") - F.col("sy") ** 2))
    g = g.filter(F.col("n") >= 2).select("i", "j", F.when(den > 0, num / den).alias("sim"))
    a = codes.select(F.col("code").alias("i"), "movie_id")
    b = codes.select(F.col("code").alias("j"), F.col("movie_id").alias("neighbor_id"))
    return g.join(bounded_broadcast(a, CATALOGUE_BOUND), "i").join(bounded_broadcast(b, CATALOGUE_BOUND), "j") \
        .select("movie_id", "neighbor_id", "sim")


def knn_predictions(train: DataFrame, held: DataFrame, k: int = 40) -> DataFrame:
    """Item-based prediction of held-out ratings: similarity-weighted mean of the
    user's training ratings of the k most Pearson-similar movies (sim > 0);
    falls back to the user's mean, then the global mean."""
    sims = item_pearson(train).filter(F.col("sim") > 0)
    mine = train.select("user_id", F.col("movie_id").alias("neighbor_id"), F.col("rating").alias("r"))
    x = held.select("user_id", "movie_id").join(mine, "user_id").join(sims, ["movie_id", "neighbor_id"])
    w = Window.partitionBy("user_id", "movie_id").orderBy(F.col("sim").desc(), F.col("neighbor_id"))
    x = x.withColumn("o", F.row_number().over(w)).filter(F.col("o") <= k)
    p = x.groupBy("user_id", "movie_id").agg((F.sum(F.col("sim") * F.col("r")) / F.sum("sim")).alias("knn"))
    um = train.groupBy("user_id").agg(F.avg("rating").alias("um"))
    mu = train.agg(F.avg("rating")).first()[0]
    out = held.join(p, ["user_id", "movie_id"], "left").join(um, "user_id", "left")
    return out.select("user_id", "movie_id", "rating",
                      F.coalesce("knn", "um", F.lit(mu)).cast("double").alias("prediction"))


def knn_rating_predict(spark: SparkSession, root: str) -> DataFrame:
    return knn_predictions(*_split(spark, root))


class Factorization(NamedTuple):
    """Global mean, regularised user and movie biases, and ALS factors of what they leave over."""

    mean: float
    user_bias: DataFrame
    movie_bias: DataFrame
    users: DataFrame
    movies: DataFrame
    als: ALSModel


def fit_factorization(train: DataFrame, held: DataFrame, rank: int = 10, reg: float = 0.1,
                      bias_reg: float = 5.0, seed: int = 3) -> Factorization:
    """The factorization of ``train``, with codes for the users and movies of ``held`` too."""
    mu = train.agg(F.avg("rating")).first()[0]
    bi = train.groupBy("movie_id").agg((F.sum(F.col("rating") - mu) / (F.count(F.lit(1)) + bias_reg)).alias("bi"))
    t = train.join(bi, "movie_id")
    bu = t.groupBy("user_id").agg((F.sum(F.col("rating") - mu - F.col("bi")) / (F.count(F.lit(1)) + bias_reg)).alias("bu"))
    users = dense_codes(train.select("user_id").unionByName(held.select("user_id")), "user_id", "u")
    items = dense_codes(train.select("movie_id").unionByName(held.select("movie_id")), "movie_id", "i")
    t = t.join(bu, "user_id").join(users, "user_id").join(items, "movie_id")
    t = t.withColumn("resid", F.col("rating") - mu - F.col("bu") - F.col("bi"))
    als = ALS(rank=rank, regParam=reg, maxIter=10, userCol="u", itemCol="i", ratingCol="resid",
              coldStartStrategy="nan", seed=seed, nonnegative=False)
    return Factorization(mu, bu, bi, users, items, als.fit(t))


def factorization_predictions(train: DataFrame, held: DataFrame, rank: int = 10, reg: float = 0.1,
                              bias_reg: float = 5.0, seed: int = 3) -> DataFrame:
    """Global mean + regularised user and movie biases + ALS factors on the residuals."""
    mu, bu, bi, users, items, model = fit_factorization(train, held, rank, reg, bias_reg, seed)
    h = held.join(users, "user_id").join(items, "movie_id").join(bu, "user_id", "left").join(bi, "movie_id", "left")
    p = model.transform(h)
    f = F.when(F.isnan("prediction"), F.lit(0.0)).otherwise(F.col("prediction"))
    pred = F.lit(mu) + F.coalesce("bu", F.lit(0.0)) + F.coalesce("bi", F.lit(0.0)) + F.coalesce(f, F.lit(0.0))
    return p.select("user_id", "movie_id", "rating", pred.alias("prediction"))


def matrix_factorization_ratings(spark: SparkSession, root: str) -> DataFrame:
    return factorization_predictions(*_split(spark, root))


def fit_fm(train: DataFrame, catalogue: DataFrame, movies: DataFrame, factors: int = 8,
           seed: int = 5) -> tuple[float, DataFrame, DataFrame]:
    """Factorization machine over users, movies and genre flags, with a side for every movie of ``catalogue``."""
    known = train.select("movie_id").unionByName(catalogue.select("movie_id")).where("movie_id IS NOT NULL").distinct()
    flagged = known.join(movies.select("movie_id", *GENRES), "movie_id", "left").fillna(0, GENRES)
    return fit_factorization_machine(train, flagged, GENRES, factors, seed=seed)


def _no_ratings(mean: float, factors: int = 8) -> F.Column:
    """The side of a user that the factorization machine knows nothing of."""
    return F.array(*[F.lit(float(x)) for x in (mean, 1, *[0] * factors)])


def fm_predictions(train: DataFrame, held: DataFrame, movies: DataFrame, factors: int = 8, seed: int = 5) -> DataFrame:
    """Predictions of the factorization machine for the pairs in ``held``."""
    mean, users, sides = fit_fm(train, held, movies, factors, seed)
    x = held.join(users, "user_id", "left").join(bounded_broadcast(sides, CATALOGUE_BOUND), "movie_id", "left")
    terms = F.zip_with(F.coalesce("u", _no_ratings(mean, factors)), "v", lambda u, v: u * v)
    return x.select("user_id", "movie_id", "rating", F.coalesce(
        F.aggregate(terms, F.lit(0.0), lambda total, term: total + term), F.lit(mean)).alias("prediction"))


def factorization_machine_ratings(spark: SparkSession, root: str) -> DataFrame:
    train, held = _split(spark, root)
    return fm_predictions(train, held, _movies(spark, root))


class Scorer(NamedTuple):
    """A fitted predictor: what it knows of each user and each movie, and how a block of both is scored."""

    users: DataFrame
    movies: DataFrame
    score: Callable[[pd.DataFrame, pd.DataFrame], np.ndarray]


def _dot_scores(users: pd.DataFrame, movies: pd.DataFrame) -> np.ndarray:
    return np.stack(users["u"].to_list()) @ np.stack(movies["v"].to_list()).T


def movie_mean_scorer(train: DataFrame, users: DataFrame, catalogue: DataFrame) -> Scorer:
    asked = catalogue.select(F.lit(None).alias("user_id"), "movie_id", F.lit(None).alias("rating"))
    means = movie_mean_predictions(train, asked).select("movie_id", F.array("prediction").alias("v"))
    return Scorer(users.select("user_id", F.array(F.lit(1.0)).alias("u")), means, _dot_scores)


def _largest(values: np.ndarray, k: int) -> np.ndarray:
    """``values`` with all but the k largest of each column set to 0; of equal ones the upper ones stay."""
    least = np.partition(values, -k, axis=0)[-k]
    kept = values >= least
    tied = np.flatnonzero(kept.sum(axis=0) > k)
    if len(tied):
        last = values[:, tied] == least[tied]
        room = k - (values[:, tied] > least[tied]).sum(axis=0)
        kept[:, tied] &= ~last | (np.cumsum(last, axis=0) <= room)
    return np.where(kept, values, 0.0)


def knn_scorer(train: DataFrame, users: DataFrame, catalogue: DataFrame, k: int = 40) -> Scorer:
    """The predictor of ``knn_predictions``; a movie brings its similar movies, a user the mean to fall back to."""
    near = F.sort_array(F.collect_list(F.struct("neighbor_id", "sim")))
    near = item_pearson(train).filter(F.col("sim") > 0).groupBy("movie_id").agg(near.alias("near"))
    movies = catalogue.join(near, "movie_id", "left").select(
        "movie_id", *[F.coalesce(f"near.{c}", F.array()).alias(c) for c in ("neighbor_id", "sim")])
    mean = train.groupBy("user_id").agg(F.avg("rating").alias("mean"))
    mu = train.agg(F.avg("rating")).first()[0]

    def score(block: pd.DataFrame, movies: pd.DataFrame) -> np.ndarray:
        known = np.unique(np.concatenate([*movies["neighbor_id"], [-1]])).astype("int64")
        sims = np.zeros((len(known), len(movies)))
        for column, (ids, values) in enumerate(zip(movies["neighbor_id"], movies["sim"])):
            sims[np.searchsorted(known, ids), column] = values
        out = np.empty((len(block), len(movies)))
        for row, user in enumerate(block.itertuples()):
            mine = ~user.test & np.isin(user.rated, known)
            s, r = sims[np.searchsorted(known, user.rated[mine])], np.nan_to_num(user.given[mine])
            many = np.flatnonzero(np.count_nonzero(s, axis=0) > k)
            if len(many):
                s[:, many] = _largest(s[:, many], k)
            total = s.sum(axis=0)
            out[row] = np.divide(r @ s, total, out=np.full(len(movies), user.mean), where=total > 0)
        return out

    return Scorer(users.join(mean, "user_id", "left").fillna(mu, ["mean"]), movies, score)


def factorization_scorer(train: DataFrame, users: DataFrame, catalogue: DataFrame) -> Scorer:
    """Biases and factors of ``fit_factorization`` as one vector per user and movie."""
    asked = users.select("user_id", F.lit(None).cast("long").alias("movie_id"))
    asked = asked.unionByName(catalogue.select("movie_id"), allowMissingColumns=True)
    fitted = fit_factorization(train, asked)
    none = F.array_repeat(F.lit(0.0), fitted.als.rank)

    def side(rows, codes, code, bias, name, factors, *first):
        x = rows.join(codes, rows.columns[0]).join(bias, rows.columns[0], "left").join(
            factors.withColumnRenamed("id", code), code, "left")
        return x.select(rows.columns[0], F.concat(F.array(*first), F.coalesce(
            F.col("features").cast("array<double>"), none)).alias(name))

    bu, bi = F.coalesce("bu", F.lit(0.0)), F.coalesce("bi", F.lit(0.0))
    return Scorer(side(users, fitted.users, "u", fitted.user_bias, "u", fitted.als.userFactors, fitted.mean + bu, F.lit(1.0)),
                  side(catalogue, fitted.movies, "i", fitted.movie_bias, "v", fitted.als.itemFactors, F.lit(1.0), bi),
                  _dot_scores)


def fm_scorer(train: DataFrame, users: DataFrame, catalogue: DataFrame, movies: DataFrame) -> Scorer:
    mean, known, sides = fit_fm(train, catalogue, movies)
    return Scorer(users.join(known, "user_id", "left").select("user_id", F.coalesce("u", _no_ratings(mean)).alias("u")),
                  sides.join(catalogue, "movie_id", "left_semi"), _dot_scores)


def best_unrated(people: DataFrame, scorer: Scorer, n: int, users_per_block: int = 512,
                 movies_per_block: int = 4096) -> DataFrame:
    """(user_id, movie_id, rating, prediction) of the n best unrated movies per user and block of the catalogue.

    ``people`` has each user's movies, ratings and which of them are held out. Those
    count as unrated, and are returned with their rating whatever their place. A task
    scores one block of users for one block of movies, so no table of all pairs is
    stored or shuffled.
    """
    users, movies, score = people.join(scorer.users, "user_id"), scorer.movies, scorer.score
    parts = [max(1, math.ceil(df.count() / size)) for df, size in ((people, users_per_block), (movies, movies_per_block))]

    def blocks(df: DataFrame, key: str, own: int):
        names = ["user_block", "movie_block"]
        return df.withColumn(names[own], F.pmod(F.xxhash64(key), F.lit(parts[own])).cast("int")).withColumn(
            names[1 - own], F.explode(F.sequence(F.lit(0), F.lit(parts[1 - own] - 1)))).groupBy(*names)

    def best(block: pd.DataFrame, movies: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(movies):
            return pd.DataFrame({"user_id": [], "movie_id": [], "rating": [], "prediction": []})
        movies = movies.sort_values("movie_id")
        ids = movies["movie_id"].to_numpy()
        scores = score(block, movies)
        row = np.repeat(np.arange(len(block)), block["rated"].map(len))
        rated, test, given = (np.concatenate(block[c].to_list()) for c in ("rated", "test", "given"))
        at = np.minimum(np.searchsorted(ids, rated), len(ids) - 1)
        here = ids[at] == rated
        tests = here & test
        free, truth = np.ones(scores.shape, bool), np.full(scores.shape, np.nan)
        free[row[here], at[here]], truth[row[tests], at[tests]] = False, given[tests]
        free[row[tests], at[tests]] = True
        found = np.zeros(scores.shape, bool)
        np.put_along_axis(found, np.argsort(np.where(free, -scores, np.inf), axis=1, kind="stable")[:, :n], True, axis=1)
        of, movie = np.nonzero(found & free | ~np.isnan(truth))
        return pd.DataFrame({"user_id": block["user_id"].to_numpy()[of], "movie_id": ids[movie], "rating": truth[of, movie],
                             "prediction": scores[of, movie]})

    found = blocks(users, "user_id", 0).cogroup(blocks(movies, "movie_id", 1)).applyInPandas(
        best, "user_id long, movie_id long, rating double, prediction double")
    return found.withColumn("rating", F.nanvl("rating", F.lit(None)))


def recommender_evaluation(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Accuracy, top-N hits and list quality of each rating predictor.

    One rating of each user is held out. Every predictor ranks all movies that the user
    has not rated otherwise, and its ``n`` best form the user's list. The held-out movie
    is a hit if it is in that list.
    """
    train, held = _split(spark, root)
    train, held = materialize(train, "train"), materialize(held.select("user_id", "movie_id", "rating"), "held_out")
    rated = train.select("user_id", "movie_id", "rating", F.lit(False).alias("test")).unionByName(
        held.withColumn("test", F.lit(True))).where("user_id IS NOT NULL AND movie_id IS NOT NULL")
    people = materialize(rated.groupBy("user_id").agg(F.sort_array(F.collect_list(
        F.struct("movie_id", "rating", "test"))).alias("r")).select(
        "user_id", F.col("r.movie_id").alias("rated"), F.col("r.rating").cast("array<double>").alias("given"),
        F.col("r.test").alias("test")), "people")
    users, catalogue = people.select("user_id"), materialize(rated.select("movie_id").distinct(), "catalogue")
    builders = {
        "movie_mean": lambda: movie_mean_scorer(train, users, catalogue),
        "knn_item_pearson": lambda: knn_scorer(train, users, catalogue),
        "matrix_factorization": lambda: factorization_scorer(train, users, catalogue),
        "factorization_machine": lambda: fm_scorer(train, users, catalogue, _movies(spark, root)),
    }
    # The predictors fit independently (each seeded), so they are fitted at once
    # from driver threads over the stored split.
    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        futures = {name: pool.submit(inheritable_thread_target(spark)(lambda build=build: best_unrated(people, build(), n)))
                   for name, build in builders.items()}
        predicted = [f.result().select(F.lit(name).alias("algorithm"), "user_id", "movie_id", "rating", "prediction")
                     for name, f in futures.items()]
    best_first = Window.partitionBy("algorithm", "user_id").orderBy(F.desc("prediction"), "movie_id")
    ranked = materialize(reduce(DataFrame.unionByName, predicted).withColumn("rank", F.row_number().over(best_first)),
                         "ranked")
    tests, hit, error = ranked.where("rating IS NOT NULL"), F.col("rank") <= n, F.col("prediction") - F.col("rating")
    accuracy = tests.groupBy("algorithm").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"),
        F.avg(hit.cast("double")).alias("hit_rate"), F.avg(F.when(hit, 1 / F.col("rank")).otherwise(0.0)).alias("arhr"))
    lists = ranked.where(hit).withColumnRenamed("prediction", "score")
    return accuracy.join(list_quality(lists, train, 1, by=["algorithm"]).drop("users"), "algorithm")


def fuzzy_match(queries: DataFrame, catalogue: DataFrame, max_dist: int = 2) -> DataFrame:
    """Closest catalogue title by case-sensitive edit distance (ties to the smaller
    movie_id); null when the best distance exceeds ``max_dist``. Candidates come
    from exact segment blocking, so only plausible pairs are ever compared."""
    cands = segment_candidates(queries, "query_id", "query", catalogue, "movie_id", "title", max_dist)
    x = cands.join(queries, "query_id").join(catalogue.select("movie_id", "title"), "movie_id")
    x = x.withColumn("distance", F.levenshtein("query", "title", max_dist)).filter(
        (F.col("distance") >= 0) & (F.col("distance") <= max_dist))
    best = x.groupBy("query_id").agg(F.min_by(F.struct("movie_id", "title", "distance"),
                                              F.struct("distance", "movie_id")).alias("b"))
    return queries.select("query_id").join(best, "query_id", "left").select(
        "query_id", F.col("b.movie_id").alias("movie_id"), F.col("b.title").alias("title"),
        F.col("b.distance").cast("int").alias("distance"))


def title_trigram_weights(movies: DataFrame) -> DataFrame:
    """(movie_id, trigram, w): L2-normalised trigram counts of the lower-cased title."""
    t = F.lower(F.col("title"))
    grams = F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(t) - 2, F.lit(1))),
                        lambda i: F.substring(t, i, 3))
    x = movies.select("movie_id", F.explode(F.filter(grams, lambda g: F.char_length(g) == 3)).alias("trigram"))
    c = x.groupBy("movie_id", "trigram").agg(F.count(F.lit(1)).cast("double").alias("c"))
    norm = F.sqrt(F.sum(F.col("c") * F.col("c")).over(Window.partitionBy("movie_id")))
    return c.select("movie_id", "trigram", (F.col("c") / norm).alias("w"))


def lsh_tables(bits: int, radius: int, cosine: float, recall: float) -> int:
    """Tables needed so that a pair of this cosine meets within ``radius`` bits in at least one."""
    apart = math.acos(cosine) / math.pi
    meet = sum(math.comb(bits, i) * apart ** i * (1 - apart) ** (bits - i) for i in range(min(radius, bits) + 1))
    return 1 if meet >= recall else math.ceil(math.log(1 - recall) / math.log(1 - meet))


def lsh_title_search(movies: DataFrame, k: int = 5, bits: int = 10, radius: int = 2, cosine: float = 0.2,
                     recall: float = 0.9, seed: int = 17) -> DataFrame:
    """Near-duplicate titles: random-hyperplane codes of trigram vectors in several
    tables, probing every bucket within ``radius`` bits; candidates are scored by
    their exact cosine and the k best with cosine > 0 are kept per movie. The number of
    tables follows from the ``recall`` wanted for pairs of ``cosine``, whatever the
    size of the catalogue."""
    w = title_trigram_weights(movies).cache()
    codes = hyperplane_codes(w, "movie_id", "trigram", "w", lsh_tables(bits, radius, cosine, recall), bits, seed)
    cands = lsh_candidates(codes, "movie_id", bits, radius)
    a = w.select("movie_id", "trigram", F.col("w").alias("wa"))
    b = w.select(F.col("movie_id").alias("other"), "trigram", F.col("w").alias("wb"))
    dots = cands.join(a, "movie_id").join(b, ["other", "trigram"]).groupBy("movie_id", "other").agg(
        F.sum(F.col("wa") * F.col("wb")).alias("cosine")).filter(F.col("cosine") > 0)
    win = Window.partitionBy("movie_id").orderBy(F.round("cosine", 12).desc(), F.col("other"))
    return dots.withColumn("rank", F.row_number().over(win)).filter(F.col("rank") <= k).select(
        "movie_id", F.col("rank").cast("int"), F.col("other").alias("neighbor_id"), "cosine")


def movie_title_lsh_search(spark: SparkSession, root: str) -> DataFrame:
    return lsh_title_search(_movies(spark, root))
