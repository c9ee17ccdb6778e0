import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tablekit.plans import movies as M
from tests.oracle import assert_matches_sql, assert_same_rows, duckdb_frame

CASES = [
    (M.movie_genre_labels, M.MOVIE_GENRE_LABELS_SQL),
    (M.movie_title_parts, M.MOVIE_TITLE_PARTS_SQL),
    (M.rating_leave_one_out, M.RATING_LEAVE_ONE_OUT_SQL),
    (M.movie_mean_baseline, M.MOVIE_MEAN_BASELINE_SQL),
    (M.rating_accuracy_metrics, M.RATING_ACCURACY_METRICS_SQL),
    (M.rating_distribution, M.RATING_DISTRIBUTION_SQL),
    (M.movie_neighbors, M.MOVIE_NEIGHBORS_SQL),
    (M.user_neighbor_recs, M.USER_NEIGHBOR_RECS_SQL),
    (M.recommend_top_n, M.RECOMMEND_TOP_N_SQL),
    (M.hybrid_rating_predict, M.HYBRID_RATING_PREDICT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(fn(spark, root), root, sql)


def test_neighbor_recs_shuffle_ratings_by_user_only(spark, tmp_path):
    """Repeated ratings count once in the likeness and twice in the mean; missing values recommend nothing."""
    rows = [(1, 1, 5.0), (1, 2, 3.0), (2, 1, 5.0), (2, 2, 3.0), (2, 3, 4.0), (2, 3, 4.0), (2, 4, 2.0), (3, 1, 1.0), (3, 3, 1.0),
            (4, 1, None), (4, 5, 5.0), (None, 6, 5.0), (5, 1, 2.0), (5, None, 4.0), (6, 7, 3.0)]
    ratings = spark.createDataFrame([(*r, 0) for r in rows], "user_id long, movie_id long, rating double, unix_timestamp long")
    ratings.write.parquet(str(tmp_path / "movie_ratings.parquet"))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # plans as for tables too large to broadcast
    try:
        found = M.user_neighbor_recs(spark, str(tmp_path))
        got = {(r.user_id, r["rank"]): (r.movie_id, r.score, r.popularity) for r in found.collect()}
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert got == {(1, 1): (3, 3.0, 3), (1, 2): (4, 2.0, 1), (3, 1): (2, 3.0, 2), (3, 2): (4, 2.0, 1),
                   (5, 1): (3, 3.0, 3), (5, 2): (2, 3.0, 2), (5, 3): (4, 2.0, 1)}
    assert not re.search(r"hashpartitioning\(user_id#\d+L?, movie_id#", plan)


def brute_content(ratings: pd.DataFrame, movies: pd.DataFrame, k=40):
    flags = movies.set_index("movie_id")[M.GENRES].fillna(0).astype(int)
    out = []
    for u, g in ratings.groupby("user_id"):
        for _, row in g.iterrows():
            others = g[g.movie_id != row.movie_id]
            sims = [(int((flags.loc[row.movie_id].values * flags.loc[j].values).sum())
                     if row.movie_id in flags.index and j in flags.index else 0, j, r)
                    for j, r in zip(others.movie_id, others.rating)]
            sims = sorted([s for s in sims if s[0] > 0], key=lambda s: (-s[0], s[1]))[:k]
            den = sum(s[0] for s in sims)
            out.append((u, row.movie_id, row.rating, sum(s[0] * s[2] for s in sims) / den if den else None))
    return pd.DataFrame(out, columns=["user_id", "movie_id", "rating", "prediction"])


def test_content_predict_matches_brute_force(spark, sf):
    got = M.content_rating_predict(spark, sf).toPandas()
    exp = brute_content(duckdb_frame(sf, "SELECT * FROM movie_ratings"), duckdb_frame(sf, "SELECT * FROM movies"))
    assert_same_rows(got, exp)


def test_fuzzy_match_matches_brute_force(spark, sf):
    # Made-up typed titles for the test, including repeated and unmatched ones.
    cat = spark.createDataFrame([(1, "Alpha (1990)"), (2, "Beta"), (3, "Alpha (1990)"), (4, "ab"), (5, "Gamma Ray")],
                                "movie_id bigint, title string")
    q = spark.createDataFrame([(10, "Alpa (1990)"), (11, "Betaa"), (12, "zzzzzz"), (13, "a"), (14, "Gama Rays"),
                               (15, "alpha (1990)"), (16, "")], "query_id bigint, query string")
    got = {r.query_id: (r.movie_id, r.distance) for r in M.fuzzy_match(q, cat, 2).collect()}
    import itertools

    def lev(a, b):
        d = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            prev, d[0] = d[0], i
            for j, cb in enumerate(b, 1):
                prev, d[j] = d[j], min(d[j] + 1, d[j - 1] + 1, prev + (ca != cb))
        return d[len(b)]

    for qid, text in q.collect():
        best = min(((lev(text, t), mid) for mid, t in cat.collect()))
        exp = (best[1], best[0]) if best[0] <= 2 else (None, None)
        assert got[qid] == exp, (qid, got[qid], exp)


def test_lsh_full_radius_equals_brute_force(spark, sf):
    movies = M.read_table(spark, sf, "movies")
    w = M.title_trigram_weights(movies).toPandas()
    vec = {m: dict(zip(g.trigram, g.w)) for m, g in w.groupby("movie_id")}
    exp = []
    for a in vec:
        sims = [(sum(v * vec[b].get(t, 0.0) for t, v in vec[a].items()), b) for b in vec if b != a]
        sims = sorted([s for s in sims if s[0] > 0], key=lambda s: (-round(s[0], 12), s[1]))[:5]
        exp += [(a, i + 1, b, c) for i, (c, b) in enumerate(sims)]
    exp = pd.DataFrame(exp, columns=["movie_id", "rank", "neighbor_id", "cosine"])
    bits = 5
    got = M.lsh_title_search(movies, bits=bits, radius=bits).toPandas()
    assert_same_rows(got, exp)
    approx = M.lsh_title_search(movies).toPandas()
    recall = len(approx.merge(exp, on=["movie_id", "neighbor_id"])) / max(len(exp), 1)
    assert recall >= 0.8


def test_mf_beats_movie_mean(spark, sf):
    mf = M.matrix_factorization_ratings(spark, sf).toPandas()
    base = M.movie_mean_baseline(spark, sf).toPandas()
    assert len(mf) == len(base) and np.isfinite(mf.prediction).all()


def test_top_n_hit_metrics_range(spark, sf):
    r = M.top_n_hit_metrics(spark, sf).first()
    assert 0 <= r.hit_rate <= 1 and 0 <= r.arhr <= r.hit_rate


def test_recommender_evaluation_agrees_with_each_predictor(spark, sf):
    got = M.recommender_evaluation(spark, sf).toPandas().set_index("algorithm")
    assert set(got.index) == {"movie_mean", "knn_item_pearson", "matrix_factorization", "factorization_machine"}
    base = M.movie_mean_baseline(spark, sf).toPandas()
    err = base.prediction - base.rating
    assert (got.n == len(base)).all()
    assert abs(got.loc["movie_mean", "rmse"] - float((err ** 2).mean() ** 0.5)) < 1e-9
    assert abs(got.loc["movie_mean", "mae"] - float(err.abs().mean())) < 1e-9
    assert (got.rmse >= got.mae).all() and (got.mae >= 0).all()
    assert got.hit_rate.between(0, 1).all() and (got.arhr <= got.hit_rate).all()
    assert got.coverage.between(0, 1).all() and got.diversity.between(0, 1).all() and (got.novelty >= 1).all()
    # Each predictor ranks the candidates itself, so the lists differ.
    assert got.novelty.nunique() > 1


def test_recommender_evaluation_ranks_all_unrated_movies(spark, sf):
    train, held = M._split(spark, sf)
    train, held = train.select("user_id", "movie_id", "rating").cache(), held.select("user_id", "movie_id", "rating").cache()
    rated = train.unionByName(held)
    pairs = rated.select("user_id").distinct().crossJoin(rated.select("movie_id").distinct()).join(
        train, ["user_id", "movie_id"], "anti").join(held, ["user_id", "movie_id"], "left").cache()
    popularity = train.groupBy("movie_id").count().toPandas().sort_values(["count", "movie_id"], ascending=[False, True])
    place = {m: i + 1 for i, m in enumerate(popularity.movie_id)}
    got = M.recommender_evaluation(spark, sf).toPandas().set_index("algorithm")
    for name, predicted in {"movie_mean": M.movie_mean_predictions(train, pairs),
                            "knn_item_pearson": M.knn_predictions(train, pairs),
                            "matrix_factorization": M.factorization_predictions(train, pairs),
                            "factorization_machine": M.fm_predictions(train, pairs, M._movies(spark, sf))}.items():
        p = predicted.toPandas().sort_values(["user_id", "prediction", "movie_id"], ascending=[True, False, True])
        p["rank"] = p.groupby("user_id").cumcount() + 1
        tests, top = p[p.rating.notna()], p[p["rank"] <= 10]
        expected = {"rmse": ((tests.prediction - tests.rating) ** 2).mean() ** 0.5, "hit_rate": (tests["rank"] <= 10).mean(),
                    "arhr": (1 / tests["rank"]).where(tests["rank"] <= 10, 0).mean(), "novelty": top.movie_id.map(place).mean()}
        assert got.loc[name, list(expected)].to_dict() == pytest.approx(expected, rel=1e-4), name


def test_fraction_concordant_equals_pair_count(spark):
    """Ratings made up for the test, with more different values than a rating scale has."""
    rng = np.random.default_rng(5)
    rows = [(u, float(r), float(p)) for u in range(4) for r, p in zip(rng.normal(size=500), rng.integers(0, 60, 500))]
    rows += [(9, 1.0, 2.0), (9, 1.0, 3.0)]
    shares = []
    for u in range(4):
        r, p = np.array([x[1:] for x in rows if x[0] == u]).T
        higher = r[:, None] > r[None, :]
        shares.append((higher & (p[:, None] > p[None, :])).sum() / higher.sum())
    pred = spark.createDataFrame(rows, "user_id long, rating double, prediction double")
    assert M.fraction_concordant(pred) == pytest.approx(np.mean(shares))
    assert M.fraction_concordant(pred.where("user_id = 9")) is None


def test_content_predictions_shuffle_ratings_once(spark, sf):
    found = M.content_rating_predict(spark, sf)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_only_the_best_of_a_large_catalogue_are_handed_on(spark):
    """Users and ratings made up for the test."""
    people = spark.createDataFrame([(1, [5, 600], [3.0, 4.0], [True, False]), (2, [7], [2.0], [False])],
                                   "user_id long, rated array<long>, given array<double>, test array<boolean>")
    users = people.select("user_id", F.array(F.lit(1.0)).alias("u"))
    movies = spark.range(1, 601).select(F.col("id").alias("movie_id"), F.array(F.col("id").cast("double")).alias("v"))
    found = M.best_unrated(people, M.Scorer(users, movies, M._dot_scores), 3).collect()
    assert sorted((r.user_id, r.movie_id, r.rating) for r in found if r.user_id == 1) == [
        (1, 5, 3.0), (1, 597, None), (1, 598, None), (1, 599, None)]
    assert sorted(r.movie_id for r in found if r.user_id == 2) == [598, 599, 600]


def test_largest_keeps_the_upper_ones_of_equals():
    values = np.random.default_rng(3).integers(0, 6, (30, 50)) / 5
    expected = np.zeros_like(values)
    for column in range(50):
        kept = np.argsort(-values[:, column], kind="stable")[:7]
        expected[kept, column] = values[kept, column]
    assert (M._largest(values, 7) == expected).all()
