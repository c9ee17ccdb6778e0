"""What every trained model has to keep: whole results, values in range, and held-out scores better than a plain guess."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tablekit.plans import comments, movies, posts, sales, sensors
from tablekit.sources.tables import read_table


@pytest.fixture
def large(data_dir):
    return f"{data_dir}/sf0.1"


def rmse(frame, predicted, true):
    return float(np.sqrt(((frame[predicted] - frame[true]) ** 2).mean()))


@pytest.mark.parametrize("job", [movies.factorization_machine_ratings, movies.knn_rating_predict])
def test_rating_models_beat_the_mean(spark, large, job):
    rows = job(spark, large).toPandas()
    assert np.isfinite(rows.prediction).all() and len(rows)
    assert rmse(rows, "prediction", "rating") < rows.rating.std()


def test_sales_forecast(spark, large):
    grid = sales.sales_monthly_features(spark, large).where("date_block_num = 33").select("shop_id", "item_id", "item_cnt_month").toPandas()
    rows = sales.sales_forecast_model(spark, large).toPandas().merge(grid, on=["shop_id", "item_id"])
    assert len(rows) == len(grid) and rows.prediction.between(0, 20).all()
    assert rmse(rows, "prediction", "item_cnt_month") <= float(np.sqrt((rows.item_cnt_month ** 2).mean()))


def test_surface_classifiers(spark, large):
    labels = read_table(spark, large, "surface_labels").toPandas().set_index("series_id").surface
    rows = sensors.surface_classifier(spark, large).toPandas()
    assert sorted(rows.series_id) == sorted(labels.index) and rows.probability.between(0, 1).all()
    assert (rows.surface.to_numpy() == labels[rows.series_id].to_numpy()).mean() >= 0.5
    rows = sensors.surface_vector_classifier(spark, large).toPandas()
    fold = sensors.sensor_group_folds(spark, large).where("fold = 0").toPandas().series_id
    assert sorted(rows.series_id) == sorted(fold)
    assert (rows.surface.to_numpy() == labels[rows.series_id].to_numpy()).mean() > labels.drop(fold).value_counts(normalize=True).iloc[0]


def test_surface_features_match_pandas(spark, sf):
    readings = read_table(spark, sf, "sensor_readings").toPandas().drop_duplicates(["series_id", "measurement_number"])
    for name in ("angular_velocity", "linear_acceleration"):
        readings[f"total_{name}"] = np.sqrt(sum(readings[f"{name}_{axis}"] ** 2 for axis in "xyz"))
    readings["acc_vs_vel"] = readings.total_linear_acceleration / readings.total_angular_velocity.replace(0, np.nan)
    got = sensors.surface_feature_table(spark, sf).toPandas().set_index("series_id")
    assert len(got) == readings.series_id.nunique()
    for series, rows in readings.sort_values("measurement_number").groupby("series_id"):
        for c in [x for x in readings if x.startswith(("angular", "linear", "total", "acc_"))]:
            x = rows[c]
            want = [x.mean(), x.std(), x.min(), x.max(), x.abs().max(), x.diff().abs().mean()]
            found = got.loc[series, [f"{c}_{s}" for s in ("mean", "std", "min", "max", "abs_max", "mean_abs_change")]]
            assert found.to_numpy(float) == pytest.approx(want, nan_ok=True), (series, c)


TOPICS = ["apple pear plum cherry grape melon".split(), "hammer nail drill wrench ladder screw".split()]


def planted(ids):
    """Text made up for the test: twelve words of one of two topics, by the row's number."""
    words = F.array(*[F.array(*map(F.lit, words)) for words in TOPICS])
    of = F.get(words, F.pmod(ids, F.lit(2)).cast("int"))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.lit(12)), lambda i: F.get(of, F.pmod(F.xxhash64(ids, i), F.lit(6)).cast("int"))), " ")


@pytest.mark.parametrize("table, key, text, job", [("comments", "id", "comment_text", comments.comment_topics_lda),
                                                   ("posts", "id", "text", posts.post_topics_lsa)])
def test_planted_topics_are_recovered(spark, sf, tmp_path, table, key, text, job):
    rows = read_table(spark, sf, table)
    rows.withColumn(text, planted(F.col(key))).write.parquet(f"{tmp_path}/{table}.parquet")
    found = job(spark, str(tmp_path), k=2).toPandas()
    assert len(found) == rows.select(key).distinct().count()
    topic = found.columns[1]
    agree = (found[topic] % 2 == found[key] % 2).mean()
    assert max(agree, 1 - agree) > 0.95, found.head()
