import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablekit.plans import catalog, sales, sensors
from tests.oracle import assert_matches_sql, assert_same_rows, duckdb_frame

CASES = [
    (sales.sales_clean, sales.SALES_CLEAN_SQL),
    (sales.sales_monthly_features, sales.SALES_MONTHLY_FEATURES_SQL),
    (sales.sales_duplicate_rows, sales.SALES_DUPLICATE_ROWS_SQL),
    (sales.sales_date_parts, sales.SALES_DATE_PARTS_SQL),
    (sales.sales_shop_monthly_share, sales.SALES_SHOP_MONTHLY_SHARE_SQL),
    (sales.sales_item_period_lag, sales.SALES_ITEM_PERIOD_LAG_SQL),
    (sensors.sensor_euler_angles, sensors.SENSOR_EULER_ANGLES_SQL),
    (sensors.sensor_series_quantiles, sensors.SENSOR_SERIES_QUANTILES_SQL),
    (sensors.sensor_series_changes, sensors.SENSOR_SERIES_CHANGES_SQL),
    (sensors.sensor_rolling_stats, sensors.SENSOR_ROLLING_STATS_SQL),
    (sensors.sensor_sta_lta, sensors.SENSOR_STA_LTA_SQL),
    (sensors.surface_group_covariance, sensors.SURFACE_GROUP_COVARIANCE_SQL),
    (sensors.sensor_series_trend_edges, sensors.SENSOR_SERIES_TREND_EDGES_SQL),
    (sensors.sensor_segments, sensors.SENSOR_SEGMENTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(fn(spark, root), root, sql)


def readings(root):
    return duckdb_frame(root, "SELECT * FROM sensor_readings")


def test_only_sales_are_shuffled_for_the_monthly_grid(spark, sf):
    """The grid holds far more rows than the sales; it unfolds after the last shuffle."""
    grid = sales.monthly_features(sales.sales_clean(spark, sf))
    plan = grid._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("Generate inline") < plan.index("Exchange hashpartitioning")


def test_equal_rows_are_fitted_once_with_their_number_as_weight(spark, sf, monkeypatch):
    fitted, fit = [], sales.RandomForestRegressor.fit
    monkeypatch.setattr(sales.RandomForestRegressor, "fit", lambda self, rows: fitted.append(rows) or fit(self, rows))
    sales.sales_forecast_model(spark, sf)
    rows = fitted[0].agg(F.count("*").alias("rows"), F.sum("rows").alias("weight")).first()
    months = duckdb_frame(sf, "SELECT count(DISTINCT shop_id) * count(DISTINCT item_id) AS n FROM (" + sales.SALES_CLEAN_SQL
                          + ") WHERE date_block_num BETWEEN 12 AND 32 GROUP BY date_block_num")
    assert rows.weight == months.n.sum() and rows.rows < rows.weight / 2


def test_shifted_histories_are_shuffled_as_hashes(spark):
    rows = spark.createDataFrame([(i, [float(i * j % 7) for j in range(20)]) for i in range(9)], "id int, history array<double>")
    plan = sales.recover_shifted_amounts(rows, ["id"], "history")._jdf.queryExecution().executedPlan().toString()
    assert "xxhash64" in plan


def test_ewma_matches_numpy(spark, odd):
    got = sensors.sensor_ewma(spark, odd).toPandas()
    a = 2 / 11
    rows = []
    for sid, g in readings(odd).groupby("series_id"):
        g = g.sort_values("measurement_number", kind="stable")
        x = g.linear_acceleration_z.to_numpy(float)
        for t in range(len(x)):
            w = np.array([(1 - a) ** (t - i) if not np.isnan(x[i]) else 0.0 for i in range(t + 1)])
            v = np.nan_to_num(x[:t + 1])
            rows.append((sid, g.measurement_number.iloc[t], (w * v).sum() / w.sum() if w.sum() > 0 else None))
    assert_same_rows(got, pd.DataFrame(rows, columns=["series_id", "measurement_number", "ewma"]))


def test_spectral_summary_matches_direct_dft(spark, sf):
    got = sensors.sensor_spectral_summary(spark, sf).toPandas().set_index("series_id")
    for sid, g in readings(sf).groupby("series_id"):
        x = np.nan_to_num(g.sort_values("measurement_number").linear_acceleration_z.to_numpy(float))
        n = len(x)
        k = np.arange(n)
        X = np.array([(x * np.exp(-2j * np.pi * kk * k / n)).sum() for kk in range(n)])
        r = got.loc[sid]
        assert abs(r.real_mean - X.real.mean()) < 1e-6 and abs(r.imag_std - X.imag.std()) < 1e-6
        assert abs(r.mag_max - np.abs(X[1:]).max()) < 1e-6


def test_spectrogram_peak_is_zero_db(spark, sf):
    got = sensors.sensor_spectrogram(spark, sf).toPandas()
    peaks = got.groupby("series_id").db.max()
    assert (peaks.abs() < 1e-9).all() and got.bin.max() == 16


def test_group_folds(spark, sf):
    got = sensors.sensor_group_folds(spark, sf).toPandas()
    assert (got.groupby("group_id").fold.nunique() == 1).all()
    per_fold = got.drop_duplicates("group_id").groupby("fold").size()
    assert per_fold.max() - per_fold.min() <= 1


def test_pca_and_kmeans(spark, sf):
    pca = sensors.sensor_feature_pca(spark, sf).toPandas()
    assert 0 < pca.explained.iloc[0] <= 1
    km = sensors.sensor_kmeans_cluster(spark, sf).toPandas()
    assert km.cluster.between(0, 8).all() and (km.distance >= 0).all()


def test_rolling_summary_windows(spark, sf):
    got = sensors.sensor_rolling_summary(spark, sf).toPandas()
    assert set(got["window"]) == {10, 50}


def test_sql_entry_query(spark, sf):
    got = catalog.run_sql(spark, sf, "SELECT count(*) AS n FROM comments WHERE comment_text LIKE '%a%'").first()
    exp = duckdb_frame(sf, "SELECT count(*) AS n FROM comments WHERE comment_text LIKE '%a%'")
    assert got.n == exp.n[0]


def test_table_catalog_lists_declared_columns(spark, sf):
    got = catalog.table_catalog(spark, sf).toPandas()
    posts = got[got.table_name == "posts"].sort_values("position")
    assert list(posts.column_name) == [f.name for f in catalog.read_table(spark, sf, "posts").schema.fields]
    assert posts.set_index("column_name").loc["hashtags", "data_type"] == "array<string>"
    assert got.table_name.nunique() == 12


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_price_forward_fill_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(sales.sales_price_forward_fill(spark, root), root, sales.SALES_PRICE_FORWARD_FILL_SQL)


def test_monthly_features_join_sales_where_they_are_grouped(spark):
    """Missing shops, items and months and repeated rows keep their place in the grid."""
    rows = [(0, 1, 10, 2.0), (0, 1, 10, 2.0), (0, 2, None, 3.0), (1, 1, 10, -1.0), (1, None, 10, 5.0), (1, 2, 11, 1.0), (None, 1, 10, 7.0)]
    clean = spark.createDataFrame(rows, "date_block_num int, shop_id int, item_id int, item_cnt_day double")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # plans as for tables too large to broadcast
    try:
        found = sales.monthly_features(clean)
        got = found.select("date_block_num", "shop_id", "item_id", "item_cnt_month", "item_cnt_month_lag_1",
                           "date_item_avg_item_cnt_lag_1", "date_avg_item_cnt_lag_1").collect()
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert len(got) == 10 and {tuple(r) for r in got} == {
        (0, 1, 10, 4.0, None, None, None), (0, 2, 10, 0.0, None, None, None),
        (0, 1, None, 0.0, None, None, None), (0, 2, None, 3.0, None, None, None),
        (1, 1, 10, 0.0, 4.0, 2.0, 1.75), (1, 2, 10, 0.0, 0.0, 2.0, 1.75), (1, None, 10, 0.0, None, 2.0, 1.75),
        (1, 1, 11, 0.0, None, None, 1.75), (1, 2, 11, 1.0, None, None, 1.75), (1, None, 11, 0.0, None, None, 1.75)}
    assert not re.search(r"hashpartitioning\([^,]*, coalesce", plan)
