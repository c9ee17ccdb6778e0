"""Motion-sensor jobs: per-series features for floor-surface classification,
orientation angles, quantiles, changes, rolling and exponential means,
short/long energy ratios, spectra, segments, group folds, PCA, k-means and the
surface classifiers.

Series are short and bounded (a fixed number of readings each), so per-series
windows and the few per-series NumPy transforms hold one series at a time.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.classification import MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from tablekit.operators.metrics import classification_report, confusion_counts
from tablekit.operators.models import assemble, group_folds
from tablekit.operators.profile import kurtosis_sample, skewness_sample
from tablekit.operators.signals import envelope, hann_smooth
from tablekit.session import dataset_path, materialize, write_table
from tablekit.sources.tables import read_table

RAW = ["angular_velocity_x", "angular_velocity_y", "angular_velocity_z",
       "linear_acceleration_x", "linear_acceleration_y", "linear_acceleration_z"]
DERIVED = ["total_angular_velocity", "total_linear_acceleration", "acc_vs_vel"]
STATS = ["mean", "std", "min", "max", "abs_max", "mean_abs_change"]
SEED = 13


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_readings")


def _order() -> Window:
    return Window.partitionBy("series_id").orderBy("measurement_number")


def series_features(readings: DataFrame) -> DataFrame:
    """Moments, extremes and mean absolute change of the raw channels and their norms."""
    r = readings.dropDuplicates(["series_id", "measurement_number"])

    def norm(cs):
        return F.sqrt(sum((F.col(c) * F.col(c) for c in cs), F.lit(0.0)))

    r = r.select("series_id", "measurement_number", *RAW,
                 norm(RAW[:3]).alias("total_angular_velocity"), norm(RAW[3:]).alias("total_linear_acceleration"))
    r = r.withColumn("acc_vs_vel", F.try_divide(F.col("total_linear_acceleration"), F.col("total_angular_velocity")))
    chans = RAW + DERIVED
    w = _order()
    r = r.select("series_id", *chans, *[F.abs(F.col(c) - F.lag(c).over(w)).alias(f"{c}__d") for c in chans])
    aggs = [F.count(F.lit(1)).alias("n_readings")]
    for c in chans:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_std"), F.min(c).alias(f"{c}_min"),
                 F.max(c).alias(f"{c}_max"), F.max(F.abs(c)).alias(f"{c}_abs_max"),
                 F.avg(f"{c}__d").alias(f"{c}_mean_abs_change")]
    out = r.groupBy("series_id").agg(*aggs)
    cols = []
    for c in chans:
        for stat in STATS:
            name = f"{c}_{stat}"
            cols.append(F.when(~F.isnan(name), F.col(name)).alias(name) if stat == "std" else F.col(name))
    return out.select("series_id", "n_readings", *cols)


def surface_feature_table(spark: SparkSession, root: str) -> DataFrame:
    return write_table(series_features(_readings(spark, root)), dataset_path(spark, root, "tables", "surface_features"))


def _feature_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("series_id", "n_readings")]


def surface_classifier(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Random forest per group fold; each labelled series is predicted by the model
    that did not see its recording group. Writes per-fold accuracy and confusion."""
    feats = series_features(_readings(spark, root))
    labels = read_table(spark, root, "surface_labels")
    data = group_folds(feats.join(labels, "series_id"), "group_id", k, SEED)
    indexer = StringIndexer(inputCol="surface", outputCol="label").fit(data)
    names = indexer.labels
    x = assemble(indexer.transform(data), _feature_columns(feats), fill={c: -1e9 for c in _feature_columns(feats)}).cache()

    def fit_fold(f: int) -> DataFrame | None:
        train = x.filter(F.col("fold") != f)
        if train.limit(1).count() == 0:
            return None
        model = RandomForestClassifier(numTrees=60, maxDepth=8, seed=SEED).fit(train)
        return model.transform(x.filter(F.col("fold") == f)).select(
            "series_id", "surface", "fold", F.col("prediction").cast("int").alias("pi"),
            F.array_max(vector_to_array("probability")).alias("probability"))

    # Folds are fitted at once from driver threads (each fit is seeded), after the
    # shared input is cached once rather than by every thread.
    x.count()
    with ThreadPoolExecutor(max_workers=k) as pool:
        parts = [p for p in pool.map(inheritable_thread_target(spark)(fit_fold), range(k)) if p is not None]
    preds = parts[0]
    for p in parts[1:]:
        preds = preds.unionByName(p)
    lookup = F.array(*[F.lit(n) for n in names])
    preds = preds.withColumn("predicted", F.element_at(lookup, F.col("pi") + 1))
    run = dataset_path(spark, root, "runs", "surface_classifier")
    preds = write_table(preds, f"{run}/oof")
    preds.groupBy("fold").agg(F.avg((F.col("surface") == F.col("predicted")).cast("double")).alias("accuracy")) \
        .unionByName(preds.agg(F.lit(-1).alias("fold"),
                               F.avg((F.col("surface") == F.col("predicted")).cast("double")).alias("accuracy"))) \
        .write.mode("overwrite").parquet(f"{run}/accuracy")
    confusion_counts(preds, "surface", "predicted").write.mode("overwrite").parquet(f"{run}/confusion")
    classification_report(preds, "surface", "predicted").write.mode("overwrite").parquet(f"{run}/report")
    return preds.select("series_id", F.col("predicted").alias("surface"), "probability")


def sensor_euler_angles(spark: SparkSession, root: str) -> DataFrame:
    r = _readings(spark, root)
    x, y, z, w = (F.col(f"orientation_{c}") for c in "xyzw")
    ok = x.isNotNull() & y.isNotNull() & z.isNotNull() & w.isNotNull()
    roll = F.atan2(2 * (w * x + y * z), 1 - 2 * (x * x + y * y))
    p = F.least(F.greatest(2 * (w * y - z * x), F.lit(-1.0)), F.lit(1.0))
    yaw = F.atan2(2 * (w * z + x * y), 1 - 2 * (y * y + z * z))
    return r.select("series_id", "measurement_number", F.when(ok, roll).alias("roll"),
                    F.when(ok, F.asin(p)).alias("pitch"), F.when(ok, yaw).alias("yaw"))


SENSOR_EULER_ANGLES_SQL = """
SELECT series_id, measurement_number, roll, CASE WHEN roll IS NOT NULL THEN pitch END AS pitch, yaw FROM (
SELECT series_id, measurement_number,
  atan2(2 * (orientation_w * orientation_x + orientation_y * orientation_z),
        1 - 2 * (orientation_x ^ 2 + orientation_y ^ 2)) AS roll,
  asin(least(greatest(2 * (orientation_w * orientation_y - orientation_z * orientation_x), -1), 1)) AS pitch,
  atan2(2 * (orientation_w * orientation_z + orientation_x * orientation_y),
        1 - 2 * (orientation_y ^ 2 + orientation_z ^ 2)) AS yaw
FROM sensor_readings)
"""


def sensor_series_quantiles(spark: SparkSession, root: str) -> DataFrame:
    r = _readings(spark, root).select("series_id", F.col("linear_acceleration_z").alias("x"))
    v = r.filter(F.col("x").isNotNull())
    w = Window.partitionBy("series_id").orderBy("x")
    v = v.withColumn("rn", F.row_number().over(w)).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("series_id")))
    cut = F.floor(F.col("n") * 0.1)
    q = F.percentile("x", [0.01, 0.05, 0.25, 0.75, 0.95, 0.99])
    agg = v.groupBy("series_id").agg(q.alias("q"), F.percentile(F.abs("x"), 0.95).alias("abs_q95"),
                                     F.avg(F.when((F.col("rn") > cut) & (F.col("rn") <= F.col("n") - cut), F.col("x")))
                                     .alias("trimmed_mean"))
    out = r.select("series_id").distinct().join(agg, "series_id", "left")
    return out.select("series_id", F.col("q")[0].alias("q01"), F.col("q")[1].alias("q05"),
                      F.col("q")[4].alias("q95"), F.col("q")[5].alias("q99"), "abs_q95",
                      (F.col("q")[3] - F.col("q")[2]).alias("iqr"), "trimmed_mean")


SENSOR_SERIES_QUANTILES_SQL = """
WITH v AS (SELECT series_id, linear_acceleration_z AS x,
             row_number() OVER (PARTITION BY series_id ORDER BY linear_acceleration_z) AS rn,
             count(*) OVER (PARTITION BY series_id) AS n
           FROM sensor_readings WHERE linear_acceleration_z IS NOT NULL),
a AS (SELECT series_id, quantile_cont(x, 0.01) q01, quantile_cont(x, 0.05) q05, quantile_cont(x, 0.95) q95,
        quantile_cont(x, 0.99) q99, quantile_cont(abs(x), 0.95) abs_q95,
        quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr,
        avg(x) FILTER (WHERE rn > floor(n * 0.1) AND rn <= n - floor(n * 0.1)) AS trimmed_mean FROM v GROUP BY series_id)
SELECT s.series_id, q01, q05, q95, q99, abs_q95, iqr, trimmed_mean
FROM (SELECT DISTINCT series_id FROM sensor_readings) s LEFT JOIN a USING (series_id)
"""


def sensor_series_changes(spark: SparkSession, root: str) -> DataFrame:
    r = _readings(spark, root).select("series_id", "measurement_number", F.col("angular_velocity_z").alias("x"))
    prev = F.lag("x").over(_order())
    r = r.withColumn("p", prev).filter(F.col("x").isNotNull() & F.col("p").isNotNull())
    d = F.col("x") - F.col("p")
    rate = F.when(F.col("p") != 0, d / F.col("p"))
    rate = F.when(~F.isnan(rate) & (rate != F.lit(float("inf"))) & (rate != F.lit(float("-inf"))) & (rate != 0), rate)
    agg = r.groupBy("series_id").agg(F.avg(d).alias("mean_change"), F.avg(F.abs(d)).alias("mean_abs_change"),
                                     F.median(F.abs(d)).alias("median_abs_change"),
                                     F.avg(F.abs("x") - F.abs("p")).alias("mean_change_of_abs"),
                                     F.avg(rate).alias("change_rate"))
    return _readings(spark, root).select("series_id").distinct().join(agg, "series_id", "left")


SENSOR_SERIES_CHANGES_SQL = """
WITH r AS (SELECT series_id, angular_velocity_z AS x,
             lag(angular_velocity_z) OVER (PARTITION BY series_id ORDER BY measurement_number) AS p FROM sensor_readings),
d AS (SELECT series_id, x - p AS d, abs(x) - abs(p) AS da,
        CASE WHEN p <> 0 AND (x - p) / p <> 0 AND isfinite((x - p) / p) THEN (x - p) / p END AS rate
      FROM r WHERE x IS NOT NULL AND p IS NOT NULL),
a AS (SELECT series_id, avg(d) mean_change, avg(abs(d)) mean_abs_change, median(abs(d)) median_abs_change,
        avg(da) mean_change_of_abs, avg(rate) change_rate FROM d GROUP BY series_id)
SELECT s.series_id, mean_change, mean_abs_change, median_abs_change, mean_change_of_abs, change_rate
FROM (SELECT DISTINCT series_id FROM sensor_readings) s LEFT JOIN a USING (series_id)
"""


def rolling_mean_std(df: DataFrame, value: str, n: int) -> tuple[F.Column, F.Column]:
    """Trailing mean and sample std over n rows; null until n rows or with a null inside."""
    w = _order().rowsBetween(-(n - 1), 0)
    full = (F.count(F.lit(1)).over(w) == n) & (F.count(value).over(w) == n)
    return F.when(full, F.avg(value).over(w)), F.when(full, F.stddev_samp(value).over(w))


def sensor_rolling_stats(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    r = _readings(spark, root)
    m, s = rolling_mean_std(r, "linear_acceleration_z", n)
    return r.select("series_id", "measurement_number", m.alias("rolling_mean"), s.alias("rolling_std"))


SENSOR_ROLLING_STATS_SQL = """
SELECT series_id, measurement_number,
  CASE WHEN count(*) OVER w = 10 AND count(linear_acceleration_z) OVER w = 10 THEN avg(linear_acceleration_z) OVER w END AS rolling_mean,
  CASE WHEN count(*) OVER w = 10 AND count(linear_acceleration_z) OVER w = 10 THEN stddev_samp(linear_acceleration_z) OVER w END AS rolling_std
FROM sensor_readings WINDOW w AS (PARTITION BY series_id ORDER BY measurement_number ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""


def sensor_rolling_summary(spark: SparkSession, root: str, windows: tuple[int, ...] = (10, 50)) -> DataFrame:
    r = _readings(spark, root).select("series_id", "measurement_number", "linear_acceleration_z")
    out = None
    for n in windows:
        m, s = rolling_mean_std(r, "linear_acceleration_z", n)
        x = r.select("series_id", "linear_acceleration_z", m.alias("m"), s.alias("s"))
        both = F.col("m").isNotNull() & F.col("s").isNotNull()
        g = x.groupBy("series_id").agg(
            F.avg("m").alias("mean_of_mean"), F.stddev_samp("m").alias("std_of_mean"),
            F.percentile("m", [0.05, 0.95]).alias("q"), F.avg("s").alias("mean_of_std"),
            F.count_if(both & (F.col("linear_acceleration_z") > F.col("m") + 2 * F.col("s"))).alias("above_band"),
            F.count_if(both & (F.col("linear_acceleration_z") < F.col("m") - 2 * F.col("s"))).alias("below_band"))
        g = g.select("series_id", F.lit(n).alias("window"), "mean_of_mean",
                     F.when(~F.isnan("std_of_mean"), F.col("std_of_mean")).alias("std_of_mean"),
                     F.col("q")[0].alias("q05_of_mean"), F.col("q")[1].alias("q95_of_mean"), "mean_of_std",
                     "above_band", "below_band")
        out = g if out is None else out.unionByName(g)
    return out


def _ewma_group(span: float):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("measurement_number", kind="stable")
        means = pdf["linear_acceleration_z"].astype(float).ewm(span=span, adjust=True, ignore_na=False).mean()
        return pdf[["series_id", "measurement_number"]].assign(ewma=means)
    return fn


def sensor_ewma(spark: SparkSession, root: str, span: float = 10) -> DataFrame:
    """Exponentially weighted mean per series; each series (a bounded number of
    readings) is one pandas group, nulls keeping their place in the decay."""
    r = _readings(spark, root).select("series_id", "measurement_number", "linear_acceleration_z")
    out = r.groupBy("series_id").applyInPandas(_ewma_group(span), "series_id long, measurement_number int, ewma double")
    return out.withColumn("ewma", F.when(~F.isnan("ewma"), F.col("ewma")))


def sensor_sta_lta(spark: SparkSession, root: str, short: int = 5, long: int = 50) -> DataFrame:
    r = _readings(spark, root)
    e = F.pow(F.coalesce(F.col("linear_acceleration_z"), F.lit(0.0)), 2)
    ws, wl = _order().rowsBetween(-(short - 1), 0), _order().rowsBetween(-(long - 1), 0)
    x = r.select("series_id", "measurement_number", e.alias("e"), F.row_number().over(_order()).alias("t"))
    sta, lta = F.sum("e").over(ws) / short, F.sum("e").over(wl) / long
    ratio = F.when((F.col("t") >= long) & (lta != 0), sta / lta).otherwise(F.lit(0.0))
    return x.select("series_id", "measurement_number", ratio.alias("ratio"))


SENSOR_STA_LTA_SQL = """
WITH x AS (SELECT series_id, measurement_number, coalesce(linear_acceleration_z, 0) ^ 2 AS e,
             row_number() OVER (PARTITION BY series_id ORDER BY measurement_number) AS t FROM sensor_readings)
SELECT series_id, measurement_number, CASE WHEN t >= 50 AND sum(e) OVER wl <> 0
  THEN (sum(e) OVER ws / 5) / (sum(e) OVER wl / 50) ELSE 0 END AS ratio
FROM x WINDOW ws AS (PARTITION BY series_id ORDER BY measurement_number ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
              wl AS (PARTITION BY series_id ORDER BY measurement_number ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
"""


def _spectral_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("measurement_number", kind="stable")
    x = np.nan_to_num(pdf["linear_acceleration_z"].to_numpy(dtype=float), nan=0.0)
    spec = np.fft.fft(x)
    mag = np.abs(spec)
    half = len(x) // 2
    peak = int(np.argmax(np.round(mag[1:half + 1], 9)) + 1) if half >= 1 else None
    return pd.DataFrame({"series_id": [pdf["series_id"].iloc[0]], "real_mean": [spec.real.mean()],
                         "real_std": [spec.real.std()], "imag_mean": [spec.imag.mean()], "imag_std": [spec.imag.std()],
                         "mag_max": [mag[1:].max() if len(x) > 1 else np.nan], "peak_k": [peak]})


def sensor_spectral_summary(spark: SparkSession, root: str) -> DataFrame:
    """Discrete Fourier spectrum statistics per series (NumPy FFT on one series per group)."""
    r = _readings(spark, root).select("series_id", "measurement_number", "linear_acceleration_z")
    return r.groupBy("series_id").applyInPandas(
        _spectral_group, "series_id long, real_mean double, real_std double, imag_mean double, imag_std double, "
                         "mag_max double, peak_k int")


def _spectrogram_group(n_fft: int, hop: int):
    window = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(n_fft) / n_fft)

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("measurement_number", kind="stable")
        x = np.nan_to_num(pdf["linear_acceleration_z"].to_numpy(dtype=float), nan=0.0)
        frames = [x[s:s + n_fft] for s in range(0, len(x) - n_fft + 1, hop)]
        if not frames:
            return pd.DataFrame({"series_id": [], "frame": [], "bin": [], "db": []})
        mags = np.abs(np.fft.rfft(np.array(frames) * window, axis=1))
        peak = mags.max()
        db = np.zeros_like(mags) if peak == 0 else 20 * np.log10(np.maximum(mags, 1e-10) / peak)
        f_idx, b_idx = np.meshgrid(np.arange(mags.shape[0]), np.arange(mags.shape[1]), indexing="ij")
        return pd.DataFrame({"series_id": pdf["series_id"].iloc[0], "frame": f_idx.ravel().astype("int32"),
                             "bin": b_idx.ravel().astype("int32"), "db": db.ravel()})
    return fn


def sensor_spectrogram(spark: SparkSession, root: str, n_fft: int = 32, hop: int = 16) -> DataFrame:
    r = _readings(spark, root).select("series_id", "measurement_number", "linear_acceleration_z")
    return r.groupBy("series_id").applyInPandas(_spectrogram_group(n_fft, hop),
                                                "series_id long, frame int, bin int, db double")


def _envelope_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("measurement_number", kind="stable")
    x = np.nan_to_num(pdf["linear_acceleration_z"].to_numpy(dtype=float), nan=0.0)
    height, level = envelope(x), hann_smooth(x, 15)
    return pd.DataFrame({"series_id": [pdf["series_id"].iloc[0]], "envelope_mean": [height.mean()],
                         "envelope_std": [height.std()], "envelope_max": [height.max()], "smooth_mean": [level.mean()],
                         "smooth_min": [level.min()], "smooth_max": [level.max()]})


def sensor_signal_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Amplitude envelope and smoothed level of vertical acceleration per series."""
    r = _readings(spark, root).select("series_id", "measurement_number", "linear_acceleration_z")
    return r.groupBy("series_id").applyInPandas(
        _envelope_group, "series_id long, envelope_mean double, envelope_std double, envelope_max double, "
                         "smooth_mean double, smooth_min double, smooth_max double")


def sensor_group_folds(spark: SparkSession, root: str, k: int = 5, seed: int = SEED) -> DataFrame:
    labels = read_table(spark, root, "surface_labels")
    return group_folds(labels, "group_id", k, seed).select("series_id", "group_id", "fold")


def _standardised(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    feats = series_features(_readings(spark, root))
    cols = _feature_columns(feats)
    complete = feats.dropna(subset=cols)
    stats = complete.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_samp(c).alias(f"s_{c}") for c in cols]).first()
    keep = [c for c in cols if stats[f"s_{c}"] is not None and stats[f"s_{c}"] > 0 and not math.isnan(stats[f"s_{c}"])]
    z = complete.select("series_id", *[((F.col(c) - stats[f"m_{c}"]) / stats[f"s_{c}"]).alias(c) for c in keep])
    return z, keep


def sensor_feature_pca(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Principal components of the standardised features (MLlib PCA), each
    component's sign fixed so its largest-magnitude loading is positive."""
    z, cols = _standardised(spark, root)
    x = VectorAssembler(inputCols=cols, outputCol="v").transform(z)
    model = PCA(k=k, inputCol="v", outputCol="pc").fit(x)
    load = np.array(model.pc.toArray(), copy=True)
    for j in range(load.shape[1]):
        if load[np.argmax(np.abs(load[:, j])), j] < 0:
            load[:, j] = -load[:, j]
    explained = float(model.explainedVariance.toArray()[0])
    scores = [sum((F.col(c) * float(load[i, j]) for i, c in enumerate(cols)), F.lit(0.0)).alias(f"pc{j + 1}")
              for j in range(k)]
    return z.select("series_id", *scores, F.lit(explained).alias("explained"))


def sensor_kmeans_cluster(spark: SparkSession, root: str, k: int = 9, seed: int = SEED) -> DataFrame:
    z, cols = _standardised(spark, root)
    x = VectorAssembler(inputCols=cols, outputCol="features").transform(z).cache()
    if x.limit(k).count() < k:  # every series is a cluster of its own, and the other clusters are empty
        return x.select("series_id", (F.row_number().over(Window.orderBy("series_id")) - 1).alias("cluster"),
                        F.lit(0.0).alias("distance"))
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-9).fit(x)
    centers = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in model.clusterCenters()])
    p = model.transform(x).withColumn("f", vector_to_array("features"))
    center = F.element_at(centers, F.col("prediction") + 1)
    dist = F.sqrt(F.aggregate(F.zip_with("f", center, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v))
    return p.select("series_id", F.col("prediction").cast("int").alias("cluster"), dist.alias("distance"))


def surface_group_covariance(spark: SparkSession, root: str, prob: float = 0.95) -> DataFrame:
    r = _readings(spark, root)
    per = r.groupBy("series_id").agg(F.stddev_samp("linear_acceleration_x").alias("a"),
                                     F.stddev_samp("linear_acceleration_z").alias("b"))
    per = per.join(read_table(spark, root, "surface_labels").select("series_id", "surface"), "series_id")
    per = per.filter(F.col("a").isNotNull() & F.col("b").isNotNull() & ~F.isnan("a") & ~F.isnan("b"))
    g = per.groupBy("surface").agg(F.count(F.lit(1)).alias("n"), F.avg("a").alias("mean_a"), F.avg("b").alias("mean_b"),
                                   F.var_samp("a").alias("var_a"), F.var_samp("b").alias("var_b"),
                                   F.covar_samp("a", "b").alias("cov_ab"))
    nanfree = [F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("var_a", "var_b", "cov_ab")]
    return g.select("surface", "n", "mean_a", "mean_b", *nanfree,
                    F.lit(math.sqrt(-2 * math.log(1 - prob))).alias("radius"))


SURFACE_GROUP_COVARIANCE_SQL = """
WITH p AS (SELECT series_id, stddev_samp(linear_acceleration_x) a, stddev_samp(linear_acceleration_z) b
           FROM sensor_readings GROUP BY series_id),
l AS (SELECT p.*, s.surface FROM p JOIN surface_labels s USING (series_id) WHERE a IS NOT NULL AND b IS NOT NULL)
SELECT surface, count(*) n, avg(a) mean_a, avg(b) mean_b, var_samp(a) var_a, var_samp(b) var_b, covar_samp(a, b) cov_ab,
  sqrt(-2 * ln(1 - 0.95)) radius FROM l GROUP BY surface
"""


def sensor_series_trend_edges(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    r = _readings(spark, root).select("series_id", "measurement_number", F.col("linear_acceleration_z").alias("x")) \
        .filter(F.col("x").isNotNull())
    up = Window.partitionBy("series_id").orderBy("measurement_number")
    down = Window.partitionBy("series_id").orderBy(F.col("measurement_number").desc())
    r = r.withColumn("f", F.row_number().over(up)).withColumn("l", F.row_number().over(down))
    mn = F.col("measurement_number").cast("double")
    g = r.groupBy("series_id").agg(
        F.regr_slope("x", mn).alias("slope"), F.regr_slope(F.abs("x"), mn).alias("abs_slope"),
        F.avg(F.when(F.col("f") <= n, F.col("x"))).alias("first_mean"),
        F.stddev_samp(F.when(F.col("f") <= n, F.col("x"))).alias("first_std"),
        F.avg(F.when(F.col("l") <= n, F.col("x"))).alias("last_mean"),
        F.stddev_samp(F.when(F.col("l") <= n, F.col("x"))).alias("last_std"))
    fix = [F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("first_std", "last_std")]
    out = g.select("series_id", "slope", "abs_slope", "first_mean", fix[0], "last_mean", fix[1])
    return _readings(spark, root).select("series_id").distinct().join(out, "series_id", "left")


SENSOR_SERIES_TREND_EDGES_SQL = """
WITH r AS (SELECT series_id, measurement_number::DOUBLE AS t, linear_acceleration_z AS x,
             row_number() OVER (PARTITION BY series_id ORDER BY measurement_number) AS f,
             row_number() OVER (PARTITION BY series_id ORDER BY measurement_number DESC) AS l
           FROM sensor_readings WHERE linear_acceleration_z IS NOT NULL),
a AS (SELECT series_id, regr_slope(x, t) slope, regr_slope(abs(x), t) abs_slope,
        avg(x) FILTER (WHERE f <= 10) first_mean, stddev_samp(x) FILTER (WHERE f <= 10) first_std,
        avg(x) FILTER (WHERE l <= 10) last_mean, stddev_samp(x) FILTER (WHERE l <= 10) last_std FROM r GROUP BY series_id)
SELECT s.series_id, slope, abs_slope, first_mean, first_std, last_mean, last_std
FROM (SELECT DISTINCT series_id FROM sensor_readings) s LEFT JOIN a USING (series_id)
"""


def sensor_segments(spark: SparkSession, root: str, size: int = 32) -> DataFrame:
    r = _readings(spark, root)
    seg = F.floor(F.col("measurement_number") / size).cast("int")
    return r.groupBy("series_id", seg.alias("segment")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(F.abs("linear_acceleration_z")).alias("mean_abs_acc_z"),
        F.max("angular_velocity_z").alias("max_ang_vel_z"),
        F.max_by("linear_acceleration_z", "measurement_number").alias("last_value"))


SENSOR_SEGMENTS_SQL = """
SELECT series_id, (measurement_number // 32)::INT AS segment, count(*) AS readings,
  avg(abs(linear_acceleration_z)) AS mean_abs_acc_z, max(angular_velocity_z) AS max_ang_vel_z,
  first(linear_acceleration_z ORDER BY measurement_number DESC) AS last_value
FROM sensor_readings GROUP BY 1, 2
"""

PACK_LENGTH = 128


def surface_vector_classifier(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Multilayer perceptron on each series' six raw channels packed into one
    vector (null as 0, scaled by each channel's overall std), trained on folds
    1..k-1 of the group folds and predicting fold 0."""
    r = _readings(spark, root)
    stds = r.agg(*[F.stddev_samp(c).alias(c) for c in RAW]).first()
    scaled = [F.coalesce(F.col(c) / F.lit(stds[c] or 1.0), F.lit(0.0)).alias(c) for c in RAW]
    per = r.select("series_id", "measurement_number", *scaled).groupBy("series_id").agg(
        *[F.map_from_entries(F.collect_list(F.struct("measurement_number", c))).alias(c) for c in RAW])
    idx = F.sequence(F.lit(0), F.lit(PACK_LENGTH - 1))
    def dense(c):
        return F.transform(idx, lambda i: F.coalesce(F.element_at(F.col(c), i), F.lit(0.0)))

    vec = F.flatten(F.array(*[dense(c) for c in RAW]))
    packed = per.select("series_id", array_to_vector(vec).alias("features"))
    folds = sensor_group_folds(spark, root, k)
    labels = read_table(spark, root, "surface_labels").select("series_id", "surface")
    data = packed.join(folds, "series_id").join(labels, "series_id")
    indexer = StringIndexer(inputCol="surface", outputCol="label").fit(data.filter(F.col("fold") != 0))
    train = indexer.transform(data.filter(F.col("fold") != 0))
    classes = len(indexer.labels)
    mlp = MultilayerPerceptronClassifier(layers=[PACK_LENGTH * len(RAW), 64, classes], maxIter=200, seed=SEED,
                                         blockSize=64)
    model = mlp.fit(train)
    test = data.filter(F.col("fold") == 0)
    lookup = F.array(*[F.lit(n) for n in indexer.labels])
    return model.transform(test).select("series_id",
                                        F.element_at(lookup, F.col("prediction").cast("int") + 1).alias("surface"))


def sensor_series_moments(spark: SparkSession, root: str, column: str = "linear_acceleration_z",
                          threshold: float = 0.0) -> DataFrame:
    """Per series moments of one channel: values, mean, sample std, extremes,
    range, max/min ratio, median, sample skew and excess kurtosis, mean absolute
    deviation from the mean, statistics of the absolute value and the count of
    readings above ``threshold``.

    The mean absolute deviation needs the mean first, so it is a second
    aggregate over the readings joined with the per-series means; both passes are
    partial aggregations, so a long series never sits in one task.
    """
    r = _readings(spark, root).select("series_id", F.col(column).alias("x"))
    x, ax = F.col("x"), F.abs(F.col("x"))
    stats = r.groupBy("series_id").agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), F.max(x).alias("max"), F.median(x).alias("median"),
        skewness_sample("x").alias("skew"), kurtosis_sample("x").alias("kurtosis"),
        F.avg(ax).alias("abs_mean"), F.max(ax).alias("abs_max"), F.stddev_samp(ax).alias("abs_std"),
        F.count_if(x > threshold).alias("above"))
    mad = r.join(stats.select("series_id", "mean"), "series_id").groupBy("series_id").agg(
        F.avg(F.abs(x - F.col("mean"))).alias("mad"))
    out = stats.join(mad, "series_id", "left")
    nan_free = [F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("skew", "kurtosis")]
    return out.select("series_id", F.col("n").cast("long").alias("n"), "mean", "std", "min", "max",
                      (F.col("max") - F.col("min")).alias("range"),
                      F.when(F.col("min") != 0, F.col("max") / F.col("min")).alias("max_to_min"),
                      "median", *nan_free, "mad", "abs_mean", "abs_max", "abs_std",
                      F.col("above").cast("long").alias("above"))


SENSOR_SERIES_MOMENTS_SQL = """
WITH r AS (SELECT series_id, linear_acceleration_z AS x FROM sensor_readings),
s AS (SELECT series_id, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max,
        median(x) AS median, skewness(x) AS skew, kurtosis(x) AS kurtosis, avg(abs(x)) AS abs_mean,
        max(abs(x)) AS abs_max, stddev_samp(abs(x)) AS abs_std, count_if(x > 0.0) AS above
      FROM r GROUP BY series_id),
m AS (SELECT r.series_id, avg(abs(x - s.mean)) AS mad FROM r JOIN s USING (series_id) GROUP BY r.series_id)
SELECT series_id, n::BIGINT AS n, mean, std, min, max, max - min AS range,
  CASE WHEN min <> 0 THEN max / min END AS max_to_min, median, skew, kurtosis, mad, abs_mean, abs_max, abs_std,
  above::BIGINT AS above
FROM s LEFT JOIN m USING (series_id)
"""


def sensor_strided_features(spark: SparkSession, root: str, column: str = "linear_acceleration_z",
                            size: int = 32, stride: int = 16) -> DataFrame:
    """Features of sliding windows within each series: window ``w`` covers
    measurement numbers [w * stride, w * stride + size). Per window: values,
    energy (sum of squares), RMS, zero crossings and waveform length (summed
    absolute step), the last two over consecutive readings that both fall inside.

    Each reading is exploded into the at most ceil(size / stride) windows holding
    it and the windows are plain aggregates.
    """
    if not 0 < stride <= size:
        raise ValueError("stride must be positive and at most size")
    r = _readings(spark, root).select("series_id", "measurement_number", F.col(column).alias("x"))
    r = r.withColumn("p", F.lag("x").over(_order())).withColumn("pm", F.lag("measurement_number").over(_order()))
    m = F.col("measurement_number")
    lo = F.greatest(F.lit(0), F.ceil((m - size + 1) / stride).cast("int"))
    hi = F.floor(m / stride).cast("int")
    r = r.withColumn("window_id", F.explode(F.when(hi >= lo, F.sequence(lo, hi))))
    start = F.col("window_id") * stride
    inside = F.col("pm") >= start
    x, p = F.col("x"), F.col("p")
    return r.groupBy("series_id", "window_id").agg(
        F.count(x).alias("values"), F.sum(x * x).alias("energy"), F.sqrt(F.avg(x * x)).alias("rms"),
        F.count_if(inside & (x * p < 0)).alias("zero_crossings"),
        F.sum(F.when(inside, F.abs(x - p))).alias("waveform_length")) \
        .select("series_id", F.col("window_id").cast("int"), (F.col("window_id") * stride).cast("int").alias("start"),
                F.col("values").cast("long"), "energy", "rms", F.col("zero_crossings").cast("long"), "waveform_length")


SENSOR_STRIDED_FEATURES_SQL = """
WITH r AS (SELECT series_id, measurement_number AS m, linear_acceleration_z AS x,
             lag(linear_acceleration_z) OVER w AS p, lag(measurement_number) OVER w AS pm
           FROM sensor_readings WINDOW w AS (PARTITION BY series_id ORDER BY measurement_number)),
e AS (SELECT *, unnest(range(greatest(0, ceil((m - 31) / 16))::BIGINT, (floor(m / 16) + 1)::BIGINT)) AS window_id
      FROM r)
SELECT series_id, window_id::INT AS window_id, (window_id * 16)::INT AS start, count(x)::BIGINT AS "values",
  sum(x * x) AS energy, sqrt(avg(x * x)) AS rms, count_if(pm >= window_id * 16 AND x * p < 0)::BIGINT AS zero_crossings,
  sum(CASE WHEN pm >= window_id * 16 THEN abs(x - p) END) AS waveform_length
FROM e GROUP BY ALL
"""


def repeated_features(df: DataFrame, features: list[str], tolerance: float = 1e-9) -> DataFrame:
    """For each feature its greatest absolute correlation and the first earlier feature it only repeats.

    Every pair of features is correlated over the rows where both are present. Rows
    unfold into pairs of columns, whose sums combine before the shuffle.
    """
    values = df.select(F.array(*[F.col(c).cast("double") for c in features]).alias("v"))
    unfolded = values.select("v", F.posexplode("v").alias("b", "y")).select(
        "b", "y", F.posexplode(F.slice("v", 1, F.col("b"))).alias("a", "x"))
    both = unfolded.where("x IS NOT NULL AND y IS NOT NULL")
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    corr = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    found = both.groupBy("a", "b").agg(F.when(varies, F.abs(corr)).alias("r"))
    sides = found.select(F.inline(F.array(
        F.struct(F.col("b").alias("at"), F.col("a").alias("other"), "r"),
        F.struct(F.col("a").alias("at"), F.col("b").alias("other"), "r"))))
    repeats = (F.col("r") >= 1 - tolerance) & (F.col("other") < F.col("at"))
    best = sides.groupBy("at").agg(F.max("r").alias("max_abs_corr"), F.min(F.when(repeats, F.col("other"))).alias("twin"))
    names = F.array(*[F.lit(c) for c in features])
    listed = df.sparkSession.range(len(features)).select(F.col("id").cast("int").alias("at"))
    return listed.join(best, "at", "left").select(
        F.get(names, F.col("at")).alias("feature"), (F.col("at") + 1).alias("position"), "max_abs_corr",
        F.get(names, F.col("twin")).alias("twin"), F.col("twin").isNull().alias("keep"))


def surface_feature_select(spark: SparkSession, root: str) -> DataFrame:
    """Which surface features only repeat an earlier one; also writes the feature table without those."""
    table = surface_feature_table(spark, root)
    report = materialize(repeated_features(table, [c for c in table.columns if c != "series_id"]), "feature_report")
    kept = [r.feature for r in report.where("keep").orderBy("position").collect()]
    write_table(table.select("series_id", *kept), dataset_path(spark, root, "tables", "surface_features_reduced"))
    return report
