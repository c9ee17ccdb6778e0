"""Model training helpers on MLlib: seeded folds and splits, out-of-fold fitting,
fold-averaged test scores, feature importance, saved fold models.

Folds and splits hash ids with a seed, so they repeat across runs and do not
depend on partitioning. Exact-size splits number rows within each class through
range partitions, never through one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from tablekit.operators.metrics import ranking_scores
from tablekit.operators.ordering import dense_codes, group_quantiles, ranged
from tablekit.operators.profile import long_values
from tablekit.session import materialize

MISSING = -1e9


def seeded_unit(cols: Sequence[str | Column], seed: int) -> Column:
    """A repeatable number in [0, 1) from the given columns and a seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def hash_folds(df: DataFrame, key: str, k: int, seed: int, name: str = "fold") -> DataFrame:
    """fold = seeded hash of the key modulo k."""
    return df.withColumn(name, F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(k)).cast("int"))


def group_folds(df: DataFrame, group: str, k: int, seed: int, name: str = "fold") -> DataFrame:
    """Folds by group: groups are ordered by a seeded hash and dealt round-robin,
    so every fold gets a group (with at least k groups) and fold sizes in groups
    differ by at most one."""
    groups = df.select(group).distinct().withColumn("__h", F.xxhash64(F.lit(seed), F.col(group)))
    order = groups.select(F.struct("__h", group).alias("__o"), group)
    codes = dense_codes(order, "__o", "__pos")
    folds = codes.select(F.col(f"__o.{group}").alias(group), (F.col("__pos") % k).cast("int").alias(name))
    return df.join(folds, group, "left")


def positions_within(df: DataFrame, group: str, order: Sequence[str], name: str = "pos") -> DataFrame:
    """Zero-based position of each row within its group in ``order`` (unique within a group).

    Range partitioning on (group, order) splits a large group across tasks; the
    per-(partition, group) counts give each slice its offset.
    """
    cols = [group, *order]
    s = ranged(df, cols, "__pid")
    totals = s.groupBy("__pid", group).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__pid", group, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    local = Window.partitionBy("__pid", group).orderBy(*order)
    s = s.withColumn("__rn", F.row_number().over(local))
    s = s.join(offsets, ["__pid", group], "left")
    return s.withColumn(name, (F.col("__off") + F.col("__rn") - 1).cast("long")).drop("__pid", "__off", "__rn")


def stratified_split(df: DataFrame, key: str, label: str, fractions: dict[str, float], seed: int,
                     name: str = "split") -> DataFrame:
    """Exact-size stratified split: within each label, rows ordered by a seeded hash
    of the key take consecutive shares floor(cumulative fraction * n)."""
    x = df.withColumn("__h", F.xxhash64(F.lit(seed), F.col(key)))
    x = positions_within(x, label, ["__h", key], "__pos")
    x = x.join(x.groupBy(label).agg(F.count(F.lit(1)).alias("__n")), label, "left")
    expr = None
    cum = 0.0
    items = list(fractions.items())
    for i, (part, frac) in enumerate(items):
        cum += frac
        if i == len(items) - 1:
            expr = expr.otherwise(F.lit(part)) if expr is not None else F.lit(part)
        else:
            cond = F.col("__pos") < F.floor(F.col("__n") * cum)
            expr = F.when(cond, F.lit(part)) if expr is None else expr.when(cond, F.lit(part))
    return x.withColumn(name, expr).drop("__h", "__pos", "__n")


def assemble(df: DataFrame, features: Sequence[str], out: str = "features",
             fill: dict[str, float] | None = None) -> DataFrame:
    """Feature vector with missing values filled: by default with a sentinel far
    below any real value, which tree learners isolate in their own branch; linear
    models pass ``fill`` (for example training medians) instead."""
    filled = df.fillna(fill) if fill else df.fillna(MISSING, subset=list(features))
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(filled)


def positive_probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def mean_probability(models: Sequence, rows: DataFrame, key: str, name: str) -> DataFrame:
    """(key, name): the average probability of ``models`` over the assembled ``rows``, all models in one pass."""
    total = []
    for f, model in enumerate(models):
        rows = model.transform(rows.select(key, "features", *total)).withColumn(f"__p{f}", positive_probability())
        total.append(f"__p{f}")
    return rows.groupBy(key).agg((F.sum(sum(map(F.col, total), F.lit(0.0))) / len(models)).alias(name))


def fit_out_of_fold(train: DataFrame, test: DataFrame | None, key: str, features: Sequence[str], label: str,
                    fold_col: str, k: int, make_estimator: Callable[[], object],
                    validation: bool = False, fill: dict[str, float] | None = None,
                    parallelism: int = 1) -> dict:
    """One model per fold on the other folds; returns out-of-fold probabilities for
    every training row, fold-averaged probabilities for the test rows, the models,
    and the AUC of each fold.

    ``validation`` passes the held-out fold to the estimator as its validation set
    (early stopping for boosted trees) without training on it. ``parallelism``
    fits that many folds at once from driver threads, as MLlib's cross-validator
    does; every fit is seeded, so the result does not depend on it.
    """
    tr = assemble(train, features, fill=fill).withColumn(label, F.col(label).cast("double")).cache()
    te = assemble(test, features, fill=fill).cache() if test is not None else None

    def one_fold(f: int):
        est = make_estimator().setLabelCol(label).setFeaturesCol("features")
        if validation:
            fit_df = tr.withColumn("__is_valid", F.col(fold_col) == f)
            est.setValidationIndicatorCol("__is_valid")
        else:
            fit_df = tr.filter(F.col(fold_col) != f)
        model = est.fit(fit_df)
        # Stored, as the ranking reads the scores several times.
        held = materialize(model.transform(tr.filter(F.col(fold_col) == f)).select(
            key, F.col(label).alias("label"), F.lit(f).alias("fold"), positive_probability().alias("prob")), "held_out")
        auc = ranking_scores(held, "label", "prob").select("roc_auc").first()[0]
        return model, held, auc

    if parallelism > 1:
        tr.count()
        with ThreadPoolExecutor(max_workers=min(parallelism, k)) as pool:
            results = list(pool.map(inheritable_thread_target(train.sparkSession)(one_fold), range(k)))
    else:
        results = [one_fold(f) for f in range(k)]
    models = [r[0] for r in results]
    oof = [r[1] for r in results]
    aucs = [r[2] for r in results]
    oof_df = oof[0]
    for d in oof[1:]:
        oof_df = oof_df.unionByName(d)
    test_df = mean_probability(models, te, key, "prob") if te is not None else None
    return {"models": models, "oof": oof_df, "test": test_df, "fold_auc": aucs, "train": tr, "test_features": te}


def importance_table(spark, models: list, features: Sequence[str]) -> DataFrame:
    """Feature importance averaged over fold models, as (feature, importance)."""
    rows = []
    for f, m in enumerate(models):
        imp = getattr(m, "featureImportances", None)
        if imp is None:
            continue
        arr = imp.toArray()
        rows += [(f, name, float(arr[i])) for i, name in enumerate(features)]
    df = spark.createDataFrame(rows, "fold int, feature string, importance double")
    return df.groupBy("feature").agg(F.avg("importance").alias("importance"))


def save_models(spark, models: list, path: str, features: Sequence[str]) -> None:
    """Save fold models under path/fold=i with the ordered feature list beside them."""
    for f, m in enumerate(models):
        PipelineModel(stages=[m]).write().overwrite().save(f"{path}/fold={f}")
    spark.createDataFrame(list(enumerate(features)), "position int, feature string") \
        .coalesce(1).write.mode("overwrite").json(f"{path}/features")


def models_saved(spark, path: str) -> bool:
    """Whether anything was ever saved under ``path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def load_models(spark, path: str, k: int, features: Sequence[str]) -> list:
    """Reload k fold models; fails clearly when a model is missing or the saved
    feature list differs from ``features``."""
    try:
        saved = spark.read.schema("position int, feature string").json(f"{path}/features").collect()
    except Exception as exc:
        raise FileNotFoundError(f"no saved feature list under {path}") from exc
    saved = [r.feature for r in sorted(saved, key=lambda r: r.position)]
    if saved != list(features):
        missing = sorted(set(saved) - set(features))
        extra = sorted(set(features) - set(saved))
        raise ValueError(f"feature columns differ from the saved models: missing {missing}, unexpected {extra}")
    models = []
    for f in range(k):
        try:
            models.append(PipelineModel.load(f"{path}/fold={f}").stages[0])
        except Exception as exc:
            raise FileNotFoundError(f"fold model {f} is missing under {path}") from exc
    return models


__all__ = ["Pipeline", "assemble", "fit_out_of_fold", "group_folds", "hash_folds", "importance_table",
           "load_models", "mean_probability", "positions_within", "save_models", "seeded_unit", "stratified_split"]


def median_fill(df: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Per-feature medians, 0 for an all-null feature."""
    rows = group_quantiles(long_values(df, features), ["column_name"], "value", [0.5]).collect()
    return dict.fromkeys(features, 0.0) | {r.column_name: r.quantiles[0] for r in rows}
