"""Goods prices: predicted by the mean of several regressors, and explained by a sparse linear model."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from tablekit.operators.linear import degree_two, elastic_net, penalty_path, products, robust_scale
from tablekit.operators.models import assemble, hash_folds
from tablekit.session import dataset_path, materialize, write_table
from tablekit.sources.tables import read_table

PRICE = "amt_goods_price"
AMOUNTS = ["amt_credit", "amt_annuity", "amt_income_total"]
NUMBERS = ["cnt_children", "days_birth", "days_employed", "own_car_age", "days_last_phone_change",
           "ext_source_1", "ext_source_2", "ext_source_3"]


def _regressors(seed: int) -> dict:
    common = {"featuresCol": "features", "labelCol": "log_price"}
    return {"linear": LinearRegression(regParam=0.01, **common),
            "forest": RandomForestRegressor(numTrees=20, maxDepth=7, seed=seed, **common),
            "boosted": GBTRegressor(maxIter=10, maxDepth=4, stepSize=0.3, seed=seed, **common)}


def _plain(col: str) -> Column:
    """The number in a column, with 0 for null and NaN."""
    return F.coalesce(F.nanvl(F.col(col).cast("double"), F.lit(None).cast("double")), F.lit(0.0))


def leak_report(applicants: DataFrame, columns: list[str]) -> DataFrame:
    """How many rows of each column equal the price, and how many lie within 5% of it."""
    price = F.col(PRICE)
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                                for c in columns])).alias("cell")
    return applicants.where(price >= 0).select(PRICE, cells).groupBy("cell.column").agg(
        F.count_if(F.col("cell.value") == price).alias("equal"),
        F.count_if(F.abs(F.col("cell.value") - price) <= 0.05 * price).alias("within_5_percent"))


def goods_price_model(spark: SparkSession, root: str, k: int = 5, seed: int = 17) -> DataFrame:
    """Predicted goods price of every applicant, from models that never saw the applicant's fold.

    Folds depend on the applicant's id alone. Applicants without a price are predicted
    by the models of their fold as well. The log-price errors of each regressor and of
    their mean, and the columns that give the price away, are written as tables.
    """
    applicants = read_table(spark, root, "applicants")
    features = [f"log_{c}" for c in AMOUNTS] + NUMBERS
    priced = F.coalesce(F.col(PRICE) >= 0, F.lit(False))
    rows = hash_folds(applicants, "sk_id_curr", k, seed).select(
        "sk_id_curr", "fold", priced.alias("held_out"), F.when(priced, F.log1p(PRICE)).alias("log_price"),
        *[F.log1p(F.greatest(_plain(c), F.lit(0.0))).alias(f"log_{c}") for c in AMOUNTS],
        *[_plain(c).alias(c) for c in NUMBERS])
    rows = assemble(materialize(rows, "price_features"), features).select(
        "sk_id_curr", "fold", "held_out", "log_price", "features")
    center = rows.agg(F.avg("log_price")).first()[0]
    regressors = _regressors(seed)

    def predict(fold: int) -> DataFrame:
        train, scored = rows.where(F.col("held_out") & (F.col("fold") != fold)), rows.where(F.col("fold") == fold)
        enough = train.limit(2).count() == 2
        for name, regressor in regressors.items():
            scored = (regressor.copy().setPredictionCol(name).fit(train).transform(scored) if enough
                      else scored.withColumn(name, F.lit(center or 0.0)))
        return scored.drop("features")

    with ThreadPoolExecutor(max_workers=k) as pool:
        folds = list(pool.map(inheritable_thread_target(spark)(predict), range(k)))
    mean = reduce(Column.__add__, [F.col(name) for name in regressors]) / len(regressors)
    scored = materialize(reduce(DataFrame.unionByName, folds).withColumn("mean", mean), "prices")
    errors = scored.where("held_out").agg(*[F.sqrt(F.avg((F.col(c) - F.col("log_price")) ** 2)).alias(c)
                                            for c in [*regressors, "mean"]])
    write_table(errors, dataset_path(spark, root, "tables", "goods_price_errors"))
    write_table(leak_report(applicants, AMOUNTS + NUMBERS), dataset_path(spark, root, "tables", "goods_price_leaks"))
    return scored.select("sk_id_curr", F.greatest(F.expm1("mean"), F.lit(0.0)).alias("price"), "held_out")


SPARSE_VARIABLES = ["amt_credit", "amt_annuity", "amt_income_total", "days_birth", "cnt_children", "ext_source_2"]


def goods_price_sparse_model(spark: SparkSession, root: str, absolute: float = 0.00045, squared: float = 0.000025,
                             k: int = 5, seed: int = 17) -> DataFrame:
    """(term, weight) of a linear model of log prices on few attributes, their squares and products.

    ``absolute`` and ``squared`` are the penalties on the weights; the first one sets most
    weights to 0. The errors on held-out folds, for stronger and weaker penalties too, and a
    predicted price for every applicant are written as tables.
    """
    number = {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in [*SPARSE_VARIABLES, PRICE]}
    number |= {c: F.when(number[c] >= 0, F.log1p(number[c])) for c in AMOUNTS}
    rows = hash_folds(read_table(spark, root, "applicants"), "sk_id_curr", k, seed).select(
        "sk_id_curr", "fold", F.when(number[PRICE] >= 0, F.log1p(number[PRICE])).alias("log_price"),
        *[number[c].alias(c) for c in SPARSE_VARIABLES])
    priced = F.col("log_price").isNotNull()
    scaled = materialize(robust_scale(materialize(rows, "price_variables"), SPARSE_VARIABLES, priced), "price_variables")
    terms = degree_two(SPARSE_VARIABLES)
    folds = [products(scaled.where(priced & (F.col("fold") == i)), list(terms.values()), ["log_price"]) for i in range(k)]
    weights, intercept = elastic_net(sum(folds[1:], folds[0]), absolute, squared)
    path = penalty_path(folds, [(absolute * s, squared * s) for s in (100, 30, 10, 3, 1, 0.3)])
    write_table(spark.createDataFrame(path, "absolute double, squared double, terms int, log_error double"),
                dataset_path(spark, root, "tables", "goods_price_sparse_errors"))
    predicted = reduce(Column.__add__, [F.lit(float(w)) * t for w, t in zip(weights, terms.values()) if w], F.lit(intercept))
    write_table(scaled.select("sk_id_curr", F.greatest(F.expm1(predicted), F.lit(0.0)).alias("price")),
                dataset_path(spark, root, "tables", "goods_price_sparse_prices"))
    found = [*zip(terms, map(float, weights)), ("intercept", intercept)]
    return spark.createDataFrame(found, "term string, weight double")
