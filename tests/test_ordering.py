"""Global ranks, codes and splits must be exact however the frame was built."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.operators.models import stratified_split
from tablekit.operators.ordering import add_group_quantiles, dense_codes, exact_quantiles


@pytest.fixture(scope="module")
def wide(spark):
    return spark.range(60_000, numPartitions=6).select(
        "id", F.xxhash64("id").alias("value"), F.repeat(F.lit("x"), 40).alias("text"), (F.col("id") % 3).alias("label"))


@pytest.mark.parametrize("cached", [False, True])
def test_codes_are_dense(wide, cached):
    df = wide.cache() if cached else wide
    low, high, n = dense_codes(df, "value").agg(F.min("code"), F.max("code"), F.count_distinct("code")).first()
    assert (low, high, n) == (0, 59_999, 60_000)
    wide.unpersist()


def test_split_sizes_are_exact_with_other_columns(wide):
    sizes = stratified_split(wide.cache(), "id", "label", {"train": 0.8, "rest": 0.2}, 7).groupBy("label", "split").count()
    assert {(r.label, r.split): r["count"] for r in sizes.collect()} == {
        (k, s): n for k in range(3) for s, n in (("train", 16_000), ("rest", 4_000))}
    wide.unpersist()


def test_quantiles_match_numpy(spark):
    values = [3.0, 1.0, None, 1.0, 9.5, 4.0, 4.0, 4.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    shares = (0.0, 0.25, 0.5, 0.9, 1.0)
    assert exact_quantiles(df, "x", shares) == pytest.approx(list(np.quantile([v for v in values if v is not None], shares)))
    assert exact_quantiles(df.limit(0), "x", shares) == [None] * 5


def test_group_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {None: rng.integers(0, 9, 50).tolist(), "a": rng.normal(size=2_001).tolist(), "b": [4.0], "c": [None]}
    df = spark.createDataFrame([(g, None if v is None else float(v)) for g, vs in groups.items() for v in vs],
                               "g string, x double")
    got = add_group_quantiles(df, ["g"], "x", (0.1, 0.5), "q")
    assert got.count() == df.count()
    found = {r.g: r.q for r in got.select("g", "q").distinct().collect()}
    assert found.pop("c") is None
    assert all(found[g] == pytest.approx(list(np.quantile(groups[g], (0.1, 0.5)))) for g in (None, "a", "b"))
