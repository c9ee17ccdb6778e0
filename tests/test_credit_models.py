"""Credit model jobs: leaderboard laws, and out-of-fold fitting that gives the
same folds, probabilities and fold AUCs whether folds are fitted one at a time
or concurrently."""

import math

import pytest
from pyspark.ml.classification import LogisticRegression

from tablekit.operators import models as M


def test_mean_probability_scores_each_row_once(spark):
    rows = M.assemble(spark.createDataFrame([(i, float(i % 7), float(i % 3), float(i % 7 > i % 3)) for i in range(60)],
                                            "id long, a double, b double, y double"), ["a", "b"])
    models = [LogisticRegression(labelCol="y", regParam=reg).fit(rows) for reg in (0.1, 1.0, 5.0)]
    scored = M.mean_probability(models, rows, "id", "p")
    want = {}
    for model in models:
        for r in model.transform(rows).collect():
            want[r.id] = want.get(r.id, 0.0) + r.probability[1] / len(models)
    assert {r.id: r.p for r in scored.collect()} == pytest.approx(want, abs=1e-12)
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
