"""Linear models from sums of products, against planted signals and plain least squares."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.operators.linear import degree_two, elastic_net, penalty_path, products, robust_scale
from tablekit.plans.prices import AMOUNTS, SPARSE_VARIABLES, goods_price_sparse_model
from tablekit.sources.tables import read_table


def objective(x, y, weights, intercept, absolute, squared):
    return ((y - x @ weights - intercept) ** 2).mean() / 2 + absolute * np.abs(weights).sum() + squared * (weights ** 2).sum()


def test_planted_sparse_signal_is_recovered(spark):
    draw = np.random.default_rng(4)
    names = list("abcdefgh")
    values = draw.normal(size=(1500, len(names)))
    signal = 3 + 2 * values[:, 0] - 1.5 * values[:, 1] * values[:, 2] + values[:, 3] ** 2
    noisy = signal + 0.5 * draw.normal(size=len(values))
    df = spark.createDataFrame(np.column_stack([values, noisy, np.arange(len(values)) % 4]).tolist(), [*names, "y", "fold"])
    terms = degree_two(names)
    folds = [products(df.where(F.col("fold") == i), list(terms.values()), ["y"]) for i in range(4)]
    path = penalty_path(folds, [(s, 0.0) for s in (3, 1, 0.3, 0.1, 0.03, 0.01, 0.0)])
    best = min(path, key=lambda r: r[3])
    assert 0.45 < best[3] < 0.55 and path[0][3] > 2
    assert [r[2] for r in path][0] == 0 and path[-1][2] == len(terms) == 44
    weights, _ = elastic_net(sum(folds[1:], folds[0]), 0.1, 0.0)
    assert {t for t, w in zip(terms, weights) if w} == {"a", "b*c", "d*d"}


def test_fit_equals_least_squares_and_errors_are_exact(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(300, 3)) * [1, 10, 0.1] + [5, 0, 2]
    y = np.column_stack([x @ [1, 2, 3] + draw.normal(size=300), x @ [0, -1, 0] + 7])
    df = spark.createDataFrame(np.column_stack([x, np.ones(300), y]).tolist(), ["a", "b", "c", "same", "y0", "y1"])
    data = products(df, ["a", "b", "c", "same"], ["y0", "y1"])
    for target in (0, 1):
        weights, intercept = elastic_net(data, 0.0, 0.0, target)
        want = np.linalg.lstsq(np.column_stack([x, np.ones(300)]), y[:, target], rcond=None)[0]
        assert [*weights[:3], intercept] == pytest.approx(want, abs=1e-4) and weights[3] == 0
        error = ((x @ weights[:3] + intercept - y[:, target]) ** 2).mean()
        assert data.squared_error(weights, intercept, target) == pytest.approx(error, abs=1e-9)


def test_robust_scale_matches_numpy(spark):
    rows = [(float(i * i), 1.0, None, i % 3) for i in range(20)] + [(None, None, None, 0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, part int")
    got = robust_scale(df, ["a", "b", "c"], F.col("part") > 0).toPandas()
    fitted = [i * i for i in range(20) if i % 3]
    low, middle, high = np.quantile(fitted, [0.25, 0.5, 0.75])
    assert got.a.tolist() == pytest.approx([(i * i - middle) / (high - low) for i in range(20)] + [0])
    assert set(got.b) == {0.0} and set(got.c) == {0.0}


def test_price_weights_minimise_the_penalised_error(spark, data_dir):
    """No single changed weight, and no zero weight made free, lowers the sum by a thousandth."""
    root = f"{data_dir}/sf0.1"
    got = {r.term: r.weight for r in goods_price_sparse_model(spark, root).collect()}
    assert len(got) == 28
    table = read_table(spark, root, "applicants").where("amt_goods_price >= 0").toPandas()
    variables = table[SPARSE_VARIABLES].astype(float)
    variables[AMOUNTS] = np.log1p(variables[AMOUNTS])
    spread = variables.quantile(0.75) - variables.quantile(0.25)
    x = ((variables - variables.median()) / spread.replace(0, 1)).fillna(0)
    columns = {t: x[t.split("*")].prod(axis=1) for t in got if t != "intercept"}
    terms, y = np.column_stack(list(columns.values())), np.log1p(table.amt_goods_price.to_numpy())
    weights, penalties = np.array([got[t] for t in columns]), (0.0005 * 0.9, 0.0005 * 0.05)
    reached = objective(terms, y, weights, got["intercept"], *penalties)
    # A lower bound of the minimum, from the dual problem.
    rest = y - terms @ weights - got["intercept"]
    ridge = np.vstack([terms - terms.mean(axis=0), np.sqrt(2 * penalties[1] * len(y)) * np.eye(len(weights))])
    rest = np.append(rest, -np.sqrt(2 * penalties[1] * len(y)) * weights)
    scale = min(1.0, penalties[0] * len(y) / np.abs(ridge.T @ rest).max())
    target = np.append(y - y.mean(), np.zeros(len(weights)))
    bound = (scale * rest @ target - (scale * rest) @ (scale * rest) / 2) / len(y)
    assert bound <= reached <= 1.001 * bound
