"""Linear models from one pass over the rows: sums of products give every fit, penalty and fold.

With p features, the (p + 1 + targets) squared sums are all that least squares needs. They
are added up in Spark, once per fold. Fits, held-out errors and whole penalty paths then
follow from them without touching the rows again. Meant for up to a few thousand features.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.operators.ordering import group_quantiles
from tablekit.operators.profile import long_values


def gram_matrix(rows: DataFrame, col: str) -> np.ndarray:
    """The sum over all rows of the vector in ``col`` times itself, added up in tasks and then in a tree."""
    return RowMatrix(MLUtils.convertVectorColumnsFromML(rows.select(col), col)).computeGramianMatrix().toArray()


def degree_two(cols: Sequence[str]) -> dict[str, Column]:
    """Each column, its square and its products with the later ones, named ``a`` and ``a*b``."""
    products = {f"{a}*{b}": F.col(a) * F.col(b) for i, a in enumerate(cols) for b in cols[i:]}
    return {c: F.col(c) for c in cols} | products


def robust_scale(df: DataFrame, cols: Sequence[str], fitted: Column) -> DataFrame:
    """``df`` with each column less its median and divided by its interquartile range; missing values become 0.

    Median and range come from the rows where ``fitted`` holds. A range of 0 counts as 1,
    and a column without values there is 0 throughout.
    """
    found = group_quantiles(long_values(df.where(fitted), cols), ["column_name"], "value", [0.25, 0.5, 0.75]).collect()
    quartiles = {r.column_name: r.quantiles for r in found}

    def scaled(col: str) -> Column:
        if col not in quartiles:
            return F.lit(0.0)
        low, middle, high = quartiles[col]
        return F.coalesce((F.col(col).cast("double") - middle) / ((high - low) or 1.0), F.lit(0.0))

    return df.withColumns({c: scaled(c) for c in cols})


class Products(NamedTuple):
    """Sums of the products of every two of: 1, the features, the targets."""

    sums: np.ndarray
    features: int

    def __add__(self, other: Products) -> Products:
        return Products(self.sums + other.sums, self.features)

    def __sub__(self, other: Products) -> Products:
        return Products(self.sums - other.sums, self.features)

    def covariances(self, target: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Of the features with each other and with one target; the features' means and the target's."""
        mean = self.sums[0] / max(1.0, self.sums[0, 0])
        about = self.sums / max(1.0, self.sums[0, 0]) - np.outer(mean, mean)
        x, y = slice(1, self.features + 1), self.features + 1 + target
        return about[x, x], about[x, y], mean[x], mean[y]

    def squared_error(self, weights: np.ndarray, intercept: float, target: int = 0) -> float:
        """Mean squared error of a linear model on these rows."""
        model = np.zeros(len(self.sums))
        model[:self.features + 1] = np.append(intercept, weights)
        model[self.features + 1 + target] = -1
        return max(0.0, float(model @ self.sums @ model)) / max(1.0, self.sums[0, 0])


def products(df: DataFrame, features: Sequence[str | Column], targets: Sequence[str]) -> Products:
    """The sums of products of ``df``, whose feature and target columns hold no nulls."""
    columns = [F.lit(1.0).alias("c0"), *[(F.col(f"`{c}`") if isinstance(c, str) else c).cast("double").alias(f"c{i}")
                                         for i, c in enumerate([*features, *targets], 1)]]
    rows = VectorAssembler(inputCols=[f"c{i}" for i in range(len(columns))], outputCol="row").transform(df.select(columns))
    size = len(columns)
    return Products(gram_matrix(rows, "row") if not df.isEmpty() else np.zeros((size, size)), len(features))


def elastic_net(data: Products, absolute: float, squared: float, target: int = 0,
                start: np.ndarray | None = None) -> tuple[np.ndarray, float]:
    """Weights w and intercept that minimise half the mean squared error + absolute * sum |w| + squared * sum w ** 2.

    One weight after the other moves to its best value, until a whole round gains next to
    nothing against the target's variance. A feature that doesn't vary has weight 0.
    """
    among, towards, means, center = data.covariances(target)
    weights = np.zeros(data.features) if start is None else start.copy()
    rest = towards - among @ weights
    variance = data.squared_error(np.zeros(data.features), center, target)
    for _ in range(100_000):
        gain = 0.0
        for j in np.flatnonzero(np.diag(among) > 1e-14):
            steep = among[j, j] + 2 * squared
            pull = rest[j] + among[j, j] * weights[j]
            step = np.sign(pull) * max(abs(pull) - absolute, 0.0) / steep - weights[j]
            if step:
                weights[j] += step
                rest -= step * among[j]
                gain += step * step * steep / 2
        if gain <= 1e-12 * variance:
            break
    return weights, float(center - weights @ means)


def penalty_path(folds: Sequence[Products], penalties: Iterable[tuple[float, float]]) -> list[tuple[float, float, int, float]]:
    """(absolute, squared, weights other than 0, root mean squared error on held-out folds) for each pair of penalties.

    Each fold is held out once. Fits start from the penalty before, so give the largest first.
    """
    whole, out = sum(folds[1:], folds[0]), []
    starts: list[np.ndarray | None] = [None] * len(folds)
    for absolute, squared in penalties:
        errors = 0.0
        for i, fold in enumerate(folds):
            weights, intercept = elastic_net(whole - fold, absolute, squared, start=starts[i])
            starts[i] = weights
            errors += fold.squared_error(weights, intercept) * fold.sums[0, 0]
        used = int(np.count_nonzero(elastic_net(whole, absolute, squared)[0]))
        out.append((absolute, squared, used, float(np.sqrt(errors / max(1.0, whole.sums[0, 0])))))
    return out


def fit_targets(df: DataFrame, features: Sequence[str], targets: Sequence[str], squared: float = 1e-6) -> dict[str, tuple[np.ndarray, float]]:
    """Weights and intercept of a linear model for each target, all from one pass over the rows.

    Without rows every model is 0 throughout.
    """
    data = products(df, features, targets)
    return {t: elastic_net(data, 0.0, squared, i) for i, t in enumerate(targets)}


def predicted(features: Sequence[str], model: tuple[np.ndarray, float], low: float, high: float) -> Column:
    """The model's value for a row, clipped to [low, high]."""
    weights, intercept = model
    total = F.lit(float(intercept))
    for name, weight in zip(features, weights):
        total = total + F.col(name) * float(weight)
    return F.greatest(F.least(total, F.lit(float(high))), F.lit(float(low)))
