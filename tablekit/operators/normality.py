"""Normal probability plots: sorted values against the quantiles of the normal distribution."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tablekit.operators.models import positions_within
from tablekit.session import bounded_broadcast


@F.pandas_udf(DoubleType())
def normal_quantile(share: pd.Series) -> pd.Series:
    """The value below which a standard normal variable lies with this probability (between 0 and 1)."""
    return share.map(NormalDist().inv_cdf)


def normal_plot(df: DataFrame, group: str, value: str, key: str) -> DataFrame:
    """``df`` with the normal quantile ``q`` that belongs to each row's place among the values of its group.

    Places run over range partitions, so a group of any size is never sorted in one task.
    ``key`` tells equal values apart, which have places of their own. The shares of the
    places are the medians of the order statistics, closely approximated but for the ends.
    """
    placed = positions_within(df, group, [value, key], "__place")
    sizes = df.groupBy(F.col(group).alias("__group")).agg(F.count(F.lit(1)).alias("__n"))
    n, place = F.col("__n"), F.col("__place") + 1
    last = F.pow(F.lit(0.5), 1 / n)
    share = F.when(place == n, last).when(place == 1, 1 - last).otherwise((place - 0.3175) / (n + 0.365))
    return placed.join(bounded_broadcast(sizes), F.col(group) == F.col("__group")).withColumn(
        "q", normal_quantile(share)).drop("__place", "__n", "__group")


def normality(points: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """n, mean, population deviation, the line of the values on ``q`` and their correlation, for each group.

    The line needs two values, and the correlation two different ones.
    """
    two, varied = F.count(value) > 1, F.min(value) < F.max(value)
    return points.groupBy(*keys).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"), F.stddev_pop(value).alias("sigma"),
        F.when(two, F.regr_slope(value, "q")).alias("slope"), F.when(two, F.regr_intercept(value, "q")).alias("intercept"),
        F.when(varied, F.try_divide(F.covar_pop(value, "q"), F.stddev_pop(value) * F.stddev_pop("q"))).alias("r"))
