"""Ranking by a weighted score of several indicators, period by period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.ordering import global_prefix_sum
from tablekit.operators.windows import add_group_aggs


def composite_score(df: DataFrame, period: str, weights: dict[str, float], name: str = "score") -> DataFrame:
    """``df`` with the weighted sum of its indicators, each as a percentage of its greatest value in the period.

    An indicator whose greatest value isn't positive counts as 0.
    """
    tops = add_group_aggs(df, [period], {f"__top_{c}": F.max(c) for c in weights})
    parts = [weight * F.when(F.col(f"__top_{c}") > 0, 100 * F.col(c) / F.col(f"__top_{c}")).otherwise(0.0) for c, weight in weights.items()]
    return tops.withColumn(name, sum(parts[1:], parts[0])).drop(*[f"__top_{c}" for c in weights])


def places(df: DataFrame, key: str, period: str, score: str) -> DataFrame:
    """``df`` with ``place``, 1 + the rows of the period with a higher score, and ``rise``, the places won since the period before.

    Scores count to six decimals, and equal ones share a place. ``rise`` is null for keys
    that the period before doesn't have. Scores are counted and ranked over range
    partitions, so no task sorts a whole period.
    """
    rounded = df.withColumn("__score", -F.round(score, 6))
    counts = rounded.groupBy(period, "__score").agg(F.count(F.lit(1)).alias("__n"))
    above = global_prefix_sum(counts, [period, "__score"], {"__above": F.col("__n")}, inclusive=False).drop("__n")
    above = add_group_aggs(above, [period], {"__start": F.min("__above")}).withColumn("place", 1 + F.col("__above") - F.col("__start"))
    placed = rounded.join(above.select(period, "__score", "place"), [period, "__score"]).drop("__score")
    before = placed.select(F.col(key), (F.col(period) + 1).alias(period), F.col("place").alias("__before"))
    return placed.join(before, [key, period], "left").withColumn("rise", F.col("__before") - F.col("place")).drop("__before")
