"""Feature encoding: indicators, integer codes, scaling, skew transforms, target rates.

Fitted state (levels, code tables, statistics) is computed by Spark and kept
either as a small DataFrame joined back or as a one-row aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.operators.ordering import dense_codes, exact_quantiles
from tablekit.session import bounded_broadcast


def indicators(col: str, levels: dict[str, str | None]) -> list[Column]:
    """0/1 columns: ``name`` is 1 when ``col`` equals the level exactly (None = is null)."""
    c = F.col(col)
    out = []
    for name, level in levels.items():
        hit = c.isNull() if level is None else F.coalesce(c == F.lit(level), F.lit(False))
        out.append(hit.cast("int").alias(name))
    return out


def label_encode(df: DataFrame, col: str, code: str = "code", max_levels: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """Codes 0.. for the distinct non-null values of ``col`` in code-point order.

    Returns (encoded rows, code table). The code table is broadcast when its size
    is within ``max_levels``; beyond that the join shuffles.
    """
    table = dense_codes(df, col, code)
    encoded = df.join(bounded_broadcast(table, max_levels), on=col, how="left")
    return encoded, table


def fit_scaling(df: DataFrame, col: str) -> dict:
    """Statistics for standard, robust and min-max scaling, over non-null values."""
    row = df.agg(F.avg(col).alias("mean"), F.stddev_pop(col).alias("std"),
                 F.min(col).alias("min"), F.max(col).alias("max")).first()
    q = exact_quantiles(df, col, [0.25, 0.5, 0.75])
    return {"mean": row["mean"], "std": row["std"], "q25": q[0], "median": q[1], "q75": q[2],
            "min": row["min"], "max": row["max"]}


def scaled(col: str, stats: dict) -> dict[str, Column]:
    """Standard, robust and min-max versions of ``col``; null when x is null or a divisor is 0."""
    x = F.col(col).cast("double")

    def lit(v):
        return F.lit(v).cast("double")

    return {
        "standard": F.try_divide(x - lit(stats["mean"]), lit(stats["std"])),
        "robust": F.try_divide(x - lit(stats["median"]), lit(stats["q75"]) - lit(stats["q25"])),
        "minmax": F.try_divide(x - lit(stats["min"]), lit(stats["max"]) - lit(stats["min"])),
    }


def boxcox_skewed(df: DataFrame, key: str, cols: Sequence[str], threshold: float = 0.75,
                  lam: float = 0.15) -> DataFrame:
    """Long table (key, column_name, skew, transformed, value): ((1 + x)^lam - 1) / lam
    for columns whose population skewness exceeds ``threshold`` in absolute value."""
    long = df.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in cols])).alias("p")
    ).select(key, "p.column_name", "p.x")
    skews = long.groupBy("column_name").agg(F.skewness("x").alias("skew"))
    skews = skews.withColumn("skew", F.when(~F.isnan("skew"), F.col("skew")))
    x = long.join(F.broadcast(skews), "column_name", "left")
    transformed = F.coalesce(F.abs(F.col("skew")) > threshold, F.lit(False))
    value = F.when(transformed, (F.pow(1 + F.col("x"), lam) - 1) / lam).otherwise(F.col("x"))
    return x.select(key, "column_name", "skew", transformed.alias("transformed"), value.alias("value"))


def target_rate(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Per feature and non-null level: rows, mean target and share of the feature's rows."""
    long = df.select(F.col(target), F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("level")) for f in features])).alias("p")
    ).select(target, "p.feature", "p.level").filter(F.col("level").isNotNull())
    agg = long.groupBy("feature", "level").agg(F.count(F.lit(1)).alias("n"), F.avg(target).alias("target_mean"))
    return agg.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("feature")))
