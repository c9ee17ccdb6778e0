"""Global order without a single-partition window.

A window with an ORDER BY but no PARTITION BY moves every row to one task. These
helpers range-partition instead, compute within each partition, and add
per-partition offsets from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.operators.windows import add_group_aggs
from tablekit.session import bounded_broadcast, materialize


def partitions(df: DataFrame) -> int:
    """The number of partitions that the session gives a shuffle."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def ranged(df: DataFrame, order: Sequence[str], pid: str) -> DataFrame:
    """``df`` in range partitions by ``order``, each row with its partition number ``pid``.

    Spark samples the borders anew whenever it evaluates the partitioning, so the frame is
    stored once; offsets and rows computed from it then agree.
    """
    return materialize(df.repartitionByRange(partitions(df), *order).withColumn(pid, F.spark_partition_id()), "ranged")


def global_prefix_sum(df: DataFrame, order: Sequence[str], values: dict[str, Column],
                      inclusive: bool = True) -> DataFrame:
    """Running sums of ``values`` over the whole frame in ``order`` (ascending, unique order keys).

    Each output column ``name`` holds the sum over rows up to and including the
    row (or strictly before it when ``inclusive`` is false).
    """
    order = list(order)
    pid = "__pid"
    s = ranged(df, order, pid)
    totals = s.groupBy(pid).agg(*[F.sum(v).alias(n) for n, v in values.items()])
    before = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(pid, *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"__off_{n}")
                                   for n in values])
    end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(pid).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    s = s.select("*", *[F.coalesce(F.sum(v).over(within), F.lit(0)).alias(f"__in_{n}") for n, v in values.items()])
    s = s.join(F.broadcast(offsets), on=pid, how="left")
    out = s.select(*df.columns, *[(F.col(f"__off_{n}") + F.col(f"__in_{n}")).alias(n) for n in values])
    return out


def value_ranks(df: DataFrame, col: str, rank_name: str = "rank") -> DataFrame:
    """(value, rank) for each distinct non-null value: 1 + rows with a strictly smaller value.

    Repeated values collapse to one counted row first, so a value held by a
    large share of rows costs nothing extra.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
    ranked = global_prefix_sum(counts, [col], {"__below": F.col("__n")}, inclusive=False)
    return ranked.select(col, (F.col("__below") + 1).cast("long").alias(rank_name))


def dense_codes(values: DataFrame, col: str, code_name: str = "code") -> DataFrame:
    """Codes 0, 1, 2, ... for the distinct non-null values of ``col`` in ascending order."""
    distinct = values.select(col).filter(F.col(col).isNotNull()).distinct().withColumn("__one", F.lit(1))
    coded = global_prefix_sum(distinct, [col], {"__before": F.col("__one")}, inclusive=False)
    return coded.select(col, F.col("__before").cast("int").alias(code_name))


def group_quantiles(df: DataFrame, keys: Sequence[str], col: str, shares: Sequence[float]) -> DataFrame:
    """(keys..., quantiles): an array with a quantile of the group's values for each share.

    Quantiles are interpolated linearly between neighbouring values. Equal values are
    counted first and ranked over range partitions, so no task holds a whole group. Null
    keys form their own group, null values are left out, and groups without values are missing.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(*keys, F.col(col).cast("double").alias("__value")).agg(
        F.count(F.lit(1)).alias("__n"))
    upto = global_prefix_sum(counts, [*keys, "__value"], {"__upto": F.col("__n")})
    upto = add_group_aggs(upto, keys, {"__size": F.sum("__n"), "__end": F.max("__upto")})
    rank = F.col("__upto") - F.col("__end") + F.col("__size")

    def quantile(share: float) -> Column:
        place = (F.col("__size") - 1) * F.lit(float(share))
        low = F.min(F.when(rank > F.floor(place), F.col("__value")))
        high = F.min(F.when(rank > F.ceil(place), F.col("__value")))
        return low + (high - low) * F.max(place - F.floor(place))

    return materialize(upto.groupBy(*keys).agg(F.array(*[quantile(s) for s in shares]).alias("quantiles")), "quantiles")


def add_group_quantiles(df: DataFrame, keys: Sequence[str], col: str, shares: Sequence[float], name: str) -> DataFrame:
    """``df`` with the quantiles of each row's group as array ``name``, null for groups without values."""
    found = group_quantiles(df, keys, col, shares).select(*[F.col(k).alias(f"__q_{k}") for k in keys],
                                                          F.col("quantiles").alias(name))
    same = [F.col(k).eqNullSafe(F.col(f"__q_{k}")) for k in keys]
    return df.join(bounded_broadcast(found), same, "left").drop(*[f"__q_{k}" for k in keys])


def exact_quantiles(df: DataFrame, col: str, shares: Sequence[float]) -> list[float | None]:
    """The quantiles of a whole column as by ``group_quantiles``; without any value every quantile is None."""
    row = group_quantiles(df.select(F.lit(0).alias("__all"), col), ["__all"], col, shares).first()
    return list(row.quantiles) if row else [None] * len(shares)
