"""Column profiles and descriptive statistics, each over all columns in a fixed
number of Spark jobs, returned as long tables (one row per column or pair).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.operators.ordering import add_group_quantiles, group_quantiles
from tablekit.operators.windows import add_group_aggs


def long_values(df: DataFrame, cols: Sequence[str], value_type: str = "double",
                name: str = "column_name", value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``cols`` to (keep..., column_name, value) with a common type."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast(value_type).alias(value))
                                for c in cols]))
    return df.select(*keep, pairs.alias("__p")).select(*keep, f"__p.{name}", f"__p.{value}")


def missing_profile(df: DataFrame) -> DataFrame:
    """Missing count, percent and Spark type per column (one aggregation pass)."""
    total = F.count(F.lit(1))
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"m{i}") for i, c in enumerate(df.columns)]
    row = df.agg(total.alias("__rows"), *aggs)
    entries = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("missing"),
                                 F.lit(f.dataType.simpleString()).alias("data_type"))
                        for i, f in enumerate(df.schema.fields)])
    out = row.select("__rows", F.inline(entries))
    return out.select("column_name", "missing",
                      F.try_divide(F.col("missing") * 100.0, F.col("__rows")).alias("missing_percent"),
                      "data_type")


def _as_text(c: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(F.col(c))
    return F.col(c).cast("string")


def unique_profile(df: DataFrame) -> DataFrame:
    """Non-null and distinct non-null counts per column: unpivot as text, count twice.

    Two group-bys (column, value) then column replace one count-distinct per
    column, so the job count does not grow with the number of columns.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                         _as_text(f.name, f.dataType).alias("v"))
                                for f in df.schema.fields]))
    long = df.select(pairs.alias("p")).select("p.column_name", "p.v").filter(F.col("v").isNotNull())
    per_value = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    per_col = per_value.groupBy("column_name").agg(F.sum("n").alias("non_null"),
                                                   F.count(F.lit(1)).alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    out = names.join(per_col, "column_name", "left").select(
        "column_name", F.coalesce(F.col("non_null"), F.lit(0)).cast("long").alias("non_null"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values"))
    return out.withColumn("distinct_share", F.try_divide(F.col("distinct_values"), F.col("non_null")))


def distinct_counts(df: DataFrame, keys: Sequence[str], columns: dict[str, str]) -> DataFrame:
    """(keys..., names...): the distinct non-null values of each column per group; ``columns`` maps names to columns.

    The columns share one type. Values are spread over the tasks before equal ones are
    dropped, as columns like order numbers hardly repeat and gain nothing from an earlier pass.
    """
    numbered = {str(i): c for i, c in enumerate(columns.values())}
    long = df.select(*keys, *[F.col(c).alias(i) for i, c in numbered.items()]).unpivot(list(keys), list(numbered), "__column", "__value")
    long = long.withColumn("__column", F.col("__column").cast("int"))
    values = long.repartition(*keys, "__column", "__value").distinct()
    return values.groupBy(*keys).agg(*[F.count(F.when(F.col("__column") == i, F.col("__value"))).alias(name)
                                       for i, name in enumerate(columns)])


def top_value_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Most frequent non-null value per column (as text, ties to the smallest text),
    its count and its percent of non-null rows."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
                                for c in cols]))
    long = df.select(pairs.alias("p")).select("p.column_name", "p.v").filter(F.col("v").isNotNull())
    counts = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    per_col = counts.groupBy("column_name").agg(F.sum("n").alias("non_null"), F.max("n").alias("top_count"))
    winners = counts.join(per_col.select("column_name", "top_count"), "column_name") \
        .filter(F.col("n") == F.col("top_count")).groupBy("column_name").agg(F.min("v").alias("top_value"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(per_col, "column_name", "left").join(winners, "column_name", "left")
    return out.select("column_name", "top_value", F.col("top_count").cast("long"),
                      F.try_divide(F.col("top_count") * 100.0, F.col("non_null")).alias("top_percent"))


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles (linear interpolation), max per column."""
    long = long_values(df, cols)
    quartiles = group_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75])
    agg = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max")).join(F.broadcast(quartiles), "column_name", "left")  # one row per column
    return agg.select("column_name", "count", "mean", _nan_null(F.col("std")).alias("std"), "min",
                      *[F.col("quantiles")[i].alias(q) for i, q in enumerate(("q25", "q50", "q75"))], "max")


def _nan_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def box_stats(df: DataFrame, group: str, col: str) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR and outlier count per group."""
    vals = df.select(group, col).filter(F.col(col).isNotNull())
    with_q = add_group_quantiles(vals, [group], col, [0.25, 0.5, 0.75], "__q")
    lo = F.col("__q")[0] - 1.5 * (F.col("__q")[2] - F.col("__q")[0])
    hi = F.col("__q")[2] + 1.5 * (F.col("__q")[2] - F.col("__q")[0])
    x = F.col(col)
    agg = with_q.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.first("__q").alias("__q"),
        F.min(F.when(x >= lo, x)).alias("lower_whisker"),
        F.max(F.when(x <= hi, x)).alias("upper_whisker"),
        F.count_if((x < lo) | (x > hi)).alias("outliers"))
    return agg.select(group, "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                      F.col("__q")[2].alias("q3"), "lower_whisker", "upper_whisker", "outliers")


def histogram(long: DataFrame, group: str, value: str, label: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of ``value`` per ``group`` from the group's min to max,
    the maximum folded into the last bin, counted per ``label``."""
    x = long.filter(F.col(value).isNotNull())
    x = add_group_aggs(x, [group], {"__lo": F.min(value), "__hi": F.max(value)})
    w = (F.col("__hi") - F.col("__lo")) / bins
    b = F.when(F.col("__hi") == F.col("__lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col(value) - F.col("__lo")) / w), F.lit(bins - 1)))
    x = x.withColumn("bin", b.cast("int"))
    agg = x.groupBy(group, "bin", label).agg(F.count(F.lit(1)).alias("count"),
                                             F.first("__lo").alias("__lo"), F.first("__hi").alias("__hi"))
    w = (F.col("__hi") - F.col("__lo")) / bins
    return agg.select(group, "bin", label, (F.col("__lo") + F.col("bin") * w).alias("lo"),
                      (F.col("__lo") + (F.col("bin") + 1) * w).alias("hi"), "count")


CO_MOMENTS = ["n", "sx", "sy", "sxx", "syy", "sxy"]


def _co_moments(pairs: Sequence[tuple[int, int]], centre: np.ndarray):
    """A function for ``mapInArrow`` that adds up each pair of columns over the rows where both have a value.

    Values are measured from ``centre``, so that sums of squares keep their digits. The range
    of each column tells exactly whether it varies among those rows.
    """
    left, right = (np.array(side, dtype=int) for side in zip(*pairs))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(centre)
        total = np.zeros((4, k, k))
        low, high = np.full((k, k), np.inf), np.full((k, k), -np.inf)
        for batch in batches:
            if not batch.num_rows:
                continue
            known = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns])
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) - centre
            x[~known] = 0.0
            there = known.astype(float)
            total += np.stack([there.T @ there, x.T @ there, (x * x).T @ there, x.T @ x])
            # Rows with the same gaps are taken together; a pair's range comes from those that have both.
            gaps = np.packbits(known, axis=1)
            _, first, kind = np.unique(gaps.view(f"V{gaps.shape[1]}").ravel(), return_index=True, return_inverse=True)
            order = np.argsort(kind, kind="stable")
            starts = np.searchsorted(kind[order], np.arange(len(first)))
            lows = np.where(known[first], np.minimum.reduceat(x[order], starts), np.inf)
            highs = np.where(known[first], np.maximum.reduceat(x[order], starts), -np.inf)
            for j in range(k):
                having = known[first, j]
                low[:, j] = np.minimum(low[:, j], lows[having].min(axis=0, initial=np.inf))
                high[:, j] = np.maximum(high[:, j], highs[having].max(axis=0, initial=-np.inf))
        n, s, ss, cross = total
        yield pa.RecordBatch.from_pydict({
            "pair": np.arange(len(pairs)), "n": n[left, right], "sx": s[left, right], "sy": s[right, left],
            "sxx": ss[left, right], "syy": ss[right, left], "sxy": cross[left, right],
            "low_x": low[left, right], "high_x": high[left, right], "low_y": low[right, left], "high_y": high[right, left]})

    return sums


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation and pair count for every unordered pair, ranked by |corr|.

    A pair uses the rows where both columns have a value. Each task multiplies blocks of
    rows as matrices, so a further column costs little; one row per pair leaves a task.
    """
    at = [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    values = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    means = values.agg(*[F.avg(c).alias(c) for c in values.columns]).first()
    centre = np.nan_to_num(np.array([m or 0.0 for m in means]), posinf=0.0, neginf=0.0)
    ends = ["low_x", "high_x", "low_y", "high_y"]
    found = values.mapInArrow(_co_moments(at, centre), "pair long, " + ", ".join(f"{c} double" for c in CO_MOMENTS + ends))
    found = found.groupBy("pair").agg(*[F.sum(c).alias(c) for c in CO_MOMENTS], *[
        (F.min if c.startswith("low") else F.max)(c).alias(c) for c in ends])
    n = F.nullif("n", F.lit(0.0))
    varies = (F.col("low_x") < F.col("high_x")) & (F.col("low_y") < F.col("high_y"))
    spread = F.sqrt((F.col("sxx") - F.col("sx") ** 2 / n) * (F.col("syy") - F.col("sy") ** 2 / n))
    corr = F.when(varies, F.try_divide(F.col("sxy") - F.col("sx") * F.col("sy") / n, spread))
    names = df.sparkSession.createDataFrame([(p, cols[i], cols[j]) for p, (i, j) in enumerate(at)],
                                            "pair long, col_a string, col_b string")
    long = names.join(F.broadcast(found), "pair", "left").select(  # one row per pair
        "col_a", "col_b", F.when(~F.isnan(corr), corr).alias("corr"), F.coalesce("n", F.lit(0.0)).cast("long").alias("n"))
    w = Window.orderBy(F.abs("corr").desc_nulls_last())
    return long.withColumn("rank", F.when(F.col("corr").isNotNull(), F.rank().over(w)).cast("int"))


def skewness_pop(col: str) -> Column:
    """Population skewness g1 (Spark's ``skewness``)."""
    return F.skewness(F.col(col))


def skewness_sample(col: str) -> Column:
    """Sample-corrected skewness G1 = g1 * sqrt(n (n - 1)) / (n - 2), as pandas reports."""
    n = F.count(F.col(col)).cast("double")
    return F.when(n > 2, F.skewness(F.col(col)) * F.sqrt(n * (n - 1)) / (n - 2))


def kurtosis_sample(col: str) -> Column:
    """Sample excess kurtosis G2 = ((n + 1) g2 + 6) (n - 1) / ((n - 2) (n - 3)), as pandas reports."""
    n = F.count(F.col(col)).cast("double")
    return F.when(n > 3, ((n + 1) * F.kurtosis(F.col(col)) + 6) * (n - 1) / ((n - 2) * (n - 3)))


def gaussian_kde(df: DataFrame, group: str, value: str, grid: Sequence[float], bandwidth: float) -> DataFrame:
    """Gaussian kernel density of ``value`` per group on a fixed grid.

    The grid is exploded inside each task and combined by a partial aggregate,
    so only (group, grid point) partial sums are shuffled.
    """
    g = F.explode(F.array(*[F.lit(float(v)) for v in grid])).alias("g")
    x = df.select(group, value, g)
    k = F.exp(-F.pow((F.col("g") - F.col(value)) / bandwidth, 2) / 2) / (bandwidth * math.sqrt(2 * math.pi))
    return x.groupBy(group, "g").agg(F.avg(k).alias("density"), F.count(F.lit(1)).alias("n"))


def sparsity_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Zeros, ones and nulls per numeric column, per Spark type and over all of
    ``cols``, from one aggregation pass.

    Shares are over every cell of the level (rows times columns, nulls included),
    so a column that is mostly missing does not look dense.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(f"`{c}`")
        aggs += [F.count_if(x.isNull()).alias(f"n{i}"), F.count_if(x == 0).alias(f"z{i}"),
                 F.count_if(x == 1).alias(f"o{i}")]
    row = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("name"), F.lit(types[c]).alias("data_type"),
                                 F.col(f"n{i}").alias("nulls"), F.col(f"z{i}").alias("zeros"),
                                 F.col(f"o{i}").alias("ones")) for i, c in enumerate(cols)])
    per_col = row.select("__rows", F.inline(entries))
    sums = [F.sum(c).alias(c) for c in ("nulls", "zeros", "ones")]
    levels = [
        per_col.select(F.lit("column").alias("level"), "name", F.col("__rows").alias("cells"),
                       "nulls", "zeros", "ones"),
        per_col.groupBy("data_type").agg(F.sum("__rows").alias("cells"), *sums)
        .select(F.lit("type").alias("level"), F.col("data_type").alias("name"), "cells", "nulls", "zeros", "ones"),
        per_col.agg(F.sum("__rows").alias("cells"), *sums)
        .select(F.lit("all").alias("level"), F.lit("all").alias("name"), "cells", "nulls", "zeros", "ones"),
    ]
    out = levels[0].unionByName(levels[1]).unionByName(levels[2])
    return out.select("level", "name", F.col("cells").cast("long"), F.col("nulls").cast("long"),
                      F.col("zeros").cast("long"), F.try_divide(F.col("zeros"), F.col("cells")).alias("zero_share"),
                      F.col("ones").cast("long"), F.try_divide(F.col("ones"), F.col("cells")).alias("one_share"))


def linear_fit(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per group: pairs used, slope, intercept
    and R squared. Rows with either value null are left out, as in SQL's regr_*."""
    keys = list(by)
    xs, ys = F.col(x), F.col(y)
    aggs = [F.regr_count(ys, xs).alias("pairs"), F.regr_slope(ys, xs).alias("slope"),
            F.regr_intercept(ys, xs).alias("intercept"), F.regr_r2(ys, xs).alias("r2")]
    out = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    return out.select(*keys, F.col("pairs").cast("long"), "slope", "intercept", "r2")
