"""Statistics across the values of each row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATS = ["n", "missing", "zeros", "sum", "min", "max", "mean", "median", "std", "skew", "kurtosis"]


def add_row_stats(df: DataFrame, values: Column) -> DataFrame:
    """``df`` with ``STATS`` of the numbers in an array column, leaving out null and NaN.

    Deviation, skewness and excess kurtosis are the sample statistics: null for fewer than
    two, three and four values, and the last two are 0 if all values are equal. Values are sorted first,
    so their order makes no difference, not even in the last digit.
    """
    present = F.filter(values.cast("array<double>"), lambda v: v.isNotNull() & ~F.isnan(v))
    x = df.withColumn("__all", F.coalesce(F.size(values), F.lit(0))).withColumn(
        "__v", F.coalesce(F.array_sort(present), F.array().cast("array<double>")))
    n, v = F.size("__v"), F.col("__v")

    def total(of) -> Column:
        return F.aggregate(v, F.lit(0.0), lambda a, b: a + of(b))

    middle = (F.get(v, F.floor((n - 1) / 2).cast("int")) + F.get(v, F.floor(n / 2).cast("int"))) / 2
    x = x.withColumns({"n": n.cast("long"), "missing": (F.greatest(F.col("__all"), F.lit(0)) - n).cast("long"),
                       "zeros": F.size(F.filter(v, lambda e: e == 0)).cast("long"), "sum": total(lambda e: e),
                       "min": F.get(v, F.lit(0)), "max": F.get(v, n - 1), "median": F.when(n > 0, middle)})
    mean, size = F.col("mean"), F.col("n").cast("double")
    x = x.withColumn("mean", F.try_divide("sum", size))
    x = x.withColumns({f"__m{k}": total(lambda e, k=k: F.pow(e - mean, F.lit(k))) for k in (2, 3, 4)})
    x = x.withColumn("std", F.sqrt(F.try_divide(F.col("__m2"), F.when(size > 1, size - 1))))
    varied, s = F.col("min") < F.col("max"), F.col("std")
    skew = size / ((size - 1) * (size - 2)) * F.try_divide(F.col("__m3"), F.pow(s, F.lit(3)))
    kurtosis = (size * (size + 1) / ((size - 1) * (size - 2) * (size - 3)) * F.try_divide(F.col("__m4"), F.pow(s, F.lit(4)))
                - 3 * (size - 1) * (size - 1) / ((size - 2) * (size - 3)))
    x = x.withColumns({"skew": F.when(size > 2, F.when(varied, skew).otherwise(0.0)),
                       "kurtosis": F.when(size > 3, F.when(varied, kurtosis).otherwise(0.0))})
    return x.select(*df.columns, *STATS)
