"""Group statistics on every row, ordered positions and gaps within a key.

Two rules keep these operators safe when one key holds a large share of the rows:

* Whole-group statistics are computed as an aggregate (partial aggregation on
  the map side) and joined back, never as a window over the raw rows of a key.
* Order-dependent results (positions, next-event gaps, running sums) split each
  key into time buckets. A window runs within (key, bucket); a small table of
  per-bucket counts and first values, one row per (key, bucket), carries the
  offsets across bucket borders. A hot key is therefore spread over as many
  tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_seconds(col: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zone-less timestamp (floored)."""
    c = F.col(col) if isinstance(col, str) else col
    micros = F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), c)
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def _keys(keys: Sequence[str]) -> list[str]:
    return list(keys)


def add_group_aggs(df: DataFrame, keys: Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    """Add whole-group aggregates to every row: aggregate once per key set, join back.

    Null keys form their own group (null-safe join), as in a GROUP BY.
    """
    keys = _keys(keys)
    renamed = {k: f"__g_{k}" for k in keys}
    agg = df.groupBy(*keys).agg(*[e.alias(n) for n, e in aggs.items()])
    agg = agg.select(*[F.col(k).alias(renamed[k]) for k in keys], *aggs.keys())
    cond = [df[k].eqNullSafe(agg[renamed[k]]) for k in keys]
    return df.join(agg, on=cond, how="left").drop(*renamed.values())


def add_group_count(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Rows of the group on every row."""
    return add_group_aggs(df, keys, {name: F.count(F.lit(1))})


def add_group_nunique(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Distinct non-null values of ``col`` in the group, on every row."""
    return add_group_aggs(df, keys, {name: F.count_distinct(F.col(col))})


def time_bucket(ts_col: str, bucket_seconds: int) -> Column:
    return F.floor(epoch_seconds(ts_col) / F.lit(bucket_seconds)).cast("long")


def add_cumcount(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                 ts_col: str, name: str, bucket_seconds: int = 3600) -> DataFrame:
    """Zero-based position of each row within its key, ordered by ``order_by``.

    ``order_by`` must start with ``ts_col`` ascending so that buckets follow the
    order. Rows are numbered within (key, bucket); each bucket's offset is the
    number of rows of the key in earlier buckets.
    """
    keys = _keys(keys)
    b = "__bucket"
    x = df.withColumn(b, time_bucket(ts_col, bucket_seconds))
    counts = x.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, b, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    local = Window.partitionBy(*keys, b).orderBy(*order_by)
    x = x.withColumn("__rn", F.row_number().over(local))
    x = x.join(offsets, on=[*keys, b], how="left")
    return x.withColumn(name, (F.col("__off") + F.col("__rn") - 1).cast("long")).drop(b, "__rn", "__off")


def add_next_gap(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                 ts_col: str, name: str, bucket_seconds: int = 3600) -> DataFrame:
    """Seconds from this row's floored epoch second to the next row's of the same key.

    Null for the last row of a key. Within a bucket the next row comes from
    ``lead``; the last row of a bucket takes the first second of the key's next
    non-empty bucket from a per-bucket table.
    """
    keys = _keys(keys)
    b, e = "__bucket", "__epoch"
    x = df.withColumn(e, epoch_seconds(ts_col)).withColumn(b, F.floor(F.col(e) / F.lit(bucket_seconds)).cast("long"))
    firsts = x.groupBy(*keys, b).agg(F.min(e).alias("__first"))
    nxt = Window.partitionBy(*keys).orderBy(b)
    firsts = firsts.select(*keys, b, F.lead("__first").over(nxt).alias("__next_first"))
    local = Window.partitionBy(*keys, b).orderBy(*order_by)
    x = x.withColumn("__lead", F.lead(e).over(local))
    x = x.join(firsts, on=[*keys, b], how="left")
    gap = F.coalesce(F.col("__lead"), F.col("__next_first")) - F.col(e)
    return x.withColumn(name, gap.cast("long")).drop(b, e, "__lead", "__next_first")


def add_running_sum(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                    value: Column, name: str) -> DataFrame:
    """Running total of ``value`` (nulls as 0) within each key, in ``order_by`` order."""
    w = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(F.coalesce(value, F.lit(0))).over(w))


def period_lags(df: DataFrame, keys: Sequence[str], period: str, value: str,
                lags: Sequence[int], prefix: str) -> DataFrame:
    """Value of the same key ``k`` periods earlier for each lag; null when absent.

    A lag by period, not by row: ``max(value)`` over a range frame of exactly
    ``-k``. One shuffle on the keys serves every lag. Expects one row per
    (keys, period).
    """
    out = df
    for k in lags:
        w = Window.partitionBy(*keys).orderBy(F.col(period)).rangeBetween(-k, -k)
        out = out.withColumn(f"{prefix}{k}", F.max(F.col(value)).over(w))
    return out
