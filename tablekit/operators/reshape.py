"""Reshaping and per-key summaries: contingency tables, wide-to-long melts and
activity recency.

All three are single aggregations or projections, so they partially aggregate
before any shuffle and hold no group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def crosstab(df: DataFrame, a: str, b: str) -> DataFrame:
    """Contingency counts of (a, b) in long form, with each cell's share of its ``a`` row.

    The long form needs no list of ``b`` values up front, unlike a pivot; the row
    totals come from a window over the already aggregated cells, one row per cell.
    """
    cells = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))
    row_total = F.sum("n").over(Window.partitionBy(a))
    return cells.select(a, b, F.col("n").cast("long"), (F.col("n") / row_total).alias("row_share"))


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], pattern: str,
         key: str = "key", value: str = "value", key_type: str = "string") -> DataFrame:
    """Wide to long: one row per id and value column, with ``key`` parsed from the
    column name by the first group of ``pattern``. Null values are kept."""
    parsed = [(F.regexp_extract(F.lit(c), pattern, 1).cast(key_type), c) for c in values]
    pairs = F.array(*[F.struct(k.alias(key), F.col(c).cast("double").alias(value)) for k, c in parsed])
    return df.select(*ids, F.inline(pairs))


def recency_features(df: DataFrame, key: str, event: str | Column, as_of: float | Column,
                     last: str | Column | None = None) -> DataFrame:
    """Per key: events, first and last event time, span, span per event, time since
    the last ``last`` value (``event`` if not given) and time since the first event,
    all measured against ``as_of`` on the same numeric time axis."""
    ev = F.col(event) if isinstance(event, str) else event
    lt = ev if last is None else (F.col(last) if isinstance(last, str) else last)
    at = as_of if isinstance(as_of, Column) else F.lit(float(as_of))
    g = df.groupBy(key).agg(F.count(F.lit(1)).alias("events"), F.min(ev).alias("first_event"),
                            F.max(ev).alias("last_event"), F.max(lt).alias("__last"))
    span = F.col("last_event") - F.col("first_event")
    return g.select(key, F.col("events").cast("long"), "first_event", "last_event", span.alias("span"),
                    (span / F.col("events")).alias("span_per_event"),
                    (at - F.col("__last")).alias("since_last"), (at - F.col("first_event")).alias("since_first"))
