"""Zone-free time helpers for TIMESTAMP_NTZ columns (results never depend on the session zone)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trunc_ntz(col: str | Column, unit: str) -> Column:
    """Truncate a zone-less timestamp to ``unit`` (HOUR, DAY, MINUTE), staying zone-less."""
    epoch = F.expr(EPOCH_NTZ)
    return F.timestamp_add(unit, F.timestamp_diff(unit, epoch, _c(col)), epoch)


def weekday_monday0(col: str | Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(_c(col))
