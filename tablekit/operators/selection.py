"""Choosing features by how they go with a target and with each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablekit.operators.profile import corr_matrix


def choose_features(df: DataFrame, features: Sequence[str], target: str, least: float, most: float) -> DataFrame:
    """(feature, position, target_corr, keep, twin): features by falling correlation with the target, signs aside.

    A feature is kept if its correlation with the target is above ``least`` and no feature
    kept before it correlates with it above ``most``; otherwise ``twin`` names the first that
    does. Correlations use the rows where both columns have a value. One that is undefined is
    null and counts as 0. Equal ones, to nine decimals, keep the order of ``features``.
    All correlations come from one pass over the rows; only their matrix reaches the driver.
    """
    known = {frozenset((r.col_a, r.col_b)): r["corr"] for r in corr_matrix(df, [*features, target]).collect()}
    strength = {pair: round(abs(value or 0.0), 9) for pair, value in known.items()}
    order = sorted(features, key=lambda f: -strength[frozenset((f, target))])
    kept: list[str] = []
    rows = []
    for position, feature in enumerate(order, 1):
        twin = next((k for k in kept if strength[frozenset((k, feature))] > most), None)
        keep = strength[frozenset((feature, target))] > least and twin is None
        rows.append((feature, position, known[frozenset((feature, target))], keep, twin))
        if keep:
            kept.append(feature)
    return df.sparkSession.createDataFrame(rows, "feature string, position int, target_corr double, keep boolean, twin string")
