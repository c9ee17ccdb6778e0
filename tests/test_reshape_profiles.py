"""Sparsity, linear fits, contingency tables, melts, recency and per-series
window features, each compared with a DuckDB statement over the same tables."""

import pytest

from tablekit.plans import credit, posts, sensors
from tests.oracle import assert_matches_sql

CASES = [
    (credit.applicant_sparsity_profile, credit.APPLICANT_SPARSITY_PROFILE_SQL),
    (credit.applicant_annuity_fit, credit.APPLICANT_ANNUITY_FIT_SQL),
    (credit.applicant_ext_source_long, credit.APPLICANT_EXT_SOURCE_LONG_SQL),
    (credit.bureau_credit_crosstab, credit.BUREAU_CREDIT_CROSSTAB_SQL),
    (credit.installment_recency_features, credit.INSTALLMENT_RECENCY_FEATURES_SQL),
    (posts.post_source_crosstab, posts.POST_SOURCE_CROSSTAB_SQL),
    (sensors.sensor_series_moments, sensors.SENSOR_SERIES_MOMENTS_SQL),
    (sensors.sensor_strided_features, sensors.SENSOR_STRIDED_FEATURES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(fn(spark, root), root, sql)


def test_strided_windows_overlap_by_stride(spark, sf):
    got = sensors.sensor_strided_features(spark, sf, size=32, stride=16).toPandas()
    one = got[got.series_id == got.series_id.min()].sort_values("window_id")
    assert list(one.start) == [16 * w for w in one.window_id]
    assert (one["values"].iloc[:-1] <= 32).all()


def test_strided_rejects_stride_above_size(spark, sf):
    with pytest.raises(ValueError):
        sensors.sensor_strided_features(spark, sf, size=8, stride=16)


def test_sparsity_levels_add_up(spark, sf):
    got = credit.applicant_sparsity_profile(spark, sf).toPandas()
    cols = got[got.level == "column"]
    whole = got[got.level == "all"].iloc[0]
    assert cols.zeros.sum() == whole.zeros and cols.cells.sum() == whole.cells
    assert got[got.level == "type"].zeros.sum() == whole.zeros
