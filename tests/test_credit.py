import pytest
from pyspark.sql import functions as F

from tablekit.plans import credit
from tests.oracle import assert_matches_sql, duckdb_frame

CASES = [
    (credit.applicant_base_features, credit.APPLICANT_BASE_FEATURES_SQL),
    (credit.bureau_rollup, credit.BUREAU_ROLLUP_SQL),
    (credit.installment_rollup, credit.INSTALLMENT_ROLLUP_SQL),
    (credit.credit_feature_table, credit.CREDIT_FEATURE_TABLE_SQL),
    (credit.applicant_group_median_impute, credit.APPLICANT_GROUP_MEDIAN_IMPUTE_SQL),
    (credit.applicant_income_outliers, credit.APPLICANT_INCOME_OUTLIERS_SQL),
    (credit.applicant_target_rate, credit.APPLICANT_TARGET_RATE_SQL),
    (credit.bureau_status_transitions, credit.BUREAU_STATUS_TRANSITIONS_SQL),
    (credit.bureau_status_pivot, credit.BUREAU_STATUS_PIVOT_SQL),
    (credit.installment_running_paid, credit.INSTALLMENT_RUNNING_PAID_SQL),
    (credit.applicant_describe, credit.APPLICANT_DESCRIBE_SQL),
    (credit.applicant_box_stats, credit.APPLICANT_BOX_STATS_SQL),
    (credit.applicant_histogram, credit.APPLICANT_HISTOGRAM_SQL),
    (credit.applicant_label_encode, credit.APPLICANT_LABEL_ENCODE_SQL),
    (credit.applicant_scale, credit.APPLICANT_SCALE_SQL),
    (credit.applicant_income_density, credit.APPLICANT_INCOME_DENSITY_SQL),
    (credit.applicant_rank_blend, credit.APPLICANT_RANK_BLEND_SQL),
    (credit.credit_score_ranking_metrics, credit.CREDIT_SCORE_RANKING_METRICS_SQL),
    (credit.credit_threshold_sweep, credit.CREDIT_THRESHOLD_SWEEP_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(fn(spark, root), root, sql)


def test_corr_matrix_matches_pairwise_corr(spark, sf):
    got = credit.applicant_corr_matrix(spark, sf).toPandas()
    assert len(got) == 45
    row = got[(got.col_a == "amt_credit") & (got.col_b == "amt_goods_price")].iloc[0]
    exp = duckdb_frame(sf, "SELECT corr(amt_credit, amt_goods_price) c, count(*) n FROM applicants "
                           "WHERE amt_credit IS NOT NULL AND amt_goods_price IS NOT NULL")
    assert abs(row["corr"] - exp.c[0]) < 1e-9 and row["n"] == exp.n[0]
    ranked = got.dropna(subset=["corr"]).sort_values("rank")
    assert list(ranked["corr"].abs()) == sorted(ranked["corr"].abs(), reverse=True)


def test_one_hot_levels_are_exclusive(spark, odd):
    got = credit.applicant_one_hot(spark, odd).toPandas()
    assert (got[["contract_cash", "contract_revolving", "contract_null"]].sum(axis=1) <= 1).all()
    assert (got[["gender_f", "gender_m", "gender_xna", "gender_null"]].sum(axis=1) <= 1).all()


def test_label_codes_round_trip(spark, sf):
    enc, table = credit.encode.label_encode(
        credit.read_table(spark, sf, "applicants").select("sk_id_curr", "organization_type"), "organization_type")
    back = enc.join(table.withColumnRenamed("organization_type", "decoded"), "code", "left")
    assert back.filter(~F.col("decoded").eqNullSafe(F.col("organization_type"))
                       & F.col("organization_type").isNotNull()).count() == 0


def test_boxcox_only_skewed(spark, sf):
    got = credit.applicant_boxcox_skewed(spark, sf).toPandas()
    assert ((got["skew"].abs() > 0.75) == got["transformed"]).all()


def test_column_roles(spark, sf):
    got = credit.applicant_column_roles(spark, sf).toPandas().set_index("column_name")
    assert got.loc["sk_id_curr", "role"] == "id" and not got.loc["sk_id_curr", "keep"]
    assert got.loc["target", "level"] == "binary"
    assert got.loc["amt_credit", "level"] == "interval" and got.loc["amt_credit", "dtype"] == "double"
