"""Credit-risk jobs: applicant cleaning and ratios, bureau and instalment rollups,
the model-ready feature table, profiles, encodings and score evaluation.

Child tables are always aggregated to one row per applicant before they are
joined, so each join is one-to-one on ``sk_id_curr``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.operators import encode, metrics, profile, reshape
from tablekit.operators.clean import (impute_by_group_median, mad_outliers, mean_of_present, ratio,
                                      sentinel_to_null)
from tablekit.operators.normality import normal_plot, normality
from tablekit.operators.ordering import exact_quantiles, value_ranks
from tablekit.operators.windows import add_group_aggs
from tablekit.session import dataset_path, write_table
from tablekit.sources.tables import SCHEMAS, read_table

EMPLOYED_SENTINEL = 365243


def base_features(applicants: DataFrame) -> DataFrame:
    """Drop the 'XNA' gender rows, null the employment sentinel and derive ratios."""
    a = applicants.filter(F.col("code_gender").isNull() | (F.col("code_gender") != "XNA"))
    a = a.withColumn("days_employed", sentinel_to_null("days_employed", [EMPLOYED_SENTINEL]))
    ext = ["ext_source_1", "ext_source_2", "ext_source_3"]
    a = a.select(
        "sk_id_curr", "target", "days_employed", "organization_type", "amt_income_total",
        ratio(F.col("amt_credit"), F.col("amt_annuity")).alias("credit_to_annuity"),
        ratio(F.col("amt_credit"), F.col("amt_goods_price")).alias("credit_to_goods"),
        ratio(F.col("amt_credit"), F.col("amt_income_total")).alias("credit_to_income"),
        ratio(F.col("amt_annuity"), 1 + F.col("amt_income_total")).alias("annuity_to_income"),
        ratio(F.col("amt_income_total"), 1 + F.col("cnt_children")).alias("income_per_child"),
        ratio(F.col("days_employed"), F.col("days_birth")).alias("employ_to_birth"),
        mean_of_present(ext).alias("ext_sources_mean"),
        (F.col("ext_source_1") * F.col("ext_source_2") * F.col("ext_source_3")).alias("ext_sources_prod"))
    medians = a.filter(F.col("organization_type").isNotNull()).groupBy("organization_type").agg(
        F.median("amt_income_total").alias("income_by_org"))
    a = a.join(medians, "organization_type", "left")
    return a.select("sk_id_curr", "target", "days_employed", "credit_to_annuity", "credit_to_goods",
                    "credit_to_income", "annuity_to_income", "income_per_child", "employ_to_birth",
                    "ext_sources_mean", "ext_sources_prod", "income_by_org")


def applicant_base_features(spark: SparkSession, root: str) -> DataFrame:
    return base_features(read_table(spark, root, "applicants"))


APPLICANT_BASE_FEATURES_SQL = """
WITH a AS (
  SELECT *, CASE WHEN days_employed = 365243 THEN NULL ELSE days_employed END AS de
  FROM applicants WHERE code_gender IS NULL OR code_gender <> 'XNA'),
m AS (SELECT organization_type, median(amt_income_total) AS income_by_org FROM a
      WHERE organization_type IS NOT NULL GROUP BY 1)
SELECT sk_id_curr, target, de AS days_employed,
  amt_credit / nullif(amt_annuity, 0) AS credit_to_annuity,
  amt_credit / nullif(amt_goods_price, 0) AS credit_to_goods,
  amt_credit / nullif(amt_income_total, 0) AS credit_to_income,
  amt_annuity / nullif(1 + amt_income_total, 0) AS annuity_to_income,
  amt_income_total / nullif(1 + cnt_children, 0) AS income_per_child,
  de / nullif(days_birth, 0) AS employ_to_birth,
  (coalesce(ext_source_1, 0) + coalesce(ext_source_2, 0) + coalesce(ext_source_3, 0))
    / nullif((ext_source_1 IS NOT NULL)::INT + (ext_source_2 IS NOT NULL)::INT + (ext_source_3 IS NOT NULL)::INT, 0)
    AS ext_sources_mean,
  ext_source_1 * ext_source_2 * ext_source_3 AS ext_sources_prod,
  m.income_by_org
FROM a LEFT JOIN m USING (organization_type)
"""


def bureau_rollups(credits: DataFrame, months: DataFrame) -> DataFrame:
    """Months to credits, then credits to applicants, overall and for Active and Closed."""
    per_credit = months.groupBy("sk_id_bureau").agg(
        F.min("months_balance").alias("months_min"), F.max("months_balance").alias("months_max"),
        F.count(F.lit(1)).alias("months_count"))
    c = credits.join(per_credit, "sk_id_bureau", "left").withColumn(
        "months_count", F.coalesce(F.col("months_count"), F.lit(0)))
    active = F.col("credit_active") == "Active"
    closed = F.col("credit_active") == "Closed"
    amt = F.col("amt_credit_sum")

    def segment_sum(cond):
        return F.when(F.count_if(cond) > 0, F.coalesce(F.sum(F.when(cond, amt)), F.lit(0.0)))

    agg = c.groupBy("sk_id_curr").agg(
        F.count(F.lit(1)).alias("buro_count"),
        F.min("days_credit").alias("days_credit_min"), F.max("days_credit").alias("days_credit_max"),
        F.avg("days_credit").alias("days_credit_mean"), F.var_samp("days_credit").alias("days_credit_var"),
        F.coalesce(F.sum("amt_credit_sum"), F.lit(0.0)).alias("amt_credit_sum_sum"),
        F.coalesce(F.sum("amt_credit_sum_debt"), F.lit(0.0)).alias("amt_credit_sum_debt_sum"),
        F.max("credit_day_overdue").alias("credit_day_overdue_max"),
        F.avg(F.when(active, 1.0).otherwise(0.0)).alias("active_share"),
        F.min("months_min").alias("months_balance_min"),
        F.sum("months_count").cast("long").alias("months_count_sum"),
        segment_sum(active).alias("active_amt_credit_sum_sum"),
        segment_sum(closed).alias("closed_amt_credit_sum_sum"))
    agg = agg.withColumn("days_credit_var", F.when(~F.isnan("days_credit_var"), F.col("days_credit_var")))
    return agg.withColumn("active_to_closed_credit_sum",
                          F.try_divide(F.col("active_amt_credit_sum_sum"), F.col("closed_amt_credit_sum_sum")))


def bureau_rollup(spark: SparkSession, root: str) -> DataFrame:
    return bureau_rollups(read_table(spark, root, "bureau_credits"), read_table(spark, root, "bureau_months"))


BUREAU_ROLLUP_SQL = """
WITH pc AS (SELECT sk_id_bureau, min(months_balance) AS mn, count(*) AS mc FROM bureau_months GROUP BY 1),
c AS (SELECT b.*, pc.mn, coalesce(pc.mc, 0) AS mc FROM bureau_credits b LEFT JOIN pc USING (sk_id_bureau)),
g AS (
SELECT sk_id_curr, count(*) AS buro_count, min(days_credit) AS days_credit_min, max(days_credit) AS days_credit_max,
  avg(days_credit) AS days_credit_mean, var_samp(days_credit) AS days_credit_var,
  coalesce(sum(amt_credit_sum), 0) AS amt_credit_sum_sum, coalesce(sum(amt_credit_sum_debt), 0) AS amt_credit_sum_debt_sum,
  max(credit_day_overdue) AS credit_day_overdue_max,
  avg(CASE WHEN credit_active = 'Active' THEN 1.0 ELSE 0.0 END) AS active_share,
  min(mn) AS months_balance_min, sum(mc)::BIGINT AS months_count_sum,
  CASE WHEN count(*) FILTER (WHERE credit_active = 'Active') > 0
       THEN coalesce(sum(amt_credit_sum) FILTER (WHERE credit_active = 'Active'), 0) END AS active_amt_credit_sum_sum,
  CASE WHEN count(*) FILTER (WHERE credit_active = 'Closed') > 0
       THEN coalesce(sum(amt_credit_sum) FILTER (WHERE credit_active = 'Closed'), 0) END AS closed_amt_credit_sum_sum
FROM c GROUP BY sk_id_curr)
SELECT *, active_amt_credit_sum_sum / nullif(closed_amt_credit_sum_sum, 0) AS active_to_closed_credit_sum FROM g
"""


def installment_rollups(ins: DataFrame) -> DataFrame:
    """Repayment behaviour per applicant: days past and before due, share paid, counts."""
    entry, due = F.col("days_entry_payment"), F.col("days_instalment")
    x = ins.select(
        "sk_id_curr", "num_instalment_version", "amt_payment",
        ratio(F.col("amt_payment"), F.col("amt_instalment")).alias("payment_perc"),
        (F.col("amt_instalment") - F.col("amt_payment")).alias("payment_diff"),
        F.when(entry.isNotNull(), F.greatest(entry - due, F.lit(0.0))).alias("dpd"),
        F.when(entry.isNotNull(), F.greatest(due - entry, F.lit(0.0))).alias("dbd"))
    return x.groupBy("sk_id_curr").agg(
        F.count(F.lit(1)).alias("ins_count"),
        F.count_distinct("num_instalment_version").alias("version_nunique"),
        F.max("dpd").alias("dpd_max"), F.avg("dpd").alias("dpd_mean"),
        F.coalesce(F.sum("dpd"), F.lit(0.0)).alias("dpd_sum"),
        F.max("dbd").alias("dbd_max"), F.avg("dbd").alias("dbd_mean"),
        F.coalesce(F.sum("dbd"), F.lit(0.0)).alias("dbd_sum"),
        F.avg("payment_perc").alias("payment_perc_mean"), F.avg("payment_diff").alias("payment_diff_mean"),
        F.coalesce(F.sum("amt_payment"), F.lit(0.0)).alias("amt_payment_sum"))


def installment_rollup(spark: SparkSession, root: str) -> DataFrame:
    return installment_rollups(read_table(spark, root, "installment_payments"))


INSTALLMENT_ROLLUP_SQL = """
WITH x AS (SELECT sk_id_curr, num_instalment_version, amt_payment,
  amt_payment / nullif(amt_instalment, 0) AS pp, amt_instalment - amt_payment AS pd,
  CASE WHEN days_entry_payment IS NOT NULL THEN greatest(days_entry_payment - days_instalment, 0) END AS dpd,
  CASE WHEN days_entry_payment IS NOT NULL THEN greatest(days_instalment - days_entry_payment, 0) END AS dbd
  FROM installment_payments)
SELECT sk_id_curr, count(*) AS ins_count, count(DISTINCT num_instalment_version) AS version_nunique,
  max(dpd) AS dpd_max, avg(dpd) AS dpd_mean, coalesce(sum(dpd), 0) AS dpd_sum,
  max(dbd) AS dbd_max, avg(dbd) AS dbd_mean, coalesce(sum(dbd), 0) AS dbd_sum,
  avg(pp) AS payment_perc_mean, avg(pd) AS payment_diff_mean, coalesce(sum(amt_payment), 0) AS amt_payment_sum
FROM x GROUP BY sk_id_curr
"""


def credit_features(spark: SparkSession, root: str) -> DataFrame:
    """Applicant features left-joined with the bureau and instalment rollups."""
    base = base_features(read_table(spark, root, "applicants"))
    buro = bureau_rollups(read_table(spark, root, "bureau_credits"), read_table(spark, root, "bureau_months"))
    ins = installment_rollups(read_table(spark, root, "installment_payments"))
    return base.join(buro, "sk_id_curr", "left").join(ins, "sk_id_curr", "left")


CREDIT_FEATURES_NAME = "credit_features"


def credit_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the credit feature table; returns the table as read back."""
    return write_table(credit_features(spark, root), dataset_path(spark, root, "tables", CREDIT_FEATURES_NAME))


CREDIT_FEATURE_TABLE_SQL = f"""
WITH base AS ({APPLICANT_BASE_FEATURES_SQL}), buro AS ({BUREAU_ROLLUP_SQL}), ins AS ({INSTALLMENT_ROLLUP_SQL})
SELECT * FROM base LEFT JOIN buro USING (sk_id_curr) LEFT JOIN ins USING (sk_id_curr)
"""


def applicant_group_median_impute(spark: SparkSession, root: str) -> DataFrame:
    a = read_table(spark, root, "applicants")
    levels = {"org_gender": ["organization_type", "code_gender"], "org": ["organization_type"], "all": []}
    out = impute_by_group_median(a, "ext_source_3", levels, "ext_source_3_filled", "fill_level")
    return out.select("sk_id_curr", "ext_source_3_filled", "fill_level")


APPLICANT_GROUP_MEDIAN_IMPUTE_SQL = """
WITH og AS (SELECT organization_type, code_gender, median(ext_source_3) AS m1 FROM applicants GROUP BY ALL),
o AS (SELECT organization_type, median(ext_source_3) AS m2 FROM applicants GROUP BY ALL),
a AS (SELECT median(ext_source_3) AS m3 FROM applicants),
j AS (SELECT x.sk_id_curr, x.ext_source_3, og.m1, o.m2, a.m3 FROM applicants x
  LEFT JOIN og ON x.organization_type IS NOT DISTINCT FROM og.organization_type
              AND x.code_gender IS NOT DISTINCT FROM og.code_gender
  LEFT JOIN o ON x.organization_type IS NOT DISTINCT FROM o.organization_type, a)
SELECT sk_id_curr, coalesce(ext_source_3, m1, m2, m3) AS ext_source_3_filled,
  CASE WHEN ext_source_3 IS NOT NULL THEN 'own' WHEN m1 IS NOT NULL THEN 'org_gender'
       WHEN m2 IS NOT NULL THEN 'org' WHEN m3 IS NOT NULL THEN 'all' ELSE 'none' END AS fill_level
FROM j
"""


def applicant_income_outliers(spark: SparkSession, root: str, threshold: float = 3.5) -> DataFrame:
    a = read_table(spark, root, "applicants").select("sk_id_curr", "amt_income_total")
    return mad_outliers(a, "amt_income_total", threshold).select(
        "sk_id_curr", "amt_income_total", "modified_z", "is_outlier")


APPLICANT_INCOME_OUTLIERS_SQL = """
WITH m AS (SELECT median(amt_income_total) AS m FROM applicants),
d AS (SELECT median(abs(amt_income_total - m)) AS mad FROM applicants, m)
SELECT sk_id_curr, amt_income_total, 0.6745 * abs(amt_income_total - m) / nullif(mad, 0) AS modified_z,
  coalesce(0.6745 * abs(amt_income_total - m) / nullif(mad, 0) > 3.5, false) AS is_outlier
FROM applicants, m, d
"""

TARGET_RATE_FEATURES = ["name_contract_type", "code_gender", "flag_own_car", "flag_own_realty",
                        "organization_type", "occupation_type"]


def applicant_target_rate(spark: SparkSession, root: str) -> DataFrame:
    a = read_table(spark, root, "applicants").filter(F.col("target").isNotNull())
    return encode.target_rate(a, TARGET_RATE_FEATURES, "target")


APPLICANT_TARGET_RATE_SQL = """
WITH l AS (UNPIVOT (SELECT target, name_contract_type, code_gender, flag_own_car, flag_own_realty,
                           organization_type, occupation_type FROM applicants WHERE target IS NOT NULL)
           ON name_contract_type, code_gender, flag_own_car, flag_own_realty, organization_type, occupation_type
           INTO NAME feature VALUE level),
g AS (SELECT feature, level, count(*) AS n, avg(target) AS target_mean FROM l GROUP BY ALL)
SELECT feature, level, n, target_mean, n / sum(n) OVER (PARTITION BY feature) AS share FROM g
"""


def status_transitions(months: DataFrame) -> DataFrame:
    """First-order transition counts, probabilities and the likeliest next status."""
    m = months.filter(F.col("status").isNotNull() & F.col("months_balance").isNotNull()) \
        .dropDuplicates(["sk_id_bureau", "months_balance"])
    w = Window.partitionBy("sk_id_bureau").orderBy("months_balance")
    pairs = m.select(F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status")) \
        .filter(F.col("from_status").isNotNull())
    counts = pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("n"))
    per_from = Window.partitionBy("from_status")
    best = Window.partitionBy("from_status").orderBy(F.col("n").desc(), F.col("to_status"))
    return counts.select("from_status", "to_status", "n",
                         (F.col("n") / F.sum("n").over(per_from)).alias("probability"),
                         (F.row_number().over(best) == 1).alias("is_likeliest"))


def bureau_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return status_transitions(read_table(spark, root, "bureau_months"))


BUREAU_STATUS_TRANSITIONS_SQL = """
WITH m AS (SELECT DISTINCT ON (sk_id_bureau, months_balance) * FROM bureau_months
           WHERE status IS NOT NULL AND months_balance IS NOT NULL),
p AS (SELECT lag(status) OVER (PARTITION BY sk_id_bureau ORDER BY months_balance) AS from_status,
             status AS to_status FROM m),
c AS (SELECT from_status, to_status, count(*) AS n FROM p WHERE from_status IS NOT NULL GROUP BY ALL)
SELECT from_status, to_status, n, n / sum(n) OVER (PARTITION BY from_status) AS probability,
  row_number() OVER (PARTITION BY from_status ORDER BY n DESC, to_status) = 1 AS is_likeliest FROM c
"""

STATUSES = ["0", "1", "2", "3", "4", "5", "C", "X"]


def bureau_status_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Share of a credit's months in each status, one column per status (one pass)."""
    m = read_table(spark, root, "bureau_months")
    s = F.col("status")
    shares = [F.avg(F.when(s == v, 1.0).otherwise(0.0)).alias(f"status_{v.lower()}") for v in STATUSES]
    return m.groupBy("sk_id_bureau").agg(F.count(F.lit(1)).alias("months"), *shares,
                                         F.avg(s.isNull().cast("double")).alias("status_null"))


BUREAU_STATUS_PIVOT_SQL = "SELECT sk_id_bureau, count(*) AS months, " + ", ".join(
    f"avg(CASE WHEN status = '{v}' THEN 1.0 ELSE 0.0 END) AS status_{v.lower()}" for v in STATUSES
) + ", avg((status IS NULL)::INT::DOUBLE) AS status_null FROM bureau_months GROUP BY 1"


def installment_running_paid(spark: SparkSession, root: str) -> DataFrame:
    """Running amount paid and share of the loan total, instalment by instalment."""
    ins = read_table(spark, root, "installment_payments")
    order = [F.col("num_instalment_number").asc_nulls_last(), F.col("days_entry_payment").asc_nulls_last(),
             F.col("amt_payment").asc_nulls_last(), F.col("sk_id_curr").asc_nulls_last(),
             F.col("num_instalment_version").asc_nulls_last(), F.col("days_instalment").asc_nulls_last(),
             F.col("amt_instalment").asc_nulls_last()]
    run = Window.partitionBy("sk_id_prev").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    loan = Window.partitionBy("sk_id_prev")
    return ins.select(
        "sk_id_prev", "num_instalment_number", "amt_payment",
        F.sum(F.coalesce(F.col("amt_payment"), F.lit(0.0))).over(run).alias("running_paid"),
        F.try_divide(F.col("amt_payment"), F.sum("amt_payment").over(loan)).alias("share_of_loan"))


INSTALLMENT_RUNNING_PAID_SQL = """
SELECT sk_id_prev, num_instalment_number, amt_payment,
  sum(coalesce(amt_payment, 0)) OVER (PARTITION BY sk_id_prev ORDER BY num_instalment_number, days_entry_payment,
      amt_payment, sk_id_curr, num_instalment_version, days_instalment, amt_instalment
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_paid,
  amt_payment / nullif(sum(amt_payment) OVER (PARTITION BY sk_id_prev), 0) AS share_of_loan
FROM installment_payments
"""

DESCRIBE_COLUMNS = ["amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price", "days_birth",
                    "days_employed", "ext_source_1", "ext_source_2", "ext_source_3"]


def applicant_describe(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe(read_table(spark, root, "applicants"), DESCRIBE_COLUMNS)


APPLICANT_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, max({c})::DOUBLE AS max FROM applicants" for c in DESCRIBE_COLUMNS)


def applicant_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return profile.box_stats(read_table(spark, root, "applicants"), "name_contract_type", "amt_income_total")


APPLICANT_BOX_STATS_SQL = """
WITH q AS (SELECT name_contract_type, count(amt_income_total) AS n,
             quantile_cont(amt_income_total, 0.25) AS q1, quantile_cont(amt_income_total, 0.5) AS median,
             quantile_cont(amt_income_total, 0.75) AS q3
           FROM applicants WHERE amt_income_total IS NOT NULL GROUP BY 1)
SELECT q.name_contract_type, q.n, q1, median, q3,
  min(amt_income_total) FILTER (WHERE amt_income_total >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(amt_income_total) FILTER (WHERE amt_income_total <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE amt_income_total < q1 - 1.5 * (q3 - q1) OR amt_income_total > q3 + 1.5 * (q3 - q1)) AS outliers
FROM applicants a JOIN q ON a.name_contract_type IS NOT DISTINCT FROM q.name_contract_type
WHERE amt_income_total IS NOT NULL GROUP BY q.name_contract_type, q.n, q1, median, q3
"""


def applicant_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    a = read_table(spark, root, "applicants")
    label = F.coalesce(F.col("target").cast("string"), F.lit("none")).alias("label")
    long = a.select(label, F.explode(F.array(
        F.struct(F.lit("raw").alias("scale"), F.col("amt_credit").alias("x")),
        F.struct(F.lit("log1p").alias("scale"), F.log1p("amt_credit").alias("x")))).alias("p")) \
        .select("p.scale", "p.x", "label")
    return profile.histogram(long, "scale", "x", "label", bins)


APPLICANT_HISTOGRAM_SQL = """
WITH l AS (SELECT 'raw' AS scale, amt_credit AS x, coalesce(target::VARCHAR, 'none') AS label FROM applicants
           UNION ALL SELECT 'log1p', ln(1 + amt_credit), coalesce(target::VARCHAR, 'none') FROM applicants),
r AS (SELECT scale, min(x) AS lo, max(x) AS hi FROM l WHERE x IS NOT NULL GROUP BY 1),
b AS (SELECT l.scale, label, lo, hi,
        CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) / ((hi - lo) / 20)), 19) END::INT AS bin
      FROM l JOIN r USING (scale) WHERE x IS NOT NULL)
SELECT scale, bin, label, lo + bin * (hi - lo) / 20 AS lo, lo + (bin + 1) * (hi - lo) / 20 AS hi, count(*) AS count
FROM b GROUP BY scale, bin, label, b.lo, b.hi
"""

CORR_COLUMNS = ["target", "amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price", "days_birth",
                "days_employed", "ext_source_1", "ext_source_2", "ext_source_3"]


def applicant_corr_matrix(spark: SparkSession, root: str) -> DataFrame:
    return profile.corr_matrix(read_table(spark, root, "applicants"), CORR_COLUMNS)


def applicant_one_hot(spark: SparkSession, root: str) -> DataFrame:
    a = read_table(spark, root, "applicants")
    return a.select("sk_id_curr", *encode.indicators("name_contract_type", {
        "contract_cash": "Cash loans", "contract_revolving": "Revolving loans", "contract_null": None}),
        *encode.indicators("code_gender", {"gender_f": "F", "gender_m": "M", "gender_xna": "XNA",
                                           "gender_null": None}))


def applicant_label_encode(spark: SparkSession, root: str) -> DataFrame:
    a = read_table(spark, root, "applicants").select("sk_id_curr", "organization_type")
    encoded, _ = encode.label_encode(a, "organization_type", "code")
    return encoded.select("sk_id_curr", "organization_type", "code")


APPLICANT_LABEL_ENCODE_SQL = """
WITH c AS (SELECT organization_type, (row_number() OVER (ORDER BY organization_type COLLATE "C") - 1)::INT AS code
           FROM (SELECT DISTINCT organization_type FROM applicants WHERE organization_type IS NOT NULL))
SELECT sk_id_curr, organization_type, code FROM applicants LEFT JOIN c USING (organization_type)
"""


def applicant_scale(spark: SparkSession, root: str) -> DataFrame:
    a = read_table(spark, root, "applicants")
    stats = encode.fit_scaling(a, "amt_income_total")
    cols = encode.scaled("amt_income_total", stats)
    return a.select("sk_id_curr", *[c.alias(n) for n, c in cols.items()])


APPLICANT_SCALE_SQL = """
WITH s AS (SELECT avg(amt_income_total) AS mean, stddev_pop(amt_income_total) AS std,
  quantile_cont(amt_income_total, 0.25) AS q25, median(amt_income_total) AS med,
  quantile_cont(amt_income_total, 0.75) AS q75, min(amt_income_total) AS mn, max(amt_income_total) AS mx FROM applicants)
SELECT sk_id_curr, (amt_income_total - mean) / nullif(std, 0) AS standard,
  (amt_income_total - med) / nullif(q75 - q25, 0) AS robust, (amt_income_total - mn) / nullif(mx - mn, 0) AS minmax
FROM applicants, s
"""

BOXCOX_COLUMNS = ["amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price", "cnt_children", "own_car_age"]


def applicant_boxcox_skewed(spark: SparkSession, root: str) -> DataFrame:
    return encode.boxcox_skewed(read_table(spark, root, "applicants"), "sk_id_curr", BOXCOX_COLUMNS)


def column_roles(df: DataFrame, id_col: str, target_col: str) -> DataFrame:
    """Role, measurement level, Spark type, distinct count and keep flag per column."""
    u = profile.unique_profile(df).select("column_name", F.col("distinct_values").alias("distinct"))
    types = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString(), i) for i, f in enumerate(df.schema.fields)],
        "column_name string, dtype string, pos int")
    x = types.join(F.broadcast(u), "column_name", "left")
    role = F.when(F.col("column_name") == id_col, "id").when(F.col("column_name") == target_col, "target") \
        .otherwise("input")
    kind = (F.when(F.col("distinct") == 2, "binary")
            .when(F.col("dtype") == "string", "nominal")
            .when(F.col("dtype").isin("int", "bigint", "smallint", "tinyint"), "ordinal")
            .when(F.col("dtype").isin("double", "float") | F.col("dtype").startswith("decimal"), "interval")
            .otherwise("nominal"))
    keep = (F.col("column_name") != id_col) & (F.col("distinct") > 1)
    return x.orderBy("pos").select("column_name", role.alias("role"), kind.alias("level"), "dtype",
                                   F.col("distinct").cast("long"), keep.alias("keep"))


def applicant_column_roles(spark: SparkSession, root: str) -> DataFrame:
    return column_roles(read_table(spark, root, "applicants"), "sk_id_curr", "target")


DENSITY_GRID = [9.0 + i / 10 for i in range(71)]


def applicant_income_density(spark: SparkSession, root: str, bandwidth: float = 0.2) -> DataFrame:
    a = read_table(spark, root, "applicants").filter(
        F.col("target").isNotNull() & (F.col("amt_income_total") > 0))
    x = a.select("target", F.log("amt_income_total").alias("x"))
    return profile.gaussian_kde(x, "target", "x", DENSITY_GRID, bandwidth).select("target", "g", "density", "n")


APPLICANT_INCOME_DENSITY_SQL = f"""
WITH x AS (SELECT target, ln(amt_income_total) AS x FROM applicants WHERE target IS NOT NULL AND amt_income_total > 0),
g AS (SELECT 9.0 + i / 10 AS g FROM range(71) t(i))
SELECT target, g, avg(exp(-(((g - x) / 0.2) ^ 2) / 2) / (0.2 * sqrt(2 * pi()))) AS density, count(*) AS n
FROM x, g GROUP BY target, g
"""


def applicant_rank_blend(spark: SparkSession, root: str, w1: float = 0.7, w2: float = 0.3) -> DataFrame:
    """Blend two risk scores by weighted ranks over the row count, min-max scaled."""
    a = read_table(spark, root, "applicants").filter(
        F.col("ext_source_2").isNotNull() & F.col("ext_source_3").isNotNull())
    a = a.select("sk_id_curr", (1 - F.col("ext_source_2")).alias("s1"), (1 - F.col("ext_source_3")).alias("s2"))
    n = a.select(F.count(F.lit(1)).cast("double")).scalar()
    r1 = value_ranks(a, "s1", "r1")
    r2 = value_ranks(a, "s2", "r2")
    x = a.join(r1, "s1").join(r2, "s2")
    x = x.select("sk_id_curr", (w1 * F.col("r1") / n + w2 * F.col("r2") / n).alias("blend"))
    lo = x.select(F.min("blend")).scalar()
    hi = x.select(F.max("blend")).scalar()
    scaled = F.when(hi == lo, F.lit(0.0)).otherwise((F.col("blend") - lo) / (hi - lo))
    return x.select("sk_id_curr", "blend", scaled.alias("scaled"))


APPLICANT_RANK_BLEND_SQL = """
WITH a AS (SELECT sk_id_curr, 1 - ext_source_2 AS s1, 1 - ext_source_3 AS s2 FROM applicants
           WHERE ext_source_2 IS NOT NULL AND ext_source_3 IS NOT NULL),
b AS (SELECT sk_id_curr, 0.7 * rank() OVER (ORDER BY s1) / count(*) OVER ()
                        + 0.3 * rank() OVER (ORDER BY s2) / count(*) OVER () AS blend FROM a)
SELECT sk_id_curr, blend, CASE WHEN max(blend) OVER () = min(blend) OVER () THEN 0.0
  ELSE (blend - min(blend) OVER ()) / (max(blend) OVER () - min(blend) OVER ()) END AS scaled FROM b
"""


def _scored_applicants(spark: SparkSession, root: str) -> DataFrame:
    a = read_table(spark, root, "applicants").filter(
        F.col("target").isNotNull() & F.col("ext_source_2").isNotNull())
    return a.select("target", (F.lit(1.0) - F.col("ext_source_2")).alias("score"))


def credit_score_ranking_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.ranking_scores(_scored_applicants(spark, root), "target", "score")


CREDIT_SCORE_RANKING_METRICS_SQL = """
WITH s AS (SELECT target AS y, 1.0 - ext_source_2 AS score FROM applicants
           WHERE target IS NOT NULL AND ext_source_2 IS NOT NULL),
t AS (SELECT count(*) FILTER (WHERE y = 1) AS P, count(*) FILTER (WHERE y <> 1) AS N FROM s),
d AS (SELECT score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg FROM s GROUP BY 1),
c AS (SELECT score, pos, neg,
        coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb,
        coalesce(sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS tp_at,
        sum(pos + neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS all_at FROM d),
m AS (SELECT sum(pos * (nb + 0.5 * neg)) AS auc_num, sum(pos * tp_at / all_at) AS ap_num FROM c),
l AS (SELECT avg(-(y * ln(least(greatest(score, 1e-15), 1 - 1e-15)))
                 - (1 - y) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15))) AS log_loss FROM s)
SELECT (P + N)::BIGINT AS n_rows, P::BIGINT AS n_positive,
  CASE WHEN P > 0 AND N > 0 THEN auc_num / (P * N) END AS roc_auc,
  2 * CASE WHEN P > 0 AND N > 0 THEN auc_num / (P * N) END - 1 AS gini,
  CASE WHEN P > 0 THEN ap_num / P END AS average_precision, log_loss
FROM t, m, l
"""


def credit_threshold_sweep(spark: SparkSession, root: str, fp_cost: float = 1.0, fn_cost: float = 10.0) -> DataFrame:
    return metrics.threshold_sweep(_scored_applicants(spark, root), "target", "score", 100, fp_cost, fn_cost)


CREDIT_THRESHOLD_SWEEP_SQL = """
WITH s AS (SELECT target AS y, 1.0 - ext_source_2 AS score FROM applicants
           WHERE target IS NOT NULL AND ext_source_2 IS NOT NULL),
t AS (SELECT k / 100 AS threshold FROM range(101) r(k)),
c AS (SELECT threshold, count(*) FILTER (WHERE score >= threshold AND y = 1) AS tp,
        count(*) FILTER (WHERE score >= threshold AND y <> 1) AS fp,
        count(*) FILTER (WHERE score < threshold AND y <> 1) AS tn,
        count(*) FILTER (WHERE score < threshold AND y = 1) AS fn FROM t, s GROUP BY threshold)
SELECT threshold, tp, fp, tn, fn, tp / nullif(tp + fn, 0) AS tpr, fp / nullif(fp + tn, 0) AS fpr,
  1.0 * fp + 10.0 * fn AS cost, row_number() OVER (ORDER BY 1.0 * fp + 10.0 * fn, threshold) = 1 AS is_best FROM c
"""


def _numeric_applicant_columns() -> list[str]:
    return [f.name for f in SCHEMAS["applicants"].fields
            if f.name != "sk_id_curr" and f.dataType.simpleString() in ("int", "bigint", "double")]


def applicant_sparsity_profile(spark: SparkSession, root: str) -> DataFrame:
    """How sparse the numeric applicant columns are: zeros, ones and nulls per
    column, per type and overall, for choosing sparse encodings and spotting flags."""
    return profile.sparsity_profile(read_table(spark, root, "applicants"), _numeric_applicant_columns())


def _sparsity_sql() -> str:
    types = {f.name: f.dataType.simpleString() for f in SCHEMAS["applicants"].fields}
    per = " UNION ALL ".join(
        f"SELECT '{c}' AS name, '{types[c]}' AS data_type, count(*) AS cells, count_if({c} IS NULL) AS nulls, "
        f"count_if({c} = 0) AS zeros, count_if({c} = 1) AS ones FROM applicants" for c in _numeric_applicant_columns())
    return f"""
WITH p AS ({per}),
l AS (SELECT 'column' AS level, name, cells, nulls, zeros, ones FROM p
      UNION ALL SELECT 'type', data_type, sum(cells), sum(nulls), sum(zeros), sum(ones) FROM p GROUP BY data_type
      UNION ALL SELECT 'all', 'all', sum(cells), sum(nulls), sum(zeros), sum(ones) FROM p)
SELECT level, name, cells::BIGINT AS cells, nulls::BIGINT AS nulls, zeros::BIGINT AS zeros,
  zeros / nullif(cells, 0) AS zero_share, ones::BIGINT AS ones, ones / nullif(cells, 0) AS one_share FROM l
"""


APPLICANT_SPARSITY_PROFILE_SQL = _sparsity_sql()


def applicant_annuity_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of the annuity on the credit amount per contract type:
    the implied repayment rate (slope), the fixed part and how well a line explains it."""
    return profile.linear_fit(read_table(spark, root, "applicants"), "amt_credit", "amt_annuity",
                              ["name_contract_type"])


APPLICANT_ANNUITY_FIT_SQL = """
SELECT name_contract_type, regr_count(amt_annuity, amt_credit)::BIGINT AS pairs,
  regr_slope(amt_annuity, amt_credit) AS slope, regr_intercept(amt_annuity, amt_credit) AS intercept,
  regr_r2(amt_annuity, amt_credit) AS r2
FROM applicants GROUP BY name_contract_type
"""


def applicant_ext_source_long(spark: SparkSession, root: str) -> DataFrame:
    """The three external scores of each applicant in long form (source number
    parsed from the column name), nulls kept, for per-source plots and rollups."""
    a = read_table(spark, root, "applicants")
    return reshape.melt(a, ["sk_id_curr"], ["ext_source_1", "ext_source_2", "ext_source_3"],
                        r"ext_source_(\d+)", key="source", value="score", key_type="int")


APPLICANT_EXT_SOURCE_LONG_SQL = """
SELECT sk_id_curr, 1 AS source, ext_source_1 AS score FROM applicants
UNION ALL SELECT sk_id_curr, 2, ext_source_2 FROM applicants
UNION ALL SELECT sk_id_curr, 3, ext_source_3 FROM applicants
"""


def bureau_credit_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Contingency counts of bureau credit type against credit status, with each
    cell's share of its credit type."""
    return reshape.crosstab(read_table(spark, root, "bureau_credits"), "credit_type", "credit_active")


BUREAU_CREDIT_CROSSTAB_SQL = """
SELECT credit_type, credit_active, count(*)::BIGINT AS n,
  count(*) / sum(count(*)) OVER (PARTITION BY credit_type) AS row_share
FROM bureau_credits GROUP BY credit_type, credit_active
"""


def installment_recency_features(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant, recency of the instalment history in days relative to the
    application (day 0): instalments, first and last due day, span, span per
    instalment, days since the last payment and since the first due day."""
    ins = read_table(spark, root, "installment_payments")
    return reshape.recency_features(ins, "sk_id_curr", "days_instalment", 0.0, last="days_entry_payment")


INSTALLMENT_RECENCY_FEATURES_SQL = """
SELECT sk_id_curr, count(*)::BIGINT AS events, min(days_instalment) AS first_event, max(days_instalment) AS last_event,
  max(days_instalment) - min(days_instalment) AS span,
  (max(days_instalment) - min(days_instalment)) / count(*) AS span_per_event,
  0.0 - max(days_entry_payment) AS since_last, 0.0 - min(days_instalment) AS since_first
FROM installment_payments GROUP BY sk_id_curr
"""


AGE_EDGES = (16, 32, 48, 64)


def band(value: F.Column, edges: list[float]) -> F.Column:
    """Number of edges below the value, so that an edge itself belongs to the lower band."""
    return sum(((value > edge).cast("int") for edge in edges), F.lit(0))


def applicant_band_rates(spark: SparkSession, root: str) -> DataFrame:
    """Default rate by age band and income quartile over the applicants with a known outcome."""
    known = read_table(spark, root, "applicants").filter(F.col("target").isNotNull()).select(
        "days_birth", "amt_income_total", "target")
    quartiles = exact_quantiles(known, "amt_income_total", (0.25, 0.5, 0.75))
    bands = known.select(band(-F.col("days_birth") / 365, AGE_EDGES).alias("age_band"), "target",
                         band(F.col("amt_income_total"), [q for q in quartiles if q is not None]).alias("income_band"))
    return bands.groupBy("age_band", "income_band").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("target") == 1).alias("defaults")).withColumn(
        "default_rate", F.col("defaults") / F.col("n"))


APPLICANT_BAND_RATES_SQL = """
WITH k AS (SELECT -days_birth / 365.0 AS age, amt_income_total AS income, target FROM applicants WHERE target IS NOT NULL),
q AS (SELECT quantile_cont(income, [0.25, 0.5, 0.75]) AS q FROM k),
b AS (SELECT (age > 16)::INT + (age > 32)::INT + (age > 48)::INT + (age > 64)::INT AS age_band,
             (income > q[1])::INT + (income > q[2])::INT + (income > q[3])::INT AS income_band, target FROM k, q)
SELECT age_band, income_band, count(*) AS n, count(*) FILTER (WHERE target = 1) AS defaults,
       count(*) FILTER (WHERE target = 1) / count(*) AS default_rate
FROM b GROUP BY ALL
"""


AMOUNTS = ["amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price"]


def amount_normality(spark: SparkSession, root: str) -> DataFrame:
    """How close each applicant amount comes to a normal distribution, as it is and after ln(1 + v).

    The points (q, value) of each normal plot are written as a table.
    """
    amounts = profile.long_values(read_table(spark, root, "applicants"), AMOUNTS, name="amount", keep=["sk_id_curr"])
    placed = normal_plot(amounts.where((F.col("value") > -1) & ~F.isnan("value")), "amount", "value", "sk_id_curr")
    scales = F.array(F.struct(F.lit("raw").alias("scale"), F.col("value")),
                     F.struct(F.lit("log").alias("scale"), F.log1p("value").alias("value")))
    points = write_table(placed.select("amount", "q", F.inline(scales)), dataset_path(spark, root, "tables", "amount_normality_points"))
    every = spark.createDataFrame([(a, s) for a in AMOUNTS for s in ("raw", "log")], "amount string, scale string")
    return every.join(normality(points, ["amount", "scale"], "value"), ["amount", "scale"], "left").fillna(0, ["n"])
