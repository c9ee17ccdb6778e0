"""Feature choice against a plain loop over pandas correlations."""

import numpy as np
import pandas as pd
import pytest

from tablekit.operators.profile import corr_matrix
from tablekit.operators.selection import choose_features
from tablekit.plans.sales import sales_feature_select, sales_monthly_features
from tablekit.session import dataset_path


def plain_choice(table, features, target, least, most):
    def strength(a, b):
        both = table[[a, b]].astype(float).dropna()
        value = both[a].corr(both[b]) if len(both) > 1 and both.nunique().min() > 1 else np.nan
        return value, 0.0 if np.isnan(value) else round(abs(value), 9)

    rows, kept = {}, []
    for position, f in enumerate(sorted(features, key=lambda f: -strength(f, target)[1]), 1):
        twin = next((k for k in kept if strength(k, f)[1] > most), None)
        keep = strength(f, target)[1] > least and twin is None
        rows[f] = (position, strength(f, target)[0], keep, twin)
        if keep:
            kept.append(f)
    return rows


def check(got, want):
    assert len(got) == len(want)
    for r in got:
        position, corr, keep, twin = want[r.feature]
        assert (r.position, r.keep, r.twin) == (position, keep, twin)
        assert r.target_corr is None if np.isnan(corr) else r.target_corr == pytest.approx(corr)


def test_choice_equals_a_plain_loop(spark):
    draw = np.random.default_rng(6)
    y, noise = draw.normal(size=(2, 200))
    columns = {"flat": np.full(200, 0.1), "weak": noise, "good": y + 0.5 * noise, "copy": -3 * (y + 0.5 * noise),
               "near": y + 0.1 * draw.normal(size=200), "other": 0.4 * y + draw.normal(size=200), "y": y}
    rows = [tuple(None if c == "other" and i % 7 == 0 else float(v[i]) for c, v in columns.items()) for i in range(200)]
    df = spark.createDataFrame([(*r, None) for r in rows], ", ".join(f"{c} double" for c in [*columns, "empty"]))
    features = [c for c in df.columns if c != "y"]
    check(choose_features(df, features, "y", 0.25, 0.8).collect(), plain_choice(df.toPandas(), features, "y", 0.25, 0.8))


def test_sales_features(spark, sf):
    got = sales_feature_select(spark, sf).collect()
    table = sales_monthly_features(spark, sf).toPandas()
    keys = ["date_block_num", "shop_id", "item_id", "item_cnt_month"]
    check(got, plain_choice(table, [c for c in table if c not in keys], "item_cnt_month", 0.25, 0.8))
    written = spark.read.parquet(dataset_path(spark, sf, "tables", "sales_selected_features"))
    assert written.columns == keys + [r.feature for r in sorted(got, key=lambda r: r.position) if r.keep]


def test_correlations_over_gaps_and_constant_columns(spark):
    """Every pair uses its own rows; a column that doesn't vary there has no correlation."""
    rng = np.random.default_rng(4)
    x = pd.DataFrame(rng.normal(1e6, 1, (500, 4)), columns=list("abcd")).mask(rng.random((500, 4)) < 0.3)
    x["e"] = np.where(x["a"].isna(), x["b"], 0.1)  # varies only where a is missing
    rows = [[None if v != v else v for v in row] for row in x.to_numpy().tolist()]
    found = corr_matrix(spark.createDataFrame(rows, "a double, b double, c double, d double, e double").repartition(5), list("abcde"))
    assert "MapInArrow" in found._jdf.queryExecution().executedPlan().toString()
    for r in found.collect():
        both = x[[r.col_a, r.col_b]].dropna()
        assert r.n == len(both)
        if {r.col_a, r.col_b} == {"a", "e"}:
            assert r["corr"] is None
        else:
            assert abs(r["corr"] - np.corrcoef(both.T)[0, 1]) < 1e-9
