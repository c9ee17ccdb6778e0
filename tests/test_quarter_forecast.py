"""The forecast of three months at once: it must beat the mean and look at nothing later than its origin."""

import pytest
from pyspark.sql import functions as F

from tablekit.plans.sales import TARGETS, sales_quarter_forecast
from tablekit.session import dataset_path
from tablekit.sources.tables import read_table


def test_each_month_is_predicted_better_than_by_its_mean(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    got = sales_quarter_forecast(spark, root)
    sales = read_table(spark, root, "daily_sales").where("item_price < 100000 AND item_cnt_day < 1001").toPandas()
    totals = sales.groupby(["shop_id", "item_id", "date_block_num"]).item_cnt_day.sum().clip(0, 20).to_dict()
    found = got.toPandas()
    for origin in (30, 33):
        part = found[found.origin == origin]
        known = sales[sales.date_block_num <= origin][["shop_id", "item_id"]].drop_duplicates()
        assert set(zip(part.shop_id, part.item_id)) == set(known.itertuples(index=False, name=None)) and len(part) == len(known)
        assert part[TARGETS].min().min() >= 0 and part[TARGETS].max().max() <= 20 and not part.isna().any().any()
    part = found[found.origin == 30]
    errors = spark.read.parquet(dataset_path(spark, root, "runs", "quarter_errors")).first()
    for ahead, target in enumerate(TARGETS, 1):
        true = [totals.get((s, i, 30 + ahead), 0.0) for s, i in zip(part.shop_id, part.item_id)]
        error = (((part[target] - true) ** 2).mean()) ** 0.5
        spread = (sum(t * t for t in true) / len(true) - (sum(true) / len(true)) ** 2) ** 0.5
        assert error < spread
        assert errors[f"error_{target}"] == pytest.approx(error) and errors[f"spread_{target}"] == pytest.approx(spread)


def test_later_sales_change_nothing(spark, sf, tmp_path):
    later = F.col("date_block_num") > 30
    sales = read_table(spark, sf, "daily_sales")
    changed = sales.withColumn("item_cnt_day", F.when(later, 7.0).otherwise(F.col("item_cnt_day"))).where(~later | (F.col("item_id") % 2 == 0))
    changed.write.parquet(f"{tmp_path}/daily_sales.parquet")
    before, after = (sorted(map(tuple, sales_quarter_forecast(spark, r).where("origin = 30").collect())) for r in (sf, str(tmp_path)))
    assert [r[:3] for r in before] == [r[:3] for r in after]
    assert [x for r in before for x in r[3:]] == pytest.approx([x for r in after for x in r[3:]], abs=1e-9)
