"""Shop-sales jobs: outlier cleaning, the monthly shop-item grid with lags and
lagged mean encodings, the next-month forecast model, date parsing, duplicate
reports, revenue shares, period lags, forward-filled monthly prices and the
forecast of three months at once.
"""

from __future__ import annotations

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.operators.clean import clip
from tablekit.operators.linear import fit_targets, predicted
from tablekit.operators.models import assemble
from tablekit.operators.ordering import partitions
from tablekit.operators.selection import choose_features
from tablekit.operators.windows import add_group_aggs, period_lags
from tablekit.plans.clicks import duplicate_rows
from tablekit.session import bounded_broadcast, dataset_path, materialize, write_table
from tablekit.sources.tables import SCHEMAS, read_table

SALES_COLUMNS = ["date", "date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day"]


def clean_sales(sales: DataFrame, max_price: float = 100000, max_count: float = 1001) -> DataFrame:
    """Drop extreme prices and quantities; a negative price takes the median of the
    kept positive prices of its (month, shop, item), or null if there is none."""
    kept = sales.filter((F.col("item_price") < max_price) & (F.col("item_cnt_day") < max_count))
    pos = F.when(F.col("item_price") > 0, F.col("item_price"))
    x = add_group_aggs(kept, ["date_block_num", "shop_id", "item_id"], {"__med": F.median(pos)})
    price = F.when(F.col("item_price") < 0, F.col("__med")).otherwise(F.col("item_price"))
    return x.select("date", "date_block_num", "shop_id", "item_id", price.alias("item_price"), "item_cnt_day")


def sales_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_sales(read_table(spark, root, "daily_sales"))


SALES_CLEAN_SQL = """
WITH k AS (SELECT * FROM daily_sales WHERE item_price < 100000 AND item_cnt_day < 1001),
m AS (SELECT date_block_num, shop_id, item_id, median(item_price) FILTER (WHERE item_price > 0) AS med FROM k GROUP BY ALL)
SELECT date, date_block_num, shop_id, item_id, CASE WHEN item_price < 0 THEN med ELSE item_price END AS item_price,
  item_cnt_day FROM k JOIN m USING (date_block_num, shop_id, item_id)
"""

LAGS = [1, 2, 3, 6, 12]


def monthly_features(clean: DataFrame) -> DataFrame:
    """Every (shop, item) pair of shops and items active in a month, with clipped
    monthly sales, their period lags and lagged month / month-item mean encodings.

    Most pairs of the grid sell nothing, so only sales are shuffled: those of an item in a
    month and in the months it looks back to meet in one row, which then unfolds into a
    row for every shop of the month. A lag is null if its month had no such shop or item.
    """
    month, spans = "date_block_num", [0, *LAGS]
    sold = materialize(clean.where(F.col(month).isNotNull()).groupBy(month, "shop_id", "item_id").agg(
        clip(F.coalesce(F.sum("item_cnt_day"), F.lit(0.0)), 0.0, 20.0).alias("sold")), "monthly_sales")
    shops = sold.select(month, "shop_id", F.lit(1).alias("open")).distinct()
    shops = materialize(period_lags(shops, ["shop_id"], month, "open", LAGS, "shop_open_"), "shop_months")
    months = shops.groupBy(month).agg(F.collect_list(F.struct("shop_id")).alias("shops"))

    items = sold.groupBy(month, "item_id").agg(F.sum("sold").alias("total")).join(bounded_broadcast(months), month)
    items = items.withColumn("mean", F.col("total") / F.size("shops"))
    date_avg = items.groupBy((F.col(month) + 1).alias(month)).agg(
        (F.sum("total") / F.sum(F.size("shops"))).alias("date_avg_item_cnt_lag_1"))
    items = period_lags(items.drop("shops"), ["item_id"], month, "mean", LAGS, "date_item_avg_item_cnt_lag_")

    seen = sold.where("sold > 0 AND shop_id IS NOT NULL").withColumn("span", F.explode(F.array(*map(F.lit, spans))))
    seen = seen.groupBy((F.col(month) + F.col("span")).alias(month), "shop_id", "item_id").agg(
        *[F.coalesce(F.max(F.when(F.col("span") == k, F.col("sold"))), F.lit(0.0)).alias(f"sold_{k}") for k in spans])
    sales = F.struct("shop_id", *[f"sold_{k}" for k in spans])
    # The lists are grouped by the columns that they are joined by, so the join doesn't shuffle them again.
    item = {"item": F.coalesce("item_id", F.lit(0)), "no_item": F.isnull("item_id")}
    seen = seen.withColumns(item).groupBy(month, *item).agg(F.collect_list(sales).alias("seen"))
    x = items.withColumns(item).join(seen, [month, *item], "left").drop(*item)
    # Small rows unfold into many, so their number of partitions must not follow their size.
    x = x.repartition(partitions(x), month, "item_id").join(bounded_broadcast(months), month)
    found = F.coalesce("seen", F.array().cast(seen.schema["seen"].dataType))
    others = F.transform(F.array_except("shops.shop_id", F.transform(found, lambda s: s["shop_id"])), lambda shop: F.struct(
        shop.alias("shop_id"), *[F.lit(0.0).alias(f"sold_{k}") for k in spans]))
    x = x.select(month, "item_id", *[f"date_item_avg_item_cnt_lag_{k}" for k in LAGS], F.inline(F.concat(found, others)))
    opened = shops.withColumnsRenamed({month: "__month", "shop_id": "__shop"})
    x = x.join(bounded_broadcast(opened), (F.col(month) == F.col("__month")) & F.col("shop_id").eqNullSafe(F.col("__shop")))
    x = x.join(F.broadcast(date_avg), month, "left")  # one row per month

    def lag(k: int) -> F.Column:
        known = F.col(f"shop_open_{k}").isNotNull() & F.col(f"date_item_avg_item_cnt_lag_{k}").isNotNull()
        return F.when(known, F.col(f"sold_{k}")).alias(f"item_cnt_month_lag_{k}")

    return x.select(month, "shop_id", "item_id", F.col("sold_0").alias("item_cnt_month"),
                    F.pmod(F.col(month), F.lit(12)).cast("int").alias("month"), *map(lag, LAGS), "date_avg_item_cnt_lag_1",
                    *[f"date_item_avg_item_cnt_lag_{k}" for k in (1, 2, 3)])


def sales_monthly_features(spark: SparkSession, root: str) -> DataFrame:
    feats = monthly_features(clean_sales(read_table(spark, root, "daily_sales")))
    return write_table(feats, dataset_path(spark, root, "tables", "sales_monthly_features"))


SALES_MONTHLY_FEATURES_SQL = f"""
WITH c AS ({SALES_CLEAN_SQL}),
g AS (SELECT s.date_block_num, s.shop_id, i.item_id FROM (SELECT DISTINCT date_block_num, shop_id FROM c) s
      JOIN (SELECT DISTINCT date_block_num, item_id FROM c) i USING (date_block_num)),
t AS (SELECT date_block_num, shop_id, item_id, sum(item_cnt_day) AS s FROM c GROUP BY ALL),
f AS (SELECT g.*, least(greatest(coalesce(t.s, 0), 0), 20)::DOUBLE AS item_cnt_month, (g.date_block_num % 12)::INT AS month
      FROM g LEFT JOIN t USING (date_block_num, shop_id, item_id)),
d AS (SELECT date_block_num, avg(item_cnt_month) AS a FROM f GROUP BY 1),
di AS (SELECT date_block_num, item_id, avg(item_cnt_month) AS a FROM f GROUP BY ALL)
SELECT f.*, {", ".join(f"l{k}.item_cnt_month AS item_cnt_month_lag_{k}" for k in LAGS)},
  d1.a AS date_avg_item_cnt_lag_1, {", ".join(f"di{k}.a AS date_item_avg_item_cnt_lag_{k}" for k in (1, 2, 3))}
FROM f {" ".join(f"LEFT JOIN f l{k} ON l{k}.shop_id = f.shop_id AND l{k}.item_id = f.item_id AND l{k}.date_block_num = f.date_block_num - {k}" for k in LAGS)}
LEFT JOIN d d1 ON d1.date_block_num = f.date_block_num - 1
{" ".join(f"LEFT JOIN di di{k} ON di{k}.item_id = f.item_id AND di{k}.date_block_num = f.date_block_num - {k}" for k in (1, 2, 3))}
"""


def sales_forecast_model(spark: SparkSession, root: str, first_month: int = 12, valid_month: int = 33) -> DataFrame:
    """Random-forest regressor of next-month sales trained on months
    [first_month, valid_month) and validated on valid_month; writes clipped
    predictions and the validation RMSE (with the all-zero baseline).

    An item without sales has the same features in most shops. Equal rows are fitted as
    one row with their number as its weight.
    """
    feats = sales_monthly_features(spark, root)
    features = [c for c in feats.columns if c not in ("shop_id", "item_id", "item_cnt_month")]
    train = feats.filter((F.col("date_block_num") >= first_month) & (F.col("date_block_num") < valid_month))
    valid = feats.filter(F.col("date_block_num") == valid_month)
    train = materialize(train.groupBy(*features, "item_cnt_month").agg(F.count(F.lit(1)).cast("double").alias("rows")),
                        "weighted_rows")
    fill = {c: -1.0 for c in features}
    model = RandomForestRegressor(labelCol="item_cnt_month", weightCol="rows", numTrees=40, maxDepth=8, seed=7).fit(
        assemble(train, features, fill=fill))
    pred = model.transform(assemble(valid, features, fill=fill)).select(
        "date_block_num", "shop_id", "item_id", "item_cnt_month",
        clip(F.col("prediction"), 0.0, 20.0).alias("prediction"))
    run = dataset_path(spark, root, "runs", "sales_forecast")
    pred = write_table(pred, f"{run}/predictions")
    y, p = F.col("item_cnt_month"), F.col("prediction")
    pred.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg((p - y) * (p - y))).alias("rmse"),
             F.sqrt(F.avg(y * y)).alias("zero_rmse")).write.mode("overwrite").parquet(f"{run}/validation")
    return pred.select("date_block_num", "shop_id", "item_id", "prediction")


def sales_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_rows(read_table(spark, root, "daily_sales"), SALES_COLUMNS)


SALES_DUPLICATE_ROWS_SQL = """
SELECT date, date_block_num, shop_id, item_id, item_price, item_cnt_day, count(*) AS copies
FROM daily_sales GROUP BY ALL HAVING count(*) > 1
"""


def sales_date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of each distinct day-first date text, checked against the
    month block number of its rows."""
    s = read_table(spark, root, "daily_sales")
    per_text = s.groupBy("date").agg(F.collect_set("date_block_num").alias("blocks"))
    day = F.try_to_timestamp(F.col("date"), F.lit("dd.MM.yyyy")).cast("date")
    x = per_text.withColumn("day", day)
    min_year = x.select(F.min(F.year("day"))).scalar()
    block = (F.year("day") - min_year) * 12 + F.month("day") - 1
    x = x.withColumn("block_from_date", block.cast("int"))
    mismatch = F.exists("blocks", lambda b: ~b.eqNullSafe(F.col("block_from_date")))
    return x.select("date", "day", F.year("day").alias("year"), F.month("day").alias("month"),
                    F.dayofmonth("day").alias("day_of_month"), F.dayofyear("day").alias("day_of_year"),
                    F.weekofyear("day").alias("iso_week"), F.weekday("day").alias("weekday"),
                    (F.weekday("day") >= 5).alias("is_weekend"), F.dayofmonth(F.last_day("day")).alias("days_in_month"),
                    "block_from_date", mismatch.alias("block_mismatch"))


SALES_DATE_PARTS_SQL = """
WITH d AS (SELECT date, try_strptime(date, '%d.%m.%Y')::DATE AS day FROM (SELECT DISTINCT date FROM daily_sales)),
y AS (SELECT min(year(day)) AS y0 FROM d),
b AS (SELECT d.*, ((year(day) - y0) * 12 + month(day) - 1)::INT AS block_from_date FROM d, y)
SELECT b.date, day, year(day)::INT AS year, month(day)::INT AS month, day(day)::INT AS day_of_month,
  dayofyear(day)::INT AS day_of_year, weekofyear(day)::INT AS iso_week, (isodow(day) - 1)::INT AS weekday,
  isodow(day) >= 6 AS is_weekend, day(last_day(day))::INT AS days_in_month, block_from_date,
  bool_or(s.date_block_num IS DISTINCT FROM block_from_date) AS block_mismatch
FROM b JOIN daily_sales s ON s.date = b.date GROUP BY ALL
"""


def sales_shop_monthly_share(spark: SparkSession, root: str) -> DataFrame:
    s = read_table(spark, root, "daily_sales")
    rev = s.groupBy("shop_id", "date_block_num").agg(
        F.coalesce(F.sum(F.col("item_price") * F.col("item_cnt_day")), F.lit(0.0)).alias("revenue"))
    month_total = F.sum("revenue").over(Window.partitionBy("date_block_num"))
    run = Window.partitionBy("shop_id").orderBy("date_block_num").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rev.select("shop_id", "date_block_num", "revenue", F.try_divide(F.col("revenue"), month_total).alias("share"),
                      F.sum("revenue").over(run).alias("running_revenue"))


SALES_SHOP_MONTHLY_SHARE_SQL = """
WITH r AS (SELECT shop_id, date_block_num, coalesce(sum(item_price * item_cnt_day), 0) AS revenue FROM daily_sales GROUP BY ALL)
SELECT shop_id, date_block_num, revenue, revenue / nullif(sum(revenue) OVER (PARTITION BY date_block_num), 0) AS share,
  sum(revenue) OVER (PARTITION BY shop_id ORDER BY date_block_num) AS running_revenue FROM r
"""


def sales_item_period_lag(spark: SparkSession, root: str) -> DataFrame:
    s = read_table(spark, root, "daily_sales")
    m = s.groupBy("shop_id", "item_id", "date_block_num").agg(F.sum("item_cnt_day").alias("cnt"))
    return period_lags(m, ["shop_id", "item_id"], "date_block_num", "cnt", [1, 2, 3], "lag_")


SALES_ITEM_PERIOD_LAG_SQL = """
WITH m AS (SELECT shop_id, item_id, date_block_num, sum(item_cnt_day) AS cnt FROM daily_sales GROUP BY ALL)
SELECT m.*, a.cnt AS lag_1, b.cnt AS lag_2, c.cnt AS lag_3 FROM m
LEFT JOIN m a ON a.shop_id = m.shop_id AND a.item_id = m.item_id AND a.date_block_num = m.date_block_num - 1
LEFT JOIN m b ON b.shop_id = m.shop_id AND b.item_id = m.item_id AND b.date_block_num = m.date_block_num - 2
LEFT JOIN m c ON c.shop_id = m.shop_id AND c.item_id = m.item_id AND c.date_block_num = m.date_block_num - 3
"""


def read_monthly_sales_folder(spark: SparkSession, folder: str, first_year: int = 2023) -> DataFrame:
    """Union 'sales_YYYY_MM.csv' files with drifting headers; the month block comes
    from the file name (block 0 = January of ``first_year``)."""
    from tablekit.sources.files import read_folder_aligned

    def block(name):
        y = F.regexp_extract(name, r"^sales_(\d{4})_(\d{2})\.csv$", 1).cast("int")
        m = F.regexp_extract(name, r"^sales_(\d{4})_(\d{2})\.csv$", 2).cast("int")
        return ((y - first_year) * 12 + m - 1).cast("int")

    return read_folder_aligned(spark, folder, SCHEMAS["daily_sales"], r"^sales_\d{4}_\d{2}\.csv$",
                               aliases={"price": "item_price"}, from_name={"date_block_num": block})


def price_forward_fill(clean: DataFrame) -> DataFrame:
    """Monthly (shop, item) rows from the pair's first sale month to the last month
    in the table: observed mean price and units sold (0 when none), the last
    observed price carried into months without one, and months since that price.

    The carry is a running ``last(ignorenulls)`` per pair; a pair has at most one
    row per calendar month, so no window group grows with the data.
    """
    keys = ["shop_id", "item_id"]
    monthly = clean.groupBy(*keys, "date_block_num").agg(F.avg("item_price").alias("price"),
                                                         F.sum("item_cnt_day").alias("sold"))
    last_month = clean.select(F.max("date_block_num")).scalar()
    spans = monthly.groupBy(*keys).agg(F.min("date_block_num").alias("__first"))
    grid = spans.select(*keys, F.explode(F.sequence("__first", F.lit(last_month))).alias("date_block_num"))
    x = grid.join(monthly, [*keys, "date_block_num"], "left")
    upto = Window.partitionBy(*keys).orderBy("date_block_num").rowsBetween(Window.unboundedPreceding,
                                                                           Window.currentRow)
    seen = F.last(F.when(F.col("price").isNotNull(), F.col("date_block_num")), ignorenulls=True).over(upto)
    return x.select(*keys, F.col("date_block_num").cast("int"), "price",
                    F.coalesce(F.col("sold"), F.lit(0.0)).alias("sold"),
                    F.last("price", ignorenulls=True).over(upto).alias("filled_price"),
                    (F.col("date_block_num") - seen).cast("int").alias("months_since_price"))


def sales_price_forward_fill(spark: SparkSession, root: str) -> DataFrame:
    return price_forward_fill(clean_sales(read_table(spark, root, "daily_sales")))


SALES_PRICE_FORWARD_FILL_SQL = f"""
WITH c AS ({SALES_CLEAN_SQL}),
m AS (SELECT shop_id, item_id, date_block_num, avg(item_price) AS price, sum(item_cnt_day) AS sold FROM c GROUP BY ALL),
f AS (SELECT shop_id, item_id, min(date_block_num) AS fm FROM m GROUP BY ALL),
l AS (SELECT max(date_block_num) AS lm FROM c),
g AS (SELECT shop_id, item_id, unnest(range(fm, lm + 1)) AS date_block_num FROM f, l)
SELECT g.shop_id, g.item_id, g.date_block_num::INT AS date_block_num, m.price, coalesce(m.sold, 0.0) AS sold,
  last_value(m.price IGNORE NULLS) OVER w AS filled_price,
  (g.date_block_num - last_value(CASE WHEN m.price IS NOT NULL THEN g.date_block_num END IGNORE NULLS) OVER w)::INT
    AS months_since_price
FROM g LEFT JOIN m ON g.shop_id = m.shop_id AND g.item_id = m.item_id AND g.date_block_num = m.date_block_num
WINDOW w AS (PARTITION BY g.shop_id, g.item_id ORDER BY g.date_block_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def recover_shifted_amounts(rows: DataFrame, key: list[str], history: str, lags: int = 5) -> DataFrame:
    """Estimates the amount before each history from rows that hold the same history shifted in time.

    ``history`` is an array of amounts, the latest first. At lag k, a row whose amounts
    from k + 2 on equal this row's first ones knows this row's next amount, at its place k.
    It counts if it is the only such row. The first non-zero amount by rising lag is the
    estimate; without one it is the mean of the non-zero history on a log scale.
    Histories are compared by 128-bit hashes, so that only those are shuffled.
    """
    def same_part(start: int | F.Column) -> F.Column:
        part = F.slice(history, start, size - 2 - F.col("lag"))
        return F.struct(F.xxhash64(part).alias("a"), F.xxhash64(F.lit(1), F.reverse(part)).alias("b")).alias("shared")

    steps, size = F.explode(F.sequence(F.lit(0), F.lit(lags - 1))), F.size(history)
    later = rows.withColumn("lag", steps).groupBy(
        "lag", same_part(F.col("lag") + 3)).agg(
        F.count(F.lit(1)).alias("n"), F.first(F.col(history)[F.col("lag")]).alias("amount"))
    known = later.where("n = 1 AND amount <> 0").drop("n")
    seeking = rows.select(*key, history, steps.alias("lag")).select(
        *key, "lag", same_part(1))
    hits = seeking.join(known, ["lag", "shared"]).groupBy(*[F.col(c).alias(f"__{c}") for c in key]).agg(
        F.min(F.struct("lag", "amount")).alias("hit"))
    seen = F.filter(history, lambda x: x != 0)
    mean_log = F.aggregate(seen, F.lit(0.0), lambda total, x: total + F.log1p(x)) / F.size(seen)
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in key]
    return rows.join(hits, same, "left").select(
        *key, F.coalesce("hit.amount", F.when(F.size(seen) > 0, F.expm1(mean_log))).alias("estimate"), "hit.lag")


TARGETS = ["next_1", "next_2", "next_3"]
HISTORY = ["last_0", "last_1", "last_2", "mean_3", "mean_6", "mean_12", "sold_6", "shop_mean", "item_mean", "item_shop_mean"]


def monthly_histories(clean: DataFrame) -> DataFrame:
    """(shop_id, item_id, first, sales): each pair's first month with a row, and its clipped sales in months 0, 1, ..."""
    monthly = clean.groupBy("shop_id", "item_id", "date_block_num").agg(F.sum("item_cnt_day").alias("sold"))
    last = clean.agg(F.coalesce(F.max("date_block_num"), F.lit(0))).first()[0]
    sold = F.map_from_entries(F.collect_list(F.struct("date_block_num", clip(F.coalesce("sold", F.lit(0.0)), 0.0, 20.0))))
    pairs = monthly.groupBy("shop_id", "item_id").agg(F.min("date_block_num").alias("first"), sold.alias("by_month"))
    every = F.transform(F.sequence(F.lit(0), F.lit(last)), lambda m: F.coalesce(F.try_element_at("by_month", m), F.lit(0.0)))
    return pairs.select("shop_id", "item_id", "first", every.alias("sales"))


def quarter_rows(histories: DataFrame, origins: list[int]) -> DataFrame:
    """A row per origin and pair known by then: ``HISTORY``, from months up to the origin, and the three months after it."""
    rows = histories.withColumn("origin", F.explode(F.array(*map(F.lit, origins)).cast("array<int>"))).where("first <= origin")

    def month(back: int) -> F.Column:
        at = F.col("origin") - back
        return F.when(at >= 0, F.coalesce(F.get("sales", at), F.lit(0.0))).otherwise(0.0)

    def mean(months: int) -> F.Column:
        return sum((month(i) for i in range(1, months)), month(0)) / months

    sold = sum(((month(i) > 0).cast("double") for i in range(1, 6)), (month(0) > 0).cast("double"))
    rows = rows.select("origin", "shop_id", "item_id", *[month(i).alias(f"last_{i}") for i in range(3)],
                       *[mean(m).alias(f"mean_{m}") for m in (3, 6, 12)], sold.alias("sold_6"),
                       *[month(-i).alias(t) for i, t in enumerate(TARGETS, 1)])
    rows = add_group_aggs(rows, ["origin", "shop_id"], {"shop_mean": F.avg("mean_3")})
    rows = add_group_aggs(rows, ["origin", "item_id"], {"item_mean": F.avg("mean_3")})
    return rows.withColumn("item_shop_mean", F.col("item_mean") * F.col("shop_mean"))


def sales_quarter_forecast(spark: SparkSession, root: str, origins: tuple[int, ...] = (30, 33), learned: int = 9) -> DataFrame:
    """Sales of each shop-item pair in each of the three months after an origin month.

    The models of an origin learn from up to ``learned`` earlier origins whose three months
    had passed by then, so nothing later than the origin is used. The three targets share
    one pass over their rows. The errors of the first origin and the forecasts are written as tables.
    """
    histories = materialize(monthly_histories(clean_sales(read_table(spark, root, "daily_sales"))), "sales_histories")
    needed = sorted({o for origin in origins for o in [origin, *range(max(0, origin - 2 - learned), origin - 2)]})
    rows = materialize(quarter_rows(histories, needed), "quarter_rows")
    forecasts = None
    for origin in origins:
        train = rows.where((F.col("origin") >= origin - 2 - learned) & (F.col("origin") <= origin - 3))
        models = fit_targets(train, HISTORY, TARGETS)
        now = rows.where(F.col("origin") == origin).select(
            "origin", "shop_id", "item_id", *[F.round(predicted(HISTORY, models[t], 0, 20), 6).alias(t) for t in TARGETS],
            *[F.col(t).alias(f"true_{t}") for t in TARGETS])
        forecasts = now if forecasts is None else forecasts.unionByName(now)
    forecasts = materialize(forecasts, "quarter_forecasts")
    errors = [c for t in TARGETS for c in (F.sqrt(F.avg((F.col(t) - F.col(f"true_{t}")) ** 2)).alias(f"error_{t}"),
                                           F.stddev_pop(f"true_{t}").alias(f"spread_{t}"))]
    write_table(forecasts.where(F.col("origin") == origins[0]).agg(*errors), dataset_path(spark, root, "runs", "quarter_errors"))
    found = forecasts.select("origin", "shop_id", "item_id", *TARGETS)
    write_table(found, dataset_path(spark, root, "tables", "sales_quarter_forecast"))
    return found


def sales_feature_select(spark: SparkSession, root: str, least: float = 0.25, most: float = 0.8) -> DataFrame:
    """The features of the sales forecast by their correlation with monthly sales, and which of them to keep.

    The feature table with only the kept features is written as a table.
    """
    table = sales_monthly_features(spark, root)
    keys = ["date_block_num", "shop_id", "item_id", "item_cnt_month"]
    chosen = choose_features(table, [c for c in table.columns if c not in keys], "item_cnt_month", least, most)
    kept = [r.feature for r in chosen.where("keep").orderBy("position").collect()]
    write_table(table.select(*keys, *kept), dataset_path(spark, root, "tables", "sales_selected_features"))
    return chosen
