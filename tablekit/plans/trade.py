"""Trade jobs: money flows between nations, demand next to supply, buying habits, ledgers, site catchments,
delivery zones and supplier rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.clean import grouped_number
from tablekit.operators.profile import distinct_counts
from tablekit.operators.ranking import composite_score, places
from tablekit.operators.spatial import count_in_polygons, nearest_sites, polygon_area
from tablekit.session import materialize
from tablekit.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _named(df: DataFrame, nations: DataFrame, key: str, name: str) -> DataFrame:
    """``df`` with the name of the nation in column ``key``; rows without one are left out."""
    names = nations.select(F.col("n_nationkey").alias(key), F.col("n_name").alias(name))
    return df.join(names, key)


def nation_trade_flow(spark: SparkSession, root: str) -> DataFrame:
    """Lines and money between each pair of buyer and supplier nations.

    Amounts are summed by nation keys before the names are joined, so the big join
    carries three columns only.
    """
    buyers = _table(spark, root, "orders").join(
        _table(spark, root, "customer"), F.col("o_custkey") == F.col("c_custkey")).select("o_orderkey", "c_nationkey")
    lines = _table(spark, root, "lineitem").join(
        _table(spark, root, "supplier"), F.col("l_suppkey") == F.col("s_suppkey")).select(
        "l_orderkey", "s_nationkey", "l_extendedprice")
    flows = lines.join(buyers, F.col("l_orderkey") == F.col("o_orderkey")).groupBy("c_nationkey", "s_nationkey").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("l_extendedprice").alias("amount"))
    nations = _table(spark, root, "nation")
    named = _named(_named(flows, nations, "c_nationkey", "from_nation"), nations, "s_nationkey", "to_nation")
    return named.groupBy("from_nation", "to_nation").agg(
        F.sum("lines").alias("lines"), F.sum("amount").alias("amount")).withColumn(
        "log_amount", F.when(F.col("amount") > 0, F.log("amount")))


NATION_TRADE_FLOW_SQL = """
SELECT b.n_name AS from_nation, s.n_name AS to_nation, count(*) AS lines, sum(l_extendedprice) AS amount,
       CASE WHEN sum(l_extendedprice) > 0 THEN ln(sum(l_extendedprice)) END AS log_amount
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
JOIN supplier ON l_suppkey = s_suppkey JOIN nation b ON c_nationkey = b.n_nationkey
JOIN nation s ON s_nationkey = s.n_nationkey
GROUP BY ALL
"""


def _monthly(df: DataFrame, key: str, date: str, amount: str, total: str, rows: str) -> DataFrame:
    return df.filter(F.col(date).isNotNull()).groupBy(F.col(key).alias("nation"), F.trunc(date, "month").alias("month")).agg(
        F.sum(amount).alias(total), F.count(F.lit(1)).alias(rows))


def nation_demand_supply(spark: SparkSession, root: str) -> DataFrame:
    """Orders of each nation's customers next to shipments of its suppliers, by month.

    Both sides are summed first and joined outer, so months with one side only stay.
    """
    ordered = _table(spark, root, "orders").join(_table(spark, root, "customer"), F.col("o_custkey") == F.col("c_custkey"))
    shipped = _table(spark, root, "lineitem").join(_table(spark, root, "supplier"), F.col("l_suppkey") == F.col("s_suppkey"))
    sides = _monthly(ordered, "c_nationkey", "o_orderdate", "o_totalprice", "ordered", "orders").join(
        _monthly(shipped, "s_nationkey", "l_shipdate", "l_extendedprice", "shipped", "lines"), ["nation", "month"], "full")
    named = _named(sides, _table(spark, root, "nation"), "nation", "n_name")
    both = named.groupBy("n_name", "month").agg(*[F.sum(c).alias(c) for c in ("ordered", "orders", "shipped", "lines")])
    return both.select("n_name", "month", "ordered", F.coalesce("orders", F.lit(0)).alias("orders"), "shipped",
                       F.coalesce("lines", F.lit(0)).alias("lines"), F.try_divide("shipped", "ordered").alias("ratio"))


NATION_DEMAND_SUPPLY_SQL = """
WITH d AS (SELECT n_name, date_trunc('month', o_orderdate)::DATE AS month, sum(o_totalprice) AS ordered, count(*) AS orders
           FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
           WHERE o_orderdate IS NOT NULL GROUP BY ALL),
s AS (SELECT n_name, date_trunc('month', l_shipdate)::DATE AS month, sum(l_extendedprice) AS shipped, count(*) AS lines
      FROM lineitem JOIN supplier ON l_suppkey = s_suppkey JOIN nation ON s_nationkey = n_nationkey
      WHERE l_shipdate IS NOT NULL GROUP BY ALL)
SELECT n_name, month, ordered, coalesce(orders, 0) AS orders, shipped, coalesce(lines, 0) AS lines,
       shipped / nullif(ordered, 0) AS ratio
FROM d FULL JOIN s USING (n_name, month)
"""


def _whole_days(start: Column, end: Column) -> Column:
    return F.extract(F.lit("DAY"), end - start).cast("long")


def customer_purchase_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer: how much, how often, how recently and how broadly it buys.

    Recency is measured against the latest order date of all orders. Customers without
    orders keep their row, with zero counts and null statistics.
    """
    orders, lines = _table(spark, root, "orders"), _table(spark, root, "lineitem")
    day, amount = F.col("o_orderdate"), F.col("o_totalprice")
    latest = orders.agg(F.max("o_orderdate")).scalar()
    by_customer = orders.where("o_custkey IS NOT NULL").withColumn("days_ago", _whole_days(day, latest)).groupBy(
        "o_custkey").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum(amount).alias("amount_sum"), F.avg(amount).alias("amount_mean"),
        F.min(amount).alias("amount_min"), F.max(amount).alias("amount_max"), F.stddev_samp(amount).alias("amount_std"),
        F.min(day).alias("first_order"), F.max(day).alias("last_order"), F.min("days_ago").alias("days_since_last"),
        F.avg(F.floor(F.col("days_ago") / 30)).alias("months_ago_mean"),
        F.count_distinct(F.trunc(day, "month")).alias("active_months"),
        F.avg(F.dayofweek(day).isin(1, 7).cast("int")).alias("weekend_share"))
    buyers = orders.select("o_orderkey", "o_custkey").where("o_custkey IS NOT NULL").distinct()
    goods = lines.join(buyers, F.col("l_orderkey") == F.col("o_orderkey")).groupBy("o_custkey").agg(
        F.count_distinct("l_suppkey").alias("suppliers"), F.count_distinct("l_partkey").alias("parts"))
    found = _table(spark, root, "customer").select("c_custkey").join(
        by_customer.join(goods, "o_custkey", "left"), F.col("c_custkey") == F.col("o_custkey"), "left")
    found = found.withColumn("span_days", _whole_days(F.col("first_order"), F.col("last_order")))
    return found.fillna(0, ["order_count", "active_months", "suppliers", "parts"]).select(
        "c_custkey", "order_count", "amount_sum", "amount_mean", "amount_min", "amount_max", "amount_std", "first_order",
        "last_order", "span_days", "days_since_last", "months_ago_mean", "active_months", "weekend_share", "suppliers",
        "parts")


CUSTOMER_PURCHASE_FEATURES_SQL = """
WITH o AS (SELECT *, date_sub('day', o_orderdate, (SELECT max(o_orderdate) FROM orders)) AS ago FROM orders),
a AS (SELECT o_custkey, count(*) AS order_count, sum(o_totalprice) AS amount_sum, avg(o_totalprice) AS amount_mean,
             min(o_totalprice) AS amount_min, max(o_totalprice) AS amount_max, stddev_samp(o_totalprice) AS amount_std,
             min(o_orderdate) AS first_order, max(o_orderdate) AS last_order, min(ago) AS days_since_last,
             avg(ago // 30) AS months_ago_mean, count(DISTINCT date_trunc('month', o_orderdate)) AS active_months,
             avg((dayofweek(o_orderdate) IN (0, 6))::INT) AS weekend_share
      FROM o GROUP BY o_custkey),
g AS (SELECT o_custkey, count(DISTINCT l_suppkey) AS suppliers, count(DISTINCT l_partkey) AS parts
      FROM orders JOIN lineitem ON l_orderkey = o_orderkey GROUP BY o_custkey)
SELECT c_custkey, coalesce(order_count, 0) AS order_count, amount_sum, amount_mean, amount_min, amount_max, amount_std,
       first_order, last_order, date_sub('day', first_order, last_order) AS span_days, days_since_last, months_ago_mean,
       coalesce(active_months, 0) AS active_months, weekend_share, coalesce(suppliers, 0) AS suppliers,
       coalesce(parts, 0) AS parts
FROM customer LEFT JOIN a ON a.o_custkey = c_custkey LEFT JOIN g ON g.o_custkey = c_custkey
"""

LEDGER_LINE = "o_orderkey long, o_custkey long, total string"


def clean_order_ledger(lines: DataFrame, corrections: DataFrame, customers: DataFrame, nations: DataFrame,
                       rejected: str) -> DataFrame:
    """Orders of a text ledger with their amount as a number and the buyer's nation.

    ``lines`` has one comma-separated line (order, customer, total) in column ``value``.
    A row of ``corrections`` (o_orderkey, amount) overrides the total of its order. Lines
    with neither a readable total nor a correction are written to ``rejected`` unchanged.
    """
    parsed = lines.select("value", F.inline(F.array(F.from_csv("value", LEDGER_LINE))))
    fixed = parsed.join(corrections.select("o_orderkey", F.col("amount").alias("correction")), "o_orderkey", "left")
    priced = fixed.withColumn("amount", F.coalesce("correction", grouped_number("total")))
    priced.where("amount IS NULL").select("value").write.mode("overwrite").text(rejected)
    homes = customers.groupBy(F.col("c_custkey").alias("o_custkey")).agg(F.min("c_nationkey").alias("n_nationkey"))
    names = nations.groupBy("n_nationkey").agg(F.min("n_name").alias("name"))
    return priced.where("amount IS NOT NULL").join(homes.join(names, "n_nationkey"), "o_custkey", "left").select(
        "o_orderkey", "amount", F.col("correction").isNotNull().alias("corrected"),
        F.coalesce("name", F.lit("unknown")).alias("nation"))


def site_catchments(customers: DataFrame, sites: DataFrame) -> DataFrame:
    """Customers, distances and balances of each supplier site, every customer going to its nearest site.

    ``customers`` has x, y and c_acctbal, ``sites`` has x, y and s_suppkey. Customers of
    one place are added up first, so that a crowded place costs as much as any other.
    """
    places = customers.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"), F.sum("c_acctbal").alias("balance"))
    nearest = nearest_sites(places, sites, "s_suppkey")
    summary = nearest.groupBy("s_suppkey").agg(
        F.sum("n").alias("customers"), (F.sum(F.col("distance") * F.col("n")) / F.sum("n")).alias("distance_mean"),
        F.max("distance").alias("distance_max"), F.sum("balance").alias("balance_sum"))
    return sites.select("s_suppkey").distinct().join(summary, "s_suppkey", "left").fillna(0, ["customers"])


def zone_densities(customers: DataFrame, zones: DataFrame) -> DataFrame:
    """Area, customers and customer density of each supplier's delivery zone.

    ``customers`` has x and y, ``zones`` has s_suppkey and corners, any list of (x, y) whose
    sides don't cross. Zones may overlap: ``exclusive`` counts the customers that lie in no
    other zone. ``density`` is 10 ln(customers / area), rounded, and null without customers.
    """
    per_zone = count_in_polygons(customers, zones, "s_suppkey").withColumnRenamed("points", "customers")
    areas = zones.select("s_suppkey", polygon_area("corners").alias("area"))
    return areas.join(per_zone, "s_suppkey", "left").fillna(0, ["customers", "exclusive"]).select(
        "s_suppkey", "area", "customers", "exclusive",
        F.when(F.col("customers") > 0, F.round(10 * F.log(F.col("customers") / F.col("area")))).cast("long").alias("density"))


SUPPLIER_WEIGHTS = {"revenue": 0.3, "orders": 0.3, "parts": 0.3, "kept": 0.075, "quantity": 0.025}


def supplier_yearly_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Each supplier's place in each year by a weighted score of its deliveries, and the places it rose or fell."""
    lines = _table(spark, root, "lineitem").where("l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL").withColumn("year", F.year("l_shipdate"))
    paid = F.coalesce(F.col("l_extendedprice") * (1 - F.col("l_discount")), F.lit(0.0))
    returned = F.coalesce(F.col("l_returnflag") == "R", F.lit(False))
    sums = lines.groupBy("l_suppkey", "year").agg(
        F.sum(paid).alias("revenue"), F.coalesce(F.sum("l_quantity"), F.lit(0.0)).cast("double").alias("quantity"),
        F.avg((~returned).cast("double")).alias("kept"))
    counts = distinct_counts(lines, ["l_suppkey", "year"], {"orders": "l_orderkey", "parts": "l_partkey"})
    yearly = sums.join(counts, ["l_suppkey", "year"])
    scored = materialize(composite_score(materialize(yearly, "supplier_years"), "year", SUPPLIER_WEIGHTS), "supplier_scores")
    return places(scored, "l_suppkey", "year", "score").select(
        "l_suppkey", "year", "revenue", "orders", "parts", "quantity", "kept", "score", "place", "rise")


SUPPLIER_YEARLY_RANKING_SQL = f"""
WITH y AS (SELECT l_suppkey, year(l_shipdate)::INT AS year, sum(coalesce(l_extendedprice * (1 - l_discount), 0)) AS revenue,
    count(DISTINCT l_orderkey) AS orders, count(DISTINCT l_partkey) AS parts, coalesce(sum(l_quantity), 0)::DOUBLE AS quantity,
    avg((l_returnflag IS DISTINCT FROM 'R')::INT::DOUBLE) AS kept
  FROM lineitem WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL GROUP BY ALL),
s AS (SELECT *, {" + ".join(f"{w} * CASE WHEN max({c}) OVER (PARTITION BY year) > 0 THEN 100 * {c} / max({c}) OVER (PARTITION BY year) ELSE 0 END" for c, w in SUPPLIER_WEIGHTS.items())} AS score FROM y),
p AS (SELECT *, rank() OVER (PARTITION BY year ORDER BY round(score, 6) DESC) AS place FROM s)
SELECT p.*, b.place - p.place AS rise FROM p LEFT JOIN p b ON b.l_suppkey = p.l_suppkey AND b.year = p.year - 1
"""
