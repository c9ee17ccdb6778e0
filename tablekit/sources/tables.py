"""Declared schemas of the raw tables and readers that apply them.

Every scan states its schema, so a drifting file fails loudly instead of
silently changing types, and Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, D, S, B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


GENRES = ["unknown", "action", "adventure", "animation", "childrens", "comedy", "crime",
          "documentary", "drama", "fantasy", "film_noir", "horror", "musical", "mystery",
          "romance", "sci_fi", "thriller", "war", "western"]

SCHEMAS: dict[str, T.StructType] = {
    "applicants": _schema(
        ("sk_id_curr", L), ("target", I), ("name_contract_type", S), ("code_gender", S),
        ("flag_own_car", S), ("flag_own_realty", S), ("cnt_children", I),
        ("amt_income_total", D), ("amt_credit", D), ("amt_annuity", D), ("amt_goods_price", D),
        ("days_birth", I), ("days_employed", I), ("own_car_age", D),
        ("days_last_phone_change", D), ("organization_type", S), ("occupation_type", S),
        ("ext_source_1", D), ("ext_source_2", D), ("ext_source_3", D)),
    "bureau_credits": _schema(
        ("sk_id_bureau", L), ("sk_id_curr", L), ("credit_active", S), ("credit_currency", S),
        ("days_credit", I), ("credit_day_overdue", I), ("days_credit_enddate", D),
        ("days_credit_update", I), ("amt_credit_max_overdue", D), ("cnt_credit_prolong", I),
        ("amt_credit_sum", D), ("amt_credit_sum_debt", D), ("amt_credit_sum_limit", D),
        ("amt_credit_sum_overdue", D), ("credit_type", S), ("amt_annuity", D)),
    "bureau_months": _schema(("sk_id_bureau", L), ("months_balance", I), ("status", S)),
    "installment_payments": _schema(
        ("sk_id_prev", L), ("sk_id_curr", L), ("num_instalment_version", D),
        ("num_instalment_number", I), ("days_instalment", D), ("days_entry_payment", D),
        ("amt_instalment", D), ("amt_payment", D)),
    "click_log": _schema(
        ("ip", L), ("app", I), ("device", I), ("os", I), ("channel", I), ("click_time", TS),
        ("attributed_time", TS), ("is_attributed", I)),
    "posts": _schema(
        ("id", L), ("user_name", S), ("user_location", S), ("user_description", S),
        ("user_created", TS), ("user_followers", L), ("user_friends", L),
        ("user_favourites", L), ("user_verified", B), ("date", TS), ("text", S),
        ("hashtags", T.ArrayType(S, True)), ("source", S), ("retweets", L), ("favorites", L),
        ("is_retweet", B), ("fetched_at", TS)),
    "movies": _schema(
        ("movie_id", L), ("title", S), ("release_date", S), ("video_release_date", S),
        ("imdb_url", S), *[(g, I) for g in GENRES]),
    "movie_ratings": _schema(("user_id", L), ("movie_id", L), ("rating", D), ("unix_timestamp", L)),
    "sensor_readings": _schema(
        ("series_id", L), ("measurement_number", I), ("orientation_x", D), ("orientation_y", D),
        ("orientation_z", D), ("orientation_w", D), ("angular_velocity_x", D),
        ("angular_velocity_y", D), ("angular_velocity_z", D), ("linear_acceleration_x", D),
        ("linear_acceleration_y", D), ("linear_acceleration_z", D)),
    "surface_labels": _schema(("series_id", L), ("group_id", L), ("surface", S)),
    "daily_sales": _schema(
        ("date", S), ("date_block_num", I), ("shop_id", I), ("item_id", I),
        ("item_price", D), ("item_cnt_day", D)),
    "comments": _schema(
        ("id", L), ("comment_text", S), ("target", D), ("toxicity_annotator_count", I),
        ("created_date", TS)),
}

PROJECT_TABLES = list(SCHEMAS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def register_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> list[str]:
    """Register raw tables as temporary views under their own names."""
    names = names or PROJECT_TABLES
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return names
