"""Jobs on event logs and anonymous signals: behaviour features per user, features per reading of
a long signal, and statistics across wide rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.operators.models import positions_within
from tablekit.operators.row_stats import STATS, add_row_stats
from tablekit.operators.windows import add_group_aggs
from tablekit.session import materialize
from tablekit.sources.tables import table_path

EVENT_TYPES = ["view", "click", "signup", "purchase", "error"]


def user_activity_features(spark: SparkSession, root: str) -> DataFrame:
    """Event mix, value statistics and habits of every user.

    One aggregation that combines before the shuffle, so a very busy user costs one
    small partial row per task. The most frequent type, hour and weekday prefer the
    smallest value on a tie.
    """
    events = spark.read.parquet(table_path(root, "events")).where("user_id IS NOT NULL")
    kind, at, value = F.col("event_type"), F.col("ts"), F.col("value")
    latest = F.max(F.when(at.isNotNull() & kind.isNotNull(), F.struct("ts", "event_id", "event_type")))
    return events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"), *[F.count_if(kind == t).alias(f"n_{t}") for t in EVENT_TYPES],
        F.coalesce(F.sum(value), F.lit(0.0)).alias("value_sum"), F.coalesce(F.avg(value), F.lit(0.0)).alias("value_mean"),
        F.coalesce(F.stddev_samp(value), F.lit(0.0)).alias("value_std"),
        F.coalesce(F.avg(F.when(kind == "purchase", value)), F.lit(0.0)).alias("purchase_value_mean"),
        F.mode(kind, True).alias("top_type"), F.mode(F.hour(at), True).alias("top_hour"),
        F.mode(F.weekday(at), True).alias("top_weekday"), latest["event_type"].alias("last_type"))


USER_ACTIVITY_FEATURES_SQL = f"""
WITH e AS (SELECT * FROM events WHERE user_id IS NOT NULL),
top AS (SELECT user_id, what, arg_min(v, (-n, v)) AS v FROM (
    SELECT user_id, what, v, count(*) AS n FROM (
        SELECT user_id, 'type' AS what, event_type AS v FROM e
        UNION ALL SELECT user_id, 'hour', format('{{:02d}}', hour(ts)) FROM e
        UNION ALL SELECT user_id, 'weekday', (isodow(ts) - 1)::VARCHAR FROM e)
    WHERE v IS NOT NULL GROUP BY ALL) GROUP BY ALL),
last AS (SELECT user_id, event_type FROM e WHERE ts IS NOT NULL AND event_type IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC NULLS LAST, event_type DESC) = 1)
SELECT user_id, count(*) AS events,
       {", ".join(f"count(*) FILTER (WHERE e.event_type = '{t}') AS n_{t}" for t in EVENT_TYPES)},
       coalesce(sum(value), 0) AS value_sum, coalesce(avg(value), 0) AS value_mean,
       coalesce(stddev_samp(value), 0) AS value_std,
       coalesce(avg(value) FILTER (WHERE e.event_type = 'purchase'), 0) AS purchase_value_mean,
       (SELECT v FROM top WHERE top.user_id = e.user_id AND what = 'type') AS top_type,
       (SELECT v::INT FROM top WHERE top.user_id = e.user_id AND what = 'hour') AS top_hour,
       (SELECT v::INT FROM top WHERE top.user_id = e.user_id AND what = 'weekday') AS top_weekday,
       (SELECT event_type FROM last WHERE last.user_id = e.user_id) AS last_type
FROM e GROUP BY user_id
"""


def embedding_row_stats(spark: SparkSession, root: str) -> DataFrame:
    """Statistics across the components of each vector."""
    vectors = spark.read.parquet(table_path(root, "embeddings")).select("vec_id", "embedding")
    return add_row_stats(vectors, F.col("embedding")).select("vec_id", *STATS)


BATCH, SLICE = 50_000, 5_000


def padded_key(*numbers: F.Column) -> F.Column:
    """Numbers as one text key, each padded with zeros to at least three digits."""
    texts = [n.cast("string") for n in numbers]
    return F.concat_ws("_", *[F.lpad(t, F.greatest(F.length(t), F.lit(3)), F.lit("0")) for t in texts])


def signal_batch_features(spark: SparkSession, root: str) -> DataFrame:
    """Features of every reading of one long signal: its neighbours and statistics of its batch and slice.

    The signal is every event with a time and a value, in order of time. A batch holds
    50,000 readings and a slice a tenth of it, so no window grows with the signal.
    """
    readings = spark.read.parquet(table_path(root, "events")).where("ts IS NOT NULL AND value IS NOT NULL").select(
        F.lit(0).alias("signal"), "ts", "event_id", F.col("value").cast("double").alias("value"))
    x = positions_within(readings, "signal", ["ts", "event_id", "value"], "position")
    x = x.withColumn("batch", F.floor(F.col("position") / BATCH)).withColumn("slice", F.floor(F.col("position") % BATCH / SLICE))
    near = Window.partitionBy("batch").orderBy("position")
    x = x.withColumns({"prev_value": F.lag("value").over(near), "next_value": F.lead("value").over(near)})
    change = F.abs(F.col("value") - F.col("prev_value"))
    x = materialize(x.withColumns({"batch_step": change, "slice_step": F.when(F.col("position") % SLICE != 0, change)}), "signal")
    for part, keys in (("batch", ["batch"]), ("slice", ["batch", "slice"])):
        x = add_group_aggs(x, keys, {
            f"{part}_mean": F.avg("value"), f"{part}_std": F.stddev_samp("value"), f"{part}_min": F.min("value"),
            f"{part}_max": F.max("value"), f"{part}_median": F.median("value"), f"{part}_change": F.avg(f"{part}_step")})
    stats = [f"{part}_{s}" for part in ("batch", "slice") for s in ("mean", "std", "min", "max", "median", "change")]
    return x.select("position", "event_id", "value", padded_key(F.col("batch"), F.col("slice")).alias("slice_key"),
                    "prev_value", "next_value", *stats, (F.col("value") - F.col("slice_mean")).alias("above_slice"))


def _signal_sql() -> str:
    stats = ", ".join(f"avg(value) OVER {p} AS {p}_mean, stddev_samp(value) OVER {p} AS {p}_std, min(value) OVER {p} AS {p}_min, "
                      f"max(value) OVER {p} AS {p}_max, median(value) OVER {p} AS {p}_median, avg({p}_step) OVER {p} AS {p}_change"
                      for p in ("batch", "slice"))
    return f"""
WITH r AS (SELECT row_number() OVER (ORDER BY ts, event_id, value) - 1 AS position, event_id, value::DOUBLE AS value
           FROM events WHERE ts IS NOT NULL AND value IS NOT NULL),
b AS (SELECT *, position // {BATCH} AS b, position % {BATCH} // {SLICE} AS s FROM r),
n AS (SELECT *, lag(value) OVER w AS prev_value, lead(value) OVER w AS next_value, abs(value - lag(value) OVER w) AS batch_step,
      CASE WHEN position % {SLICE} <> 0 THEN abs(value - lag(value) OVER w) END AS slice_step
      FROM b WINDOW w AS (PARTITION BY b ORDER BY position))
SELECT position, event_id, value, format('{{:03d}}_{{:03d}}', b, s) AS slice_key, prev_value, next_value, {stats},
       value - avg(value) OVER slice AS above_slice
FROM n WINDOW batch AS (PARTITION BY b), slice AS (PARTITION BY b, s)
"""


SIGNAL_BATCH_FEATURES_SQL = _signal_sql()
