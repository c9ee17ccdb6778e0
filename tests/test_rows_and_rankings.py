"""Row statistics, long signals, yearly rankings and running counters."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablekit.operators.profile import distinct_counts
from tablekit.operators.row_stats import STATS, add_row_stats
from tablekit.plans import events, posts, trade
from tablekit.session import materialize, work_path, write_table
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (events.signal_batch_features, events.SIGNAL_BATCH_FEATURES_SQL),
    (trade.supplier_yearly_ranking, trade.SUPPLIER_YEARLY_RANKING_SQL),
    (posts.post_engagement_timeline, posts.POST_ENGAGEMENT_TIMELINE_SQL)])
def test_jobs_match_sql(spark, data_dir, size, job, sql):
    assert_matches_sql(job(spark, f"{data_dir}/{size}"), f"{data_dir}/{size}", sql)


def test_short_batches_match_sql(spark, sf, monkeypatch):
    monkeypatch.setattr(events, "BATCH", 70)
    monkeypatch.setattr(events, "SLICE", 7)
    assert_matches_sql(events.signal_batch_features(spark, sf), sf, events._signal_sql())


def test_row_stats_match_pandas(spark):
    draw = random.Random(3)
    rows = [[draw.choice([0.0, 1.5, -2.0, draw.gauss(0, 9)]) for _ in range(n)] for n in range(12)]
    rows += [[0.1] * 6, [2.0, None, float("nan"), 3.0], [None], None]
    got = add_row_stats(spark.createDataFrame(list(enumerate(rows)), "id int, v array<double>"), F.col("v")).collect()
    for r in got:
        given = rows[r.id] or []
        values = pd.Series([v for v in given if v is not None and v == v], dtype=float)
        assert (r.n, r.missing, r.zeros) == (len(values), len(given) - len(values), (values == 0).sum())
        for name in STATS[3:]:
            want = getattr(values, "kurt" if name == "kurtosis" else name)()
            assert r[name] is None if want != want else r[name] == pytest.approx(want, abs=1e-9), (r.id, name)


def test_row_stats_ignore_the_order(spark):
    draw = random.Random(4)
    values = [draw.gauss(0, 1) for _ in range(64)]
    rows = [(draw.sample(values, 64),) for _ in range(20)]
    assert add_row_stats(spark.createDataFrame(rows, "v array<double>"), F.col("v")).select(STATS).distinct().count() == 1


def test_a_result_stays_readable_after_a_second_build(spark):
    path = work_path(spark, "tests", "rebuilt")
    first = write_table(spark.range(5), path)
    second = write_table(spark.range(7), path)
    assert (first.count(), second.count(), spark.read.parquet(path).count()) == (5, 7, 7)
    assert materialize(first, "again").count() == 5


def test_distinct_counts_leave_out_nulls_and_keep_their_groups(spark):
    rows = [(1, 5, 7), (1, 5, 8), (1, 6, None), (2, 5, None), (2, 5, None), (None, 4, 4)]
    got = distinct_counts(spark.createDataFrame(rows, "k long, a long, b long"), ["k"], {"as": "a", "bs": "b"})
    assert {tuple(r) for r in got.collect()} == {(1, 2, 2), (2, 1, 0), (None, 1, 1)}
