"""Jobs that match rows with other rows, against brute force on small made-up input."""

import math
import random

import numpy as np
import pytest
from tablekit.operators.spatial import nearest_sites
from tablekit.plans.comments import comment_embedding_matrix, comment_encode_sequences, comment_vocab_coverage
from tablekit.plans.prices import goods_price_model
from tablekit.plans.sales import recover_shifted_amounts
from tablekit.plans.sensors import repeated_features
from tablekit.sources.feeds import merge_items
from tablekit.sources.tables import read_table


def test_nearest_sites_match_brute_force(spark):
    draw = random.Random(3)
    points = [(i, draw.randrange(200), draw.randrange(200)) for i in range(300)] + [(300, 9000, -50), (301, 0, 0), (302, None, 1)]
    sites = [(k, draw.randrange(60), draw.randrange(60)) for k in range(40)] + [(99, 5, 5), (98, 5, 5), (97, None, None)]
    found = nearest_sites(spark.createDataFrame(points, "id int, x int, y int"),
                          spark.createDataFrame(sites, "key int, x int, y int"), "key")
    want = {i: min((math.dist((x, y), (a, b)), k) for k, a, b in sites if a is not None)
            for i, x, y in points if x is not None}
    assert {r.id: (pytest.approx(r.distance), r.key) for r in found.collect()} == want
    none = nearest_sites(spark.createDataFrame(points, "id int, x int, y int"),
                         spark.createDataFrame([], "key int, x int, y int"), "key")
    assert none.count() == 0


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_shifted_amounts_match_brute_force(spark):
    draw = random.Random(7)
    rows = []
    for i in range(40):
        series = [draw.choice([0.0, 0.0, 2.0, 5.5, 7.0]) for _ in range(12)]
        rows += [(i, at, series[at:at + 8]) for at in range(0, 4, 2)]
    rows += [(90, 0, [0.0] * 8), (91, 0, [0.0] * 8), (None, 0, [3.0] + [0.0] * 7)]
    found = recover_shifted_amounts(spark.createDataFrame(rows, "id int, at int, past array<double>"), ["id", "at"], "past", 3)
    got = {(r.id, r["at"]): (r.estimate, r.lag) for r in found.collect()}
    assert len(got) == len(rows)
    for i, at, past in rows:
        want = None
        for k in range(3):
            same = [p[k] for _, _, p in rows if p[k + 2:] == past[:6 - k]]
            if want is None and len(same) == 1 and same[0]:
                want = (same[0], k)
        seen = [math.log1p(x) for x in past if x]
        want = want or (pytest.approx(math.expm1(sum(seen) / len(seen))) if seen else None, None)
        assert got[i, at] == want


def test_repeated_features_match_pandas(spark):
    draw = np.random.default_rng(2)
    a, b = draw.normal(size=(2, 50))
    columns = {"a": a, "b": b, "c": -2 * a + 1, "d": np.full(50, 0.1), "e": b + a, "f": 3 * b}
    rows = [tuple(None if name == "b" and i < 5 else float(v[i]) for name, v in columns.items()) for i in range(50)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns))
    found = {r.feature: r for r in repeated_features(df, list(columns)).collect()}
    corr = df.toPandas().corr().abs()
    assert {c: r.twin for c, r in found.items()} == {"a": None, "b": None, "c": "a", "d": None, "e": None, "f": "b"}
    assert found["d"].max_abs_corr is None
    for c in "abcef":
        assert found[c].max_abs_corr == pytest.approx(corr[c].drop(c).max())


def test_every_word_id_has_a_vector(spark, sf):
    table = comment_embedding_matrix(spark, sf).toPandas()
    used = {i for r in comment_encode_sequences(spark, sf).collect() for i in r.seq}
    assert table.word_id.is_unique and used <= set(table.word_id)
    assert table.vector.map(len).nunique() == 1
    assert (table.vector.map(any) == table.known).all()


def test_vocabulary_coverage_matches_plain_python(spark, sf):
    got = {r.stage: r for r in comment_vocab_coverage(spark, sf).collect()}
    texts = [r[0] for r in read_table(spark, sf, "comments").select("comment_text").collect() if r[0]]
    words = {r[0] for r in spark.read.parquet(f"{sf}/word_vectors.parquet").select("word").collect()}
    raw, lower = [w for t in texts for w in t.split()], [w for t in texts for w in t.lower().split()]
    more = words | {w.lower() for w in raw if w in words}
    assert (got["raw"].tokens, got["raw"].known_tokens) == (len(raw), sum(w in words for w in raw))
    assert (got["lower"].types, got["lower"].known_types) == (len(set(lower)), len(set(lower) & more))


def test_goods_prices_are_close_and_fold_safe(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    got = goods_price_model(spark, root).toPandas()
    known = read_table(spark, root, "applicants").select("sk_id_curr", "amt_goods_price").toPandas()
    both = got.merge(known, on="sk_id_curr")
    assert len(both) == len(known) and (got.price >= 0).all()
    true = np.log1p(both[both.held_out].amt_goods_price)
    error = np.log1p(both[both.held_out].price) - true
    assert math.sqrt((error ** 2).mean()) <= true.std() / 2


def test_merging_twice_changes_nothing(spark, tmp_path):
    item = ("A title", "2024-01-02 03:04:05", "1", "https://feed.example/1", "")
    schema = "title string, pub_date string, guid string, link string, description string"
    items = spark.createDataFrame([item, ("Other", *item[1:])], schema)
    for _ in range(2):
        assert merge_items(items, f"{tmp_path}/archive", f"{tmp_path}/report").count() == 2
    counts = {tuple(r) for r in spark.read.parquet(f"{tmp_path}/report").collect()}
    assert counts == {(0, 2, 2), (2, 0, 2)}
