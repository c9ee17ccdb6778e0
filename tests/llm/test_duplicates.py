import hashlib
import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from tablekit.llm import exact_dedup, fuse_filter, simhash
from tablekit.llm.graph import connected_components


@pytest.mark.parametrize("n", [0, 1, 2, 7, 500, 40_000])
def test_filter_holds_every_key(n):
    rng = np.random.default_rng(n)
    keys = rng.integers(-2**62, 2**62, n)
    fuse = fuse_filter.build(keys)
    assert fuse_filter.contains(fuse, keys).all()
    assert fuse_filter.contains(fuse, rng.integers(-2**62, 2**62, 20_000)).mean() < 0.01


def test_exact_duplicates_keep_the_largest_id(spark):
    texts = {i: f"text {i % 7}" if i % 3 else f"single {i}" for i in range(200)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = exact_dedup.digests(docs)
    for incoming in (exact_dedup.newer_half(rows), F.lit(True), F.lit(False), F.col("id") % 2 == 0):
        got = exact_dedup.exact_duplicates(rows, incoming).collect()
        assert len(got) == len(texts)
        for r in got:
            same = [i for i, t in texts.items() if t == texts[r.id]]
            assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.id == max(same))
            assert bytes(r.digest) == hashlib.sha256(texts[r.id].encode()).digest()


def test_exact_duplicates_of_odd_rows(odd_docs):
    rows = exact_dedup.digests(odd_docs)
    got = exact_dedup.exact_duplicates(rows, exact_dedup.newer_half(rows))
    assert got.count() == odd_docs.count()
    kept = exact_dedup.drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [r.text or "" for r in kept.collect()]
    assert sorted(texts) == sorted({r.text or "" for r in odd_docs.collect()})
    assert exact_dedup.drop_exact_duplicates(odd_docs.limit(0)).count() == 0


def test_components_equal_union_find(spark):
    rnd = random.Random(4)
    links = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)]
    root = {n: n for link in links for n in link}
    for _ in range(70):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in got} == {n: c for n, c in root.items() if any(n in x and x[0] != x[1] for x in links)}


@pytest.mark.parametrize("slice_prints", [1 << 15, 50])
def test_near_duplicate_groups_equal_brute_force(spark, monkeypatch, slice_prints):
    """Fingerprints a few bits apart, made up for the test, chained and in one dense cluster."""
    monkeypatch.setattr(simhash, "BUCKET_SLICE", slice_prints)
    rnd = random.Random(8)
    prints = set()
    for _ in range(40):
        value = rnd.getrandbits(64)
        for _ in range(8):
            prints.add(value)
            for _ in range(rnd.randint(1, 5)):
                value ^= 1 << rnd.randrange(64)
    center = rnd.getrandbits(64)
    prints |= {center ^ (1 << a) ^ (1 << b) for a in range(64) for b in range(0, 64, 9) if a != b}
    values = np.array(sorted(prints), np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    label = np.arange(len(values))
    while (label != (low := np.array([label[n].min() for n in near]))).any():
        label = low
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "print long")
    links = simhash.fingerprint_links(frame, 4)
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    groups, expected = {}, {}
    for value, part in zip(values.view(np.int64), label):
        groups.setdefault(found.get(int(value), int(value)), set()).add(int(value))
        expected.setdefault(part, set()).add(int(value))
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))
    assert links.count() < 20 * 5 * len(values) * (1 if slice_prints > 50 else 10)


def test_fingerprint_rules():
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(" \n", 4) == 0
    assert simhash.fingerprint("A b\tC", 4) == simhash.fingerprint("a B c", 4) != 0
    assert simhash.fingerprint("É b", 4) != simhash.fingerprint("é b", 4)


def test_near_duplicates_of_odd_rows(odd_docs):
    kept = simhash.drop_near_duplicates(odd_docs, 4, 4).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id) == [1, 2, 4, 6] and len(kept) == 5
    assert simhash.near_duplicates(odd_docs, 4, 4).count() == odd_docs.count()
    assert simhash.near_duplicates(odd_docs.limit(0), 4, 4).count() == 0
