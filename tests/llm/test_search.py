import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablekit.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, items, top):
    """(item, rank, id, score) from the score of every document for every item."""
    counted = [(i, Counter(terms(t))) for i, t in docs]
    texts, length = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in sorted({(i, t) for i, t in items if t is not None}):
        scores = []
        for i, c in counted:
            m = 50 + 50 * c.total() * texts // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)))
            if score > 0:
                scores.append((-score, i is None, i or 0))
        out += [(item, rank, None if none else i, -s) for rank, (s, none, i) in enumerate(sorted(scores)[:top], 1)]
    return out


def invented(rnd, words):
    """Text made up for the test: few frequent words, many rare ones, in mixed case and with signs between."""
    return "".join(rnd.choice(["w%d", "W%d", "é%d"]) % int(1.01 ** rnd.randrange(700)) + rnd.choice([" ", "_", ", ", "\n"])
                   for _ in range(words))


@pytest.mark.parametrize("passes", [500, 5])
def test_ranking_equals_brute_force(spark, monkeypatch, passes):
    monkeypatch.setattr(search, "QUERIES_PER_PASS", passes)
    monkeypatch.setattr(search, "BLOCK_DOCS", 37)
    rnd = random.Random(passes)
    docs = [(i, invented(rnd, rnd.choice([1, 5, 40, 200]))) for i in range(500)]
    docs += [(1000 + i, docs[3][1]) for i in range(40)] + [docs[7], docs[7], (None, docs[8][1]), (9, None), (10, ""), (11, " \n_")]
    docs += [(12, invented(rnd, 30_000)), (13, "word " * 5000)]
    items = [(i, invented(rnd, 12)) for i in range(11)] + [(20, docs[3][1]), (20, docs[3][1]), (21, None), (22, "?"), (23, "unheard of")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("query", F.lit(1))
    got = search.search(frame, spark.createDataFrame(items, "item_id long, text string"), top=20)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == brute_force(docs, items, 20)


def test_search_without_documents_or_items(spark, odd_docs):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.search(odd_docs, items).count() == 2
    assert search.search(odd_docs.limit(0), items).count() == 0
    assert search.search(odd_docs, items.limit(0)).count() == 0


def test_terms_follow_the_pattern():
    rnd = random.Random(1)
    for _ in range(300):
        text = "".join(chr(rnd.choice([rnd.randrange(128), rnd.randrange(128, 0x3000)])) for _ in range(40))
        assert search.terms(text) == [t.encode() for t in terms(text)]
