"""Term clusters against a plain implementation."""

import random

import numpy as np
import pytest

from tablekit.operators.term_groups import term_clusters, term_distances
from tablekit.plans.comments import comment_term_clusters, comment_term_counts
from tablekit.sources.tables import read_table


def plain_distances(texts, terms):
    columns = np.array([[t.count(term) for term in terms] for t in texts], float).T
    columns = columns[:, columns.std(axis=0) > 0]
    scaled = (columns - columns.mean(axis=0)) / columns.std(axis=0, ddof=1)
    return {(a, b): float(np.sqrt(((x - y) ** 2).sum())) for a, x in zip(terms, scaled) for b, y in zip(terms, scaled)}


def plain_clusters(distance, terms, groups):
    clusters = [(t,) for t in terms]
    apart = {frozenset([a, b]): distance[a[0], b[0]] for a in clusters for b in clusters if a != b}
    while len(clusters) > groups:
        i, j = min(apart, key=apart.get)
        merged = i + j
        clusters = [c for c in clusters if c not in (i, j)]
        for k in clusters:
            near, far = apart.pop(frozenset([i, k])), apart.pop(frozenset([j, k]))
            apart[frozenset([merged, k])] = ((len(i) + len(k)) * near + (len(j) + len(k)) * far - len(k) * apart[frozenset([i, j])]) / (
                len(merged) + len(k))
        del apart[frozenset([i, j])]
        clusters.append(merged)
    numbered = sorted(map(sorted, clusters))
    return {t: n for n, c in enumerate(numbered, 1) for t in c}


@pytest.mark.parametrize("count", [1, 4, 5, 40])
def test_clusters_equal_a_plain_implementation(spark, count):
    draw = random.Random(count)
    terms = sorted(f"t{i}" for i in range(count))
    texts = [draw.choices(terms[topic::4] or terms, k=draw.randrange(12)) + draw.choices(terms, k=2) for topic in range(4) for _ in range(60)]
    texts += [[], terms, ["rare"]]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, tokens array<string>")
    frequent = spark.createDataFrame([(t, sum(t in x for x in texts)) for t in terms], "term string, docs long")
    distance = plain_distances(texts, terms)
    if count > 1:
        assert term_distances(docs, "tokens", terms).ravel() == pytest.approx([distance[a, b] for a in terms for b in terms], abs=1e-6)
    got = term_clusters(docs, "tokens", frequent, 5).collect()
    assert {r.term: r.cluster for r in got} == plain_clusters(distance, terms, 5)
    assert term_clusters(docs, "tokens", frequent.limit(0), 5).count() == 0


def test_frequent_comment_terms_are_clustered(spark, sf):
    got = comment_term_clusters(spark, sf).collect()
    least = 0.01 * read_table(spark, sf, "comments").count()
    assert {(r.term, r.docs) for r in got} == {(r.term, r.docs) for r in comment_term_counts(spark, sf).collect() if r.docs > least}
    assert {r.cluster for r in got} == {1, 2, 3, 4, 5}
