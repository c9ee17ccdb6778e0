"""Groups of terms that occur in the same documents, by hierarchical merging."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, Interaction
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.linear import gram_matrix


def term_distances(docs: DataFrame, tokens: str, terms: list[str]) -> np.ndarray:
    """Euclidean distance of every two terms over the documents they occur in.

    Each document is a column with its count of every term, scaled to mean 0 and sample
    deviation 1 over the terms; documents without variation don't count.
    """
    counted = CountVectorizerModel.from_vocabulary(terms, inputCol=tokens, outputCol="__counts").transform(docs)
    values = vector_to_array("__counts")
    total = F.aggregate(values, F.lit(0.0), lambda a, v: a + v)
    squares = F.aggregate(values, F.lit(0.0), lambda a, v: a + v * v)
    spread = (squares - total * total / len(terms)) / max(1, len(terms) - 1)
    scaled = Interaction(inputCols=["__scale", "__counts"], outputCol="__scaled").transform(
        counted.withColumn("__spread", spread).where(F.col("__spread") > 1e-12).withColumn("__scale", 1 / F.sqrt("__spread")))
    # The means cancel out in every difference.
    products = gram_matrix(scaled, "__scaled") if not scaled.isEmpty() else np.zeros((len(terms), len(terms)))
    own = np.diag(products)
    return np.sqrt(np.maximum(own[:, None] + own - 2 * products, 0))


def merged_groups(distances: np.ndarray, groups: int) -> np.ndarray:
    """A group number for each row of a distance matrix, after merging the nearest two groups until ``groups`` are left.

    The distance to a merged group weighs those to its two parts by their sizes, less the
    distance between them (Ward's rule).
    """
    apart = distances.astype(float)
    np.fill_diagonal(apart, np.inf)
    size, group = np.ones(len(apart)), np.arange(len(apart))
    nearest, least = (apart.argmin(axis=1), apart.min(axis=1)) if len(apart) else (group, size)
    for _ in range(len(apart) - groups):
        i = int(least.argmin())
        j = int(nearest[i])
        merged = ((size[i] + size) * apart[i] + (size[j] + size) * apart[j] - size * apart[i, j]) / (size[i] + size[j] + size)
        merged[[i, j]] = np.inf
        apart[i], apart[:, i] = merged, merged
        apart[j], apart[:, j] = np.inf, np.inf
        size[i] += size[j]
        group[group == j] = i
        # Only groups that were next to one of the two, or are now, have a new neighbour.
        stale = np.flatnonzero(np.isin(nearest, (i, j)) | (merged < least))
        stale = np.union1d(stale, (i, j))
        nearest[stale], least[stale] = apart[stale].argmin(axis=1), apart[stale].min(axis=1)
    return group


def term_clusters(docs: DataFrame, tokens: str, frequent: DataFrame, groups: int) -> DataFrame:
    """(term, docs, cluster) for the terms in ``frequent`` (term, docs), clusters numbered from 1 by their first terms.

    The terms and their distances are held on the driver, so ``frequent`` has to be bounded:
    terms in more than a given share of the documents are at most as many as a document's
    mean number of terms, divided by that share.
    """
    rows = sorted(frequent.select("term", "docs").collect())
    group = merged_groups(term_distances(docs, tokens, [r.term for r in rows]), groups) if rows else []
    numbers = {g: n for n, g in enumerate(dict.fromkeys(group), 1)}
    found = [(r.term, r.docs, numbers[g]) for r, g in zip(rows, group)]
    return docs.sparkSession.createDataFrame(found, "term string, docs long, cluster int")
