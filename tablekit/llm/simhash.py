"""Near-duplicate documents by SimHash fingerprints, found with pigeonring filtering.

A fingerprint has 64 bits, cut into ``max_bits + 1`` segments that form a ring.
If two fingerprints differ in at most ``max_bits`` bits, then some segment starts
a chain in which the first segment is equal, the first two differ in at most one
bit together, the first three in at most two, and so on. Documents therefore meet
in buckets of one equal segment plus all but one piece of the next segment, the
remaining chain prunes the pairs of a bucket, and the full bit distance decides.

A bucket never yields all its pairs. Its links are followed from one fingerprint
to the next, and only the links that reach a new fingerprint leave the bucket.
That keeps every component whole at a size that grows with the number of
fingerprints, also for thousands of near copies of one text.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablekit.llm.common import read, text_key, text_of, without_rows
from tablekit.llm.graph import connected_components
from tablekit.session import bounded_broadcast, materialize

BITS = 64
HASH_SEED = 42
# Pieces of the segment behind the equal one; a bucket fixes all but one of them.
PIECES = 4
SLICE = 1 << 16
# Fingerprints of a bucket that are compared in one task; fuller buckets are cut into slices.
BUCKET_SLICE = 1 << 15


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of the word shingles of one text, as a signed 64-bit number.

    A to Z are lower-cased, words end at ASCII white space, repeated shingles count
    repeatedly. A shorter text is one shingle; a text without words has fingerprint 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(words))) if len(tokens) > words else [tokens]
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=HASH_SEED), map(b" ".join, shingles)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), SLICE):
        part = hashes[at:at + SLICE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def _segments(count: int) -> list[int]:
    """The bits 0 to 63 as ``count`` masks of neighbouring bits."""
    edges = [BITS * i // count for i in range(count + 1)]
    return [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def bucket_masks(max_bits: int) -> list[tuple[int, int]]:
    """(start of the chain, mask of the bits that are equal in a bucket) for every table of buckets."""
    ring = _segments(max_bits + 1)
    if max_bits == 0:
        return [(0, ring[0])]
    masks = []
    for start, first in enumerate(ring):
        bits = [b for b in range(BITS) if ring[(start + 1) % len(ring)] >> b & 1]
        pieces = [sum(1 << int(b) for b in p) for p in np.array_split(bits, min(PIECES, len(bits)))]
        masks += [(start, first + sum(pieces) - left_out) for left_out in pieces]
    return masks


def spanning_links(values: np.ndarray, start: int, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of a bucket, at most one fewer than fingerprints.

    Two fingerprints link if the chain from segment ``start`` keeps every budget and
    they differ in at most ``max_bits`` bits in all.
    """
    ring = _segments(max_bits + 1)
    chain = [np.uint64(sum(ring[(start + i) % len(ring)] for i in range(n))) for n in range(2, len(ring) + 1)]
    rest, links = values.view(np.uint64), []
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            apart = rest ^ one
            near = np.bitwise_count(apart & chain[0]) <= 1 if chain else apart == 0
            for budget, mask in enumerate(chain[1:], 2):
                near &= np.bitwise_count(apart & mask) <= budget
            near &= np.bitwise_count(apart) <= max_bits
            if near.any():
                found = rest[near]
                links += [(int(one.view(np.int64)), int(x)) for x in found.view(np.int64)]
                reached.extend(found)
                rest = rest[~near]
    return links


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b) links that connect the distinct fingerprints in column ``print`` as all their pairs would.

    A full bucket is cut into slices, and every two of them meet in a task of their own.
    """
    masks = bucket_masks(max_bits)
    tables = F.array(*[F.struct(F.lit(i).alias("t"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("bits"))
                       for i, (_, m) in enumerate(masks)])
    placed = prints.select("print", F.explode(tables).alias("at")).select("print", "at.t", "at.bits")
    full = placed.groupBy("t", "bits").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BUCKET_SLICE)
    full = materialize(full.select("t", "bits", F.ceil(F.col("n") / BUCKET_SLICE).cast("int").alias("slices")), "full_buckets")
    pair = {"low": F.lit(0), "high": F.lit(0)}
    if not full.isEmpty():
        placed = placed.join(bounded_broadcast(full), ["t", "bits"], "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
        placed = placed.withColumn("mine", F.pmod(F.xxhash64("print"), "slices").cast("int")).withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        pair = {"low": F.least("mine", "other"), "high": F.greatest("mine", "other")}
    buckets = placed.groupBy("t", "bits", *[c.alias(name) for name, c in pair.items()]).agg(
        F.collect_list("print").alias("prints")).where(F.size("prints") > 1)

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def link(table: pd.Series, members: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in spanning_links(np.sort(m), masks[t][0], max_bits)]
                          for t, m in zip(table, members)])

    return buckets.select(F.explode(link("t", "prints")).alias("link")).select("link.a", "link.b")


def near_duplicates(docs: DataFrame, words: int, max_bits: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, key, print, component_id, first) for every row of ``docs``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest id reachable over links. ``first`` marks the
    row that stands for its component. Null and empty texts have fingerprint 0 and
    link like any other text. Null ids count as larger than all others. Rows equal
    in id and text are alike in every column. An empty table gives an empty result.
    """
    printed = F.pandas_udf(lambda texts: texts.map(lambda t: fingerprint(t, words)), "long")
    rows = materialize(docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("key"),
                                   printed(text_of(text_col)).alias("print")), "fingerprints")
    lowest = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "key")).alias("lowest")
    prints = materialize(rows.groupBy("print").agg(lowest), "prints")
    parts = connected_components(fingerprint_links(prints, max_bits), "a", "b").withColumnRenamed("node", "print")
    named = prints.join(parts, "print", "left").withColumn("component", F.coalesce("component", "print"))
    heads = named.groupBy("component").agg(F.min("lowest").alias("head"))
    heads = materialize(named.join(heads, "component").select("print", "head"), "heads")
    return rows.join(heads, "print").select(
        "id", "key", "print", F.col("head.id").alias("component_id"),
        (F.col("id").eqNullSafe(F.col("head.id")) & (F.col("key") == F.col("head.key"))).alias("first"))


def drop_near_duplicates(docs: DataFrame, words: int, max_bits: int, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Rows equal in id and text count as one document and leave one row.
    """
    marked = near_duplicates(docs, words, max_bits, id_col, text_col)
    kept = without_rows(docs, marked.where(~F.col("first")).select("id", "key"), id_col, text_col)
    single = marked.where("first").groupBy("id", "key").count().where("count > 1").isEmpty()
    return kept if single else kept.dropDuplicates([id_col, text_col])


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: four-word shingles, up to four bits apart."""
    found = near_duplicates(read(spark, root, "documents"), words=4, max_bits=4)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        "component_id")
