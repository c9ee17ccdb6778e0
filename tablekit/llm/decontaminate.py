"""Benchmark passages in documents, found by counting shared q-grams and verified by alignment.

A passage of length L with at most k edits keeps L - q + 1 - q*k of its q-grams, and
they all lie on neighbouring diagonals (document offset minus item offset). So the
shared q-grams are counted in overlapping diagonal bands, and only bands that reach
that number are aligned. Nothing within the edit budget is missed.

Texts are compared in lower case with every run of white space as one space, as UTF-8
bytes. Offsets refer to that form.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.common import read, text_of

Q = 8
# Items sent to the workers at once; a larger benchmark takes more passes.
SLICE_ITEMS = 20_000
SPANS = "array<struct<item_id: long, start: int, end: int, edits: int, similarity: double>>"


def normalise(text: str | None) -> bytes:
    return " ".join((text or "").lower().split()).encode()


def _grams(text: bytes) -> np.ndarray:
    """The q-gram at every offset as a number, lowest byte first."""
    return np.ndarray((max(0, len(text) - Q + 1),), "<u8", text.ljust(Q), 0, (1,))


def _spot(grams: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)


class Index(NamedTuple):
    """The benchmark by q-gram: which items hold it, and where."""

    ids: list
    texts: list[bytes]
    budgets: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    seen: np.ndarray
    longest: int


def build_index(rows: list[tuple[int, str]], edit_rate: float) -> Index | None:
    """Index of the items; those shorter than one q-gram are no evidence and are left out."""
    kept = [(i, t) for i, t in ((i, normalise(t)) for i, t in rows) if len(t) >= Q]
    if not kept:
        return None
    lengths = np.array([len(t) for _, t in kept])
    # A very short item gets the largest budget at which it still keeps a q-gram.
    budgets = np.minimum((edit_rate * lengths).astype(int), (lengths - Q) // Q)
    grams = [_grams(t) for _, t in kept]
    values = np.concatenate(grams)
    order = np.argsort(values, kind="stable")
    unique, starts = np.unique(values[order], return_index=True)
    seen = np.zeros(1 << 20, bool)
    seen[_spot(unique)] = True
    return Index([i for i, _ in kept], [t for _, t in kept], budgets, lengths - Q + 1 - Q * budgets, unique,
                 np.append(starts, len(values)), np.repeat(np.arange(len(kept)), [len(g) for g in grams])[order],
                 np.concatenate([np.arange(len(g)) for g in grams])[order], seen, int(lengths.max()))


def align(item: bytes, region: bytes, band: int) -> tuple[int, int]:
    """(edits, end) of the item's best match in the region that starts within its first ``band`` bytes."""
    letters = np.frombuffer(item, np.uint8)
    text = np.frombuffer(region.ljust(len(item) + band + 1, b"\0"), np.uint8)
    diagonals = np.arange(band + 1)
    cost = np.zeros(band + 1, int)
    for row, letter in enumerate(letters):
        missing = np.append(cost[1:], len(item)) + 1
        cost = np.minimum(cost + (text[row:row + band + 1] != letter), missing)
        cost = np.minimum.accumulate(cost - diagonals) + diagonals
    best = int(cost.argmin())
    return int(cost[best]), min(len(region), len(item) + best)


def find_items(text: str | None, index: Index) -> list[dict]:
    """Spans of the document that match an item within its edit budget, by offset."""
    doc = normalise(text)
    grams = _grams(doc)
    at = np.flatnonzero(index.seen[_spot(grams)])
    which = np.searchsorted(index.grams, grams[at])
    same = index.grams[np.minimum(which, len(index.grams) - 1)] == grams[at]
    at, which = at[same], which[same]
    many = index.starts[which + 1] - index.starts[which]
    if many.sum() < index.needed.min():
        return []
    place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(index.starts[which], many)
    item = index.items[place]
    enough = (np.bincount(item, minlength=len(index.ids)) >= index.needed)[item]
    if not enough.any():
        return []
    item, place, at = item[enough], place[enough], np.repeat(at, many)[enough]
    longest = index.longest
    band = (at - index.offsets[place] + longest) // (index.budgets[item] + 1)
    cell = (item << 40) | band
    cells, shared = np.unique(cell, return_counts=True)
    following = np.minimum(np.searchsorted(cells, cells + 1), len(cells) - 1)
    shared = shared + np.where(cells[following] == cells + 1, shared[following], 0)
    found: list[dict] = []
    for at in cells[shared >= index.needed[cells >> 40]]:
        i, b = int(at) >> 40, int(at) & ((1 << 40) - 1)
        passage, budget = index.texts[i], int(index.budgets[i])
        # An item's q-gram that occurs twice in the band still counts once.
        if len(np.unique(index.offsets[place[(cell == at) | (cell == at + 1)]])) < index.needed[i]:
            continue
        start = max(0, b * (budget + 1) - longest - budget)
        region = doc[start:b * (budget + 1) - longest + 3 * (budget + 1) + budget + len(passage)]
        exact = region.find(passage)
        if exact >= 0:
            edits, low, high = 0, exact, exact + len(passage)
        elif any(f["item_id"] == index.ids[i] and f["start"] < start + len(region) and start < f["end"] for f in found):
            continue
        else:
            edits, high = align(passage, region, max(0, len(region) - len(passage)) + budget)
            if edits > budget:
                continue
            low = high - align(passage[::-1], region[:high][::-1], budget)[1]
        span = {"item_id": index.ids[i], "start": start + low, "end": start + high, "edits": edits,
                "similarity": 1 - edits / len(passage)}
        same = [f for f in found if f["item_id"] == span["item_id"] and f["start"] < span["end"]
                and span["start"] < f["end"]]
        if all(f["edits"] > edits for f in same):
            found = [f for f in found if f not in same] + [span]
    return sorted(found, key=lambda f: (f["start"], f["item_id"]))


def _matchers(benchmark: DataFrame, edit_rate: float, id_col: str, text_col: str) -> Iterator:
    """One column function per slice of the benchmark, each of bounded size."""
    items = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    slices = -(-items.count() // SLICE_ITEMS)
    for part in range(slices):
        mine = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(slices)) == part)
        index = build_index([tuple(r) for r in mine.collect()], edit_rate)
        if index is not None:
            yield F.pandas_udf(lambda texts, index=index: texts.map(lambda t: find_items(t, index)), SPANS)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1, id_col: str = "doc_id",
                      text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item_id, start, end, edits, similarity) for each benchmark passage in a document.

    A passage may differ by ``edit_rate`` of its length. Null and empty texts match
    nothing, and neither do items shorter than a q-gram. Repeated rows are reported
    each, and so are repeated items. An empty benchmark gives an empty result.
    """
    found = docs.select(F.col(id_col).alias("id"), F.from_json(F.lit("[]"), SPANS).alias("spans")).where("false")
    for match in _matchers(benchmark, edit_rate, item_col, item_text_col):
        found = found.unionByName(docs.select(F.col(id_col).alias("id"), match(text_of(text_col)).alias("spans")))
    return found.select("id", F.inline("spans"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1,
                      text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    for match in _matchers(benchmark, edit_rate, "item_id", "text"):
        docs = docs.where(F.size(match(text_of(text_col))) == 0)
    return docs


def document_benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage in the documents, exact or within a tenth of its length in edits."""
    found = benchmark_matches(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
