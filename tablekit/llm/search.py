"""Ranked lexical search over whole texts with bit-sliced Bloom signatures.

A document's signature has a few bits for each of its terms, and more for each doubling
of the term's occurrences. Documents with about as many terms form a block, and the block
keeps its signatures by slice: one bitmap of documents for every bit. The bitmaps of a
term, taken together, name all documents that may hold it, and a few that don't. So the
weights summed over a query's terms are upper bounds of the scores.

The documents with the highest bounds are scored exactly first. Their scores set the
threshold of each query. Every other document whose bound reaches the threshold is then
scored exactly too, so the ranking is the exact one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablekit.llm.common import read, text_key, text_of
from tablekit.session import bounded_broadcast, materialize

# Documents of a block, slices for each signature key, and slices that a key sets.
BLOCK_DOCS = 256
SLICES_PER_KEY = 16
SET_PER_KEY = 4
# So many times the wanted documents are scored first, to find the threshold.
FIRST_SCORED = 4
# Queries answered in one pass over the documents; more queries take more passes.
QUERIES_PER_PASS = 500
LETTERS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
BLOCKS = ("ids array<{id}>, keys array<long>, sizes array<long>, slices binary, levels int, "
          "found array<struct<term: int, docs: long>>")


def terms(text: str | None) -> list[bytes]:
    """The runs of ASCII letters and digits and of all other characters beyond ASCII, A to Z in lower case."""
    return (text or "").encode().translate(LETTERS).split()


def positions(hashes: np.ndarray, level: np.ndarray | int, slices: int) -> np.ndarray:
    """The slices, ``SET_PER_KEY`` a row, that terms with these hashes set when they occur ``2 ** level`` times."""
    with np.errstate(over="ignore"):
        mixed = (hashes + np.asarray(level, np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
        first, step = mixed >> np.uint64(32), mixed & np.uint64(0xFFFFFFFF) | np.uint64(1)
        return ((first[:, None] + step[:, None] * np.arange(SET_PER_KEY, dtype=np.uint64)) % np.uint64(slices)).astype(int)


def _hashes(words: Iterator[bytes] | list[bytes], count: int) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, count)


class _Block:
    """Documents with at most ``keys`` signature keys each, gathered until the block is full."""

    def __init__(self, keys: int) -> None:
        self.slices = keys * SLICES_PER_KEY
        self.rows: list[tuple] = []
        self.set: list[np.ndarray] = []
        self.levels = 0

    def add(self, row: tuple, hashes: np.ndarray, levels: np.ndarray) -> None:
        self.rows.append(row)
        self.set.append(positions(hashes, levels, self.slices))
        self.levels = max(self.levels, int(levels.max()) + 1)

    def packed(self, found: Counter) -> dict:
        bits = np.zeros((self.slices, len(self.rows)), bool)
        for doc, at in enumerate(self.set):
            bits[at.ravel(), doc] = True
        ids, keys, sizes = zip(*self.rows)
        return {"ids": ids, "keys": keys, "sizes": sizes, "slices": np.packbits(bits, axis=1).tobytes(),
                "levels": self.levels, "found": [{"term": t, "docs": n} for t, n in found.items()]}


def signature_blocks(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Signatures of the documents (id, key, text) in blocks.

    ``found`` counts the documents that hold a term of ``numbers``, spread over the blocks.
    Documents without terms are left out.
    """
    schema = BLOCKS.format(id=dict(docs.dtypes)["id"])
    fields = [("keys", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("slices", pa.binary()), ("levels", pa.int32()),
              ("found", pa.list_(pa.struct([("term", pa.int32()), ("docs", pa.int64())])))]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filling: dict[int, _Block] = {}
        found: Counter = Counter()

        def done(block: _Block) -> pa.RecordBatch:
            row = block.packed(found)
            found.clear()
            return pa.RecordBatch.from_struct_array(pa.array([row], pa.struct([("ids", pa.list_(id_type)), *fields])))

        for batch in batches:
            id_type = batch.schema.field("id").type
            for number, key, text in zip(*(batch.column(c).to_pylist() for c in ("id", "key", "text"))):
                words = Counter(terms(text))
                if not words:
                    continue
                found.update(numbers[w] for w in numbers.keys() & words.keys())
                doublings = np.log2(np.fromiter(words.values(), float, len(words))).astype(int)
                spread = np.repeat(np.arange(len(words)), doublings + 1)
                levels = np.arange(len(spread)) - np.repeat(np.cumsum(doublings + 1) - doublings - 1, doublings + 1)
                room = 1 << (len(spread) - 1).bit_length()
                block = filling.setdefault(room, _Block(room))
                block.add((number, key, words.total()), _hashes(words, len(words))[spread], levels)
                if len(block.rows) == BLOCK_DOCS:
                    yield done(filling.pop(room))
        for block in filling.values():
            yield done(block)

    return docs.mapInArrow(build, schema)


class Queries(NamedTuple):
    """Queries as (query, term) pairs in order of the query, with the weight of each pair's term."""

    words: list[bytes]
    starts: np.ndarray
    term: np.ndarray
    weight: np.ndarray
    texts: int
    length: int

    def factor(self, times: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What a term weighs in documents of these sizes where it occurs so many times."""
        return 1_000_000_000 * times // (1000 * times + 20 * (50 + 50 * sizes * self.texts // self.length))

    def scores(self, text: str | None, queries: list[int]) -> list[int]:
        """Exact scores of one document."""
        words = Counter(terms(text))
        size, ends = np.array(words.total()), [*self.starts[1:], len(self.term)]
        out = []
        for q in queries:
            pairs = slice(self.starts[q], ends[q])
            times = np.array([words[self.words[t]] for t in self.term[pairs]])
            out.append(int((self.weight[pairs] * self.factor(times, size)).sum()))
        return out

    def bounds(self, hashes: np.ndarray, sizes: np.ndarray, slices: bytes, levels: int) -> np.ndarray:
        """No less than the score of each query (row) for each document of a block (column)."""
        width = -(-len(sizes) // 8)
        bitmaps = np.frombuffer(slices, np.uint8).reshape(-1, width)
        factors = np.zeros((len(hashes), len(sizes)), np.int64)
        left = np.arange(len(hashes))
        for level in range(levels):
            held = np.bitwise_and.reduce(bitmaps[positions(hashes[left], level, len(bitmaps))], axis=1)
            some = held.any(axis=1)
            left, held = left[some], np.unpackbits(held[some], axis=1, count=len(sizes)).astype(bool)
            most = self.factor(np.minimum((2 << level) - 1, sizes), sizes)
            factors[left] = np.where(held, most, factors[left])
        return np.add.reduceat(self.weight[:, None] * factors[self.term], self.starts, axis=0)


def _bounded(blocks: DataFrame, queries: Queries, emit: Callable) -> DataFrame:
    """(query, id, key, bound) of the documents that ``emit`` picks from the bounds of each block."""
    kind = dict(blocks.dtypes)["ids"][len("array<"):-1]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, pick = _hashes(queries.words, len(queries.words)), emit()
        for batch in batches:
            for row in range(batch.num_rows):
                ids, keys, sizes = (batch.column(c)[row].values for c in ("ids", "keys", "sizes"))
                bounds = queries.bounds(hashes, sizes.to_numpy(), batch.column("slices")[row].as_py(),
                                        batch.column("levels")[row].as_py())
                query, doc = pick(bounds)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query.astype(np.int32)), ids.take(pa.array(doc)), keys.take(pa.array(doc)),
                     pa.array(bounds[query, doc])], ["query", "id", "key", "bound"])

    return blocks.select("ids", "keys", "sizes", "slices", "levels").mapInArrow(
        scan, f"query int, id {kind}, key long, bound long")


def _exact(docs: DataFrame, wanted: DataFrame, queries: Queries) -> DataFrame:
    """(query, id, score) for the documents (id, key) and queries listed in ``wanted``."""
    kind = dict(docs.dtypes)["id"]
    lists = bounded_broadcast(materialize(wanted.groupBy(F.col("id").alias("i"), F.col("key").alias("k")).agg(
        F.collect_set("query").alias("queries")), "wanted"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = batch.column("queries")
            scores = [s for text, q in zip(batch.column("text").to_pylist(), asked.to_pylist()) for s in queries.scores(text, q)]
            rows = np.repeat(np.arange(len(asked)), np.diff(asked.offsets.to_numpy()))
            yield pa.RecordBatch.from_arrays([asked.flatten(), batch.column("id").take(pa.array(rows)),
                                              pa.array(scores, pa.int64())], ["query", "id", "score"])

    found = docs.join(lists, (docs.key == F.col("k")) & docs.id.eqNullSafe(F.col("i")))
    return found.select("id", "text", "queries").mapInArrow(score, f"query int, id {kind}, score long").where("score > 0")


def _best(rows: DataFrame, by: str, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc(by), F.col("id").asc_nulls_last())
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _ranked(docs: DataFrame, items: list[tuple], top: int) -> DataFrame:
    """(query, id, score, rank) for the queries, given as their terms."""
    words = sorted(set().union(*items))
    numbers = {w: i for i, w in enumerate(words)}
    blocks = materialize(signature_blocks(docs, numbers), "signatures")
    texts, length = blocks.select(F.size("sizes").alias("n"), F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("l")).agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("l"), F.lit(1))).first()
    held = dict(blocks.select(F.inline("found")).groupBy("term").agg(F.sum("docs")).collect())
    weight = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(words))])
    term = np.array([numbers[w] for item in items for w in item])
    starts = np.cumsum([0, *map(len, items[:-1])])
    queries = Queries(words, starts, term, weight[term], texts, length)

    many = FIRST_SCORED * top

    def highest() -> Callable:
        """Picks documents with one of the ``many`` highest bounds that the task has met."""
        least = np.zeros((len(items), many), np.int64)

        def pick(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            query, doc = np.nonzero(bounds > least.min(axis=1, keepdims=True))
            least[:] = np.partition(np.hstack([least, bounds]), -many, axis=1)[:, -many:]
            still = bounds[query, doc] >= least.min(axis=1)[query]
            return query[still], doc[still]
        return pick

    first = _exact(docs, _best(_bounded(blocks, queries, highest), "bound", many), queries)
    limits = {r.query: r.score for r in _best(first, "score", top).where(F.col("rank") == top).collect()}
    threshold = np.array([limits.get(q, 1) for q in range(len(items))])[:, None]
    rest = _bounded(blocks, queries, lambda: lambda bounds: np.nonzero(bounds >= threshold))
    return _best(_exact(docs, rest, queries), "score", top)


def search(docs: DataFrame, items: DataFrame, top: int = 50, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item_id, rank, id, score): the ``top`` documents with the highest score above 0 for each item.

    A term weighs more the fewer documents hold it, the more often it occurs and the
    shorter the document is. Equal scores rank by ascending id, null ids last; each of
    several equal rows has a rank of its own. Null and empty texts are never found, and
    items without terms or without a matching document have no rows. Items equal in id
    and text count once; one id with two texts gets two lists.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("key"), text_of(text_col).alias("text"))
    asked = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    passes, kind = -(-asked.count() // QUERIES_PER_PASS), dict(asked.dtypes)["item_id"]
    out = spark.createDataFrame([], f"item_id {kind}, rank int, id {dict(docs.dtypes)['id']}, score long")
    for part in range(passes):
        mine = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).orderBy("item_id", "text").collect()
        mine = [(i, words) for i, text in mine if (words := sorted(set(terms(text))))]
        if mine:
            names = F.broadcast(spark.createDataFrame([(q, i) for q, (i, _) in enumerate(mine)], f"query int, item_id {kind}"))
            ranked = _ranked(docs, [words for _, words in mine], top)
            out = out.unionByName(ranked.join(names, "query").select("item_id", "rank", "id", "score"))
    return out


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    found = search(read(spark, root, "documents"), read(spark, root, "benchmark"), top=50)
    return found.withColumnRenamed("id", "doc_id")
