"""Spans of regular expressions in whole texts, with code point offsets, in DataFrame operations only."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.llm.common import text_key, text_of
from tablekit.session import materialize

# Characters before and after a span that are kept as its context.
CONTEXT = 64


class Kind(NamedTuple):
    """A kind of span: what it looks like, and which matches count."""

    name: str
    pattern: str
    valid: Callable[[], Column] | None = None


def find_spans(docs: DataFrame, kinds: list[Kind], worth: Column, id_col: str, text_col: str,
               after: bool = False) -> DataFrame:
    """(id, key, row, kind, rank, start, end, value, before) for every match of every kind.

    Matches of one kind are leftmost and don't overlap; those that its condition on
    ``value`` rejects are dropped without another try inside them. Only texts that meet
    ``worth`` are searched. ``rank`` is the kind's place in the list, ``before`` the text
    right before the match, and ``row`` tells rows with equal ids and texts apart. The text
    right behind the match is added as ``after`` if asked for.
    Texts are split at the matches, and running lengths of the pieces give the offsets,
    so the work is linear in the text.
    """
    text = F.col("text")
    found = F.array(*[F.struct(F.lit(n).alias("rank"), F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)).alias("value"),
                               F.split(text, k.pattern, -1).alias("gap")) for n, k in enumerate(kinds)])
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text")).where(worth)
    # Numbered before the kinds are unfolded, so that all spans of one text share its number.
    texts = texts.withColumn("row", F.monotonically_increasing_id())
    rows = texts.select("id", text_key("text").alias("key"), "row", F.explode(found).alias("of")).where(F.size("of.value") > 0)
    parts = [F.col("of.value"), F.col("of.gap")]
    if after:
        parts.append(F.slice("of.gap", 2, F.size("of.gap")).alias("after"))
    kept = ["after"] if after else []
    pieces = rows.select("id", "key", "row", "of.rank", F.posexplode(F.arrays_zip(*parts))
                         .alias("turn", "piece")).where("piece.value is not null").select(
        "id", "key", "row", "rank", "turn", "piece.value", F.char_length("piece.gap").alias("gap"),
        F.char_length("piece.value").alias("length"), F.right("piece.gap", F.lit(CONTEXT)).alias("before"),
        *[F.left(f"piece.{name}", F.lit(CONTEXT)).alias(name) for name in kept])
    so_far = Window.partitionBy("row", "rank").orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("length")).over(so_far).cast("long")
    names = F.array(*[F.lit(k.name) for k in kinds])
    accepted = F.lit(False)
    for n, k in enumerate(kinds):
        accepted = F.when(F.col("rank") == n, F.lit(True) if k.valid is None else k.valid()).otherwise(accepted)
    return pieces.withColumn("end", end).where(accepted).select(
        "id", "key", "row", F.get(names, "rank").alias("kind"), "rank", (F.col("end") - F.col("length")).alias("start"),
        "end", "value", "before", *kept)


def summarise(docs: DataFrame, spans: DataFrame, base: list[str], id_col: str, text_col: str) -> DataFrame:
    """One row per document: id, a count ``n_<kind>`` per base kind, base_sha256 and spans.

    ``spans`` lists kind:start:end by start, then kind; the digest covers the base kinds only.
    """
    single = spans.select("id", "key", "kind", "rank", "start", "end").distinct()
    ordered = F.sort_array(F.collect_list(F.struct("start", "rank", "kind", "end"))).alias("found")
    found = single.groupBy("id", "key").agg(ordered, *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in base])

    def listed(items: Column) -> Column:
        return F.array_join(F.transform(items, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    found = found.select(F.col("id").alias("__id"), F.col("key").alias("__key"), *[f"n_{k}" for k in base],
                         listed(F.filter("found", lambda s: s.rank < len(base))).alias("base"),
                         listed(F.col("found")).alias("spans"))
    keys = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("key"))
    joined = keys.join(found, F.col("id").eqNullSafe(F.col("__id")) & (F.col("key") == F.col("__key")), "left")
    return joined.select("id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in base],
                         F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
                         F.coalesce("spans", F.lit("")).alias("spans"))


def stored(spans: DataFrame, name: str) -> DataFrame:
    """The spans written to the shared folder, so that several steps read one search."""
    return materialize(spans, name)
