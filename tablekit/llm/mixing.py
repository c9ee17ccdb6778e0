"""Mixing sources to target weights by Pareto order sampling, in DataFrame operations only.

Every source gets a target number of words. A document's expected number of copies
follows from its source's target and its own weight. The whole part of that number is
certain. For the rest, documents are ranked by the odds of a random number divided by
the odds of their inclusion, and the lowest ranks are taken until the source's words
reach its target. Ranks hash ids and texts, so a rerun gives the same mix.

The cut in a source's ranks comes from counts of words by rank interval, and only the
interval that holds the cut is ordered row by row. No source is ever sorted whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.common import read, text_key, text_of
from tablekit.session import bounded_broadcast, materialize

WORD = r"[^\x20\x09-\x0D]+"
INTERVALS = 1 << 14
SEED = 97


def words_in(text_col: str) -> Column:
    return F.regexp_count(text_of(text_col), F.lit(WORD)).cast("long")


def share_out(rows: DataFrame, total: Column, weight: Column, cap: Column, by: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``share``: ``total`` split by weight, no share above its cap, the excess shared again.

    Ordered by cap per weight, the capped rows come first, so the common share per unit
    of weight follows from running sums. ``rows`` holds one row per source or less per group.
    """
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    x = rows.withColumns({"__cap": cap.cast("double"), "__weight": weight.cast("double")})
    x = x.withColumn("__ratio", F.when(F.col("__weight") > 0, F.col("__cap") / F.col("__weight")).otherwise(0.0))
    order = group.orderBy("__ratio", *[c for c in ("source", "level") if c in rows.columns])
    capped = F.coalesce(F.sum("__cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("__weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    unit = F.when(left > 0, (total - capped) / F.when(left > 0, left))
    x = x.withColumn("__unit", unit)
    rate = F.max(F.when(F.col("__unit") <= F.col("__ratio"), F.col("__unit"))).over(group)
    share = F.least("__cap", F.coalesce(rate * F.col("__weight"), F.col("__cap")))
    return x.withColumn("share", share).drop("__cap", "__weight", "__ratio", "__unit")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_copies: int) -> DataFrame:
    """(source, source_size, target) from (source, source_size), sources weighing in turn by name, null last."""
    turn = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(turn, F.lit(len(weights))))
    total = F.sum("source_size").over(Window.partitionBy(F.lit(0))) * total_share
    x = sizes.withColumns({"__turn_weight": weight, "__total": total})
    x = share_out(x, F.col("__total"), F.col("__turn_weight"), F.col("source_size") * max_copies)
    return x.select("source", "source_size", F.col("share").alias("target"))


def _rank(chance: Column) -> Column:
    """Random odds over inclusion odds, mapped to 0 to 1; 1 for documents that have no chance."""
    taken, left = F.col("__draw") * (1 - chance), chance * (1 - F.col("__draw"))
    return F.when(chance > 0, taken / (taken + left)).otherwise(1.0)


def mix_sources(docs: DataFrame, weights: Sequence[float], total_share: float, max_copies: int = 2, short_words: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with size, source_size, target, copies and taken; documents left out have 0 copies.

    ``target`` is the number of words wanted from the document's source, and ``taken``
    counts the document's words times its copies. A source ends within half a document
    of its target. Null texts have no words, a null source is a source of its own, and
    rows equal in id and text share their fate. Columns of the same names are replaced,
    all others are kept. Documents with fewer than ``short_words`` words weigh half as much
    as the others of their source.
    """
    facts = {"size": words_in(text_col), "__draw": (F.pmod(F.xxhash64(F.lit(SEED), F.col(id_col), text_key(text_col)),
                                                         F.lit(1 << 52)) + 0.5) / float(1 << 52)}
    level = F.when(F.col("size") < short_words, 1).otherwise(2)
    slim = materialize(docs.select(F.col(source_col).alias("source"), *[c.alias(n) for n, c in facts.items()])
                       .withColumn("level", level), "sizes")
    strata = slim.groupBy("source", "level").agg(F.sum("size").alias("words"))
    targets = source_targets(strata.groupBy("source").agg(F.sum("words").alias("source_size")), weights, total_share,
                             max_copies)
    strata = strata.join(targets.withColumnRenamed("source", "__s"), F.col("source").eqNullSafe(F.col("__s"))).drop("__s")
    strata = share_out(strata, F.col("target"), F.col("words") * F.col("level"), F.col("words") * max_copies, ["source"])
    expected = F.when(F.col("words") > 0, F.col("share") / F.when(F.col("words") > 0, F.col("words"))).otherwise(0.0)
    # Rounding off the last digits keeps a share that reaches its cap from losing a whole copy.
    strata = strata.withColumn("expected", F.round(expected, 9)).withColumn("certain", F.floor("expected"))
    whole = F.sum(F.col("certain") * F.col("words")).over(Window.partitionBy("source"))
    plan = materialize(strata.select("source", "level", "source_size", "target", "certain",
                                     (F.col("expected") - F.col("certain")).alias("chance"),
                                     (F.col("target") - whole).alias("wanted")), "strata")
    cuts = materialize(_cuts(slim, plan), "cuts")
    plan = plan.join(cuts.withColumnRenamed("source", "__s"), F.col("source").eqNullSafe(F.col("__s")), "left").select(
        F.col("source").alias("__source"), F.col("level").alias("__level"), "source_size", "target", F.col("certain").alias("__certain"),
        F.col("chance").alias("__chance"), F.coalesce("cut", F.lit(-1.0)).alias("__cut"))
    drawn = docs.drop("source_size", "target", "copies", "taken").withColumns(facts)
    joined = drawn.join(bounded_broadcast(materialize(plan, "plan")),
                        F.col(source_col).eqNullSafe(F.col("__source")) & (level == F.col("__level")))
    copies = F.col("__certain") + (_rank(F.col("__chance")) <= F.col("__cut")).cast("long")
    return joined.withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("size")).drop(
        "__draw", "__certain", "__chance", "__cut", "__source", "__level")


def _cuts(slim: DataFrame, plan: DataFrame) -> DataFrame:
    """(source, cut): the highest rank that is still taken in each source."""
    small = bounded_broadcast(plan.where("chance > 0").select(
        F.col("source").alias("__source"), F.col("level").alias("__level"), "chance", "wanted"))
    ranked = slim.join(small, F.col("source").eqNullSafe(F.col("__source")) & (F.col("level") == F.col("__level"))).select(
        "source", "size", "wanted", _rank(F.col("chance")).alias("rank"))
    ranked = ranked.withColumn("interval", F.floor(F.col("rank") * INTERVALS))
    counts = ranked.groupBy("source", "interval").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
    running = Window.partitionBy("source").orderBy("interval").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
    last = counts.where(F.col("before") <= F.col("wanted")).groupBy("source").agg(
        F.max_by(F.struct("interval", "before"), "interval").alias("last"))
    last = bounded_broadcast(materialize(last.select(
        F.col("source").alias("__source"), F.col("last.interval").alias("__interval"), "last.before"), "intervals"))
    near = ranked.join(last, F.col("source").eqNullSafe(F.col("__source")) & (F.col("interval") == F.col("__interval")))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("rank", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    fits = F.col("before") + so_far - F.col("size") / 2 <= F.col("wanted")
    return near.withColumn("fits", fits).groupBy("source").agg(F.coalesce(
        F.max(F.when(F.col("fits"), F.col("rank"))), F.first("interval") / INTERVALS - 1e-12).alias("cut"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often the mix takes each document: sources weigh 5, 2, 1 in turn, and it holds 1.5 times all words."""
    return mix_sources(read(spark, root, "documents"), (5, 2, 1), 1.5).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
