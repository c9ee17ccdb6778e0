"""Personal data in texts: known formats, and identifiers that only their context gives away.

E-mail addresses, IP addresses, card and phone numbers are found by format. They are the
seeds of a bootstrap. The one to three words before a seed, after it, or on both sides are
patterns ("contact:", "you can reach me at"), and every value in the same words is an
instance. Patterns and instances form a graph that is scored in turns: a pattern is as good
as its instances, and an instance as good as its best pattern. Values in patterns that end
up reliable are reported as identifiers, whatever they look like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.common import read
from tablekit.llm.spans import Kind, find_spans, stored, summarise
from tablekit.session import bounded_broadcast, materialize


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    reverse = F.split(F.reverse(digits), "")
    values = F.transform(F.filter(reverse, lambda d: d != ""), lambda d, i: F.when(
        i % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, d: total + d) % 10 == 0


def _digits() -> Column:
    return F.regexp_replace("value", "[^0-9]", "")


def _is_card() -> Column:
    return F.when(F.char_length(_digits()).between(12, 19), _luhn(_digits())).otherwise(False)


LOCAL = "[A-Za-z0-9._%+-]"
BASE = [
    # A match starts where its run of letters starts, or where the match before it ended.
    Kind("email", rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
         lambda: F.col("value").rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda: F.char_length(_digits()).between(9, 15)),
]
# Starts at a letter or digit, ends at one, and has a digit; the look ahead for it is bounded, so that it stays linear.
UNKNOWN = Kind("identifier", r"(?<![A-Za-z0-9])(?=[A-Za-z._/@+-]{0,64}+[0-9])[A-Za-z0-9][A-Za-z0-9._/@+-]{2,}[A-Za-z0-9]")
# Numbers in a known format that fail its check. They are evidence against a pattern and never reported.
FAILED = r"^(?:[0-9]+(?:\.[0-9]+){3}|[0-9]{12,19})$"
CONTEXT_WORD = r"[\p{L}\p{M}_]+"
WORDS = 3
WORTH = r"[0-9@]"
TURNS = 3
# Identifiers found in one round are seeds of the next, for at most so many rounds.
ROUNDS = 3
# A pattern counts with so many different seeds behind it, and reports from this score on.
MIN_SEEDS, RELIABLE = 3, 0.8


def score_patterns(pairs: DataFrame, turns: int = TURNS) -> DataFrame:
    """(pattern, confidence, seeds) from distinct (pattern, value, seed) links, seed being true for known data.

    Each turn sets a pattern's confidence to the mean score of its values, and the
    score of an unknown value to its best pattern's confidence. Only sums and maxima by
    pattern or value are shuffled.
    """
    scored = pairs.withColumn("score", F.col("seed").cast("double"))
    for _ in range(turns):
        patterns = scored.groupBy("pattern").agg(F.avg("score").alias("confidence"), F.count_if("seed").alias("seeds"))
        best = pairs.where(~F.col("seed") & ~F.col("value").rlike(FAILED)).join(patterns.where(F.col("seeds") >= MIN_SEEDS), "pattern").groupBy("value").agg(
            F.max("confidence").alias("best"))
        scored = materialize(pairs.join(best, "value", "left").withColumn(
            "score", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0)))).drop("best"), "pattern_scores")
    return scored.groupBy("pattern").agg(F.avg("score").alias("confidence"), F.count_if("seed").alias("seeds"))


def reliable_patterns(values: DataFrame) -> DataFrame:
    """(pattern) that reliably mark identifiers, from distinct (pattern, value, seed), seed being true for known data.

    Values found by the patterns of one round are seeds of the next one, whose patterns may
    stand in quite other words. Ends when a round finds nothing new.
    """
    good = values.select("pattern").where("false")
    for _ in range(ROUNDS):
        # Other patterns can't become reliable, so their values needn't be scored.
        seeded = materialize(values.groupBy("pattern").agg(F.count_if("seed").alias("seeds")).where(
            F.col("seeds") >= MIN_SEEDS).select("pattern"), "seeded")
        pairs = materialize(values.join(bounded_broadcast(seeded), "pattern"), "patterns")
        good = materialize(score_patterns(pairs).where(
            (F.col("seeds") >= MIN_SEEDS) & (F.col("confidence") >= RELIABLE)).select("pattern"), "good_patterns")
        fresh = materialize(pairs.where(~F.col("seed") & ~F.col("value").rlike(FAILED)).join(
            bounded_broadcast(good), "pattern").select("value").distinct(), "new_seeds")
        if fresh.isEmpty():
            break
        marked = bounded_broadcast(fresh.withColumn("__new", F.lit(True)))
        values = materialize(values.join(marked, "value", "left").withColumn(
            "seed", F.col("seed") | F.coalesce("__new", F.lit(False))).drop("__new"), "pattern_values")
    return good


def _patterns() -> Column:
    """The patterns of a span from its nearest words, ``left`` and ``right``, with _ for the value.

    A single word after the value counts only together with the word before it.
    """
    left, right = F.size("left"), F.size("right")

    def last(n: int) -> Column:
        return F.array_join(F.slice("left", F.greatest(left - n + 1, F.lit(1)), F.lit(n)), " ")

    def first(n: int) -> Column:
        return F.array_join(F.slice("right", 1, n), " ")

    turns = range(1, WORDS + 1)
    before = [F.when(left >= n, F.concat(last(n), F.lit(" _"))) for n in turns]
    after = [F.when(right >= n, F.concat(F.lit("_ "), first(n))) for n in turns if n > 1]
    both = [F.when((left >= n) & (right >= n), F.concat(last(n), F.lit(" _ "), first(n))) for n in turns]
    return F.array_compact(F.array(*before, *after, *both))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, key, row, kind, rank, start, end, value, pattern) for all personal data in the texts.

    Kinds are email, ip, card, phone, and identifier for values that only the words
    around them give away; those have a ``pattern``. An identifier that overlaps data of a
    known format is left out. Null texts are empty. Rows equal in id and text are reported each.
    """
    spans = find_spans(docs, [*BASE, UNKNOWN], F.col("text").rlike(WORTH), id_col, text_col, after=True)
    # Words of the same line only.
    left = F.regexp_extract_all(F.lower(F.substring_index("before", "\n", -1)), F.lit(CONTEXT_WORD), F.lit(0))
    right = F.regexp_extract_all(F.lower(F.substring_index("after", "\n", 1)), F.lit(CONTEXT_WORD), F.lit(0))
    spans = spans.withColumn("left", F.slice(left, F.greatest(F.size(left) - WORDS + 1, F.lit(1)), F.lit(WORDS)))
    spans = stored(spans.withColumn("right", F.slice(right, 1, WORDS)).drop("before", "after"), "personal_data")
    known = F.col("rank") < len(BASE)
    order = Window.partitionBy("row").orderBy("start", "rank")
    # Only a frame that grows is kept up row by row, so what comes after is looked up in reverse order.
    reverse = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("rank"))
    reached = F.max(F.when(known, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    ahead = F.min(F.when(known, F.col("start"))).over(reverse.rowsBetween(Window.unboundedPreceding, -1))
    free = known | ((F.coalesce(reached, F.lit(0)) <= F.col("start")) & (F.coalesce(ahead, F.col("end")) >= F.col("end")))
    spans = spans.withColumn("__free", free).where("__free").drop("__free")
    placed = spans.withColumn("pattern", F.explode(_patterns())).drop("left", "right")
    values = placed.groupBy("pattern", "value").agg(F.bool_or(known).alias("seed"))
    good = reliable_patterns(materialize(values, "pattern_values"))
    columns = ["id", "key", "row", "kind", "rank", "start", "end", "value"]
    found = placed.where(~known & ~F.col("value").rlike(FAILED)).join(bounded_broadcast(good), "pattern").groupBy(*columns).agg(
        F.min("pattern").alias("pattern"))
    return spans.where(known).select(*columns, F.lit(None).cast("string").alias("pattern")).unionByName(found)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Number, digest and place of the personal data in every document."""
    docs = read(spark, root, "documents")
    found = find_personal_data(docs)
    return summarise(docs, found, [k.name for k in BASE], "doc_id", "text").withColumnRenamed("id", "doc_id")
