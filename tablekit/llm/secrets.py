"""Secrets in texts, with weak parts of a credential reported only where the other parts stand by.

Assigned passwords, access keys and long hex strings count on their own. A client name, a
bare key-like string or an endpoint alone is no finding. It becomes one when the parts
that complete it lie within reach in the same document. The parts are joined by interval:
in order of position, every part knows the nearest identifier and secret on either side,
so a document with thousands of parts costs no more than sorting them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.common import read
from tablekit.llm.spans import Kind, find_spans, stored, summarise

ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
BASE = [
    Kind("assign", ASSIGN, lambda: F.char_length(F.regexp_extract("value", ASSIGN, 1)) >= 6),
    Kind("access", r"AKIA[A-Z0-9]++", lambda: F.char_length("value") >= 20),
    Kind("hex", r"[0-9a-f]++", lambda: F.char_length("value") >= 24),
]
WEAK = [
    Kind("client", r"""(?i)(?:client_?id|account_?id|user_?name)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9@_.-]{3,}+"""),
    Kind("key", r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])",
         lambda: F.col("value").rlike("[A-Z]") & F.col("value").rlike("[a-z]") & F.col("value").rlike("[0-9]")),
    Kind("endpoint", r"""(?i)(?:(?:endpoint|host)["']?\x20*+[:=]\x20*+["']?|https?://)[A-Za-z0-9.-]++(?::[0-9]++)?"""),
]
WORTH = (r"(?i)password|passwd|secret|token|api_?key|client_?id|account_?id|user_?name"
         r"|(?-i:AKIA|[0-9a-f]{24}|(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40})")
IDENTIFIERS, SECRETS = ("access", "client"), ("assign", "hex", "key")
# Characters between two parts of one credential.
REACH = 300


def linked_parts(parts: DataFrame, reach: int = REACH) -> DataFrame:
    """Strong parts, and weak ones whose complement lies within ``reach`` characters.

    A weak identifier needs a secret, a weak secret needs an identifier, and an endpoint
    needs both. ``credential`` is the offset at which a run of parts within reach begins.
    """
    order = Window.partitionBy("row").orderBy("start", "rank", "end")
    # What comes after is looked up in reverse order, since only a frame that grows is kept up row by row.
    reverse = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("rank"), F.desc("end"))
    before, after = (w.rowsBetween(Window.unboundedPreceding, -1) for w in (order, reverse))

    def near(kinds: tuple[str, ...]):
        mine = F.col("kind").isin(*kinds)
        left = F.col("start") - F.max(F.when(mine, F.col("end"))).over(before) <= reach
        right = F.min(F.when(mine, F.col("start"))).over(after) - F.col("end") <= reach
        return F.coalesce(left, F.lit(False)) | F.coalesce(right, F.lit(False))

    marked = parts.withColumns({"__identifier": near(IDENTIFIERS), "__secret": near(SECRETS)})
    complete = (F.when(F.col("kind") == "client", F.col("__secret")).when(F.col("kind") == "key", F.col("__identifier"))
                .when(F.col("kind") == "endpoint", F.col("__identifier") & F.col("__secret")).otherwise(True))
    kept = marked.where(complete).drop("__identifier", "__secret")
    fresh = F.coalesce(F.col("start") - F.max("end").over(before) > reach, F.lit(True))
    runs = kept.withColumn("__first", F.when(fresh, F.col("start")))
    return runs.withColumn("credential", F.last("__first", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("__first")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, key, row, kind, rank, start, end, value, before, credential) for every secret in the texts.

    Null texts are empty. Rows equal in id and text are reported each.
    """
    return linked_parts(find_spans(docs, BASE + WEAK, F.col("text").rlike(WORTH), id_col, text_col))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Number, digest and place of the secrets in every document."""
    docs = read(spark, root, "documents")
    found = stored(find_secrets(docs).drop("value", "before"), "secrets")
    return summarise(docs, found, [k.name for k in BASE], "doc_id", "text").withColumnRenamed("id", "doc_id")
