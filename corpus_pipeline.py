"""From raw documents to a training mix: five stages, each a function of (spark, docs, sf_dir).

Every stage gets the documents that its predecessor kept, written as Parquet and read
again, so a lost executor costs at most one stage. All but the last return the columns
of the documents table. The last adds how often the mix takes each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekit.llm.common import read
from tablekit.llm.decontaminate import drop_contaminated
from tablekit.llm.exact_dedup import drop_exact_duplicates
from tablekit.llm.mixing import mix_sources
from tablekit.llm.simhash import drop_near_duplicates
from tablekit.llm.toxicity import drop_toxic, fit_tables
from tablekit.session import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a lexicon learned from the labelled ones rates as toxic."""
    return drop_toxic(docs, fit_tables(docs, read(spark, sf_dir, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document for each distinct text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs, words=4, max_bits=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark passage."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes the documents that bring each source to its target number of words."""
    return mix_sources(docs, (5, 2, 1), 1.5).where("copies > 0")


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("source mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the documents in the folder ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
