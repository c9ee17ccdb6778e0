"""Language identification by compression.

Each language has a zstandard dictionary of raw text in that language. A text is cut
into blocks, every block is compressed with every dictionary, and the language with the
smallest total wins. Blocks keep a long text from serving as its own dictionary.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.common import read, text_of

UNKNOWN = "und"
BLOCK = 2048
LEVEL = 5
# Sampled passages per language and their length: together one dictionary.
PASSAGES, PASSAGE_CHARS = 160, 600
# A result is unreliable if the runner-up needs less than this share more bytes.
MARGIN = 0.01
RESULT = "struct<lang: string, score: double, reliable: boolean, sizes: map<string, int>>"


def learn_dictionaries(docs: DataFrame, usable: Column, text_col: str = "text",
                       lang_col: str = "lang") -> dict[str, bytes]:
    """Dictionary text per language, from about ``PASSAGES`` documents of each whose ids are ``usable``."""
    rows = docs.where(usable & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    counts = rows.groupBy("lang").count().withColumnRenamed("lang", "__lang")
    draw = F.pmod(F.xxhash64(F.lit(5), "text"), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.join(F.broadcast(counts), F.col("lang") == F.col("__lang")).where(draw * F.col("count") < PASSAGES)
    # A passage begins anywhere in its text, since openings are often alike.
    begin = 1 + F.pmod(F.xxhash64("text"), F.greatest(F.char_length("text") - PASSAGE_CHARS, F.lit(0)) + 1).cast("int")
    passages = drawn.select("lang", F.lower(F.substring("text", begin, F.lit(PASSAGE_CHARS))).alias("text")).distinct()
    joined = passages.groupBy("lang").agg(F.concat_ws("\n", F.sort_array(F.collect_list("text"))).alias("text"))
    return {r.lang: r.text.encode() for r in joined.collect()}


@lru_cache(maxsize=2)
def compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> dict[str, zstandard.ZstdCompressor]:
    """One compressor per language, kept for the life of a worker process."""
    made = {}
    for lang, raw in dictionaries:
        content = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=LEVEL)
        made[lang] = zstandard.ZstdCompressor(dict_data=content, write_content_size=False)
    return made


def identify(text: str, by_lang: dict[str, zstandard.ZstdCompressor]) -> dict:
    """Best language of one text, its score, and whether it is clearly ahead.

    Texts without a letter are ``und`` with score 0. Equal sizes go to the language
    that comes first by name.
    """
    if not by_lang or not any(map(str.isalpha, text)):
        return {"lang": UNKNOWN, "score": 0.0, "reliable": False, "sizes": {}}
    raw = text.lower().encode()
    blocks = [raw[i:i + BLOCK] for i in range(0, len(raw), BLOCK)]
    sizes = {lang: sum(len(c.compress(b)) for b in blocks) for lang, c in by_lang.items()}
    first, *rest = sorted(sizes, key=lambda lang: (sizes[lang], lang))
    margin = (sizes[rest[0]] - sizes[first]) / sizes[first] if rest else 1.0
    score = 1 / sum(2.0 ** -min(1000.0, 100 * (size - sizes[first]) / sizes[first]) for size in sizes.values())
    return {"lang": first, "score": score, "reliable": margin >= MARGIN, "sizes": sizes}


def language(text_col: str, dictionaries: dict[str, bytes]) -> Column:
    """Column with lang, score, reliable and the compressed sizes of the whole text; null texts are empty."""
    items = tuple(sorted(dictionaries.items()))
    found = F.pandas_udf(lambda texts: pd.DataFrame(
        [identify(t, compressors(items)) for t in texts], columns=["lang", "score", "reliable", "sizes"]), RESULT)
    return found(text_of(text_col))


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, with dictionaries from three quarters of them."""
    docs, held_out = read(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    learned = learn_dictionaries(docs, F.coalesce(~held_out, F.lit(False)))
    return docs.select("doc_id", held_out.alias("held_out"), language("text", learned).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.reliable")
