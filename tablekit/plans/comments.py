"""Comment text jobs: lengths, vocabularies, n-grams, TF-IDF, document-term
matrix, normalisation, script profile, id sequences, term associations, a
keyword rule report, a stratified split, topics, term clusters, the mood of
book chapters and the toxicity classifier.

Token lists are built JVM-side; counting always goes (document, term) first so
that every later aggregate works on counted pairs rather than raw tokens.
"""

from __future__ import annotations

import math
from functools import cache

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import IDF, CountVectorizer, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions import text as T
from tablekit.operators.metrics import classification_report, ranking_scores
from tablekit.operators.models import stratified_split
from tablekit.operators.term_groups import term_clusters
from tablekit.plans.posts import sentiment_scores
from tablekit.session import dataset_path, materialize, write_table
from tablekit.sources.tables import read_table, table_path

# Default stop words for the comment vocabulary (a caller may pass others).
STOPWORDS = ["the", "and", "to", "of", "is", "in", "it", "you", "not", "this", "that", "for", "on", "with",
             "are", "be", "so", "but", "very", "was", "just", "all", "what", "we", "they"]
# Default contraction expansions for normalisation.
CONTRACTIONS = {"can't": "cannot", "don't": "do not", "won't": "will not", "it's": "it is", "you're": "you are"}
# Keywords of the simple toxicity rule.
RULE_KEYWORDS = ["stupid", "idiot", "hate", "ugly"]


def _toxic():
    """Annotated label: toxic when at least half the annotators said so."""
    return F.col("target") >= 0.5


def _comments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "comments")


def comment_text_lengths(spark: SparkSession, root: str) -> DataFrame:
    c = _comments(spark, root)
    return c.select("id", F.char_length("comment_text").cast("int").alias("n_chars"),
                    T.word_count("comment_text").alias("n_words"))


COMMENT_TEXT_LENGTHS_SQL = r"""
SELECT id, length(comment_text)::INT AS n_chars,
  CASE WHEN comment_text IS NULL THEN NULL ELSE len(regexp_extract_all(comment_text, '[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{85}]+'))::INT END AS n_words
FROM comments
"""


def term_counts(docs: DataFrame, key: str, tokens, flag=None) -> DataFrame:
    """(term, n, docs[, flagged_n]) from per-(document, term) counts."""
    pairs = docs.select(key, *([flag.alias("__flag")] if flag is not None else []), F.explode(tokens).alias("term"))
    per_doc = pairs.groupBy(key, "term", *(["__flag"] if flag is not None else [])).agg(
        F.count(F.lit(1)).alias("c"))
    aggs = [F.sum("c").alias("n"), F.count(F.lit(1)).alias("docs")]
    if flag is not None:
        aggs.append(F.coalesce(F.sum(F.when(F.col("__flag"), F.col("c"))), F.lit(0)).alias("flagged_n"))
    return per_doc.groupBy("term").agg(*aggs)


def comment_term_counts(spark: SparkSession, root: str) -> DataFrame:
    c = _comments(spark, root)
    out = term_counts(c, "id", T.content_tokens("comment_text", STOPWORDS), _toxic())
    return out.select("term", F.col("n").cast("long"), F.col("docs").cast("long"),
                      F.col("flagged_n").cast("long").alias("toxic_n"))


def _duck_tokens(expr: str) -> str:
    return (f"list_filter(list_transform(regexp_extract_all(lower({expr}), '[\\p{{L}}\\p{{N}}'']+'), "
            f"lambda t: regexp_replace(t, '^''+|''+$', '', 'g')), lambda t: length(t) > 0)")


COMMENT_TERM_COUNTS_SQL = f"""
WITH t AS (SELECT id, target >= 0.5 AS tox, unnest({_duck_tokens('comment_text')}) AS term FROM comments),
f AS (SELECT * FROM t WHERE length(term) >= 3 AND NOT regexp_matches(term, '^\\p{{N}}+$')
      AND term NOT IN ({", ".join("'" + w + "'" for w in STOPWORDS)}))
SELECT term, count(*) AS n, count(DISTINCT id) AS docs, count(*) FILTER (WHERE tox) AS toxic_n FROM f GROUP BY term
"""


def comment_bigram_counts(spark: SparkSession, root: str) -> DataFrame:
    c = _comments(spark, root)
    out = term_counts(c, "id", T.bigrams(T.letter_tokens("comment_text")))
    return out.select(F.col("term").alias("bigram"), F.col("n").cast("long"), F.col("docs").cast("long"))


COMMENT_BIGRAM_COUNTS_SQL = f"""
WITH t AS (SELECT id, {_duck_tokens('comment_text')} AS toks FROM comments),
b AS (SELECT id, unnest(list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1])) AS bigram
      FROM t WHERE len(toks) >= 2)
SELECT bigram, count(*) AS n, count(DISTINCT id) AS docs FROM b GROUP BY bigram
"""


def tfidf(docs: DataFrame, key: str, tokens) -> DataFrame:
    """L2-normalised TF-IDF in long form, with idf = ln((1 + N) / (1 + df)) + 1 and N
    counting every document (empty ones too)."""
    n_docs = docs.count()
    per_doc = docs.select(key, F.explode(tokens).alias("term")).groupBy(key, "term").agg(
        F.count(F.lit(1)).alias("tf"))
    df_t = per_doc.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    x = per_doc.join(df_t, "term")
    raw = F.col("tf") * (F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0)
    x = x.withColumn("raw", raw)
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return x.select(key, "term", (F.col("raw") / norm).alias("weight"))


def comment_tfidf(spark: SparkSession, root: str) -> DataFrame:
    return tfidf(_comments(spark, root), "id", T.word_tokens("comment_text"))


COMMENT_TFIDF_SQL = """
WITH n AS (SELECT count(*) AS n FROM comments),
t AS (SELECT id, unnest(list_filter(regexp_extract_all(lower(comment_text), '[\\p{L}\\p{N}_]+'), lambda x: length(x) >= 2)) AS term
      FROM comments),
c AS (SELECT id, term, count(*) AS tf FROM t GROUP BY ALL),
d AS (SELECT term, count(*) AS df FROM c GROUP BY term),
r AS (SELECT id, term, tf * (ln((1.0 + n) / (1.0 + df)) + 1) AS raw FROM c JOIN d USING (term), n)
SELECT id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS weight FROM r
"""


def doc_term_matrix(docs: DataFrame, key: str, tokens, min_df: int = 5, max_df: float = 0.5,
                    max_terms: int = 5000) -> DataFrame:
    """(document, term, count) over a vocabulary pruned by document frequency and
    capped at the ``max_terms`` most frequent terms (ties by term)."""
    n_docs = docs.count()
    per_doc = docs.select(key, F.explode(tokens).alias("term")).groupBy(key, "term").agg(
        F.count(F.lit(1)).alias("count"))
    stats = per_doc.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("count").alias("total"))
    vocab = stats.filter((F.col("df") >= min_df) & (F.col("df") <= max_df * n_docs)) \
        .orderBy(F.col("total").desc(), F.col("term")).limit(max_terms).select("term")
    # The vocabulary holds at most max_terms rows, so broadcasting it is bounded.
    return per_doc.join(F.broadcast(vocab), "term").select(key, "term", F.col("count").cast("long"))


def comment_doc_term_matrix(spark: SparkSession, root: str) -> DataFrame:
    return doc_term_matrix(_comments(spark, root), "id", T.word_tokens("comment_text"))


COMMENT_DOC_TERM_MATRIX_SQL = """
WITH n AS (SELECT count(*) AS n FROM comments),
t AS (SELECT id, unnest(list_filter(regexp_extract_all(lower(comment_text), '[\\p{L}\\p{N}_]+'), lambda x: length(x) >= 2)) AS term
      FROM comments),
c AS (SELECT id, term, count(*) AS count FROM t GROUP BY ALL),
v AS (SELECT term FROM c, n GROUP BY term, n.n HAVING count(*) >= 5 AND count(*) <= 0.5 * n.n
      ORDER BY sum(count) DESC, term LIMIT 5000)
SELECT id, term, count FROM c JOIN v USING (term)
"""


def normalize_text(col, mapping: dict[str, str] = CONTRACTIONS):
    """Unify apostrophes, expand whole-token contractions, pad punctuation, collapse spaces."""
    unified = F.translate(F.col(col) if isinstance(col, str) else col, "’‘`´", "''''")
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    toks = F.split(unified, r"(?U)\s+")
    expanded = F.array_join(F.transform(toks, lambda t: F.coalesce(F.try_element_at(m, t), t)), " ")
    padded = F.regexp_replace(expanded, r"([.,!?;:\"()])", " $1 ")
    return F.trim(F.regexp_replace(padded, r"(?U)\s+", " "))


def comment_normalize_text(spark: SparkSession, root: str) -> DataFrame:
    return _comments(spark, root).select("id", normalize_text("comment_text").alias("text_norm"))


# The commonest Unicode scripts, which the script profile tries first.
SCRIPTS = ["Latin", "Cyrillic", "Greek", "Han", "Hiragana", "Katakana", "Hangul", "Arabic", "Hebrew",
           "Thai", "Devanagari", "Bengali", "Tamil", "Telugu", "Gujarati", "Gurmukhi", "Kannada",
           "Malayalam", "Sinhala", "Armenian", "Georgian", "Ethiopic", "Khmer", "Lao", "Myanmar",
           "Tibetan", "Mongolian", "Cherokee", "Syriac", "Thaana", "Bopomofo", "Yi"]


@cache
def unicode_scripts() -> tuple[str, ...]:
    """Every script that the running Java knows, the usual ones first."""
    known = SparkSession.getActiveSession()._jvm.java.lang.Character.UnicodeScript.values()
    names = {"_".join(part.capitalize() for part in script.name().split("_")) for script in known}
    return (*SCRIPTS, *sorted(names - set(SCRIPTS) - {"Unknown", "Inherited"}))


def word_script(word) -> F.Column:
    """'None' without letters, the script when all letters share one, else 'Mixed'."""
    letters = F.regexp_replace(word, r"[^\p{L}]", "")
    expr = F.when(F.length(letters) == 0, F.lit("None"))
    for s in unicode_scripts():
        expr = expr.when(letters.rlike(rf"^\p{{Is{s}}}+$"), F.lit(s))
    return expr.otherwise(F.lit("Mixed"))


def comment_script_profile(spark: SparkSession, root: str) -> DataFrame:
    c = _comments(spark, root)
    words = c.select("id", F.explode(T.runs("comment_text", T.NON_SPACE_RUN)).alias("word"))
    per = words.groupBy("word", "id").agg(F.count(F.lit(1)).alias("n"))
    scripts = per.select("word").distinct().withColumn("script", word_script(F.col("word")))
    x = per.join(scripts, "word")
    return x.groupBy("script").agg(F.sum("n").cast("long").alias("words"),
                                   F.count_distinct("word").alias("distinct_words"),
                                   F.count_distinct("id").alias("comments"))


def word_ids(tokens: DataFrame, max_words: int = 20000) -> DataFrame:
    """(tok, wid) of the ``max_words`` commonest tokens in column ``tok``: 1 for the commonest, ties by token."""
    counts = tokens.groupBy("tok").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("tok")).limit(max_words)
    # At most max_words rows: numbering them in one task and broadcasting is bounded.
    return top.select("tok", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("tok"))).alias("wid"))


def encode_sequences(docs: DataFrame, key: str, tokens, max_words: int = 20000, max_len: int = 100) -> DataFrame:
    """Fixed-length id sequences: ids by frequency rank from 1 (ties by token),
    unknown tokens dropped, last ``max_len`` ids kept, left-padded with 0."""
    toks = docs.select(key, F.posexplode(tokens).alias("pos", "tok"))
    vocab = word_ids(toks, max_words)
    ids = toks.join(F.broadcast(vocab), "tok").groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("pos", "wid"))).alias("s"))
    seq = F.transform(F.col("s"), lambda e: e["wid"].cast("int"))
    kept = F.slice(seq, F.greatest(F.size(seq) - max_len + 1, F.lit(1)), max_len)
    padded = F.concat(F.array_repeat(F.lit(0), F.greatest(F.lit(max_len) - F.size(kept), F.lit(0))), kept)
    out = docs.select(key).join(ids.select(key, padded.alias("seq")), key, "left")
    empty = F.array_repeat(F.lit(0), max_len)
    return out.select(key, F.coalesce(F.col("seq"), empty).cast("array<int>").alias("seq"))


def comment_encode_sequences(spark: SparkSession, root: str) -> DataFrame:
    return encode_sequences(_comments(spark, root), "id", T.sequence_tokens("comment_text"))


def term_associations(docs: DataFrame, key: str, tokens, term: str, min_corr: float = 0.1) -> DataFrame:
    """Terms whose per-document counts correlate (Pearson over all documents, zeros
    included) with the counts of ``term``; computed from sparse sums."""
    n = float(docs.count())
    per_doc = docs.select(key, F.explode(tokens).alias("term")).groupBy(key, "term").agg(
        F.count(F.lit(1)).cast("double").alias("c"))
    s = per_doc.filter(F.col("term") == term).select(key, F.col("c").alias("cs"))
    s_stats = s.agg(F.sum("cs").alias("a"), F.sum(F.col("cs") * F.col("cs")).alias("b")).first()
    sum_s, sum_s2 = float(s_stats["a"] or 0.0), float(s_stats["b"] or 0.0)
    x = per_doc.filter(F.col("term") != term).join(s, key, "left")
    g = x.groupBy("term").agg(F.sum("c").alias("st"), F.sum(F.col("c") * F.col("c")).alias("st2"),
                              F.coalesce(F.sum(F.col("c") * F.col("cs")), F.lit(0.0)).alias("cross"))
    num = n * F.col("cross") - F.col("st") * sum_s
    den = F.sqrt((n * F.col("st2") - F.col("st") * F.col("st")) * (n * sum_s2 - sum_s * sum_s))
    corr = F.when(den > 0, num / den)
    return g.select("term", corr.alias("corr")).filter(F.col("corr") >= min_corr)


def comment_term_associations(spark: SparkSession, root: str, term: str = "stupid",
                              min_corr: float = 0.1) -> DataFrame:
    return term_associations(_comments(spark, root), "id", T.content_tokens("comment_text", STOPWORDS),
                             term, min_corr)


COMMENT_TERM_ASSOCIATIONS_SQL = f"""
WITH n AS (SELECT count(*)::DOUBLE AS n FROM comments),
t AS (SELECT id, unnest({_duck_tokens('comment_text')}) AS term FROM comments),
f AS (SELECT id, term, count(*)::DOUBLE AS c FROM t WHERE length(term) >= 3 AND NOT regexp_matches(term, '^\\p{{N}}+$')
      AND term NOT IN ({", ".join("'" + w + "'" for w in STOPWORDS)}) GROUP BY ALL),
s AS (SELECT id, c AS cs FROM f WHERE term = 'stupid'),
ss AS (SELECT coalesce(sum(cs), 0) AS a, coalesce(sum(cs * cs), 0) AS b FROM s),
g AS (SELECT term, sum(c) AS st, sum(c * c) AS st2, coalesce(sum(c * cs), 0) AS cr
      FROM f LEFT JOIN s USING (id) WHERE term <> 'stupid' GROUP BY term),
r AS (SELECT term, CASE WHEN (n * st2 - st * st) * (n * b - a * a) > 0 THEN (n * cr - st * a)
        / sqrt((n * st2 - st * st) * (n * b - a * a)) END AS corr FROM g, n, ss)
SELECT term, corr FROM r WHERE corr >= 0.1
"""


def comment_rule_classification_report(spark: SparkSession, root: str) -> DataFrame:
    c = _comments(spark, root)
    kw = F.array(*[F.lit(w) for w in RULE_KEYWORDS])
    x = c.select(_toxic().cast("int").alias("actual"),
                 F.arrays_overlap(T.letter_tokens("comment_text"), kw).cast("int").alias("predicted"))
    x = x.fillna(0, ["predicted"])
    return classification_report(x, "actual", "predicted", ["0", "1"])


def comment_stratified_split(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    c = _comments(spark, root).select("id", _toxic().cast("int").alias("toxic"))
    return stratified_split(c, "id", "toxic", {"train": 0.8, "valid": 0.1, "test": 0.1}, seed)


# No fixed count drops a word; the document frequency alone decides.
WHOLE_VOCABULARY = (1 << 31) - 1


def comment_topics_lda(spark: SparkSession, root: str, k: int = 10, seed: int = 11) -> DataFrame:
    """Online LDA over the comment vocabulary; each comment's dominant topic and weight."""
    c = _comments(spark, root).select("id", T.content_tokens("comment_text", STOPWORDS).alias("tokens"))
    cv = CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=WHOLE_VOCABULARY, minDF=2).fit(c)
    # Every LDA iteration samples the corpus, so the counted documents are kept
    # (spilling to disk) instead of re-tokenised per iteration.
    x = cv.transform(c).select("id", "features").persist(StorageLevel.MEMORY_AND_DISK)
    model = LDA(k=k, maxIter=20, optimizer="online", seed=seed).fit(x)
    dist = vector_to_array(F.col("topicDistribution"))
    y = model.transform(x).select("id", dist.alias("d"))
    best = F.array_max(F.col("d"))
    return y.select("id", F.array_position(F.col("d"), best).cast("int").alias("topic"), best.alias("weight")) \
        .withColumn("topic", F.col("topic") - 1)


def toxicity_classifier(spark: SparkSession, root: str, days: int = 60, share: float = 0.005) -> DataFrame:
    """Logistic regression on TF-IDF: trained on comments older than the last ``days``
    days, scoring the newer ones; writes the per-class report.

    A word's frequency is relative to the comment's length, so long comments don't score
    higher for it. Words in fewer than ``share`` of the comments tell chance from chance
    only and are left out.
    """
    c = _comments(spark, root).select("id", "created_date", _toxic().cast("double").alias("label"),
                                      T.word_tokens("comment_text").alias("tokens"))
    cutoff = F.lit(c.select(F.max("created_date")).first()[0]) - F.expr(f"INTERVAL {days} DAYS")
    train = c.filter(F.col("created_date") <= cutoff)
    scored = c.filter(F.col("created_date") > cutoff)
    # Hashed word counts need no vocabulary on the driver.
    model = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="counts", numFeatures=1 << 18), Normalizer(p=1.0, inputCol="counts", outputCol="shares"),
        IDF(inputCol="shares", outputCol="features", minDocFreq=max(2, math.ceil(share * train.count()))),
        LogisticRegression(labelCol="label", regParam=0.01)]).fit(train)
    pred = model.transform(scored).select(
        "id", "label", vector_to_array(F.col("probability"))[1].alias("probability"))
    pred = pred.withColumn("predicted", (F.col("probability") >= 0.5).cast("int"))
    run = dataset_path(spark, root, "runs", "toxicity")
    pred = write_table(pred, f"{run}/scored")
    classification_report(pred.withColumn("label", F.col("label").cast("int")), "label", "predicted").write.mode("overwrite").parquet(f"{run}/report")
    ranking_scores(pred, "label", "probability").write.mode("overwrite").parquet(f"{run}/ranking")
    return pred.select("id", "probability", "predicted")


def comment_topic_terms(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Size and commonest terms of each topic that leads in at least one comment."""
    topics = materialize(comment_topics_lda(spark, root).filter(F.col("topic").isNotNull()).select("id", "topic"), "topics")
    sizes = topics.groupBy("topic").agg(F.count(F.lit(1)).alias("comments"))
    total = topics.count()
    words = _comments(spark, root).select("id", F.explode(T.content_tokens("comment_text", STOPWORDS)).alias("term"))
    counts = words.join(topics, "id").groupBy("topic", "term").agg(F.count(F.lit(1)).alias("n"))
    first = Window.partitionBy("topic").orderBy(F.desc("n"), "term")
    best = counts.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= top).groupBy("topic").agg(
        F.sort_array(F.collect_list(F.struct("place", "term", "n"))).alias("best"))
    return sizes.join(best, "topic", "left").select(
        "topic", "comments", (F.col("comments") / total).alias("share"),
        F.coalesce("best.term", F.array().cast("array<string>")).alias("top_terms"),
        F.coalesce("best.n", F.array().cast("array<bigint>")).alias("top_counts"))


def _word_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each word once, with its vector."""
    return spark.read.parquet(table_path(root, "word_vectors")).groupBy("word").agg(F.min("vector").alias("vector"))


def comment_embedding_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The vector of every word id of the encoded comments, zeros for padding and words without one."""
    vectors = _word_vectors(spark, root)
    length = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    tokens = _comments(spark, root).select(F.explode(T.sequence_tokens("comment_text")).alias("tok"))
    padding = spark.range(1).select(F.lit(None).cast("string").alias("tok"), F.lit(0).alias("wid"))
    found = word_ids(tokens).unionByName(padding).join(vectors, F.col("tok") == F.col("word"), "left")
    zeros = F.array_repeat(F.lit(0.0).cast("float"), length)
    return found.select(F.col("wid").alias("word_id"), F.col("tok").alias("token"),
                        F.col("word").isNotNull().alias("known"), F.coalesce("vector", zeros).alias("vector"))


def vocabulary_coverage(texts: dict[str, F.Column], docs: DataFrame, words: DataFrame, unknown: str) -> DataFrame:
    """How many word types and tokens of each text form are among ``words``.

    The first form of ``texts`` is the raw one and needs an exact match. In the others
    the lower-case form of a known raw token is known too. The unknown words of each
    form are written to ``unknown`` with their counts, the commonest first.
    """
    raw = next(iter(texts))
    forms = F.explode(F.array(*[F.struct(F.lit(stage).alias("stage"), T.runs(text, T.NON_SPACE_RUN).alias("tokens"))
                                for stage, text in texts.items()]))
    counts = materialize(docs.select(forms.alias("form")).select("form.stage", F.explode("form.tokens").alias("token"))
                         .groupBy("stage", "token").agg(F.count(F.lit(1)).alias("n")), "tokens")
    exact = words.select(F.col("word").alias("token")).distinct()
    lowered = counts.where(F.col("stage") == raw).join(exact, "token", "semi").select(F.lower("token").alias("token"))
    known = exact.withColumn("is_raw", F.explode(F.array(F.lit(True), F.lit(False)))).unionByName(
        lowered.withColumn("is_raw", F.lit(False))).distinct().withColumn("known", F.lit(True))
    marked = materialize(counts.withColumn("is_raw", F.col("stage") == raw).join(known, ["is_raw", "token"], "left"),
                         "coverage")
    marked.where("known IS NULL").select("stage", "token", "n").orderBy("stage", F.desc("n"), "token").write.mode(
        "overwrite").parquet(unknown)
    found = marked.groupBy("stage").agg(
        F.count(F.lit(1)).alias("types"), F.count("known").alias("known_types"), F.sum("n").alias("tokens"),
        F.sum(F.when(F.col("known"), F.col("n"))).alias("known_tokens"))
    stages = docs.sparkSession.range(1).select(F.explode(F.array(*[F.lit(s) for s in texts])).alias("stage"))
    return stages.join(found, "stage", "left").fillna(0).select(
        "*", F.try_divide("known_types", "types").alias("type_share"),
        F.try_divide("known_tokens", "tokens").alias("token_share"))


def comment_vocab_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of the comments' words that have a vector: as written, lower-cased, and normalised."""
    text = F.col("comment_text")
    forms = {"raw": text, "lower": F.lower(text), "spaced": F.lower(normalize_text("comment_text"))}
    return vocabulary_coverage(forms, _comments(spark, root), _word_vectors(spark, root),
                               dataset_path(spark, root, "tables", "words_without_vector"))


def comment_term_clusters(spark: SparkSession, root: str, share: float = 0.01, groups: int = 5) -> DataFrame:
    """The terms found in more than ``share`` of the comments, in ``groups`` clusters by the comments they occur in."""
    docs = materialize(_comments(spark, root).select("id", T.content_tokens("comment_text", STOPWORDS).alias("tokens")), "tokens")
    frequent = term_counts(docs, "id", F.col("tokens")).where(F.col("docs") > share * docs.count())
    return term_clusters(docs, "tokens", frequent, groups)


def chapter_moods(lines: DataFrame, heading: str = r"^#(\d{4}-\d{2}-\d{2})$") -> DataFrame:
    """(book, chapter, first_line, lines, score, running_score) for each heading in books read line by line.

    ``lines`` has file, line and text. A line that matches ``heading`` begins a chapter, whose
    date is the first group. ``score`` adds up the sentiment of the lines below it, and
    ``running_score`` that of the book so far. A book's headings are held together in one row.
    """
    date = F.regexp_extract("text", heading, 1)
    marked = lines.select(F.regexp_replace("file", r"\.[^.]*$", "").alias("book"), "line", "text", F.when(date != "", date).alias("date"))
    starts = materialize(marked.where("date IS NOT NULL").select("book", "line", F.to_date("date").alias("chapter")), "headings")
    known = starts.groupBy("book").agg(F.collect_list("line").alias("starts"))
    mine = F.array_max(F.filter("starts", lambda s: s <= F.col("line")))
    told = sentiment_scores(marked.where("date IS NULL"), "text").join(known, "book").groupBy(
        "book", mine.alias("line")).agg(F.count(F.lit(1)).alias("lines"), F.sum("score").alias("score"))
    upto = Window.partitionBy("book").orderBy("line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.join(told, ["book", "line"], "left").fillna(0, ["lines", "score"]).select(
        "book", "chapter", F.col("line").cast("long").alias("first_line"), "lines", "score", F.sum("score").over(upto).alias("running_score"))
