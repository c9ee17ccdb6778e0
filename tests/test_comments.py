import pytest
from pyspark.sql import functions as F

from tablekit.plans import comments as C
from tests.oracle import assert_matches_sql, duckdb_frame

CASES = [
    (C.comment_text_lengths, C.COMMENT_TEXT_LENGTHS_SQL),
    (C.comment_term_counts, C.COMMENT_TERM_COUNTS_SQL),
    (C.comment_bigram_counts, C.COMMENT_BIGRAM_COUNTS_SQL),
    (C.comment_tfidf, C.COMMENT_TFIDF_SQL),
    (C.comment_doc_term_matrix, C.COMMENT_DOC_TERM_MATRIX_SQL),
    (C.comment_term_associations, C.COMMENT_TERM_ASSOCIATIONS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(fn(spark, root), root, sql)


def test_normalize_text(spark):
    # Made-up comments for the test.
    df = spark.createDataFrame([(1, "I can’t  go (now)!"), (2, None), (3, ""), (4, "It's fine,ok")],
                               "id bigint, comment_text string")
    got = dict(df.select("id", C.normalize_text("comment_text").alias("t")).collect())
    assert got[1] == "I cannot go ( now ) !"
    assert got[2] is None and got[3] == ""
    assert got[4] == "It's fine , ok"


def test_script_profile(spark):
    # Made-up words for the test.
    df = spark.createDataFrame([("hello мир 123 ｈｅｌｌｏ 漢字 héllo abcдеф 😀",)], "w string")
    words = df.select(F.explode(F.split("w", " ")).alias("w"))
    got = dict(words.select("w", C.word_script(F.col("w"))).collect())
    assert got == {"hello": "Latin", "мир": "Cyrillic", "123": "None", "ｈｅｌｌｏ": "Latin", "漢字": "Han",
                   "héllo": "Latin", "abcдеф": "Mixed", "😀": "None"}


def test_encode_sequences(spark, sf):
    got = C.comment_encode_sequences(spark, sf)
    rows = got.collect()
    assert all(len(r.seq) == 100 for r in rows)
    assert got.count() == C.read_table(spark, sf, "comments").count()


def test_stratified_split_sizes(spark, sf):
    got = C.comment_stratified_split(spark, sf).toPandas()
    for label, g in got.groupby("toxic"):
        n = len(g)
        for part, frac in {"train": 0.8, "valid": 0.1, "test": 0.1}.items():
            assert abs((g.split == part).sum() - frac * n) <= 1
    again = C.comment_stratified_split(spark, sf).toPandas()
    assert got.sort_values("id").split.tolist() == again.sort_values("id").split.tolist()


def test_rule_report(spark, sf):
    got = C.comment_rule_classification_report(spark, sf).toPandas().set_index("label")
    assert set(got.index) == {"0", "1", "macro", "weighted", "accuracy"}
    n = C.read_table(spark, sf, "comments").count()
    assert got.loc["accuracy", "support"] == n
