"""Each stage of the corpus pipeline drops the rows planted for it and keeps clean ones."""

import random

import corpus_pipeline
from tablekit.llm.common import read


def test_planted_rows_are_caught_by_their_stage(spark, sf):
    """Planted texts are made up of random letters, one of them copied, edited, or joined to a benchmark item."""
    rnd = random.Random(2)

    def text(words):
        return " ".join("".join(rnd.choices("abdegiklmnoprstu", k=rnd.randint(4, 9))) for _ in range(words))

    item = read(spark, sf, "benchmark").where("length(text) > 100").orderBy("item_id").first().text
    clean = {i: text(300) for i in range(8)}
    copied, edited = clean[0], clean[1].rsplit(" ", 1)[0] + " changed"
    rows = [*clean.items(), (20, copied), (21, edited), (22, f"{text(40)} {item} {text(40)}")]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert left["toxicity"] == {i for i, _ in rows}
    assert left["exact duplicates"] == {i for i, _ in rows} - {0}
    assert left["near duplicates"] == left["exact duplicates"] - {21}
    assert left["benchmark passages"] == left["near duplicates"] - {22}
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, sf)
    assert {r.doc_id for r in mixed.collect()} <= left["benchmark passages"] and mixed.where("copies < 1").isEmpty()
