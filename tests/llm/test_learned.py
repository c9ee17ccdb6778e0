import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.llm import language, quality, toxicity
from tablekit.llm.common import read


def accuracy(scored, labels, column):
    rows = scored.join(labels, "doc_id").where(F.col("held_out") & F.col(column).isNotNull())
    return rows.agg(F.avg((F.col("predicted") == F.col(column)).cast("int"))).first()[0]


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = read(spark, root, "labels")
    assert accuracy(quality.document_quality(spark, root), labels, "quality") > 0.97
    assert accuracy(toxicity.document_toxicity(spark, root), labels, "toxic") > 0.97
    found = language.document_language(spark, root).join(read(spark, root, "documents").select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_automaton_equals_edit_distance():
    terms = (toxicity.Term("planet", False), toxicity.Term("plant", False), toxicity.Term("gard", True))
    automaton = toxicity.LexiconAutomaton(terms)
    words = ["planet", "planett", "plaet", "pleanet", "planit", "blanet", "plant", "plent", "garden", "gard", "gar", "p"]
    for word in words:
        reach = [(edits(word, t.text), n) for n, t in enumerate(terms) if not t.stem and word[0] == t.text[0]
                 and edits(word, t.text) <= t.edits]
        reach += [(0, n) for n, t in enumerate(terms) if t.stem and word.startswith(t.text)]
        assert automaton.match(word) == (min(reach)[::-1] if reach else None), word


def test_misspelled_short_terms_are_found(spark):
    """The chat lines are made up, with mild insults and deliberate misspellings."""
    before = [a + b + "n" for a in "bdfgklpr" for b in ("ai", "ee", "ia", "io", "oa", "oo", "ui", "ua")]
    texts = [(f"{word} {term}", 1) for word in before for term in ("clown", "stupid", "stupidity", "stupidly")]
    texts += [(f"{word} crown and {word} rooms", 0) for word in before for _ in range(4)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), F.lit(True))
    automaton = toxicity.LexiconAutomaton(model.terms)
    score = lambda text: model.score(toxicity.find_terms(text, automaton, model.ordinary))
    for text in ("you clown", "you cllown", "you cl0wn", "you stup1d", "you stuupid", "room12clown"):
        assert score(text) > 0.5, text
    for text in ("a crown", "room 12", "room12b"):
        assert score(text) <= 0.5, text


def test_quoted_terms_weigh_less():
    model = toxicity.Model((toxicity.Term("planet", False),), -2.0, {
        (0, e, q): 5.0 * (0.3 if q else 1) for e in (0, 1) for q in (False, True)})
    find = lambda text: toxicity.find_terms(text, toxicity.LexiconAutomaton(model.terms))
    assert model.score(find("you planet")) > 0.5 > model.score(find('he wrote "you planet" to them'))


def test_flat_forest_equals_the_model(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 3))
    rows = [(float(a + b * c > 0), [float(a), float(b), float(c)]) for a, b, c in x]
    frame = spark.createDataFrame(rows, "label double, s array<double>").select(
        "label", quality.array_to_vector("s").alias("features"))
    model = quality.GBTClassifier(maxIter=5, maxDepth=quality.DEPTH, seed=1).fit(frame)
    expected = [r.probability[1] for r in model.transform(frame).collect()]
    assert quality.flatten(model).score(x) == pytest.approx(expected)


def test_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    model = toxicity.fit(odd_docs, labels, F.lit(True))
    assert toxicity.drop_toxic(odd_docs, model).count() == odd_docs.count()
    for none in (labels, labels.limit(0)):
        forest = quality.fit(odd_docs, none, F.lit(True))
        assert odd_docs.select(quality.quality_score("text", forest).alias("s")).where("s between 0 and 1").count() == 9
    known = {"en": b"the word and here", "fr": "déjà vu et le mot".encode()}
    found = [r.f.lang for r in odd_docs.select(language.language("text", known).alias("f")).collect()]
    assert found.count("und") == 4 and found[-1] == "fr"
    assert odd_docs.limit(1).select(language.language("text", {}).alias("f")).first().f.lang == "und"


def test_numbers_beyond_ascii_are_no_letters():
    by_lang = language.compressors((("en", b"the quick brown fox"), ("xx", b"zzzz")))
    assert language.identify("½ ² ③ ٤", by_lang)["lang"] == "und"
    assert language.identify("½ ² ж", by_lang)["lang"] != "und"


def test_apostrophes_are_no_quotation_marks():
    """The sentence is made up."""
    text = "They wrote “I don’t like that idiot’s tone” and left"
    assert toxicity.is_quoted(text, text.index("idiot"), text.index("idiot") + 5)
    text = "I don’t like that idiot’s tone"
    assert not toxicity.is_quoted(text, text.index("idiot"), text.index("idiot") + 5)
