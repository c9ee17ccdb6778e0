import random

import pytest
from pyspark.sql import functions as F

from tablekit.llm import decontaminate, html_text, mixing
from tablekit.llm.common import read


@pytest.mark.parametrize("html, text", [
    ("", ""), ("just text", "just text"),
    ("<body><nav><a href=x>Home</a></nav><article><h1>T &amp; U</h1><p>One<br>two  <b>three</b>.<p>Four</article>"
     "<div class='comments'><p>Nice!</p></div><footer>&copy; us</footer>", "T & U\n\nOne two three.\n\nFour"),
    ("<div id=page><div class=menu-top>Menu</div><div><p>First long paragraph of the text.</p><p>Second long one here."
     "</p></div><aside>More</aside><form>Mail</form><script>if (a < b) { x('<p>') }</script></div>",
     "First long paragraph of the text.\n\nSecond long one here."),
])
def test_main_text(html, text):
    assert html_text.extract(html) == text


ARTICLE = "<h1>Title</h1><p>First long paragraph of the text.</p><p>Second long one, right here.</p>"
PLAIN = "Title\n\nFirst long paragraph of the text.\n\nSecond long one, right here."
MENU = "<nav><a href=x>Home</a></nav>"
COMMENTS = "<div id=comments>" + "<article class=comment><p>Some reader wrote this long reply.</p></article>" * 4 + "</div>"


@pytest.mark.parametrize("html, text", [
    (f"<div class='layout right-sidebar'>{MENU}<article>{ARTICLE}</article><div class=sidebar>More</div></div>", PLAIN),
    (f"<div class=has-sidebar>{MENU}<div>{ARTICLE}</div><div class=sidebar>More</div></div><footer>Us</footer>", PLAIN),
    (f"<form id=page><div class=no-comments>{MENU}<div>{ARTICLE}</div></div></form>", PLAIN),
    (f"<article>{ARTICLE}</article>{COMMENTS}", PLAIN),
    (f"<div>{ARTICLE}</div>{COMMENTS}", PLAIN),
    (f"<main>{ARTICLE}<aside><article><p>Another story</p></article></aside></main>", PLAIN),
    ("<div><p>Short.</p></div><footer>A long line about who owns this site.</footer>", "Short."),
    ("<article><h2 id=related-work>Others</h2><h2 id=share-price>Price</h2><div class=social-history><p>Long ago.</p></div>"
     "<div class=share-buttons>Post it</div><div class='related'>More</div></article>", "Others\n\nPrice\n\nLong ago."),
    (MENU, ""),
])
def test_wrappers_with_furniture_names_are_kept(html, text):
    assert html_text.extract(html) == text


def fewest_edits(item, text):
    row = [0] * (len(text) + 1)
    for x in item:
        last, row[0] = row[0], row[0] + 1
        for j, y in enumerate(text, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_passages_equal_full_alignment():
    """Items and documents are random letters, with an item edited into each document."""
    rnd = random.Random(3)
    word = lambda n: "".join(rnd.choice("abcdefgh ") for _ in range(n))
    for _ in range(120):
        items = [(i, decontaminate.normalise(word(rnd.randint(20, 120))).decode()) for i in range(3)]
        index = decontaminate.build_index(items, 0.1)
        planted = list(rnd.choice(items)[1])
        for _ in range(rnd.randint(0, len(planted) // 8)):
            planted[rnd.randrange(len(planted))] = rnd.choice(["", "a", "bc"])
        doc = decontaminate.normalise(f"{word(rnd.randint(0, 200))} {''.join(planted)}{word(50)}")
        expected = {i: fewest_edits(t.encode(), doc) for i, t in items}
        expected = {i: e for i, e in expected.items() if e <= index.budgets[i]}
        assert {f["item_id"]: f["edits"] for f in decontaminate.find_items(doc.decode(), index)} == expected


def test_passages_in_odd_rows(spark, odd_docs):
    items = spark.createDataFrame([(7, "no id  HERE"), (8, None), (9, "")], "item_id long, text string")
    assert [(r.id, r.item_id) for r in decontaminate.benchmark_matches(odd_docs, items).collect()] == [(None, 7)]
    assert decontaminate.drop_contaminated(odd_docs, items).count() == odd_docs.count() - 1
    assert decontaminate.benchmark_matches(odd_docs, items.limit(0)).count() == 0


def test_mix_meets_its_targets(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    mix = mixing.document_mix(spark, root)
    got = mix.join(read(spark, root, "documents").select("doc_id", "source"), "doc_id").toPandas()
    assert (got.taken <= 2 * got["size"]).all() and (got.taken == got.copies * got["size"]).all()
    size = got.groupby("source", dropna=False)["size"].sum()
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(size.index))}
    full: set = set()
    while True:
        left = 1.5 * size.sum() - 2 * size[list(full)].sum()
        unit = left / sum(w for s, w in weight.items() if s not in full)
        target = {s: 2 * size[s] if s in full else unit * w for s, w in weight.items()}
        if not (over := {s for s in target if target[s] > 2 * size[s] + 1e-6}):
            break
        full |= over
    for source, rows in got.groupby("source", dropna=False):
        assert rows.target.iloc[0] == pytest.approx(target[source])
        assert abs(rows.taken.sum() - target[source]) <= rows["size"].max() / 2 + 1
    again = mixing.document_mix(spark, root).toPandas().set_index("doc_id").taken
    assert (got.set_index("doc_id").taken == again).all()


def test_mix_of_odd_rows(odd_docs):
    mix = mixing.mix_sources(odd_docs, (5, 2, 1), 1.5)
    assert mix.count() == odd_docs.count() and mix.where("taken > 2 * size").count() == 0
    assert mixing.mix_sources(odd_docs.limit(0), (5, 2, 1), 1.5).count() == 0


def test_mix_keeps_other_columns(odd_docs):
    extra = {c: F.lit(c) for c in ("draw", "cut", "certain", "chance", "level")}
    mix = mixing.mix_sources(odd_docs.withColumns(extra), (5, 2, 1), 1.5)
    assert [tuple(r) for r in mix.select(*extra).distinct().collect()] == [tuple(extra)]
