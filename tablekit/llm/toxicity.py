"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds words and word beginnings that occur in many different contexts of
toxic documents and hardly anywhere else. It is kept as a trie. Intersected with a
Levenshtein automaton, the trie gives an automaton that reads a word letter by letter
and knows every term still within its number of edits. The first letter must be right.
States are made when a word first needs them, so most words end after a few steps.
Digits inside a word are read as the letters they stand for. Words that clean texts use
are never taken for misspellings.

Each match is weighed by the evidence of its kind in the labelled documents. A window
around it tells whether the term stands in quotation marks, which counts as reporting
abuse rather than as abuse.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.common import labelled_texts, read, text_of
from tablekit.session import materialize

WORD = re.compile(r"[^\W\d_]+")
MIXED = re.compile(r"[^\W\d_]+(?:[0-9]+[^\W\d_]+)*")
DIGIT_LETTERS = str.maketrans("01345789", "oieastbg")
OPENING, CLOSING = "\"“„«‘", "\"”“»’"
APOSTROPHE = re.compile(r"(?<=\w)’(?=\w)")
WINDOW = 80
TRAINING_ROWS = 12_000
# A term must occur behind so many different words in toxic texts, so that the
# vocabulary of one much-copied text doesn't count as evidence.
MIN_CONTEXTS = 4
PURITY = 0.97
CHANCE = 0.01
STEM_LETTERS = 4
# Weight of a match in quotation marks, or of an edited term, that the labels say nothing about.
QUOTED_SHARE, EDITED_SHARE = 0.3, 0.5


class Term(NamedTuple):
    """A lexicon entry; a stem matches every word that begins with it."""

    text: str
    stem: bool

    @property
    def edits(self) -> int:
        return 0 if self.stem or len(self.text) < 4 else 1


class LexiconAutomaton:
    """Finds the lexicon terms within reach of a word; states are made on demand."""

    def __init__(self, terms: tuple[Term, ...]):
        self.terms = terms
        self.children: list[dict[str, int]] = [{}]
        self.slack = [0]
        self.ends: list[list[int]] = [[]]
        for number, term in enumerate(terms):
            node = 0
            for letter in term.text:
                self.slack[node] = max(self.slack[node], term.edits)
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.slack.append(0)
                    self.ends.append([])
                node = self.children[node][letter]
            self.slack[node] = max(self.slack[node], term.edits)
            self.ends[node].append(number)
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.accepts: list[tuple[int, int] | None] = []
        self.start = self._number({0: 0})

    def _number(self, reached: dict[int, int]) -> int:
        """The state for {trie node: edits so far}, with letters the word leaves out added."""
        todo = list(reached)
        while todo:
            node = todo.pop()
            if node == 0:
                continue
            for child in self.children[node].values():
                edits = reached[node] + 1
                if edits <= self.slack[child] and edits < reached.get(child, 99):
                    reached[child] = edits
                    todo.append(child)
        state = frozenset(reached.items())
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            # A whole word comes before a stem that it begins with.
            found = [(edits, self.terms[number].stem, number) for node, edits in state for number in self.ends[node]
                     if edits <= self.terms[number].edits]
            self.accepts.append(min(found)[::-2] if found else None)
        return self.numbers[state]

    def _move(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self.states[state]:
            if node == 0:
                if letter in self.children[0]:
                    reached[self.children[0][letter]] = 0
                continue
            steps = [(child, edits + (own != letter)) for own, child in self.children[node].items()]
            held = edits if any(self.terms[n].stem for n in self.ends[node]) else edits + 1
            for target, cost in [*steps, (node, held)]:
                if cost <= self.slack[target] and cost < reached.get(target, 99):
                    reached[target] = cost
        self.moves[state][letter] = to = self._number(reached) if reached else -1
        return to

    def match(self, word: str) -> tuple[int, int] | None:
        """(term number, edits) of the closest term, or None."""
        state = self.start
        for letter in word:
            to = self.moves[state].get(letter)
            state = self._move(state, letter) if to is None else to
            if state < 0:
                return None
        return self.accepts[state]


@lru_cache(maxsize=2)
def automaton_of(terms: tuple[Term, ...]) -> LexiconAutomaton:
    """One automaton per worker process, so that its states last over all batches."""
    return LexiconAutomaton(terms)


class Match(NamedTuple):
    term: int
    edits: int
    quoted: bool
    start: int
    end: int


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether quotation marks open and close around the span within the context window and line.

    An apostrophe between letters is no quotation mark.
    """
    before = APOSTROPHE.sub("", text[max(0, start - WINDOW):start].rpartition("\n")[2])
    after = APOSTROPHE.sub("", text[end - 1:end + WINDOW])[1:].partition("\n")[0]
    opened = sum(before.count(m) for m in set(OPENING)) - sum(before.count(m) for m in set(CLOSING) - set(OPENING))
    return opened > 0 and opened % 2 == 1 and any(m in after for m in CLOSING)


def find_terms(text: str, automaton: LexiconAutomaton, ordinary: frozenset[str] = frozenset()) -> list[Match]:
    """Every lexicon term in the text, misspelled ones included, but no ``ordinary`` word for a misspelling."""
    lowered = text.lower()

    def hit_of(word: str) -> tuple[int, int] | None:
        hit = automaton.match(word.translate(DIGIT_LETTERS))
        return None if hit and hit[1] and word in ordinary else hit

    words = set(MIXED.findall(lowered))
    hits = {word: hit for word in words if (hit := hit_of(word))}
    # Where the digits aren't letters, they part words.
    split = {word for word in words if word not in hits and not word.isalpha() and WORD.fullmatch(word) is None}
    hits |= {part: hit for word in split for part in WORD.findall(word) if (hit := hit_of(part))}
    if not hits:
        return []
    source = text if len(text) == len(lowered) else lowered
    spans = [span for m in MIXED.finditer(lowered)
             for span in ([p.span() for p in WORD.finditer(lowered, *m.span())] if m.group() in split else [m.span()])]
    return [Match(*hits[lowered[a:b]], is_quoted(source, a, b), a, b) for a, b in spans if lowered[a:b] in hits]


class Model(NamedTuple):
    terms: tuple[Term, ...]
    prior: float
    weights: dict[tuple[int, int, bool], float]
    ordinary: frozenset[str] = frozenset()

    def score(self, matches: list[Match]) -> float:
        best: dict[int, float] = {}
        for m in matches:
            best[m.term] = max(best.get(m.term, -99.0), self.weights[m.term, m.edits, m.quoted])
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.prior + sum(best.values())))))


def learn_terms(texts: DataFrame) -> tuple[Term, ...]:
    """Words and word beginnings of toxic texts, from counts of the different words before them."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    pairs = F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("before"))
    seen = texts.select("label", F.explode(pairs).alias("pair")).where("pair.word is not null").groupBy("pair").agg(
        F.max("label").alias("toxic"), F.min("label").alias("always"))
    counted = materialize(seen.groupBy("pair.word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("always")).alias("clean")), "words")
    size, toxic, clean = counted.agg(F.count(F.lit(1)), F.sum("toxic"), F.sum("clean")).first()
    if not toxic or not clean:
        return ()
    # So many contexts that fewer than one word in the whole vocabulary gets them by chance.
    needed = max(MIN_CONTEXTS, math.log(CHANCE / size) / math.log(toxic / (toxic + clean)))

    def chosen(rows: DataFrame) -> DataFrame:
        return rows.where((F.col("toxic") >= needed) & (F.col("toxic") >= PURITY * (F.col("toxic") + F.col("clean"))))

    length = F.char_length("word")
    starts = counted.where(length > STEM_LETTERS).select(
        F.explode(F.transform(F.sequence(F.lit(STEM_LETTERS), F.least(length - 1, F.lit(9))),
                              lambda n: F.substring("word", F.lit(1), n))).alias("word"), "toxic", "clean")
    stems = starts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
                                       F.count(F.lit(1)).alias("forms")).where("forms >= 3")
    found = chosen(counted).select("word", "toxic", F.lit(False).alias("stem")).unionByName(
        chosen(stems).select("word", "toxic", F.lit(True).alias("stem")))
    best = found.orderBy(F.desc("toxic"), "word", "stem").collect()
    stems = {r.word for r in best if r.stem}
    # Whole words stay beside their stems, since only they can be matched with an edit.
    return tuple(Term(r.word, r.stem) for r in best
                 if not r.stem or not any(r.word[:n] in stems for n in range(STEM_LETTERS, len(r.word))))


def fit(docs: DataFrame, labels: DataFrame, usable, label: str = "toxic", max_rows: int = TRAINING_ROWS) -> Model:
    """A model learned from at most about ``max_rows`` labelled documents whose ids are ``usable``.

    Without labelled rows of both kinds the lexicon is empty and every score is the
    smoothed share of toxic rows.
    """
    texts = materialize(labelled_texts(docs, labels, label, max_rows, usable), "labelled")
    sizes = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    terms = learn_terms(texts) if toxic and clean else ()

    @F.pandas_udf("array<struct<term: int, edits: int, quoted: boolean, word: string>>")
    def kinds(batch: pd.Series) -> pd.Series:
        automaton = automaton_of(terms)
        return batch.map(lambda t: [{"term": a, "edits": b, "quoted": c, "word": d} for a, b, c, d in {
            (*m[:3], t.lower()[m.start:m.end] if m.edits else "") for m in find_terms(t, automaton)}])

    seen = texts.select("label", F.explode(kinds("text")).alias("kind")).groupBy("kind", "label").count().collect()
    uses = Counter()
    for r in seen:
        uses[r.kind.word, r.label] += r["count"]
    ordinary = frozenset(word for word, label in uses if word and label == 0
                         and uses[word, 0] * (toxic + 1) >= uses[word, 1] * (clean + 1))
    # Edited words that one document uses tell how words behave that no labelled document has.
    counts = Counter()
    for r in seen:
        if not r.kind.word or uses[r.kind.word, 0] + uses[r.kind.word, 1] == 1:
            counts[r.kind.term, r.kind.edits, r.kind.quoted, r.label] += r["count"]

    def evidence(*kind) -> float:
        return math.log((counts[(*kind, 1)] + 0.5) / (toxic + 1)) - math.log((counts[(*kind, 0)] + 0.5) / (clean + 1))

    weights = {}
    for number, term in enumerate(terms):
        plain = evidence(number, 0, False)
        for edits in range(term.edits + 1):
            for quoted in (False, True):
                known = counts[number, edits, quoted, 0] + counts[number, edits, quoted, 1] >= 2
                guess = plain * (EDITED_SHARE if edits else 1) * (QUOTED_SHARE if quoted else 1)
                weights[number, edits, quoted] = evidence(number, edits, quoted) if known else guess
    return Model(terms, math.log((toxic + 0.5) / (clean + 0.5)) if toxic + clean else -3.0, weights,
                 ordinary)


def toxicity_score(text_col: str, model: Model):
    """Column with the score (0 to 1) of the whole text; null and empty texts get the model's prior."""
    def scores(batch: pd.Series) -> pd.Series:
        automaton = automaton_of(model.terms)
        return batch.map(lambda t: model.score(find_terms(t, automaton, model.ordinary)))

    return F.pandas_udf(scores, "double")(text_of(text_col))


def toxicity_terms(text_col: str, model: Model):
    """Column with the matched terms: the term, its edits, whether it is quoted, and its span."""
    def spans(batch: pd.Series) -> pd.Series:
        automaton = automaton_of(model.terms)
        return batch.map(lambda t: [{"term": model.terms[m.term].text, "edits": m.edits, "quoted": m.quoted,
                                     "start": m.start, "end": m.end} for m in find_terms(t, automaton, model.ordinary)])

    return F.pandas_udf(spans, "array<struct<term: string, edits: int, quoted: boolean, start: int, end: int>>")(
        text_of(text_col))


def held_out(id_col: str = "doc_id"):
    """A fifth of the ids, never used for learning."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def fit_tables(docs: DataFrame, labels: DataFrame) -> Model:
    return fit(docs, labels, F.coalesce(~held_out(), F.lit(False)))


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that score 0.5 or more."""
    return docs.where(toxicity_score(text_col, model) < 0.5)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, by a lexicon learned from four fifths of the labels."""
    docs = read(spark, root, "documents")
    model = fit_tables(docs, read(spark, root, "labels"))
    return docs.select("doc_id", held_out().alias("held_out"), toxicity_score("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
