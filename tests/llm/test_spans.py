"""Spans found with DataFrame functions against plain regular expressions, on made-up texts."""

import hashlib
import random
import time
import re

import pytest

from tablekit.llm import personal_data, secrets
from tablekit.llm.spans import summarise


def digits(text):
    return re.sub("[^0-9]", "", text)


def luhn(number):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRETS = {
    "assign": (re.compile(ASSIGNED, re.I | re.A), lambda m: len(m[2]) >= 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
}
PERSONAL = {
    "email": (re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), lambda m: True),
    "ip": (re.compile(r"[0-9]+(\.[0-9]+){3}"), lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (re.compile(r"[0-9]([\x20-]?[0-9])+"), lambda m: 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda m: 9 <= len(digits(m[0])) <= 15),
}
# Made-up credentials and personal data.
PIECES = ["password", "token", "=", " ", '"', ":", "api_key", "abc123", "AKIA", "ABCDEFGH12345678", "é", "😀", "\n", ".",
          "0123456789abcdef01234567", "-", "a@b.c", "@", "x.y", "+1", "(555)", "12", "4111111111111111", "1.2.3.4", "999"]


def expected(text, kinds):
    found = [(m.start(), n, kind, m.end()) for n, (kind, (pattern, valid)) in enumerate(kinds.items())
             for m in pattern.finditer(text or "") if valid(m)]
    listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
    return (*[sum(f[2] == kind for f in found) for kind in kinds], hashlib.sha256(listed.encode()).hexdigest())


@pytest.mark.parametrize("kinds, find", [(SECRETS, secrets.find_secrets), (PERSONAL, personal_data.find_personal_data)])
def test_spans_equal_plain_search(spark, kinds, find):
    rnd = random.Random(5)
    texts = {i: "".join(rnd.choice(PIECES) for _ in range(rnd.randint(0, 40))) for i in range(800)}
    texts |= {900: None, 901: "", 902: "1" * 20_000, 903: "token=" * 3_000, 904: "+1" + " 1" * 10_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = summarise(docs, find(docs), list(kinds), "doc_id", "text").collect()
    assert len(got) == len(texts)
    for r in got:
        assert (*[r[f"n_{k}"] for k in kinds], r.base_sha256) == expected(texts[r.id], kinds), texts[r.id]


def test_weak_parts_need_their_complement(spark):
    """The client name, key and endpoint are made up."""
    key = "Ab1" + "x" * 37
    texts = {1: f"client_id=shop1 then {key} at https://api.example.com", 2: "client_id=shop1", 3: key,
             4: "https://api.example.com", 5: f"client_id=shop1 {'.' * 400} {key}"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {}
    for r in secrets.find_secrets(docs).collect():
        found.setdefault(r.id, set()).add((r.kind, r.credential))
    assert found == {1: {("client", 0), ("key", 0), ("endpoint", 0)}}


def test_labels_reveal_unseen_identifiers(spark):
    """Members are listed by made-up e-mail addresses, and two by a made-up number."""
    rows = [(i, f"hello\nmember id: user{i}@mail.example.com bye") for i in range(12)]
    rows += [(20, "member id: ZX-4471-Q bye"), (21, "build no: 77-1234 bye")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [(r.id, r.value) for r in found.where("kind = 'identifier'").collect()] == [(20, "ZX-4471-Q")]


def test_running_text_reveals_unseen_identifiers(spark):
    """People give made-up e-mail addresses in a sentence, and some a made-up number instead."""
    rows = [(i, f"Hi, you can reach me under user{i}@mail.example.com most days") for i in range(12)]
    rows += [(12 + i, f"Write; user{i}@post.example.com is my own address") for i in range(12)]
    rows += [(30, "So you can reach me under X1234567."), (31, "K-7654321 is my own address"), (32, "It was built in 1987 by us")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.id, r.value) for r in found.where("kind = 'identifier'").collect()) == [(30, "X1234567"), (31, "K-7654321")]


def test_found_identifiers_reveal_more(spark):
    """Made-up addresses lead to a first pattern, and the numbers found by it to a second."""
    rows = [(i, f"write to user{i}@mail.example.com today") for i in range(20)]
    rows += [(20 + i, f"write to AB-{i}-77 today") for i in range(4)]
    rows += [(30 + i, f"customer file AB-{i}-77 closed") for i in range(4)] + [(40, "customer file QX-9-12 closed"), (41, "built in 1987 by us")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.id for r in found.where("kind = 'identifier'").collect()} == {*range(20, 24), *range(30, 34), 40}


def test_numbers_that_fail_their_check_are_not_reported(spark):
    """The cards are made-up test numbers; the last one fails the Luhn check."""
    rows = [(i, f"paid by {n} now") for i, n in enumerate(["4111111111111111", "5500005555555559", "4012888888881881", "4111111111111112"])]
    found = personal_data.find_personal_data(spark.createDataFrame(rows * 3, "doc_id long, text string"))
    assert {r.id for r in found.collect()} == {0, 1, 2}


@pytest.mark.parametrize("find", [secrets.find_secrets, personal_data.find_personal_data])
def test_long_texts_take_time_in_proportion(spark, find):
    """Made-up digits, addresses and passwords; squared effort would take minutes here."""
    texts = {1: "7" * 500_000, 2: "password=abcdef1 " * 40_000, 3: "mail a.b@c.example x1y2z3 " * 20_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    begun = time.monotonic()
    assert find(docs).count() >= 20_000
    assert time.monotonic() - begun < 60


def test_odd_rows(odd_docs):
    for module, find in ((secrets, secrets.find_secrets), (personal_data, personal_data.find_personal_data)):
        names = [k.name for k in module.BASE]
        assert summarise(odd_docs, find(odd_docs), names, "doc_id", "text").count() == odd_docs.count()
        assert summarise(odd_docs.limit(0), find(odd_docs.limit(0)), names, "doc_id", "text").count() == 0
