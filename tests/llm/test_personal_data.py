"""All personal data in these tests is made up."""

import hashlib
import itertools
import os
import random
import re
import time

import numpy as np

from regulens.llm.personal_data import FEATURES, LABELS, fit_shapes, find_personal_data, pattern_spans

from . import corpora

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def _luhn(digits):
    return sum(sum(divmod(int(x) * (1 + k % 2), 10)) for k, x in enumerate(reversed(digits))) % 10 == 0


def _expected(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    checks = (lambda s: True, lambda s: all(int(x) <= 255 for x in s.split(".")), lambda s: 13 <= len(digits(s)) <= 19 and _luhn(digits(s)), lambda s: 9 <= len(digits(s)) <= 15)
    return [[m.span() for m in re.finditer(p, text) if check(m[0])] for p, check in zip(PATTERNS, checks, strict=True)]


def test_patterns_on_random_strings():
    rng = random.Random(6)
    parts = ["a", "b.c", "@", "@x.yz", ".", "1", "12", "255", "256", "0001", "+", "+1 ", " ", "-", "(", ")", "4111 1111 1111 1111", "é", "%", "_", "\n", "007", "+49 30 123456-7"]
    for _ in range(30_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert pattern_spans(text) == _expected(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 2_000_000, "1" * 1_000_000, "1." * 500_000, "@" * 500_000, "+1" * 300_000):
        pattern_spans(text)


def test_field_adds_what_patterns_miss(spark):
    texts = [*corpora.odd_texts(random.Random(2)), "Zoë, call (555) 010-8832 at noon.", "mail bo.lin@mail.example.com or +1 (555) 010-8832, card 4111111111111111", "It rained in 2019, 12 days in 30."]
    docs = corpora.table(spark, texts)
    got = {r.doc_id: r for r in find_personal_data(docs, fit_shapes()).collect()}
    assert got[8].spans == "phone:10:24" and got[8].n_phone == 0
    assert got[9].spans == "email:5:28,card:56:72,phone:32:49" and (got[9].n_email, got[9].n_ip, got[9].n_card, got[9].n_phone) == (1, 0, 1, 1)
    assert got[9].base_sha256 == hashlib.sha256(got[9].spans.encode()).hexdigest()
    assert not any(got[k].spans for k in (*range(8), 10))
    assert find_personal_data(corpora.empty(spark), fit_shapes()).count() == 0


def test_numbers_are_found_wherever_a_long_line_is_cut(spark):
    # The phone number is made up for the test.
    number, model = "(555) 010-2244", fit_shapes()
    texts = ["and " * before + f"please call {number} before noon " + "and " * 150 for before in (60, 125, 253)]
    got = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()}
    assert got == {k: f"phone:{text.index(number)}:{text.index(number) + len(number)}" for k, text in enumerate(texts)}


def test_decoding_finds_the_best_labels():
    model, rng = fit_shapes(), np.random.default_rng(4)
    for n in (1, 2, 3, 5):
        shapes = rng.integers(0, FEATURES, (n, 8))
        scores = model.scores(shapes, np.arange(n) == 0)
        worth = lambda labels: sum(scores[k, y] for k, y in enumerate(labels)) + sum(model.moves[a, b] for a, b in itertools.pairwise(labels))
        best = max(itertools.product(range(LABELS), repeat=n), key=worth)
        assert np.isclose(worth(model.decode(shapes, np.arange(n) == 0)), worth(best))


def test_field_finds_variants_and_leaves_prose_alone(spark, small_dir):
    # All of these are made up, in forms that the patterns miss.
    rng = random.Random(9)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    forms = [lambda: f"({digits(3)}) 010-{digits(4)}", lambda: f"{digits(3)}-010-{digits(4)}", lambda: f"{corpora.prose(rng, 1)}(at)example.org", lambda: f"4000_{digits(4)}_{digits(4)}_{digits(4)}"]
    secrets = [rng.choice(forms)() for _ in range(200)]
    docs = spark.createDataFrame([(k, f"{corpora.prose(rng, 9)} {x} {corpora.prose(rng, 9)}.") for k, x in enumerate(secrets)], "doc_id long, text string")
    texts = dict(map(tuple, docs.collect()))
    found = sum(x in [texts[r.doc_id][int(a):int(b)] for _, a, b in (s.split(":") for s in r.spans.split(",") if s)]
                for r, x in ((r, secrets[r.doc_id]) for r in find_personal_data(docs, fit_shapes()).collect()))
    assert found >= 180
    prose = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    texts = {r.doc_id: r.text for r in prose.collect()}
    for r in find_personal_data(prose, fit_shapes()).collect():
        base = {f"{kind}:{a}:{b}" for kind, own in zip(("email", "ip", "card", "phone"), pattern_spans(texts[r.doc_id]), strict=True) for a, b in own}
        for span in set(filter(None, r.spans.split(","))) - base:
            kind, a, b = span.split(":")
            assert re.search("@|at" if kind == "email" else "[0-9]{3}", texts[r.doc_id][int(a):int(b)])


def test_long_texts_full_of_contacts_take_seconds(spark):
    docs = spark.createDataFrame([(1, "é call (555) 010-2244 or a@example.org now\n" * 60_000)], "doc_id long, text string")
    model, start = fit_shapes(), time.time()
    assert find_personal_data(docs, model).first().spans.count("phone") == 60_000
    assert time.time() - start < 60
