import random

import pytest

from regulens.llm.line_dedup import LEAST_WORDS, remove_repeated_lines

from . import corpora


def _one_place(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    k = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[k + 1:] == b[k + 1 + len(b) - len(a):]


def _near(a, b):
    words = a.split(" "), b.split(" ")
    sizes = [len(x) for x in words]
    return min(sizes) >= LEAST_WORDS and _one_place(*words) or max(sizes) <= LEAST_WORDS and _one_place(a, b)


def _expected(rows, least):
    first = {}
    for key, text in sorted(rows):
        for n, line in enumerate(text.split("\n")):
            if line.strip():
                first.setdefault(line, (key, n))
    pairs = [(x, y) for x in first for y in first if min(len(x), len(y)) >= least and first[y] < first[x] and _near(x, y)]
    copies = {x for x, _ in pairs}
    near = {x for x, y in pairs if y not in copies}
    return {key: "\n".join(x for n, x in enumerate(text.split("\n")) if not x.strip() or x not in near and first[x] == (key, n)) for key, text in rows}


@pytest.mark.parametrize("crowd", [64, 2])
def test_lines_left_equal_brute_force(spark, crowd):
    rng = random.Random(4)
    lines = [corpora.prose(rng, rng.randrange(1, 9)) for _ in range(40)]
    for line in list(lines):
        k = rng.randrange(len(line))
        lines += [line[:k] + "é" + line[k + 1:], line[:k] + line[k + 1:], line[:k] + "q" + line[k:], line + "."]
        words = line.split(" ")
        k = rng.randrange(len(words))
        lines += [" ".join([*words[:k], *new, *words[k + 1:]]) for new in (["otherwise"], [], [words[k], "besides"])]
    rows = [(k, "\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 12)))) for k in range(60)]
    docs = spark.createDataFrame([(*r, 1, "n") for r in rows], "doc_id long, text string, mark int, name string")
    got = remove_repeated_lines(docs, least_chars=8, crowd=crowd).collect()
    assert {r.doc_id: r.text for r in got} == _expected(rows, 8)


def test_odd_rows(spark):
    rng = random.Random(1)
    line = corpora.prose(rng, 12)
    docs = corpora.table(spark, [*corpora.odd_texts(rng), line, line, None, f"a\n{line}\nb"])
    got = remove_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_removed_lines"]
    assert got.count() == docs.count()
    kept = {r.doc_id: r.text for r in got.collect()}
    assert (kept[0], kept[8], kept[9], kept[10], kept[11]) == (None, line, "", None, "a\nb")
    assert remove_repeated_lines(corpora.empty(spark)).count() == 0


def test_short_lines_go_if_equal(spark):
    docs = corpora.table(spark, ["Les.\n\nAll rights reserved.", "Les.\n\nLed.\n \nAll rights reserved."])
    kept = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert (kept[0], kept[1]) == ("Les.\n\nAll rights reserved.", "\nLed.\n ")


def test_lines_with_one_changed_word_go(spark):
    line = "The inspector visited the plant by the river and found no violation there"
    texts = [line, line.replace("inspector", "engineer"), line.replace("the plant", "theplant"), line.replace("no violation", "two leaks").replace("river", "sea")]
    kept = {r.doc_id: r.text for r in remove_repeated_lines(corpora.table(spark, texts)).collect()}
    assert [kept[k] for k in range(4)] == [line, "", "", texts[3]]


@pytest.mark.parametrize("crowd", [64, 1])
def test_small_changes_do_not_add_up(spark, crowd):
    line = "The inspector visited the plant by the river and found no violation there"
    texts = [line, line.replace("river", "sea"), line.replace("river", "sea").replace("plant", "mill"), line.replace("inspector", "engineer")]
    kept = {r.doc_id: r.text for r in remove_repeated_lines(corpora.table(spark, texts, repeat=0), crowd=crowd).collect()}
    assert [kept[k] for k in range(4)] == [line, "", texts[2], ""]
