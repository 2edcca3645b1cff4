import random
import re

import pytest

from regulens.llm.jaccard_join import near_duplicates

from . import corpora


def _sets(rows, words):
    out = []
    for doc_id, text in rows:
        w = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out.append((doc_id, frozenset(tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))) if w else frozenset()))
    return out


def _components(rows, words, percent):
    sets = _sets(rows, words)
    group = {i: i for i, _ in sets if i is not None}
    root = lambda x: x if group[x] == x else root(group[x])
    for k, (a, x) in enumerate(sets):
        for b, y in sets[:k]:
            if a is not None and b is not None and x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return sorted(((i, len(s), root(i) if i is not None else None) for i, s in sets), key=str)


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_brute_force(spark, words, percent):
    rng = random.Random(words)
    texts = corpora.odd_texts(rng)
    for size in (4, 12, 40, 150, 400):
        base = corpora.prose(rng, size)
        texts += [base, base.upper(), base + " more"] + [corpora.edited(rng, base, n) for n in (1, 1, 2, 3, 6)]
        chain = base
        for _ in range(6):
            chain = corpora.edited(rng, chain, max(1, size // 100))
            texts.append(chain)
    docs = corpora.table(spark, texts)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = near_duplicates(docs, words=words, percent=percent).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == _components(rows, words, percent)


def test_large_group_of_copies(spark):
    rng = random.Random(5)
    base = corpora.prose(rng, 300)
    docs = corpora.table(spark, [base] * 400 + [corpora.edited(rng, base, 2) for _ in range(400)])
    got = near_duplicates(docs).where("doc_id is not null")
    assert {r.component_id for r in got.collect()} == {0}


def test_empty_table(spark):
    assert near_duplicates(corpora.empty(spark)).count() == 0
