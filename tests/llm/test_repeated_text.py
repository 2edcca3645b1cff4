import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from regulens.llm.repeated_text import remove_repeated_text, suffix_ranks

from . import corpora


def _expected(rows, length):
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(x[k:k + length] for _, x in data for k in range(len(x) - length + 1))
    out = []
    for i, x in data:
        gone = bytearray(len(x))
        for k in range(len(x) - length + 1):
            if seen[x[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        runs = sum(bool(a) and not b for a, b in zip(gone, b"\0" + gone, strict=False))
        out.append((i, len(x), sum(gone), runs, hashlib.sha256(bytes(c for c, g in zip(x, gone, strict=True) if not g)).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("crowd", [20_000, 2])
def test_removed_bytes_equal_brute_force(spark, crowd):
    rng = random.Random(3)
    shared = corpora.prose(rng, 60)
    texts = corpora.odd_texts(rng) + [shared, corpora.prose(rng, 80) + shared[:199], corpora.prose(rng, 20) + shared[:200], shared[5:290] * 3]
    for _ in range(25):
        a, b = sorted(rng.sample(range(len(shared)), 2))
        texts.append(corpora.prose(rng, rng.randrange(60)) + shared[a:b] + corpora.prose(rng, rng.randrange(60)) + shared[:b])
    docs = corpora.table(spark, texts)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = remove_repeated_text(docs, length=200, crowd=crowd).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got), key=str) == _expected(rows, 200)
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in got)


@pytest.mark.parametrize("length", [1, 5, 8, 13, 40])
def test_suffix_ranks_follow_the_order_of_bytes(length):
    rng = random.Random(length)
    for data in (bytes(rng.choices(b"ab", k=300)), bytes(rng.choices(range(256), k=500)) * 2, b"\xff" * 60, b"ab"):
        starts = [data[k:k + length] for k in range(len(data) - length + 1)]
        order = {x: n for n, x in enumerate(sorted(set(starts)))}
        assert suffix_ranks(np.frombuffer(data, np.uint8), length).tolist() == [order[x] for x in starts]


def test_rows_that_share_an_id_keep_their_own_text(spark):
    rng = random.Random(8)
    docs = spark.createDataFrame([(1, corpora.prose(rng, 90)), (1, corpora.prose(rng, 70)), (-1, "x" * 150)], "doc_id long, text string")
    got = remove_repeated_text(docs)
    assert got.agg({"n_removed": "sum"}).first()[0] == 0
    assert sorted(r.doc_id for r in got.collect()) == [-1, 1, 1]


def test_empty_table(spark):
    assert remove_repeated_text(corpora.empty(spark)).count() == 0
