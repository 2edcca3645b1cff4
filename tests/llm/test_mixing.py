import random

import pytest
from pyspark.sql import functions as F

from regulens.llm.mixing import leaf_budgets, mix_sources

from . import corpora


def _split(nodes, budget):
    """Shares by raising all nodes together until each is full."""
    shares, open_ = dict.fromkeys(nodes, 0.0), set(nodes)
    while open_ and budget > 1e-9:
        step = min(budget / sum(nodes[n][0] for n in open_), *((nodes[n][1] - shares[n]) / nodes[n][0] for n in open_))
        for n in open_:
            shares[n] += step * nodes[n][0]
        budget -= step * sum(nodes[n][0] for n in open_)
        open_ = {n for n in open_ if nodes[n][1] - shares[n] > 1e-9}
    return shares


def test_shortages_go_to_siblings_first(spark):
    tokens = {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 40, ("b", "y"): 30, ("c", "z"): 5000, ("off", "z"): 900}
    weights = {"top": {"a": 2, "b": 2, "off": 0}, "low": {"x": 3}}
    leaves = spark.createDataFrame([(*k, v) for k, v in tokens.items()], "top string, low string, tokens long")
    got = {(r.top, r.low): r.share for r in leaf_budgets(leaves, ["top", "low"], weights, 1500, 2).collect()}
    room = {t: 2 * sum(v for k, v in tokens.items() if k[0] == t) for t in "abc"}
    top = _split({"a": (2, room["a"]), "b": (2, room["b"]), "c": (1, room["c"])}, 1500)
    expected = {}
    for t in "abc":
        part = _split({k: (weights["low"].get(k[1], 1), 2 * v) for k, v in tokens.items() if k[0] == t}, top[t])
        expected |= part
    assert got == pytest.approx(expected)


def test_token_prefixes_fill_the_shares(spark):
    rng = random.Random(2)
    texts = [corpora.prose(rng, rng.randrange(1, 60)) for _ in range(300)]
    docs = spark.createDataFrame([(k, t, "ab"[k % 10 == 0], "x" if k % 3 else None, 5) for k, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, tokens int")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    mixed = mix_sources(docs, levels, {"lang": {"a": 1, "b": 1}}, budget_share=0.8, max_epochs=3)
    rows = mixed.collect()
    assert all(len(r.text.split()) == r.taken_tokens for r in rows)
    assert all(texts[r.doc_id].startswith(r.text) for r in rows)
    assert len({(r.doc_id, r.epoch) for r in rows}) == len(rows)
    total = sum(len(t.split()) for t in texts)
    assert 0 <= 0.8 * total - sum(r.taken_tokens for r in rows) <= 4
    # The rare language is repeated up to three times before its shortage goes to the other one.
    rare = sum(len(t.split()) for t in texts[::10])
    assert sum(r.taken_tokens for r in rows if r.lang == "b") == min(3 * rare, int(0.4 * total)) or abs(sum(r.taken_tokens for r in rows if r.lang == "b") - min(3 * rare, 0.4 * total)) <= 2
    cut = [r for r in rows if r.taken_tokens < len(texts[r.doc_id].split())]
    assert len(cut) <= 4
    assert sorted(map(str, mix_sources(docs.repartition(5), levels, {"lang": {"a": 1, "b": 1}}, budget_share=0.8, max_epochs=3).collect())) == sorted(map(str, rows))


def test_odd_rows(spark):
    docs = corpora.table(spark, [*corpora.odd_texts(random.Random(1)), "a b c"])
    levels = {"name": F.col("name")}
    whole = mix_sources(docs, levels, {}, budget_share=1.0)
    assert whole.agg({"taken_tokens": "sum"}).first()[0] == sum(len((r.text or "").split()) for r in docs.collect())
    assert mix_sources(docs, levels, {}, budget_share=100.0, max_epochs=2).groupBy("epoch").count().count() == 2
    assert mix_sources(corpora.empty(spark), levels, {}).count() == 0
