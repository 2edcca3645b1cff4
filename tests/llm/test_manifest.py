import hashlib
import random

import pytest
from pyspark.sql import functions as F

from regulens.llm import manifest

from . import corpora


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(digests):
    while len(digests) > 1:
        digests = [sha("".join(digests[k:k + 3])) for k in range(0, len(digests), 3)]
    return digests[0]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 9, 10, 28, 81, 83, 200])
def test_sweeps_equal_a_tree_built_level_by_level(size):
    digests = [sha(str(k)) for k in range(size)]
    levels = manifest.levels_above(size)
    top, inner = manifest.sweep_up(digests, levels)
    assert top == plain_root(digests)
    for digest, proof in zip(digests, manifest.sweep_down(size, inner, ""), strict=True):
        steps = proof.split()
        assert len(steps) == levels
        for step in steps:
            digest = sha(step.replace(".", digest))
        assert digest == top


def test_trees_larger_than_a_piece(spark, monkeypatch):
    monkeypatch.setattr(manifest, "PIECE_LEVELS", 2)
    monkeypatch.setattr(manifest, "PIECE", 9)
    rng = random.Random(3)
    rows = [(k, rng.choice([None, "a", "é", "b", "b", "b", "b"]), rng.choice([None, "", f"text {k}"]), 1) for k in range(700)]
    rows += [(5, "b", "same id", 1), (5, "b", "same id", 1), (None, "b", None, 1), (900, "alone", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, proof int").repartition(5)
    # As piece sizes are read inside tasks too, functions carry them along by value.
    got = manifest.build_manifest(docs, ["doc_id", "source", "text"]).withColumn("top", manifest.folded("leaf", F.col("proof"))).collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for i, source, text, _ in rows:
        trees.setdefault(source, []).append((i is not None, i or 0, sha(field(i) + field(source) + field(text))))
    roots = {s: plain_root([leaf for *_, leaf in sorted(trees[s])]) for s in trees}
    root = plain_root([roots[s] for s in sorted(trees, key=lambda s: (s is not None, (s or "").encode()))])
    assert len(got) == len(rows) and {r.root for r in got} == {root} == {r.top for r in got}
    assert sorted((r.leaf, r.subroot) for r in got) == sorted((leaf, roots[s]) for s in trees for *_, leaf in trees[s])


def test_changed_rows_are_told(spark):
    docs = corpora.table(spark, ["one", "two\n", None, ""], repeat=0).withColumn("arrived", F.translate("text", "\n", ""))
    got = manifest.check_received(docs, ["doc_id", "text"], ["doc_id", "arrived"], group="name").collect()
    assert {r.doc_id: r.verified for r in got} == {0: True, 1: False, 2: True, 3: True, None: True}


def test_empty_and_single(spark):
    assert manifest.build_manifest(corpora.empty(spark), ["text"], group="name").count() == 0
    row = manifest.build_manifest(corpora.empty(spark).unionByName(corpora.table(spark, [], repeat=0)), ["text"], group="name").first()
    assert row.leaf == row.subroot == row.root and row.proof == ""
