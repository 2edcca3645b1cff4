import random

import numpy as np

from regulens.llm.topk_search import cells_in_reach, top_inner_products

SCHEMA = "id long, vector array<double>, score long"


def test_results_equal_brute_force(spark):
    rng = random.Random(9)
    rows = [(k, [float(rng.randrange(-40, 40)) for _ in range(6 if k % 7 else 4)]) for k in range(700)]
    rows += [(700 + k, rows[5][1]) for k in range(20)] + [(800, [0.0] * 6), (801, None), (802, []), (None, [1.0] * 6), (803, [9.0] * 3)]
    table = spark.createDataFrame([(*r, 1) for r in rows + rows[:3]], SCHEMA)
    queries = table.where("id % 50 = 0 or id in (705, 803)")
    got = {}
    for r in top_inner_products(table, queries, k=10, pivots=8, block_rows=90).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.id, r.score))
    known = {i: v for i, v in rows if i is not None and v}
    expected = {}
    for q in {r.id for r in queries.collect()}:
        best = sorted((-sum(a * b for a, b in zip(known[q], v, strict=True)), i) for i, v in known.items() if i != q and len(v) == len(known[q]))[:10]
        if best:
            expected[q] = [(k, i, int(-s)) for k, (s, i) in enumerate(best, 1)]
    assert got == expected


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert top_inner_products(none, none).count() == 0


def test_queries_without_vectors(spark):
    one = spark.createDataFrame([(1, [2.0, 3.0], 0)], SCHEMA)
    assert top_inner_products(one.limit(0), one).count() == 0


def test_queries_skip_only_cells_that_cannot_reach_their_floor():
    rng = np.random.default_rng(3)
    centres = rng.integers(-900, 900, (12, 8))
    cells = [c + rng.integers(-60, 60, (50, 8)) for c in centres]
    far = lambda x: np.sqrt(((x[:, None] - centres) ** 2).sum(2))
    queries = np.concatenate([x[:3] for x in cells])
    scores = np.stack([(queries @ x.T).max(1) for x in cells], 1)
    floors = scores.max(1) - 1000.0
    reached = cells_in_reach((queries ** 2).sum(1), far(queries), floors, np.array([(x ** 2).sum(1).max() for x in cells]),
                             np.array([far(x).min(0) for x in cells]), np.array([far(x).max(0) for x in cells]))
    assert reached[scores >= floors[:, None]].all()
    assert reached.mean() < 0.5
