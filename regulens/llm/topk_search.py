"""Exact top-k search by inner product with a pivot table.

Distances from every vector to a few pivot vectors are computed once. By the
triangle inequality the largest difference of two vectors' pivot distances is a
lower bound of their distance, and so an upper bound of their inner product.

Each vector belongs to the cell of its nearest pivot. A query first meets one
part of its own cell; the k-th score found there is its floor. A cell's ranges
of pivot distances bound all its inner products at once, so the query then goes
only to cells whose bound reaches its floor. There, candidates are evaluated in
the order of their own bounds until none of the rest can enter the k best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import written

STEP = 256


def _pivots(vectors: DataFrame, count: int) -> np.ndarray:
    """Rows of the ``count`` vectors with the smallest hashes, padded to one length."""
    rows = [x[0] for x in vectors.orderBy(F.xxhash64("id"), "id").limit(count).select("vector").collect()]
    out = np.zeros((len(rows), max(map(len, rows), default=0)))
    for k, x in enumerate(rows):
        out[k, :len(x)] = x
    return out


def _matrix(column) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def best_in_block(queries, query_norms, query_far, ids, vectors, norms, far, own, floors, k):
    """For each query yield the places and scores of its ``k`` best rows, ties to the smaller id.

    ``far`` has the pivot distances; ``own`` is each query's id, which is no candidate.
    Rows that score less than a query's floor may be left out.
    """
    for q in range(len(queries)):
        gap = np.abs(far - query_far[q]).max(1) if far.shape[1] else np.zeros(len(ids))
        # Rounding of the distances must not hide a candidate.
        bound = (query_norms[q] + norms - np.maximum(gap * (1 - 1e-9) - 1e-6, 0) ** 2) / 2 + 0.5
        order, places, scores = np.argsort(-bound, kind="stable"), np.zeros(0, int), np.zeros(0)
        for first in range(0, len(order), STEP):
            if bound[order[first]] < (scores[-1] if len(scores) == k else floors[q]):
                break
            new = order[first:first + STEP]
            new = new[ids[new] != own[q]]
            places, scores = np.concatenate([places, new]), np.concatenate([scores, vectors[new] @ queries[q]])
            top = np.lexsort((ids[places], -scores))[:k]
            places, scores = places[top], scores[top]
        yield places, scores


def _measurer(points: np.ndarray):
    """Arrow function: norm, pivot distances and cell of every vector."""
    def measure(batches):
        for batch in batches:
            # Vectors of one length are measured together.
            lengths = batch.column("vector").value_lengths().to_numpy()
            for n in np.unique(lengths):
                part = batch.filter(pa.array(lengths == n))
                x = _matrix(part.column("vector"))
                at = np.pad(points, ((0, 0), (0, max(0, n - points.shape[1]))))[:, :n]
                norms = (x * x).sum(1)
                far = np.sqrt(np.maximum(norms[:, None] + (at * at).sum(1) - 2 * x @ at.T, 0))
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), part.column("vector"), pa.array(norms),
                    pa.FixedSizeListArray.from_arrays(pa.array(far.ravel()), far.shape[1]).cast(pa.list_(pa.float64())),
                    pa.array(far.argmin(1).astype(np.int32)),
                ], ["id", "vector", "norm", "far", "cell"])
    return measure


def cells_in_reach(norms, far, floors, top_norms, nearest, farthest):
    """Whether each query can score its floor or more in each cell.

    A cell is given by its largest norm and its least and greatest distance to each pivot.
    """
    gap = np.maximum(nearest[None] - far[:, None], far[:, None] - farthest[None]).max(2)
    return (norms[:, None] + top_norms - np.maximum(gap * (1 - 1e-9) - 1e-6, 0) ** 2) / 2 + 0.5 >= floors[:, None]


def _searcher(k: int):
    """Arrow function: the best rows of one group of vectors for each query of the same group."""
    def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(asked) and len(rows):
            own, ids = asked.column("id").to_numpy(), rows.column("id").to_numpy()
            found = best_in_block(_matrix(asked.column("vector")), asked.column("norm").to_numpy(), _matrix(asked.column("far")),
                                  ids, _matrix(rows.column("vector")), rows.column("norm").to_numpy(), _matrix(rows.column("far")),
                                  own, asked.column("floor").to_numpy(), k)
            out = [(np.full(len(places), own[q]), ids[places], scores.astype(np.int64)) for q, (places, scores) in enumerate(found)]
        return pa.table({name: np.concatenate([np.zeros(0, np.int64), *[x[i] for x in out]]) for i, name in enumerate(("query_id", "id", "score"))})
    return search


def _best(found: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = 32,
                       block_rows: int = 4096) -> DataFrame:
    """The ``k`` best rows of ``vectors(id, vector)`` for every row of ``queries(id, vector)``.

    ``vector`` holds whole numbers as doubles, exact while products stay under
    2**53. Returns ``query_id, rank, id, score`` with ties to the smaller id. A
    row is no candidate of a query with its own id, and only vectors of equal
    length are compared. Rows with a null id or vector take no part; repeated
    rows count once. Cells and the queries that reach them are dealt into parts
    of about ``block_rows``, and each pair of parts is one group, so no task
    holds a whole table or a whole cell.
    """
    vectors, queries = (x.where("id is not null and vector is not null and size(vector) > 0").dropDuplicates(["id"]) for x in (vectors, queries))
    points = _pivots(vectors, pivots)
    if not len(points):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    measure, places = _measurer(points), range(len(points))
    schema = "id long, vector array<double>, norm double, far array<double>, cell int"
    rows, asked = (written(x.select("id", "vector").mapInArrow(measure, schema).withColumn("length", F.size("vector")), name)
                   for x, name in ((vectors, "measured-vectors"), (queries, "measured-queries")))

    # One row for each pivot at most.
    ranges = [f(F.get("far", F.lit(p))) for f in (F.min, F.max) for p in places]
    cells = sorted(rows.groupBy("cell").agg(F.count(F.lit(1)), F.max("norm"), *ranges).collect())
    names = np.array([c[0] for c in cells], np.int32)
    top_norms = np.array([c[2] for c in cells])
    nearest, farthest = np.array([c[3:] for c in cells]).reshape(len(cells), 2, -1).swapaxes(0, 1)

    def parts(counts: dict[int, int]) -> Column:
        return F.get(F.array(*[F.lit(-(-counts.get(c, 0) // block_rows)).cast("long") for c in places]), F.col("cell"))

    row_parts = parts({c[0]: c[1] for c in cells})
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    dealt = lambda n: F.pmod(F.xxhash64("id"), n)

    def found(asked: DataFrame, first_part: bool) -> DataFrame:
        """Scores of the queries in their ``cell``, or in its first part."""
        asked_parts = parts(dict(asked.groupBy("cell").count().collect()))
        left = asked.where(row_parts > 0).withColumn("asked_part", dealt(asked_parts)).withColumn("part", F.lit(0).cast("long") if first_part else each(row_parts))
        right = rows.where(asked_parts > 0).withColumn("part", dealt(row_parts)).where(F.lit(not first_part) | (F.col("part") == 0)).withColumn("asked_part", each(asked_parts))
        keys = ["length", "cell", "part", "asked_part"]
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_searcher(k), "query_id long, id long, score long")

    def reach(batches):
        for batch in batches:
            near = cells_in_reach(batch.column("norm").to_numpy(), _matrix(batch.column("far")), batch.column("floor").to_numpy(), top_norms, nearest, farthest)
            query, cell = np.nonzero(near)
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(query)).columns, pa.array(names[cell])], [*batch.schema.names, "cell"])

    lowest = F.lit(float("-inf"))
    floors = _best(found(asked.withColumn("floor", lowest), True), k).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("floor"))
    floored = asked.drop("cell").join(floors, "id", "left").withColumn("floor", F.coalesce("floor", lowest)).select("id", "vector", "norm", "far", "length", "floor")
    sent = written(floored.mapInArrow(reach, "id long, vector array<double>, norm double, far array<double>, length int, floor double, cell int"), "sent-queries")
    return _best(found(sent, False), k)
