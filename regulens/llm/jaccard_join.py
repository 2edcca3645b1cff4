"""Near-duplicate texts by Jaccard similarity of their word shingles.

Every shingle is hashed into one of ``GROUPS`` groups; a text's counts per group
are a point. Two texts share at most the sum of the smaller count in each
group, so points bound the overlap without the shingle sets. Points are joined
through small R-trees:

1. Texts that can reach the threshold share one of their smallest shingle
   hashes, so those hashes deal the points into buckets. Large buckets are cut
   into blocks, one task for each pair of blocks.
2. In a bucket, leaves of neighbouring points carry their bounding boxes. Leaf
   pairs whose boxes cannot reach the threshold are skipped, then point pairs.
3. Surviving pairs only say which texts must meet. Texts that survivors join,
   directly or through others, meet with their whole shingle sets, where each
   link is verified exactly. Pairs that are already joined are not compared
   again, so large groups of copies do not expand into all their pairs.

Texts with the same shingle set are one node throughout. Nodes are named by
64-bit sums of shingle hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..sources.sinks import written
from .textbytes import key_runs, mix, shingles, text_slices

GROUPS = 128
LEAF = 48
BUCKET_BLOCK = 4096
SET_BLOCK = 2048
_FULL = np.iinfo(np.uint8).max


def _node(hashes: np.ndarray) -> int:
    return int(mix(hashes).sum(dtype=np.uint64).astype(np.int64))


def _counts(hashes: np.ndarray) -> np.ndarray:
    counts = np.bincount((hashes >> np.uint64(57)).astype(np.int64), minlength=GROUPS)
    return np.minimum(counts, _FULL).astype(np.uint8)


def _sketcher(words: int, percent: int):
    """Arrow function: set size, node, point and smallest hashes of every text."""
    def sketch(batches):
        for batch in batches:
            sizes, nodes, points, firsts = [], [], [], []
            for _, data, offsets in text_slices(batch):
                for h in shingles(data, offsets, words):
                    n = len(h)
                    sizes.append(n)
                    nodes.append(_node(h) if n else None)
                    points.append(_counts(h).tobytes())
                    # A set this small is linked with equal sets only.
                    links = (100 - percent) * n >= percent
                    firsts.append(h[:n - -(-percent * n // 100) + 1].view(np.int64) if links else h[:0].view(np.int64))
            ends = np.cumsum([0, *map(len, firsts)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                pa.array(points, pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *firsts]))),
            ], ["id", "n", "node", "point", "firsts"])
    return sketch


def _reach(shared, a, b, percent):
    """Whether sets of sizes ``a`` and ``b`` with ``shared`` common members are similar enough."""
    return shared * (100 + percent) >= percent * (a + b)


def _candidates(sizes: np.ndarray, points: np.ndarray, i: np.ndarray, j: np.ndarray, percent: int):
    """The index pairs ``(i, j)`` whose points allow the threshold."""
    shared = np.minimum(points[i], points[j]).sum(1)
    keep = _reach(shared, sizes[i], sizes[j], percent)
    return i[keep], j[keep]


def _open(sizes_a, sizes_b, labels_a, labels_b, percent):
    """Whether pairs of these sizes can be similar enough and are not joined yet."""
    return _reach(np.minimum(sizes_a, sizes_b), sizes_a, sizes_b, percent) & (labels_a != labels_b)


def point_pairs(sizes: np.ndarray, points: np.ndarray, percent: int, labels: np.ndarray, node: np.ndarray):
    """Yield arrays of index pairs whose points allow the threshold, by an R-tree of one level.

    ``points`` has the members a count could not hold as its last column.
    ``labels[node]`` names each point's component; the caller may join labels
    between two yields, and pairs within one component are left out.
    """
    order = np.lexsort((points[:, 1], points[:, 0], sizes))
    leaves = [order[k:k + LEAF] for k in range(0, len(order), LEAF)]
    tops = np.array([points[x].max(0) for x in leaves])
    least = np.array([sizes[x].min() for x in leaves])
    for k, leaf in enumerate(leaves):
        bound = np.minimum(tops[k], tops[k:]).sum(1)
        for other in np.flatnonzero(_reach(bound, least[k], least[k:], percent)) + k:
            right = leaves[other]
            i, j = np.nonzero(_open(sizes[leaf][:, None], sizes[right][None], labels[node[leaf]][:, None], labels[node[right]][None], percent))
            keep = i < j if other == k else slice(None)
            if len(i[keep]):
                yield _candidates(sizes, points, leaf[i[keep]], right[j[keep]], percent)


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the component of each ``a`` with that of its ``b``."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        open_ = low < high
        if not open_.any():
            return
        np.minimum.at(labels, high[open_], low[open_])
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _point_linker(percent: int):
    """Arrow function: links that join the same nodes as all pairs the points allow."""
    def link(batches):
        for table in key_runs(batches, 40_000):
            key, sizes = table.column("key").to_numpy(), table.column("n").to_numpy()
            names, node = np.unique(table.column("node").to_numpy(), return_inverse=True)
            points = np.frombuffer(b"".join(table.column("point").to_pylist()), np.uint8).reshape(-1, GROUPS).astype(np.int32)
            points = np.column_stack([points, sizes - points.sum(1)])
            borders = np.flatnonzero(np.r_[True, key[1:] != key[:-1], True])
            labels, lengths = np.arange(len(names)), np.diff(borders)
            small = np.repeat(lengths <= LEAF, lengths)
            for step in range(1, min(LEAF, int(lengths.max()))):
                i = np.flatnonzero((key[step:] == key[:-step]) & small[step:])
                if not len(i):
                    break
                i = i[_open(sizes[i], sizes[i + step], labels[node[i]], labels[node[i + step]], percent)]
                i, j = _candidates(sizes, points, i, i + step, percent)
                _join(labels, node[i], node[j])
            for k in np.flatnonzero(lengths > LEAF):
                rows = np.arange(borders[k], borders[k + 1])
                for i, j in point_pairs(sizes[rows], points[rows], percent, labels, node[rows]):
                    _join(labels, node[rows[i]], node[rows[j]])
            moved = np.flatnonzero(labels != np.arange(len(names)))
            yield pa.RecordBatch.from_arrays([pa.array(names[moved]), pa.array(names[labels[moved]])], ["a", "b"])
    return link


def _set_linker(words: int, percent: int):
    """Arrow function: exact links between the texts of each key, enough to join all that are linked."""
    def link(batches):
        for table in key_runs(batches, 1000):
            sets: dict[int, dict[int, np.ndarray]] = {}
            for batch in table.to_batches():
                keys = batch.column("key").to_pylist()
                for first, data, offsets in text_slices(batch):
                    for k, h in enumerate(shingles(data, offsets, words)):
                        sets.setdefault(keys[first + k], {})[_node(h) if len(h) else 0] = h
            out = []
            for group in sets.values():
                names, members = list(group), list(group.values())
                sizes = np.array([len(h) for h in members])
                # Whole sets are at hand here, so longer texts get finer groups.
                bits = int(np.clip(np.ceil(np.log2(max(1, sizes.max()) / 4)), 7, 11))
                points = np.array([np.bincount((h >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits) for h in members], np.int32)
                labels = np.arange(len(names))
                for i, j in point_pairs(sizes, points, percent, labels, np.arange(len(names))):
                    for a, b in zip(i.tolist(), j.tolist(), strict=True):
                        if labels[a] != labels[b]:
                            both = np.concatenate([members[a], members[b]])
                            both.sort(kind="stable")
                            if _reach(int((both[1:] == both[:-1]).sum()), sizes[a], sizes[b], percent):
                                labels[labels == labels[b]] = labels[a]
                                out.append((names[a], names[b]))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], pa.int64()) for k in (0, 1)], ["a", "b"])
    return link


def _in_blocks(rows: DataFrame, key: str, count: str, block: int) -> DataFrame:
    """Give rows a ``key`` so that any two of the old key meet under one, ``2 * block`` rows or so at most."""
    blocks = F.ceil(F.col(count) / block)
    own = F.pmod(F.xxhash64("node"), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    return (rows.withColumn("_own", own).withColumn("_other", other)
            .withColumn("key", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")))
            .drop("_own", "_other", key, count))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Words are lower-cased (A-Z) and split at ASCII white space. A text with fewer
    words has its whole word sequence as its one shingle. Returns one row per
    row of ``docs``: the id, ``n_shingles`` and ``component_id``, the smallest id
    reachable over links. Null, empty and blank texts have no shingles and are
    linked with nothing; rows with a null id are returned with a null component.
    Repeated rows are in one component. Other columns are not read.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketch = written(texts.mapInArrow(
        _sketcher(words, percent), "id long, n long, node long, point binary, firsts array<long>"), "sketches")
    known = sketch.where("id is not null and node is not null")

    firsts = known.select("node", F.explode("firsts").alias("first"))
    # Copies of a text share many hashes; of buckets with the same members one is enough.
    members = F.try_sum(F.shiftright(F.xxhash64("node"), 20))
    shared = (firsts.groupBy("first").agg(F.min("node").alias("low"), F.max("node").alias("high"),
                                          F.count(F.lit(1)).alias("rows"), members.alias("members"))
              .where("low < high").groupBy("low", "high", "rows", F.coalesce("members", "first")).agg(F.min("first").alias("first"))
              .select("first", "rows"))
    points = known.select("node", "n", "point").distinct()
    buckets = firsts.join(shared, "first").distinct().join(points, "node")
    maybe = (_in_blocks(buckets, "first", "rows", BUCKET_BLOCK).repartition("key").sortWithinPartitions("key")
             .mapInArrow(_point_linker(percent), "a long, b long"))

    meet = connected_components(maybe)
    sizes = meet.groupBy("component").agg(F.count(F.lit(1)).alias("rows"))
    chosen = known.groupBy("node").agg(F.min("id").alias("id")).join(meet, "node").join(sizes, "component")
    whole = _in_blocks(chosen.join(texts, "id"), "component", "rows", SET_BLOCK)
    links = (whole.select("key", "text").repartition("key").sortWithinPartitions("key")
             .mapInArrow(_set_linker(words, percent), "a long, b long"))

    groups = written(connected_components(links), "groups")
    members = sketch.select("id", "n", F.when(F.col("id").isNotNull(), F.col("node")).alias("node")).join(groups, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    least = members.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return members.join(least, "component", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))
