"""Merkle manifest of a table: one root digest for all rows and a proof for each.

Rows are leaves of one tree per group (say, per source); the trees' roots are
the leaves of a last tree. Up to three nodes that follow one another have their
digests joined and hashed into their parent's.

Trees are worked through in the order of node labels, children before parents.
A priority queue, ordered by label, takes each digest to the parent; a sweep in
reverse order then takes the rest of each proof from parents to leaves. Tasks
hold pieces of ``PIECE`` nodes and a queue for each; what goes from piece to
piece travels through a sorted shuffle, which is the part of the queue that lies
outside memory. So a tree of any size needs one pass for every eight levels.
"""

from __future__ import annotations

import hashlib
import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import numbered
from ..sources.sinks import written
from .textbytes import key_runs

FANOUT = 3
PIECE_LEVELS = 8
PIECE = FANOUT ** PIECE_LEVELS
_NODE = "tree long, pos long, size long, digest string"


def row_digest(*columns) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; null as a dash."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def folded(leaf, proof) -> Column:
    """The root digest that ``leaf`` and its ``proof`` lead to.

    A proof has one word for each level, from the leaf upwards: the digests that
    are hashed together, with a dot in place of the one that comes from below.
    """
    steps = F.filter(F.split(proof, " "), lambda s: s != "")
    return F.aggregate(steps, F.col(leaf) if isinstance(leaf, str) else leaf, lambda below, s: F.sha2(F.replace(s, F.lit("."), below), 256))


def levels_above(size: int) -> int:
    """How many levels lie above ``size`` leaves."""
    levels = 0
    while size > 1:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


def _parent(last_leaf: int, level: int, leaves: int) -> tuple[int, int]:
    """Label of the parent of the node that ends with ``last_leaf``: its own last leaf and level."""
    span = FANOUT ** (level + 1)
    return min(leaves, (last_leaf // span + 1) * span) - 1, level + 1


def sweep_up(digests: list[str], levels: int) -> tuple[str, list]:
    """Digest at the top of ``levels`` levels, and each inner node's label with its children's digests.

    Labels name a node's last leaf, then its level, so children come before
    parents and the queue holds at most a few digests a level.
    """
    queue, inner, top = [], [], digests[0]
    for k, digest in enumerate(digests):
        if levels:
            heapq.heappush(queue, (_parent(k, 0, len(digests)), k, digest))
        while queue and queue[0][0] <= (k, levels):
            label, children = queue[0][0], []
            while queue and queue[0][0] == label:
                children.append(heapq.heappop(queue)[2])
            top = hashlib.sha256("".join(children).encode()).hexdigest()
            inner.append((label, children))
            if label[1] < levels:
                heapq.heappush(queue, (_parent(*label, len(digests)), label[0], top))
    return top, inner


def sweep_down(leaves: int, inner: list, above: str) -> list[str]:
    """Each leaf's proof, given the part ``above`` that belongs to the topmost node.

    Inner nodes come in reverse order of their labels, parents before children.
    """
    proofs = [above] * leaves
    waiting = {inner[-1][0]: above} if inner else {}
    for (last, level), children in reversed(inner):
        rest, width = waiting.pop((last, level)), FANOUT ** (level - 1)
        first = last // (width * FANOUT) * FANOUT
        for k in range(len(children)):
            step = "".join(children[:k]) + "." + "".join(children[k + 1:])
            proof = f"{step} {rest}" if rest else step
            if level == 1:
                proofs[first + k] = proof
            else:
                waiting[min(leaves, (first + k + 1) * width) - 1, level - 1] = proof
    return proofs


def _pieces(batches):
    """Each piece's columns as a table, from batches sorted by piece."""
    for table in key_runs(batches, PIECE):
        key = table.column("key").to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(key)) + 1, [len(key)]])
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield table.slice(a, b - a)


def _sorted_pieces(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("key").sortWithinPartitions("key", "pos")


def _piece_key() -> Column:
    # The numbers that follow a tree's own are free for its pieces.
    return F.col("tree") + F.floor(F.col("pos") / PIECE)


def _climb(nodes: DataFrame) -> DataFrame:
    """The topmost node of each piece."""
    def tops(batches):
        for piece in _pieces(batches):
            tree, size = piece.column("tree")[0].as_py(), piece.column("size")[0].as_py()
            top, _ = sweep_up(piece.column("digest").to_pylist(), min(PIECE_LEVELS, levels_above(size)))
            yield pa.RecordBatch.from_pylist([{"tree": tree, "pos": piece.column("key")[0].as_py() - tree, "size": -(-size // PIECE), "digest": top}])

    return _sorted_pieces(nodes.select(_piece_key().alias("key"), "tree", "pos", "size", "digest")).mapInArrow(tops, _NODE)


def _descend(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with ``proof`` and ``subroot``, from those of the nodes ``above`` their pieces."""
    def proofs(batches):
        for piece in _pieces(batches):
            message, piece = piece.slice(0, 1), piece.slice(1)
            digests = piece.column("digest").to_pylist()
            _, inner = sweep_up(digests, min(PIECE_LEVELS, levels_above(piece.column("size")[0].as_py())))
            found = sweep_down(len(digests), inner, message.column("proof")[0].as_py())
            same = pa.array([message.column("subroot")[0].as_py()] * len(digests), pa.string())
            out = piece.drop_columns(["key", "proof", "subroot"]).append_column("proof", pa.array(found, pa.string())).append_column("subroot", same)
            yield from out.combine_chunks().to_batches()

    messages = above.select((F.col("tree") + F.col("pos")).alias("key"), F.lit(-1).cast("long").alias("pos"), "proof", "subroot")
    schema = nodes.withColumn("proof", F.lit("")).withColumn("subroot", F.lit("")).schema
    return _sorted_pieces(nodes.withColumn("key", _piece_key()).unionByName(messages, allowMissingColumns=True)).mapInArrow(proofs, schema)


def _layers(leaves: DataFrame) -> list[DataFrame]:
    """``leaves`` and the layers of piece tops above them, up to one node for each tree."""
    layers, largest = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        layers.append(written(_climb(layers[-1]), "layer"))
        largest = -(-largest // PIECE)
    return layers


def build_manifest(docs: DataFrame, columns: list[str], group: str = "source", order: str = "doc_id", keep: dict[str, Column] | None = None) -> DataFrame:
    """Digest, tree root, overall root and proof of every row of ``docs``.

    A leaf is the digest of ``columns``; leaves of a ``group`` stand in the order
    of the column ``order``, ties by digest. Null groups form a tree of their own,
    the first. Repeated rows are leaves of their own. Returns ``order``, ``leaf``,
    ``subroot``, ``root``, ``proof`` (see ``folded``) and the columns ``keep``
    names, whose expressions may use all columns of ``docs``. An empty table has no rows.
    """
    row = F.struct(F.col(order).alias("order"), *[c.alias(name) for name, c in (keep or {}).items()])
    # Written once: the texts are hashed a single time, later steps sort digests only.
    rows = written(docs.select(F.col(group).alias("group"), row.alias("row"), row_digest(*columns).alias("digest")), "leaves")
    leaves = written(numbered(rows, F.col("group"), [F.col("row.order").asc_nulls_first(), F.col("digest")]).drop("group"), "leaves")
    trees = _layers(leaves)
    tops = trees[-1].select(F.col("tree").alias("below"), "digest")
    whole = _layers(written(numbered(tops, F.lit(0), [F.col("below")]), "subroots"))
    root = whole[-1].first()
    proofs = whole[-1].withColumn("proof", F.lit("")).withColumn("subroot", F.lit(""))
    for layer in reversed(whole[:-1]):
        proofs = _descend(layer, proofs)
    if len(whole) == 1:  # at most one tree, whose root is the root of all
        proofs = whole[0].withColumn("proof", F.lit(""))
    proofs = proofs.select(F.col("below").alias("tree"), F.lit(0).cast("long").alias("pos"), "proof", F.col("digest").alias("subroot"))
    for layer in reversed(trees[:-1]):
        proofs = _descend(layer, proofs)
    if len(trees) == 1:
        proofs = leaves.join(proofs.drop("pos"), "tree")
    return proofs.select(F.col("row.order").alias(order), F.col("digest").alias("leaf"), "subroot", F.lit(root.digest if root else None).alias("root"), "proof",
                         *[F.col("row")[name].alias(name) for name in keep or {}])


def check_received(docs: DataFrame, columns: list[str], received: list[str], group: str = "source", order: str = "doc_id") -> DataFrame:
    """Check what was received against the manifest of the originals, row by row.

    ``columns`` hold the original row and ``received``, in the same order, what
    arrived. A row is verified if its received values and its proof lead to the root.
    """
    rows = build_manifest(docs, columns, group, order, {"received": row_digest(*received)})
    return (rows.withColumn("folded_root", folded("received", F.col("proof")))
            .select(order, "leaf", "subroot", "root", F.sha2(F.translate("proof", " .", ""), 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
