"""Mixes documents from a tree of sources to target weights.

The tree has one level per column, such as domain, language and source. A token
budget runs down the tree: each node splits its share among its children by
weight. A child that cannot use its part, even when it is repeated the allowed
number of times, leaves the shortage to its siblings; only what a whole branch
cannot use reaches the branch's own siblings. Every leaf then gives whole
epochs and a token prefix of one more epoch, in an order drawn from a seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import written

WORD_BORDER = r"(?<=\S)(?=\s)"
_BUCKET_SHIFT = 52  # the order hash's first 12 bits: 4096 buckets for each leaf


def word_count(text: Column) -> Column:
    """Number of words split at white space; 0 without a text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def split_budget(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Add ``share`` to ``nodes(..., weight, room, budget)``: the parent's budget split by weight.

    No share is over the node's room; the rest goes to siblings by weight. The
    budget must not be over the siblings' room together.
    """
    siblings = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    # Nodes fill up in the order of room for each unit of weight.
    earlier = siblings.orderBy("_ratio", "_name").rowsBetween(Window.unboundedPreceding, -1)
    nodes = nodes.withColumn("_ratio", F.col("room") / F.col("weight"))
    weight_left = F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    full = F.coalesce(F.sum("room").over(earlier), F.lit(0.0)) + F.col("_ratio") * weight_left <= F.col("budget")
    nodes = nodes.withColumn("_full", full)
    level = (F.col("budget") - F.coalesce(F.sum(F.when(F.col("_full"), F.col("room"))).over(siblings), F.lit(0.0))) / F.sum(
        F.when(~F.col("_full"), F.col("weight"))).over(siblings)
    return nodes.withColumn("share", F.when(F.col("_full"), F.col("room")).otherwise(F.col("weight") * level)).drop("_ratio", "_full")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float, max_epochs: int) -> DataFrame:
    """Add ``share``, the tokens to take, to ``leaves(*levels, tokens)``.

    ``weights`` has a weight for values of each level, 1 where it names none.
    Leaves under a weight of 0 get nothing and are left out.
    """
    def weight(level: str) -> Column:
        out = F.lit(1.0)
        for value, w in weights.get(level, {}).items():
            out = F.when(F.col(level) == value, F.lit(float(w))).otherwise(out)
        return out

    usable = leaves.withColumn("room", F.col("tokens") * F.lit(float(max_epochs))).where("tokens > 0")
    for level in levels:
        usable = usable.where(weight(level) > 0)
    total = usable.agg(F.sum("room")).first()[0] or 0.0
    parents = None
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        nodes = usable.groupBy(*path).agg(F.sum("room").alias("room")).withColumn("weight", weight(path[-1])).withColumn("_name", F.col(path[-1]))
        nodes = nodes.withColumn("budget", F.lit(min(float(budget), total))) if parents is None else nodes.join(parents, path[:-1])
        parents = split_budget(nodes, path[:-1]).select(*path, F.col("share").alias("budget"))
    return usable.drop("room").join(parents.withColumnRenamed("budget", "share"), levels)


def mix_sources(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], id_column: str = "doc_id",
                text_column: str = "text", budget_share: float = 1.0, max_epochs: int = 4, seed: int = 1) -> DataFrame:
    """Rows of ``docs`` chosen so that tokens follow the weights of the source tree.

    ``levels`` names the tree's levels from the root and says how to read them;
    null values are a branch of their own. The budget is ``budget_share`` times
    the tokens of ``docs``; a token is a word. A row is returned once per epoch
    in which it is taken, with ``epoch`` and ``taken_tokens``. The last document
    of a leaf's prefix is cut after the tokens that still fit. Rows without words
    are never taken. Repeated rows share one place in the order, and a cut is
    split evenly among them.
    """
    names = [f"_level_{k}" for k in range(len(levels))]
    placed = docs.withColumns({n: F.coalesce(x.cast("string"), F.lit("\0null")) for n, x in zip(names, levels.values(), strict=True)} | {"_tokens": word_count(F.col(text_column))})
    counted = written(placed.select(*names, F.col(id_column).cast("string").alias("id"), F.col("_tokens").alias("tokens")).where("tokens > 0"), "tokens")

    leaves = written(counted.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "leaves")
    budget = budget_share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    renamed = {n: weights.get(level, {}) for n, level in zip(names, levels, strict=True)}
    shares = leaf_budgets(leaves, names, renamed, budget, max_epochs)
    # Rounding keeps a share that fills whole epochs from ending just below them.
    share = F.floor(F.round("share", 3))
    plan = written(shares.withColumn("epochs", F.floor(share / F.col("tokens"))).withColumn("rest", share - F.col("epochs") * F.col("tokens"))
                   .select(*names, "epochs", "rest"), "shares")

    def place(epoch: Column, id_: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch.cast("long"), id_)

    # The prefix ends in one bucket of each leaf; only that bucket's rows are put in order.
    ordered = counted.join(plan, names).withColumn("place", place(F.col("epochs") + 1, F.col("id"))).withColumn("bucket", F.shiftright("place", _BUCKET_SHIFT))
    leaf = Window.partitionBy(*names)
    before = lambda w: F.coalesce(F.sum("tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    buckets = (ordered.groupBy(*names, "bucket", "rest").agg(F.sum("tokens").alias("tokens")).withColumn("before", before(leaf.orderBy("bucket")))
               .where("before <= rest and rest < before + tokens").select(*names, "bucket", F.col("before").alias("earlier")))
    ends = (ordered.join(buckets, [*names, "bucket"]).groupBy(*names, "place", "rest", "earlier").agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("copies"))
            .withColumn("before", F.col("earlier") + before(leaf.orderBy("place"))).where("before <= rest and rest < before + tokens")
            .select(*names, F.col("place").alias("_end"), F.floor((F.col("rest") - F.col("before")) / F.col("copies")).alias("_cut")))
    plan = written(plan.join(ends, names, "left").select(*names, F.col("epochs").alias("_epochs"), "_end", "_cut"), "mixture")

    own = place(F.col("_epochs") + 1, F.col(id_column).cast("string"))
    taken = (F.when(F.col("epoch") <= F.col("_epochs"), F.col("_tokens")).when(own < F.col("_end"), F.col("_tokens"))
             .when(own == F.col("_end"), F.least("_cut", "_tokens")).otherwise(F.lit(0)))
    text = F.col(text_column)
    cut = F.array_join(F.slice(F.split(text, WORD_BORDER), F.lit(1), F.greatest(F.col("taken_tokens").cast("int"), F.lit(0))), "")
    return (placed.drop("epoch", "taken_tokens").join(plan, names).withColumn("epoch", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_epochs") + 1)))
            .withColumn("taken_tokens", taken).where("taken_tokens > 0")
            .withColumn(text_column, F.when(F.col("taken_tokens") < F.col("_tokens"), cut).otherwise(text))
            .drop(*names, "_tokens", "_epochs", "_end", "_cut"))
