"""Places of rows in a sorted order, without bringing a group's rows together in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import written


def numbered(rows: DataFrame, group: Column, order: list[Column]) -> DataFrame:
    """``rows`` with their place ``pos`` in their group (from 0), its ``size`` and its number ``tree``.

    Groups, nulls first, and the rows within them are sorted over all tasks; counts
    per task and group give each part its first place. A group's number is the
    place of its first row among all rows, give or take gaps between tasks: larger
    for later groups, and followed by as many free numbers as the group has rows.
    Columns of these names are replaced.
    """
    rows = rows.drop("tree", "pos", "size")
    keys = [F.col("_group").asc_nulls_first(), *order]
    placed = written(rows.withColumn("_group", group).repartitionByRange(*keys).sortWithinPartitions(*keys)
                     .withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()), "ordered")
    whole = Window.partitionBy("_group")
    runs = (placed.groupBy("_group", "_part").agg(F.min("_at").alias("_start"), F.count("*").alias("_n"))
            .select(F.col("_group").alias("_g"), F.col("_part").alias("_p"), "_start", F.min("_start").over(whole).alias("tree"), F.sum("_n").over(whole).alias("size"),
                    (F.sum("_n").over(whole.orderBy("_part")) - F.col("_n")).alias("_before")))
    return (placed.join(runs, F.col("_group").eqNullSafe(F.col("_g")) & (F.col("_part") == F.col("_p")))
            .withColumn("pos", F.col("_at") - F.col("_start") + F.col("_before")).drop("_group", "_part", "_at", "_g", "_p", "_start", "_before"))
