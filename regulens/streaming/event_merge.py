"""Merge newly loaded inspection and violation rows into the stored event table.

Rows are taken batch by batch of ``loaded_at`` and merged by ``(feed, event_id)``.
Rows that share an id are copies, so a batch adds only ids the table lacks:
applying a batch twice, or batches in any order, gives the same table. Each batch
is a new part of the table and no earlier part is rewritten. The highest
``loaded_at`` merged so far is committed with the batch; a later run, or one
restarted after a stop, reads only rows loaded since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import mdy_year
from ..sources.sinks import VersionedStore, new_path
from ..sources.tables import Tables

KEYS = ["feed", "event_id"]
COLUMNS = ["feed", "event_id", "registry_id", "program", "source_id", "raw_date", "year", "loaded_at"]
EVENT_SCHEMA = ("feed string, event_id bigint, registry_id string, program string, source_id string, "
                "raw_date string, year int, loaded_at timestamp")


def event_rows(tables: Tables) -> DataFrame:
    """Inspection and violation rows in the stored event table's shape."""
    ins = tables.inspection_records.select(
        F.lit("inspection").alias("feed"), F.col("activity_id").alias("event_id"), "registry_id",
        "program", "source_id", F.col("activity_date").alias("raw_date"), "loaded_at")
    vio = tables.violation_records.select(
        F.lit("violation").alias("feed"), F.col("violation_id").alias("event_id"), "registry_id",
        "program", "source_id", F.col("violation_date").alias("raw_date"), "loaded_at")
    return (ins.unionByName(vio)
            .withColumn("year", mdy_year("raw_date"))
            .withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))
            .select(*COLUMNS))


def stored_events(store: VersionedStore) -> DataFrame:
    """The event table: the parts that all merged batches added."""
    # One log row for each batch, however many events it holds.
    parts = [f"{r.path}/events" for r in store.log().select("path").collect()]
    if not parts:
        return store.spark.createDataFrame([], EVENT_SCHEMA)
    return store.spark.read.schema(EVENT_SCHEMA).parquet(*parts)


def merged_until(store: VersionedStore):
    """The ``loaded_at`` up to which all rows are merged; None before the first batch."""
    return store.read("merged_until").first()[0] if store.latest() else None


def merge_batch(store: VersionedStore, batch: DataFrame, label: str, until=None) -> int:
    """Add the batch's new ids to the event table; with ``until``, also note that all rows up to it are merged."""
    fresh = batch.dropDuplicates(KEYS).join(stored_events(store).select(*KEYS), KEYS, "left_anti").select(*COLUMNS)
    mark = store.spark.createDataFrame([(until or merged_until(store),)], "loaded_at timestamp")
    return store.commit({"events": fresh, "merged_until": mark}, label, partition_by=())


def merge_in_batches(spark: SparkSession, rows: DataFrame, store_dir: str, bounds: list) -> DataFrame:
    """Merge ``rows`` in ``loaded_at`` batches ending at each of ``bounds`` (ascending)."""
    store = VersionedStore(spark, store_dir)
    lower = merged_until(store)
    for upper in bounds:
        if lower is None or upper >= lower:
            merge_batch(store, _since(rows, lower).where(F.col("loaded_at") <= F.lit(upper)), f"loaded_at <= {upper}", upper)
            lower = upper
    return stored_events(store)


def _since(rows: DataFrame, lower) -> DataFrame:
    # Rows loaded at the very moment of the last bound may have come after it was merged.
    return rows if lower is None else rows.where(F.col("loaded_at") >= F.lit(lower))


def incremental_event_merge(spark: SparkSession, base_dir: str, store_dir: str | None = None,
                            batches: int = 4) -> DataFrame:
    """Merge inspection and violation rows loaded since the last run in ``batches`` batches; return the table."""
    store_dir = store_dir or new_path(spark, "event-merge")
    rows = _since(event_rows(Tables(spark, base_dir)), merged_until(VersionedStore(spark, store_dir)))
    cuts = [i / batches for i in range(1, batches)]
    edges = rows.agg(F.percentile_approx("loaded_at", cuts, 10000).alias("q"),
                     F.max("loaded_at").alias("hi")).first()
    bounds = sorted({*(edges["q"] or []), edges["hi"]} - {None})
    return merge_in_batches(spark, rows, store_dir, bounds)
