"""Yearly inspection counts per state and program, kept current from a stream of records.

The stream reads inspection record files as they land. Every row is accepted
however late it arrives (no watermark drops rows): a row simply updates the
count of its event year. Repeated deliveries of one ``activity_id`` count
once, even across micro-batches, through Spark's stateful de-duplication,
whose state lives in the checkpoint. Each micro-batch upserts the changed
counts into a versioned Parquet table; a batch already committed is
skipped, so a restart from the checkpoint neither loses nor double-counts. A
new checkpoint numbers its batches anew, so batches are named by both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import mdy_year
from ..sources.sinks import VersionedStore, new_path, upsert
from ..sources.tables import SCHEMAS, read_table, table_path

KEYS = ["state", "program", "year"]
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def inspection_count_stream(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Streaming aggregate of distinct inspections per state, program and event year."""
    distinct = records.select("activity_id", "registry_id", "program", "activity_date") \
        .dropDuplicates(["activity_id"])
    dated = distinct.withColumn("year", mdy_year("activity_date")).where(F.col("year").isNotNull())
    states = registry.select("registry_id", F.col("fac_state").alias("state"))
    return (dated.join(states, "registry_id").groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("inspections")))


def _upsert_batch(store: VersionedStore):
    def write(batch: DataFrame, batch_id: int) -> None:
        # The query's id is kept in the checkpoint and changes with it.
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        label = f"batch {batch_id} of {query}"
        if store.log().where(F.col("label") == label).limit(1).count():
            return
        try:
            current = store.read("counts")
        except KeyError:
            current = batch.sparkSession.createDataFrame([], batch.schema)
        store.commit({"counts": upsert(current, batch, KEYS)}, label, partition_by=())
    return write


def run_inspection_counts(spark: SparkSession, source_dir: str, registry: DataFrame, store_dir: str,
                          checkpoint: str, file_glob: str = "inspection_records*.parquet",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every inspection file available under ``source_dir`` and return the counts table.

    The de-duplication state holds every id seen; unless the session names a
    state store, the RocksDB store keeps it on disk instead of the JVM heap.
    """
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    reader = (spark.readStream.schema(SCHEMAS["inspection_records"])
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = reader.parquet(source_dir)
    store = VersionedStore(spark, store_dir)
    query = (inspection_count_stream(records, registry).writeStream
             .outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_upsert_batch(store))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return store.read("counts")


def streaming_inspection_counts(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the inspection records of ``base_dir`` into the running counts table."""
    work_dir = work_dir or new_path(spark, "inspection-stream")
    registry = read_table(spark, base_dir, "facility_registry")
    # The table is one file in the tables' folder or a folder of part files.
    table = table_path(base_dir, "inspection_records")
    name = table.rsplit("/", 1)[1]
    one_file = any(f.rsplit("/", 1)[1] == name for f in read_table(spark, base_dir, "inspection_records").inputFiles())
    return run_inspection_counts(spark, base_dir if one_file else table, registry, f"{work_dir}/counts",
                                 f"{work_dir}/checkpoint", name if one_file else "*.parquet")
