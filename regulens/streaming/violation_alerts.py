"""One alert per facility and program once three violation days fall within a year, from two streams.

Violation records and discharge reports arrive as streams, in any order and however
late. A batch shrinks to the earliest load time of each facility's violation days.
These days are kept, and the alerts of the facilities in the batch are worked out
from all their days so far. More days can only make an alert earlier, so the
earliest of a facility's alerts holds. A batch applied again, after a stop or with
a new checkpoint, changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import mdy_date, quarter_end
from ..operators.events import effluent_total
from ..sources.sinks import new_path
from ..sources.tables import SCHEMAS, read_table, table_path

SITE = ["registry_id", "program"]
DAYS = 3
SPAN = 365
DAY_SCHEMA = "registry_id string, program string, day int, loaded_at timestamp_ntz"
ALERT_SCHEMA = "registry_id string, program string, alerted_at timestamp_ntz"


def violation_days(violations: DataFrame, effluent: DataFrame) -> DataFrame:
    """``(registry_id, program, day, loaded_at)`` of each row that shows a violation on a known day."""
    dated = violations.select(*SITE, F.unix_date(mdy_date("violation_date")).alias("day"), "loaded_at")
    reports = effluent.where(effluent_total() > 0).select("registry_id", F.lit("CWA").alias("program"), F.unix_date(quarter_end("yearqtr")).alias("day"), "loaded_at")
    return dated.union(reports).where("day is not null")


def alerts(days: DataFrame) -> DataFrame:
    """When each facility and program first showed ``DAYS`` violation days within ``SPAN`` days.

    The third-earliest load time among the days from one day on is when that
    stretch held three of them; a facility has at most one row per calendar day.
    """
    distinct = days.groupBy(*SITE, "day").agg(F.min("loaded_at").alias("loaded_at"))
    ahead = Window.partitionBy(*SITE).orderBy("day").rangeBetween(0, SPAN)
    full = F.try_element_at(F.array_sort(F.collect_list("loaded_at").over(ahead)), F.lit(DAYS))
    return distinct.withColumn("full", full).groupBy(*SITE).agg(F.min("full").alias("alerted_at")).where("alerted_at is not null")


def _read(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def table_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A raw table as a stream of its files; the table is one file in ``base_dir`` or a folder of part files."""
    path = table_path(base_dir, name)
    file_name = path.rsplit("/", 1)[1]
    one_file = any(f.rsplit("/", 1)[1] == file_name for f in read_table(spark, base_dir, name).inputFiles())
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", file_name if one_file else "*.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(base_dir if one_file else path)


def run_alerts(violations: DataFrame, effluent: DataFrame, work_dir: str) -> DataFrame:
    """Process what has arrived on both streams and return all alerts so far.

    ``work_dir`` holds the days, the alerts and the streams' checkpoint; a later
    call with the same folder goes on where the last one ended.
    """
    spark = violations.sparkSession

    def keep(batch: DataFrame, _: int) -> None:
        fresh = batch.groupBy(*SITE, "day").agg(F.min("loaded_at").alias("loaded_at")).persist()
        fresh.write.mode("append").parquet(f"{work_dir}/days")
        touched = _read(spark, f"{work_dir}/days", DAY_SCHEMA).join(fresh.select(*SITE).distinct(), SITE, "left_semi")
        alerts(touched).write.mode("append").parquet(f"{work_dir}/alerts")
        fresh.unpersist()

    query = (violation_days(violations, effluent).writeStream.foreachBatch(keep)
             .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return _read(spark, f"{work_dir}/alerts", ALERT_SCHEMA).groupBy(*SITE).agg(F.min("alerted_at").alias("alerted_at"))


def violation_alerts(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Alerts over the violation records and discharge reports of ``base_dir``, with each known facility's state."""
    found = run_alerts(table_stream(spark, base_dir, "violation_records"), table_stream(spark, base_dir, "effluent_reports"), work_dir or new_path(spark, "alerts"))
    states = read_table(spark, base_dir, "facility_registry").select("registry_id", F.col("fac_state").alias("state"))
    return found.join(states, "registry_id").select("registry_id", "program", "state", F.col("alerted_at").cast("timestamp").alias("alerted_at"))
