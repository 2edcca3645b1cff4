"""Versioned Parquet store for summary tables, and merge helpers.

Parquet has no MERGE, and a job must never overwrite a path it is reading. The
store therefore writes every change as a new version folder and records it in
a small append-only log; readers take the latest committed version. Nothing a
previous run wrote is ever deleted or overwritten, so a failed or repeated run
leaves the last committed version intact.

A version names the folders that hold each table's rows. So it can take tables
over from the version before, or replace one state's rows, without writing the
rest again.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("schemas", T.ArrayType(T.StringType())),
    # The folders each table's rows lie in: those of one state alone, or all but the states replaced since.
    T.StructField("parts", T.MapType(T.StringType(), T.ArrayType(T.StructType([
        T.StructField("path", T.StringType()), T.StructField("state", T.StringType()),
        T.StructField("without", T.ArrayType(T.StringType()))])))),
])


def scratch_root(spark: SparkSession) -> str:
    """Shared working folder: the cluster's ``spark.checkpoint.dir``.

    Only when the session names none and runs in local mode is a fresh local
    folder created and installed as the session's checkpoint folder; on a
    cluster a folder only the driver's machine sees would lose executors'
    output, so the setting is required there.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        current = tempfile.mkdtemp(prefix="regulens-")
        spark.conf.set("spark.checkpoint.dir", current)
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the working folder for one run's output."""
    return f"{scratch_root(spark)}/regulens/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the session's shared checkpoint folder and read back.

    Later steps then restart from files that every executor can read.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def upsert(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` plus rows of ``old`` whose key ``new`` does not hold.

    Applying the same ``new`` twice gives the same table, so reruns are safe.
    """
    return old.join(new.select(*keys).distinct(), keys, "left_anti").unionByName(new)


class VersionedStore:
    """A folder of table versions with an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"

    def log(self) -> DataFrame:
        """The commit log; empty only if the store has none yet. Any other read error is raised."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def latest(self):
        """The newest log row, or None for an empty store."""
        return self.log().orderBy(F.col("version").desc()).first()

    def read(self, table: str, version=None) -> DataFrame:
        row = self.latest() if version is None else (
            self.log().where(F.col("version") == version).first())
        if row is None or table not in row["tables"]:
            raise KeyError(f"table {table} is not in the store version")
        # The logged schema lets an empty table (a folder with no data files) be read.
        schema = T.StructType.fromJson(json.loads(row["schemas"][list(row["tables"]).index(table)]))
        frames = []
        for part in self._parts(row, table):
            rows = self.spark.read.schema(schema).parquet(part["path"])
            frames.append(rows.where(~F.col("state").isin(part["without"])) if part["without"] else rows)
        return reduce(DataFrame.unionByName, frames)

    @staticmethod
    def _parts(row, table: str) -> list[dict]:
        known = (row["parts"] or {}).get(table)
        return [p.asDict() for p in known] if known else [{"path": f"{row['path']}/{table}", "state": None, "without": []}]

    def tables(self) -> list[str]:
        row = self.latest()
        return list(row["tables"]) if row else []

    def commit(self, tables: dict[str, DataFrame], label: str, partition_by: tuple[str, ...] = ("scheme",),
               keep: tuple[str, ...] = (), state: str | None = None) -> int:
        """Write ``tables`` as a new version and log it; returns the version.

        The version also has the tables named in ``keep``, as they are. With
        ``state``, the rows written replace that state's rows of a table; its other
        rows stay in the files where they are.
        """
        row = self.latest()
        version = (row["version"] + 1) if row else 1
        path = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        old = dict(zip(row["tables"], row["schemas"], strict=True)) if row else {}
        parts = {name: self._parts(row, name) for name in keep if name in old}
        schemas = {name: old[name] for name in parts}
        for name, df in tables.items():
            cols = [c for c in partition_by if c in df.columns]
            # The rebalance hint lets adaptive execution size the output
            # partitions: a small table becomes one file, a large one many
            # files of the advisory size, and no partition value is forced
            # into a single task.
            writer = df.hint("rebalance", *cols).write.mode("errorifexists")
            if cols:
                writer = writer.partitionBy(*cols)
            writer.parquet(f"{path}/{name}")
            others = [p | {"without": sorted({*p["without"], state})} for p in self._parts(row, name) if p["state"] != state] if state and name in old else []
            parts[name] = [*others, {"path": f"{path}/{name}", "state": state, "without": []}]
            schemas[name] = df.schema.json()
        names = sorted(parts)
        entry = self.spark.createDataFrame(
            [(version, label, names, path, None, [schemas[n] for n in names], parts)], LOG_SCHEMA
        ).withColumn("committed_at", F.current_timestamp())
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return version

    def manifest(self) -> DataFrame:
        """Rows per table (and scheme, when the table has one) of the latest version."""
        parts = []
        for name in self.tables():
            df = self.read(name)
            scheme = F.col("scheme") if "scheme" in df.columns else F.lit(None).cast("string")
            parts.append(df.groupBy(F.lit(name).alias("table"), scheme.alias("scheme"))
                         .agg(F.count(F.lit(1)).alias("rows")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
