"""Explicit schemas and readers for the raw input tables.

Every raw table is read with a fixed schema, so a changed or damaged upstream
file fails loudly instead of silently changing types. Readers return lazy
DataFrames; Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _D, _I, _L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()
_TS = T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_MEMBER = T.StructType([
    T.StructField("name", _S), T.StructField("bioguide", _S),
    T.StructField("rank", _I), T.StructField("start_date", _S),
])

SCHEMAS: dict[str, T.StructType] = {
    "facility_registry": _schema(
        ("registry_id", _S), ("fac_name", _S), ("fac_state", _S), ("fac_county", _S),
        ("dfr_url", _S), ("fac_lat", _D), ("fac_long", _D), ("fac_active_flag", _S),
        ("air_flag", _S), ("npdes_flag", _S), ("rcra_flag", _S), ("ghg_flag", _S),
        ("caa_3yr_compl_qtrs_history", _S), ("cwa_13qtrs_compl_history", _S),
        ("rcra_3yr_compl_qtrs_history", _S), ("caa_formal_action_count", _I),
        ("cwa_formal_action_count", _I), ("rcra_formal_action_count", _I),
        ("wkb_geometry", T.BinaryType()), ("fac_derived_cd113", _I)),
    "inspection_records": _schema(
        ("activity_id", _L), ("registry_id", _S), ("program", _S), ("source_id", _S),
        ("activity_date", _S), ("activity_type", _S), ("lead_agency", _S), ("loaded_at", _TS)),
    "violation_records": _schema(
        ("violation_id", _L), ("registry_id", _S), ("program", _S), ("source_id", _S),
        ("violation_date", _S), ("violation_type", _S), ("loaded_at", _TS)),
    "effluent_reports": _schema(
        ("npdes_id", _S), ("registry_id", _S), ("yearqtr", _I), ("nume90q", _I),
        ("numcvdt", _I), ("numsvcd", _I), ("numpsch", _I), ("loaded_at", _TS)),
    "penalty_records": _schema(
        ("case_number", _S), ("registry_id", _S), ("program", _S), ("source_id", _S),
        ("settlement_date", _S), ("fed_penalty_amt", _D), ("state_local_penalty_amt", _D),
        ("loaded_at", _TS)),
    "ghg_reports": _schema(
        ("registry_id", _S), ("reporting_year", _I), ("co2e_tonnes", _D), ("loaded_at", _TS)),
    "permit_links": _schema(("pgm_id", _S), ("registry_id", _S), ("program", _S)),
    "county_names": _schema(("fac_state", _S), ("county", _S)),
    "inflation_rates": _schema(("year", _I), ("rate", _D)),
    "district_shapes": T.StructType([
        T.StructField("state", _S), T.StructField("cd118fp", _S),
        T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(
            T.StructType([T.StructField("x", _D), T.StructField("y", _D)]))))),
    ]),
    "legislator_docs": T.StructType([
        T.StructField("bioguide_id", _S),
        T.StructField("id", T.StructType([
            T.StructField("bioguide", _S), T.StructField("govtrack", _L),
            T.StructField("opensecrets", _S), T.StructField("wikipedia", _S)])),
        T.StructField("name", T.StructType([
            T.StructField("first", _S), T.StructField("last", _S),
            T.StructField("official_full", _S)])),
        T.StructField("terms", T.ArrayType(T.StructType([
            T.StructField("type", _S), T.StructField("start", _S), T.StructField("state", _S),
            T.StructField("district", _I), T.StructField("class", _I),
            T.StructField("party", _S), T.StructField("url", _S)]))),
    ]),
    "committee_docs": T.StructType([
        T.StructField("thomas_id", _S), T.StructField("type", _S), T.StructField("name", _S),
        T.StructField("url", _S), T.StructField("jurisdiction", _S),
        T.StructField("subcommittees", T.ArrayType(T.StructType([
            T.StructField("name", _S), T.StructField("thomas_id", _S),
            T.StructField("members", T.ArrayType(_MEMBER))]))),
        T.StructField("members", T.ArrayType(_MEMBER)),
    ]),
}

# The previous registry extract has fewer columns.
_PREVIOUS = ("registry_id", "fac_name", "fac_state", "fac_county", "fac_lat", "fac_long", "fac_active_flag", "air_flag",
             "npdes_flag", "rcra_flag", "ghg_flag", "wkb_geometry")
SCHEMAS["facility_registry_previous"] = T.StructType([SCHEMAS["facility_registry"][c] for c in _PREVIOUS])

EVENT_FEEDS = ("inspection_records", "violation_records", "effluent_reports",
               "penalty_records", "ghg_reports")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``base_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessors for the raw tables stored under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def facility_registry(self) -> DataFrame:
        return self.read("facility_registry")

    @cached_property
    def facility_registry_previous(self) -> DataFrame:
        return self.read("facility_registry_previous")

    @cached_property
    def inspection_records(self) -> DataFrame:
        return self.read("inspection_records")

    @cached_property
    def violation_records(self) -> DataFrame:
        return self.read("violation_records")

    @cached_property
    def effluent_reports(self) -> DataFrame:
        return self.read("effluent_reports")

    @cached_property
    def penalty_records(self) -> DataFrame:
        return self.read("penalty_records")

    @cached_property
    def ghg_reports(self) -> DataFrame:
        return self.read("ghg_reports")

    @cached_property
    def permit_links(self) -> DataFrame:
        return self.read("permit_links")

    @cached_property
    def county_names(self) -> DataFrame:
        return self.read("county_names")

    @cached_property
    def inflation_rates(self) -> DataFrame:
        return self.read("inflation_rates")

    @cached_property
    def district_shapes(self) -> DataFrame:
        return self.read("district_shapes")

    @cached_property
    def legislator_docs(self) -> DataFrame:
        return self.read("legislator_docs")

    @cached_property
    def committee_docs(self) -> DataFrame:
        return self.read("committee_docs")


class LoadedBefore(Tables):
    """The raw tables as they were at a moment: event rows loaded later are left out."""

    def __init__(self, spark: SparkSession, base_dir: str, moment: str):
        super().__init__(spark, base_dir)
        self.moment = moment

    def read(self, name: str) -> DataFrame:
        rows = super().read(name)
        return rows.where(F.col("loaded_at") < F.lit(self.moment).cast("timestamp_ntz")) if name in EVENT_FEEDS else rows
