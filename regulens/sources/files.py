"""Readers for the file formats the raw inputs also arrive in.

- Delimited lookups (county names, permit crosswalk, work lists) with a fixed
  schema and an optional header.
- District boundaries as GeoJSON feature collections, turned into the
  boundary table (state, code, polygons of rings of points).
- Legislator and committee documents as JSON arrays, and committee membership
  as one JSON object keyed by committee code (four letters, plus two digits
  for a subcommittee).

All readers take paths and return lazy DataFrames in the raw table shapes of
:mod:`regulens.sources.tables`, so every operator works on either source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import SCHEMAS

# Schemas of the delimited lookups.
LOOKUP_SCHEMAS = {
    "county_names": "fac_state string, county string",
    "permit_links": "pgm_id string, registry_id string, program string",
    "district_work_list": "state string, cd int",
    "state_work_list": "state string",
    "inflation_rates": "year int, rate double",
}


def read_lookup(spark: SparkSession, path: str, kind: str, header: bool = True, sep: str = ",") -> DataFrame:
    """Read a delimited lookup with its fixed schema; malformed lines fail the read."""
    return (spark.read.schema(LOOKUP_SCHEMAS[kind]).option("header", header).option("sep", sep)
            .option("mode", "FAILFAST").csv(path))


_FEATURE = T.StructType([
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        # Kept as JSON text: its nesting depth depends on the geometry type.
        T.StructField("coordinates", T.StringType()),
    ])),
])
_COLLECTION = T.StructType([T.StructField("features", T.ArrayType(_FEATURE))])

_POINT = "array<double>"


def _rings_to_points(rings):
    return F.transform(rings, lambda ring: F.transform(
        ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y"))))


def read_geojson_boundaries(spark: SparkSession, path: str, state_property: str = "STUSPS",
                            code_property: str = "CD118FP") -> DataFrame:
    """District boundaries from GeoJSON feature collections, as the boundary table.

    Polygon and MultiPolygon geometries both become a list of polygons, each a
    list of rings (outside first, then holes) of ``(x, y)`` points.
    """
    features = (spark.read.schema(_COLLECTION).option("multiLine", True).json(path)
                .select(F.explode("features").alias("f")))
    polygon = F.from_json("f.geometry.coordinates", f"array<array<{_POINT}>>")
    multi = F.from_json("f.geometry.coordinates", f"array<array<array<{_POINT}>>>")
    coords = (F.when(F.col("f.geometry.type") == "Polygon", F.array(_rings_to_points(polygon)))
              .when(F.col("f.geometry.type") == "MultiPolygon",
                    F.transform(multi, lambda poly: _rings_to_points(poly))))
    return features.select(
        F.col("f.properties")[state_property].alias("state"),
        F.col("f.properties")[code_property].alias("cd118fp"),
        coords.cast(SCHEMAS["district_shapes"]["coordinates"].dataType).alias("coordinates"))


_LEGISLATOR = T.StructType([f for f in SCHEMAS["legislator_docs"].fields if f.name != "bioguide_id"])
_COMMITTEE = T.StructType([
    T.StructField("thomas_id", T.StringType()), T.StructField("type", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("jurisdiction", T.StringType()),
    T.StructField("subcommittees", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("thomas_id", T.StringType())]))),
])
_MEMBER = SCHEMAS["committee_docs"]["members"].dataType.elementType


def read_legislator_json(spark: SparkSession, path: str) -> DataFrame:
    """Legislator documents from JSON arrays, keyed by their bioguide id."""
    docs = spark.read.schema(_LEGISLATOR).option("multiLine", True).json(path)
    return docs.select(F.col("id.bioguide").alias("bioguide_id"), "id", "name", "terms")


def read_membership_json(spark: SparkSession, path: str) -> DataFrame:
    """Committee membership from JSON objects keyed by committee code.

    One row per member: committee_id (first four characters of the key),
    subcommittee_id (the rest, '' for a full committee), and the member.
    """
    text = spark.read.text(path, wholetext=True)
    parsed = text.select(F.explode(F.from_json("value", T.MapType(T.StringType(), T.ArrayType(_MEMBER))))
                         .alias("code", "members"))
    return parsed.select(F.substring("code", 1, 4).alias("committee_id"),
                         F.expr("substring(code, 5)").alias("subcommittee_id"),
                         F.explode("members").alias("m")).select(
        "committee_id", "subcommittee_id", "m.bioguide", "m.name", "m.rank", "m.start_date")


def read_committee_json(spark: SparkSession, committees_path: str, membership_path: str) -> DataFrame:
    """Committee documents with their members attached, in the committee_docs shape."""
    committees = spark.read.schema(_COMMITTEE).option("multiLine", True).json(committees_path)
    members = read_membership_json(spark, membership_path)
    member = F.struct("name", "bioguide", "rank", "start_date")
    full = (members.where(F.col("subcommittee_id") == "").groupBy("committee_id")
            .agg(F.collect_list(member).alias("members")))
    subs = (members.where(F.col("subcommittee_id") != "").groupBy("committee_id", "subcommittee_id")
            .agg(F.collect_list(member).alias("members")))
    sub_rows = (committees.select("thomas_id", F.posexplode("subcommittees").alias("pos", "s"))
                .join(subs, (F.col("thomas_id") == F.col("committee_id"))
                      & (F.col("s.thomas_id") == F.col("subcommittee_id")), "left")
                .groupBy("thomas_id")
                .agg(F.transform(F.array_sort(F.collect_list(F.struct(
                    "pos", F.struct(F.col("s.name").alias("name"), F.col("s.thomas_id").alias("thomas_id"),
                                    F.coalesce("members", F.array().cast(T.ArrayType(_MEMBER)))
                                    .alias("members")).alias("sub")))),
                    lambda e: e["sub"]).alias("subcommittees")))
    empty_subs = F.array().cast(SCHEMAS["committee_docs"]["subcommittees"].dataType)
    return (committees.drop("subcommittees")
            .join(sub_rows, "thomas_id", "left")
            .join(full, F.col("thomas_id") == F.col("committee_id"), "left")
            .select("thomas_id", "type", "name", "url", "jurisdiction",
                    F.coalesce("subcommittees", empty_subs).alias("subcommittees"),
                    F.coalesce("members", F.array().cast(T.ArrayType(_MEMBER))).alias("members")))
