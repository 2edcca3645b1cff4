"""Legislator and committee documents to flat tables.

Documents are nested (structs, arrays of structs). Flattening uses
``explode``/``inline`` and the tenure walk uses window functions partitioned by
legislator, so each window sees only one legislator's terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import ordinal_long_date, short_date


def _seat(state, kind, district):
    return F.concat(state, F.when(kind == "rep", F.format_string("%02d", district)).otherwise(F.lit("")))


def current_seats(docs: DataFrame) -> DataFrame:
    """Seat of each legislator from the last term: state, plus two-digit district for a representative."""
    last = F.element_at("terms", -1)
    return docs.select("bioguide_id", _seat(last["state"], last["type"], last["district"]).alias("seat"),
                       last["type"].alias("chamber"))


def valid_districts(docs: DataFrame) -> DataFrame:
    """Distinct current representative seats split into state and district number."""
    seats = current_seats(docs).where(F.length("seat") > 2).select("seat").distinct()
    return seats.select(F.substring("seat", 1, 2).alias("state"),
                        F.expr("cast(substring(seat, 3) as int)").alias("cd"))


def legislators(docs: DataFrame) -> DataFrame:
    """One row per legislator with seat, current tenure start, party and profile links.

    Terms are walked in list order. A run of terms starts at the first term, at
    a change of chamber, or at a representative's change of district. At a run
    start its start date, party, state and district or class are taken. Within
    a run an earlier start date replaces the start; any other term with a
    different party replaces the party.
    """
    terms = docs.select("bioguide_id", F.posexplode("terms").alias("pos", "t")).select(
        "bioguide_id", "pos", F.col("t.type").alias("type"), F.to_date("t.start").alias("start"),
        F.col("t.state").alias("state"), F.col("t.district").alias("district"),
        F.col("t.class").alias("class"), F.col("t.party").alias("party"), F.col("t.url").alias("url"))
    by_pos = Window.partitionBy("bioguide_id").orderBy("pos")
    prev_type = F.lag("type").over(by_pos)
    prev_district = F.lag("district").over(by_pos)
    starts_run = (prev_type.isNull() | (F.col("type") != prev_type)
                  | ((F.col("type") == "rep") & ~F.col("district").eqNullSafe(prev_district)))
    terms = terms.withColumn("run_start", starts_run).withColumn(
        "run", F.sum(F.col("run_start").cast("int")).over(
            by_pos.rowsBetween(Window.unboundedPreceding, 0)))
    in_run = Window.partitionBy("bioguide_id", "run").orderBy("pos")
    earlier_min = F.min("start").over(in_run.rowsBetween(Window.unboundedPreceding, -1))
    # A term can set the party when it starts the run or does not move the start earlier.
    terms = terms.withColumn("sets_party", F.col("run_start") | (F.col("start") >= earlier_min))
    per_run = terms.groupBy("bioguide_id", "run").agg(
        F.min("start").alias("since"),
        F.max_by("party", F.when(F.col("sets_party"), F.col("pos"))).alias("party"),
        F.max_by(F.struct("type", "state", "district", "class"),
                 F.when(F.col("run_start"), F.col("pos"))).alias("head"))
    last_run = per_run.groupBy("bioguide_id").agg(F.max_by(F.struct(*per_run.columns[1:]), "run").alias("r"))
    senate = (per_run.where(F.col("head.type") == "sen").groupBy("bioguide_id")
              .agg(F.max_by("head.class", "run").alias("sen_class")))
    urls = (terms.where(F.col("url").isNotNull()).groupBy("bioguide_id")
            .agg(F.max_by("url", "pos").alias("official_url")))
    name = F.coalesce(F.col("name.official_full"), F.concat_ws(" ", "name.first", "name.last"))
    base = docs.select("bioguide_id", name.alias("name"),
                       F.col("id.govtrack").cast("string").alias("govtrack_id"),
                       F.coalesce(F.col("id.opensecrets"), F.lit("")).alias("opensecrets_id"))
    return (base.join(last_run, "bioguide_id", "left")
            .join(senate, "bioguide_id", "left")
            .join(urls, "bioguide_id", "left")
            .select("bioguide_id",
                    _seat(F.col("r.head.state"), F.col("r.head.type"), F.col("r.head.district"))
                    .alias("seat"),
                    "name", F.col("r.party").alias("party"), "govtrack_id", "opensecrets_id",
                    F.coalesce(F.col("sen_class").cast("string"), F.lit("")).alias("sen_class"),
                    ordinal_long_date(F.col("r.since")).alias("since_date"),
                    F.year(F.col("r.since")).cast("string").alias("since_year"),
                    F.coalesce("official_url", F.lit("")).alias("official_url")))


def committees(docs: DataFrame, included=()) -> DataFrame:
    """One row per committee; ``include`` marks the ids listed for report use."""
    return docs.select(
        F.col("thomas_id").alias("committee_id"), F.col("type").alias("committee_type"), "name",
        F.coalesce("url", F.lit("")).alias("url"),
        F.coalesce("jurisdiction", F.lit("")).alias("jurisdiction"),
        (F.col("thomas_id").isin(list(included)) if included else F.lit(False)).alias("include"))


def subcommittees(docs: DataFrame) -> DataFrame:
    """One row per subcommittee with its parent committee's id."""
    return docs.select(F.col("thomas_id").alias("committee_id"), F.inline("subcommittees")).select(
        "committee_id", F.col("thomas_id").alias("subcommittee_id"), "name")


def _memberships(docs: DataFrame) -> DataFrame:
    full = docs.select(F.col("thomas_id").alias("committee_id"), F.col("name").alias("committee_name"),
                       F.lit(None).cast("string").alias("subcommittee_id"),
                       F.lit(None).cast("string").alias("subcommittee_name"),
                       F.explode("members").alias("m"))
    subs = (docs.select(F.col("thomas_id").alias("committee_id"), F.col("name").alias("committee_name"),
                        F.explode("subcommittees").alias("s"))
            .select("committee_id", "committee_name", F.col("s.thomas_id").alias("subcommittee_id"),
                    F.col("s.name").alias("subcommittee_name"), F.explode("s.members").alias("m")))
    return full.unionByName(subs)


def committee_members(docs: DataFrame) -> DataFrame:
    """One row per committee or subcommittee membership with rank and a short start date."""
    return _memberships(docs).select(
        "committee_id", F.coalesce("subcommittee_id", F.lit("")).alias("subcommittee_id"),
        F.col("m.bioguide").alias("bioguide_id"), F.col("m.name").alias("name"),
        F.col("m.rank").alias("rank"),
        F.coalesce(short_date(F.to_date("m.start_date")), F.lit("")).alias("start"))


def legislator_committees(legislator_docs: DataFrame, committee_docs: DataFrame,
                          district_committees=None) -> DataFrame:
    """Memberships of each seat's legislators with rank.

    District seats keep only ``district_committees`` (all when None); senate
    seats keep all. Members absent from the legislator documents are left out.
    """
    seats = current_seats(legislator_docs)
    m = _memberships(committee_docs).select(
        "committee_id", "committee_name", "subcommittee_id", "subcommittee_name",
        F.col("m.bioguide").alias("bioguide_id"), F.col("m.rank").alias("rank"))
    joined = m.join(seats, "bioguide_id")
    if district_committees is not None:
        keep = (F.col("chamber") != "rep") | F.col("committee_id").isin(list(district_committees))
        joined = joined.where(keep)
    return joined.select("seat", "bioguide_id", "committee_id", "committee_name", "subcommittee_id",
                         "subcommittee_name", "rank")
