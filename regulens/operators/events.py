"""Event feeds to one canonical long event table.

Each feed is described by an :class:`EventFeed`: which column holds its date
and how, which id makes rows alike, and how a row turns into a count ``n`` and
an ``amount``. New feeds are added by describing them, not by new code paths.

Exact repeated rows count once. A feed whose rows are alike by an id (rows
equal in the id are full copies) is de-duplicated on the id plus the columns
in use, which equals a full-row distinct but reads fewer columns; a feed with
no id is de-duplicated on all of its columns.

Scale: de-duplication shuffles on whole-row hashes, which spread even a
facility holding a third of all rows over every task. The per-facility
aggregate that follows combines rows map-side, so the hot facility reaches the
later joins as a handful of (program, year) rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import mdy_reason, mdy_year, yearqtr_reason, yearqtr_year

EVENT_COLUMNS = ("registry_id", "program", "event_type", "year", "n", "amount", "source_id")

EFFLUENT_COUNTERS = ("nume90q", "numcvdt", "numsvcd", "numpsch")


def exact_sum(c, scale: int = 2) -> Column:
    """Sum money or tonnes exactly as decimals, so the result does not depend on order."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast(f"decimal(38,{scale})")).cast("double")


@dataclass(frozen=True)
class EventFeed:
    table: str
    event_type: str
    id_column: str | None
    date_column: str
    date_kind: str  # 'mdy' month/day/year text, 'yearqtr' YYYYQ code, 'year' an int year
    columns: tuple[str, ...] = field(default=())


FEEDS = {
    "inspection": EventFeed("inspection_records", "inspection", "activity_id", "activity_date", "mdy",
                            ("activity_id", "registry_id", "program", "source_id", "activity_date")),
    "violation": EventFeed("violation_records", "violation", "violation_id", "violation_date", "mdy",
                           ("violation_id", "registry_id", "program", "source_id", "violation_date")),
    "effluent": EventFeed("effluent_reports", "violation", None, "yearqtr", "yearqtr",
                          ("npdes_id", "registry_id", "yearqtr", *EFFLUENT_COUNTERS, "loaded_at")),
    "enforcement": EventFeed("penalty_records", "enforcement", "case_number", "settlement_date", "mdy",
                             ("case_number", "registry_id", "program", "source_id", "settlement_date",
                              "fed_penalty_amt", "state_local_penalty_amt")),
    "emission": EventFeed("ghg_reports", "emission", None, "reporting_year", "year",
                          ("registry_id", "reporting_year", "co2e_tonnes", "loaded_at")),
}


def distinct_rows(df: DataFrame, feed: EventFeed, extra: tuple[str, ...] = ()) -> DataFrame:
    """Drop exact repeats of a feed, keeping only the columns the feed needs.

    A column outside ``feed.columns`` that the caller set to a constant (such
    as a pruned permit id) is carried along after the de-duplication.
    """
    cols = list(dict.fromkeys(feed.columns + extra))
    out = df.select(*cols).distinct()
    if "source_id" not in cols and "source_id" in df.columns:
        out = out.withColumn("source_id", F.lit(None).cast("string"))
    return out


def feed_year(feed: EventFeed) -> Column:
    if feed.date_kind == "mdy":
        return mdy_year(feed.date_column)
    if feed.date_kind == "yearqtr":
        return yearqtr_year(feed.date_column)
    return F.col(feed.date_column).cast("int")


def penalty_amount() -> Column:
    """Federal penalty plus, for CWA only, the state or local penalty; NULLs as 0."""
    state_part = F.when(F.col("program") == "CWA",
                        F.coalesce(F.col("state_local_penalty_amt"), F.lit(0.0))).otherwise(F.lit(0.0))
    return F.coalesce(F.col("fed_penalty_amt"), F.lit(0.0)) + state_part


def effluent_total() -> Column:
    total = F.lit(0).cast("long")
    for c in EFFLUENT_COUNTERS:
        total = total + F.coalesce(F.col(c).cast("long"), F.lit(0))
    return total


def feed_events(df: DataFrame, kind: str, with_source: bool = True) -> DataFrame:
    """Canonical event rows of one feed: distinct rows with a valid year.

    Without ``with_source`` the permit id is left out of the de-duplication of
    feeds whose id makes rows alike, which narrows the shuffle; its column is
    then NULL.
    """
    feed = FEEDS[kind]
    if not with_source and feed.id_column:
        feed = EventFeed(feed.table, feed.event_type, feed.id_column, feed.date_column, feed.date_kind,
                         tuple(c for c in feed.columns if c != "source_id"))
        df = df.withColumn("source_id", F.lit(None).cast("string"))
    rows = distinct_rows(df, feed)
    year = feed_year(feed).alias("year")
    if kind in ("inspection", "violation"):
        out = rows.select("registry_id", "program", F.lit(feed.event_type).alias("event_type"), year,
                          F.lit(1).cast("long").alias("n"), F.lit(None).cast("double").alias("amount"),
                          "source_id")
    elif kind == "effluent":
        out = rows.select("registry_id", F.lit("CWA").alias("program"),
                          F.lit("violation").alias("event_type"), year,
                          effluent_total().alias("n"), F.lit(None).cast("double").alias("amount"),
                          F.col("npdes_id").alias("source_id"))
    elif kind == "enforcement":
        out = rows.select("registry_id", "program", F.lit("enforcement").alias("event_type"), year,
                          F.lit(1).cast("long").alias("n"), penalty_amount().alias("amount"),
                          "source_id")
    else:
        out = rows.select("registry_id", F.lit("GHG").alias("program"),
                          F.lit("emission").alias("event_type"), year,
                          F.lit(1).cast("long").alias("n"), F.col("co2e_tonnes").alias("amount"),
                          F.col("registry_id").alias("source_id"))
    return out.where(F.col("year").isNotNull())


def canonical_events(tables, kinds=("inspection", "violation", "effluent", "enforcement", "emission"),
                     with_source: bool = True) -> DataFrame:
    """The canonical long event table over the chosen feeds."""
    frames = [feed_events(tables.read(FEEDS[k].table), k, with_source) for k in kinds]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def feed_quarantine(df: DataFrame, kind: str) -> DataFrame:
    """Distinct rows of a feed whose date gives no year, with the reason."""
    feed = FEEDS[kind]
    id_col = feed.id_column or "npdes_id"
    if feed.date_kind == "mdy":
        reason = mdy_reason(feed.date_column)
    elif feed.date_kind == "yearqtr":
        reason = yearqtr_reason(feed.date_column)
    else:
        reason = F.when(F.col(feed.date_column).isNull(), F.lit("missing"))
    rows = df.distinct()
    return (rows.select(F.lit(feed.table).alias("feed"), F.col(id_col).cast("string").alias("id"),
                        F.col(feed.date_column).cast("string").alias("raw_value"),
                        reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def event_quarantine(tables, kinds=("inspection", "violation", "enforcement", "effluent")) -> DataFrame:
    """Rows set aside from the event table because their date gives no year."""
    frames = [feed_quarantine(tables.read(FEEDS[k].table), k) for k in kinds]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def facility_event_totals(events: DataFrame) -> DataFrame:
    """Per facility, program, event type and year: summed ``n``, exact amount and row count.

    This is the pre-aggregation that runs before events meet regions: the
    partial aggregate combines each task's rows before the shuffle.
    """
    return events.groupBy("registry_id", "program", "event_type", "year").agg(
        F.sum("n").alias("events"),
        exact_sum("amount", 3).alias("amount"),
        F.count(F.lit(1)).alias("rows"))
