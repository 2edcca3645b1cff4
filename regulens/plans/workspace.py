"""Shared frames of one run over one folder of raw tables.

A :class:`Workspace` wires the raw tables into the frames most jobs share:
district members (facilities placed in districts, per program), district event
totals and district facility counts. Frames are lazy; a job that writes
several outputs from them can persist them once (see :mod:`regulens.plans.store`).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators.events import canonical_events
from ..operators.regional import district_event_totals, district_facility_counts, district_members
from ..operators.spatial import DEFAULT_BAND_HEIGHT, numeric_districts
from ..sources.tables import Tables

ALL_FEEDS = ("inspection", "violation", "effluent", "enforcement", "emission")
RECORD_FEEDS = ("inspection", "violation", "enforcement")
TREND_FEEDS = (*RECORD_FEEDS, "effluent")


class Workspace:
    def __init__(self, spark: SparkSession, base_dir: str, band_height: float | None = DEFAULT_BAND_HEIGHT):
        self.spark = spark
        self.base_dir = base_dir
        self.tables = Tables(spark, base_dir)
        self.band_height = band_height

    @property
    def registry(self) -> DataFrame:
        return self.tables.facility_registry

    @property
    def shapes(self) -> DataFrame:
        return self.tables.district_shapes

    @cached_property
    def regions(self) -> DataFrame:
        """Numeric districts ``(state, district)``: the rows every district summary reports."""
        return numeric_districts(self.shapes)

    @cached_property
    def members(self) -> DataFrame:
        return district_members(self.registry, self.shapes, self.band_height)

    @cached_property
    def counts(self) -> DataFrame:
        return district_facility_counts(self.members, self.regions)

    def events(self, kinds=ALL_FEEDS, with_source: bool = True) -> DataFrame:
        return canonical_events(self.tables, kinds, with_source)

    def totals(self, kinds=ALL_FEEDS) -> DataFrame:
        """Yearly district event totals over the chosen feeds (permit ids are not needed)."""
        return district_event_totals(self.events(kinds, with_source=False), self.members)
