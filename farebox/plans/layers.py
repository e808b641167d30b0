"""The layers of the trip feed as one lazy plan.

``FeedLayers`` derives Bronze, Silver, quarantine, staging, the fact and the
dimensions straight from a feed folder, without writing anything. Cleaning
every period in one plan gives exactly the union of per-period cleans: the
period is one of the business columns, so repeats are only ever removed
within a period, and every rule reads the row's own period.

Reports use it to answer from the feed directly; the stored-table jobs in
``plans.warehouse`` write the same frames period by period.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from farebox.functions.rules import Rule, standard_rules
from farebox.operators import bronze as B
from farebox.operators import clean as C
from farebox.operators import star
from farebox.plans.warehouse import Warehouse
from farebox.sources import feeds


@dataclass
class FeedLayers:
    spark: SparkSession
    folder: str
    rules: list[Rule] = field(default_factory=standard_rules)
    on_null: str = "quarantine"
    keep_repeats: bool = False  # for measures that repeated rows can't change; spares the shuffle that removes them

    @cached_property
    def zones(self) -> DataFrame:
        return feeds.zones(self.spark, self.folder)

    @cached_property
    def raw(self) -> DataFrame:
        """Raw rows of both export formats, current names and types."""
        return B.raw_feed(feeds.current_trips(self.spark, self.folder), feeds.legacy_trips(self.spark, self.folder))

    @cached_property
    def bronze(self) -> DataFrame:
        return B.bronze_rows(self.raw)

    @cached_property
    def cleaned(self) -> C.Cleaned:
        return C.classify(self.bronze, self.zones, self.rules, self.on_null, repeat_free=self.keep_repeats)

    @property
    def silver(self) -> DataFrame:
        return self.cleaned.silver

    @property
    def quarantine(self) -> DataFrame:
        return self.cleaned.quarantine

    @property
    def staging(self) -> DataFrame:
        return star.stage_trips(self.silver)

    @property
    def fact(self) -> DataFrame:
        return star.fact_trips(self.staging)

    @cached_property
    def dim_location(self) -> DataFrame:
        return star.dim_location(self.zones)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(star.date_spine(self.spark), feeds.holidays(self.spark, self.folder))

    @cached_property
    def dim_payment_type(self) -> DataFrame:
        return star.dim_payment_type(feeds.payment_types(self.spark, self.folder))


@dataclass
class StoredLayers:
    """The same layers read from a warehouse, for reports over stored tables.

    Reads are pruned to the partitions a query filters on and skip the
    cleaning entirely; lookups still come from the feed folder.
    """

    warehouse: Warehouse
    folder: str

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def bronze(self) -> DataFrame:
        return self.warehouse.read("bronze")

    @property
    def silver(self) -> DataFrame:
        return self.warehouse.read("silver")

    @property
    def quarantine(self) -> DataFrame:
        return self.warehouse.read("quarantine")

    @property
    def staging(self) -> DataFrame:
        return star.stage_trips(self.silver)

    @property
    def fact(self) -> DataFrame:
        return self.warehouse.read("fact")

    @cached_property
    def zones(self) -> DataFrame:
        return feeds.zones(self.spark, self.folder)

    @cached_property
    def dim_location(self) -> DataFrame:
        return star.dim_location(self.zones)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(star.date_spine(self.spark), feeds.holidays(self.spark, self.folder))

    @cached_property
    def dim_payment_type(self) -> DataFrame:
        return star.dim_payment_type(feeds.payment_types(self.spark, self.folder))
