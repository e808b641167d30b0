"""Checks over a warehouse's stored layers that keep what they find as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farebox.functions.joins import bounded_broadcast
from farebox.functions.rules import Rule
from farebox.operators import clean as C
from farebox.operators import quality as Q
from farebox.operators import star
from farebox.operators.audit import compare_layers
from farebox.plans.warehouse import Warehouse


def audit_layers(wh: Warehouse, zones: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Compare stored Silver, quarantine and fact, row by row, with what stored Bronze yields.

    The result is kept in the table ``layer_audit``; the layers are only read.
    """
    bronze = wh.read("bronze")
    cleaned = C.classify_files(bronze, zones, rules)
    expected = {"silver": cleaned.silver, "quarantine": cleaned.quarantine, "fact": star.fact_trips(star.stage_trips(cleaned.silver))}
    found = compare_layers(expected, {layer: wh.read(layer) for layer in expected}, bronze.select("year", "month").distinct())
    wh.overwrite(found, "layer_audit")
    return wh.read("layer_audit")


def publish_fact(wh: Warehouse, fact: DataFrame, dim_location: DataFrame, dim_date: DataFrame, dim_payment: DataFrame) -> DataFrame:
    """Publish the rows of ``fact`` that pass its data tests and hold back the others.

    Writes ``published_fact``, ``held_back_trips`` with the tests that each row fails, and
    the ten data tests' results on what is published as ``published_fact_tests``. Returns
    the rows of both tables; ``failed_tests`` is empty for published ones.
    """
    _, others = C.split_repeats(fact.select("trip_id"))
    with wh.staged(Q.check_unique(others, "trip_id").select("trip_id"), "repeated") as repeated:
        tested = Q.failed_tests(fact, bounded_broadcast(repeated), dim_location, dim_payment)
        wh.replace_table(tested.where("size(failed_tests) = 0").select(*fact.columns), "published_fact")
        wh.replace_table(tested.where("size(failed_tests) > 0"), "held_back_trips")
        published, held_back = (wh.read(t, schema=s) for t, s in (("published_fact", fact.schema), ("held_back_trips", tested.schema)))
    wh.overwrite(Q.star_schema_tests(Q.fact_tests(published, dim_location, dim_payment, stored=True), dim_location, dim_date), "published_fact_tests")
    return published.selectExpr("*", "cast(array() as array<string>) as failed_tests").unionByName(held_back)


def complete_months(wh: Warehouse, zones: DataFrame) -> DataFrame:
    """Add trips that a month's file carried for another month to the month they belong to.

    ``recovered_trips`` keeps them as fact rows with the file period they came from, and
    ``complete_fact`` holds them beside the fact's rows. Silver, quarantine and fact are only read,
    so the order in which periods were loaded doesn't matter. Returns ``recovered_trips``.
    """
    found = C.boundary_trips(wh.read("quarantine"), wh.read("silver"), wh.read("bronze"))
    staged = star.stage_trips(C.derive_trip_features(C.enrich_zones(found, zones)), "file_year", "file_month")
    recovered = star.fact_trips(staged, "file_year", "file_month")
    wh.replace_table(recovered, "recovered_trips")
    stored, fact = wh.read("recovered_trips", schema=recovered.schema), wh.read("fact")
    wh.replace_table(fact.unionByName(stored.select(*fact.columns)), "complete_fact")
    return stored
