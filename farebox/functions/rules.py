"""Validation rules for cleaned trips.

A rule is a reason string and a boolean column that is true when a row
passes. Rules follow SQL three-valued logic: a rule on a null input is null,
and NaN makes a numeric rule false. Cleaning treats anything but true as a
failure and lists the reason; the parity mode of ``operators.clean`` instead
drops rows whose combined verdict is null.

Location rules read two helper columns that ``operators.clean`` adds from the
zone lookup join (``LOOKUP_PICKUP`` and ``LOOKUP_DROPOFF``), so checking that
an ID exists needs no collected list of IDs on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Helper columns holding the matched zone ID of each role (null when none matched).
LOOKUP_PICKUP = "__pickup_zone_id"
LOOKUP_DROPOFF = "__dropoff_zone_id"


@dataclass(frozen=True)
class Rule:
    """One validation rule: the reason given when ``passes()`` is not true."""

    reason: str
    passes: Callable[[], Column]


def _finite_compare(name: str, op: str, bound: float) -> Callable[[], Column]:
    def build() -> Column:
        c = F.col(name)
        cmp = {">": c > bound, ">=": c >= bound, "<=": c <= bound, "<": c < bound}[op]
        return cmp & ~F.isnan(c)
    return build


def _location_known(raw: str, lookup: str) -> Callable[[], Column]:
    def build() -> Column:
        return F.when(F.col(raw).isNull(), F.lit(None).cast("boolean")).otherwise(F.col(lookup).isNotNull())
    return build


def positive_distance() -> Rule:
    return Rule("trip_distance_not_positive", _finite_compare("trip_distance", ">", 0.0))


def max_distance(limit: float = 500.0) -> Rule:
    """Tightening rule: distance at most ``limit`` miles."""
    return Rule("trip_distance_implausible", _finite_compare("trip_distance", "<=", limit))


def nonnegative_fare() -> Rule:
    return Rule("fare_amount_negative", _finite_compare("fare_amount", ">=", 0.0))


def time_order() -> Rule:
    return Rule("pickup_not_before_dropoff",
                lambda: F.col("tpep_pickup_datetime") < F.col("tpep_dropoff_datetime"))


def plausible_year(lo: int = 2020, hi: int = 2027) -> Rule:
    return Rule("pickup_year_implausible",
                lambda: F.year("tpep_pickup_datetime").between(lo, hi))


def pickup_location_exists() -> Rule:
    return Rule("invalid_pickup_location_id", _location_known("PULocationID", LOOKUP_PICKUP))


def dropoff_location_exists() -> Rule:
    return Rule("invalid_dropoff_location_id", _location_known("DOLocationID", LOOKUP_DROPOFF))


def source_month() -> Rule:
    """Pickup falls in the period of the file that carried it."""
    return Rule("pickup_month_mismatch",
                lambda: (F.year("tpep_pickup_datetime") == F.col("year"))
                & (F.month("tpep_pickup_datetime") == F.col("month")))


def standard_rules(year_lo: int = 2020, year_hi: int = 2027) -> list[Rule]:
    """The seven rules in their fixed reporting order."""
    return [
        positive_distance(),
        nonnegative_fare(),
        time_order(),
        plausible_year(year_lo, year_hi),
        pickup_location_exists(),
        dropoff_location_exists(),
        source_month(),
    ]


def insert_after(rules: list[Rule], rule: Rule, after: str) -> list[Rule]:
    """A copy of ``rules`` with ``rule`` placed right after the rule named ``after``."""
    out: list[Rule] = []
    for r in rules:
        out.append(r)
        if r.reason == after:
            out.append(rule)
    if rule not in out:
        out.append(rule)
    return out


def verdict(rules: list[Rule]) -> Column:
    """AND of all rules: true, false (some rule false) or null (none false, some null)."""
    return reduce(lambda a, b: a & b, [r.passes() for r in rules])


def failure_reasons(rules: list[Rule]) -> Column:
    """Reasons of every rule that is not true, in rule order."""
    return F.array_compact(F.array(*[
        F.when(~F.coalesce(r.passes(), F.lit(False)), F.lit(r.reason)) for r in rules
    ]))
