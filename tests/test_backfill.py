"""Periods loaded at the same time end in the same layers as the whole feed in one plan."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from farebox.jobs import loads
from farebox.plans.backfill import load_periods, period_turn
from farebox.plans.layers import FeedLayers
from farebox.session import create_file
from tests.conftest import feed
from tests.frames import same_multiset

SCALE = "sf0.001"


def test_overlapping_loads_leave_each_period_once(spark):
    wh, layers = loads.new_warehouse(spark, "overlapping"), FeedLayers(spark, feed(SCALE))
    load_periods(wh, loads.feed_inputs(spark, feed(SCALE)), [(2025, 9), (2025, 9), (2025, 8), (2026, 5)])
    loaded = (F.col("year") * 100 + F.col("month")).isin(202509, 202508, 202605)
    for layer in ("bronze", "silver", "quarantine", "fact"):
        lineage = ["ingestion_timestamp", "source_file"]
        assert same_multiset(wh.read(layer).drop(*lineage), getattr(layers, layer).where(loaded).drop(*lineage))


def test_loads_of_one_period_take_turns_in_the_order_of_asking(spark):
    wh, log = loads.new_warehouse(spark, "turns"), []

    def hold(name, month, delay):
        time.sleep(delay)
        with period_turn(wh, (2026, month), pause=0.1):
            log.append(("in", name))
            time.sleep(0.8)
            log.append(("out", name))

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(hold, "abcd", (1, 1, 1, 2), (0, 0.3, 0.6, 0)))
    assert [entry for entry in log if entry[1] != "d"] == [(step, name) for name in "abc" for step in ("in", "out")]
    assert log.index(("in", "d")) < log.index(("out", "a"))  # another period doesn't wait


def test_failed_and_killed_loads_do_not_hold_a_period_for_ever(spark):
    wh = loads.new_warehouse(spark, "held")
    with pytest.raises(ZeroDivisionError), period_turn(wh, (2026, 1), pause=0.1):
        raise ZeroDivisionError
    create_file(spark, f"{wh.root}/_turns/2026-01/killed")  # a load that asked and never ended
    started = time.monotonic()
    with period_turn(wh, (2026, 1), lease=2, pause=0.1):
        assert 1.5 < time.monotonic() - started < 20
