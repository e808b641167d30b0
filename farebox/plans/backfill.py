"""Loading several periods at the same time, as overlapping scheduled and manual runs do.

Every write of a load replaces folders of its own period only, so loads of different
periods need not know of each other. Loads of the same period would mix their layers,
so they take turns, across threads and applications, by small files beside the tables.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager

from pyspark import inheritable_thread_target

from farebox.plans import loads
from farebox.plans.pipeline import Inputs
from farebox.plans.warehouse import Period, Warehouse
from farebox.session import create_file, file_times

ENDED = ".ended"


@contextmanager
def period_turn(wh: Warehouse, period: Period, lease: float = 7200, pause: float = 1.0) -> Iterator[None]:
    """Hold a period until the block ends, once every load that asked for it earlier has ended.

    A load asks by creating a file and ends by creating another, whether it succeeded or
    failed. The store's own times give the order, so machines' clocks don't matter; the
    first ``pause`` makes sure that files of the same instant are seen by all. A load that
    was killed never ends, so the others go on ``lease`` seconds after it asked; that has
    to be longer than any load takes, its waiting included.
    """
    folder, mine = f"{wh.root.rstrip('/')}/_turns/{int(period[0])}-{int(period[1]):02d}", uuid.uuid4().hex
    create_file(wh.spark, f"{folder}/{mine}")
    try:
        started = time.monotonic()
        while True:
            time.sleep(pause)
            asked = file_times(wh.spark, folder)
            now = asked[mine] + 1000 * (time.monotonic() - started)
            if not any((at, name) < (asked[mine], mine) and name + ENDED not in asked and now - at < 1000 * lease
                       for name, at in asked.items() if not name.endswith(ENDED)):
                break
        yield
    finally:
        create_file(wh.spark, f"{folder}/{mine}{ENDED}")


def load_periods(wh: Warehouse, inputs: Inputs, periods: list[Period], at_once: int = 8, lease: float = 7200) -> None:
    """Load periods from raw rows through every layer to the fact, up to ``at_once`` at the same time.

    Spark shares its executors among the loads, so small months fill the gaps that a
    single one leaves. A period that is named twice, or that another application loads
    meanwhile, is loaded one time after the other. A failed load doesn't stop the others;
    its error is raised once all have ended.
    """
    if loads.needs_rebuild(wh):
        loads.rebuild_silver(wh, inputs.zones, inputs.rules)

    def load(period: Period) -> None:
        with period_turn(wh, period, lease):
            loads.ingest_bronze(wh, inputs.raw, period)
            loads.clean_period(wh, inputs.zones, period, inputs.rules, rebuild=False)
            loads.load_fact_period(wh, period)

    with ThreadPoolExecutor(at_once) as pool:
        running = [pool.submit(inheritable_thread_target(wh.spark)(load), period) for period in periods]
        wait(running)
    for done in running:
        done.result()
