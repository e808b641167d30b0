"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000

# Lookup plans already shown to be within a bound, by semantic hash and bound.
# Only callers that pass ``remember=True`` (fixed lookups and dimensions, whose
# plan hash changes with their paths) use it; anything whose content can grow
# under the same plan is counted every time.
_WITHIN: set[tuple[int, int]] = set()


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, remember: bool = False) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the input is unexpectedly large. Above the bound the frame is returned
    unhinted and Spark plans a shuffle join (with AQE skew handling).
    """
    key = (df.semanticHash(), max_rows) if remember else None
    if key is not None and key in _WITHIN:
        return F.broadcast(df)
    if df.limit(max_rows + 1).count() <= max_rows:
        if key is not None:
            _WITHIN.add(key)
        return F.broadcast(df)
    return df
