"""Frame comparisons used by the scenario tests (small inputs, compared on the driver)."""

from collections import Counter

from pyspark.sql import DataFrame


def rows_of(df: DataFrame, drop=("ingestion_timestamp",)) -> Counter:
    cols = sorted(c for c in df.columns if c not in drop)
    return Counter(tuple(repr(r[c]) for c in cols) for r in df.select(*cols).collect())


def same_multiset(left: DataFrame, right: DataFrame, drop=("ingestion_timestamp",)) -> bool:
    """Equal as multisets of rows, after dropping ``drop`` columns (e.g. load times)."""
    return rows_of(left, drop) == rows_of(right, drop)
