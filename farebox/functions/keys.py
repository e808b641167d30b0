"""Trip identity hashes and the text forms they hash.

Both keys hash the same ten columns. Values are turned into text the way Spark
casts them (integers in decimal, doubles in shortest round-trip digits with E
notation outside [1e-3, 1e7)), except timestamps, which are always written to
whole seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text a missing value takes inside the surrogate key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def key_text(col: Column, data_type: T.DataType) -> Column:
    """The text form of one key value."""
    if isinstance(data_type, T.TimestampNTZType):
        # a cast reads no session zone, so the text is the same everywhere
        return F.substring(col.cast("string"), 1, 19)
    if isinstance(data_type, T.TimestampType):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    return col.cast("string")


def _texts(df: DataFrame, columns: list[str]) -> list[Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [key_text(F.col(c), types[c]) for c in columns]


def trip_key(df: DataFrame, columns: list[str], sep: str = "|") -> Column:
    """SHA-256 (lowercase hex) of the key columns joined by ``sep``; nulls are skipped."""
    return F.sha2(F.concat_ws(sep, *_texts(df, columns)), 256)


def surrogate_key(df: DataFrame, columns: list[str], sep: str = "-") -> Column:
    """MD5 (lowercase hex) of the key columns joined by ``sep``; a null is written as a sentinel."""
    return F.md5(F.concat_ws(sep, *[F.coalesce(t, F.lit(SURROGATE_NULL)) for t in _texts(df, columns)]))


def row_hash(df: DataFrame, columns: list[str]) -> Column:
    """128 bits of hash over whole rows: equal for rows that grouping would treat as equal (null as null, NaN as NaN).

    Hashing skips nulls, so which values are null is hashed as well. It is far shorter
    than a trip, which keeps comparisons of whole tables cheap to shuffle.
    """
    values = [F.col(c) for c in columns]
    nulls = [v.isNull() for v in values]
    return F.struct(F.xxhash64(*values, *nulls).alias("first"), F.xxhash64(F.lit("second"), *nulls, *values).alias("second"))
