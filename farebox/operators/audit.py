"""Looking into stored rows: what differs from what should be there, what files share, what columns hold.

Rows are compared by hashes of all their business values. Sums of these show which
periods differ at all, so a comparison shuffles two numbers for each row of those only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox import schemas as S
from farebox.functions.keys import row_hash
from farebox.operators.bronze import period_filter
from farebox.operators.clean import LINEAGE
from farebox.session import shared_dir


def business_columns(df: DataFrame) -> list[str]:
    """All columns but load time and source file, in an order that doesn't depend on the table's."""
    return sorted(c for c in df.columns if c not in LINEAGE)


def compare_layers(expected: dict[str, DataFrame], stored: dict[str, DataFrame], periods: DataFrame) -> DataFrame:
    """Per layer and period: rows expected and stored, and copies that are missing or too many.

    Tables are compared as multisets over all columns but load time and source file.
    Row counts and sums of row hashes are compared first. Where these differ, copies are
    counted per distinct row in one aggregate over both sides, without a join. Each of
    ``periods`` gets a row for every layer, even without rows there. All frames are read twice.
    """
    def tagged(layer: str, df: DataFrame, side: int) -> DataFrame:
        return df.select(F.lit(layer).alias("layer"), "year", "month", row_hash(df, business_columns(df)).alias("row"),
                         F.lit(1 - side).alias("expected"), F.lit(side).alias("stored"))

    sides = [(layer, tagged(layer, df, side)) for side, tables in enumerate((expected, stored)) for layer, df in tables.items()]
    named = periods.select(F.explode(F.array(*map(F.lit, expected))).alias("layer"), "year", "month",
                           F.lit(None).cast(sides[0][1].schema["row"].dataType).alias("row"), F.lit(0).alias("expected"), F.lit(0).alias("stored"))
    # halves of the hashes, so that sums of billions of them fit into a long
    halves = [half for h in ("row.first", "row.second") for half in (F.shiftrightunsigned(h, 32), F.col(h).bitwiseAND(0xFFFFFFFF))]
    apart = [F.coalesce(F.sum(half * (F.col("expected") - F.col("stored"))), F.lit(0)) != 0 for half in halves]
    shared_dir(periods.sparkSession)
    totals = reduce(DataFrame.unionByName, [rows for _, rows in sides], named).groupBy("layer", "year", "month").agg(
        F.sum("expected").alias("expected_rows"), F.sum("stored").alias("stored_rows"),
        reduce(Column.__or__, apart, F.sum("expected") != F.sum("stored")).alias("differs")).checkpoint()
    differing = [(r["layer"], (r["year"], r["month"])) for r in totals.where("differs").collect()]
    same = totals.where("not differs").select("layer", "year", "month", "expected_rows", "stored_rows", F.lit(0).cast("long").alias("missing_rows"),
                                              F.lit(0).cast("long").alias("surplus_rows"), F.lit(True).alias("passed"))
    if not differing:
        return same
    copies = reduce(DataFrame.unionByName, [
        rows.where(reduce(Column.__or__, [period_filter("year", "month", p) for name, p in differing if name == layer]))
        for layer, rows in sides if layer in dict(differing)]).groupBy("layer", "year", "month", "row").agg(
        F.sum("expected").alias("expected"), F.sum("stored").alias("stored"))
    missing, surplus = (F.greatest(F.lit(0), F.col(a) - F.col(b)) for a, b in (("expected", "stored"), ("stored", "expected")))
    return same.unionByName(copies.groupBy("layer", "year", "month").agg(
        F.sum("expected").alias("expected_rows"), F.sum("stored").alias("stored_rows"),
        F.sum(missing).alias("missing_rows"), F.sum(surplus).alias("surplus_rows"),
        (F.sum(missing + surplus) == 0).alias("passed")))


def repeat_sources(bronze: DataFrame) -> DataFrame:
    """Per period, the pairs of source files that hold the same rows, and how many distinct rows they share.

    Every distinct row has a set of files. Equal sets are counted first, and pairs are formed
    within each of the few sets that are left, so rows never meet each other in a join. A
    file is paired with itself over rows that it holds more than once.
    """
    row = bronze.select("year", "month", "source_file", row_hash(bronze, business_columns(bronze)).alias("row"))
    held = row.groupBy("year", "month", "row", "source_file").agg((F.count(F.lit(1)) > 1).alias("repeated"))
    sets = held.groupBy("year", "month", "row").agg(F.sort_array(F.collect_list(F.struct("source_file", "repeated"))).alias("files")) \
        .groupBy("year", "month", "files").agg(F.count(F.lit(1)).alias("rows"))
    pairs = F.flatten(F.transform("files", lambda a, i: F.transform(
        F.filter("files", lambda b, j: (j > i) | ((j == i) & b["repeated"])),
        lambda b: F.struct(a["source_file"].alias("first_file"), b["source_file"].alias("second_file")))))
    shared = sets.select("year", "month", "rows", F.explode(pairs).alias("pair")) \
        .groupBy("year", "month", "pair.first_file", "pair.second_file").agg(F.sum("rows").alias("repeated_rows"))
    sizes = sets.select("year", "month", "rows", F.explode("files.source_file").alias("file")) \
        .groupBy("year", "month", "file").agg(F.sum("rows").alias("file_rows"))
    for side in ("first", "second"):
        shared = shared.join(sizes.withColumnsRenamed({"file": f"{side}_file", "file_rows": f"{side}_file_rows"}),
                             ["year", "month", f"{side}_file"])
    return shared.select("year", "month", "first_file", "second_file", "repeated_rows", "first_file_rows", "second_file_rows")


def column_profile(bronze: DataFrame, columns: list[str] = S.RAW_TRIP_COLUMNS) -> DataFrame:
    """Per period and column: rows, nulls, NaNs, and the least and greatest number, from one pass over Bronze."""
    types = dict(bronze.dtypes)

    def measures(c: str) -> list:
        number = F.col(c).cast("double") if types[c] in ("int", "bigint", "double") else F.lit(None).cast("double")
        value = F.when(~F.isnan(number), number)
        return [F.count_if(F.col(c).isNull()).alias("null_rows"), F.count_if(F.isnan(number)).alias("nan_rows"),
                F.min(value).alias("min_value"), F.max(value).alias("max_value")]

    found = bronze.groupBy("year", "month").agg(F.count(F.lit(1)).alias("bronze_rows"), F.array(*[
        F.struct(F.lit(c).alias("column_name"), *measures(c)) for c in columns]).alias("columns"))
    return found.select("year", "month", "bronze_rows", F.inline("columns")).select(
        "year", "month", "column_name", "bronze_rows", "null_rows", "nan_rows", "min_value", "max_value")
