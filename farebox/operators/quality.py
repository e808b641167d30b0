"""Data tests and reconciliation counts.

Each check returns its violations as a DataFrame; an empty result is a pass.
Layer counts for all periods come from one tagged union and one grouped
aggregate, so monitoring every period costs one job instead of one scalar
query per layer and period.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.joins import bounded_broadcast
from farebox.operators.clean import split_repeats


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` held by more than one row, with their row count."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_expression(df: DataFrame, expr: Column) -> DataFrame:
    """Rows where ``expr`` is false; a null result passes."""
    return df.where(~F.coalesce(expr, F.lit(True)))


def layer_counts(layers: dict[str, DataFrame]) -> DataFrame:
    """Rows per (layer, year, month) of every named layer, in one aggregate."""
    tagged = None
    for name, df in layers.items():
        part = df.select(F.lit(name).alias("layer"), "year", "month")
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy("layer", "year", "month").agg(F.count(F.lit(1)).alias("rows"))


def layer_counts_wide(bronze: DataFrame, silver: DataFrame, quarantine: DataFrame,
                      fact: DataFrame) -> DataFrame:
    """One row per period present in any layer, with the four counts (0 where absent)."""
    long = layer_counts({"bronze": bronze, "silver": silver, "quarantine": quarantine, "fact": fact})
    wide = long.groupBy("year", "month").agg(*[
        F.sum(F.when(F.col("layer") == name, F.col("rows")).otherwise(F.lit(0))).cast("long").alias(out)
        for name, out in [("bronze", "records_ingested"), ("silver", "records_processed"),
                          ("quarantine", "records_quarantined"), ("fact", "records_loaded")]])
    return wide


def duplicate_counts(bronze: DataFrame, ignore: tuple[str, ...] = ("ingestion_timestamp", "source_file")) -> DataFrame:
    """Per period: Bronze rows, distinct business rows and the repeats between them.

    Only rows that may be repeated are compared as a whole. They are first collapsed
    (map-side partial aggregation), so a period of exact copies never lands in one task
    as raw rows.
    """
    _, others = split_repeats(bronze, ignore)
    repeats = others.groupBy(*[c for c in bronze.columns if c not in ignore]).agg((F.count(F.lit(1)) - 1).alias("repeats"))
    return (bronze.select("year", "month", F.lit(1).alias("rows"), F.lit(0).cast("long").alias("repeats"))
            .unionByName(repeats.select("year", "month", F.lit(0).alias("rows"), "repeats"))
            .groupBy("year", "month")
            .agg(F.sum("rows").alias("bronze_rows"), F.sum("repeats").alias("duplicate_rows"))
            .select("year", "month", "bronze_rows", (F.col("bronze_rows") - F.col("duplicate_rows")).alias("distinct_rows"), "duplicate_rows"))


def reconcile_periods(bronze: DataFrame, silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per Bronze period: counts, repeats removed, the strict equation and ours.

    ``strict_pass`` is Bronze = Silver + quarantine; ``passed`` also counts the
    repeats that cleaning removed.
    """
    dup = duplicate_counts(bronze)
    counts = layer_counts({"silver": silver, "quarantine": quarantine})
    per = counts.groupBy("year", "month").agg(
        F.sum(F.when(F.col("layer") == "silver", F.col("rows")).otherwise(0)).cast("long").alias("silver_rows"),
        F.sum(F.when(F.col("layer") == "quarantine", F.col("rows")).otherwise(0)).cast("long").alias("quarantine_rows"))
    out = dup.join(per, ["year", "month"], "left").fillna(0, ["silver_rows", "quarantine_rows"])
    return out.select(
        "year", "month", "bronze_rows", "silver_rows", "quarantine_rows", "duplicate_rows",
        (F.col("bronze_rows") == F.col("silver_rows") + F.col("quarantine_rows")).alias("strict_pass"),
        (F.col("bronze_rows") == F.col("silver_rows") + F.col("quarantine_rows") + F.col("duplicate_rows"))
        .alias("passed"),
    )


def period_freshness(bronze: DataFrame, loads: DataFrame) -> DataFrame:
    """Per Bronze period: its latest ingestion, its latest fact load, and whether the fact is older or absent.

    ``loads`` holds (year, month, loaded_at). Bronze is read for its load times only.
    """
    ingested = bronze.groupBy("year", "month").agg(F.max("ingestion_timestamp").alias("bronze_ingested_at"))
    return ingested.join(loads, ["year", "month"], "left").select(
        "year", "month", "bronze_ingested_at", F.col("loaded_at").alias("fact_loaded_at"),
        F.coalesce(F.col("loaded_at") < F.col("bronze_ingested_at"), F.lit(True)).alias("stale"))


def unique_key_violations(models: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """(model, key_value, occurrences) for repeated non-null keys of each model.

    Keys are compared as written text (dates as yyyy-MM-dd).
    """
    out = None
    for model, (df, key) in models.items():
        part = (check_unique(df.select(F.col(key).cast("string").alias("key_value")), "key_value")
                .select(F.lit(model).alias("model"), "key_value", "occurrences"))
        out = part if out is None else out.unionByName(part)
    return out


def null_key_violations(models: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """(model, null_rows) for each model whose key has nulls."""
    out = None
    for model, (df, key) in models.items():
        part = df.agg(F.count_if(F.col(key).isNull()).alias("null_rows")).select(
            F.lit(model).alias("model"), "null_rows")
        out = part if out is None else out.unionByName(part)
    return out.where(F.col("null_rows") > 0)


def relationship_violations(fact: DataFrame, links: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """(fk_column, value, rows) for non-null fact keys missing from their dimension.

    The fact is scanned once: every dimension key set is broadcast (after a
    size check) and each link gets a marker column, then the orphans are
    counted per column and value.
    """
    marked = fact.select(*[F.col(fk) for fk, _, _ in links])
    for i, (fk, dim, pk) in enumerate(links):
        keys = bounded_broadcast(dim.select(F.col(pk).alias(f"__pk{i}")).where(F.col(f"__pk{i}").isNotNull())
                                 .distinct(), remember=True)
        marked = marked.join(keys, marked[fk] == keys[f"__pk{i}"], "left")
    orphans = marked.select(F.explode(F.array(*[
        F.when(F.col(fk).isNotNull() & F.col(f"__pk{i}").isNull(),
               F.struct(F.lit(fk).alias("fk_column"), F.col(fk).cast("long").alias("value")))
        for i, (fk, _, _) in enumerate(links)])).alias("o")).where(F.col("o").isNotNull())
    return orphans.groupBy("o.fk_column", "o.value").agg(F.count(F.lit(1)).alias("rows"))


def fare_violations(fact: DataFrame) -> DataFrame:
    """Fact rows whose fare is negative (null passes)."""
    return check_expression(fact, F.col("fare_amount") >= 0).select("trip_id", "year", "month", "fare_amount")


# Not a test: trips whose pickup lies outside their file's month.
STRAY_TRIPS = "stray_trips"


def repeated_keys(fact: DataFrame) -> DataFrame:
    """How many non-null ``trip_id`` values occur more than once, whatever their periods, as a test result."""
    return check_unique(fact, "trip_id").agg(F.lit("unique_fact_trips_trip_id").alias("test_name"), F.count(F.lit(1)).alias("failures"))


def key_fingerprint(dimensions: dict[str, DataFrame]) -> str:
    """A text that changes when the keys of a dimension do; one small job, whatever the sizes."""
    keys = reduce(DataFrame.unionByName, [
        dim.select(F.lit(key).alias("name"), F.col(key).cast("string").alias("key")) for key, dim in dimensions.items()])
    return keys.distinct().agg(F.concat_ws("-", F.count(F.lit(1)), F.sum(F.xxhash64("name", "key").cast("decimal(38,0)")))).first()[0]


def fact_tests(fact: DataFrame, dim_location: DataFrame, dim_payment: DataFrame, stored: bool = False) -> DataFrame:
    """Failures of the fact's six data tests per period: (year, month, test_name, failures).

    The results of single periods add up to those of the whole fact. That holds
    for repeated keys too, as long as every trip lies in its file's month: a
    ``trip_id`` covers the pickup time, so copies of a key share a period. The row
    ``STRAY_TRIPS`` counts trips of other months, which only a load without the
    month rule lets in; where there are any, use ``repeated_keys`` of the whole
    fact. One pass joins the dimension key sets and counts null keys, orphaned
    foreign keys and negative fares; another groups the keys, with partial counts
    per task. Of a ``stored`` fact, which is cheap to read again, only keys that may be
    repeated are grouped, so the shuffle carries a short hash of each key, not its text.
    """
    links = [("pickup_location_id", dim_location, "location_id"),
             ("dropoff_location_id", dim_location, "location_id"),
             ("payment_type_id", dim_payment, "payment_type_id")]
    marked = fact.select("year", "month", "trip_id", "fare_amount", "pickup_date", *[fk for fk, _, _ in links])
    for i, (fk, dim, pk) in enumerate(links):
        keys = bounded_broadcast(dim.select(F.col(pk).alias(f"__pk{i}")).where(F.col(f"__pk{i}").isNotNull())
                                 .distinct(), remember=True)
        marked = marked.join(keys, marked[fk] == keys[f"__pk{i}"], "left")
    tests = {
        STRAY_TRIPS: (F.year("pickup_date") != F.col("year")) | (F.month("pickup_date") != F.col("month")),
        "not_null_fact_trips_trip_id": F.col("trip_id").isNull(),
        **{f"relationships_fact_trips_{fk}": F.col(fk).isNotNull() & F.col(f"__pk{i}").isNull()
           for i, (fk, _, _) in enumerate(links)},
        "expression_fact_trips_fare_amount_nonnegative": ~F.coalesce(F.col("fare_amount") >= 0, F.lit(True)),
    }
    per_row = marked.groupBy("year", "month").agg(*[F.count_if(fails).alias(name) for name, fails in tests.items()]) \
        .unpivot(["year", "month"], list(tests), "test_name", "failures")
    ids = fact.where(F.col("trip_id").isNotNull()).select("year", "month", "trip_id")
    if stored:
        _, suspects = split_repeats(ids)
        periods = fact.select("year", "month").distinct()  # one without suspects has a result too
        ids = suspects.unionByName(periods.withColumn("trip_id", F.lit(None).cast("string")))
    repeated = ids.groupBy("year", "month", "trip_id").agg(F.count("*").alias("rows")) \
        .groupBy("year", "month").agg(F.lit("unique_fact_trips_trip_id").alias("test_name"),
                                      F.count_if(F.col("rows") > 1).alias("failures"))
    return per_row.unionByName(repeated)


def failed_tests(fact: DataFrame, repeated: DataFrame, dim_location: DataFrame, dim_payment: DataFrame) -> DataFrame:
    """The fact with ``failed_tests``, the names of the data tests that each row fails, in the tests' order.

    ``repeated`` holds every ``trip_id`` that occurs more than once. It is joined as a stored
    table, so a key with very many rows is split over tasks or broadcast.
    """
    links = {"pickup_location_id": (dim_location, "location_id"), "dropoff_location_id": (dim_location, "location_id"),
             "payment_type_id": (dim_payment, "payment_type_id")}
    twice = repeated.select(F.col("trip_id").alias("__repeated"))
    marked = fact.join(twice, fact["trip_id"] == twice["__repeated"], "left")
    tests = {"unique_fact_trips_trip_id": F.col("__repeated").isNotNull(), "not_null_fact_trips_trip_id": F.col("trip_id").isNull()}
    for fk, (dim, pk) in links.items():
        keys = bounded_broadcast(dim.select(F.col(pk).alias(f"__{fk}")).where(F.col(f"__{fk}").isNotNull()).distinct(), remember=True)
        marked = marked.join(keys, F.col(fk) == F.col(f"__{fk}"), "left")
        tests[f"relationships_fact_trips_{fk}"] = F.col(fk).isNotNull() & F.col(f"__{fk}").isNull()
    tests["expression_fact_trips_fare_amount_nonnegative"] = F.col("fare_amount") < 0
    return marked.select(*fact.columns, F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in tests.items()]))
                         .alias("failed_tests"))


def star_schema_tests(fact_results: DataFrame, dim_location: DataFrame, dim_date: DataFrame) -> DataFrame:
    """The ten star-schema data tests, from ``fact_tests`` of all periods and the dimensions' own keys.

    Returns (test_name, failures, passed) in a fixed order.
    """
    models = {"dim_location": (dim_location, "location_id"), "dim_date": (dim_date, "date_day")}
    key_of = {model: key for model, (_, key) in models.items()} | {"fact_trips": "trip_id"}
    repeated = unique_key_violations(models).groupBy("model").agg(F.count(F.lit(1)).alias("failures"))
    nulls = null_key_violations(models).withColumnRenamed("null_rows", "failures")

    def named(kind: str, found: DataFrame) -> DataFrame:
        return found.select(F.concat(F.lit(f"{kind}_"), "model", F.lit("_"), _key_name(key_of)).alias("test_name"), "failures")

    found = fact_results.select("test_name", "failures").unionByName(named("unique", repeated)).unionByName(
        named("not_null", nulls))
    order = ([f"unique_{m}_{k}" for m, k in key_of.items()] + [f"not_null_{m}_{k}" for m, k in key_of.items()]
             + [f"relationships_fact_trips_{fk}" for fk in ("pickup_location_id", "dropoff_location_id", "payment_type_id")]
             + ["expression_fact_trips_fare_amount_nonnegative"])
    all_tests = fact_results.sparkSession.createDataFrame([(n, i) for i, n in enumerate(order)], "test_name string, pos int")
    out = all_tests.join(found.groupBy("test_name").agg(F.sum("failures").alias("failures")), "test_name", "left")
    failures = F.coalesce(F.col("failures"), F.lit(0)).cast("long")
    return out.orderBy("pos").select("test_name", failures.alias("failures"), (failures == 0).alias("passed"))


def _key_name(key_of: dict[str, str]):
    return F.element_at(F.create_map(*[x for m, k in key_of.items() for x in (F.lit(m), F.lit(k))]), F.col("model"))
