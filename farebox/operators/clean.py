"""Bronze to Silver and quarantine.

One pass classifies every repeat-free Bronze row:

1. ``dedupe_business`` keeps one row per combination of business columns
   (everything but load time and source file), with a map-side partial step,
   so exact copies collapse before the shuffle and a hot row cannot pile up in
   one task. Loads of stored rows (``classify_files``) first look for repeats by
   a hash of each row, so only rows that occur more than once are shuffled whole.
2. ``cast_columns`` turns the six ID and count columns into 32-bit integers;
   values that do not convert become null instead of failing the job.
3. The zone lookup is joined once per role. The join both checks that a
   location ID exists and adds the borough and zone names. The lookup is
   broadcast only after its row count is checked.
4. Each rule of ``functions.rules`` is evaluated once; the combined verdict
   splits the rows and the failing rules become ``failure_reasons``.

Silver and quarantine are two filters of the same classified frame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox import schemas as S
from farebox.functions.joins import bounded_broadcast
from farebox.functions.keys import trip_key
from farebox.functions.rules import (LOOKUP_DROPOFF, LOOKUP_PICKUP, Rule, failure_reasons,
                                     standard_rules, verdict)
from farebox.session import shared_dir

VERDICT = "__verdict"
REASONS = "failure_reasons"
COPIES = "__copies"
LINEAGE = ("ingestion_timestamp", "source_file")

# Most distinct repeated rows whose hashes, of 8 bytes each, are shipped to every executor.
MOST_REPEATED = 8_000_000


def dedupe_business(df: DataFrame, ignore: tuple[str, ...] = LINEAGE, copies: str | None = None) -> DataFrame:
    """One row per distinct combination of all columns except ``ignore``.

    Null equals null and NaN equals NaN. Which copy's ``ignore`` values
    survive is not defined. With ``copies`` the number of rows each survivor
    stands for is added under that name, from the same aggregate.

    Written as an explicit grouped aggregate rather than ``dropDuplicates``:
    the physical plan is the same (partial and final hash aggregate), and the
    explicit form keeps later set operations such as ``exceptAll`` plannable.
    """
    keys = [c for c in df.columns if c not in ignore]
    kept = [F.first(c).alias(c) for c in df.columns if c in ignore]
    counted = [F.count(F.lit(1)).alias(copies)] if copies else []
    return df.groupBy(*keys).agg(*kept, *counted).select(*df.columns, *([copies] if copies else []))


def split_repeats(df: DataFrame, ignore: tuple[str, ...] = LINEAGE, most: int = MOST_REPEATED) -> tuple[DataFrame, DataFrame]:
    """Rows without an equal one in all columns except ``ignore``, and the others.

    Rows are counted by a 64-bit hash, the only thing shuffled. Rows that merely share a
    hash are among the others too, so these still have to be compared. With more than
    ``most`` repeated hashes all rows are among them. ``df`` is read several times, so it
    should be stored.
    """
    shared_dir(df.sparkSession)
    hashed = df.withColumn("__row", F.xxhash64(*[c for c in df.columns if c not in ignore]))
    repeated = (hashed.groupBy("__row").agg(F.count(F.lit(1)).alias("__n"))
                .where(F.col("__n") > 1).select("__row").checkpoint())
    if repeated.limit(most + 1).count() > most:
        return df.where(F.lit(False)), df
    single, others = (hashed.join(F.broadcast(repeated), "__row", how).select(*df.columns) for how in ("left_anti", "left_semi"))
    return single, others


def cast_columns(df: DataFrame, columns: list[str] = S.INT_CAST_COLUMNS, to: str = "int") -> DataFrame:
    """Cast ``columns`` to ``to``; unconvertible values (NaN, overflow) become null."""
    return df.withColumns({c: F.col(c).try_cast(to) for c in columns})


def with_trip_key(df: DataFrame) -> DataFrame:
    """Add ``trip_key``: SHA-256 of the ten key columns joined by '|', nulls skipped."""
    return df.withColumn("trip_key", trip_key(df, S.KEY_COLUMNS_SILVER))


def zone_roles(zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The zone lookup prepared for the pickup and the dropoff join.

    A lookup with a repeated ID keeps one name per ID, so a join never
    multiplies trips.
    """
    one = (zones.where(F.col("LocationID").isNotNull())
           .groupBy("LocationID").agg(F.min("Borough").alias("Borough"), F.min("Zone").alias("Zone")))
    one = bounded_broadcast(one, remember=True)
    pickup = one.select(F.col("LocationID").alias(LOOKUP_PICKUP), F.col("Borough").alias("pickup_borough"),
                        F.col("Zone").alias("pickup_zone"))
    dropoff = one.select(F.col("LocationID").alias(LOOKUP_DROPOFF), F.col("Borough").alias("dropoff_borough"),
                         F.col("Zone").alias("dropoff_zone"))
    return pickup, dropoff


def enrich_zones(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Left-join the lookup in both roles: names plus the matched IDs used by the location rules."""
    pickup, dropoff = zone_roles(zones)
    out = df.join(pickup, df["PULocationID"] == pickup[LOOKUP_PICKUP], "left")
    return out.join(dropoff, out["DOLocationID"] == dropoff[LOOKUP_DROPOFF], "left")


def derive_trip_features(df: DataFrame) -> DataFrame:
    """Duration in minutes (each end truncated to whole seconds), pickup hour, fare per mile.

    ``unix_timestamp`` of a TIMESTAMP_NTZ value does not depend on the session
    time zone, so durations across a clock change are wall-clock differences.
    """
    return df.withColumns({
        "trip_duration_minutes": (F.unix_timestamp("tpep_dropoff_datetime")
                                  - F.unix_timestamp("tpep_pickup_datetime")) / F.lit(60.0),
        "pickup_hour": F.hour("tpep_pickup_datetime"),
        "fare_per_mile": F.try_divide(F.col("fare_amount"), F.col("trip_distance")),
    })


@dataclass
class Cleaned:
    """A classified frame and its two halves."""

    classified: DataFrame
    rules: list[Rule]
    on_null: str = "quarantine"

    @property
    def silver(self) -> DataFrame:
        """Valid rows in the 32-column Silver schema.

        The plain verdict lets Spark apply the rules on raw columns at the scan.
        """
        return self.classified.where(F.col(VERDICT)).select(*S.SILVER_COLUMNS)

    @property
    def quarantine(self) -> DataFrame:
        """Rejected rows with ``trip_key`` and ``failure_reasons``.

        With ``on_null="drop"`` rows whose verdict is null appear in neither
        half, which reproduces a plain ``filter(p)`` / ``filter(~p)`` split.
        """
        rejected = (~F.col(VERDICT)) if self.on_null == "drop" else ~F.coalesce(F.col(VERDICT), F.lit(False))
        return self.classified.where(rejected).select(*S.QUARANTINE_COLUMNS)


def classify(bronze: DataFrame, zones: DataFrame, rules: list[Rule] | None = None,
             on_null: str = "quarantine", repeat_free: bool = False) -> Cleaned:
    """Dedupe, type, key, enrich and validate Bronze rows; see the module notes.

    Rows known to be ``repeat_free`` are not deduplicated again.

    Columns beyond Bronze's pass through untouched; they must be functions of
    the business columns (such as a row hash), since they join the dedupe key.
    """
    rules = rules if rules is not None else standard_rules()
    extra = [c for c in bronze.columns if c not in S.BRONZE_COLUMNS]
    rows = bronze.select(*S.BRONZE_COLUMNS, *extra)
    typed = cast_columns(rows if repeat_free else dedupe_business(rows))
    # hashed after the joins that the rules need, so each half hashes its own rows only
    enriched = derive_trip_features(with_trip_key(enrich_zones(typed, zones)))
    classified = enriched.withColumns({VERDICT: verdict(rules), REASONS: failure_reasons(rules)})
    return Cleaned(classified, rules, on_null)


def classify_files(bronze: DataFrame, zones: DataFrame, rules: list[Rule] | None = None) -> Cleaned:
    """``classify`` for stored rows, of which few are repeated, and loads that store ``source_file``.

    Only repeated rows pass the dedupe. Text cannot be held in a hash aggregate's buffer,
    so the file name passes it as a 64-bit hash, which spares sorts, and comes back
    from the list of export files, which is broadcast after its size is checked. What is
    left of the repeated rows is stored, so Silver and quarantine don't each look for it;
    where too many rows are repeated for that, all of them are compared for each half.
    """
    single, others = split_repeats(bronze)
    names = bronze.select("source_file").distinct().select(
        F.xxhash64("source_file").alias("__file"), F.col("source_file").alias("__name"))
    unique = dedupe_business(others.withColumn("source_file", F.xxhash64("source_file")))
    named = unique.join(bounded_broadcast(names), F.col("source_file") == F.col("__file"), "left") \
        .withColumn("source_file", F.col("__name")).select(*bronze.columns)
    if others is not bronze:
        named = named.checkpoint()
    return classify(single.unionByName(named), zones, rules, repeat_free=True)


def rule_outcomes(bronze: DataFrame, zones: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Repeat-free typed rows with one boolean column per rule (named by its reason)."""
    rules = rules if rules is not None else standard_rules()
    unique = dedupe_business(bronze.select(*S.BRONZE_COLUMNS), copies=COPIES)
    enriched = enrich_zones(with_trip_key(cast_columns(unique)), zones)
    return enriched.withColumns({r.reason: r.passes() for r in rules}).withColumn(VERDICT, verdict(rules))


def split_counts(bronze: DataFrame, zones: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Raw, repeat-free, valid, verdict-false and verdict-null row counts, one row per measure.

    Verdict-false rows break some rule; verdict-null rows break none but have
    a rule that could not be decided. Together they are the quarantine.
    """
    outcomes = rule_outcomes(bronze, zones, rules)
    wide = outcomes.agg(
        F.sum(COPIES).cast("long").alias("raw_rows"),
        F.count(F.lit(1)).alias("repeat_free_rows"),
        F.count_if(F.col(VERDICT) == F.lit(True)).alias("valid_rows"),
        F.count_if(F.col(VERDICT) == F.lit(False)).alias("verdict_false_rows"),
        F.count_if(F.col(VERDICT).isNull()).alias("verdict_null_rows"),
    )
    names = ["raw_rows", "repeat_free_rows", "valid_rows", "verdict_false_rows", "verdict_null_rows"]
    stack = ", ".join(f"'{n}', {n}" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {stack}) as (measure, value)")


def rule_false_counts(bronze: DataFrame, zones: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Repeat-free rows for which each rule is false (nulls excluded), one row per reason."""
    rules = rules if rules is not None else standard_rules()
    outcomes = rule_outcomes(bronze, zones, rules)
    wide = outcomes.agg(*[F.count_if(F.col(r.reason) == F.lit(False)).alias(f"r{i}") for i, r in enumerate(rules)])
    stack = ", ".join(f"'{r.reason}', r{i}" for i, r in enumerate(rules))
    return wide.selectExpr(f"stack({len(rules)}, {stack}) as (reason, rows)")


def boundary_trips(quarantine: DataFrame, silver: DataFrame, periods: DataFrame) -> DataFrame:
    """Trips that a file carries for another month: quarantined for nothing else, and absent from that month's Silver.

    ``periods`` holds the (year, month) that exist; trips of other months are left alone. Rows equal in
    all export columns are one trip (null equals null, NaN equals NaN). Returns those columns with the
    trip's own ``year`` and ``month``, and ``file_year`` and ``file_month`` of the earliest file period.
    """
    of_other_month = (F.size("failure_reasons") == 1) & F.array_contains("failure_reasons", "pickup_month_mismatch")
    strays = quarantine.where(of_other_month).select(
        *S.RAW_TRIP_COLUMNS, F.struct(F.col("year").alias("file_year"), F.col("month").alias("file_month")).alias("file"),
        F.year("tpep_pickup_datetime").alias("year"), F.month("tpep_pickup_datetime").alias("month"))
    trips = strays.join(bounded_broadcast(periods.select("year", "month").distinct()), ["year", "month"], "left_semi") \
        .groupBy(*S.RAW_TRIP_COLUMNS, "year", "month").agg(F.min("file").alias("file"))
    # few trips lie in a neighbour's file: only Silver rows picked up at the same moments need comparing
    moments = bounded_broadcast(trips.select("year", "month", "tpep_pickup_datetime").distinct())
    columns = [*S.RAW_TRIP_COLUMNS, "year", "month"]
    there = silver.select(*columns).join(moments, ["year", "month", "tpep_pickup_datetime"], "left_semi") \
        .select(*[F.col(c).alias(f"there_{c}") for c in columns])
    equal = [F.col(c).eqNullSafe(F.col(f"there_{c}")) for c in columns]
    return trips.join(there, equal, "left_anti").select(*columns, "file.file_year", "file.file_month")
