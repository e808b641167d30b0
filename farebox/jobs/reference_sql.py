"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each constant is one SELECT over the feed tables registered as views under
their names (trip_records, legacy_trip_records, taxi_zones, payment_types,
holidays). ``LAYERS`` restates the cleaning chain independently of the
DataFrame code: readable files only, repeats removed within a period, six
integer casts, the seven rules with null and NaN failing, the zone lookup in
both roles, the staging names and the surrogate trip_id. Tests run the jobs
and these statements over the same tables and compare the results.

DuckDB writes doubles differently from Spark, so the key text of a double is
spelled out to match Spark's cast: shortest digits with E notation outside
[1e-3, 1e7), 'NaN' and 'Infinity'. NaN is recognised by its text because
DuckDB can fold ``isnan`` to false from Parquet statistics that leave NaN out.
"""

from __future__ import annotations


def _double_text(x: str) -> str:
    sci = (f"(CAST({x} / pow(10, floor(log10(abs({x})))) AS VARCHAR) || 'E' || "
           f"CAST(CAST(floor(log10(abs({x}))) AS BIGINT) AS VARCHAR))")
    return (f"(CASE WHEN {x} IS NULL THEN NULL WHEN CAST({x} AS VARCHAR) = 'nan' THEN 'NaN' "
            f"WHEN isinf({x}) AND {x} > 0 THEN 'Infinity' WHEN isinf({x}) THEN '-Infinity' "
            f"WHEN {x} = 0 OR (abs({x}) >= 0.001 AND abs({x}) < 10000000) THEN CAST({x} AS VARCHAR) "
            f"ELSE {sci} END)")


def _ts_text(x: str) -> str:
    return f"strftime({x}, '%Y-%m-%d %H:%M:%S')"


_SENTINEL = "'_dbt_utils_surrogate_key_null_'"
_KEY_PARTS = [
    "CAST(vendor_id AS VARCHAR)", _ts_text("pickup_datetime"), _ts_text("dropoff_datetime"),
    "CAST(pickup_location_id AS VARCHAR)", "CAST(dropoff_location_id AS VARCHAR)", _double_text("fare_amount"),
    "CAST(passenger_count AS VARCHAR)", _double_text("trip_distance"), _double_text("total_amount"),
    _double_text("tip_amount"),
]
_TRIP_ID = "md5(" + " || '-' || ".join(f"coalesce({p}, {_SENTINEL})" for p in _KEY_PARTS) + ")"

_RAW_COLS = ("tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, store_and_fwd_flag, payment_type, "
             "fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, "
             "congestion_surcharge")

LAYERS = f"""
WITH raw AS (
  SELECT VendorID, passenger_count, RatecodeID, PULocationID, DOLocationID, {_RAW_COLS},
         Airport_fee, cbd_congestion_fee, source_file, file_year, file_month, 'current' AS export_format
  FROM trip_records
  UNION ALL
  SELECT TRY_CAST(VendorID AS INTEGER), TRY_CAST(trunc(passenger_count) AS BIGINT),
         TRY_CAST(trunc(RatecodeID) AS BIGINT), TRY_CAST(PULocationID AS INTEGER),
         TRY_CAST(DOLocationID AS INTEGER), {_RAW_COLS},
         airport_fee, CAST(NULL AS DOUBLE), source_file, file_year, file_month, 'legacy'
  FROM legacy_trip_records
),
bronze AS (
  SELECT * EXCLUDE (file_year, file_month, export_format), file_year AS year, file_month AS month
  FROM raw WHERE source_file LIKE '%.parquet'
),
unique_rows AS (
  SELECT DISTINCT * EXCLUDE (source_file) FROM bronze
),
typed AS (
  SELECT TRY_CAST(VendorID AS INTEGER) AS VendorID, TRY_CAST(passenger_count AS INTEGER) AS passenger_count,
         TRY_CAST(RatecodeID AS INTEGER) AS RatecodeID, TRY_CAST(PULocationID AS INTEGER) AS PULocationID,
         TRY_CAST(DOLocationID AS INTEGER) AS DOLocationID, TRY_CAST(payment_type AS INTEGER) AS payment_type,
         * EXCLUDE (VendorID, passenger_count, RatecodeID, PULocationID, DOLocationID, payment_type)
  FROM unique_rows
),
zones AS (
  SELECT LocationID, min(Borough) AS Borough, min(Zone) AS Zone
  FROM taxi_zones WHERE LocationID IS NOT NULL GROUP BY LocationID
),
judged AS (
  SELECT t.*, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
         dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone,
         (t.trip_distance > 0 AND NOT (CAST(t.trip_distance AS VARCHAR) = 'nan')) AS r1,
         (t.fare_amount >= 0 AND NOT (CAST(t.fare_amount AS VARCHAR) = 'nan')) AS r2,
         (t.tpep_pickup_datetime < t.tpep_dropoff_datetime) AS r3,
         (year(t.tpep_pickup_datetime) BETWEEN 2020 AND 2027) AS r4,
         CASE WHEN t.PULocationID IS NULL THEN NULL ELSE pz.LocationID IS NOT NULL END AS r5,
         CASE WHEN t.DOLocationID IS NULL THEN NULL ELSE dz.LocationID IS NOT NULL END AS r6,
         (year(t.tpep_pickup_datetime) = t.year AND month(t.tpep_pickup_datetime) = t.month) AS r7
  FROM typed t
  LEFT JOIN zones pz ON t.PULocationID = pz.LocationID
  LEFT JOIN zones dz ON t.DOLocationID = dz.LocationID
),
verdicts AS (
  SELECT *, (r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7) AS verdict FROM judged
),
silver AS (
  SELECT *, (epoch(tpep_dropoff_datetime)::BIGINT - epoch(tpep_pickup_datetime)::BIGINT) / 60.0
              AS trip_duration_minutes,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
         fare_amount / trip_distance AS fare_per_mile
  FROM verdicts WHERE coalesce(verdict, false)
),
quarantine AS (
  SELECT *, list_filter([
           CASE WHEN NOT coalesce(r1, false) THEN 'trip_distance_not_positive' END,
           CASE WHEN NOT coalesce(r2, false) THEN 'fare_amount_negative' END,
           CASE WHEN NOT coalesce(r3, false) THEN 'pickup_not_before_dropoff' END,
           CASE WHEN NOT coalesce(r4, false) THEN 'pickup_year_implausible' END,
           CASE WHEN NOT coalesce(r5, false) THEN 'invalid_pickup_location_id' END,
           CASE WHEN NOT coalesce(r6, false) THEN 'invalid_dropoff_location_id' END,
           CASE WHEN NOT coalesce(r7, false) THEN 'pickup_month_mismatch' END], lambda x: x IS NOT NULL)
           AS failure_reasons
  FROM verdicts WHERE NOT coalesce(verdict, false)
),
staging AS (
  SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         passenger_count, trip_distance, RatecodeID AS rate_code_id, store_and_fwd_flag,
         PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, payment_type, fare_amount,
         extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
         Airport_fee AS airport_fee, cbd_congestion_fee, trip_duration_minutes, pickup_hour, fare_per_mile,
         pickup_borough, pickup_zone, dropoff_borough, dropoff_zone, year, month
  FROM silver
),
fact AS (
  SELECT {_TRIP_ID} AS trip_id, vendor_id, pickup_datetime, dropoff_datetime,
         CAST(pickup_datetime AS DATE) AS pickup_date, pickup_hour, passenger_count, trip_distance,
         trip_duration_minutes, rate_code_id, store_and_fwd_flag, pickup_location_id, dropoff_location_id,
         payment_type AS payment_type_id, fare_amount, fare_per_mile, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee, year, month
  FROM staging
),
dim_location AS (
  SELECT LocationID AS location_id, Borough AS borough, Zone AS zone, service_zone,
         CASE Borough WHEN 'Manhattan' THEN 1 WHEN 'Queens' THEN 2 WHEN 'Brooklyn' THEN 3 WHEN 'Bronx' THEN 4
                      WHEN 'Staten Island' THEN 5 WHEN 'EWR' THEN 6 WHEN 'Unknown' THEN 7 WHEN 'N/A' THEN 8
                      ELSE 9 END AS borough_sort_order
  FROM taxi_zones
),
days AS (
  SELECT CAST(d AS DATE) AS date_day FROM range(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) r(d)
),
dim_date AS (
  SELECT date_day, CAST(year(date_day) AS INTEGER) AS year, CAST(month(date_day) AS INTEGER) AS month,
         CAST(day(date_day) AS INTEGER) AS day, CAST(dayofweek(date_day) + 1 AS INTEGER) AS day_of_week,
         strftime(date_day, '%A') AS day_name, strftime(date_day, '%B') AS month_name,
         dayofweek(date_day) IN (0, 6) AS is_weekend, h.holiday_name IS NOT NULL AS is_holiday, h.holiday_name,
         CAST(year(date_day) * 100 + month(date_day) AS INTEGER) AS year_month,
         strftime(date_day, '%B %Y') AS year_month_label
  FROM days LEFT JOIN (SELECT holiday_date, min(holiday_name) AS holiday_name FROM holidays
                       GROUP BY holiday_date) h ON days.date_day = h.holiday_date
)
"""

KPI_TOTAL_REVENUE = LAYERS + "SELECT sum(total_amount) AS total_revenue FROM fact"

KPI_TOTAL_TRIPS = LAYERS + "SELECT CAST(count(DISTINCT trip_id) AS BIGINT) AS total_trips FROM fact"

KPI_AVG_FARE = LAYERS + "SELECT sum(fare_amount) / nullif(count(trip_id), 0) AS avg_fare FROM fact"

TRIPS_BY_BOROUGH = LAYERS + """
SELECT l.borough, l.borough_sort_order, CAST(count(f.trip_id) AS BIGINT) AS trips
FROM fact f JOIN dim_location l ON f.pickup_location_id = l.location_id
GROUP BY l.borough, l.borough_sort_order HAVING count(f.trip_id) > 0
ORDER BY l.borough_sort_order, l.borough
"""

TRIPS_BY_HOUR = LAYERS + """
SELECT pickup_hour, CAST(count(trip_id) AS BIGINT) AS trips FROM fact
WHERE pickup_hour IS NOT NULL GROUP BY pickup_hour HAVING count(trip_id) > 0
ORDER BY trips DESC, pickup_hour
"""

REVENUE_BY_MONTH = LAYERS + """
SELECT m.year_month, m.year_month_label, coalesce(sum(f.total_amount), 0.0) AS total_revenue
FROM (SELECT year_month, min(year_month_label) AS year_month_label FROM dim_date
      WHERE year_month BETWEEN 202601 AND 202605 GROUP BY year_month) m
LEFT JOIN fact f ON CAST(year(f.pickup_date) * 100 + month(f.pickup_date) AS INTEGER) = m.year_month
GROUP BY m.year_month, m.year_month_label ORDER BY m.year_month
"""

MONTH_SLICER_OPTIONS = LAYERS + """
SELECT DISTINCT year_month, year_month_label FROM dim_date
WHERE year_month_label IN ('January 2026', 'February 2026', 'March 2026', 'April 2026', 'May 2026')
ORDER BY year_month
"""

KPIS_BY_SELECTED_MONTH = LAYERS + """
SELECT o.year_month_label, sum(f.total_amount) AS total_revenue,
       CAST(count(DISTINCT f.trip_id) AS BIGINT) AS total_trips,
       sum(f.fare_amount) / nullif(count(f.trip_id), 0) AS avg_fare
FROM (SELECT DISTINCT year_month, year_month_label FROM dim_date
      WHERE year_month_label IN ('January 2026', 'February 2026', 'March 2026', 'April 2026', 'May 2026')) o
LEFT JOIN fact f ON CAST(year(f.pickup_date) * 100 + month(f.pickup_date) AS INTEGER) = o.year_month
GROUP BY o.year_month_label
UNION ALL
SELECT NULL, sum(total_amount), CAST(count(DISTINCT trip_id) AS BIGINT),
       sum(fare_amount) / nullif(count(trip_id), 0) FROM fact
"""

REVENUE_BY_PAYMENT_TYPE = LAYERS + """
SELECT f.payment_type_id, p.payment_type_description, CAST(count(*) AS BIGINT) AS trips,
       sum(f.total_amount) AS total_revenue, sum(f.tip_amount) AS total_tips
FROM fact f LEFT JOIN payment_types p ON f.payment_type_id = p.payment_type_id
GROUP BY f.payment_type_id, p.payment_type_description
"""

WEEKEND_HOLIDAY_METRICS = LAYERS + """
SELECT d.is_weekend, d.is_holiday, CAST(count(*) AS BIGINT) AS trips, sum(f.total_amount) AS total_revenue,
       sum(f.fare_amount) / count(*) AS avg_fare
FROM fact f LEFT JOIN dim_date d ON f.pickup_date = d.date_day
GROUP BY d.is_weekend, d.is_holiday
"""

DURATION_HISTOGRAM = LAYERS + """
SELECT CAST(floor(trip_duration_minutes / 5) * 5 AS BIGINT) AS duration_bin, CAST(count(*) AS BIGINT) AS trips
FROM fact GROUP BY 1
"""

BOROUGH_FLOW_MATRIX = LAYERS + """
SELECT p.borough AS pickup_borough, d.borough AS dropoff_borough, CAST(count(*) AS BIGINT) AS trips,
       sum(f.total_amount) AS total_revenue, avg(f.trip_distance) AS avg_trip_distance
FROM fact f LEFT JOIN dim_location p ON f.pickup_location_id = p.location_id
LEFT JOIN dim_location d ON f.dropoff_location_id = d.location_id
GROUP BY 1, 2
"""

HOURLY_WEEKDAY_HEATMAP = LAYERS + """
SELECT d.day_of_week, f.pickup_hour, CAST(count(*) AS BIGINT) AS trips, sum(f.fare_amount) / count(*) AS avg_fare
FROM fact f JOIN dim_date d ON f.pickup_date = d.date_day GROUP BY 1, 2
"""

ZONE_PICKUP_RANKING = LAYERS + """
SELECT l.location_id, l.zone, l.borough, z.trips, z.total_revenue, z.trips / z.all_trips AS share,
       CAST(row_number() OVER (ORDER BY z.trips DESC, l.location_id) AS INTEGER) AS trip_rank
FROM (SELECT pickup_location_id, CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS total_revenue,
             sum(count(*)) OVER () AS all_trips
      FROM fact GROUP BY pickup_location_id) z
JOIN dim_location l ON z.pickup_location_id = l.location_id
"""

AIRPORT_TRIP_SUMMARY = LAYERS + """
SELECT f.year, f.month, CAST(count(*) AS BIGINT) AS trips, avg(f.fare_amount) AS avg_fare,
       avg(f.trip_distance) AS avg_trip_distance, sum(f.airport_fee) AS airport_fees,
       CAST(count(*) FILTER (WHERE p.service_zone = 'Airport') AS BIGINT) AS pickup_trips
FROM fact f LEFT JOIN dim_location p ON f.pickup_location_id = p.location_id
LEFT JOIN dim_location d ON f.dropoff_location_id = d.location_id
WHERE p.service_zone = 'Airport' OR d.service_zone = 'Airport'
GROUP BY f.year, f.month
"""

DAILY_METRICS_BY_BOROUGH = LAYERS + """
SELECT f.pickup_date, l.borough, CAST(count(*) AS BIGINT) AS trips, sum(f.total_amount) AS total_revenue,
       avg(f.fare_amount) AS avg_fare
FROM fact f JOIN dim_location l ON f.pickup_location_id = l.location_id GROUP BY 1, 2
"""

DAILY_TRIP_METRICS = LAYERS + """
SELECT pickup_date, CAST(count(*) AS BIGINT) AS trip_count, sum(total_amount) AS total_revenue,
       avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_trip_distance,
       avg(trip_duration_minutes) AS avg_trip_duration_minutes
FROM fact GROUP BY pickup_date ORDER BY pickup_date
"""

DAILY_METRICS_FROM_SILVER = LAYERS + """
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, CAST(count(*) AS BIGINT) AS trip_count,
       sum(total_amount) AS total_revenue, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_trip_distance,
       avg(trip_duration_minutes) AS avg_trip_duration_minutes
FROM silver GROUP BY 1 ORDER BY 1
"""

RAW_FILE_INVENTORY = LAYERS + """
SELECT source_file, CAST(min(file_year) AS INTEGER) AS year, CAST(min(file_month) AS INTEGER) AS month,
       export_format, CAST(count(*) AS BIGINT) AS rows, source_file LIKE '%.parquet' AS readable
FROM raw GROUP BY source_file, export_format
"""

DUPLICATE_ROWS_BY_PERIOD = LAYERS + """
SELECT b.year, b.month, b.bronze_rows, u.distinct_rows, b.bronze_rows - u.distinct_rows AS duplicate_rows
FROM (SELECT year, month, CAST(count(*) AS BIGINT) AS bronze_rows FROM bronze GROUP BY 1, 2) b
JOIN (SELECT year, month, CAST(count(*) AS BIGINT) AS distinct_rows FROM unique_rows GROUP BY 1, 2) u
  USING (year, month)
"""

FAILURE_REASON_COUNTS = LAYERS + """
SELECT q.year, q.month, q.reason, CAST(count(*) AS BIGINT) AS rows, count(*) / b.n AS share
FROM (SELECT year, month, unnest(failure_reasons) AS reason FROM quarantine) q
JOIN (SELECT year, month, count(*) AS n FROM bronze GROUP BY 1, 2) b USING (year, month)
GROUP BY q.year, q.month, q.reason, b.n
"""

FAILURE_REASON_COMBINATIONS = LAYERS + """
SELECT year, month, array_to_string(failure_reasons, ',') AS reasons, CAST(count(*) AS BIGINT) AS rows
FROM quarantine GROUP BY 1, 2, 3
"""

LATE_ROWS_BY_DAY = LAYERS + """
SELECT year, month, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CASE WHEN CAST(tpep_pickup_datetime AS DATE) < make_date(year, month, 1) THEN 'late' ELSE 'early' END
         AS direction,
       CAST(count(*) AS BIGINT) AS rows
FROM quarantine WHERE failure_reasons = ['pickup_month_mismatch'] GROUP BY 1, 2, 3, 4
"""

VENDOR_QUARANTINE_RATES = LAYERS + """
SELECT year, month, VendorID, CAST(count(*) AS BIGINT) AS checked_rows,
       CAST(count(*) FILTER (WHERE NOT coalesce(verdict, false)) AS BIGINT) AS quarantined_rows,
       count(*) FILTER (WHERE NOT coalesce(verdict, false)) / count(*) AS quarantine_rate
FROM verdicts GROUP BY 1, 2, 3
"""

RECONCILE_PERIOD_GATE = LAYERS + """
SELECT b.year, b.month, b.bronze_rows, coalesce(s.n, 0) AS silver_rows, coalesce(q.n, 0) AS quarantine_rows,
       b.bronze_rows - u.n AS duplicate_rows,
       b.bronze_rows = coalesce(s.n, 0) + coalesce(q.n, 0) AS strict_pass,
       b.bronze_rows = coalesce(s.n, 0) + coalesce(q.n, 0) + b.bronze_rows - u.n AS passed
FROM (SELECT year, month, CAST(count(*) AS BIGINT) AS bronze_rows FROM bronze GROUP BY 1, 2) b
JOIN (SELECT year, month, CAST(count(*) AS BIGINT) AS n FROM unique_rows GROUP BY 1, 2) u USING (year, month)
LEFT JOIN (SELECT year, month, CAST(count(*) AS BIGINT) AS n FROM silver GROUP BY 1, 2) s USING (year, month)
LEFT JOIN (SELECT year, month, CAST(count(*) AS BIGINT) AS n FROM quarantine GROUP BY 1, 2) q USING (year, month)
"""

LAYER_COUNTS_BY_PERIOD = LAYERS + """
SELECT year, month,
       CAST(count(*) FILTER (WHERE layer = 'bronze') AS BIGINT) AS records_ingested,
       CAST(count(*) FILTER (WHERE layer = 'silver') AS BIGINT) AS records_processed,
       CAST(count(*) FILTER (WHERE layer = 'quarantine') AS BIGINT) AS records_quarantined,
       CAST(count(*) FILTER (WHERE layer = 'fact') AS BIGINT) AS records_loaded
FROM (SELECT 'bronze' AS layer, year, month FROM bronze UNION ALL SELECT 'silver', year, month FROM silver
      UNION ALL SELECT 'quarantine', year, month FROM quarantine UNION ALL SELECT 'fact', year, month FROM fact)
GROUP BY year, month
"""

FACT_SILVER_RECONCILIATION = LAYERS + """
SELECT year, month, CAST(count(*) FILTER (WHERE layer = 'silver') AS BIGINT) AS silver_rows,
       CAST(count(*) FILTER (WHERE layer = 'fact') AS BIGINT) AS fact_rows,
       sum(total_amount) FILTER (WHERE layer = 'silver') AS silver_revenue,
       sum(total_amount) FILTER (WHERE layer = 'fact') AS fact_revenue,
       count(*) FILTER (WHERE layer = 'silver') = count(*) FILTER (WHERE layer = 'fact') AS matched
FROM (SELECT 'silver' AS layer, year, month, total_amount FROM silver
      UNION ALL SELECT 'fact', year, month, total_amount FROM fact)
GROUP BY year, month
"""

CHECK_UNIQUE_KEYS = LAYERS + """
SELECT 'fact_trips' AS model, trip_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM fact WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_location', CAST(location_id AS VARCHAR), CAST(count(*) AS BIGINT) FROM dim_location
WHERE location_id IS NOT NULL GROUP BY location_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_date', strftime(date_day, '%Y-%m-%d'), CAST(count(*) AS BIGINT) FROM dim_date
GROUP BY date_day HAVING count(*) > 1
"""

CHECK_RELATIONSHIPS = LAYERS + """
SELECT 'pickup_location_id' AS fk_column, CAST(pickup_location_id AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS rows
FROM fact WHERE pickup_location_id IS NOT NULL
  AND pickup_location_id NOT IN (SELECT location_id FROM dim_location WHERE location_id IS NOT NULL)
GROUP BY 1, 2
UNION ALL
SELECT 'dropoff_location_id', CAST(dropoff_location_id AS BIGINT), CAST(count(*) AS BIGINT)
FROM fact WHERE dropoff_location_id IS NOT NULL
  AND dropoff_location_id NOT IN (SELECT location_id FROM dim_location WHERE location_id IS NOT NULL)
GROUP BY 1, 2
UNION ALL
SELECT 'payment_type_id', CAST(payment_type_id AS BIGINT), CAST(count(*) AS BIGINT)
FROM fact WHERE payment_type_id IS NOT NULL
  AND payment_type_id NOT IN (SELECT payment_type_id FROM payment_types WHERE payment_type_id IS NOT NULL)
GROUP BY 1, 2
"""

CHECK_FARE_EXPRESSION = LAYERS + """
SELECT trip_id, year, month, fare_amount FROM fact WHERE NOT coalesce(fare_amount >= 0, true)
"""

TRIP_KEY_COLLISIONS = LAYERS + """
SELECT year, month, sha256(concat_ws('|', CAST(VendorID AS VARCHAR), {pu}, {do},
         CAST(PULocationID AS VARCHAR), CAST(DOLocationID AS VARCHAR), {fare}, CAST(passenger_count AS VARCHAR),
         {dist}, {total}, {tip})) AS trip_key,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT payment_type) AS BIGINT) AS payment_types
FROM silver GROUP BY 1, 2, 3 HAVING count(*) > 1
""".format(pu=_ts_text("tpep_pickup_datetime"), do=_ts_text("tpep_dropoff_datetime"),
           fare=_double_text("fare_amount"), dist=_double_text("trip_distance"),
           total=_double_text("total_amount"), tip=_double_text("tip_amount"))

DIM_DATE = LAYERS + "SELECT * FROM dim_date"

DIM_LOCATION = LAYERS + "SELECT * FROM dim_location"

DIM_PAYMENT_TYPE = "SELECT payment_type_id, payment_type_description FROM payment_types"

SAMPLE_TRIPS = LAYERS + """
SELECT trip_id, trip_distance, fare_amount, trip_duration_minutes FROM fact ORDER BY trip_id LIMIT 5000
"""

STAGING_TRIPS = LAYERS + "SELECT * FROM staging"

FACT_TRIPS = LAYERS + "SELECT * FROM fact"

FARE_DISTANCE_TREND = LAYERS + """
SELECT CAST(count(*) AS BIGINT) AS n, regr_slope(fare_amount, trip_distance) AS slope,
       regr_intercept(fare_amount, trip_distance) AS intercept,
       CASE WHEN var_pop(trip_distance) > 0 THEN power(corr(fare_amount, trip_distance), 2) END AS r2
FROM (SELECT trip_distance, fare_amount FROM fact ORDER BY trip_id LIMIT 5000)
WHERE trip_distance IS NOT NULL AND fare_amount IS NOT NULL
"""

FARE_DISTANCE_TREND_POINTS = LAYERS + """
SELECT CAST(count(*) AS BIGINT) AS n, regr_slope(fare_amount, trip_distance) AS slope,
       regr_intercept(fare_amount, trip_distance) AS intercept,
       CASE WHEN var_pop(trip_distance) > 0 THEN power(corr(fare_amount, trip_distance), 2) END AS r2
FROM (SELECT DISTINCT trip_distance, fare_amount
      FROM (SELECT trip_distance, fare_amount FROM fact ORDER BY trip_id LIMIT 5000)
      WHERE trip_distance IS NOT NULL AND fare_amount IS NOT NULL)
"""

RULE_FAILURE_COUNTS = LAYERS + """
SELECT reason, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 1 AS pos, 'trip_distance_not_positive' AS reason, count(*) FILTER (WHERE NOT r1) AS rows FROM verdicts
  UNION ALL SELECT 2, 'fare_amount_negative', count(*) FILTER (WHERE NOT r2) FROM verdicts
  UNION ALL SELECT 3, 'pickup_not_before_dropoff', count(*) FILTER (WHERE NOT r3) FROM verdicts
  UNION ALL SELECT 4, 'pickup_year_implausible', count(*) FILTER (WHERE NOT r4) FROM verdicts
  UNION ALL SELECT 5, 'invalid_pickup_location_id', count(*) FILTER (WHERE NOT r5) FROM verdicts
  UNION ALL SELECT 6, 'invalid_dropoff_location_id', count(*) FILTER (WHERE NOT r6) FROM verdicts
  UNION ALL SELECT 7, 'pickup_month_mismatch', count(*) FILTER (WHERE NOT r7) FROM verdicts
) ORDER BY pos
"""

CHECK_NOT_NULL_KEYS = LAYERS + """
SELECT model, null_rows FROM (
  SELECT 'dim_location' AS model, CAST(count(*) FILTER (WHERE location_id IS NULL) AS BIGINT) AS null_rows
  FROM dim_location
  UNION ALL SELECT 'dim_date', CAST(count(*) FILTER (WHERE date_day IS NULL) AS BIGINT) FROM dim_date
  UNION ALL SELECT 'fact_trips', CAST(count(*) FILTER (WHERE trip_id IS NULL) AS BIGINT) FROM fact
) WHERE null_rows > 0
"""

SPEED_BY_HOUR = LAYERS + """
SELECT pickup_hour, CAST(count(*) AS BIGINT) AS trips, sum(trip_distance) AS miles,
       sum(trip_duration_minutes) / 60.0 AS hours,
       sum(trip_distance) / nullif(sum(trip_duration_minutes) / 60.0, 0) AS avg_mph
FROM fact WHERE trip_duration_minutes > 0 GROUP BY pickup_hour ORDER BY pickup_hour
"""

TIP_SHARE_BY_PAYMENT_TYPE = LAYERS + """
SELECT f.year, f.month, f.payment_type_id, p.payment_type_description, CAST(count(*) AS BIGINT) AS trips,
       sum(f.tip_amount) AS total_tips, sum(f.fare_amount) AS total_fares,
       sum(f.tip_amount) / nullif(sum(f.fare_amount), 0) AS tip_share
FROM fact f LEFT JOIN payment_types p ON f.payment_type_id = p.payment_type_id
GROUP BY f.year, f.month, f.payment_type_id, p.payment_type_description
"""

QUARANTINE_REPEAT_SOURCES = LAYERS + """,
sets AS (SELECT * EXCLUDE (source_file), list(source_file) AS files FROM bronze GROUP BY ALL),
numbered AS (SELECT row_number() OVER () AS id, year, month, files FROM sets),
held AS (SELECT id, year, month, file, count(*) AS copies
         FROM (SELECT id, year, month, unnest(files) AS file FROM numbered) GROUP BY ALL),
sizes AS (SELECT year, month, file, count(*) AS file_rows FROM held GROUP BY ALL),
pairs AS (SELECT a.year, a.month, a.file AS first_file, b.file AS second_file, count(*) AS repeated_rows
          FROM held a JOIN held b ON a.id = b.id AND (a.file < b.file OR (a.file = b.file AND a.copies > 1)) GROUP BY ALL)
SELECT p.*, a.file_rows AS first_file_rows, b.file_rows AS second_file_rows
FROM pairs p JOIN sizes a ON (a.year, a.month, a.file) = (p.year, p.month, p.first_file)
JOIN sizes b ON (b.year, b.month, b.file) = (p.year, p.month, p.second_file)
"""

_PROFILED = [("VendorID", 1), ("tpep_pickup_datetime", 0), ("tpep_dropoff_datetime", 0), ("passenger_count", 1), ("trip_distance", 2),
             ("RatecodeID", 1), ("store_and_fwd_flag", 0), ("PULocationID", 1), ("DOLocationID", 1), ("payment_type", 1),
             *[(c, 2) for c in ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                                "total_amount", "congestion_surcharge", "Airport_fee", "cbd_congestion_fee")]]


def _profile(column: str, kind: int) -> str:
    """One column's profile; kind 0 is neither counted for NaN nor ranged, 1 is whole numbers, 2 doubles."""
    nan = f"CAST({column} AS VARCHAR) = 'nan'" if kind == 2 else "false"
    number = f"CASE WHEN NOT ({nan}) THEN {column} END" if kind else "NULL"
    return (f"SELECT year, month, '{column}' AS column_name, count(*) AS bronze_rows, count(*) - count({column}) AS null_rows, "
            f"count(*) FILTER ({nan}) AS nan_rows, CAST(min({number}) AS DOUBLE) AS min_value, "
            f"CAST(max({number}) AS DOUBLE) AS max_value FROM bronze GROUP BY year, month")


BRONZE_COLUMN_PROFILE = LAYERS + " UNION ALL ".join(_profile(*c) for c in _PROFILED)

ZONE_TRAVEL_TIMES = LAYERS + """
SELECT pickup_location_id, dropoff_location_id, pickup_hour, count(*) AS trips,
       quantile_cont(trip_duration_minutes, 0.5) AS median_minutes, quantile_cont(trip_duration_minutes, 0.9) AS p90_minutes
FROM fact GROUP BY ALL
"""

ZONE_HOUR_DEMAND = LAYERS + """,
hours AS (SELECT unnest(generate_series(date_trunc('hour', min(pickup_datetime)), date_trunc('hour', max(pickup_datetime)),
                                        INTERVAL 1 HOUR)) AS hour_start FROM fact),
picked AS (SELECT pickup_location_id AS location_id, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS n
           FROM fact GROUP BY ALL),
grid AS (SELECT z.location_id, h.hour_start, coalesce(p.n, 0) AS trips
         FROM (SELECT DISTINCT location_id FROM picked) z CROSS JOIN hours h LEFT JOIN picked p USING (location_id, hour_start))
SELECT location_id, hour_start, trips,
       (lag(trips, 168) OVER w + lag(trips, 336) OVER w + lag(trips, 504) OVER w + lag(trips, 672) OVER w) / 4 AS usual_trips
FROM grid WINDOW w AS (PARTITION BY location_id ORDER BY hour_start)
"""

CABS_IN_USE_BY_HOUR = LAYERS + """,
trips AS (SELECT DISTINCT trip_id, pickup_datetime AS a, dropoff_datetime AS b FROM fact),
hours AS (SELECT unnest(generate_series(date_trunc('hour', min(a)), date_trunc('hour', max(a)), INTERVAL 1 HOUR)) AS hour_start FROM trips),
moments AS (SELECT hour_start AS moment, hour_start FROM hours UNION SELECT a, date_trunc('hour', a) FROM trips),
counted AS (SELECT m.hour_start, m.moment, count(t.a) AS cabs FROM moments m LEFT JOIN trips t ON t.a <= m.moment AND t.b > m.moment GROUP BY ALL),
worked AS (SELECT h.hour_start, sum(epoch(least(t.b, h.hour_start + INTERVAL 1 HOUR)) - epoch(greatest(t.a, h.hour_start))) / 60 AS minutes
           FROM hours h JOIN trips t ON t.a < h.hour_start + INTERVAL 1 HOUR AND t.b > h.hour_start GROUP BY ALL)
SELECT hour_start, max(cabs) FILTER (moment = hour_start) AS cabs_at_start, max(cabs) AS peak_cabs,
       coalesce(max(minutes), 0.0) AS busy_minutes
FROM counted LEFT JOIN worked USING (hour_start) GROUP BY hour_start
"""

DASHBOARD_PAGE_REFRESH = LAYERS + """,
months AS (SELECT DISTINCT year_month, year_month_label AS label FROM dim_date WHERE year_month BETWEEN 202601 AND 202605),
choices AS (SELECT year_month, label FROM months UNION ALL SELECT NULL, NULL),
chosen AS (SELECT c.label, f.* FROM choices c LEFT JOIN fact f
           ON c.year_month IS NULL OR c.year_month = year(f.pickup_date) * 100 + month(f.pickup_date))
SELECT label AS year_month_label, 'total_revenue' AS visual, CAST(NULL AS VARCHAR) AS category, sum(total_amount) AS value
FROM chosen GROUP BY label
UNION ALL SELECT label, 'total_trips', NULL, count(DISTINCT trip_id) FROM chosen GROUP BY label
UNION ALL SELECT label, 'avg_fare', NULL, sum(fare_amount) / nullif(count(trip_id), 0) FROM chosen GROUP BY label
UNION ALL SELECT label, 'trips_by_borough', borough, count(trip_id)
          FROM chosen JOIN dim_location ON pickup_location_id = location_id GROUP BY label, borough
UNION ALL SELECT label, 'trips_by_hour', CAST(pickup_hour AS VARCHAR), count(trip_id)
          FROM chosen WHERE pickup_hour IS NOT NULL GROUP BY label, pickup_hour
UNION ALL SELECT c.label, 'revenue_by_month', m.label, coalesce(sum(total_amount), 0)
          FROM choices c JOIN months m ON c.label IS NULL OR c.label = m.label
          LEFT JOIN fact f ON m.year_month = year(f.pickup_date) * 100 + month(f.pickup_date) GROUP BY c.label, m.label
"""

_EXPORT_COLUMNS = """VendorID tpep_pickup_datetime tpep_dropoff_datetime passenger_count trip_distance RatecodeID
store_and_fwd_flag PULocationID DOLocationID payment_type fare_amount extra mta_tax tip_amount tolls_amount
improvement_surcharge total_amount congestion_surcharge Airport_fee cbd_congestion_fee""".split()

BOUNDARY_TRIPS_RECOVERED = LAYERS + f""",
strays AS (SELECT {", ".join(_EXPORT_COLUMNS)}, min(year * 100 + month) AS file_period
           FROM quarantine WHERE failure_reasons = ['pickup_month_mismatch'] GROUP BY ALL),
renamed AS (SELECT *, VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
                   PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id
            FROM strays q
            WHERE (year(tpep_pickup_datetime), month(tpep_pickup_datetime)) IN (SELECT (year, month) FROM bronze)
              AND NOT EXISTS (SELECT 1 FROM silver s WHERE {" AND ".join(f"s.{c} IS NOT DISTINCT FROM q.{c}" for c in _EXPORT_COLUMNS)}))
SELECT {_TRIP_ID} AS trip_id, CAST(file_period // 100 AS INTEGER) AS file_year, CAST(file_period % 100 AS INTEGER) AS file_month,
       CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
       CAST(pickup_datetime AS DATE) AS pickup_date, total_amount
FROM renamed
"""

PUBLISH_TESTED_FACT = LAYERS + """
SELECT trip_id, year, month, payment_type_id, fare_amount, total_amount, list_filter([
         CASE WHEN count(*) OVER (PARTITION BY trip_id) > 1 THEN 'unique_fact_trips_trip_id' END,
         CASE WHEN pickup_location_id NOT IN (SELECT location_id FROM dim_location)
              THEN 'relationships_fact_trips_pickup_location_id' END,
         CASE WHEN dropoff_location_id NOT IN (SELECT location_id FROM dim_location)
              THEN 'relationships_fact_trips_dropoff_location_id' END,
         CASE WHEN payment_type_id NOT IN (SELECT payment_type_id FROM payment_types)
              THEN 'relationships_fact_trips_payment_type_id' END], lambda x: x IS NOT NULL) AS failed_tests
FROM fact
"""

# Query name -> reference statement.
BY_QUERY = {
    "kpi_total_revenue": KPI_TOTAL_REVENUE,
    "kpi_total_trips": KPI_TOTAL_TRIPS,
    "kpi_avg_fare": KPI_AVG_FARE,
    "trips_by_borough": TRIPS_BY_BOROUGH,
    "trips_by_hour": TRIPS_BY_HOUR,
    "revenue_by_month": REVENUE_BY_MONTH,
    "month_slicer_options": MONTH_SLICER_OPTIONS,
    "kpis_by_selected_month": KPIS_BY_SELECTED_MONTH,
    "revenue_by_payment_type": REVENUE_BY_PAYMENT_TYPE,
    "weekend_holiday_metrics": WEEKEND_HOLIDAY_METRICS,
    "duration_histogram": DURATION_HISTOGRAM,
    "borough_flow_matrix": BOROUGH_FLOW_MATRIX,
    "hourly_weekday_heatmap": HOURLY_WEEKDAY_HEATMAP,
    "zone_pickup_ranking": ZONE_PICKUP_RANKING,
    "airport_trip_summary": AIRPORT_TRIP_SUMMARY,
    "daily_metrics_by_borough": DAILY_METRICS_BY_BOROUGH,
    "daily_trip_metrics_build": DAILY_TRIP_METRICS,
    "daily_metrics_from_silver": DAILY_METRICS_FROM_SILVER,
    "raw_file_inventory": RAW_FILE_INVENTORY,
    "duplicate_rows_by_period": DUPLICATE_ROWS_BY_PERIOD,
    "failure_reason_counts": FAILURE_REASON_COUNTS,
    "failure_reason_combinations": FAILURE_REASON_COMBINATIONS,
    "late_rows_by_day": LATE_ROWS_BY_DAY,
    "vendor_quarantine_rates": VENDOR_QUARANTINE_RATES,
    "reconcile_period_gate": RECONCILE_PERIOD_GATE,
    "layer_counts_by_period": LAYER_COUNTS_BY_PERIOD,
    "fact_silver_reconciliation": FACT_SILVER_RECONCILIATION,
    "check_unique_keys": CHECK_UNIQUE_KEYS,
    "check_relationships": CHECK_RELATIONSHIPS,
    "check_fare_expression": CHECK_FARE_EXPRESSION,
    "check_not_null_keys": CHECK_NOT_NULL_KEYS,
    "rule_failure_counts": RULE_FAILURE_COUNTS,
    "speed_by_hour": SPEED_BY_HOUR,
    "tip_share_by_payment_type": TIP_SHARE_BY_PAYMENT_TYPE,
    "trip_key_collisions": TRIP_KEY_COLLISIONS,
    "dim_date_build": DIM_DATE,
    "dim_location_build": DIM_LOCATION,
    "dim_payment_type_build": DIM_PAYMENT_TYPE,
    "sample_trips_hash": SAMPLE_TRIPS,
    "staging_trips": STAGING_TRIPS,
    "fact_trips_full_build": FACT_TRIPS,
    "fare_distance_trend": FARE_DISTANCE_TREND,
    "fare_distance_trend_points": FARE_DISTANCE_TREND_POINTS,
    "quarantine_repeat_sources": QUARANTINE_REPEAT_SOURCES,
    "bronze_column_profile": BRONZE_COLUMN_PROFILE,
    "zone_travel_times": ZONE_TRAVEL_TIMES,
    "zone_hour_demand": ZONE_HOUR_DEMAND,
    "publish_tested_fact": PUBLISH_TESTED_FACT,
    "dashboard_page_refresh": DASHBOARD_PAGE_REFRESH,
    "cabs_in_use_by_hour": CABS_IN_USE_BY_HOUR,
    "boundary_trips_recovered": BOUNDARY_TRIPS_RECOVERED,
}
