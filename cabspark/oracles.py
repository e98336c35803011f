"""Reference SQL, in DuckDB's dialect, stating what the jobs return.

Each statement runs over a data folder's tables registered as views under
their own names (``yellow_trips_a`` ... ``zone_file``, ``query_history``,
``bucket_objects``, ``fleet_ranges``). They are written independently of the
Spark code, layout by layout, so the tests can compare each job with its
statement. Parameters are the jobs' defaults: year 2019, cell 0.01, project
``trip-compare-v2`` (``trip-load-v2`` for ``tagged_statements``), prefix
``trip-data/yellow/``, k = 10.
"""

from __future__ import annotations

import re

_FILE_MONTH = "TRY_CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2})', 1) || '-01' AS DATE)"

# The canonical trips relation, one SELECT per layout.
TRIPS_CTE = f"""
trips AS (
  SELECT {_FILE_MONTH} AS start_date,
         CAST(CAST(trip_pickup_datetime AS TIMESTAMP) AS DATE) AS pickup_datetime,
         CAST(CAST(trip_dropoff_datetime AS TIMESTAMP) AS DATE) AS dropoff_datetime,
         CAST(passenger_count AS BIGINT) AS passenger_count, CAST(trip_distance AS DOUBLE) AS trip_distance,
         start_lon AS start_lon, start_lat AS start_lat, end_lon AS end_lon, end_lat AS end_lat,
         CAST(NULL AS BIGINT) AS pulocationid, CAST(NULL AS BIGINT) AS dolocationid,
         file_name, CAST(trip_pickup_datetime AS TIMESTAMP) AS pickup_ts, 'a' AS layout
  FROM yellow_trips_a
  UNION ALL
  SELECT {_FILE_MONTH}, CAST(CAST(pickup_datetime AS TIMESTAMP) AS DATE), CAST(CAST(dropoff_datetime AS TIMESTAMP) AS DATE),
         CAST(passenger_count AS BIGINT), trip_distance,
         pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
         NULL, NULL, file_name, CAST(pickup_datetime AS TIMESTAMP), 'b'
  FROM yellow_trips_b
  UNION ALL
  SELECT {_FILE_MONTH}, CAST(tpep_pickup_datetime AS DATE), CAST(tpep_dropoff_datetime AS DATE),
         CAST(passenger_count AS BIGINT), trip_distance, NULL, NULL, NULL, NULL,
         CAST(pulocationid AS BIGINT), CAST(dolocationid AS BIGINT), file_name, CAST(tpep_pickup_datetime AS TIMESTAMP), 'c'
  FROM yellow_trips_c
  UNION ALL
  SELECT {_FILE_MONTH}, CAST(tpep_pickup_datetime AS DATE), CAST(tpep_dropoff_datetime AS DATE),
         CAST(round(passenger_count) AS BIGINT), trip_distance, NULL, NULL, NULL, NULL,
         CAST(pulocationid AS BIGINT), CAST(dolocationid AS BIGINT), file_name, CAST(tpep_pickup_datetime AS TIMESTAMP), 'd'
  FROM yellow_trips_d
)"""


def _unquote(field: str) -> str:
    return (
        f"CASE WHEN {field} = '' THEN NULL "
        f"WHEN length({field}) >= 2 AND starts_with({field}, '\"') AND ends_with({field}, '\"') "
        f"THEN replace(substr({field}, 2, length({field}) - 2), '\"\"', '\"') ELSE {field} END"
    )


ZONES_CTE = f"""
zone_fields AS (
  SELECT line_no, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS f
  FROM zone_file WHERE line_no > 1
),
zone_rows AS (
  SELECT line_no,
         CAST({_unquote('f[1]')} AS DOUBLE) AS x,
         CAST({_unquote('f[2]')} AS DOUBLE) AS y,
         {_unquote('f[3]')} AS zone,
         CAST({_unquote('f[4]')} AS BIGINT) AS locationid,
         {_unquote('f[5]')} AS borough
  FROM zone_fields
),
zones AS (SELECT x, y, zone, locationid, borough FROM zone_rows)"""

ENRICHED_CTE = """
enriched AS (
  SELECT t.pickup_datetime, t.dropoff_datetime, t.passenger_count, t.trip_distance,
         coalesce(t.start_lon, pz.x) AS start_lon, coalesce(t.start_lat, pz.y) AS start_lat,
         coalesce(t.end_lon, dz.x) AS end_lon, coalesce(t.end_lat, dz.y) AS end_lat,
         t.start_date, t.pickup_ts
  FROM trips t
  LEFT JOIN zones pz ON t.pulocationid = pz.locationid
  LEFT JOIN zones dz ON t.dolocationid = dz.locationid
)"""

_WITH_TRIPS = f"WITH {TRIPS_CTE}\n"
_WITH_ENRICHED = f"WITH {TRIPS_CTE},{ZONES_CTE},{ENRICHED_CTE}\n"
_WITH_ZONES = f"WITH {TRIPS_CTE},{ZONES_CTE}\n"

_ZONE_TRIPS = "(SELECT * FROM trips WHERE layout IN ('c', 'd'))"
_ZONE_TRIPS_CTE = "zt AS (SELECT * FROM trips WHERE layout IN ('c', 'd'))"

# A parsed tag: object check, string members, exact decimal epoch.
LOG_CTE = """
log AS (
  SELECT DISTINCT ON (query_id) *,
         CASE WHEN json_valid(query_tag) AND json_type(query_tag) = 'OBJECT' THEN query_tag END AS obj
  FROM query_history
),
parsed AS (
  SELECT query_id, query_text, query_tag, execution_status, start_time, end_time, total_elapsed_time,
         warehouse_name, query_load_percent,
         CASE WHEN json_type(obj, '$.project') = 'VARCHAR' THEN json_extract_string(obj, '$.project') END AS project,
         CASE WHEN json_type(obj, '$.type') = 'VARCHAR' THEN json_extract_string(obj, '$.type') END AS type,
         CASE WHEN json_type(obj, '$.dag_timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(json_extract_string(obj, '$.dag_timestamp') AS DECIMAL(16,6)) END AS dag_epoch
  FROM log
),
runs AS (
  SELECT *, make_timestamp(CAST(CAST(dag_epoch AS DECIMAL(24,6)) * 1000000 AS BIGINT)) AS dag_timestamp FROM parsed
)"""

_WITH_LOG = f"WITH {LOG_CTE}\n"


def _durations(project: str) -> str:
    return f"""
  SELECT count(*) AS n_queries, type AS query_type,
         epoch_us(max(end_time)) // 1000000 - epoch_us(min(start_time)) // 1000000 AS real_duration_sec,
         dag_timestamp, min(start_time) AS first_start, max(end_time) AS last_end
  FROM runs WHERE project = '{project}' AND execution_status = 'SUCCESS'
  GROUP BY dag_timestamp, type"""


MANIFEST_CTE = """
manifest AS (
  SELECT fleet, CAST(m AS DATE) AS month,
         base_url || fleet || '_tripdata_' || strftime(m, '%Y-%m') || '.parquet' AS url,
         key_prefix || fleet || '_tripdata_' || strftime(m, '%Y-%m') || '.parquet' AS key
  FROM fleet_ranges, LATERAL unnest(generate_series(CAST(first_month AS TIMESTAMP), CAST(last_month AS TIMESTAMP), INTERVAL 1 MONTH)) AS g(m)
)"""
_WITH_MANIFEST = f"WITH {MANIFEST_CTE}\n"

_TRIP_COLS = (
    "start_date, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, "
    "start_lon, start_lat, end_lon, end_lat, pulocationid, dolocationid"
)
_ENRICHED_COLS = (
    "pickup_datetime, dropoff_datetime, passenger_count, trip_distance, start_lon, start_lat, end_lon, end_lat"
)
_YEAR_2019 = "pickup_datetime >= DATE '2019-01-01' AND pickup_datetime < DATE '2020-01-01'"


def _number_text(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} = floor({c}) AND abs({c}) < 1e15 "
        f"THEN CAST(CAST({c} AS BIGINT) AS VARCHAR) ELSE CAST({c} AS VARCHAR) END"
    )


def _json(c: str) -> str:
    return f"CAST(to_json({c}) AS VARCHAR)"


_TS_TEXT = "strftime({}, '%Y-%m-%d %H:%M:%S')"

# The 27-column wide view, one SELECT per layout.
WIDE_CTE = f"""
wide AS (
  SELECT {_FILE_MONTH} AS start_date, '' AS vendor_id, vendor_name AS vendor_name,
         coalesce(trip_pickup_datetime, '') AS tpep_pickup_datetime, coalesce(trip_dropoff_datetime, '') AS tpep_dropoff_datetime,
         CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance AS trip_distance,
         coalesce({_number_text('store_and_forward')}, '') AS store_and_fwd_flag,
         coalesce(start_lon, 0) AS start_lon, coalesce(start_lat, 0) AS start_lat,
         coalesce(end_lon, 0) AS end_lon, coalesce(end_lat, 0) AS end_lat,
         CAST(NULL AS BIGINT) AS pulocationid, CAST(NULL AS BIGINT) AS dolocationid,
         coalesce(fare_amt, 0) AS fare_amount, CAST(NULL AS DOUBLE) AS extra, mta_tax AS mta_tax,
         coalesce(tip_amt, 0) AS tip_amount, coalesce(tolls_amt, 0) AS tolls_amount,
         CAST(NULL AS DOUBLE) AS improvement_surcharge, coalesce(total_amt, 0) AS total_amount,
         CAST(NULL AS DOUBLE) AS congestion_surcharge, CAST(NULL AS VARCHAR) AS airport_fee,
         {_json('payment_type')} AS payment_type, surcharge AS surcharge, {_json('rate_code')} AS rate_code,
         CAST(NULL AS VARCHAR) AS ratecodeid, file_name
  FROM yellow_trips_a
  UNION ALL
  SELECT {_FILE_MONTH}, coalesce(vendor_id, ''), NULL, coalesce(pickup_datetime, ''), coalesce(dropoff_datetime, ''),
         CAST(passenger_count AS BIGINT), trip_distance, coalesce(store_and_fwd_flag, ''),
         coalesce(pickup_longitude, 0), coalesce(pickup_latitude, 0), coalesce(dropoff_longitude, 0), coalesce(dropoff_latitude, 0),
         NULL, NULL, coalesce(fare_amount, 0), NULL, mta_tax, coalesce(tip_amount, 0), coalesce(tolls_amount, 0),
         NULL, coalesce(total_amount, 0), NULL, NULL, {_json('payment_type')}, surcharge, {_json('rate_code')}, NULL, file_name
  FROM yellow_trips_b
  UNION ALL
  SELECT {_FILE_MONTH}, coalesce(CAST(vendorid AS VARCHAR), ''), NULL,
         coalesce({_TS_TEXT.format('tpep_pickup_datetime')}, ''), coalesce({_TS_TEXT.format('tpep_dropoff_datetime')}, ''),
         CAST(passenger_count AS BIGINT), trip_distance, coalesce(store_and_fwd_flag, ''), 0, 0, 0, 0,
         CAST(pulocationid AS BIGINT), CAST(dolocationid AS BIGINT), coalesce(fare_amount, 0), extra, mta_tax,
         coalesce(tip_amount, 0), coalesce(tolls_amount, 0), improvement_surcharge, coalesce(total_amount, 0),
         congestion_surcharge, {_json('airport_fee')}, {_json('payment_type')}, NULL, NULL, {_json('ratecodeid')}, file_name
  FROM yellow_trips_c
  UNION ALL
  SELECT {_FILE_MONTH}, coalesce(CAST(vendorid AS VARCHAR), ''), NULL,
         coalesce({_TS_TEXT.format('tpep_pickup_datetime')}, ''), coalesce({_TS_TEXT.format('tpep_dropoff_datetime')}, ''),
         CAST(round(passenger_count) AS BIGINT), trip_distance, coalesce(store_and_fwd_flag, ''), 0, 0, 0, 0,
         CAST(pulocationid AS BIGINT), CAST(dolocationid AS BIGINT), coalesce(fare_amount, 0), extra, mta_tax,
         coalesce(tip_amount, 0), coalesce(tolls_amount, 0), improvement_surcharge, coalesce(total_amount, 0),
         congestion_surcharge, {_json('airport_fee')}, {_json('payment_type')}, NULL, NULL, {_json('ratecodeid')}, file_name
  FROM yellow_trips_d
)"""
_WIDE_COLS = (
    "start_date, vendor_id, vendor_name, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, "
    "trip_distance, store_and_fwd_flag, start_lon, start_lat, end_lon, end_lat, pulocationid, dolocationid, "
    "fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, "
    "congestion_surcharge, airport_fee, payment_type, surcharge, rate_code, ratecodeid"
)
_WITH_WIDE = f"WITH {WIDE_CTE}\n"

_ALL_FILES = (
    "(SELECT file_name FROM yellow_trips_a UNION ALL SELECT file_name FROM yellow_trips_b "
    "UNION ALL SELECT file_name FROM yellow_trips_c UNION ALL SELECT file_name FROM yellow_trips_d)"
)


def _row_copies(table: str) -> str:
    return (
        f"SELECT file_name, count(*) AS n, 0 AS d FROM {table} GROUP BY file_name UNION ALL "
        f"SELECT file_name, 0, count(*) FROM (SELECT DISTINCT * FROM {table}) GROUP BY file_name"
    )


ORACLES: dict[str, str] = {
    "load_trips_direct": _WITH_TRIPS + f"SELECT {_TRIP_COLS} FROM trips",
    "load_trips_staged": _WITH_TRIPS + f"SELECT {_TRIP_COLS} FROM trips",
    "reload_trip_months": _WITH_TRIPS + f"SELECT {_TRIP_COLS} FROM trips",
    "passengers_by_month": _WITH_TRIPS
    + "SELECT start_date, CAST(sum(passenger_count) AS BIGINT) AS passengers FROM trips GROUP BY start_date ORDER BY start_date",
    "passengers_by_year": _WITH_TRIPS
    + "SELECT CAST(year(start_date) AS BIGINT) AS year, CAST(sum(passenger_count) AS BIGINT) AS passengers "
    "FROM trips GROUP BY 1 ORDER BY 1",
    "passengers_by_pickup_month": _WITH_TRIPS
    + "SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(*) AS trips, "
    "CAST(sum(passenger_count) AS BIGINT) AS passengers FROM trips GROUP BY 1",
    "misfiled_trips": _WITH_TRIPS
    + "SELECT start_date, count(*) AS trips, count_if(pickup_datetime < start_date) AS before_month, "
    "count_if(pickup_datetime >= start_date + INTERVAL 1 MONTH) AS after_month, "
    "count_if(pickup_datetime IS NULL) AS no_pickup FROM trips GROUP BY start_date",
    "zone_pair_counts": _WITH_TRIPS
    + f"SELECT pulocationid, dolocationid, count(*) AS trips, CAST(sum(passenger_count) AS BIGINT) AS passengers "
    f"FROM {_ZONE_TRIPS} WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY 1, 2",
    "pickups_by_zone_month": _WITH_TRIPS
    + f"SELECT start_date, pulocationid, count(*) AS trips, CAST(sum(passenger_count) AS BIGINT) AS passengers "
    f"FROM {_ZONE_TRIPS} GROUP BY 1, 2",
    "load_zones": f"WITH {ZONES_CTE.strip()}\nSELECT x, y, zone, locationid, borough FROM zones",
    "duplicate_zone_ids": f"WITH {ZONES_CTE.strip()}\n"
    "SELECT locationid, count(*) AS n_rows, count(DISTINCT (x, y)) AS n_points FROM zones "
    "WHERE locationid IS NOT NULL GROUP BY locationid HAVING count(*) >= 2",
    "load_and_enrich": _WITH_ENRICHED + f"SELECT {_ENRICHED_COLS} FROM enriched",
    "enrich_trips_matched": _WITH_ZONES
    + "SELECT t.pickup_datetime, t.dropoff_datetime, t.passenger_count, t.trip_distance, "
    "coalesce(t.start_lat, pz.y) AS start_lat, coalesce(t.start_lon, pz.x) AS start_lon, "
    "coalesce(t.end_lat, dz.y) AS end_lat, coalesce(t.end_lon, dz.x) AS end_lon "
    "FROM trips t JOIN zones pz ON t.pulocationid = pz.locationid JOIN zones dz ON t.dolocationid = dz.locationid",
    "enrichment_coverage": _WITH_ENRICHED
    + "SELECT start_date, count(*) AS enriched_rows, "
    "count_if(start_lon IS NOT NULL AND start_lat IS NOT NULL) AS with_pickup_point, "
    "count_if(start_lon IS NOT NULL AND start_lat IS NOT NULL AND end_lon IS NOT NULL AND end_lat IS NOT NULL) AS with_both_points "
    "FROM enriched GROUP BY start_date",
    "year_trip_points": _WITH_ENRICHED + f"SELECT start_lon AS longitude, start_lat AS latitude FROM enriched WHERE {_YEAR_2019}",
    "point_centroid": _WITH_ENRICHED
    + f"SELECT avg(start_lat) AS latitude, avg(start_lon) AS longitude FROM enriched WHERE {_YEAR_2019}",
    "heatmap_grid": _WITH_ENRICHED
    + "SELECT CAST(floor(start_lon / 0.01) AS BIGINT) AS cell_x, CAST(floor(start_lat / 0.01) AS BIGINT) AS cell_y, "
    f"count(*) AS intensity FROM enriched WHERE {_YEAR_2019} AND start_lon IS NOT NULL AND start_lat IS NOT NULL GROUP BY 1, 2",
    "heatmap_by_year": _WITH_ENRICHED
    + "SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(floor(start_lon / 0.01) AS BIGINT) AS cell_x, "
    "CAST(floor(start_lat / 0.01) AS BIGINT) AS cell_y, count(*) AS intensity FROM enriched "
    "WHERE pickup_datetime IS NOT NULL AND start_lon IS NOT NULL AND start_lat IS NOT NULL GROUP BY 1, 2, 3",
    "heatmap_by_hour": _WITH_ENRICHED
    + "SELECT CAST(hour(pickup_ts) AS INTEGER) AS hour, CAST(floor(start_lon / 0.01) AS BIGINT) AS cell_x, "
    "CAST(floor(start_lat / 0.01) AS BIGINT) AS cell_y, count(*) AS intensity FROM enriched "
    "WHERE year(pickup_ts) = 2019 AND start_lon IS NOT NULL AND start_lat IS NOT NULL GROUP BY 1, 2, 3",
    "heatmap_by_weekday": _WITH_ENRICHED
    + "SELECT CAST(isodow(pickup_ts) AS INTEGER) AS weekday, CAST(floor(start_lon / 0.01) AS BIGINT) AS cell_x, "
    "CAST(floor(start_lat / 0.01) AS BIGINT) AS cell_y, count(*) AS intensity FROM enriched "
    "WHERE year(pickup_ts) = 2019 AND start_lon IS NOT NULL AND start_lat IS NOT NULL GROUP BY 1, 2, 3",
    "borough_flows": f"WITH {TRIPS_CTE},{ZONES_CTE},{_ZONE_TRIPS_CTE}\n"
    "SELECT pz.borough AS pickup_borough, dz.borough AS dropoff_borough, count(*) AS trips "
    "FROM zt t JOIN zones pz ON t.pulocationid = pz.locationid JOIN zones dz ON t.dolocationid = dz.locationid GROUP BY 1, 2",
    "top_pickup_zones": f"WITH {TRIPS_CTE},{ZONES_CTE},{_ZONE_TRIPS_CTE},\n"
    "counts AS (SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, pulocationid, count(*) AS trips FROM zt "
    "WHERE pulocationid IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY 1, 2),\n"
    "ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY trips DESC, pulocationid) AS INTEGER) AS zone_rank FROM counts),\n"
    "names AS (SELECT locationid, arg_min(zone, line_no) AS zone FROM zone_rows WHERE locationid IS NOT NULL GROUP BY 1)\n"
    "SELECT year, zone_rank, pulocationid, zone, trips FROM ranked LEFT JOIN names ON pulocationid = locationid WHERE zone_rank <= 10",
    "unmatched_zone_ids": f"WITH {TRIPS_CTE},{ZONES_CTE},{_ZONE_TRIPS_CTE}\n"
    "SELECT side, locationid, count(*) AS trips FROM ("
    "SELECT 'pickup' AS side, pulocationid AS locationid FROM zt UNION ALL SELECT 'dropoff', dolocationid FROM zt) s "
    "WHERE locationid IS NULL OR locationid NOT IN (SELECT locationid FROM zones WHERE locationid IS NOT NULL) GROUP BY 1, 2",
    "parse_query_log": _WITH_LOG
    + "SELECT query_id, query_text, query_tag, execution_status, start_time, end_time, total_elapsed_time, "
    "warehouse_name, query_load_percent, project, type, dag_timestamp FROM runs",
    "tagged_statements": _WITH_LOG
    + "SELECT query_id, query_text, type, dag_timestamp FROM runs WHERE project = 'trip-load-v2' "
    "ORDER BY dag_timestamp DESC NULLS FIRST",
    "tagged_statement_epochs": _WITH_LOG
    + "SELECT query_id, query_text, dag_epoch, type, dag_timestamp FROM runs WHERE project = 'trip-compare-v2' "
    "ORDER BY dag_timestamp DESC NULLS FIRST",
    "compute_usage": _WITH_LOG
    + "SELECT query_id, query_text, warehouse_name, query_load_percent FROM runs WHERE project = 'trip-compare-v2' "
    "ORDER BY dag_timestamp DESC NULLS FIRST",
    "run_durations": _WITH_LOG + _durations("trip-compare-v2") + " ORDER BY dag_timestamp DESC NULLS FIRST",
    "run_profile": _WITH_LOG
    + "SELECT count(*) AS n_queries, coalesce(string_agg(query_text, ';' ORDER BY start_time, query_id), '') AS statements, "
    "CAST(sum(total_elapsed_time) AS BIGINT) AS sum_time, "
    "epoch_us(max(end_time)) // 1000000 - epoch_us(min(start_time)) // 1000000 AS real_duration, "
    "min(start_time) AS first_start, max(end_time) AS last_end, dag_timestamp FROM runs "
    "WHERE project = 'trip-compare-v2' AND type = 'external_stage' AND execution_status = 'SUCCESS' "
    "GROUP BY dag_timestamp ORDER BY real_duration DESC NULLS FIRST",
    "duration_pivot": _WITH_LOG
    + f", d AS ({_durations('trip-compare-v2')})\n"
    "SELECT dag_timestamp, max(real_duration_sec) FILTER (WHERE query_type = 'external_stage') AS external_stage, "
    "max(real_duration_sec) FILTER (WHERE query_type = 'internal_stage') AS internal_stage "
    "FROM d WHERE query_type IS DISTINCT FROM 'other' GROUP BY dag_timestamp",
    "failed_statements": _WITH_LOG
    + "SELECT query_id, query_text, type, dag_timestamp, execution_status, start_time FROM runs "
    "WHERE project = 'trip-compare-v2' AND execution_status <> 'SUCCESS'",
    "warehouse_load_by_run": _WITH_LOG
    + "SELECT dag_timestamp, warehouse_name, count(*) AS n_queries, avg(query_load_percent) AS avg_load_percent, "
    "max(query_load_percent) AS max_load_percent FROM runs "
    "WHERE project = 'trip-compare-v2' AND query_load_percent IS NOT NULL GROUP BY 1, 2",
    "file_manifest": _WITH_MANIFEST + "SELECT fleet, month, url, key FROM manifest",
    "missing_files": _WITH_MANIFEST
    + "SELECT fleet, month, url, key FROM manifest WHERE key NOT IN (SELECT key FROM bucket_objects)",
    "orphan_objects": _WITH_MANIFEST
    + "SELECT key, size_bytes FROM bucket_objects WHERE starts_with(key, 'trip-data/') "
    "AND key NOT IN (SELECT key FROM manifest)",
    "transfer_plan": _WITH_MANIFEST
    + "SELECT fleet, month, url, key, CASE WHEN key IN (SELECT key FROM bucket_objects) THEN 'skip' ELSE 'fetch' END AS action "
    "FROM manifest",
    "storage_coverage": _WITH_MANIFEST
    + "SELECT fleet, count(*) AS expected, count_if(b.size_bytes > 0) AS stored, count_if(b.size_bytes = 0) AS empty, "
    "count_if(b.key IS NULL) AS missing FROM manifest m LEFT JOIN bucket_objects b USING (key) GROUP BY fleet",
    "list_stored_objects": "SELECT key, size_bytes, last_modified FROM bucket_objects "
    "WHERE starts_with(key, 'trip-data/yellow/') AND NOT ends_with(key, '/')",
    "duplicate_trip_rows": "SELECT file_name, sum(n) AS row_count, sum(d) AS distinct_rows, sum(n) - sum(d) AS repeated_rows "
    "FROM (" + " UNION ALL ".join(_row_copies(t) for t in ("yellow_trips_a", "yellow_trips_b", "yellow_trips_c", "yellow_trips_d"))
    + ") GROUP BY file_name",
    "load_audit": f"SELECT file_name, {_FILE_MONTH} AS start_date, count(*) AS source_rows, count(*) AS loaded_rows, "
    f"true AS complete FROM {_ALL_FILES} GROUP BY file_name",
    "stage_files": f"SELECT file_name, count(*) AS row_count FROM {_ALL_FILES} GROUP BY file_name",
    "validate_trips": _WITH_TRIPS
    + f"SELECT * FROM (SELECT {_TRIP_COLS}, CASE WHEN start_date IS NULL THEN 'no_file_month' "
    "WHEN pickup_datetime IS NULL THEN 'no_pickup' WHEN dropoff_datetime < pickup_datetime THEN 'dropoff_before_pickup' "
    "WHEN start_lon IS NULL AND start_lat IS NULL AND end_lon IS NULL AND end_lat IS NULL AND pulocationid IS NULL "
    "AND dolocationid IS NULL THEN 'no_location' END AS reason FROM trips) WHERE reason IS NOT NULL",
    "wide_trip_view": _WITH_WIDE + f"SELECT {_WIDE_COLS} FROM wide",
    "trip_extract": _WITH_WIDE
    + "SELECT start_date, vendor_id, vendor_name, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, "
    "trip_distance, start_lon, start_lat, end_lon, end_lat, pulocationid, dolocationid, extra, tip_amount, airport_fee FROM wide",
    "fare_totals_by_month": _WITH_WIDE
    + "SELECT start_date, count(*) AS trips, sum(fare_amount) AS fare, sum(tip_amount) AS tip, "
    "sum(tolls_amount) AS tolls, sum(total_amount) AS total FROM wide GROUP BY start_date",
    "payment_type_mix": _WITH_WIDE
    + "SELECT CAST(year(start_date) AS BIGINT) AS year, payment_type, count(*) AS trips FROM wide GROUP BY 1, 2",
}

# The file columns of each trip table, as stored (name, type), for the widened scan.
_TABLE_COLUMNS = {
    "yellow_trips_a": [
        ("vendor_name", "string"), ("Trip_Pickup_DateTime", "string"), ("Trip_Dropoff_DateTime", "string"),
        ("Passenger_Count", "bigint"), ("Trip_Distance", "double"), ("Start_Lon", "double"), ("Start_Lat", "double"),
        ("Rate_Code", "double"), ("store_and_forward", "double"), ("End_Lon", "double"), ("End_Lat", "double"),
        ("Payment_Type", "string"), ("Fare_Amt", "double"), ("surcharge", "double"), ("mta_tax", "double"),
        ("Tip_Amt", "double"), ("Tolls_Amt", "double"), ("Total_Amt", "double"),
    ],
    "yellow_trips_b": [
        ("vendor_id", "string"), ("pickup_datetime", "string"), ("dropoff_datetime", "string"),
        ("passenger_count", "bigint"), ("trip_distance", "double"), ("pickup_longitude", "double"),
        ("pickup_latitude", "double"), ("rate_code", "string"), ("store_and_fwd_flag", "string"),
        ("dropoff_longitude", "double"), ("dropoff_latitude", "double"), ("payment_type", "string"),
        ("fare_amount", "double"), ("surcharge", "double"), ("mta_tax", "double"), ("tip_amount", "double"),
        ("tolls_amount", "double"), ("total_amount", "double"),
    ],
    "yellow_trips_c": [
        ("VendorID", "bigint"), ("tpep_pickup_datetime", "timestamp_ntz"), ("tpep_dropoff_datetime", "timestamp_ntz"),
        ("passenger_count", "bigint"), ("trip_distance", "double"), ("RatecodeID", "bigint"),
        ("store_and_fwd_flag", "string"), ("PULocationID", "bigint"), ("DOLocationID", "bigint"),
        ("payment_type", "bigint"), ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"),
        ("tip_amount", "double"), ("tolls_amount", "double"), ("improvement_surcharge", "double"),
        ("total_amount", "double"), ("congestion_surcharge", "double"), ("airport_fee", "double"),
    ],
    "yellow_trips_d": [
        ("VendorID", "int"), ("tpep_pickup_datetime", "timestamp_ntz"), ("tpep_dropoff_datetime", "timestamp_ntz"),
        ("passenger_count", "double"), ("trip_distance", "double"), ("RatecodeID", "double"),
        ("store_and_fwd_flag", "string"), ("PULocationID", "int"), ("DOLocationID", "int"),
        ("payment_type", "bigint"), ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"),
        ("tip_amount", "double"), ("tolls_amount", "double"), ("improvement_surcharge", "double"),
        ("total_amount", "double"), ("congestion_surcharge", "double"), ("Airport_fee", "double"),
    ],
}

# Widened type of every lower-cased column across the four tables, in order of first appearance.
WIDENED_TYPES = {
    "vendor_name": "string", "trip_pickup_datetime": "string", "trip_dropoff_datetime": "string",
    "passenger_count": "double", "trip_distance": "double", "start_lon": "double", "start_lat": "double",
    "rate_code": "string", "store_and_forward": "double", "end_lon": "double", "end_lat": "double",
    "payment_type": "string", "fare_amt": "double", "surcharge": "double", "mta_tax": "double",
    "tip_amt": "double", "tolls_amt": "double", "total_amt": "double", "vendor_id": "string",
    "pickup_datetime": "string", "dropoff_datetime": "string", "pickup_longitude": "double",
    "pickup_latitude": "double", "store_and_fwd_flag": "string", "dropoff_longitude": "double",
    "dropoff_latitude": "double", "fare_amount": "double", "tip_amount": "double", "tolls_amount": "double",
    "total_amount": "double", "vendorid": "bigint", "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz", "ratecodeid": "double", "pulocationid": "bigint",
    "dolocationid": "bigint", "extra": "double", "improvement_surcharge": "double",
    "congestion_surcharge": "double", "airport_fee": "double",
}
_DUCK_TYPES = {"double": "DOUBLE", "bigint": "BIGINT", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}


def _widened(name: str, stored: str) -> str:
    target = WIDENED_TYPES[name.lower()]
    if target == stored:
        return f"{name} AS {name.lower()}"
    if target == "string":
        text = _number_text(name) if stored == "double" else f"CAST({name} AS VARCHAR)"
        return f"{text} AS {name.lower()}"
    return f"CAST({name} AS {_DUCK_TYPES[target]}) AS {name.lower()}"


def _scan_sql() -> str:
    parts = [
        "SELECT file_name, " + ", ".join(_widened(n, t) for n, t in cols) + f" FROM {table}"
        for table, cols in _TABLE_COLUMNS.items()
    ]
    return "SELECT file_name, " + ", ".join(WIDENED_TYPES) + " FROM (" + " UNION ALL BY NAME ".join(parts) + ")"


def _infer_sql() -> str:
    per_file = [
        f"SELECT file_name, '{n.lower()}' AS column_name, bool_or({n} IS NULL) AS has_null FROM {table} GROUP BY file_name"
        for table, cols in _TABLE_COLUMNS.items()
        for n, _ in cols
    ]
    types = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in WIDENED_TYPES.items())
    return (
        f"WITH f AS ({' UNION ALL '.join(per_file)}),\n"
        f"total AS (SELECT count(DISTINCT file_name) AS n FROM {_ALL_FILES})\n"
        f"SELECT column_name, CASE column_name {types} END AS type, "
        "count(DISTINCT file_name) < (SELECT n FROM total) OR bool_or(has_null) AS nullable, "
        "count(DISTINCT file_name) AS n_files FROM f GROUP BY column_name"
    )


ORACLES.update(
    {
        "scan_drifting_files": _scan_sql(),
        "infer_schema": _infer_sql(),
        "schema_template": f"WITH s AS ({_infer_sql()})\n"
        "SELECT CAST(to_json(list({'column_name': column_name, 'type': type, 'nullable': nullable, 'n_files': n_files} "
        "ORDER BY column_name)) AS VARCHAR) AS template FROM s",
        # Incremental jobs end with exactly their batch counterparts' rows.
        "ingest_new_trip_files": ORACLES["wide_trip_view"],
        "stream_passengers_by_month": _WITH_TRIPS
        + "SELECT start_date, CAST(sum(passenger_count) AS BIGINT) AS passengers FROM trips GROUP BY start_date",
        "stream_heatmap_counts": ORACLES["heatmap_by_year"],
        "ingest_query_log": ORACLES["parse_query_log"],
        "stream_run_durations": _WITH_LOG + _durations("trip-compare-v2"),
        "compare_load_methods": _WITH_ENRICHED
        + "SELECT m AS method, (SELECT count(*) FROM trips) AS trip_rows, (SELECT count(*) FROM enriched) AS enriched_rows, "
        "true AS matches_direct FROM (VALUES ('external_stage'), ('internal_stage')) v(m)",
        # With the default n of 10,000 above the year's candidate count, a sample holds every candidate once.
        "sample_year": _WITH_ENRICHED + f"SELECT {_ENRICHED_COLS} FROM enriched WHERE {_YEAR_2019}",
        "sample_heatmap": ORACLES["heatmap_grid"],
        "heatmap_by_month": _WITH_ENRICHED
        + "SELECT CAST(month(pickup_ts) AS INTEGER) AS month, CAST(floor(start_lon / 0.01) AS BIGINT) AS cell_x, "
        "CAST(floor(start_lat / 0.01) AS BIGINT) AS cell_y, count(*) AS intensity FROM enriched "
        "WHERE year(pickup_ts) = 2019 AND start_lon IS NOT NULL AND start_lat IS NOT NULL GROUP BY 1, 2, 3",
    }
)

# Statements of the engine's event log, in the query history's columns.
_ENGINE_CTE = """
events AS (SELECT app_id, CAST(line AS JSON) AS e FROM engine_event_log WHERE json_valid(line)),
starts AS (
  SELECT app_id, CAST(e->>'executionId' AS BIGINT) AS id, CAST(e->>'rootExecutionId' AS BIGINT) AS root, e
  FROM events WHERE e->>'Event' LIKE '%SparkListenerSQLExecutionStart'
),
ends AS (
  SELECT app_id, CAST(e->>'executionId' AS BIGINT) AS id, CAST(e->>'time' AS BIGINT) AS ended, e->>'errorMessage' AS error
  FROM events WHERE e->>'Event' LIKE '%SparkListenerSQLExecutionEnd'
),
engine_history AS (
  SELECT s.app_id || ':' || s.id AS query_id, s.e->>'physicalPlanDescription' AS query_text, s.e->>'description' AS query_tag,
         CASE WHEN n.id IS NOT NULL AND coalesce(n.error, '') = '' THEN 'SUCCESS' ELSE 'FAIL' END AS execution_status,
         epoch_ms(CAST(s.e->>'time' AS BIGINT)) AS start_time, epoch_ms(n.ended) AS end_time,
         n.ended - CAST(s.e->>'time' AS BIGINT) AS total_elapsed_time,
         CAST(NULL AS VARCHAR) AS warehouse_name, CAST(NULL AS BIGINT) AS query_load_percent
  FROM starts s LEFT JOIN ends n USING (app_id, id) WHERE s.root IS NULL OR s.root = s.id
)"""
_ENGINE_RUNS_CTE = re.sub(r"\b(log|parsed|runs)\b", r"engine_\1", LOG_CTE.replace("query_history", "engine_history"))
_LOG_COLS = (
    "query_id, query_text, query_tag, execution_status, start_time, end_time, total_elapsed_time, "
    "warehouse_name, query_load_percent, project, type, dag_timestamp"
)

_CLUSTER_USAGE = """,
jobs AS (
  SELECT app_id, CAST(e->>'Job ID' AS BIGINT) AS job, CAST(e->'Properties'->>'spark.sql.execution.id' AS BIGINT) AS id,
         unnest(CAST(e->'Stage IDs' AS BIGINT[])) AS stage
  FROM events WHERE e->>'Event' = 'SparkListenerJobStart'
),
owners AS (SELECT app_id, stage, arg_min(coalesce(id, -1), job) AS id FROM jobs GROUP BY ALL),
work AS (
  SELECT o.app_id || ':' || coalesce(s.root, s.id) AS query_id, t.e->'Task Metrics' AS m
  FROM events t JOIN owners o ON t.app_id = o.app_id AND CAST(t.e->>'Stage ID' AS BIGINT) = o.stage
  JOIN starts s ON s.app_id = o.app_id AND s.id = o.id WHERE t.e->>'Event' = 'SparkListenerTaskEnd'
)
SELECT r.dag_timestamp, r.type, count(DISTINCT r.query_id) AS statements, count(w.query_id) AS tasks,
       CAST(coalesce(sum(CAST(m->>'Executor Run Time' AS BIGINT)), 0) AS BIGINT) AS run_ms,
       CAST(coalesce(sum(CAST(m->'Input Metrics'->>'Bytes Read' AS BIGINT)), 0) AS BIGINT) AS input_bytes,
       CAST(coalesce(sum(CAST(m->'Output Metrics'->>'Bytes Written' AS BIGINT)), 0) AS BIGINT) AS output_bytes,
       CAST(coalesce(sum(CAST(m->'Shuffle Write Metrics'->>'Shuffle Bytes Written' AS BIGINT)), 0) AS BIGINT) AS shuffle_bytes
FROM engine_runs r LEFT JOIN work w USING (query_id) WHERE r.project = 'trip-compare-v2' GROUP BY ALL"""


def _other_fleet(fleet: str, pickup: str, dropoff: str, passengers: str, distance: str) -> str:
    return (
        f"SELECT '{fleet}' AS fleet, {_FILE_MONTH} AS start_date, CAST({pickup} AS DATE) AS pickup_datetime, "
        f"CAST({dropoff} AS DATE) AS dropoff_datetime, CAST(round({passengers}) AS BIGINT) AS passenger_count, "
        f"CAST({distance} AS DOUBLE) AS trip_distance, CAST(NULL AS DOUBLE) AS start_lon, CAST(NULL AS DOUBLE) AS start_lat, "
        f"CAST(NULL AS DOUBLE) AS end_lon, CAST(NULL AS DOUBLE) AS end_lat, pulocationid, dolocationid FROM {fleet}_trips"
    )


_FLEETS_CTE = f"""
merged AS (
  SELECT 'yellow' AS fleet, {_TRIP_COLS} FROM trips
  UNION ALL {_other_fleet('green', 'lpep_pickup_datetime', 'lpep_dropoff_datetime', 'passenger_count', 'trip_distance')}
  UNION ALL {_other_fleet('fhv', 'pickup_datetime', 'dropoff_datetime', 'NULL', 'NULL')}
  UNION ALL {_other_fleet('fhvhv', 'pickup_datetime', 'dropoff_datetime', 'NULL', 'trip_miles')}
)"""


def _nearest(lon: str, lat: str) -> str:
    """The closest zone within 5 km of each distinct point, found by measuring to all zones."""
    return f"""
  SELECT lon, lat, arg_min(locationid, (km, locationid)) AS id FROM (
    SELECT p.lon, p.lat, z.locationid, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(z.y - p.lat) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(z.y)) * pow(sin(radians(z.x - p.lon) / 2), 2)))) AS km
    FROM (SELECT DISTINCT {lon} AS lon, {lat} AS lat FROM trips) p, zones z
    WHERE z.x IS NOT NULL AND z.y IS NOT NULL AND z.locationid IS NOT NULL
  ) WHERE km <= 5 GROUP BY lon, lat"""


ORACLES.update(
    {
        "event_log_query_log": f"WITH {LOG_CTE},{_ENGINE_CTE},{_ENGINE_RUNS_CTE}\n"
        f"SELECT 'service' AS source, {_LOG_COLS} FROM runs UNION ALL SELECT 'engine', {_LOG_COLS} FROM engine_runs",
        "run_cluster_usage": f"WITH {_ENGINE_CTE},{_ENGINE_RUNS_CTE}{_CLUSTER_USAGE}",
        "merge_fleets": f"WITH {TRIPS_CTE},{_FLEETS_CTE}\nSELECT fleet, {_TRIP_COLS} FROM merged",
        "passengers_by_fleet_month": f"WITH {TRIPS_CTE},{_FLEETS_CTE}\nSELECT fleet, start_date, count(*) AS trips, "
        "CAST(sum(passenger_count) AS BIGINT) AS passengers FROM merged GROUP BY ALL",
        "load_all_fleets": f"WITH {TRIPS_CTE},{ZONES_CTE},{_FLEETS_CTE}\n"
        "SELECT t.fleet, t.start_date, t.pickup_datetime, t.dropoff_datetime, t.passenger_count, t.trip_distance, "
        "coalesce(t.start_lon, pz.x) AS start_lon, coalesce(t.start_lat, pz.y) AS start_lat, "
        "coalesce(t.end_lon, dz.x) AS end_lon, coalesce(t.end_lat, dz.y) AS end_lat FROM merged t "
        "LEFT JOIN zones pz ON t.pulocationid = pz.locationid LEFT JOIN zones dz ON t.dolocationid = dz.locationid",
        "assign_trip_zones": f"WITH {TRIPS_CTE},{ZONES_CTE},\n"
        f"pickup AS ({_nearest('start_lon', 'start_lat')}),\ndropoff AS ({_nearest('end_lon', 'end_lat')})\n"
        "SELECT start_date, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, "
        "start_lon, start_lat, end_lon, end_lat, coalesce(pulocationid, pickup.id) AS pulocationid, "
        "coalesce(dolocationid, dropoff.id) AS dolocationid FROM trips "
        "LEFT JOIN pickup ON start_lon = pickup.lon AND start_lat = pickup.lat "
        "LEFT JOIN dropoff ON end_lon = dropoff.lon AND end_lat = dropoff.lat",
    }
)


def _mended(lon: str, lat: str, label: str) -> str:
    inside = "({0} BETWEEN -75 AND -73 AND {1} BETWEEN 40 AND 42)".format
    return (
        f"CASE WHEN {lon} IS NULL OR {lat} IS NULL THEN 'missing' WHEN {inside(lon, lat)} THEN 'kept' "
        f"WHEN {inside(lat, lon)} THEN 'swapped' ELSE 'removed' END AS {label}"
    )


def _by_label(own: str, other: str, label: str) -> str:
    return f"CASE {label} WHEN 'swapped' THEN {other} WHEN 'removed' THEN NULL ELSE {own} END AS {own}"


def _timed_zones(table: str, prefix: str) -> str:
    times = ", ".join(f"CAST({prefix}{end}_datetime AS TIMESTAMP) AS {end}" for end in ("pickup", "dropoff"))
    return f"SELECT CAST(pulocationid AS BIGINT) AS p, CAST(dolocationid AS BIGINT) AS d, {times} FROM {table}"


_ZONE_TIMES = " UNION ALL ".join(
    _timed_zones(table, prefix)
    for table, prefix in (
        ("yellow_trips_c", "tpep_"), ("yellow_trips_d", "tpep_"), ("green_trips", "lpep_"), ("fhv_trips", ""), ("fhvhv_trips", "")
    )
)


def _columns_of(table: str) -> str:
    return f"""
  SELECT u.file_name, lower(u.name) AS column_name, u.n, c.data_type
  FROM (UNPIVOT (SELECT file_name, count(COLUMNS(* EXCLUDE (file_name))) AS '\\0' FROM {table} GROUP BY file_name)
        ON COLUMNS(* EXCLUDE (file_name)) INTO NAME name VALUE n) u
  JOIN (SELECT column_name, data_type FROM duckdb_columns() WHERE table_name = '{table}') c ON c.column_name = u.name"""


_ALL_TRIP_TABLES = ("yellow_trips_a", "yellow_trips_b", "yellow_trips_c", "yellow_trips_d", "green_trips", "fhv_trips", "fhvhv_trips")

ORACLES.update(
    {
        "repair_trip_points": f"WITH {TRIPS_CTE}, judged AS (SELECT *, {_mended('start_lon', 'start_lat', 'pickup_point')}, "
        f"{_mended('end_lon', 'end_lat', 'dropoff_point')} FROM trips)\n"
        "SELECT start_date, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, "
        f"{_by_label('start_lon', 'start_lat', 'pickup_point')}, {_by_label('start_lat', 'start_lon', 'pickup_point')}, "
        f"{_by_label('end_lon', 'end_lat', 'dropoff_point')}, {_by_label('end_lat', 'end_lon', 'dropoff_point')}, "
        "pulocationid, dolocationid, pickup_point, dropoff_point FROM judged",
        "zone_travel_times": f"""WITH t AS ({_ZONE_TIMES}),
ranked AS (
  SELECT p, d, CAST(hour(pickup) AS INT) AS h, (epoch_us(dropoff) - epoch_us(pickup)) // 1000000 AS s,
         row_number() OVER (PARTITION BY p, d, hour(pickup) ORDER BY dropoff - pickup) AS r,
         count(*) OVER (PARTITION BY p, d, hour(pickup)) AS n
  FROM t WHERE p IS NOT NULL AND d IS NOT NULL AND dropoff > pickup
)
SELECT p AS pulocationid, d AS dolocationid, h AS hour, count(*) AS trips,
       min(s) FILTER (WHERE 2 * r >= n) AS typical_seconds, min(s) FILTER (WHERE 10 * r >= 9 * n) AS slow_seconds
FROM ranked GROUP BY p, d, h""",
        "pickup_hot_areas": f"""WITH RECURSIVE grid AS ({ORACLES['heatmap_by_year']}),
totals AS (SELECT cell_x, cell_y, sum(intensity) AS total FROM grid GROUP BY ALL),
busy AS (SELECT cell_x AS x, cell_y AS y FROM totals WHERE total >= (SELECT avg(total) FROM totals)),
reach AS (
  SELECT x, y, x AS to_x, y AS to_y FROM busy
  UNION
  SELECT r.x, r.y, b.x, b.y FROM reach r JOIN busy b ON abs(b.x - r.to_x) <= 1 AND abs(b.y - r.to_y) <= 1
),
areas AS (SELECT x, y, min((to_x, to_y)) AS area FROM reach GROUP BY x, y),
sizes AS (SELECT area, count(*) AS cells FROM areas GROUP BY area),
years AS (SELECT year, sum(intensity) AS everywhere FROM grid GROUP BY year)
SELECT year, area[1] AS area_x, area[2] AS area_y, any_value(cells) AS cells, CAST(sum(intensity) AS BIGINT) AS intensity,
       sum(intensity) / any_value(everywhere) AS share
FROM grid JOIN areas ON cell_x = x AND cell_y = y JOIN sizes USING (area) JOIN years USING (year) GROUP BY year, area""",
        "method_busy_time": f"""WITH {LOG_CTE},{_ENGINE_CTE},{_ENGINE_RUNS_CTE},
s AS (
  SELECT source, dag_timestamp, coalesce(type, '-') AS m, type, epoch_us(start_time) AS a, epoch_us(end_time) AS b
  FROM (SELECT 'service' AS source, {_LOG_COLS} FROM runs UNION ALL SELECT 'engine', {_LOG_COLS} FROM engine_runs)
  WHERE project = 'trip-compare-v2' AND execution_status = 'SUCCESS'
),
points AS (SELECT DISTINCT source, dag_timestamp, unnest([a, b]) AS t FROM s WHERE b > a),
pieces AS (SELECT *, lead(t) OVER (PARTITION BY source, dag_timestamp ORDER BY t) AS u FROM points),
active AS (
  SELECT p.source, p.dag_timestamp, p.t, p.u, s.m, count(*) AS n
  FROM pieces p JOIN s ON p.source = s.source AND p.dag_timestamp IS NOT DISTINCT FROM s.dag_timestamp AND s.a <= p.t AND s.b >= p.u
  GROUP BY ALL
),
met AS (
  SELECT *, count(*) FILTER (WHERE m NOT IN ('-', 'other')) OVER (PARTITION BY source, dag_timestamp, t)
            - CASE WHEN m IN ('-', 'other') THEN 0 ELSE 1 END AS others
  FROM active
),
times AS (
  SELECT source, dag_timestamp, m, sum(u - t) AS busy, max(n) AS peak, sum(u - t) FILTER (WHERE others > 0) AS shared
  FROM met GROUP BY ALL
),
whole AS (SELECT source, dag_timestamp, m, type, count(*) AS statements, max(b) - min(a) AS span_us FROM s GROUP BY ALL)
SELECT w.source, w.dag_timestamp, w.type, statements, span_us, CAST(coalesce(busy, 0) AS BIGINT) AS busy_us,
       coalesce(peak, 0) AS peak, CAST(coalesce(shared, 0) AS BIGINT) AS shared_us
FROM whole w LEFT JOIN times t ON w.source = t.source AND w.m = t.m AND w.dag_timestamp IS NOT DISTINCT FROM t.dag_timestamp""",
        "column_history": f"""WITH columns AS ({" UNION ALL ".join(_columns_of(t) for t in _ALL_TRIP_TABLES)}),
named AS (
  SELECT split_part(file_name, '_', 1) AS fleet, file_name, column_name, n, n > 0 AS filled,
         CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
              ELSE lower(data_type) END AS type
  FROM columns
),
placed AS (SELECT *, dense_rank() OVER (PARTITION BY fleet ORDER BY file_name) AS place FROM named),
spans AS (SELECT *, place - row_number() OVER (PARTITION BY fleet, column_name, type, filled ORDER BY place) AS span FROM placed)
SELECT fleet, column_name, type, filled, min(file_name) AS first_file, max(file_name) AS last_file, count(*) AS files,
       CAST(sum(n) AS BIGINT) AS non_null_rows
FROM spans GROUP BY fleet, column_name, type, filled, span""",
    }
)
