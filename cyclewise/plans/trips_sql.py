"""DuckDB statements of what each trip job returns, used by the test suite.

Each constant states, independently of the Spark code, what one job
returns over the tables ``rides`` and ``stations`` registered as views.
The shared CTEs mirror the parsing rules: time text in three layouts,
whole-number birth years, station ids without an all-zero fraction.
"""

from __future__ import annotations


def _time(c: str) -> str:
    t = f"trim({c})"
    return (
        f"(CASE WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?$') "
        f"THEN TRY_CAST(substr({t}, 1, 19) || substr(coalesce(regexp_extract({t}, '(\\.\\d+)$', 1), ''), 1, 4)"
        f" AS TIMESTAMP) "
        f"WHEN regexp_matches({t}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}:\\d{{2}}$') "
        f"THEN try_strptime({t}, '%m/%d/%Y %H:%M:%S') "
        f"WHEN regexp_matches({t}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}$') "
        f"THEN try_strptime({t}, '%m/%d/%Y %H:%M') END)"
    )


def _station(c: str) -> str:
    return f"nullif(regexp_replace(trim({c}), '\\.0+$', ''), '')"


def _nan_null(c: str) -> str:
    # Compared as text: DuckDB's isnan misses some NaN bit patterns stored in Parquet.
    return f"(CASE WHEN lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE {c} END)"


def _whole(c: str) -> str:
    return (f"(CASE WHEN regexp_matches(trim({c}), '^-?\\d+(\\.0+)?$') "
            f"THEN TRY_CAST(regexp_replace(trim({c}), '\\.0+$', '') AS INTEGER) END)")


def _haversine(la1: str, lo1: str, la2: str, lo2: str) -> str:
    a = (f"(pow(sin(radians({la2} - {la1}) / 2), 2) + cos(radians({la1})) * cos(radians({la2})) "
         f"* pow(sin(radians({lo2} - {lo1}) / 2), 2))")
    return f"(2 * 3959.0 * asin(sqrt(CASE WHEN {a} > 1 THEN 1 ELSE {a} END)))"


CURRENT_ROWS_CTE = """
current_rows AS (
  SELECT r.* FROM rides r
  JOIN (SELECT source_file AS f, max(landed_at) AS latest FROM rides GROUP BY source_file) l
    ON r.source_file = l.f AND r.landed_at = l.latest
)"""

FACTS_CTE = f"""
parsed AS (
  SELECT *,
    substr(replace(source_file, '-', ''), 1, 6) AS source_month,
    {_time('starttime')} AS p_start,
    {_time('stoptime')} AS p_stop,
    {_station('start_station_id')} AS p_sid,
    {_station('end_station_id')} AS p_eid,
    {_nan_null('start_lat')} AS p_slat, {_nan_null('start_lon')} AS p_slon,
    {_nan_null('end_lat')} AS p_elat, {_nan_null('end_lon')} AS p_elon,
    {_whole('birth_year')} AS p_birth
  FROM current_rows
),
checked AS (
  SELECT *,
    CASE
      WHEN p_start IS NULL THEN 'bad_start_time'
      WHEN p_stop IS NULL THEN 'bad_stop_time'
      WHEN p_sid IS NULL OR p_eid IS NULL OR p_slat IS NULL OR p_slon IS NULL
           OR p_elat IS NULL OR p_elon IS NULL THEN 'missing_station'
      WHEN tripduration IS NULL THEN 'missing_duration'
      WHEN bikeid IS NULL THEN 'missing_bike'
      WHEN usertype IS NULL THEN 'missing_user_type'
      WHEN p_birth IS NULL THEN 'bad_birth_year'
      WHEN gender IS NULL OR gender NOT IN (0, 1, 2) THEN 'bad_gender'
      WHEN year(p_start) - p_birth >= 100 THEN 'age_out_of_range'
    END AS reason
  FROM parsed
),
facts AS (
  SELECT
    source_month,
    tripduration AS duration_s,
    tripduration / 60 AS duration_min,
    p_start AS started_at,
    p_stop AS ended_at,
    CAST(p_start AS DATE) AS trip_date,
    CAST(dayofweek(p_start) + 1 AS INTEGER) AS day,
    p_sid AS start_station_id, p_slat AS start_lat, p_slon AS start_lon,
    p_eid AS end_station_id, p_elat AS end_lat, p_elon AS end_lon,
    {_haversine('p_slat', 'p_slon', 'p_elat', 'p_elon')} AS distance_mi,
    bikeid AS bike_id,
    usertype AS user_type,
    p_birth AS birth_year,
    CAST(year(p_start) - p_birth AS INTEGER) AS age,
    gender AS gender_code,
    reason
  FROM checked
),
riders AS (
  SELECT duration_min, started_at, ended_at, start_station_id, end_station_id, user_type,
    birth_year, age,
    CASE gender_code WHEN 0 THEN 'unknown' WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS gender,
    CASE WHEN age < 33 THEN 'young' WHEN age < 55 THEN 'mid' WHEN age < 100 THEN 'senior' END AS age_band,
    source_month
  FROM facts WHERE reason IS NULL
)"""

BASE = f"WITH {CURRENT_ROWS_CTE},{FACTS_CTE}"

RIDER_TABLE = BASE + "\nSELECT * FROM riders"

LOCATION_TABLE = BASE + """
SELECT started_at, ended_at, start_station_id, start_lat, start_lon, end_station_id, end_lat, end_lon,
  distance_mi, source_month FROM facts"""

WIDE_TRIP_TABLE = BASE + """
SELECT duration_min, started_at, ended_at, trip_date, day, start_station_id, start_lat, start_lon,
  end_station_id, end_lat, end_lon, distance_mi, bike_id, user_type, birth_year, age, gender_code,
  source_month FROM facts"""

STATION_SNAPSHOT = "SELECT * FROM stations"

TRIP_OUTER_JOIN = BASE + """
SELECT coalesce(l.start_station_id, r.start_station_id) AS start_station_id,
  coalesce(l.end_station_id, r.end_station_id) AS end_station_id,
  coalesce(l.started_at, r.started_at) AS started_at,
  coalesce(l.ended_at, r.ended_at) AS ended_at,
  l.start_lat, l.start_lon, l.end_lat, l.end_lon, l.distance_mi,
  r.duration_min, r.user_type, r.birth_year, r.age, r.gender, r.age_band
FROM facts l FULL OUTER JOIN riders r
  ON l.start_station_id = r.start_station_id AND l.end_station_id = r.end_station_id
 AND l.started_at = r.started_at AND l.ended_at = r.ended_at"""

USER_TYPE_SHARE = BASE + """
, g AS (SELECT user_type, count(user_type) AS trips FROM facts GROUP BY user_type)
SELECT user_type, trips, 100.0 * trips / nullif(sum(trips) OVER (), 0) AS pct FROM g"""

TYPE_DAY_BREAKDOWN = BASE + """
, g AS (
  SELECT user_type, NULL::INTEGER AS day, true AS is_subtotal, count(*) AS trips, count(day) AS day_count
  FROM facts GROUP BY user_type
  UNION ALL
  SELECT user_type, day, false, count(*), count(day) FROM facts GROUP BY user_type, day
)
SELECT user_type, day, is_subtotal, trips, day_count,
  100.0 * trips / (SELECT count(*) FROM facts) AS pct FROM g"""

MEASURE_SUMMARY = BASE + """
SELECT CAST(year(started_at) AS INTEGER) AS year, user_type, count(*) AS trips,
  count(user_type) AS typed_trips, CAST(sum(duration_s) AS BIGINT) AS total_duration_s,
  sum(distance_mi) AS total_distance_mi, count(DISTINCT bike_id) AS bikes
FROM facts GROUP BY 1, 2"""

DASHBOARD_CALCULATED_COLUMNS = BASE + """
SELECT user_type, user_type AS type_copy, 0 AS anchor, started_at, source_month FROM facts"""

DURATION_TEXT = BASE + """
SELECT duration_s,
  (CASE WHEN d = 0 THEN '' WHEN abs(d) = 1 THEN d || ' day, ' ELSE d || ' days, ' END)
  || CAST(r // 3600 AS VARCHAR) || ':' || lpad(CAST((r % 3600) // 60 AS VARCHAR), 2, '0')
  || ':' || lpad(CAST(r % 60 AS VARCHAR), 2, '0') AS duration_text
FROM (SELECT duration_s, CAST(floor(duration_s / 86400) AS BIGINT) AS d,
        duration_s - 86400 * CAST(floor(duration_s / 86400) AS BIGINT) AS r
      FROM facts WHERE duration_s IS NOT NULL)"""

LEGACY_DISTANCE_PARITY = BASE + """
SELECT start_lat, start_lon, end_lat, end_lon, distance_mi, legacy_mi, distance_mi - legacy_mi AS gap_mi
FROM (SELECT *, CASE WHEN start_lat IS NOT NULL AND start_lon IS NOT NULL AND end_lat IS NOT NULL
        AND end_lon IS NOT NULL THEN 2 * 3959.0 * asin(sqrt(least(1.0, cos(radians(start_lat))
        * cos(radians(end_lat)) * pow(sin(radians(start_lon - end_lon) / 2), 2)))) END AS legacy_mi
      FROM facts)"""

CALENDAR_COLUMNS = BASE + """
SELECT started_at, trip_date, CAST(year(trip_date) AS INTEGER) AS year,
  CAST(month(trip_date) AS INTEGER) AS month, CAST(day(trip_date) AS INTEGER) AS day_of_month,
  CAST((dayofweek(trip_date) + 6) % 7 AS INTEGER) AS weekday_mon0,
  CAST(dayofweek(trip_date) + 1 AS INTEGER) AS weekday_sun1, dayname(trip_date) AS weekday_name
FROM facts WHERE started_at IS NOT NULL"""

_RUSH = """(CASE WHEN started_at IS NULL THEN NULL ELSE
  (dayofweek(started_at) BETWEEN 1 AND 5) AND (
   (hour(started_at) * 3600 + minute(started_at) * 60 + second(started_at) >= 7 * 3600
    AND hour(started_at) * 3600 + minute(started_at) * 60 + second(started_at) < 10 * 3600) OR
   (hour(started_at) * 3600 + minute(started_at) * 60 + second(started_at) >= 16 * 3600
    AND hour(started_at) * 3600 + minute(started_at) * 60 + second(started_at) < 19 * 3600)) END)"""

RUSH_HOUR_FLAG = BASE + f"""
SELECT started_at, user_type, {_RUSH} AS rush FROM facts"""

FEATURE_TABLE = BASE + f"""
SELECT user_type, gender_code, age, duration_min, distance_mi, CAST(hour(started_at) AS INTEGER) AS hour,
  CAST(dayofweek(started_at) + 1 AS INTEGER) AS day, CAST(month(started_at) AS INTEGER) AS month,
  {_RUSH} AS rush
FROM facts WHERE started_at IS NOT NULL AND duration_min IS NOT NULL AND distance_mi IS NOT NULL"""

IMPUTE_MISSING_VALUES = BASE + """
, med AS (SELECT CAST(quantile_disc(birth_year, 0.5) AS INTEGER) AS m FROM facts),
  mode_t AS (SELECT user_type AS m FROM facts WHERE user_type IS NOT NULL GROUP BY user_type
             ORDER BY count(*) DESC, user_type LIMIT 1)
SELECT started_at, coalesce(user_type, (SELECT m FROM mode_t)) AS user_type,
  user_type IS NULL AS user_type_filled,
  coalesce(birth_year, (SELECT m FROM med)) AS birth_year, birth_year IS NULL AS birth_year_filled,
  CAST(year(started_at) - coalesce(birth_year, (SELECT m FROM med)) AS INTEGER) AS age
FROM facts"""

AGE_BAND_LABELS = BASE + """
SELECT gender_code,
  CASE gender_code WHEN 0 THEN 'unknown' WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS gender, age,
  CASE WHEN age < 33 THEN 'young' WHEN age < 55 THEN 'mid' WHEN age < 100 THEN 'senior' END AS age_band
FROM facts"""

HOURLY_PROFILE = BASE + """
, g AS (SELECT user_type, CAST(hour(started_at) AS INTEGER) AS hour, count(*) AS trips,
          avg(duration_min) AS mean_duration_min FROM facts WHERE started_at IS NOT NULL GROUP BY 1, 2)
SELECT *, trips / sum(trips) OVER (PARTITION BY user_type) AS share_of_type FROM g"""

WEEKDAY_PROFILE = BASE + """
, dates AS (SELECT day, count(DISTINCT trip_date) AS n FROM facts WHERE day IS NOT NULL GROUP BY day)
SELECT f.user_type, f.day, dayname(min(f.trip_date)) AS weekday_name, count(*) AS trips,
  avg(f.duration_min) AS mean_duration_min, count(*) / min(d.n) AS mean_daily_trips
FROM facts f JOIN dates d ON f.day = d.day WHERE f.day IS NOT NULL GROUP BY f.user_type, f.day"""

SEASONAL_PROFILE = BASE + """
SELECT CAST(month(started_at) AS INTEGER) AS month, count(*) AS trips,
  count(DISTINCT year(started_at)) AS years, count(*) / count(DISTINCT year(started_at)) AS mean_trips_per_year,
  avg(duration_min) AS mean_duration_min,
  count(*) FILTER (WHERE user_type = 'Customer') / nullif(count(user_type), 0) AS customer_share
FROM facts WHERE started_at IS NOT NULL GROUP BY 1"""

LONG_TERM_TREND = BASE + """
, m AS (SELECT CAST(date_trunc('month', started_at) AS DATE) AS month_start, count(*) AS n
        FROM facts WHERE started_at IS NOT NULL GROUP BY 1),
  spine AS (SELECT CAST(unnest(generate_series((SELECT min(month_start) FROM m),
                   (SELECT max(month_start) FROM m), INTERVAL 1 MONTH)) AS DATE) AS month_start),
  f AS (SELECT s.month_start, coalesce(m.n, 0) AS trips FROM spine s LEFT JOIN m USING (month_start))
SELECT month_start, trips,
  avg(trips) OVER (ORDER BY month_start ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS trailing_12_mean,
  trips - lag(trips, 12) OVER (ORDER BY month_start) AS yoy_change,
  trips / nullif(lag(trips, 12) OVER (ORDER BY month_start), 0) AS yoy_ratio
FROM f"""

DAILY_TRIP_COUNTS = BASE + """
, d AS (SELECT trip_date, count(*) AS trips, count(*) FILTER (WHERE user_type = 'Subscriber') AS s,
          count(*) FILTER (WHERE user_type = 'Customer') AS c FROM facts WHERE trip_date IS NOT NULL GROUP BY 1),
  spine AS (SELECT CAST(unnest(generate_series((SELECT min(trip_date) FROM d),
                   (SELECT max(trip_date) FROM d), INTERVAL 1 DAY)) AS DATE) AS trip_date)
SELECT s.trip_date, coalesce(trips, 0) AS trips, coalesce(s_, 0) AS subscriber_trips,
  coalesce(c_, 0) AS customer_trips, coalesce(trips, 0) - coalesce(s_, 0) - coalesce(c_, 0) AS untyped_trips
FROM spine s LEFT JOIN (SELECT trip_date, trips, s AS s_, c AS c_ FROM d) x USING (trip_date)"""

MONTHLY_TYPE_MIX = BASE + """
SELECT source_month, count(*) AS trips, count(*) FILTER (WHERE user_type = 'Subscriber') AS subscribers,
  count(*) FILTER (WHERE user_type = 'Customer') AS customers,
  count(*) - count(*) FILTER (WHERE user_type IN ('Subscriber', 'Customer')) AS untyped,
  100.0 * count(*) FILTER (WHERE user_type = 'Customer')
    / nullif(count(*) FILTER (WHERE user_type IN ('Subscriber', 'Customer')), 0) AS customer_pct
FROM facts GROUP BY 1"""

RIDER_MIX_BY_YEAR = BASE + """
, g AS (SELECT CAST(year(started_at) AS INTEGER) AS year, age_band, gender, count(*) AS trips,
          avg(age) AS mean_age, avg(duration_min) AS mean_duration_min FROM riders GROUP BY 1, 2, 3)
SELECT year, age_band, gender, trips, 100.0 * trips / sum(trips) OVER (PARTITION BY year) AS pct_of_year,
  mean_age, mean_duration_min FROM g"""

LONG_TRIPS_REPORT = BASE + """
SELECT source_month, count(*) AS trips, count(*) FILTER (WHERE duration_s >= 86400) AS day_or_longer,
  count(*) FILTER (WHERE duration_s < 60) AS under_minute, max(duration_s) AS longest_s,
  count(*) FILTER (WHERE duration_s >= 86400) / count(*) AS long_share
FROM facts WHERE duration_s IS NOT NULL GROUP BY 1"""

DURATION_BY_AGE_BAND = TRIP_OUTER_JOIN.replace("\nSELECT coalesce(l.start_station_id", "\n, j AS (SELECT coalesce(l.start_station_id", 1) + """)
SELECT user_type, age_band, count(*) AS trips, avg(duration_min) AS mean_duration_min,
  avg(distance_mi) AS mean_distance_mi,
  sum(distance_mi) FILTER (WHERE distance_mi IS NOT NULL AND duration_min > 0)
    / nullif(sum(duration_min / 60) FILTER (WHERE distance_mi IS NOT NULL AND duration_min > 0), 0)
    AS mean_speed_mph
FROM j WHERE duration_min IS NOT NULL AND age_band IS NOT NULL GROUP BY 1, 2"""

TOP_START_STATIONS = BASE + """
, g AS (SELECT CAST(year(started_at) AS INTEGER) AS year, start_station_id AS station_id, count(*) AS departures
        FROM facts WHERE started_at IS NOT NULL AND start_station_id IS NOT NULL GROUP BY 1, 2),
  r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY departures DESC, station_id) AS rank,
          departures / sum(departures) OVER (PARTITION BY year) AS share_of_year FROM g)
SELECT year, CAST(rank AS INTEGER) AS rank, station_id, departures, share_of_year FROM r WHERE rank <= 10"""

STATION_PAIR_FLOWS = BASE + """
SELECT start_station_id, end_station_id, count(*) AS trips, avg(duration_min) AS mean_duration_min,
  avg(distance_mi) AS mean_distance_mi, count(*) FILTER (WHERE user_type = 'Customer') AS customer_trips
FROM facts WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2"""

STATION_DAILY_NET_FLOW = BASE + """
, e AS (SELECT start_station_id AS station_id, CAST(started_at AS DATE) AS flow_date, 1 AS dep, 0 AS arr FROM facts
        UNION ALL
        SELECT end_station_id, CAST(ended_at AS DATE), 0, 1 FROM facts)
SELECT station_id, flow_date, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
  CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM e WHERE station_id IS NOT NULL AND flow_date IS NOT NULL GROUP BY 1, 2"""

STATION_ACTIVITY_WITH_NAMES = BASE + """
, g AS (SELECT start_station_id AS station_id, count(*) AS departures FROM facts
        WHERE start_station_id IS NOT NULL GROUP BY 1)
SELECT g.station_id, g.departures, s.station_id IS NOT NULL AS in_snapshot, s.station_name, s.capacity,
  g.departures / nullif(s.capacity, 0) AS departures_per_dock
FROM g LEFT JOIN stations s ON g.station_id = s.station_id"""

HOURLY_STATION_DEPARTURES = BASE + """
SELECT start_station_id AS station_id, date_trunc('hour', started_at) AS hour_start, count(*) AS departures,
  count(*) FILTER (WHERE end_station_id = start_station_id) AS round_trips
FROM facts WHERE started_at IS NOT NULL AND start_station_id IS NOT NULL GROUP BY 1, 2"""

STATION_LOCATION_CHECK = BASE + f"""
, t AS (SELECT f.start_station_id AS station_id, f.start_lat, f.start_lon, s.lat, s.lon FROM facts f
        LEFT JOIN stations s ON f.start_station_id = s.station_id
        WHERE f.start_station_id IS NOT NULL AND f.start_lat IS NOT NULL AND f.start_lon IS NOT NULL)
SELECT station_id, count(*) AS trips, count(DISTINCT (start_lat, start_lon)) AS positions,
  any_value(lat) AS snapshot_lat, any_value(lon) AS snapshot_lon,
  max({_haversine('start_lat', 'start_lon', 'lat', 'lon')}) AS max_offset_mi
FROM t GROUP BY 1"""

UNKNOWN_STATION_TRIPS = BASE + """
, t AS (SELECT source_month, start_station_id IS NULL OR end_station_id IS NULL AS missing,
          start_station_id IN (SELECT station_id FROM stations) AND end_station_id IN (SELECT station_id FROM stations)
            AS both_known FROM facts)
SELECT source_month, count(*) AS trips, count(*) FILTER (WHERE missing) AS missing_id,
  count(*) FILTER (WHERE NOT missing AND NOT both_known) AS unknown_id,
  count(*) FILTER (WHERE NOT missing AND both_known) AS known
FROM t GROUP BY 1"""

ROUND_TRIP_SHARE = BASE + """
SELECT start_station_id AS station_id, user_type, count(*) AS trips,
  count(*) FILTER (WHERE end_station_id = start_station_id) AS round_trips,
  count(*) FILTER (WHERE end_station_id = start_station_id) / count(*) AS share
FROM facts WHERE start_station_id IS NOT NULL GROUP BY 1, 2"""

STATION_PEAK_HOUR = BASE + """
, g AS (SELECT start_station_id AS station_id, user_type, CAST(hour(started_at) AS INTEGER) AS hour, count(*) AS n
        FROM facts WHERE started_at IS NOT NULL AND start_station_id IS NOT NULL GROUP BY 1, 2, 3),
  r AS (SELECT *, row_number() OVER (PARTITION BY station_id, user_type ORDER BY n DESC, hour) AS rk,
          sum(n) OVER (PARTITION BY station_id, user_type) AS departures FROM g)
SELECT station_id, user_type, hour AS peak_hour, n AS peak_departures, CAST(departures AS BIGINT) AS departures,
  n / departures AS peak_share FROM r WHERE rk = 1"""

STATION_YEARLY_GROWTH = BASE + """
, g AS (SELECT start_station_id AS station_id, CAST(year(started_at) AS INTEGER) AS year, count(*) AS n
        FROM facts WHERE started_at IS NOT NULL AND start_station_id IS NOT NULL GROUP BY 1, 2),
  spine AS (SELECT station_id, CAST(unnest(range(min(year), max(year) + 1)) AS INTEGER) AS year
            FROM g GROUP BY station_id),
  f AS (SELECT s.station_id, s.year, coalesce(g.n, 0) AS departures FROM spine s LEFT JOIN g USING (station_id, year))
SELECT station_id, year, departures,
  departures - lag(departures) OVER (PARTITION BY station_id ORDER BY year) AS change,
  (departures - lag(departures) OVER (PARTITION BY station_id ORDER BY year))
    / nullif(lag(departures) OVER (PARTITION BY station_id ORDER BY year), 0) AS growth
FROM f"""

STATION_ID_SPELLINGS = f"""
WITH ids AS (
  SELECT {_station('start_station_id')} AS s, start_station_id AS s_raw,
         {_station('end_station_id')} AS e, end_station_id AS e_raw, row_number() OVER () AS rid FROM rides
), pairs AS (
  SELECT s AS station_id, s_raw AS raw, rid FROM ids WHERE s_raw IS NOT NULL AND s IS NOT NULL
  UNION ALL
  SELECT e, e_raw, rid FROM ids WHERE e_raw IS NOT NULL AND e IS NOT NULL
)
SELECT station_id, count(DISTINCT raw) AS spellings, list_sort(list(DISTINCT raw)) AS raw_texts,
  count(DISTINCT rid) AS trips
FROM pairs GROUP BY 1"""

PREVIEW_STATIONS = "SELECT * FROM stations ORDER BY station_id LIMIT 5"

BIKE_DAILY_USAGE = BASE + """
, ids AS (SELECT bike_id, trip_date, start_station_id AS sid FROM facts UNION ALL
          SELECT bike_id, trip_date, end_station_id FROM facts)
SELECT f.bike_id, f.trip_date, count(*) AS trips, CAST(sum(duration_s) AS BIGINT) AS total_duration_s,
  (SELECT count(DISTINCT sid) FROM ids WHERE ids.bike_id = f.bike_id AND ids.trip_date = f.trip_date)
    AS stations_visited
FROM facts f WHERE f.bike_id IS NOT NULL AND f.trip_date IS NOT NULL GROUP BY 1, 2"""

BIKE_REBALANCING_MOVES = BASE + """
, d AS (SELECT DISTINCT * FROM (SELECT duration_min, started_at, ended_at, trip_date, day, start_station_id,
          start_lat, start_lon, end_station_id, end_lat, end_lon, distance_mi, bike_id, user_type,
          birth_year, age, gender_code, source_month FROM facts)
        WHERE bike_id IS NOT NULL AND started_at IS NOT NULL AND start_station_id IS NOT NULL
          AND end_station_id IS NOT NULL),
  t AS (SELECT bike_id, started_at, start_station_id,
          lag(end_station_id) OVER (PARTITION BY bike_id
            ORDER BY started_at, ended_at, start_station_id, end_station_id) AS prev_end FROM d)
SELECT CAST(date_trunc('month', started_at) AS DATE) AS month_start, count(*) AS transitions,
  count(*) FILTER (WHERE start_station_id <> prev_end) AS moves,
  count(DISTINCT bike_id) FILTER (WHERE start_station_id <> prev_end) AS bikes_moved
FROM t WHERE prev_end IS NOT NULL GROUP BY 1"""

TABLE_SHAPE = "SELECT count(*) AS row_count, 15 AS column_count FROM rides"

BIRTH_YEAR_AUDIT = """
WITH t AS (SELECT substr(replace(source_file, '-', ''), 1, 6) AS source_month,
  CASE WHEN birth_year IS NULL OR trim(birth_year) = '' OR birth_year = '\\N' THEN 'missing'
       WHEN regexp_matches(trim(birth_year), '^\\d+(\\.0+)?$') THEN 'numeric' ELSE 'malformed' END AS kind,
  birth_year FROM rides)
SELECT source_month, kind, count(*) AS rows,
  count(DISTINCT birth_year) + max(CASE WHEN birth_year IS NULL THEN 1 ELSE 0 END) AS distinct_texts
FROM t GROUP BY 1, 2"""

TIMESTAMP_PARSE_AUDIT = """
WITH t AS (SELECT substr(replace(source_file, '-', ''), 1, 6) AS source_month, trim(starttime) AS s FROM rides)
SELECT source_month,
  CASE WHEN regexp_matches(s, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d+)?$')
            AND TRY_CAST(substr(s, 1, 19) AS TIMESTAMP) IS NOT NULL THEN 'iso'
       WHEN regexp_matches(s, '^\\d{1,2}/\\d{1,2}/\\d{4} \\d{1,2}:\\d{2}:\\d{2}$')
            AND try_strptime(s, '%m/%d/%Y %H:%M:%S') IS NOT NULL THEN 'us_seconds'
       WHEN regexp_matches(s, '^\\d{1,2}/\\d{1,2}/\\d{4} \\d{1,2}:\\d{2}$')
            AND try_strptime(s, '%m/%d/%Y %H:%M') IS NOT NULL THEN 'us_minutes'
       ELSE 'none' END AS format, count(*) AS rows
FROM t GROUP BY 1, 2"""

LATE_ROWS_REPORT = BASE + """
SELECT source_month, count(*) AS rows,
  count(*) FILTER (WHERE started_at < CAST(strptime(source_month || '01', '%Y%m%d') AS TIMESTAMP)) AS earlier,
  count(*) FILTER (WHERE started_at >= CAST(strptime(source_month || '01', '%Y%m%d') AS TIMESTAMP)
                   + INTERVAL 1 MONTH) AS later,
  count(*) FILTER (WHERE started_at IS NULL) AS unparsed
FROM facts GROUP BY 1"""

REPEATED_ROWS_REPORT = """
WITH d AS (SELECT source_file, landed_at, count(*) AS rows,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM rides r2
                WHERE r2.source_file = r.source_file AND r2.landed_at = r.landed_at)) AS distinct_rows
           FROM rides r GROUP BY 1, 2)
SELECT source_file, count(*) AS deliveries, CAST(sum(rows) AS BIGINT) AS rows,
  arg_max(rows, landed_at) AS current_rows, arg_max(distinct_rows, landed_at) AS current_distinct,
  arg_max(rows, landed_at) - arg_max(distinct_rows, landed_at) AS repeats
FROM d GROUP BY 1"""

IMPLAUSIBLE_SPEED_TRIPS = BASE + """
SELECT source_month, started_at, start_station_id, end_station_id, duration_min, distance_mi,
  distance_mi / (duration_min / 60) AS speed_mph
FROM facts WHERE distance_mi IS NOT NULL AND duration_min > 0 AND distance_mi / (duration_min / 60) > 20"""

DISTANCE_EXTREMES = BASE + """
SELECT min(distance_mi) AS min_mi, max(distance_mi) AS max_mi, count(distance_mi) AS trips_with_distance,
  count(*) FILTER (WHERE distance_mi = 0) AS zero_distance FROM facts"""

MONTHS_2018_2020 = f"WITH {CURRENT_ROWS_CTE}" + """
SELECT bikeid, birth_year, end_lat, end_lon, end_station_id, gender, source_file,
  substr(replace(source_file, '-', ''), 1, 6) AS source_month, start_lat, start_lon, start_station_id,
  starttime, stoptime, tripduration, usertype
FROM current_rows WHERE substr(replace(source_file, '-', ''), 1, 6) BETWEEN '201801' AND '202012'"""

LEGACY_NAMED_RIDES = """
SELECT source_file, landed_at, tripduration, starttime, stoptime, start_station_id AS startID,
  start_lat AS startlat, start_lon AS startlon, end_station_id AS endID, end_lat AS endlat, end_lon AS endlon,
  bikeid, usertype, birth_year AS userbirth, gender AS usergender FROM rides"""

LATEST_DELIVERY_ROWS = f"WITH {CURRENT_ROWS_CTE}\nSELECT * FROM current_rows"

QUARANTINED_ROWS = BASE + """
SELECT source_file, tripduration, starttime, stoptime, start_station_id, end_station_id, bikeid, usertype,
  birth_year, gender, reason FROM checked WHERE reason IS NOT NULL"""

MONTHLY_DELIVERY_COUNTS = f"WITH {CURRENT_ROWS_CTE}" + """
SELECT substr(replace(source_file, '-', ''), 1, 6) AS source_month, max(landed_at) AS latest_landed_at,
  count(*) AS trips FROM current_rows GROUP BY 1"""

HOURLY_TRIP_COUNTS = f"""
WITH t AS (SELECT {_time('starttime')} AS ts FROM rides)
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
  count(*) AS trips FROM t WHERE ts IS NOT NULL GROUP BY 1"""

QUARANTINE_REASON_COUNTS = BASE + """
, g AS (SELECT source_month, reason, count(*) AS rows FROM facts GROUP BY 1, 2)
SELECT source_month, reason, rows, rows / sum(rows) OVER (PARTITION BY source_month) AS share
FROM g QUALIFY reason IS NOT NULL"""

STATION_CUMULATIVE_BALANCE = STATION_DAILY_NET_FLOW.replace(
    "\nSELECT station_id, flow_date, CAST(sum(dep) AS BIGINT) AS departures",
    "\n, d AS (SELECT station_id, flow_date, CAST(sum(dep) AS BIGINT) AS departures", 1) + """)
SELECT station_id, flow_date, net,
  CAST(sum(net) OVER (PARTITION BY station_id ORDER BY flow_date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_net
FROM d"""

HEAVY_HITTER_STATIONS = BASE + """
, g AS (SELECT start_station_id AS station_id, count(*) AS departures FROM facts
        WHERE start_station_id IS NOT NULL GROUP BY 1)
SELECT station_id, departures, departures / sum(departures) OVER () AS share FROM g
QUALIFY departures / sum(departures) OVER () >= 0.01"""

_STATION_PERIODS = """
snaps AS (SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS n, lead(snapshot_at) OVER (ORDER BY snapshot_at) AS next_at
          FROM (SELECT DISTINCT snapshot_at FROM station_snapshots)),
listed AS (SELECT s.*, n, next_at FROM station_snapshots s JOIN snaps USING (snapshot_at)
           QUALIFY row_number() OVER (PARTITION BY station_id, snapshot_at
             ORDER BY station_name DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST, capacity DESC NULLS LAST) = 1),
marked AS (SELECT *, CASE WHEN lag(n) OVER w IS NULL THEN 'opened' WHEN lag(n) OVER w < n - 1 THEN 'returned'
             WHEN lag(station_name) OVER w IS DISTINCT FROM station_name OR lag(lat) OVER w IS DISTINCT FROM lat
               OR lag(lon) OVER w IS DISTINCT FROM lon OR lag(capacity) OVER w IS DISTINCT FROM capacity THEN 'changed' END AS change
           FROM listed WINDOW w AS (PARTITION BY station_id ORDER BY n)),
periods AS (SELECT station_id, snapshot_at AS valid_from,
              (SELECT min(next_at) FROM marked e WHERE e.station_id = m.station_id AND e.n >= m.n
                 AND NOT EXISTS (SELECT 1 FROM marked f WHERE f.station_id = e.station_id AND f.n = e.n + 1 AND f.change IS NULL)) AS valid_to,
              station_name, lat, lon, capacity, change FROM marked m WHERE change IS NOT NULL)"""

STATION_HISTORY = f"WITH {_STATION_PERIODS}\nSELECT * FROM periods"

STATION_REBALANCING_NEED = BASE + f""",{_STATION_PERIODS},
e AS (SELECT start_station_id AS station_id, started_at AS t, -1 AS d FROM facts
      UNION ALL SELECT end_station_id, ended_at, 1 FROM facts),
m AS (SELECT station_id, t, sum(d) AS d FROM e WHERE station_id IS NOT NULL AND t IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(d) OVER (PARTITION BY station_id ORDER BY t) AS after_it FROM m),
g AS (SELECT station_id, CAST(t AS DATE) AS flow_date, arg_min(after_it - d, t) AS opening,
        least(min(after_it), arg_min(after_it - d, t)) AS low, greatest(max(after_it), arg_min(after_it - d, t)) AS high,
        arg_max(after_it, t) AS closing FROM r GROUP BY ALL)
SELECT g.station_id, flow_date, opening, low, high, closing, capacity,
  CASE WHEN capacity IS NOT NULL THEN greatest(high - low - capacity, 0) END AS excess, high - low > capacity AS runs_out
FROM g LEFT JOIN periods p ON p.station_id = g.station_id AND valid_from <= flow_date AND (valid_to IS NULL OR flow_date < valid_to)"""

DAILY_STATION_USE = BASE + """
SELECT source_month, trip_date, start_station_id, user_type, count(*) AS trips, count(duration_s) AS timed_trips,
  sum(duration_s) AS total_duration_s, count(distance_mi) AS measured_trips, sum(distance_mi) AS total_distance_mi
FROM facts GROUP BY ALL"""

_TRIP_COLUMNS = ("tripduration, starttime, stoptime, start_station_id, start_lat, start_lon, end_station_id, end_lat, end_lon, "
                 "bikeid, usertype, birth_year, gender")

DELIVERY_CORRECTIONS = f"""
WITH d AS (SELECT source_file, landed_at, lag(landed_at) OVER (PARTITION BY source_file ORDER BY landed_at) AS previous
           FROM (SELECT DISTINCT source_file, landed_at FROM rides)),
both_sides AS (
  SELECT d.source_file, d.landed_at, {_TRIP_COLUMNS}, 0 AS b, 1 AS a FROM d JOIN rides r
    ON r.source_file = d.source_file AND r.landed_at = d.landed_at WHERE previous IS NOT NULL
  UNION ALL
  SELECT d.source_file, d.landed_at, {_TRIP_COLUMNS}, 1, 0 FROM d JOIN rides r
    ON r.source_file = d.source_file AND r.landed_at = d.previous)
SELECT source_file, landed_at, {_TRIP_COLUMNS}, sum(b) AS copies_before, sum(a) AS copies_after
FROM both_sides GROUP BY ALL HAVING sum(a) <> sum(b)"""

PAIR_DURATION_OUTLIERS = BASE + """
, t AS (SELECT source_month, started_at, start_station_id, end_station_id, duration_s,
          row_number() OVER (PARTITION BY start_station_id, end_station_id ORDER BY duration_s) AS i,
          count(*) OVER (PARTITION BY start_station_id, end_station_id) AS n
        FROM facts WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND duration_s IS NOT NULL),
q AS (SELECT start_station_id, end_station_id, max(duration_s) FILTER (WHERE i = (n + 3) // 4) AS q1,
        max(duration_s) FILTER (WHERE i = (3 * n + 3) // 4) AS q3 FROM t GROUP BY ALL)
SELECT source_month, started_at, start_station_id, end_station_id, duration_s, n AS pair_trips,
  q1 - 3 * (q3 - q1) AS low_s, q3 + 3 * (q3 - q1) AS high_s
FROM t JOIN q USING (start_station_id, end_station_id)
WHERE duration_s < q1 - 3 * (q3 - q1) OR duration_s > q3 + 3 * (q3 - q1)"""

# The same over all landed months, each table with its own current deliveries.
ALL_MONTHS_BASE = BASE.replace("current_rows AS (", """
all_rides AS (SELECT 'old' AS part, * FROM rides UNION ALL SELECT 'recent', * FROM recent_rides),
current_rows AS (""").replace("FROM rides r", "FROM all_rides r").replace(
    "(SELECT source_file AS f, max(landed_at) AS latest FROM rides GROUP BY source_file) l\n    ON",
    "(SELECT part AS p, source_file AS f, max(landed_at) AS latest FROM all_rides GROUP BY ALL) l\n    ON r.part = l.p AND")

RIDER_RETURN_RATE = ALL_MONTHS_BASE + """
, c AS (SELECT row_number() OVER () AS id, * FROM facts WHERE user_type = 'Customer' AND started_at IS NOT NULL),
hits AS (SELECT DISTINCT c.id FROM c JOIN facts e ON e.bike_id = c.bike_id AND e.end_station_id = c.start_station_id
           AND e.started_at < c.started_at AND e.ended_at BETWEEN c.started_at - INTERVAL 1 HOUR AND c.started_at)
SELECT CAST(date_trunc('month', started_at) AS DATE) AS month_start, count(*) AS customer_trips, count(hits.id) AS returns,
  count(hits.id) / count(*) AS share
FROM c LEFT JOIN hits USING (id) GROUP BY 1"""

UNUSUAL_DAYS = f"""
WITH days AS ({DAILY_TRIP_COUNTS}),
u AS (SELECT d.trip_date, any_value(d.trips) AS trips, CAST(median(o.trips) AS DOUBLE) AS usual_trips
      FROM days d LEFT JOIN days o ON abs(o.trip_date - d.trip_date) IN (7, 14, 21, 28) GROUP BY 1)
SELECT trip_date, trips, usual_trips, trips / nullif(usual_trips, 0) AS ratio,
  CASE WHEN usual_trips IS NULL THEN NULL WHEN trips > 2 * usual_trips THEN 'high' WHEN trips < usual_trips / 2 THEN 'low' ELSE 'usual' END AS verdict
FROM u"""

BIKES_IN_USE_PEAK = BASE + """
, t AS (SELECT DISTINCT * EXCLUDE (reason, duration_s) FROM facts WHERE started_at < ended_at),
d AS (SELECT trip_date, count(*) AS trips_started FROM t GROUP BY 1),
e AS (SELECT started_at AS moment, 1 AS b FROM t UNION ALL SELECT ended_at, -1 FROM t
      UNION ALL SELECT CAST(trip_date AS TIMESTAMP), 0 FROM d),
r AS (SELECT moment, sum(sum(b)) OVER (ORDER BY moment) AS level FROM e GROUP BY moment),
p AS (SELECT CAST(moment AS DATE) AS trip_date, arg_min(level, moment) AS at_midnight, max(level) AS peak FROM r GROUP BY 1)
SELECT trip_date, trips_started, at_midnight, peak,
  (SELECT min(moment) FROM r WHERE CAST(r.moment AS DATE) = p.trip_date AND level = peak) AS peak_at
FROM d JOIN p USING (trip_date)"""

TRIPS_WITH_STATION_DETAILS = ALL_MONTHS_BASE + f""",{_STATION_PERIODS}
SELECT started_at, ended_at,
  start_station_id, s.station_id IS NOT NULL AS start_listed, s.station_name AS start_station_name, s.capacity AS start_capacity,
  end_station_id, e.station_id IS NOT NULL AS end_listed, e.station_name AS end_station_name, e.capacity AS end_capacity, source_month
FROM facts
LEFT JOIN periods s ON s.station_id = start_station_id AND s.valid_from <= started_at AND (s.valid_to IS NULL OR started_at < s.valid_to)
LEFT JOIN periods e ON e.station_id = end_station_id AND e.valid_from <= ended_at AND (e.valid_to IS NULL OR ended_at < e.valid_to)"""

FILL_UNKNOWN_STATIONS = BASE + f"""
, ends AS (SELECT start_station_id AS id, start_lat AS lat, start_lon AS lon FROM facts
           UNION SELECT end_station_id, end_lat, end_lon FROM facts),
unsure AS (SELECT DISTINCT lat, lon FROM ends WHERE lat IS NOT NULL AND lon IS NOT NULL AND (id IS NULL OR id NOT IN (SELECT station_id FROM stations))),
near AS (SELECT p.lat, p.lon, s.station_id, {_haversine('p.lat', 'p.lon', 's.lat', 's.lon')} AS mi
         FROM unsure p, stations s WHERE {_nan_null('s.lat')} IS NOT NULL AND {_nan_null('s.lon')} IS NOT NULL),
best AS (SELECT lat, lon, station_id, mi FROM near WHERE mi <= 0.5 QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY mi, station_id) = 1)
SELECT started_at, ended_at,
  coalesce(s.station_id, start_station_id) AS start_station_id,
  CASE WHEN start_station_id IN (SELECT station_id FROM stations) THEN 'given' WHEN s.mi IS NOT NULL THEN 'nearest' ELSE 'unknown' END AS start_source,
  s.mi AS start_offset_mi, coalesce(e.station_id, end_station_id) AS end_station_id,
  CASE WHEN end_station_id IN (SELECT station_id FROM stations) THEN 'given' WHEN e.mi IS NOT NULL THEN 'nearest' ELSE 'unknown' END AS end_source,
  e.mi AS end_offset_mi, source_month
FROM facts
LEFT JOIN best s ON s.lat = start_lat AND s.lon = start_lon AND (start_station_id IS NULL OR start_station_id NOT IN (SELECT station_id FROM stations))
LEFT JOIN best e ON e.lat = end_lat AND e.lon = end_lon AND (end_station_id IS NULL OR end_station_id NOT IN (SELECT station_id FROM stations))"""

# Every landed row of both tables, also of deliveries that were replaced.
MISSING_BIKES = "WITH current_rows AS (SELECT * FROM rides UNION ALL BY NAME SELECT * FROM recent_rides)," + FACTS_CTE + """
, t AS (SELECT bike_id, started_at, ended_at, end_station_id FROM facts WHERE bike_id IS NOT NULL AND started_at <= ended_at),
e AS (SELECT bike_id, ended_at AS unseen_from, min(end_station_id) AS last_station_id FROM t GROUP BY ALL),
n AS (SELECT e.*, (SELECT min(started_at) FROM t WHERE t.bike_id = e.bike_id AND t.started_at > e.unseen_from) AS back_at,
        EXISTS (SELECT 1 FROM t WHERE t.bike_id = e.bike_id AND t.started_at <= e.unseen_from AND t.ended_at > e.unseen_from) AS under_way FROM e)
SELECT * EXCLUDE (under_way) FROM n
WHERE NOT under_way AND coalesce(back_at, (SELECT max(started_at) FROM t)) > unseen_from + INTERVAL 720 HOUR"""
