"""DuckDB reference SQL for the operators in this package.

Each constant states in plain SQL what the job of the same name returns,
over views named after the input tables.  The tests run both and compare.
Distances use the same haversine formula on a 6,371.0088 km sphere.
"""

from __future__ import annotations

from keelson.schemas import AIS_COLUMNS, PING_REST

_REST_ORDER = ", ".join(f'"{c}" ASC NULLS LAST' for c in PING_REST)
_COLS = ", ".join(f'"{c}"' for c in AIS_COLUMNS)

# Clean pings: valid keys, one row per key (least by the other columns), sentinels masked.
CLEAN_CTE = f"""
clean AS (
  SELECT MMSI, BaseDateTime, LAT, LON,
         CASE WHEN SOG = 102.3 THEN NULL ELSE SOG END AS SOG,
         CASE WHEN COG = 360.0 THEN NULL ELSE COG END AS COG,
         CASE WHEN Heading = 511.0 THEN NULL ELSE Heading END AS Heading,
         VesselName, IMO, CallSign, VesselType, Status, Length, Width, Draft, Cargo, TransceiverClass,
         CAST(BaseDateTime AS DATE) AS ais_date,
         CASE WHEN IMO IS NULL THEN 'missing' WHEN IMO = 'IMO0000000' THEN 'placeholder' ELSE 'present' END AS imo_status,
         Status IS NULL AS status_missing, Draft IS NULL AS draft_missing, Cargo IS NULL AS cargo_missing
  FROM (
    SELECT *, row_number() OVER (PARTITION BY MMSI, BaseDateTime, LAT, LON ORDER BY {_REST_ORDER}) AS _rn
    FROM ais_pings
    WHERE MMSI IS NOT NULL AND BaseDateTime IS NOT NULL AND LAT IS NOT NULL AND LON IS NOT NULL
      AND LAT BETWEEN -90 AND 90 AND LON BETWEEN -180 AND 180
  ) WHERE _rn = 1
)"""


def _hav(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    return f"(2 * 6371.0088 * asin(sqrt(least({a}, 1.0))))"


# Every clean ping with its track neighbours.
TRACK_CTE = CLEAN_CTE + """,
track AS (
  SELECT *,
    lag(BaseDateTime) OVER w AS p_ts, lag(LAT) OVER w AS p_lat, lag(LON) OVER w AS p_lon,
    lag(VesselType) OVER w AS p_vt
  FROM clean WINDOW w AS (PARTITION BY MMSI ORDER BY BaseDateTime, LAT, LON)
)"""

# Nearest port within 5 km (brute force over all ports), ties by name then number.
PORTS_CTE = """
prepared AS (
  SELECT port_number, main_port_name, latitude, longitude,
         CASE WHEN harbor_size IS NULL OR regexp_matches(harbor_size, '^[\\s\\x{00A0}]*$') THEN NULL
              ELSE harbor_size END AS harbor_size
  FROM ports
)"""

FLAT_NEAR_CTE = CLEAN_CTE + "," + PORTS_CTE + f""",
near AS (
  SELECT MMSI, BaseDateTime, LAT, LON, port_number, port_name, distance_km FROM (
    SELECT c.MMSI, c.BaseDateTime, c.LAT, c.LON, p.port_number, p.main_port_name AS port_name,
           {_hav('c.LAT', 'c.LON', 'p.latitude', 'p.longitude')} AS distance_km,
           row_number() OVER (PARTITION BY c.MMSI, c.BaseDateTime, c.LAT, c.LON
                              ORDER BY {_hav('c.LAT', 'c.LON', 'p.latitude', 'p.longitude')}, p.main_port_name, p.port_number) AS rn
    FROM clean c JOIN prepared p
      ON p.latitude BETWEEN c.LAT - 0.05 AND c.LAT + 0.05
     AND {_hav('c.LAT', 'c.LON', 'p.latitude', 'p.longitude')} <= 5.0
  ) WHERE rn = 1
)"""

CLEAN_PINGS_BUILD = f"WITH {CLEAN_CTE} SELECT * FROM clean"

DEDUPE_PINGS = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY MMSI, BaseDateTime, LAT, LON ORDER BY {_REST_ORDER}) AS _rn
  FROM ais_pings) WHERE _rn = 1
"""

DARK_GAPS = f"""
WITH {TRACK_CTE}
SELECT MMSI, p_ts AS event_ts, BaseDateTime AS end_ts, p_lat AS LAT, p_lon AS LON, p_vt AS VesselType,
       date_diff('second', p_ts, BaseDateTime) AS gap_s
FROM track WHERE p_ts IS NOT NULL AND date_diff('second', p_ts, BaseDateTime) > 3600
"""

SPEED_INCONSISTENCY = f"""
WITH {TRACK_CTE}, pairs AS (
  SELECT *, {_hav('p_lat', 'p_lon', 'LAT', 'LON')} AS km, date_diff('second', p_ts, BaseDateTime) AS s
  FROM track WHERE p_ts IS NOT NULL)
SELECT MMSI, BaseDateTime AS event_ts, LAT, LON, p_ts AS prev_ts, p_lat AS prev_lat, p_lon AS prev_lon,
       km AS distance_km, s AS elapsed_s
FROM pairs WHERE km > 1 AND km / 1.852 > 50.0 * s / 3600.0
"""

_NAMED = "VesselName IS NOT NULL AND NOT regexp_matches(VesselName, '^[\\s\\x{00A0}]*$')"

IDENTITY_NAME_HISTORY = f"""
WITH {CLEAN_CTE}
SELECT MMSI, VesselName, min(BaseDateTime) AS first_ts, max(BaseDateTime) AS last_ts, count(*) AS n_pings
FROM clean WHERE {_NAMED} GROUP BY MMSI, VesselName
"""

IDENTITY_INCONSISTENCY = f"""
WITH {CLEAN_CTE}, named AS (SELECT * FROM clean WHERE {_NAMED}),
firsts AS (
  SELECT MMSI, arg_min(VesselName, (BaseDateTime, LAT, LON)) AS first_name FROM named GROUP BY MMSI),
names AS (
  SELECT MMSI, list_sort(list(DISTINCT VesselName)) AS names FROM named GROUP BY MMSI),
ev AS (
  SELECT n.MMSI, arg_min((n.BaseDateTime, n.LAT, n.LON), (n.BaseDateTime, n.LAT, n.LON)) AS e
  FROM named n JOIN firsts f USING (MMSI) WHERE n.VesselName <> f.first_name GROUP BY n.MMSI)
SELECT ev.MMSI, e[1] AS event_ts, e[2] AS LAT, e[3] AS LON, CAST(len(names) AS INTEGER) AS n_names, names
FROM ev JOIN names USING (MMSI) WHERE len(names) >= 2
"""

VESSEL_IDENTITY_CHANGES = f"""
WITH {CLEAN_CTE}, given AS (
  SELECT MMSI, BaseDateTime, LAT, LON, unnest(['VesselName', 'CallSign', 'IMO']) AS field,
         unnest([VesselName, CallSign, IMO]) AS value FROM clean),
followed AS (
  SELECT *, lag(value) OVER w AS old_value, lag(BaseDateTime) OVER w AS last_old_ts
  FROM given WHERE value IS NOT NULL AND NOT regexp_matches(value, '^[\\s\\x{{00A0}}]*$')
                   AND NOT (field = 'IMO' AND value = 'IMO0000000')
  WINDOW w AS (PARTITION BY MMSI, field ORDER BY BaseDateTime, LAT, LON))
SELECT MMSI, field, BaseDateTime AS event_ts, LAT, LON, old_value, value AS new_value, last_old_ts
FROM followed WHERE old_value <> value
"""

PORT_PROXIMITY_FLAT = f"""
WITH {FLAT_NEAR_CTE}
SELECT c.MMSI, c.BaseDateTime, c.LAT, c.LON, n.port_number IS NOT NULL AS near_port,
       n.port_number, n.port_name, n.distance_km
FROM clean c LEFT JOIN near n USING (MMSI, BaseDateTime, LAT, LON)
"""

PORT_PROXIMITY_TIERED = f"""
WITH {CLEAN_CTE}, {PORTS_CTE.strip()},
tiered AS (
  SELECT *, CASE harbor_size WHEN 'Large' THEN 10.0 WHEN 'Medium' THEN 5.0 WHEN 'Small' THEN 2.0
                             WHEN 'Very Small' THEN 1.0 ELSE 1.0 END AS radius_km FROM prepared),
near AS (
  SELECT * FROM (
    SELECT c.MMSI, c.BaseDateTime, c.LAT, c.LON, p.port_number, p.main_port_name AS port_name, p.radius_km,
           {_hav('c.LAT', 'c.LON', 'p.latitude', 'p.longitude')} AS distance_km,
           row_number() OVER (PARTITION BY c.MMSI, c.BaseDateTime, c.LAT, c.LON
                              ORDER BY {_hav('c.LAT', 'c.LON', 'p.latitude', 'p.longitude')}, p.main_port_name, p.port_number) AS rn
    FROM clean c JOIN tiered p
      ON p.latitude BETWEEN c.LAT - 0.1 AND c.LAT + 0.1
     AND {_hav('c.LAT', 'c.LON', 'p.latitude', 'p.longitude')} <= p.radius_km
  ) WHERE rn = 1)
SELECT c.MMSI, c.BaseDateTime, c.LAT, c.LON, n.port_number IS NOT NULL AS near_port,
       n.port_number, n.port_name, n.distance_km, n.radius_km
FROM clean c LEFT JOIN near n USING (MMSI, BaseDateTime, LAT, LON)
"""

LOITERING = f"""
WITH {FLAT_NEAR_CTE},
s AS (
  SELECT c.*, (c.SOG <= 0.5 AND n.port_number IS NULL) AS slow
  FROM clean c LEFT JOIN near n USING (MMSI, BaseDateTime, LAT, LON) WHERE c.SOG IS NOT NULL),
t AS (
  SELECT *, lag(slow) OVER w AS p_slow, lag(BaseDateTime) OVER w AS p_ts
  FROM s WINDOW w AS (PARTITION BY MMSI ORDER BY BaseDateTime, LAT, LON)),
st AS (
  SELECT *, CASE WHEN slow AND (p_ts IS NULL OR NOT p_slow OR date_diff('second', p_ts, BaseDateTime) > 3600)
                 THEN 1 ELSE 0 END AS is_start FROM t),
r AS (
  SELECT *, sum(is_start) OVER (PARTITION BY MMSI ORDER BY BaseDateTime, LAT, LON
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id FROM st)
SELECT MMSI, min(BaseDateTime) AS event_ts, max(BaseDateTime) AS end_ts,
       arg_min(LAT, (BaseDateTime, LAT, LON)) AS LAT, arg_min(LON, (BaseDateTime, LAT, LON)) AS LON,
       arg_min_null(VesselType, (BaseDateTime, LAT, LON)) AS VesselType,
       date_diff('second', min(BaseDateTime), max(BaseDateTime)) AS duration_s, count(*) AS n_pings
FROM r WHERE slow GROUP BY MMSI, run_id
HAVING date_diff('second', min(BaseDateTime), max(BaseDateTime)) >= 3600
"""

_VISITS = f"""
WITH {FLAT_NEAR_CTE},
t AS (
  SELECT c.*, n.port_number, n.port_name,
         lag(n.port_number) OVER w AS p_port, lag(c.BaseDateTime) OVER w AS p_ts,
         lead(n.port_number) OVER w AS n_port, lead(c.BaseDateTime) OVER w AS n_ts
  FROM clean c LEFT JOIN near n USING (MMSI, BaseDateTime, LAT, LON)
  WINDOW w AS (PARTITION BY c.MMSI ORDER BY c.BaseDateTime, c.LAT, c.LON)),
st AS (
  SELECT *,
    CASE WHEN port_number IS NOT NULL AND NOT coalesce(p_port = port_number
              AND date_diff('second', p_ts, BaseDateTime) <= 3600, false) THEN 1 ELSE 0 END AS is_start,
    p_ts IS NOT NULL AND date_diff('second', p_ts, BaseDateTime) <= 3600 AS before_ok,
    n_ts IS NOT NULL AND date_diff('second', BaseDateTime, n_ts) <= 3600 AS after_ok
  FROM t),
r AS (
  SELECT *, sum(is_start) OVER (PARTITION BY MMSI ORDER BY BaseDateTime, LAT, LON
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_id FROM st),
v AS (
  SELECT MMSI, visit_id, min(BaseDateTime) AS first_ts, max(BaseDateTime) AS last_ts,
         arg_min(LAT, (BaseDateTime, LAT, LON)) AS LAT, arg_min(LON, (BaseDateTime, LAT, LON)) AS LON,
         max(port_number) AS port_number, max(port_name) AS port_name, min(SOG) AS min_sog, count(*) AS n_pings,
         arg_min(before_ok, (BaseDateTime, LAT, LON)) AS before_ok, arg_max(after_ok, (BaseDateTime, LAT, LON)) AS after_ok
  FROM r WHERE port_number IS NOT NULL GROUP BY MMSI, visit_id)
"""

PORT_PASSES = _VISITS + """
SELECT MMSI, first_ts AS event_ts, last_ts AS end_ts, LAT, LON, port_number, port_name, min_sog
FROM v WHERE before_ok AND after_ok AND min_sog > 0.5
"""

PORT_CALLS = _VISITS + """
SELECT MMSI, first_ts AS arrival_ts, LAT, LON, last_ts AS departure_ts, port_number, port_name,
       date_diff('second', first_ts, last_ts) AS duration_s, n_pings
FROM v WHERE min_sog <= 0.5
"""

MMSI_POSITION_CONFLICTS = f"""
WITH {CLEAN_CTE}, pairs AS (
  SELECT a.MMSI, a.BaseDateTime, {_hav('a.LAT', 'a.LON', 'b.LAT', 'b.LON')} AS km
  FROM clean a JOIN clean b ON a.MMSI = b.MMSI AND a.BaseDateTime = b.BaseDateTime),
agg AS (SELECT MMSI, BaseDateTime, max(km) AS max_km FROM pairs GROUP BY ALL),
cnt AS (SELECT MMSI, BaseDateTime, count(*) AS n_positions FROM clean GROUP BY ALL)
SELECT MMSI, BaseDateTime, n_positions, max_km FROM agg JOIN cnt USING (MMSI, BaseDateTime)
WHERE n_positions >= 2 AND max_km > 1
"""

VESSEL_DAILY_SUMMARY = f"""
WITH {TRACK_CTE}
SELECT MMSI, ais_date, count(*) AS n_pings, min(BaseDateTime) AS first_ts, max(BaseDateTime) AS last_ts,
       coalesce(sum(CASE WHEN p_ts IS NOT NULL AND CAST(p_ts AS DATE) = ais_date
                         THEN {_hav('p_lat', 'p_lon', 'LAT', 'LON')} END), 0.0) AS distance_km,
       max(SOG) AS max_sog, avg(SOG) AS mean_sog
FROM track GROUP BY MMSI, ais_date
"""

TRAFFIC_DENSITY_GRID = f"""
WITH {CLEAN_CTE}
SELECT ais_date, CAST(floor(LAT / 0.25) AS BIGINT) AS cell_lat, CAST(floor(LON / 0.25) AS BIGINT) AS cell_lon,
       count(*) AS n_pings, count(DISTINCT MMSI) AS n_vessels
FROM clean GROUP BY ALL
"""

_HOUR = "(TIMESTAMP '1970-01-01' + to_seconds(CAST(floor((epoch(BaseDateTime) + 1800) / 3600) * 3600 AS BIGINT)))"

WEATHER_CELLS = f"""
WITH {CLEAN_CTE}
SELECT {_HOUR} AS hour_ts, CAST(floor(LAT / 0.25) AS BIGINT) AS cell_lat,
       CAST(floor(LON / 0.25) AS BIGINT) AS cell_lon, count(*) AS n_pings
FROM clean GROUP BY ALL
"""

# Weather: accepted responses, one per request key, exploded to hours.
_WEATHER_CTE = """
parsed AS (
  SELECT *, CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) AS times,
         json_extract(body, '$.hourly.' || variable) AS vals_json
  FROM weather_responses),
checked AS (
  SELECT *, CASE
      WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
      WHEN times IS NULL OR len(times) = 0 THEN 'no_times'
      WHEN len(list_filter(times, lambda t: substr(t, 1, 10) < req_start_date OR substr(t, 1, 10) > req_end_date)) > 0
        THEN 'wrong_dates'
      WHEN vals_json IS NULL OR json_type(vals_json) <> 'ARRAY' THEN 'no_values'
    END AS reason
  FROM parsed),
kept AS (
  SELECT * FROM (
    SELECT *, CAST(floor(req_latitude / 0.25) AS BIGINT) AS cell_lat,
           CAST(floor(req_longitude / 0.25) AS BIGINT) AS cell_lon,
           row_number() OVER (PARTITION BY variable, floor(req_latitude / 0.25), floor(req_longitude / 0.25),
                              req_start_date, req_end_date ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM checked WHERE reason IS NULL) WHERE rn = 1),
exploded AS (
  SELECT variable, cell_lat, cell_lon, fetched_at, response_id, times, vals_json,
         unnest(generate_series(1, len(times))) AS i
  FROM kept),
hours AS (
  SELECT variable, cell_lat, cell_lon, fetched_at, response_id,
         CAST(times[i] AS TIMESTAMP) AS hour_ts,
         CAST(json_extract(vals_json, '$[' || (i - 1) || ']') AS DOUBLE) AS value
  FROM exploded),
hourly AS (
  SELECT hour_ts, cell_lat, cell_lon,
         arg_max(value, (fetched_at, response_id)) FILTER (WHERE variable = 'windspeed_10m') AS windspeed_10m,
         arg_max(value, (fetched_at, response_id)) FILTER (WHERE variable = 'visibility') AS visibility
  FROM hours GROUP BY ALL)"""

CHECK_WEATHER_DATES = f"""
WITH {_WEATHER_CTE}
SELECT response_id, reason IS NULL AS accepted, reason FROM checked
"""

WEATHER_RESPONSE_LOAD = f"WITH {_WEATHER_CTE} SELECT * FROM hourly"

JOIN_WEATHER = f"""
WITH {CLEAN_CTE}, {_WEATHER_CTE.strip()},
k AS (SELECT MMSI, BaseDateTime, LAT, LON, {_HOUR} AS hour_ts, CAST(floor(LAT / 0.25) AS BIGINT) AS cell_lat,
             CAST(floor(LON / 0.25) AS BIGINT) AS cell_lon FROM clean)
SELECT k.*, h.windspeed_10m, h.visibility FROM k LEFT JOIN hourly h USING (hour_ts, cell_lat, cell_lon)
"""

DARK_GAPS_WEATHER = f"""
WITH {TRACK_CTE}, {_WEATHER_CTE.strip()},
g AS (
  SELECT MMSI, p_ts AS event_ts, BaseDateTime AS end_ts, p_lat AS LAT, p_lon AS LON,
         date_diff('second', p_ts, BaseDateTime) AS gap_s
  FROM track WHERE p_ts IS NOT NULL AND date_diff('second', p_ts, BaseDateTime) > 3600),
k AS (
  SELECT *, (TIMESTAMP '1970-01-01' + to_seconds(CAST(floor((epoch(event_ts) + 1800) / 3600) * 3600 AS BIGINT))) AS hour_ts,
         CAST(floor(LAT / 0.25) AS BIGINT) AS cell_lat, CAST(floor(LON / 0.25) AS BIGINT) AS cell_lon FROM g)
SELECT k.MMSI, k.event_ts, k.end_ts, k.LAT, k.LON, k.gap_s, h.windspeed_10m, h.visibility,
       CASE WHEN h.windspeed_10m >= 50 OR h.visibility <= 1000 THEN 'weather_explained'
            WHEN h.windspeed_10m IS NOT NULL AND h.visibility IS NOT NULL THEN 'unexplained'
            ELSE 'weather_unknown' END AS weather_class
FROM k LEFT JOIN hourly h USING (hour_ts, cell_lat, cell_lon)
"""

PORT_CALL_WEATHER = _VISITS.rstrip() + f""", {_WEATHER_CTE.strip()},
k AS (
  SELECT *, (TIMESTAMP '1970-01-01' + to_seconds(CAST(floor((epoch(first_ts) + 1800) / 3600) * 3600 AS BIGINT))) AS hour_ts,
         CAST(floor(LAT / 0.25) AS BIGINT) AS cell_lat, CAST(floor(LON / 0.25) AS BIGINT) AS cell_lon
  FROM v WHERE min_sog <= 0.5)
SELECT k.MMSI, k.first_ts AS arrival_ts, k.LAT, k.LON, k.last_ts AS departure_ts, k.port_number, k.port_name,
       date_diff('second', k.first_ts, k.last_ts) AS duration_s, h.windspeed_10m, h.visibility,
       CASE WHEN h.windspeed_10m >= 50 OR h.visibility <= 1000 THEN 'weather_explained'
            WHEN h.windspeed_10m IS NOT NULL AND h.visibility IS NOT NULL THEN 'unexplained'
            ELSE 'weather_unknown' END AS weather_class
FROM k LEFT JOIN hourly h USING (hour_ts, cell_lat, cell_lon)
"""

SENTINEL_COUNTS = """
SELECT 'COG_360' AS item, count(*) FILTER (WHERE COG = 360.0) AS n FROM ais_pings
UNION ALL SELECT 'SOG_102_3', count(*) FILTER (WHERE SOG = 102.3) FROM ais_pings
UNION ALL SELECT 'Heading_511', count(*) FILTER (WHERE Heading = 511.0) FROM ais_pings
UNION ALL SELECT 'IMO_placeholder', count(*) FILTER (WHERE IMO = 'IMO0000000') FROM ais_pings
"""

NULL_COUNTS = "\nUNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS n_null FROM ais_pings"
    for i, c in enumerate(AIS_COLUMNS)
)

DUPLICATE_COUNT = """
SELECT 'ais_pings' AS table_name,
       (SELECT count(*) FROM ais_pings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ais_pings)) AS n_duplicates
UNION ALL
SELECT 'ports', (SELECT count(*) FROM ports) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ports))
"""

VALUE_COUNTS = "SELECT harbor_size, count(*) AS n FROM ports GROUP BY harbor_size"

_KNOWN = "('Very Small', 'Small', 'Medium', 'Large')"

UNKNOWN_HARBOR_SIZES = f"""
SELECT port_number, main_port_name, harbor_size FROM ports
WHERE harbor_size IS NULL OR harbor_size NOT IN {_KNOWN}
"""

UNKNOWN_HARBOR_SIZE_COUNTS = f"""
SELECT harbor_size, '''' || harbor_size || '''' AS quoted, lower(hex(encode(harbor_size))) AS utf8_hex, count(*) AS n
FROM ports WHERE harbor_size IS NULL OR harbor_size NOT IN {_KNOWN} GROUP BY harbor_size
"""

BLANK_HARBOR_SIZE_CELLS = "SELECT port_number, harbor_size FROM ports WHERE harbor_size IS NULL OR harbor_size = ''"

VALUE_TYPE_COUNTS = """
SELECT CASE WHEN harbor_size IS NULL THEN 'null' ELSE 'string' END AS value_type, count(*) AS n
FROM ports GROUP BY 1
"""

FIRST_PINGS = f"""
SELECT * FROM ais_pings ORDER BY {", ".join(f'"{c}" ASC NULLS LAST' for c in AIS_COLUMNS)} LIMIT 5
"""

WEATHER_REQUEST_PARAMS = "SELECT MMSI, LAT, LON, CAST(BaseDateTime AS DATE) AS request_date FROM ais_pings"

DROP_EXACT_DUPLICATES = "SELECT DISTINCT * FROM ais_pings"

FLAG_SENTINELS = """
SELECT MMSI, BaseDateTime, LAT, LON, SOG, COG, Heading,
       coalesce(COG = 360.0, false) AS cog_unavailable, coalesce(SOG = 102.3, false) AS sog_unavailable,
       coalesce(Heading = 511.0, false) AS heading_unavailable
FROM ais_pings
"""

EXCLUDE_SENTINELS = f"""
SELECT MMSI, BaseDateTime, LAT, LON,
       CASE WHEN SOG = 102.3 THEN NULL ELSE SOG END AS SOG,
       CASE WHEN COG = 360.0 THEN NULL ELSE COG END AS COG,
       CASE WHEN Heading = 511.0 THEN NULL ELSE Heading END AS Heading,
       {", ".join(f'"{c}"' for c in AIS_COLUMNS[7:])}
FROM ais_pings
"""

DROP_SENTINEL_ROWS = """
SELECT * FROM ais_pings
WHERE NOT coalesce(SOG = 102.3, false) AND NOT coalesce(COG = 360.0, false) AND NOT coalesce(Heading = 511.0, false)
"""

FLAG_UNRELIABLE_IMO = """
SELECT MMSI, BaseDateTime, LAT, LON, IMO,
       CASE WHEN IMO IS NULL THEN 'missing' WHEN IMO = 'IMO0000000' THEN 'placeholder' ELSE 'present' END AS imo_status
FROM ais_pings
"""

SPARSE_FIELD_FLAGS = """
SELECT MMSI, BaseDateTime, LAT, LON, Status, Draft, Cargo,
       Status IS NULL AS status_missing, Draft IS NULL AS draft_missing, Cargo IS NULL AS cargo_missing
FROM ais_pings
"""

_REASON = """CASE WHEN MMSI IS NULL THEN 'mmsi_null' WHEN BaseDateTime IS NULL THEN 'time_null'
     WHEN LAT IS NULL OR LON IS NULL THEN 'position_null'
     WHEN LAT < -90 OR LAT > 90 THEN 'lat_out_of_range' WHEN LON < -180 OR LON > 180 THEN 'lon_out_of_range' END"""

INVALID_PING_QUARANTINE = f"SELECT * FROM (SELECT *, {_REASON} AS reason FROM ais_pings) WHERE reason IS NOT NULL"

VALIDATION_REPORT = f"""
WITH r AS (SELECT *, {_REASON} AS reason FROM ais_pings),
e AS (SELECT (SELECT count(*) FROM ais_pings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ais_pings)) AS n),
k AS (SELECT (SELECT count(*) FROM ais_pings)
             - (SELECT count(*) FROM (SELECT DISTINCT MMSI, BaseDateTime, LAT, LON FROM ais_pings)) AS n)
SELECT 'mmsi_null' AS rule_name, count(*) FILTER (WHERE MMSI IS NULL) AS n_failed, true AS blocking FROM r
UNION ALL SELECT 'time_null', count(*) FILTER (WHERE BaseDateTime IS NULL), true FROM r
UNION ALL SELECT 'position_null', count(*) FILTER (WHERE LAT IS NULL OR LON IS NULL), true FROM r
UNION ALL SELECT 'lat_out_of_range', count(*) FILTER (WHERE LAT < -90 OR LAT > 90), true FROM r
UNION ALL SELECT 'lon_out_of_range', count(*) FILTER (WHERE LON < -180 OR LON > 180), true FROM r
UNION ALL SELECT 'sog_unavailable', count(*) FILTER (WHERE SOG = 102.3), false FROM r
UNION ALL SELECT 'cog_unavailable', count(*) FILTER (WHERE COG = 360.0), false FROM r
UNION ALL SELECT 'heading_unavailable', count(*) FILTER (WHERE Heading = 511.0), false FROM r
UNION ALL SELECT 'imo_missing', count(*) FILTER (WHERE IMO IS NULL), false FROM r
UNION ALL SELECT 'imo_placeholder', count(*) FILTER (WHERE IMO = 'IMO0000000'), false FROM r
UNION ALL SELECT 'status_missing', count(*) FILTER (WHERE Status IS NULL), false FROM r
UNION ALL SELECT 'draft_missing', count(*) FILTER (WHERE Draft IS NULL), false FROM r
UNION ALL SELECT 'cargo_missing', count(*) FILTER (WHERE Cargo IS NULL), false FROM r
UNION ALL SELECT 'exact_duplicate', n, false FROM e
UNION ALL SELECT 'key_duplicate', n, false FROM k
"""

PREPARE_PORTS = f"WITH {PORTS_CTE.strip()} SELECT * FROM prepared"

SHIP_TO_SHIP = f"""
WITH runs AS ({LOITERING}),
pairs AS (
  SELECT a.MMSI AS mmsi_a, a.event_ts AS start_a, b.MMSI AS mmsi_b, b.event_ts AS start_b,
         greatest(a.event_ts, b.event_ts) AS overlap_start, least(a.end_ts, b.end_ts) AS overlap_end,
         {_hav('a.LAT', 'a.LON', 'b.LAT', 'b.LON')} AS distance_km
  FROM runs a JOIN runs b ON a.MMSI < b.MMSI)
SELECT mmsi_a, start_a, mmsi_b, start_b, overlap_start, overlap_end,
       date_diff('second', overlap_start, overlap_end) AS overlap_s, distance_km
FROM pairs WHERE distance_km <= 0.5 AND date_diff('second', overlap_start, overlap_end) >= 1800
"""

_SENTINELS = [("COG_360", "COG = 360.0"), ("SOG_102_3", "SOG = 102.3"), ("Heading_511", "Heading = 511.0"),
              ("IMO_placeholder", "IMO = 'IMO0000000'")]

AIS_PROFILE_REPORT = "WITH d AS (SELECT CAST(BaseDateTime AS DATE) AS ais_date, * FROM ais_pings),\n" + \
    f"g AS (SELECT ais_date, count(*) AS c FROM d GROUP BY ais_date, {_COLS})\n" + \
    "SELECT ais_date, 'shape' AS section, 'rows' AS item, count(*) AS n, CAST(NULL AS DOUBLE) AS pct FROM d GROUP BY ais_date\n" + \
    "UNION ALL SELECT ais_date, 'shape', 'columns', 17, NULL FROM d GROUP BY ais_date\n" + \
    "".join(f"UNION ALL SELECT ais_date, 'sentinel', '{n}', count(*) FILTER (WHERE {p}), NULL FROM d GROUP BY ais_date\n"
            for n, p in _SENTINELS) + \
    "".join(f"UNION ALL SELECT ais_date, 'nulls', '{c}', count(*) FILTER (WHERE \"{c}\" IS NULL), "
            f"100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) FROM d GROUP BY ais_date "
            f"HAVING count(*) FILTER (WHERE \"{c}\" IS NULL) > 0\n" for c in AIS_COLUMNS) + \
    "UNION ALL SELECT ais_date, 'duplicates', 'exact_duplicates', sum(c - 1), NULL FROM g GROUP BY ais_date\n"

_PORT_COLS = ["port_number", "region_name", "main_port_name", "alternate_port_name", "country_code", "latitude",
              "longitude", "harbor_size", "harbor_type", "shelter_afforded", "channel_depth_m", "max_vessel_length_m",
              "last_updated"]

PORT_PROFILE_REPORT = (
    "SELECT 'shape' AS section, 'rows' AS item, count(*) AS n, CAST(NULL AS DOUBLE) AS pct FROM ports\n"
    "UNION ALL SELECT 'shape', 'columns', 13, NULL\n"
    + "".join(f"UNION ALL SELECT 'nulls', '{c}', count(*) FILTER (WHERE \"{c}\" IS NULL), "
              f"100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) FROM ports "
              f"HAVING count(*) FILTER (WHERE \"{c}\" IS NULL) > 0\n" for c in _PORT_COLS)
    + "UNION ALL SELECT 'duplicates', 'exact_duplicates', "
      "(SELECT count(*) FROM ports) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ports)), NULL\n"
    + "UNION ALL SELECT 'harbor_size', harbor_size, count(*), NULL FROM ports GROUP BY harbor_size\n"
    + "UNION ALL SELECT 'unknown_harbor_size', coalesce('''' || harbor_size || '''', 'None'), count(*), NULL FROM ports "
      "WHERE harbor_size IS NULL OR harbor_size NOT IN ('Very Small', 'Small', 'Medium', 'Large') GROUP BY harbor_size\n"
)

NULL_RATES = "\nUNION ALL ".join(
    [f"SELECT 'ais_pings' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS n_null, "
     f"100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) AS pct FROM ais_pings "
     f"HAVING count(*) FILTER (WHERE \"{c}\" IS NULL) > 0" for c in AIS_COLUMNS]
    + [f"SELECT 'ports', '{c}', count(*) FILTER (WHERE \"{c}\" IS NULL), "
       f"100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) FROM ports "
       f"HAVING count(*) FILTER (WHERE \"{c}\" IS NULL) > 0" for c in _PORT_COLS]
)

TABLE_SHAPE = """
SELECT 'ais_pings' AS table_name, count(*) AS n_rows, 17 AS n_columns FROM ais_pings
UNION ALL SELECT 'ais_csv_lines', count(*), 3 FROM ais_csv_lines
UNION ALL SELECT 'ports', count(*), 13 FROM ports
UNION ALL SELECT 'weather_responses', count(*), 10 FROM weather_responses
UNION ALL SELECT 'load_log', count(*), 7 FROM load_log
"""

CLEANING_AUDIT_BY_DAY = f"""
WITH raw AS (
  SELECT CAST(BaseDateTime AS DATE) AS ais_date, count(*) AS n_raw, count(*) FILTER (WHERE {_REASON} IS NOT NULL) AS n_q
  FROM ais_pings GROUP BY 1),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY MMSI, BaseDateTime, LAT, LON ORDER BY {_REST_ORDER}) AS _rn
    FROM ais_pings WHERE {_REASON} IS NULL) WHERE _rn = 1),
c AS (
  SELECT CAST(BaseDateTime AS DATE) AS ais_date, count(*) AS n_clean,
         count(*) FILTER (WHERE SOG = 102.3) AS s, count(*) FILTER (WHERE COG = 360.0) AS co,
         count(*) FILTER (WHERE Heading = 511.0) AS h
  FROM kept GROUP BY 1)
SELECT r.ais_date, r.n_raw, r.n_q AS n_quarantined, r.n_raw - r.n_q - coalesce(c.n_clean, 0) AS n_key_removed,
       coalesce(c.n_clean, 0) AS n_clean, coalesce(c.s, 0) AS n_sog_masked, coalesce(c.co, 0) AS n_cog_masked,
       coalesce(c.h, 0) AS n_heading_masked
FROM raw r LEFT JOIN c ON r.ais_date IS NOT DISTINCT FROM c.ais_date
"""

PORT_DAILY_TRAFFIC = f"""
WITH {FLAT_NEAR_CTE}
SELECT port_number, CAST(BaseDateTime AS DATE) AS ais_date, max(port_name) AS port_name,
       count(DISTINCT MMSI) AS n_vessels, count(*) AS n_pings
FROM near GROUP BY 1, 2
"""

_NEAREST_WITH_SIZE = """
  SELECT * FROM (
    SELECT c.MMSI, c.BaseDateTime, c.LAT, c.LON, p.harbor_size,
           row_number() OVER (PARTITION BY c.MMSI, c.BaseDateTime, c.LAT, c.LON
                              ORDER BY {d}, p.main_port_name, p.port_number) AS rn
    FROM clean c JOIN {ports} p ON p.latitude BETWEEN c.LAT - 0.1 AND c.LAT + 0.1 AND {d} <= {radius}
  ) WHERE rn = 1"""

HARBOR_SIZE_RADIUS_COVERAGE = f"""
WITH {CLEAN_CTE}, {PORTS_CTE.strip()},
tiered AS (
  SELECT *, CASE harbor_size WHEN 'Large' THEN 10.0 WHEN 'Medium' THEN 5.0 WHEN 'Small' THEN 2.0
                             WHEN 'Very Small' THEN 1.0 ELSE 1.0 END AS radius_km FROM prepared),
flat AS ({_NEAREST_WITH_SIZE.format(d=_hav('c.LAT', 'c.LON', 'p.latitude', 'p.longitude'), ports='prepared', radius='5.0')}),
tier AS ({_NEAREST_WITH_SIZE.format(d=_hav('c.LAT', 'c.LON', 'p.latitude', 'p.longitude'), ports='tiered', radius='p.radius_km')})
SELECT 'flat' AS variant, harbor_size, count(*) AS n_pings, count(DISTINCT MMSI) AS n_vessels FROM flat GROUP BY 2
UNION ALL
SELECT 'tiered', harbor_size, count(*), count(DISTINCT MMSI) FROM tier GROUP BY 2
"""

_LOITER_NO_PORTS = f"""
WITH {CLEAN_CTE},
s AS (SELECT *, SOG <= 0.5 AS slow FROM clean WHERE SOG IS NOT NULL),
t AS (SELECT *, lag(slow) OVER w AS p_slow, lag(BaseDateTime) OVER w AS p_ts
      FROM s WINDOW w AS (PARTITION BY MMSI ORDER BY BaseDateTime, LAT, LON)),
st AS (SELECT *, CASE WHEN slow AND (p_ts IS NULL OR NOT p_slow OR date_diff('second', p_ts, BaseDateTime) > 3600)
                 THEN 1 ELSE 0 END AS is_start FROM t),
r AS (SELECT *, sum(is_start) OVER (PARTITION BY MMSI ORDER BY BaseDateTime, LAT, LON
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id FROM st)
SELECT MMSI, min(BaseDateTime) AS event_ts FROM r WHERE slow GROUP BY MMSI, run_id
HAVING date_diff('second', min(BaseDateTime), max(BaseDateTime)) >= 3600
"""

PORT_CONTEXT_EFFECT = f"""
SELECT 'with_port_test' AS variant, count(*) AS n_events, count(DISTINCT MMSI) AS n_vessels FROM ({LOITERING})
UNION ALL
SELECT 'without_port_test', count(*), count(DISTINCT MMSI) FROM ({_LOITER_NO_PORTS})
"""

_VALUES = "coalesce(CASE WHEN json_type(vals_json) = 'ARRAY' THEN CAST(vals_json AS DOUBLE[]) END, [])"
_TIMES = "coalesce(times, [])"

WEATHER_COVERAGE = f"""
WITH {_WEATHER_CTE.strip()},
v AS (SELECT response_id, variable, {_TIMES} AS t, {_VALUES} AS vals FROM parsed)
SELECT response_id, variable, CAST(len(vals) AS INTEGER) AS n_hours,
       CAST(len(list_filter(vals, lambda x: x IS NOT NULL)) AS INTEGER) AS n_filled,
       len(list_filter(vals, lambda x: x IS NOT NULL)) >= 1 AS populated,
       list_filter(vals, lambda x: x IS NOT NULL)[1:6] AS sample_values, t[1:3] AS sample_times
FROM v
"""

PARSE_WEATHER = f"""
WITH {_WEATHER_CTE.strip()},
v AS (SELECT response_id, variable, {_TIMES} AS t, {_VALUES} AS vals,
             coalesce(json_extract_string(body, '$.hourly_units.' || variable), 'not returned') AS unit
      FROM parsed),
e AS (SELECT *, unnest(generate_series(1, greatest(len(t), len(vals)))) AS i FROM v
      WHERE greatest(len(t), len(vals)) > 0)
SELECT response_id, CAST(i AS INTEGER) AS position, variable, t[i] AS time, vals[i] AS value, unit FROM e
"""

WEATHER_JOIN_COVERAGE = f"""
WITH j AS ({JOIN_WEATHER})
SELECT CAST(hour_ts AS DATE) AS hour_date, count(*) AS n_pings,
       count(*) FILTER (WHERE windspeed_10m IS NOT NULL) AS n_with_wind,
       count(*) FILTER (WHERE visibility IS NOT NULL) AS n_with_visibility,
       count(*) FILTER (WHERE windspeed_10m IS NOT NULL AND visibility IS NOT NULL) AS n_with_both,
       count(*) FILTER (WHERE windspeed_10m IS NULL AND visibility IS NULL) AS n_with_neither
FROM j GROUP BY 1
"""

PENDING_WEATHER_REQUESTS = f"""
WITH {CLEAN_CTE}, {_WEATHER_CTE.strip()},
need AS (
  SELECT DISTINCT CAST({_HOUR} AS DATE) AS req_date, CAST(floor(LAT / 0.25) AS BIGINT) AS cell_lat,
         CAST(floor(LON / 0.25) AS BIGINT) AS cell_lon, v.variable
  FROM clean, (VALUES ('windspeed_10m'), ('visibility')) v(variable)),
have AS (
  SELECT variable, CAST(floor(req_latitude / 0.25) AS BIGINT) AS cell_lat,
         CAST(floor(req_longitude / 0.25) AS BIGINT) AS cell_lon,
         CAST(req_start_date AS DATE) AS d0, CAST(req_end_date AS DATE) AS d1
  FROM checked WHERE reason IS NULL)
SELECT req_date, cell_lat, cell_lon, variable, cell_lat * 0.25 + 0.125 AS req_latitude,
       cell_lon * 0.25 + 0.125 AS req_longitude
FROM need n WHERE NOT EXISTS (
  SELECT 1 FROM have h WHERE h.variable = n.variable AND h.cell_lat = n.cell_lat AND h.cell_lon = n.cell_lon
    AND n.req_date BETWEEN h.d0 AND h.d1)
"""

# All flags with vessel type at the event ping and the nearest port within 5 km of the event position.
_FLAGS = f"""
WITH {CLEAN_CTE}, {PORTS_CTE.strip()},
events AS (
  SELECT 'dark_gap' AS anomaly_type, MMSI, event_ts, LAT, LON FROM ({DARK_GAPS})
  UNION ALL SELECT 'loitering', MMSI, event_ts, LAT, LON FROM ({LOITERING})
  UNION ALL SELECT 'speed_inconsistency', MMSI, event_ts, LAT, LON FROM ({SPEED_INCONSISTENCY})
  UNION ALL SELECT 'identity_inconsistency', MMSI, event_ts, LAT, LON FROM ({IDENTITY_INCONSISTENCY})
  UNION ALL SELECT 'port_pass', MMSI, event_ts, LAT, LON FROM ({PORT_PASSES})),
typed AS (
  SELECT e.*, c.VesselType FROM events e
  LEFT JOIN clean c ON c.MMSI = e.MMSI AND c.BaseDateTime = e.event_ts AND c.LAT = e.LAT AND c.LON = e.LON),
located AS (
  SELECT * FROM (
    SELECT t.*, p.main_port_name AS port_name,
           row_number() OVER (PARTITION BY t.anomaly_type, t.MMSI, t.event_ts, t.LAT, t.LON
                              ORDER BY {_hav('t.LAT', 't.LON', 'p.latitude', 'p.longitude')}, p.main_port_name, p.port_number) AS rn
    FROM typed t LEFT JOIN prepared p
      ON p.latitude BETWEEN t.LAT - 0.05 AND t.LAT + 0.05
     AND {_hav('t.LAT', 't.LON', 'p.latitude', 'p.longitude')} <= 5.0
  ) WHERE rn = 1),
flags AS (SELECT anomaly_type, MMSI, event_ts, LAT, LON, VesselType, port_name IS NOT NULL AS near_port, port_name
          FROM located)"""

_TYPES = ["dark_gap", "loitering", "speed_inconsistency", "identity_inconsistency", "port_pass"]

FLAG_MAP_POINTS = _FLAGS + "\nSELECT * FROM flags"

FLAGS_BY_DAY = _FLAGS + "\nSELECT CAST(event_ts AS DATE) AS event_date, count(*) AS n_flags FROM flags GROUP BY 1"

FLAGS_BY_TYPE = _FLAGS + """,
types AS (SELECT * FROM (VALUES """ + ", ".join(f"('{t}')" for t in _TYPES) + """) v(anomaly_type))
SELECT t.anomaly_type, count(f.MMSI) AS n_flags,
       count(f.MMSI) / nullif((SELECT count(*) FROM flags), 0) AS share
FROM types t LEFT JOIN flags f USING (anomaly_type) GROUP BY t.anomaly_type
"""

DASHBOARD_EXTRACTS = _FLAGS + """
SELECT CAST(event_ts AS DATE) AS event_date, anomaly_type, VesselType, near_port,
       count(*) AS n_flags, count(DISTINCT MMSI) AS n_vessels
FROM flags GROUP BY ALL
"""

VESSEL_ANOMALY_SUMMARY = _FLAGS + """
SELECT MMSI,
       count(*) FILTER (WHERE anomaly_type = 'dark_gap') AS n_dark_gap,
       count(*) FILTER (WHERE anomaly_type = 'loitering') AS n_loitering,
       count(*) FILTER (WHERE anomaly_type = 'speed_inconsistency') AS n_speed,
       count(*) FILTER (WHERE anomaly_type = 'identity_inconsistency') AS n_identity,
       count(*) FILTER (WHERE anomaly_type = 'port_pass') AS n_port_pass,
       count(*) AS n_total, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM flags GROUP BY MMSI
"""

FLAGGED_VESSEL_SHARES = _FLAGS + """,
types AS (SELECT * FROM (VALUES """ + ", ".join(f"('{t}')" for t in _TYPES) + """) v(anomaly_type)),
total AS (SELECT count(DISTINCT MMSI) AS n FROM clean)
SELECT t.anomaly_type, count(DISTINCT f.MMSI) AS n_vessels_flagged, (SELECT n FROM total) AS n_vessels_total,
       count(DISTINCT f.MMSI) / nullif((SELECT n FROM total), 0) AS share
FROM types t LEFT JOIN flags f USING (anomaly_type) GROUP BY t.anomaly_type
"""

_VERDICTS = """
verdicts AS (
  SELECT f.key, arg_max(r.verdict, (r.reviewed_at, r.review_id)) AS verdict
  FROM judged f JOIN flag_reviews r ON r.MMSI = f.MMSI AND r.anomaly_type = f.anomaly_type
   AND f.event_ts BETWEEN r.from_ts AND r.to_ts
  WHERE r.verdict IN ('true_positive', 'false_positive') GROUP BY f.key)"""

FLAG_FALSE_POSITIVE_RATES_LABELLED = _FLAGS + f""",
sets AS (
  SELECT anomaly_type, MMSI, event_ts, true AS port_context FROM flags WHERE NOT near_port OR anomaly_type = 'port_pass'
  UNION ALL SELECT anomaly_type, MMSI, event_ts, false FROM flags WHERE anomaly_type NOT IN ('port_pass', 'loitering')
  UNION ALL SELECT 'loitering', MMSI, event_ts, false FROM ({_LOITER_NO_PORTS})),
judged AS (SELECT *, row_number() OVER () AS key FROM sets), {_VERDICTS.strip()},
cases AS (SELECT * FROM (SELECT unnest({_TYPES}) AS anomaly_type), (SELECT unnest([true, false]) AS port_context)
          WHERE port_context OR anomaly_type <> 'port_pass')
SELECT c.anomaly_type, c.port_context, count(j.key) AS n_flags, count(*) FILTER (verdict = 'true_positive') AS n_true,
       count(*) FILTER (verdict = 'false_positive') AS n_false,
       CASE WHEN count(verdict) > 0 THEN count(*) FILTER (verdict = 'false_positive') / count(verdict) END AS false_positive_rate
FROM cases c LEFT JOIN judged j USING (anomaly_type, port_context) LEFT JOIN verdicts USING (key) GROUP BY ALL
"""

VESSEL_TYPE_THRESHOLDS = _FLAGS + f""",
timed AS (SELECT 'dark_gap' AS anomaly_type, MMSI, event_ts, VesselType, gap_s AS s FROM ({DARK_GAPS})
          UNION ALL SELECT 'loitering', MMSI, event_ts, VesselType, duration_s FROM ({LOITERING})),
judged AS (SELECT *, row_number() OVER () AS key FROM timed), {_VERDICTS.strip()},
scored AS (
  SELECT anomaly_type, VesselType, h,
         count(*) FILTER (kept AND verdict = 'true_positive') AS t, count(*) FILTER (kept AND verdict = 'false_positive') AS f,
         count(*) FILTER (NOT kept AND verdict = 'true_positive') AS m
  FROM (SELECT *, CASE WHEN anomaly_type = 'dark_gap' THEN s > h * 3600 ELSE s >= h * 3600 END AS kept
        FROM judged JOIN verdicts USING (key), range(1, 25) hours(h)) GROUP BY ALL),
rated AS (SELECT *, 2 * t / (2 * t + f + m) AS f1 FROM scored WHERE t + m > 0)
SELECT anomaly_type, VesselType, arg_max(h, (f1, -h)) AS threshold_h, arg_max(t, (f1, -h)) AS n_true,
       arg_max(f, (f1, -h)) AS n_false, max(f1) AS f1, max(f1) FILTER (h = 1) AS f1_default
FROM rated GROUP BY ALL
"""
