"""DuckDB SQL equivalents of the `fleet` plans."""

from fleetsieve.plans.rule_sql import (
    PRECEDING_ROWS_WINDOW,
    WITH_CLASSIFIED,
    WITH_USABLE,
    floor_to,
)


def _json_field_sql(
    field_name: str,
    json_types: str = "'DOUBLE', 'BIGINT', 'UBIGINT'",
    sql_type: str = "DOUBLE",
) -> str:
    value_sql = f"json_extract(if(json_valid(payload_json), payload_json, 'null'), '$.{field_name}')"
    return f"CASE WHEN json_type({value_sql}) IN ({json_types}) THEN ({value_sql} ->> '$')::{sql_type} END"


def _string_field_sql(field_name: str) -> str:
    return _json_field_sql(field_name, "'VARCHAR'", "VARCHAR")


def _bounded_field_sql(event_type: str, field_name: str) -> str:
    bounds_sql = f"FROM payload_fields WHERE event_type = '{event_type}' AND field_name = '{field_name}'"
    return f"""CASE WHEN event_type = '{event_type}' AND {_json_field_sql(field_name)}
        BETWEEN coalesce((SELECT min_value {bounds_sql}), '-inf')
            AND coalesce((SELECT max_value {bounds_sql}), 'inf') THEN {_json_field_sql(field_name)} END"""


_GAPS_CTE = """gaps AS (
    SELECT *, arrival_ms - lag(arrival_ms)
                  OVER (PARTITION BY vehicle_id ORDER BY arrival_ms, envelope_id) AS gap_ms
    FROM usable
)"""
_POSITION_FIXES_CTE = f"""fixes AS (
    SELECT vehicle_id, event_id, event_time, {_json_field_sql("latitude")} AS latitude,
           {_json_field_sql("longitude")} AS longitude
    FROM stored_events
    WHERE event_type = 'LOCATION' AND event_time > 0 AND latitude BETWEEN -90 AND 90
      AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
)"""
_BY_EVENT_TIME = "(PARTITION BY vehicle_id ORDER BY event_time, event_id)"

VEHICLE_SUBSTREAMS = f"""{WITH_USABLE}, {_GAPS_CTE}
SELECT envelope_id, vehicle_id, count(*) OVER earlier + 1 AS arrival_no, gap_ms,
       greatest(max(event_time) OVER earlier - event_time, 0) AS behind_ms
FROM gaps WINDOW earlier AS (PARTITION BY vehicle_id {PRECEDING_ROWS_WINDOW})
"""

RECONNECT_BURSTS = f"""{WITH_USABLE}, {_GAPS_CTE}, runs AS (
    SELECT *, count(*) FILTER (gap_ms > 2000)
                  OVER (PARTITION BY vehicle_id ORDER BY arrival_ms, envelope_id) AS run
    FROM gaps
)
SELECT vehicle_id, min(arrival_ms) AS start_ms, max(arrival_ms) AS end_ms,
       max(gap_ms) AS silence_ms, count(*) AS messages,
       count(DISTINCT event_id) AS distinct_events,
       min(arrival_ms) - min(event_time) FILTER (event_time > 0) AS backlog_ms
FROM runs GROUP BY vehicle_id, run HAVING messages >= 3 AND silence_ms >= 60000
"""

SILENT_VEHICLES = f"""{WITH_USABLE}, {_GAPS_CTE}, activity AS (
    SELECT vehicle_id, count(*) AS sent, max(arrival_ms) AS last_arrival_ms,
           max(gap_ms) AS longest_gap_ms
    FROM gaps GROUP BY ALL
)
SELECT vehicle_id, v.vehicle_id IS NOT NULL AS registered, fleet, coalesce(sent, 0) AS messages,
       last_arrival_ms, longest_gap_ms,
       CASE WHEN sent IS NULL THEN 'never_seen'
            WHEN (SELECT max(arrival_ms) FROM envelopes) - last_arrival_ms > 300000 THEN 'silent'
            ELSE 'active' END AS link_state
FROM vehicles v FULL JOIN activity USING (vehicle_id)
"""

RAW_VS_CLEAN_AGGREGATES = f"""{WITH_CLASSIFIED}
SELECT vehicle_id, count(*) AS raw_readings, avg(payload.speed_kmh) AS raw_mean_kmh,
       count(*) FILTER (status <> 'DUP') AS unique_readings,
       avg(payload.speed_kmh) FILTER (status <> 'DUP') AS unique_mean_kmh,
       count(*) FILTER (status = 'OK') AS accepted_readings,
       avg(payload.speed_kmh) FILTER (status = 'OK') AS accepted_mean_kmh
FROM classified WHERE status <> 'DLQ' AND event_type = 'SPEED' AND isfinite(payload.speed_kmh)
GROUP BY vehicle_id
"""

VEHICLE_HOURLY_ROLLUP = f"""WITH readings AS (
    SELECT *, {_bounded_field_sql("SPEED", "speed_kmh")} AS speed,
           {_bounded_field_sql("BATTERY", "soc_percent")} AS soc,
           {_bounded_field_sql("BATTERY", "temperature_c")} AS temperature
    FROM stored_events
)
SELECT vehicle_id, {floor_to("event_time", 3_600_000)} AS hour_start_ms, count(*) AS event_count,
       count(*) FILTER (event_type = 'DIAGNOSTIC') AS diagnostics, avg(speed) AS avg_speed_kmh,
       max(speed) AS max_speed_kmh, min(soc) AS min_soc_percent,
       max(temperature) AS max_temperature_c
FROM readings GROUP BY ALL
"""

VEHICLE_TRIPS = f"""WITH {_POSITION_FIXES_CTE}, legs AS (
    SELECT *, coalesce(event_time - lag(event_time) OVER w > 300000, true) AS departs,
           2 * 6371000 * asin(least(1, sqrt(
               pow(sin(radians(latitude - lag(latitude) OVER w) / 2), 2)
               + cos(radians(latitude)) * cos(radians(lag(latitude) OVER w))
                 * pow(sin(radians(longitude - lag(longitude) OVER w) / 2), 2)))) AS leg_m
    FROM fixes WINDOW w AS {_BY_EVENT_TIME}
)
SELECT vehicle_id, trip_no, min(event_time) AS start_ms, max(event_time) AS end_ms,
       count(*) AS fixes, sum(if(departs, 0, leg_m)) AS distance_m
FROM (SELECT *, count(*) FILTER (departs) OVER {_BY_EVENT_TIME} AS trip_no FROM legs) GROUP BY ALL
"""

CHARGING_SESSIONS = f"""WITH readings AS (
    SELECT *, {_json_field_sql("charging", "'BOOLEAN'", "BOOLEAN")} AS charging,
           {_json_field_sql("soc_percent")} AS soc
    FROM stored_events WHERE event_type = 'BATTERY' AND event_time > 0 AND charging IS NOT NULL
), marked AS (
    SELECT *, charging AND NOT coalesce(
                  lag(charging) OVER w AND event_time - lag(event_time) OVER w <= 900000, false
              ) AS plugs_in
    FROM readings WINDOW w AS {_BY_EVENT_TIME}
)
SELECT vehicle_id, session_no, min(event_time) AS start_ms, max(event_time) AS end_ms,
       count(*) AS readings,
       first(soc ORDER BY event_time, event_id) FILTER (soc BETWEEN 0 AND 100) AS start_soc,
       last(soc ORDER BY event_time, event_id) FILTER (soc BETWEEN 0 AND 100) AS end_soc
FROM (SELECT *, count(*) FILTER (plugs_in) OVER {_BY_EVENT_TIME} AS session_no FROM marked)
WHERE charging GROUP BY ALL
"""

DIAGNOSTIC_CONTEXT = f"""WITH {_POSITION_FIXES_CTE}, diagnostics AS (
    SELECT event_id, vehicle_id, event_time, {_string_field_sql("code")} AS code,
           {_string_field_sql("severity")} AS severity
    FROM stored_events WHERE event_type = 'DIAGNOSTIC'
)
SELECT d.*, f.event_id AS fix_event_id, latitude, longitude,
       d.event_time - f.event_time AS fix_age_ms
FROM diagnostics d LEFT JOIN fixes f
  ON d.vehicle_id = f.vehicle_id AND f.event_time BETWEEN d.event_time - 300000 AND d.event_time
QUALIFY row_number() OVER (PARTITION BY d.event_id ORDER BY f.event_time DESC, f.event_id DESC) = 1
"""
