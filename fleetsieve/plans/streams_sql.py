"""DuckDB SQL queries that reproduce the final results of the plans in `streams`."""

from fleetsieve.plans.rule_sql import (
    ARRIVAL_HOUR,
    ARRIVAL_MINUTE,
    WITH_CLASSIFIED,
    WITH_USABLE,
    floor_to,
)

_LAST_WATERMARK = "(SELECT max(event_time) - 30001 FROM usable)"


def _latest_reading_sql(event_type: str, *fields: str) -> str:
    finite_condition = " AND ".join(f"isfinite(payload.{field})" for field in fields)
    return f"""(
    SELECT * FROM usable WHERE event_type = '{event_type}' AND {finite_condition}
    QUALIFY row_number()
        OVER (PARTITION BY vehicle_id ORDER BY event_time DESC, arrival_ms, envelope_id) = 1
)"""


RAW_STREAM_LANDING = f"""
SELECT {ARRIVAL_HOUR} AS hour_start_ms, source_partition, count(*) AS messages,
       count(*) - count(msg_value) AS null_values, count(*) FILTER (msg_value = '') AS empty_values,
       coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes,
       min(arrival_ms) AS first_arrival_ms, max(arrival_ms) AS last_arrival_ms
FROM deliveries GROUP BY ALL
"""

AUDIT_LOG_JOB = rf"""{WITH_CLASSIFIED}
SELECT status,
       regexp_replace(
           concat('[', status, '] ', left(event_id, 8), ' vehicle=', vehicle_id,
                  ' time=', event_time),
           '[\r\n]', ' ', 'g'
       ) AS audit_line
FROM classified WHERE status <> 'DLQ'
"""

STREAM_DEDUP_TTL = f"""{WITH_CLASSIFIED}
SELECT envelope_id, vehicle_id, event_id, event_time, arrival_ms + 300000 AS expiry_ms
FROM classified WHERE status IN ('OK', 'LATE')
"""

STREAM_EVENT_TIME_WINDOWS = f"""{WITH_CLASSIFIED}
SELECT {floor_to("event_time", 60_000)} AS window_start_ms, event_type, count(*) AS event_count,
       count(DISTINCT vehicle_id) AS vehicle_count
FROM classified
WHERE status = 'OK' AND {_LAST_WATERMARK} > 0
  AND window_start_ms + 60000 <= {_LAST_WATERMARK} - 45000
GROUP BY ALL
"""

STREAM_REORDER_EVENTS = f"""{WITH_CLASSIFIED}
SELECT envelope_id, vehicle_id, event_time,
       row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time, arrival_ms, envelope_id)
           AS release_no
FROM classified
WHERE status = 'OK' AND {_LAST_WATERMARK} > 0 AND event_time < {_LAST_WATERMARK} - 45000
"""

STREAM_VEHICLE_STATE = f"""{WITH_USABLE}
SELECT vehicle_id, last_arrival_ms, p.event_time AS position_time,
       p.payload.latitude AS latitude, p.payload.longitude AS longitude,
       b.event_time AS battery_time, b.payload.soc_percent AS soc_percent,
       s.event_time AS speed_time, s.payload.speed_kmh AS speed_kmh
FROM (SELECT vehicle_id, max(arrival_ms) AS last_arrival_ms FROM usable GROUP BY vehicle_id)
LEFT JOIN {_latest_reading_sql("LOCATION", "latitude", "longitude")} p USING (vehicle_id)
LEFT JOIN {_latest_reading_sql("BATTERY", "soc_percent")} b USING (vehicle_id)
LEFT JOIN {_latest_reading_sql("SPEED", "speed_kmh")} s USING (vehicle_id)
"""

STREAM_DEAD_LETTER_RATE = f"""{WITH_USABLE}, windowed AS (
    SELECT {ARRIVAL_MINUTE} - 60000 * unnest(range(5)) AS window_start_ms, source_partition,
           envelope_id NOT IN (SELECT envelope_id FROM usable) AS is_dead
    FROM envelopes
)
SELECT window_start_ms, source_partition, count(*) AS messages, count(*) FILTER (is_dead) AS dead,
       dead / messages AS dead_share, dead * 25 > messages AS alert
FROM windowed GROUP BY window_start_ms, source_partition
"""

STREAM_CONNECTION_SESSIONS = """WITH gaps AS (
    SELECT *, arrival_ms - lag(arrival_ms) OVER (PARTITION BY msg_key ORDER BY arrival_ms) AS gap_ms
    FROM deliveries WHERE msg_key IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap_ms > 120000)
                  OVER (PARTITION BY msg_key ORDER BY arrival_ms) AS session_no
    FROM gaps
)
SELECT msg_key, min(arrival_ms) AS start_ms, max(arrival_ms) AS end_ms, count(*) AS messages,
       coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes
FROM numbered GROUP BY msg_key, session_no
HAVING max(arrival_ms) + 120000 < (SELECT max(arrival_ms) FROM deliveries)
"""

STREAM_SEND_MATCHING = """
SELECT send_id, producer_id,
       CASE WHEN s.delivery_id IS NULL THEN 'no_ack'
            WHEN arrival_ms IS NULL THEN 'overdue' ELSE 'delivered' END AS outcome,
       arrival_ms - sent_ms AS transit_ms
FROM (SELECT DISTINCT * FROM producer_log) s
LEFT JOIN deliveries d ON s.delivery_id = d.delivery_id AND abs(arrival_ms - sent_ms) <= 30000
"""
