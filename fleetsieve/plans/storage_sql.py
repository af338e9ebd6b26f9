"""DuckDB SQL equivalents of the plans in `storage`."""

from fleetsieve.plans.rule_sql import ARRIVAL_MINUTE, WITH_CLASSIFIED, floor_to

_WITH_LOADED = f"""{WITH_CLASSIFIED}, inserted AS (
    SELECT * FROM classified ANTI JOIN stored_events USING (event_id) WHERE status = 'OK'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_ms, envelope_id) = 1
), loaded AS (
    SELECT event_id, vehicle_id, event_time, envelope_id FROM inserted
    UNION ALL SELECT event_id, vehicle_id, event_time, NULL FROM stored_events
)"""

STORED_ROW_GROWTH = f"""{_WITH_LOADED}, minutes AS (
    SELECT {ARRIVAL_MINUTE} AS minute_start_ms, count(*) FILTER (status = 'OK') AS offered,
           count(*) FILTER (envelope_id IN (SELECT envelope_id FROM inserted)) AS new_rows
    FROM classified GROUP BY 1
)
SELECT *, ((SELECT count(*) FROM stored_events) + sum(new_rows) OVER (ORDER BY minute_start_ms))
              ::BIGINT AS total_rows
FROM minutes
"""

ACCEPTED_NOT_STORED = f"""{_WITH_LOADED}
SELECT c.envelope_id, event_id, c.vehicle_id,
       CASE WHEN k.envelope_id IS NULL THEN 'already_stored'
            WHEN k.vehicle_id <> c.vehicle_id THEN 'other_vehicle'
            ELSE 'expired_repeat' END AS reason,
       k.vehicle_id AS kept_vehicle_id, k.event_time AS kept_event_time
FROM classified c JOIN loaded k USING (event_id)
WHERE status = 'OK' AND c.envelope_id IS DISTINCT FROM k.envelope_id
"""

LATE_EVENT_BACKFILL = f"""{_WITH_LOADED}, backfilled AS (
    SELECT * FROM classified ANTI JOIN loaded USING (event_id) WHERE status = 'LATE'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_ms, envelope_id) = 1
), target AS (
    SELECT vehicle_id, event_time, false AS added FROM loaded
    UNION ALL SELECT vehicle_id, event_time, true FROM backfilled
)
SELECT vehicle_id, {floor_to("event_time", 3_600_000)} AS hour_start_ms,
       count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
       count(*) AS rows_after
FROM target GROUP BY ALL HAVING rows_added > 0
"""

STORE_COMPACTION = """
SELECT CASE WHEN event_time BETWEEN 1 AND 253402300799999
            THEN strftime(epoch_ms(event_time), '%Y-%m-%d') ELSE 'invalid' END AS event_day,
       event_type, count(*) AS event_count, count(DISTINCT vehicle_id) AS vehicle_count,
       min(event_time) AS min_event_time, max(event_time) AS max_event_time,
       sum(strlen(payload_json))::BIGINT AS payload_bytes
FROM stored_events GROUP BY ALL
"""
