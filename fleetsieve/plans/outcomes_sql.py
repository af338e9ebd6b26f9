"""DuckDB SQL equivalents of the plans in `outcomes`."""

from fleetsieve.plans.rule_sql import (
    ARRIVAL_HOUR,
    WITH_CLASSIFIED,
    WITH_STARTS,
    floor_to,
    judged,
)

CLASSIFY_EVENTS = (
    f"{WITH_CLASSIFIED} SELECT envelope_id, status, watermark_ms FROM classified"
)

DUPLICATE_EVENTS = f"""{WITH_STARTS}
SELECT u.envelope_id, u.vehicle_id, u.event_id, s.envelope_id AS first_envelope_id,
       u.arrival_ms - s.arrival_ms AS delay_ms,
       row_number() OVER (PARTITION BY s.envelope_id ORDER BY u.arrival_ms, u.envelope_id)
           AS copy_no,
       u.event_time = f.event_time AS same_event_time
FROM usable u
ASOF JOIN starts s
  ON u.vehicle_id = s.vehicle_id AND u.event_id = s.event_id AND u.arrival_ms >= s.arrival_ms
JOIN usable f ON f.envelope_id = s.envelope_id
WHERE u.envelope_id <> f.envelope_id
"""

LATE_EVENTS = f"""{WITH_CLASSIFIED}
SELECT envelope_id, event_id, vehicle_id, event_type, event_time, watermark_ms,
       watermark_ms - event_time AS behind_ms
FROM classified WHERE status = 'LATE'
"""

VEHICLE_STATS_SNAPSHOTS = f"""{WITH_CLASSIFIED}, counted AS (
    SELECT envelope_id, vehicle_id, status,
           count(*) FILTER (status = 'OK') OVER so_far AS processed,
           count(*) FILTER (status = 'DUP') OVER so_far AS duplicates,
           count(*) FILTER (status = 'LATE') OVER so_far AS late
    FROM classified
    WINDOW so_far AS (PARTITION BY vehicle_id ORDER BY arrival_ms, envelope_id)
)
SELECT envelope_id, vehicle_id, processed, duplicates, late,
       concat('[STATS] vehicle=', vehicle_id, ' processed=', processed,
              ' duplicates=', duplicates, ' late=', late) AS stats_line
FROM counted WHERE status = 'OK' AND (processed + duplicates + late) % 100 = 0
"""

REPLAY_STABILITY = f"""{WITH_CLASSIFIED}, {judged("replayed", floor_to("arrival_ms", 600_000))}
SELECT envelope_id, {floor_to("c.arrival_ms", 600_000)} AS slice_start_ms, c.status,
       r.status AS replay_status,
       r.status = 'OK'
           AND c.event_id NOT IN (SELECT event_id FROM classified WHERE status = 'OK') AS adds_row
FROM classified c JOIN replayed r USING (envelope_id)
WHERE c.status <> r.status
"""

ACCEPTED_EVENTS = f"""{WITH_CLASSIFIED}
SELECT envelope_id, event_id, vehicle_id, event_time, ingest_time, schema_version, event_type,
       watermark_ms, if(watermark_ms > 0, event_time - watermark_ms + 45000, NULL) AS margin_ms
FROM classified WHERE status = 'OK'
"""

PIPELINE_COUNTERS = f"""{WITH_CLASSIFIED}
SELECT source_partition, count(*) AS events_received,
       count(*) FILTER (status = 'OK') AS events_processed,
       count(*) FILTER (status = 'DUP') AS events_duplicate,
       count(*) FILTER (status = 'LATE') AS events_late,
       count(*) FILTER (status = 'DLQ') AS events_dlq
FROM classified GROUP BY ROLLUP (source_partition) HAVING count(*) > 0
"""

FLEET_RELIABILITY = f"""{WITH_CLASSIFIED}, counted AS (
    SELECT *, count(*) FILTER (status = 'LATE') OVER (PARTITION BY vehicle_id) AS own_late
    FROM classified WHERE status <> 'DLQ'
)
SELECT v.vehicle_id IS NOT NULL AS registered, fleet, count(DISTINCT c.vehicle_id) AS vehicle_count,
       count(*) FILTER (status = 'OK') AS processed,
       count(*) FILTER (status = 'DUP') AS duplicates,
       count(*) FILTER (status = 'LATE') AS late,
       late / (processed + late) AS late_share,
       first(c.vehicle_id ORDER BY own_late DESC, c.vehicle_id) FILTER (own_late > 0)
           AS most_late_vehicle_id
FROM counted c LEFT JOIN vehicles v ON c.vehicle_id = v.vehicle_id
GROUP BY 1, 2
"""

HOURLY_SERVICE_LEVELS = f"""{WITH_CLASSIFIED}, hours AS (
    SELECT {ARRIVAL_HOUR} AS hour_start_ms,
           [avg((status = 'DLQ')::INT),
            avg((status = 'DUP')::INT) FILTER (is_usable),
            avg((status = 'LATE')::INT) FILTER (status IN ('OK', 'LATE')),
            max(arrival_ms - watermark_ms) FILTER (is_usable),
            max(watermark_ms - arrival_ms) FILTER (is_usable)] AS measures
    FROM classified GROUP BY 1
), indicators AS (
    SELECT hour_start_ms,
           unnest(['dead_share', 'duplicate_share', 'late_share', 'max_watermark_lag_ms',
                   'max_watermark_lead_ms']) AS indicator,
           unnest(measures) AS measured,
           unnest([0.04, 0.10, 0.06, 120000, 0])::DOUBLE AS target
    FROM hours
)
SELECT *, coalesce(measured <= target, true) AS met FROM indicators
"""
