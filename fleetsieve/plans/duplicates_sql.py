"""DuckDB SQL equivalents of the `duplicates` plans."""

from fleetsieve.plans.rule_sql import (
    WITH_STARTS,
    WITH_USABLE,
    floor_to,
    period_starts_cte,
)

_RETENTIONS = (1_000, 10_000, 60_000, 300_000, 900_000, 3_600_000)
_PERIOD_COUNTS = " UNION ALL ".join(
    f"SELECT {ttl}::BIGINT AS ttl_ms, count(*) AS periods FROM starts_{ttl}"
    for ttl in _RETENTIONS
)

DEDUP_STATE_SNAPSHOT = f"""{WITH_STARTS}
SELECT vehicle_id, event_id, s.envelope_id AS first_envelope_id, expiry_ms,
       count(*) - 1 AS suppressed
FROM starts s JOIN usable u USING (vehicle_id, event_id)
WHERE u.arrival_ms >= s.arrival_ms AND expiry_ms > (SELECT max(arrival_ms) FROM envelopes)
GROUP BY ALL
"""

DEDUP_STATE_SIZE = f"""{WITH_STARTS}, changes AS (
    SELECT {floor_to("at_ms", 60_000)} AS minute_start_ms, count(*) FILTER (adds) AS added,
           count(*) FILTER (NOT adds) AS expired
    FROM (SELECT unnest([arrival_ms, expiry_ms]) AS at_ms, unnest([true, false]) AS adds
          FROM starts)
    GROUP BY ALL
), live AS (
    SELECT minute_start_ms, vehicle_id, count(*) AS ids
    FROM changes JOIN starts
      ON arrival_ms < minute_start_ms + 60000 AND expiry_ms >= minute_start_ms + 60000
    GROUP BY ALL
)
SELECT minute_start_ms, added, expired, coalesce(sum(ids), 0)::BIGINT AS live_ids,
       coalesce(max(ids), 0) AS max_vehicle_ids
FROM changes LEFT JOIN live USING (minute_start_ms) GROUP BY ALL
"""

DEDUP_TTL_SWEEP = f"""{WITH_USABLE},
{", ".join(period_starts_cte(f"starts_{ttl}", ttl) for ttl in _RETENTIONS)}, counts AS (
    SELECT ttl_ms,
           (SELECT count(*) - count(DISTINCT (vehicle_id, event_id)) FROM usable) AS repeats,
           (SELECT count(*) FROM usable) - periods AS suppressed
    FROM ({_PERIOD_COUNTS})
)
SELECT *, repeats - suppressed AS passed_repeats,
       suppressed / nullif(repeats, 0) AS suppression_rate
FROM counts
"""

DUPLICATE_KEY_AUDIT = f"""{WITH_USABLE}, pool AS (
    SELECT event_id, vehicle_id, event_time, arrival_ms FROM usable
    UNION ALL SELECT event_id, vehicle_id, event_time, NULL FROM stored_events
)
SELECT event_id, count(*) - count(arrival_ms) AS stored_copies, count(arrival_ms) AS feed_copies,
       count(DISTINCT vehicle_id) AS vehicle_count, count(DISTINCT event_time) AS event_time_count,
       min(arrival_ms) AS first_arrival_ms, max(arrival_ms) AS last_arrival_ms
FROM pool GROUP BY event_id HAVING count(*) > 1
"""

SHARED_ID_VEHICLE_GROUPS = f"""{WITH_USABLE}, carriers AS (
    SELECT *, min(vehicle_id) OVER (PARTITION BY event_id) AS hub
    FROM (SELECT DISTINCT vehicle_id, event_id FROM usable)
    QUALIFY count(*) OVER (PARTITION BY event_id) > 1
), links AS (
    SELECT vehicle_id AS a, hub AS b FROM carriers UNION SELECT hub, vehicle_id FROM carriers
), reach AS (
    SELECT DISTINCT hub AS origin, hub AS vehicle_id FROM carriers
    UNION SELECT origin, b FROM reach JOIN links ON a = vehicle_id
), labels AS (
    SELECT vehicle_id, min(origin) AS group_id FROM reach GROUP BY vehicle_id
)
SELECT vehicle_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, shared_ids
FROM labels JOIN (SELECT vehicle_id, count(*) AS shared_ids FROM carriers GROUP BY ALL)
USING (vehicle_id)
"""
