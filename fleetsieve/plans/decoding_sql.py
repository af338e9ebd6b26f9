"""DuckDB SQL equivalents of the `decoding` plans."""

from fleetsieve.plans.rule_sql import WITH_USABLE

SCHEMA_VERSION_ROLLOUT = f"""{WITH_USABLE}
SELECT event_type, schema_version, count(*) AS messages,
       count(DISTINCT vehicle_id) AS vehicle_count,
       count(DISTINCT vehicle_id) FILTER (event_time = newest) AS current_vehicles,
       min(arrival_ms) AS first_arrival_ms, max(arrival_ms) AS last_arrival_ms
FROM (SELECT *, max(event_time) OVER (PARTITION BY vehicle_id, event_type) AS newest FROM usable)
GROUP BY ALL
"""
