"""DuckDB SQL equivalents of the plans in `watermarks`."""

from fleetsieve.plans.rule_sql import (
    ARRIVAL_MINUTE,
    PRECEDING_ROWS_WINDOW,
    WITH_CLASSIFIED,
    WITH_USABLE,
    floor_to,
)

_WATERMARK_SOURCES_CTE = f"""setters AS (
    SELECT * FROM usable
    QUALIFY coalesce(event_time > max(event_time) OVER ({PRECEDING_ROWS_WINDOW}), true)
)"""

_TICKS_CTE = f"""seconds AS (
    SELECT source_partition, {floor_to("arrival_ms", 1000)} + 1000 AS tick_ms,
           max(event_time) AS newest, max(arrival_ms) AS last_ms
    FROM usable GROUP BY ALL
), marks AS (
    SELECT *, max(newest) OVER (PARTITION BY source_partition ORDER BY tick_ms) - 30001 AS mark
    FROM seconds
), seen AS (
    SELECT tick_ms, source_partition
    FROM (SELECT DISTINCT tick_ms FROM seconds)
    JOIN (SELECT source_partition, min(tick_ms) AS since FROM seconds GROUP BY ALL)
      ON since <= tick_ms
), standing AS (
    SELECT s.*, mark, last_ms >= s.tick_ms - 10000 AS active
    FROM seen s ASOF JOIN marks m
      ON s.source_partition = m.source_partition AND s.tick_ms >= m.tick_ms
), ticks AS (
    SELECT tick_ms, (count(*) FILTER (active))::INT AS active_partitions,
           (count(*) FILTER (NOT active))::INT AS idle_partitions,
           first(source_partition ORDER BY mark, source_partition) FILTER (active)
               AS slowest_partition,
           max(min(mark) FILTER (active)) OVER (ORDER BY tick_ms) AS watermark_ms,
           max(mark) AS global_watermark_ms
    FROM standing GROUP BY tick_ms
)"""

WATERMARK_ADVANCES = f"""{WITH_USABLE}, {_WATERMARK_SOURCES_CTE}
SELECT envelope_id, vehicle_id, arrival_ms, event_time - 30001 AS watermark_ms,
       event_time - lag(event_time) OVER (ORDER BY event_time) AS step_ms,
       arrival_ms - lag(arrival_ms) OVER (ORDER BY event_time) AS stood_ms
FROM setters
"""

WATERMARK_LAG = f"""{WITH_USABLE}, lags AS (
    SELECT arrival_ms, arrival_ms - (max(event_time) OVER ({PRECEDING_ROWS_WINDOW}) - 30001) AS lag
    FROM usable
)
SELECT {ARRIVAL_MINUTE} AS minute_start_ms, count(*) AS samples, min(lag) AS min_lag_ms,
       max(lag) AS max_lag_ms, avg(lag) AS avg_lag_ms
FROM lags WHERE lag IS NOT NULL GROUP BY ALL
"""

WATERMARK_IDLE_PARTITIONS = f"{WITH_USABLE}, {_TICKS_CTE} SELECT * FROM ticks"

LATE_BY_PARTITION_WATERMARK = f"""{WITH_CLASSIFIED}, {_TICKS_CTE}
SELECT envelope_id, t.watermark_ms,
       CASE WHEN c.status IN ('DLQ', 'DUP') THEN c.status
            WHEN t.watermark_ms > 0 AND event_time < t.watermark_ms - 45000 THEN 'LATE'
            ELSE 'OK' END AS status,
       c.status AS global_status
FROM classified c ASOF LEFT JOIN ticks t ON c.arrival_ms >= t.tick_ms
"""

LATENESS_THRESHOLD_SWEEP = f"""{WITH_CLASSIFIED}, peaks AS (
    SELECT arrival_ms, max(max(event_time)) OVER (ORDER BY arrival_ms) AS peak
    FROM usable GROUP BY arrival_ms
), refreshed AS (
    SELECT *, {floor_to("arrival_ms", "greatest(refresh_ms, 1)")} AS refreshed_ms
    FROM (SELECT *, unnest([0, 3000, 30000]) AS refresh_ms FROM classified)
    WHERE status IN ('OK', 'LATE')
), visible AS (
    SELECT refresh_ms, event_time, if(refresh_ms = 0, newest, peak) AS seen
    FROM refreshed r ASOF LEFT JOIN peaks p ON r.refreshed_ms > p.arrival_ms
), settings AS (
    SELECT delay_ms, unnest([0, 3000, 30000])::BIGINT AS refresh_ms
    FROM (SELECT unnest([0, 10000, 30000, 60000, 120000])::BIGINT AS delay_ms)
)
SELECT delay_ms, refresh_ms, count(event_time) AS judged,
       count(*) FILTER (seen - delay_ms - 1 > greatest(0, event_time + 45000)) AS late,
       late / nullif(judged, 0) AS late_share
FROM settings LEFT JOIN visible USING (refresh_ms) GROUP BY delay_ms, refresh_ms
"""

WATERMARK_DELAY_TUNING = f"""{WITH_CLASSIFIED}, needs AS (
    SELECT greatest(0, least(newest - 1, newest - event_time - 45001)) AS needed
    FROM classified WHERE status IN ('OK', 'LATE')
), targets AS (
    SELECT unnest([1, 2, 5, 10]) AS target_percent, count(*) AS judged,
           list(needed ORDER BY needed DESC) AS ranked
    FROM needs
), answers AS (
    SELECT target_percent, coalesce(ranked[judged * target_percent // 100 + 1], 0) AS delay_ms,
           judged
    FROM targets
)
SELECT *, (SELECT count(*) FROM needs WHERE needed > delay_ms) AS late FROM answers
"""

FAST_CLOCK_BLAME = f"""{WITH_CLASSIFIED}, {_WATERMARK_SOURCES_CTE}
SELECT s.vehicle_id, count(*) AS victims, count(DISTINCT v.vehicle_id) AS victim_vehicles,
       count(DISTINCT s.envelope_id) AS culprit_events,
       max(s.event_time - s.arrival_ms) AS max_ahead_ms
FROM classified v JOIN setters s ON s.event_time = v.newest
WHERE v.status = 'LATE' AND v.event_time >= v.arrival_ms - 75001
GROUP BY s.vehicle_id
"""

CLOCK_DRIFT_FIT = f"""{WITH_USABLE}, points AS (
    SELECT vehicle_id, {floor_to("arrival_ms", 300_000)} AS x, max(ingest_time - arrival_ms) AS y
    FROM usable WHERE ingest_time > 0 GROUP BY ALL
), offsets AS (
    SELECT vehicle_id, count(*) AS points, list_sort(list(y))[(count(*) + 1) // 2] AS offset_ms
    FROM points GROUP BY vehicle_id HAVING count(*) >= 3
), drifts AS (
    SELECT a.vehicle_id,
           1e6 * list_sort(list((b.y - a.y) / (b.x - a.x)))[(count(*) + 1) // 2] AS drift_ppm
    FROM points a JOIN points b ON a.vehicle_id = b.vehicle_id AND a.x < b.x GROUP BY a.vehicle_id
)
SELECT * FROM offsets JOIN drifts USING (vehicle_id)
"""
