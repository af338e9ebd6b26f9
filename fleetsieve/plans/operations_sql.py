"""DuckDB SQL equivalents of the `operations` plans."""

from fleetsieve.plans.rule_sql import ARRIVAL_HOUR, WITH_USABLE, floor_to

_WITH_LINES = r"""WITH matches AS (
    SELECT line_id, logged_ms,
           regexp_extract(
               log_line,
               '^(?:\d+> )?\[(OK|LATE|DUP)\] ([^ ]{0,8}) vehicle=([^\r\n]*) time=(-?\d{1,18})$',
               ['kind', 'prefix', 'vehicle', 'time']
           ) AS audit,
           regexp_extract(
               log_line,
               '^(?:\d+> )?\[(STATS)\] vehicle=([^\r\n]*) processed=(\d{1,18}) '
                   || 'duplicates=(\d{1,18}) late=(\d{1,18})$',
               ['kind', 'vehicle', 'processed', 'duplicates', 'late']
           ) AS stats
    FROM (SELECT DISTINCT * FROM job_log)
), lines AS (
    SELECT line_id, logged_ms,
           coalesce(nullif(audit.kind, ''), nullif(stats.kind, ''), 'OTHER') AS kind,
           CASE WHEN audit.kind <> '' THEN audit.prefix END AS id_prefix,
           CASE WHEN audit.kind <> '' THEN audit.vehicle
                WHEN stats.kind <> '' THEN stats.vehicle END AS vehicle_id,
           try_cast(audit.time AS BIGINT) AS event_time,
           try_cast(stats.processed AS BIGINT) AS processed,
           try_cast(stats.duplicates AS BIGINT) AS duplicates,
           try_cast(stats.late AS BIGINT) AS late
    FROM matches
)"""

_WITH_SAMPLES = """WITH samples AS (
    SELECT *, lag(reading) OVER series AS count_before, lag(scrape_ms) OVER series AS last_before_ms
    FROM (SELECT DISTINCT * FROM metric_samples)
    WHERE metric IN ('events_processed', 'events_duplicate', 'events_late', 'events_dlq')
      AND isfinite(reading) AND reading >= 0
    WINDOW series AS (PARTITION BY task_id, metric ORDER BY scrape_ms)
)"""


def _percentile_sql(percentile: int) -> str:
    return f"list_sort(list(latency))[(count(latency) * {percentile} + 99) // 100] AS p{percentile}_ms"


AUDIT_LOG_PARSE = f"{_WITH_LINES} SELECT * EXCLUDE (logged_ms) FROM lines"

AUDIT_STORE_RECONCILIATION = f"""{_WITH_LINES}
SELECT id_prefix, vehicle_id, event_time, count(*) AS times_printed,
       min(logged_ms) AS first_logged_ms, max(logged_ms) AS last_logged_ms
FROM lines
ANTI JOIN (SELECT left(event_id, 8) AS id_prefix, vehicle_id, event_time FROM stored_events)
USING (id_prefix, vehicle_id, event_time)
WHERE kind = 'OK' GROUP BY ALL
"""

COUNTER_TOTALS = f"""{_WITH_SAMPLES}, moments AS (
    SELECT DISTINCT metric, {floor_to("(scrape_ms + 59999)", 60_000)} AS at_ms FROM samples
), latest AS (
    SELECT metric, at_ms, task_id, arg_max(reading, scrape_ms) AS reading
    FROM moments JOIN samples USING (metric)
    WHERE scrape_ms > at_ms - 300000 AND scrape_ms <= at_ms GROUP BY ALL
)
SELECT metric, at_ms, count(*) AS tasks, trunc(sum(reading))::BIGINT AS total
FROM latest GROUP BY ALL
"""

COUNTER_RATES = f"""{_WITH_SAMPLES}
SELECT metric, {floor_to("scrape_ms", 60_000)} AS minute_start_ms,
       sum(if(reading < count_before, reading, coalesce(reading - count_before, 0))) AS increase,
       increase / 60 AS per_second, count(*) FILTER (reading < count_before) AS resets
FROM samples GROUP BY 1, 2
"""

RESTART_RECOVERY_TIME = f"""{_WITH_SAMPLES}, restarts AS (
    SELECT task_id, scrape_ms AS reset_ms, last_before_ms, count_before,
           (SELECT min(later.scrape_ms) FROM samples later
            WHERE later.task_id = s.task_id AND later.metric = s.metric
              AND later.scrape_ms >= s.scrape_ms AND later.reading > 0) AS resumed_ms
    FROM samples s WHERE metric = 'events_processed' AND reading < count_before
)
SELECT *, resumed_ms - last_before_ms AS recovery_ms FROM restarts
"""

SINK_WRITE_LATENCY = f"""WITH batches AS (
    SELECT min(started_ms) AS start_ms, count(*) AS tries,
           first(finished_ms ORDER BY attempt) FILTER (outcome = 'ok') AS end_ms,
           first(batch_rows ORDER BY attempt) FILTER (outcome = 'ok') AS written
    FROM (SELECT DISTINCT * FROM sink_writes) GROUP BY batch_id
)
SELECT {floor_to("start_ms", 3_600_000)} AS hour_start_ms, count(*) AS batches,
       sum(tries)::BIGINT AS attempts, count(*) - count(written) AS unwritten,
       coalesce(sum(written), 0)::BIGINT AS rows_written, {_percentile_sql(50)}, {_percentile_sql(95)},
       max(latency) AS max_ms
FROM (SELECT *, CASE WHEN end_ms >= start_ms THEN end_ms - start_ms END AS latency FROM batches)
GROUP BY 1
"""

LATENCY_PROFILE = f"""{WITH_USABLE}, latencies AS (
    SELECT event_type, unnest(['event_to_ingest', 'ingest_to_arrival', 'end_to_end']) AS stage,
           unnest([ingest_time - event_time, arrival_ms - ingest_time, arrival_ms - event_time])
               AS latency
    FROM usable WHERE event_time > 0 AND ingest_time > 0
)
SELECT event_type, stage, count(*) AS samples, min(latency) AS min_ms, {_percentile_sql(50)},
       {_percentile_sql(95)}, {_percentile_sql(99)}, max(latency) AS max_ms, avg(latency) AS avg_ms
FROM latencies GROUP BY event_type, stage
"""

PARTITION_SKEW = f"""WITH by_key AS (
    SELECT {ARRIVAL_HOUR} AS hour_start_ms, source_partition, msg_key, count(*) AS n
    FROM deliveries GROUP BY ALL
)
SELECT hour_start_ms, source_partition, sum(n)::BIGINT AS messages,
       sum(n) / sum(sum(n)) OVER (PARTITION BY hour_start_ms) AS hour_share,
       coalesce(sum(n) FILTER (msg_key IS NULL), 0)::BIGINT AS null_keys,
       count(msg_key) AS distinct_keys,
       first(msg_key ORDER BY n DESC, msg_key) FILTER (msg_key IS NOT NULL) AS top_key,
       coalesce(max(n) FILTER (msg_key IS NOT NULL), 0) AS top_key_messages
FROM by_key GROUP BY hour_start_ms, source_partition
"""

PARTITION_STALLS = f"""
SELECT source_partition,
       lag(arrival_ms) OVER (PARTITION BY source_partition ORDER BY arrival_ms) AS last_before_ms,
       arrival_ms AS resumed_ms, arrival_ms - last_before_ms AS silence_ms,
       count(*) OVER (PARTITION BY source_partition, {floor_to("arrival_ms", 1000)})
           AS burst_messages
FROM deliveries QUALIFY silence_ms > 10000
"""
