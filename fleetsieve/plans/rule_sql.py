"""The classification rule in DuckDB SQL, as common table expressions for the other SQL modules."""

USABLE_CTE = """usable AS (
    SELECT * FROM envelopes
    WHERE event_type <> 'PARSE_ERROR' AND event_id IS NOT NULL AND vehicle_id IS NOT NULL
)"""
PRECEDING_ROWS_WINDOW = (
    "ORDER BY arrival_ms, envelope_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


def floor_to(expr: str, multiple: int | str) -> str:
    return f"({expr} - ({expr} % {multiple} + {multiple}) % {multiple})"


def period_starts_cte(name: str, retention_ms: int = 300_000, scope: str = "0") -> str:
    """Build the CTE `name`: usable envelopes that start a deduplication period, per `scope`."""
    return f"""{name}_sightings AS (
    SELECT {scope} AS scope, vehicle_id, event_id, arrival_ms, min(envelope_id) AS envelope_id,
           arrival_ms + {retention_ms} AS expiry_ms
    FROM usable GROUP BY ALL
), {name}_links AS (
    SELECT s.*, n.envelope_id AS next_id
    FROM {name}_sightings s ASOF LEFT JOIN {name}_sightings n
      ON s.scope = n.scope AND s.vehicle_id = n.vehicle_id AND s.event_id = n.event_id
     AND s.expiry_ms <= n.arrival_ms
), {name} AS (
    SELECT * FROM (
        SELECT * FROM {name}_links
        QUALIFY row_number() OVER (PARTITION BY scope, vehicle_id, event_id ORDER BY arrival_ms) = 1
    )
    UNION ALL
    SELECT n.* FROM {name} s JOIN {name}_links n ON n.envelope_id = s.next_id
)"""


def judged(name: str, scope: str = "0") -> str:
    """Build the CTE `name`: envelopes with prior max event time (`newest`), watermark, status."""
    return f"""{period_starts_cte(f"{name}_starts", scope=scope)}, {name}_seen AS (
    SELECT *, max(event_time) FILTER (is_usable)
                  OVER (PARTITION BY {scope} {PRECEDING_ROWS_WINDOW}) AS newest
    FROM (SELECT *, envelope_id IN (SELECT envelope_id FROM usable) AS is_usable FROM envelopes)
), {name} AS (
    SELECT *, newest - 30001 AS watermark_ms,
           CASE WHEN NOT is_usable THEN 'DLQ'
                WHEN envelope_id NOT IN (SELECT envelope_id FROM {name}_starts) THEN 'DUP'
                WHEN newest > 30001 AND event_time < newest - 75001 THEN 'LATE'
                ELSE 'OK' END AS status
    FROM {name}_seen
)"""


WITH_USABLE = f"WITH RECURSIVE {USABLE_CTE}"
WITH_STARTS = f"{WITH_USABLE}, {period_starts_cte('starts')}"
WITH_CLASSIFIED = f"{WITH_USABLE}, {judged('classified')}"
ARRIVAL_HOUR = floor_to("arrival_ms", 3_600_000)
ARRIVAL_MINUTE = floor_to("arrival_ms", 60_000)
