"""Declared schemas of the input tables. All times are epoch milliseconds in UTC."""

# The documented payload fields of each event type, with their JSON types.
PAYLOAD_FIELDS = {
    "LOCATION": {
        "latitude": "number",
        "longitude": "number",
        "altitude": "number",
        "heading": "number",
    },
    "BATTERY": {
        "soc_percent": "number",
        "voltage": "number",
        "temperature_c": "number",
        "charging": "boolean",
    },
    "SPEED": {"speed_kmh": "number", "acceleration": "number"},
    "DIAGNOSTIC": {"code": "string", "severity": "string", "description": "string"},
}
FIELD_KINDS = {
    name: kind for fields in PAYLOAD_FIELDS.values() for name, kind in fields.items()
}

_SQL_TYPES = {"number": "double", "boolean": "boolean", "string": "string"}
_PAYLOAD = ", ".join(
    f"{name}: {_SQL_TYPES[kind]}" for name, kind in FIELD_KINDS.items()
)

TABLE_SCHEMAS = {
    "deliveries": (
        "delivery_id bigint, source_partition int, arrival_ms bigint, msg_key string, "
        "msg_value string"
    ),
    "envelopes": (
        "envelope_id bigint, source_partition int, arrival_ms bigint, event_id string, "
        "vehicle_id string, event_time bigint, ingest_time bigint, schema_version string, "
        f"event_type string, payload struct<{_PAYLOAD}>"
    ),
    "stored_events": (
        "event_id string, vehicle_id string, event_time bigint, ingest_time bigint, "
        "event_type string, payload_json string"
    ),
    "producer_log": (
        "send_id bigint, producer_id bigint, sent_ms bigint, vehicle_id string, fault string, "
        "delivery_id bigint"
    ),
    "dead_letters": "letter_id bigint, dlq_partition int, arrival_ms bigint, msg_value string",
    "job_log": "line_id bigint, task_id bigint, logged_ms bigint, log_line string",
    "metric_samples": "task_id bigint, metric string, scrape_ms bigint, reading double",
    "sink_writes": (
        "batch_id bigint, attempt int, task_id bigint, started_ms bigint, finished_ms bigint, "
        "batch_rows int, outcome string"
    ),
    "vehicles": "vehicle_id string, fleet string, home_latitude double, home_longitude double",
    "payload_fields": (
        "event_type string, field_name string, json_kind string, min_value double, "
        "max_value double"
    ),
}

# Unique sort key that defines the total order in which messages are classified.
ARRIVAL_ORDER = ("arrival_ms", "envelope_id")
# Events are deduplicated per vehicle, while the event store is keyed by event_id alone.
DEDUP_KEY = ("vehicle_id", "event_id")
# The only columns required for classification.
RULE_COLUMNS = (*ARRIVAL_ORDER, *DEDUP_KEY, "event_time", "event_type")
# Envelope fields excluding the payload, in serialization order.
HEADER_COLUMNS = (
    "event_id",
    "vehicle_id",
    "event_time",
    "ingest_time",
    "schema_version",
    "event_type",
)
STORED_COLUMNS = (
    "event_id",
    "vehicle_id",
    "event_time",
    "ingest_time",
    "event_type",
    "payload_json",
)
