"""Event statuses and the time thresholds used to assign them."""

from dataclasses import dataclass

OK = "OK"
LATE = "LATE"
DUP = "DUP"
DLQ = "DLQ"
STATUSES = (OK, LATE, DUP, DLQ)


@dataclass(frozen=True)
class Policy:
    """Watermark, lateness and deduplication settings, in milliseconds.

    Attributes:
        watermark_delay_ms: How far the watermark lags the maximum event time.
        grace_ms: Allowed lateness: how far behind the watermark an event is still accepted.
        retention_ms: Deduplication TTL for each vehicle and event ID pair.
        idle_after_ms: Idle timeout after which a source partition is excluded from the
            partition-aware watermark.
    """

    watermark_delay_ms: int = 30_000
    grace_ms: int = 45_000
    retention_ms: int = 300_000
    idle_after_ms: int = 10_000

    def __post_init__(self) -> None:
        if self.watermark_delay_ms < 0 or self.grace_ms < 0:
            raise ValueError("watermark_delay_ms and grace_ms must not be negative")
        if self.retention_ms <= 0 or self.idle_after_ms <= 0:
            raise ValueError("retention_ms and idle_after_ms must be positive")

    @property
    def watermark_lag_ms(self) -> int:
        """Lag from the maximum event time to the watermark, the last time considered complete."""
        return self.watermark_delay_ms + 1

    @property
    def tolerated_lag_ms(self) -> int:
        """Largest lag behind the maximum event time at which an event is still accepted."""
        return self.watermark_lag_ms + self.grace_ms


DEFAULT_POLICY = Policy()
