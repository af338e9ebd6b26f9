"""Classify each envelope as a dead letter, a duplicate, late or accepted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from fleetsieve.functions.rules import is_late, is_usable, compute_watermark
from fleetsieve.operators.decode import decode
from fleetsieve.operators.dedup import (
    flag_duplicates,
    find_period_starts,
    build_occurrences,
)
from fleetsieve.operators.ordering import Ordering, running_max
from fleetsieve.operators.skew import KeySample
from fleetsieve.policy import DEFAULT_POLICY, DLQ, DUP, LATE, OK, Policy
from fleetsieve.schemas import ARRIVAL_ORDER, DEDUP_KEY, RULE_COLUMNS
from fleetsieve.workspace import stage


def classify(
    envelopes: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    *,
    remembered: DataFrame | None = None,
    watermark_ms: int | None = None,
    separately_by: Sequence[str] = (),
    sample: KeySample | None = None,
) -> DataFrame:
    """Add `watermark_ms` and `status`, as if processing envelopes sequentially in arrival order.

    The first matching status applies:

    * DLQ: the type is PARSE_ERROR or a required field is null. These rows do not affect others.
    * DUP: the vehicle's event ID is still in the dedup state, which tracks OK and LATE rows.
    * LATE: the event time lags a positive watermark by more than the grace period.
    * OK: all other rows.

    A row's watermark lags the maximum event time of all preceding usable rows, across vehicles.
    Filter the result rather than the input, since any row can advance the watermark. A few input
    columns are scanned several times, so `stage` the input if it is expensive to compute.

    Args:
        remembered: Open dedup periods from earlier input, as (vehicle_id, event_id, since_ms).
        watermark_ms: The watermark carried over from earlier input.
        separately_by: Columns whose groups are classified as independent streams.
        sample: An optional precomputed sample of the envelopes' keys and arrival order.
    """
    keys = (*separately_by, *DEDUP_KEY)
    sample = sample or KeySample.draw(envelopes, keys, ARRIVAL_ORDER)
    if separately_by:
        arrival_ordering = Ordering.sampled(envelopes, separately_by, ARRIVAL_ORDER)
    else:
        arrival_ordering = Ordering.from_sample(sample.without_keys())

    occurrences = build_occurrences(envelopes, keys, remembered)
    columns = (*separately_by, *ARRIVAL_ORDER)
    flag_overrides = find_period_starts(
        occurrences, sample, policy.retention_ms, columns, rare_only=True
    )
    row_watermark = when(is_usable(), compute_watermark(col("event_time"), policy))
    with_watermark = envelopes.withColumn("_mark", row_watermark)
    max_watermark = running_max(col("_mark"))
    flagged = flag_duplicates(
        with_watermark,
        flag_overrides,
        sample,
        arrival_ordering,
        watermark_ms=max_watermark.before(),
    )
    watermark = greatest("watermark_ms", lit(watermark_ms))
    return flagged.select(
        *envelopes.columns,
        watermark.alias("watermark_ms"),
        envelope_status(col("is_duplicate"), watermark, policy).alias("status"),
    )


def classify_deliveries(
    deliveries: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Decode each raw message once and classify it, keeping only the columns the rule reads."""
    return classify(stage(decode(deliveries).select(*RULE_COLUMNS), "decoded"), policy)


def envelope_status(is_duplicate: Column, watermark: Column, policy: Policy) -> Column:
    """Return an envelope's status at a given watermark. `is_duplicate` is null for dead letters."""
    return (
        when(is_duplicate.isNull(), DLQ)
        .when(is_duplicate, DUP)
        .when(is_late(col("event_time"), watermark, policy), LATE)
        .otherwise(OK)
    )
