"""Tests for the job with lagging or unevenly consumed partitions, and in wall-clock mode."""

import pytest

from fleetsieve import Policy, decode
from fleetsieve.plans import whole_job
from fleetsieve.reports.lateness import classify_by_partition
from fleetsieve.sources.tables import read_table
from fleetsieve.workspace import stage
from tests import one_by_one
from tests.made_up import T0, delivery, envelope
from tests.support import assert_rows_equal, collect_dicts, statuses


def make_partition_delivery(
    partition, delivery_id, arrival_ms, event_time=None, event_id=None
):
    row = envelope(
        delivery_id, arrival_ms, event_id or f"e{delivery_id}", "v1", event_time
    )
    return delivery(row | {"source_partition": partition})


def make_lagging_partition_log():
    """Build a log of about 3 messages/s where partition 1 lags a minute and partition 2 stalls."""
    partitions = [n % 2 if 30 < n < 120 else n % 3 for n in range(150)]
    delays = [
        60_000 * (p == 1) + 140_000 * (n % 7 == 6) for n, p in enumerate(partitions)
    ]
    return [
        make_partition_delivery(p, n, n // 2 * 700, 3_000 * n - delays[n])
        for n, p in enumerate(partitions)
    ]


def test_lagging_partition_job_matches_reference_and_batch_results(spark, tables):
    result_df = whole_job.lagging_partition_job(spark, tables.path)
    assert_rows_equal(
        result_df,
        one_by_one.outcomes(one_by_one.by_partition(tables.judged_deliveries)),
    )
    decoded_df = stage(decode(read_table(spark, tables.path, "deliveries")), "decoded")
    batch_df = classify_by_partition(decoded_df).withColumnRenamed(
        "envelope_id", "delivery_id"
    )
    assert_rows_equal(
        result_df.select("delivery_id", "watermark_ms", "status"),
        collect_dicts(batch_df),
    )


@pytest.mark.parametrize(
    ("mode", "cuts"),
    [
        ("by_partition", [1, 41, 42, 121]),
        ("wall_clock", []),
        ("wall_clock", [75]),
        ("wall_clock", [3, 17, 29, 125]),
    ],
)
def test_late_rows_do_not_depend_on_batch_boundaries(send, mode, cuts):
    log = make_lagging_partition_log()
    for start, stop in zip([0, *cuts], [*cuts, None]):
        outputs = send(log[start:stop], **{mode: True})
    classified = one_by_one.by_partition(
        one_by_one.classify(map(one_by_one.decode_delivery, log))
    )
    assert (
        classified[6]["status"] == "OK"
        and len(one_by_one.filter_by_status(classified[:75], "LATE")) > 3
    )
    assert_rows_equal(outputs.outcomes(), one_by_one.outcomes(classified))


def test_partition_with_consumer_lag_holds_back_watermark_and_loses_no_rows(send):
    def make_deliveries(partition, start_s, stop_s):
        return [
            make_partition_delivery(partition, 2 * s + partition, 1_000 * s)
            for s in range(start_s, stop_s, 5)
        ]

    late_row = make_partition_delivery(1, 9_001, 190_000, 100_000)
    on_time_row = make_partition_delivery(0, 9_000, 390_000, 280_000)
    batches = [
        make_deliveries(0, 0, 300) + make_deliveries(1, 0, 100),
        [
            *make_deliveries(0, 300, 400),
            *make_deliveries(1, 100, 200),
            late_row,
            on_time_row,
            make_partition_delivery(2, 9_002, 0),
        ],
    ]
    for batch in batches:
        outputs = send(batch, by_partition=True)
    expected = [
        (row["delivery_id"], row["arrival_ms"], "LATE" if row is late_row else "OK")
        for batch in batches
        for row in batch
    ]
    assert_rows_equal(
        outputs.outcomes().select("envelope_id", "arrival_ms", "status"), expected
    )


def test_out_of_order_messages_keep_arrival_times_and_are_deduplicated(send):
    policy = Policy(grace_ms=10**9)
    send([make_partition_delivery(0, 0, 1_000_000)], policy=policy)
    duplicates = [
        make_partition_delivery(1, delivery_id, arrival_ms, 0, "x")
        for delivery_id, arrival_ms in ((3, 0), (2, 9), (1, 400_000))
    ]
    send(duplicates, policy=policy)
    outputs = send([make_partition_delivery(1, 4, 410_000, 0, "x")], policy=policy)
    assert statuses(outputs) == {0: "OK", 3: "OK", 2: "DUP", 1: "OK", 4: "DUP"}
    assert_rows_equal(
        outputs.duplicates.read_all().select("arrival_ms"), [(T0 + 9,), (T0 + 410_000,)]
    )
