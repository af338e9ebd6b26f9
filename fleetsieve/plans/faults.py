"""Fault injection into stored events and evaluation of fault detection."""

from pyspark.sql import DataFrame, SparkSession

from fleetsieve.jobs.drills import run_fault_drill
from fleetsieve.models.fault_labels import label_messages
from fleetsieve.operators import faults
from fleetsieve.operators.classify import classify_deliveries
from fleetsieve.operators.faults import FaultMix
from fleetsieve.reports import injected_faults
from fleetsieve.schemas import STORED_COLUMNS
from fleetsieve.sources.tables import read_for_parsing, read_table
from fleetsieve.workspace import get_scratch_path


def inject_malformed(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Serialize stored events as raw messages and corrupt 2% of them.

    Returns one row per event. Affected messages have `fault` MALFORMED and are truncated halfway.
    Use it to test dead-letter handling on historical data. The seed determines the affected events.
    """
    messages_df = faults.corrupt(
        read_for_parsing(spark, data_dir, "stored_events"), FaultMix(seed)
    )
    return messages_df.select("event_id", "fault", "msg_key", "msg_value")


def inject_late(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the stored events with 2% backdated by one to two minutes.

    Affected events have `fault` LATE and the offset in `shift_ms`. Use it to test late-event
    handling on historical data. The seed determines the affected events and their offsets.
    """
    return faults.backdate(read_table(spark, data_dir, "stored_events"), FaultMix(seed))


def inject_out_of_order(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the stored events with 10% buffered and released in randomly ordered batches of ten.

    Affected events have `fault` OOO and are sent at `send_ms`, at position `release_rank` within
    their `release_group`. Use it to test how consumers handle out-of-order events.
    """
    reordered_df = faults.hold_back(
        read_table(spark, data_dir, "stored_events"), FaultMix(seed)
    )
    return reordered_df.drop("event_type", "payload_json")


def inject_duplicates(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the stored events with 5% duplicated.

    Each duplicate has `copy_no` 1 and a slightly later ingest time to simulate a retry. Use it to
    test deduplication on historical data.
    """
    resent_df = faults.resend(
        read_table(spark, data_dir, "stored_events"), FaultMix(seed)
    )
    return resent_df.select("event_id", "copy_no", *STORED_COLUMNS[1:])


def fault_drill(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Inject all four fault types into stored events and return each message's fault and status.

    Returns one row per message in send order. The status is derived only from the written raw text,
    so this tests decoding and classification together. Also writes counts per fault and status.
    """
    stored_df = read_table(spark, data_dir, "stored_events")
    return run_fault_drill(
        stored_df, output or get_scratch_path(spark, "drill"), FaultMix(seed)
    )


def fault_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events generated, messages sent and faults injected by each producer.

    Returns one row per producer from the deduplicated producer log. The job's counters should
    reconcile with these totals.
    """
    return injected_faults.summarize_faults_by_producer(
        read_table(spark, data_dir, "producer_log")
    )


def fault_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the faults injected by producers with the statuses assigned by the job.

    Returns one row per fault and status. A message with no producer log entry is UNLOGGED, and a
    log entry with no message is UNMATCHED. Some mismatches are expected: a duplicate that arrives
    before its original is accepted.
    """
    return injected_faults.count_by_fault_and_status(
        classify_deliveries(read_for_parsing(spark, data_dir, "deliveries")),
        read_table(spark, data_dir, "producer_log"),
    )


def detection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly recall and precision for duplicates, late events and malformed messages.

    Returns three rows per hour, covering messages found in the producer log. Recall is the fraction
    of messages with a fault that received the expected status, and precision is the fraction of
    messages with that status that had the fault.
    """
    return injected_faults.hourly_detection_rates(
        classify_deliveries(read_for_parsing(spark, data_dir, "deliveries")),
        read_table(spark, data_dir, "producer_log"),
    )


def fault_label_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a classifier, and return the predicted fault for each raw message.

    Provides labels for gaps in the producer log. Features come only from the messages, and rows
    whose `data_split` is `test` are held out, so accuracy can be computed from the result.
    """
    return label_messages(
        read_for_parsing(spark, data_dir, "deliveries"),
        read_table(spark, data_dir, "producer_log"),
        output or get_scratch_path(spark, "fault-model"),
    )
