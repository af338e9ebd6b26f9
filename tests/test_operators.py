"""Tests for the generic skew-handling operators that spread hot keys across tasks."""

import random
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, last, row_number, zeroifnull

from fleetsieve.operators import ordering
from fleetsieve.operators.components import connected_components
from fleetsieve.operators.dedup import find_period_starts, build_occurrences
from fleetsieve.operators.ordering import Ordering
from fleetsieve.operators.retention_walk import compute_period_start_mask
from fleetsieve.operators.skew import KeySample, salted_lookup_join
from fleetsieve.schemas import DEDUP_KEY
from fleetsieve.session import create_literal_df
from tests.made_up import EDGE_CASE_TEXTS, T0, envelope
from tests.one_by_one import classify, filter_by_status
from tests.support import assert_rows_equal, collect_dicts, frame


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share one key and a third share one timestamp."""
    return spark.range(6000).selectExpr(
        "id",
        "if(id % 2 = 0, 'hot', string(id % 101)) AS key",
        "if(id % 3 = 0, 500, pmod(hash(id), 1000)) AS time",
        "if(id % 7 = 0 OR id BETWEEN 2000 AND 4000, null, hash(id, 1) % 1000) AS value",
    )


def get_max_key_fraction(df, *keys):
    return df.groupBy(*keys).count().selectExpr("max(count) / sum(count)").first()[0]


@pytest.mark.parametrize("keys", [(), ("key",)])
@pytest.mark.parametrize("descending", [False, True])
def test_scan_matches_native_window_functions(skewed, keys, descending):
    order_spec = Ordering.sampled(skewed, keys, ["time", "id"])
    value = col("value")
    result_df = (order_spec.reversed() if descending else order_spec).scan(
        skewed,
        number=ordering.running_count(),
        total=ordering.running_sum(value),
        lowest=ordering.running_min(value),
        highest_before=ordering.running_max(value).before(),
        last_before=ordering.previous(value),
    )
    sort_columns = [desc(name) if descending else name for name in ("time", "id")]
    running_window = Window.partitionBy(*keys).orderBy(*sort_columns)
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        row_number().over(running_window).alias("number"),
        zeroifnull(F.sum(value).over(running_window)).alias("total"),
        F.min(value).over(running_window).alias("lowest"),
        F.max(value).over(preceding_window).alias("highest_before"),
        last(value, ignorenulls=True).over(preceding_window).alias("last_before"),
    )
    assert_rows_equal(
        result_df.select(*expected_df.columns), collect_dicts(expected_df)
    )


@pytest.mark.parametrize("keys", [(), ("key",)])
def test_hot_keys_and_timestamps_are_split_across_slices(skewed, keys):
    order_spec = Ordering.sampled(skewed, keys, ["time", "id"])
    assert (
        get_max_key_fraction(order_spec.sliced(skewed), *keys, order_spec.slice_column)
        < 0.12
    )


def test_slice_assignment_with_thousands_of_range_boundaries(spark):
    rows = [(0, i) for i in range(160_000)]
    order_spec = Ordering.from_sample(
        KeySample((), ("id",), ("bigint",), rows, len(rows), partitions=8)
    )
    sliced_df = order_spec.sliced(spark.range(160_000))
    assert sliced_df.filter(col(order_spec.slice_column) != expr("id div 32")).isEmpty()


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_join_matches_native_join(skewed, how):
    lookup_df = skewed.filter("key != '7'").groupBy("key").count()
    sample = KeySample.draw(skewed, ["key"])
    assert len(sample.hot_groups()) == 1
    assert_rows_equal(
        salted_lookup_join(skewed, lookup_df, sample, how),
        collect_dicts(skewed.join(lookup_df, "key", how)),
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.integers(-60, 60), min_size=1), min_size=1), st.integers(1, 30)
)
def test_period_start_mask_handles_multiple_keys(keys, retention):
    times, is_new_key, expected = [], [], []
    for arrivals in keys:
        expiry = None
        for arrival in sorted(arrivals):
            times.append(arrival)
            is_new_key.append(expiry is None)
            expected.append(expiry is None or arrival >= expiry)
            expiry = arrival + retention if expected[-1] else expiry
    assert (
        compute_period_start_mask(
            np.array(times), np.array(is_new_key), retention
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("retention", [1, 7, 32_768, 300_000])
def test_period_starts_match_for_hot_and_regular_keys(spark, retention):
    rng = random.Random(retention)
    boundary_times = [
        n * 32_768 + offset for n in range(-120, 120) for offset in (-1, 0, 6, 7)
    ]
    rows = [
        envelope(n, rng.choice(boundary_times) - T0, rng.choice("abc"))
        for n in range(3000)
    ]
    expected = filter_by_status(classify(rows, retention=retention), "OK", "LATE")
    occurrences_df = build_occurrences(frame(spark, "envelopes", rows))
    hot_key_sample = KeySample.draw(occurrences_df, DEDUP_KEY)
    assert len(hot_key_sample.hot_groups()) == 3
    for sample in (hot_key_sample, replace(hot_key_sample, rows=[])):
        assert_rows_equal(
            find_period_starts(
                occurrences_df, sample, retention, occurrences_df.columns
            ),
            expected,
        )


@pytest.mark.parametrize("chunk_rows", [3, 500_000])
def test_connected_components_on_chain_and_star_graphs(spark, chunk_rows):
    nodes = [f"n{i:03}" for i in random.Random(3).sample(range(200), 200)]
    chain = nodes[:90]
    star = nodes[90:198]
    pair = nodes[198:]
    edges = [*zip(chain, chain[1:]), *[(max(star), node) for node in star], tuple(pair)]
    components_df = connected_components(
        spark.createDataFrame(edges, ["node", "other"]), chunk_rows
    )
    assert_rows_equal(
        components_df,
        [(node, min(group)) for group in (chain, star, pair) for node in group],
    )


def test_create_literal_df_preserves_edge_case_strings(spark):
    records = [{"text": text} for text in [*EDGE_CASE_TEXTS, "ends in \\", None]]
    assert_rows_equal(create_literal_df(spark, records, "text string"), records)
