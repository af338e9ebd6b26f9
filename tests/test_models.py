"""Tests for fitted models against reference results, synthetic patterns and held-out labels."""

import itertools
import json
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import PipelineModel

from fleetsieve.models import kmeans, median_slope
from fleetsieve.models.fault_labels import FEATURES, extract_message_features, train
from fleetsieve.models.kmeans import fit_centres, nearest_centre
from fleetsieve.models.link_clusters import FEATURE_COLUMNS
from fleetsieve.plans import faults, fleet
from fleetsieve.sources.tables import read_table
from tests import made_up, one_by_one
from tests.made_up import delivery, envelope, stored
from tests.one_by_one import filter_by_status
from tests.support import InputTables, assert_rows_equal, collect_dicts, group_rows


def test_fault_labels_and_splits(spark, tables):
    labels = {}
    for send in sorted(tables.rows("producer_log"), key=lambda row: row["send_id"]):
        labels.setdefault(
            send["delivery_id"], "NONE" if send["fault"] is None else send["fault"]
        )
    expected = []
    for delivery_id in (row["delivery_id"] for row in tables.rows("deliveries")):
        split = (
            "unlabelled"
            if delivery_id not in labels
            else "train" if delivery_id % 5 else "test"
        )
        expected.append((delivery_id, split, labels.get(delivery_id)))
    result_df = faults.fault_label_classifier(spark, tables.path)
    assert_rows_equal(result_df.drop("predicted_fault"), expected)
    train_labels = {fault for _, split, fault in expected if split == "train"}
    assert {row["predicted_fault"] for row in collect_dicts(result_df)} <= train_labels


def test_fault_model_beats_majority_baseline_on_test_split(
    spark, open_tables, tmp_path
):
    path = open_tables("sf0.01").path
    model_path = str(tmp_path / "model")
    rows = collect_dicts(faults.fault_label_classifier(spark, path, model_path))
    splits = group_rows(rows, "data_split")
    majority_label = Counter(row["known_fault"] for row in splits["train"]).most_common(
        1
    )[0][0]
    errors = sum(row["predicted_fault"] != row["known_fault"] for row in splits["test"])
    assert errors <= 0.4 * sum(
        majority_label != row["known_fault"] for row in splits["test"]
    )

    assert_rows_equal(faults.fault_label_classifier(spark, path), rows)
    features_df = extract_message_features(read_table(spark, path, "deliveries"))
    predictions_df = PipelineModel.load(model_path).transform(features_df)
    assert_rows_equal(predictions_df.select("delivery_id", "predicted_fault"), rows)


def test_fault_model_without_labels(spark, tmp_path):
    tables = InputTables.write(tmp_path, deliveries=[delivery(envelope(1, 0))])
    predictions_df = faults.fault_label_classifier(spark, tables.path)
    assert_rows_equal(predictions_df, [(1, "unlabelled", None, "NONE")])


def compute_inertia(points, labels):
    clusters = [points[labels == label] for label in set(labels)]
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def test_link_profiles_are_assigned_to_nearest_centroid(spark, tables, tmp_path):
    expected = []
    valid_rows = filter_by_status(tables.judged_envelopes, "OK", "DUP", "LATE")
    for vehicle_id, rows in group_rows(valid_rows, "vehicle_id").items():
        times = np.array([row["event_time"] for row in rows])
        out_of_order = int((times < np.maximum.accumulate(times)).sum())
        counts = (
            len(filter_by_status(rows, "DUP")),
            len(filter_by_status(rows, "LATE")),
            out_of_order,
        )
        if len(rows) >= 20:
            expected.append(
                (vehicle_id, len(rows), *[count / len(rows) for count in counts])
            )
    result_df = fleet.vehicle_link_clusters(
        spark, tables.path, str(tmp_path / "centres")
    )
    assert_rows_equal(result_df.drop("cluster_no"), expected)

    centroids = collect_dicts(spark.read.parquet(str(tmp_path / "centres")))
    assert len(centroids) <= 4
    for row in collect_dicts(result_df):
        nearest = min(
            centroids,
            key=lambda centroid: sum(
                (centroid[c] - row[c]) ** 2 for c in FEATURE_COLUMNS
            ),
        )
        assert row["cluster_no"] == nearest["cluster_no"]


@pytest.mark.parametrize("size", [1, 3, 8])
def test_kmeans_matches_brute_force_on_small_inputs(spark, size):
    points = np.random.default_rng(size).random((size, 3)) ** 3
    df = spark.createDataFrame(points.tolist(), list(FEATURE_COLUMNS))
    labels_df = df.select(
        nearest_centre(fit_centres(df, FEATURE_COLUMNS, 4), FEATURE_COLUMNS)
    )
    labels = np.array([row[0] for row in labels_df.collect()])
    assignments = itertools.product([0], *[range(4)] * (size - 1))
    min_inertia = min(
        compute_inertia(points, np.array(assignment)) for assignment in assignments
    )
    assert compute_inertia(points, labels) == pytest.approx(min_inertia)


def test_kmeans_recovers_true_centroids_from_summary(spark):
    true_centroids = np.array(
        [[0.1, 0.1, 0.1], [0.2, 0.8, 0.1], [0.3, 0.1, 0.8], [0.8, 0.1, 0.1]]
    )
    rng = np.random.default_rng(0)
    points = rng.choice(true_centroids, 20_000, p=[0.9, 0.05, 0.03, 0.02])
    points += rng.uniform(-0.05, 0.05, points.shape)
    df = spark.createDataFrame(points.tolist(), list(FEATURE_COLUMNS))
    centroids = fit_centres(df, FEATURE_COLUMNS, 4)
    assert centroids == pytest.approx(true_centroids, abs=0.01)
    assert np.array_equal(centroids, fit_centres(df.repartition(3), FEATURE_COLUMNS, 4))


def test_kmeans_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_PASSES", 1)
    df = spark.createDataFrame(
        np.random.default_rng(0).random((50, 3)).tolist(), list(FEATURE_COLUMNS)
    )
    with pytest.raises(RuntimeError, match="still move"):
        fit_centres(df, FEATURE_COLUMNS, 4)


def test_fault_model_learns_rare_labels_and_enforces_max_labels(spark):
    # Of the 120 labels, only the rarest can be distinguished by its features.
    train_df = spark.range(239).selectExpr(
        "string(id div 2) AS known_fault",
        *(f"int(id = 238) AS {name}" for name in FEATURES),
    )
    predictions_df = train(train_df).transform(train_df.filter("known_fault = '119'"))
    assert predictions_df.first().predicted_fault == "119"
    with pytest.raises(ValueError, match="more than 64"):
        train(train_df, max_labels=64)


def expected_voltages(tables):
    field_names = ("soc_percent", "temperature_c", "voltage")
    readings = []
    for event in tables.rows("stored_events"):
        fields = one_by_one.extract_typed_fields(event)
        ranges = [
            (made_up.FIELD_RANGES[name], fields.get(name, -1)) for name in field_names
        ]
        if "charging" in fields and all(
            low <= value <= high for (low, high), value in ranges
        ):
            readings.append(event | fields)
    design_matrix = np.array(
        [[1, r["soc_percent"], r["temperature_c"], r["charging"]] for r in readings]
    )
    measured = np.array([row["voltage"] for row in readings])
    predicted = (
        design_matrix @ np.linalg.lstsq(design_matrix, measured)[0] if readings else []
    )
    indices_by_vehicle = group_rows(
        range(len(readings)), lambda i: readings[i]["vehicle_id"]
    )
    for vehicle_id, indices in indices_by_vehicle.items():
        means = measured[indices].mean(), predicted[indices].mean()
        yield vehicle_id, len(indices), *means, bool(abs(means[0] - means[1]) > 3)


def test_voltage_model(spark, tables):
    assert_rows_equal(
        fleet.battery_voltage_model(spark, tables.path), expected_voltages(tables)
    )


def make_battery_event(event_no, soc, temperature, voltage, vehicle_id):
    payload = {"soc_percent": soc, "temperature_c": temperature, "voltage": voltage}
    return stored(
        str(event_no),
        event_no,
        "BATTERY",
        json.dumps(payload | {"charging": True}),
        vehicle_id,
    )


@pytest.mark.parametrize("size", [1, 40])
def test_voltage_model_with_collinear_predictors(spark, tmp_path, size):
    events = [
        make_battery_event(
            n, 20.1 + n, 15.3 + n / 2, 360 + n + 9 * (n % 4 == 0), f"v{n % 4}"
        )
        for n in range(size)
    ]
    tables = InputTables.write(tmp_path, stored_events=events)
    result_df = fleet.battery_voltage_model(spark, tables.path, str(tmp_path / "model"))
    assert_rows_equal(result_df, expected_voltages(tables))
    assert spark.read.parquet(str(tmp_path / "model")).count() == 4


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.dictionaries(
            st.integers(0, 9) | st.integers(0, 10**6),
            st.integers(0, 3)
            | st.integers(2**62, 2**62 + 3)
            | st.integers(-(2**63), 2**63 - 1),
            min_size=2,
        ),
        min_size=1,
    ),
    st.data(),
)
def test_slope_selection_matches_brute_force(all_series, data):
    points, ranks, expected = [], [], []
    for series in all_series:
        points += sorted(series.items())
        pairs = itertools.combinations(sorted(series.items()), 2)
        slopes = sorted(Fraction(b[1] - a[1], b[0] - a[0]) for a, b in pairs)
        ranks.append(data.draw(st.integers(0, len(slopes) - 1)))
        expected.append(float(slopes[ranks[-1]]))
    sizes = np.array([len(series) for series in all_series])
    actual = median_slope.select_slopes(*np.array(points).T, sizes, np.array(ranks))
    assert actual == pytest.approx(expected, rel=1e-15, abs=0)


def test_median_slope_matches_brute_force_on_long_series():
    x = np.arange(1500) * 300_000
    y = np.arange(1500) * 7 + np.random.default_rng(0).integers(-500, 500, 1500)
    i, j = np.triu_indices(len(x), 1)
    slopes = np.sort((y[j] - y[i]) / (x[j] - x[i]))
    actual = median_slope.median_slopes(pa.array([x]), pa.array([y]))
    assert actual.to_pylist() == [slopes[(len(slopes) - 1) // 2]]


def test_all_valid_sensor_events_are_scored(spark, tables):
    rules = tables.rows("payload_fields")
    valid_events = [
        event
        for event in tables.rows("stored_events")
        if event["event_type"] != "DIAGNOSTIC"
        and not list(one_by_one.violations(event, rules))
    ]
    scores_df = fleet.telemetry_anomaly_scores(spark, tables.path)
    assert_rows_equal(
        scores_df.filter("score >= 0").select("event_id", "vehicle_id"), valid_events
    )


def test_anomaly_detection_uses_per_vehicle_baseline(spark, tmp_path):
    rng = random.Random(0)
    events = [
        make_battery_event(
            n,
            rng.uniform(40, 80),
            rng.gauss(mean_temp, 0.7),
            rng.gauss(390, 2),
            vehicle_id,
        )
        for n, (vehicle_id, mean_temp) in enumerate([("cool", 20), ("warm", 38)] * 100)
    ]
    events += [
        make_battery_event(900, 60, 38, 390, "cool"),
        make_battery_event(901, 60, 38, 390, "warm"),
    ]
    tables = InputTables.write(
        tmp_path, stored_events=events, payload_fields=made_up.payload_fields()
    )
    anomalies_df = fleet.telemetry_anomaly_scores(spark, tables.path).filter(
        "is_anomaly"
    )
    assert_rows_equal(
        anomalies_df.select("event_id", "field_name"), [("900", "temperature_c")]
    )
