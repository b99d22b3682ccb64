"""Tests for the ML models, evaluated on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from haulwatch.functions.severity import KNOWN_LABELS
from haulwatch.models import breaches, labels, outliers, profiles
from haulwatch.plans import predictions
from tests.builders import (
    timestamp_at,
    make_reading,
    make_unit_bounding_box,
    values,
    vehicle,
    window,
)

MAIN_LABELS = [
    "normal",
    "speed_breach",
    "engine_overheat",
    "route_deviation",
    "gps_signal_loss",
]


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def readings(root):
    return pd.read_parquet(f"{root}/raw_telemetry.parquet").drop_duplicates()


def to_pandas(df):
    return df.toArrow().to_pandas()


def compute_pairwise_auc(positive_scores, negative_scores):
    """Return the fraction of pairs where the positive score is higher, counting ties as half."""
    ranks = (
        pd.concat([positive_scores, negative_scores])
        .rank()
        .iloc[: len(positive_scores)]
    )
    return (ranks.mean() - (len(positive_scores) + 1) / 2) / len(negative_scores)


def test_breach_model_outperforms_transition_rate_baseline(spark, root):
    windows = pd.read_parquet(f"{root}/window_history.parquet")
    cutoff = windows.window_end.max() - pd.Timedelta("1h")
    step = pd.Timedelta("1min")
    breached = (
        windows.groupby(["vehicle_id", "window_start"]).anomaly_event_count.max() > 0
    )
    current_states = breached.astype(float).reset_index(name="now")
    next_states = current_states.assign(
        window_start=current_states.window_start - step
    ).rename(columns={"now": "next"})
    transitions = current_states.merge(next_states, "left")
    baseline_rates = (
        transitions[transitions.window_start + step < cutoff].groupby("now").next.mean()
    )

    result = to_pandas(predictions.sla_breach_prediction(spark, root)).merge(
        transitions
    )
    assert len(result) == (current_states.window_start >= cutoff).sum()
    assert result.next_breached.astype(float).equals(result.next)
    assert result.breach_probability.between(0, 1).all()
    brier_score = ((result.breach_probability - result.next) ** 2).mean()
    assert (
        brier_score < 0.9 * ((result.now.map(baseline_rates) - result.next) ** 2).mean()
    )


def test_breach_prediction_ignores_future_windows_and_duplicates(make):
    history = [
        window("A", minute, "HIGH" if minute % 7 < 3 else "NORMAL")
        for minute in range(41)
    ]
    future = [window("A", minute, "HIGH", event_count=0) for minute in range(41, 50)]
    baseline_result, extended_result = (
        values(
            breaches.backtest_breaches(make.windows(*rows), lit(timestamp_at(40 * 60))),
            "window_start",
            "breach_probability",
            "next_breached",
        )
        for rows in (history, history + history[:9] + future)
    )
    [(start, probability, outcome)] = baseline_result
    assert outcome is None
    assert extended_result[0] == (start, pytest.approx(probability), True)


def test_classifier_has_high_recall_on_main_labels(spark, root, readings):
    result = to_pandas(predictions.alert_label_classifier(spark, root))
    in_training_period = (
        readings.ingestion_time <= readings.ingestion_time.max() - pd.Timedelta("1h")
    )
    holdout = readings[~(in_training_period & readings.event_type.isin(KNOWN_LABELS))]
    assert len(result) == len(result.merge(holdout)) == len(holdout)
    assert result.predicted_label.isin(KNOWN_LABELS).all()
    recall = (
        (result.predicted_label == result.device_label)
        .groupby(result.device_label)
        .mean()
    )
    assert (recall[MAIN_LABELS] > 0.85).all(), recall


def test_classifier_trains_only_on_known_labels_before_cutoff(make):
    training_rows = [
        make_reading("A", seconds, event_type="harsh_braking") for seconds in range(5)
    ]
    holdout_rows = [
        make_reading(
            "A", 0, event_type="door_open", speed_kmh=3e38, lat=None, engine_temp_c=None
        ),
        *(make_reading("unlisted", 500, event_type="fuel_critical") for _ in range(20)),
    ]
    dimensions = make.vehicles(vehicle("A", max_speed_kmh=0)), make.routes(
        make_unit_bounding_box()
    )
    result = labels.relabel_readings(
        make.readings(*training_rows, *holdout_rows),
        *dimensions,
        lit(timestamp_at(100)),
    )
    assert values(result, "predicted_label") == [("harsh_braking",)] * len(holdout_rows)


def test_labelled_anomalies_score_higher_than_normal_readings(spark, root, readings):
    result = to_pandas(predictions.sensor_anomaly_scores(spark, root)).merge(readings)
    assert len(result) == len(readings)
    scores = result.groupby("event_type").anomaly_score
    for label in ("speed_breach", "engine_overheat"):
        assert (
            compute_pairwise_auc(scores.get_group(label), scores.get_group("normal"))
            > 0.9
        )


def test_anomaly_scores_are_finite_and_depend_only_on_sensor_values(make):
    rows = [
        make_reading("A", 0, fuel_pct=None),
        make_reading("A", None, fuel_pct=None, event_type="engine_overheat", lat=None),
        make_reading("unlisted", 0, speed_kmh=None, fuel_pct=None, engine_temp_c=None),
        make_reading("A", 0, speed_kmh=3e38, fuel_pct=None, engine_temp_c=-3e38),
    ]
    scored_df = outliers.score_readings(
        make.readings(*rows, *rows), make.vehicles(vehicle("A"))
    )
    *inlier_scores, outlier_score = (
        score for _, score in values(scored_df, "kafka_offset", "anomaly_score")
    )
    assert inlier_scores == [0, 0, 0]
    assert 0 < outlier_score < np.inf


def test_clusters_have_lower_inertia_than_speed_quartiles(spark, root):
    result = to_pandas(predictions.vehicle_behaviour_clusters(spark, root))
    result = result.sort_values(["speed_pct", "vehicle_id"]).set_index("vehicle_id")
    windows = pd.read_parquet(f"{root}/window_history.parquet").drop_duplicates()
    per_vehicle = windows.groupby("vehicle_id")
    features = per_vehicle[["speed_pct_of_max", "avg_engine_temp_c"]].mean()
    features["rate"] = (
        per_vehicle.anomaly_event_count.sum() / per_vehicle.event_count.sum()
    )
    assert len(result) == len(features.dropna())
    np.testing.assert_allclose(
        result[list(profiles.PROFILE_FEATURES)], features.loc[result.index]
    )

    scaled_features = features.loc[result.index] / features.dropna().std(ddof=0)
    centroids = scaled_features.groupby(result.cluster_id).mean()
    distances = np.linalg.norm(
        scaled_features.values[:, None] - centroids.values, axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == result.cluster_id).mean() > 0.98

    def compute_inertia(groups):
        return (
            (scaled_features - scaled_features.groupby(groups).transform("mean")) ** 2
        ).values.sum()

    assert compute_inertia(result.cluster_id) < compute_inertia(
        np.arange(len(scaled_features)) * 4 // len(scaled_features)
    )


def test_clustering_excludes_constant_features_and_vehicles_with_null_features(make):
    speeds = {"A": 10.0, "B": 10.0, "C": 90.0, "unrated": None}
    rows = (
        window(v, 0, speed_pct_of_max=s, avg_engine_temp_c=80.1)
        for v, s in speeds.items()
    )
    clustered_df = profiles.cluster_vehicles(make.windows(*rows))
    cluster_by_vehicle = dict(values(clustered_df, "vehicle_id", "cluster_id"))
    assert set(cluster_by_vehicle) == {"A", "B", "C"}
    assert cluster_by_vehicle["A"] == cluster_by_vehicle["B"] != cluster_by_vehicle["C"]
