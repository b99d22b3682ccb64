"""Test punctuality, forecasts and relief vehicle search. All deliveries and positions are synthetic."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, when

from haulwatch.models import deliveries
from haulwatch.operators.punctuality import delivery_punctuality
from haulwatch.operators.selection import max_time_subquery
from haulwatch.plans import dispatch, registry
from haulwatch.sources.dataset import Dataset
from tests.awkward_data import write_tables
from tests.builders import (
    timestamp_at,
    make_delivery,
    make_reading,
    values,
    vehicle,
    window,
)
from tests.comparing import assert_same_rows, run_sql
from tests.test_models import to_pandas, compute_pairwise_auc


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    dataset = Dataset(spark, str(data_dir / "sf0.1"))
    readings = dataset.readings.read()
    now = max_time_subquery(readings, "ingestion_time")
    return dataset.deliveries.read(), readings, dataset.vehicles.read(), now


@pytest.fixture(scope="module")
def snapshots(inputs):
    return deliveries.build_delivery_snapshots(*inputs)


def test_warnings_count_only_post_departure_anomalies_ingested_in_time(make):
    deliveries_df = make.deliveries(
        make_delivery("A", 100, 500, 500),
        make_delivery("A", 101, 500, 600),
        make_delivery("A", 201, 310, 700),
        make_delivery("A", None, 900, 1001),
        make_delivery("A", 0, 1001, None),
    )
    anomalies = (
        make_reading("A", seconds, event_type="harsh_braking")
        for seconds in (100, 200, 300)
    )
    report = delivery_punctuality(
        deliveries_df, make.readings(*anomalies), lit(timestamp_at(1000))
    )
    assert values(report, *report.columns[1:]) == [
        ("late", 2, 0.5, 245, 390, 1, 290),
        ("on_time", 1, 0.25, 0, 0, 1, 390),
        ("overdue", 1, 0.25, 100, 100, 0, None),
    ]


def test_arrival_forecast_outperforms_promised_time_baseline(snapshots):
    result = to_pandas(deliveries.forecast_arrivals(snapshots))
    assert (
        result.as_of.nunique() == 13
        and (result.predicted_arrival >= result.as_of).all()
    )
    baseline = result[["promised_at", "as_of"]].max(axis=1)
    mae = abs(result.predicted_arrival - result.arrived_at).mean()
    assert mae < 0.75 * abs(baseline - result.arrived_at).mean()


def test_predicts_late_deliveries_while_in_transit(snapshots):
    result = to_pandas(deliveries.forecast_delays(snapshots))
    assert (
        result.late_probability.between(0, 1).all()
        and result.was_late.isna().sum() > 300
    )
    labelled = result.dropna(subset="was_late")
    late_probability = labelled.late_probability
    was_late = labelled.was_late.astype(bool)
    assert (
        compute_pairwise_auc(late_probability[was_late], late_probability[~was_late])
        > 0.78
    )
    assert ((late_probability - was_late) ** 2).mean() < 0.8 * was_late.var()


def test_future_readings_and_arrivals_do_not_leak_into_forecasts(inputs, snapshots):
    deliveries_df, readings, vehicles, now = inputs
    cutoff = max_time_subquery(readings, "ingestion_time", minus=timedelta(minutes=30))
    masked_arrival = when(col("arrived_at") <= cutoff, col("arrived_at"))
    readings_at_cutoff = readings.where(col("ingestion_time") <= cutoff)
    deliveries_at_cutoff = deliveries_df.withColumn("arrived_at", masked_arrival)
    snapshots_at_cutoff = deliveries.build_delivery_snapshots(
        deliveries_at_cutoff, readings_at_cutoff, vehicles, now
    )
    forecast_fns = {
        "predicted_arrival": deliveries.forecast_arrivals,
        "late_probability": deliveries.forecast_delays,
    }
    for column, forecast_fn in forecast_fns.items():
        forecasts = (
            forecast_fn(df).where(col("as_of") <= cutoff)
            for df in (snapshots_at_cutoff, snapshots)
        )
        assert_same_rows(
            *(df.select("as_of", "delivery_id", column) for df in forecasts)
        )


def test_forecast_falls_back_to_promised_time_without_history(make):
    deliveries_df = make.deliveries(
        make_delivery("A", -600, -100, None), make_delivery("B", -1e6, 0, -3300)
    )
    snapshots_df = deliveries.build_delivery_snapshots(
        deliveries_df, make.readings(), make.vehicles(), lit(timestamp_at(0))
    )
    assert values(
        deliveries.forecast_arrivals(snapshots_df), "as_of", "predicted_arrival"
    ) == [
        (timestamp_at(-3600), timestamp_at(0)),
        (timestamp_at(-600), timestamp_at(-100)),
        (timestamp_at(-300), timestamp_at(-100)),
        (timestamp_at(0), timestamp_at(0)),
    ]


def test_relief_vehicle_search_handles_poles_antimeridian_and_dense_clusters(
    spark, tmp_path
):
    rng = random.Random(0)

    def make_alert(vehicle_id):
        lat, lon = rng.choice(
            [(0, 0), (89.9, 10), (10, 179.99), (10, -179.99), (-40, 70)]
        )
        stddev = rng.choice([0, 1e-5, 0.01, 1, 30])
        status = rng.choice(["OPEN", "RESOLVED", "RESOLVED"])
        position = {
            "last_lat": rng.gauss(lat, stddev),
            "last_lon": rng.gauss(lon, stddev),
        }
        return window(str(vehicle_id), 0, "CRITICAL", alert_status=status, **position)

    capacities = [None] * 20 + [1000] * 300 + [5000] * 70 + list(range(9000, 9010))
    tables = {
        "alert_snapshot": [make_alert(vehicle_id) for vehicle_id in range(410)],
        "vehicle_dimension": [
            vehicle(str(n), capacity_kg=kg) for n, kg in enumerate(capacities)
        ],
    }
    write_tables(tmp_path, tables)
    expected = run_sql(
        registry.load_sql_definitions()["nearest_relief_vehicles"], tmp_path
    )
    assert_same_rows(dispatch.nearest_relief_vehicles(spark, str(tmp_path)), expected)
