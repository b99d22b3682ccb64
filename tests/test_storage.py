from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, input_file_name, lit, raise_error, when

from haulwatch import schemas
from haulwatch.maintenance import append_batches
from haulwatch.sources import layout
from haulwatch.sources.broker import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    publish,
    to_kafka_records,
)
from haulwatch.sources.catalog import BRONZE, LAYERS
from haulwatch.sources.guard import (
    BatchRejectedError,
    SchemaMismatchError,
    conform_to_schema,
)
from haulwatch.sources.tables import AppendTable, SnapshotTable
from haulwatch.sources.workspace import (
    interim_steps,
    materialized,
    released_storage,
    get_shared_folder,
)
from tests.builders import (
    timestamp_at,
    make_reading,
    make_valid_message,
    values,
    vehicle,
)
from tests.comparing import assert_same_rows


def inject_failure(df):
    """Return a copy of `df` that raises an error when vehicle B's row is evaluated."""
    failing_col = when(col("vehicle_id") == "B", raise_error("lost")).otherwise(
        df.vehicle_id
    )
    return df.repartition(2).withColumn("vehicle_id", failing_col)


def test_failed_replace_leaves_table_unchanged(spark, make, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), schemas.VEHICLES)
    assert table.read().isEmpty()
    table.replace(make.vehicles(vehicle("A"), vehicle("B")))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(inject_failure(table.read()))
    assert values(table.read(), "vehicle_id") == [("A",), ("B",)]

    table.replace(table.read().where("vehicle_id = 'A'"))
    first_version, latest_version = table.versions()
    assert (table.read(first_version).count(), table.read(latest_version).count()) == (
        2,
        1,
    )
    with pytest.raises(LookupError):
        table.read(latest_version + 1)


def test_retention_deletes_only_versions_from_current_run(spark, make, tmp_path):
    df = make.vehicles(vehicle("A"))
    SnapshotTable(spark, str(tmp_path), schemas.VEHICLES).replace(df)
    table = SnapshotTable(spark, str(tmp_path), schemas.VEHICLES, keep_versions=2)
    for _ in range(3):
        table.replace(df)
    assert table.versions() == [1, 3, 4]


def test_append_is_atomic_and_idempotent(spark, make, tmp_path):
    table = AppendTable(spark, str(tmp_path), schemas.VEHICLES)
    for _ in range(2):
        table.append(make.vehicles(vehicle("A"), vehicle("B")), batch_id=0)
    with pytest.raises(PySparkException, match="lost"):
        table.append(inject_failure(table.read()), batch_id=1)
    assert table.read().count() == 2
    table.append(table.read(), batch_id=1)
    assert table.read().count() == 4


def test_rejects_batches_with_schema_mismatch_or_null_key(spark, make, tmp_path):
    df = make.readings(make_reading("A", 0), make_reading("B", 0))
    batches = {
        "1 reordered": df.select(*reversed(df.columns)),
        "2 extra": df.withColumn("remark", lit("x")),
        "3 retyped": df.withColumn("speed_kmh", lit("fast")),
        "4 unkeyed": df.withColumn("vehicle_id", expr("nullif(vehicle_id, 'B')")),
        "5 narrower": df.drop("odometer_km"),
    }
    table = AppendTable(spark, str(tmp_path), schemas.READINGS, required=["vehicle_id"])
    report = append_batches(table, batches)
    assert values(report, *report.columns) == [
        ("1 reordered", "appended", 2, 2),
        ("2 extra", "refused_column", 2, 2),
        ("3 retyped", "refused_column", 2, 2),
        ("4 unkeyed", "refused_key", 2, 2),
        ("5 narrower", "appended", 4, 2),
    ]


def test_types_are_widened_but_never_narrowed(spark):
    assert conform_to_schema(
        spark.sql("SELECT 80 AS max_speed_kmh"), schemas.VEHICLES
    ).dtypes[5] == (
        "max_speed_kmh",
        "bigint",
    )
    with pytest.raises(SchemaMismatchError):
        conform_to_schema(spark.sql("SELECT 80.5D AS max_speed_kmh"), schemas.VEHICLES)


def test_rejects_append_to_streaming_sink_directory(spark, make, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(BatchRejectedError, match="streaming sink"):
        AppendTable(spark, str(tmp_path), schemas.VEHICLES).append(
            make.vehicles(vehicle("A"))
        )


def test_lakehouse_setup_is_idempotent(spark, make, lake):
    lake.set_up()
    initial_metadata = values(lake.catalog.describe(), "*")
    lake.bronze.append(make.readings(make_reading("A", 0)).drop("event_type"))
    lake.set_up()
    assert values(lake.catalog.describe(), "*") == initial_metadata
    for layer in LAYERS:
        name = lake.catalog.table_name(layer)
        assert spark.table(name).count() == (layer == BRONZE)
        assert spark.catalog.getTable(name).description == layer.table_comment
        assert (
            spark.catalog.getDatabase(lake.catalog.namespace(layer)).description
            == layer.comment
        )


def test_route_filter_prunes_other_partitions(spark, make, tmp_path):
    routes = ["R1", "r1", "a/b=é", "007", "%41", " ", "NULL", "_x", None]
    routes += ["x" * 300, "__HIVE_DEFAULT_PARTITION__"]
    readings = make.readings(
        *(make_reading("A", 0, route_id=route) for route in routes)
    )
    table = layout.RoutePartitionedReadings(spark, str(tmp_path))
    table.replace(make.readings(make_reading("gone", 0, route_id="R9")))
    table.replace(readings)
    assert_same_rows(table.read(), readings)

    # Deliberately corrupt the other routes' files so that scanning any of them would fail.
    for (file,) in (
        table.read().where("route_id != 'R1'").select(input_file_name()).collect()
    ):
        Path(urlparse(file).path).write_text("not parquet")
    assert values(table.read().where("route_id = 'R1'"), "vehicle_id") == [("A",)]


def test_compaction_preserves_rows_and_reduces_file_count(spark, make, tmp_path):
    source = AppendTable(spark, f"{tmp_path}/source", schemas.READINGS)
    midnight = -3 * 3600
    for seconds in (midnight - 1, midnight, 0, 60):
        row = make_reading("A", None, ingestion_time=timestamp_at(seconds))
        source.append(make.readings(row, row).coalesce(1))
    compacted_df = layout.compact(source.read(), f"{tmp_path}/compacted")
    assert_same_rows(compacted_df.drop("ingestion_date"), source.read())
    report = layout.build_compaction_report(source.read(), compacted_df)
    assert values(report, "row_count", "files_before", "files_after") == [
        (2, 1, 1),
        (6, 3, 1),
    ]
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        layout.compact(source.read(), source.path)


@pytest.mark.parametrize("count", [0, 3])
def test_publish_returns_message_count(spark, make, tmp_path, count):
    topic = FolderTopic(str(tmp_path))
    assert (
        publish(
            make.messages(*(make_valid_message("A", n) for n in range(count))), topic
        )
        == count
    )
    assert topic.read(spark).count() == count


def test_kafka_options_and_record_conversion(spark):
    # The broker address and credentials are dummy test values.
    topic = KafkaTopic("broker.invalid:9093", "telemetry", "reader", 'pa"ss', 500)
    options = topic.read_options()
    assert options["kafka.sasl.jaas.config"].endswith(
        'username="reader" password="pa\\"ss";'
    )
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "earliest",
        "false",
    )
    assert options["maxOffsetsPerTrigger"] == "500"
    assert topic.write_options()["topic"] == "telemetry"
    assert 'pa"ss' not in repr(topic)

    record_sql = (
        "X'41' key, X'7B7D' value, 't' topic, 3 partition, 9L offset, now() timestamp"
    )
    messages = from_kafka_records(spark.sql(f"SELECT {record_sql}"))
    assert messages.schema.simpleString() == schemas.MESSAGES.simpleString()
    assert values(to_kafka_records(messages), "key", "value") == [(b"A", b"{}")]


def test_materialized_files_are_deleted_on_scope_exit(spark):
    def get_input_paths(df):
        return [Path(urlparse(file).path) for file in df.inputFiles()]

    retained_paths = get_input_paths(materialized(spark.range(3)))
    with released_storage(spark):
        with interim_steps(spark) as materialize_step:
            intermediate_df = materialize_step(spark.range(3))
            intermediate_paths = get_input_paths(intermediate_df)
            result = materialized(intermediate_df)
        assert result.count() == 3 and not any(map(Path.exists, intermediate_paths))
    assert all(map(Path.exists, retained_paths)) and not any(
        map(Path.exists, get_input_paths(result))
    )


def test_local_mode_provides_shared_folder_without_configuration():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert get_shared_folder(SimpleNamespace(sparkContext=context, conf={})).startswith(
        "file:"
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
