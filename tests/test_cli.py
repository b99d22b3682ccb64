import pytest

from haulwatch import cli
from haulwatch.plans import registry
from haulwatch.sources.lakehouse import Lakehouse


def test_lists_jobs_with_descriptions(capsys):
    cli.main(["jobs"])
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(registry.discover_jobs())


def test_deployment_end_to_end(spark, data_dir, tmp_path, capsys):
    sample_dir = data_dir / "sf0.001"
    topic = f"{tmp_path}/topic"
    lake = Lakehouse(spark, f"{tmp_path}/lake")
    lake_args = f"{lake.root} --namespace-prefix cli_"

    def run_cli(command):
        cli.main(command.split())
        return capsys.readouterr().out

    vehicles = sample_dir / "vehicle_dimension.parquet"
    routes = sample_dir / "route_bounds.parquet"
    assert "40 routes" in run_cli(
        f"setup {lake_args} --vehicles {vehicles} --routes {routes}"
    )
    count = spark.read.parquet(f"{sample_dir}/raw_telemetry.parquet").count()
    assert f"{count} messages" in run_cli(
        f"publish {sample_dir}/raw_telemetry.parquet --topic {topic}"
    )

    streams = " ".join(cli.STREAMS)
    health = run_cli(
        f"stream {lake_args} --topic {topic} --drain --record-changes --streams {streams}"
    )
    assert all(f"|{name} " in health or f"|{name}|" in health for name in cli.STREAMS)
    assert lake.bronze.read().count() == count

    run_cli(f"run layer_counts {lake.root} --output {tmp_path}/counts")
    assert spark.read.parquet(f"{tmp_path}/counts").where("row_count > 0").count() == 4
    assert "engine_overheat" in run_cli(f"run event_distribution {lake.root}")
    cli.main(
        ["sql", *lake_args.split(), "SELECT count(*) FROM cli_bronze.raw_telemetry"]
    )
    assert f"{count}|" in capsys.readouterr().out
    assert "insert" in run_cli(f"changes {lake_args}")
    assert "kept" in run_cli(f"repair-silver {lake_args}")
    for maintenance_command in (
        f"compact {lake_args}",
        f"recover {lake_args} --topic {topic}",
    ):
        assert f"{count}|" in run_cli(maintenance_command)

    csv_path = tmp_path / "register.csv"
    vehicle_id = lake.gold.read().first().vehicle_id
    csv_path.write_text(f"{vehicle_id},Old,,,,,,\n{vehicle_id},New,,,,,,\nshort\n")
    assert "1 lines set aside" in run_cli(
        f"setup {lake_args} --vehicles-csv {csv_path}"
    )
    assert "1 vehicles refreshed" in run_cli(f"refresh-alerts {lake_args}")
    assert (
        spark.table("cli_gold.fleet_alerts").where("driver_name = 'New'").count() == 1
    )


def test_invalid_input_exits_with_error_message(spark, data_dir, tmp_path):
    lake_args = [str(tmp_path), "--namespace-prefix", "mistaken_"]
    with pytest.raises(SystemExit, match="--topic is needed"):
        cli.main(["stream", *lake_args])
    with pytest.raises(SystemExit, match="PATH_NOT_FOUND"):
        cli.main(["run", "route_sla", f"{tmp_path}/nowhere"])
    with pytest.raises(SystemExit, match="refused"):
        cli.main(
            [
                "setup",
                *lake_args,
                "--vehicles",
                f"{data_dir}/sf0.001/route_bounds.parquet",
            ]
        )
