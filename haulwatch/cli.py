"""Fleet telemetry on Spark: set up a lakehouse, run its streams, and run jobs on the data."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from haulwatch import maintenance
from haulwatch.config import MAX_CLOCK_LEAD, StreamSettings
from haulwatch.operators.messages import encode_messages
from haulwatch.plans import registry
from haulwatch.session import build_session
from haulwatch.sources.broker import FolderTopic, KafkaTopic, Topic, publish
from haulwatch.sources.dataset import read_register_csv
from haulwatch.sources.guard import BatchRejectedError
from haulwatch.sources.lakehouse import Lakehouse
from haulwatch.sources.tables import write_parquet
from haulwatch.sources.workspace import released_storage
from haulwatch.streaming import feeds, stages
from haulwatch.streaming.changes import ChangeFeed
from haulwatch.streaming.pipeline import StreamGroup
from haulwatch.streaming.recovery import recover_streams
from haulwatch.streaming.runner import StreamRunner

PASSWORD_ENV_VAR = "HAULWATCH_BROKER_PASSWORD"

# Maps each stream name to its start function and required inputs, in dependency order.
STREAMS = {
    "bronze": (stages.start_bronze, "messages"),
    "silver": (stages.start_silver, "readings", "vehicles"),
    "gold": (stages.start_gold, "windows"),
    "rule_alerts": (feeds.start_rule_alerts, "messages", "vehicles", "routes"),
    "partition_activity": (feeds.start_partition_activity, "messages"),
    "window_counts": (feeds.start_window_counts, "readings"),
    "deduplicated_windows": (feeds.start_deduplicated_windows, "readings"),
    "sliding_windows": (feeds.start_sliding_windows, "readings"),
    "route_sla": (feeds.start_route_sla, "readings", "vehicles"),
    "trips": (feeds.start_trips, "readings"),
    "silence_alerts": (feeds.start_silence_alerts, "readings"),
    "severity_counts": (feeds.start_severity_counts, "readings"),
    "enriched_readings": (feeds.start_enriched_readings, "readings"),
    "alert_transitions": (feeds.start_alert_transitions, "windows"),
}

Command = Callable[[argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("haulwatch").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except BatchRejectedError as exc:
        raise SystemExit(f"refused: {exc}") from exc
    except AnalysisException as exc:
        raise SystemExit(exc.getMessage()) from exc
    except KeyboardInterrupt:
        raise SystemExit("stopped") from None


def list_jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in registry.discover_jobs().items():
        print(f"{name:<31}{inspect.getdoc(job).splitlines()[0]}")


def run_job(arguments: argparse.Namespace) -> None:
    """Run a built-in job on a lakehouse or a folder of exported tables."""
    spark = build_session()
    with released_storage(spark):
        _write_or_show(
            registry.discover_jobs()[arguments.job](spark, arguments.data), arguments
        )


def run_sql(arguments: argparse.Namespace) -> None:
    """Query a lakehouse's tables with Spark SQL."""
    _write_or_show(
        _build_lakehouse(build_session(), arguments).sql(arguments.query), arguments
    )


def set_up(arguments: argparse.Namespace) -> None:
    """Create a lakehouse if it does not exist, and overwrite the given reference tables."""
    spark = build_session()
    lake = _build_lakehouse(spark, arguments)
    lake.set_up()
    if arguments.vehicles:
        lake.load_vehicles(spark.read.parquet(arguments.vehicles))
    if arguments.vehicles_csv:
        lines_df = read_register_csv(spark, arguments.vehicles_csv)
        print(
            f"{maintenance.load_register_lines(lake, lines_df).count()} lines set aside"
        )
    if arguments.routes:
        lake.load_routes(spark.read.parquet(arguments.routes))
    print(
        f"{lake.vehicles.read().count()} vehicles, {lake.routes.read().count()} routes"
    )


def run_streams(arguments: argparse.Namespace) -> None:
    """Run streams in a lakehouse, resuming each from its checkpoint."""
    spark = build_session()
    lake = _build_lakehouse(spark, arguments)
    lake.set_up()
    readers: dict[str, Callable[[], DataFrame]] = {
        "messages": lambda: _build_topic(arguments).stream(spark),
        "readings": lake.readings.stream,
        "windows": lake.silver.stream,
        "vehicles": lake.vehicles.read,
        "routes": lake.routes.read,
    }
    with StreamGroup(StreamRunner(lake, _build_stream_settings(arguments))) as group:
        for name, (start_stream, *sources) in STREAMS.items():
            if name in arguments.streams:
                group.add(
                    start_stream(
                        group.runner, *(readers[source]() for source in sources)
                    )
                )
        group.wait()
        messages_df = (
            _build_topic(arguments).read(spark)
            if "bronze" in arguments.streams
            else None
        )
        group.health(messages_df).show(truncate=False)


def publish_readings(arguments: argparse.Namespace) -> None:
    """Publish stored readings to a topic as JSON messages keyed by vehicle."""
    readings_df = build_session().read.parquet(arguments.readings)
    events_df = readings_df.withColumnRenamed("alert_type", "event_type")
    print(
        f"{publish(encode_messages(events_df), _build_topic(arguments))} messages published"
    )


def refresh_alerts(arguments: argparse.Namespace) -> None:
    """Update names and depots in gold from the vehicles table. Stop the gold stream first."""
    lake = _build_lakehouse(build_session(), arguments)
    report_df = maintenance.refresh_gold_attributes(lake.gold, lake.vehicles.read())
    print(f"{report_df.where('refreshed').count()} vehicles refreshed")


def compact(arguments: argparse.Namespace) -> None:
    """Compact small files in the lakehouse layers. Stop the streams first."""
    lake = _build_lakehouse(build_session(), arguments)
    maintenance.compact_layers(lake)
    maintenance.layer_inventory(lake).show()


def repair_silver(arguments: argparse.Namespace) -> None:
    """Backfill closed silver windows with late-arriving readings. Stop the streams first."""
    lake = _build_lakehouse(build_session(), arguments)
    settings = _build_stream_settings(arguments)
    readings = maintenance.get_closed_window_readings(lake, settings)
    with released_storage(lake.spark):
        if arguments.rebuild:
            maintenance.rebuild_silver(lake, readings, settings)
        else:
            maintenance.backfill_silver(lake, readings, settings).groupBy(
                "outcome"
            ).count().show()
    maintenance.merge_into_gold(lake.gold, lake.silver.read(), keep_newer=True)
    maintenance.layer_inventory(lake).show()


def recover(arguments: argparse.Namespace) -> None:
    """Restore the progress of the bronze, silver and gold streams from their tables."""
    lake = _build_lakehouse(build_session(), arguments)
    recover_streams(
        StreamRunner(lake, _build_stream_settings(arguments)), _build_topic(arguments)
    )
    maintenance.layer_inventory(lake).show()


def show_changes(arguments: argparse.Namespace) -> None:
    """Read the change feed written by a gold stream run with --record-changes."""
    feed = ChangeFeed(_build_lakehouse(build_session(), arguments))
    _write_or_show(feed.read(arguments.from_version), arguments)


def _write_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        write_parquet(df, arguments.output)
    else:
        df.show(arguments.rows, truncate=40)


def _build_lakehouse(spark: SparkSession, arguments: argparse.Namespace) -> Lakehouse:
    return Lakehouse(spark, arguments.lake, arguments.namespace_prefix)


def _build_topic(arguments: argparse.Namespace) -> Topic:
    if arguments.topic is None:
        raise SystemExit("--topic is needed to read or write messages")
    if arguments.broker is None:
        return FolderTopic(arguments.topic, arguments.batch_limit)
    return KafkaTopic(
        arguments.broker,
        arguments.topic,
        username=arguments.username,
        password=os.environ.get(PASSWORD_ENV_VAR, ""),
        max_offsets_per_trigger=arguments.batch_limit,
    )


def _build_stream_settings(arguments: argparse.Namespace) -> StreamSettings:
    return StreamSettings(
        drain=arguments.drain,
        trigger=arguments.trigger,
        window=arguments.window,
        lateness=arguments.lateness,
        max_clock_lead=None if arguments.trust_clocks else MAX_CLOCK_LEAD,
        label_pick=arguments.label,
        keep_newer=arguments.keep_newer,
        skip_stored=arguments.skip_stored,
        record_changes=arguments.record_changes,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="haulwatch", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    lake = _build_lake_options()
    topic = _build_topic_options()
    output = _build_output_options()

    def add(
        name: str, run: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        cmd = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        cmd.set_defaults(command=run)
        return cmd

    add("jobs", list_jobs)

    run_cmd = add("run", run_job, output)
    run_cmd.add_argument(
        "job",
        choices=registry.discover_jobs(),
        metavar="job",
        help="a name that `jobs` lists",
    )
    run_cmd.add_argument("data", help="the folder to read")

    add("sql", run_sql, lake, output).add_argument(
        "query", help="one Spark SQL statement"
    )

    setup_cmd = add("setup", set_up, lake)
    vehicles_group = setup_cmd.add_mutually_exclusive_group()
    vehicles_group.add_argument("--vehicles", help="the vehicle register, in Parquet")
    vehicles_group.add_argument(
        "--vehicles-csv", help="the vehicle register, as one CSV file"
    )
    setup_cmd.add_argument("--routes", help="the routes' boxes, in Parquet")

    add("stream", run_streams, lake, topic, _build_stream_options())
    add("publish", publish_readings, topic).add_argument(
        "readings", help="readings in Parquet"
    )
    add("refresh-alerts", refresh_alerts, lake)
    add("compact", compact, lake)
    add("recover", recover, lake, topic, _build_stream_options())

    repair_cmd = add("repair-silver", repair_silver, lake, _build_stream_options())
    repair_cmd.add_argument(
        "--rebuild", action="store_true", help="compute every closed window anew"
    )

    changes_cmd = add("changes", show_changes, lake, output)
    changes_cmd.add_argument(
        "--from-version", type=int, default=1, help="the first commit to read"
    )
    return parser


def _build_lake_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument("lake", help="the root folder of the lakehouse")
    options.add_argument(
        "--namespace-prefix", default="", help="put before its catalog namespaces"
    )
    return options


def _build_output_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument("--output", help="write the whole result to this new folder")
    options.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )
    return options


def _build_topic_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--topic", help="a folder of messages, or with --broker a topic's name"
    )
    options.add_argument("--broker", help="host:port of Kafka-compatible servers")
    options.add_argument(
        "--username", help=f"log in with the password in ${PASSWORD_ENV_VAR}"
    )
    options.add_argument(
        "--batch-limit", type=int, help="most files or offsets per micro-batch"
    )
    return options


def _build_stream_options() -> argparse.ArgumentParser:
    def seconds(text: str) -> timedelta:
        return timedelta(seconds=float(text))

    defaults = StreamSettings()
    options = argparse.ArgumentParser(add_help=False)
    add = options.add_argument
    add(
        "--streams",
        nargs="+",
        choices=STREAMS,
        default=["bronze", "silver", "gold"],
        metavar="NAME",
        help=f"by default the first three of: {', '.join(STREAMS)}",
    )
    add("--drain", action="store_true", help="process what is there now, then stop")
    add(
        "--trigger",
        type=seconds,
        default=defaults.trigger,
        help="seconds between micro-batches",
    )
    add("--window", type=seconds, default=defaults.window, help="seconds per window")
    add(
        "--lateness",
        type=seconds,
        default=defaults.lateness,
        help="seconds a reading may be late",
    )
    add(
        "--label",
        choices=["last", "worst"],
        default=defaults.label_pick,
        help="a window's label",
    )
    add(
        "--trust-clocks",
        action="store_true",
        help="let even a fast clock close windows",
    )
    add(
        "--keep-newer",
        action="store_true",
        help="never let an older window overwrite gold",
    )
    add(
        "--skip-stored",
        action="store_true",
        help="store each broker position in bronze once",
    )
    add(
        "--record-changes",
        action="store_true",
        help="keep a feed of the changes to gold",
    )
    return options
