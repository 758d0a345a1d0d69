"""The command line: operate a warehouse, or run one job over a warehouse or a folder of input tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from ladlehouse.files import Folder
from ladlehouse.jobs.index import find_jobs
from ladlehouse.loads.backfill import backfill
from ladlehouse.loads.export import (
    WIDE_SALES,
    export_marts,
    export_sales,
    list_superseded_versions,
)
from ladlehouse.loads.refresh import create_layers, load_marts, load_table, refresh
from ladlehouse.loads.repairs import replay_repairs
from ladlehouse.quality.stored import (
    build_constraint_report,
    count_rejected_and_held_rows,
)
from ladlehouse.session import build_session
from ladlehouse.sources.live import LiveSources
from ladlehouse.sources.recorded import RecordedSources
from ladlehouse.sources.tables import InputTables
from ladlehouse.streaming.queries import maintain_sales
from ladlehouse.streaming.replay import run_available_now, read_landing_stream
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.store import Warehouse
from ladlehouse.warehouse.summary import summarize


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ladlehouse").setLevel(logging.INFO)
    if options.command == "jobs":
        for name, job in sorted(find_jobs().items()):
            print(f"{name}: {job.__doc__.splitlines()[0]}")
    elif options.command == "run":
        job = find_jobs()[options.job]
        saving = {"save_to": options.save_to} if options.save_to else {}
        if saving and "save_to" not in inspect.signature(job).parameters:
            raise SystemExit(f"{options.job} saves nothing besides its result")
        result = job(build_session(options.master), options.folder, **saving)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show()
    else:
        options.action(
            Warehouse(build_session(options.master), options.warehouse), options
        )


def _create(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Create all tables empty, replacing earlier ones."""
    create_layers(
        warehouse,
        InputTables(warehouse.spark, options.existing) if options.existing else None,
    )


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Bring staging, core and marts up to date with the sources, and publish the marts."""
    if options.live:
        sources = LiveSources.from_toml(
            warehouse.spark, options.live.read_text(encoding="utf-8")
        )
    else:
        sources = RecordedSources(InputTables(warehouse.spark, options.recorded))
    refresh(
        warehouse,
        sources,
        current_menu_only=not options.all_versions,
        strict=options.strict,
    )
    export_marts(warehouse, _get_publish_path(options))


def _load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run the load of one core table or mart, and no other."""
    changes = load_table(
        warehouse,
        options.table,
        current_menu_only=not options.all_versions,
        strict=options.strict,
    )
    if changes.table.spec in catalog.MARTS:
        export_marts(warehouse, _get_publish_path(options))


def _repair(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Repair the quarantined legacy payloads, replay them into core and marts, and publish the marts."""
    replay_repairs(warehouse)
    load_marts(
        warehouse, current_menu_only=not options.all_versions, strict=options.strict
    )
    export_marts(warehouse, _get_publish_path(options))


def _backfill(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Build the core from staging month by month, or resume doing so."""
    _show_report(backfill(warehouse).orderBy("run_month"))


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Keep staging, core and the published marts current from files of the feeds as they land."""

    def settle(warehouse: Warehouse) -> None:
        load_marts(
            warehouse, current_menu_only=not options.all_versions, strict=options.strict
        )
        export_marts(warehouse, _get_publish_path(options))

    landing = Folder(warehouse.spark, options.landing)
    streams = {}
    for feed in catalog.PAYLOAD_FEEDS:
        landing.make(feed.name)
        streams[feed] = read_landing_stream(
            warehouse.spark, feed, landing.resolve(feed.name)
        )
    query = maintain_sales(warehouse, streams, then=settle)
    progress = warehouse.stream_progress(catalog.SALES)
    if options.every:
        query.trigger(processingTime=options.every).option(
            "checkpointLocation", progress
        ).start().awaitTermination()
    else:
        run_available_now(query, progress)


def _export(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Publish the wide sales table and print its folder."""
    export_sales(warehouse, _get_publish_path(options))
    print(f"{_get_publish_path(options)}/{WIDE_SALES}")


def _status(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Show the size of each table and what the loads have set aside."""
    _show_report(
        summarize(warehouse)
        .drop("distinct_ids")
        .orderBy("layer", "table_name", ascending=[False, True])
    )
    _show_report(
        count_rejected_and_held_rows(warehouse).orderBy("table_name", "state", "reason")
    )


def _check(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Verify every constraint on the stored tables, and fail if one is broken."""
    broken = build_constraint_report(warehouse).filter("violating_rows > 0").collect()
    if broken:
        raise SystemExit(
            "\n".join(f"{table}: {rule} in {rows} rows" for table, rule, rows in broken)
        )


def _unused(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """List the superseded folders that a retention job may remove."""
    tables = (
        path for spec in catalog.ALL_TABLES for path in warehouse[spec].unused_paths()
    )
    for path in (
        *tables,
        *list_superseded_versions(warehouse.spark, _get_publish_path(options)),
    ):
        print(path)


def _get_publish_path(options: argparse.Namespace) -> str:
    return options.published or f"{options.warehouse}/published"


def _show_report(report: DataFrame) -> None:
    report.show(1000, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ladlehouse", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit chooses it"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def warehouse_command(
        action: Callable[[Warehouse, argparse.Namespace], None],
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        command.add_argument("warehouse", help="the warehouse's folder")
        command.set_defaults(action=action)
        return command

    warehouse_command(_create).add_argument(
        "--existing", help="a folder of staging tables and cursors to import"
    )

    refreshing = warehouse_command(_refresh)
    source = refreshing.add_mutually_exclusive_group(required=True)
    source.add_argument("--recorded", help="a folder of recorded sources")
    source.add_argument(
        "--live", type=Path, help="a TOML file that describes the live sources"
    )

    streaming = warehouse_command(_stream)
    streaming.add_argument(
        "landing", help="a folder with one subfolder of Parquet files per staging table"
    )
    streaming.add_argument(
        "--every", help="keep running, with one batch per interval such as '5 minutes'"
    )

    loading = warehouse_command(_load)
    loading.add_argument(
        "table", choices=[spec.name for spec in (*catalog.CORE, *catalog.MARTS)]
    )

    settling = (refreshing, streaming, loading, warehouse_command(_repair))
    for command in settling:
        command.add_argument(
            "--all-versions",
            action="store_true",
            help="also settle products that left the menu",
        )
        command.add_argument(
            "--strict",
            action="store_true",
            help="fail rather than quarantine a mart row",
        )
    for command in (*settling, warehouse_command(_export), warehouse_command(_unused)):
        command.add_argument(
            "--published",
            help="the folder of the published tables; by default <warehouse>/published",
        )
    for action in (_backfill, _status, _check):
        warehouse_command(action)

    commands.add_parser("jobs", help="List the jobs.")
    running = commands.add_parser(
        "run", help="Run one job, leaving its input as it is."
    )
    running.add_argument("job", choices=find_jobs(), metavar="job")
    running.add_argument("folder", help="a warehouse or a folder of input tables")
    running.add_argument(
        "--output",
        help="a new folder for the whole result; without it the first rows are shown",
    )
    running.add_argument(
        "--save-to",
        help="where a job that saves a model, a report or an export puts it",
    )
    return parser
