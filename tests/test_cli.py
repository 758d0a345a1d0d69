"""End-to-end tests of the warehouse lifecycle through the CLI."""

from pathlib import Path

import pytest

from ladlehouse.cli import main
from ladlehouse.jobs.index import find_jobs
from ladlehouse.sources.tables import InputTables
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.store import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import assert_same_rows, run_named_sql, write_tables


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == find_jobs().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_refresh_check_and_report_on_imported_warehouse(
    spark, awkward_folder, tmp_path, capsys
):
    rows_by_table = generate_edge_case_tables()
    staging_folder = write_tables(
        tmp_path,
        {
            spec: rows_by_table[spec]
            for spec in (*catalog.FEEDS, catalog.STAGING_CURSORS)
        },
    )
    root = f"{tmp_path}/warehouse"
    main(["create", root, "--existing", staging_folder])
    main(["refresh", root, "--recorded", staging_folder])
    main(["load", root, "dm_users"])
    main(["check", root])
    assert_same_rows(
        Warehouse(spark, root).read(catalog.LEDGER).collect(),
        run_named_sql("courier_ledger", awkward_folder),
    )

    main(["run", "courier_shifts", root, "--output", f"{tmp_path}/shifts"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shifts").collect(),
        run_named_sql("courier_shifts", awkward_folder),
    )

    main(["status", root])
    assert "several_deliveries" in capsys.readouterr().out
    main(["export", root])
    exported_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert_same_rows(
        exported_df.collect(), run_named_sql("export_wide_sales", awkward_folder)
    )

    couriers = Warehouse(spark, root)[catalog.COURIERS]
    couriers.append(couriers.read())
    with pytest.raises(SystemExit, match="dm_couriers: repeated_key"):
        main(["check", root])
    assert (
        find_jobs()["check_stored_constraints"](spark, root)
        .filter("violating_rows > 0")
        .count()
        == 2
    )


def test_landed_files_are_streamed_into_both_marts(spark, awkward_folder, tmp_path):
    root = f"{tmp_path}/warehouse"
    input_tables = InputTables(spark, awkward_folder)
    for feed in catalog.PAYLOAD_FEEDS:
        if feed in catalog.ACTIVITY_FEEDS:
            input_tables.read(feed).write.parquet(f"{tmp_path}/landing/{feed.name}")
        else:
            Warehouse(spark, root)[feed].append(input_tables.read(feed))

    main(["stream", root, f"{tmp_path}/landing"])

    for mart, name in (
        (catalog.SETTLEMENTS, "settlement_report"),
        (catalog.LEDGER, "courier_ledger"),
    ):
        assert_same_rows(
            spark.read.parquet(f"{root}/published/{mart.name}").collect(),
            run_named_sql(name, awkward_folder),
        )
    report = "top_products_per_restaurant"
    assert_same_rows(
        find_jobs()[report](spark, root).collect(),
        run_named_sql(report, awkward_folder),
    )
    assert not list(
        Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob(
            "temporary-*"
        )
    )
