"""Test that reports read the stored fact table when it is up to date and fall back to staging otherwise."""

import pytest

from ladlehouse.jobs.index import find_jobs
from ladlehouse.jobs.setup import build_loaded_warehouse
from ladlehouse.loads.refresh import load_table
from ladlehouse.plans import documents
from ladlehouse.plans.core import StagedCore
from ladlehouse.reports.core import open_core
from ladlehouse.warehouse import catalog
from tests.scenario import INITIAL_TS
from tests.support import assert_same_rows, stage_rows, run_named_sql


def test_current_core_skips_parsing_and_stale_core_falls_back_to_staging(
    spark, sample_folder, monkeypatch
):
    warehouse = build_loaded_warehouse(spark, sample_folder)
    jobs = find_jobs()
    with monkeypatch.context() as patch:
        patch.setattr(
            documents,
            "parse_payloads",
            lambda *_, **__: pytest.fail("A payload was parsed again"),
        )
        for name in ("settlement_rollup", "courier_order_payouts"):
            assert_same_rows(
                jobs[name](spark, warehouse.root).collect(),
                run_named_sql(name, sample_folder),
            )
        day_counts_df = (
            jobs["forecast_restaurant_payouts"](spark, warehouse.root)
            .groupBy("restaurant_id")
            .count()
        )
        assert {count for _, count in day_counts_df.collect()} == {14}

    stage_rows(
        warehouse,
        catalog.STAGED_USERS,
        ("u1", {"name": "Ann", "login": "ann"}, INITIAL_TS),
    )
    assert isinstance(open_core(spark, warehouse.root), StagedCore)
    # This load brings every cursor up to date, but pending orders may have been waiting for this user.
    load_table(warehouse, catalog.USERS.name)
    assert isinstance(open_core(spark, warehouse.root), StagedCore)
