"""Test table storage, merges and load state."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from ladlehouse.loads.refresh import create_layers
from ladlehouse.operators.constraints import ConstraintViolation
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.merge import append_new_rows, insert_missing, merge
from ladlehouse.warehouse.spec import ID, TableSpec
from ladlehouse.warehouse.store import Warehouse
from tests.support import make_dataframe, values

LOG = TableSpec("test", "log", dict(id=ID))
SHOPS = TableSpec(
    "test",
    "shops",
    dict(id=ID, code=ID, staff="int"),
    key=("code",),
    checks={"staff": "staff >= 0"},
)
TILLS = TableSpec(
    "test",
    "tills",
    dict(id=ID, code=ID, shop_id=ID),
    key=("code",),
    parents={"shop_id": SHOPS},
)


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def shops(warehouse, *rows):
    return make_dataframe(warehouse.spark, "code bigint, staff int", rows)


def test_upsert_preserves_ids_and_rewrites_only_affected_blocks(strained_warehouse):
    warehouse = strained_warehouse
    insert_missing(
        warehouse,
        SHOPS,
        shops(warehouse, *((code, 1) for code in range(1, 351))),
        order=["code"],
    )
    folders_before = warehouse[SHOPS].manifest.folders

    changes = merge(warehouse, SHOPS, shops(warehouse, (5, 1), (150, 2), (999, 3)))

    assert (changes.inserted, changes.updated, changes.deleted) == (1, 1, 0)
    assert {
        folders_before[name]
        for name in folders_before.keys() - warehouse[SHOPS].manifest.folders.keys()
    } == {1}
    expected = [(code, code, 2 if code == 150 else 1) for code in range(1, 351)] + [
        (351, 999, 3)
    ]
    assert values(reopen_warehouse(warehouse).read(SHOPS)) == expected
    assert [Path(path).name for path in warehouse[SHOPS].unused_paths()] == ["block=1"]


def test_ids_are_assigned_by_time_and_key_regardless_of_block_size(
    spark, strained_warehouse, tmp_path
):
    visits = TableSpec(
        "test",
        "visits",
        dict(id=ID, code=ID, day="int"),
        key=("code",),
        dated_by=("day",),
    )
    expected = list(enumerate(sorted(range(399), key=lambda code: code % 8), start=1))
    for warehouse in (
        strained_warehouse,
        Warehouse(spark, str(tmp_path / "one block")),
    ):
        merge(
            warehouse,
            visits,
            warehouse.spark.range(399).selectExpr("id AS code", "id % 8 AS day"),
        )
        assert values(warehouse.read(visits), "id", "code") == expected
    assert values(
        strained_warehouse[visits].read(blocks=[3]), "min(day)", "count(*)"
    ) == [(5, 100)]


def test_append_rejects_schema_mismatch(warehouse):
    warehouse[LOG].append(warehouse.spark.range(1))
    extended_spec = TableSpec(LOG.layer, LOG.name, dict(id=ID, code=ID))
    with pytest.raises(ConstraintViolation, match="other columns"):
        warehouse[extended_spec].append(
            warehouse.spark.range(1).selectExpr("id", "id AS code")
        )


def test_deleted_ids_are_not_reused(warehouse):
    merge(warehouse, SHOPS, shops(warehouse, (10, 1)))
    merge(warehouse, SHOPS, shops(warehouse), replacing=warehouse.read(SHOPS))
    assert warehouse[SHOPS].is_empty
    merge(warehouse, SHOPS, shops(warehouse, (10, 1)))
    assert values(warehouse.read(SHOPS)) == [(2, 10, 1)]


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([(2, None)], 'missing_staff at {"code":2}'),
        ([(2, -1)], 'staff at {"code":2}'),
        ([(2, 1), (2, 2)], 'repeated_key at {"code":2}'),
        ([(1, 1), (1, 1)], 'repeated_key at {"code":1}'),
    ],
)
def test_constraint_violation_reports_key_and_leaves_table_unchanged(
    warehouse, rows, complaint
):
    merge(warehouse, SHOPS, shops(warehouse, (1, 1)))
    with pytest.raises(ConstraintViolation, match=complaint):
        merge(warehouse, SHOPS, shops(warehouse, (3, 3), *rows))
    assert values(reopen_warehouse(warehouse).read(SHOPS)) == [(1, 1, 1)]


def test_foreign_key_requires_existing_parent(warehouse):
    def upsert_till(shop_id):
        merge(
            warehouse,
            TILLS,
            make_dataframe(
                warehouse.spark, "code bigint, shop_id bigint", [(1, shop_id)]
            ),
        )

    insert_missing(
        warehouse, SHOPS, shops(warehouse, (1, 1), (2, 1), (3, 1)), order=["code"]
    )
    merge(
        warehouse,
        SHOPS,
        shops(warehouse, (1, 1), (3, 1)),
        replacing=warehouse.read(SHOPS),
    )
    upsert_till(3)
    for missing_id in (0, 2, 4):
        with pytest.raises(ConstraintViolation, match="orphaned_shop_id"):
            upsert_till(missing_id)


def test_failed_overwrite_leaves_table_unchanged(warehouse):
    warehouse[LOG].append(warehouse.spark.range(3))
    failing_df = warehouse.spark.range(8, numPartitions=4).selectExpr(
        "if(id = 7, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(PySparkException):
        warehouse[LOG].overwrite(failing_df)
    assert values(reopen_warehouse(warehouse).read(LOG)) == [(0,), (1,), (2,)]


def test_reader_keeps_snapshot_and_conflicting_write_is_rejected(warehouse):
    warehouse[LOG].append(warehouse.spark.range(1))
    snapshot_df = warehouse.read(LOG)
    stale_writer = reopen_warehouse(warehouse)[LOG]
    warehouse[LOG].overwrite(warehouse.spark.range(5, 6))
    with pytest.raises(FileExistsError):
        stale_writer.append(warehouse.spark.range(9, 10))
    assert (values(snapshot_df), values(reopen_warehouse(warehouse).read(LOG))) == (
        [(0,)],
        [(5,)],
    )


def test_staging_file_is_splittable_by_row_group(warehouse):
    table = warehouse[catalog.STAGED_COURIERS]
    df = warehouse.spark.range(100_000, numPartitions=1)
    table.append(
        df.selectExpr(
            "id", "string(id) AS object_id", "sha2(string(id), 512) AS object_value"
        )
    )
    (file_path,) = table.read().inputFiles()
    assert pq.ParquetFile(file_path).num_row_groups >= 3


def test_overlapping_batches_are_deduplicated_by_id(warehouse):
    for first_id, last_id in ((5, 9), (0, 6), (0, 6), (9, 11)):
        append_new_rows(
            warehouse[LOG],
            warehouse.spark.range(first_id, last_id + 1),
            first_id,
            last_id,
        )
    assert values(warehouse.read(LOG)) == [(row_id,) for row_id in range(12)]


def test_cursors_are_monotonic_and_log_is_compacted(warehouse):
    for position in [*range(1, 21), 20, 7, None]:
        warehouse.core_cursors.advance({"dm_users": position})
    reopened = reopen_warehouse(warehouse)
    assert (
        reopened.core_cursors.position("dm_users"),
        reopened.core_cursors.position("dm_orders"),
    ) == (20, 0)
    assert values(reopened.read(catalog.CORE_CURSORS).dropna(), "id", "cut_param") == [
        (n, n) for n in range(1, 21)
    ]
    assert len(reopened[catalog.CORE_CURSORS].manifest.folders) < 10


def test_stream_checkpoint_is_reused_until_table_is_reset(warehouse):
    checkpoint_path = warehouse.stream_progress(LOG)
    assert reopen_warehouse(warehouse).stream_progress(LOG) == checkpoint_path
    warehouse[LOG].reset()
    assert reopen_warehouse(warehouse).stream_progress(LOG) != checkpoint_path


def test_empty_tables_are_persisted_with_declared_schema(warehouse):
    create_layers(warehouse)
    reopen_warehouse(warehouse).register_views()
    for spec in catalog.LAYER_TABLES:
        table_df = warehouse.spark.table(f"{spec.layer}_{spec.name}")
        (file_path,) = table_df.inputFiles()
        assert (dict(table_df.dtypes), pq.read_schema(file_path).names) == (
            spec.columns,
            list(spec.columns),
        )
