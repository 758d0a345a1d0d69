"""Per-table summaries of stored data and of the changes made by a run."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from ladlehouse.functions.money import TOTAL_TYPE
from ladlehouse.operators.increments import union_all
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.merge import ChangeSet
from ladlehouse.warehouse.spec import TableSpec
from ladlehouse.warehouse.store import Warehouse

# The column to sum for each table with monetary amounts.
_PRIMARY_AMOUNT_COLUMNS = {
    catalog.SALES: "total_sum",
    catalog.SETTLEMENTS: "restaurant_reward_sum",
    catalog.LEDGER: "courier_reward_sum",
}


def summarize(
    warehouse: Warehouse, specs: Iterable[TableSpec] = catalog.LAYER_TABLES
) -> DataFrame:
    """Return each table's row count, distinct id count and, where applicable, primary amount total."""

    def aggregate_by_id_bucket(spec: TableSpec) -> DataFrame:
        # Count distinct ids with one bitmap per bucket of 64 consecutive ids to avoid shuffling every id.
        id_buckets = warehouse.read(spec).groupBy(F.expr("shiftright(id, 6) AS word"))
        amount_sql = (
            f"sum({_PRIMARY_AMOUNT_COLUMNS[spec]})"
            if spec in _PRIMARY_AMOUNT_COLUMNS
            else "NULL"
        )
        return id_buckets.agg(
            F.expr("count(id) AS ids"),
            F.expr("bit_count(bit_or(shiftleft(1L, int(id & 63)))) AS distinct_ids"),
            F.expr(f"{amount_sql} AS amount"),
        )

    return _group_by_table(
        warehouse.spark, {spec: aggregate_by_id_bucket(spec) for spec in specs}
    ).agg(
        F.expr("coalesce(sum(ids), 0) AS row_count"),
        F.expr("coalesce(sum(distinct_ids), 0) AS distinct_ids"),
        F.sum("amount").cast(TOTAL_TYPE).alias("amount"),
    )


def summarize_changes(
    spark: SparkSession, change_sets: Iterable[ChangeSet]
) -> DataFrame:
    """Return each table's insert, update and delete counts for a run, and the net change in its primary amount."""

    def compute_amount_deltas(change_set: ChangeSet) -> DataFrame:
        amount_column = _PRIMARY_AMOUNT_COLUMNS.get(change_set.table.spec)
        delta_sql = (
            f"coalesce({amount_column}, 0) - coalesce(old.{amount_column}, 0)"
            if amount_column
            else "NULL"
        )
        return change_set.rows.selectExpr("change_kind", f"{delta_sql} AS amount")

    count_exprs = [
        F.expr(f"count_if(change_kind = '{kind}') AS {kind}")
        for kind in ("inserted", "updated", "deleted")
    ]
    grouped_changes = _group_by_table(
        spark,
        {
            change_set.table.spec: compute_amount_deltas(change_set)
            for change_set in change_sets
        },
    )
    return grouped_changes.agg(
        *count_exprs, F.sum("amount").cast(TOTAL_TYPE).alias("amount_change")
    )


def _group_by_table(
    spark: SparkSession, dfs_by_table: Mapping[TableSpec, DataFrame]
) -> GroupedData:
    labelled_dfs = [
        df.selectExpr(f"'{spec.layer}' AS layer", f"'{spec.name}' AS table_name", "*")
        for spec, df in dfs_by_table.items()
    ]
    # Add a placeholder row per table so that empty tables still appear in the result.
    placeholder_rows = [
        f"('{spec.layer}', '{spec.name}', {'0BD' if spec in _PRIMARY_AMOUNT_COLUMNS else 'NULL'})"
        for spec in dfs_by_table
    ]
    labelled_dfs.append(
        spark.sql(
            f"SELECT * FROM VALUES {', '.join(placeholder_rows)} AS blank(layer, table_name, amount)"
        )
    )
    return union_all(labelled_dfs).groupBy("layer", "table_name")
