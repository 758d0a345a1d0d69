"""Health checks for a stored warehouse: constraint violations and counts of rejected or held rows."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlehouse.jobs.setup import open_or_build_warehouse
from ladlehouse.operators.constraints import violated_rules, find_key_violations
from ladlehouse.operators.increments import union_all
from ladlehouse.session import run_concurrently
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.spec import TableSpec
from ladlehouse.warehouse.store import Warehouse


def build_constraint_report(
    warehouse: Warehouse, specs: Iterable[TableSpec] = (*catalog.CORE, *catalog.MARTS)
) -> DataFrame:
    """Return one row per table and constraint, with the number of stored rows that violate it.

    Loads validate only the rows they write. This validates entire tables, which is useful after a restore or repair.
    """

    def validate_table(spec: TableSpec) -> DataFrame:
        df = warehouse.read(spec)
        unique_keys = {"repeated_id": ["id"], "repeated_key": spec.key}
        parent_dfs = {
            column: warehouse.read(parent) for column, parent in spec.parents.items()
        }
        rule_names = (
            *unique_keys,
            *(f"orphaned_{column}" for column in parent_dfs),
            *spec.row_rules,
        )
        findings = [
            warehouse.spark.sql(
                f"SELECT explode(array{rule_names}) AS rule_name, 0L AS occurrences"
            ),
            df.select(
                F.explode(violated_rules(spec.row_rules)).alias("rule_name"),
                F.expr("1L AS occurrences"),
            ),
            find_key_violations(df, unique_keys, parent_dfs),
        ]
        return union_all(findings).withColumn("table_name", F.lit(spec.name))

    findings = union_all(
        run_concurrently(
            warehouse.spark, *(partial(validate_table, spec) for spec in specs)
        )
    )
    return findings.groupBy("table_name", "rule_name").agg(
        F.sum("occurrences").alias("violating_rows")
    )


def count_rejected_and_held_rows(warehouse: Warehouse) -> DataFrame:
    """Count `rejected` and `held` rows by target table and reason."""

    def read_reasons(
        target: TableSpec, state: str, source: TableSpec, reason_expr: str = "reason"
    ) -> DataFrame:
        label_exprs = f"'{target.name}' AS table_name", f"'{state}' AS state"
        return warehouse.read(source).selectExpr(
            *label_exprs, f"{reason_expr} AS reason"
        )

    reason_dfs = [
        *(
            read_reasons(target, "rejected", source)
            for target, source in catalog.REJECTED_ROWS.items()
        ),
        *(
            read_reasons(mart, "rejected", source, "reasons[0]")
            for mart, source in catalog.REJECTED_MART_ROWS.items()
        ),
        *(
            read_reasons(target, "held", source, "'unknown_parent'")
            for target, source in catalog.HELD_ROWS.items()
        ),
        read_reasons(catalog.SALES, "rejected", catalog.REJECTED_ITEMS),
        read_reasons(catalog.SALES, "held", catalog.HELD_ITEMS),
    ]
    return (
        union_all(reason_dfs)
        .groupBy("table_name", "state", "reason")
        .agg(F.count("*").alias("row_count"))
    )


def check_stored_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Validate all not-null, range, unique and foreign key constraints on the stored core and mart tables."""
    return build_constraint_report(open_or_build_warehouse(spark, folder))


def summarize_set_aside_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that loads have rejected or held for retry, by table and reason."""
    return count_rejected_and_held_rows(open_or_build_warehouse(spark, folder))
