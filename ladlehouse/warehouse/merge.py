"""Upserts that preserve surrogate ids, validate constraints first and write only changed rows."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladlehouse.operators.constraints import (
    ConstraintViolation,
    conform_to_schema,
    first_violated_rule,
    find_key_violations,
)
from ladlehouse.operators.lookups import semi_join
from ladlehouse.operators.numbering import assign_ids
from ladlehouse.scratch import materialize, materialize_with_count
from ladlehouse.warehouse.spec import TableSpec
from ladlehouse.warehouse.store import Warehouse
from ladlehouse.warehouse.table import StaleRows, Table

logger = logging.getLogger(__name__)

_INSERTED_OR_UPDATED = "change_kind IN ('inserted', 'updated')"
_UPDATED_OR_DELETED = "change_kind IN ('updated', 'deleted')"

# Ids are assigned consecutively from 1, so they stay contiguous until a delete sets this metadata flag.
_HAS_GAPS = "has_gaps"


@dataclass(frozen=True)
class ChangeSet:
    """A validated diff between existing rows and the source rows that replace them.

    `rows` has the table's columns with their new values (null for deletes), an `old` struct with the existing
    values, and a `change_kind` of inserted, updated, deleted or unchanged.
    """

    table: Table
    rows: DataFrame
    inserted: int = 0
    updated: int = 0
    deleted: int = 0
    blocks: Sequence[int] = ()
    totals: Mapping[str, Any] = field(default_factory=dict)

    def write(self) -> ChangeSet:
        """Commit the changes atomically."""
        counts = self.inserted, self.updated, self.deleted
        if any(counts):
            stale_rows = StaleRows(
                self.rows.filter(_UPDATED_OR_DELETED).selectExpr("id"),
                self.updated + self.deleted,
                self.blocks,
            )
            marks = {_HAS_GAPS: True} if self.deleted else {}
            self.table.replace(
                stale_rows, self.rows.filter(_INSERTED_OR_UPDATED), **marks
            )
            logger.info(
                "%s: %d inserted, %d updated, %d deleted", self.table.spec, *counts
            )
        return self

    def affecting(self, *columns: str) -> DataFrame:
        """Return inserted and deleted rows, plus rows where any of `columns` changed."""
        return self.rows.filter(
            f"change_kind IN ('inserted', 'deleted') OR NOT ({_unchanged_condition(*columns)})"
        )


def empty_change_set(table: Table) -> ChangeSet:
    """Return an empty change set for a no-op load."""
    return ChangeSet(
        table,
        table.no_rows().selectExpr(
            "*", "struct(*) AS old", "'unchanged' AS change_kind"
        ),
    )


def fetch_matching_rows(table: Table, keys_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the existing rows that match `keys_df`, materialized for reuse, and their count."""
    if table.is_empty:
        return table.no_rows(), 0
    return materialize_with_count(
        semi_join(table.read_candidates(keys_df), keys_df, *keys_df.columns)
    )


def plan_merge(
    warehouse: Warehouse,
    spec: TableSpec,
    source_df: DataFrame,
    *,
    replacing: DataFrame | None = None,
    order: Sequence[str] = (),
    one_per_key: bool = False,
    **totals: str,
) -> ChangeSet:
    """Compute the changes from merging `source_df` without writing; raise `ConstraintViolation` if they are invalid.

    Rows are joined on the table's key. Matched rows keep their ids, and new rows get the next ids in `order`. This
    defaults to event time and key, so later runs find recent rows in the last few blocks. `replacing` holds all
    existing rows that `source_df` replaces: those with no source match are deleted. If it is omitted, nothing is
    deleted. The aggregates in `totals` are computed over the changes in the same pass. Set `one_per_key` to skip
    the duplicate key check when the caller has already deduplicated the source by key.
    """
    table = warehouse[spec]
    key_sql = ", ".join(spec.key)
    conformed_df = conform_to_schema(source_df, spec.values, spec.defaults).selectExpr(
        "*", "true AS supplied"
    )
    rules = {**spec.row_rules, **_foreign_key_range_rules(warehouse, spec)}
    violated_rule = F.when(
        F.expr("change_kind != 'deleted'"), first_violated_rule(rules)
    )
    changes_df, metrics = assign_ids(
        _classify_changes(table, conformed_df, replacing),
        after=table.last_id or 0,
        order=order or list(dict.fromkeys([*spec.dated_by, *spec.key])),
        inserted="count_if(change_kind = 'inserted')",
        updated="count_if(change_kind = 'updated')",
        deleted="count_if(change_kind = 'deleted')",
        blocks=f"collect_set(if({_UPDATED_OR_DELETED}, {table.block_sql}, NULL))",
        violation=F.min(
            F.concat(violated_rule, F.expr(f"' at ' || to_json(struct({key_sql}))"))
        ),
        **totals,
    )
    violation = metrics.pop("violation") or _find_foreign_key_violation(
        warehouse, spec, changes_df
    )
    if not violation and not one_per_key:
        violation = _find_unique_key_violation(spec, changes_df)
    if violation:
        raise ConstraintViolation(f"{spec}: {violation}")
    computed_totals = {name: metrics.pop(name) for name in totals}
    return ChangeSet(
        table, changes_df.drop("supplied"), totals=computed_totals, **metrics
    )


def merge(
    warehouse: Warehouse, spec: TableSpec, source_df: DataFrame, **options: Any
) -> ChangeSet:
    """Upsert `source_df` into the table. See `plan_merge` for details."""
    return plan_merge(warehouse, spec, source_df, **options).write()


def insert_missing(
    warehouse: Warehouse, spec: TableSpec, source_df: DataFrame, **options: Any
) -> ChangeSet:
    """Insert rows with new keys, leaving existing rows unchanged. `options` are passed to `plan_merge`."""
    table = warehouse[spec]
    if not table.is_empty:
        source_df = source_df.join(
            table.read_candidates(source_df.selectExpr(*spec.key)),
            list(spec.key),
            "left_anti",
        )
    return plan_merge(
        warehouse, spec, source_df, replacing=table.no_rows(), **options
    ).write()


def append_new_rows(
    table: Table,
    df: DataFrame,
    first_id: int | None,
    last_id: int | None,
    order: Sequence[str] = (),
) -> None:
    """Append rows with new ids, sorted by `order`. `first_id` and `last_id` bound the ids in `df` (None if empty)."""
    if first_id is None:
        return
    df = table.unseen(df, first_id, last_id)
    table.append(df.orderBy(*order) if order else df)


def append_conforming(table: Table, batch_df: DataFrame) -> DataFrame:
    """Conform a batch to the table's schema and append the rows that pass validation.

    Returns all conformed rows, with an `accepted` flag that is true for valid rows.
    """
    spec = table.spec
    conformed_df = conform_to_schema(batch_df, spec.columns, spec.defaults)
    validated_df = materialize(
        conformed_df.withColumn(
            "accepted", first_violated_rule(spec.row_rules).isNull()
        )
    )
    table.append(validated_df.filter("accepted"))
    return validated_df


def _unchanged_condition(*columns: str) -> str:
    return " AND ".join(f"`{name}` <=> old.`{name}`" for name in columns)


def _classify_changes(
    table: Table, source_df: DataFrame, replacing: DataFrame | None
) -> DataFrame:
    spec = table.spec
    if table.is_empty:
        return source_df.selectExpr(
            "*", f"CAST(NULL AS struct<{spec.ddl}>) AS old", "'inserted' AS change_kind"
        )
    existing_df = (
        table.read_near(source_df.selectExpr(*spec.key))
        if replacing is None
        else replacing
    )
    old_values_df = existing_df.selectExpr(
        *spec.key, f"struct({', '.join(spec.quoted_columns)}) AS old"
    )
    return source_df.join(
        old_values_df, list(spec.key), "left" if replacing is None else "full"
    ).selectExpr(
        "*",
        "old.id AS id",
        f"""CASE WHEN old IS NULL THEN 'inserted' WHEN supplied IS NULL THEN 'deleted'
                 WHEN {_unchanged_condition(*spec.values)} THEN 'unchanged' ELSE 'updated' END AS change_kind""",
    )


def _find_unique_key_violation(spec: TableSpec, changes_df: DataFrame) -> str | None:
    duplicate_keys_df = (
        changes_df.filter("supplied")
        .groupBy(*spec.key)
        .agg(F.expr("count(*) AS _copies"))
        .filter("_copies > 1")
    )
    violations_df = duplicate_keys_df.selectExpr(
        f"'repeated_key at ' || to_json(struct({', '.join(spec.key)})) AS violation"
    )
    return next(
        (row.violation for row in violations_df.orderBy("violation").take(1)), None
    )


def _foreign_key_range_rules(warehouse: Warehouse, spec: TableSpec) -> dict[str, str]:
    """Build row-level range checks for foreign keys. They avoid a join and are exact if parent ids have no gaps."""
    return {
        f"orphaned_{column}": f"{column} BETWEEN 1 AND {warehouse[parent].last_id or 0}"
        for column, parent in spec.parents.items()
    }


def _find_foreign_key_violation(
    warehouse: Warehouse, spec: TableSpec, changes_df: DataFrame
) -> str | None:
    parents = {column: warehouse[parent] for column, parent in spec.parents.items()}
    parents_with_gaps = {
        column: table.read()
        for column, table in parents.items()
        if table.marks.get(_HAS_GAPS)
    }
    if not parents_with_gaps:
        return None
    violations_df = find_key_violations(
        changes_df.filter(_INSERTED_OR_UPDATED), {}, parents_with_gaps
    )
    return violations_df.selectExpr("min(rule_name || ' at ' || value)").collect()[0][0]
