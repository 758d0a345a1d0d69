"""Checks for constraints that Parquet cannot enforce, expressed as queries that return the violations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladlehouse.operators.increments import union_all


class ConstraintViolation(Exception):
    """Raised when rows to be written violate a table constraint. The table is left unchanged."""


def not_null_rules(columns: Iterable[str]) -> dict[str, str]:
    """Build a NOT NULL rule named missing_<column> for each required column."""
    return {f"missing_{name}": f"`{name}` IS NOT NULL" for name in columns}


def first_violated_rule(rules: Mapping[str, str]) -> Column:
    """Return the name of the first rule a row violates, or null. As in SQL, a null condition is not a violation."""
    return F.expr(
        "CASE "
        + " ".join(
            f"WHEN NOT ({condition}) THEN '{name}'" for name, condition in rules.items()
        )
        + " END"
    )


def violated_rules(rules: Mapping[str, str]) -> Column:
    """Return the names of all rules whose SQL condition is false for a row."""
    checks_sql = ", ".join(
        f"if(NOT ({condition}), '{name}', NULL)" for name, condition in rules.items()
    )
    return F.expr(f"array_compact(array({checks_sql}))")


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that occur more than once, with their number of `occurrences`."""
    return (
        df.groupBy(*keys)
        .agg(F.expr("count(*) AS occurrences"))
        .filter("occurrences > 1")
    )


def find_key_violations(
    df: DataFrame,
    unique_keys: Mapping[str, Sequence[str]],
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Find duplicate values of the named `unique_keys` and foreign keys with no matching `id` in their parent table.

    Returns `rule_name`, the `value` as a string and its `occurrences`. All rules share one scan and one aggregation,
    into which parent ids are unioned as marker rows showing that the id exists.
    """
    key_exprs = [
        f"'{name}', to_json(struct({', '.join(key)})), NULL"
        for name, key in unique_keys.items()
    ]
    key_exprs += [
        f"'orphaned_{column}', CAST({column} AS string), false" for column in parents
    ]
    key_values = df.selectExpr(
        f"stack({len(key_exprs)}, {', '.join(key_exprs)}) AS (rule_name, value, vouches)"
    )
    parent_keys = [
        parent.selectExpr(
            f"'orphaned_{column}' AS rule_name",
            "CAST(id AS string) AS value",
            "true AS vouches",
        )
        for column, parent in parents.items()
    ]
    return (
        union_all([key_values.filter("value IS NOT NULL"), *parent_keys])
        .groupBy("rule_name", "value")
        .agg(
            F.expr("count(*) AS occurrences"), F.expr("bool_or(vouches) AS has_parent")
        )
        .filter("coalesce(NOT has_parent, occurrences > 1)")
        .drop("has_parent")
    )


def conform_to_schema(
    df: DataFrame,
    schema: Mapping[str, str],
    defaults: Mapping[str, int | str] | None = None,
) -> DataFrame:
    """Cast a batch to a table's schema, given as a mapping of column names to SQL types.

    Values are rounded to the column's scale, half away from zero, and become null if they then overflow.
    Defaults apply only to columns missing from the batch and never replace nulls in existing columns.
    """
    input_exprs = {name: f"`{name}`" for name in df.columns}
    column_exprs = {**(defaults or {}), **input_exprs}
    missing_columns = [name for name in schema if name not in column_exprs]
    if missing_columns:
        raise ConstraintViolation(
            f"The batch omits columns that have no default: {', '.join(missing_columns)}"
        )
    return df.selectExpr(
        *(
            f"try_cast({column_exprs[name]} AS {sql_type}) AS `{name}`"
            for name, sql_type in schema.items()
        )
    )
