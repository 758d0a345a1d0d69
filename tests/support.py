"""Helpers for building small test inputs and comparing results."""

import json
from collections import Counter
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ladlehouse.sources.tables import EXPORT_LINES, ORDER_DOCUMENTS, RESPONSES
from ladlehouse.statements import load_statement
from ladlehouse.warehouse import catalog

INPUT_TABLES = (
    *catalog.FEEDS,
    catalog.STAGING_CURSORS,
    ORDER_DOCUMENTS,
    EXPORT_LINES,
    RESPONSES,
)

at = datetime.fromisoformat


class SimulatedCrash(Exception):
    """Raised by tests to simulate a crash."""


def make_arrow_table(ddl, rows):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_dataframe(spark, ddl, rows):
    return spark.createDataFrame(make_arrow_table(ddl, rows), StructType.fromDDL(ddl))


def write_tables(folder, rows_by_table):
    """Write each input table to `folder` as Parquet. Tables missing from `rows_by_table` are written empty."""
    for spec in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(spec.ddl, rows_by_table.get(spec, [])),
            f"{folder}/{spec.name}.parquet",
        )
    return str(folder)


def stage_rows(warehouse, feed, *rows):
    """Append rows to a staging table with auto-incremented IDs, serializing dictionaries as JSON."""
    first_id = (warehouse[feed].last_id or 0) + 1
    encoded = [
        [json.dumps(value) if isinstance(value, dict) else value for value in row]
        for row in rows
    ]
    warehouse[feed].append(
        make_dataframe(
            warehouse.spark,
            feed.ddl,
            [(n, *row) for n, row in enumerate(encoded, first_id)],
        )
    )


def values(df, *expressions):
    """Collect the given SQL expressions, or all columns by default, as a sorted list of tuples."""
    return sorted(
        map(tuple, (df.selectExpr(*expressions) if expressions else df).collect()),
        key=_nulls_first_key,
    )


def get_table_versions(warehouse):
    """Return the current manifest version of each table."""
    return {str(spec): warehouse[spec].manifest.version for spec in catalog.ALL_TABLES}


def _nulls_first_key(row):
    return [(value is not None, value) for value in row]


def run_named_sql(name, folder, filters=None):
    """Run a named SQL statement and return its rows as dictionaries. `filters` maps input tables to SQL predicates."""
    return run_sql(load_statement(name), folder, filters)


def run_sql(sql, folder, filters=None):
    with duckdb.connect() as connection:
        for spec in INPUT_TABLES:
            condition = (filters or {}).get(spec, "true")
            connection.execute(
                f"CREATE VIEW {spec.name} AS FROM '{folder}/{spec.name}.parquet' WHERE {condition}"
            )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def assert_same_rows(actual, expected):
    """Assert that rows match on the columns of `expected`, in any order. Floats are compared to 10 significant digits."""
    columns = list(expected[0]) if expected else []

    def to_multiset(rows):
        projected_rows = ([row[name] for name in columns] for row in rows)
        return Counter(
            tuple(f"{cell:.10g}" if isinstance(cell, float) else cell for cell in row)
            for row in projected_rows
        )

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    assert (
        actual_counts == expected_counts
    ), f"{columns}: unexpected {list(actual_counts - expected_counts)[:3]}, lacking {list(expected_counts - actual_counts)[:3]}"
