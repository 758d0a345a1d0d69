"""Job inputs, read from a folder with one <name>.parquet per table or from a warehouse's staging layer."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ladlehouse.files import Folder
from ladlehouse.operators.constraints import ConstraintViolation
from ladlehouse.session import apply_required_settings
from ladlehouse.warehouse.catalog import LAYER_TABLES, STAGING_CURSORS
from ladlehouse.warehouse.spec import ID, TEXT, TIME, TableSpec
from ladlehouse.warehouse.state import CURSOR_NAMES, get_cursor_positions
from ladlehouse.warehouse.table import Table

ORDER_FIELDS = {
    "user": "struct<id:string>",
    "restaurant": "struct<id:string>",
    "final_status": TEXT,
    "order_items": "array<struct<id:string,quantity:int,price:double>>",
}

# Current snapshot of the order store.
ORDER_DOCUMENTS = TableSpec(
    "source", "source_orders", {"_id": TEXT, **ORDER_FIELDS, "update_ts": TIME}
)

# Raw lines from a JSON export of the user and restaurant collections.
EXPORT_LINES = TableSpec(
    "source", "source_export_lines", {"collection_name": TEXT, "line_text": TEXT}
)

# Courier service responses, including failures.
RESPONSES = TableSpec(
    "source",
    "source_api_responses",
    {
        "response_id": ID,
        "poll_id": ID,
        "endpoint": TEXT,
        "page_offset": "bigint",
        "http_status": "int",
        "body": TEXT,
        "fetched_ts": TIME,
    },
)


class InputTables:
    """Read-only access to the staging tables, cursor log and recorded source data in `folder`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        apply_required_settings(spark)
        self.spark = spark
        self.folder = str(folder)

    def paths(self, spec: TableSpec) -> list[str]:
        """Return a table's data paths. A warehouse's two cursor logs are treated as one table."""
        matching_specs = [table for table in LAYER_TABLES if table.name == spec.name]
        if matching_specs and self.is_warehouse:
            return [
                path
                for table in matching_specs
                for path in Table(self.spark, self.folder, table).paths()
            ]
        return [f"{self.folder}/{spec.name}.parquet"]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(spec.ddl).parquet(*self.paths(spec))

    def check_schema(self, spec: TableSpec) -> None:
        """Raise ConstraintViolation unless a table's files have exactly the declared columns and types."""
        paths = self.paths(spec)
        actual_schema = (
            dict(self.spark.read.parquet(*paths).dtypes) if paths else spec.columns
        )
        if actual_schema != spec.columns:
            raise ConstraintViolation(
                f"{spec.name} has the columns {actual_schema}, not {dict(spec.columns)}"
            )

    def cursors(self) -> dict[str, int]:
        """Return each cursor's position from the cursor log, defaulting to 0."""
        return dict.fromkeys(CURSOR_NAMES, 0) | get_cursor_positions(
            self.read(STAGING_CURSORS)
        )

    @cached_property
    def is_warehouse(self) -> bool:
        """Whether the folder is a stored warehouse."""
        return Folder(self.spark, self.folder).holds(STAGING_CURSORS.layer)
