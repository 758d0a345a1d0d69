"""Wrap order store documents in staging envelopes.

An envelope contains `object_id`, `object_value` (standard JSON), `update_ts`, the raw `payload`, and a rejection
`reason` if it cannot be staged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlehouse.functions.json_text import (
    serialize_rows,
    to_standard_json,
    unwrap_extended_json,
)
from ladlehouse.functions.payloads import (
    CLOCK_PATTERN,
    DATE_PATTERN,
    parse_payloads,
    text,
    timestamp,
    wrapped_field,
)
from ladlehouse.operators.constraints import first_violated_rule, not_null_rules
from ladlehouse.session import repartition_for_parallelism

_ENVELOPE_RULES = not_null_rules(["object_id", "update_ts"])


def typed_rows_to_envelopes(documents: DataFrame) -> DataFrame:
    """Convert typed, possibly nested rows with `_id` and `update_ts` columns to envelopes."""
    document_json = serialize_rows(documents)
    envelopes = documents.select(
        F.col("_id").alias("object_id"),
        document_json.alias("object_value"),
        "update_ts",
    )
    validated = envelopes.withColumn("reason", first_violated_rule(_ENVELOPE_RULES))
    return validated.selectExpr("*", "if(reason IS NULL, '', object_value) AS payload")


def read_export_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as envelopes, expecting Extended JSON IDs ($oid) and timestamps ($date)."""
    return json_to_envelopes(
        repartition_for_parallelism(spark.read.text(path, lineSep="\n"))
    )


def json_to_envelopes(documents: DataFrame, *, allow_plain: bool = False) -> DataFrame:
    """Convert one column of JSON documents to envelopes. `allow_plain` also accepts unwrapped IDs and timestamps."""
    utc_pattern = f"{DATE_PATTERN}T{CLOCK_PATTERN}Z"
    parsed = parse_payloads(
        documents.toDF("payload"),
        "payload",
        object_id=wrapped_field("_id", "$oid"),
        update_ts=timestamp(wrapped_field("update_ts", "$date"), utc_pattern),
        plain_object_id=text("_id"),
        plain_update_ts=timestamp(text("update_ts"), f"{utc_pattern}?"),
    )
    if allow_plain:
        parsed = parsed.withColumns(
            {
                name: F.coalesce(name, f"plain_{name}")
                for name in ("object_id", "update_ts")
            }
        )
    payload = F.col("payload")
    standard_json = F.when(payload.contains("'"), to_standard_json(payload)).otherwise(
        payload
    )
    reason = first_violated_rule({"unreadable": "readable", **_ENVELOPE_RULES})
    return parsed.select(
        "object_id",
        unwrap_extended_json(standard_json).alias("object_value"),
        "update_ts",
        reason.alias("reason"),
        payload,
    )
