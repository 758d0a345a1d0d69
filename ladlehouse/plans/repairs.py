"""Classification of legacy payloads and conversion of the recoverable ones to standard JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladlehouse.functions.json_text import to_standard_json
from ladlehouse.functions.payloads import is_object, with_parsed_json
from ladlehouse.session import repartition_for_parallelism


def repair(staged_df: DataFrame) -> DataFrame:
    """Add each payload's format as `text_form` and, if it is recoverable, its standard `json_text` and `key_count`.

    The formats are json, quoted (single-quoted strings), literal (also None, nan, True, False and \\xNN) and broken.
    """
    raw_text = F.col("object_value")
    strict_df = with_parsed_json(
        repartition_for_parallelism(staged_df),
        "object_value",
        "_strict",
        single_quotes=False,
    )
    lenient_df = with_parsed_json(
        strict_df, f"if({is_object('_strict')}, NULL, object_value)", "_lenient"
    )
    normalized_text = F.when(F.expr(is_object("_strict")), raw_text).otherwise(
        to_standard_json(raw_text)
    )
    normalized_df = lenient_df.withColumn("_text", normalized_text)
    parsed_df = with_parsed_json(
        normalized_df,
        "if(coalesce(_strict, _lenient) IS NULL, _text, NULL)",
        "_literal",
    )
    document_sql = "coalesce(_strict, _lenient, _literal)"
    return parsed_df.selectExpr(
        *staged_df.columns,
        f"""CASE WHEN {is_object("_strict")} THEN 'json' WHEN {is_object("_lenient")} THEN 'quoted'
                 WHEN {is_object("_literal")} THEN 'literal' ELSE 'broken' END AS text_form""",
        f"if({is_object(document_sql)}, _text, NULL) AS json_text",
        f"array_size(map_keys(try_cast({document_sql} AS map<string,variant>))) AS key_count",
    )
