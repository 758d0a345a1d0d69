"""JSON normalization and serialization. Normalization uses string operations to preserve numeric literals exactly."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StructType

# Escape sequences and their Unicode equivalents. After replacing them in this order, every remaining quote
# character is unescaped and a string ends at the next matching quote.
_ESCAPES = {"\\\\": "\\u005c", "\\'": "\\u0027", '\\"': "\\u0022", "\\x": "\\u00"}

# Unquoted Python literals and their JSON equivalents.
_BARE_WORDS = {"None": "null", "nan": "null", "True": "true", "False": "false"}

_TOKEN = """"[^"]*+"|'[^']*+'|[A-Za-z]++|[^"'A-Za-z]++|["']"""
_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'


def to_standard_json(raw_text: Column) -> Column:
    """Convert single-quoted strings, Python constants and \\xNN escapes to JSON. Malformed input is not repaired."""
    normalized = raw_text
    for escape, unicode_escape in _ESCAPES.items():
        normalized = F.replace(normalized, F.lit(escape), F.lit(unicode_escape))

    def convert_token(token: Column) -> Column:
        double_quoted = F.translate(
            F.replace(token, F.lit('"'), F.lit('\\"')), "'", '"'
        )
        json_token = F.when(token.startswith("'") & (token != "'"), double_quoted)
        for python_literal, json_literal in _BARE_WORDS.items():
            json_token = json_token.when(token == python_literal, json_literal)
        return json_token.otherwise(token)

    converted = F.array_join(
        F.transform(F.regexp_extract_all(normalized, F.lit(_TOKEN), 0), convert_token),
        "",
    )
    needs_tokenization = reduce(
        or_, (raw_text.contains(substring) for substring in ('"', "\\", *_BARE_WORDS))
    )
    return F.when(needs_tokenization, converted).otherwise(
        F.replace(raw_text, F.lit("'"), F.lit('"'))
    )


def unwrap_extended_json(json_text: Column) -> Column:
    """Replace each {"$oid": ...} with its string and each {"$date": ...} with naive ISO-8601 text, at any depth."""
    dates_unwrapped = F.regexp_replace(
        json_text, r'\{\s*"\$date"\s*:\s*"([^"\\]*?)Z?"\s*\}', '"$1"'
    )
    return F.regexp_replace(
        dates_unwrapped, rf'\{{\s*"\$oid"\s*:\s*("{_STRING_BODY}")\s*\}}', "$1"
    )


def serialize_rows(df: DataFrame) -> Column:
    """Serialize each row as standard JSON, with microsecond timestamps and non-finite numbers as null."""
    fields = [
        _nullify_non_finite(df[field.name], field.dataType).alias(field.name)
        for field in df.schema
    ]
    return F.to_json(
        F.struct(*fields), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    )


def _nullify_non_finite(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (DoubleType, FloatType)):
        return F.when(F.abs(value) < float("inf"), value)
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _nullify_non_finite(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            _nullify_non_finite(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value
