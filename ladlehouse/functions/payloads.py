"""Extract typed fields from potentially malformed JSON.

A payload is `readable` if it is exactly one JSON object. Single-quoted strings are allowed, and duplicate keys
take their last value. A field is null if the payload is unreadable or the value is absent, null or of the wrong
type. An invalid field does not affect other fields.

Payloads are parsed into a variant rather than a struct, because a struct schema would coerce numbers to strings,
convert decimals via doubles and discard an entire array because of one invalid element.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from ladlehouse.functions.money import EXACT_TYPE
from ladlehouse.session import apply_required_settings

_JSON_INTEGER = "-?(?:0|[1-9][0-9]*)"
_JSON_NUMBER = _JSON_INTEGER + "([.][0-9]+)?([eE][+-]?[0-9]{1,4})?"
DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
CLOCK_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]+)?"

_END_SENTINEL = "ladlehouse:end-of-text"

# Spark parses numbers with an exponent or too many digits as doubles. To preserve precision, box them before
# parsing: wrap each one in an object that stores the original literal as a string.
_INEXACT_NUMBER = rf"(?=-?[0-9.]++[eE]|-?[0-9.]{{38}}){_JSON_INTEGER}(?:[.][0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_BOX_OPENING = '{"ladlehouse:number":"'
_BOX_CLOSING = '"}'
_BOXED_NUMBER = rf"\Q{_BOX_OPENING}\E([-+.0-9eE]++)\Q{_BOX_CLOSING}\E"


@dataclass(frozen=True)
class Field:
    """A scalar field in a payload.

    Attributes:
        path: The dot-separated key path to the value.
        data_type: The SQL type of the result.
        fetched_as: The SQL type used to extract the value from the variant.
        refine: Builds the SQL that converts the extracted value to the result.
        usual_spelling: A regex for JSON literals that are safe to extract directly as `data_type`.
    """

    path: str
    data_type: str
    fetched_as: str
    refine: Callable[[str], str]
    usual_spelling: str | None = None

    def sql(self, document: str, source: str) -> str:
        """Return SQL that extracts this field from the variant `document`, parsed from the JSON text `source`."""
        return self.refine(_variant_get_sql(document, self.path, self.fetched_as))


@dataclass(frozen=True)
class ListField:
    """An array of objects in a payload, with its element fields keyed by output name."""

    path: str
    members: Mapping[str, Field]

    def sql(self, document: str, source: str) -> str:
        """Return SQL that extracts this field as an array of structs.

        Per-element conversion costs as much as parsing, so it is used only if the JSON text `source` has a value
        that is unsafe to cast directly, or a Unicode escape that could be part of a key.
        """
        unsafe_cast_checks = [
            rf"""{source} RLIKE r'{field.path}["\x27]\s*+:\s*+(?!{field.usual_spelling})'"""
            for field in self.members.values()
            if field.usual_spelling
        ]
        needs_slow_path = " OR ".join(
            [rf"contains({source}, r'\u00')", *unsafe_cast_checks]
        )
        return f"if({needs_slow_path}, {self._refined(document)}, {self._cast_whole(document)})"

    def _refined(self, document: str) -> str:
        raw_type = _struct_array_type(
            {field.path: field.fetched_as for field in self.members.values()}
        )
        values = ", ".join(
            f"{field.refine(f'entry.`{field.path}`')} AS {name}"
            for name, field in self.members.items()
        )
        return f"transform({_variant_get_sql(document, self.path, raw_type)}, entry -> struct({values}))"

    def _cast_whole(self, document: str) -> str:
        fields = self.members.values()
        raw_types = {
            field.path: field.data_type if field.usual_spelling else field.fetched_as
            for field in fields
        }
        output_types = {name: field.data_type for name, field in self.members.items()}
        return f"CAST({_variant_get_sql(document, self.path, _struct_array_type(raw_types))} AS {_struct_array_type(output_types)})"


def text(path: str) -> Field:
    """Define a string field. It is extracted as binary because only JSON strings can be cast to that type."""
    return Field(path, "string", "binary", lambda value: f"CAST({value} AS string)")


def number(path: str) -> Field:
    """Define an exact decimal field that accepts a quoted or unquoted JSON number."""

    def to_decimal(value: str) -> str:
        return _cast_if_matches(unbox_numbers(value), _JSON_NUMBER, EXACT_TYPE)

    return Field(path, EXACT_TYPE, "string", to_decimal, "-?[0-9.]{1,37}+[^0-9.eE]")


def integer(path: str) -> Field:
    """Define a field for a quoted or unquoted number that fits an int and has no decimal point or exponent."""

    def to_int(value: str) -> str:
        cast_sql = _cast_if_matches(value, _JSON_INTEGER, "int")
        return (
            f"if(schema_of_variant({value}) IN ('BIGINT', 'STRING'), {cast_sql}, NULL)"
        )

    return Field(path, "int", "variant", to_int, "-?[0-9]++[^.eE]")


def wrapped_field(path: str, wrapper_key: str) -> Field:
    """Define a string field nested in an object whose only key is `wrapper_key`, such as {"$oid": "..."}."""

    def unwrap(value: str) -> str:
        return f"if(size({value}) = 1, CAST({value}['{wrapper_key}'] AS string), NULL)"

    return Field(path, "string", "map<string,binary>", unwrap)


def timestamp(field: Field, pattern: str = f"{DATE_PATTERN} {CLOCK_PATTERN}") -> Field:
    """Define a timestamp field from a string field. Values must match `pattern` and be valid timestamps."""

    def to_timestamp(value: str) -> str:
        return _cast_if_matches(field.refine(value), pattern, "timestamp_ntz")

    return replace(field, data_type="timestamp_ntz", refine=to_timestamp)


def entries(path: str, **members: Field) -> ListField:
    """Define a field for an array of objects. All fields of a non-object element are null."""
    return ListField(path, members)


def parse_payloads(
    df: DataFrame, source: str, /, **fields: Field | ListField
) -> DataFrame:
    """Parse the JSON column `source`, adding `readable` and the given fields. Unused fields add no runtime cost."""
    return extract_fields(
        with_parsed_json(df, box_numbers(source), "_document"),
        "_document",
        source,
        **fields,
    )


def box_numbers(source: str) -> str:
    """Return SQL that boxes numbers in the JSON text `source` where `number` fields would otherwise lose precision."""
    string_pattern = r'"(?:[^"\\]++|\\.)*+"|\x27(?:[^\x27\\]++|\\.)*+\x27'
    separator = r"[:,\[]\s*+"
    prefix = rf'(?:{string_pattern}|[^"\x27:,\[]++|{separator}(?!{_INEXACT_NUMBER}))*+{separator}'
    pattern = rf"\G({prefix})({_INEXACT_NUMBER})"
    boxed_sql = (
        f"regexp_replace({source}, r'{pattern}', '$1{_BOX_OPENING}$2{_BOX_CLOSING}')"
    )
    return f"if({source} RLIKE r'{separator}{_INEXACT_NUMBER}', {boxed_sql}, {source})"


def unbox_numbers(source: str) -> str:
    """Return SQL that restores boxed numbers in the JSON text `source` to their original literals."""
    return f"regexp_replace({source}, r'{_BOXED_NUMBER}', '$1')"


def with_parsed_json(
    df: DataFrame, source: str, output_col: str, *, single_quotes: bool = True
) -> DataFrame:
    """Parse `source` into the variant column `output_col`, which is null unless the text is exactly one JSON value."""
    apply_required_settings(df.sparkSession)
    options = f"map('allowSingleQuotes', '{single_quotes}', 'allowNonNumericNumbers', 'false')"
    # Spark stops parsing after the first value, so append a sentinel to detect trailing content.
    parse_sql = f"""from_json(concat('[', {source}, ',"{_END_SENTINEL}"]'), 'array<variant>', {options})"""
    is_single_value = (
        f"size(_marked) = 2 AND try_cast(get(_marked, 1) AS string) = '{_END_SENTINEL}'"
    )
    # A generator ensures the text is parsed once; a plain column would be inlined into every filter that uses it.
    # The planner omits a generated column from its size estimate, yet reduces the estimate when it is dropped, and
    # would then broadcast a whole feed. To avoid this, the generator replaces a column already in the estimate.
    projected = df.selectExpr("*", f"array({parse_sql}) AS _counted")
    parsed = projected.selectExpr(
        "* EXCEPT (_counted)", "explode_outer(_counted) AS _marked"
    )
    return parsed.selectExpr(
        "* EXCEPT (_marked)",
        f"if({is_single_value}, get(_marked, 0), NULL) AS {output_col}",
    )


def extract_fields(
    df: DataFrame, document: str, source: str, /, **fields: Field | ListField
) -> DataFrame:
    """Replace the variant column `document`, parsed from `source`, with a `readable` flag and the given fields."""
    return df.selectExpr(
        f"* EXCEPT ({document})",
        f"{is_object(document)} AS readable",
        *(f"{field.sql(document, source)} AS {name}" for name, field in fields.items()),
    )


def is_object(value: str) -> str:
    """Return SQL that checks whether a variant is a JSON object, without traversing its contents."""
    return f"try_cast({value} AS struct<>) IS NOT NULL"


def _variant_get_sql(document: str, path: str, data_type: str) -> str:
    json_path = "".join(f'["{key}"]' for key in path.split("."))
    return f"try_variant_get({document}, '${json_path}', '{data_type}')"


def _struct_array_type(field_types: Mapping[str, str]) -> str:
    return f"array<struct<{','.join(f'`{name}`:{data_type}' for name, data_type in field_types.items())}>>"


def _cast_if_matches(value: str, pattern: str, data_type: str) -> str:
    return rf"try_cast(regexp_extract(CAST({value} AS string), r'\A{pattern}\z', 0) AS {data_type})"
