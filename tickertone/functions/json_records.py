"""Parse JSON strings into typed records, with strict syntax validation and permissive field handling.

A missing, null or mistyped field becomes null without affecting the rest of the record. Unknown fields are dropped.
A string field holding another JSON type keeps that value's JSON text, with the original number formatting.

Spark's native parser handles documents whose fields all match the schema. It would reformat or lose values in the
others, so only those fall back to a Python UDF.
"""

import json
import sys
import uuid
from collections.abc import Iterator
from decimal import Context

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.columns import let
from tickertone.schemas import Fields

# The fallback parser runs on executors. Pickle it by value so they don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

JsonSchema = str | list | dict
"""``"string"``, ``"bigint"`` or ``"double"``; ``[schema]`` for an array; or a dict of field schemas for an object."""

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}

# For each expected type, a regex matching the start of a value that Spark parses losslessly.
_VALUE_START_PATTERNS = {
    "string": '"',
    "bigint": r"-?\d{1,18}\s*[,}]",
    "double": r"[-\d]",
    list: r"\[",
    dict: r"\{",
}
_ESCAPED_NAME_CHARACTER = r"\\u00(?:3\d|[4-7])"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_SENTINEL = f"seal_{uuid.uuid4().hex}"


class _JsonNumber(str):
    """A JSON number, stored as its original text."""


class _JsonObject(tuple):
    """A JSON object, stored as (name, value) pairs."""


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, schema: list | dict
) -> DataFrame:
    """Parse ``text`` as ``schema`` into ``output_col``; null unless it is exactly one well-formed array or object."""

    @F.arrow_udf(spark_type(schema))
    def read_unusual_json(texts: pa.Array) -> pa.Array:
        values = pa.array(
            [
                _cast_to_schema(_try_parse_json(text), schema)
                for text in texts.drop_null().to_pylist()
            ],
            _arrow_type(schema),
        )
        not_null = texts.is_valid().to_numpy(zero_copy_only=False)
        return values.take(pa.array(not_null.cumsum() - 1, mask=~not_null))

    # Mark the UDF nondeterministic; otherwise a downstream filter would be pushed down and parse every document twice.
    fallback = read_unusual_json.asNondeterministic()(
        F.when(F.isnull(output_col), text)
    )
    return df.withColumn(output_col, parse_conforming_json(text, schema)).withColumn(
        output_col, F.coalesce(output_col, fallback)
    )


def parse_conforming_json(text: Column, schema: list | dict) -> Column:
    """Parse ``text`` as ``schema``, returning null if it is malformed or a known, non-null field has the wrong type.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in an array and
    followed by a random sentinel. It is accepted only if the sentinel is parsed as the second and last element.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['),
        text,
        F.lit(f",{json.dumps(_make_sentinel_value(schema))}]}}"),
    )
    parsed = F.from_json(
        wrapped,
        f"{_SENTINEL} array<{spark_type(schema)}>, fault string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(wrapper: Column) -> Column:
        values = wrapper[_SENTINEL]
        is_valid = (
            F.isnull(wrapper["fault"])
            & (F.size(values) == 2)
            & (_extract_sentinel(F.get(values, 1), schema) == _SENTINEL)
        )
        return F.when(is_valid, F.get(values, 0))

    names_by_pattern: dict[str, list[str]] = {}
    for name, pattern in _field_start_patterns(schema):
        names_by_pattern.setdefault(pattern, []).append(name)
    mismatch_pattern = "|".join(
        rf'(?:{"|".join(names)})"\s*+:\s*+(?!null|{pattern})'
        for pattern, names in names_by_pattern.items()
    )
    may_have_escaped_name = text.contains("\\u00") & text.rlike(_ESCAPED_NAME_CHARACTER)
    needs_fallback = (
        text.rlike(rf'"(?=\w++"\s*+:)(?:{mismatch_pattern})') | may_have_escaped_name
    )
    return F.when(~needs_fallback, let(parsed, unwrap))


def find_field_errors(text: str, fields: Fields) -> list[tuple[str | None, str]]:
    """Validate a JSON line against ``fields`` and return a (field name, error type) pair for each violation."""
    parsed = _try_parse_json(text)
    if not isinstance(parsed, _JsonObject):
        return [(None, "malformed")]
    record = dict(parsed)

    def matches_type(value, data_type: str) -> bool:
        return value is None or (
            type(value) is str
            if data_type == "string"
            else _cast_to_schema(value, data_type) is not None
        )

    return [
        *((name, "missing_field") for name in fields if name not in record),
        *(
            (_cast_to_schema(name, "string"), "unknown_field")
            for name in record
            if name not in fields
        ),
        *(
            (name, "wrong_type")
            for name, data_type in fields.items()
            if not matches_type(record.get(name), data_type)
        ),
    ]


def spark_type(schema: JsonSchema) -> str:
    if isinstance(schema, dict):
        return (
            "struct<"
            + ", ".join(
                f"`{name}`: {spark_type(field_type)}"
                for name, field_type in schema.items()
            )
            + ">"
        )
    return f"array<{spark_type(schema[0])}>" if isinstance(schema, list) else schema


def _arrow_type(schema: JsonSchema) -> pa.DataType:
    if isinstance(schema, dict):
        return pa.struct(
            [(name, _arrow_type(field_type)) for name, field_type in schema.items()]
        )
    return (
        pa.list_(_arrow_type(schema[0]))
        if isinstance(schema, list)
        else _ARROW_TYPES[schema]
    )


def _field_start_patterns(schema: JsonSchema) -> Iterator[tuple[str, str]]:
    if isinstance(schema, list):
        yield from _field_start_patterns(schema[0])
    elif isinstance(schema, dict):
        for name, field_type in schema.items():
            yield name, _VALUE_START_PATTERNS[
                field_type if isinstance(field_type, str) else type(field_type)
            ]
            yield from _field_start_patterns(field_type)


def _sentinel_field(schema: dict) -> str:
    return next(
        name
        for name, field_type in schema.items()
        if field_type not in ("bigint", "double")
    )


def _make_sentinel_value(schema: JsonSchema):
    """Build a value matching ``schema`` with the sentinel in its first string field."""
    if isinstance(schema, dict):
        return {
            _sentinel_field(schema): _make_sentinel_value(
                schema[_sentinel_field(schema)]
            )
        }
    return [_make_sentinel_value(schema[0])] if isinstance(schema, list) else _SENTINEL


def _extract_sentinel(value: Column, schema: JsonSchema) -> Column:
    if isinstance(schema, dict):
        return _extract_sentinel(
            value[_sentinel_field(schema)], schema[_sentinel_field(schema)]
        )
    return (
        _extract_sentinel(F.get(value, 0), schema[0])
        if isinstance(schema, list)
        else value
    )


def _try_parse_json(text: str):
    """Parse ``text``, returning None for invalid JSON, including the NaN and Infinity that Python normally accepts."""
    try:
        return json.loads(
            text,
            object_pairs_hook=_JsonObject,
            parse_int=_JsonNumber,
            parse_float=_JsonNumber,
            parse_constant=int,
        )
    except (ValueError, RecursionError):
        return None


def _cast_to_schema(value, schema: JsonSchema):
    if isinstance(schema, dict):
        members = dict(value) if isinstance(value, _JsonObject) else None
        return (
            None
            if members is None
            else {
                name: _cast_to_schema(members.get(name), field_type)
                for name, field_type in schema.items()
            }
        )
    if isinstance(schema, list):
        return (
            [_cast_to_schema(element, schema[0]) for element in value]
            if isinstance(value, list)
            else None
        )
    if schema == "string" and value is not None:
        # An unpaired surrogate can't be encoded as UTF-8, so replace it with a question mark, as Spark does.
        return (
            (value if isinstance(value, str) else _to_compact_json(value))
            .encode(errors="replace")
            .decode()
        )
    if not isinstance(value, _JsonNumber):
        return None
    if schema == "double":
        return float(value)
    number = Context(prec=len(value), traps=[]).create_decimal(value)
    return int(number) if -(2**63) <= number < 2**63 and number == int(number) else None


def _to_compact_json(value) -> str:
    """Serialize ``value`` as compact JSON, using a stack because nesting may exceed Python's recursion limit."""
    tokens, stack = [], [value]
    while stack:
        value = stack.pop()
        if isinstance(value, _JsonObject):
            parts = [
                part for name, member in value for part in (b",", name, b":", member)
            ]
            stack += reversed([b"{", *parts[1:], b"}"])
        elif isinstance(value, list):
            parts = [part for element in value for part in (b",", element)]
            stack += reversed([b"[", *parts[1:], b"]"])
        elif isinstance(value, bytes):
            tokens.append(value.decode())
        else:
            tokens.append(
                value
                if isinstance(value, _JsonNumber)
                else json.dumps(value, ensure_ascii=False)
            )
    return "".join(tokens)
