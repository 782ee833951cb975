"""Strict JSON parsing and lossless JSON serialization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from orderloom.schemas import DOUBLE, LONG, PRICE, TEXT

# Writer options that keep null fields and microseconds, which Spark drops by default.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

VARIANT_MAP_TYPE = MapType(TEXT, VariantType())
JSON_NUMBER_PATTERN = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_end_of_line"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_OR_PLAIN_DECIMAL = r'^(-?[0-9]|"-?[0-9]+(\.[0-9]+)?"\z)'
_JSON_TYPE_NAMES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def parse_with_sentinel(
    line: Column, schema: StructType | MapType | VariantType
) -> Column:
    """Parse a line so that ``whole_object`` can verify that it is exactly one JSON object.

    ``from_json`` ignores anything after the first value. To detect trailing content, the line is
    wrapped in an array and followed by a sentinel object. The sentinel holds the line's hash, so
    the input cannot forge it.
    """
    element_type: DataType = schema
    if isinstance(schema, StructType):
        element_type = StructType(
            [*schema.fields, StructField(_SENTINEL_FIELD, VariantType())]
        )
    sentinel = F.concat(
        F.lit(f',{{"{_SENTINEL_FIELD}":'), F.xxhash64(line).cast("string"), F.lit("}]")
    )
    return F.from_json(
        F.concat(F.lit("["), line, sentinel),
        ArrayType(element_type),
        _STRICT_JSON_OPTIONS,
    )


def whole_object(line: Column, sealed: Column) -> Column:
    """Extract the object from a ``parse_with_sentinel`` result; null unless exactly one object."""
    is_valid = (F.size(sealed) == 2) & (
        F.get(sealed, 1)[_SENTINEL_FIELD].try_cast(LONG) == F.xxhash64(line)
    )
    return F.when(is_valid, F.get(sealed, 0))


def whole_variant(line: Column, sealed: Column) -> Column:
    """Like ``whole_object``, but for a line parsed as a single variant."""
    sentinel_hash = F.try_variant_get(F.get(sealed, 1), f"$.{_SENTINEL_FIELD}", "long")
    is_valid = (
        (F.size(sealed) == 2)
        & (sentinel_hash == F.xxhash64(line))
        & line.rlike(r"^[ \t\r\n]*\{")
    )
    return F.when(is_valid, F.get(sealed, 0))


def quote_numbers(line: Column, marker: str = "") -> Column:
    """Quote every number in valid JSON so that it can be parsed without losing precision.

    Each quoted number is prefixed with ``marker`` to distinguish it from ordinary strings.
    """
    next_number_pattern = (
        rf'\G((?:[^"\d-]++|{_JSON_STRING_PATTERN})*+)(-?\d[\d.eE+-]*+)'
    )
    return F.regexp_replace(line, next_number_pattern, f'$1"{marker}$2"')


def nullify_fields(line: Column, field_names: Sequence[str]) -> Column:
    """Set the given top-level fields of a valid JSON object to null, keeping the rest verbatim.

    The line is scanned token by token because parsing and reserializing would alter long numbers.
    """

    def build_state(
        text: Column, depth: Column, is_target_field: Column, in_value: Column
    ) -> Column:
        fields = {
            "text": text,
            "depth": depth,
            "is_named": is_target_field,
            "in_value": in_value,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def consume_token(state: Column, token: Column) -> Column:
        ends_field = (state["depth"] == 1) & token.isin(",", "}")
        is_key = ~state["in_value"] & token.startswith('"')
        begins_value = ~state["in_value"] & (token == ":")
        output_token = (
            F.when(state["is_named"] & begins_value, ": null")
            .when(state["is_named"] & state["in_value"] & ~ends_field, "")
            .otherwise(token)
        )
        return build_state(
            F.concat(state["text"], output_token),
            state["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int"),
            F.when(is_key, F.get_json_object(token, "$").isin(*field_names)).otherwise(
                state["is_named"]
            ),
            begins_value | (state["in_value"] & ~ends_field),
        )

    tokens = F.regexp_extract_all(
        line, F.lit(rf'{_JSON_STRING_PATTERN}|[{{}}\[\],:]|[^"{{}}\[\],:]++'), 0
    )
    return F.aggregate(
        tokens,
        build_state(F.lit(""), F.lit(0), F.lit(False), F.lit(False)),
        consume_token,
    )["text"]


def json_integer(value: Column) -> Column:
    """Return a variant's integer value, or null for anything else, including numeric strings."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast(LONG))


def json_price(value: Column, raw_text: Column) -> Column:
    """Round a variant's number or plain decimal string half up to cents; null for anything else.

    A variant stores a number with an exponent or over 38 digits as a double. Where the precision
    loss could change the rounded price, the number's ``raw_text`` is rounded instead.
    """
    is_double = F.schema_of_variant(value) == "DOUBLE"
    needs_raw_text = is_double & F.abs(value.try_cast(DOUBLE)).between(1e-3, 1e11)
    text = F.when(needs_raw_text, raw_text).otherwise(F.to_json(value))
    return F.when(
        text.rlike(_NUMBER_OR_PLAIN_DECIMAL), F.btrim(text, F.lit('"')).try_cast(PRICE)
    )


def json_type_name(variant_schema: Column) -> Column:
    """Map a ``schema_of_variant`` result to its JSON type, such as string, number or null."""
    type_names = F.create_map(
        *[F.lit(name) for pair in _JSON_TYPE_NAMES.items() for name in pair]
    )
    spark_type = F.substring_index(variant_schema, "<", 1)
    return F.coalesce(F.try_element_at(type_names, spark_type), F.lit("number"))
