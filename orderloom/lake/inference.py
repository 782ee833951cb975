"""Archive compaction with schema inference, which preserves unexpected fields.

Each line is parsed as a variant, and types are merged across all lines and files during the scan.
Spark's own JSON inference is as permissive with malformed lines as its reader; see ``lines``.

A field with a consistent JSON type maps to the matching Spark type: integers to longs, other
numbers to decimals or doubles, objects to structs, and arrays to arrays. A field at any depth with
conflicting types or no values falls back to string, with non-string values serialized as JSON.
Quoted numbers stay strings. An object with too many keys becomes a map; see ``json_types``. Field
names are case-sensitive, so ``price`` and ``Price`` are separate columns. Reading such a table
requires ``spark.sql.caseSensitive``, which ``read_inferred`` sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from orderloom.functions.json_text import (
    VARIANT_MAP_TYPE,
    JSON_NUMBER_PATTERN,
    quote_numbers,
)
from orderloom.lake.compaction import BAD_LINES, CompactionReport
from orderloom.lake.json_types import (
    MAX_DEPTH,
    MAX_NESTED_FIELDS,
    infer_schema,
    top_level_schema_agg,
)
from orderloom.lake.lines import is_blank, read_lines, with_json_object
from orderloom.schemas import DOUBLE, LONG, TEXT, Table
from orderloom.session import clone_session
from orderloom.sources.files import read_files, unglobbed, unique_name
from orderloom.sources.literals import create_literal_df
from orderloom.sources.scratch import materialize, scratch_scope
from orderloom.sources.store import Store

INFERRED_LAKE = Table.of("inferred_lake")
COLUMN_PROFILE = Table.of(
    "column_profile",
    field=TEXT,
    column_type=TEXT,
    filled_rows=LONG,
    null_rows=LONG,
    number_sum=DOUBLE,
)

_CASE_SENSITIVE_CONF = {"spark.sql.caseSensitive": "true"}
_COLUMN_TYPE_NAMES = {
    LongType: "integer",
    DecimalType: "number",
    DoubleType: "number",
    BooleanType: "boolean",
    StringType: "string",
    StructType: "object",
    MapType: "object",
    ArrayType: "array",
}


def compact_inferred(
    spark: SparkSession,
    archive_path: str,
    lake_path: str,
    max_nested_fields: int = MAX_NESTED_FIELDS,
    max_depth: int = MAX_DEPTH,
) -> CompactionReport:
    """Atomically overwrite the lake table with one row per line that is a single JSON object.

    The first pass discovers the columns and quarantines malformed lines, and the last writes the
    table. Nested columns need an extra pass; ``max_nested_fields`` and ``max_depth`` control the
    types ``infer_schema`` picks for them, but never drop values. Raw files are retained. If the
    archive is missing or has no fields, the existing table is left unchanged. For duplicate keys
    within a line, the last value is used.
    """
    spark = clone_session(spark, _CASE_SENSITIVE_CONF)
    parsed_df = with_json_object(read_lines(spark, archive_path), VariantType())
    if parsed_df.isEmpty():
        return CompactionReport(0, 0)
    record = F.col("object")
    observation = Observation()
    observed_df = parsed_df.observe(
        observation,
        F.count(record).alias("rows"),
        top_level_schema_agg(record, F.col("line")).alias("outline"),
    )
    with scratch_scope(), Store(spark, lake_path).transaction() as transaction:
        bad_lines = materialize(
            observed_df.filter(record.isNull() & ~is_blank()).select(BAD_LINES.columns)
        )
        if bad_lines.count or transaction.folders(BAD_LINES):
            transaction.replace(BAD_LINES, bad_lines.rows.hint("rebalance"))
        valid_df = parsed_df.filter(record.isNotNull())
        schema = infer_schema(
            valid_df, observation.get["outline"], max_nested_fields, max_depth
        )
        if not schema.fields:
            return CompactionReport(0, bad_lines.count)
        transaction.replace(
            INFERRED_LAKE, _cast_to_schema(valid_df, schema).hint("rebalance")
        )
    return CompactionReport(observation.get["rows"], bad_lines.count)


def read_inferred(spark: SparkSession, lake_path: str) -> DataFrame:
    """Read the table with its latest schema; it has no rows or columns if never written."""
    spark = clone_session(spark, _CASE_SENSITIVE_CONF)
    paths = Store(spark, lake_path).snapshot().folders(INFERRED_LAKE)
    return (
        spark.read.parquet(*map(unglobbed, paths)) if paths else spark.range(0).select()
    )


def profile_columns(spark: SparkSession, lake_path: str) -> DataFrame:
    """Return each column's type, non-null and null counts, and sum of numbers, quoted or not."""
    lake_df = read_inferred(spark, lake_path)
    if not lake_df.columns:
        return create_literal_df(spark, COLUMN_PROFILE.schema)
    aliases = [f"column_{index}" for index in range(len(lake_df.columns))]

    def profile_column(field: StructField, column: Column) -> Column:
        type_name = _COLUMN_TYPE_NAMES[type(field.dataType)]
        numeric_value = F.lit(None)
        if type_name in ("integer", "number"):
            numeric_value = column
        elif type_name == "string":
            numeric_value = F.when(column.rlike(rf"^{JSON_NUMBER_PATTERN}\z"), column)
        counts = F.count(column), F.count_if(column.isNull())
        return F.struct(
            F.lit(field.name),
            F.lit(type_name),
            *counts,
            F.sum(numeric_value.cast(DOUBLE)),
        )

    profiles = F.array(*map(profile_column, lake_df.schema, map(F.col, aliases))).alias(
        "profiles"
    )
    profile_df = lake_df.toDF(*aliases).agg(profiles).select(F.inline("profiles"))
    output = materialize(profile_df.toDF(*COLUMN_PROFILE.columns))
    return read_files(spark, [output.location.path], COLUMN_PROFILE.schema)


def _cast_to_schema(parsed_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast parsed objects to ``schema``, reparsing lines with very long or exponent-form numbers.

    A variant stores such numbers as doubles. Reparsing them as marker-prefixed strings preserves
    all of their digits in string columns.
    """
    line, marker = F.col("line"), unique_name()
    has_long_number = line.rlike(r"[:,\[]\s*-?([\d.]{39}|[\d.]+[eE])")
    marked_record = F.parse_json(quote_numbers(line, marker)).cast(
        _numeric_types_to_string(schema)
    )
    reparsed_df = parsed_df.select(
        "object", _evaluate_once(F.when(has_long_number, marked_record)).alias("marked")
    )
    record = F.coalesce(
        _strip_number_markers(F.col("marked"), schema, marker),
        F.col("object").cast(schema),
    )
    return reparsed_df.select(F.inline(F.array(record)))


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so that the optimizer cannot inline it at each use."""
    return F.explode(F.array(expr))


def _numeric_types_to_string(data_type: DataType) -> DataType:
    match data_type:
        case StructType():
            return StructType(
                [
                    StructField(f.name, _numeric_types_to_string(f.dataType))
                    for f in data_type
                ]
            )
        case ArrayType():
            return ArrayType(_numeric_types_to_string(data_type.elementType))
        case MapType():
            return MapType(TEXT, _numeric_types_to_string(data_type.valueType))
    return TEXT if isinstance(data_type, NumericType) else data_type


def _strip_number_markers(value: Column, data_type: DataType, marker: str) -> Column:
    match data_type:
        case StructType():
            fields = [
                _strip_number_markers(value[f.name], f.dataType, marker).alias(f.name)
                for f in data_type
            ]
            return F.when(value.isNotNull(), F.struct(*fields))
        case ArrayType():
            return F.transform(
                value, lambda x: _strip_number_markers(x, data_type.elementType, marker)
            )
        case MapType():
            return F.transform_values(
                value,
                lambda _, v: _strip_number_markers(v, data_type.valueType, marker),
            )
        case BooleanType():
            return value
    return F.regexp_replace(value, f'^{marker}|"{marker}([^"]*)"', "$1").cast(data_type)
