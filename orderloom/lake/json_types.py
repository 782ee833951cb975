"""Infer a merged, size-bounded Parquet schema from JSON objects.

An object with dynamic keys, such as a basket keyed by product id, would produce a struct that grows
with the archive. Types are therefore merged one level at a time, with nested content stripped, and
Spark counts each object's distinct keys before any are collected. Objects with too many become maps.
"""

from __future__ import annotations

from collections import defaultdict
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NullType,
    StructField,
    StructType,
    VariantType,
)

from orderloom.functions.json_text import VARIANT_MAP_TYPE
from orderloom.schemas import TEXT

MAX_NESTED_FIELDS = 1_000
MAX_DEPTH = 12

_VARIANT_ARRAY_TYPE = ArrayType(VariantType())


class _Member(NamedTuple):
    """A struct field or, when ``name`` is None, an array's elements or a map's values."""

    name: str | None
    place: str
    outline: DataType

    @property
    def is_nested(self) -> bool:
        return isinstance(self.outline, (StructType, ArrayType))


def top_level_schema_agg(record: Column, line: Column) -> Column:
    """Aggregate the top-level field names and types of objects parsed from JSON lines."""
    members = F.transform_values(
        record.cast(VARIANT_MAP_TYPE), lambda _, value: _strip_nested_content(value)
    )
    may_be_nested = line.contains("[") | line.like("%{%{%")
    return F.schema_of_variant_agg(
        F.when(may_be_nested, F.to_variant_object(members)).otherwise(record)
    )


def infer_schema(
    objects_df: DataFrame,
    top_level_ddl: str,
    max_nested_fields: int = MAX_NESTED_FIELDS,
    max_depth: int = MAX_DEPTH,
) -> StructType:
    """Infer a lossless schema for the ``object`` variants, given their ``top_level_schema_agg``.

    The input is scanned once, and only if a column is nested. Nested structs share a budget of
    ``max_nested_fields`` fields, allocated to the shallowest and then the narrowest objects first;
    the rest become maps. Values more than ``max_depth`` levels below a column are kept as JSON text.
    """
    top_level_type = _parse_variant_type(top_level_ddl)
    fields = top_level_type.fields if isinstance(top_level_type, StructType) else []
    columns = [
        _Member(f.name, str(index), f.dataType) for index, f in enumerate(fields)
    ]
    members_by_path: dict[str, list[_Member]] = {}
    if nested := [column for column in columns if column.is_nested]:
        fields_df = objects_df.select(
            F.col("object").cast(VARIANT_MAP_TYPE).alias("fields")
        )
        pairs = [
            F.struct(F.lit(c.place), F.col("fields")[c.name].alias("value"))
            for c in nested
        ]
        values_df = fields_df.select(F.inline(F.array(*pairs))).toDF("place", "value")
        members_by_path = _discover_nested_members(
            values_df, nested, max_nested_fields, max_depth
        )
    return _build_struct_type(columns, members_by_path)


def _discover_nested_members(
    values_df: DataFrame, nested: list[_Member], field_budget: int, max_depth: int
) -> dict[str, list[_Member]]:
    """Traverse ``value`` breadth-first and return the members of each nested path (``place``)."""
    members_by_path: dict[str, list[_Member]] = {}
    with ExitStack() as stack:
        for _ in range(max_depth):
            entries_df = _explode_members(
                values_df.filter(F.col("place").isin([m.place for m in nested]))
            ).persist()
            stack.callback(entries_df.unpersist)
            key_counts_df = entries_df.groupBy("parent").agg(
                F.count_distinct("key").alias("width")
            )
            struct_paths = []
            for key_count, parent in sorted(
                key_counts_df.select("width", "parent").collect()
            ):
                if key_count <= field_budget:
                    struct_paths.append(parent)
                    field_budget -= key_count
            name = F.when(F.col("parent").isin(struct_paths), F.col("key"))
            path_id = F.md5(F.to_json(F.array("parent", name)))
            values_df = entries_df.withColumns({"name": name, "place": path_id})
            level_members = _merge_member_types(values_df)
            members_by_path |= {
                member.place: level_members[member.place] for member in nested
            }
            if not (
                nested := [
                    m
                    for children in level_members.values()
                    for m in children
                    if m.is_nested
                ]
            ):
                break
    return members_by_path


def _explode_members(values_df: DataFrame) -> DataFrame:
    """Explode values into ``parent``, ``key`` and ``value`` rows. Array elements get a null key."""
    value = F.col("value")
    null_key = F.lit(None).cast(TEXT).alias("key")
    elements = value.try_cast(_VARIANT_ARRAY_TYPE)
    entries = F.coalesce(
        F.map_entries(value.try_cast(VARIANT_MAP_TYPE)),
        F.transform(
            elements, lambda element: F.struct(null_key, element.alias("value"))
        ),
    )
    return values_df.select(F.col("place").alias("parent"), F.inline(entries))


def _merge_member_types(values_df: DataFrame) -> dict[str, list[_Member]]:
    schema_agg = F.schema_of_variant_agg(_strip_nested_content(F.col("value")))
    members_by_path = defaultdict(list)
    for parent, *member, ddl in (
        values_df.groupBy("parent", "name", "place").agg(schema_agg).collect()
    ):
        members_by_path[parent].append(_Member(*member, _parse_variant_type(ddl)))
    return members_by_path


def _strip_nested_content(value: Column) -> Column:
    return (
        F.when(value.try_cast(VARIANT_MAP_TYPE).isNotNull(), F.parse_json(F.lit("{}")))
        .when(
            value.try_cast(_VARIANT_ARRAY_TYPE).isNotNull(), F.parse_json(F.lit("[]"))
        )
        .otherwise(value)
    )


def _parse_variant_type(variant_type: str) -> DataType:
    parts = variant_type.split("`")
    parts[::2] = [unquoted.replace("OBJECT<", "STRUCT<") for unquoted in parts[::2]]
    return DataType.fromDDL("`".join(parts))


def _build_struct_type(
    fields: list[_Member], members_by_path: dict[str, list[_Member]]
) -> StructType:
    return StructType(
        [
            StructField(f.name, _resolve_storage_type(f, members_by_path))
            for f in sorted(fields)
        ]
    )


def _resolve_storage_type(
    member: _Member, members_by_path: dict[str, list[_Member]]
) -> DataType:
    if (children := members_by_path.get(member.place)) is None:
        is_mixed = isinstance(member.outline, (VariantType, NullType))
        return TEXT if is_mixed or member.is_nested else member.outline
    if children and children[0].name is not None:
        return _build_struct_type(children, members_by_path)
    # Parquet doesn't support empty structs, so an object that is always empty also becomes a map.
    value_type = (
        _resolve_storage_type(children[0], members_by_path) if children else TEXT
    )
    return (
        ArrayType(value_type)
        if isinstance(member.outline, ArrayType)
        else MapType(TEXT, value_type)
    )
