"""Read raw archive lines and parse them into typed records.

Lines are read as text and parsed against a declared schema. Spark's JSON reader would accept
trailing content, split an array into rows and coerce a quoted number to a numeric type.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType, VariantType

from orderloom.functions.json_text import (
    json_integer,
    json_price,
    quote_numbers,
    parse_with_sentinel,
    whole_object,
    whole_variant,
)
from orderloom.lake.publishing import list_started_extracts, list_finished_extracts
from orderloom.schemas import ARCHIVE_LINES, LAKE_ORDERS, TEXT, Table
from orderloom.session import set_if_unset
from orderloom.sources.files import Location, unglobbed
from orderloom.sources.literals import create_literal_df
from orderloom.sources.scratch import new_scratch_path

GOOD, BAD, BLANK = "good", "bad", "blank"

TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# Keep the id and price as variants until their JSON types have been validated.
_ARCHIVE_FIELDS = Table.of(
    "archive_fields",
    user_id=VariantType(),
    user_name=TEXT,
    user_city=TEXT,
    price=VariantType(),
    product_name=TEXT,
).schema


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the lines of all files under the given directories or globs, ignoring missing paths.

    An extract is included only if it was fully published before its files were listed.
    """
    locations = [Location(spark, path) for path in paths]
    escaped_paths = [
        Location(spark, unglobbed(path.path)) if path.exists() else path
        for path in locations
    ]
    matched_paths = [path for path in escaped_paths if path.matches()]
    if not matched_paths:
        return create_literal_df(spark, ARCHIVE_LINES.schema)
    finished_extracts = list_finished_extracts(matched_paths)
    lines_df = as_lines(
        spark.read.options(**TEXT_OPTIONS).text([path.path for path in matched_paths])
    )
    for extract_dir in list_started_extracts(matched_paths) - finished_extracts:
        lines_df = lines_df.filter(
            ~F.col("file_name").contains(quote(extract_dir, safe="/:+=@,"))
        )
    return lines_df


def as_lines(text_df: DataFrame) -> DataFrame:
    """Map a batch or streaming text source to the ``ARCHIVE_LINES`` columns."""
    return text_df.select("_metadata.file_path", "value").toDF(*ARCHIVE_LINES.columns)


def to_single_line(line_column: str = "line") -> Column:
    """Replace LF with CR so a record is written as one line. JSON treats the two the same."""
    return F.replace(F.col(line_column), F.lit("\n"), F.lit("\r")).alias("value")


def restore_files(lines_df: DataFrame) -> str:
    """Write archive lines as text files in the shared scratch directory and return the path."""
    output_dir = new_scratch_path(lines_df.sparkSession, "archive")
    lines_df.select(to_single_line()).write.text(output_dir)
    return output_dir


def is_blank() -> Column:
    return F.col("line").rlike(r"^[ \t\r\n]*\z")


def with_json_object(
    lines_df: DataFrame, schema: StructType | MapType | VariantType
) -> DataFrame:
    """Add a parsed ``object`` column, which is null unless the line is exactly one JSON object."""
    set_if_unset(lines_df.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true")
    line = F.col("line")
    # A generator stops the optimizer from inlining the parse into every filter on its result.
    parsed_df = lines_df.withColumn(
        "object", F.explode(F.array(parse_with_sentinel(line, schema)))
    )
    validate_object = whole_variant if isinstance(schema, VariantType) else whole_object
    return parsed_df.withColumn("object", validate_object(line, F.col("object")))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's ``state`` (good, bad or blank) and, for a good line, its typed fields.

    Non-string JSON values in text fields are serialized in normalized form: no whitespace, and
    ``1.50`` as ``1.5``. Prices are rounded from their full-precision value.
    """
    record = F.col("object")
    state = F.when(record.isNotNull(), GOOD).when(is_blank(), BLANK).otherwise(BAD)
    price = json_price(
        record["price"], F.get_json_object(quote_numbers(F.col("line")), "$.price")
    )
    fields = {name: record[name] for name in LAKE_ORDERS.columns}
    fields |= {"user_id": json_integer(record["user_id"]), "price": price}
    return (
        with_json_object(lines_df, _ARCHIVE_FIELDS)
        .withColumns({"state": state, **fields})
        .drop("object")
    )


def parse_distinct(lines_df: DataFrame) -> DataFrame:
    """Deduplicate lines and apply ``parse_lines``, keeping the occurrence count in ``copies``.

    An order is archived by several runs and for every version of its user, so most lines are
    duplicates, and counting them is much cheaper than parsing them.
    """
    return parse_lines(lines_df.groupBy("line").agg(F.count("*").alias("copies")))
