"""Data quality audits for the archive: malformed lines, schema drift and biased metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.json_text import VARIANT_MAP_TYPE, json_type_name
from orderloom.functions.money import ratio
from orderloom.lake.compaction import UNPRICED, ParsedArchive
from orderloom.lake.lines import BAD, BLANK, GOOD, parse_distinct, with_json_object
from orderloom.sources.store import Store


def audit_files(store: Store, lines_df: DataFrame) -> DataFrame:
    """Count each file's lines by parse status and quarantine the malformed ones in the store."""
    archive = ParsedArchive(lines_df)
    with store.transaction() as transaction:
        archive.quarantine(transaction)
    blank_count, bad_count, unpriced_count = (
        F.count_if(F.col("flaw") == issue) for issue in (BLANK, BAD, UNPRICED)
    )
    total_count = F.count("*")
    lines_by_file = archive.with_flaws().groupBy("file_name")
    return lines_by_file.agg(
        total_count.alias("total_lines"),
        blank_count.alias("blank_lines"),
        (total_count - blank_count - bad_count).alias("good_lines"),
        bad_count.alias("bad_lines"),
        unpriced_count.alias("unpriced_lines"),
    )


def profile_fields(lines_df: DataFrame) -> DataFrame:
    """Count the lines and files for each combination of top-level field and JSON type.

    A file has few distinct schemas, so lines are counted per schema before exploding the fields.
    """
    field_names = F.col("names")
    field_types = F.col("types")
    lines_by_schema = with_json_object(lines_df, VARIANT_MAP_TYPE).groupBy(
        "file_name",
        F.map_keys("object").alias("names"),
        F.transform(F.map_values("object"), F.schema_of_variant).alias("types"),
    )
    first_type = F.element_at(
        field_types, F.array_position(field_names, F.col("field")).cast("int")
    )
    return (
        lines_by_schema.count()
        .withColumn("field", F.explode(F.array_distinct(field_names)))
        .groupBy("field", json_type_name(first_type).alias("kind"))
        .agg(
            F.sum("count").alias("line_count"),
            F.count_distinct("file_name").alias("file_count"),
        )
    )


def compute_city_drift(lines_df: DataFrame, mart_df: DataFrame) -> DataFrame:
    """Compute each city's average order value in the archive and in the mart, and their ratio.

    The archive duplicates an order for every run and user version, so the two can differ widely.
    """
    valid_df = parse_distinct(lines_df).filter(F.col("state") == GOOD)
    combined_df = valid_df.select(
        "user_city", "price", "copies", F.lit("archive").alias("side")
    ).union(mart_df.select("user_city", "price", F.lit(1), F.lit("mart")))
    weights = {
        source: F.when(F.col("side") == source, F.col("copies"))
        for source in ("archive", "mart")
    }

    def weighted_mean(weight: Column) -> Column:
        price = F.col("price")
        return ratio(F.sum(price * weight), F.sum(F.when(price.isNotNull(), weight)))

    city_stats_df = combined_df.groupBy("user_city").agg(
        *[
            F.coalesce(F.sum(weight), F.lit(0)).alias(f"{source}_count")
            for source, weight in weights.items()
        ],
        *[
            weighted_mean(weight).alias(f"{source}_average")
            for source, weight in weights.items()
        ],
    )
    return city_stats_df.withColumn("ratio", ratio("archive_average", "mart_average"))
