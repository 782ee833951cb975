"""A five-stage pipeline from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory, which also holds the quality labels and the benchmark. Every stage
but the last preserves its input columns. See ``orderloom.llm`` for the handling of null and empty
text, duplicate rows and extra columns. All stages accept an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.quality import drop_low_quality
from orderloom.llm.rows import shuffles_released
from orderloom.llm.simhash import drop_near_duplicates
from orderloom.llm.substring_dedup import remove_repeated_passages
from orderloom.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier scores below 0.5."""
    return drop_low_quality(docs, queries.quality_model(spark, sf_dir))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (SimHash Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ bytes that appear in an earlier document, and update ``n_chars``."""
    deduped_df = remove_repeated_passages(docs, min_length=50)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain at least 80% of a benchmark item's 5-word shingles."""
    benchmark_df = queries.read(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark_df, shingle_words=5, threshold=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a manifest mapping each document chunk to its position in a 2,048-token sequence."""
    return queries.build_packing_manifest(docs)


PIPELINE_STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = queries.read(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in PIPELINE_STAGES:
        with shuffles_released(spark):
            stage_output = materialize(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.discard()
        docs = stage_output.rows
        previous_output = stage_output
    return docs
