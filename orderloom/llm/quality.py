"""Classify document quality using gradient-boosted trees over document-level text features."""

from __future__ import annotations

import math
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.boosting import BoostedTrees, BoostingParams, fit_trees
from orderloom.llm.rows import (
    ROW_COLUMN,
    nest_columns,
    column,
    unnest_columns,
    utf8_bytes,
)
from orderloom.llm.tasks import map_batches, map_values
from orderloom.llm.training import sample_labelled_texts

# Each byte class yields one feature: the fraction of the text's bytes in that class.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n\r",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "separators": b"|/\\-_=",
    "symbols": b"#$%&*+@^~",
    "brackets": b"<>[]{}()",
    "controls": bytes([*range(9), *range(14, 32), 127]),
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[b in byte_class for b in range(256)] for byte_class in _BYTE_CLASSES.values()],
    float,
)

FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "compressed_share",
    "log_words",
    "mean_word_length",
    "short_words",
    "long_words",
    "distinct_words",
    "commonest_word",
    "log_lines",
    "words_per_line",
    "repeated_lines",
    "repeated_line_bytes",
    "finished_lines",
)


def statistics(text: bytes) -> list[float]:
    """Compute features in ``FEATURE_NAMES`` order. Values are finite even for empty text."""
    byte_count = max(len(text), 1)
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / byte_count
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    words = Counter(text.split())
    occurrences = np.fromiter(words.values(), np.int64, len(words))
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_count = max(int(occurrences.sum()), 1)
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    distinct_lines = set(lines)
    line_count = max(len(lines), 1)
    return [
        *(_BYTE_CLASS_MATRIX @ byte_freqs).tolist(),
        float(-nonzero_freqs @ np.log2(nonzero_freqs)),
        len(zlib.compress(text, 1)) / byte_count,
        math.log(word_count),
        int(occurrences @ word_lengths) / word_count,
        int(occurrences @ (word_lengths <= 3)) / word_count,
        int(occurrences @ (word_lengths >= 15)) / word_count,
        len(words) / word_count,
        int(occurrences.max(initial=0)) / word_count,
        math.log(line_count),
        word_count / line_count,
        (len(lines) - len(distinct_lines)) / line_count,
        (sum(map(len, lines)) - sum(map(len, distinct_lines))) / byte_count,
        sum(line[-1] in b".!?\"'" for line in lines) / line_count,
    ]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_training_rows: int = 30_000,
    boosting: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Train the model on a hash-based sample of at most ``max_training_rows`` labelled documents.

    Features are computed on the executors, so the text is never collected. Null ids and labels
    other than 0 and 1 are ignored. An id with conflicting labels gets the lower one, and duplicate
    documents count once.
    """
    labelled_df = sample_labelled_texts(
        docs, labels, id_column, text_column, label_column, max_training_rows
    )
    features_col = map_values(
        docs.sparkSession, F.col("text"), "array<double>", statistics
    )
    examples_df = labelled_df.select(
        "id", "label", features_col.alias("statistics")
    ).distinct()
    sample = (
        examples_df.orderBy(F.xxhash64("id"), "statistics")
        .limit(max_training_rows)
        .toArrow()
    )
    features = sample["statistics"].combine_chunks().flatten().to_numpy()
    return fit_trees(
        features.reshape(-1, len(FEATURE_NAMES)), sample["label"].to_numpy(), boosting
    )


def with_quality_score(
    docs: DataFrame, model: BoostedTrees, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the text is high quality. Null is scored as empty text."""

    def score_batch(texts: pa.Array) -> pa.Array:
        features = np.array([statistics(text.as_py()) for text in texts])
        return pa.array(model.probabilities(features.reshape(-1, len(FEATURE_NAMES))))

    scored_df = nest_columns(
        docs,
        score=map_batches(
            docs.sparkSession, utf8_bytes(text_column), "double", score_batch
        ),
    )
    return unnest_columns(scored_df, score=F.col("score"))


def drop_low_quality(
    docs: DataFrame,
    model: BoostedTrees,
    text_column: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Keep documents that score at least ``min_score``, preserving the input columns."""
    scored_df = with_quality_score(nest_columns(docs, text=column(text_column)), model)
    return scored_df.filter(F.col("score") >= min_score).select(f"{ROW_COLUMN}.*")
