"""Toxicity classification based on compression distance.

One Zstandard dictionary is trained on toxic text and one on ordinary text. A short window slides
over the whole document and is compressed with both. It is flagged if its size under the toxic
dictionary is close to that of the training windows and clearly below its size under the ordinary
one. If it improves the fit, a second grade (pair of thresholds) catches unseen windows that only
share a stem with toxic ones. The score is based on each grade's count and density of flagged
windows.

Labels are per document, but only a few words in a document are toxic. Trained on full documents,
the toxic dictionary would mostly learn the language, so it is trained only on windows that are far
more frequent in toxic documents than in others. The thresholds and the score are calibrated by
cross-fitting, using compressed sizes from dictionaries that have not seen the document.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import product
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.dictionaries import CompressionDictionary
from orderloom.llm.rows import (
    ROW_COLUMN,
    nest_columns,
    column,
    unnest_columns,
    utf8_bytes,
)
from orderloom.llm.tasks import RecordBatches, map_batches, map_partitions, map_values
from orderloom.llm.training import sample_labelled_texts
from orderloom.llm.words import generate_shingles, tokenize_words
from orderloom.operators.picks import first_per_key, top_per_key
from orderloom.sources.scratch import materialize, scratch_scope

NUM_FOLDS = 4

Result = TypeVar("Result")

# Candidate thresholds for the grid search, in bytes.
_MAX_EXCESSES = range(6)
_MIN_GAINS = range(1, 10)
# Longer windows are still scored, but not trained on: they would take up too much of a dictionary.
_MAX_LEARNED_BYTES = 128
_WINDOW_CACHE_SIZE = 2**18
_MAX_CACHED_BYTES = 64
# Smoothing term added to the density's denominator, to avoid extreme values for very short texts.
_PRIOR_WINDOWS = 50
_MAX_GRADES = 2
# Minimum increase in the log-likelihood of the labels required to add another grade.
_MIN_GRADE_IMPROVEMENT = 4.0
_L2_PENALTY = 0.1
_NEWTON_STEPS = 25


class Grade(NamedTuple):
    """Thresholds on a window's compressed size under the toxic dictionary.

    The size must be at most ``max_excess`` bytes above that dictionary's typical size, and at
    least ``min_gain`` bytes below the size under the ordinary dictionary.
    """

    max_excess: int
    min_gain: int


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic and ordinary dictionaries, size thresholds and logistic regression weights."""

    toxic: CompressionDictionary
    ordinary: CompressionDictionary
    window_words: int
    grades: list[Grade]
    weights: np.ndarray

    def flagger(self) -> Callable[[bytes], tuple[Grade, ...]]:
        """Return a function that maps a window to the grades that flag it (usually none)."""
        measure_toxic = self.toxic.measurer()
        measure_ordinary = self.ordinary.measurer()
        max_excess = max(grade.max_excess for grade in self.grades)

        def match_grades(window: bytes) -> tuple[Grade, ...]:
            toxic_size = measure_toxic(window)
            if (excess := toxic_size - self.toxic.usual) > max_excess:
                return ()
            gain = measure_ordinary(window) - toxic_size
            return tuple(
                g for g in self.grades if excess <= g.max_excess and gain >= g.min_gain
            )

        return _cache_short_windows(match_grades, _WINDOW_CACHE_SIZE)

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return the toxicity probability of each text.

        ``counts`` has shape ``(texts, grades, 3)``: distinct flagged, flagged and total windows.
        """
        return _sigmoid(_build_features(counts) @ self.weights)


def count_windows(text: bytes, window_words: int) -> Counter[bytes]:
    """Count each sliding window of ``window_words`` words. A shorter text is a single window."""
    words = tokenize_words(text)
    if window_words == 1 or not words:
        return Counter(words)
    return Counter(
        map(b" ".join, generate_shingles(words, min(window_words, len(words))))
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_training_rows: int = 10_000,
    window_words: int = 1,
    dictionary_windows: int = 1_000,
    min_evidence: float = 8.0,
) -> ToxicityModel:
    """Train a model on at most ``max_training_rows`` labelled documents, sampled by hash.

    Each dictionary is trained on up to ``dictionary_windows`` windows. The toxic one uses windows
    whose share of toxic documents has a log-likelihood ratio above ``min_evidence`` against the
    base rate; the ordinary one uses the most frequent of the rest. Only those windows and a table
    of per-document counts are collected to the driver.

    Null ids and labels other than 0 and 1 are ignored, and an id with conflicting labels takes the
    minimum. Exact and near-duplicates count once; otherwise every word of a heavily duplicated
    toxic text would look toxic. If the labels are uninformative, every text scores close to their
    base rate, and well below 0.5 if there are no labels.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    texts_df = sample_labelled_texts(
        docs, labels, id_column, text_column, label_column, max_training_rows
    )
    texts_df = texts_df.withColumn(
        "family", map_values(docs.sparkSession, F.col("text"), "long", _minhash_key)
    )
    examples_df = first_per_key(texts_df, ["family", "label"], ["id", "text"])
    with scratch_scope():
        examples_df = materialize(
            examples_df.withColumn("fold", F.pmod("family", F.lit(NUM_FOLDS)))
        ).rows
        *fold_dictionaries, final_dictionaries = _train_dictionaries(
            examples_df, window_words, dictionary_windows, min_evidence
        )
        counts_df = _count_by_threshold(examples_df, fold_dictionaries, window_words)
        sample = (
            counts_df.orderBy(F.xxhash64("family"), "label")
            .limit(max_training_rows)
            .toArrow()
        )
    counts = sample["tallies"].combine_chunks().flatten().to_numpy()
    counts = counts.reshape(-1, len(_MAX_EXCESSES) * len(_MIN_GAINS), 3)
    return ToxicityModel(
        *final_dictionaries,
        window_words,
        *_calibrate_grades(counts, sample["label"].to_numpy()),
    )


def with_toxicity_score(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``toxic_windows``, the distinct flagged windows in text order.

    A null or empty text has no windows and scores the same as any text with no flagged windows.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        match_grades = model.flagger()
        grades = model.grades
        flagged_per_text = []
        counts = []
        for text in texts:
            window_counts = count_windows(text.as_py(), model.window_words)
            flagged = list(filter(match_grades, window_counts))
            flagged_per_text.append(
                [window.decode(errors="replace") for window in flagged]
            )
            for grade in grades:
                frequencies = [
                    window_counts[window]
                    for window in flagged
                    if grade in match_grades(window)
                ]
                counts.append(
                    (len(frequencies), sum(frequencies), window_counts.total())
                )
        scores = model.probabilities(np.array(counts).reshape(-1, len(grades), 3))
        toxic_windows = pa.array(flagged_per_text, pa.list_(pa.string()))
        return pa.StructArray.from_arrays([scores, toxic_windows], ["score", "windows"])

    result_type = "struct<score: double, windows: array<string>>"
    scored_df = nest_columns(
        docs,
        judged=map_batches(
            docs.sparkSession, utf8_bytes(text_column), result_type, score_batch
        ),
    )
    return unnest_columns(
        scored_df, score=F.col("judged.score"), toxic_windows=F.col("judged.windows")
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    max_score: float = 0.5,
) -> DataFrame:
    """Return the documents that score below ``max_score``, preserving the input columns."""
    scored_df = with_toxicity_score(nest_columns(docs, text=column(text_column)), model)
    return scored_df.filter(F.col("score") < max_score).select(f"{ROW_COLUMN}.*")


def _cache_short_windows(
    func: Callable[[bytes], Result], cache_size: int
) -> Callable[[bytes], Result]:
    """Memoize ``func`` for short windows only, since a text without spaces is one long window."""
    cached_func = lru_cache(cache_size)(func)
    return lambda window: (
        cached_func(window) if len(window) <= _MAX_CACHED_BYTES else func(window)
    )


def _minhash_key(text: bytes) -> int:
    """Return the MinHash of the text's word trigrams, which near-duplicates almost always share."""
    return min(map(xxhash.xxh3_64_intdigest, count_windows(text, 3)), default=0) % 2**63


def _train_dictionaries(
    examples_df: DataFrame,
    window_words: int,
    dictionary_windows: int,
    min_evidence: float,
) -> list[tuple[CompressionDictionary, CompressionDictionary]]:
    """Train a (toxic, ordinary) dictionary pair per held-out fold, then a final pair on all folds."""

    def extract_training_windows(text: bytes) -> list[bytes]:
        return [
            window
            for window in count_windows(text, window_words)
            if len(window) <= _MAX_LEARNED_BYTES
        ]

    windows = map_values(
        examples_df.sparkSession,
        F.col("text"),
        "array<binary>",
        extract_training_windows,
    )
    windows_df = examples_df.select("label", "fold", F.explode(windows).alias("window"))
    doc_count_exprs = {
        f"{class_name}{fold}": F.count_if(
            (F.col("label") == label) & (F.col("fold") != fold)
        )
        for fold in range(NUM_FOLDS + 1)
        for label, class_name in enumerate(["ordinary", "toxic"])
    }
    doc_counts = windows_df.groupBy("window").agg(
        *[expr.alias(name) for name, expr in doc_count_exprs.items()]
    )
    doc_counts = materialize(
        doc_counts, **{name: F.sum(name) for name in doc_count_exprs}
    )

    def score_for_fold(fold: int) -> Column:
        column_names = f"toxic{fold}", f"ordinary{fold}"
        toxic_count, ordinary_count = map(F.col, column_names)
        totals = [(doc_counts.measures[name] or 0) + 1 for name in column_names]
        evidence = _evidence_score(
            toxic_count, ordinary_count, chance=totals[0] / sum(totals)
        )
        is_toxic = evidence > min_evidence
        rank_score = F.when(is_toxic, evidence).otherwise(ordinary_count)
        return F.struct(
            F.lit(fold).alias("fold"),
            is_toxic.alias("is_toxic"),
            rank_score.alias("merit"),
        )

    candidates_df = doc_counts.rows.select(
        "window", F.inline(F.array(*map(score_for_fold, range(NUM_FOLDS + 1))))
    )
    order_by = [F.desc("merit"), F.col("window")]
    top_windows_df = top_per_key(
        candidates_df.filter("merit > 0"),
        ["fold", "is_toxic"],
        order_by,
        dictionary_windows,
    )
    samples = defaultdict(list)
    for row in sorted(top_windows_df.collect(), key=lambda row: row.position):
        samples[row.fold, row.is_toxic].append(bytes(row.window))
    return [
        (
            CompressionDictionary.train(samples[fold, True]),
            CompressionDictionary.train(samples[fold, False]),
        )
        for fold in range(NUM_FOLDS + 1)
    ]


def _evidence_score(
    toxic_count: Column, ordinary_count: Column, chance: float
) -> Column:
    """Return the log-likelihood ratio of the counts against the toxic base rate ``chance``.

    The result is 0 unless the observed toxic share is closer to 1 than to the base rate.
    """
    total_count = toxic_count + ordinary_count

    def llr_term(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / total_count / expected_rate)
        ).otherwise(0)

    llr = llr_term(toxic_count, chance) + llr_term(ordinary_count, 1 - chance)
    return F.when(2 * toxic_count > (1 + chance) * total_count, llr).otherwise(0)


def _count_by_threshold(
    examples_df: DataFrame,
    fold_dictionaries: list[tuple[CompressionDictionary, CompressionDictionary]],
    window_words: int,
) -> DataFrame:
    """Count each example's distinct flagged, flagged and total windows at every threshold pair.

    Each example is evaluated with the dictionaries trained without its fold.
    """
    max_excesses = np.array(_MAX_EXCESSES)[:, None]
    min_gains = np.array(_MIN_GAINS)

    def make_comparer(
        toxic: CompressionDictionary, ordinary: CompressionDictionary
    ) -> Callable[[bytes], tuple | None]:
        measure_toxic = toxic.measurer()
        measure_ordinary = ordinary.measurer()

        def compute_excess_and_gain(window: bytes) -> tuple[int, int] | None:
            toxic_size = measure_toxic(window)
            if toxic_size - toxic.usual > _MAX_EXCESSES[-1]:
                return None
            gain = measure_ordinary(window) - toxic_size
            return (toxic_size - toxic.usual, gain) if gain >= _MIN_GAINS[0] else None

        return _cache_short_windows(
            compute_excess_and_gain, _WINDOW_CACHE_SIZE // NUM_FOLDS
        )

    def count_flagged(
        text: bytes, compare: Callable[[bytes], tuple | None]
    ) -> np.ndarray:
        window_counts = count_windows(text, window_words)
        candidates = [
            (*compare(window), window_counts[window])
            for window in filter(compare, window_counts)
        ]
        excess, gain, frequencies = (
            np.array(candidates, np.int64).reshape(-1, 3).T[:, :, None, None]
        )
        is_flagged = (excess <= max_excesses) & (gain >= min_gains)
        num_distinct = is_flagged.sum(axis=0)
        counts = [
            num_distinct,
            (is_flagged * frequencies).sum(axis=0),
            np.full_like(num_distinct, window_counts.total()),
        ]
        return np.stack(counts, axis=-1).ravel()

    def count_flagged_in_partition(batches: RecordBatches) -> RecordBatches:
        comparers = [make_comparer(*pair) for pair in fold_dictionaries]
        for batch in batches:
            texts_with_folds = zip(batch["text"], batch["fold"].to_pylist())
            counts = [
                count_flagged(text.as_py(), comparers[fold])
                for text, fold in texts_with_folds
            ]
            label_batch = batch.select(["family", "label"])
            yield label_batch.append_column(
                "tallies", pa.array(counts, pa.list_(pa.int64()))
            )

    return map_partitions(
        examples_df,
        "family long, label int, tallies array<long>",
        count_flagged_in_partition,
    )


def _calibrate_grades(
    counts: np.ndarray, labels: np.ndarray
) -> tuple[list[Grade], np.ndarray]:
    """Choose grades by greedy forward selection on log loss; return them with the fitted weights.

    One empty, non-toxic example is appended so that the fit is defined even without labels.
    """
    grades = [Grade(*pair) for pair in product(_MAX_EXCESSES, _MIN_GAINS)]
    counts, labels = np.pad(counts, [(0, 1), (0, 0), (0, 0)]), np.append(labels, 0)

    def fit(grade_indices: list[int]) -> tuple[float, list[int], np.ndarray]:
        features = _build_features(counts[:, grade_indices])
        weights = _fit_logistic_weights(features, labels)
        loss = np.logaddexp(0, (1 - 2 * labels) * (features @ weights)).sum()
        return round(loss, 6), grade_indices, weights

    loss, selected, weights = np.inf, [], None
    for _ in range(_MAX_GRADES):
        best_fit = min(
            fit([*selected, i]) for i in range(len(grades)) if i not in selected
        )
        if best_fit[0] > loss - _MIN_GRADE_IMPROVEMENT:
            break
        loss, selected, weights = best_fit
    return [grades[i] for i in selected], weights


def _build_features(counts: np.ndarray) -> np.ndarray:
    num_distinct, num_flagged, num_windows = np.moveaxis(counts, -1, 0)
    flagged_pct = 100 * num_flagged / (num_windows + _PRIOR_WINDOWS)
    return np.column_stack(
        [np.ones(len(counts)), np.log1p(num_distinct), np.log1p(flagged_pct)]
    )


def _fit_logistic_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression using Newton's method.

    A flagged window must never lower the score, so features with negative weights are dropped
    one at a time and the model is refitted.
    """
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(features @ weights)
        hessian = (features.T * (scores * (1 - scores))) @ features
        gradient = features.T @ (labels - scores) - _L2_PENALTY * weights
        weights += np.linalg.solve(
            hessian + _L2_PENALTY * np.eye(len(weights)), gradient
        )
    if weights[min_index := 1 + weights[1:].argmin()] < 0:
        return _fit_logistic_weights(
            features * (np.arange(len(weights)) != min_index), labels
        )
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
