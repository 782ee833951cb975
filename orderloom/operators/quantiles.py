"""Exact quantiles per group, without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.ordered import Timeline
from orderloom.sources.scratch import reusable


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's ``value_count`` and each quantile q: the value at rank ceil(q * count).

    Ranks come from the cumulative counts of a value histogram. Nulls are ignored, and groups with
    only nulls are omitted.
    """
    histogram = (
        rows.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    cumulative = (
        Timeline.of(reusable(histogram), keys, [value_col])
        .running_sum(reached=F.col("count"))
        .total(value_count=F.col("count"))
    )

    def build_quantile_expr(quantile: Fraction) -> Column:
        threshold = F.col("value_count") * quantile.numerator
        return F.min(
            F.when(
                F.col("reached") * quantile.denominator >= threshold, F.col(value_col)
            )
        )

    quantile_cols = [
        build_quantile_expr(quantile).alias(name)
        for name, quantile in quantiles.items()
    ]
    return cumulative.rows.groupBy(*keys).agg(
        F.max("value_count").alias("value_count"), *quantile_cols
    )
