"""Skew-tolerant running sums, previous values and as-of joins.

A window partitioned by user sends all of a user's rows to one task. Here the rows of a hot key are
range-partitioned into slices of roughly equal size. The window runs within each slice, and values
carried over from earlier slices come from a summary with one row per slice. Slice boundaries are
literals in the plan, so task retries are deterministic. Without hot keys, a plain window is used.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.functions.json_text import LOSSLESS_JSON_OPTIONS
from orderloom.operators.skew import (
    SAMPLES_PER_SPLIT,
    HotKeys,
    equi_join,
    find_hot_keys,
    fingerprint,
)

_SLICE = "_slice"
_UNSLICED = -1


@dataclass(frozen=True)
class Timeline:
    """Chainable window operations that add columns to rows in ascending ``order`` within each key.

    The order should be unique within a key, since tied rows cannot be split across slices. The
    input is read more than once when there are hot keys, so it should be stored or ``reusable``.
    """

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _is_sliced: bool

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Timeline:
        hot = find_hot_keys(rows, keys)
        if hot:
            rows = rows.withColumn(_SLICE, _assign_slice(rows, keys, order, hot))
        return cls(rows, tuple(keys), tuple(order), bool(hot))

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE)

    def running_sum(self, **values: Column) -> Timeline:
        """Add each value's cumulative sum through the current row; null until the first non-null."""

        def add_nullable(local: Column, carried: Column) -> Column:
            return F.coalesce(local + carried, local, carried)

        row_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._scan(
            values, F.sum, row_window, F.sum, self._earlier_slices(), add_nullable
        )

    def total(self, **values: Column) -> Timeline:
        """Add the sum of each value over all rows of the key."""
        row_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        slice_window = Window.partitionBy(*self._keys)
        return self._scan(
            values,
            F.sum,
            row_window,
            F.sum,
            slice_window,
            lambda local, total: F.coalesce(total, local),
        )

    def last_known(self, **values: Column) -> Timeline:
        """Forward-fill the last non-null value, up to and including the current row."""
        return self._fill(values, Window.currentRow)

    def previous(self, **values: Column) -> Timeline:
        """Add the last non-null value before the current row. Wrap it in a struct to keep nulls."""
        return self._fill(values, -1)

    def _fill(self, values: Mapping[str, Column], frame_end: int) -> Timeline:
        def last_non_null(value: Column) -> Column:
            return F.last(value, ignorenulls=True)

        def last_in_slice(value: Column) -> Column:
            return F.max_by(value, F.when(value.isNotNull(), F.struct(*self._order)))

        row_window = self._window().rowsBetween(Window.unboundedPreceding, frame_end)
        return self._scan(
            values,
            last_non_null,
            row_window,
            last_in_slice,
            self._earlier_slices(),
            F.coalesce,
        )

    def _scan(
        self,
        values: Mapping[str, Column],
        window_agg: Callable[[Column], Column],
        row_window: WindowSpec,
        slice_agg: Callable[[Column], Column],
        slice_window: WindowSpec,
        combine: Callable[[Column, Column], Column],
    ) -> Timeline:
        rows = self._rows.withColumns(
            {n: window_agg(v).over(row_window) for n, v in values.items()}
        )
        if not self._is_sliced:
            return replace(self, _rows=rows)
        carry_cols = {name: f"_carried_{name}" for name in values}
        # Safe to broadcast: one row per hot-key slice, at most about MAX_SPLITS + MAX_HOT_KEYS.
        carry = (
            self._rows.filter(F.col(_SLICE) != _UNSLICED)
            .groupBy(*self._keys, _SLICE)
            .agg(
                *[
                    slice_agg(value).alias(carry_cols[name])
                    for name, value in values.items()
                ]
            )
            .withColumns(
                {
                    name: window_agg(F.col(name)).over(slice_window)
                    for name in carry_cols.values()
                }
            )
        )
        rows = equi_join(
            rows, F.broadcast(carry), [*self._keys, _SLICE], "left", nulls_match=True
        )
        combined = {
            name: combine(F.col(name), F.col(carry_cols[name])) for name in values
        }
        return replace(
            self, _rows=rows.withColumns(combined).drop(*carry_cols.values())
        )

    def _window(self) -> WindowSpec:
        partition_cols = [*self._keys, _SLICE] if self._is_sliced else self._keys
        return Window.partitionBy(*partition_cols).orderBy(*self._order)

    def _earlier_slices(self) -> WindowSpec:
        slice_window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        return slice_window.rowsBetween(Window.unboundedPreceding, -1)


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column_mapping: Mapping[str, str],
) -> DataFrame:
    """Join each event to the latest version of its key at or before the event.

    Both sides must have the ``keys`` and ``order`` columns. ``column_mapping`` maps output columns
    to version columns; they are null for an event with no matching version. The two sides are
    unioned into one timeline, so the cost is a sort rather than a many-to-many join.
    """
    version = F.struct(
        *[F.col(source).alias(name) for name, source in column_mapping.items()]
    )
    merged = events.withColumn("_is_event", F.lit(True)).unionByName(
        versions.select(
            *keys, *order, F.lit(False).alias("_is_event"), version.alias("_version")
        ),
        allowMissingColumns=True,
    )
    filled = Timeline.of(merged, keys, [*order, "_is_event"]).last_known(
        _found=F.col("_version")
    )
    return filled.rows.filter("_is_event").select(*events.columns, "_found.*")


def running_total(
    rows: DataFrame,
    output_col: str,
    value: Column,
    bucket: Column,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add a global running sum, ordered by ``bucket`` and then ``order``.

    The caller must choose buckets of bounded size, such as the ticks of one day. Each bucket is
    summed independently; only the per-bucket totals pass through a single task.
    """
    bucketed = rows.withColumn("_band", bucket)
    preceding_buckets = Window.orderBy("_band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        bucketed.groupBy("_band")
        .agg(F.sum(value).alias("_sum"))
        .select(
            "_band",
            F.coalesce(F.sum("_sum").over(preceding_buckets), F.lit(0)).alias(
                "_offset"
            ),
        )
    )
    row_window = (
        Window.partitionBy("_band")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed = bucketed.withColumn(output_col, F.sum(value).over(row_window)).join(
        offsets, "_band"
    )
    return summed.withColumn(output_col, F.col(output_col) + F.col("_offset")).drop(
        "_band", "_offset"
    )


def _assign_slice(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], hot: HotKeys
) -> Column:
    """Return a hot-key row's slice index: the number of boundaries at or before it.

    The boundaries come from a bounded sample and are looked up by binary search.
    """
    is_hot = fingerprint(keys).isin(list(hot.pieces))
    sort_key = F.struct(fingerprint(keys).alias("_key"), *order)
    sample_rate = min(1.0, SAMPLES_PER_SPLIT / hot.piece_rows)
    stride = round(sample_rate * hot.piece_rows)
    sample = (
        rows.filter(is_hot)
        .select(sort_key.alias("point"))
        .sample(fraction=sample_rate, seed=0)
    )
    bounds_df = sample.agg(
        F.filter(
            F.sort_array(F.collect_list("point")), lambda _, i: i % stride == 0
        ).alias("cuts")
    )
    bounds_json, num_bounds = bounds_df.select(
        F.to_json("cuts", LOSSLESS_JSON_OPTIONS), F.size("cuts")
    ).first()
    bounds = F.from_json(
        F.lit(bounds_json), bounds_df.schema["cuts"].dataType, LOSSLESS_JSON_OPTIONS
    )

    def advance_search(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    search_steps = F.lit([2**power for power in range(num_bounds.bit_length(), -1, -1)])
    return F.when(
        is_hot, F.aggregate(search_steps, F.lit(0), advance_search)
    ).otherwise(_UNSLICED)
