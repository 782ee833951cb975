"""Deterministic random values derived only from a row number and a seed.

Unlike ``rand(seed)``, they are stable across repartitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RandomDraws:
    """Per-row random value generator. Draws with different names are independent."""

    row_number: Column
    seed: int

    def integer(self, name: str, low: Column | int, high: Column | int) -> Column:
        """Return a uniformly distributed integer between ``low`` and ``high``, inclusive."""
        row_hash = F.xxhash64(F.lit(f"{self.seed}/{name}"), self.row_number)
        return F.pmod(row_hash, F.lit(high - low + 1)) + low

    def choice(self, name: str, values: Sequence[str]) -> Column:
        return F.element_at(
            F.lit(list(values)), self.integer(name, 1, len(values)).cast("int")
        )
