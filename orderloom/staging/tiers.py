"""Price tiers by city."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName
from orderloom.schemas import PRICE

# Cities starting with one of these letters are in the high tier; all others are in the low tier.
HIGH_TIER_INITIALS = "ABCDEFGH"
HIGH_TIER = (Decimal("500.00"), Decimal("2000.00"))
LOW_TIER = (Decimal("10.00"), Decimal("300.00"))


def price_range(city: ColumnOrName) -> tuple[Column, Column]:
    """Return the min and max price of a city's tier, based on its case-sensitive first letter."""
    is_high_tier = F.substring(city, 1, 1).isin(*HIGH_TIER_INITIALS)
    low, high = (
        F.when(is_high_tier, a).otherwise(b).cast(PRICE)
        for a, b in zip(HIGH_TIER, LOW_TIER)
    )
    return low, high
