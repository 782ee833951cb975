"""Price aggregation and formatting. Monetary values stay decimal until the last step."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderloom.functions import ColumnOrName, as_column
from orderloom.schemas import LONG, PRICE, REVENUE


def coalesce_zero(amount: ColumnOrName, decimal_type: DecimalType = REVENUE) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(decimal_type)


def revenue(price: ColumnOrName, decimal_type: DecimalType = REVENUE) -> Column:
    """Aggregate: return the exact sum of non-null prices, or 0 if there are none."""
    return coalesce_zero(F.sum(price), decimal_type)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null where the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def average_check(price: ColumnOrName) -> Column:
    """Aggregate: return the mean of non-null prices, without the six-decimal limit of ``avg``."""
    return ratio(F.sum(price), F.count(price))


def price_totals(price: ColumnOrName = "price") -> list[Column]:
    """Return aggregates ``rows``, ``priced`` and ``amount``, which are additive, unlike a mean."""
    totals = {"rows": F.count("*"), "priced": F.count(price), "amount": F.sum(price)}
    return [total.alias(name) for name, total in totals.items()]


def mean_of_totals() -> Column:
    """Aggregate: compute ``average_check`` from the partial aggregates of ``price_totals``."""
    return ratio(F.sum("amount"), F.sum("priced")).alias("average_check")


def to_cents(price: ColumnOrName) -> Column:
    return (as_column(price) * 100).cast(LONG)


def from_cents(cents: ColumnOrName) -> Column:
    return (as_column(cents).cast("decimal(20,0)") / 100).cast(PRICE)


def money_text(amount: ColumnOrName) -> Column:
    """Format an amount as currency, such as ``$1,234.50`` or ``$-12.00``."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))
