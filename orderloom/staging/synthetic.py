"""Bulk synthetic orders for load tests. Each row is determined by its ``seq`` and the seed."""

from __future__ import annotations

from datetime import datetime
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.draws import RandomDraws
from orderloom.functions.money import from_cents, to_cents
from orderloom.schemas import LONG
from orderloom.staging.tiers import price_range

# Inclusive ID ranges and fixed labels of the simulated shop.
ORDER_ID_RANGE = (1_000, 999_999)
USER_ID_RANGE = (1, 50)
PRODUCT_ID_RANGE = (1, 10)
PRODUCT_NAME_PREFIX = "Prod_"
CATEGORY = "Electronics"
STATUS = "completed"

DEFAULT_SEED = 42

_GIVEN_NAME_ENDINGS = ("ana", "ario", "elin", "eron", "ila", "imon", "ora", "uno")
_FAMILY_NAME_ENDINGS = (
    "alder",
    "arsh",
    "endal",
    "erton",
    "ister",
    "olby",
    "orne",
    "undy",
)
_CITY_STEMS = ("al", "ar", "el", "en", "il", "or", "os", "un")
_CITY_ENDINGS = ("bury", "field", "ford", "haven", "mouth", "port", "ton", "ville")


def generate_orders(
    seq_df: DataFrame,
    seed: int = DEFAULT_SEED,
    order_id_range: tuple[int, int] = ORDER_ID_RANGE,
    user_id_range: tuple[int, int] = USER_ID_RANGE,
) -> DataFrame:
    """Generate one order per ``seq``. Widen the ID ranges for more than a few million rows."""
    rng = RandomDraws(F.col("seq"), seed)

    def generate_word(name: str, *suffix_choices: tuple[str, ...]) -> Column:
        parts = (tuple(ascii_uppercase), *suffix_choices)
        return F.concat(
            *[rng.choice(f"{name}/{i}", part) for i, part in enumerate(parts)]
        )

    low, high = price_range("user_city")
    with_city = seq_df.select(
        "seq", generate_word("city", _CITY_STEMS, _CITY_ENDINGS).alias("user_city")
    )
    name_parts = generate_word("given", _GIVEN_NAME_ENDINGS), generate_word(
        "family", _FAMILY_NAME_ENDINGS
    )
    product_name = F.concat(
        F.lit(PRODUCT_NAME_PREFIX),
        rng.integer("label", *PRODUCT_ID_RANGE).cast("string"),
    )
    return with_city.select(
        "seq",
        rng.integer("order", *order_id_range).alias("order_id"),
        rng.integer("user", *user_id_range).alias("user_id"),
        F.concat_ws(" ", *name_parts).alias("user_name"),
        "user_city",
        rng.integer("product", *PRODUCT_ID_RANGE).alias("product_id"),
        product_name.alias("product_name"),
        F.lit(CATEGORY).alias("product_category"),
        from_cents(rng.integer("price", to_cents(low), to_cents(high))).alias("price"),
        F.lit(STATUS).alias("status"),
    )


def generate_delivery(
    spark: SparkSession,
    batch_id: int,
    size: int,
    loaded_at: datetime,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a staged delivery. Consecutive deliveries of equal ``size`` have contiguous ``seq``."""
    seq_df = spark.range(batch_id * size, (batch_id + 1) * size).select(
        F.col("id").alias("seq")
    )
    load_metadata = {
        "load_date": F.lit(loaded_at),
        "batch_id": F.lit(batch_id).cast(LONG),
    }
    return generate_orders(seq_df, seed).withColumns(load_metadata)
