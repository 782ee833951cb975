"""Hash keys and display labels derived from ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName, as_column

# Formats that stored vaults and marts depend on.
NULL_ID_TEXT = "None"
ORDER_REF_LENGTH = 8
PRODUCT_LABEL_PREFIX = "Product_"


def hash_key(business_key: ColumnOrName) -> Column:
    """Return the MD5 hex of an id as a string. Null ids get a key too, so their orders join."""
    return F.md5(
        F.coalesce(as_column(business_key).cast("string"), F.lit(NULL_ID_TEXT))
    )


def key_bytes(key: ColumnOrName) -> Column:
    """Convert a hex key to binary, halving its size; null if it is not in ``hash_key`` format."""
    return F.when(as_column(key).rlike(r"^[0-9a-f]{32}\z"), F.unhex(key))


def order_ref(order_key: ColumnOrName) -> Column:
    """Shorten an order key for display. The result is not guaranteed to be unique."""
    return F.substring(order_key, 1, ORDER_REF_LENGTH)


def product_label(product_id: ColumnOrName) -> Column:
    """Return the product name shown in the mart and the archive, or null for a null id."""
    return F.concat(F.lit(PRODUCT_LABEL_PREFIX), as_column(product_id).cast("string"))
