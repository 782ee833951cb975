"""Predicates and normalization for free-text order fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def normalize_status(status: ColumnOrName) -> Column:
    """Trim and lowercase a status, defaulting to ``unknown`` if it is blank."""
    return F.when(is_blank(status), "unknown").otherwise(F.lower(F.trim(status)))


def spelling_key(text: ColumnOrName) -> Column:
    """Build a match key by normalizing case, whitespace and Unicode form; null if blank.

    Spark has no Unicode normalization, so that step runs in a pandas UDF. Apply this to distinct
    values rather than to every row.
    """
    normalize_nfc = F.pandas_udf(lambda series: series.str.normalize("NFC"), "string")
    trimmed_text = F.trim(F.regexp_replace(text, r"\s+", " "))
    return normalize_nfc(F.lower(F.nullif(trimmed_text, F.lit(""))))
