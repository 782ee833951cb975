"""Bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.rows import column, utf8_bytes


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str,
    text_column: str,
    label_column: str,
    max_ids: int,
) -> DataFrame:
    """Return ``id``, ``text`` bytes and ``label`` for at most ``max_ids`` ids, sampled by hash.

    Null ids and labels other than 0 and 1 are ignored. Conflicting labels resolve to the minimum.
    """
    doc_id = column(id_column).alias("id")
    label = column(label_column).cast("int").alias("label")
    valid_labels_df = labels.select(doc_id, label).filter(F.col("label").isin(0, 1))
    matched_df = valid_labels_df.join(docs.select(doc_id), "id", "semi")
    deduped_df = matched_df.groupBy("id").agg(F.min("label").alias("label"))
    sample_df = deduped_df.orderBy(F.xxhash64("id"), "id").limit(max_ids)
    return docs.select(doc_id, utf8_bytes(text_column).alias("text")).join(
        F.broadcast(sample_df), "id"
    )
