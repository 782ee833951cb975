"""Tokenize documents and split the token ids into pieces that fit a training context window."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.llm.encoder import TOKEN_ID_DTYPE, Encoder
from orderloom.llm.rows import column, utf8_bytes
from orderloom.llm.tasks import RecordBatches, map_partitions, rebatch_by_text_size
from orderloom.sources.files import unique_name

_TEXT_BYTES_PER_BATCH = 6 * 2**20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


@lru_cache(maxsize=1)
def _get_encoder(definition: str, job: str) -> Encoder:
    """Return this worker's encoder, reusing its word cache across tasks of the same job."""
    return Encoder(definition)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    context_length: int = 2_048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split into full windows plus a remainder.

    Each row has the document id, the piece's ``start`` and ``length``, the document's token count
    ``doc_tokens`` and the token ``ids`` as little-endian 32-bit values. A null or empty text yields
    only the EOS token. The tokenizer's JSON file is read on the driver and broadcast, so executors
    don't need access to it.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    eos_bytes = np.array([eos_token_id], TOKEN_ID_DTYPE).tobytes()
    job = unique_name()
    column_names = ["id", "start", "length", "doc_tokens", "ids"]

    def split_tokens(doc_id: int | None, token_ids: bytes) -> Iterator[tuple]:
        num_tokens = len(token_ids) // TOKEN_ID_DTYPE.itemsize
        for start in range(0, num_tokens, context_length):
            piece = token_ids[
                start
                * TOKEN_ID_DTYPE.itemsize : (start + context_length)
                * TOKEN_ID_DTYPE.itemsize
            ]
            yield doc_id, start, len(
                piece
            ) // TOKEN_ID_DTYPE.itemsize, num_tokens, piece

    def tokenize(batches: RecordBatches) -> RecordBatches:
        encoder = _get_encoder(definition.value, job)
        for batch in rebatch_by_text_size(batches, "text", _TEXT_BYTES_PER_BATCH):
            encoded = zip(batch["id"].to_pylist(), encoder.encode(batch["text"]))
            pieces = [
                piece
                for doc_id, token_ids in encoded
                for piece in split_tokens(doc_id, token_ids.as_py() + eos_bytes)
            ]
            *int_columns, token_ids = zip(*pieces)
            columns = [
                *(pa.array(values, pa.int64()) for values in int_columns),
                pa.array(token_ids, pa.binary()),
            ]
            yield pa.record_batch(columns, column_names)
            pa.default_memory_pool().release_unused()

    texts_df = docs.select(
        column(id_column).cast("long").alias("id"),
        utf8_bytes(text_column).alias("text"),
    )
    schema = "id long, start long, length long, doc_tokens long, ids binary"
    return map_partitions(texts_df, schema, tokenize).withColumnRenamed("id", id_column)
