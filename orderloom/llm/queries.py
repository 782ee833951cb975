"""Queries that run the corpus operators with production settings on tables in a data directory."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.boosting import BoostedTrees
from orderloom.llm.decontamination import with_benchmark_matches
from orderloom.llm.embedding_dedup import cluster_embeddings
from orderloom.llm.hard_negatives import mine_hard_negatives
from orderloom.llm.html_extraction import (
    synthesize_labelled_pages,
    train_extractor,
    with_main_text,
)
from orderloom.llm.packing import pack_pieces
from orderloom.llm.product_codes import train_codebooks, with_codes
from orderloom.llm.quality import train_quality_model, with_quality_score
from orderloom.llm.rows import utf8_bytes
from orderloom.llm.sharding import shard_for_key, with_shards
from orderloom.llm.simhash import cluster_by_simhash
from orderloom.llm.substring_dedup import remaining_bytes, with_repeated_spans
from orderloom.llm.tokenization import tokenize_into_pieces, resolve_tokenizer_path
from orderloom.llm.toxicity import train_toxicity_model, with_toxicity_score
from orderloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    extract_url_aliases,
    apply_url_rules,
    create_rules_df,
)
from orderloom.llm.wordpiece import read_vocabulary, with_token_counts
from orderloom.operators.skew import join_dimension
from orderloom.sources.scratch import materialize

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
NUM_SHARDS = 24
ROW_OVERHEAD_BYTES = 8
CONTEXT_LENGTH = 2_048
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
ANCHOR_INTERVAL = 50


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.9, its cluster and its keep flag."""
    return cluster_embeddings(read(spark, data_dir, "embeddings"), min_cosine=0.9)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure spans of 50+ bytes duplicated from earlier documents and hash the remaining text."""
    docs = with_repeated_spans(_read_texts(spark, data_dir), min_length=50)
    removed_bytes = F.aggregate(
        "repeated_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return docs.select(
        "doc_id",
        F.length(utf8_bytes("text")).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2(remaining_bytes(), 256).alias("kept_sha256"),
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its cluster at Hamming distance <= 4."""
    clusters_df = cluster_by_simhash(
        _read_texts(spark, data_dir), shingle_words=4, radius=4
    )
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked based on the rules matching its URL or an alias."""
    pages = read(spark, data_dir, "pages")
    rules = create_rules_df(spark, URL_RULES)
    return apply_url_rules(
        pages.select("page_id", "url"), rules, extract_url_aliases(pages)
    ).drop("url")


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    vocabulary = read_vocabulary(resolve_tokenizer_path(COUNTING_VOCABULARY))
    return with_token_counts(_read_texts(spark, data_dir), vocabulary).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each document to benchmark items when it contains >= 80% of their 5-word shingles."""
    benchmark = read(spark, data_dir, "benchmark")
    texts = _read_texts(spark, data_dir)
    docs = with_benchmark_matches(texts, benchmark, shingle_words=5, threshold=0.8)
    return docs.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.array_max("matches.containment").alias("containment"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on synthetic pages from the same crawl."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted_df = with_main_text(
        pages, train_extractor(synthesize_labelled_pages(pages))
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 24 shards, and its shard after resharding to 25."""
    checksums_df = _read_texts(spark, data_dir).select(
        "doc_id",
        (F.length(utf8_bytes("text")).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
    )
    return with_shards(checksums_df, NUM_SHARDS).select(
        *checksums_df.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key(spark, F.col("doc_id"), NUM_SHARDS + 1).alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk within packed 2,048-token training sequences."""
    return build_packing_manifest(_read_texts(spark, data_dir))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each chunk's token ids with a checksum."""
    chunks_df = tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        END_OF_DOCUMENT_ID,
        CONTEXT_LENGTH,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(
        chunks_df.select("doc_id", "start", "length", checksum, "doc_tokens"),
        CONTEXT_LENGTH,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding a third of the ids out of training for evaluation."""
    scored_df = with_quality_score(
        _read_texts(spark, data_dir), quality_model(spark, data_dir)
    )
    return _select_predictions(scored_df, held_out=_is_in_fold(1, of=3))


def quality_model(spark: SparkSession, data_dir: str) -> BoostedTrees:
    """Train the quality classifier on the labelled documents outside the holdout fold."""
    labels = read(spark, data_dir, "labels").filter(~_is_in_fold(1, of=3))
    return train_quality_model(_read_texts(spark, data_dir), labels)


def hard_negative_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine three negatives at 50-95% of the score for every 50th id and its top five positives."""
    return mine_hard_negatives(
        embeddings,
        is_anchor=F.col("vec_id") % ANCHOR_INTERVAL == 0,
        positives=5,
        negatives=3,
        min_share=0.5,
        max_share=0.95,
        scale=256,
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's 4-byte code and error, its label's total error and the codebook hash."""
    vectors = read(spark, data_dir, "embeddings")
    codebooks = train_codebooks(vectors, parts=4, entries=256, rounds=4, scale=1_024)
    encoded_df = with_codes(vectors, codebooks).select(
        "vec_id", "label", "code", "error"
    )
    encoded_df = materialize(encoded_df.dropna(subset="code")).rows
    label_errors_df = materialize(
        encoded_df.groupBy("label").agg(F.sum("error").alias("label_error"))
    ).rows
    serialized_codebooks = ",".join(map(str, codebooks.entries.ravel().tolist()))
    return join_dimension(
        encoded_df, label_errors_df, ["label"], nulls_match=True
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding a fifth of the ids out of training for evaluation."""
    texts = _read_texts(spark, data_dir)
    held_out = _is_in_fold(0, of=5)
    model = train_toxicity_model(
        texts, read(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(with_toxicity_score(texts, model), held_out)


def _select_predictions(scored_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _is_in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")
