"""Queries that run the operators with production settings, given a Spark session and a data directory.

The directory contains ``documents``, ``labels``, ``pages`` and ``conversations`` as ``<name>.parquet``.
Tokenizer vocabularies are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import capture_index, packing, pieces, resampling, sharding, warc
from tillflow.llm.jaccard import JaccardJoin
from tillflow.llm.quality_rules import RiskControl
from tillflow.llm.tables import null_to_empty, read_table, stored
from tillflow.session import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_RANKS = "byte_bpe_50k.tiktoken"
SHARDS = 16
# Pages have no timestamp, so all are archived with the same crawl time.
CRAWL_TIME = datetime(2024, 7, 1, tzinfo=UTC)


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def _is_labelled_good() -> Column:
    return F.col("quality") == 1


def resample_by_quality(
    docs: DataFrame, labels: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Resample towards the documents labelled good, using the fraction of good labels as the sampling fraction.

    If none of ``docs`` is labelled, every document with text is kept.
    """
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    keep_share = matched_labels.agg(
        F.coalesce(F.avg(_is_labelled_good().cast("int")), F.lit(1.0))
    ).first()[0]
    return resampling.importance_resample(
        docs, matched_labels.filter(_is_labelled_good()), keep_share, carry=carry
    )


def apply_quality_rules(
    docs: DataFrame, labels: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Apply the quality rules with cutoffs certified per language."""
    return RiskControl(strata=("lang",)).judge(docs, labels, _is_labelled_good(), carry)


def tokenize_and_pack(docs: DataFrame) -> DataFrame:
    """Count each text's tokens, including one EOS token, and pack them into sequences of 512 to 8,192 tokens."""
    return packing.pack_sequences(
        docs, packing.token_count("text", tokenizer_file(PACKING_RANKS))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document's tokens in variable-length training sequences."""
    return tokenize_and_pack(read_table(spark, data_dir, "documents"))


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it was sampled, with good documents as the target."""
    return resample_by_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree in the near-duplicate graph."""
    return JaccardJoin().components(read_table(spark, data_dir, "documents"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenized = pieces.round_trip("text", tokenizer_file(PIECE_MODEL), add_eos=True)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", tokenized.alias("coded")
    )
    return docs.select(
        "doc_id",
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and its verdict under the risk-controlled rules."""
    return apply_quality_rules(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, and its shard if one more were added."""
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(null_to_empty("text")).cast("bigint") + 1).alias("size"),
        F.crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assigned = sharding.assign_shards(manifest, sharding.uniform_shard_weights(SHARDS))
    return assigned.withColumn(
        "grown_shard",
        sharding.shard_for_key("doc_id", sharding.uniform_shard_weights(SHARDS + 1)),
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return the index with each URL's capture history."""
    folder = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder, F.lit(CRAWL_TIME))
    records = warc.resolve_revisits(
        stored(warc.read_archives(spark, folder, payloads=False))
    )
    return capture_index.with_capture_history(
        capture_index.merge_index(records)
    ).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "captured_at", "position", "capture_no", "n_captures"),
    )
