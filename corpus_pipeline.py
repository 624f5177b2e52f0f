"""Build packed training sequences from raw documents: resample, filter by quality, deduplicate and pack.

Each stage takes the session, the previous stage's full output, and the data directory. Every stage but
the last returns a subset of its input rows with all columns unchanged, regardless of column names.
Texts are never truncated. A null id or language is treated as a regular value, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.jaccard import JaccardJoin
from tillflow.llm.queries import (
    apply_quality_rules,
    tokenize_and_pack,
    resample_by_quality,
)
from tillflow.llm.tables import read_table, stored


def _get_kept_documents(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.filter("kept").select("document.*")


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest all input columns in a struct so that columns added by a stage cannot overwrite them."""
    return docs.select("doc_id", "text", "lang", F.struct("*").alias("document"))


def keep_resampled(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep an importance sample that resembles the documents labelled good.

    Null and blank texts are dropped. Duplicate rows are kept or dropped together.
    Without labels, all documents with text are kept.
    """
    return _get_kept_documents(
        resample_by_quality(
            _wrap_in_struct(docs), read_table(spark, sf_dir, "labels"), ["document"]
        )
    )


def keep_within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the base checks and the thresholds certified on this stage's input.

    Null, empty and short texts are dropped. Duplicate rows are kept or dropped together.
    Without labels, only the base checks apply.
    """
    return _get_kept_documents(
        apply_quality_rules(
            _wrap_in_struct(docs), read_table(spark, sf_dir, "labels"), ["document"]
        )
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates.

    Duplicate rows are reduced to one, and null ids sort last. Null and blank texts never match, so all are kept.
    """
    return JaccardJoin().deduplicate(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the tokens into training sequences.

    A null or empty text yields only its end token, and a very long text spans several sequences.
    Duplicate rows are all included.
    """
    return tokenize_and_pack(docs)


STAGES = [
    ("quality_classifier", keep_resampled),
    ("quality_rules", keep_within_rules),
    ("ngram_jaccard_join", keep_one_per_group),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to Parquet and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
