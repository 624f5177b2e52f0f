"""Quality selection by importance resampling (Xie et al., 2023).

Two generative models are fitted on hashed unigram and bigram counts: one on the desired text, the
*target*, and one on the whole raw corpus. A document's weight is its likelihood ratio under the two.
Taking the top k by log weight plus Gumbel noise gives a weighted sample of k documents without replacement.

Document text is never shuffled or materialized, and only the bucket counts are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.expressions import named
from tillflow.llm.ngrams import hash_ngrams, iter_text_slices, hash_words
from tillflow.llm.tables import with_row_index, stored, hash_to_uniform

BUCKETS = 1 << 16
MAX_TARGET_DOCS = 200_000


def _normalize_text(text: str) -> Column:
    """Lowercase the text and make each run of punctuation a separate token."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}\s]+", " $0 ")


def _hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of every unigram and bigram, and the index of its source text."""
    unigrams, unigram_doc_indices = hash_words(texts)
    bigrams, bigram_doc_indices = hash_ngrams(unigrams, unigram_doc_indices, 2)
    features = np.concatenate([unigrams, bigrams]) % np.uint64(buckets)
    return features.astype(np.int64), np.concatenate(
        [unigram_doc_indices, bigram_doc_indices]
    )


def fit_log_ratios(
    docs: DataFrame,
    target_ids: DataFrame,
    *,
    buckets: int = BUCKETS,
    max_target_docs: int = MAX_TARGET_DOCS,
    key: str = "doc_id",
    text: str = "text",
) -> np.ndarray:
    """Return each bucket's log probability ratio of the target model to the raw model.

    The raw model uses all of ``docs``. The target model uses those whose ``key`` is in ``target_ids``, capped
    at a deterministic sample of ``max_target_docs`` to bound the broadcast size. Add-one smoothing
    on both sides shrinks rare buckets towards 0. Without any target text all log ratios are 0.
    """
    sample = (
        target_ids.select(F.col(key).alias("key"))
        .distinct()
        .orderBy(F.xxhash64("key"))
        .limit(max_target_docs)
    )
    flagged_docs = docs.select(
        F.col(key).alias("key"), _normalize_text(text).alias("text")
    ).join(F.broadcast(sample.withColumn("is_target", F.lit(True))), "key", "left")

    def count_partition_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        target, non_target = np.zeros((2, buckets), np.int64)
        for batch in batches:
            for counts, mask in (
                (target, batch["is_target"].is_valid()),
                (non_target, batch["is_target"].is_null()),
            ):
                for texts in iter_text_slices([batch["text"].filter(mask)]):
                    counts += np.bincount(
                        _hash_ngrams(texts, buckets)[0], minlength=buckets
                    )
        seen = np.flatnonzero(target + non_target)
        yield pa.record_batch(
            {
                "bucket": seen,
                "target": target[seen],
                "raw": target[seen] + non_target[seen],
            }
        )

    partial_counts = flagged_docs.mapInArrow(
        count_partition_buckets, "bucket bigint, target bigint, raw bigint"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("target"), F.sum("raw")).toArrow()
    )
    seen, target, raw = (column.to_numpy() for column in totals.columns)
    log_ratios = np.zeros(buckets)
    log_ratios[seen] = np.log1p(target) - np.log1p(
        raw * (target.sum() / max(raw.sum(), 1))
    )
    return log_ratios


def log_weight(text: str, log_ratios: np.ndarray) -> Column:
    """Return the log importance weight of the full text, or null if the text is null or has no tokens."""

    @F.arrow_udf("double")
    def compute_log_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            features, doc_indices = _hash_ngrams(texts, len(log_ratios))
            sums = np.bincount(doc_indices, log_ratios[features], len(texts))
            yield pa.array(
                sums,
                pa.float64(),
                mask=np.bincount(doc_indices, minlength=len(texts)) == 0,
            )

    return compute_log_weights(_normalize_text(text))


def gumbel_top_k(
    weighted: DataFrame, k: int, *, key: str = "doc_id", seed: int = 0
) -> dict[str, Column]:
    """Return the columns ``sample_key`` (``log_weight`` plus Gumbel noise) and ``kept`` (true for the top ``k``).

    The noise is deterministic given ``key`` and ``seed``, so task retries and reruns draw the same sample.
    Rows tied with the k-th are also kept. Rows with a null weight are never kept.
    """
    sample_key = F.col("log_weight") - F.log(-F.log(hash_to_uniform(F.lit(seed), key)))
    ranked = with_row_index(
        weighted.select(sample_key.alias("sample_key")).dropna(),
        [F.desc("sample_key")],
        "rank",
    )
    threshold = ranked.filter(F.col("rank") < k).agg(F.min("sample_key")).first()[0]
    return {
        "sample_key": sample_key,
        "kept": F.coalesce(sample_key >= F.lit(threshold), F.lit(False)),
    }


def importance_resample(
    docs: DataFrame,
    target_ids: DataFrame,
    keep_share: float,
    *,
    carry: Sequence[str] = (),
    seed: int = 0,
    buckets: int = BUCKETS,
    max_target_docs: int = MAX_TARGET_DOCS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key``, the ``carry`` columns, ``log_weight``, ``sample_key`` and ``kept`` for each row of ``docs``.

    ``keep_share`` is the fraction of rows to keep, rounded to a whole row count. Null and blank texts have a null
    weight and are rejected. Duplicate rows are each counted and get the same verdict. A row with a null
    key is never a target but is scored like any other. Without targets the sample is uniform, and empty
    input gives empty output. Output columns overwrite ``carry`` columns of the same name. Using ``carry``
    costs an extra scan of the texts, which avoids copying or shuffling them. Texts are never truncated,
    and rows tied with the last sampled row are also kept.
    """
    if not 0 <= keep_share <= 1:
        raise ValueError("keep_share must be between 0 and 1")
    log_ratios = fit_log_ratios(
        docs,
        target_ids,
        buckets=buckets,
        max_target_docs=max_target_docs,
        key=key,
        text=text,
    )
    weighted = docs.withColumn("log_weight", log_weight(text, log_ratios))
    weights = stored(weighted.select(key, "log_weight"))
    result = (
        weighted.select(*map(named, dict.fromkeys([key, *carry, "log_weight"])))
        if carry
        else weights
    )
    return result.withColumns(
        gumbel_top_k(weights, round(keep_share * weights.count()), key=key, seed=seed)
    )
