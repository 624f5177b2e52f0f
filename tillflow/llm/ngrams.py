"""Compute 64-bit hashes of word n-grams from Arrow text batches. Runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SLICE_BYTES = 2 << 20


def iter_text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield the texts in order, in slices of about 2 MB to bound task memory. Nulls become empty strings."""
    for batch in batches:
        texts = batch.fill_null("")
        end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        split_indices = np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1
        for start, stop in pairwise([0, *split_indices.tolist(), len(texts)]):
            if stop > start:
                yield texts[start:stop]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return each word's hash and source text index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        hashes[encoded.indices.to_numpy()[is_nonempty]],
        pc.list_parent_indices(word_lists).to_numpy()[is_nonempty],
    )


def hash_ngrams(
    word_hashes: np.ndarray, text_indices: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's hash and source text index. A text shorter than ``n`` words forms a single n-gram."""
    n_words = len(word_hashes)
    padded_hashes = np.pad(word_hashes, (0, n))
    padded_indices = np.pad(text_indices, (0, n), constant_values=-1)
    hashes = word_hashes
    for offset in range(1, n):
        hashes = _mix_bits(hashes) + padded_hashes[offset : offset + n_words] * (
            padded_indices[offset : offset + n_words] == text_indices
        )
    is_ngram_start = (padded_indices[n - 1 : n - 1 + n_words] == text_indices) | (
        np.diff(text_indices, prepend=-1) > 0
    )
    return hashes[is_ngram_start], text_indices[is_ngram_start]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mix so that the combined hash depends on word order."""
    return (values ^ (values >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
