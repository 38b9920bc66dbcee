"""Build shingle sets from texts and compute their MinHash sketches and pairwise overlaps."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from shoptally.llm.words import (
    Words,
    chain,
    hash_ngrams,
    to_list_array,
    map_chunks,
    mix64,
)

# Shingles hashed per block, which bounds the memory used for hashing regardless of text length.
_BLOCK_SIZE = 512


def compute_minhash_sketches(
    texts: DataFrame, shingle_words: int, num_hashes: int
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, a 128-bit shingle set `digest` and the MinHash `signature`.

    The hash functions multiply by odd constants modulo 2^64, which is a universal family. The
    signature stores a 16-bit hash of each function's minimum.
    """
    multipliers = mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = _build_shingle_sets(batch["text"], shingle_words)
        min_hashes = np.full(
            (len(shingle_sets), num_hashes), np.iinfo(np.uint64).max, np.uint64
        )
        for doc_min_hashes, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _BLOCK_SIZE):
                hashes = multipliers[:, None] * shingles[start : start + _BLOCK_SIZE]
                np.minimum(doc_min_hashes, hashes.min(axis=1), out=doc_min_hashes)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "signature": to_list_array(
                mix64(min_hashes.ravel()).astype(np.int16),
                np.full(len(shingle_sets), num_hashes),
            ),
        }

    schema = "doc_id long, n_shingles long, digest binary, signature array<short>"
    return map_chunks(texts, sketch_batch, schema)


def members(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `shingle` for each distinct shingle of each text."""

    def explode_shingles(batch: pa.RecordBatch) -> dict:
        shingle_sets = _build_shingle_sets(batch["text"], shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        return {
            "doc_id": batch["doc_id"].take(
                np.repeat(np.arange(len(shingle_sets)), sizes)
            ),
            "n_shingles": np.repeat(sizes, sizes),
            "shingle": np.concatenate(shingle_sets).view(np.int64),
        }

    return map_chunks(
        texts, explode_shingles, "doc_id long, n_shingles long, shingle long"
    )


def count_shingle_overlap(pairs: DataFrame, shingle_words: int) -> DataFrame:
    """Count the shingles in both (`n_both`) and either (`n_either`) of `text_a` and `text_b` per pair."""

    def get_shingle_sets(texts: pa.Array) -> list[np.ndarray]:
        encoded = texts.dictionary_encode()
        dictionary_sets = _build_shingle_sets(encoded.dictionary, shingle_words)
        return [dictionary_sets[index] for index in encoded.indices.to_pylist()]

    def count_overlap(batch: pa.RecordBatch) -> dict:
        set_pairs = list(
            zip(get_shingle_sets(batch["text_a"]), get_shingle_sets(batch["text_b"]))
        )
        intersection_sizes = np.array(
            [len(np.intersect1d(a, b, assume_unique=True)) for a, b in set_pairs]
        )
        union_sizes = (
            np.array([len(a) + len(b) for a, b in set_pairs]) - intersection_sizes
        )
        return {
            "a": batch["a"],
            "b": batch["b"],
            "n_both": intersection_sizes,
            "n_either": union_sizes,
        }

    return map_chunks(
        pairs, count_overlap, "a long, b long, n_both long, n_either long"
    )


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return sorted, distinct shingle hashes per text. A text shorter than a shingle counts as one."""
    words = Words(texts, lower=True)
    word_hashes = words.hashes()
    shingles = hash_ngrams(word_hashes, shingle_words)
    shingle_sets = []
    for start, n_words in zip(words.first.tolist(), words.counts.tolist()):
        if n_words >= shingle_words:
            sorted_shingles = np.sort(
                shingles[start : start + n_words - shingle_words + 1]
            )
            shingle_sets.append(
                sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            )
        else:
            text_hash = hash_ngrams(
                word_hashes[start : start + n_words], max(n_words, 1)
            )[:1]
            shingle_sets.append(chain(text_hash, np.uint64(n_words)))
    return shingle_sets
