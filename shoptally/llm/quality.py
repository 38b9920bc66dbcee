"""Quality filtering with heuristic rules and a likelihood ratio against trusted text.

A document's score is the minimum of a style score and a vocabulary score. For style, unigrams and
bigrams are hashed into buckets, whose number scales with the size of the trusted text. The bucket
counts define two multinomials, one for trusted documents and one for the whole raw corpus, and the
score is the mean log ratio of the document's n-grams (Xie et al., "Data Selection for Language
Models via Importance Resampling", 2023).

Random strings hash uniformly across buckets, and each is too rare to be evidence on its own. The
vocabulary score catches these by comparing the number of tokens found in the full trusted
vocabulary with the number expected for held-out trusted text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.llm.frames import WHITE_SPACE, save, select_texts
from shoptally.llm.near_duplicates import count_copies
from shoptally.llm.words import (
    Words,
    build_alphabet,
    chain,
    iter_chunks,
    coverage_mask,
    hash_ngrams,
    to_list_array,
    map_chunks,
)
from shoptally.scratch import save_with_count

# Tokenize runs of punctuation separately so that they are counted regardless of the adjacent word.
_TOKEN_ALPHABET = build_alphabet(rb"[A-Za-z0-9\x80-\xFF]", rb"[^\x20\x09-\x0D]")
_SYMBOLS = b"#*$%&|<>"
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Bytes of trusted text per hash bucket, equivalent to a few hundred n-grams.
_BYTES_PER_BUCKET = 1024
_MIN_BUCKETS = 8192
# Number of most frequent tokens looked up locally in each task. The rest are resolved with a join.
_LOCAL_TOKENS = 1 << 18
# Each task flushes its counts after this many tokens to bound memory usage.
_TOKEN_BUFFER_SIZE = 1 << 22
# The vocabulary ratio rises linearly from this value (no known tokens) to 1 (expected coverage).
_UNKNOWN_RATIO = 2 / 3

# Broadcast the weights table up to this many rows. Larger tables require shuffling the texts.
_MAX_BROADCAST_WEIGHTS = 1_000_000
# Fixed-point scale for weights. Integer weights make sums independent of aggregation order.
_FULL_WEIGHT = 1 << 24


@dataclass(frozen=True)
class Thresholds:
    """Quality thresholds that a document must meet to be kept.

    A score of 0 means the document is equally likely under the trusted and raw distributions. The
    default allows each n-gram to be about 20% less likely, so unusual but valid prose is kept.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = -0.2


@dataclass(frozen=True)
class LogRatios:
    """log(P_trusted / P_raw) for each of the `buckets`, and the vocabulary of the trusted text.

    `tokens` holds the 64-bit hash `key` and weighted count `n` of each trusted token. `coverage` is
    the expected fraction of tokens in held-out trusted text that appear in this vocabulary.
    """

    buckets: np.ndarray
    tokens: DataFrame
    coverage: float


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_trusted: int = 200_000
) -> DataFrame:
    """Return the documents whose quality labels are all good and that have no toxic label.

    If more than `max_trusted` qualify, that many are sampled by id hash. This limit keeps the ids
    small enough to broadcast.
    """
    trusted_ids = (
        labels.groupBy("doc_id")
        .agg(F.expr("min(quality) = 1 AND coalesce(max(toxic), 0) = 0 AS good"))
        .where("good")
        .select("doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
    )
    return select_texts(docs).join(F.broadcast(trusted_ids), "doc_id", "semi")


def fit_log_ratios(trusted_docs: DataFrame, raw_docs: DataFrame) -> LogRatios:
    """Fit log-likelihood ratios from all n-grams in the trusted and raw documents.

    Both multinomials are smoothed with the same proportion of a uniform distribution, equivalent to
    one trusted n-gram per bucket. Sparse buckets therefore have a ratio near 1, as do all buckets
    when there is no trusted text.

    Coverage is the Good-Turing estimate: the fraction of trusted tokens that occur more than once
    (Good, "The Population Frequencies of Species and the Estimation of Population Parameters", 1953).

    A heavily duplicated text would dominate the raw distribution and be rejected for that alone.
    Within each input, a group of exact or near duplicates therefore shares the weight of one text.
    """
    trusted_bytes = (
        select_texts(trusted_docs).agg(F.sum(F.octet_length("text"))).first()[0] or 0
    )
    buckets = max(_MIN_BUCKETS, trusted_bytes // _BYTES_PER_BUCKET)
    trusted_docs, raw_docs = _with_duplicate_weights(trusted_docs, raw_docs)
    trusted_features = save(
        _aggregate_feature_counts(trusted_docs, buckets, with_tokens=True)
    )
    raw_features = save(_aggregate_feature_counts(raw_docs, buckets, with_tokens=False))
    trusted_counts, raw_counts = (
        _collect_bucket_counts(df, buckets) for df in (trusted_features, raw_features)
    )
    expected_counts = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
    tokens = trusted_features.where("is_token").drop("is_token")
    [coverage] = tokens.selectExpr(
        f"sum(if(n > {_FULL_WEIGHT}, n, 0D)) / sum(double(n))"
    ).first()
    return LogRatios(
        np.log1p(trusted_counts) - np.log1p(expected_counts), tokens, coverage or 0.0
    )


def score_quality(
    docs: DataFrame,
    log_ratios: LogRatios | np.ndarray,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return `doc_id`, five counts, `base_failed`, `kept` and `score` for each row, regardless of id.

    Words are split on whitespace. The counts are `n_words`, `word_chars` (code points in words),
    `n_symbols` (characters in #*$%&|<>), `n_dup_lines` (non-blank lines that duplicate an earlier
    line) and `n_repeat_words` (words in trigrams that occur more than once in the text).
    `base_failed` flags too few words or too many repeated words. Null or empty text gets all zeros
    and fails. A plain array for `log_ratios` is treated as bucket log ratios with no vocabulary.
    """
    return _score_documents(docs, log_ratios, thresholds).drop("digest")


def drop_low_quality(
    docs: DataFrame,
    log_ratios: LogRatios | np.ndarray,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return the rows of `docs` kept by `score_quality`, preserving all columns."""
    scored_docs = _score_documents(docs, log_ratios, thresholds)
    rejected = save(scored_docs.where("NOT kept").select("digest").distinct())
    digest = F.xxhash64(F.coalesce(docs["text"].cast("string"), F.lit("")))
    return docs.join(rejected, digest == rejected["digest"], "anti")


def _score_documents(
    docs: DataFrame, log_ratios: LogRatios | np.ndarray, thresholds: Thresholds
) -> DataFrame:
    """Compute the output of `score_quality`, plus the `digest` of each text."""
    if isinstance(log_ratios, np.ndarray):
        log_ratios = LogRatios(
            log_ratios, docs.sparkSession.range(0).selectExpr("id key", "id n"), 0.0
        )
    features = save(_extract_features(docs, log_ratios))
    # Duplicate texts contribute the same rare tokens, so the in-vocabulary fraction is unaffected.
    rare_coverage = (
        features.select("digest", F.explode("rare").alias("key"))
        .join(log_ratios.tokens, "key", "left")
        .groupBy("digest")
        .agg(F.expr("count(n) / count(*) AS rare_share"))
    )
    n_known = F.expr("n_tokens - n_rare + n_rare * coalesce(rare_share, 0)")
    relative_coverage = (n_known + 1) / (F.col("n_tokens") * log_ratios.coverage + 1)
    score = F.least("style", F.log1p((1 - _UNKNOWN_RATIO) * (relative_coverage - 1)))
    fails_rules = (F.col("n_words") < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * F.col("n_words")
    )
    return features.join(rare_coverage, "digest", "left").select(
        "doc_id",
        *_COUNT_COLUMNS,
        fails_rules.alias("base_failed"),
        (~fails_rules & (score >= thresholds.min_score)).alias("kept"),
        score.alias("score"),
        "digest",
    )


def _extract_features(docs: DataFrame, log_ratios: LogRatios) -> DataFrame:
    """Compute each row's counts, `style` score and `rare` tokens (those outside the top trusted tokens)."""
    top_tokens = log_ratios.tokens.orderBy(F.desc("n"), "key").limit(_LOCAL_TOKENS)
    local_vocab = pd.Index(save(top_tokens).toArrow()["key"].to_numpy())
    bucket_log_ratios = log_ratios.buckets

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        row_ids, bucket_ids, token_hashes = _hash_ngrams(
            batch["text"], len(bucket_log_ratios)
        )
        token_rows = row_ids[: len(token_hashes)]
        is_rare = local_vocab.get_indexer(token_hashes) < 0
        n_rows = len(batch)
        n_rare = np.bincount(token_rows[is_rare], minlength=n_rows)
        log_ratio_sums = np.bincount(row_ids, bucket_log_ratios[bucket_ids], n_rows)
        return _compute_rule_counts(batch["text"]) | {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "style": log_ratio_sums
            / np.maximum(np.bincount(row_ids, minlength=n_rows), 1),
            "n_tokens": np.bincount(token_rows, minlength=n_rows),
            "n_rare": n_rare,
            "rare": to_list_array(token_hashes[is_rare], n_rare),
        }

    long_fields = ", ".join(
        f"{name} long" for name in ("doc_id", *_COUNT_COLUMNS, "n_tokens", "n_rare")
    )
    texts = select_texts(docs).withColumn("digest", F.xxhash64("text"))
    return map_chunks(
        texts,
        featurize_batch,
        f"{long_fields}, digest long, style double, rare array<long>",
    )


def _hash_ngrams(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices and bucket ids for all unigrams followed by all bigrams, plus the unigram hashes."""
    tokens = Words(texts, _TOKEN_ALPHABET)
    unigram_hashes = tokens.hashes()
    starts_bigram = tokens.remaining >= 2
    hashes = np.concatenate(
        [unigram_hashes, hash_ngrams(unigram_hashes, 2)[starts_bigram]]
    )
    bucket_ids = ((hashes >> np.uint64(32)).astype(np.int64) * buckets) >> 32
    return (
        np.concatenate([tokens.row, tokens.row[starts_bigram]]),
        bucket_ids,
        unigram_hashes.view(np.int64),
    )


def _with_duplicate_weights(
    trusted_docs: DataFrame, raw_docs: DataFrame
) -> list[DataFrame]:
    """Return `text` and `weight` for each corpus. `weight` is null for texts with no duplicates in it."""
    corpora = [
        select_texts(docs).select(
            F.xxhash64("text", F.lit(corpus_id)).alias("doc_id"), "text"
        )
        for corpus_id, docs in enumerate((trusted_docs, raw_docs))
    ]
    weight_sql = f"greatest(1, {_FULL_WEIGHT} DIV n_copies) AS weight"
    weights, n_rows = save_with_count(
        save,
        count_copies(corpora[0].union(corpora[1])).selectExpr("doc_id", weight_sql),
    )
    weights = F.broadcast(weights) if n_rows <= _MAX_BROADCAST_WEIGHTS else weights
    return [
        texts.join(weights, "doc_id", "left").select("text", "weight")
        for texts in corpora
    ]


def _aggregate_feature_counts(
    texts: DataFrame, buckets: int, with_tokens: bool
) -> DataFrame:
    """Return weighted bucket and token counts as `is_token`, `key` and `n`, pre-aggregating in each task."""

    def build_batch(
        is_token: bool, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        flags = np.full(len(keys), is_token)
        return pa.record_batch(
            {"is_token": flags, "key": keys, "n": counts.astype(np.int64)}
        )

    def aggregate_tokens(
        token_buffer: list[tuple[np.ndarray, np.ndarray]],
    ) -> pa.RecordBatch:
        token_hashes, weights = map(np.concatenate, zip(*token_buffer))
        codes, keys = pd.factorize(token_hashes)
        return build_batch(True, keys, np.bincount(codes, weights))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bucket_counts = np.zeros(buckets, np.int64)
        token_buffer = []
        n_buffered = 0
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunks(batch["text"])
        ):
            row_ids, bucket_ids, token_hashes = _hash_ngrams(chunk["text"], buckets)
            weights = chunk["weight"].fill_null(_FULL_WEIGHT).to_numpy()
            np.add.at(bucket_counts, bucket_ids, weights[row_ids])
            if with_tokens:
                token_buffer.append(
                    (token_hashes, weights[row_ids[: len(token_hashes)]])
                )
                n_buffered += len(token_hashes)
            if n_buffered >= _TOKEN_BUFFER_SIZE:
                yield aggregate_tokens(token_buffer)
                token_buffer, n_buffered = [], 0
        if n_buffered:
            yield aggregate_tokens(token_buffer)
        nonzero_buckets = np.flatnonzero(bucket_counts)
        yield build_batch(False, nonzero_buckets, bucket_counts[nonzero_buckets])

    return (
        texts.mapInArrow(aggregate_partition, "is_token boolean, key long, n long")
        .groupBy("is_token", "key")
        .agg(F.sum("n").alias("n"))
    )


def _collect_bucket_counts(feature_counts: DataFrame, buckets: int) -> np.ndarray:
    totals = feature_counts.where("NOT is_token").toArrow()
    counts = np.zeros(buckets)
    counts[totals["key"].to_numpy()] = totals["n"].to_numpy() / _FULL_WEIGHT
    return counts


def _compute_rule_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts)
    encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()

    def count_chars(characters: bytes) -> np.ndarray:
        return np.array(
            [
                len(text) - len(text.translate(None, characters))
                for text in encoded_texts
            ]
        )

    n_code_points = pc.utf8_length(texts).fill_null(0).to_numpy()
    return {
        "n_words": words.counts,
        "word_chars": n_code_points - count_chars(WHITE_SPACE.encode()),
        "n_symbols": count_chars(_SYMBOLS),
        "n_dup_lines": np.array(
            [_count_duplicate_lines(text) for text in encoded_texts]
        ),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    trigram_starts = np.flatnonzero(words.remaining >= 3)
    trigram_hashes = chain(words.row.astype(np.uint64), hash_ngrams(words.hashes(), 3))[
        trigram_starts
    ]
    sort_order = np.argsort(trigram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(trigram_hashes[sort_order]) == 0)
    repeat_starts = trigram_starts[
        sort_order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = coverage_mask(repeat_starts, repeat_starts + 3, len(words.row))
    return np.bincount(words.row[is_repeated], minlength=len(words.counts))
