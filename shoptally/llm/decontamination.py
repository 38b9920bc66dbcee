"""Detect benchmark contamination in training text using winnowing.

For each window of words, the k-gram with the minimum hash is selected as a fingerprint
(Schleimer, Wilkerson and Aiken, 2003). Identical windows select the same k-gram, so joining
documents and benchmark items on fingerprint finds every shared window. Each match is then extended
in both directions by comparing the actual words, so hash collisions cannot cause false positives.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptally.llm.frames import join_on_doc_id, save, select_texts
from shoptally.llm.words import (
    Words,
    build_alphabet,
    hash_ngrams,
    to_list_array,
    map_chunks,
    find_minimizers,
    concat_aranges,
)

_LETTERS_AND_DIGITS = build_alphabet(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_FINGERPRINTS_SCHEMA = (
    "array<struct<fingerprint: long, window: long, position: long,"
    " behind: array<string>, ahead: array<string>>>"
)

# Size of the benchmark fingerprint bitmap (8 MiB), which filters out most document fingerprints
# before the join. A denser bitmap gives more false positives, but never false negatives.
_PREFILTER_BITS = 1 << 26

# A fingerprint with more benchmark occurrences than this is a common phrase and a hot join key.
_HOT_KEY_THRESHOLD = 8


def find_contamination(
    docs_df: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids` and `spans` for each row of `docs_df`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word
    is a hit if it is part of a sequence matching `window` consecutive words of a benchmark item
    (`item_id`, `text`), or all the words of a shorter item. `spans` holds the runs of hits as
    `start` and exclusive `end`. `item_ids` lists the distinct matched items, sorted as strings.
    `gram` is the fingerprint length in words and only affects performance.

    Null text has no words. Items with a null id produce hits but are omitted from `item_ids`. Rows
    with the same `doc_id`, including null, share their hits.
    """
    items_df = save(_fingerprint_benchmark(benchmark, window, gram))
    fingerprinted_df = save(_fingerprint_documents(docs_df, items_df, gram))
    hits_df = _extend(
        _match_fingerprints(
            fingerprinted_df.select("doc_id", F.inline("marks")), items_df
        )
    )
    return join_on_doc_id(
        fingerprinted_df.drop("marks"), _merge_hit_spans(hits_df)
    ).select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("spans", F.array()).alias("spans"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of `docs_df` with no `find_contamination` hits, preserving all columns."""
    # Null out the ids so that items sharing a passage are deduplicated into a single hit.
    anonymized_df = benchmark.selectExpr("NULL AS item_id", "text")
    contaminated_df = save(
        find_contamination(docs_df, anonymized_df, window)
        .filter("n_hit > 0")
        .select("doc_id")
    )
    return docs_df.join(
        contaminated_df, docs_df["doc_id"].eqNullSafe(contaminated_df["doc_id"]), "anti"
    )


def _fingerprint_benchmark(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        words = Words(batch["text"], _LETTERS_AND_DIGITS, lower=True)
        window_sizes = np.minimum(words.counts, window)[words.row]
        fingerprints = _compute_fingerprints(
            words,
            np.unique(window_sizes).tolist(),
            gram,
            lambda indices, size, _: window_sizes[indices] == size,
        )
        return {"item_id": batch["item_id"], "marks": fingerprints}

    items_df = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    )
    fingerprinted_df = map_chunks(
        items_df, fingerprint_batch, f"item_id string, marks {_FINGERPRINTS_SCHEMA}"
    )
    return (
        fingerprinted_df.select("item_id", F.inline("marks"))
        .drop("position")
        .distinct()
    )


def _fingerprint_documents(
    docs_df: DataFrame, items_df: DataFrame, gram: int
) -> DataFrame:
    """Fingerprint the documents once for each distinct window size in the benchmark."""
    window_sizes = [
        row["window"] for row in items_df.select("window").distinct().collect()
    ]
    prefilter = docs_df.sparkSession.sparkContext.broadcast(_build_prefilter(items_df))

    def passes_prefilter(
        _indices: np.ndarray, _size: int, fingerprints: np.ndarray
    ) -> np.ndarray:
        bit = fingerprints & (_PREFILTER_BITS - 1)
        return (prefilter.value[bit >> 6] >> (bit & 63)) & 1 == 1

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        words = Words(batch["text"], _LETTERS_AND_DIGITS, lower=True)
        fingerprints = _compute_fingerprints(
            words, window_sizes, gram, passes_prefilter
        )
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "marks": fingerprints,
        }

    return map_chunks(
        select_texts(docs_df),
        fingerprint_batch,
        f"doc_id long, n_words long, marks {_FINGERPRINTS_SCHEMA}",
    )


def _build_prefilter(items_df: DataFrame) -> np.ndarray:
    blocks = (
        items_df.selectExpr(f"int(fingerprint & {_PREFILTER_BITS - 1}) AS bit")
        .groupBy(F.shiftright("bit", 6).alias("block"))
        .agg(F.expr("bit_or(shiftleft(1L, bit % 64)) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(_PREFILTER_BITS // 64, np.int64)
    bitmap[blocks["block"].to_numpy()] = blocks["bits"].to_numpy()
    return bitmap


def _compute_fingerprints(
    words: Words,
    window_sizes: list[int],
    gram: int,
    predicate: Callable[[np.ndarray, int, np.ndarray], np.ndarray],
) -> pa.Array:
    """Return each text's fingerprints, filtered by `predicate(word_indices, size, fingerprints)`.

    Each fingerprint includes the words of all windows containing its k-gram: `behind` holds the
    preceding words in reverse order, and `ahead` holds the words from the start of the k-gram.
    """
    hashes = words.hashes()
    results = [np.empty((3, 0), np.int64)]
    for size in window_sizes:
        k_grams = hash_ngrams(hashes, min(gram, size))
        minimizers = find_minimizers(k_grams, max(size - gram, 0) + 1)[
            words.remaining >= size
        ]
        indices = minimizers[np.diff(minimizers, prepend=-1) != 0]
        fingerprints = (k_grams[indices] + np.uint64(size)).view(np.int64)
        candidates = np.stack([indices, np.full_like(indices, size), fingerprints])
        results.append(candidates[:, predicate(indices, size, fingerprints)])
    selected = np.concatenate(results, axis=1)
    indices, size, fingerprints = selected[:, np.argsort(selected[0])]

    n_behind = np.minimum(np.maximum(size - gram, 0), words.position[indices])
    n_ahead = np.minimum(size, words.remaining[indices])
    fields = {
        "fingerprint": fingerprints,
        "window": size,
        "position": words.position[indices],
        "behind": words.strings(
            np.repeat(indices - 1, n_behind) - concat_aranges(n_behind), n_behind
        ),
        "ahead": words.strings(
            np.repeat(indices, n_ahead) + concat_aranges(n_ahead), n_ahead
        ),
    }
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(
        structs, np.bincount(words.row[indices], minlength=len(words.counts))
    )


def _match_fingerprints(marks: DataFrame, items_df: DataFrame) -> DataFrame:
    """Join document and benchmark fingerprints, adding `item_id` and the `item` context words.

    A common phrase would join many documents to many items that share no window. Such hot keys are
    salted with a hash of each enclosing window, which starts `lead` words before the fingerprint.
    """
    counts_df = items_df.groupBy("fingerprint").agg(F.count("*").alias("n_places"))
    hot_keys_df = save(counts_df.filter(F.col("n_places") > _HOT_KEY_THRESHOLD))
    offsets_sql = (
        "if(n_places IS NULL, NULL, sequence(int(window) - size(ahead), size(behind)))"
    )
    context_sql = "slice(behind, 1, lead), slice(ahead, 1, int(window) - lead)"

    def add_salt(df: DataFrame) -> DataFrame:
        return (
            df.join(hot_keys_df, "fingerprint", "left")
            .withColumn("lead", F.explode_outer(F.expr(offsets_sql)))
            .withColumn("salt", F.expr(f"xxhash64(lead, {context_sql})"))
        )

    join_keys = ["fingerprint", "window", "salt"]
    salted_items_df = add_salt(items_df).select(
        *join_keys, "item_id", F.struct("behind", "ahead").alias("item")
    )
    return add_salt(marks).join(salted_items_df, join_keys)


def _extend(matches: DataFrame) -> DataFrame:
    """Extend each match while the words are equal, and keep matches that cover a full window.

    A match found under multiple salts is kept only for the salt of its leftmost window.
    """

    def count_matching_words(side: str) -> Column:
        is_equal = F.zip_with(
            side, f"item.{side}", lambda a, b: F.coalesce(a == b, F.lit(False))
        )
        return F.array_position(F.array_append(is_equal, False), False) - 1

    return (
        matches.withColumn("start", F.col("position") - count_matching_words("behind"))
        .withColumn("end", F.col("position") + count_matching_words("ahead"))
        .filter("end - start >= window AND (lead IS NULL OR lead = position - start)")
        .select("doc_id", "item_id", "start", "end")
    )


def _merge_hit_spans(hits_df: DataFrame) -> DataFrame:
    """Merge each document's adjacent or overlapping hit spans."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_df = (
        hits_df.withColumn("apart", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("apart").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    return spans_df.groupBy("doc_id").agg(
        F.expr("sum(end - start) AS n_hit"),
        F.expr(
            "sort_array(array_distinct(flatten(collect_list(item_ids)))) AS item_ids"
        ),
        F.expr("sort_array(collect_list(struct(start, end))) AS spans"),
    )
