"""Substring deduplication using a compacted de Bruijn graph.

Every window of k words is an edge from the node of its first k - 1 words to that of its last k - 1,
and a document is a walk. Repeated text is a sequence of edges traversed more than once.

1. Split walks into *segments*, runs of nodes with the same minimizer. All visits to a node share a
   minimizer, so a segment with a unique minimizer can be pruned without inspecting its edges.
2. If all segments of a minimizer are identical, they already form a nonbranching path. Only where
   they differ is the graph built edge by edge, from one representative of each variant.
   Joining its nodes and edges finds the junctions, where the variants are split into subpaths.
3. Join the subpaths back to their walks and compact them into paths that end at junctions.
4. Verify each path by reading its words at the source offsets and checking that they also occur
   elsewhere. This prevents 64-bit hash collisions from removing any text.

The graph is only aggregated and joined, so a passage may occur in any fraction of the documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptally.llm.frames import join_on_doc_id, save, select_texts
from shoptally.llm.words import (
    Words,
    chain,
    coverage_mask,
    hash_ngrams,
    map_chunks,
    find_minimizers,
    concat_aranges,
)
from shoptally.operators.joins import skew_aware_join

# Short paths overlap almost entirely, so their text is materialized this many paths at a time.
_PATH_BATCH_SIZE = 8192


def find_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return `doc_id`, `start` and exclusive `end` of each maximal word span in repeated windows.

    Words are split on whitespace and compared without normalization. A window (at least two words)
    is repeated if the same words occur at another position, in the same document or another.

    A null text has no words. Duplicate rows count as repeats. Rows with the same id, including
    null, should contain the same text because their spans are merged.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    texts = select_texts(docs)
    segments = save(_find_shared_segments(_build_segments(texts, window)))
    nonbranching = segments.filter("variant IS NULL").selectExpr(
        "doc_id", "start", "edges_end", "false"
    )
    subpaths = _split_branching_segments(
        texts, segments.filter("variant IS NOT NULL"), window
    ).union(nonbranching)
    paths = _merge_ranges(subpaths.filter("start < end"), "doc_id").drop("opens")
    verified = _verify_paths(texts, paths, window).withColumn("opens", F.lit(False))
    return _merge_ranges(verified, "doc_id").drop("opens")


def remove_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every occurrence of the spans found by `find_repeated_spans`.

    Returns `doc_id`, `n_words`, `n_removed` and `text` for each input row. The remaining words are
    joined by single spaces, and a null text becomes an empty string.
    """

    def remove_spans(batch: pa.RecordBatch) -> dict:
        words = Words(batch["text"])
        _, starts, ends = _resolve_word_ranges(words, batch["ranges"])
        retained_indices = np.flatnonzero(~coverage_mask(starts, ends, len(words.row)))
        n_retained = np.bincount(words.row[retained_indices], minlength=len(batch))
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - n_retained,
            "text": words.phrases(retained_indices, n_retained),
        }

    # Verification and removal share a query plan, so Spark shuffles the texts only once for both.
    texts_with_spans = join_on_doc_id(
        select_texts(docs), _group_by_document(find_repeated_spans(docs, window))
    )
    return map_chunks(
        texts_with_spans,
        remove_spans,
        "doc_id long, n_words long, n_removed long, text string",
    )


class _Walks:
    """Hashes of the node starting at each word and of the words just before and after that node.

    `way_in` and `way_out` are 0 at text boundaries. `valid` marks words that start a complete node.
    """

    def __init__(self, words: Words, window: int) -> None:
        self.hashes = words.hashes()
        self.valid = words.remaining >= window - 1
        self.node = hash_ngrams(self.hashes, window - 1)
        self.way_in = np.roll(self.hashes, 1) * (words.position > 0)
        self.way_out = np.roll(self.hashes, 1 - window) * (words.remaining >= window)


def _build_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return the `minimizer`, `variant` and node range [`start`, `end`) of each segment.

    `variant` hashes the segment's words plus one on either side. A segment is `final` if it
    contains the last node of its text, which has no outgoing edge.
    """
    seed_words = max(1, 2 * window // 5)

    def split_into_segments(batch: pa.RecordBatch) -> dict:
        words = Words(batch["text"])
        walks = _Walks(words, window)
        seed_hashes = hash_ngrams(walks.hashes, seed_words)
        node_indices = np.flatnonzero(walks.valid)
        minimizer_indices = find_minimizers(seed_hashes, window - seed_words)[
            node_indices
        ]
        segment_starts = np.flatnonzero(np.diff(minimizer_indices, prepend=-1))
        first = node_indices[segment_starts]
        last = node_indices[np.flatnonzero(np.diff(minimizer_indices, append=-1))]
        # A segment has at most window - 1 nodes, so its first and last nodes cover all its words.
        prefix_hashes = chain(walks.way_in[first], walks.node[first])
        suffix_hashes = chain(walks.node[last], walks.way_out[last])
        return {
            "minimizer": seed_hashes[minimizer_indices[segment_starts]].view(np.int64),
            "variant": chain(prefix_hashes, suffix_hashes).view(np.int64)
            + last
            - first,
            "doc_id": batch["doc_id"].take(words.row[first]),
            "start": words.position[first],
            "end": words.position[last] + 1,
            "final": words.remaining[last] < window,
        }

    schema = (
        "minimizer long, variant long, doc_id long, start int, end int, final boolean"
    )
    return map_chunks(texts, split_into_segments, schema)


def _find_shared_segments(segments: DataFrame) -> DataFrame:
    """Return segments that share a minimizer. `variant` is null if the minimizer has only one."""
    segments = save(segments)
    minimizer_stats = segments.groupBy("minimizer").agg(
        F.count("*").alias("n"), F.expr("min(variant) != max(variant) AS forks")
    )
    return segments.join(
        save(minimizer_stats.filter("n > 1").drop("n")), "minimizer"
    ).selectExpr(
        "doc_id",
        "start",
        "end",
        "end - int(final) AS edges_end",
        "if(forks, variant, NULL) AS variant",
    )


def _split_branching_segments(
    texts: DataFrame, segments: DataFrame, window: int
) -> DataFrame:
    """Return the repeated, nonbranching subpaths of the segments, computed once per variant."""
    variants = segments.groupBy("variant").agg(
        F.min(F.struct("doc_id", "start", "end")).alias("copy"),
        F.count("*").alias("n_walks"),
    )
    visits = save(
        _explode_node_visits(
            texts, variants.select("copy.*", "variant", "n_walks"), window
        )
    )
    subpaths = _merge_ranges(_find_repeated_edges(visits), "variant").toDF(
        "variant", "first", "last", "opens"
    )
    return skew_aware_join(segments, subpaths, ["variant"]).selectExpr(
        "doc_id",
        "start + first AS start",
        "least(start + last, edges_end) AS end",
        "opens",
    )


def _explode_node_visits(
    texts: DataFrame, variants: DataFrame, window: int
) -> DataFrame:
    """Return one row per node of each variant, with `way_in`, `way_out` and its relative `start`."""

    def explode_nodes(batch: pa.RecordBatch) -> dict:
        words = Words(batch["text"])
        walks = _Walks(words, window)
        _, starts, ends = _resolve_word_ranges(words, batch["ranges"])
        range_indices = np.repeat(np.arange(len(starts)), ends - starts)
        offsets = concat_aranges(ends - starts)
        node_indices = starts[range_indices] + offsets
        flat_ranges = batch["ranges"].flatten()
        return {
            "node": walks.node[node_indices].view(np.int64),
            "way_in": walks.way_in[node_indices].view(np.int64),
            "way_out": walks.way_out[node_indices].view(np.int64),
            "variant": flat_ranges.field("variant").take(range_indices),
            "start": offsets,
            "n_walks": flat_ranges.field("n_walks").take(range_indices),
        }

    schema = (
        "node long, way_in long, way_out long, variant long, start int, n_walks long"
    )
    return map_chunks(
        join_on_doc_id(texts, _group_by_document(variants), "inner"),
        explode_nodes,
        schema,
    )


def _find_repeated_edges(visits: DataFrame) -> DataFrame:
    """Locate edges traversed more than once. `opens` flags edges that start a path at a junction.

    A junction is a node with multiple incoming or outgoing edges; a text boundary counts as an edge.
    """
    edges = visits.groupBy("node", "way_out").agg(
        F.sum("n_walks").alias("n_walks"),
        F.expr("min(way_in) != max(way_in) AS merges"),
    )
    junctions = (
        edges.groupBy("node")
        .agg(
            F.expr("count(*) > 1 OR bool_or(merges) AS opens"),
            F.max("n_walks").alias("most"),
        )
        .filter("opens AND most > 1")
    )
    repeated_edges = edges.filter("n_walks > 1").select("node", "way_out")
    flagged_edges = skew_aware_join(
        repeated_edges, junctions.drop("most"), ["node"], "left"
    )
    return skew_aware_join(visits, flagged_edges, ["node", "way_out"]).selectExpr(
        "variant", "start", "start + 1 AS end", "coalesce(opens, false) AS opens"
    )


def _merge_ranges(ranges: DataFrame, partition_col: str) -> DataFrame:
    """Merge adjacent or overlapping ranges per `partition_col`, unless `opens` starts a new run."""
    window_spec = Window.partitionBy(partition_col).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    # Identical ranges from duplicate rows are peers in this window frame, so they share a run id.
    run_id = F.count_if("breaks").over(window_spec)
    return (
        ranges.withColumn("breaks", F.col("opens") | (F.col("start") > prev_max_end))
        .withColumn("run", run_id)
        .groupBy(partition_col, "run")
        .agg(
            F.expr("min(start) start"),
            F.expr("max(end) end"),
            F.expr("bool_or(opens) opens"),
        )
        .drop("run")
    )


def _verify_paths(texts: DataFrame, paths: DataFrame, window: int) -> DataFrame:
    """Return the word ranges of paths whose 128-bit text digest occurs more than once."""

    def hash_paths(batch: pa.RecordBatch) -> dict:
        words = Words(batch["text"])
        row_indices, starts, ends = _resolve_word_ranges(words, batch["ranges"])
        digests = []
        for offset in range(0, len(row_indices), _PATH_BATCH_SIZE):
            chunk = slice(offset, offset + _PATH_BATCH_SIZE)
            sizes = ends[chunk] - starts[chunk]
            phrases = words.phrases(
                np.repeat(starts[chunk], sizes) + concat_aranges(sizes), sizes
            )
            digests += map(
                xxhash.xxh3_128_digest, phrases.cast(pa.large_binary()).to_pylist()
            )
        start = batch["ranges"].flatten().field("start")
        return {
            "digest": digests,
            "doc_id": batch["doc_id"].take(row_indices),
            "start": start,
        }

    spans = save(
        _group_by_document(paths.withColumn("end", F.col("end") + (window - 1)))
    )
    singleton_paths = (
        map_chunks(
            join_on_doc_id(texts, spans, "inner"),
            hash_paths,
            "digest binary, doc_id long, start int",
        )
        .groupBy("digest")
        .agg(
            F.expr("count(*) n"),
            F.expr("min(doc_id) lone_id"),
            F.expr("min(start) lone_start"),
        )
        .filter("n = 1")
    )
    join_condition = F.expr("doc_id <=> lone_id AND start = lone_start")
    return spans.select("doc_id", F.inline("ranges")).join(
        singleton_paths, join_condition, "anti"
    )


def _group_by_document(ranges: DataFrame) -> DataFrame:
    """Collect `start`, `end` and any extra columns into one `ranges` array per `doc_id`."""
    range_list = F.collect_list(F.struct(*ranges.columns[1:]))
    return ranges.groupBy("doc_id").agg(range_list.alias("ranges"))


def _resolve_word_ranges(
    words: Words, ranges: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each range's row index and batch-level start and end word indices, clamped to its text."""
    row_indices = np.repeat(
        np.arange(len(ranges)), ranges.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        ranges.flatten().field(name).to_numpy() for name in ("start", "end")
    )
    text_offsets = words.first[row_indices]
    word_counts = words.counts[row_indices]
    return (
        row_indices,
        text_offsets + np.minimum(starts, word_counts),
        text_offsets + np.minimum(ends, word_counts),
    )
