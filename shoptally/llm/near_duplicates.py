"""Near-duplicate detection with MinHash LSH, avoiding all-pairs comparison within any group.

1. Deduplicate documents with identical shingle sets.
2. Split signatures into bands. Documents that match on a band share an LSH bucket.
3. Compare each member with only two hubs in its bucket, first by signature and then by exact
   Jaccard similarity. This connects duplicate clusters of any size in linear time.
4. Only cross-component pairs can still change the result. If a bucket has few outsiders (members
   outside its largest component), compare those with the other members.
5. Otherwise the bucket is heterogeneous, typically holding dissimilar texts with shared boilerplate.
   Re-bucket its members by their rarest shingles, an exact prefix filter that excludes such
   boilerplate (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
   Parity bitmaps then prune near misses (Sandes, Teodoro and Melo, "Bitmap Filter", 2017).

Neither bucket sizes nor candidate counts are capped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptally.llm import shingles
from shoptally.llm.frames import save, select_texts
from shoptally.llm.stars import connected_components
from shoptally.operators.joins import skew_aware_join
from shoptally.scratch import save_with_count

# Buckets with more than this many members outside their largest component use prefix filtering.
_OUTSIDER_THRESHOLD = 8

# Columns of a shingle set's parity bitmap. A bit is set if an odd number of shingles hash to it.
_PARITY_COLUMNS = [f"parity_{i}" for i in range(8)]


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity
    of at least `percent` percent. A pair with similarity s shares no band with probability
    (1 - s^rows)^bands. With the defaults, that is 3e-6 at s = 0.8 and 7e-9 at s = 0.85.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 5

    @property
    def n_minima(self) -> int:
        return self.bands * self.rows

    @property
    def min_agreement(self) -> float:
        """Minimum matching signature values: five standard deviations below the mean at the threshold."""
        threshold = self.percent / 100
        return self.n_minima * threshold - 5 * math.sqrt(
            self.n_minima * threshold * (1 - threshold)
        )


def group_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Text is split on whitespace, with A-Z lowercased. `component_id` is the smallest id in the
    document's connected component of matches, and only the document with that id is `kept`.

    Null text and text with no words match nothing. Rows with a null id also match nothing; they are
    kept with a null component. Rows with the same id are treated as one document, combining the
    matches of all their texts.
    """
    texts = select_texts(docs)
    sketches = save(
        shingles.compute_minhash_sketches(
            texts, settings.shingle_words, settings.n_minima
        )
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    valid_sketches = valid_sketches.join(
        save(_find_duplicate_sets(valid_sketches)), "digest", "left"
    )
    representatives = valid_sketches.filter("doc_id = coalesce(original, doc_id)")
    duplicate_edges = valid_sketches.filter("doc_id != original").select(
        "doc_id", "original"
    )

    members = save(_build_lsh_buckets(representatives, settings).distinct())
    candidate_sketches = sketches.join(
        members.select("doc_id").distinct(), "doc_id", "semi"
    )
    signatures = candidate_sketches.select("doc_id", "signature").distinct()
    candidate_docs = save(texts.join(signatures, "doc_id").distinct())
    hub_pairs = (
        members.selectExpr("explode(hubs) AS a", "doc_id AS b")
        .filter("a != b")
        .distinct()
    )
    roots = connected_components(
        _confirm(hub_pairs, candidate_docs, settings).union(duplicate_edges)
    )

    cross_pairs, n_pairs = save_with_count(
        save, _find_cross_component_pairs(members, roots, candidate_docs, settings)
    )
    if n_pairs:
        roots = connected_components(
            _confirm(cross_pairs, candidate_docs, settings).union(roots)
        )
    return _with_component(sketches, roots).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Return the rows of `docs` kept by `group_near_duplicates`, preserving all columns."""
    duplicates = (
        group_near_duplicates(docs, settings).filter("NOT kept").select("doc_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "anti")


def count_copies(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Return `doc_id` and `n_copies` (including itself) for each document with exact or near duplicates.

    `n_copies` is the row count of the document's largest LSH bucket. Pairs are not verified, so this
    is an estimate, and texts made up mostly of shared boilerplate may also count as duplicates.
    """
    sketches = shingles.compute_minhash_sketches(
        select_texts(docs), settings.shingle_words, settings.n_minima
    )
    signature_counts = save(
        sketches.filter("n_shingles > 0").groupBy("doc_id", "signature").count()
    )
    banded = _explode_bands(signature_counts, settings, "doc_id", "count")
    shared_buckets = (
        banded.groupBy("bucket").agg(F.sum("count").alias("n")).filter("n > 1")
    )
    members = banded.drop("count").join(save(shared_buckets), "bucket")
    return members.groupBy("doc_id").agg(F.max("n").alias("n_copies"))


def _explode_bands(sketches: DataFrame, settings: MinHash, *columns: str) -> DataFrame:
    """Explode each sketch into one row per band, with its LSH `bucket` and the given `columns`."""
    return sketches.withColumn(
        "band", F.explode(F.lit(list(range(settings.bands))))
    ).selectExpr(
        f"xxhash64(band, slice(signature, band * {settings.rows} + 1, {settings.rows})) AS bucket",
        *columns,
    )


def _find_duplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return the `digest` of each duplicated shingle set, with its smallest `doc_id` as `original`."""
    groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n")
    )
    return groups.filter("n > 1").drop("n")


def _build_lsh_buckets(sketches: DataFrame, settings: MinHash) -> DataFrame:
    """Return the members of all non-singleton LSH buckets, each with its bucket's `hubs`.

    One hub is the document with the smallest id. The other has the fewest shingles, making it the
    most likely match for texts made up mostly of shared boilerplate.
    """
    banded = _explode_bands(sketches, settings, "doc_id", "n_shingles")
    smallest_doc_sql = "min_by(doc_id, shiftleft(n_shingles, 16) + pmod(doc_id, 65536))"
    hubs = banded.groupBy("bucket").agg(
        F.expr(f"array(min(doc_id), {smallest_doc_sql}) AS hubs"),
        F.count("*").alias("n"),
    )
    return skew_aware_join(
        banded.drop("n_shingles"), hubs.filter("n > 1").drop("n"), ["bucket"]
    )


def _find_cross_component_pairs(
    members: DataFrame, roots: DataFrame, texts: DataFrame, settings: MinHash
) -> DataFrame:
    """Return cross-component candidate pairs, including every true match that shares a bucket."""
    mixed = save(_find_mixed_buckets(_with_component(members.drop("hubs"), roots)))
    needs_prefix_filter = F.col("n_outsiders") > _OUTSIDER_THRESHOLD
    prefix_ids, n_prefix_ids = save_with_count(
        save, mixed.filter(needs_prefix_filter).select("doc_id").distinct()
    )
    flagged = mixed.filter(~needs_prefix_filter).join(
        prefix_ids.selectExpr("*", "true in_crowd"), "doc_id", "left"
    )
    pairs = _generate_outsider_pairs(
        flagged, F.expr("x.in_crowd IS NULL OR y.in_crowd IS NULL")
    )
    if n_prefix_ids:
        prefix_docs = texts.select("doc_id", "text").join(prefix_ids, "doc_id", "semi")
        prefix_members = save(
            _find_mixed_buckets(
                _with_component(_build_prefix_buckets(prefix_docs, settings), roots)
            )
        )
        pairs = pairs.union(
            _generate_outsider_pairs(
                prefix_members, _may_reach_threshold(settings.percent)
            )
        )
    return pairs.distinct()


def _find_mixed_buckets(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, with the largest component (`main`) and `n_outsiders`."""
    members = save(members)
    component_sizes = members.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.expr("max(struct(count, component)).component AS main"),
        F.expr("sum(count) - max(count) AS n_outsiders"),
    )
    return skew_aware_join(members, bucket_stats.filter("n_outsiders > 0"), ["bucket"])


def _generate_outsider_pairs(members: DataFrame, pair_filter: Column) -> DataFrame:
    """Pair each outsider `x` with its bucket's members `y` in other components, subject to `pair_filter`."""
    outsiders = members.filter("component != main").alias("x")
    join_condition = F.expr(
        "x.bucket = y.bucket AND (y.component = y.main OR y.component < x.component)"
    )
    pairs = outsiders.join(members.alias("y"), join_condition & pair_filter)
    return pairs.selectExpr("x.doc_id AS a", "y.doc_id AS b")


def _build_prefix_buckets(texts: DataFrame, settings: MinHash) -> DataFrame:
    """Bucket each text by its rarest shingles, using just enough that matching texts must share one.

    `n_left` counts the shingles from the current one onward, in rarest-first order. Shingles unique
    to one text would sort first and are omitted. `n_shared` counts the rest, which also form the
    parity bitmap.
    """
    doc_shingles = shingles.members(texts, settings.shingle_words)
    shared_shingles = doc_shingles.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")
    unbounded_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    column_index = F.pmod(F.shiftright("shingle", 6), F.lit(len(_PARITY_COLUMNS)))
    bit_sql = "1L << int(shingle & 63)"
    bitmap_cols = (
        F.bit_xor(F.when(column_index == i, F.expr(bit_sql)).otherwise(0))
        .over(unbounded_window)
        .alias(name)
        for i, name in enumerate(_PARITY_COLUMNS)
    )
    return (
        skew_aware_join(doc_shingles, shared_shingles, ["shingle"])
        .select(
            F.col("shingle").alias("bucket"),
            "doc_id",
            "n_shingles",
            F.row_number().over(frequency_window).cast("long").alias("n_left"),
            F.count("*").over(unbounded_window).alias("n_shared"),
            *bitmap_cols,
        )
        .filter(f"100 * n_left >= {settings.percent} * n_shingles")
    )


def _may_reach_threshold(percent: int) -> Column:
    """Check whether `x` and `y` in a prefix bucket pass two upper bounds on their shingle overlap.

    Positional filter: they share nothing before their rarest common shingle. Bitmap filter: each
    bit that differs between their bitmaps implies a shingle that only one of them contains.
    """
    hamming_distance_sql = " + ".join(
        f"bit_count(x.{name} ^ y.{name})" for name in _PARITY_COLUMNS
    )
    max_overlap_sql = f"least(x.n_left, y.n_left, (x.n_shared + y.n_shared - ({hamming_distance_sql})) DIV 2)"
    return F.expr(
        f"{100 + percent} * {max_overlap_sql} >= {percent} * (x.n_shingles + y.n_shingles)"
    )


def _confirm(pairs: DataFrame, docs: DataFrame, settings: MinHash) -> DataFrame:
    """Return pairs (`a`, `b`) meeting the Jaccard threshold. Prefilter by signature to shuffle less text."""
    agreement_sql = (
        "size(array_remove(zip_with(signature_a, signature, (x, y) -> x = y), false))"
    )
    candidates = (
        pairs.join(docs.selectExpr("doc_id AS a", "signature AS signature_a"), "a")
        .join(docs.selectExpr("doc_id AS b", "signature", "text AS text_b"), "b")
        .filter(F.expr(agreement_sql) >= settings.min_agreement)
        .select("a", "b", "text_b")
        .join(docs.selectExpr("doc_id AS a", "text AS text_a"), "a")
    )
    overlap_counts = shingles.count_shingle_overlap(candidates, settings.shingle_words)
    return overlap_counts.filter(
        f"100 * n_both >= {settings.percent} * n_either"
    ).select("a", "b")


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a `component` column with the root of each `doc_id`, defaulting to the id itself."""
    with_roots = rows.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return with_roots.withColumn("component", F.coalesce("root", "doc_id")).drop("root")
