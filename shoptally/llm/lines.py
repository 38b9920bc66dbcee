"""Line-level deduplication: keep each frequently repeated line in only one document.

Only 128-bit line hashes are shuffled. They are range-partitioned and sorted by document and line
number, so the first row for each hash identifies the document that keeps the line. The result is a
compressed keep bitmap per document. Uses only built-in Spark functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptally.llm.frames import WHITE_SPACE, join_on_doc_id, let, save, select_texts
from shoptally.scratch import save_with_count
from shoptally.session import get_shuffle_partitions

_HASH_COLUMNS = ["high", "low"]

# A hash is a hot key if it fills about 10% of a partition: 20 of the 200 rows sampled per partition.
_SAMPLES_PER_PARTITION = 200
_HOT_KEY_SAMPLE_THRESHOLD = 20


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Return `doc_id`, `n_dropped` and a `keep` bitmap for each document with lines to drop.

    A line's dedup key is the line with whitespace trimmed and A-Z lowercased. If a key has at least
    `min_chars` code points and appears in at least `min_docs` documents, only the document with the
    largest id keeps it, including all of its occurrences there.

    `keep` maps the index of each 64-line block to a bitmask in which bit i is set if line i of the
    block is kept. Blocks with no dropped lines are omitted. Rows with the same id are treated as
    one document and share a bitmap; null sorts as the smallest id.
    """
    dropped_lines = _find_lines_to_drop(
        *save_with_count(save, _hash_lines(docs, min_chars)), min_docs
    )
    block_masks = (
        dropped_lines.repartition("doc_id")
        .groupBy("doc_id", F.shiftright("line", 6).alias("block"))
        .agg(F.expr("bit_or(shiftleft(1L, line % 64)) AS gone"))
    )
    return block_masks.groupBy("doc_id").agg(
        F.sum(F.bit_count("gone")).alias("n_dropped"),
        F.expr(
            "map_from_entries(sort_array(collect_list(struct(block, ~gone)))) AS keep"
        ),
    )


def dedup_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_dropped` and the deduplicated `text` for each input row.

    See `build_keep_bitmaps` for the dedup rules. Null or empty text counts as one empty line.
    """
    return join_on_doc_id(
        select_texts(docs), build_keep_bitmaps(docs, min_chars, min_docs)
    ).select(
        "doc_id",
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        apply_keep_bitmap(F.col("text"), F.col("keep")).alias("text"),
    )


def drop_duplicate_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Remove duplicate lines from `text`, preserving all rows and columns. Null text stays null."""
    packed = docs.select("doc_id", F.struct("*").alias("row"))
    deduped_row = F.col("row").withField(
        "text", apply_keep_bitmap(F.col("row.text"), F.col("keep"))
    )
    with_bitmaps = join_on_doc_id(packed, build_keep_bitmaps(docs, min_chars, min_docs))
    return with_bitmaps.select(deduped_row.alias("row")).select("row.*")


def apply_keep_bitmap(text: Column, keep: Column) -> Column:
    """Filter the lines of `text` by the `keep` bitmap. A null bitmap keeps every line."""

    def filter_lines(lines: Column) -> Column:
        def filter_block(block: Column) -> Column:
            block_mask = F.coalesce(F.try_element_at(keep, block), F.lit(-1))
            block_lines = F.slice(lines, block * 64 + 1, 64)
            return let(
                block_mask,
                lambda mask: F.filter(block_lines, lambda _, i: F.getbit(mask, i) == 1),
            )

        blocks = F.sequence(F.lit(0), F.shiftright(F.size(lines) - 1, 6))
        return F.array_join(F.flatten(F.transform(blocks, filter_block)), "\n")

    return F.when(keep.isNull(), text).otherwise(let(F.split(text, "\n"), filter_lines))


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("line", "raw")
    lines = select_texts(docs).select("doc_id", exploded_lines)
    trimmed = lines.withColumn("bare", F.btrim("raw", F.lit(WHITE_SPACE)))
    # lower() is much faster, but would also change non-ASCII letters, so use it only on ASCII lines.
    dedup_key = F.when(
        F.octet_length("bare") == F.length("bare"), F.lower("bare")
    ).otherwise(F.translate("bare", ascii_uppercase, ascii_lowercase))
    return (
        trimmed.filter(F.length("bare") >= min_chars)
        .withColumn("key", dedup_key)
        .selectExpr(
            "xxhash64(key) AS high", "xxhash64(1, key) AS low", "doc_id", "line"
        )
    )


def _find_lines_to_drop(lines: DataFrame, n_lines: int, min_docs: int) -> DataFrame:
    """Return occurrences of frequent lines outside the document with the largest id for each hash.

    Hot hashes are salted by document id to avoid skew, and each shard uses precomputed totals.
    """
    salt = F.expr("if(heavy IS NULL, 0, hash(doc_id))")
    partitioned = (
        lines.join(F.broadcast(_find_hot_hashes(lines, n_lines)), _HASH_COLUMNS, "left")
        .withColumn("shard", salt)
        .repartitionByRange(*_HASH_COLUMNS, "shard")
    )
    hash_window = Window.partitionBy(*_HASH_COLUMNS, "shard").orderBy(
        F.desc("doc_id"), "line"
    )
    unbounded_window = hash_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_new_doc = (
        ~F.lag(F.struct("doc_id")).over(hash_window).eqNullSafe(F.struct("doc_id"))
    )
    window_totals = F.struct(
        F.first("doc_id").over(unbounded_window).alias("keeper"),
        F.count_if("opens_document").over(unbounded_window).alias("n_docs"),
    )
    return (
        partitioned.withColumn("opens_document", is_new_doc)
        .withColumn("totals", F.coalesce("heavy", window_totals))
        .filter(
            f"totals.n_docs >= {min_docs} AND doc_id IS DISTINCT FROM totals.keeper"
        )
        .select("doc_id", "line")
    )


def _find_hot_hashes(lines: DataFrame, n_lines: int) -> DataFrame:
    """Return exact totals for hashes too frequent for one task, at most ten per shuffle partition.

    Hot hashes are detected by sampling, which affects only partitioning and never the dedup result.
    """
    sample_size = _SAMPLES_PER_PARTITION * get_shuffle_partitions(lines.sparkSession)
    hot_hashes = (
        lines.filter(
            F.pmod(F.xxhash64("doc_id", "line"), F.lit(max(n_lines, 1))) < sample_size
        )
        .groupBy(*_HASH_COLUMNS)
        .count()
        .filter(F.col("count") >= _HOT_KEY_SAMPLE_THRESHOLD)
        .orderBy(F.desc("count"), *_HASH_COLUMNS)
        .limit(sample_size // _HOT_KEY_SAMPLE_THRESHOLD)
    )
    hash_docs = (
        lines.join(F.broadcast(hot_hashes), _HASH_COLUMNS, "semi")
        .select(*_HASH_COLUMNS, "doc_id")
        .distinct()
    )
    totals = F.struct(F.max("doc_id").alias("keeper"), F.count("*").alias("n_docs"))
    return hash_docs.groupBy(*_HASH_COLUMNS).agg(totals.alias("heavy"))
