"""Find regex matches and their offsets using built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptally.llm.frames import join_on_doc_id, select_texts


@dataclass(frozen=True)
class Detector:
    """A rule for one kind of span: leftmost non-overlapping matches of `regex` that pass `accept`.

    `regex` must not match the empty string. If `clues` are given, only texts containing one of
    these substrings are searched. This prefilter skips the slower regex for most texts.
    """

    kind: str
    regex: str
    accept: Callable[[Column], Column] | None = None
    clues: Sequence[str] = ()


def find_spans(
    docs: DataFrame, detectors: Sequence[Detector], context: int = 0
) -> DataFrame:
    """Return one row per span: `doc_id`, `kind`, `start`, `end`, `value`, `before` and `after`.

    Offsets are zero-based code points, and `end` is exclusive. `before` and `after` contain up to
    `context` code points, stopping at adjacent matches of the same kind. Only the matches are
    shuffled, and the result is partitioned by `doc_id`. Spans from duplicate rows are deduplicated.
    """
    match_exprs = F.array(
        *(_split_on_matches(F.col("text"), detector) for detector in detectors)
    )
    hits = select_texts(docs).select(
        "doc_id", F.xxhash64("text").alias("version"), F.inline(match_exprs)
    )
    explode_expr = (
        "posexplode(arrays_zip(matches, gaps, later_gaps)) AS (number, piece)"
    )
    matches = (
        hits.filter("matches IS NOT NULL")
        .withColumn("later_gaps", F.slice("gaps", 2, F.size("matches")))
        .selectExpr("doc_id", "version", "kind", explode_expr)
        .filter("piece.matches IS NOT NULL")
        .select(
            "doc_id",
            "version",
            "kind",
            "number",
            F.col("piece.matches").alias("value"),
            (F.length("piece.gaps") + F.length("piece.matches")).alias("advance"),
            F.right("piece.gaps", F.lit(context)).alias("before"),
            F.left("piece.later_gaps", F.lit(context)).alias("after"),
        )
    )
    cumulative_window = Window.partitionBy("doc_id", "version", "kind").orderBy(
        "number"
    )
    accept_conditions = [
        F.when(F.col("kind") == detector.kind, detector.accept(F.col("value")))
        for detector in detectors
        if detector.accept
    ]
    return (
        matches.repartition("doc_id")
        .distinct()
        .withColumn("end", F.sum("advance").over(cumulative_window))
        .withColumn("start", F.col("end") - F.length("value"))
        .filter(F.coalesce(*accept_conditions, F.lit(True)))
        .select("doc_id", "kind", "start", "end", "value", "before", "after")
    )


def summarize_spans(
    docs: DataFrame, spans: DataFrame, base_detectors: Sequence[Detector]
) -> DataFrame:
    """Return `doc_id`, `n_<kind>` per base kind, `base_sha256` and `spans` for each row of `docs`.

    `spans` is a comma-separated list of all spans as kind:start:end, sorted by start and then by
    `base_detectors` order. `base_sha256` is the digest of that list restricted to the base kinds.
    """
    kinds = [detector.kind for detector in base_detectors]
    kind_rank = F.array_position(
        F.array_append(F.lit(kinds), F.col("kind")), F.col("kind")
    )
    entry = F.struct(
        "start", kind_rank, F.concat_ws(":", "kind", "start", "end").alias("label")
    )

    def concat_sorted_labels(entries: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(entries))["label"], ",")

    summary = spans.groupBy("doc_id").agg(
        *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in kinds),
        concat_sorted_labels(F.when(F.col("kind").isin(kinds), entry)).alias("base"),
        concat_sorted_labels(entry).alias("spans"),
    )
    return join_on_doc_id(select_texts(docs).select("doc_id"), summary).select(
        "doc_id",
        *(F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in kinds),
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )


def _split_on_matches(text: Column, detector: Detector) -> Column:
    """Split text into matches and gaps, whose cumulative lengths give the offsets; null if no match."""
    passes_prefilter = F.lit(not detector.clues)
    for substring in detector.clues:
        passes_prefilter |= text.contains(substring)
    match_struct = F.struct(
        F.lit(detector.kind).alias("kind"),
        F.regexp_extract_all(text, F.lit(detector.regex), 0).alias("matches"),
        F.split(text, detector.regex).alias("gaps"),
    )
    return F.when(passes_prefilter & text.rlike(detector.regex), match_struct)
