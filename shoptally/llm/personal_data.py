"""Detect personal data (PII) by bootstrapping from high-precision seed matches.

Emails, IP addresses, card numbers and international phone numbers are the seeds. Their context words
become lexical patterns, and patterns and identifiers form a bipartite graph. Confidence propagates
iteratively over it: a pattern is trusted if its identifiers agree on one kind, and a trusted pattern
labels the new identifiers it matches, which in turn provide evidence for more patterns.
Uses only built-in Spark functions.
"""

from __future__ import annotations

from itertools import count, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptally.llm.frames import save
from shoptally.llm.spans import Detector, find_spans
from shoptally.operators.joins import skew_aware_join
from shoptally.scratch import save_with_metrics

_CONTEXT_CHARS = 48

# Weight of an unlabeled identifier as evidence against a pattern; one of another kind has weight 1.
_UNKNOWN_WEIGHT = 0.25
# Failure pseudocount for every pattern, so that a few chance matches cannot give high confidence.
_PRIOR_FAILURES = 2


def _has_valid_octets(match: Column) -> Column:
    octets = F.split(match, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card_number(match: Column) -> Column:
    reversed_digits = F.split(F.reverse(_extract_digits(match)), "").cast("array<int>")
    weighted_digits = F.transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    digit_sums = F.transform(
        weighted_digits, lambda n: F.when(n > 9, n - 9).otherwise(n)
    )
    luhn_sum = F.aggregate(digit_sums, F.lit(0), lambda acc, n: acc + n)
    return F.when(
        F.length(_extract_digits(match)).between(12, 19), luhn_sum % 10 == 0
    ).otherwise(False)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


# Possessive quantifiers and lookbehinds ensure linear time and constant stack depth on any input.
SEED_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clues=["@"],
    ),
    Detector(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _has_valid_octets
    ),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, ["+"]),
)

# Matches any potential identifier: grouped digits, or a token containing a digit, @ or _.
_CANDIDATE_DETECTOR = Detector(
    "candidate",
    r"(?<![\w@.+-])(?:\(?[0-9]++(?:\)?[\x20./-]\(?[0-9]++)++(?![\w@])"
    r"|(?=[A-Za-z.+-]*+[0-9@_])[\w@]++(?:[.+-]++[\w@]++|:++[0-9a-f]++)*+)",
    lambda match: F.length(match) >= 6,
    tuple("0123456789@_"),
)


def find_personal_data(
    docs: DataFrame, min_confidence: float = 0.7, steps: int | None = None
) -> DataFrame:
    """Return `doc_id`, `kind`, `start`, `end` and `confidence` for each detected PII span.

    Seeds are reported with their own kind and confidence 1. Every occurrence of a discovered
    identifier is reported as `likely_<kind>` with the confidence of its best pattern, which is at
    least `min_confidence`. Confidence decays with each hop from a seed to prevent semantic drift.
    Bootstrapping stops when the state (identifiers, kinds and confidences) repeats, or after at
    most `steps` iterations if given.

    Null and empty texts produce no spans. Rows with the same id, including null, are treated as one
    document, and duplicate texts add no evidence.
    """
    mentions = save(_find_mentions(docs))
    seeds = mentions.filter("seed").withColumn("confidence", F.lit(1.0))
    edges = save(
        mentions.select(
            "instance", F.explode("patterns").alias("pattern"), "kind", "seed"
        )
        .groupBy("instance", "pattern")
        .agg(F.expr("min(if(seed, kind, NULL)) AS seed_kind"))
    )
    learned_instances = seeds.select("instance", "kind", "confidence").limit(0)
    seen_states = {(0, None)}
    digest_sql = "bit_xor(xxhash64(instance, kind, confidence))"
    for _ in islice(count(), steps):
        trusted_patterns = _score_patterns(edges, learned_instances).filter(
            F.col("confidence") >= min_confidence
        )
        scored_instances = _score_instances(edges, trusted_patterns)
        learned_instances, metrics = save_with_metrics(
            save, scored_instances, n="count(*)", digest=digest_sql
        )
        # Labels can oscillate between kinds forever, so check all previous states, not just the last.
        if (state := (metrics["n"], metrics["digest"])) in seen_states:
            break
        seen_states.add(state)

    discovered = (
        mentions.filter("NOT seed")
        .drop("kind")
        .join(learned_instances, "instance")
        .withColumn("kind", F.concat(F.lit("likely_"), "kind"))
    )
    return seeds.unionByName(discovered).select(
        "doc_id", "kind", "start", "end", "confidence"
    )


def _find_mentions(docs: DataFrame) -> DataFrame:
    """Return seed spans and candidates that overlap no seed, with hashed values and context patterns."""
    spans = find_spans(docs, [*SEED_DETECTORS, _CANDIDATE_DETECTOR], _CONTEXT_CHARS)
    is_seed = F.col("kind") != _CANDIDATE_DETECTOR.kind
    doc_window = Window.partitionBy("doc_id")
    prev_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_seed = (prev_seed_end > F.col("start")) | (next_seed_start < F.col("end"))
    return (
        spans.withColumns(
            {"seed": is_seed, "overlapping": F.coalesce(overlaps_seed, F.lit(False))}
        )
        .filter("seed OR NOT overlapping")
        .withColumns(
            {"instance": F.xxhash64(F.lower("value")), "patterns": _context_patterns()}
        )
        .select("doc_id", "kind", "start", "end", "seed", "instance", "patterns")
    )


def _context_patterns() -> Column:
    """Hash a span's same-line contexts: one word before, two before, one on each side, and two after."""

    def tokenize(text: Column) -> Column:
        return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)

    words_before = F.reverse(tokenize(F.substring_index("before", "\n", -1)))
    words_after = tokenize(F.substring_index("after", "\n", 1))
    placeholder, space = F.lit(" _ "), F.lit(" ")
    templates = [
        (F.get(words_before, 0), placeholder),
        (F.get(words_before, 1), space, F.get(words_before, 0), placeholder),
        (F.get(words_before, 0), placeholder, F.get(words_after, 0)),
        (placeholder, F.get(words_after, 0), space, F.get(words_after, 1)),
    ]
    patterns = F.array_compact(
        F.array(*(F.concat(*template) for template in templates))
    )
    return F.transform(patterns, lambda pattern: F.xxhash64(pattern))


def _score_patterns(edges: DataFrame, learned_instances: DataFrame) -> DataFrame:
    """Return each pattern's top kind, with a confidence based on agreement among its distinct identifiers."""
    votes = edges.join(learned_instances, "instance", "left").selectExpr(
        "pattern",
        "coalesce(seed_kind, kind) AS kind",
        "if(seed_kind IS NULL, confidence, 1D) AS confidence",
    )
    kinds = [detector.kind for detector in SEED_DETECTORS]
    vote_totals = votes.groupBy("pattern").agg(
        *(
            F.expr(f"sum(if(kind = '{kind}', confidence, 0)) AS {kind}")
            for kind in kinds
        ),
        F.expr(
            f"sum(if(kind IS NULL, {_UNKNOWN_WEIGHT}D, 1D)) + {_PRIOR_FAILURES} AS trials"
        ),
    )
    # Round so that Spark's floating-point summation order cannot flip a result at the threshold.
    scores = (
        F.struct(
            F.expr(f"round({kind} / trials, 6) AS confidence"),
            F.lit(kind).alias("kind"),
        )
        for kind in kinds
    )
    return vote_totals.select("pattern", F.greatest(*scores).alias("best")).select(
        "pattern", "best.*"
    )


def _score_instances(edges: DataFrame, trusted_patterns: DataFrame) -> DataFrame:
    """Return non-seed identifiers matched by trusted patterns, with the best pattern's kind and confidence."""
    return (
        skew_aware_join(
            edges.filter("seed_kind IS NULL"), trusted_patterns, ["pattern"]
        )
        .groupBy("instance")
        .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        .select("instance", "best.kind", "best.confidence")
    )
