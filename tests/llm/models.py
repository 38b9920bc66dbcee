"""Brute-force reference implementations of the text operators in plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame

from tests.llm.corpus import Rows

WHITESPACE = " \t\n\x0b\x0c\r"


def to_multiset(rows: DataFrame | list[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(sequence: list[str], size: int) -> list[tuple]:
    return [tuple(sequence[i : i + size]) for i in range(len(sequence) - size + 1)]


def compute_rule_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(sliding_windows(tokens, 3))
    repeated_positions = {
        i + n
        for i, w in enumerate(sliding_windows(tokens, 3))
        if trigram_counts[w] > 1
        for n in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def near_duplicates(rows: Rows, width: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        tokens = words(lower(text))
        shingles[doc_id] = (
            set(sliding_windows(tokens, min(width, len(tokens)))) if tokens else set()
        )
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        n_shared = 0 if clusters[a] is clusters[b] else len(shingles_a & shingles_b)
        if n_shared and 100 * n_shared >= 80 * (
            len(shingles_a) + len(shingles_b) - n_shared
        ):
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return [
        (i, len(shingles[i]), min(clusters[i]), i == min(clusters[i])) for i, _ in rows
    ]


def compute_contamination(rows: Rows, items: Rows, window: int = 10) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in sliding_windows(
            tokens := tokenize(text), max(1, min(window, len(tokens)))
        ):
            item_ids_by_ngram[ngram].add(item_id)
    results = []
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        tokens = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for i, ngram in enumerate(sliding_windows(tokens, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(i, i + size))
                    item_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                ",".join(sorted(map(str, item_ids - {None}))),
            )
        )
    return results


def _passes_luhn_check(match: re.Match) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PERSONAL_DATA_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: all(int(octet) <= 255 for octet in match[0].split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _passes_luhn_check),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(re.findall("[0-9]", match[0])) <= 15,
    ),
}


def find_base_spans(rows: Rows, patterns: dict) -> list[tuple]:
    results = []
    for doc_id, text in rows:
        spans = [
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (regex, is_valid)) in enumerate(patterns.items())
            if text and (kind != "email" or "@" in text)
            for match in re.finditer(regex, text)
            if is_valid(match)
        ]
        counts = (
            sum(span[1] == rank for span in spans) for rank in range(len(patterns))
        )
        results.append(
            (doc_id, *counts, sha256(",".join(span[2] for span in sorted(spans))))
        )
    return results


def compute_mix_targets(
    sizes: dict, weights: dict, budget_fraction: Fraction, max_epochs: int
) -> dict:
    targets, budget, uncapped = {}, budget_fraction * sum(sizes.values()), dict(weights)
    while uncapped:
        allocations = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        capped = [
            source
            for source in uncapped
            if allocations[source] > max_epochs * sizes[source]
        ]
        if not capped:
            return targets | allocations
        for source in capped:
            targets[source] = max_epochs * sizes[source]
            budget -= targets[source]
            del uncapped[source]
    return targets


def remove_duplicate_substrings(rows: Rows, window: int) -> list[tuple]:
    ngram_counts = Counter(
        ngram for _, text in rows for ngram in sliding_windows(words(text), window)
    )
    results = []
    for doc_id, text in rows:
        tokens, removed_positions = words(text), set()
        for i, ngram in enumerate(sliding_windows(tokens, window)):
            if ngram_counts[ngram] > 1:
                removed_positions.update(range(i, i + window))
        deduped_text = " ".join(
            word for i, word in enumerate(tokens) if i not in removed_positions
        )
        results.append((doc_id, len(tokens), len(removed_positions), deduped_text))
    return results


def remove_shared_lines(
    rows: Rows, min_chars: int = 40, min_docs: int = 5
) -> list[tuple]:
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[lower(line.strip(WHITESPACE))].add(doc_id)

    def should_keep(doc_id: int, line: str) -> bool:
        key = lower(line.strip(WHITESPACE))
        return (
            len(key) < min_chars
            or len(doc_ids_by_line[key]) < min_docs
            or doc_id == max(doc_ids_by_line[key])
        )

    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return results


def hash_last_column(rows: list[tuple]) -> list[tuple]:
    """Replace the last value of each row with its SHA-256 digest."""
    return [(*row[:-1], sha256(row[-1])) for row in rows]
