"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = "ka lo mi ne ru sa ti vo zé ña Bu De".split()

# Column names that the operators use internally, or that require quoting in Spark.
CONFLICTING_COLUMN_NAMES = (
    "row key keep size line start end kind count noted_id kept verdict component n_hit range taken"
    " host content a.b"
).split()


def generate_prose(n_words: int, seed: int) -> str:
    """Generate random text that is unlikely to share long word sequences across seeds."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 6))) for _ in range(n_words)
    )


def replace_words(text: str, n_edits: int, seed: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def generate_random_texts(
    vocabulary: list[str], n_texts: int, max_tokens: int, separator: str = ""
) -> list[str]:
    """Generate random texts from a small vocabulary, so that every kind of overlap occurs."""
    rng = random.Random(n_texts)
    return [
        separator.join(rng.choices(vocabulary, k=rng.randint(0, max_tokens)))
        for _ in range(n_texts)
    ]


def make_document_rows(texts: list[str | None]) -> Rows:
    """Build rows from `texts` plus edge cases, with ids that start negative and exceed 32 bits."""
    edge_cases = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "\n\n",
        "one",
        "ONE",
        "nul\x00byte nul\x00byte\x00 \x1c\x85\xa0\u2028 İ ß 😀😀 É é",
        "x" * 100_000,
        generate_prose(30_000, seed=-1),
    ]
    return [
        ((n - 3) * 1_000_000_007, text) for n, text in enumerate([*texts, *edge_cases])
    ]
