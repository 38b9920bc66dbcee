"""Tests for De Bruijn substring deduplication against a reference that counts every window."""

import pytest

from shoptally.llm import queries, substrings
from shoptally.llm.frames import select_texts
from shoptally.session import create_local_df
from tests.llm import models
from tests.llm.corpus import (
    generate_random_texts,
    replace_words,
    make_document_rows,
    generate_prose,
)
from tests.llm.models import to_multiset

PASSAGE = generate_prose(80, seed=1)


def test_sample_matches_reference(spark, sample_dir, sample_rows):
    expected = models.remove_duplicate_substrings(
        sample_rows("documents", "doc_id", "text"), 35
    )
    assert to_multiset(queries.substring_dedup(spark, sample_dir)) == to_multiset(
        models.hash_last_column(expected)
    )


@pytest.mark.parametrize(("window", "n_words"), [(2, 70), (5, 6), (12, 2)])
def test_handles_graphs_with_many_branches_and_cycles(table, window, n_words):
    rows = make_document_rows(
        generate_random_texts([f"w{n}" for n in range(n_words)], 120, 60, " ")
    )
    result = substrings.remove_repeated_spans(table(rows), window)
    assert to_multiset(result) == to_multiset(
        models.remove_duplicate_substrings(rows, window)
    )


def test_handles_duplicates_shared_passages_cycles_and_overlapping_excerpts(
    table, many_partitions
):
    source_words = generate_prose(400, 2).split()
    texts = [
        *(
            f"{generate_prose(n % 5, n)}\n{PASSAGE}\t{generate_prose(n % 3, -n)}"
            for n in range(100, 160)
        ),
        *(replace_words(generate_prose(300, 3), 3, n) for n in range(5)),
        *(" ".join(source_words[n : n + 45 + n % 17]) for n in range(0, 350, 13)),
        *(
            "la " * 35,
            "lo " * 36,
            "tic tac " * 30,
            f"{generate_prose(40, 4)} x {generate_prose(40, 4)}",
        ),
        *(
            generate_prose(34, 5),
            generate_prose(34, 5),
            generate_prose(35, 6),
            generate_prose(35, 6),
            generate_prose(35, 6).upper(),
        ),
    ]
    rows = make_document_rows(texts)
    rows += rows[58:62]
    result = substrings.remove_repeated_spans(table(rows), 35)
    assert to_multiset(result) == to_multiset(
        models.remove_duplicate_substrings(rows, 35)
    )


def test_finds_maximal_spans_with_null_ids_and_duplicate_rows(table):
    rows = [
        (None, f"a b {PASSAGE}"),
        (1, f"{PASSAGE} c"),
        (2, generate_prose(60, 2)),
        (2, generate_prose(60, 2)),
    ]
    spans = substrings.find_repeated_spans(table(rows))
    assert to_multiset(spans) == to_multiset([(None, 2, 82), (1, 0, 80), (2, 0, 60)])


def test_path_with_unique_word_sequence_fails_verification(spark, table):
    texts = select_texts(table([(1, "a b c d"), (2, "a  b\nc x"), (3, "a b y d")]))
    paths = create_local_df(
        spark, [(n, 0, 1) for n in (1, 2, 3)], "doc_id long, start int, end int"
    )
    assert to_multiset(substrings._verify_paths(texts, paths, window=3)) == to_multiset(
        [(1, 0, 3), (2, 0, 3)]
    )


def test_empty_input(table):
    assert substrings.remove_repeated_spans(table([])).count() == 0
