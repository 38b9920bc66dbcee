"""Tests for MinHash near-duplicate grouping against an all-pairs reference implementation."""

import random

import pytest

from shoptally.llm import near_duplicates, queries
from shoptally.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    group_near_duplicates,
)
from shoptally.llm.stars import connected_components
from shoptally.session import create_local_df
from tests.llm import models
from tests.llm.corpus import replace_words, make_document_rows, generate_prose
from tests.llm.models import to_multiset


def test_sample_matches_reference(spark, sample_dir, sample_rows):
    expected = models.near_duplicates(
        sample_rows("documents", "doc_id", "text"), width=4
    )
    assert to_multiset(queries.near_duplicates(spark, sample_dir)) == to_multiset(
        expected
    )


def test_edit_chains_shared_prefixes_and_borderline_groups_match_reference(table):
    edit_chain = [generate_prose(150, 1)]
    for step in range(25):
        edit_chain.append(replace_words(edit_chain[-1], 2, step))
    random.Random(0).shuffle(edit_chain)
    borderline = [
        replace_words(generate_prose(120, 2), 1 + n % 3, n) for n in range(120)
    ]
    shared_prefix_texts = [
        f"{generate_prose(80, 3)} {generate_prose(4 + n % 40, 100 + n)}"
        for n in range(150)
    ]
    variants = [text + " more" for text in shared_prefix_texts[::7]]
    short_texts = [
        "a b",
        "A  B",
        "a b c",
        "a b c d e",
        "a b c d e f",
        "a a a a a a",
        "a " * 9,
    ]
    rows = make_document_rows(
        [
            *edit_chain,
            *borderline,
            *shared_prefix_texts,
            *variants,
            *short_texts,
            *[generate_prose(40, 4)] * 60,
        ]
    )
    assert to_multiset(group_near_duplicates(table(rows))) == to_multiset(
        models.near_duplicates(rows, width=5)
    )


def test_groups_pairs_at_similarity_threshold_but_not_below(table):
    texts = [
        generate_prose(size + 3, seed)
        for seed in range(200)
        for size in (100, 80 - seed % 2)
    ]
    result = group_near_duplicates(
        table(list(enumerate(texts))), MinHash(shingle_words=4)
    )
    assert to_multiset(result.filter("NOT kept").select("doc_id")) == to_multiset(
        [(n,) for n in range(1, 400, 4)]
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of distinct candidate pairs passed to each `_confirm` call."""
    original_confirm = near_duplicates._confirm
    pair_counts = []

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    return pair_counts


def test_prunes_below_threshold_candidates_in_borderline_group(table, compared):
    rows = [
        (n, replace_words(generate_prose(150, 1), 3 - n % 3, n)) for n in range(900)
    ]
    assert to_multiset(group_near_duplicates(table(rows))) == to_multiset(
        models.near_duplicates(rows, width=5)
    )
    assert sum(compared[1:]) < 5 * len(rows)


def test_large_groups_require_few_comparisons_per_document(table, compared):
    variants = [replace_words(generate_prose(200, 1), 1, n) for n in range(1500)]
    shared_prefix_texts = [
        f"{generate_prose(70, 2)} {generate_prose(30, 100 + n)}" for n in range(1500)
    ]
    groups = group_near_duplicates(
        table(list(enumerate(variants + shared_prefix_texts)))
    )
    assert groups.filter("kept").count() == 1501
    assert sum(compared) < 12 * 3000


def test_drop_preserves_columns_and_handles_null_and_duplicate_ids(table):
    text = generate_prose(100, 1)
    docs = table(
        [
            *((n, text) for n in (None, 1, 1, 2)),
            (3, replace_words(text, 1, 1)),
            (4, None),
        ]
    )
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        docs.filter("coalesce(doc_id, 0) NOT IN (2, 3)")
    )


def test_heavily_duplicated_rows_are_compared_once(table):
    text = generate_prose(100, 1)
    groups = group_near_duplicates(
        table([(1, text), (2, replace_words(text, 1, 1))] * 1000)
    )
    assert to_multiset(groups) == to_multiset(
        [(1, 96, 1, True), (2, 96, 1, False)] * 1000
    )


def test_empty_input(table):
    assert group_near_duplicates(table([])).count() == 0


def test_connected_components_finds_min_node_in_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(500, 700)),
        (7, 7),
        (800, 800),
    ]
    roots = dict(
        connected_components(
            create_local_df(spark, edges * 2, "a long, b long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 700), 999], 500
    )
