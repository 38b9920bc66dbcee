"""Tests that compare winnowing-based decontamination with a brute-force sliding window search."""

import pytest
from pyspark.sql import functions as F

from shoptally.llm import decontamination, queries
from tests.llm import models
from tests.llm.corpus import generate_random_texts, make_document_rows, generate_prose
from tests.llm.models import to_multiset

ITEMS_SCHEMA = "item_id long, text string"
ITEM_TEXT = generate_prose(30, seed=1)


def test_contamination_matches_reference_on_sample_data(spark, sample_dir, sample_rows):
    reference_rows = models.compute_contamination(
        sample_rows("documents", "doc_id", "text"),
        sample_rows("benchmark", "item_id", "text"),
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            ids.count(",") + bool(ids),
            models.sha256(ids),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in reference_rows
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(
        queries.benchmark_contamination(spark, sample_dir)
    ) == to_multiset(expected)


@pytest.mark.parametrize("gram", [1, 6, 10])
def test_finds_every_window_in_repetitive_and_edge_case_text(table, gram):
    rows = make_document_rows(generate_random_texts(["a ", "B,", "b-", "é\n"], 150, 60))
    items = list(
        enumerate(
            t
            for t in generate_random_texts(["a ", "b ", "É ", "é "], 60, 40)
            if len(t) > 8
        )
    )
    items += [(None, "a " * 10), (100, None), (101, "?!"), (102, "One"), (102, "One")]
    result = decontamination.find_contamination(
        table(rows), table(items, ITEMS_SCHEMA), gram=gram
    )
    actual = result.select("doc_id", "n_words", "n_hit", F.array_join("item_ids", ","))
    assert to_multiset(actual) == to_multiset(models.compute_contamination(rows, items))


def test_ignores_nine_word_overlap_and_reports_one_span_per_longer_run(table):
    tokens = ITEM_TEXT.split()
    docs = table(
        [
            (1, " ".join(tokens[5:14])),
            (2, " ".join(["x", *tokens[3:28], "y", *tokens[:10]])),
        ]
    )
    result = decontamination.find_contamination(
        docs, table([(7, ITEM_TEXT)], ITEMS_SCHEMA)
    )
    assert dict(result.select("doc_id", "spans").collect()) == {
        1: [],
        2: [(1, 26), (27, 37)],
    }


def test_common_phrase_does_not_pair_docs_and_items_without_a_shared_window(
    table, monkeypatch
):
    def make_text_with_phrase(seed):
        return f"{generate_prose(6, seed)} which of the following is not true of the {generate_prose(6, -seed)}"

    original_extend = decontamination._extend
    match_counts = []

    def extend_spy(matches):
        match_counts.append(matches.count())
        return original_extend(matches)

    monkeypatch.setattr(decontamination, "_extend", extend_spy)
    items = [(n, make_text_with_phrase(n)) for n in range(1, 301)]
    rows = [(n, make_text_with_phrase(n)) for n in range(291, 591)]
    result = decontamination.find_contamination(table(rows), table(items, ITEMS_SCHEMA))
    actual = result.select("doc_id", "n_words", "n_hit", F.array_join("item_ids", ","))
    assert to_multiset(actual) == to_multiset(models.compute_contamination(rows, items))
    assert match_counts[0] < 5 * len(rows)


def test_drop_contaminated_preserves_columns_and_handles_null_and_duplicate_ids(table):
    docs = table(
        [
            (None, ITEM_TEXT),
            (1, ITEM_TEXT),
            (1, ITEM_TEXT),
            (2, "clean"),
            (2, "clean"),
            (3, None),
        ]
    )
    clean_docs = decontamination.drop_contaminated(
        docs, table([(7, ITEM_TEXT)], ITEMS_SCHEMA)
    )
    assert to_multiset(clean_docs) == to_multiset(docs.filter("doc_id >= 2"))


def test_handles_empty_tables(table):
    assert (
        decontamination.find_contamination(
            table([]), table([(7, ITEM_TEXT)], ITEMS_SCHEMA)
        ).count()
        == 0
    )
    [row] = decontamination.find_contamination(
        table([(1, ITEM_TEXT)]), table([], ITEMS_SCHEMA)
    ).collect()
    assert tuple(row) == (1, 30, 0, [], [])
