"""Tests for line deduplication against a brute-force reference implementation."""

from shoptally.llm import lines, queries
from tests.llm import models
from tests.llm.corpus import generate_random_texts, make_document_rows, generate_prose
from tests.llm.models import to_multiset

SHARED_LINE = generate_prose(10, seed=1)


def test_sample_matches_reference(spark, sample_dir, sample_rows):
    expected = models.remove_shared_lines(sample_rows("documents", "doc_id", "text"))
    assert to_multiset(queries.line_dedup(spark, sample_dir)) == to_multiset(
        models.hash_last_column(expected)
    )


def test_edge_case_texts_and_frequent_line_match_reference(table, many_partitions):
    boundary_lines = [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "😀" * 39,
        "\xa0" + SHARED_LINE,
        f"\t{SHARED_LINE.upper()} \r",
    ]
    rare_lines = [generate_prose(9, seed) for seed in range(100, 400)]
    texts = generate_random_texts(
        [SHARED_LINE] * 150 + boundary_lines * 5 + rare_lines + [""], 300, 12, "\n"
    )
    rows = make_document_rows(
        [*texts, "\n".join([SHARED_LINE, "short", rare_lines[0]] * 3000)]
    )
    assert to_multiset(lines.dedup_lines(table(rows))) == to_multiset(
        models.remove_shared_lines(rows)
    )


def test_dedup_requires_five_documents_and_keeps_all_occurrences_in_last(table):
    rows = [(n, f"{SHARED_LINE}\nown {n}\n{SHARED_LINE}") for n in range(5)]
    assert lines.build_keep_bitmaps(table(rows[:4])).count() == 0
    assert to_multiset(lines.dedup_lines(table(rows))) == to_multiset(
        [*((n, 3, 2, f"own {n}") for n in range(4)), (4, 3, 0, rows[4][1])]
    )


def test_bitmap_stores_only_blocks_with_removed_lines(table):
    rows = [(1, "\n" * 130 + SHARED_LINE), (2, SHARED_LINE)]
    [bitmap] = lines.build_keep_bitmaps(table(rows), min_docs=2).collect()
    assert tuple(bitmap) == (1, 1, {2: ~0b100})


def test_duplicate_rows_count_once_and_null_id_sorts_first(table):
    assert lines.build_keep_bitmaps(table([(1, SHARED_LINE)] * 6)).count() == 0
    rows = [(None, SHARED_LINE), (1, SHARED_LINE), (1, SHARED_LINE), (2, SHARED_LINE)]
    assert to_multiset(lines.dedup_lines(table(rows), min_docs=3)) == to_multiset(
        [(None, 1, 1, ""), (1, 1, 1, ""), (1, 1, 1, ""), (2, 1, 0, SHARED_LINE)]
    )


def test_preserves_other_columns_and_null_texts(table):
    docs = table([(1, f"a\n{SHARED_LINE}"), (2, SHARED_LINE), (3, None)])
    result = lines.drop_duplicate_lines(docs, min_docs=2)
    assert result.columns == docs.columns
    assert to_multiset(result) == to_multiset(
        table([(1, "a"), (2, SHARED_LINE), (3, None)])
    )


def test_empty_input(table):
    assert lines.dedup_lines(table([])).count() == 0
