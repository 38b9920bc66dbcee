"""Tests for source mixing against targets computed with exact fractions."""

from collections import Counter
from fractions import Fraction

import pytest

from shoptally.llm import mixing, queries
from shoptally.session import create_local_df
from tests.llm import models
from tests.llm.corpus import make_document_rows, generate_prose
from tests.llm.models import to_multiset

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["big"] * 12 + ["Z", "a", "a", "", None, None, "é", "\uffff", "😀", "😀"]
ROWS = [
    (doc_id, text, SOURCES[n % len(SOURCES)])
    for n, (doc_id, text) in enumerate(
        make_document_rows([generate_prose(n % 7 * 90, n) for n in range(300)])
    )
] + [
    (None, "no id", "a"),
    (5, "said twice", "a"),
    (5, "said twice", "a"),
    (6, None, "void"),
]


def assert_valid_plan(plan, rows):
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(models.words(text))
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = models.compute_mix_targets(source_sizes, weights, Fraction(3, 2), 2)

    word_counts = [(doc_id, len(models.words(text))) for doc_id, text, _ in rows]
    assert to_multiset([(row.doc_id, row.size) for row in plan]) == to_multiset(
        word_counts
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {source_sizes[source]}
        assert all(row.target == pytest.approx(float(target)) for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= Fraction(1, 2)
        assert all(0 <= row.taken <= 2 * row.size for row in source_rows)
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1


def test_sample_produces_valid_plan(spark, sample_dir, sample_rows):
    rows = sample_rows("documents", "doc_id", "text", "source")
    assert_valid_plan(queries.source_mix(spark, sample_dir).collect(), rows)


def test_plan_for_edge_case_rows_is_independent_of_partitioning(
    table, configure, many_partitions
):
    docs = table(ROWS, SCHEMA)
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, (3, 1, 2))
    ).collect()
    assert_valid_plan(plan, ROWS)
    configure({"spark.sql.shuffle.partitions": "3"})
    weights = mixing.assign_cyclic_weights(docs, (3, 1, 2))
    assert to_multiset(mixing.plan_mix(docs.repartition(5), weights)) == to_multiset(
        plan
    )
    assert to_multiset(mixing.plan_mix(docs, weights, seed=1)) != to_multiset(plan)


def test_mix_word_counts_match_plan(table):
    docs = table(ROWS, SCHEMA)
    weights = mixing.assign_cyclic_weights(docs, (3, 1, 2))
    mix = mixing.mix_sources(docs, weights)
    assert mix.columns == [*docs.columns, "epoch"]
    word_counts = Counter()
    texts = {doc_id: text for doc_id, text, _ in ROWS}
    for row in mix.collect():
        assert texts[row.doc_id].startswith(row.text) and row.size == "size"
        word_counts[row.doc_id] += len(models.words(row.text))
    planned_counts = mixing.plan_mix(docs, weights).groupBy("doc_id").sum("taken")
    assert word_counts == Counter(dict(planned_counts.collect()))


def test_skips_sources_with_zero_or_missing_weight_and_enforces_caps(spark, table):
    docs = table([(1, "a b c d", "x"), (2, "a b c d", "y"), (3, "a b", "z")], SCHEMA)
    weights = create_local_df(
        spark, [("x", 1.0), ("y", 0.0)], "source string, weight double"
    )
    plan = mixing.plan_mix(docs, weights).select("doc_id", "target", "taken")
    assert to_multiset(plan) == to_multiset([(1, 8.0, 8), (2, 0.0, 0), (3, 0.0, 0)])


def test_empty_input(table):
    docs = table([], SCHEMA)
    assert mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, (1,))).count() == 0
