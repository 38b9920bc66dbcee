"""Tests for quality rules against a brute-force reference, and for scoring on held-out labels."""

import random
import string

import numpy as np
import pytest

from shoptally.llm import quality, queries
from shoptally.llm.frames import read_table
from tests.llm import models
from tests.llm.corpus import generate_random_texts, make_document_rows, generate_prose
from tests.llm.models import to_multiset

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
NEUTRAL = np.zeros(16)


def generate_gibberish(seed):
    """Generate synthetic text made of 150 random alphanumeric tokens."""
    rng = random.Random(seed)
    alphabet = string.ascii_lowercase + string.digits
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 10))) for _ in range(150)
    )


def test_rule_counts_match_reference_on_sample(spark, sample_dir, sample_rows):
    expected = [
        (i, *models.compute_rule_counts(t))
        for i, t in sample_rows("documents", "doc_id", "text")
    ]
    assert to_multiset(
        queries.quality_rules(spark, sample_dir).drop("kept", "score")
    ) == to_multiset(expected)


def test_rule_counts_match_reference_on_edge_case_rows(table):
    texts = generate_random_texts(
        ["a ", "b ", "a\n", "\n", " \n", "é#", "<&>", "\r"], 200, 150
    )
    rows = [
        *make_document_rows([*texts, generate_prose(49, 1), generate_prose(50, 1)]),
        (None, "a"),
        (1, "b"),
        (1, "b"),
    ]
    expected = [
        (i, *(counts := models.compute_rule_counts(t)), not counts[-1], 0.0)
        for i, t in rows
    ]
    assert to_multiset(quality.score_quality(table(rows), NEUTRAL)) == to_multiset(
        expected
    )


def test_predicts_held_out_labels(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    trusted = quality.select_trusted_documents(docs, labels.filter("doc_id % 2 = 0"))
    scored = quality.score_quality(docs, quality.fit_log_ratios(trusted, docs))
    held_out = scored.filter("NOT base_failed").join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = (
        held_out.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    keep_rate_by_label = dict(keep_rates.collect())
    assert keep_rate_by_label[1] >= 0.99 and keep_rate_by_label[0] <= 0.05


def test_keeps_trusted_document_despite_many_unlabelled_duplicates(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    trusted = quality.select_trusted_documents(docs, labels)
    trusted_doc = (
        trusted.filter("length(text) BETWEEN 1000 AND 2000").orderBy("doc_id").limit(1)
    )
    duplicates = trusted_doc.selectExpr("explode(sequence(-500, -1)) AS doc_id", "text")
    log_ratios = quality.fit_log_ratios(
        trusted, docs.select("doc_id", "text").union(duplicates)
    )
    assert quality.score_quality(trusted_doc, log_ratios).first().kept


def test_large_duplicate_groups_are_classified_like_single_documents(
    spark, sample_dir, table
):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    trusted = quality.select_trusted_documents(docs, labels)
    group_size = docs.count()
    trusted_text = (
        trusted.filter("length(text) BETWEEN 1000 AND 2000")
        .orderBy("doc_id")
        .first()
        .text
    )
    rows = [(-1, f"{trusted_text} word{n}") for n in range(group_size)] + [
        (-2, generate_gibberish(0))
    ] * group_size
    duplicates = table(rows).select("doc_id", "text")
    log_ratios = quality.fit_log_ratios(
        trusted, docs.select("doc_id", "text").union(duplicates)
    )
    predictions = (
        quality.score_quality(duplicates, log_ratios)
        .select("doc_id", "kept")
        .distinct()
    )
    assert to_multiset(predictions) == to_multiset([(-1, True), (-2, False)])


@pytest.mark.parametrize("one_label_in", [1, 4])
def test_drops_large_vocabulary_gibberish_and_keeps_prose(
    spark, sample_dir, table, one_label_in
):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    gibberish_docs = table([(-n, generate_gibberish(n)) for n in range(1, 51)])
    docs = docs.select("doc_id", "text").union(gibberish_docs.select("doc_id", "text"))
    trusted = quality.select_trusted_documents(
        docs, labels.filter(f"doc_id % {one_label_in} = 0")
    )
    scored = quality.score_quality(docs, quality.fit_log_ratios(trusted, docs))
    assert scored.filter("doc_id < 0 AND kept").count() == 0
    high_quality_docs = scored.filter("NOT base_failed").join(
        labels.filter("quality = 1"), "doc_id"
    )
    assert high_quality_docs.selectExpr("avg(int(kept))").first()[0] >= 0.99


def test_token_join_and_local_lookup_produce_same_scores(table, monkeypatch):
    docs = table([(n, generate_prose(100, n % 8)) for n in range(10)])
    log_ratios = quality.fit_log_ratios(docs.filter("doc_id < 4"), docs)
    local_scores = dict(
        quality.score_quality(docs, log_ratios).select("doc_id", "score").collect()
    )
    monkeypatch.setattr(quality, "_LOCAL_TOKENS", 5)
    joined_scores = dict(
        quality.score_quality(docs, log_ratios).select("doc_id", "score").collect()
    )
    assert joined_scores == pytest.approx(local_scores)


def test_score_is_independent_of_length(table):
    text = generate_prose(200, 1)
    docs = table(
        [
            (1, text),
            (2, " ".join([text] * 20)),
            (3, generate_prose(200, 2) + " !!" * 50),
        ]
    )
    log_ratios = quality.fit_log_ratios(docs.filter("doc_id = 1"), docs)
    scores = dict(
        quality.score_quality(docs, log_ratios).select("doc_id", "score").collect()
    )
    assert abs(scores[1] - scores[2]) < 0.01 and scores[3] < 0 < scores[1]


def test_trusts_only_documents_consistently_labelled_high_quality_and_not_toxic(table):
    docs = table([(n, "text") for n in range(7)])
    labels = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 1),
        (3, None, 0),
        (4, 1, 0),
        (4, 0, 0),
    ]
    labels = table([*labels, (None, 1, 0)], LABELS_SCHEMA)
    assert to_multiset(quality.select_trusted_documents(docs, labels)) == to_multiset(
        [(0, "text"), (1, "text")]
    )
    assert quality.select_trusted_documents(docs, labels, max_trusted=1).count() <= 1


def test_falls_back_to_rules_without_trusted_documents(table):
    docs = table([(1, generate_prose(60, 1)), (2, "short"), (3, None)])
    log_ratios = quality.fit_log_ratios(
        quality.select_trusted_documents(docs, table([], LABELS_SCHEMA)), docs
    )
    assert to_multiset(quality.drop_low_quality(docs, log_ratios)) == to_multiset(
        docs.filter("doc_id = 1")
    )


def test_empty_input(table):
    docs = table([])
    assert (
        quality.score_quality(docs, quality.fit_log_ratios(docs, docs)).collect() == []
    )
