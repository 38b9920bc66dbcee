"""Tests for personal data (PII) detection. All addresses, numbers and handles are synthetic."""

from shoptally.llm import personal_data, queries
from shoptally.llm.spans import summarize_spans
from tests.llm import models
from tests.llm.corpus import generate_random_texts, make_document_rows
from tests.llm.models import to_multiset


def collect_inferred_findings(table, texts, **options):
    findings = personal_data.find_personal_data(
        table(list(enumerate(texts))), **options
    )
    return {
        (r.kind, texts[r.doc_id][r.start : r.end])
        for r in findings.collect()
        if r.confidence < 1
    }


def test_sample_matches_reference(spark, sample_dir, sample_rows):
    expected = models.find_base_spans(
        sample_rows("documents", "doc_id", "text"), models.PERSONAL_DATA_PATTERNS
    )
    assert to_multiset(
        queries.personal_data_scan(spark, sample_dir).drop("spans")
    ) == to_multiset(expected)


def test_seed_detectors_match_reference_on_edge_case_rows(table):
    fragments = [
        "a",
        "@",
        "b.test",
        ".",
        "1.",
        "255.",
        "256",
        "007",
        " ",
        "-",
        "+",
        "(",
        "_",
        "😀",
    ]
    texts = generate_random_texts(
        [*fragments, "4111 1111 1111 1111", "0000", "+1 555 0100"], 900, 20
    )
    texts += [
        "a@b.test_c@d.test",
        "1.2.3.999.4.5.6.7",
        "9" * 30 + ".1.1.1",
        "0" * 30 + ".1.1.1",
    ]
    texts += ["1 " * 50_000, "a@b" + ".c" * 50_000, "ann@mail.test " * 5000]
    rows = [
        *make_document_rows(texts),
        (None, "192.0.2.1"),
        (1, "é 192.0.2.1"),
        (1, "é 192.0.2.1"),
    ]
    docs = table(rows)
    summary = summarize_spans(
        docs, personal_data.find_personal_data(docs), personal_data.SEED_DETECTORS
    )
    assert to_multiset(summary.drop("spans")) == to_multiset(
        models.find_base_spans(rows, models.PERSONAL_DATA_PATTERNS)
    )


def test_inferred_identifiers_bootstrap_new_patterns(table):
    texts = [
        *(f"please write to user{n}@mail.test" for n in range(300)),
        *(f"please write to handle_{n}" for n in range(20)),
        *(f"my nickname: handle_{n}" for n in range(20)),
        *(f"ring +1 555 010 01{n:02d}" for n in range(20)),
        "ring (555) 010-9999",
        "my nickname: two_steps_away",
        "order number 20240117 shipped",
    ]
    first_step_findings = {("likely_email", f"handle_{n}") for n in range(20)}
    first_step_findings.add(("likely_phone", "(555) 010-9999"))
    assert collect_inferred_findings(table, texts, steps=1) == first_step_findings
    assert collect_inferred_findings(table, texts) == first_step_findings | {
        ("likely_email", "two_steps_away")
    }


def test_bootstrapping_iterates_until_convergence(table):
    context_words = ["alpha", "bravo", "charlie", "delta", "echo"]
    texts = [f"alpha user{n}@mail.test" for n in range(2000)]
    handles = [
        [f"hop{hop}_{n}" for n in range(size)]
        for hop, size in enumerate([200, 70, 30, 1])
    ]
    for word, next_word, names in zip(context_words, context_words[1:], handles):
        texts += [f"{word} {name}\n{next_word} {name}" for name in names]
    assert collect_inferred_findings(table, texts) == {
        ("likely_email", n) for names in handles for n in names
    }


def test_ambiguous_contexts_and_duplicate_texts_yield_no_inferred_findings(table):
    texts = [
        *(f"it was user{n}@mail.test" for n in range(30)),
        *(f"it was 192.0.2.{n}" for n in range(30)),
        "it was model_9000",
        *["signed ann@mail.test"] * 50,
        "signed version_2",
    ]
    assert collect_inferred_findings(table, texts) == set()


def test_empty_input(table):
    assert personal_data.find_personal_data(table([])).count() == 0
