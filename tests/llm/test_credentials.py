"""Tests for secret scanning. All keys, passwords, users and hosts are fake."""

from shoptally.llm import credentials, queries
from shoptally.llm.spans import summarize_spans
from tests.llm import models
from tests.llm.corpus import generate_random_texts, make_document_rows
from tests.llm.models import to_multiset

FAKE_ACCESS_KEY = "AKIA" + "TEST" * 4
FAKE_TOKEN = "NotARealKey0/" * 3


def collect_findings(table, texts, **options):
    docs = table(list(enumerate(texts)))
    findings = credentials.find_credentials(docs, **options).orderBy("start").collect()
    return [
        [
            (row.kind, text[row.start : row.end])
            for row in findings
            if row.doc_id == doc_id
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_secret_scan_matches_reference_on_sample_data(spark, sample_dir, sample_rows):
    expected = models.find_base_spans(
        sample_rows("documents", "doc_id", "text"), models.SECRET_PATTERNS
    )
    assert to_multiset(
        queries.secret_scan(spark, sample_dir).drop("spans")
    ) == to_multiset(expected)


def test_strong_detectors_match_reference_on_edge_cases(table):
    fragments = [
        "Token",
        "api_key",
        "ſecret",
        "PASSWD",
        ":",
        "=",
        " ",
        '"',
        "😀",
        "\n",
        "abc123",
    ]
    texts = generate_random_texts(
        [*fragments, "0123456789ab", "AKIA", "TESTTEST"], 600, 25
    )
    texts += ["token:token:abcdefg", "token=abcdef " * 5000, "f" * 300_000]
    rows = [
        *make_document_rows(texts),
        (None, FAKE_ACCESS_KEY),
        (1, f"é {FAKE_ACCESS_KEY}"),
        (1, f"é {FAKE_ACCESS_KEY}"),
    ]
    docs = table(rows)
    summary = summarize_spans(
        docs, credentials.find_credentials(docs), credentials.STRONG_DETECTORS
    )
    assert to_multiset(summary.drop("spans")) == to_multiset(
        models.find_base_spans(rows, models.SECRET_PATTERNS)
    )


def test_reports_weak_matches_near_a_complementary_match(table):
    assert collect_findings(
        table,
        [
            f"{FAKE_ACCESS_KEY}\n{FAKE_TOKEN}",
            "host=db.test:5432; user=ann; pwd=hush!",
            "see mysql://ann:hush@db.test/shop",
            f"curl https://api.test/v1 with token={FAKE_TOKEN}",
        ],
    ) == [
        [("access", FAKE_ACCESS_KEY), ("random", FAKE_TOKEN)],
        [
            ("host", "host=db.test:5432"),
            ("account", "user=ann"),
            ("passphrase", "pwd=hush!"),
        ],
        [
            ("url", "mysql://ann:hush@db.test/shop"),
            ("url_user", "ann"),
            ("url_password", "hush"),
        ],
        [("url", "https://api.test/v1"), ("assign", f"token={FAKE_TOKEN}")],
    ]


def test_ignores_unpaired_distant_or_cross_scope_weak_matches(table):
    texts = [
        f"{FAKE_TOKEN} and pwd=hush",
        "user=ann host=db.test",
        "user=ann\n \npwd=hush",
        "user=ann\n[other]\npwd=hush",
        f"https://video.test/watch?v={FAKE_TOKEN}",
        "user=ann" + " " * 201 + "pwd=hush",
        "user=ann" + " " * 200 + "pwd=hush",
    ]
    assert list(map(len, collect_findings(table, texts, reach=200))) == [
        0,
        0,
        0,
        0,
        0,
        0,
        2,
    ]
    assert list(map(len, collect_findings(table, texts))) == [0, 0, 0, 0, 0, 2, 2]


def test_links_matches_to_nearest_partner_anywhere_in_scope(table):
    filler = "retries = 3\n" * 40
    text = f"user=ann\n{filler * 2}pwd=hush\n{filler}host=db.test\n\nuser=bob"
    user_pos, pwd_pos, host_pos = (text.index(key) for key in ("user", "pwd", "host"))
    findings = credentials.find_credentials(table([(1, text)])).select(
        "start", "partner_start"
    )
    assert to_multiset(findings) == to_multiset(
        [(user_pos, pwd_pos), (pwd_pos, host_pos), (host_pos, pwd_pos)]
    )


def test_summary_lists_all_spans_but_hashes_only_strong_matches(table):
    docs = table([(1, f"{FAKE_TOKEN} {FAKE_ACCESS_KEY}")])
    [row] = summarize_spans(
        docs, credentials.find_credentials(docs), credentials.STRONG_DETECTORS
    ).collect()
    assert tuple(row) == (
        1,
        0,
        1,
        0,
        models.sha256("access:40:60"),
        "random:0:39,access:40:60",
    )


def test_empty_table_has_no_findings(table):
    assert credentials.find_credentials(table([])).count() == 0
