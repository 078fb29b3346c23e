"""Tests for guess costs and secret scanning. All passwords, keys and tokens are synthetic."""

import hashlib
import re
from functools import cache
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    collect_by_id,
    documents,
    collect_rows,
    with_conflicting_columns,
    disable_broadcasts,
)
from tests.support import data_dir
from tidemark.llm.guess_cost import CHARACTER_COST, GuessCostEstimator
from tidemark.llm.queries import read_corpus_table, secrets_report
from tidemark.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    get_frequent_words,
    scan_corpus,
    scan_secrets,
)

ESTIMATOR = GuessCostEstimator(["correct", "horse", "important"])
VALUE_PARTS = [*"aİ1#", "horse", "T3st", "1987", "0102", "qwer", "dsa"]
TEXT_PARTS = [
    *"\"' :=é",
    "ApiKey",
    "toKen",
    "to\N{KELVIN SIGN}en",
    "AKIA",
    "ABCD1234",
    "0a" * 6,
]
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


@pytest.mark.parametrize(
    "value, patterns",
    [
        ("", []),
        ("P@ssw0rd", ["word"]),
        ("CorrectHorse24.12.1987", ["word", "word", "date"]),
        ("xk7xk7xk7xk7", ["repeat"]),
        ("zxcvbnm,./", ["keyboard walk"]),
        ("horse#7qLasdfghjk", ["word", "brute force", "keyboard walk"]),
        ("q8Zr3Lx0", ["brute force"]),
    ],
)
def test_segments_values_into_expected_patterns(value, patterns):
    assert [segment.pattern for segment in ESTIMATOR.segments(value)] == patterns


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(VALUE_PARTS), max_size=7))
def test_segmentation_has_minimum_cost(parts):
    value = "".join(parts)
    matches = [
        match for matches_at_end in ESTIMATOR.matches(value) for match in matches_at_end
    ]

    @cache
    def enumerate_costs(start):
        if start == len(value):
            return {0.0}
        steps = [(match.end, match.cost) for match in matches if match.start == start]
        steps.append((start + 1, CHARACTER_COST))
        return {
            round(cost + rest, 9)
            for end, cost in steps
            for rest in enumerate_costs(end)
        }

    segments = ESTIMATOR.segments(value)
    assert "".join(value[segment.start : segment.end] for segment in segments) == value
    assert ESTIMATOR.rate(value).cost == pytest.approx(min(enumerate_costs(0)))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_PARTS)))
def test_pattern_findings_match_reference_regexes(parts):
    text = "".join(parts)
    expected = {
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    }
    for kind, pattern, min_len in (
        ("access", "AKIA[A-Z0-9]+", 20),
        ("hex", "[0-9a-f]+", 24),
    ):
        expected |= {
            (kind, *m.span())
            for m in re.finditer(pattern, text)
            if len(m[0]) >= min_len
        }
    findings = find_secrets(text, ESTIMATOR, 7)
    assert {
        finding[:3] for finding in findings if finding.kind in PATTERN_KINDS
    } == expected


def test_ambiguous_contexts_flag_only_hard_to_guess_values(spark):
    redactions = {
        "My password is Tr7#kq!2Vx.": "My password is [SECRET].",
        "db://app:h8$Lq2^zW@host/x": "db://app:[SECRET]@host/x",
        "run --pwd 'mq7 zk2 vx9!' now": "run --pwd '[SECRET]' now",
        "Authorization: Bearer x9Kq2Lm7Zp4": "Authorization: Bearer [SECRET]",
        "secret = abcxyz#9Kq2!Lm": "secret = [SECRET]",
        'TOKEN: "changeme"': 'TOKEN: "[SECRET]"',
    }
    clean = [
        "A password is indispensable.",
        "pwd: ********",
        "pwd = qwertyuiop",
        "pwd=<your-key>",
    ]
    docs = documents(
        spark, enumerate([*redactions, *clean, "Indispensable, indispensable words"])
    )
    words = get_frequent_words(docs, 1)
    assert words == ["indispensable"]
    for row in collect_rows(scan_secrets(docs, words)):
        assert row["redacted"] == redactions.get(row["text"], row["text"])


def test_rarest_word_in_large_vocabulary_is_not_flagged_as_credential(spark, tmp_path):
    common = " ".join(map("".join, product("abcdefgh", repeat=5)))
    texts = ["The secret is zymolytic.", "The secret is Tr7#kq!2Vx.", common, common]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    report = collect_by_id(secrets_report(spark, str(tmp_path)))
    assert [report[0]["spans"], report[1]["spans"]] == ["", "credential:14:24"]


def test_join_based_scan_matches_full_vocabulary_scan(spark):
    texts = [
        "pwd: Zym0lytic#été7 token=oxenoxen",
        "zymolytic oxen oxen été admin",
        "pwd: Admin!",
    ]
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *enumerate(2 * texts)])
    )
    expected = collect_rows(scan_secrets(docs, get_frequent_words(docs, 1_000_000), 0))
    with disable_broadcasts(spark):
        assert sorted(collect_rows(scan_corpus(docs, 0)), key=repr) == sorted(
            expected, key=repr
        )


def test_edge_case_rows_and_very_long_value(spark, tmp_path):
    text = f"😀 AKIA{'B7' * 8} token={'0f' * 20_000}"
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (9, text), (9, text)])
    )
    result = collect_rows(scan_secrets(docs, []))
    assert len(result) == len(EDGE_CASE_ROWS) + 2
    assert_passed_through(result, "spans")
    changes = [
        (row["text"], row["redacted"])
        for row in result
        if row["redacted"] != row["text"]
    ]
    assert changes == 2 * [(text, "😀 [SECRET] token=[SECRET]")]

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    report = collect_by_id(secrets_report(spark, str(tmp_path)))
    spans = "access:2:22,assign:23:40029,hex:29:40029"
    assert report[9]["spans"] == spans and report[2]["spans"] == ""
    assert report[9]["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()


def test_empty_input(spark):
    docs = documents(spark, [])
    assert scan_secrets(docs, get_frequent_words(docs)).count() == 0
    assert scan_corpus(docs).count() == 0


def test_report_counts_match_reference_regexes_on_sample_corpus(spark):
    input_dir = data_dir("sf0.01")
    report = collect_by_id(secrets_report(spark, input_dir))
    for doc in collect_rows(read_corpus_table(spark, input_dir, "documents")):
        num_assignments = sum(
            len(match[2]) >= 6 for match in re.finditer(ASSIGNMENT_PATTERN, doc["text"])
        )
        assert report[doc["doc_id"]]["n_assign"] == num_assignments
        assert report[doc["doc_id"]]["n_hex"] == len(
            re.findall("[0-9a-f]{24,}", doc["text"])
        )
    assert any(row["n_assign"] for row in report.values())
