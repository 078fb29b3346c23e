"""Tests for masking PII and quasi-identifiers. All names, addresses and numbers are synthetic."""

import math
import random
import re
import time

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
)
from tidemark.llm.identifiers import PREFILTER_PATTERN, find_identifiers
from tidemark.llm.queries import personal_data_report
from tidemark.llm.sanitising import sanitise

CARD = "4111 1111-1111 1111"
NEAR_MISSES = [*"a@.-+ (01é_٣", "@b.c", "255.", "256", "+1 23456", "0.0", CARD]


def find_reference_identifiers(text):
    def extract_digits(value):
        return [int(character) for character in value if character in "0123456789"]

    def is_valid_card(value):
        digits = extract_digits(value)
        luhn_sum = sum(digits[::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 8 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(NEAR_MISSES)))
def test_linear_scan_matches_reference_regexes(parts):
    text = "".join(parts)
    identifiers = find_identifiers(text)
    assert identifiers == find_reference_identifiers(text)
    assert not identifiers or re.search(PREFILTER_PATTERN, text)


def test_scans_long_repetitive_input_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "a@", "+1", "@a.b", "0" * 5000 + "."):
        find_identifiers(fragment * (300_000 // len(fragment)) + "@")
    assert time.process_time() - start_time < 10


def test_terms_are_generalised_or_removed_by_disclosure_risk(spark):
    common = "the report is marked only for the market"
    rows = [(n, f"{common} {n}") for n in range(200)]
    rows += [
        (200 + n, f"{common} (Marlowitz), Quixby: JO@mail.example {n}")
        for n in range(3)
    ]
    rows += [
        (300, f"{common} Onlyonce al@mail.example"),
        *[(301, "Copied 10.0.0.1")] * 5,
    ]
    result = collect_by_id(sanitise(documents(spark, rows), min_support=3))
    assert result[200]["sanitised"] == f"{common} (Mar*), [REMOVED]: [EMAIL] 0"
    assert [span["kind"] for span in result[200]["spans"]] == [
        "email",
        "generalised",
        "removed",
    ]
    assert result[300]["sanitised"] == f"{common} Onlyonce [EMAIL]"
    assert result[301]["sanitised"] == "Copied [IP]"
    assert all(
        result[n]["sanitised"] == text and not result[n]["spans"]
        for n, text in rows[:200]
    )
    assert (
        collect_by_id(sanitise(documents(spark, rows)))[300]["sanitised"]
        == f"{common} Onl* [EMAIL]"
    )


@pytest.mark.parametrize("min_support", [1, 3])
def test_quasi_identifiers_match_reference_implementation(spark, min_support):
    rng = random.Random(0)
    texts = []
    for n in range(300):
        words = [f"w{rng.randrange(60)}" for _ in range(5)] + [str(n)]
        for person in rng.sample(range(40), rng.randrange(3)):
            words += [f"u{person}@x.example"] * (rng.random() < 0.7)
            words += [f"p{person}"] * (rng.random() < 0.7)
        texts.append(words)
    texts += texts[:30]

    def find_docs_with(*terms):
        return [tuple(words) for words in texts if set(terms) <= set(words)]

    def is_quasi_identifier(term, entity):
        cooccurrences = find_docs_with(term, entity)
        prior = len(find_docs_with(entity)) / len(texts)
        pmi = math.log(len(cooccurrences) / len(find_docs_with(term)) / prior)
        return len(set(cooccurrences)) >= min_support and pmi >= -0.9 * math.log(prior)

    docs = documents(spark, enumerate(map(" ".join, texts)))
    result = collect_by_id(sanitise(docs, min_support=min_support))
    for n, words in enumerate(texts):
        entities = [word for word in words if "@" in word]
        masks = {
            word: "[REMOVED]"
            for word in words
            if any(is_quasi_identifier(word, e) for e in entities)
        }
        masks |= dict.fromkeys(entities, "[EMAIL]")
        assert result[n]["sanitised"].split() == [
            masks.get(word, word) for word in words
        ]
    num_redacted = sum("[REMOVED]" in row["sanitised"] for row in result.values())
    assert 30 < num_redacted < {1: 200, 3: 130}[min_support]


def test_edge_case_rows_and_overlapping_identifiers(spark, tmp_path):
    text = f"😀 {CARD}, a@10.0.0.1 +1 (555) 010-0199"
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (9, text), (None, text)])
    )
    result = collect_rows(sanitise(docs))
    assert len(result) == len(EDGE_CASE_ROWS) + 2
    assert_passed_through(result, "spans")
    changes = [
        (row["text"], row["sanitised"])
        for row in result
        if row["sanitised"] != row["text"]
    ]
    assert changes == 2 * [(text, "😀 [CARD], [EMAIL] [PHONE]")]

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    report = collect_by_id(personal_data_report(spark, str(tmp_path)))
    assert report[9]["spans"] == "email:23:33,ip:25:33,card:2:21,phone:34:51"
    assert (report[9]["n_card"], report[2]["n_card"], report[2]["spans"]) == (1, 0, "")


def test_empty_input(spark):
    assert sanitise(documents(spark, [])).count() == 0
