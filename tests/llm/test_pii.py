"""Tests for PII detection and redaction. All names, numbers, addresses and credentials are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmscope.llm import jobs
from firmscope.llm.pii import estimate_accuracies, find_personal_data, redact
from firmscope.llm.tables import read_corpus_table
from tests.llm.support import (
    add_conflicting_columns,
    documents,
    uses_python_workers,
    make_text_df,
)
from tests.support import records, collect_tuples


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return 12 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_certain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def spans_by_text(pii_df, certain):
    return {
        row["text"]: [
            (span["kind"], span["start"], span["end"])
            for span in row["spans"]
            if span["certain"] == certain
        ]
        for row in records(pii_df)
    }


def test_certain_spans_match_reference_rules(spark):
    rng = random.Random(3)
    fragments = [
        *"@@...--  +()1290aé😀\n",
        "a@b.c",
        "10.0.3.255",
        "256",
        "0007",
        "4111 1111 1111 1111",
        "+49 30 1234567",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)
    ] + [None]
    pii_df = find_personal_data(documents(spark, texts))
    assert not uses_python_workers(pii_df)
    assert spans_by_text(pii_df, certain=True) == {
        text: reference_certain_spans(text) for text in texts
    }


def test_long_texts_are_scanned_without_truncation(spark):
    texts = [
        "x" * 500_000 + " a@b.c",
        "1 " * 200_000,
        "7" * 300_000,
        "a@" + "b." * 100_000,
        "é a@b.c" * 20_000,
    ]
    actual = spans_by_text(find_personal_data(documents(spark, texts)), certain=True)
    assert [actual[text] for text in texts[:4]] == [
        [("email", 500_001, 500_006)],
        [],
        [],
        [("email", 0, 200_001)],
    ]
    assert actual[texts[4]] == reference_certain_spans(texts[4])


def test_classifier_detects_additional_pii_without_false_positives(spark):
    expected = {
        "Call me at (212) 555-0147 today": [("local_phone", "(212) 555-0147")],
        "write to jane [at] gmail [dot] com": [
            ("spelled_email", "jane [at] gmail [dot] com")
        ],
        "SSN: 123-45-6789": [("national_id", "123-45-6789")],
        "IBAN GB82 WEST 1234 5698 7654 32": [("iban", "GB82 WEST 1234 5698 7654 32")],
        "set password=5a9c60bfe74b and go": [("secret", "password=5a9c60bfe74b")],
        "she lives at 12 Elm Street now": [("street", "12 Elm Street")],
        "we met Maria Tolvane and Dr. Quorn": [
            ("person", "Maria Tolvane"),
            ("person", "Dr. Quorn"),
        ],
        "Dear Maria Tolvane, hello": [("person", "Maria Tolvane")],
        "under the Apache License, Version 2.0": [],
        "from 1999-2004, on 2024-01-31, for 12.50": [],
        "password=changeme": [],
        "code GB00WEST12345698765432": [],
    }
    actual = spans_by_text(
        find_personal_data(documents(spark, expected)), certain=False
    )
    assert {
        text: [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in actual.items()
    } == expected


def test_accuracies_are_estimated_without_labels():
    true_accuracies = np.array([0.95, 0.85, 0.7, 0.9])
    votes = np.array(list(itertools.product([-1, 0, 1], repeat=4)), float)
    likelihoods = sum(
        np.where(
            votes == 0,
            1,
            np.where(votes == label, true_accuracies, 1 - true_accuracies),
        ).prod(axis=1)
        for label in (-1, 1)
    )
    assert estimate_accuracies(votes, 1e5 * likelihoods) == pytest.approx(
        true_accuracies, abs=0.005
    )


def test_redacts_edge_case_rows(spark):
    rows = [
        (1, "😀 a@b.c, +1 10.20.30.40 5!"),
        (2, "a@b.c"),
        (2, "a@b.c"),
        (None, ""),
        (3, None),
    ]
    rows.append((4, "é a@b.c" * 20_000))
    pii_df = find_personal_data(add_conflicting_columns(make_text_df(spark, rows)))
    assert collect_tuples(
        pii_df.withColumn("text", redact(F.col("text"), F.col("spans"))),
        "doc_id",
        "text",
        "count",
    ) == [
        (None, "", "own"),
        (1, "😀 [email], [phone]!", "own"),
        (2, "[email]", "own"),
        (2, "[email]", "own"),
        (3, None, "own"),
        (4, "é [email]" * 20_000, "own"),
    ]
    assert collect_tuples(find_personal_data(documents(spark, []))) == []


def test_job_hashes_certain_spans(spark, sample_dir):
    result_df = jobs.personal_data_spans(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id"
    )
    for row in records(result_df):
        spans = reference_certain_spans(row["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            sum(s[0] == kind for s in spans) for kind in REFERENCE_RULES
        ]
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("secret")
        ] == serialized_spans
