"""Test anchor-based PII detection against reference regexes and on additional PII types."""

from __future__ import annotations

import hashlib
import random

import pytest

from stratalake.llm.anchors import find_spans, mask_spans
from stratalake.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    mask_personal_data,
    personal_data_report,
)
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import make_corpus_df, make_edge_case_rows

# All addresses, numbers and credentials in this file are synthetic test data.
FRAGMENTS = [
    *"0129@@...  --+()aZ_é🙂\n",
    *(
        "255",
        "256",
        "007",
        "10.0.",
        "+1 ",
        "555-0100",
        "x@example.org",
        "4111 1111 ",
        "11111111",
    ),
]


def test_base_spans_match_reference_regexes():
    rng, seen_kinds = random.Random(0), set()
    for _ in range(20_000):
        text = "".join(rng.choices(FRAGMENTS, k=rng.randrange(30)))
        spans = [span for span in find_spans(text) if span.kind in BASE_KINDS]
        assert spans == brute_force.find_base_spans(text), text
        seen_kinds.update(span.kind for span in spans)
    assert seen_kinds == set(BASE_KINDS)


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("write to ann [at] example.org.", "write to <SPELLED_EMAIL>."),
        ("from 2001:db8::8a2e:370.", "from <IPV6>."),
        ("ftp://ann:pw@localhost/x", "ftp://<LOGIN>@localhost/x"),
        ("https://ann:pw@example.org/x", "https://<LOGIN>/x"),
        ("see https://example.org/~ann/cv.html.", "see <PERSONAL_URL>."),
        ("(http://example.org/Users/ann), too", "(<PERSONAL_URL>), too"),
        ("https://example.org/stop?list=7&email=ann%40example.org", "<PERSONAL_URL>"),
        ("at 12 Old Example Road, upstairs", "at <STREET>, upstairs"),
        ("Ann\n350 5th Ave. and (7 Lane Street)", "Ann\n<STREET> and (<STREET>)"),
        ("1 EXAMPLE LANE", "<STREET>"),
        ("Tel: (030) 555-0100, daily", "Tel: <LOCAL_PHONE>, daily"),
        ("IBAN GB82 WEST 1234 5698 7654 32 please", "IBAN <IBAN> please"),
        ("Account number: 12-345-678", "Account number: <ACCOUNT>"),
        ('API_KEY = "made-up-0123456789"', 'API_KEY = "<SECRET>"'),
    ],
)
def test_masks_additional_pii_types(text, masked):
    assert mask_spans(text, find_spans(text)) == masked


@pytest.mark.parametrize(
    "text",
    [
        "hotel 12345678 at 12:30:45, see https://example.org/a and std::cafe",
        "a token of thanks; the password: forgotten; account 12; IBAN GB00 WEST 1234 5698 7654 32",
        "https://example.org/users/ https://example.org/?user= ://example.org/~ann file:///~ann",
        "12 stalls on Example Street, 3 Red Roadsters, X12 Old Road, 1234567 Old Road, 5 Road",
        pytest.param("a://" * 50_000 + " Old Road" * 50_000, id="many anchors"),
        pytest.param(
            "9" * 200_000 + ".1.1.1" + "@a" * 50_000 + "+1(" * 50_000, id="very long"
        ),
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert find_spans(text) == []


def test_edge_case_rows_pass_through(spark):
    docs = make_corpus_df(spark, [*make_edge_case_rows(), (1, "🙂 ann@example.org")])
    span = {"kind": "email", "start": 2, "end": 17}
    assert_rows(
        find_personal_data(docs),
        [*((doc_id, []) for doc_id, _ in make_edge_case_rows()), (1, [span])],
    )
    masked_df = mask_personal_data(docs)
    assert masked_df.columns == docs.columns
    assert_rows(
        masked_df.select("doc_id", "text"), [*make_edge_case_rows(), (1, "🙂 <EMAIL>")]
    )
    assert_rows(find_personal_data(make_corpus_df(spark, [])), [])


def test_report_matches_brute_force(spark, data_dir, given):
    expected = []
    for doc_id, text in given().items():
        spans = brute_force.find_base_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_KINDS)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_rows(personal_data_report(spark, data_dir).drop("spans"), expected)
