"""Tests for PII detection and redaction against reference regexes and hand-computed disclosure.

All names, addresses and numbers in these tests are synthetic.
"""

import hashlib
import math
import random
import re

import pytest

from tests.helpers import sort_rows, physical_plan, get_records_read_per_stage, rows
from tests.llm.corpora import generate_edge_case_rows
from tillscope.llm import corpus, queries
from tillscope.llm.pii import Thresholds, detect_pii, redact_pii


def digits(match: str) -> list[int]:
    return [int(character) for character in match if character in "0123456789"]


def passes_luhn(match: str) -> bool:
    weighted = (
        sum(divmod(d * (1 + index % 2), 10))
        for index, d in enumerate(digits(match)[::-1])
    )
    return sum(weighted) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda m: all(int(octet) <= 255 for octet in m.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 16 <= len(digits(m)) <= 19 and passes_luhn(m),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
}


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans_by_id(
    docs, thresholds=Thresholds()
) -> dict[int, list[tuple[str, int, int]]]:
    detected = detect_pii(docs, thresholds).select("row.doc_id", "spans").collect()
    return {
        doc_id: [(s.kind, s.start, s.end) for s in spans] for doc_id, spans in detected
    }


def test_spans_match_reference_regexes(numbered):
    parts = [
        "a",
        "_",
        "@",
        ".",
        "-",
        "+",
        " ",
        "(",
        "1",
        "25",
        "256",
        "007",
        "é",
        "\U0001f600",
    ]
    parts += [
        "a@b.c",
        "1.2.3.4",
        "4111111111111111",
        "4111 1111-1111 1111",
        "+1 (555) 010-0199",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0000000000001.2.3.4",
        "99999999999.1.1.1",
    ]
    actual = collect_spans_by_id(numbered(texts), Thresholds(min_texts=len(texts) + 1))
    assert actual == dict(enumerate(map(plain_spans, texts)))
    assert {span[0] for spans in actual.values() for span in spans} == set(
        REFERENCE_RULES
    )


def test_handles_long_inputs_and_many_matches(numbered):
    emails = " ".join(f"user{i}@example.com" for i in range(3000))
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 100_000,
        "x@y" + ".z" * 50_000,
        emails,
    ]
    actual = collect_spans_by_id(numbered(texts))
    assert [actual[n] for n in range(4)] == [[], [], [], [("email", 0, 100_003)]]
    assert actual[4] == plain_spans(emails)


@pytest.fixture(scope="module")
def letters(numbered):
    """100 documents: 4 contain the email, 'Quillon' and 'harbour'; 4 more contain 'harbour'."""
    pii_texts = [
        f"Quillon writes from the harbour, note{n}: q@example.org" for n in range(4)
    ]
    clean_texts = [f"the harbour writes {n}" for n in range(4)] + [
        "writes from the"
    ] * 92
    return numbered(pii_texts + clean_texts)


@pytest.mark.parametrize(
    ("thresholds", "expected"),
    [
        # The disclosure score of 'harbour' is log(0.5 / 0.04) / -log(0.04) = 0.785.
        (Thresholds(0.78, 0.99), " writes from the [word], note0: [email]"),
        (Thresholds(0.79, 0.99), " writes from the harbour, note0: [email]"),
        (Thresholds(0.5, 0.78), " writes from the , note0: [email]"),
        (Thresholds(min_texts=5), "Quillon writes from the harbour, note0: [email]"),
    ],
)
def test_words_are_masked_or_removed_by_disclosure_score(letters, thresholds, expected):
    redacted = rows(redact_pii(letters, thresholds))
    assert redacted[0] == (0, expected)
    assert redacted[4:] == rows(letters)[4:]


def reference_word_spans(
    texts: list[str], text: str, thresholds: Thresholds
) -> list[tuple]:
    """Return quasi-identifier spans for a text of space-separated emails and words like `w1`."""

    def find_texts_with(*terms: str) -> list[str]:
        return [
            candidate for candidate in texts if set(terms) <= set(candidate.split())
        ]

    def compute_disclosure(entity: str, word: str) -> float:
        joint_texts = find_texts_with(entity, word)
        prior = len(find_texts_with(entity)) / len(texts)
        if len(set(joint_texts)) < thresholds.min_texts:
            return 0
        return math.log(
            len(joint_texts) / len(find_texts_with(word)) / prior
        ) / -math.log(prior)

    entities = [term for term in text.split() if "@" in term]
    spans = []
    for word in re.finditer(r"w\d+", text):
        max_disclosure = max(
            (compute_disclosure(entity, word[0]) for entity in entities), default=0
        )
        if max_disclosure >= thresholds.suggestive:
            kind = (
                "revealing" if max_disclosure >= thresholds.revealing else "suggestive"
            )
            spans.append((kind, *word.span()))
    return spans


def test_quasi_identifier_spans_match_reference(numbered):
    rng = random.Random(1)
    thresholds = Thresholds(0.57, 0.79)
    # Some emails always co-occur; others have equal document frequency but occur in different texts.
    email_groups = [
        "a@x.org b@x.org",
        "c@x.org",
        "c@x.org d@x.org",
        *(f"e{n}@x.org" for n in range(9)),
    ]
    words = [f"w{i}" for i in range(150)]
    texts = [
        " ".join(rng.sample(words, 8) + rng.sample(email_groups, n % 3))
        for n in range(60)
    ]
    texts += texts[:10]
    actual = collect_spans_by_id(numbered(texts), thresholds)
    for doc_id, text in enumerate(texts):
        assert actual[doc_id] == plain_spans(text) + reference_word_spans(
            texts, text, thresholds
        )
    kinds = {span[0] for spans in actual.values() for span in spans}
    assert kinds == {"email", "revealing", "suggestive"}


def test_repeated_email_list_does_not_cause_row_explosion(spark, numbered):
    members = " ".join(f"Name{i} user{i}@example.com" for i in range(500))
    docs = numbered([f"old {members}", f"new {members}", *["old and new"] * 8])
    redacted = []
    records_read = get_records_read_per_stage(
        spark, lambda: redacted.extend(rows(redact_pii(docs)))
    )
    assert redacted[0] == (0, "old" + "  [email]" * 500)
    assert max(records_read) < 5_000


def test_duplicate_texts_count_once_toward_min_texts(numbered):
    docs = numbered(["Quillon q@example.org"] * 5 + ["other"] * 20)
    assert rows(redact_pii(docs))[0] == (0, "Quillon [email]")


def test_entity_in_every_document_has_no_quasi_identifiers(numbered):
    docs = numbered([f"host 10.0.0.1 run{n}" for n in range(3)])
    assert rows(redact_pii(docs))[0] == (0, "host [ip] run0")


def test_overlapping_entities_are_merged_into_one_mask(numbered):
    docs = numbered(["\U0001f600 +1 10.20.30.40 99!"])
    assert rows(redact_pii(docs)) == [(0, "\U0001f600 [phone]!")]


def test_clean_and_edge_case_rows_are_unchanged(awkward, no_docs):
    assert redact_pii(awkward).dtypes == awkward.dtypes
    assert rows(redact_pii(awkward), "doc_id", "text") == sort_rows(
        generate_edge_case_rows()
    )
    assert rows(redact_pii(no_docs)) == []


def test_query_matches_reference_spans_without_python_udfs(spark, larger_sample_dir):
    result_df = queries.personal_data(spark, larger_sample_dir)
    texts = dict(rows(corpus.read(spark, larger_sample_dir), "doc_id", "text"))
    result_rows = rows(result_df)
    assert [row[0] for row in result_rows] == list(texts)
    for doc_id, *counts, digest, actual_spans in result_rows:
        spans = plain_spans(texts[doc_id])
        expected_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert actual_spans.startswith(expected_spans) and bool(actual_spans) == bool(
            expected_spans
        )
    assert "Python" not in physical_plan(result_df) and "Arrow" not in physical_plan(
        result_df
    )
