"""Column expressions that locate email addresses, IP addresses, card and phone numbers in text.

A span is a struct of `start`, `end`, `kind` and `value`. Positions are 0-based code point offsets,
and `end` is exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
    zip_with,
)

SPANS_TYPE = "array<struct<start: int, end: int, kind: string, value: string>>"
PII_KINDS = ("email", "ip", "card", "phone")

# PII regexes. The possessive quantifiers and lookbehinds do not affect what matches; they keep
# Java's regex engine linear and prevent stack overflows on very long runs of letters or digits.
EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_PATTERN = r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"


def find_pii_spans(text: Column) -> Column:
    """Return the PII spans of a non-null text, ordered by kind (as in `PII_KINDS`), then by start.

    Matches of the same kind are leftmost and non-overlapping; different kinds may overlap. A match
    that fails validation is dropped, and its substrings are not retried.
    """
    emails = find_matching_spans(text, EMAIL_PATTERN, lambda _: lit("email"))
    phones = find_matching_spans(
        text, PHONE_PATTERN, lambda match: when(_is_phone(match), "phone")
    )
    return concat(
        when(text.contains("@"), emails).otherwise(empty_spans()),
        find_matching_spans(text, IP_PATTERN, lambda match: when(_is_ip(match), "ip")),
        find_matching_spans(
            text, CARD_PATTERN, lambda match: when(_is_card(match), "card")
        ),
        when(text.contains("+"), phones).otherwise(empty_spans()),
    )


def find_matching_spans(
    text: Column, pattern: str, classify: Callable[[Column], Column]
) -> Column:
    """Return the spans that match `pattern`, skipping those for which `classify` returns null.

    Spark does not report match positions, so they are accumulated from match and gap lengths.
    """
    matches = regexp_extract_all(text, lit(pattern), 0)
    segments = zip_with(
        matches,
        split(text, pattern),
        lambda match, gap: struct(
            length(gap).alias("gap"),
            when(match.isNotNull(), classify(match)).alias("kind"),
            match.alias("value"),
        ),
    )

    def accumulate_span(state: Column, segment: Column) -> Column:
        start = state["position"] + segment["gap"]
        end = start + length(segment["value"])
        span = array(struct(start, end, segment["kind"], segment["value"])).cast(
            SPANS_TYPE
        )
        spans = when(segment["kind"].isNull(), state["spans"])
        return _make_scan_state(end, spans.otherwise(concat(state["spans"], span)))

    spans = aggregate(
        segments, _make_scan_state(lit(0), empty_spans()), accumulate_span
    )["spans"]
    return when(text.rlike(pattern), spans).otherwise(empty_spans())


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return array().cast(SPANS_TYPE)


def _make_scan_state(position: Column, spans: Column) -> Column:
    return struct(position.alias("position"), spans.alias("spans"))


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(8, 15)


def _is_card(match: Column) -> Column:
    """Check whether the match has 16 to 19 digits and a valid Luhn checksum."""

    def apply_luhn_weight(digit: Column, idx: Column) -> Column:
        value = digit.cast("int") * (1 + idx % 2)
        return when(value > 9, value - 9).otherwise(value)

    reversed_digits = regexp_extract_all(reverse(match), lit("[0-9]"), 0)
    checksum = aggregate(
        transform(reversed_digits, apply_luhn_weight), lit(0), lambda acc, x: acc + x
    )
    return length(_extract_digits(match)).between(16, 19) & (checksum % 10 == 0)
