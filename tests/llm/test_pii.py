"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import make_documents, collect_by_key, collect_rows
from tickflow.llm import pii


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    luhn_doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    checksum = sum(extract_digits(text)[::-2]) + sum(
        luhn_doubled[digit] for digit in extract_digits(text)[-2::-2]
    )
    return 16 <= len(extract_digits(text)) <= 19 and checksum % 10 == 0


RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    ("ip", r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
]

OBFUSCATED_CASES = [
    ("email", "jo.doe [at] example [dot] com"),
    ("email", "jo(AT)mail(.)example.org"),
    ("email", "jo dot doe at example dot com"),
    ("email", "jo AT example.com"),
    ("email", "jo @ example.com"),
    ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
    ("email", "jо@еxample.сom"),
    ("email", "j\u200bo\u200d@example\u00ad.com"),
    ("email", "oﬃce{at}example.ﬁ"),
    ("ip", "one nine two dot zero dot two dot 17"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "𝟏𝟗𝟐.𝟎.𝟐.𝟏𝟕"),
    ("card", "four one one one 1111 1111 ONE-ONE-ONE-ONE"),
    ("card", "٤١١١‑١١١١\u00a01111–1111"),
    ("phone", "plus one (two zero two) five five five-0143"),
]


def scan(spark, texts):
    spans_by_id = collect_by_key(
        pii.find_personal_data(make_documents(spark, enumerate(texts)))
    )
    return [
        [tuple(span.values()) for span in spans_by_id[i]] for i in range(len(texts))
    ]


def test_unobfuscated_spans_match_reference_regexes(spark):
    fragments = [
        "a",
        "@",
        "b.c",
        ".",
        "_",
        "-",
        " ",
        "+",
        "(",
        "1",
        "255",
        "256",
        "007",
        "1.2.",
        "😀",
    ]
    fragments += ["4111 1111 1111 1111", "+1 202 555", "one", "\n", " dot "]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(3000)] + [
        "a@b.c_d@e.f",
        "@b.c@d.e",
    ]
    expected = [
        [
            (kind, *match.span())
            for kind, pattern, is_valid in RULES
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        for text in texts
    ]
    assert [
        [span[:3] for span in spans if not span[3]] for spans in scan(spark, texts)
    ] == expected
    assert {span[0] for spans in expected for span in spans} == set(pii.KINDS)


def test_obfuscated_span_offsets_refer_to_original_text(spark):
    prefix = "ﬁve\u200b… two, 😀 [dot] then: "
    actual = scan(spark, [f"{prefix}{text}, and on" for _, text in OBFUSCATED_CASES])
    start = len(prefix)
    assert actual == [
        [(kind, start, start + len(text), True)] for kind, text in OBFUSCATED_CASES
    ]


def test_ordinary_words_are_not_flagged_as_obfuscated_pii(spark):
    texts = [
        "Look at example.com for one or two things.",
        "Meet at five. The dot is red.",
        "1+1",
    ]
    assert scan(spark, texts) == [[], [], []]


def test_redaction_replaces_only_detected_spans(spark):
    cases = {
        "é jo [at] example.com;\t192.0.2.17 ﬁne": "é [EMAIL];\t[IP] ﬁne",
        "root@192.0.2.17 is one": "[EMAIL] is one",
        "nothing\u200b here": "nothing\u200b here",
        None: "",
    }
    redacted = collect_by_key(
        make_documents(spark, enumerate(cases)), "doc_id", pii.redact_text("text")
    )
    assert redacted == dict(enumerate(cases.values()))


def test_numbers_adjacent_to_other_digits_are_redacted(spark):
    cases = {
        "4111 1111 1111 1111 12/29": "[CARD] 12/29",
        "4111111111111111 5555-5555-5555-4444": "[CARD] [CARD]",
        "4111111111111111 192.0.2.17": "[CARD] [IP]",
        "+1 (202) 555-0143 4111 1111 1111 1111": "[PHONE] [CARD]",
        "+44 20 7946 0958 192.0.2.17": "[PHONE] [IP]",
        "+1 202 555 0143 987654321": "[PHONE] 987654321",
        "+12025550143. 987654321": "[PHONE]. 987654321",
        "four one one one 1111 1111 1111 12/29": "[CARD] 12/29",
    }
    redacted = collect_by_key(
        make_documents(spark, enumerate(cases)), "doc_id", pii.redact_text("text")
    )
    assert redacted == dict(enumerate(cases.values()))
    assert scan(spark, list(cases)[:1]) == [[("card", 0, 19, True)]]


def test_number_lists_are_not_flagged_as_pii(spark):
    years, counts = (
        " ".join(map(str, range(*bounds))) for bounds in [(1900, 2100), (1, 999)]
    )
    assert (
        scan(spark, [years, counts, f"+{counts}", "+12345678.25 1234567"]) == [[]] * 4
    )


@pytest.mark.parametrize(
    "filler", ["a", "1", "@", "1.", "+1 ", " at ", "one ", "a@b", "\u200b", "4242 "]
)
def test_handles_long_texts_prone_to_regex_backtracking(spark, filler):
    text = f"{filler * 200_000}; jo(at)example.com"
    assert ("email", len(text) - 17, len(text), True) in scan(spark, [text])[0]


def test_edge_case_rows_and_empty_input(spark):
    rows = [(None, None), (1, ""), (2, "a@b.c"), (2, "a@b.c")]
    spans_df = pii.find_personal_data(make_documents(spark, rows))
    span_counts = collect_rows(
        spans_df, F.coalesce("doc_id", F.lit(0)), F.size("spans")
    )
    assert sorted(span_counts) == [(0, 0), (1, 0), (2, 1), (2, 1)]
    assert collect_rows(pii.find_personal_data(make_documents(spark, []))) == []


def test_invalid_utf8_byte_counts_as_one_character(spark):
    # The text is intentionally invalid UTF-8.
    docs = (
        spark.range(1)
        .toDF("doc_id")
        .withColumn("text", F.lit(b"\xff a@b.c").cast("string"))
    )
    (span,) = collect_by_key(pii.find_personal_data(docs))[0]
    assert (span["start"], span["end"]) == (2, 7)
