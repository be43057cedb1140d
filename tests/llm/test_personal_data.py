"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelhouse.llm import queries
from funnelhouse.llm.deobfuscation import disguise_hint
from funnelhouse.llm.personal_data import (
    PII_KINDS,
    find_personal_data,
    redact_personal_data,
    find_spans,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    collect_row_counts,
    with_conflicting_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [*"@.+- (_aé0", "a@b.c", "1.2", "256", "0000", "4111", " at ", " one "]
OBFUSCATED_PII_CASES = [
    ("email", "kim [at] example [dot] org"),
    ("email", "kim(AT)example.org"),
    ("email", "kim dot lee at mail dot example dot org"),
    ("email", "kim.lee at example.org"),
    ("email", "kim AT example.org"),
    ("email", "kim_at_example_dot_org"),
    ("email", "kim @ example.org"),
    ("email", "ｋｉｍ＠ехаmрlе．o​rg"),
    ("email", "kim @ mail . example . org"),
    ("email", "kim  at\nexample  dot  org"),
    ("email", "kim [at] example [period] org"),
    ("email", "&#107;im&#x40;example&period;org"),
    ("email", "kim&commat;example.org"),
    ("email", "kim%40example.org"),
    ("email", "k i m @ e x a m p l e . o r g"),
    ("ip", "192 . 0 . 2 . 44"),
    ("ip", "one hundred and ninety-two dot zero dot two dot two hundred five"),
    ("ip", "ten dot zero dot twenty dot seventeen"),
    ("ip", "one nine two dot zero dot two dot double four"),
    ("ip", "192[.]0[.]2[.]44"),
    ("ip", "١٩٢.٠.٢.٤٤"),
    ("card", "four " + "one " * 14 + "one"),
    ("card", "４１１１ 1111–1111 𝟏𝟏𝟏𝟏"),
    ("phone", "plus one two oh two, five five five, zero one four three"),
    ("phone", "plus one eight hundred five five five zero one forty-three"),
    ("phone", "+❶ 2\ufe0f\u20e302 555 0143"),
    ("phone", "+1 (202) five-five-five 0143"),
]


def is_valid(kind, text):
    digits = [int(digit) for digit in re.findall("[0-9]", text)][::-1]
    luhn_sum = sum(
        sum(map(int, str(digit * (1 + i % 2)))) for i, digit in enumerate(digits)
    )
    match kind:
        case "ip":
            return all(int(octet) <= 255 for octet in text.split("."))
        case "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text):
    candidates = [
        (kind, *match.span())
        for kind in PII_KINDS
        for match in re.finditer(PATTERNS[kind], text)
    ]
    return sorted(
        (span for span in candidates if is_valid(span[0], text[span[1] : span[2]])),
        key=lambda s: s[1],
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_unobfuscated_spans_match_reference_patterns(fragments):
    text = "".join(fragments)
    assert [
        span[:3] for span in find_spans(text) if not span.disguised
    ] == find_reference_spans(text)


@pytest.mark.parametrize("kind, disguised", OBFUSCATED_PII_CASES)
def test_obfuscated_span_maps_to_original_offsets(kind, disguised):
    assert pc.match_substring_regex(pa.array([disguised]), f"[0-9@]|{disguise_hint()}")[
        0
    ].as_py()
    text = f"🙂 ａ​ two three [dot] x: {disguised}; or lee@example.com"
    obfuscated_span, plain_span = find_spans(text)
    assert (obfuscated_span.kind, obfuscated_span.disguised) == (kind, True)
    assert text[obfuscated_span.start : obfuscated_span.end] == disguised
    assert (text[plain_span.start : plain_span.end], plain_span.disguised) == (
        "lee@example.com",
        False,
    )


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com, or meet me at noon. Then one or two of us go.",
        "We start @ 5.30 on the dot and someone phones at nine point five.",
        "Это обычный текст. Version one point two.",
        "Email us at example.org . The mail server at example.org is twenty-one years old .",
        "Two hundred and five of the nineteen thousand came, 10%40 of them in a b c d e f g order.",
    ],
)
def test_ordinary_text_has_no_false_positives(text):
    assert find_spans(text) == []


@pytest.mark.parametrize("lead", ["E-mail: ", "email me at ", "Mail address:"])
def test_detects_spelled_out_at_after_email_keyword(lead):
    text = f"{lead}kim at example.org today"
    assert [text[span.start : span.end] for span in find_spans(text)] == [
        "kim at example.org"
    ]


def test_spaced_period_does_not_extend_unobfuscated_email():
    assert [span[:3] for span in find_spans("kim@example.org . Then")] == [
        ("email", 0, 15)
    ]


def test_obfuscation_prefilter_has_no_false_negatives():
    rng = random.Random(0)
    words = "one,oh,ten,forty,double six,two hundred,kim,org,plus".split(",")
    separators = [
        " ",
        "-",
        ".",
        " . ",
        " dot ",
        "\vdot\n",
        " [dot] ",
        " point ",
        " at ",
        "\vat\t",
        "(at)",
    ]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(5))
        for _ in range(20_000)
    ]
    texts_with_pii = [text for text in texts if find_spans(text)]
    assert len(texts_with_pii) > 500
    assert pc.all(
        pc.match_substring_regex(pa.array(texts_with_pii), disguise_hint())
    ).as_py()


def test_query_matches_reference_patterns(spark, data_dir, sample_texts):
    def build_expected_row(doc_id, text):
        spans = find_reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
            0,
        )

    expected = [build_expected_row(*document) for document in sample_texts.items()]
    assert collect_row_counts(
        queries.personal_data_report(spark, data_dir)
    ) == collect_row_counts(expected)


def test_edge_case_rows_are_redacted_in_linear_time(spark):
    repetitive_text = " ".join(
        fragment * 100_000 for fragment in ("a", "7", " ", "a at ", "a.")
    )
    cases = [
        *((text, text or "") for text in EDGE_CASE_TEXTS),
        (f"{repetitive_text} kim at example dot org!", f"{repetitive_text} [EMAIL]!"),
        *[("+12025550143@example.org, 192.0.2.1", "[EMAIL], [IP]")] * 2,
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, [(None, text) for text, _ in cases])
    )
    assert collect_row_counts(
        redact_personal_data(docs_df).select("text", "redacted")
    ) == collect_row_counts(cases)
    assert find_personal_data(docs_df).selectExpr("sum(size(spans))").first()[0] == 7
    assert find_personal_data(create_df(spark, [])).collect() == []
