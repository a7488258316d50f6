"""Detect and redact personally identifiable information (PII), including obfuscated forms.

Email addresses, IP addresses, card numbers and phone numbers are matched in the raw text. A cascade
of transducers also normalizes homoglyphs, spelled-out digits and substitutes for "@" and ".". Each
transducer records its edits, so matches in the normalized text map back to source offsets. Numbers
adjacent to other digits, such as a card followed by its expiry date, are detected by layout.
"""

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tickflow.llm.words import map_texts

KINDS = ("email", "ip", "card", "phone")

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, disguised: boolean>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }
)

# Anchor emails at the "@" and numbers at their first digit so that matching runs in linear time.
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")

# A card number in one block, or in four groups with an issuer prefix to exclude lists of years.
_CARD_LAYOUT = re.compile(
    r"(?<![0-9])(?<![0-9]\.)"
    r"(?=([0-9]{16,19}|(?:2[2-7]|[3-6][0-9])[0-9]{2}([ -])[0-9]{4}(?:\2[0-9]{4}){2})(?![0-9]))"
)
# A phone number in one block, or as a country code and groups of three, three and four digits.
_PHONE_LAYOUT = re.compile(
    r"\+[1-9](?:[0-9]{7,14}|[0-9]{0,2}[ .-]?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4})(?!\.?[0-9])"
)

# Map Cyrillic and Greek letters and the ideographic full stop to their ASCII look-alikes.
_HOMOGLYPHS = {
    **dict(zip("аеорсухѕіј", "aeopcyxsij", strict=True)),
    **dict(zip("АВЕКМНОРСТХЅІЈ", "ABEKMHOPCTXSIJ", strict=True)),
    **dict(zip("αικνορυ", "aikvopu", strict=True)),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX", strict=True)),
    "。": ".",
}
_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_DIGIT_NAME = "|".join(_DIGIT_NAMES)


class _Span(NamedTuple):
    kind: int
    start: int
    end: int


class _Edit(NamedTuple):
    """A range in a transducer's output and the input range it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


class _Transducer(NamedTuple):
    """Rewrites matches of ``pattern``. ``cue`` is a cheaper prefilter with no false negatives."""

    cue: str
    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, list[_Edit]]:
        edits, length_delta = [], 0

        def rewrite_and_record(match: re.Match) -> str:
            nonlocal length_delta
            replacement, start = self.rewrite(match), match.start() + length_delta
            edits.append(_Edit(start, start + len(replacement), *match.span()))
            length_delta += len(replacement) - len(match[0])
            return replacement

        return self.pattern.sub(rewrite_and_record, text), edits


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` detected in its full ``text``.

    A span has a ``kind`` from ``KINDS``, a ``start`` and an exclusive ``end`` in code points of the
    source text. It is marked ``disguised`` if it is detected only after normalization or after
    separating it from adjacent digits. Spans are ordered by kind and start, and can overlap. IP
    octets are at most 255, cards have 16 to 19 digits and pass the Luhn check, and phone numbers
    have a plus sign and 8 to 15 digits.

    Returns one row per input row, including duplicates and rows with a null ``doc_id``.
    A null or empty text has no spans. No shuffle is required.
    """
    spans = map_texts(partial(_find_in_slice, _build_cascade()), "text", _SPANS_SCHEMA)
    return docs.select("doc_id", spans.alias("spans"))


def redact_text(text: Column | str) -> Column:
    """Replace each PII span in ``text`` with a tag such as ``[EMAIL]``.

    Overlapping spans get one tag. The rest of the text is unchanged, and a null text becomes empty.
    """
    return map_texts(partial(_redact_slice, _build_cascade()), text, "string")


@cache
def _build_cascade() -> tuple[_Transducer, ...]:
    ascii_map = {
        c: folded
        for c in map(chr, range(0x80, 0x20000))
        if (folded := _fold_to_ascii(c)) != c
    }
    # Use a single range beyond the BMP, where individual characters would be searched linearly.
    foldable = (
        "[" + "".join(c for c in ascii_map if c <= "\uffff") + "\U00010000-\U0001ffff]"
    )
    bracketed_at, bracketed_dot = (
        rf"[\[({{<] ?(?:{sign}) ?[\])}}>]" for sign in ("at|@", r"dot|\.")
    )
    dot = rf" ?{bracketed_dot} ?|\b dot \b"
    # "at" is a common word, so match it only in uppercase or before an obfuscated domain.
    at = rf" ?{bracketed_at} ?|\b (?:@|(?-i:AT)) \b|\b at (?=[a-z0-9.-]{{1,253}}+(?:{dot}))"
    compile_pattern = partial(re.compile, flags=re.IGNORECASE | re.ASCII)
    return (
        _Transducer(
            foldable,
            re.compile(foldable),
            lambda match: ascii_map.get(match[0], match[0]),
        ),
        _Transducer(
            rf"(?i:\b(?:{_DIGIT_NAME})\b)",
            compile_pattern(rf"\b({_DIGIT_NAME})\b(?:[ -](?=(?:{_DIGIT_NAME})\b))?"),
            lambda match: str(_DIGIT_NAMES.index(match[1].lower())),
        ),
        _Transducer(
            r"(?i:\bplus ?[0-9])",
            compile_pattern(r"\bplus ?(?=[0-9])"),
            lambda match: "+",
        ),
        _Transducer(
            rf"(?i:{bracketed_at}|{dot})| @ | AT ",
            compile_pattern(at),
            lambda match: "@",
        ),
        _Transducer(rf"(?i:{dot})", compile_pattern(dot), lambda match: "."),
    )


def _fold_to_ascii(character: str) -> str:
    """Return the ASCII equivalent of a character, or the character itself if it has none."""
    category = unicodedata.category(character)
    if category == "Nd":
        return str(unicodedata.digit(character))
    if category in ("Cf", "Pd"):
        return "-" if category == "Pd" else ""
    folded = _HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return folded if folded.isascii() else character


def _detect(text: str) -> Iterator[_Span]:
    """Yield the leftmost non-overlapping matches of each kind, dropping invalid ones."""
    email, ip, card, phone = range(len(KINDS))
    cursor = 0
    for match in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : match.start()].rstrip(_MAILBOX_CHARACTERS))
        if start < match.start():
            yield _Span(email, start, match.end())
        cursor = match.end() if start < match.start() else match.start()
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
        if all(len(octet) == 3 and octet <= "255" for octet in octets):
            yield _Span(ip, *match.span())
    for match in _CARD.finditer(text):
        if 16 <= len(digits := _NOT_DIGIT.sub("", match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield _Span(card, *match.span())
    for match in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
            yield _Span(phone, *match.span())


def _detect_by_layout(text: str) -> Iterator[_Span]:
    """Detect card and phone numbers by their digit grouping, even when next to other digits."""
    for digit_run in _CARD.finditer(text):
        for match in _CARD_LAYOUT.finditer(text, *digit_run.span()):
            if _passes_luhn(_NOT_DIGIT.sub("", match[1])):
                yield _Span(KINDS.index("card"), *match.span(1))
    for match in _PHONE_LAYOUT.finditer(text):
        yield _Span(KINDS.index("phone"), *match.span())


def _detect_all(text: str) -> dict[_Span, bool]:
    """Map each detected span to whether it had to be separated from adjacent digits."""
    direct_spans = list(_detect(text))
    masked_text = _mask_spans(text, direct_spans)
    separated_spans = list(_detect_by_layout(masked_text))
    if direct_spans or separated_spans:
        separated_spans += _detect(_mask_spans(masked_text, separated_spans))
    return dict.fromkeys(separated_spans, True) | dict.fromkeys(direct_spans, False)


def _mask_spans(text: str, spans: list[_Span]) -> str:
    """Mask ``spans`` with newlines, preserving the length of ``text``."""
    parts, cursor = [], 0
    for _, start, end in _merge_spans(spans):
        parts += [text[cursor:start], "\n" * (end - start)]
        cursor = end
    return "".join([*parts, text[cursor:]])


def _merge_spans(spans: Iterable[_Span]) -> list[_Span]:
    """Sort spans and merge overlapping ones, keeping the kind of the first."""
    merged = []
    for span in sorted(spans, key=lambda span: (span.start, -span.end, span.kind)):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(merged[-1].end, span.end))
        else:
            merged.append(span)
    return merged


def _passes_luhn(digits: str) -> bool:
    values = (int(digit) << (i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in values) % 10 == 0


def _detect_obfuscated(cascade: tuple[_Transducer, ...], text: str) -> Iterator[_Span]:
    edit_history = []
    for transducer in cascade:
        text, edits = transducer.apply(text)
        edit_history.insert(0, edits)
    for kind, start, end in _detect_all(text):
        for edits in edit_history:
            start = _get_source_range(edits, start)[0]
            end = _get_source_range(edits, end - 1)[1]
        yield _Span(kind, start, end)


def _get_source_range(edits: list[_Edit], position: int) -> tuple[int, int]:
    """Map a character position in a transducer's output back to its input range."""
    if index := bisect_right(edits, position, key=lambda edit: edit.start):
        edit = edits[index - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1


def _scan(cascade: tuple[_Transducer, ...], texts: pa.Array) -> list[dict[_Span, bool]]:
    """Return each text's spans and obfuscation flags. Prefilters in Arrow to limit Python work."""
    spans_by_row = [{} for _ in range(len(texts))]
    prefilter = "|".join(transducer.cue for transducer in cascade)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, prefilter)
    ).to_pylist():
        spans_by_row[row] |= dict.fromkeys(
            _detect_obfuscated(cascade, texts[row].as_py()), True
        )
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, "[0-9@]")
    ).to_pylist():
        spans_by_row[row] |= _detect_all(texts[row].as_py())
    return spans_by_row


def _find_in_slice(cascade: tuple[_Transducer, ...], texts: pa.Array) -> pa.Array:
    rows = [
        [
            (KINDS[span.kind], span.start, span.end, spans[span])
            for span in sorted(spans)
        ]
        for spans in _scan(cascade, texts)
    ]
    return pa.array(rows, pa.list_(_SPAN_ARROW_TYPE))


def _redact_slice(cascade: tuple[_Transducer, ...], texts: pa.Array) -> pa.Array:
    results = []
    for text, spans in zip(texts.to_pylist(), _scan(cascade, texts), strict=True):
        parts, cursor = [], 0
        for kind, start, end in _merge_spans(spans):
            parts += [text[cursor:start], f"[{KINDS[kind].upper()}]"]
            cursor = end
        results.append("".join([*parts, text[cursor:]]))
    return pa.array(results, pa.string())
