"""Find certain and candidate personal data spans in a single text. All searches run in linear time."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

from sensorlake.llm.boosting import LEVELS

KINDS = ("email", "ip", "card", "phone", "national_id", "iban")
EMAIL, IP, CARD, PHONE, NATIONAL_ID, IBAN = range(len(KINDS))
N_FEATURES = 22

# Prefilter: every span contains a match, so texts and lines without one can be skipped.
TRIGGER_PATTERN = r"[0-9@]|[ (\[]dot[ )\]]|[(\[]at[)\]]"

# Context keywords that indicate personal data, and those that indicate other kinds of numbers.
PERSONAL_CUES = (
    "call",
    "phone",
    "tel",
    "mobile",
    "fax",
    "contact",
    "email",
    "mail",
    "write",
    "card",
    "visa",
    "ssn",
    "security",
    "iban",
    "account",
    "ip",
    "address",
    "client",
    "telefon",
    "teléfono",
    "téléphone",
    "tarjeta",
    "carte",
    "karte",
    "konto",
)
NON_PERSONAL_CUES = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "isbn",
    "sku",
    "version",
    "build",
    "release",
    "page",
    "pages",
    "section",
    "total",
    "price",
    "population",
    "timestamp",
    "ticket",
    "item",
    "model",
    "install",
    "commande",
    "pedido",
    "rechnung",
    "seite",
)

_CERTAIN_PATTERNS = (
    regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    re.compile(r"[0-9](?:[ -]?[0-9])++"),
    re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
)
_SPELLED_DOT = r"(?: ?[(\[]dot[)\]] ?| dot )"
_ADDRESS_PATTERNS = (
    (
        EMAIL,
        ("@", "at)", "at]"),
        rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+ ?(?:@|[(\[]at[)\]]) ?[\w-]{{1,63}}+(?:(?:\.|{_SPELLED_DOT})[\w-]{{1,63}}+){{0,5}}",
    ),
    (
        EMAIL,
        ("dot",),
        rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+ at [\w-]{{1,63}}+(?:{_SPELLED_DOT}[\w-]{{1,63}}+){{1,5}}",
    ),
    (IP, (":",), r"(?<![\w:])(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{1,4}(?![\w:])"),
)
_ADDRESS_PATTERNS = tuple(
    (kind, hints, re.compile(pattern)) for kind, hints, pattern in _ADDRESS_PATTERNS
)
_IBAN_RE = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_TRIGGER_RE = re.compile(TRIGGER_PATTERN)
_NUMBER_RUN_RE = re.compile(r"[0-9]++(?:(?:[ ./-]|\) ?| ?\()[0-9]++)*+")
_DIGITS_RE = re.compile(r"[0-9]+")
_WORD_RE = re.compile(r"[^\W\d_]+")
_DATE_RE = re.compile(
    r"(19|20)\d\d[-./][01]\d[-./][0-3]\d|[0-3]?\d[-./][0-3]?\d[-./](19|20)\d\d"
)
_CONTEXT_CHARS = 40


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def find_spans(text: str) -> Iterator[tuple[list[Span], list[Span]]]:
    """Yield the certain spans and candidate spans of each line that passes the prefilter. Spans may overlap."""
    offset = 0
    for line in text.split("\n"):
        if _TRIGGER_RE.search(line):
            yield tuple(
                [Span(offset + start, kind, offset + end) for start, kind, end in spans]
                for spans in (_find_certain_spans(line), _find_candidate_spans(line))
            )
        offset += len(line) + 1


def features(text: str, span: Span) -> list[int]:
    """Extract ``N_FEATURES`` small integer features describing a candidate's format and context."""
    value = text[span.start : span.end]
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    right_context = text[span.end : span.end + 2]
    groups = _DIGITS_RE.findall(value) or [""]
    digits = "".join(groups)
    words_nearest_first = _WORD_RE.findall(left_context.lower())[::-1]
    raw_features = [
        span.kind,
        len(value),
        len(digits),
        len(set(digits)),
        int(digits[:1] or 10),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        max(map(len, groups)),
        value.startswith("+") + 2 * (value.count("(") != value.count(")")),
        value.count(" "),
        value.count("."),
        value.count("-"),
        sum(separator in value for separator in " .-/"),
        _is_well_formed(span.kind, value),
        _DATE_RE.search(value) is not None,
        _character_class(left_context[-1:]),
        _character_class(right_context[:1]),
        _character_class(left_context[-2:-1]),
        _character_class(right_context[1:]),
        *(
            next(
                (
                    distance
                    for distance, word in enumerate(words_nearest_first)
                    if word in cues
                ),
                LEVELS,
            )
            for cues in (PERSONAL_CUES, NON_PERSONAL_CUES)
        ),
    ]
    return [min(feature, LEVELS - 1) for feature in raw_features]


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def iban_remainder(iban: str) -> int:
    """The remainder that is 1 for a correct account number, written without blanks."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _find_certain_spans(line: str) -> Iterator[Span]:
    for kind, pattern in enumerate(_CERTAIN_PATTERNS):
        if kind != EMAIL or "@" in line:
            for match in pattern.finditer(line):
                if kind == EMAIL or _is_well_formed(kind, match[0]):
                    yield Span(match.start(), kind, match.end())


def _find_candidate_spans(line: str) -> Iterator[Span]:
    for kind, hints, pattern in _ADDRESS_PATTERNS:
        if any(hint in line for hint in hints):
            yield from (
                Span(match.start(), kind, match.end())
                for match in pattern.finditer(line)
            )
    for match in _IBAN_RE.finditer(line):
        ends = [
            pos for pos in range(match.start() + 15, match.end()) if line[pos] == " "
        ]
        yield from (Span(match.start(), IBAN, end) for end in [*ends, match.end()])
    for run in _NUMBER_RUN_RE.finditer(line):
        groups = [group.span() for group in _DIGITS_RE.finditer(line, *run.span())]
        for i in range(len(groups)):
            yield from _find_number_candidates(line, groups[i : i + 7])


def _find_number_candidates(line: str, groups: list[tuple[int, int]]) -> Iterator[Span]:
    """Yield a candidate span for each kind that a prefix of the digit ``groups`` could match."""
    start, lengths = groups[0][0], []
    for group_start, end in groups:
        lengths.append(end - group_start)
        if 7 <= sum(lengths) <= 15:
            yield Span(start - (line[start - 1 : start] in ("+", "(")), PHONE, end)
        if 13 <= sum(lengths) <= 19:
            yield Span(start, CARD, end)
        if lengths in ([3, 2, 4], [9]):
            yield Span(start, NATIONAL_ID, end)
        if len(lengths) == 4 and line.count(".", start, end) == 3:
            yield Span(start, IP, end)


def _is_well_formed(kind: int, value: str) -> bool:
    groups = _DIGITS_RE.findall(value)
    digits = "".join(groups)
    if kind == EMAIL:
        return re.search(r"(\.|dot\W+)[^\W\d_]{2,}$", value) is not None
    if kind == IP and ":" in value:
        return value.count(":") == 7 or value.count("::") == 1
    if kind == IP:
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255 for octet in groups
        )
    if kind == CARD:
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == PHONE:
        return 9 <= len(digits) <= 15
    if kind == NATIONAL_ID:
        return "001" <= digits[:3] <= "899"
    return iban_remainder(value.replace(" ", "")) == 1


def _character_class(character: str) -> int:
    if character.isalnum():
        return 0 if character.isdigit() else 1
    return next(
        (
            class_id
            for class_id, charset in enumerate(("-/+_", ".,:", "$€£#="), 2)
            if character and character in charset
        ),
        5,
    )
