"""Parsers for each type of personal data (PII), with the anchor strings that trigger them.

A parser inspects only the text around one anchor. It expands to the right by matching a regex at the
anchor, optionally expands to the left, and then validates the candidate span.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from ipaddress import AddressValueError, IPv6Address
from string import ascii_letters, digits

_MAX_LOOKBEHIND_CHARS = 80
_LOCAL_PART_CHARS = frozenset(ascii_letters + digits + "._%+-")


@dataclass(frozen=True)
class Parser:
    """A parser for one PII type. `anchors` are lowercase.

    If `right` has a group named `value`, the span covers only that group. `left` takes the text, the
    anchor's start offset and the minimum allowed offset, and returns the span's start or None.
    """

    kind: str
    anchors: tuple[str, ...]
    right: re.Pattern[str]
    left: Callable[[str, int, int], int | None] | None = None
    is_valid: Callable[[str], bool] = bool

    def expand(self, text: str, anchor: int, floor: int) -> tuple[int, int] | None:
        """Return the unvalidated (start, end) span around an anchor, or None if there is no match."""
        match = self.right.match(text, anchor)
        if not match:
            return None
        if self.left is None:
            return match.span(match.lastgroup or 0)
        start = self.left(text, anchor, floor)
        return None if start is None else (start, match.end())


def _find_local_part_start(text: str, anchor: int, floor: int) -> int | None:
    start = anchor
    while start > floor and text[start - 1] in _LOCAL_PART_CHARS:
        start -= 1
    return start if start < anchor else None


def _preceded_by(pattern: str) -> Callable[[str, int, int], int | None]:
    prefix_regex = re.compile(rf"(?:{pattern})\Z")

    def find_start(text: str, anchor: int, floor: int) -> int | None:
        match = prefix_regex.search(
            text, max(floor, anchor - _MAX_LOOKBEHIND_CHARS), anchor
        )
        return match.start() if match else None

    return find_start


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in digits]


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


def _make_card_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    def passes_luhn(value: str) -> bool:
        card_digits = _extract_digits(value)
        checksum = sum(card_digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2]
        )
        return min_digits <= len(card_digits) <= max_digits and checksum % 10 == 0

    return passes_luhn


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        IPv6Address(value)
    except AddressValueError:
        return False
    return sum(map(bool, value.split(":"))) >= 3


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _make_keyword_parser(
    kind: str,
    keywords: tuple[str, ...],
    value: str,
    is_valid: Callable[[str], bool] = bool,
) -> Parser:
    """Build a parser for a value that follows a keyword, optionally separated by "number" or punctuation."""
    keyword_pattern = "|".join(map(re.escape, keywords))
    pattern = rf"\b(?i:(?:{keyword_pattern})(?: ?(?:number|nummer|no|nr|id))?(?: is)?)[ .:#=]{{1,4}}(?P<value>{value})(?!\w)"
    return Parser(kind, keywords, re.compile(pattern), is_valid=is_valid)


_DIGITS = tuple(digits)
_NAME = r"[A-ZÀ-Þ][\w'-]+"
_DOT = r"(?:\.| ?[\[(](?i:dot)[\])] ?)"

# Street types: English ones follow the name, German ones are suffixes, French and Spanish ones precede it.
_ENGLISH_STREETS = ("street", "avenue", "road", "lane", "boulevard", "drive")
_GERMAN_STREETS = ("straße", "strasse", "gasse", "allee", "platz")
_ROMANCE_STREETS = ("rue ", "calle ", "avenida ")

BASE_PARSERS = (
    Parser(
        "email",
        ("@",),
        re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
        left=_find_local_part_start,
    ),
    Parser(
        "ip",
        _DIGITS,
        re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        is_valid=_is_ipv4,
    ),
    Parser(
        "card",
        _DIGITS,
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        is_valid=_make_card_validator(16, 19),
    ),
    Parser(
        "phone",
        ("+",),
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        is_valid=_make_digit_count_validator(8, 15),
    ),
)

EXTENDED_PARSERS = (
    Parser(
        "spelled_email",
        ("[at]", "(at)", "%40"),
        re.compile(rf"(?:[\[(](?i:at)[\])] ?|%40)[\w-]++(?:{_DOT}[\w-]++)++"),
        left=_preceded_by(r"[\w.+-]++ ?"),
    ),
    Parser(
        "international_email",
        ("@",),
        re.compile(r"@[\w-]++(?:\.[\w-]++)++"),
        left=_preceded_by(r"[\w.%+-]++"),
    ),
    Parser("url_login", ("://",), re.compile(r"://(?P<value>[^\s/:@]++:[^\s/@]++)@")),
    Parser(
        "ipv6",
        (":",),
        re.compile(r"(?::[0-9A-Fa-f]{0,4}){2,7}(?<!:)(?![\w:])"),
        left=_preceded_by(r"(?<![\w:])[0-9A-Fa-f]{4}"),
        is_valid=_is_ipv6,
    ),
    # 15-digit card numbers, and card or phone numbers adjacent to other digits.
    Parser(
        "grouped_card",
        _DIGITS,
        re.compile(
            r"(?<![\w.])(?:[0-9]{4}(?:[ -]?[0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})(?!\w)"
        ),
        is_valid=_make_card_validator(15, 16),
    ),
    Parser(
        "grouped_phone",
        ("+", "("),
        re.compile(r"(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])"),
    ),
    _make_keyword_parser(
        "local_phone",
        (
            "tel:",
            "tel.",
            "phone",
            "telephone",
            "telefon",
            "téléphone",
            "teléfono",
            "mobile",
            "fax",
        ),
        r"\(?[0-9][ ()./0-9-]{5,20}[0-9]",
        _make_digit_count_validator(7, 15),
    ),
    Parser(
        "phone_link",
        ("tel:", "sms:"),
        re.compile(r"\b\w{3}:(?P<value>\+?[0-9][().0-9-]{5,20}[0-9])"),
    ),
    _make_keyword_parser(
        "iban",
        ("iban",),
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        _is_iban,
    ),
    _make_keyword_parser(
        "account",
        ("account", "acct", "konto", "compte", "cuenta"),
        r"[0-9](?:[ -]?[0-9]){7,19}",
    ),
    _make_keyword_parser(
        "ssn",
        ("ssn", "social security"),
        r"(?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4}",
    ),
    Parser(
        "address",
        _ENGLISH_STREETS,
        re.compile(rf"(?:{'|'.join(map(str.title, _ENGLISH_STREETS))})\b"),
        left=_preceded_by(rf"\b[0-9]{{1,5}}[A-Z]? (?:{_NAME} ){{1,3}}"),
    ),
    Parser(
        "address",
        _GERMAN_STREETS,
        re.compile(rf"(?:{'|'.join(_GERMAN_STREETS)}) [0-9]{{1,3}}[a-z]?\b"),
        left=_preceded_by(rf"\b{_NAME}"),
    ),
    Parser(
        "address",
        _ROMANCE_STREETS[:1],
        re.compile(rf"\w+ (?:(?:de|du|des|la) ){{0,2}}{_NAME}(?: {_NAME})?"),
        left=_preceded_by(r"\b[0-9]{1,4},? "),
    ),
    Parser(
        "address",
        _ROMANCE_STREETS[1:],
        re.compile(
            rf"\b\w+ (?:(?:de|del|la) ){{0,2}}{_NAME}(?: {_NAME})?,? [0-9]{{1,4}}\b"
        ),
    ),
)
