"""PII detection in a single text: Aho-Corasick finds anchors, and matchers expand them into spans.

Each matcher takes the text, the anchor's start and end offsets, and ``floor``, the earliest offset
at which a match may start. It returns ``(start, end, is_valid)`` for the candidate it scanned, or
None if there is no candidate. It resumes at the first anchor after that end, so rejected candidates
are never retried and the scan runs in linear time.
"""

from __future__ import annotations

import ipaddress
import string
from collections import defaultdict
from functools import cache
from typing import NamedTuple

import ahocorasick

DIGITS = frozenset(string.digits)
ALPHANUMERIC = frozenset(string.ascii_letters) | DIGITS
EMAIL_LOCAL_CHARS = ALPHANUMERIC | set("._%+-")
HOST_LABEL_CHARS = ALPHANUMERIC | {"-"}
PHONE_CHARS = DIGITS | set(" ().-")
IPV6_CHARS = frozenset(string.hexdigits + ":.")
USER_INFO_CHARS = ALPHANUMERIC | set("._~%!$&*+=:-")
SECRET_CHARS = ALPHANUMERIC | set("._~+/=!@#$%^&*-")
KEYWORD_SEPARATORS = frozenset(" \t:=#.\"'")
MAX_KEYWORD_GAP = 6
URL_CHARS = ALPHANUMERIC | set("._~%!$&*+,;=:@/?#-")

# URL path segments and query parameters that precede a user or session identifier.
PROFILE_PATH_SEGMENTS = frozenset(
    ["user", "users", "member", "members", "profile", "profiles"]
)
PII_QUERY_PARAMS = frozenset(
    ["email", "phone", "user", "username", "user_id", "uid", "session"]
)
# Street name suffixes.
STREET_TYPES = (
    "Street",
    "St.",
    "Road",
    "Rd.",
    "Avenue",
    "Ave.",
    "Boulevard",
    "Blvd.",
    "Lane",
)
MAX_STREET_WORDS = 3
MAX_STREET_CHARS = 80

MatchResult = tuple[int, int, bool] | None


class Span(NamedTuple):
    """A half-open code point range ``[start, end)`` containing PII of type ``kind``."""

    kind: str
    start: int
    end: int


def _forward(text: str, pos: int, charset: frozenset) -> int:
    while pos < len(text) and text[pos] in charset:
        pos += 1
    return pos


def _scan_backward(text: str, pos: int, charset: frozenset, floor: int) -> int:
    while pos > floor and text[pos - 1] in charset:
        pos -= 1
    return pos


def _scan_groups(
    text: str, pos: int, charset: frozenset, separators: str, most: int = 0
) -> list[str]:
    """Return the runs of ``charset`` characters from ``pos``, delimited by single separators.

    If nonzero, ``most`` limits the number of groups returned.
    """
    groups = []
    while (end := _forward(text, pos, charset)) > pos:
        groups.append(text[pos:end])
        if len(groups) == most or end == len(text) or text[end] not in separators:
            break
        pos = end + 1
    return groups


def _groups_end(groups: list[str], start: int) -> int:
    return start + len(" ".join(groups))


def _count_digits(text: str) -> int:
    return sum(map(DIGITS.__contains__, text))


def _value_start(text: str, start: int, end: int) -> int | None:
    """Return the offset of the value that closely follows a standalone keyword, or None."""
    value_start = _forward(text, end, KEYWORD_SEPARATORS)
    is_standalone = (
        not text[start - 1 : start].isalnum()
        and end < value_start <= end + MAX_KEYWORD_GAP
    )
    return value_start if is_standalone else None


def _find_phone_end(text: str, start: int) -> int:
    return _scan_backward(
        text, _forward(text, start, PHONE_CHARS), PHONE_CHARS - DIGITS, start
    )


def _match_email(text: str, start: int, end: int, floor: int) -> MatchResult:
    match_start = _scan_backward(text, start, EMAIL_LOCAL_CHARS, floor)
    labels = _scan_groups(text, end, HOST_LABEL_CHARS, ".")
    if match_start == start or len(labels) < 2:
        return None
    return match_start, _groups_end(labels, end), True


def _match_ipv4(text: str, start: int, end: int, floor: int) -> MatchResult:
    groups = _scan_groups(text, start, DIGITS, ".", most=4)
    octets = (group.lstrip("0") for group in groups)
    is_valid = len(groups) == 4 and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )
    return start, _groups_end(groups, start), is_valid


def _match_card(text: str, start: int, end: int, floor: int) -> MatchResult:
    groups = _scan_groups(text, start, DIGITS, " -")
    digits = "".join(groups)
    return (
        start,
        _groups_end(groups, start),
        12 <= len(digits) <= 19 and _passes_luhn(digits),
    )


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _match_phone(text: str, start: int, end: int, floor: int) -> MatchResult:
    end = _find_phone_end(text, start + 1)
    return start, end, 9 <= _count_digits(text[start:end]) <= 15


def _match_local_phone(text: str, start: int, end: int, floor: int) -> MatchResult:
    if (value_start := _value_start(text, start, end)) is None:
        return None
    end = _find_phone_end(text, value_start)
    return value_start, end, 7 <= _count_digits(text[value_start:end]) <= 15


def _match_ipv6(text: str, start: int, end: int, floor: int) -> MatchResult:
    start = _scan_backward(text, start, IPV6_CHARS, floor)
    scan_end = _forward(text, end, IPV6_CHARS)
    address = text[start:scan_end].rstrip(".")
    is_inside_word = (
        text[start - 1 : start].isalnum() or text[scan_end : scan_end + 1].isalnum()
    )
    # Candidates with fewer than three groups are usually slices or scoped names in source code.
    if is_inside_word or sum(map(bool, address.split(":"))) < 3:
        return start, scan_end, False
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return start, scan_end, False
    return start, start + len(address), True


def _match_url_credentials(text: str, start: int, end: int, floor: int) -> MatchResult:
    scan_end = _forward(text, end, USER_INFO_CHARS)
    return end, scan_end, scan_end > end and text.startswith("@", scan_end)


def _match_personal_url(text: str, start: int, end: int, floor: int) -> MatchResult:
    match_start = _scan_backward(text, start, ALPHANUMERIC, floor)
    scan_end = _forward(text, end, URL_CHARS)
    url = text[end:scan_end].rstrip(".,;:!?")
    path, _, query = url.partition("#")[0].partition("?")
    host, *segments = path.lower().rstrip("/").split("/")
    query_params = (param.partition("=") for param in query.lower().split("&"))
    has_pii = (
        any(len(segment) > 1 and segment[0] in "~@" for segment in segments[:1])
        or not PROFILE_PATH_SEGMENTS.isdisjoint(segments[:-1])
        or any(value and key in PII_QUERY_PARAMS for key, _, value in query_params)
    )
    if has_pii and host and match_start < start:
        return match_start, end + len(url), True
    return match_start, scan_end, False


def _match_street_address(text: str, start: int, end: int, floor: int) -> MatchResult:
    """Scan backward from a street suffix over capitalized words or ordinals to a house number."""
    if text[end : end + 1].isalnum():
        return None
    *words, current_word = text[max(floor, start - MAX_STREET_CHARS) : start].split(" ")
    for preceding_word in reversed(words[-MAX_STREET_WORDS:]):
        is_ordinal = current_word[:-2].isdigit() and current_word.lower().endswith(
            ("st", "nd", "rd", "th")
        )
        if not (is_ordinal or (current_word.isalpha() and current_word[0].isupper())):
            return None
        start -= len(current_word) + 1
        number_start = _scan_backward(text, start, DIGITS, start - len(preceding_word))
        if (
            0 < start - number_start <= 5
            and not text[number_start - 1 : number_start].isalnum()
        ):
            return number_start, end, True
        current_word = preceding_word
    return None


def _match_iban(text: str, start: int, end: int, floor: int) -> MatchResult:
    value_start = _value_start(text, start, end)
    groups = (
        []
        if value_start is None
        else _scan_groups(text, value_start, ALPHANUMERIC, " ", most=9)
    )
    while groups:
        iban = "".join(groups)
        if 15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit():
            if (
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                == 1
            ):
                return value_start, _groups_end(groups, value_start), True
        groups.pop()
    return None


def _match_account(text: str, start: int, end: int, floor: int) -> MatchResult:
    value_start = _value_start(text, start, end)
    if value_start is None or not (
        groups := _scan_groups(text, value_start, DIGITS, " -")
    ):
        return None
    return (
        value_start,
        _groups_end(groups, value_start),
        6 <= len("".join(groups)) <= 20,
    )


def _match_secret(text: str, start: int, end: int, floor: int) -> MatchResult:
    value_start = _value_start(text, start, end)
    if value_start is None or not set(text[end:value_start]) & set(":="):
        return None
    secret = text[value_start : _forward(text, value_start, SECRET_CHARS)].rstrip(".")
    return (
        value_start,
        value_start + len(secret),
        len(secret) >= 8 and _count_digits(secret) > 0,
    )


def _case_variants(*words: str) -> set[str]:
    return {
        case_fn(word)
        for word in words
        for case_fn in (str, str.capitalize, str.title, str.upper)
    }


# Maps each PII kind to (matcher, anchors). Entry order breaks ties for spans with the same start.
PII_MATCHERS = {
    "email": (_match_email, ["@"]),
    "ip": (_match_ipv4, DIGITS),
    "card": (_match_card, DIGITS),
    "phone": (_match_phone, [f"+{digit}" for digit in DIGITS]),
    "spelled_email": (_match_email, _case_variants("[at]", "(at)", " [at] ", " (at) ")),
    "ipv6": (_match_ipv6, [f":{digit}" for digit in string.hexdigits]),
    "login": (_match_url_credentials, ["://"]),
    "personal_url": (_match_personal_url, ["://"]),
    "street": (
        _match_street_address,
        [f" {case_fn(word)}" for word in STREET_TYPES for case_fn in (str, str.upper)],
    ),
    "local_phone": (
        _match_local_phone,
        _case_variants("tel", "telephone", "phone", "mobile", "fax"),
    ),
    "iban": (_match_iban, _case_variants("iban")),
    "account": (
        _match_account,
        _case_variants("account", "account no", "account number", "acct", "ssn"),
    ),
    "secret": (
        _match_secret,
        _case_variants("password", "passwd", "secret", "token", "api_key", "apikey"),
    ),
}
KIND_ORDER = {kind: index for index, kind in enumerate(PII_MATCHERS)}


@cache
def _build_automaton() -> ahocorasick.Automaton:
    matchers_by_anchor = defaultdict(list)
    for kind, (matcher, anchors) in PII_MATCHERS.items():
        for anchor in anchors:
            matchers_by_anchor[anchor].append((kind, matcher))
    automaton = ahocorasick.Automaton()
    for anchor, matchers in matchers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), matchers))
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[Span]:
    """Return PII spans sorted by start offset and kind. Only different kinds can overlap."""
    spans = []
    resume_offsets = dict.fromkeys(PII_MATCHERS, 0)
    for last_index, (anchor_length, matchers) in _build_automaton().iter(text):
        anchor_start = last_index + 1 - anchor_length
        for kind, matcher in matchers:
            if anchor_start >= resume_offsets[kind] and (
                result := matcher(
                    text, anchor_start, last_index + 1, resume_offsets[kind]
                )
            ):
                start, resume_offsets[kind], is_valid = result
                if is_valid:
                    spans.append(Span(kind, start, resume_offsets[kind]))
    return sorted(spans, key=lambda span: (span.start, KIND_ORDER[span.kind]))


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with a tag such as ``<EMAIL>``, merging overlapping spans into one tag."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
