"""Detection of personally identifiable information (PII) and credentials in text."""

import hashlib
import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from tremorcast.llm.names import GIVEN_NAME_TO_GROUP, TITLES

# Well-known addresses that do not identify a specific host.
_NON_IDENTIFYING_IPS = (
    "0.0.0.0",
    "127.0.0.1",
    "255.255.255.0",
    "255.255.255.255",
    "::",
    "::1",
)
# Longer secrets are normalised to `DIGEST_PREFIX` plus their digest. Secrets never contain a space,
# so the prefix cannot collide with a real one.
_MAX_UNHASHED_SECRET_LENGTH = 1024
DIGEST_PREFIX = "sha256 "


class Mention(NamedTuple):
    """An entity's span in a text. `value` is normalised, so all spellings of an entity share it."""

    start: int
    stop: int
    kind: str
    value: str
    gender: str | None = None


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _normalise_alphanumeric(text: str) -> str:
    return "".join(filter(str.isalnum, text)).lower()


def _normalise_card(text: str) -> str | None:
    return (
        None
        if luhn_remainder(_normalise_alphanumeric(text))
        else _normalise_alphanumeric(text)
    )


def _normalise_iban(text: str) -> str | None:
    return (
        _normalise_alphanumeric(text)
        if iban_remainder(_normalise_alphanumeric(text)) == 1
        else None
    )


def _normalise_phone(text: str) -> str | None:
    return (
        _normalise_alphanumeric(text)
        if 8 <= len(_normalise_alphanumeric(text)) <= 15
        else None
    )


def _normalise_ip_address(text: str) -> str | None:
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return None
    return None if str(address) in _NON_IDENTIFYING_IPS else str(address)


def _normalise_secret(text: str) -> str:
    if len(text) <= _MAX_UNHASHED_SECRET_LENGTH:
        return text
    return DIGEST_PREFIX + hashlib.sha256(text.encode()).hexdigest()


def _normalise_credential(text: str) -> str | None:
    return _normalise_secret(text) if any(map(str.isdigit, text)) else None


_OPEN = r"(?<![\w+]|\d[.-])"
_CLOSE = r"(?!\w|[.-]\d)"
_CREDENTIAL_PREFIX = (
    r"(?i:password|passwd|secret|token|api[_-]?key)[\"']? ?[=:] ?[\"']?"
)
_CREDENTIAL_VALUE = regex.compile(r"[^\s\"']{5,}[^\s\"'.,;]")
_GROUPED_CARD = r"[2-6]\d{3}([ -])(?:\d{4}\2\d{4}\2|\d{6}\2\d)\d{4}"
_NORTH_AMERICAN_PHONE = r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
_INTERNATIONAL_PHONE = r"[2-9]\d{0,2}(?:[ .-]?(?:\(\d{1,4}\)|\d)){5,13}"
_KEY_PREFIX = r"(?:AKIA|ASIA|gh[pousr]_|sk_live_|xox[abp]-)"

# Detectors in precedence order. Each has an entity kind, a pattern whose group 1 is the span to
# replace, and a normaliser that returns the span's value, or None for a false positive.
_DETECTORS: list[tuple[str, regex.Pattern, Callable[[str], str | None]]] = [
    (kind, regex.compile(pattern.replace(r"\d", "[0-9]")), normalise)
    for kind, pattern, normalise in [
        (
            "email",
            r"(?<!\w)(\w[\w.+%-]{0,63}@(?:[\w-]{1,63}\.){1,8}\pL{2,24})(?!\w)",
            str.lower,
        ),
        (
            "secret",
            rf"\b{_KEY_PREFIX}([A-Za-z0-9][A-Za-z0-9-]{{15,}})",
            _normalise_secret,
        ),
        (
            "secret",
            rf"{_CREDENTIAL_PREFIX}({_CREDENTIAL_VALUE.pattern})",
            _normalise_credential,
        ),
        (
            "iban",
            r"\b([A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
            _normalise_iban,
        ),
        ("card", rf"{_OPEN}([2-6]\d{{12,18}}){_CLOSE}", _normalise_card),
        ("card", rf"{_OPEN}({_GROUPED_CARD}){_CLOSE}", _normalise_card),
        ("ssn", rf"{_OPEN}(\d{{3}}-\d\d-\d{{4}}){_CLOSE}", _normalise_alphanumeric),
        (
            "ipv4",
            rf"{_OPEN}(\d{{1,3}}(?:\.\d{{1,3}}){{3}}){_CLOSE}",
            _normalise_ip_address,
        ),
        (
            "ipv6",
            r"(?<![\w:])((?:\p{AHex}{1,4}:){2}[\p{AHex}:]{0,28}\p{AHex})(?![\w:])",
            _normalise_ip_address,
        ),
        (
            "phone",
            rf"{_OPEN}(?:\+?1[ .-]?)?({_NORTH_AMERICAN_PHONE}){_CLOSE}",
            _normalise_phone,
        ),
        (
            "phone",
            rf"{_OPEN}\+1 ?(\d{{3}} ?\d{{3}}[ -]?\d{{4}}){_CLOSE}",
            _normalise_phone,
        ),
        ("phone", rf"{_OPEN}\+({_INTERNATIONAL_PHONE}){_CLOSE}", _normalise_phone),
    ]
]

_TITLE = "|".join(TITLES)
_GIVEN_NAME = "|".join(name.capitalize() for name in GIVEN_NAME_TO_GROUP)
_CAPITALISED = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,40}(?:-\p{Lu}\p{Ll}{1,40})?\b"
_NAME_PART = regex.compile(rf"\b{_CAPITALISED}")
_PERSON = regex.compile(
    rf"\b(?:(?:(?P<title>{_TITLE})\.? ){{1,3}}(?P<name>{_CAPITALISED}(?: {_CAPITALISED})?)"
    rf"|(?P<name>(?:(?:{_GIVEN_NAME}) ){{1,2}}(?:\p{{Lu}}\. )?{_CAPITALISED}))"
)

# Prefilters that Arrow runs in a single pass. Any match of the patterns above also matches one.
_STRUCTURED_PREFILTER = rf"[0-9@]|{_KEY_PREFIX}|[a-fA-F]:[a-fA-F]"
_PERSON_PREFILTER = rf"(?:(?:{_TITLE})\.?|{_GIVEN_NAME}) \p{{Lu}}"


def mentions_by_row(texts: pa.Array) -> Iterator[tuple[int, list[Mention]]]:
    """Yield the row index and mentions, sorted by position, for each text that has any."""
    may_have_structured = pc.match_substring_regex(texts, _STRUCTURED_PREFILTER)
    may_have_name = pc.match_substring_regex(texts, _PERSON_PREFILTER)
    for row in pc.indices_nonzero(
        pc.or_(may_have_structured, may_have_name)
    ).to_pylist():
        text = texts[row].as_py()
        candidates = [
            *_find_structured_mentions(text),
            *(_find_name_mentions(text) if may_have_name[row].as_py() else ()),
        ]
        if candidates:
            yield row, _resolve_overlaps(candidates, text)


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    for kind, pattern, normalise in _DETECTORS:
        for match in pattern.finditer(text):
            if value := normalise(match[1]):
                yield Mention(*match.span(1), kind, value)


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Find names starting with a title or known given name and yield every use of their parts."""
    name_parts = {}
    for person in _PERSON.finditer(text):
        *given_names, family_name = _NAME_PART.findall(person["name"])
        if family_name in given_names:
            continue
        gender = next(filter(None, map(TITLES.get, person.captures("title"))), None)
        for name in given_names:
            name_parts.setdefault(name, ("given_name", name.lower(), gender))
        name_parts.setdefault(family_name, ("family_name", family_name.lower()))
    for match in _NAME_PART.finditer(text) if name_parts else ():
        if match[0] in name_parts:
            yield Mention(*match.span(), *name_parts[match[0]])


def _resolve_overlaps(
    mentions_by_precedence: list[Mention], text: str
) -> list[Mention]:
    covered, resolved = bytearray(len(text)), []
    for mention in mentions_by_precedence:
        for part in _non_overlapping_parts(
            mention, bytes(covered[mention.start : mention.stop]), text
        ):
            covered[part.start : part.stop] = [True] * (part.stop - part.start)
            resolved.append(part)
    return sorted(resolved)


def _non_overlapping_parts(
    mention: Mention, covered: bytes, text: str
) -> Iterator[Mention]:
    """Yield the mention if it has no overlap, or a secret's uncovered credential-like parts."""
    if not any(covered):
        yield mention
    elif mention.kind == "secret":
        for gap in regex.finditer(rb"\x00+", covered):
            start, stop = (mention.start + offset for offset in gap.span())
            match = _CREDENTIAL_VALUE.match(text, start, stop)
            if match and (value := _normalise_credential(match[0])):
                yield Mention(*match.span(), "secret", value)
