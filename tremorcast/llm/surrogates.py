"""Keyed surrogates for PII entities that preserve kind, gender, script and format."""

import hmac
import ipaddress
import string
from collections.abc import Sequence

from tremorcast.llm.entities import (
    DIGEST_PREFIX,
    Mention,
    iban_remainder,
    luhn_remainder,
)
from tremorcast.llm.names import (
    GIVEN_NAME_TO_GROUP,
    GENDERED_ENDINGS,
    GIVEN_NAMES,
    get_alphabet,
)

# After this many collisions, assume few values are free and let names and addresses get longer.
_ATTEMPTS_PER_LENGTH = 3
# Extra rounds of attempts for which numbers keep their format before it is considered exhausted.
_MAX_NUMBER_RETRIES = 2
# Minimum number of random symbols in a seeded secret, so that different seeds do not collide.
_MIN_RANDOM_SYMBOLS = 40


class _KeyedRandom:
    """An HMAC-based PRNG, deterministic for a key and context and unpredictable without the key."""

    def __init__(self, key: bytes, *context: object):
        self._state = hmac.digest(key, repr(context).encode(), "sha256")

    def pick[T](self, options: Sequence[T]) -> T:
        self._state = hmac.digest(self._state, b"next", "sha256")
        return options[int.from_bytes(self._state[:8]) % len(options)]

    def digits(self, count: int) -> str:
        return "".join(self.pick(string.digits) for _ in range(count))

    def like(self, text: str) -> str:
        """Replace digits with random digits and letters with random letters of the same script and case."""
        return "".join(map(self._like, text))

    def secret(self, template: str, extra_length: int) -> str:
        if set(template) <= set(string.hexdigits.lower()) and not template.isdigit():
            return "".join(self.pick("0123456789abcdef") for _ in template)
        return self.like(template) + self.digits(extra_length)

    def word(self, template: str, n_syllables: int) -> str:
        consonants, vowels = get_alphabet(template[0])
        syllables = (
            self.pick(consonants) + self.pick(vowels) for _ in range(n_syllables)
        )
        return "".join(syllables) + self.pick(consonants)

    def _like(self, char: str) -> str:
        if char.isalpha():
            letter = self.pick("".join(get_alphabet(char)))
            return letter.upper() if char.isupper() else letter
        return self.pick(string.digits) if char.isalnum() else char


def generate_surrogate(
    key: bytes, kind: str, value: str, gender: str | None, attempt: int
) -> str:
    """Generate a surrogate for an entity value. Increment `attempt` to retry after a collision.

    Card numbers keep their network and IBANs their country, both with valid check digits. Phone
    numbers keep their leading digits, and emails that share a domain share a surrogate domain.

    A large corpus can exhaust a format, e.g. when a directory lists every number in an exchange.
    Phone and social security numbers then gain digits, and IPv4 addresses fall back to IPv6.

    A secret identified by its digest gets a seed, which `format_surrogate` expands to full length.
    """
    rng = _KeyedRandom(key, kind, value, attempt)
    extra_length = attempt // _ATTEMPTS_PER_LENGTH
    overflow = max(0, extra_length - _MAX_NUMBER_RETRIES)
    match kind:
        case "given_name" if value in GIVEN_NAME_TO_GROUP:
            return _next_given_name(key, value)
        case "given_name":
            suffix = get_alphabet(value[0]).vowels[0] if gender == "female" else ""
            while (
                name := rng.word(value, 2 + extra_length) + suffix
            ) in GIVEN_NAME_TO_GROUP:
                continue
            return name
        case "family_name":
            suffix = max(filter(value.endswith, GENDERED_ENDINGS), key=len, default="")
            return "-".join(
                rng.word(value, 2 + extra_length) + suffix for _ in value.split("-")
            )
        case "email":
            local_part, domain = value.split("@")
            host, tld = domain.rsplit(".", 1)
            surrogate_host = _KeyedRandom(key, "domain", domain).like(host)
            return f"{rng.like(local_part)}{rng.digits(extra_length)}@{surrogate_host}.{tld}"
        case "phone":
            return (
                value[:3] + rng.pick("23456789") + rng.digits(len(value) - 4 + overflow)
            )
        case "card":
            number = value[:2] + rng.digits(len(value) - 3)
            return f"{number}{-luhn_remainder(number + '0') % 10}"
        case "iban":
            country, account = value[:2], rng.like(value[4:])
            return (
                f"{country}{98 - iban_remainder(country + '00' + account):02}{account}"
            )
        case "ssn":
            area, group, serial = (
                rng.pick(range(1, end)) for end in (666, 100, 10_000)
            )
            return f"{area:03}{group:02}{serial:04}{rng.digits(overflow)}"
        case "ipv4" if not overflow:
            range_by_length = {1: range(1, 10), 2: range(10, 100), 3: range(128, 224)}
            ranges = (
                range(1, 255) if extra_length else range_by_length[len(octet)]
                for octet in value.split(".")
            )
            return ".".join(str(rng.pick(octet_range)) for octet_range in ranges)
        case "ipv4" | "ipv6":
            groups = (f"{rng.pick(range(1, 1 << 16)):x}" for _ in range(6))
            return str(ipaddress.ip_address(f"2001:db8:{':'.join(groups)}"))
        case "secret" if value.startswith(DIGEST_PREFIX):
            return DIGEST_PREFIX + rng.digits(_MIN_RANDOM_SYMBOLS)
        case "secret":
            return rng.secret(value, extra_length)
    raise ValueError(f"unknown kind of entity {kind!r}")


def format_surrogate(mention: Mention, original_text: str, surrogate: str) -> str:
    """Format a surrogate to match the case and separators of a mention's original text."""
    match mention.kind:
        case "given_name" | "family_name":
            return surrogate.title()
        case "phone" | "card" | "iban" | "ssn":
            chars = iter(surrogate.upper())
            formatted = [next(chars) if old.isalnum() else old for old in original_text]
            return "".join([*formatted, *chars])
        case "email" if len(original_text) == len(surrogate):
            pairs = zip(original_text, surrogate)
            return "".join(new.upper() if old.isupper() else new for old, new in pairs)
        case "ipv6" if original_text.isupper():
            return surrogate.upper()
        case "secret" if mention.value.startswith(DIGEST_PREFIX):
            extra_length = max(
                0, _MIN_RANDOM_SYMBOLS - sum(map(str.isalnum, original_text))
            )
            return _KeyedRandom(surrogate.encode()).secret(original_text, extra_length)
    return surrogate


def _next_given_name(key: bytes, name: str) -> str:
    """Return the next name in a keyed cyclic permutation of names of the same script and gender."""
    shuffled_names = sorted(
        GIVEN_NAMES[GIVEN_NAME_TO_GROUP[name]],
        key=lambda candidate: hmac.digest(key, candidate.encode(), "sha256"),
    )
    return shuffled_names[(shuffled_names.index(name) + 1) % len(shuffled_names)]
