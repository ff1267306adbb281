"""Generate surrogates from a secret key, preserving each entity's kind, gender, script and format."""

import hashlib
import hmac
import re
import string
import unicodedata
from collections.abc import Sequence
from itertools import count
from typing import TypeVar

from weirstone.llm.entities import (
    GIVEN_NAMES,
    GROUPED_KINDS,
    NAME_KINDS,
    iban_remainder,
    luhn_checksum,
)
from weirstone.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

Option = TypeVar("Option")

# After this many collisions, assume the format is running out of values and add a character or syllable.
ATTEMPTS_PER_LENGTH = 24
# Number of attempts that use the given-name list before falling back to a synthetic name.
LISTED_ATTEMPTS = 4
# Synthetic names consist of consonant-vowel syllables and an ending specific to the kind of name.
SYLLABLES = {
    "LATIN": ("bdfgklmnprstv", "aeiou"),
    "CYRILLIC": ("бвгдклмнпрст", "аеиоу"),
    "GREEK": ("βδκλμνπρτ", "αειο"),
}
ENDINGS = {
    "female_name": {
        "LATIN": "lia na ra ssa",
        "CYRILLIC": "лия на ра",
        "GREEK": "να ρία",
    },
    "male_name": {
        "LATIN": "bert mund rio vin",
        "CYRILLIC": "мир рий слав",
        "GREEK": "νος ρης",
    },
    "given_name": {"LATIN": "ley n ry", "CYRILLIC": "ня ша", "GREEK": "λι ρι"},
    "family_name": {
        "LATIN": "man rez son ton",
        "CYRILLIC": "ков лев нов",
        "GREEK": "γλου νίου",
    },
}


class KeyedRandom:
    """A pseudorandom generator that is deterministic for a given key and labels, and unpredictable without the key."""

    def __init__(self, key: bytes, *labels: object):
        seed = hmac.digest(key, "\0".join(map(str, labels)).encode(), "sha256")
        self.rolls = (
            hashlib.blake2s(counter.to_bytes(8), key=seed, digest_size=8).digest()
            for counter in count()
        )

    def pick(self, options: Sequence[Option]) -> Option:
        return options[int.from_bytes(next(self.rolls)) % len(options)]


class SurrogateGenerator:
    """Generates candidate surrogates in canonical form, determined only by the key, entity and attempt number."""

    def __init__(self, key: bytes):
        self.key = key
        self.alphabets = {
            char: alphabet
            for alphabet in (
                string.digits,
                string.ascii_lowercase,
                string.ascii_uppercase,
            )
            for char in alphabet
        }

    def propose(self, kind: str, entity: str, attempt: int) -> str:
        rng = KeyedRandom(self.key, kind, entity, attempt)
        expansion = attempt // ATTEMPTS_PER_LENGTH
        padded = entity + "0" * expansion
        match kind:
            case "email":
                local_part, _, domain = entity.partition("@")
                site, _, tld = domain.rpartition(".")
                # Seed by domain so that addresses with the same domain get the same surrogate domain.
                site = self._scramble(site, KeyedRandom(self.key, "site", domain))
                return (
                    f"{self._scramble(local_part + '0' * expansion, rng)}@{site}.{tld}"
                )
            case "card":
                payload = entity[0] + self._scramble(padded[1:-1], rng)
                return payload + str(-luhn_checksum(payload + "0") % 10)
            case "iban":
                country = entity[:2]
                account = self._scramble(padded[4:], rng)
                return f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
            case "phone" | "ssn":
                return (
                    "0" if entity[0] == "0" else rng.pick("2345678")
                ) + self._scramble(padded[1:], rng)
            case "ipv4":
                return _generate_ip_address(entity, rng, expansion)
            case "ipv6":
                return _generate_ipv6_address(entity, rng, expansion)
            case _ if kind in NAME_KINDS:
                return _generate_name(kind, _unicode_script(entity[0]), rng, attempt)
        if set(entity) <= set(string.hexdigits + ":-"):
            digits = "0123456789ABCDEF" if entity.isupper() else "0123456789abcdef"
            return "".join(
                rng.pick(digits) if char.isalnum() else char for char in padded
            )
        return self._scramble(padded, rng)

    def _scramble(self, text: str, rng: KeyedRandom) -> str:
        """Replace each letter or digit with a random one of the same script and case."""
        return "".join(
            rng.pick(self._alphabet(char)) if char.isalnum() else char for char in text
        )

    def _alphabet(self, char: str) -> str:
        if char not in self.alphabets:
            char_class = _unicode_script(char), unicodedata.category(char)
            block = map(chr, range(ord(char) & ~31, (ord(char) | 31) + 1))
            matches = (
                other
                for other in block
                if (_unicode_script(other), unicodedata.category(other)) == char_class
            )
            self.alphabets[char] = (
                "".join(
                    other for other in matches if other.swapcase().swapcase() == other
                )
                or char
            )
        return self.alphabets[char]


def format_surrogate(kind: str, surrogate: str, original: str) -> str:
    """Format a canonical surrogate to match the separators and case of the original mention."""
    if kind in GROUPED_KINDS:
        chars = iter(surrogate)
        surrogate = "".join(
            next(chars) if char.isalnum() else char for char in original
        ) + "".join(chars)
    if kind == "ipv6":
        surrogate = _abbreviate_ipv6(surrogate, original)
    if kind == "secret":
        return surrogate
    if original.isupper():
        return surrogate.upper()
    if kind in NAME_KINDS:
        return surrogate.title()
    char_pairs = zip(surrogate, original.ljust(len(surrogate)), strict=False)
    return "".join(new.upper() if old.isupper() else new for new, old in char_pairs)


def _unicode_script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0]


def _generate_name(kind: str, script: str, rng: KeyedRandom, attempt: int) -> str:
    script = script if script in SYLLABLES else "LATIN"
    if kind in GIVEN_NAMES and attempt < LISTED_ATTEMPTS:
        return rng.pick(
            [name for name in GIVEN_NAMES[kind] if _unicode_script(name[0]) == script]
        )
    alphabets = SYLLABLES[script] * (2 + attempt // ATTEMPTS_PER_LENGTH)
    return "".join(map(rng.pick, alphabets)) + rng.pick(ENDINGS[kind][script].split())


def _generate_ip_address(entity: str, rng: KeyedRandom, expansion: int) -> str:
    """Generate an IPv4 address with the same digits per octet. As ``expansion`` grows, use any octets, then IPv6."""
    octet_ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}
    ipv4 = ".".join(
        str(rng.pick(range(256) if expansion else octet_ranges[len(octet)]))
        for octet in entity.split(".")
    )
    return ipv4 if expansion < 2 else f"2001:db8::{rng.pick(range(1 << 16)):x}:{ipv4}"


def _generate_ipv6_address(entity: str, rng: KeyedRandom, expansion: int) -> str:
    """Generate an IPv6 address. Unless ``expansion`` is set, keep leading zeros so it abbreviates the same way."""
    digit_counts = (
        4 if expansion else len(group.lstrip("0")) for group in entity.split(":")
    )
    return ":".join(f"{rng.pick(range(16**n // 16, 16**n)):04x}" for n in digit_counts)


def _abbreviate_ipv6(address: str, original: str) -> str:
    """Abbreviate a full IPv6 address by omitting the same zeros as ``original``."""
    head, tail = (
        part.split(":") if part else [] for part in original.partition("::")[::2]
    )
    widths = [*map(len, head), *[0] * (8 - len(head) - len(tail)), *map(len, tail)]
    groups = (
        group.lstrip("0").zfill(width)
        for group, width in zip(address.split(":"), widths, strict=True)
    )
    return re.sub(":::+|(?<!:):$", "::", ":".join(groups))
