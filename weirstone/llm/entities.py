"""Detect PII in text and canonicalise each entity so that its different spellings resolve to the same value."""

import ipaddress
import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

from weirstone.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

# Common given names in Latin, Cyrillic and Greek scripts, and honorifics, keyed by the kind of name they indicate.
GIVEN_NAMES = {
    "female_name": """alice anna barbara carmen claire elena elizabeth emily emma fatima hannah isabel jane jennifer
        jessica julia karen laura linda lisa lucía maria marie maría mary monika nathalie olivia patricia priya sabine
        sarah sofia sophie susan анна елена ирина мария наталья ольга светлана татьяна άννα ελένη κατερίνα μαρία
        σοφία""".split(),
    "male_name": """ahmed andreas antonio bob carlos charles daniel david françois george hans jacques james javier
        john josé joseph juan jürgen klaus luis matthew michael michel mohammed paul peter pierre richard robert
        stefan steven thomas william wolfgang александр алексей андрей владимир дмитрий иван михаил сергей γιάννης
        γιώργος δημήτρης κώστας νίκος""".split(),
}
TITLES = {
    "female_name": "Mrs Ms Miss Frau Madame Mme Señora Sra".split(),
    "male_name": "Mr Herr Monsieur Señor Sr".split(),
    "given_name": "Dr Prof".split(),
}
FAMILY_NAME = "family_name"
NAME_KINDS = {*TITLES, FAMILY_NAME}
# For these kinds only alphanumeric characters identify the entity; the rest is formatting.
GROUPED_KINDS = {"card", "iban", "phone", "ssn"}

# In order of precedence. The first capture group is the span to replace.
PATTERNS = [
    ("email", r"(?<![\w.%+-])[.%+-]*+(\w[\w.%+-]*+@[\w-]++(?:\.[\w-]++)++)"),
    (
        "secret",
        r"""(?i)(?:token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key)["']? ?[=:] ?["']?([\w+/-]{8,}+)""",
    ),
    ("secret", r"\b(?:AKIA|gh[opsu]_|sk-|sk_live_|xox[bp]-)((?a:[\w-]{16,}+))"),
    ("iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9]{1,3})?)\b"),
    ("ipv4", r"(?<![\w.])((?:[0-9]{1,3}\.){3}[0-9]{1,3})(?!\.?[0-9]|\w)"),
    ("ipv6", r"(?i)(?<![\w:])([0-9a-f]{4}(?::[0-9a-f]{0,4}){2,8})(?![\w:])"),
    (
        "card",
        r"(?<![\w+])(?<![0-9]\.)([2-6][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5}))\b",
    ),
    ("ssn", r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?!-?\w)"),
    (
        "phone",
        r"(?<![\w+])(?:\+?1[ .-]?)?((?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4})(?!-?[0-9])",
    ),
    (
        "phone",
        r"(?<![\w+])\+(?>[0-9]{1,3}(?=[ (.-])|[17]|[0-9]{2})((?:[ ().-]{0,2}[0-9]){7,12})(?![0-9])",
    ),
]
DETECTORS = [(kind, re.compile(pattern)) for kind, pattern in PATTERNS]

KIND_BY_GIVEN_NAME = {
    name: kind for kind, names in GIVEN_NAMES.items() for name in names
}
KIND_BY_TITLE = {title: kind for kind, titles in TITLES.items() for title in titles}
NAME_PREFIX_PATTERN = "|".join(
    [
        *KIND_BY_TITLE,
        *(form for name in KIND_BY_GIVEN_NAME for form in (name.title(), name.upper())),
    ]
)
# Matches every text that contains an entity, so a linear-time regex engine can prefilter a whole batch.
ENTITY_PREFILTER_PATTERN = (
    rf"[0-9@=:_]|AKIA|sk-|xox|(?:{NAME_PREFIX_PATTERN})\.? \p{{Lu}}"
)
WORD_PATTERN = re.compile(r"[^\W\d_]++(?:-[^\W\d_]++|['’][A-Z][^\W\d_]++)*+")
FULL_NAME_PATTERN = re.compile(
    rf"\b({NAME_PREFIX_PATTERN})(\.?)(?=(?: [A-Z]\.)? ({WORD_PATTERN.pattern})(?: ({WORD_PATTERN.pattern}))?)"
)


class Mention(NamedTuple):
    """An entity occurrence at character span ``[start, end)``. ``entity`` holds the canonical form."""

    start: int
    end: int
    kind: str
    entity: str


def find_mentions(text: str) -> list[Mention]:
    """Return mentions sorted by position. On overlap, the kind listed first takes precedence."""
    mentions: list[Mention] = []
    for kind, pattern in DETECTORS:
        candidates = (
            Mention(*match.span(1), kind, _canonicalise(kind, match[1]))
            for match in pattern.finditer(text)
        )
        mentions = _merged(
            mentions, (mention for mention in candidates if _is_plausible(mention))
        )
    return _merged(mentions, _names(text))


def luhn_checksum(digits: str) -> int:
    """Compute the Luhn checksum, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Compute the mod-97 remainder, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _canonicalise(kind: str, value: str) -> str:
    """Return the canonical form of an entity, or an empty string for a malformed IPv6 address."""
    if kind == "ipv6":
        try:
            return ipaddress.IPv6Address(value).exploded
        except ValueError:
            return ""
    if kind in GROUPED_KINDS:
        value = "".join(filter(str.isalnum, value))
    return value if kind == "secret" else value.lower()


def _is_plausible(mention: Mention) -> bool:
    entity = mention.entity
    match mention.kind:
        case "card":
            return luhn_checksum(entity) == 0
        case "iban":
            return iban_remainder(entity) == 1
        case "ipv4":
            return all(int(octet) < 256 for octet in entity.split("."))
        case "ipv6":
            return bool(entity)
        case "secret":
            return not (
                entity.isalpha() and (entity.islower() or entity.istitle())
            ) and any(map(str.isalnum, entity))
    return True


def _merged(existing: list[Mention], candidates: Iterator[Mention]) -> list[Mention]:
    def has_no_overlap(mention: Mention) -> bool:
        index = bisect_left(existing, (mention.end,))
        return not index or existing[index - 1].end <= mention.start

    return sorted([*existing, *filter(has_no_overlap, candidates)])


def _names(text: str) -> Iterator[Mention]:
    """Yield mentions of person names, detected as a title or known given name followed by a capitalised word.

    Each part of a detected name is then matched throughout the text, so standalone surnames are found too.
    """
    kind_by_stem: dict[str, str] = {}
    for prefix, dot, first, second in FULL_NAME_PATTERN.findall(text):
        if (
            not _is_name(first)
            or first == prefix
            or (dot and prefix not in KIND_BY_TITLE)
        ):
            continue
        if prefix in KIND_BY_TITLE:
            prefix_kind = KIND_BY_TITLE[prefix]
            parts = [first, second] if _is_name(second) else [first]
        else:
            has_middle = first.lower() in KIND_BY_GIVEN_NAME and _is_name(second)
            prefix_kind = KIND_BY_GIVEN_NAME[prefix.lower()]
            parts = [prefix, first, second] if has_middle else [prefix, first]
        for part in parts:
            stem = _stem_name(part)
            kind_by_stem.setdefault(
                stem,
                KIND_BY_GIVEN_NAME.get(
                    stem, FAMILY_NAME if part is parts[-1] else prefix_kind
                ),
            )
    for word in WORD_PATTERN.finditer(text) if kind_by_stem else ():
        if _is_name(word[0]) and (stem := _stem_name(word[0])) in kind_by_stem:
            yield Mention(
                word.start(),
                word.end() - (stem != word[0].lower()),
                kind_by_stem[stem],
                stem,
            )


def _is_name(word: str) -> bool:
    return len(word) > 1 and word[0].isupper() and word not in KIND_BY_TITLE


def _stem_name(name: str) -> str:
    """Lowercase a name and strip the Russian feminine surname suffix. The suffix is left in the source text."""
    name = name.lower()
    return name[:-1] if name.endswith(("ова", "ева", "ёва")) else name
