"""Text decoding, extraction and formatting expressions."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    decode,
    encode,
    format_number,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    try_element_at,
    try_to_binary,
    unhex,
    when,
)

_PERCENT_ESCAPE = "%[0-9A-Fa-f]{2}"
# Latin-1 maps every byte to one character, which lets a regex operate on raw bytes.
_LATIN1_CHARSET = "ISO-8859-1"


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(content.cast("string"))


def percent_decode(content: Column) -> Column:
    """Decode one layer of percent-encoding in text or bytes.

    Unlike ``url_decode``, this preserves '+' and any '%' that does not start a valid escape. Escapes are replaced
    at the byte level before UTF-8 decoding, so partially escaped multibyte characters are supported.
    """

    def to_hex(token: Column) -> Column:
        is_escaped = token.startswith("%") & (token != "%")
        return when(is_escaped, replace(token, lit("%"))).otherwise(
            F.hex(encode(token, _LATIN1_CHARSET))
        )

    tokens = regexp_extract_all(
        _decode_latin1(content), lit(f"(?:{_PERCENT_ESCAPE})++|[^%]++|%"), 0
    )
    return decode_utf8(unhex(array_join(transform(tokens, to_hex), "")))


def escape_count(content: Column) -> Column:
    """Count the escape sequences that ``percent_decode`` replaces."""
    return regexp_count(_decode_latin1(content), lit(_PERCENT_ESCAPE)).cast("long")


def _decode_latin1(content: Column) -> Column:
    return decode(content.cast("binary"), _LATIN1_CHARSET)


def decode_base64(text: Column) -> Column:
    """Decode standard, padded base64 to bytes, ignoring whitespace. Return null for invalid input."""
    stripped = regexp_replace(text, r"\s+", "")
    return when(octet_length(stripped) % 4 == 0, try_to_binary(stripped, lit("base64")))


def ends_with_any(text: Column, suffixes: Sequence[str]) -> Column:
    return reduce(or_, [text.endswith(suffix) for suffix in suffixes])


def matches_glob(path: Column, pattern: str) -> Column:
    """Check whether a path matches a glob pattern. The wildcards '*' and '?' do not match '/'."""
    wildcards = {"*": "[^/]*", "?": "[^/]"}
    tokens = re.split(r"([*?])", pattern)
    regex = "".join(wildcards.get(token, re.escape(token)) for token in tokens)
    # The prefix check is redundant, but it can be pushed down to the scan.
    return path.startswith(tokens[0]) & path.rlike(rf"\A{regex}\z")


def extract_label_value(labels: Column, key: str) -> Column:
    """Extract the last value of ``key`` from a string like 'a=1,b=2'. Return null if the key is missing."""
    matches = regexp_extract_all(labels, lit(rf"(?:\A|,){re.escape(key)}=([^,]*)"), 1)
    return try_element_at(matches, lit(-1))


def extract_integer(text: Column, pattern: str) -> Column:
    """Extract capture group 1 of the first match as a long. Return null if there is no match or it overflows."""
    return regexp_extract(text, pattern, 1).try_cast("long")


def format_dollars(amount: Column) -> Column:
    """Format an amount like '$1,234.50' or '-$7.00', rounding half cents away from zero."""
    rounded = F.round(amount, 2)
    return concat(
        when(rounded < 0, "-$").otherwise("$"), format_number(F.abs(rounded), 2)
    )
