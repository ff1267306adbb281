"""Convert texts to templated word windows, replacing numbers, units and names with typed placeholders."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirstone.llm.arrays import (
    between,
    flatten_bytes,
    hash_spans,
    hash_windows,
    mix64,
    parent_indices,
    split_batches,
    valid_window_mask,
    find_word_spans,
)
from weirstone.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

LITERAL, NUMBER, UNIT, NAME, PRONOUN = range(5)
# English words by slot type. The literals often start a sentence and must not be treated as names when capitalised.
LEXICON = {
    LITERAL: """a after an and are as at but do does each find for how if in is it of on the then there they this to
        what when where which who why""",
    NUMBER: """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
        seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
        billion dozen""",
    UNIT: """mm cm km meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet yard
        yards mile miles mg kg gram grams kilogram kilograms ounce ounces lb lbs pound pounds ton tons ml liter liters
        litre litres gallon gallons cup cups second seconds minute minutes hour hours day days week weeks month months
        year years cent cents dollar dollars euro euros yen percent degrees mph""",
    PRONOUN: "he him his himself she her hers herself",
}
# The Bloom filter on window hashes has 2 ** BLOOM_INDEX_BITS 64-bit words. Saturation only adds false positives.
BLOOM_INDEX_BITS = 18


def _find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of letters and digits. Numbers keep their separators, and each ideograph or kana is its own word."""
    is_digit = between(data, ord("0"), ord("9"))
    is_letter = between(data | 0x20, ord("a"), ord("z"))
    in_word = is_digit | is_letter | (data >= 0x80)
    in_word[1:-1] |= (
        is_digit[:-2]
        & is_digit[2:]
        & ((data[1:-1] == ord(".")) | (data[1:-1] == ord(",")))
    )
    # These UTF-8 lead bytes mark Latin-1 symbols, general punctuation and symbols, and CJK punctuation.
    latin_symbols = np.flatnonzero(data == 0xC2)
    symbols = np.flatnonzero(
        (data[:-1] == 0xE2) | ((data[:-1] == 0xE3) & (data[1:] == 0x80))
    )
    in_word[
        np.concatenate(
            [latin_symbols, latin_symbols + 1, symbols, symbols + 1, symbols + 2]
        )
    ] = False
    is_word_start = between(data, 0xE3, 0xE9)
    is_word_start[3:] |= is_word_start[:-3].copy()
    is_word_start[1:] |= is_digit[:-1] & is_letter[1:]
    return find_word_spans(in_word, offsets, is_word_start)


@dataclass(frozen=True)
class HashedWords:
    """The flattened words of a batch of texts: lowercase word hashes, slot types and per-text offsets."""

    hashes: np.ndarray
    slots: np.ndarray
    offsets: np.ndarray


class Canonicaliser:
    """Splits texts into words and assigns slot types. A leading digit marks a number, and a leading capital a name."""

    def __init__(self) -> None:
        slot_by_word = {
            word: slot for slot, words in LEXICON.items() for word in words.split()
        }
        data, offsets = flatten_bytes(pa.array(slot_by_word))
        hashes = hash_spans(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        self.known = hashes[order]
        self.known_slots = np.array(list(slot_by_word.values()), np.int8)[order]

    def read(self, texts: pa.Array) -> HashedWords:
        # "ß" uppercases to "SS", so normalise it to "ss" for case-insensitive matching.
        texts = pc.replace_substring(texts, "ß", "ss")
        original, original_offsets = flatten_bytes(texts)
        lower, lower_offsets = flatten_bytes(pc.utf8_lower(texts))
        starts, ends, offsets = _find_word_spans(lower, lower_offsets)
        if np.array_equal(original_offsets, lower_offsets):
            initials = starts
        else:
            char_indices = np.searchsorted(
                np.flatnonzero(~between(lower, 0x80, 0xBF)), starts
            )
            initials = np.flatnonzero(~between(original, 0x80, 0xBF))[char_indices]
        lead_bytes = lower[starts]
        multibyte = (lead_bytes >= 0x80) & (original[initials] >= 0x80)
        is_capital = (original[initials] != lead_bytes) | (
            original[initials + multibyte] != lower[starts + multibyte]
        )
        slots = np.where(
            between(lead_bytes, ord("0"), ord("9")),
            np.int8(NUMBER),
            is_capital * np.int8(NAME),
        )
        hashes = hash_spans(lower, starts, ends)
        lexicon_indices = np.searchsorted(self.known[:-1], hashes)
        matches = np.flatnonzero(self.known[lexicon_indices] == hashes)
        slots[matches] = self.known_slots[lexicon_indices[matches]]
        return HashedWords(hashes, slots, offsets)


def template_windows(
    batches: Iterator[pa.RecordBatch],
    widths: Sequence[int],
    filter_words: np.ndarray | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield the word windows of keyed texts, optionally prefiltered by a Bloom filter.

    ``filter_words`` holds the indices and values of the filter's 64-bit words. Each window has up to three variants:
    no placeholders, quantity placeholders only, and all placeholders. This lets duplicates match even when casing
    changes which words count as names. ``level`` is the highest slot type replaced.
    """
    canonicaliser = Canonicaliser()
    placeholders = mix64(np.arange(PRONOUN + 1, dtype=np.uint64))
    bloom = None
    if filter_words is not None:
        bloom = np.zeros(1 << BLOOM_INDEX_BITS, np.uint64)
        bloom[filter_words[0]] = filter_words[1].view(np.uint64)
    for chunk in split_batches(batches, "text"):
        words = canonicaliser.read(chunk["text"])
        rows = parent_indices(words.offsets)
        word_counts = np.diff(words.offsets)
        for width in widths:
            is_valid = valid_window_mask(rows, width)
            prev_hashes = None
            for level in (LITERAL, UNIT, PRONOUN):
                tokens = words.hashes.copy()
                replaced = np.flatnonzero(
                    (words.slots > LITERAL) & (words.slots <= level)
                )
                tokens[replaced] = placeholders[words.slots[replaced]]
                hashes = hash_windows(tokens, width)
                starts = np.flatnonzero(
                    is_valid
                    if prev_hashes is None
                    else is_valid & (hashes != prev_hashes)
                )
                starts = (
                    starts
                    if bloom is None
                    else starts[_might_contain(bloom, hashes[starts])]
                )
                prev_hashes = hashes
                if not len(starts):
                    continue
                word_indices = (starts[:, None] + np.arange(width)).ravel()
                list_offsets = width * np.arange(len(starts) + 1, dtype=np.int32)
                yield pa.record_batch(
                    {
                        "row_key": chunk["row_key"].take(rows[starts]),
                        "n_words": word_counts[rows[starts]],
                        "place": starts - words.offsets[rows[starts]],
                        "level": np.full(len(starts), level, np.int8),
                        "window": hashes[starts].view(np.int64),
                        "words": pa.ListArray.from_arrays(
                            list_offsets, words.hashes[word_indices].view(np.int64)
                        ),
                        "slots": pa.ListArray.from_arrays(
                            list_offsets, words.slots[word_indices]
                        ),
                    }
                )


def _might_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Probe the Bloom filter. A hash's top bits select a word, and its two lowest 6-bit fields select bits in it."""
    words = bloom[(hashes >> (64 - BLOOM_INDEX_BITS)).view(np.int64)]
    return (words >> (hashes & 63)) & (words >> ((hashes >> 6) & 63)) & 1 == 1
