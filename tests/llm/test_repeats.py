"""Test suffix arrays against ``sorted`` and repeat removal against brute-force window counts."""

import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    LARGE_SCALE_CONF,
    make_documents_df,
    replace_words,
    random_words,
    text_of,
)
from tests.support import (
    assert_same_rows,
    configured,
    logged_events,
    collect_sorted_rows,
)
from weirstone.llm import repeats
from weirstone.llm.arrays import groups, lengths_to_offsets
from weirstone.llm.repeats import RepeatSettings, remove_repeats
from weirstone.llm.suffix_array import build_suffix_array, find_window_starts


@settings(max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=90), st.sampled_from([1, 2**30]))
def test_suffixes_are_sorted(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(scale * np.array(symbols, np.int64)).tolist() == expected


@settings(max_examples=300)
@given(st.lists(st.text("ab", max_size=20), min_size=1, max_size=5), st.integers(1, 6))
def test_finds_repeated_windows_and_first_occurrences(texts, length):
    data = "".join(texts).encode()
    offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
    starts = [
        pos
        for start, stop in pairwise(offsets)
        for pos in range(start, stop - length + 1)
    ]
    windows = [data[pos : pos + length] for pos in starts]
    repeated, first_occurrences = find_window_starts(
        np.frombuffer(data, np.uint8), offsets, length
    )
    assert repeated.tolist() == [
        pos
        for pos, window in zip(starts, windows, strict=True)
        if windows.count(window) > 1
    ]
    assert first_occurrences.tolist() == sorted(
        starts[windows.index(window)] for window in set(windows)
    )


def brute_force_byte_repeats(rows, length):
    """Yield each row's ID, removed spans and remaining bytes, using windows of ``length`` bytes."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[pos : pos + length])
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removed_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - length + 1):
            if counts[hash(text[pos : pos + length])] > 1:
                removed_mask[pos : pos + length] = True
        boundaries = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        spans = [{"start": start, "end": end} for start, end in boundaries]
        yield doc_id, spans, np.frombuffer(text, np.uint8)[~removed_mask].tobytes()


def assert_matches_brute_force_bytes(spark, rows, **options):
    config = RepeatSettings(**options)
    actual = collect_sorted_rows(
        remove_repeats(make_documents_df(spark, rows), config),
        "doc_id",
        "spans",
        "kept",
    )
    assert_same_rows(actual, list(brute_force_byte_repeats(rows, config.length)))
    return actual


def test_removes_all_repeated_spans_and_preserves_other_text(spark):
    ascii_text = text_of(0, 300).replace("é", "e")
    long_doc_words = random_words("long", 15_000)
    texts = [
        f"A{ascii_text[:400]}B",
        f"C{ascii_text[:400]}D",
        f"A{ascii_text[500:899]}B",
        f"C{ascii_text[500:899]}D",
    ]
    texts += [
        ascii_text[1000:1200],
        ascii_text[1200:1400],
        f"({ascii_text[1000:1400]})",
        "z" * 400,
        "y" * 401,
        "xé" * 20_000,
    ]
    texts += [
        " ".join(long_doc_words),
        replace_words(long_doc_words, range(0, 15_000, 64)),
        f"é{text_of(1, 90)}é",
        f"ĩ{text_of(1, 90)}è",
    ]
    texts += [
        f"{text_of(2, 80)} {text_of(3, 5000)} {text_of(2, 80)}",
        None,
        "",
        "short",
    ]
    rows = [*enumerate(texts), *[(None, text_of(4, 100))] * 2, (0, "same id")]
    remaining = {
        doc_id: text
        for doc_id, spans, text in assert_matches_brute_force_bytes(spark, rows)
        if spans
    }
    assert (remaining[0], remaining[8], remaining[None]) == (
        b"AB",
        b"",
        b"",
    ) and not remaining.keys() & {2, 3, 4, 5, 6, 7}


def test_sharding_a_frequent_passage_preserves_results(spark):
    rng = random.Random(0)
    passage = text_of("passage", 9)
    texts = [
        f"{text_of(n, 8)} {passage[rng.randrange(20) :]} {text_of(-n, 8)}"
        for n in range(1, 150)
    ]
    texts += ["".join(rng.choices(["ab", "aab" * 4], k=30)) for _ in range(20)] + texts[
        :5
    ]
    assert_matches_brute_force_bytes(
        spark, list(enumerate(texts)), length=30, shard_bytes=300
    )


def test_skew_join_splitting_finds_all_repeats(spark):
    skewed_texts = [
        f"{text_of(n, 4)} {text_of('hot', 9)} {text_of(-n, 4)}" for n in range(1, 300)
    ]
    paired_texts = [
        f"{text_of(n, 4)} {text_of(('pair', n % 100), 6)} {text_of(-n, 4)}"
        for n in range(300, 500)
    ]
    with configured(spark, LARGE_SCALE_CONF):
        assert_matches_brute_force_bytes(
            spark,
            list(enumerate(skewed_texts + paired_texts)),
            length=30,
            shard_bytes=2000,
        )


def test_no_task_receives_an_oversized_shard_of_duplicates(spark, monkeypatch):
    sort_shards = repeats._sort_shards
    max_shard_bytes = 1000

    def sort_shards_with_size_check(batches, length):
        shards = list(groups(batches, "shard"))
        if any(
            sum(map(len, shard["data"].to_pylist())) > max_shard_bytes
            for shard in shards
        ):
            raise ValueError("A shard above the bound was gathered")
        return sort_shards(iter(shards), length)

    monkeypatch.setattr(repeats, "_sort_shards", sort_shards_with_size_check)
    texts = [
        f"{text_of(n, 4)} {text_of('hot', 9)} {text_of(-n, 4)}" for n in range(1, 200)
    ]
    assert_matches_brute_force_bytes(
        spark, list(enumerate(texts * 2)), length=30, shard_bytes=max_shard_bytes
    )


def test_oversized_shard_of_periodic_text_is_not_split_into_single_windows(spark):
    texts = [f"{text_of(n, 6)} {'tick tock ' * n}" for n in range(5, 105)]
    with logged_events(spark) as events:
        assert_matches_brute_force_bytes(
            spark, list(enumerate(texts)), length=30, shard_bytes=20_000
        )
    output_metrics = [
        event["Task Metrics"]["Output Metrics"]
        for event in events
        if "Task Metrics" in event
    ]
    assert (
        sum(metrics["Records Written"] for metrics in output_metrics)
        < sum(map(len, texts)) / 10
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "too short")]], ids=["empty", "short"]
)
def test_table_without_a_full_window_is_unchanged(spark, rows):
    assert_matches_brute_force_bytes(spark, rows)


def brute_force_word_repeats(rows, length):
    """Yield each row's ID, removed spans and remaining bytes, using windows of ``length`` words."""

    def iter_windows(text):
        matches = list(re.finditer(rb"\S+", text))
        words = [match[0] for match in matches]
        for pos in range(len(words) - length + 1):
            yield hash(tuple(words[pos : pos + length])), matches[pos].start(), matches[
                pos + length - 1
            ].end()

    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        window_hash for text in texts for window_hash, _, _ in iter_windows(text)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removed_mask = np.zeros(len(text), bool)
        for window_hash, start, end in iter_windows(text):
            if counts[window_hash] > 1:
                removed_mask[start:end] = True
        boundaries = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        spans = [{"start": start, "end": end} for start, end in boundaries]
        yield doc_id, spans, np.frombuffer(text, np.uint8)[~removed_mask].tobytes()


def assert_matches_brute_force_words(spark, rows, **options):
    config = RepeatSettings(in_words=True, **options)
    actual = collect_sorted_rows(
        remove_repeats(make_documents_df(spark, rows), config),
        "doc_id",
        "spans",
        "kept",
    )
    assert_same_rows(actual, list(brute_force_word_repeats(rows, config.length)))
    return actual


def test_removes_repeated_word_sequences_regardless_of_whitespace(spark):
    words = random_words(0, 200)
    long_doc_words = random_words("long", 20_000)
    texts = [
        f"A {' '.join(words[:51])} B",
        "\r\n\t".join(words[:51]),
        *[" ".join(words[60:110])] * 2,
    ]
    texts += [
        " ".join(words[120:150]),
        " ".join(words[150:171]),
        " ".join(words[120:171]),
        "z " * 51,
        "y " * 52,
    ]
    texts += [
        " ".join(long_doc_words),
        replace_words(long_doc_words, range(0, 20_000, 64)),
        "x" + " ".join(words[:51]),
        None,
        "",
        " \n",
    ]
    rows = [*enumerate(texts), *[(None, text_of(4, 100))] * 2, (0, "same id")]
    remaining = {
        doc_id: text
        for doc_id, spans, text in assert_matches_brute_force_words(
            spark, rows, length=51
        )
        if spans
    }
    assert (remaining[0], remaining[1], remaining[8]) == (
        b"A  B",
        b"",
        b" ",
    ) and remaining.keys() == {0, 1, 8, 9, 10, None}


def test_sharding_a_frequent_word_sequence_preserves_results(spark):
    rng = random.Random(0)
    passage = random_words("passage", 24)
    texts = [
        [*random_words(n, 8), *passage[rng.randrange(12) :], *random_words(-n, 8)]
        for n in range(1, 150)
    ]
    texts += [rng.choices(["a b", "a a b " * 4], k=30) for _ in range(20)]
    spaced_texts = [
        "".join(word + rng.choice([" ", "\n", " \t"]) for word in words)
        for words in texts
    ]
    assert_matches_brute_force_words(
        spark,
        list(enumerate(spaced_texts + spaced_texts[:5])),
        length=16,
        shard_bytes=1000,
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")], [(1, " \n")]], ids=["empty", "null", "blank"]
)
def test_table_without_words_is_unchanged(spark, rows):
    assert_matches_brute_force_words(spark, rows, length=2)


def test_rejects_single_word_window(spark):
    with pytest.raises(ValueError, match="two words"):
        remove_repeats(
            make_documents_df(spark, []), RepeatSettings(length=1, in_words=True)
        )
