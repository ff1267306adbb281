"""Test token counting and sequence packing against the reference tokenizer libraries."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import make_documents_df, text_of
from tests.support import get_physical_plan, collect_records, collect_sorted_rows
from weirstone.llm import production
from weirstone.llm.packing import OpenBins, assemble_sequences, pack_documents
from weirstone.llm.token_counts import count_tokens
from weirstone.llm.vocabulary import Tokeniser, load_vocabulary

FRAGMENTS = [
    *" \n\t\r.,'a1é▁\0\x1c\x85\xa0\u2028\u3000中😀ßЖ",
    "  ",
    "'s",
    "'ll",
    " the",
]
FRAGMENTS += ["<|endoftext|>", "<s>", "<0x0A>"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a" * 5000,
    " " * 300 + "x",
    "<|endoftext|>",
    "it's 3.5, 中文😀",
    text_of(1, 30_000),
]


@pytest.fixture(scope="module", params=["piece", "byte"])
def tokeniser_and_library(request):
    name = (
        production.COUNTING_VOCABULARY
        if request.param == "piece"
        else production.PACKING_VOCABULARY
    )
    return Tokeniser(load_vocabulary(name)), request.getfixturevalue(
        f"{request.param}_library"
    )


def assert_same_ids(tokeniser, reference_encode, texts):
    batches = list(tokeniser(pa.array(texts, pa.string())))
    actual = [
        ids.tolist()
        for batch in batches
        for ids in np.split(batch.ids(), np.cumsum(batch.counts)[:-1])
    ]
    assert actual == [reference_encode(text) for text in texts]


def test_edge_case_fragments_are_split_only_at_safe_boundaries(tokeniser_and_library):
    rng = random.Random(0)
    assert_same_ids(
        *tokeniser_and_library,
        ["".join(rng.choices(FRAGMENTS, k=n % 12)) for n in range(20_000)],
    )


def test_encoding_matches_reference_for_low_code_points_and_emoji(
    tokeniser_and_library,
):
    characters = [
        chr(code_point) for code_point in [*range(0x3100), *range(0x1F600, 0x1F650)]
    ]
    assert_same_ids(
        *tokeniser_and_library,
        [f"a{char}1 {char}{char}! {char} .{char}" for char in characters],
    )


@settings(max_examples=50)
@given(st.lists(st.text()))
def test_encoding_matches_reference_for_arbitrary_text(tokeniser_and_library, texts):
    assert_same_ids(*tokeniser_and_library, texts)


def test_merges_only_distinct_pre_tokens_that_are_not_single_tokens(
    tokeniser_and_library, monkeypatch
):
    tokeniser = tokeniser_and_library[0]
    merge_inputs = []
    merge = tokeniser.merge
    monkeypatch.setattr(
        tokeniser,
        "merge",
        lambda strings: merge_inputs.extend(strings.to_pylist()) or merge(strings),
    )
    list(tokeniser(pa.array(["the house, the thenting thenting."])))
    assert merge_inputs == [" thenting"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.tiktoken"])
def test_rejects_vocabulary_without_provably_safe_split_points(name):
    with pytest.raises(ValueError):
        load_vocabulary(name)


def test_counts_tokens_in_edge_case_rows_without_a_shuffle(spark, piece_library):
    documents = make_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    )
    vocabulary = load_vocabulary(production.COUNTING_VOCABULARY)
    counts_df = count_tokens(
        documents.withColumnRenamed("count", "n_tokens"), vocabulary
    )
    rows = collect_sorted_rows(counts_df, "text", "n_tokens")
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and all(
        count == len(piece_library(text or "")) for text, count in rows
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def test_empty_input_returns_empty_results(spark):
    vocabulary = load_vocabulary(production.PACKING_VOCABULARY)
    empty_df = make_documents_df(spark, [])
    assert (
        count_tokens(empty_df, vocabulary).isEmpty()
        and pack_documents(empty_df, vocabulary).isEmpty()
    )


@settings(max_examples=200)
@given(st.lists(st.integers(1, 12)), st.integers(1, 4))
def test_bitset_best_fit_matches_linear_scan_of_open_bins(sizes, max_open_bins):
    bins, free_spaces, used_by_bin = OpenBins(12, max_open_bins), [], defaultdict(int)
    for size in sizes:
        best_fit_space = min(
            (space for space in free_spaces if space >= size), default=12
        )
        if best_fit_space < 12:
            free_spaces.remove(best_fit_space)
        elif size < 12 and len(free_spaces) == max_open_bins:
            free_spaces.remove(min(free_spaces))
        free_spaces += [best_fit_space - size] if best_fit_space > size else []
        bin_id, offset = bins.place(size)
        assert (
            offset == 12 - best_fit_space == used_by_bin[bin_id]
            and bins.count == len(free_spaces) <= max_open_bins
        )
        used_by_bin[bin_id] += size


def test_packed_sequences_round_trip_to_original_documents(spark, byte_library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" + " a" * 62,
        "a" + " a" * 63,
        *[text_of(n, n % 17) for n in range(200)],
    ]
    vocabulary = load_vocabulary(production.PACKING_VOCABULARY)
    pieces = pack_documents(
        make_documents_df(spark, enumerate(texts)), vocabulary, capacity=64, open_bins=8
    )
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in collect_records(assemble_sequences(pieces))
    }
    unpacked = defaultdict(list)
    for doc_id, piece, start, length, sequence_id, offset, _ in collect_sorted_rows(
        pieces
    ):
        assert start == len(unpacked[doc_id]) and (piece == 0 or length == 64)
        unpacked[doc_id] += sequences[sequence_id][offset : offset + length].tolist()
    assert unpacked == {
        doc_id: [*byte_library(text or ""), 0] for doc_id, text in enumerate(texts)
    }
    assert sum(map(len, sequences.values())) == sum(map(len, unpacked.values()))
    assert max(map(len, sequences.values())) == 64


def test_packing_preserves_duplicate_rows_and_null_ids(spark):
    documents = make_documents_df(
        spark, [(None, "a"), (None, "a"), (1, None), (1, None)]
    ).coalesce(1)
    pieces = pack_documents(documents, load_vocabulary(production.PACKING_VOCABULARY))
    assert collect_sorted_rows(pieces, "doc_id", "length", "offset") == [
        (None, 2, 0),
        (None, 2, 2),
        (1, 1, 4),
        (1, 1, 5),
    ]
