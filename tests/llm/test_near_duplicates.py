"""Tests for near-duplicate grouping against a brute-force pairwise comparison of shingle sets."""

import random
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from tests.llm.support import make_documents_df, replace_words, random_words, text_of
from tests.support import collect_sorted_rows
from weirstone.llm.components import connected_components
from weirstone.llm.minhash import SimilaritySettings, sketch
from weirstone.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from weirstone.workspace import literal_frame


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_groups(texts, threshold_pct):
    shingle_sets, roots = [*map(shingles, texts)], [*range(len(texts))]
    for a, b in combinations(range(len(texts)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if (
            min_size
            and 100 * min_size >= threshold_pct * max_size
            and roots[a] != roots[b]
        ):
            intersection_size = len(shingle_sets[a] & shingle_sets[b])
            if 100 * intersection_size >= threshold_pct * (
                min_size + max_size - intersection_size
            ):
                min_root, max_root = sorted((roots[a], roots[b]))
                roots = [min_root if root == max_root else root for root in roots]
    return [(n, len(shingle_sets[n]), root, n == root) for n, root in enumerate(roots)]


def families():
    """Generate texts covering a large cluster around the threshold, a transitive chain, boilerplate and edge cases."""
    rng = random.Random(1)
    base_words = random_words("base", 150)
    chain_words = random_words("chain", 260)
    boilerplate = text_of("notice", 70)
    texts = [
        replace_words(base_words, rng.sample(range(150), rng.randint(1, 4)), n % 3)
        for n in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 150, 8)]
    texts += [f"{boilerplate} {text_of(n, n)}" for n in range(40)]
    long_doc_words = random_words("long", 40_000)
    texts += [
        " ".join(long_doc_words),
        replace_words(long_doc_words, range(0, 40_000, 200)),
        " ".join(long_doc_words[:20_000]),
    ]
    texts += [
        None,
        "",
        " \t\n",
        "A b",
        "a\x0b B ",
        "a b c",
        "É",
        "é",
        "x " * 900,
        "X " * 6,
        "a\xa0b",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "blocks",
    [{}, {"block_documents": 16, "block_shingles": 30_000}],
    ids=["whole", "blocks"],
)
def test_groups_match_brute_force(spark, blocks):
    texts = families()
    groups = find_near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)),
        SimilaritySettings(percent=85, **blocks),
    )
    assert collect_sorted_rows(groups) == brute_force_groups(texts, 85)


def test_links_pairs_at_threshold_but_not_below(spark):
    texts = [
        text_of(n, 4 + n_shingles)
        for n in range(200)
        for n_shingles in (100, 85 - n % 2)
    ]
    groups = collect_sorted_rows(
        find_near_duplicate_groups(
            make_documents_df(spark, enumerate(texts)), SimilaritySettings(percent=85)
        )
    )
    assert (
        groups == brute_force_groups(texts, 85)
        and sum(is_kept for *_, is_kept in groups) == 300
    )


def test_minhash_match_counts_follow_binomial_distribution():
    texts = [
        text_of(n, 4 + n_shingles) for n in range(2000) for n_shingles in (100, 85)
    ]
    batch = pa.record_batch({"row_key": range(len(texts)), "text": texts})
    signatures = (
        pa.concat_batches(list(sketch([batch], 5)))["signature"]
        .flatten()
        .to_numpy()
        .reshape(2000, 2, -1)
    )
    matches = (signatures[:, 0] == signatures[:, 1]).sum(axis=1)
    assert matches.mean() == pytest.approx(64 * 0.85, rel=0.01)
    assert matches.var() == pytest.approx(64 * 0.85 * 0.15, rel=0.1)
    assert matches.min() >= SimilaritySettings(percent=85).min_matches


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    words = random_words(1, 200)
    unrelated_text = text_of(2, 50)
    rows = [
        (7, " ".join(words)),
        (3, replace_words(words, [9])),
        (3, replace_words(words, [9])),
        (None, replace_words(words, [50])),
    ]
    rows += [(3, unrelated_text), (None, "alone"), (8, None), (9, None), (9, "")]
    documents = make_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert sorted(
        collect_sorted_rows(deduplicated, "doc_id", "text"), key=str
    ) == sorted([rows[1], *rows[4:]], key=str)


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_rejects_threshold_too_low_for_minhash_signatures():
    with pytest.raises(ValueError):
        SimilaritySettings(percent=10)


def test_connected_components_resolves_path_and_star_graphs_to_minimum_node(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *pairwise(path),
        *[(500, leaf) for leaf in range(100, 400)],
        (7, 7),
        (900, 900),
    ]
    roots = connected_components(literal_frame(spark, edges, "a bigint, b bigint"))
    assert dict(collect_sorted_rows(roots)) == dict.fromkeys(
        range(1, 60), 0
    ) | dict.fromkeys([*range(101, 400), 500], 100)
