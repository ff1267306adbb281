"""Test top-k search against brute-force pairwise scoring with Python integers."""

import math
import random

import pytest
from pyspark.sql.functions import col, lit

from tests.support import collect_sorted_rows
from weirstone.llm.top_k import quantise, top_k_search
from weirstone.workspace import literal_frame


def brute_force_top_k(rows, k, query_stride):
    non_null = {
        n: vector
        for n, vector in rows
        if None not in (n, vector) and None not in vector
    }
    quantised = {
        n: [math.floor(256 * x) for x in non_null[n]]
        for n in non_null
        if all(map(math.isfinite, non_null[n]))
    }
    for query_id in sorted(n for n in quantised if n % query_stride == 0):
        scores = [
            (
                -sum(
                    a * b
                    for a, b in zip(quantised[query_id], quantised[n], strict=False)
                ),
                n,
            )
            for n in quantised
            if n != query_id
        ]
        yield from (
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scores)[:k], 1)
        )


def search(spark, rows, k, query_stride, **options):
    df = literal_frame(spark, rows, "vec_id bigint, embedding array<double>")
    vectors = quantise(
        df.withColumns(dict.fromkeys(["terms", "weights", "score"], lit("mine")))
    )
    return collect_sorted_rows(
        top_k_search(
            vectors.filter(col("vec_id") % query_stride == 0), vectors, k, **options
        )
    )


@pytest.mark.parametrize(
    ("density", "size", "block_rows"), [(1, 1, 8192), (0.1, 1, 25), (0.6, 1e5, 60)]
)
def test_top_k_matches_brute_force(spark, density, size, block_rows):
    rng = random.Random(0)
    vectors = [
        [size * rng.uniform(-1, 1) * (rng.random() < density) for _ in range(20)]
        for _ in range(150)
    ]
    rows = [*enumerate(vectors, -20)]
    rows += [(n, rows[20][1]) for n in range(130, 200)] + rows[:3]
    rows += [(200, None), (205, [1.0, None]), (210, [math.nan]), (215, [-math.inf])]
    rows += [(220, []), (225, [0.5]), (None, [1.0])]
    assert search(spark, rows, 5, 5, block_rows=block_rows) == list(
        brute_force_top_k(rows, 5, 5)
    )


def test_returns_all_candidates_when_fewer_than_k_and_clamps_overflowing_scores(spark):
    rows = [(0, [1e12, 1.0]), (1, [1e12, 0.0]), (3, [0.0, -1.0])]
    assert search(spark, rows, 5, 2) == [(0, 1, 1, 2**63 - 1), (0, 2, 3, -65536)]


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(1, [1.0]), (3, [1.0])]],
    ids=["empty", "alone", "no query"],
)
def test_returns_no_results_without_queries_or_candidates(spark, rows):
    assert search(spark, rows, 5, 2) == []
