"""Exact top-k inner product search using term-at-a-time scoring."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    col,
    desc,
    exists,
    explode,
    floor,
    isnan,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from weirstone.llm.arrays import find_run_starts
from weirstone.workspace import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Target number of scores per query batch, chosen so the score matrix fits in the CPU cache.
ACCUMULATORS = 1 << 17
INT64_INFO = np.iinfo(np.int64)

Postings = dict[int, tuple[np.ndarray | slice, np.ndarray]]


def quantise(
    vectors: DataFrame, scale: int = 256, vector_col: str = "embedding"
) -> DataFrame:
    """Quantise dense vectors to sparse rows of ``vec_id``, ``terms`` and ``weights``, using floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    is_invalid = exists(
        vector_col, lambda x: x.isNull() | isnan(x) | (F.abs(x) == float("inf"))
    )
    quantised = transform(vector_col, lambda x: floor(x.cast("double") * scale))
    indices = transform("weights", lambda weight, term: when(weight != 0, term))
    return (
        vectors.filter(col("vec_id").isNotNull() & ~is_invalid)
        .select(col("vec_id").cast("bigint"), quantised.alias("weights"))
        .select(
            "vec_id",
            array_compact(indices).alias("terms"),
            array_remove("weights", 0).alias("weights"),
        )
    )


def top_k_search(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    *,
    exclude_self: bool = True,
    block_rows: int = 8192
) -> DataFrame:
    """Return the top ``k`` rows by inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs must have ``vec_id``, distinct ``terms`` and their integer ``weights``. Other columns are ignored, as
    are rows with a null in any of the three. Ties go to the smaller id. A row that shares no term with the query
    scores 0, and scores that overflow 64 bits are clamped. With ``exclude_self``, rows with the query's id are
    skipped. Exact duplicates are removed, and different queries with the same id share one ranking.

    Both inputs are hash-partitioned into blocks of about ``block_rows`` rows. Each block pair is a bounded unit of
    work that yields a local top ``k`` per query; these are then ranked globally. Nothing is broadcast or collected.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, rows = (
        materialize(
            df.select(col("vec_id").cast("bigint"), "terms", "weights")
            .dropna()
            .distinct()
        )
        for df in (queries, rows)
    )
    query_blocks, row_blocks = (
        max(1, -(-df.count() // block_rows)) for df in (queries, rows)
    )
    query_df = queries.withColumn("across", _assign_block(query_blocks)).withColumn(
        "down", _explode_block_ids(row_blocks)
    )
    candidate_df = rows.withColumn(
        "across", _explode_block_ids(query_blocks)
    ).withColumn("down", _assign_block(row_blocks))

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(
            query_block, candidate_block.sort_by("vec_id"), k, exclude_self
        )

    block_pairs = query_df.groupBy("across", "down").cogroup(
        candidate_df.groupBy("across", "down")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        block_pairs.applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _assign_block(num_blocks: int) -> Column:
    return pmod(F.hash("vec_id", "terms", "weights"), lit(num_blocks))


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _search_block(
    queries: pa.Table, rows: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    ids = rows["vec_id"].to_numpy()
    results = [np.zeros((3, 0), np.int64)]
    dtype = _choose_score_dtype(queries, rows)
    postings = _build_inverted_index(rows, dtype)
    batch_size = max(1, ACCUMULATORS // max(1, len(rows)))
    for start in range(0, len(queries) if len(rows) else 0, batch_size):
        batch = queries.slice(start, batch_size)
        scores = _accumulate_scores(
            _build_inverted_index(batch, dtype),
            postings,
            np.zeros((len(batch), len(rows)), dtype),
        )
        query_ids = batch["vec_id"].to_numpy()
        if exclude_self:
            scores[query_ids[:, None] == ids] = INT64_INFO.min
        query_idx, row_idx = _select_top_k(scores, min(k, len(rows)))
        results.append(
            np.stack([query_ids[query_idx], ids[row_idx], scores[query_idx, row_idx]])
        )
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
    )


def _choose_score_dtype(*tables: pa.Table) -> type:
    """Choose the narrowest integer type that fits any inner product, based on each table's largest L2 norm."""
    bound = 1.0
    for table in tables:
        squares = pc.list_flatten(table["weights"]).to_numpy().astype(float) ** 2
        bound *= (
            np.bincount(
                pc.list_parent_indices(table["weights"]).to_numpy(), squares
            ).max(initial=1)
            ** 0.5
        )
    return np.int32 if bound < 2**30 else np.int64 if bound < 2**62 else object


def _build_inverted_index(vectors: pa.Table, dtype: type) -> Postings:
    """Map each term to its row indices and weights. Terms present in over half the rows are stored densely."""
    terms = pc.list_flatten(vectors["terms"]).to_numpy()
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    row_indices = pc.list_parent_indices(vectors["terms"]).to_numpy()[order]
    weights = pc.list_flatten(vectors["weights"]).to_numpy()[order].astype(dtype)
    postings: Postings = {}
    for start, stop in pairwise([*find_run_starts(terms).tolist(), len(terms)]):
        indices = row_indices[start:stop]
        values = weights[start:stop]
        if 2 * len(indices) > len(vectors):
            dense_weights = np.zeros(len(vectors), dtype)
            dense_weights[indices] = values
            indices, values = slice(None), dense_weights
        postings[int(terms[start])] = indices, values
    return postings


def _accumulate_scores(
    query_postings: Postings, row_postings: Postings, scores: np.ndarray
) -> np.ndarray:
    """Scatter-add the outer product of query and row weights into ``scores`` for each shared term."""
    for term in query_postings.keys() & row_postings.keys():
        (query_idx, query_weights), (row_idx, row_weights) = (
            query_postings[term],
            row_postings[term],
        )
        both_sparse = isinstance(query_idx, np.ndarray) and isinstance(
            row_idx, np.ndarray
        )
        scores[query_idx[:, None] if both_sparse else query_idx, row_idx] += (
            query_weights[:, None] * row_weights
        )
    return (
        scores.clip(INT64_INFO.min + 1, INT64_INFO.max)
        if scores.dtype == object
        else scores
    ).astype(np.int64)


def _select_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) indices of each query's top ``k`` scores, sorting only those that reach the cutoff."""
    cutoff = np.maximum(np.partition(scores, -k, axis=1)[:, -k], INT64_INFO.min + 1)
    query_idx, row_idx = np.nonzero(scores >= cutoff[:, None])
    order = np.lexsort((row_idx, -scores[query_idx, row_idx], query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    return query_idx[top_k], row_idx[top_k]
