"""Find near-duplicate groups with an inverted index join on MinHash signature coordinates.

1. Identical shingle sets are deduplicated into one node, which is indexed under each of its (coordinate, value) pairs.
2. Prefix filtering: a pair must share ``min_matches`` posting lists, so each node skips its ``min_matches - 1``
   longest. The rest (its prefix) are merged and the skipped lists are only probed, so boilerplate adds no candidates.
3. Candidate pairs are verified on their full shingle sets, and each task emits only spanning edges.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from weirstone.llm.arrays import giving_memory_back, groups, coalesce_batches
from weirstone.llm.components import connected_components
from weirstone.llm.corpus import (
    ROW_KEY_SCHEMA,
    bit_mask,
    join_on_row_key,
    select_keyed_texts,
    row_key,
    drop_matched_documents,
)
from weirstone.llm.minhash import (
    SIGNATURE_LENGTH,
    SimilaritySettings,
    find_candidate_pairs,
    find_verified_components,
    sketch,
)
from weirstone.operators.joins import join_summary
from weirstone.workspace import materialize

SKETCH_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, n_shingles bigint, fingerprint binary, signature array<bigint>"
)


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its component's minimum id) and ``kept``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words produces a single shingle.
    A null or blank text has no shingles and matches nothing. Duplicate rows are all returned, in the same component.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored.
    """
    labelled_rows = _with_representatives(documents, similarity)
    doc_id = col("row_key.doc_id")
    representative_id = col("leader.doc_id")
    is_kept = doc_id.eqNullSafe(representative_id).alias("kept")
    return labelled_rows.select(
        doc_id, "n_shingles", representative_id.alias("component_id"), is_kept
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep a single copy of the row with the smallest id in each group from ``find_near_duplicate_groups``."""
    labelled_rows = _with_representatives(documents, similarity).filter(
        col("n_shingles") > 0
    )
    key_counts = labelled_rows.groupBy(
        "row_key", (col("row_key") == col("leader")).alias("leads")
    ).count()
    duplicate_keys = materialize(key_counts.filter(~col("leads") | (col("count") > 1)))
    unique_rows = drop_matched_documents(documents, duplicate_keys)
    keys_to_restore = duplicate_keys.filter("leads").select("row_key")
    if keys_to_restore.isEmpty():
        return unique_rows
    keyed_rows = documents.select(row_key().alias("row_key"), struct("*").alias("row"))
    return unique_rows.union(
        join_on_row_key(keyed_rows, keys_to_restore)
        .dropDuplicates(["row_key"])
        .select("row.*")
    )


def _with_representatives(
    documents: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each row's key and shingle count, with the key of its component's representative as ``leader``."""
    raw_sketches = select_keyed_texts(documents).mapInArrow(
        partial(sketch, words=similarity.words), SKETCH_SCHEMA
    )
    # The generated ids are non-deterministic, so materialize them before anything reads them.
    sketches = materialize(
        raw_sketches.withColumn("number", monotonically_increasing_id())
    )
    first_row = F.min(
        struct(col("number").alias("node"), "row_key", "n_shingles", "signature")
    ).alias("first")
    nodes = (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(first_row)
        .select("fingerprint", "first.*")
    )
    nodes = materialize(nodes)
    roots = _find_component_roots(documents, nodes, similarity)
    root_lookup = nodes.join(roots, "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("root")
    )
    rows = sketches.join(root_lookup, "fingerprint", "left")
    rows = materialize(
        rows.select("row_key", "n_shingles", coalesce("root", "number").alias("root"))
    )
    representative = F.min(struct(col("row_key.doc_id").isNull(), "row_key"))["row_key"]
    return join_summary(
        rows, rows.groupBy("root").agg(representative.alias("leader")), ["root"]
    )


def _find_component_roots(
    documents: DataFrame, nodes: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the component ``root`` of every node that is connected to a node with a smaller id.

    A posting list too long for one task is first merged in overlapping blocks, which connects a large group of
    near-duplicates in linear time. Only members outside the list's largest component are then compared with all others.
    """
    members = materialize(_build_prefix_lists(nodes, similarity))
    member_nodes = materialize(
        nodes.join(members, "node", "semi").select("row_key", "node", "signature")
    )
    texts = materialize(
        join_on_row_key(select_keyed_texts(documents), member_nodes.drop("signature"))
        .select("node", "text")
        .distinct()
    )
    find_edges = partial(
        _merge_tiles,
        signatures=member_nodes.drop("row_key"),
        texts=texts,
        similarity=similarity,
    )
    roots = connected_components(find_edges(_build_overlapping_blocks(members)))
    long_lists = members.filter(col("blocks") > 1)
    if long_lists.isEmpty():
        return roots
    return connected_components(
        roots.union(find_edges(_tile_remaining_pairs(long_lists, roots, similarity)))
    )


def _build_prefix_lists(nodes: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return the members of the posting lists to merge after prefix filtering.

    Near-duplicates share most of their prefix lists, so each list is keyed by its hub: the member with the most
    coordinates shared with any other node. Lists with the same hub are combined, so a member is shuffled once per hub.
    """
    postings = nodes.select(
        "node", "n_shingles", posexplode("signature").alias("coordinate", "value")
    )
    postings = postings.withColumn("list", xxhash64("coordinate", "value")).drop(
        "value"
    )
    list_sizes = materialize(postings.groupBy("list").count().filter(col("count") > 1))
    shared_postings = postings.join(list_sizes, "list").withColumn(
        "order", col("count") * SIGNATURE_LENGTH + col("coordinate")
    )
    running_window = (
        Window.partitionBy("node")
        .orderBy(desc("order"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    node_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefixes = materialize(
        shared_postings.withColumn(
            "remaining", bit_or(bit_mask(col("coordinate"))).over(running_window)
        )
        .withColumn("n_shared", count("*").over(node_window))
        .filter(bit_count("remaining") >= similarity.min_matches)
        .select("list", "node", "n_shingles", "n_shared", "remaining")
    )
    hub = F.max(struct("n_shared", "node"))["node"].alias("hub")
    list_hubs = prefixes.groupBy("list").agg(hub, count("*").alias("count"))
    members = materialize(
        join_summary(prefixes, list_hubs.filter(col("count") > 1), ["list"], "inner")
        .groupBy(col("hub").alias("list"), "node", "n_shingles")
        .agg(bit_or("remaining").alias("remaining"))
    )
    n_blocks = _num_blocks(count("*"), F.sum("n_shingles"), similarity).alias("blocks")
    return join_summary(members, members.groupBy("list").agg(n_blocks), ["list"])


def _num_blocks(
    n_documents: Column, n_shingles: Column, similarity: SimilaritySettings
) -> Column:
    required_blocks = greatest(
        n_documents / similarity.block_documents, n_shingles / similarity.block_shingles
    )
    return least(ceil(required_blocks), n_documents)


def _assign_block(n_blocks: Column, seed: int = 0) -> Column:
    return pmod(xxhash64("list", "node", lit(seed)), n_blocks)


def _assign_tiles(members: DataFrame, block: Column, other_block: Column) -> DataFrame:
    """Assign a tile id to each pair of blocks in a list. ``side`` is 0 for a block paired with itself, else -1 or 1."""
    tile_id = xxhash64(
        "list", least(block, other_block), greatest(block, other_block)
    ).alias("tile")
    side = signum(block - other_block).cast("int").alias("side")
    return members.select(tile_id, side, "node", "component", "n_shingles", "remaining")


def _build_overlapping_blocks(members: DataFrame) -> DataFrame:
    """Hash each member to one block of its list, and replicate about one in eight to a second block."""
    n_blocks = col("blocks")
    second_block = when(
        _assign_block(lit(8), seed=1) == 0, _assign_block(n_blocks, seed=2)
    ).otherwise(_assign_block(n_blocks))
    assignments = members.withColumn(
        "block", explode(array_distinct(array(_assign_block(n_blocks), second_block)))
    )
    return _assign_tiles(
        assignments.withColumn("component", col("node")), col("block"), col("block")
    )


def _tile_remaining_pairs(
    members: DataFrame, roots: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Build tiles for all pairs in a list except those within its largest component, whose blocks are numbered last."""
    members = materialize(
        members.join(roots, "node", "left").withColumn(
            "component", coalesce("root", "node")
        )
    )
    largest = F.max(struct("documents", "shingles", "component"))
    outer_totals = (F.sum(name) - largest[name] for name in ("documents", "shingles"))
    block_layout = (
        members.groupBy("list", "component")
        .agg(count("*").alias("documents"), F.sum("n_shingles").alias("shingles"))
        .groupBy("list")
        .agg(
            largest["component"].alias("largest"),
            _num_blocks(*outer_totals, similarity).alias("outer"),
            _num_blocks(largest["documents"], largest["shingles"], similarity).alias(
                "inner"
            ),
        )
    )
    n_outer = col("outer")
    n_inner = col("inner")
    in_largest = col("component") == col("largest")
    assignments = (
        join_summary(members, block_layout.filter(n_outer > 0), ["list"], "inner")
        .withColumn(
            "own",
            when(in_largest, n_outer + _assign_block(n_inner)).otherwise(
                _assign_block(n_outer)
            ),
        )
        .withColumn(
            "other",
            explode(
                sequence(
                    lit(0), when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
                )
            ),
        )
    )
    return _assign_tiles(assignments, col("own"), col("other"))


def _merge_tiles(
    tiles: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Return edges spanning each tile's near-duplicates. A text is shuffled only to tiles where it has a candidate."""
    columns = tiles.columns
    percent = similarity.percent
    min_matches = similarity.min_matches

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in groups(batches, "tile"):
            yield tile.select(columns).take(
                np.union1d(*find_candidate_pairs(tile, percent, min_matches))
            )

    @giving_memory_back
    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in groups(batches, "tile"):
            roots = find_verified_components(tile, similarity, min_matches)
            yield pa.record_batch({"node": tile["component"], "root": roots})

    def map_tiles(df: DataFrame, func, schema) -> DataFrame:
        partitioned = df.repartition("tile").sortWithinPartitions("tile")
        return partitioned.mapInArrow(
            lambda batches: coalesce_batches(func(batches)), schema
        )

    candidates = map_tiles(
        tiles.join(signatures, "node"), filter_candidates, tiles.schema
    )
    return map_tiles(
        candidates.join(texts, "node").join(signatures, "node"),
        build_edges,
        "node bigint, root bigint",
    )
