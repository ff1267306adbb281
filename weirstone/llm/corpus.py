"""Document table conventions, and helpers for joining operator findings back to documents.

A document table has ``doc_id`` and ``text`` columns. Either may be null or duplicated, so rows are identified by a
composite ``row_key`` derived from both. Findings are narrow tables keyed by ``row_key``. These helpers read them more
than once, so callers should materialize them first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from weirstone.workspace import unique_token

ROW_KEY_SCHEMA = "row_key struct<doc_id: bigint, text_hash: bigint>"
# Maximum Bloom filter size in 64-bit words, which bounds the broadcast. Saturation only raises the false positive rate.
BLOOM_FILTER_WORDS = 1 << 20


def sanitise_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(column, lit("")))


def row_key() -> Column:
    """Build a non-null key from the id and text hash. Duplicate texts with different ids do not create a hot key."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only ``row_key`` and ``text`` to avoid name collisions with an operator's own columns."""
    return documents.select(row_key().alias("row_key"), sanitise_text().alias("text"))


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with a single bit set, at ``position`` modulo 64."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), position.bitwiseAND(63).cast("int")
    )


def join_on_row_key(keyed_rows: DataFrame, findings: DataFrame) -> DataFrame:
    """Inner join on ``row_key``, using a Bloom filter to keep most unmatched wide rows out of the shuffle."""
    return _split_by_bloom_filter(keyed_rows, col("row_key"), findings)[0].join(
        findings, "row_key"
    )


def with_finding(documents: DataFrame, findings: DataFrame, column: str) -> DataFrame:
    """Add or replace ``column`` from ``findings``, which must have unique keys. Unmatched documents get null."""
    key_col = f"key_{unique_token()}"
    candidates, unmatched = _split_by_bloom_filter(
        documents.drop(column), row_key(), findings
    )
    joined = candidates.join(
        findings.select(col("row_key").alias(key_col), column),
        row_key() == col(key_col),
        "left",
    )
    return joined.drop(key_col).unionByName(unmatched, allowMissingColumns=True)


def drop_matched_documents(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the documents with no matching row in ``findings``."""
    key_col = f"key_{unique_token()}"
    candidates, unmatched = _split_by_bloom_filter(documents, row_key(), findings)
    return candidates.join(
        findings.select(col("row_key").alias(key_col)),
        row_key() == col(key_col),
        "anti",
    ).union(unmatched)


def _split_by_bloom_filter(
    df: DataFrame, key: Column, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Use a Bloom filter to split rows into candidate matches and definite non-matches, which need no shuffle."""

    def hash_to_index_and_mask(value: Column) -> tuple[Column, Column]:
        key_hash = xxhash64(value)
        mask = bit_mask(shiftright(key_hash, 40)).bitwiseOR(
            bit_mask(shiftright(key_hash, 50))
        )
        return pmod(key_hash, lit(BLOOM_FILTER_WORDS)), mask

    index_col = f"word_{unique_token()}"
    bits_col = f"bits_{unique_token()}"
    word_index, mask = hash_to_index_and_mask(col("row_key"))
    bloom_filter = findings.groupBy(word_index.alias(index_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    word_index, mask = hash_to_index_and_mask(key)
    might_match = col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    joined = df.join(broadcast(bloom_filter), word_index == col(index_col), "left")
    return joined.filter(might_match).drop(index_col, bits_col), joined.filter(
        ~might_match
    ).drop(index_col, bits_col)
