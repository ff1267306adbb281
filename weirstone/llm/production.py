"""Operator settings used by the bundled queries and the corpus pipeline."""

import warnings

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from weirstone.llm.url_filter import UrlRule

PACKING_VOCABULARY = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
MIN_QUALITY = 0.3
MIN_PASSAGE_WORDS = 51
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.weirstone.surrogates.secret"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless already configured. The setting persists for the session.

    A task holds several off-heap copies of a batch, so Spark's 64 MB default is too large for a small executor.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "4m")


def is_held_out() -> Column:
    """Return a predicate for the deterministic 20% of documents whose labels are held out for testing."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Read the surrogate key from the session config. If unset, warn and fall back to a public key for trial runs."""
    if key := spark.conf.get(SURROGATE_KEY_SETTING, None):
        return key.encode()
    warnings.warn(
        f"{SURROGATE_KEY_SETTING} is not set, so anyone can test a guess at a replaced value",
        stacklevel=2,
    )
    return b"public key for trial runs"
