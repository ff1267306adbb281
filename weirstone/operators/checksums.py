"""Table content checksums that are independent of row order and partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_json, when, xxhash64

from weirstone.sources.catalog import quoted


def checksum(df: DataFrame, where: Column | None = None) -> Column:
    """Build an aggregate checksum that detects added, missing or modified rows. It is not tamper-proof."""
    hash_inputs = []
    for name, data_type in df.dtypes:
        value = col(quoted(name))
        # xxhash64 skips nulls and does not support maps, so add a null flag and serialise maps to JSON.
        hash_inputs += [
            value.isNull(),
            to_json(value) if "map<" in data_type else value,
        ]
    row_hash = xxhash64(*hash_inputs).cast("decimal(28,0)")
    return coalesce(
        F.sum(row_hash if where is None else when(where, row_hash)), lit(0)
    ).cast("string")


def fingerprint(df: DataFrame) -> str:
    """Compute the checksum of ``df``. Used as a batch name, it lets reruns detect already processed input."""
    return df.agg(checksum(df)).first()[0]
