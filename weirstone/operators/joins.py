"""Join helpers optimized for skewed keys and large history tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from weirstone.workspace import materialize


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a file-backed ``df`` is within the auto-broadcast join threshold. Only looks up file sizes."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def join_summary(
    df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to an aggregate grouped by ``join_keys``, using null-safe equality to match grouping semantics.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle. With plain
    equality, Spark would reuse the aggregate's partitioning, preventing the split and sending the hot key to a single
    task. Null-safe equality hashes differently, which forces a shuffle of the summary and enables the split.
    """
    key_aliases = {key: f"summary_{key}" for key in join_keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        summary_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def filter_new_rows(df: DataFrame, key: str, existing_keys_df: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is not in the single-column ``existing_keys_df``.

    The keys are semi-joined first, so a small incoming batch can filter a large history without shuffling it. If few
    keys match, the anti join avoids shuffling the wide rows as well.
    """
    matched_keys_df = existing_keys_df.toDF(key).join(
        materialize(df.select(key)), key, "left_semi"
    )
    return df.join(materialize(matched_keys_df), key, "left_anti")
