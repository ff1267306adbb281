"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from weirstone.workspace import literal_frame

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key",
    "row",
    "data",
    "spans",
    "start",
    "count",
    "node",
    "score",
    "length",
    "window",
    "odd.name",
)
# Simulate a large corpus: disable broadcast joins and split join partitions, treating even small ones as skewed.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "0",
}


def random_words(seed: object, words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 9)))
        for _ in range(words)
    ]


def text_of(seed: object, words: int) -> str:
    return " ".join(random_words(seed, words))


def replace_words(words: list[str], positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at the given positions and return the joined text."""
    position_set = set(positions)
    return " ".join(
        f"new{tag}x{position}" if position in position_set else word
        for position, word in enumerate(words)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    df = literal_frame(spark, rows, "doc_id bigint, text string")
    return df.coalesce(2).withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS}
    )
