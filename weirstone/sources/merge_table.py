"""Keyed merge-on-read tables that support upserts on plain Parquet."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirstone.sources.batch_table import BATCH_COL, BatchTable
from weirstone.sources.catalog import drop_table_if_owned, quoted, quote_table_name

# Every 4th batch is compacted with the previous 3, every 16th with the previous 15, and so on.
_COMPACTION_FAN_IN = 4
# Retain superseded parts for this many batches after compaction, since in-flight queries may still read them.
GRACE_BATCHES = 64


@dataclass(frozen=True)
class MergeRule:
    """Defines how rows with equal ``keys`` are aggregated, and the query over ``merged`` exposed to readers.

    All three merge functions are commutative and associative, so the result does not depend on how the input was
    batched. For last-write-wins semantics, use ``max`` of a struct whose first field is the version. Compacted parts
    are clustered on the ``clustered_by`` key, usually a time column, to enable data skipping for filters on it.
    """

    keys: tuple[str, ...]
    merges: Mapping[str, Literal["sum", "min", "max"]]
    published: str = "SELECT * FROM merged"
    clustered_by: str | None = None


@dataclass(frozen=True)
class MergeTable:
    """A catalog view ``name`` with one row per key, backed by the table ``name_parts``.

    Rewriting the whole table for each batch would get more expensive as it grows. Instead, each batch is written as
    one pre-aggregated part, parts are periodically compacted, and the view merges the few remaining parts on read.
    After n batches, a row has been rewritten at most log n times.
    """

    spark: SparkSession
    name: str
    rule: MergeRule

    @property
    def parts(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.name}_parts")

    def create(self, like: DataFrame) -> None:
        """Create the table with column types from ``like``, so it can be read before the first batch."""
        self.parts.create(self._own_columns(like).schema)
        self._refresh_view(self.batch_count())

    def merge(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``df``, which must contain the rule's columns. Retrying the latest ``batch_id`` is idempotent."""
        batch_count = self.batch_count()
        if batch_id in (None, batch_count):
            batch_count += 1
            self.parts.append(
                self._part(df, _superseded_parts(batch_count)), str(batch_count)
            )
            self.parts.drop_own_batches(_superseded_parts(batch_count - GRACE_BATCHES))
        elif batch_id != batch_count - 1:
            raise ValueError(
                f"{self.name} holds {batch_count} batches, so batch {batch_id} is from another stream"
            )
        self._refresh_view(batch_count)

    def batch_count(self) -> int:
        return self.parts.batch_count()

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def merged(self) -> DataFrame:
        """Return the merged rows before the rule's ``published`` query is applied."""
        return self.spark.sql(self._merged_sql(self.batch_count()))

    def superseded_parts(self) -> list[str]:
        """Return the batches in ``parts`` that the view no longer reads.

        Those written by this Spark application are dropped after the grace period. The table's owner may drop the rest.
        """
        batch_count = self.batch_count()
        return [
            part
            for part in self.parts.batches()
            if int(part) <= batch_count and part not in _live_parts(batch_count)
        ]

    def drop(self) -> bool:
        """Drop the table if this Spark application created it. Return whether it was dropped."""
        dropped = drop_table_if_owned(self.spark, self.parts.name)
        if dropped:
            self.spark.sql(f"DROP VIEW IF EXISTS {quote_table_name(self.name)}")
        return dropped

    def _part(self, df: DataFrame, parts_to_compact: list[str]) -> DataFrame:
        df = self._own_columns(df)
        if parts_to_compact:
            df = df.unionByName(self.parts.read(parts_to_compact))
        keys = [*map(quoted, self.rule.keys)]
        aggregated_df = df.groupBy(keys).agg(*map(F.expr, self._aggregates_sql(df)))
        if not self.rule.clustered_by:
            return aggregated_df
        cluster_key = quoted(self.rule.clustered_by)
        return (
            aggregated_df.repartitionByRange(cluster_key, *keys)
            if parts_to_compact
            else aggregated_df
        ).sortWithinPartitions(cluster_key)

    def _own_columns(self, df: DataFrame) -> DataFrame:
        return df.select(*map(quoted, [*self.rule.keys, *self.rule.merges]))

    def _aggregates_sql(self, df: DataFrame) -> list[str]:
        column_types = dict(df.dtypes)

        def build_aggregate(column: str, function: str) -> str:
            expr = f"{function}({quoted(column)})"
            return (
                f"CAST({expr} AS {column_types[column]})" if function == "sum" else expr
            )

        return [
            f"{build_aggregate(column, function)} AS {quoted(column)}"
            for column, function in self.rule.merges.items()
        ]

    def _merged_sql(self, batch_count: int) -> str:
        live_parts = _live_parts(batch_count) or ["none"]
        empty_df = self.parts.read([])
        source_sql = f"{quote_table_name(self.parts.name)} WHERE {BATCH_COL} IN ({', '.join(map(repr, live_parts))})"
        if len(live_parts) == 1:
            return (
                f"SELECT {', '.join(map(quoted, empty_df.columns))} FROM {source_sql}"
            )
        keys = ", ".join(map(quoted, self.rule.keys))
        return f"SELECT {keys}, {', '.join(self._aggregates_sql(empty_df))} FROM {source_sql} GROUP BY {keys}"

    def _refresh_view(self, batch_count: int) -> None:
        command = "ALTER" if self.spark.catalog.tableExists(self.name) else "CREATE"
        query = (
            f"WITH merged AS ({self._merged_sql(batch_count)}) {self.rule.published}"
        )
        self.spark.sql(f"{command} VIEW {quote_table_name(self.name)} AS {query}")


def _superseded_parts(part_no: int) -> list[str]:
    """Return the parts that are compacted into part ``part_no``."""
    return (
        sorted(set(_live_parts(part_no - 1)) - set(_live_parts(part_no)))
        if part_no > 0
        else []
    )


def _live_parts(batch_count: int) -> list[str]:
    """Return the parts covering the first ``batch_count`` batches. Each part is named after its last batch."""
    parts, batches_per_part = [], 1
    while batch_count:
        while batch_count % (batches_per_part * _COMPACTION_FAN_IN) == 0:
            batches_per_part *= _COMPACTION_FAN_IN
        parts.append(str(batch_count))
        batch_count -= batches_per_part
    return parts
