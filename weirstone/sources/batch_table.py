"""Append-only tables with idempotent writes: each batch is stored exactly once, even if its job is rerun."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from weirstone.sources.catalog import (
    columns_ddl,
    create_table,
    quote_table_name,
    table_properties,
)

BATCH_COL = "load_batch"
ATTEMPT_COL = "load_attempt"

# Table property holding the number and batch ID of the latest write attempt.
_LAST_ATTEMPT_PROPERTY = "weirstone.last_attempt"


@dataclass(frozen=True)
class BatchTable:
    """A single-writer Parquet table with one partition per batch.

    Spark registers a partition only after its files are committed, so the partition acts as the commit marker.
    Each numbered attempt writes to its own directory, so partial output from an interrupted attempt is never read.
    Only ``batches`` lists all partitions; appends and reads look up individual partitions or none at all.
    """

    spark: SparkSession
    name: str

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self, schema: StructType) -> None:
        columns = f"{columns_ddl(schema)}, {BATCH_COL} STRING, {ATTEMPT_COL} STRING"
        create_table(
            self.spark, self.name, columns, partition_by=[BATCH_COL, ATTEMPT_COL]
        )

    def batches(self) -> list[str]:
        """Return the sorted IDs of the committed batches."""
        return sorted(self._attempts())

    def holds(self, batch_id: str) -> bool:
        return bool(self._attempts(batch_id))

    def batch_count(self) -> int:
        """Return the number of committed batches, assuming sequential batch IDs '1', '2' and so on."""
        _, last_batch_id = self._last_attempt()
        return (
            int(last_batch_id) - (not self.holds(last_batch_id)) if last_batch_id else 0
        )

    def append(self, df: DataFrame, batch_id: str) -> bool:
        """Append ``df``, matching columns by name, unless the batch is already committed. Return True if written."""
        if self.holds(batch_id):
            return False
        target = f"{quote_table_name(self.name)} {self._begin(batch_id, df.schema)}"
        df.sparkSession.sql(
            f"INSERT INTO {target} BY NAME SELECT * FROM {{rows}}", rows=df
        )
        return True

    def attach(self, folder: str, batch_id: str) -> None:
        """Register a fully written Parquet directory as a new batch of the existing table, without copying it."""
        partition = self._begin(batch_id, self.read([]).schema)
        self.spark.sql(
            f"ALTER TABLE {quote_table_name(self.name)} ADD {partition} LOCATION :folder",
            {"folder": folder},
        )

    def read(self, batch_ids: Sequence[str] | None = None) -> DataFrame:
        """Read the given batches, or a snapshot of all committed batches. Later batches do not change the result."""
        if batch_ids is None:
            partition_filter = ~col(ATTEMPT_COL).between(
                f"{self._last_attempt()[0] + 1:012}", "9" * 12
            )
        else:
            partition_filter = col(BATCH_COL).isin(list(batch_ids))
        return (
            self.spark.table(self.name)
            .filter(partition_filter)
            .drop(BATCH_COL, ATTEMPT_COL)
        )

    def drop_own_batches(self, batch_ids: Iterable[str]) -> None:
        """Drop the given batches if this Spark application wrote them. Older ones are left to the table's owner."""
        for batch_id in batch_ids:
            if (attempt_id := self._attempts(batch_id).get(batch_id, "")).endswith(
                self._own_suffix
            ):
                self.spark.sql(
                    f"ALTER TABLE {quote_table_name(self.name)} DROP {_partition_spec(batch_id, attempt_id)}"
                )

    @property
    def _own_suffix(self) -> str:
        return "-" + re.sub(r"\W", "_", self.spark.sparkContext.applicationId)

    def _begin(self, batch_id: str, schema: StructType) -> str:
        """Record a new write attempt and return its partition spec."""
        attempts = self._last_attempt()[0]
        table = quote_table_name(self.name)
        if not attempts:
            self.create(schema)
        partition = _partition_spec(batch_id, f"{attempts + 1:012}{self._own_suffix}")
        self.spark.sql(
            f"ALTER TABLE {table} SET TBLPROPERTIES ('{_LAST_ATTEMPT_PROPERTY}' = '{attempts + 1} {batch_id}')"
        )
        return partition

    def _last_attempt(self) -> tuple[int, str | None]:
        """Return the number and batch ID of the latest write attempt, which may not have committed."""
        last_attempt = (
            table_properties(self.spark, self.name).get(_LAST_ATTEMPT_PROPERTY)
            if self.exists()
            else None
        )
        attempt_number, batch_id = last_attempt.split() if last_attempt else (0, None)
        return int(attempt_number), batch_id

    def _attempts(self, batch_id: str | None = None) -> dict[str, str]:
        """Map each committed batch to the attempt that wrote it, optionally filtering to ``batch_id``."""
        if not self.exists():
            return {}
        spec = (
            ""
            if batch_id is None
            else f"PARTITION ({BATCH_COL} = '{_validate_partition_value(batch_id)}')"
        )
        partitions = self.spark.sql(
            f"SHOW PARTITIONS {quote_table_name(self.name)} {spec}"
        ).collect()
        return dict(re.findall(r"=([^/]*)", row.partition) for row in partitions)


def _partition_spec(batch_id: str, attempt_id: str) -> str:
    return f"PARTITION ({BATCH_COL} = '{_validate_partition_value(batch_id)}', {ATTEMPT_COL} = '{_validate_partition_value(attempt_id)}')"


def _validate_partition_value(value: str) -> str:
    if not re.fullmatch(r"[\w-]+", value, re.ASCII):
        raise ValueError(
            f"{value!r} is not a name of letters, digits, underscores and hyphens"
        )
    return value
