"""Named, verified backups of catalog tables, with an optional expiry."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import col, concat, count, lit, substring_index

from weirstone.operators.checksums import checksum
from weirstone.sources import catalog
from weirstone.sources.batch_table import BatchTable
from weirstone.sources.catalog import TableExistsError, quote_table_name
from weirstone.workspace import run_concurrently, literal_frame, unique_token

logger = logging.getLogger(__name__)

_DELETED_COPIES_SCHEMA = "backup string, copy string"


class BackupError(RuntimeError):
    """Raised when a backup is missing, expired or corrupt."""


@dataclass(frozen=True)
class BackupVault:
    """A database dedicated to backups.

    A backup consists of a copy of each table and a manifest view, named after the backup, with ``table_name``,
    ``copy``, ``row_count``, ``checksum``, ``taken_at`` and ``expires_at``. The manifest is created last, so an
    interrupted backup is never visible. ``now`` always defaults to the current time and must be timezone-aware.
    """

    spark: SparkSession
    database: str

    def back_up(
        self,
        name: str,
        tables: Sequence[str],
        retention: timedelta | None = None,
        now: datetime | None = None,
    ) -> None:
        """Back up tables with their partitioning and properties, keyed by unqualified table name."""
        if not tables or len({_unqualified_name(table) for table in tables}) < len(
            tables
        ):
            raise ValueError("A backup needs one or more tables with different names")
        if self.spark.catalog.tableExists(self._view(name)):
            raise TableExistsError(f"The backup {name} already exists")
        catalog.create_database(self.spark, self.database)
        now = now or datetime.now(UTC)
        expiry = (
            "CAST(NULL AS timestamp)"
            if retention is None
            else f"TIMESTAMP '{(now + retention).isoformat()}'"
        )
        values_sql = ", ".join(run_concurrently(self.spark, self._copy, tables))
        self.spark.sql(
            f"CREATE VIEW {self._view(name)} AS SELECT *, TIMESTAMP '{now.isoformat()}' AS taken_at, "
            f"{expiry} AS expires_at FROM VALUES {values_sql} AS copies(table_name, copy, row_count, checksum)"
        )

    def back_up_database(
        self,
        name: str,
        database: str,
        retention: timedelta | None = None,
        now: datetime | None = None,
    ) -> None:
        """Back up every table in a database. Views are materialised as tables."""
        tables = [
            f"{database}.{table}" for table in catalog.list_tables(self.spark, database)
        ]
        self.back_up(name, tables, retention, now)

    def names(self) -> list[str]:
        """Return the lowercase names of all completed backups."""
        views = self.spark.sql(
            f"SHOW VIEWS IN {quote_table_name(self.database)}"
        ).collect()
        return sorted(view.viewName for view in views if not view.isTemporary)

    def record(self, name: str) -> DataFrame:
        """Return the backup's manifest."""
        if not self.spark.catalog.tableExists(self._view(name)):
            raise BackupError(f"There is no backup named {name}")
        return self.spark.table(self._view(name))

    def verify(self, name: str, now: datetime | None = None) -> dict[str, str]:
        """Check that the backup is unexpired and intact, and return a mapping from source table to backup copy."""
        if self._is_expired(name, now):
            raise BackupError(f"The backup {name} has expired")
        entries = self.record(name).collect()
        intact = run_concurrently(self.spark, self._is_intact, entries)
        if corrupt := [
            entry.table_name
            for entry, is_intact in zip(entries, intact, strict=True)
            if not is_intact
        ]:
            raise BackupError(f"The backup {name} has damaged copies of {corrupt}")
        return {entry.table_name: entry.copy for entry in entries}

    def restore(
        self, name: str, destinations: Mapping[str, str], now: datetime | None = None
    ) -> None:
        """Verify a backup and restore tables under new names. Nothing is written if any destination exists."""
        if existing := [
            table
            for table in destinations.values()
            if self.spark.catalog.tableExists(table)
        ]:
            raise TableExistsError(
                f"A backup is not restored onto existing tables: {existing}"
            )
        copies = self.verify(name, now)

        def restore_table(source_table: str) -> None:
            catalog.publish_copy(
                self.spark,
                copies[_unqualified_name(source_table)],
                destinations[source_table],
            )

        run_concurrently(self.spark, restore_table, destinations)

    def restore_database(
        self, name: str, database: str, now: datetime | None = None
    ) -> None:
        """Restore every table in a backup to another database, keeping the table names."""
        tables = [entry.table_name for entry in self.record(name).collect()]
        catalog.create_database(self.spark, database)
        self.restore(name, {table: f"{database}.{table}" for table in tables}, now)

    def delete(self, name: str) -> list[str]:
        """Drop the backup's manifest, then its table copies.

        Copies written by an earlier Spark application are not deleted. They are returned for their owner to drop, and
        ``leftovers`` lists them until then.
        """
        copies = [
            entry.copy
            for entry in self.record(name).collect()
            if self.spark.catalog.tableExists(entry.copy)
        ]
        if orphaned := [
            copy for copy in copies if not catalog.is_owned_table(self.spark, copy)
        ]:
            entries = literal_frame(
                self.spark, [(name, copy) for copy in orphaned], _DELETED_COPIES_SCHEMA
            )
            self._withdrawn.append(entries, unique_token())
            logger.warning(
                "The backup %s is withdrawn; drop the tables %s to free its space",
                name,
                orphaned,
            )
        self.spark.sql(f"DROP VIEW {self._view(name)}")
        for copy in copies:
            catalog.drop_table_if_owned(self.spark, copy)
        return orphaned

    def leftovers(self) -> DataFrame:
        """List each orphaned ``copy`` of a deleted ``backup``, with the SQL ``statement`` to drop it."""
        orphaned = (
            self._withdrawn.read()
            if self._withdrawn.exists()
            else literal_frame(self.spark, [], _DELETED_COPIES_SCHEMA)
        )
        is_present = substring_index("copy", ".", -1).isin(
            catalog.list_tables(self.spark, self.database)
        )
        return (
            orphaned.filter(is_present)
            .distinct()
            .withColumn("statement", concat(lit("DROP TABLE "), "copy"))
        )

    def delete_expired(self, now: datetime | None = None) -> dict[str, list[str]]:
        """Delete all expired backups and return their orphaned copies, keyed by backup name."""
        return {
            name: self.delete(name)
            for name in self.names()
            if self._is_expired(name, now)
        }

    @property
    def _withdrawn(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.database}.withdrawn_copies")

    def _view(self, name: str) -> str:
        return quote_table_name(f"{self.database}.{name}")

    def _is_expired(self, name: str, now: datetime | None) -> bool:
        return (
            not self.record(name)
            .filter(col("expires_at") <= lit(now or datetime.now(UTC)))
            .isEmpty()
        )

    def _copy(self, table: str) -> str:
        """Copy a table, computing its row count and checksum in the same pass, and return its manifest row as SQL."""
        df = self.spark.table(quote_table_name(table))
        metrics = Observation()
        copy = f"{self.database}.{_unqualified_name(table)}_{unique_token()}"
        partition_by = catalog.partition_columns(self.spark, table)
        catalog.create_table(
            self.spark, copy, catalog.columns_ddl(df.schema), partition_by
        )
        catalog.copy_properties(self.spark, table, copy)
        df.observe(
            metrics, count("*").alias("rows"), checksum(df).alias("checksum")
        ).write.insertInto(copy)
        return f"('{_unqualified_name(table)}', '{copy}', {metrics.get['rows']}L, '{metrics.get['checksum']}')"

    def _is_intact(self, entry: Row) -> bool:
        try:
            self.spark.catalog.refreshTable(entry.copy)
            df = self.spark.table(entry.copy)
            return df.agg(count("*"), checksum(df)).first() == (
                entry.row_count,
                entry.checksum,
            )
        except (PySparkException, Py4JJavaError) as error:
            if isinstance(error, AnalysisException) or "FAILED_READ_FILE" in str(error):
                return False
            raise


def _unqualified_name(table: str) -> str:
    return table.rpartition(".")[2].lower()
