"""Import, streaming and restore jobs for wide-column tables."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from weirstone.operators.backups import BackupVault
from weirstone.operators.checksums import checksum
from weirstone.operators.constraints import MALFORMED, REASON
from weirstone.operators.wide_table import WideTable
from weirstone.sources.batch_table import BatchTable
from weirstone.sources.catalog import TableExistsError
from weirstone.sources.sequence_files import Decoder, decode_json_cells, read_cells
from weirstone.streaming.runner import start_stream
from weirstone.workspace import run_concurrently, materialize, persisted, scratch_scope

UNDECLARED_FAMILY = "undeclared_family"
BACKUP_RETENTION = timedelta(days=7)


@scratch_scope()
def import_cell_files(
    spark: SparkSession,
    pattern: str,
    table: str,
    families: Sequence[str],
    decode: Decoder = decode_json_cells,
) -> WideTable:
    """Merge cells from the SequenceFiles matching ``pattern`` into ``table``, creating it if needed.

    Malformed records and cells in undeclared column families go to ``<table>_rejects``. Both writes are idempotent.
    """
    target = WideTable.create(spark, table, families)
    reject_reason = when(isnotnull("unreadable"), MALFORMED).when(
        ~target.accepts(), UNDECLARED_FAMILY
    )
    cells = read_cells(spark, pattern, decode).withColumn(REASON, reject_reason)
    observation = Observation()
    is_rejected = isnotnull(REASON)
    cells = materialize(
        cells.observe(observation, checksum(cells, is_rejected).alias("refused"))
    )
    BatchTable(spark, f"{table}_rejects").append(
        cells.filter(is_rejected), observation.get["refused"]
    )
    target.merge(cells.filter(isnull(REASON)))
    return target


def restore_wide_table(
    backup_store: BackupVault, backup_name: str, table: str
) -> WideTable:
    """Verify a single-table backup and restore it as the new wide table ``table``, ready for further imports."""
    [table_copy] = backup_store.verify(backup_name).values()
    return WideTable.from_copy(backup_store.spark, table, table_copy)


def verify_backup_restore(
    spark: SparkSession,
    pattern: str,
    table: str,
    families: Sequence[str],
    backup_store: BackupVault,
) -> WideTable:
    """Run an export through a full import, backup and restore cycle, and return the restored table.

    The files are imported into the new table ``table``, which is backed up with one week of retention and restored
    under another name. The original table and the backup are then deleted, so the result depends on neither.
    """
    if spark.catalog.tableExists(table):
        raise TableExistsError(
            f"{table} exists, and a rehearsal deletes the table that it imports into"
        )
    original = import_cell_files(spark, pattern, table, families)
    suffixed_name = f"{table}_{BACKUP_RETENTION.days}"
    backup_name = suffixed_name.rpartition(".")[2]
    backup_store.back_up(backup_name, [table], BACKUP_RETENTION)
    restored = restore_wide_table(
        backup_store, backup_name, f"{suffixed_name}_restored"
    )
    original.drop()
    backup_store.delete(backup_name)
    return restored


def maintain_current_cells(
    cells: DataFrame,
    database: str,
    families: Mapping[str, Sequence[str]],
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a stream that upserts the latest version of each cell into the table named by its ``target_table``.

    ``families`` maps table names to column families. Cells for an undeclared table or family go to ``cell_rejects``.
    """
    spark = cells.sparkSession
    tables = {
        name: WideTable.create(spark, f"{database}.{name}", families[name], False)
        for name in families
    }
    rejects = BatchTable(spark, f"{database}.cell_rejects")
    table_filters = {name: col("target_table").eqNullSafe(name) for name in tables}
    is_declared = reduce(
        or_, [table_filters[name] & table.accepts() for name, table in tables.items()]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with persisted(batch):
            rejects.append(
                batch.filter(~is_declared).withColumn(REASON, lit(UNDECLARED_FAMILY)),
                str(batch_id),
            )
            run_concurrently(
                spark,
                lambda name: tables[name].merge(
                    batch.filter(table_filters[name]), batch_id
                ),
                tables,
            )

    return start_stream(cells, rejects.name, process_batch, every)
