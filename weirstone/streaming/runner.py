"""Helpers for starting streaming queries that incrementally update tables."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from weirstone.sources.catalog import table_sidecar_path
from weirstone.sources.merge_table import MergeRule, MergeTable
from weirstone.workspace import scratch_scope


def start_stream(
    stream: DataFrame,
    table_name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that updates ``table_name`` by calling ``process_batch`` on each micro-batch.

    ``every`` is the trigger interval: if set, the query runs until stopped; otherwise it processes the available data
    and terminates. The table is created by the first batch. The checkpoint is stored alongside it, so restarting with
    the same table resumes the stream.

    ``process_batch`` must tolerate a replay of its last batch. Filter and select before calling this function, because
    nothing in ``process_batch`` is pushed down to the scan.
    """
    checkpoint_path = table_sidecar_path(stream.sparkSession, table_name, "checkpoint")
    writer = stream.writeStream.queryName(table_name).foreachBatch(
        scratch_scope()(process_batch)
    )
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every.total_seconds()} seconds"}
    )
    return writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)


def merge_stream(
    stream: DataFrame,
    table_name: str,
    rule: MergeRule,
    *,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into ``table_name`` using ``rule``, applying the optional ``prepare`` transform first."""
    target = MergeTable(stream.sparkSession, table_name, rule)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.merge(prepare(batch_df) if prepare else batch_df, batch_id)

    return start_stream(stream, table_name, process_batch, every)
