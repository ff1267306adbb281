"""Helpers for building small test inputs and comparing results."""

import json
import math
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col
from pyspark.sql.types import StructType

from weirstone.sources.batch_table import BatchTable
from weirstone.sources.bucket import as_bucket
from weirstone.sources.datasets import SCHEMAS, dataset_path, stream_dataset
from weirstone.workspace import literal_frame

START = datetime(2024, 3, 4, tzinfo=UTC)


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    return START + timedelta(minutes=minutes, seconds=seconds)


def make_dataset_df(
    spark: SparkSession, dataset_name: str, records: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame with the dataset's schema. Columns missing from a record are null."""
    schema = StructType.fromDDL(SCHEMAS[dataset_name])
    return literal_frame(
        spark,
        [[record.get(column) for column in schema.names] for record in records],
        schema,
    )


def make_bucket_df(
    spark: SparkSession, contents: dict[str, bytes | str], updated_at: datetime = START
) -> DataFrame:
    encoded = {
        name: content.encode() if isinstance(content, str) else content
        for name, content in contents.items()
    }
    objects = [
        {"name": name, "updated_at": updated_at, "content": content}
        for name, content in encoded.items()
    ]
    return as_bucket(make_dataset_df(spark, "bucket_objects", objects))


def deliver(df: DataFrame, data_dir: Path, dataset_name: str) -> DataFrame:
    """Append ``df`` to a dataset in ``data_dir`` and return that dataset as a streaming DataFrame."""
    df.coalesce(1).write.parquet(
        dataset_path(str(data_dir), dataset_name), mode="append"
    )
    return stream_dataset(df.sparkSession, str(data_dir), dataset_name)


@contextmanager
def crash_after_writing(table_suffix: str) -> Iterator[None]:
    """Inject and expect a crash right after a batch is written to a table whose name ends with ``table_suffix``."""

    def inject_crash(write_method: Callable) -> Callable:
        def write_then_crash(table: BatchTable, *args: object) -> object:
            result = write_method(table, *args)
            if table.name.endswith(table_suffix):
                raise RuntimeError("crash planned by the test")
            return result

        return write_then_crash

    patched_methods = {
        name: inject_crash(getattr(BatchTable, name)) for name in ("append", "attach")
    }
    with patch.multiple(BatchTable, **patched_methods), pytest.raises(
        Exception, match="crash planned"
    ):
        yield


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_failing_df(range_df: DataFrame) -> DataFrame:
    """Return a DataFrame whose job fails on the first odd ``id``. Other tasks may already have written output."""
    return range_df.filter(
        assert_true(col("id") % 2 == 0, "failure planned by the test").isNull()
    )


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    input_df = literal_frame(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return input_df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, preserving row order. Timestamps are in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(record.values()) for record in collect_records(selected_df)),
        key=_sort_key,
    )


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def case_id(value: object) -> str:
    """Return a pytest ID based on the query name rather than its SQL text."""
    return getattr(value, "__name__", "sql")


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    if expected:
        assert df.columns == list(expected[0])
    assert_same_rows(
        collect_sorted_rows(df), [tuple(record.values()) for record in expected]
    )


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final adaptive query execution (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def logged_events(spark: SparkSession) -> Iterator[list[dict]]:
    """Capture the Spark event log for the block. The yielded list is populated on exit."""
    sc, jvm, events = spark._jsc.sc(), spark._jvm, []
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, log_conf
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield events
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events += map(json.loads, Path(log_dir, "events").read_bytes().splitlines())


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture all physical plans run in the block, including table writes. The yielded list is populated on exit."""
    plans: list[str] = []
    with logged_events(spark) as events:
        yield plans
    plans += [
        event["physicalPlanDescription"]
        for event in events
        if event["Event"].endswith("SQLExecutionStart")
    ]


def count_rows_read(events: Iterable[dict]) -> int:
    """Count the rows that the logged tasks read from files and caches."""
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        for event in events
        if "Task Metrics" in event
    )


def fit_logistic_regression(
    design_matrix: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Fit maximum-likelihood logistic regression weights with Newton's method, tolerating collinear features."""
    scale = np.maximum(np.abs(design_matrix).max(axis=0), 1e-12)
    scaled = design_matrix / scale
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        probabilities = logistic(scaled @ weights)
        hessian = scaled.T @ (scaled * (probabilities * (1 - probabilities))[:, None])
        weights += np.linalg.lstsq(
            hessian, scaled.T @ (labels - probabilities), rcond=1e-12
        )[0]
    return weights / scale


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def pairwise_auc(scores: Sequence[float], labels: Sequence[bool]) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair."""
    scores = np.asarray(scores, dtype=float)
    labels = np.asarray(labels, dtype=bool)
    positives = scores[labels][:, None]
    negatives = scores[~labels][None, :]
    if not (positives.size and negatives.size):
        return None
    return float(np.mean((positives > negatives) + (positives == negatives) / 2))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.8g}"))
    if isinstance(value, dict | list | tuple):
        return (
            1,
            [
                _sort_key(item)
                for item in (value.values() if isinstance(value, dict) else value)
            ],
        )
    return (1, value)
