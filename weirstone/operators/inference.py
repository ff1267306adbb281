"""Batch inference over a DataFrame with a user-supplied model."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    first,
    isnull,
    lit,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from weirstone.functions.records import json_object
from weirstone.operators.supplied_model import RESPONSE_TYPE, SuppliedModel
from weirstone.workspace import materialize

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def answer_each(
    rows: DataFrame, model: SuppliedModel, body: Column, payload: str | None = None
) -> DataFrame:
    """Run inference on each row, adding ``response``, ``error`` and ``attempts`` and dropping the ``payload`` column.

    Results are materialized eagerly, so downstream actions do not repeat the model calls.
    """
    return _run_inference(
        rows,
        model,
        body,
        payload,
        kept=[name for name in rows.columns if name != payload],
    )


def answer_distinct(
    rows: DataFrame,
    model: SuppliedModel,
    body: Column,
    payload: str | None = None,
    only: Sequence[str] = (),
) -> DataFrame:
    """Run inference like ``answer_each``, but deduplicate identical requests so that they share one model call.

    Payloads are compared by digest and deduplicated map-side to avoid shuffling duplicates. If ``only`` is given,
    it should list narrow columns, and all other input columns are dropped. The listed columns are passed through
    with the request, so a response is shuffled only when multiple rows share it.
    """
    payload_columns = [payload] if payload else []
    hashed_df = rows.withColumn(
        "request_digest",
        concat_ws(":", *[sha2(part, 256) for part in (body, *payload_columns)]),
    )
    agg_exprs = [
        (count("*") > 1).alias("request_is_shared"),
        *[first(name).alias(name) for name in payload_columns],
    ]
    if only:
        agg_exprs.append(first(struct(*only)).alias("request_row"))
    requests_df = hashed_df.groupBy("request_digest", body.alias("request_body")).agg(
        *agg_exprs
    )
    passthrough_columns = requests_df.drop("request_body", *payload_columns).columns
    responses_df = _run_inference(
        requests_df, model, col("request_body"), payload, passthrough_columns
    )
    lookup_columns = ["request_digest", *RESPONSE_TYPE.names]
    if not only:
        return (
            hashed_df.drop(*payload_columns)
            .join(responses_df.select(lookup_columns), "request_digest", "left")
            .drop("request_digest")
        )
    is_shared = col("request_is_shared")
    duplicates_df = hashed_df.select("request_digest", *only).join(
        responses_df.where(is_shared).select(lookup_columns), "request_digest"
    )
    return (
        responses_df.where(~is_shared)
        .select("request_row.*", *RESPONSE_TYPE.names)
        .union(duplicates_df.drop("request_digest"))
    )


def parse_response(responses_df: DataFrame, schema: str) -> DataFrame:
    """Add the top-level JSON fields of ``response`` as columns, setting ``error`` if it does not match ``schema``."""
    parsed_df = responses_df.withColumn(
        "parsed_response", json_object(col("response"), StructType.fromDDL(schema))
    )
    error = coalesce(
        "error",
        when(isnull("parsed_response"), "The response is not the expected JSON"),
    )
    return parsed_df.withColumn("error", error).select(
        *responses_df.columns, "parsed_response.*"
    )


def _run_inference(
    rows: DataFrame,
    model: SuppliedModel,
    body: Column,
    payload: str | None,
    kept: Sequence[str],
) -> DataFrame:
    @arrow_udf(from_arrow_type(RESPONSE_TYPE))
    def predict(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return model.answer_batches(batches)

    if model.task_count:
        rows = rows.repartition(model.task_count)
    payload_expr = col(payload) if payload else lit(None).cast("binary")
    responses_df = rows.select(
        *kept, predict.asNondeterministic()(body, payload_expr).alias("model_answer")
    )
    with _limit_arrow_batch_bytes(rows.sparkSession, model.batch_bytes):
        return materialize(
            responses_df.select(*responses_df.columns[:-1], "model_answer.*"),
            compression="zstd",
        )


@contextmanager
def _limit_arrow_batch_bytes(spark: SparkSession, size: int) -> Iterator[None]:
    """Limit Arrow batches sent to Python to ``size`` bytes. Thread-local, so concurrent jobs are unaffected."""
    sc = spark.sparkContext
    previous_limit = sc.getLocalProperty(_ARROW_BATCH_BYTES_CONF)
    sc.setLocalProperty(_ARROW_BATCH_BYTES_CONF, str(size))
    try:
        yield
    finally:
        sc.setLocalProperty(_ARROW_BATCH_BYTES_CONF, previous_limit)
