"""Tests for the corpus pipeline using a synthetic corpus that exercises every stage."""

import re
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.support import make_documents_df, replace_words, random_words, text_of
from tests.support import executed_plans, collect_sorted_rows
from weirstone.sources.datasets import dataset_path
from weirstone.workspace import literal_frame

BENCHMARK_ITEM = text_of("item", 30)
HIGH_QUALITY_DOCS = {n: text_of(n, 80) for n in range(30)}
LOW_QUALITY_DOCS = {n: " | ".join(random_words(n, 80)) for n in range(30, 42)}
# Document 51 is a near-duplicate of 50, which is later dropped as contaminated. 53 is an exact duplicate of 0.
DUPLICATE_AND_CONTAMINATED_DOCS = {
    50: f"{text_of(50, 200)} {BENCHMARK_ITEM}",
    51: f"{replace_words(random_words(50, 200), [7])} {BENCHMARK_ITEM}",
    53: HIGH_QUALITY_DOCS[0],
}
PII_DOCS = {52: f"{text_of(52, 80)} Jane Doe jane@example.org"}

pytestmark = pytest.mark.usefixtures("secret")


def write_tables(spark, output_dir, documents):
    labels = [(n, int(n in HIGH_QUALITY_DOCS)) for n in range(5, 39)]
    tables = {
        "documents": make_documents_df(spark, documents).withColumn(
            "n_chars", length("text").cast("bigint")
        ),
        "labels": literal_frame(spark, labels, "doc_id bigint, quality int"),
        "benchmark": literal_frame(
            spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(dataset_path(str(output_dir), name))
    return tables["documents"]


def test_each_stage_consumes_previous_stage_output(
    spark, tmp_path, monkeypatch, byte_library
):
    documents = write_tables(
        spark,
        tmp_path,
        [
            *(
                HIGH_QUALITY_DOCS
                | LOW_QUALITY_DOCS
                | DUPLICATE_AND_CONTAMINATED_DOCS
                | PII_DOCS
            ).items(),
            (1, HIGH_QUALITY_DOCS[1]),
        ],
    )
    stage_inputs = []

    def spy_on(stage):
        return lambda spark, docs, sf_dir: stage_inputs.append(docs) or stage(
            spark, docs, sf_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    with executed_plans(spark) as plans:
        packed = corpus_pipeline.run(spark, str(tmp_path))
    assert not any(
        operator in plan
        for plan in plans
        for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )
    assert all(docs.dtypes == documents.dtypes for docs in stage_inputs)
    ids_by_stage = [
        [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        for docs in stage_inputs[1:]
    ]
    assert ids_by_stage == [
        sorted([1, *HIGH_QUALITY_DOCS, 50, 51, 52, 53]),
        [*HIGH_QUALITY_DOCS, 50, 52],
        [*HIGH_QUALITY_DOCS, 52],
        [*HIGH_QUALITY_DOCS, 52],
    ]

    final_rows = collect_sorted_rows(stage_inputs[-1], "doc_id", "text", "n_chars")
    assert final_rows[:-1] == [
        (n, text, len(text)) for n, text in HIGH_QUALITY_DOCS.items()
    ]
    assert final_rows[-1][2] == len(final_rows[-1][1]) and not re.search(
        "Jane|Doe|example", final_rows[-1][1]
    )
    expected_tokens = [
        (doc_id, np.array([*byte_library(text), 0], "<u4").tobytes())
        for doc_id, text, _ in final_rows
    ]
    assert collect_sorted_rows(packed, "doc_id", "ids") == expected_tokens


def test_every_stage_handles_null_empty_and_long_texts(spark, tmp_path):
    rows = [(None, None), (None, ""), (100, None), (101, text_of(101, 60_000))]
    documents = write_tables(spark, tmp_path, rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert collect_sorted_rows(
            stage(spark, documents, str(tmp_path))
        ) == collect_sorted_rows(documents)
    assert collect_sorted_rows(
        corpus_pipeline.pack(spark, documents, str(tmp_path)), "doc_id", "length"
    )[:3] == [(doc_id, 1) for doc_id, _ in rows[:3]]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_script_runs_without_package_installed_on_executors(spark, tmp_path):
    write_tables(
        spark,
        tmp_path,
        (HIGH_QUALITY_DOCS | DUPLICATE_AND_CONTAMINATED_DOCS | PII_DOCS).items(),
    )
    arguments = [
        "--data=.",
        "--output=packed",
        "--conf=spark.sql.shuffle.partitions=2",
        "--conf=spark.master=local[2]",
    ]
    subprocess.run(
        [sys.executable, Path(corpus_pipeline.__file__), *arguments],
        cwd=tmp_path,
        check=True,
        timeout=300,
    )
    assert (
        spark.read.parquet(str(tmp_path / "packed")).count()
        == len(HIGH_QUALITY_DOCS) + 1
    )
