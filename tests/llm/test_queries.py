"""Tests that compare each query with an independent reference implementation on the sample tables."""

import hashlib
import html
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm import test_near_duplicates, test_repeats
from tests.llm.support import make_documents_df
from tests.support import (
    assert_matches_sql,
    collect_records,
    collect_sorted_rows,
    run_sql,
)
from weirstone.llm import queries, sql
from weirstone.llm.__main__ import main
from weirstone.llm.entities import luhn_checksum


@pytest.fixture(scope="module")
def data_dir(data_root):
    """Return the path to the dataset with extra nulls, falling back to the small dataset."""
    return str(
        next(
            dataset_dir
            for dataset_dir in (data_root / "odd", data_root / "sf0.01")
            if dataset_dir.exists()
        )
    )


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        row["doc_id"]: row["text"] or ""
        for row in run_sql("FROM documents ORDER BY doc_id", data_dir)
    }


def test_replaces_pii_and_preserves_other_text(spark, data_dir, texts, secret):
    numeric_pii_pattern = r"\b[2-6]\d{15}\b|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}"
    pii_pattern = re.compile(
        r"[\w.]+@\S+|(?i:[0-9a-f]{40})|AKIA\w{16}|" + numeric_pii_pattern
    )
    rows = collect_sorted_rows(queries.pseudonymised_texts(spark, data_dir))
    assert [doc_id for doc_id, _, _ in rows] == [*texts]
    for doc_id, text, n_replaced in rows:
        pii_values = [
            value
            for value in pii_pattern.findall(texts[doc_id])
            if not (value.isdigit() and luhn_checksum(value))
        ]
        assert n_replaced == len(pii_values) and not any(
            value in text for value in pii_values
        )
        assert pii_pattern.sub("", text or "") == pii_pattern.sub("", texts[doc_id])


def test_packing_wastes_under_one_percent(spark, data_dir, texts, byte_library):
    token_ids = {
        doc_id: np.array([*byte_library(text), 0], "<u4")
        for doc_id, text in texts.items()
    }
    sequence_lengths = Counter()
    for chunk in sorted(
        queries.packed_pieces(spark, data_dir).collect(), key=lambda chunk: chunk.offset
    ):
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) == 2048 and sequence_lengths.total() == sum(
        map(len, token_ids.values())
    ) > 0.99 * 2048 * len(sequence_lengths)


def test_cli_writes_token_counts(spark, data_dir, texts, piece_library, tmp_path):
    main(["token_counts", f"--data={data_dir}", f"--output={tmp_path}/counts"])
    counts = {doc_id: len(piece_library(text)) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 4096)
        for doc_id, count in counts.items()
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/counts")) == expected


def test_near_duplicates_match_brute_force(spark, data_dir, texts):
    doc_ids = [*texts]
    expected = test_near_duplicates.brute_force_groups([*texts.values()], 85)
    groups = collect_sorted_rows(queries.near_duplicate_components(spark, data_dir))
    assert groups == [
        (doc_ids[n], n_shingles, doc_ids[root], is_kept)
        for n, n_shingles, root, is_kept in expected
    ]


def test_quality_classifier_predicts_held_out_labels(spark, large_data_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in run_sql("FROM labels", large_data_dir)
    }
    rows = collect_records(queries.quality_scores(spark, large_data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    is_correct = [
        row["predicted"] == labels[row["doc_id"]]
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct) > 0


def test_page_texts_match_article_content(spark, data_dir):
    def extract_article_text(page):
        match = re.search("<article>(.*)</article>", page or "", re.S)
        return (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", match[1])).split())
            if match
            else ""
        )

    pages = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in run_sql("FROM pages ORDER BY 1", data_dir)
    ]
    assert collect_sorted_rows(queries.page_texts(spark, data_dir)) == [
        (*page, len(page[2])) for page in pages
    ]


def test_url_rules_match_sql(spark, data_dir):
    verdicts = queries.url_verdicts(spark, data_dir).selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches_sql(verdicts, sql.URL_RULE_VERDICTS, data_dir)


def test_nearest_vectors_match_sql(spark, data_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, data_dir), sql.NEAREST_VECTORS, data_dir
    )


def test_benchmark_leaks_lists_all_items_in_each_document(spark, data_dir, texts):
    def normalise(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = {
        row["item_id"]: normalise(row["text"])
        for row in run_sql("FROM benchmark WHERE text <> ''", data_dir)
    }
    normalised_texts = {doc_id: normalise(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, sorted(item_id for item_id in items if items[item_id] in text))
        for doc_id, text in normalised_texts.items()
    ]
    assert (
        collect_sorted_rows(
            queries.benchmark_leaks(spark, data_dir), "doc_id", "item_ids"
        )
        == expected
    )


def test_repeated_passages_match_brute_force(spark, data_dir, texts):
    byte_lengths = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    word_repeats = test_repeats.brute_force_word_repeats([*texts.items()], 51)
    passage_bytes = {
        doc_id: byte_lengths[doc_id] - len(deduplicated)
        for doc_id, _, deduplicated in word_repeats
    }
    assert collect_sorted_rows(queries.repeated_passages(spark, data_dir)) == [
        (
            doc_id,
            byte_lengths[doc_id],
            byte_lengths[doc_id] - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
            passage_bytes[doc_id],
        )
        for doc_id, spans, deduplicated in test_repeats.brute_force_byte_repeats(
            [*texts.items()], 400
        )
    ]


def test_repeated_passage_below_byte_threshold_is_reported_but_not_removed(
    spark, tmp_path
):
    long_passage, short_passage = (
        " ".join(f"{letter}{n}" for n in range(n_words))
        for letter, n_words in (("a", 51), ("b", 50))
    )
    rows = [
        (1, f"one {long_passage} two"),
        (2, f"three {long_passage}"),
        (3, f"four {short_passage}"),
        (4, f"{short_passage} five"),
        (5, None),
    ]
    documents = make_documents_df(
        spark, [*rows, (None, long_passage), (None, long_passage)]
    ).select("doc_id", "text")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted_rows(
        queries.repeated_passages(spark, str(tmp_path)),
        "doc_id",
        "n_removed",
        "n_passage_bytes",
    )
    assert actual == [
        *((doc_id, 0, len(long_passage)) for doc_id in (None, None, 1, 2)),
        (3, 0, 0),
        (4, 0, 0),
        (5, 0, 0),
    ]
