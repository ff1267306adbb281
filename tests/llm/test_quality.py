import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import make_documents_df, random_words, text_of
from tests.support import collect_sorted_rows
from weirstone.llm.nbsvm import (
    TrainingSettings,
    fit_svm,
    extract_features,
    log_count_ratios,
)
from weirstone.llm.quality import quality_score, train_quality_classifier
from weirstone.workspace import literal_frame


def spoiled(seed, words):
    """Generate one of three kinds of low-quality text, selected by ``seed``."""
    tokens = random_words(seed, words)
    return [" | ".join(tokens), "!! ".join(tokens).upper(), f"{tokens[0]} " * words][
        seed % 3
    ]


def make_labels_df(spark, rows):
    return literal_frame(spark, rows, "doc_id bigint, quality int")


def test_log_count_ratios_favour_class_with_higher_ngram_likelihood():
    examples = [np.array(features) for features in [[1, 2]] * 9 + [[1, 3]] * 3 + [[4]]]
    ratios = log_count_ratios(examples, np.arange(13) < 9, TrainingSettings())
    assert (
        ratios[2] > 1 > abs(ratios[1]) * 10
        and ratios[3] < -1
        and ratios[4] == ratios[5] == 0
    )


def test_fit_svm_converges_to_dual_optimum():
    rng = np.random.default_rng(0)
    settings = TrainingSettings(tolerance=1e-4, max_epochs=5000)
    binary_features = rng.random((60, 12)) < 0.5
    is_positive = binary_features[:, :3].sum(axis=1) + rng.normal(size=60) > 1.5
    model = fit_svm([*map(np.flatnonzero, binary_features)], is_positive, settings)

    scaled_features = binary_features * model.ratios[:12].astype(float)
    signed_features = np.column_stack(
        [
            scaled_features / np.linalg.norm(scaled_features, axis=1, keepdims=True),
            np.ones(60),
        ]
    )
    signed_features *= np.where(is_positive, 1, -1)[:, None]
    dual_coefs = np.zeros(60)
    gram_matrix = signed_features @ signed_features.T
    for _ in range(50_000):
        dual_coefs = np.clip(
            dual_coefs - (gram_matrix @ dual_coefs - 1) / 120, 0, settings.cost
        )
    assert [*model.weights[:12], model.bias] == pytest.approx(
        signed_features.T @ dual_coefs, abs=0.01
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a b a", "a", "", "a a a a a", "É!"]
    features, offsets = extract_features(pa.array(texts))
    unbatched_features = [
        extract_features(pa.array([text]))[0].tolist() for text in texts
    ]
    assert [
        text_features.tolist() for text_features in np.split(features, offsets[1:-1])
    ] == unbatched_features


def test_classifies_unseen_texts_and_scores_edge_case_rows(spark):
    rng = random.Random(0)
    texts = [
        (spoiled if n % 4 == 0 else text_of)(n, rng.randint(20, 200))
        for n in range(400)
    ]
    edge_case_rows = [
        (400, None),
        (401, ""),
        (None, texts[1]),
        (1, texts[1]),
        (402, f"{texts[1]} {spoiled(0, 50_000)}"),
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(300)] + [
        (None, 1),
        (400, None),
        (999, 0),
        (1, 1),
        (2, 0),
    ]
    documents = make_documents_df(spark, [*enumerate(texts), *edge_case_rows])
    model = train_quality_classifier(
        documents, make_labels_df(spark, labels), TrainingSettings(max_examples=200)
    )
    rows = collect_sorted_rows(documents.select("doc_id", quality_score(model)))
    scores = dict(rows)
    assert all((scores[n] >= 0.3) == (n % 4 > 0) for n in range(300, 400))
    assert len(rows) == 405 and all(0 <= score <= 1 for score in scores.values())
    assert (
        scores[400] == scores[401]
        and scores[None] == scores[1] > 0.9
        and scores[402] < scores[1] - 0.3
    )


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([1] * 6, 0.7, 1), ([0] * 6, 0, 0.3)]
)
def test_score_range_with_empty_or_single_class_labels(spark, labels, low, high):
    documents = make_documents_df(spark, [(n, text_of(n, 30)) for n in range(8)])
    model = train_quality_classifier(
        documents, make_labels_df(spark, enumerate(labels))
    )
    assert all(
        low <= score <= high
        for (score,) in collect_sorted_rows(documents.select(quality_score(model)))
    )


def test_training_and_scoring_handle_empty_input(spark):
    empty_documents = make_documents_df(spark, [])
    assert empty_documents.select(
        quality_score(
            train_quality_classifier(empty_documents, make_labels_df(spark, [(1, 1)]))
        )
    ).isEmpty()
