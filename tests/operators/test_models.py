import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support import (
    evaluate,
    logistic,
    fit_logistic_regression,
    pairwise_auc,
    collect_records,
    collect_sorted_rows,
)
from weirstone.operators.encoding import Encoding, build_slot_table
from weirstone.operators.logistic import LogisticModel, fit_logistic
from weirstone.operators.roc import grade_auc, roc_auc
from weirstone.sources.catalog import TableExistsError, publish_table
from weirstone.workspace import literal_frame

SCORES = (
    st.floats(allow_nan=False)
    | st.floats(1, 1 + 1e-7)
    | st.sampled_from([0.0, -0.0, 1e-50, -1e-50, 1.0, 2.0])
)


@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), SCORES, st.booleans()), min_size=60
    )
)
def test_roc_auc_matches_pairwise_reference(spark, rows):
    invalid_rows = [("a", None, True), ("a", math.nan, False), ("a", 1.0, None)]
    df = literal_frame(
        spark, rows + invalid_rows, "segment string, score double, label boolean"
    )
    auc_by_segment = dict(
        collect_sorted_rows(
            roc_auc(df, col("score"), col("label"), ["segment"]), "segment", "roc_auc"
        )
    )
    segments = {
        segment: [row[1:] for row in rows if row[0] == segment]
        for segment, _, _ in rows
    }
    expected = {
        segment: pairwise_auc(*zip(*pairs, strict=True))
        for segment, pairs in segments.items()
    }
    assert auc_by_segment == pytest.approx(expected)


def test_auc_grades_have_exclusive_lower_bounds(spark):
    grades = {
        0.91: "good",
        0.9: "fair",
        0.8: "decent",
        0.7: "not great",
        0.6: "poor",
        None: "poor",
    }
    assert evaluate(spark, grade_auc, grades, "double") == list(grades.values())


def test_saved_encoding_imputes_numeric_nulls_and_zeroes_unseen_categories(
    spark, database
):
    schema = "pages int, country string, device string"
    train_df = literal_frame(
        spark, [(1, "", "tv"), (2, "Peru", "tv"), (None, None, "tv")], schema
    )
    Encoding.learn(train_df, ["pages"], ["country", "device"]).save(
        spark, f"{database}.encoding"
    )
    test_df = literal_frame(
        spark, [(7, "Peru", "tv"), (None, "", None), (0, "Mali", "TV")], schema
    )
    encoded = (
        Encoding.load(spark, f"{database}.encoding")
        .with_vector(test_df, "input")
        .collect()
    )
    assert [row.input.toArray().tolist() for row in encoded] == [
        [7, 0, 1, 1],
        [1.5, 1, 0, 0],
        [0, 0, 0, 0],
    ]


def test_encoding_rejects_high_cardinality_feature(spark):
    with pytest.raises(ValueError, match="identifier"):
        Encoding.learn(spark.range(6).selectExpr("string(id)"), [], ["id"], max_slots=5)


def test_slot_table_assigns_contiguous_indices_at_high_cardinality(spark, database):
    df = spark.range(3000).selectExpr(
        "string(id)", "string(id % 3) AS third", "id AS size", "int(NULL) AS unknown"
    )
    publish_table(
        build_slot_table(df, ["size", "unknown"], ["id", "third"]), f"{database}.slots"
    )
    slots = {
        row[:2]: row[2] for row in collect_sorted_rows(spark.table(f"{database}.slots"))
    }
    assert sorted(slots.values()) == [*range(3005)]
    vector = (
        Encoding.load(spark, f"{database}.slots")
        .with_vector(df.filter("size = 7"), "input")
        .first()
        .input
    )
    assert set(vector.indices) == {
        slots["size", None],
        slots["id", "7"],
        slots["third", "1"],
    }


@pytest.mark.parametrize(
    ("times", "spread"), [(None, 1.0), ("times", np.std([0, 1, 1, 2, 2, 2], ddof=1))]
)
def test_stddev_is_numerically_stable_for_large_values(spark, times, spread):
    df = spark.range(3).selectExpr("1000000000 + id AS size", "id + 1 AS times")
    assert Encoding.learn(df, ["size"], [], times).slots[0].spread == pytest.approx(
        spread
    )


@pytest.mark.parametrize("dense_slots", [512, 2], ids=["narrow", "wide"])
def test_fit_matches_maximum_likelihood_and_uses_mean_effect_for_unseen_categories(
    spark, monkeypatch, dense_slots
):
    monkeypatch.setattr("weirstone.operators.newton.DENSE_SLOTS", dense_slots)
    rng, size = np.random.default_rng(0), 3000
    small_values = rng.integers(0, 5, size) * 1e-7
    large_values = rng.integers(0, 9, size) * 1e6 + 1e8
    categories = rng.choice(np.array(["a", "", None]), size)
    design = np.column_stack(
        [
            np.ones(size),
            small_values * 1e7,
            large_values / 1e6 - 100,
            categories == "a",
            categories == "",
        ]
    )
    labels = rng.random(size) < logistic(design @ [-1, 0.5, -0.2, 1, -1])
    rows = zip(
        small_values.tolist(),
        large_values.tolist(),
        categories,
        [3] * size,
        labels.tolist(),
        strict=True,
    )
    df = literal_frame(
        spark, rows, "tiny double, huge double, kind string, constant int, won boolean"
    )

    fit = fit_logistic(df, "won")
    assert (fit.examples, fit.positives, fit.model.converged) == (
        size,
        labels.sum(),
        True,
    )
    predicted = [
        row["predicted_won_probs"][0]["prob"]
        for row in collect_records(fit.model.predict(df))
    ]
    assert predicted == pytest.approx(
        logistic(design @ fit_logistic_regression(design, labels)), abs=1e-4
    )

    expected_log_odds = np.append(
        design[0, :3], design[:, 3:].mean(axis=0)
    ) @ fit_logistic_regression(design, labels)
    unseen_category_row = fit.model.with_log_odds(
        df.withColumn("kind", lit("never seen"))
    ).first()
    assert unseen_category_row.log_odds == pytest.approx(expected_log_odds, abs=1e-4)


def test_saved_model_preserves_null_category_weight(spark, database):
    rows = [
        (None, True),
        (None, True),
        (None, False),
        ("a", True),
        ("a", False),
        ("a", False),
    ]
    df = literal_frame(spark, rows, "kind string, won boolean")
    fit_logistic(df, "won").model.save(spark, f"{database}.model")
    log_odds = dict(
        collect_sorted_rows(
            LogisticModel.load(spark, f"{database}.model").with_log_odds(df),
            "kind",
            "log_odds",
        )
    )
    assert log_odds == pytest.approx({None: math.log(2), "a": -math.log(2)})


def test_extreme_outlier_does_not_shrink_feature_weight(spark):
    rows = (
        [(0, False)] * 3000
        + [(0, True), (100, False)] * 1000
        + [(100, True)] * 3000
        + [(10**8, True)]
    )
    model = fit_logistic(
        literal_frame(spark, rows, "seconds bigint, won boolean"), "won"
    ).model
    assert (model.intercept, *model.weights) == pytest.approx(
        (-math.log(3), math.log(9) / 100), rel=1e-3
    )


def test_saved_model_round_trips_and_overwrite_requires_replace(spark, database):
    df = literal_frame(
        spark,
        [(0, 0), (0, 0), (0, 1), (1, 0), (1, 1), (1, 1), (5, None)],
        "x int, bought bigint",
    )
    table_name = f"{database}.model"
    model = fit_logistic(df, "bought").model
    model.save(spark, table_name)
    assert LogisticModel.load(spark, table_name) == model
    [predicted] = collect_records(
        model.predict(df.filter("x = 1").limit(1).drop("bought"))
    )
    class_probs = [
        {"label": 1, "prob": pytest.approx(2 / 3)},
        {"label": 0, "prob": pytest.approx(1 / 3)},
    ]
    assert predicted == {
        "predicted_bought": 1,
        "predicted_bought_probs": class_probs,
        "x": 1,
    }

    single_class_model = fit_logistic(df.filter("bought = 0"), "bought").model
    with pytest.raises(TableExistsError):
        single_class_model.save(spark, table_name)
    single_class_model.save(spark, table_name, replace=True)
    assert not LogisticModel.load(spark, table_name).converged
    assert collect_sorted_rows(
        single_class_model.evaluate(df), "examples", "roc_auc"
    ) == [(6, 0.5)]
    assert collect_sorted_rows(single_class_model.evaluate(df.limit(0))) == [
        (0, 0, 0.0, None, None, "poor")
    ]


@pytest.mark.parametrize(
    ("kind", "ties"),
    [("int", []), ("int", [(3, False)]), ("string", [])],
    ids=["wholly", "but for a tie", "by text"],
)
def test_fit_on_separable_classes_reports_non_convergence_but_predicts_correctly(
    spark, kind, ties
):
    df = literal_frame(
        spark, [(x, x > 2) for x in range(6)] + ties, "x int, won boolean"
    )
    df = df.withColumn("x", col("x").cast(kind))
    model = fit_logistic(df, "won").model
    separable_df = df.filter("x <> 3") if ties else df
    assert not model.converged
    assert all(
        predicted == label
        for predicted, label in collect_sorted_rows(
            model.predict(separable_df), "predicted_won", "won"
        )
    )


def test_fit_rejects_non_binary_label(spark):
    with pytest.raises(ValueError, match="0 and 1"):
        fit_logistic(spark.range(3).withColumn("x", lit(1)), "id")
