import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    case_id,
    make_dataset_df,
    logistic,
    fit_logistic_regression,
    pairwise_auc,
    get_physical_plan,
    collect_records,
    collect_sorted_rows,
    run_sql,
)
from weirstone.plans.visitors import features, queries, reports, sql
from weirstone.plans.visitors.features import LABEL
from weirstone.plans.visitors.models import IMPROVED, PurchaseExperiment
from weirstone.sources.datasets import read_dataset

BASELINE_NUMERIC_FEATURES = ["bounces", "time_on_site"]
RICH_NUMERIC_FEATURES = [
    *BASELINE_NUMERIC_FEATURES,
    "latest_ecommerce_progress",
    "pageviews",
]
RICH_CATEGORICAL_FEATURES = [
    "source",
    "medium",
    "channel_grouping",
    "device_category",
    "country",
]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.visitor_features, sql.VISITOR_FEATURES),
        (queries.session_features, sql.SESSION_FEATURES),
        (queries.holdout_split_summary, sql.HOLDOUT_SPLIT_SUMMARY),
        (queries.feature_encoding, sql.FEATURE_ENCODING),
        (queries.feature_roc_auc, sql.FEATURE_ROC_AUC),
        (queries.roc_auc_approx, sql.DWELL_TIME_ROC_AUC),
        (queries.predict_with_given_weights, sql.SCORECARD_PREDICTIONS),
        (queries.checkout_funnel_by_channel, sql.CHECKOUT_FUNNEL),
        (queries.visitor_labels_stream, sql.VISITOR_LABELS),
    ],
    ids=case_id,
)
def test_query_matches_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def make_visit(
    visitor_id,
    visit_date,
    *,
    number=1,
    first=True,
    bought=None,
    actions=("0",),
    **totals,
):
    return {
        "full_visitor_id": visitor_id,
        "visit_id": number,
        "visit_date": visit_date,
        "totals": {
            "new_visits": 1 if first else None,
            "transactions": bought,
            **totals,
        },
        "hits": actions
        and [{"ecommerce_action": {"action_type": action}} for action in actions],
    }


def test_label_is_positive_only_for_purchase_on_return_visit(spark):
    visits = [
        make_visit("1", "20160801", bought=1),
        make_visit("01", "20170430", actions=None),
        make_visit("01", "20190101", first=False, bought=2),
        make_visit("2", "20160731"),
        make_visit("3", "20170501"),
        make_visit("3", "20170502", first=False, bought=0),
    ]
    sessions_df = make_dataset_df(spark, "web_sessions", visits)
    features_df = features.baseline_features(
        features.first_visits(sessions_df), features.return_buyers(sessions_df)
    )
    assert collect_sorted_rows(features_df, "full_visitor_id", "split", LABEL) == [
        ("01", "train", 1),
        ("1", "train", 0),
        ("3", "evaluate", 0),
    ]


def test_visit_rows_are_aggregated_before_null_pageviews_are_filled(spark):
    visits = [
        make_visit("1", "20160901", number=23, actions=["2", "(not set)", None]),
        make_visit("1", "20160902", number=23, actions=["5"]),
        make_visit("1", "20160902", number=23, actions=["1"], pageviews=0),
        make_visit("12", "20170701", number=3, actions=["x"]),
        make_visit("4", "20170701", actions=[]),
    ]
    sessions_df = make_dataset_df(spark, "web_sessions", visits)
    features_df = features.rich_features(
        features.first_visits(sessions_df), features.return_buyers(sessions_df)
    )
    assert collect_sorted_rows(
        features_df, "unique_session_id", "latest_ecommerce_progress", "pageviews"
    ) == [
        ("1-23", 1, 0),
        ("1-23", 5, 0),
        ("12-3", None, None),
    ]


def test_experiment_scores_visits_with_unseen_categories_and_null_features(
    spark, database
):
    history = [
        make_visit(str(n), "20160901", actions=[str(5 * (n % 2))], pageviews=3)
        for n in range(8)
    ]
    history += [
        make_visit(str(n), "20180101", first=False, bought=1) for n in (0, 1, 3, 5)
    ]
    unseen_visits = [
        make_visit("idle", "20170701", actions=["x"]),
        make_visit("keen", "20170801", actions=["5"]),
    ]
    unseen_visits = [
        visit | {"geo_network": {"country": "Mali"}} for visit in unseen_visits
    ]
    experiment = PurchaseExperiment(
        make_dataset_df(
            spark,
            "web_sessions",
            [*history, make_visit("9", "20170501"), *unseen_visits],
        ),
        database,
    )
    for _ in range(2):
        assert collect_sorted_rows(experiment.compare([IMPROVED])) == [
            (IMPROVED.name, 8, 4, 1, 0, None, "poor")
        ]
    predictions = collect_sorted_rows(
        experiment.score(IMPROVED), "unique_session_id", "pageviews", "buy_probability"
    )
    assert predictions == [
        ("idle-1", None, pytest.approx(0.5)),
        ("keen-1", None, pytest.approx(0.75)),
    ]


def test_audience_estimate_is_exact_at_low_cardinality(spark):
    visits = [
        make_visit("", "20160801"),
        make_visit("", "20160901", first=False, bought=1),
        make_visit("0", "20160901", bought=1),
    ]
    audience_df = reports.estimate_audience(
        make_dataset_df(spark, "web_sessions", visits * 2)
    )
    assert collect_sorted_rows(audience_df) == [
        (None, None, 6, 2, 1),
        (None, "201608", 2, 1, 0),
        (None, "201609", 4, 2, 1),
    ]


def test_feature_auc_lists_every_feature_when_no_visits_qualify(spark):
    auc_df = reports.evaluate_feature_auc(
        make_dataset_df(spark, "web_sessions", [make_visit("1", "20160901")])
    )
    assert collect_sorted_rows(auc_df) == [
        (name, 0, 0, None, "poor")
        for name in ("hit_count", "pageviews", "time_on_site")
    ]


def test_feature_queries_prune_page_path_column(spark, large_data_dir):
    for query in (
        queries.session_features,
        queries.checkout_funnel_by_channel,
        queries.feature_roc_auc,
    ):
        assert "page_path" not in get_physical_plan(query(spark, large_data_dir))


def test_audience_estimates_are_within_tolerance(spark, large_data_dir):
    exact = {
        tuple(row.values())[:2]: tuple(row.values())[2:]
        for row in run_sql(sql.EXACT_AUDIENCE, large_data_dir)
    }
    estimated = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            queries.distinct_visitors_approx(spark, large_data_dir)
        )
    }
    assert estimated.keys() == exact.keys()
    for group_key, (row_count, *distinct_counts) in exact.items():
        assert estimated[group_key][0] == row_count
        assert list(estimated[group_key][1:]) == pytest.approx(
            distinct_counts, rel=0.03
        )


def test_audience_estimates_do_not_depend_on_duplicates_or_row_order(
    spark, large_data_dir
):
    sessions_df = read_dataset(spark, large_data_dir, "web_sessions").withColumn(
        "channel_grouping", lit("all")
    )
    duplicated_df = sessions_df.unionByName(sessions_df).repartition(5)
    estimates = [
        collect_sorted_rows(reports.estimate_audience(df).drop("session_rows"))
        for df in (sessions_df, duplicated_df)
    ]
    assert estimates[0] == estimates[1]


def reference_probabilities(
    features_pdf: pd.DataFrame,
    scoring_pdf: pd.DataFrame,
    numeric_cols: list[str],
    texts: list[str],
) -> np.ndarray:
    """Predict probabilities for ``scoring_pdf`` using a maximum-likelihood fit on the training split of ``features_pdf``.

    ``texts`` lists the categorical columns to one-hot encode.
    """
    train_pdf = features_pdf[features_pdf.split == "train"]

    def build_design_matrix(pdf: pd.DataFrame) -> np.ndarray:
        indicators = [
            pdf[column] == category
            for column in texts
            for category in train_pdf[column].dropna().unique()
        ]
        return np.column_stack(
            [
                np.ones(len(pdf)),
                pdf[numeric_cols].fillna(train_pdf[numeric_cols].mean()),
                *indicators,
            ]
        )

    return logistic(
        build_design_matrix(scoring_pdf)
        @ fit_logistic_regression(
            build_design_matrix(train_pdf), train_pdf[LABEL].to_numpy(float)
        )
    )


def test_model_metrics_match_reference_models(spark, large_data_dir):
    results = {
        row.model_name: row
        for row in queries.return_purchase_model_comparison(
            spark, large_data_dir
        ).collect()
    }
    models = {
        "customer_classification_model": (
            sql.VISITOR_FEATURES,
            BASELINE_NUMERIC_FEATURES,
            [],
        ),
        "improved_customer_classification_model": (
            sql.SESSION_FEATURES,
            RICH_NUMERIC_FEATURES,
            RICH_CATEGORICAL_FEATURES,
        ),
    }
    assert results.keys() == models.keys()
    for name, (statement, numeric_cols, categorical_cols) in models.items():
        features_pdf = pd.DataFrame(run_sql(statement, large_data_dir))
        eval_pdf = features_pdf[features_pdf.split == "evaluate"]
        assert results[name][1:4] == (
            (features_pdf.split == "train").sum(),
            len(eval_pdf),
            eval_pdf[LABEL].sum(),
        )
        expected_auc = pairwise_auc(
            reference_probabilities(
                features_pdf, eval_pdf, numeric_cols, categorical_cols
            ),
            eval_pdf[LABEL],
        )
        assert results[name].roc_auc == pytest.approx(expected_auc, abs=0.005)


def test_baseline_model_reports_class_counts(spark, data_dir):
    counts_by_split = (
        pd.DataFrame(run_sql(sql.VISITOR_FEATURES, data_dir))
        .groupby("split")[LABEL]
        .agg(["size", "sum"])
    )
    [result] = queries.return_purchase_baseline_model(spark, data_dir).collect()
    assert result[:5] == (
        "customer_classification_model",
        *counts_by_split.loc["train"],
        *counts_by_split.loc["evaluate"],
    )


def test_new_visitor_scores_match_reference_model(spark, large_data_dir):
    session_features = run_sql(sql.SESSION_FEATURES, large_data_dir)
    predictions = collect_records(queries.score_new_visitors(spark, large_data_dir))
    passthrough_cols = [name for name in session_features[0] if name != "split"]
    assert_same_rows(
        [tuple(row[name] for name in passthrough_cols) for row in predictions],
        [
            tuple(row[name] for name in passthrough_cols)
            for row in session_features
            if row["split"] == "predict"
        ],
    )
    predicted_labels = [row[f"predicted_{LABEL}"] for row in predictions]
    assert (
        predicted_labels
        == sorted(predicted_labels, reverse=True)
        == [row["buy_probability"] > 0.5 for row in predictions]
    )

    session_features, predictions = pd.DataFrame(session_features), pd.DataFrame(
        predictions
    )
    train_pdf = session_features[session_features.split == "train"]
    in_vocab_pdf = predictions[
        np.all(
            [
                predictions[column].isin(train_pdf[column].dropna())
                for column in RICH_CATEGORICAL_FEATURES
            ],
            axis=0,
        )
    ]
    expected_probabilities = reference_probabilities(
        session_features, in_vocab_pdf, RICH_NUMERIC_FEATURES, RICH_CATEGORICAL_FEATURES
    )
    assert np.abs(in_vocab_pdf.buy_probability - expected_probabilities).mean() < 0.001
