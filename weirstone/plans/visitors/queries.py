"""Entry points that run the visitor jobs on the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirstone.operators.encoding import Encoding, Slot, build_slot_table
from weirstone.operators.logistic import LogisticModel
from weirstone.plans.visitors import features, models, reports, streams
from weirstone.plans.visitors.features import LABEL, SPLITS, VISITOR_ID_COL, counter
from weirstone.sources.catalog import publish_table
from weirstone.sources.datasets import read_dataset, stream_dataset
from weirstone.workspace import scratch_database

# A scorecard with manually set weights, in the same format as a fitted model.
SCORECARD = LogisticModel(
    label=LABEL,
    encoding=Encoding(
        (
            Slot("bounces", None, 0, fill_value=0.0),
            Slot("time_on_site", None, 1, fill_value=0.0),
            Slot("pageviews", None, 2, fill_value=4.0),
            Slot("device_category", "desktop", 3),
            Slot("device_category", "mobile", 4),
        )
    ),
    intercept=-2.5,
    weights=(-1.0, 1 / 512, 1 / 8, 0.5, -0.25),
)


def visitor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the baseline model's input: two behavioural features and the label for every first visit."""
    sessions = _sessions(spark, data_dir)
    return features.baseline_features(
        features.first_visits(sessions), features.return_buyers(sessions)
    )


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the improved model's input: nine features and the label for every first visit with a hit."""
    sessions = _sessions(spark, data_dir)
    return features.rich_features(
        features.first_visits(sessions), features.return_buyers(sessions)
    )


def holdout_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, class balance and leakage of the training, evaluation and prediction splits."""
    return features.summarise_splits(_sessions(spark, data_dir))


def feature_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the imputation values and category slots on the training split and save them."""
    visits = features.first_visits(
        _sessions(spark, data_dir), {"train": SPLITS["train"]}
    )
    numeric_cols = ["bounces", "time_on_site", "pageviews"]
    raw_features = visits.select(
        *map(counter, numeric_cols), *features.categorical_features()
    )
    table = f"{scratch_database(spark, 'models')}.visit_encoding"
    publish_table(
        build_slot_table(
            raw_features, numeric_cols, raw_features.drop(*numeric_cols).columns
        ),
        table,
    )
    return spark.table(table)


def feature_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of three raw features as a benchmark for the models."""
    return reports.evaluate_feature_auc(_sessions(spark, data_dir))


def return_purchase_baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the two-feature baseline model and evaluate it on the holdout split."""
    return _create_experiment(spark, data_dir).compare([models.BASELINE])


def return_purchase_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline and improved models on the same holdout split."""
    return (
        _create_experiment(spark, data_dir)
        .compare([models.BASELINE, models.IMPROVED])
        .drop("train_positives")
    )


def score_new_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the final model and score the latest first visits, listing predicted buyers first."""
    experiment = _create_experiment(spark, data_dir)
    experiment.train(models.FINALIZED)
    return experiment.score(models.FINALIZED)


def predict_with_given_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the manually weighted scorecard as a model, reload it and score every first visit."""
    model_name = f"{scratch_database(spark, 'models')}.purchase_scorecard"
    SCORECARD.save(spark, model_name)
    id_cols = [VISITOR_ID_COL, "visit_id", "visit_date"]
    visits = (
        _sessions(spark, data_dir)
        .filter(features.is_first_visit())
        .select(*id_cols, "totals.*", "device.*")
    )
    return (
        LogisticModel.load(spark, model_name)
        .predict(visits)
        .select(
            *id_cols,
            models.PREDICTION_COL,
            col(models.PROBABILITIES_COL)[0]["prob"].alias("buy_probability"),
            col(models.PROBABILITIES_COL)[1]["prob"].alias("no_buy_probability"),
        )
    )


def checkout_funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report checkout funnel drop-off by channel and device."""
    return reports.checkout_funnel(_sessions(spark, data_dir))


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of time on site per channel and month, to check that it stays predictive."""
    return reports.dwell_time_auc(_sessions(spark, data_dir))


def distinct_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors and return buyers per channel, by month and overall, using HyperLogLog sketches."""
    return reports.estimate_audience(_sessions(spark, data_dir))


def visitor_labels_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sessions into the visitor label table and return the table."""
    table = f"{scratch_database(spark, 'visitors')}.visitor_labels"
    streams.maintain_visitor_labels(
        stream_dataset(spark, data_dir, "web_sessions"), table
    ).awaitTermination()
    return spark.table(table)


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "web_sessions")


def _create_experiment(spark: SparkSession, data_dir: str) -> models.PurchaseExperiment:
    return models.PurchaseExperiment(
        _sessions(spark, data_dir), scratch_database(spark, "models")
    )
