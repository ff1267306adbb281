"""Models that predict whether a first-time visitor will buy on a return visit."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from weirstone.operators.logistic import FitResult, LogisticModel, fit_logistic
from weirstone.plans.visitors import features
from weirstone.plans.visitors.features import LABEL, SPLITS, VISITOR_ID_COL, DateRanges
from weirstone.workspace import run_concurrently, materialize

PREDICTION_COL = f"predicted_{LABEL}"
PROBABILITIES_COL = f"{PREDICTION_COL}_probs"
_NON_FEATURE_COLUMNS = (VISITOR_ID_COL, "visit_id", "unique_session_id", "split")


@dataclass(frozen=True)
class PurchaseModel:
    """A model's saved name and the function that builds its features from first visits and buyers."""

    name: str
    make_features: Callable[[DataFrame, DataFrame], DataFrame]


BASELINE = PurchaseModel("customer_classification_model", features.baseline_features)
IMPROVED = PurchaseModel(
    "improved_customer_classification_model", features.rich_features
)
FINALIZED = PurchaseModel("finalized_classification_model", features.rich_features)


class PurchaseExperiment:
    """Trains, evaluates and applies models on one sessions dataset, saving them in ``database``.

    Finding return buyers requires a full scan, so they are materialized once and reused for all models and splits.
    """

    def __init__(
        self, sessions: DataFrame, database: str, splits: DateRanges = SPLITS
    ) -> None:
        self._spark = sessions.sparkSession
        self._sessions = sessions
        self._database = database
        self._splits = splits
        self._buyers = materialize(features.return_buyers(sessions))

    def train(self, model: PurchaseModel) -> FitResult:
        """Fit on the 'train' split and save the model, overwriting any previous version."""
        fit_result = fit_logistic(
            self._rows(model, "train").drop(*_NON_FEATURE_COLUMNS), LABEL
        )
        fit_result.model.save(
            self._spark, f"{self._database}.{model.name}", replace=True
        )
        return fit_result

    def evaluate(self, model: PurchaseModel) -> DataFrame:
        """Compute the saved model's metrics on the 'evaluate' split."""
        return self._saved(model).evaluate(self._rows(model, "evaluate"))

    def score(self, model: PurchaseModel) -> DataFrame:
        """Add the saved model's prediction and ``buy_probability`` to the 'predict' split, predicted buyers first."""
        visits = self._rows(model, "predict").drop("split")
        id_cols = [name for name in visits.columns if name in _NON_FEATURE_COLUMNS]
        buy_probability = col(PROBABILITIES_COL)[0]["prob"].alias("buy_probability")
        predictions = self._saved(model).predict(visits)
        scored = predictions.select(
            *id_cols, PREDICTION_COL, buy_probability, *visits.drop(*id_cols).columns
        )
        # Sorting by the binary prediction alone would put all rows in two partitions.
        return scored.orderBy(desc(PREDICTION_COL), *id_cols)

    def compare(self, models: Sequence[PurchaseModel]) -> DataFrame:
        """Train and save each model, then evaluate the saved models on the same holdout split."""
        return reduce(
            DataFrame.unionByName,
            run_concurrently(self._spark, self._train_and_grade, models),
        )

    def _train_and_grade(self, model: PurchaseModel) -> DataFrame:
        fit_result = self.train(model)
        return self.evaluate(model).select(
            lit(model.name).alias("model_name"),
            lit(fit_result.examples).cast("long").alias("train_rows"),
            lit(fit_result.positives).cast("long").alias("train_positives"),
            col("examples").alias("eval_rows"),
            col("positives").alias("eval_positives"),
            "roc_auc",
            "model_quality",
        )

    def _saved(self, model: PurchaseModel) -> LogisticModel:
        return LogisticModel.load(self._spark, f"{self._database}.{model.name}")

    def _rows(self, model: PurchaseModel, split: str) -> DataFrame:
        return model.make_features(
            features.first_visits(self._sessions, {split: self._splits[split]}),
            self._buyers,
        )
