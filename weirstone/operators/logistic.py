"""Binary logistic regression, fitted with Newton's method, saved as a table and scored with column expressions."""

import json
import logging
import math
import pickle
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    from_json,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StringType

from weirstone.functions.numbers import log_loss, sigmoid
from weirstone.operators.encoding import (
    MAX_SLOTS,
    SLOT_SCHEMA,
    Encoding,
    Slot,
    input_column_name,
)
from weirstone.operators.newton import maximise_likelihood
from weirstone.operators.roc import grade_auc, roc_auc
from weirstone.sources.catalog import publish_table
from weirstone.workspace import literal_frame, materialize, scratch_scope

logger = logging.getLogger(__name__)

LOG_ODDS = "log_odds"
EXAMPLE_COUNT = "example_count"
# One row per slot, plus rows with a null slot: one for the intercept and fit metadata, and one per null weight.
_TERM_SCHEMA = (
    f"{SLOT_SCHEMA}, weight double, label string, label_type string, converged boolean"
)
_CLASS_COLUMN = "example_class"


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with one weight per encoding slot, on the original feature scale.

    A null categorical feature contributes its ``null_weights`` entry. With no entry it contributes zero, like an
    unseen category.
    """

    label: str
    encoding: Encoding
    intercept: float
    weights: tuple[float, ...]
    label_type: str = "bigint"
    converged: bool = True
    null_weights: Mapping[str, float] = field(default_factory=dict)

    def save(
        self, spark: SparkSession, table_name: str, *, replace: bool = False
    ) -> None:
        """Save the model and its encoding to ``table_name``. Fails if the table exists, unless ``replace`` is set."""
        meta = (
            *[None] * len(Slot._fields),
            self.intercept,
            self.label,
            self.label_type,
            self.converged,
        )
        terms = [
            (*slot, self.weights[slot.slot], None, None, None)
            for slot in self.encoding.slots
        ]
        terms += [
            (*Slot(name, None, None), weight, None, None, None)
            for name, weight in self.null_weights.items()
        ]
        publish_table(
            literal_frame(spark, [meta, *terms], _TERM_SCHEMA).coalesce(1),
            table_name,
            replace=replace,
        )

    @classmethod
    def load(cls, spark: SparkSession, table_name: str) -> Self:
        rows = spark.table(table_name).collect()
        [meta] = [row for row in rows if row.feature is None]
        terms = sorted(
            (row for row in rows if row.slot is not None), key=lambda row: row.slot
        )
        nulls = {
            row.feature: row.weight
            for row in rows
            if row.slot is None and row is not meta
        }
        weights = tuple(term.weight for term in terms)
        return cls(
            meta.label,
            Encoding.from_rows(terms),
            meta.weight,
            weights,
            meta.label_type,
            meta.converged,
            nulls,
        )

    def with_log_odds(self, rows: DataFrame) -> DataFrame:
        """Add the positive-class ``log_odds``. Preserves all rows, needs no shuffle and supports streaming."""
        log_odds = lit(self.intercept)
        for slot in self.encoding.number_slots:
            log_odds += col(input_column_name(slot.feature)) * self.weights[slot.slot]
        for feature, slots in self.encoding.category_slots.items():
            weights = [self.weights[slot.slot] for slot in slots] + [0.0]
            # Spark constant-folds this into one array literal, whereas ``lit`` would build an expression per category.
            weight_array = from_json(lit(json.dumps(weights)), "array<double>")
            category_weight = weight_array[col(input_column_name(feature)).cast("int")]
            log_odds += when(
                isnull(feature), self.null_weights.get(feature, 0.0)
            ).otherwise(category_weight)
        return self.encoding.with_inputs(rows).select(
            *rows.columns, log_odds.alias(LOG_ODDS)
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_<label>`` and ``predicted_<label>_probs``, a (label, prob) per class with positive first."""
        log_odds = col(LOG_ODDS)
        class_probs = [
            struct(
                lit(label).cast(self.label_type).alias("label"),
                sigmoid(logit).alias("prob"),
            )
            for label, logit in ((1, log_odds), (0, -log_odds))
        ]
        return self.with_log_odds(rows).select(
            (log_odds > 0).cast(self.label_type).alias(f"predicted_{self.label}"),
            array(*class_probs).alias(f"predicted_{self.label}_probs"),
            *rows.columns,
        )

    def evaluate(self, rows: DataFrame) -> DataFrame:
        """Return one row with the example count, actual and expected positives, mean log loss, ROC AUC and grade."""
        log_odds = col(LOG_ODDS)
        is_positive = col(self.label).cast("boolean")
        totals = {
            "expected": sigmoid(log_odds),
            "loss": log_loss(log_odds, is_positive),
        }
        num_examples = col("positives") + col("negatives")
        return roc_auc(
            self.with_log_odds(rows), log_odds, is_positive, totals=totals
        ).select(
            num_examples.alias("examples"),
            "positives",
            coalesce("expected", lit(0.0)).alias("expected_positives"),
            try_divide("loss", num_examples).alias("log_loss"),
            "roc_auc",
            grade_auc(col("roc_auc")).alias("model_quality"),
        )


@dataclass(frozen=True)
class FitResult:
    """A fitted model and the size of its training set."""

    model: LogisticModel
    examples: int
    positives: int


def deduplicate_examples(rows: DataFrame) -> DataFrame:
    """Materialize the distinct rows with their ``example_count``.

    This leaves the likelihood unchanged and usually gives the solver far fewer rows to iterate over.
    """
    return materialize(rows.groupBy(rows.columns).agg(count("*").alias(EXAMPLE_COUNT)))


@scratch_scope()
def fit_logistic(rows: DataFrame, label: str, max_slots: int = MAX_SLOTS) -> FitResult:
    """Fit a boolean or 0/1 ``label`` on all other columns by maximum likelihood. String columns are categorical.

    Null is its own category. Each feature's category weights are centred to a mean of zero over the training rows,
    so an unseen category gets the average effect.

    Rows are deduplicated first unless they already have an ``example_count``, and null labels are ignored. The model
    is marked as not converged if the classes are separable, or if one is missing, in which case it is intercept-only.
    """
    features = [name for name in rows.columns if name not in (label, EXAMPLE_COUNT)]
    string_cols = [
        name for name in features if isinstance(rows.schema[name].dataType, StringType)
    ]
    numeric_cols = [name for name in features if name not in string_cols]
    deduplicated_df = (
        rows if EXAMPLE_COUNT in rows.columns else deduplicate_examples(rows)
    )
    label_value = col(label).cast("double")
    label_class = (
        when(label_value == 1, "positive")
        .when(label_value == 0, "negative")
        .otherwise("other")
    )
    examples = deduplicated_df.filter(isnotnull(label)).withColumn(
        _CLASS_COLUMN, label_class
    )

    # Treat the class as an extra categorical feature to get the class counts in the same pass.
    all_slots = Encoding.learn(
        examples,
        numeric_cols,
        [*string_cols, _CLASS_COLUMN],
        EXAMPLE_COUNT,
        max_slots + 2,
    ).slots
    class_counts = {
        slot.category: slot.value_count
        for slot in all_slots
        if slot.feature == _CLASS_COLUMN
    }
    if "other" in class_counts:
        raise ValueError(f"{label} must be boolean or hold only 0 and 1")
    negatives = class_counts.get("negative", 0)
    positives = class_counts.get("positive", 0)
    slots = [slot for slot in all_slots if slot.feature != _CLASS_COLUMN]
    encoding = Encoding(
        tuple(slot._replace(slot=index) for index, slot in enumerate(slots))
    )

    intercept = math.log((positives + 0.5) / (negatives + 0.5))
    model = LogisticModel(
        label,
        encoding,
        intercept,
        (0.0,) * len(slots),
        dict(rows.dtypes)[label],
        converged=False,
    )
    if positives and negatives:
        model = _fit_weights(examples, model, positives + negatives)
    if not model.converged:
        logger.warning(
            "The fit of %s on %d positives and %d negatives did not converge",
            label,
            positives,
            negatives,
        )
    return FitResult(model, positives + negatives, positives)


def _fit_weights(
    examples: DataFrame, model: LogisticModel, total: int
) -> LogisticModel:
    """Fit the weights. Solver slots are ordered as intercept, standardised numerics, then categories by frequency."""
    numeric = model.encoding.number_slots
    categorical = model.encoding.category_slots
    counts = {
        (slot.feature, slot.category): slot.value_count
        for slots in categorical.values()
        for slot in slots
    }
    counts |= {
        (name, None): total - sum(slot.value_count for slot in slots)
        for name, slots in categorical.items()
    }
    levels = sorted(filter(counts.get, counts), key=counts.get, reverse=True)
    level_indices = {
        level: index for index, level in enumerate(levels, 1 + len(numeric))
    }

    blocks = _to_numpy_blocks(examples, numeric, level_indices, total).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        solution, converged = maximise_likelihood(
            blocks, 1 + len(numeric) + len(levels), slice(1, 1 + len(numeric))
        )
    finally:
        blocks.unpersist()

    intercept, *raw_weights = solution.tolist()
    weights = {
        (slot.feature, None): raw_weights[slot.slot] / (slot.spread or math.inf)
        for slot in numeric
    }
    intercept -= sum(
        weights[slot.feature, None] * (slot.fill_value or 0.0) for slot in numeric
    )
    mean_weights = dict.fromkeys(categorical, 0.0)
    for level, index in level_indices.items():
        mean_weights[level[0]] += raw_weights[index - 1] * counts[level] / total
    weights |= {
        level: raw_weights[index - 1] - mean_weights[level[0]]
        for level, index in level_indices.items()
    }
    return replace(
        model,
        intercept=intercept + sum(mean_weights.values()),
        weights=tuple(
            weights[slot.feature, slot.category] for slot in model.encoding.slots
        ),
        converged=converged,
        null_weights={
            name: weights[name, None] for name in categorical if (name, None) in weights
        },
    )


def _to_numpy_blocks(
    examples: DataFrame,
    numeric: list[Slot],
    level_indices: Mapping[tuple, int],
    total: int,
) -> RDD:
    """Encode the examples as NumPy blocks. An RDD lets each solver pass sum arrays with ``treeReduce``."""
    levels: dict[str, dict[str | None, int]] = {}
    for (feature, category), index in level_indices.items():
        levels.setdefault(feature, {})[category] = index
    scales = {
        slot.feature: (slot.fill_value or 0.0, slot.spread or math.inf)
        for slot in numeric
    }

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = {
            name: (pa.array(vocab, pa.string()), np.array([*vocab.values()]))
            for name, vocab in levels.items()
        }
        for batch in batches:
            slots = np.tile(
                np.arange(1 + len(scales) + len(lookups), dtype=np.int32),
                (len(batch), 1),
            )
            values = np.ones(slots.shape)
            for column, (name, (mean, scale)) in enumerate(scales.items(), 1):
                centred = batch[name].to_numpy(zero_copy_only=False) - mean
                values[:, column] = np.where(np.isfinite(centred), centred, 0.0) / scale
            for column, (name, (categories, slot_indices)) in enumerate(
                lookups.items(), 1 + len(scales)
            ):
                slots[:, column] = slot_indices[
                    pc.index_in(batch[name], categories).to_numpy()
                ]
            signs = np.where(pc.equal(batch[_CLASS_COLUMN], "positive"), 1.0, -1.0)
            block = (slots, values, signs, batch[EXAMPLE_COUNT].to_numpy() / total)
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    input_df = examples.select(
        *[col(name).cast("double") for name in scales],
        *levels,
        _CLASS_COLUMN,
        EXAMPLE_COUNT,
    )
    return input_df.mapInArrow(encode, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )
