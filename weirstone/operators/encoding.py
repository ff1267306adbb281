"""Numeric and categorical feature encoding, using statistics fitted on training data only."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from weirstone.functions.numbers import is_finite
from weirstone.sources.catalog import publish_table
from weirstone.workspace import literal_frame, materialize

SLOT_SCHEMA = "feature string, category string, slot int, value_count bigint, fill_value double, spread double"
# Default limit on model width, because every task holds a copy of the model. Slot tables have no limit.
MAX_SLOTS = 1 << 20


class Slot(NamedTuple):
    """One element of the feature vector: a numeric feature, or one ``category`` of a categorical feature."""

    feature: str
    category: str | None
    slot: int
    value_count: int = 0
    fill_value: float | None = None
    spread: float | None = None


@dataclass(frozen=True)
class Encoding:
    """A fitted feature encoding. Numeric features come first, with missing values imputed from the training mean.

    Categorical features follow, one-hot encoded in contiguous slots. Null or unseen categories encode as all zeros.
    """

    slots: tuple[Slot, ...]

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        numbers: Sequence[str],
        texts: Sequence[str],
        weight_column: str | None = None,
        max_slots: int = MAX_SLOTS,
    ) -> Self:
        """Fit all features in a single pass. ``weight_column`` optionally holds each row's frequency weight."""
        stats_rows = _collect_slots(
            _compute_feature_statistics(df, numbers, texts, weight_column), max_slots
        )
        statistics = {(row.feature, row.category): row[2:] for row in stats_rows}
        slot_keys = [(name, None) for name in numbers] + sorted(
            key for key in statistics if key[1] is not None
        )
        return cls(
            tuple(
                Slot(*key, index, *statistics.get(key, ()))
                for index, key in enumerate(slot_keys)
            )
        )

    @classmethod
    def from_rows(cls, rows: Iterable[Row]) -> Self:
        slots = (Slot(*[row[name] for name in Slot._fields]) for row in rows)
        return cls(tuple(sorted(slots, key=lambda slot: slot.slot)))

    @classmethod
    def load(
        cls, spark: SparkSession, table_name: str, max_slots: int = MAX_SLOTS
    ) -> Self:
        """Load an encoding from a table written by ``save`` or from the stored output of ``build_slot_table``."""
        return cls.from_rows(_collect_slots(spark.table(table_name), max_slots))

    def save(
        self, spark: SparkSession, table_name: str, *, replace: bool = False
    ) -> None:
        """Save the encoding to ``table_name``, with one row per slot."""
        publish_table(
            literal_frame(spark, self.slots, SLOT_SCHEMA).coalesce(1),
            table_name,
            replace=replace,
        )

    @property
    def number_slots(self) -> list[Slot]:
        return [slot for slot in self.slots if slot.category is None]

    @property
    def category_slots(self) -> dict[str, list[Slot]]:
        """The ordered slots of each categorical feature."""
        slots_by_feature: dict[str, list[Slot]] = {}
        for slot in self.slots:
            if slot.category is not None:
                slots_by_feature.setdefault(slot.feature, []).append(slot)
        return slots_by_feature

    def with_inputs(self, df: DataFrame) -> DataFrame:
        """Add an ``input_column_name(feature)`` column for each feature.

        The column holds the imputed value of a numeric feature or the category index of a categorical feature. Null
        and unseen categories get the index after the last known category.
        """
        imputed_columns = {}
        for slot in self.number_slots:
            value = col(slot.feature).cast("double")
            imputed_columns[input_column_name(slot.feature)] = when(
                is_finite(value), value
            ).otherwise(slot.fill_value or 0.0)
        df = df.withColumns(imputed_columns)
        for feature, slots in self.category_slots.items():
            categories = [slot.category for slot in slots]
            df = StringIndexerModel.from_labels(
                categories, feature, input_column_name(feature), "keep"
            ).transform(df)
        return df

    def with_vector(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the encoded features as a single MLlib vector, using the sparse representation when it is smaller."""
        encoded_df = self.with_inputs(df)
        input_columns = [input_column_name(slot.feature) for slot in self.number_slots]
        for feature, slots in self.category_slots.items():
            index_column = input_column_name(feature)
            # Pass only the category count, because OneHotEncoder rejects category names such as the empty string.
            encoded_df = encoded_df.withMetadata(
                index_column,
                {"ml_attr": {"type": "nominal", "num_vals": len(slots) + 1}},
            )
            encoded_df = (
                OneHotEncoder(inputCol=index_column, outputCol=f"{index_column}_flags")
                .fit(encoded_df)
                .transform(encoded_df)
            )
            input_columns.append(f"{index_column}_flags")
        return (
            VectorAssembler(inputCols=input_columns, outputCol=output_column)
            .transform(encoded_df)
            .select(*df.columns, output_column)
        )


def input_column_name(feature: str) -> str:
    """Return the name of the column that ``Encoding.with_inputs`` adds for a feature."""
    return f"{feature}_model_input"


def build_slot_table(
    df: DataFrame, numbers: Sequence[str], texts: Sequence[str]
) -> DataFrame:
    """Build an encoding's slots as a DataFrame, with no limit on the number of categories.

    Slots are sorted and indexed within range partitions, so only the partition sizes are gathered in a single task.
    """
    defaults_df = literal_frame(
        df.sparkSession, [Slot(name, None, 0) for name in numbers], SLOT_SCHEMA
    ).drop("slot")
    stats_df = materialize(_compute_feature_statistics(df, numbers, texts, None))
    missing_df = defaults_df.join(
        stats_df.filter(isnull("category")), "feature", "left_anti"
    )
    sorted_df = stats_df.unionByName(missing_df).orderBy(
        isnotnull("category"),
        array_position(lit([*numbers, ""]), col("feature")),
        "feature",
        "category",
    )
    slots_df = materialize(
        sorted_df.withColumns(
            {"range": spark_partition_id(), "n": monotonically_increasing_id()}
        )
    )
    sizes_df = slots_df.groupBy("range").agg(
        F.count("*").alias("size"), F.max("n").alias("last")
    )
    offsets_df = sizes_df.select(
        "range",
        (F.sum("size").over(Window.orderBy("range")) - 1 - col("last")).alias("shift"),
    )
    slot_index = (col("n") + col("shift")).cast("int")
    return (
        slots_df.join(offsets_df, "range")
        .withColumn("slot", slot_index)
        .select(*Slot._fields)
    )


def _collect_slots(slots_df: DataFrame, max_slots: int) -> list[Row]:
    rows = slots_df.limit(max_slots + 1).collect()
    if len(rows) > max_slots:
        raise ValueError(
            f"The model would have over {max_slots} slots; is one of its features an identifier?"
        )
    return rows


def _compute_feature_statistics(
    df: DataFrame,
    numbers: Sequence[str],
    texts: Sequence[str],
    weight_column: str | None,
) -> DataFrame:
    def build_observation(feature: str, category: Column, number: Column) -> Column:
        return struct(
            lit(feature).alias("feature"),
            category.cast("string").alias("category"),
            number.cast("double").alias("number"),
        )

    observations = [build_observation(name, lit(None), col(name)) for name in numbers]
    observations += [build_observation(name, col(name), lit(None)) for name in texts]
    # Spark has no weighted variance, so compute the mean and variance per weight first, then combine the groups.
    stats_by_weight_df = (
        df.withColumn("times", col(weight_column) if weight_column else lit(1))
        .select("times", inline(array(*observations)))
        .filter(col("category").isNotNull() | is_finite(col("number")))
        .groupBy("feature", "category", "times")
        .agg(
            F.sum("times").alias("count"),
            avg("number").alias("mean"),
            var_pop("number").alias("variance"),
        )
    )
    count = col("count")
    mean = col("mean")
    slot_window = Window.partitionBy("feature", "category")
    sum_of_squares = F.sum(count * (col("variance") + (mean - col("fill_value")) ** 2))
    return (
        stats_by_weight_df.withColumn(
            "fill_value",
            F.sum(count * mean).over(slot_window) / F.sum(count).over(slot_window),
        )
        .groupBy("feature", "category")
        .agg(
            F.sum(count).alias("value_count"),
            F.max("fill_value").alias("fill_value"),
            sqrt(try_divide(sum_of_squares, F.sum(count) - 1)).alias("spread"),
        )
    )
