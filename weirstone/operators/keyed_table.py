"""Typed catalog tables that enforce NOT NULL, length and primary key constraints on every write."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from weirstone.operators.constraints import (
    REASON,
    ColumnSpec,
    TableSpec,
    check_columns,
    find_key_violations,
)
from weirstone.operators.joins import fits_broadcast
from weirstone.sources import catalog
from weirstone.sources.batch_table import BatchTable
from weirstone.workspace import literal_frame, materialize, unique_token

KEY_EXISTS = "key_exists"
DUPLICATE_KEY = "duplicate_key"
GROUP_REFUSED = "group_refused"

_CONSTRAINTS_PROPERTY = "weirstone.constraints"
_NON_TEXT_TYPES = (BinaryType, ArrayType, MapType, StructType)


class ConstraintError(ValueError):
    """Raised when a constraint rejects an entire operation. ``violations`` holds the offending rows or keys."""

    def __init__(self, message: str, violations: DataFrame) -> None:
        super().__init__(message)
        self.violations = violations


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table whose constraints are stored in a table property.

    Input columns are resolved by name: missing columns are null, and extra columns appear in the validation results
    but are not written. The input is materialized once, in the shared directory, before it is validated.
    Validating and then appending is only safe with a single writer.
    """

    spark: SparkSession
    name: str

    @classmethod
    def create(cls, spark: SparkSession, name: str, spec: TableSpec) -> Self:
        """Create the table, or open it unchanged if it was already created."""
        catalog.create_table(
            spark, name, ", ".join(column.ddl for column in spec.columns)
        )
        table = cls(spark, name)
        if _CONSTRAINTS_PROPERTY not in catalog.table_properties(spark, name):
            table._record(spec)
        return table

    @property
    def spec(self) -> TableSpec:
        """The table's current schema and constraints. An externally created table starts with no constraints."""
        rules = json.loads(
            catalog.table_properties(self.spark, self.name).get(
                _CONSTRAINTS_PROPERTY, "{}"
            )
        )
        required = rules.get("required", ())
        max_lengths = rules.get("max_lengths", {})
        columns = [
            ColumnSpec(col, dtype, col in required, max_lengths.get(col))
            for col, dtype in self.read().dtypes
        ]
        return TableSpec(tuple(columns), tuple(rules.get("primary_key", ())))

    @property
    def refused_rows(self) -> BatchTable:
        """The quarantine table of rows rejected by ``append``, with each ``row`` as JSON and its ``reason``."""
        return BatchTable(self.spark, f"{self.name}_refused_rows")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def add_primary_key(self, *key_cols: str) -> None:
        """Add a primary key, raising ``ConstraintError`` if existing rows have duplicate or null keys."""
        violations = find_key_violations(self.read(), key_cols)
        if not violations.isEmpty():
            raise ConstraintError(
                f"{key_cols} is repeated or null in {self.name}", violations
            )
        columns = [
            replace(column, required=column.required or column.name in key_cols)
            for column in self.spec.columns
        ]
        self._record(TableSpec(tuple(columns), key_cols))

    def add_column(self, column: ColumnSpec) -> None:
        """Add a nullable column unless an identical one exists. The new column is null for existing rows."""
        if column.required:
            raise ValueError(
                f"{column.name} cannot be required, because stored rows have no value for it"
            )
        spec = self.spec
        if column not in spec.columns:
            catalog.add_columns(self.spark, self.name, column.ddl)
            self._record(replace(spec, columns=(*spec.columns, column)))

    def judge(self, df: DataFrame, order: Sequence[str] = ()) -> DataFrame:
        """Validate ``df`` without writing to the table, adding a rejection ``reason`` that is null for valid rows.

        If otherwise valid rows share a new key, all are rejected because there is no tiebreaker. If ``order`` lists
        columns that define a strict ordering, the first row is accepted, as if the rows were inserted one at a
        time. The results are a snapshot and do not change once the valid rows are written.
        """
        spec = self.spec
        checked_df = materialize(check_columns(df, spec))
        if not spec.primary_key:
            return checked_df
        key_specs = [
            column for column in spec.columns if column.name in spec.primary_key
        ]
        join_keys = {f"_key_{i}": column for i, column in enumerate(key_specs)}
        keyed_df = checked_df.withColumns(
            {name: column.value_in(df) for name, column in join_keys.items()}
        )
        keyed_df = keyed_df.withColumn(
            "_place", struct(*order) if order else lit(None).cast("int")
        )
        existing_keys = self.read().select(
            [F.col(catalog.quoted(c.name)).alias(name) for name, c in join_keys.items()]
        )

        conflicts_df = _find_conflicting_keys(
            keyed_df.filter(isnull(REASON)), existing_keys
        )
        reason = (
            when(F.col("_is_stored"), KEY_EXISTS)
            .when(F.col("_place") == F.col("_first_place"), None)
            .when(F.col("_uses") > 1, DUPLICATE_KEY)
        )
        joined_df = keyed_df.join(conflicts_df, list(join_keys), "left").withColumn(
            REASON, coalesce(REASON, reason)
        )
        validated_df = joined_df.select(*map(catalog.quoted, checked_df.columns))
        # The result is read several times. A broadcast join is cheaper to rerun than to materialize; a shuffle is not.
        return (
            validated_df if fits_broadcast(conflicts_df) else materialize(validated_df)
        )

    def store(self, validated_df: DataFrame) -> None:
        """Append the rows that passed validation in ``judge``."""
        validated_df.filter(isnull(REASON)).select(
            self.spec.values_in(validated_df)
        ).write.insertInto(self.name)

    def append(self, df: DataFrame, order: Sequence[str] = ()) -> DataFrame:
        """Append valid rows, quarantine the rest intact in ``refused_rows``, and return the results of ``judge``."""
        validated_df = self.judge(df, order)
        rejects = validated_df.filter(isnotnull(REASON))
        # JSON lets one table hold rows of any schema, including values that do not fit the declared types.
        self.refused_rows.append(
            rejects.select(_as_json(rejects.drop(REASON)).alias("row"), REASON),
            unique_token(),
        )
        self.store(validated_df)
        return validated_df

    def insert(self, df: DataFrame) -> None:
        """Insert all rows, or raise without inserting any if a row is rejected."""
        spec = self.spec
        if unknown_cols := set(df.columns) - set(spec.names):
            raise ValueError(f"{self.name} has no columns {sorted(unknown_cols)}")
        if missing_cols := set(spec.required) - set(df.columns):
            raise ConstraintError(
                f"An insert into {self.name} must give the columns {sorted(missing_cols)}",
                df,
            )
        validated_df = self.judge(df)
        rejects = validated_df.filter(isnotnull(REASON))
        if (first_reject := rejects.select(REASON).first()) is not None:
            raise ConstraintError(
                f"Nothing was inserted into {self.name}: {first_reject[REASON]}",
                rejects,
            )
        self.store(validated_df)

    def insert_values(
        self, values: Iterable[Sequence], columns: Sequence[str] | None = None
    ) -> None:
        """Insert literal rows via ``insert``. Values map to ``columns``, which defaults to all columns in order."""
        spec = self.spec
        declared_types = {
            column.name: DataType.fromDDL(column.data_type) for column in spec.columns
        }
        column_types = {
            name: declared_types.get(name, StringType())
            for name in columns or spec.names
        }
        # Pass all other types as strings, so validation rejects a value that does not fit instead of rounding it.
        non_text_types = {
            name: dtype
            for name, dtype in column_types.items()
            if isinstance(dtype, _NON_TEXT_TYPES)
        }

        def convert_value(name: str, value: object) -> object:
            if value is None or name in non_text_types:
                return value
            return (
                value.decode() if isinstance(value, bytes | bytearray) else str(value)
            )

        rows = [
            [convert_value(*pair) for pair in zip(column_types, row, strict=True)]
            for row in values
        ]
        schema = StructType(
            [
                StructField(name, non_text_types.get(name, StringType()))
                for name in column_types
            ]
        )
        self.insert(literal_frame(self.spark, rows, schema))

    def insert_groups(self, df: DataFrame, group_col: str) -> DataFrame:
        """Run one all-or-nothing insert per value of ``group_col``, batched into a single job.

        Returns all rows with their ``reason``, which is 'group_refused' for valid rows in a group with an invalid row.
        """
        validated_df = self.judge(df)
        rejects = validated_df.filter(isnotnull(REASON))
        rejected_groups = materialize(
            rejects.select(F.col(group_col).alias("refused_group")).distinct()
        )
        group_reasons = rejected_groups.withColumn("group_reason", lit(GROUP_REFUSED))
        joined_df = validated_df.join(
            group_reasons, F.col(group_col).eqNullSafe(F.col("refused_group")), "left"
        )
        validated_df = joined_df.withColumn(
            REASON, coalesce(REASON, "group_reason")
        ).select(validated_df.columns)
        self.store(validated_df)
        return validated_df

    def _record(self, spec: TableSpec) -> None:
        max_lengths = {
            column.name: column.max_length
            for column in spec.columns
            if column.max_length
        }
        rules = {
            "required": spec.required,
            "max_lengths": max_lengths,
            "primary_key": spec.primary_key,
        }
        catalog.set_table_property(
            self.spark, self.name, _CONSTRAINTS_PROPERTY, json.dumps(rules)
        )


def _find_conflicting_keys(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming keys that already exist or are duplicated. A small batch filters the existing keys map-side."""
    key_cols = existing.columns
    # Avoid scanning and shuffling a large batch again just to filter a small or empty set of existing keys.
    if fits_broadcast(incoming.select(key_cols)) or not fits_broadcast(existing):
        existing = existing.join(incoming.select(key_cols), key_cols, "left_semi")
    all_keys = incoming.select(*key_cols, "_place").unionByName(
        existing.withColumn("_is_stored", lit(True)), True
    )
    key_counts = all_keys.groupBy(key_cols).agg(
        count("*").alias("_uses"),
        F.max("_is_stored").alias("_is_stored"),
        F.min("_place").alias("_first_place"),
    )
    return materialize(key_counts.filter(F.col("_uses") > 1))


def _as_json(df: DataFrame) -> Column:
    micros_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    options = {
        "timestampFormat": f"{micros_format}XXX",
        "timestampNTZFormat": micros_format,
        "timeZone": "UTC",
    }
    return to_json(struct(*map(catalog.quoted, df.columns)), options)
