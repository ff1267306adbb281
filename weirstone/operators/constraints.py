"""Table constraint definitions and validation. Parquet does not enforce these constraints itself."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.types import AtomicType, DataType, NumericType, TimestampType

from weirstone.functions.records import convert_type, csv_fields
from weirstone.operators.joins import join_summary
from weirstone.sources.catalog import quoted
from weirstone.workspace import literal_frame, materialize

# Name of the rejection reason column, which is null for valid rows.
REASON = "reason"
MALFORMED = "malformed"
NULL_VALUE = "null_value"
TOO_LONG = "too_long"
BAD_TYPE = "bad_type"


@dataclass(frozen=True)
class ColumnSpec:
    """A column's type and constraints. ``data_type`` is Spark DDL; ``max_length`` is measured in characters."""

    name: str
    data_type: str = "string"
    required: bool = False
    max_length: int | None = None

    @property
    def ddl(self) -> str:
        return f"{quoted(self.name)} {f'varchar({self.max_length})' if self.max_length else self.data_type}"

    def value_in(self, df: DataFrame) -> Column:
        """Cast this column of ``df`` to its declared type, returning null if it is missing or the cast fails."""
        if self.name not in df.columns:
            return lit(None).cast(self.data_type)
        return convert_type(
            col(quoted(self.name)),
            df.schema[self.name].dataType,
            DataType.fromDDL(self.data_type),
        )

    def faults_in(self, df: DataFrame) -> dict[str, Column]:
        """Map each rejection reason to the condition that detects it in this column."""
        raw_value = col(quoted(self.name)) if self.name in df.columns else lit(None)
        typed_value = self.value_in(df)
        return {
            NULL_VALUE: raw_value.isNull() & self.required,
            TOO_LONG: (
                length(typed_value) > self.max_length if self.max_length else lit(False)
            ),
            BAD_TYPE: raw_value.isNotNull() & typed_value.isNull(),
        }


@dataclass(frozen=True)
class TableSpec:
    """A table's ordered column specs and primary key."""

    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not set(self.primary_key) <= set(self.required):
            raise ValueError(
                f"The key {self.primary_key} must be made of required columns"
            )

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.columns if column.required]

    def values_in(self, df: DataFrame) -> list[Column]:
        """Return all declared columns, resolved by name in ``df`` and cast to their declared types."""
        return [column.value_in(df).alias(column.name) for column in self.columns]


def parse_csv_lines(lines_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse headerless CSV lines into string columns, marking lines with the wrong field count as 'malformed'."""
    metadata_columns = ["file_name", "updated_at", "line_no", "line"]
    if conflicts := set(column_names) & {*metadata_columns, REASON}:
        raise ValueError(
            f"The column names {sorted(conflicts)} are reserved for describing lines"
        )
    is_well_formed = array_size("fields").eqNullSafe(len(column_names))
    return lines_df.withColumn("fields", csv_fields(col("line"))).select(
        *metadata_columns,
        *[
            when(is_well_formed, get("fields", index)).alias(name)
            for index, name in enumerate(column_names)
        ],
        when(~is_well_formed, MALFORMED).alias(REASON),
    )


def check_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Set ``reason`` to the first failed check ('null_value', 'too_long', 'bad_type'), unless it is already set."""
    if REASON in spec.names:
        raise ValueError(
            f"The column name {REASON!r} is reserved for saying why a row is refused"
        )
    checks = [column.faults_in(df) for column in spec.columns]
    reasons = [
        when(reduce(or_, [check[reason] for check in checks]), reason)
        for reason in checks[0]
    ]
    return df.withColumn(
        REASON, coalesce(*[name for name in df.columns if name == REASON], *reasons)
    )


def find_column_violations(
    df: DataFrame, spec: TableSpec, id_columns: Sequence[str]
) -> DataFrame:
    """Return one row per invalid value, with the ID columns, ``column_name``, violated ``rule`` and ``bad_value``."""

    def build_violation(column: ColumnSpec) -> Column:
        is_numeric = isinstance(df.schema[column.name].dataType, NumericType)
        rules = {
            NULL_VALUE: "not_null",
            TOO_LONG: "too_long",
            BAD_TYPE: "out_of_range" if is_numeric else "bad_type",
        }
        rule = coalesce(
            *[
                when(condition, rules[reason])
                for reason, condition in column.faults_in(df).items()
            ]
        )
        bad_value = col(quoted(column.name)).cast("string")
        return struct(
            lit(column.name).alias("column_name"),
            rule.alias("rule"),
            bad_value.alias("bad_value"),
        )

    invalid_df = check_columns(df, spec).filter(isnotnull(REASON))
    return invalid_df.select(
        *id_columns, inline(array(*map(build_violation, spec.columns)))
    ).filter(isnotnull("rule"))


def find_key_violations(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their ``row_count``. Reads only the key columns."""
    counts_df = df.groupBy(*key_columns).agg(count("*").alias("row_count"))
    return materialize(
        counts_df.filter(reduce(or_, map(isnull, key_columns), col("row_count") > 1))
    )


def count_distinct_rows_per_key(
    df: DataFrame, violations_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return ``row_count`` and ``distinct_rows`` per violating key. One distinct row means its rows are identical."""
    invalid_df = join_summary(
        df, violations_df.select(*key_columns), key_columns, "left_semi"
    )
    distinct_df = invalid_df.groupBy(*map(quoted, df.columns)).agg(
        count("*").alias("copies_of_row")
    )
    return distinct_df.groupBy(*key_columns).agg(
        F.sum("copies_of_row").alias("row_count"), count("*").alias("distinct_rows")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the exact ``row_count``, ``null_count`` and ``distinct_count`` per ``column_name`` in a single scan."""
    cells = [
        struct(
            lit(name).alias("column_name"), _serialize_column(df, name).alias("text")
        )
        for name in df.columns
    ]
    counts_df = df.select(inline(array(*cells))).groupBy("column_name", "text").count()
    defaults_df = literal_frame(
        df.sparkSession,
        [(name, None, 0) for name in df.columns],
        counts_df.schema.toNullable(),
    )
    return (
        counts_df.unionByName(defaults_df)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(isnull("text"), col("count"))).alias("null_count"),
            count("text").alias("distinct_count"),
        )
    )


def _serialize_column(df: DataFrame, name: str) -> Column:
    """Serialize a column to strings that preserve distinctness. A plain cast may not for timestamps or nested types."""
    value = col(quoted(name))
    data_type = df.schema[name].dataType
    if isinstance(data_type, TimestampType):
        return unix_micros(value).cast("string")
    return value.cast("string") if isinstance(data_type, AtomicType) else to_json(value)
