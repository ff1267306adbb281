"""Load a lake's CSV and JSON datasets as typed tables.

A lake may have thousands of datasets, so they are loaded together into one Parquet table partitioned by dataset.
Its physical columns are numbered within each type, and a layout table maps each dataset's fields to them. A dataset
is read from its own partition with its field names restored, so predicate pushdown and column pruning still apply.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count,
    get,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    regexp_extract_all,
    row_number,
    sha2,
    struct,
    when,
)

from weirstone.operators.checksums import fingerprint
from weirstone.plans.lake.records import (
    DATASET,
    count_value_types,
    select_dataset_files,
    infer_field_types,
    read_records,
)
from weirstone.sources.journal import RunJournal, Run
from weirstone.sources.lines import LineReader, object_lines
from weirstone.sources.loads import deduplicate_column_names
from weirstone.workspace import materialize, scratch_scope

# Spark SQL type for each inferred field type. Nested values are stored as JSON strings.
COLUMN_TYPES = {
    "integer": "bigint",
    "float": "double",
    "boolean": "boolean",
    "string": "string",
    "nested": "string",
}
PARTITION = "dt"
# Up to this many values, the overhead of creating and opening extra files outweighs the gain in parallelism.
SMALL_DATASET_VALUES = 100_000


@dataclass(frozen=True)
class LakeTables:
    """The tables produced by one committed load of a lake."""

    run: Run

    @classmethod
    def open(cls, spark: SparkSession, destination: str) -> Self:
        """Open the latest load in the ``destination`` directory."""
        if not (run := RunJournal(spark, destination).latest()):
            raise FileNotFoundError(f"No lake has been loaded into {destination}")
        return cls(run)

    @classmethod
    @scratch_scope()
    def load(
        cls,
        bucket: DataFrame,
        root: str,
        destination: str,
        line_reader: LineReader = object_lines,
    ) -> Self:
        """Load all records, or reuse the latest load if the files are unchanged. Readers see only committed loads.

        A new file can change a field's type, so any change triggers a full reload. Each line is parsed once.
        Integers that overflow 64 bits become null.
        """
        files = select_dataset_files(bucket, root)
        journal = RunJournal(bucket.sparkSession, destination)
        listing_fingerprint = fingerprint(
            files.select("name", *DATASET, "updated_at", "size_bytes")
        )
        if (run := journal.latest()) and run.notes["listing"] == listing_fingerprint:
            return cls(run)
        run = journal.begin()
        is_valid = isnotnull("members")
        lines = materialize(
            read_records(files, line_reader).withColumn(
                "line", when(~is_valid, col("line"))
            )
        )
        run.write("quarantine", lines.filter(~is_valid).drop("path", "members"))

        index = row_number().over(
            Window.partitionBy(*DATASET, "field_type").orderBy("field_name")
        )
        fields = infer_field_types(count_value_types(lines, DATASET))
        layout = run.write(
            "layout",
            fields.withColumn(
                "column", concat_ws("_", "field_type", index.cast("string"))
            ),
        )
        columns = sorted(
            column for (column,) in layout.select("column").distinct().collect()
        )
        name_map = map_from_entries(collect_list(struct("column", "field_name"))).alias(
            "names"
        )
        is_large = (F.sum("value_count") > SMALL_DATASET_VALUES).alias("is_large")
        joined = lines.filter(is_valid).join(
            materialize(layout.groupBy(*DATASET).agg(name_map, is_large)), [*DATASET]
        )
        records = joined.withColumn(
            PARTITION, _extract_partition_value(col("path"))
        ).select(
            _dataset_key(*map(col, DATASET)).alias("dataset_key"),
            PARTITION,
            when(col("is_large"), col(PARTITION)).alias("spread"),
            *[
                _cast_column(col("members")[col("names")[column]]["text"], column)
                for column in columns
            ],
        )
        # Each task writes one file per dataset it processes, so split only large datasets to avoid small files.
        rebalanced = records.hint("rebalance", "dataset_key", "spread").drop("spread")
        sorted_records = rebalanced.sortWithinPartitions("dataset_key", PARTITION)
        run.write("records", sorted_records, by=["dataset_key"])
        run.commit(listing=listing_fingerprint)
        return cls(run)

    def table(self, zone: str, dataset: str) -> DataFrame:
        """Read a dataset: its ``dt`` partition column, then its fields. Case-insensitive name clashes are numbered."""
        layout = self.run.read("layout").filter(
            (col("zone") == zone) & (col("dataset") == dataset)
        )
        columns = dict(sorted(layout.select("field_name", "column").collect()))
        records = self.run.read("records").filter(
            col("dataset_key") == _dataset_key(lit(zone), lit(dataset))
        )
        return records.select(PARTITION, *columns.values()).toDF(
            *deduplicate_column_names([PARTITION, *columns])
        )

    def quarantine(self) -> DataFrame:
        """Return the non-header lines that failed to parse, with their dataset, ``file_name`` and ``line_no``."""
        return self.run.read("quarantine")

    def profile(self) -> DataFrame:
        """Compute the row count, non-null count, numeric sum and true count per dataset, partition and field."""
        records = self.run.read("records")
        keys = ["dataset_key", PARTITION]

        def build_column_stats(column: str) -> Column:
            value = col(column)
            field_type = column.partition("_")[0]
            numeric_value = {
                "integer": value.cast("decimal(28,0)"),
                "float": value,
            }.get(field_type, lit(None))
            boolean_value = value if field_type == "boolean" else lit(None)
            return struct(
                count(value).alias("value_count"),
                F.sum(numeric_value).cast("double").alias("number_sum"),
                F.sum(boolean_value.cast("bigint")).alias("true_count"),
                lit(column).alias("column"),
            )

        # Include the partition column so the array is never empty. It matches no field, so the join drops it.
        column_stats = array(
            *map(build_column_stats, records.drop("dataset_key").columns)
        )
        stats = records.groupBy(keys).agg(
            count("*").alias("row_count"), column_stats.alias("measured")
        )
        layout = self.run.read("layout").withColumn(
            "dataset_key", _dataset_key(*map(col, DATASET))
        )
        stats = stats.select(*keys, "row_count", inline("measured"))
        joined = stats.join(layout.drop("value_count"), ["dataset_key", "column"])
        return joined.select(
            *DATASET,
            PARTITION,
            "field_name",
            "field_type",
            *stats.drop(*keys, "column").columns,
        )


def _dataset_key(zone: Column, dataset: Column) -> Column:
    """Hash the zone and dataset name into a path-safe partition key."""
    return sha2(concat_ws("/", zone, dataset), 256)


def _extract_partition_value(path: Column) -> Column:
    """Extract the partition value from the first 'dt=' directory in a path."""
    return get(regexp_extract_all(path, lit(rf"(?:\A|/){PARTITION}=([^/]*)/"), 1), 0)


def _cast_column(text: Column, column: str) -> Column:
    return text.try_cast(COLUMN_TYPES[column.partition("_")[0]]).alias(column)
