"""Wide-column data: versioned cells addressed by row key, column family and qualifier."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, struct, when

from weirstone.sources.catalog import (
    TableExistsError,
    set_table_property,
    table_properties,
)
from weirstone.sources.merge_table import MergeRule, MergeTable
from weirstone.workspace import literal_frame

CELL_SCHEMA = "row_key string, family string, qualifier string, ts timestamp, export_no int, value binary"
CELL = ("row_key", "family", "qualifier")

_LAYOUT_PROPERTY = "weirstone.wide_layout"
_ALL_VERSIONS_MERGE_RULE = MergeRule(
    (*CELL, "ts"), {"winner": "max"}, "SELECT * EXCEPT (winner), winner.* FROM merged"
)
_CURRENT_VERSION_MERGE_RULE = MergeRule(
    CELL, _ALL_VERSIONS_MERGE_RULE.merges, _ALL_VERSIONS_MERGE_RULE.published
)


@dataclass(frozen=True)
class WideTable:
    """A wide-column table with declared column families that stores all versions of a cell or only the latest.

    A version is identified by its ``ts``. Duplicates are resolved by highest ``export_no``, then by greatest value,
    so merges are idempotent and order-independent.
    """

    spark: SparkSession
    name: str
    families: tuple[str, ...]
    keeps_versions: bool

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        families: Sequence[str],
        keeps_versions: bool = True,
    ) -> Self:
        """Create an empty table, or open the existing one if its layout matches."""
        table = cls(spark, name, tuple(families), keeps_versions)
        layout = json.dumps(
            {"families": sorted(families), "keeps_versions": keeps_versions}
        )
        if not spark.catalog.tableExists(name):
            table._merged.create(table._ranked(literal_frame(spark, [], CELL_SCHEMA)))
        if table_properties(spark, name).get(_LAYOUT_PROPERTY, layout) != layout:
            raise ValueError(f"{name} exists and was not declared as {layout}")
        set_table_property(spark, name, _LAYOUT_PROPERTY, layout)
        return table

    @classmethod
    def from_copy(cls, spark: SparkSession, name: str, backup_table: str) -> Self:
        """Restore the layout and cells of ``backup_table`` into a new wide table."""
        if spark.catalog.tableExists(name):
            raise TableExistsError(
                f"A backup is not restored onto the existing table {name}"
            )
        table = cls.create(
            spark,
            name,
            **json.loads(table_properties(spark, backup_table)[_LAYOUT_PROPERTY]),
        )
        table.merge(spark.table(backup_table))
        return table

    def accepts(self) -> Column:
        """Return a predicate that checks whether a cell belongs to a declared column family. Never null."""
        return col("family").isin(*self.families).eqNullSafe(True)

    def merge(self, cells: DataFrame, batch_id: int | None = None) -> None:
        """Upsert cells, skipping those outside the declared column families."""
        self._merged.merge(self._ranked(cells.filter(self.accepts())), batch_id)

    def read(self) -> DataFrame:
        return self._merged.read()

    def drop(self) -> bool:
        """Drop the table if this Spark application created it, and return whether it was dropped."""
        return self._merged.drop()

    @property
    def _merged(self) -> MergeTable:
        return MergeTable(
            self.spark,
            self.name,
            (
                _ALL_VERSIONS_MERGE_RULE
                if self.keeps_versions
                else _CURRENT_VERSION_MERGE_RULE
            ),
        )

    def _ranked(self, cells: DataFrame) -> DataFrame:
        order_cols = (
            ["export_no", "value"]
            if self.keeps_versions
            else ["ts", "export_no", "value"]
        )
        return cells.withColumn("winner", struct(*order_cols))


def get_latest_rows(cells: DataFrame, column_by_family: Mapping[str, str]) -> DataFrame:
    """Return one row per row key, with the latest cells of each family and the total version count.

    ``column_by_family`` maps each family to an output column holding an array of (qualifier, ts, value), sorted by
    qualifier. Each cell is reduced to its latest version first, so older versions are never collected per row key.
    """
    versions = (
        cells.filter(col("family").isin(*column_by_family))
        .groupBy(*CELL, "ts")
        .agg(F.max(struct("export_no", "value"))["value"].alias("value"))
    )
    latest_cells = versions.groupBy(*CELL).agg(
        F.max(struct("qualifier", "ts", "value")).alias("cell"),
        count("*").alias("versions"),
    )
    family_arrays = [
        sort_array(collect_list(when(col("family") == family, col("cell")))).alias(name)
        for family, name in column_by_family.items()
    ]
    return latest_cells.groupBy("row_key").agg(
        *family_arrays, F.sum("versions").alias("version_count")
    )
