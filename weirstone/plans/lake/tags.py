"""Tag the zones of a lake and propagate the tags to their datasets."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from weirstone.operators.constraints import REASON
from weirstone.operators.joins import join_summary
from weirstone.plans.lake.discovery import Lake
from weirstone.plans.lake.records import DATASET
from weirstone.sources.merge_table import MergeRule, MergeTable

logger = logging.getLogger(__name__)

_ZONE_TAGS_MERGE_RULE = MergeRule(
    ("zone", "field"), {"latest": "max"}, "SELECT zone, field, latest.value FROM merged"
)


@dataclass(frozen=True)
class TagTemplate:
    """A zone tag field and its allowed values."""

    field: str
    allowed: tuple[str, ...]


PROTECTED = TagTemplate("protected_flag", ("Y", "N"))


def attach_tags(lake: Lake, template: TagTemplate, requests: DataFrame) -> DataFrame:
    """Upsert the requested (``zone``, ``value``) tags into the lake's ``zone_tags`` table.

    Returns the rejected requests with their ``reason``: 'no_zone', 'not_allowed', or 'conflicting' if a zone is
    given several allowed values at once. A rejected request leaves its zone's tag unchanged.
    """
    spark = requests.sparkSession
    is_allowed = col("value").isin(*template.allowed).eqNullSafe(True)
    distinct_counts = (
        requests.filter(is_allowed)
        .groupBy("zone")
        .agg(count_distinct("value").alias("choices"))
    )
    reason = (
        when(isnull("zone"), "no_zone")
        .when(~is_allowed, "not_allowed")
        .when(col("choices") > 1, "conflicting")
    )
    validated = join_summary(requests, distinct_counts, ["zone"]).select(
        "zone", "value", reason.alias(REASON)
    )

    tags = MergeTable(spark, f"{lake.database}.zone_tags", _ZONE_TAGS_MERGE_RULE)
    latest = struct(lit(tags.batch_count()).alias("change_no"), "value")
    tags.merge(
        validated.filter(isnull(REASON)).withColumns(
            {"field": lit(template.field), "latest": latest}
        )
    )
    rejected = validated.filter(isnotnull(REASON))
    if rejected_count := rejected.count():
        logger.warning(
            "%d tags were refused; %s takes one of %s",
            rejected_count,
            template.field,
            template.allowed,
        )
    return rejected


def list_datasets_with_tag(
    lake: Lake, template: TagTemplate, bucket: DataFrame
) -> DataFrame:
    """List every dataset with its zone's tag value (null if untagged), file count and total bytes."""
    size_aggs = [
        count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
    ]
    return with_tag(
        lake.select_files(bucket).groupBy(*DATASET).agg(*size_aggs), lake, template
    )


def with_tag(datasets: DataFrame, lake: Lake, template: TagTemplate) -> DataFrame:
    """Add the zone's tag value as the ``template.field`` column, placed after ``zone`` and ``dataset``."""
    spark = datasets.sparkSession
    table = f"{lake.database}.zone_tags"
    if spark.catalog.tableExists(table):
        tagged = datasets.join(
            spark.table(table).filter(col("field") == template.field), "zone", "left"
        )
    else:
        tagged = datasets.withColumn("value", lit(None).cast("string"))
    return tagged.select(
        *DATASET, col("value").alias(template.field), *datasets.drop(*DATASET).columns
    )
