"""Streaming upserts of order items into the per-order revenue table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from weirstone.plans.shop.orders import with_buyer
from weirstone.sources.merge_table import MergeRule, MergeTable
from weirstone.streaming.runner import start_stream

_ORDER_REVENUE_MERGE_RULE = MergeRule(
    keys=("order_id", "user_id"),
    merges={
        "item_count": "sum",
        "last_item_id": "max",
        "total_revenue": "sum",
        "buyer": "max",
    },
    published="SELECT * EXCEPT (buyer), buyer.age, buyer.city, buyer.state FROM merged",
)


def maintain_order_revenue(
    items: DataFrame,
    users: DataFrame,
    table: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of items into per-order totals. Buyer attributes are as of the order's latest batch."""
    revenue_table = MergeTable(items.sparkSession, table, _ORDER_REVENUE_MERGE_RULE)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = batch_df.groupBy("order_id", "user_id").agg(
            count("*").alias("item_count"),
            F.max("id").alias("last_item_id"),
            F.sum("sale_price").alias("total_revenue"),
        )
        buyer = struct(
            lit(batch_id).cast("long").alias("batch_id"), "age", "city", "state"
        )
        revenue_table.merge(
            with_buyer(totals, users).withColumn("buyer", buyer), batch_id
        )

    return start_stream(
        items.select("id", "order_id", "user_id", "sale_price"),
        table,
        upsert_batch,
        trigger_interval,
    )
