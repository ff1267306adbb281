"""Shop reports that query the order or event explore over the tables in a data directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from weirstone.operators.explore import Explore
from weirstone.operators.fields import Policies, RequestError
from weirstone.operators.result_cache import ResultCache
from weirstone.plans.shop import orders, site_events, streams
from weirstone.sources.datasets import read_dataset, stream_dataset
from weirstone.workspace import scratch_database

CATEGORY = "inventory_items.product_category"
ITEM_COUNT = "order_items.item_count"
REVENUE = "order_items.total_revenue"
MEAN_PRICE = "order_items.average_sale_price"
SEARCH_SALES = "order_items.sales_from_complete_search_users"
GROSS_MARGIN = "order_items.total_gross_margin"


def answer_request(
    spark: SparkSession,
    data_dir: str,
    request: Mapping[str, object],
    cache: ResultCache | None = None,
) -> DataFrame:
    """Execute a request mapping with ``explore`` and optional ``dimensions``, ``measures`` and ``filters`` keys."""
    loaders = {
        "order_items": _load_governed_order_explore,
        "events": _load_event_explore,
    }
    if unknown_keys := request.keys() - {
        "explore",
        "dimensions",
        "measures",
        "filters",
    }:
        raise RequestError(f"Unknown parts of the request: {sorted(unknown_keys)}")
    if request.get("explore") not in loaders:
        raise RequestError(f"The explore must be one of {list(loaders)}")
    explore = loaders[request["explore"]](spark, data_dir)
    query_args = (
        request.get("dimensions", []),
        request.get("measures", []),
        request.get("filters"),
    )
    return (
        explore.serve(cache, *query_args).rows if cache else explore.query(*query_args)
    )


def explore_ad_hoc_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a governed ad hoc query for fulfilled sales by centre and year, with measures from four views."""
    request = {
        "explore": "order_items",
        "dimensions": [
            "inventory_items.distribution_center_name",
            "order_items.shipped_year",
        ],
        "measures": [
            REVENUE,
            "users.user_count",
            "inventory_items.total_cost",
            "same_order.basket_revenue",
        ],
        "filters": {
            "order_items.status": ["Complete", "Shipped"],
            "users.age": {">=": 18},
        },
    }
    return answer_request(spark, data_dir, request)


def order_explore_governed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by product category with no caller filters, so every policy applies."""
    return _load_governed_order_explore(spark, data_dir).query(
        [CATEGORY], [ITEM_COUNT, REVENUE, MEAN_PRICE]
    )


def order_explore_caller_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed sales by year and category. A status filter overrides the default and drops the year filter."""
    return _load_governed_order_explore(spark, data_dir).query(
        ["order_items.shipped_year", CATEGORY],
        [ITEM_COUNT, SEARCH_SALES, GROSS_MARGIN],
        {"order_items.status": "Complete"},
    )


def order_explore_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down to the items in the highest-revenue category of the governed revenue report."""
    explore = _load_governed_order_explore(spark, data_dir)
    report = explore.query([CATEGORY], [REVENUE])
    top_category = report.orderBy(
        desc("total_revenue"), asc_nulls_last("product_category")
    ).limit(1)
    return explore.drill(
        top_category,
        [CATEGORY],
        ["order_items.order_item_id", CATEGORY, "order_items.sale_price"],
    )


def order_item_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order items enriched with buyer and inventory fields."""
    return _load_order_explore(spark, data_dir).rows(
        [
            "order_items.order_item_id",
            "order_items.order_id",
            "order_items.status",
            "order_items.sale_price",
            "users.state",
            "inventory_items.product_id",
            "inventory_items.product_brand",
            "inventory_items.distribution_center_name",
            "order_items.is_search_source",
            "order_items.gross_margin",
            "order_items.return_days",
        ]
    )


def search_user_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by state, alongside completed sales to users acquired through search."""
    dimensions = ["users.state", "order_items.order_month"]
    return _load_order_explore(spark, data_dir).query(
        dimensions, [ITEM_COUNT, REVENUE, MEAN_PRICE, SEARCH_SALES]
    )


def gross_margin_by_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and gross margin by distribution centre and brand."""
    group_cols = ["distribution_center_id", "distribution_center_name", "product_brand"]
    measures = [ITEM_COUNT, "order_items.costed_items", REVENUE, GROSS_MARGIN]
    return _load_order_explore(spark, data_dir).query(
        [f"inventory_items.{name}" for name in group_cols], measures
    )


def return_days_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate returned item counts and revenue by category and days between delivery and return."""
    days_field = "order_items.return_days"
    report = _load_order_explore(spark, data_dir).query(
        [CATEGORY, days_field], [ITEM_COUNT, REVENUE], {days_field: {"is_null": False}}
    )
    return report.withColumnRenamed("total_revenue", "returned_revenue")


def user_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explore's per-order revenue with buyer profiles and register it as the ``user_details`` temp view."""
    items, users = (
        read_dataset(spark, data_dir, name) for name in ("order_items", "shop_users")
    )
    details = orders.revenue_per_order(items, users)
    details.createOrReplaceTempView("user_details")
    return details


def user_details_fanout_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item revenue by status and state, alongside the same buyers' total spend across all orders."""
    measures = [
        ITEM_COUNT,
        REVENUE,
        "user_details.detail_count",
        "user_details.detail_revenue",
    ]
    report = _load_order_explore(spark, data_dir).query(
        ["order_items.status", "users.state"], measures
    )
    return report.withColumnRenamed("total_revenue", "item_revenue")


def same_order_fanout_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by category, alongside the basket totals of orders containing that category."""
    basket_measures = [
        "same_order.basket_items",
        "same_order.basket_revenue",
        "same_order.basket_gross_margin",
    ]
    report = _load_order_explore(spark, data_dir).query(
        [CATEGORY], [ITEM_COUNT, REVENUE, "order_items.order_count", *basket_measures]
    )
    return report.withColumnRenamed("total_revenue", "item_revenue")


def explore_to_many_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales for each pair of categories that co-occur in an order (market basket analysis)."""
    measures = [
        ITEM_COUNT,
        REVENUE,
        "order_items.order_count",
        "same_order.basket_items",
        "same_order.basket_revenue",
    ]
    report = _load_order_explore(spark, data_dir).query(
        [CATEGORY, "same_order.product_category"], measures
    )
    return report.toDF(
        "product_category",
        "basket_category",
        "item_count",
        "item_revenue",
        *report.columns[4:],
    )


def explore_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the order explore's join cardinality: which joins are many-to-one and how much the others fan out."""
    return (
        _load_order_explore(spark, data_dir)
        .audit_joins()
        .withColumnRenamed("base_rows", "item_rows")
    )


def event_session_facts_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session facts and funnel timestamps used by the event explore."""
    return site_events.build_session_table(read_dataset(spark, data_dir, "events"))


def event_explore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event, user and session metrics by customer segment and event type."""
    measures = [
        "events.event_count",
        "events.user_count",
        "sessions.session_count",
        "sessions.purchasing_sessions",
        "sessions.avg_session_seconds",
    ]
    return _load_event_explore(spark, data_dir).query(
        ["users.segment", "events.event_type"], measures
    )


def user_details_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all order items into the per-order revenue table and return the result."""
    table = f"{scratch_database(spark, 'shop')}.user_details"
    items = stream_dataset(spark, data_dir, "order_items")
    users = read_dataset(spark, data_dir, "shop_users")
    streams.maintain_order_revenue(items, users, table).awaitTermination()
    return spark.table(table)


def _load_order_explore(
    spark: SparkSession, data_dir: str, policies: Policies | None = None
) -> Explore:
    tables = [
        read_dataset(spark, data_dir, name)
        for name in ("order_items", "shop_users", "inventory_items")
    ]
    return orders.build_order_explore(*tables, policies)


def _load_governed_order_explore(spark: SparkSession, data_dir: str) -> Explore:
    return _load_order_explore(spark, data_dir, orders.revenue_policies())


def _load_event_explore(spark: SparkSession, data_dir: str) -> Explore:
    return site_events.build_event_explore(
        read_dataset(spark, data_dir, "events"),
        read_dataset(spark, data_dir, "customer"),
    )
