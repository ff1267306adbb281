"""Field definitions, joins and filter policies for the order explore."""

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, trunc, year

from weirstone.functions.text import format_dollars
from weirstone.functions.times import HOUR, utc_date
from weirstone.operators.explore import Explore
from weirstone.operators.fields import (
    Dimension,
    DistinctCount,
    Join,
    Measure,
    Policies,
    View,
)
from weirstone.operators.result_cache import FreshnessPolicy

MONEY_TYPE = "decimal(28,2)"


def revenue_policies(
    min_price: Decimal | int = 20, avg_price_threshold: Decimal | int = 60
) -> Policies:
    """Return the filter policies for the governed revenue reports."""
    return Policies(
        always_where={"order_items.sale_price": {">=": min_price}},
        always_having={"order_items.average_sale_price": {">": avg_price_threshold}},
        required={
            "order_items.status": "Shipped",
            "users.state": "California",
            "users.traffic_source": "Search",
        },
        conditional={"order_items.shipped_date": {"year": 2018}},
        unless=("order_items.status", "order_items.delivered_date"),
    )


def build_order_explore(
    items: DataFrame,
    users: DataFrame,
    inventory: DataFrame,
    policies: Policies | None = None,
) -> Explore:
    """Build the explore that joins order items to buyers, inventory, buyers' orders and items in the same order.

    Product and distribution centre fields are denormalized onto the inventory items.
    """
    users_view = View(
        "users", users, measures={"user_count": Measure("count", col("users.id"))}
    )
    inventory_view = View(
        "inventory_items",
        inventory,
        measures={"total_cost": _money_sum_measure(col("inventory_items.cost"))},
    )
    details_view = View(
        "user_details",
        revenue_per_order(items, users),
        measures={
            "detail_count": Measure("count", lit(1)),
            "detail_revenue": _money_sum_measure(col("user_details.total_revenue")),
        },
    )
    costs = inventory.select(
        col("id").alias("inventory_item_id"), "cost", "product_category"
    )
    basket_view = View(
        "same_order",
        items.join(costs, "inventory_item_id", "left"),
        measures={
            "basket_items": Measure("count", lit(1)),
            "basket_revenue": _money_sum_measure(col("same_order.sale_price")),
            "basket_gross_margin": _money_sum_measure(
                col("same_order.sale_price") - col("same_order.cost")
            ),
        },
    )
    joins = (
        Join(users_view, "order_items.user_id", "id"),
        Join(inventory_view, "order_items.inventory_item_id", "id"),
        Join(
            details_view,
            "order_items.user_id",
            "user_id",
            to_many=True,
            group_fields=("age", "city", "state"),
        ),
        Join(
            basket_view,
            "order_items.order_id",
            "order_id",
            to_many=True,
            group_fields=("product_category", "status"),
        ),
    )
    return Explore(
        build_item_view(items),
        joins,
        policies or Policies(),
        item_freshness_policy(items),
    )


def with_product_tables(
    explore: Explore, products: DataFrame, centers: DataFrame
) -> Explore:
    """Extend the order explore with joins to normalized product and distribution centre tables."""
    joins = (
        Join(View("products", products), "inventory_items.product_id", "id"),
        Join(
            View("distribution_centers", centers),
            "products.distribution_center_id",
            "id",
        ),
    )
    return replace(explore, joins=(*explore.joins, *joins))


def build_item_view(items: DataFrame) -> View:
    """Build a view with one row per unit sold. ``return_days`` is delivery minus return date, so usually negative."""
    price = col("order_items.sale_price")
    margin = price - col("inventory_items.cost")
    is_search_source = col("users.traffic_source").eqNullSafe("Search")
    is_complete = col("order_items.status") == "Complete"
    dimensions = {
        "order_item_id": Dimension(col("order_items.id")),
        "order_month": Dimension(
            trunc(utc_date(col("order_items.created_at")), "month")
        ),
        "shipped_year": Dimension(year("order_items.shipped_date")),
        "return_days": Dimension(
            datediff("order_items.delivered_date", "order_items.returned_date")
        ),
        "is_search_source": Dimension(is_search_source, uses=("users",)),
        "gross_margin": Dimension(margin, uses=("inventory_items",)),
    }
    measures = {
        "item_count": Measure("count", lit(1)),
        "order_count": DistinctCount("order_items.order_id"),
        "total_revenue": _money_sum_measure(price),
        "average_sale_price": Measure("average", price),
        "sales_from_complete_search_users": _money_sum_measure(
            price, where=is_search_source & is_complete, uses=("users",)
        ),
        "costed_items": Measure("count", margin, uses=("inventory_items",)),
        "total_gross_margin": _money_sum_measure(margin, uses=("inventory_items",)),
    }
    return View("order_items", items, dimensions, measures)


def revenue_per_order(items: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate revenue by order and buyer, and add the buyer's age, city and state. No policies are applied."""
    order_revenue = Explore(build_item_view(items)).query(
        ["order_items.order_id", "order_items.user_id"], ["order_items.total_revenue"]
    )
    return with_buyer(
        order_revenue.withColumn(
            "total_revenue_text", format_dollars(col("total_revenue"))
        ),
        users,
    )


def with_buyer(df: DataFrame, users: DataFrame) -> DataFrame:
    """Left join the buyer's age, city and state on ``user_id``. They are null for unmatched users."""
    profile_cols = ["age", "city", "state"]
    buyers = users.select(col("id").alias("user_id"), *profile_cols)
    return df.join(buyers, "user_id", "left").select(*df.columns, *profile_cols)


def item_freshness_policy(items: DataFrame) -> FreshnessPolicy:
    """Return a policy that invalidates cached results after an hour or when the maximum item id changes."""
    return FreshnessPolicy(items.agg(F.max("id")), HOUR)


def _money_sum_measure(
    amount: Column, where: Column | None = None, uses: tuple[str, ...] = ()
) -> Measure:
    return Measure("sum", amount, where, uses, MONEY_TYPE)
