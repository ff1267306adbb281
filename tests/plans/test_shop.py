from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, xxhash64

from tests.support import (
    assert_matches_sql,
    case_id,
    make_dataset_df,
    get_physical_plan,
    collect_sorted_rows,
)
from weirstone.operators.fields import RequestError
from weirstone.plans.shop import orders, queries, sql
from weirstone.plans.shop.queries import GROSS_MARGIN, ITEM_COUNT, REVENUE
from weirstone.sources.datasets import read_dataset


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.order_explore_governed, sql.GOVERNED_REVENUE),
        (queries.order_explore_caller_filters, sql.COMPLETED_SALES),
        (queries.explore_ad_hoc_request, sql.FULFILLED_SALES_BY_CENTER),
        (queries.order_explore_drill, sql.ITEMS_OF_BEST_CATEGORY),
        (queries.order_item_view, sql.ORDER_ITEM_VIEW),
        (queries.search_user_sales, sql.SEARCH_USER_SALES),
        (queries.gross_margin_by_center, sql.GROSS_MARGIN_BY_CENTER),
        (queries.return_days_distribution, sql.RETURN_DAYS_DISTRIBUTION),
        (queries.user_details, sql.REVENUE_PER_ORDER),
        (queries.user_details_merge_stream, sql.MERGED_REVENUE_PER_ORDER),
        (queries.user_details_fanout_totals, sql.BUYER_TOTALS),
        (queries.same_order_fanout_totals, sql.BASKET_TOTALS),
        (queries.explore_to_many_dimension, sql.SALES_BY_BASKET_CATEGORY),
        (queries.explore_join_audit, sql.JOIN_AUDIT),
        (queries.event_session_facts_funnel, sql.SESSION_FACTS_AND_FUNNEL),
        (queries.event_explore, sql.EVENTS_BY_SEGMENT),
    ],
    ids=case_id,
)
def test_query_matches_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


@pytest.fixture(scope="module")
def governed(spark):
    """Build a governed explore with one order per test case, so grouping by order shows which cases pass the filters."""

    def make_item(
        order_id, price, status="Shipped", shipped_date=date(2018, 12, 31), user_id=1
    ):
        return dict(
            order_id=order_id,
            sale_price=Decimal(price),
            status=status,
            shipped_date=shipped_date,
            user_id=user_id,
        )

    items = [
        *[make_item(1, "20.00"), make_item(1, "100.02"), make_item(1, "19.99")],
        *[make_item(2, "20.00"), make_item(2, "100.00")],
        make_item(3, "70", shipped_date=date(2019, 1, 1)),
        make_item(4, "70", status="Complete", shipped_date=None),
        make_item(5, "70", user_id=2),
        make_item(6, "70", user_id=None),
    ]
    users = [
        {"id": 1, "state": "California", "traffic_source": "Search"},
        {"id": 2, "state": "Ohio", "traffic_source": "Search"},
    ]
    records = {"order_items": items, "shop_users": users, "inventory_items": []}
    tables = [make_dataset_df(spark, name, records[name]) for name in records]
    return orders.build_order_explore(*tables, orders.revenue_policies())


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({}, [(1, 2)]),
        ({"order_items.status": "Shipped"}, [(1, 2), (3, 1)]),
        ({"order_items.status": "Complete"}, [(4, 1)]),
        ({"order_items.delivered_date": {"is_null": True}}, [(1, 2), (3, 1)]),
        ({"order_items.shipped_date": {"year": 2019}}, [(3, 1)]),
        ({"users.state": "Ohio"}, [(5, 1)]),
        (
            {
                "order_items.sale_price": {">=": 0},
                "order_items.average_sale_price": {">": 0},
            },
            [(1, 2)],
        ),
    ],
)
def test_policies_combine_with_caller_filters(governed, filters, expected):
    assert (
        collect_sorted_rows(
            governed.query(["order_items.order_id"], [ITEM_COUNT], filters)
        )
        == expected
    )


@pytest.mark.parametrize("emptied", [None, {}, {"!=": None}])
def test_required_filter_cannot_be_removed(governed, emptied):
    with pytest.raises(RequestError, match="not emptied"):
        governed.query([], [REVENUE], {"users.state": emptied})


@pytest.mark.parametrize(
    "request_",
    [
        {"explore": "returns", "measures": [REVENUE]},
        {"explore": "order_items"},
        {"explore": "order_items", "measures": [REVENUE], "policies": {}},
        {"explore": "order_items", "measures": ["order_items.status"]},
        {"explore": "order_items", "dimensions": ["users.password"]},
        {
            "explore": "events",
            "measures": ["events.event_count"],
            "filters": {"state": "Ohio"},
        },
        {
            "explore": "events",
            "measures": ["events.event_count"],
            "filters": {"events.value": {"like": 1}},
        },
    ],
)
def test_invalid_request_is_rejected(spark, large_data_dir, request_):
    with pytest.raises(RequestError):
        queries.answer_request(spark, large_data_dir, request_)


def test_normalized_product_tables_give_same_margins(spark, large_data_dir):
    items_df, users_df, inventory_df = (
        read_dataset(spark, large_data_dir, name)
        for name in ("order_items", "shop_users", "inventory_items")
    )
    center_id = xxhash64("distribution_center_name")
    units_df = inventory_df.select(
        "id", "cost", "product_category", col("id").alias("product_id")
    )
    products_df = inventory_df.select("id", center_id.alias("distribution_center_id"))
    centers_df = inventory_df.select(
        center_id.alias("id"), col("distribution_center_name").alias("name")
    ).distinct()
    normalized = orders.with_product_tables(
        orders.build_order_explore(items_df, users_df, units_df),
        products_df,
        centers_df,
    )
    denormalized = orders.build_order_explore(items_df, users_df, inventory_df)
    assert collect_sorted_rows(
        normalized.query(["distribution_centers.name"], [GROSS_MARGIN])
    ) == collect_sorted_rows(
        denormalized.query(["inventory_items.distribution_center_name"], [GROSS_MARGIN])
    )


def test_unused_views_are_pruned_and_policy_filters_are_pushed_down(
    spark, large_data_dir
):
    assert "inventory_items" not in get_physical_plan(
        queries.search_user_sales(spark, large_data_dir)
    )
    assert "shop_users" not in get_physical_plan(
        queries.gross_margin_by_center(spark, large_data_dir)
    )
    plan = get_physical_plan(queries.order_explore_governed(spark, large_data_dir))
    assert (
        "EqualTo(state,California)" in plan
        and "GreaterThanOrEqual(shipped_date,2018-01-01)" in plan
    )
