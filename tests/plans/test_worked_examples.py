"""Test reports on small datasets against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import at, make_dataset_df, collect_sorted_rows
from weirstone.plans.monitoring import queries as monitoring
from weirstone.plans.shop import queries as shop
from weirstone.plans.soccer import queries as soccer
from weirstone.plans.visitors import queries as visitors
from weirstone.sources.datasets import dataset_path
from weirstone.workspace import literal_frame


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_datasets(**datasets):
        for name, data in datasets.items():
            df = make_dataset_df(spark, name, data) if isinstance(data, list) else data
            df.coalesce(1).write.parquet(dataset_path(str(tmp_path), name))
        return str(tmp_path)

    return write_datasets


def make_visit(visitor_id, visit_date, new_visits=1, transactions=None, actions=()):
    hits = [{"ecommerce_action": {"action_type": action}} for action in actions]
    totals = {"new_visits": new_visits, "transactions": transactions}
    return {
        "full_visitor_id": visitor_id,
        "visit_id": 1,
        "visit_date": visit_date,
        "totals": totals,
        "hits": hits,
    }


def test_split_summary_reports_label_leakage_and_visitor_overlap(spark, folder_of):
    train_visits = [
        make_visit("a", "20160801"),
        make_visit("a", "20160801"),
        make_visit("b", "20170430"),
        make_visit("c", "20170101"),
    ]
    later_visits = [make_visit("b", "20170501"), make_visit("c", "20170802")]
    later_visits += [
        make_visit("a", "20170430", None, 1),
        make_visit("b", "20170630", None, 2),
    ]
    summary_df = visitors.holdout_split_summary(
        spark, folder_of(web_sessions=train_visits + later_visits)
    )
    assert collect_sorted_rows(summary_df) == [
        ("evaluate", 1, 1, 1, 1.0, 0, 1),
        ("train", 4, 3, 3, 0.75, 1, 1),
    ]


def test_funnel_counts_each_visit_once_at_furthest_step(spark, folder_of):
    visit_actions = [
        ("a", ["0", "2"]),
        ("a", ["10"]),
        ("b", ["10", "x"]),
        ("c", ["(not set)"]),
        ("d", ["9"]),
        ("e", []),
    ]
    input_dir = folder_of(
        web_sessions=[
            make_visit(visitor_id, "20170101", actions=actions)
            for visitor_id, actions in visit_actions
        ]
    )
    funnel = collect_sorted_rows(visitors.checkout_funnel_by_channel(spark, input_dir))
    assert [row[2:] for row in funnel] == [
        (None, 1, 1, 0.25),
        (9, 1, 1, 0.25),
        (10, 2, 5, 0.5),
    ]


def test_sessions_end_at_midnight_and_count_once_per_group(spark, folder_of):
    view_ts = datetime(2024, 1, 1, 23, 59)
    purchase_ts = datetime(2024, 1, 1, 23, 59, 30)
    midnight_ts = datetime(2024, 1, 2)
    events = [
        (1, view_ts, "view"),
        (1, view_ts, "view"),
        (1, purchase_ts, "purchase"),
        (1, midnight_ts, "view"),
    ]
    events += [(None, view_ts, "view"), (2, None, "view")]
    input_dir = folder_of(
        events=literal_frame(
            spark, events, "user_id bigint, ts timestamp_ntz, event_type string"
        ),
        customer=literal_frame(
            spark, [(1, "CARS")], "c_custkey bigint, c_mktsegment string"
        ),
    )
    assert collect_sorted_rows(shop.event_session_facts_funnel(spark, input_dir)) == [
        ("1-20240101", 1, view_ts, purchase_ts, 3, view_ts, None, None, purchase_ts),
        ("1-20240102", 1, midnight_ts, midnight_ts, 1, midnight_ts, None, None, None),
    ]
    assert collect_sorted_rows(shop.event_explore(spark, input_dir)) == [
        (None, "view", 2, 1, 0, 0, None),
        ("CARS", "purchase", 1, 1, 1, 1, 30.0),
        ("CARS", "view", 3, 1, 2, 1, 15.0),
    ]


def test_join_audit_reports_fanout_and_basket_self_join_does_not_double_count(
    spark, folder_of
):
    columns = ("id", "order_id", "user_id", "inventory_item_id", "sale_price")
    items = [
        (1, 10, 7, 1, Decimal(5)),
        (2, 10, 7, 1, Decimal(5)),
        (3, 10, None, 9, Decimal(3)),
        (4, 11, 7, 1, None),
    ]
    input_dir = folder_of(
        order_items=[dict(zip(columns, item, strict=True)) for item in items],
        shop_users=[{"id": 7}],
        inventory_items=[{"id": 1, "product_category": "Socks"}],
    )
    assert collect_sorted_rows(shop.explore_join_audit(spark, input_dir)) == [
        ("inventory_items", 4, 1, 4, 1, True),
        ("same_order", 4, 0, 10, 3, False),
        ("user_details", 4, 1, 7, 2, False),
        ("users", 4, 1, 4, 1, True),
    ]
    assert collect_sorted_rows(shop.explore_to_many_dimension(spark, input_dir)) == [
        (None, None, 1, 3, 1, 1, 3),
        (None, "Socks", 1, 3, 1, 2, 10),
        ("Socks", None, 2, 10, 1, 1, 3),
        ("Socks", "Socks", 3, 10, 2, 3, 10),
    ]


def test_series_are_keyed_by_labels_and_probes_are_grouped_by_utc_date(
    spark, folder_of
):
    def make_probe(labels, minute, value, delay=0):
        type_fields = {
            "resource_type": "gce_instance",
            "metric_type": "uptime/check_passed",
        }
        return {
            "resource_labels": labels,
            "ts": at(minute),
            "received_at": at(minute, delay),
            "value": value,
            **type_fields,
        }

    samples = [make_probe("zone=z,instance_id=1", 0, 1.0, 120)]
    samples += [make_probe("instance_id=0,x,instance_id=1,zone=z", 1439, 0.0, 121)]
    samples += [
        make_probe("zone=z,instance_id=1", 5, None),
        make_probe("zone=z", 9, 1.0),
        make_probe("zone=z", 9, 1.0),
    ]
    input_dir = folder_of(
        metric_samples=[
            *samples,
            make_probe("zone=z", 1440, 0.0),
            make_probe("zone=z", 1441, 0.5),
        ]
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            monitoring.metric_series_catalog(spark, input_dir)
        )
    ] == [
        (None, None, "z", 4, 0, 0, 1, at(9), at(1441)),
        (None, "1", "z", 3, 1, 1, 2, at(0), at(1439)),
    ]
    assert collect_sorted_rows(monitoring.uptime_by_zone(spark, input_dir)) == [
        (None, "z", date(2024, 3, 4), 4, 0.75, 1, 1),
        (None, "z", date(2024, 3, 5), 1, 0.0, 0, 0),
    ]


def test_tags_are_counted_and_clear_chances_require_wide_shot_angle(spark, folder_of):
    def make_event(event_id, event_name, x, *tag_ids):
        nested_fields = {
            "positions": [{"x": x, "y": 60}],
            "tags": [{"id": tag_id} for tag_id in tag_ids],
        }
        return {"id": event_id, "team_id": 1, "event_name": event_name, **nested_fields}

    # Directly in front of the goal, the shot angle is 82 degrees at 4.2 m, 32 at 12.6 m and 28 at 14.7 m.
    events = [
        make_event(1, "Shot", 96, 101, 101),
        make_event(2, "Shot", 88),
        make_event(3, "Shot", 86, 101, 5),
    ]
    events += [make_event(4, "Pass", 96, None)]
    tag_names_file = {
        "name": "soccer/tag_names.csv",
        "content": b"tag_id,tag_name\n101,goal\n101,Goal\n7,unused",
    }
    input_dir = folder_of(match_events=events, bucket_objects=[tag_names_file])
    assert collect_sorted_rows(soccer.clear_chances(spark, input_dir)) == [
        (1, 2, 1, pytest.approx(8.4))
    ]
    assert collect_sorted_rows(soccer.event_tag_counts(spark, input_dir)) == [
        ("Pass", None, None, 1, 1),
        ("Shot", 5, None, 1, 1),
        ("Shot", 101, "Goal", 3, 2),
    ]
