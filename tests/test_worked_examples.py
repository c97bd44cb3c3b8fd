"""Tests against hand-computed results. Users, card numbers and malformed lines are synthetic."""

from datetime import timedelta

import pytest

from tests.support import timestamp_at, append_rows, collect_sorted_rows, write_lines
from tillflow.plans.accounts.records import user_address_history
from tillflow.plans.accounts.reports import weekly_buyer_cohorts
from tillflow.plans.ingest.csv_files import scan_csv
from tillflow.plans.orders.audit import worker_publish_latency
from tillflow.plans.orders.history import (
    cogroup_first_pair,
    delivery_manifests,
    join_users_purchases,
)
from tillflow.plans.orders.service import order_service_first_pair
from tillflow.plans.products.revenue import sliding_product_revenue
from tillflow.plans.spend.history import averages_upsert
from tillflow.plans.spend.live import (
    every_fifth_product_history,
    moving_purchase_average,
    spend_spike_alerts,
)
from tillflow.plans.text.windows import top_lines_per_window
from tillflow.records import PURCHASE
from tillflow.sinks.rejects import RejectedRowError

MINUTE, DAY = 60, 86_400

# Arrival order per account. Each label is a user record's address (u*) or a purchase's product (p*).
ARRIVAL_ORDER_BY_UID = {
    1: "u p1 p2 p3",
    2: "p1 p2 u p3",
    3: "u1 p1 u2",
    4: "u",
    5: "p1",
}
MESSAGE_TEMPLATES = {
    "users": "{},a,b,c,d,e,{}",
    "purchases": "{},7,bill,$1,{},2024-01-08T00:00:00Z",
}


@pytest.fixture(scope="module")
def arrivals_dir(tmp_path_factory) -> str:
    """Write the arrivals as table rows and topic messages. Account 2 gets `seq` values 20 to 23."""
    data_dir = tmp_path_factory.mktemp("arrivals")
    for uid, labels in ARRIVAL_ORDER_BY_UID.items():
        for index, label in enumerate(labels.split()):
            row = {
                "seq": 10 * uid + index,
                "arrived_at": timestamp_at(10 * uid + index),
            }
            topic = "users" if label[0] == "u" else "purchases"
            append_rows(
                data_dir,
                topic,
                [{**row, "id": uid, "uid": uid, "address": label, "product": label}],
            )
            message = {
                **row,
                "topic": topic,
                "payload": MESSAGE_TEMPLATES[topic].format(uid, label).encode(),
            }
            append_rows(data_dir, "topic_messages", [message])
    return str(data_dir)


def make_purchases(uid: int, *amounts: float | str) -> list[dict]:
    return [{"uid": uid, "price": f"${amount}"} for amount in amounts]


@pytest.mark.parametrize("query", [cogroup_first_pair, order_service_first_pair])
def test_first_pair_is_reemitted_on_each_subsequent_arrival(spark, arrivals_dir, query):
    orders_df = query(spark, arrivals_dir)
    assert collect_sorted_rows(
        orders_df.select("trigger_seq", "uid", "address", "product")
    ) == [
        (11, 1, "u", "p1"),
        (12, 1, "u", "p1"),
        (13, 1, "u", "p1"),
        (22, 2, "u", "p1"),
        (23, 2, "u", "p1"),
        (31, 3, "u1", "p1"),
        (32, 3, "u1", "p1"),
    ]


def test_user_record_precedes_purchase_with_same_timestamp(spark, feed):
    feed("purchases", {"uid": 1, "product": None}, {"uid": 1, "product": "b"})
    orders_df = cogroup_first_pair(spark, feed("users", {"id": 1, "address": None}))
    assert collect_sorted_rows(orders_df) == [
        ("purchase", seq, 1, None, None, timestamp_at(0)) for seq in (0, 1)
    ]


def test_join_returns_all_user_purchase_pairs_per_uid(spark, arrivals_dir):
    assert collect_sorted_rows(join_users_purchases(spark, arrivals_dir)) == [
        (10, 11, 1, "u", "p1", timestamp_at(11)),
        (10, 12, 1, "u", "p2", timestamp_at(12)),
        (10, 13, 1, "u", "p3", timestamp_at(13)),
        (22, 20, 2, "u", "p1", timestamp_at(22)),
        (22, 21, 2, "u", "p2", timestamp_at(22)),
        (22, 23, 2, "u", "p3", timestamp_at(23)),
        (30, 31, 3, "u1", "p1", timestamp_at(31)),
        (32, 31, 3, "u2", "p1", timestamp_at(32)),
    ]


def test_upserts_average_of_latest_complete_count_window(spark, feed):
    feed("averages", {"uid": 1, "average": 9.0}, {"uid": 3, "average": None})
    data_dir = feed(
        "purchases",
        *make_purchases(1, *range(1, 26)),
        *make_purchases(2, *[4] * 10),
        *make_purchases(3, *[4] * 9),
    )
    assert collect_sorted_rows(averages_upsert(spark, data_dir)) == [
        (1, 15.5, "updated"),
        (2, 4.0, "inserted"),
        (3, None, "kept"),
    ]


def test_moving_average_uses_last_ten_valid_amounts(spark, feed):
    data_dir = feed(
        "purchases",
        *make_purchases(1, *range(1, 11), "free", 11),
        *make_purchases(2, 7),
    )
    assert collect_sorted_rows(moving_purchase_average(spark, data_dir)) == [
        (9, 1, 5.5),
        (11, 1, 6.5),
    ]


def test_spike_alert_fires_above_three_times_latest_average(spark, feed):
    feed("averages", {"uid": 1, "average": 1.0})
    data_dir = feed(
        "purchases", *make_purchases(1, 3, 9, *[1] * 8, 6, 7), *make_purchases(2, 1, 99)
    )
    assert collect_sorted_rows(spend_spike_alerts(spark, data_dir)) == [
        (2, 1, 9.0, 1.0),
        (12, 1, 7.0, 2.0),
    ]


def test_top_product_tie_is_broken_by_first_to_reach_count(spark, feed):
    data_dir = feed(
        "purchases", *({"uid": 1, "product": product} for product in "babacccdccx")
    )
    summaries = collect_sorted_rows(every_fifth_product_history(spark, data_dir))
    assert summaries == [(1, 5, 4, 3, "b", 2), (1, 10, 9, 4, "c", 5)]


def test_ranks_top_lines_per_window(spark, feed):
    lines = [
        *({"line": line} for line in "ddcba"),
        {"line": "a", "arrived_at": timestamp_at(20)},
    ]
    assert collect_sorted_rows(
        top_lines_per_window(spark, feed("name_lines", *lines))
    ) == [
        (timestamp_at(0), 1, "d", 2),
        (timestamp_at(0), 2, "a", 1),
        (timestamp_at(0), 3, "b", 1),
        (timestamp_at(20), 1, "a", 1),
    ]


def test_sale_is_counted_in_four_sliding_windows(spark, feed):
    sales = [(0, "$2"), (45 * MINUTE, "$3")]
    data_dir = feed(
        "purchases",
        *(
            {"product": "a", "arrived_at": timestamp_at(t), "price": p}
            for t, p in sales
        ),
    )
    revenue_df = sliding_product_revenue(spark, data_dir).select(
        "window_start", "purchases", "revenue"
    )
    totals = [(1, 2.0)] * 3 + [(2, 5.0)] + [(1, 3.0)] * 3
    window_starts = (timestamp_at(minutes * MINUTE) for minutes in range(-45, 46, 15))
    assert collect_sorted_rows(revenue_df) == [
        (start, *total) for start, total in zip(window_starts, totals)
    ]


def test_address_history_adds_version_only_when_address_changes(spark, feed):
    records = (
        {"id": 1, "address": address, "arrived_at": timestamp_at(n)}
        for n, address in enumerate("aaba")
    )
    assert collect_sorted_rows(
        user_address_history(spark, feed("users", *records))
    ) == [
        (1, 1, "a", timestamp_at(0), timestamp_at(2)),
        (1, 2, "b", timestamp_at(2), timestamp_at(3)),
        (1, 3, "a", timestamp_at(3), None),
    ]


def test_delivery_manifests_group_purchases_by_day_and_address(spark, feed):
    for address, time in [("old", 5), ("new", 20)]:
        feed("users", {"id": 1, "address": address, "arrived_at": timestamp_at(time)})
    purchases = [(1, "early"), (5, "b"), (6, "a"), (7, "b"), (20, "c"), (DAY, "d")]
    data_dir = feed(
        "purchases",
        *(
            {"uid": 1, "arrived_at": timestamp_at(t), "product": p}
            for t, p in purchases
        ),
    )
    assert collect_sorted_rows(delivery_manifests(spark, data_dir)) == [
        (timestamp_at(0).date(), 1, "new", 1, ["c"]),
        (timestamp_at(0).date(), 1, "old", 3, ["a", "b"]),
        (timestamp_at(DAY).date(), 1, "new", 1, ["d"]),
    ]


def test_cohort_activity_is_aggregated_by_week(spark, feed):
    feed(
        "users",
        {"id": 1},
        {"id": 2},
        {"id": 3},
        {"id": 1, "arrived_at": timestamp_at(8 * DAY)},
    )
    purchases = [(1, 0, "$1"), (1, 6, "$2"), (2, 3, "$4"), (2, 7, "$8"), (9, 0, "$16")]
    rows = (
        {"uid": uid, "event_time": timestamp_at(day * DAY), "price": price}
        for uid, day, price in purchases
    )
    cohorts = collect_sorted_rows(weekly_buyer_cohorts(spark, feed("purchases", *rows)))
    assert cohorts == [
        (timestamp_at(0).date(), 0, 3, 2, 7.0),
        (timestamp_at(0).date(), 1, 3, 1, 8.0),
    ]


def test_audit_record_is_matched_to_first_delivery_of_next_order(spark, feed):
    def format_timestamp(second: float) -> str:
        return timestamp_at(second).isoformat().replace("+00:00", "Z")

    audit_lines = (
        f'"logTimestamp": "{format_timestamp(t)}", "uid": 1, "product": a, }}'
        for t in (0, 0, 1, 3.5, 9)
    )
    feed("audit_lines", *({"worker": "w", "line": line} for line in audit_lines))
    deliveries = [("a", 1, 7), ("a", 1, 3), ("b", 0, 0), ("a", 2, 2), ("a", 5, 5)]
    orders = (
        {
            "payload": f"1,x,{p},{format_timestamp(t)}".encode(),
            "arrived_at": timestamp_at(a),
        }
        for p, t, a in deliveries
    )
    data_dir = feed(
        "topic_messages", *({"topic": "transportOrders", **order} for order in orders)
    )
    assert collect_sorted_rows(worker_publish_latency(spark, data_dir)) == [
        ("w", timestamp_at(0).date(), 4, 2, 2.5e6, 3e6)
    ]
    assert (
        worker_publish_latency(spark, data_dir, timedelta(seconds=2)).first().traced
        == 3
    )


def test_scan_csv_parses_typed_records_and_rejects_malformed_lines(spark, tmp_path):
    lines = [
        '+07,1,"3, Oak",$2,"a ""b""",2024-01-08T00:00:01Z',
        "8,2,,free,,1704672000",
        "uid,card,address,price,product,time",
        '9,3,"open,$2,a,1704672000',
        "9,3,short",
        "9,3,Elm,$2,a,2024-02-30T00:00:00Z",
    ]
    source_path = write_lines(tmp_path / "p.csv", lines)
    rejects_path = str(tmp_path / "bad")
    assert collect_sorted_rows(
        scan_csv(spark, source_path, PURCHASE, rejects_path)
    ) == [
        (7, 1, "3, Oak", "$2", 'a "b"', timestamp_at(1)),
        (8, 2, "", "free", "", timestamp_at(0)),
    ]
    reasons = ["bad_integer", "bad_quoting", "field_count", "bad_time"]
    rejected_df = spark.read.parquet(rejects_path).select("line", "reason")
    assert collect_sorted_rows(rejected_df) == sorted(zip(lines[2:], reasons))
    with pytest.raises(RejectedRowError):
        scan_csv(spark, source_path, PURCHASE, strict=True)
