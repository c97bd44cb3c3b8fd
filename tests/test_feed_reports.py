"""Tests for feed recovery and reports, using cases small enough to verify by hand.

Card numbers and malformed messages are synthetic.
"""

from collections import Counter

from tests.support import timestamp_at, append_rows, collect_sorted_rows
from tillflow.plans.ingest.topics import recovered_purchases, topic_silences
from tillflow.plans.orders.history import surplus_orders
from tillflow.plans.orders.shipping import (
    USER_WAIT_TIMEOUT,
    orders_with_timeout,
    user_wait_tradeoff,
)

MICROS_PER_SECOND = 1_000_000


def test_recovers_only_unambiguous_purchases(spark, tmp_path):
    middle_fields = [
        "3, Oak,$2.50,lamp",
        ",$4,x,y",
        "Elm,$1,lamp",
        "Elm,$1,000,lamp",
        "3, Oak,2.50,lamp",
        "Elm,$1,gift card,$5",
        "3, Oak,$2.50,4K TV",
        "3, Oak,$-2.50,lamp",
        "3, Oak, $2 ,lamp",
    ]
    payloads = [
        f"7,1,{fields},2024-01-08T00:00:00Z".encode() for fields in middle_fields
    ]
    payloads += [b"7,1,3, Oak,$2,lamp,2024-02-30T00:00:00Z", None]
    messages = (
        {"seq": seq, "topic": "purchases", "payload": payload}
        for seq, payload in enumerate(payloads)
    )
    append_rows(tmp_path, "topic_messages", messages)
    assert collect_sorted_rows(recovered_purchases(spark, str(tmp_path))) == [
        (0, 7, 1, "3, Oak", "$2.50", "lamp", timestamp_at(0)),
        (1, 7, 1, "", "$4", "x,y", timestamp_at(0)),
        (6, 7, 1, "3, Oak", "$2.50", "4K TV", timestamp_at(0)),
        (7, 7, 1, "3, Oak", "$-2.50", "lamp", timestamp_at(0)),
        (8, 7, 1, "3, Oak", " $2 ", "lamp", timestamp_at(0)),
    ]


def test_topic_silences_reports_gaps_over_ten_seconds_by_end_date(spark, tmp_path):
    arrivals = [("a", second) for second in (-30, 1, 1, 9, 19, 30)] + [("b", 25)]
    messages = (
        {"topic": topic, "arrived_at": timestamp_at(second)}
        for topic, second in arrivals
    )
    append_rows(tmp_path, "topic_messages", messages)
    report = collect_sorted_rows(topic_silences(spark, str(tmp_path)))
    assert report == [
        ("a", timestamp_at(0).date(), 2, 42 * MICROS_PER_SECOND, 31 * MICROS_PER_SECOND)
    ]


def test_surplus_orders_are_split_by_cause(spark, tmp_path):
    purchases = [
        (1, "lamp"),
        (1, "lamp"),
        (1, None),
        (2, "lamp"),
        (3, "lamp"),
        (3, "lamp"),
    ]
    append_rows(
        tmp_path,
        "purchases",
        ({"uid": uid, "product": product} for uid, product in purchases),
    )
    append_rows(tmp_path, "users", ({"id": uid} for uid in (1, 1, 2, None)))
    assert collect_sorted_rows(surplus_orders(spark, str(tmp_path))) == [
        (1, 2, 6, 1, 3)
    ]


def test_user_wait_tradeoff_matches_shipping_stream(spark, awkward_dir):
    status_counts = Counter(
        row.status for row in orders_with_timeout(spark, awkward_dir).collect()
    )
    predicted = user_wait_tradeoff(
        spark, awkward_dir, [USER_WAIT_TIMEOUT.seconds]
    ).first()
    assert predicted.waited == status_counts["waited"] > 0
    assert predicted.expired == status_counts["expired"] > 0
