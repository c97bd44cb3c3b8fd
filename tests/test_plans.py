"""Tests for shuffles, column pruning and join strategies in the physical plans."""

import re

import pytest

from tests.support import sample_dir, force_skew_handling
from tillflow.plans.catalog import discover_queries


@pytest.fixture
def plan_of(spark, capsys):
    def explain(query_name: str) -> str:
        discover_queries()[query_name](spark, sample_dir("sf0.001")).explain(
            "formatted"
        )
        return capsys.readouterr().out

    return explain


def count_nodes(plan: str, node_pattern: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_pattern}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("normalize_prices", 0),
        ("decode_transport_orders", 0),
        ("token_counts", 1),
        ("latest_average", 1),
        ("pairing_damage_report", 1),
        ("one_sided_users", 1),
    ],
)
def test_shuffle_count_without_hot_keys(plan_of, name, shuffles):
    assert count_nodes(plan_of(name), "Exchange") == shuffles


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("count_window_average", {"seq", "uid", "price"}),
        ("late_purchases", {"seq", "uid", "event_time"}),
        (
            "cogroup_first_pair",
            {"seq", "arrived_at", "id", "address", "uid", "product"},
        ),
    ],
)
def test_skew_handling_prunes_columns_and_avoids_python_udfs(
    spark, plan_of, name, columns
):
    with force_skew_handling(spark):
        plan = plan_of(name)
    read_schemas = " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert set(re.findall(r"(\w+):", read_schemas)) == columns
    assert count_nodes(plan, "BroadcastHashJoin") == 1
    assert count_nodes(plan, r"\w*(?:Python|Pandas|Cartesian|NestedLoop)\w*") == 0
