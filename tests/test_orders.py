"""How the shared order steps spread large feeds over tasks, seen in their plans."""

from __future__ import annotations

import pytest

from tillroll.operators import baskets, orders
from tillroll.sources.feeds import read_feed


@pytest.fixture()
def feeds(spark, sf0001):
    return {name: read_feed(spark, sf0001, name) for name in ("order_headers", "order_items", "menu_items")}


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_versions_are_sorted_only_after_they_are_dealt_by_order(feeds, capsys):
    text = plan(orders.current_orders(feeds["order_headers"]), capsys)
    assert "Sort [" not in text[text.index("Exchange"):]


def test_lines_are_collapsed_and_totalled_after_one_exchange(feeds, capsys):
    text = plan(orders.line_totals(feeds["order_items"]), capsys)
    assert text.count("Exchange") == 1
    assert "HashAggregate" not in text[text.index("Exchange"):]


def test_pairs_are_counted_without_python(feeds, capsys):
    assert "InPandas" not in plan(baskets.item_pair_affinity(*feeds.values()), capsys)
