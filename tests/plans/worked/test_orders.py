"""Tests for the wholesale order reports using small, hand-computed examples."""

from math import inf, nan

from tests.support.compare import assert_same_rows
from tests.support.shop_rows import day, table

ORDER_TABLES = {
    "region": table("r_regionkey r_name", (1, "North")),
    "nation": table("n_nationkey n_name n_regionkey", (1, "Norway", 1)),
    "customer": table(
        "c_custkey c_name c_nationkey", (1, "first", 1), (2, "second", 99)
    ),
    "orders": table(
        "o_orderkey o_custkey o_orderstatus o_orderpriority o_totalprice o_orderdate",
        (1, 1, "F", "1-URGENT"),
        (2, 2, "F", "2-HIGH"),
        (3, 1, "O", "1-URGENT", 0.125, day(3)),
        (4, 1, "O", None, nan, day(2)),
    ),
    "lineitem": table(
        "l_orderkey l_partkey l_returnflag l_quantity l_extendedprice l_discount l_tax",
        (1, 5, "R", 1.0, 10.125, 0.0, 0.0),
        (1, 5, "R", 1.0, 10.125, 0.0, 0.0),
        (1, 6, "R", 1.0, inf, 0.0, 0.0),
        (2, None, "R", 3.0, 100.0, 0.75, 0.5),
    ),
}


def test_gross_sales_rounds_each_line_and_excludes_unmatched_regions(run):
    assert_same_rows(run("regional_gross_sales", **ORDER_TABLES), [("North", 3, 2026)])


def test_pricing_summary_counts_duplicate_lines_and_skips_infinite_prices(run):
    expected = [("R", None, 3, 2, 1, 5.0, 120.25, 45.25, 57.75, 0.25)]
    assert_same_rows(run("pricing_summary", **ORDER_TABLES), expected)


def test_pricing_summary_keeps_null_groups_and_excludes_null_keys_from_distinct_counts(
    run,
):
    lines = table(
        "l_orderkey l_partkey l_returnflag l_linestatus"
        " l_quantity l_extendedprice l_discount l_tax",
        (1, None, None, None, 1.0, 8.0, 0.5, 0.0),
        (None, None, None, None, 1.0, 8.0, 0.0, 0.0),
        (1, 1, "", None, 2.0, 4.0, 0.0, 0.5),
        (1, 1, None, "", 3.0, 2.0, 0.0, 0.0),
        (2, 2, "A", "F", 1.0, None, 0.0, 0.0),
    )
    expected = [
        (None, None, 2, 1, 0, 2.0, 16.0, 12.0, 12.0, 0.25),
        ("", None, 1, 1, 1, 2.0, 4.0, 4.0, 6.0, 0.0),
        (None, "", 1, 1, 1, 3.0, 2.0, 2.0, 2.0, 0.0),
    ]
    assert_same_rows(run("pricing_summary", lineitem=lines), expected)


def test_keeps_customers_without_open_orders(run):
    expected = [(1, "Norway", 2, 13, day(2)), (2, None, 0, 0, None)]
    assert_same_rows(run("customer_open_orders", **ORDER_TABLES), expected)


def test_lists_only_distinct_customers_with_returns_on_urgent_orders(run):
    assert_same_rows(
        run("customers_with_returns", **ORDER_TABLES), [(1, "first", None)]
    )


def test_orders_without_lines_are_listed_unchanged(run):
    expected = [(3, 1, "O", day(3)), (4, 1, "O", day(2))]
    assert_same_rows(run("orders_without_lines", **ORDER_TABLES), expected)
