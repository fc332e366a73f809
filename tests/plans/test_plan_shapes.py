"""Test physical plan properties that affect performance at scale but not results."""

import re

import pytest

from tests.support.plans import get_physical_plan
from tillworks.operators.slicing import MIN_SLICE_ROWS_KEY, SLICE_COLUMN
from tillworks.plans.registry import discover_batch_jobs
from tillworks.session import settings_applied

JOBS = discover_batch_jobs()


@pytest.fixture
def plan(spark, sample_dir):
    """Yield a function that returns a job's physical plan with auto-broadcast joins disabled."""
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda name, mode="simple": get_physical_plan(
            JOBS[name](spark, sample_dir("sf0.001")), mode
        )


@pytest.mark.parametrize(
    "name",
    [
        "daily_price_series",
        "device_event_sequence",
        "device_sessions",
        "price_at_view",
        "promotion_coverage",
        "running_stock_balance",
    ],
)
def test_deduplication_sorting_and_aggregation_share_one_shuffle(plan, name):
    assert plan(name).count("Exchange") == 1


@pytest.mark.parametrize(
    "name",
    [
        "audience_cube",
        "common_event_paths",
        "crawler_devices",
        "experiment_readout",
        "promotion_views",
        "purchase_funnel",
        "rolling_active_devices",
    ],
)
def test_large_event_log_columns_are_pruned(plan, name):
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan(name, "formatted")))
    assert "event_time" in read_schemas or "event_id" in read_schemas
    assert "url" not in read_schemas and "props" not in read_schemas


@pytest.mark.parametrize(
    "name, condition",
    [
        ("campaign_landings", "StringContains(url,utm_source=)"),
        ("price_at_view", "EqualTo(event_type,product_view)"),
        ("regional_gross_sales", "EqualTo(o_orderstatus,F)"),
        ("search_term_report", "EqualTo(event_type,search)"),
        ("top_products_per_category", "GreaterThan(quantity,0)"),
    ],
)
def test_filters_are_pushed_down(plan, name, condition):
    assert condition in " ".join(
        re.findall(r"PushedFilters: (.*)", plan(name, "formatted"))
    )


@pytest.mark.parametrize(
    "name", ["reconcile_payments", "repeat_purchase_curve", "top_products_per_category"]
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))


def test_pricing_summary_has_no_aggregate_functions_per_order_or_part(plan):
    per_key_aggregates = re.findall(
        r"Aggregate\(keys=\[[^]]*l_(?:order|part)key.*", plan("pricing_summary")
    )
    assert per_key_aggregates and all(
        "functions=[]" in node for node in per_key_aggregates
    )


@pytest.mark.parametrize("name", ["event_property_census", "search_term_report"])
def test_json_is_parsed_in_single_plan_node(plan, name):
    assert (
        sum("from_json" in line for line in plan(name, "formatted").splitlines()) == 1
    )


@pytest.mark.parametrize(
    "name, n_shuffles",
    [("device_event_sequence", 3), ("price_at_view", 3), ("device_sessions", 6)],
)
def test_skew_handling_adds_one_scan_and_few_shuffles(
    spark, sample_dir, name, n_shuffles
):
    with settings_applied(spark, {MIN_SLICE_ROWS_KEY: "50"}):
        result_df = JOBS[name](spark, sample_dir("sf0.01"))
    result_df.toArrow()
    final_plan = get_physical_plan(result_df).partition("\n+- == Initial Plan ==")[0]
    nodes = [line for line in final_plan.splitlines() if "ReusedExchange" not in line]
    assert SLICE_COLUMN in final_plan
    assert sum("FileScan parquet [event_id" in node for node in nodes) == 2
    assert sum("Exchange hashpartitioning" in node for node in nodes) == n_shuffles
