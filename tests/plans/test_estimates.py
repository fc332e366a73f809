"""Test that approximate aggregations stay within their error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import read_table_rows
from tillworks.plans.traffic.audience import approx_device_reach, approx_heavy_hitters
from tillworks.plans.traffic.health import approx_load_quantiles


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def data_dir(request, sample_dir, odd_dir):
    """Return the edge-case dataset or the largest sample (sketches are exact on smaller ones)."""
    return odd_dir if request.param == "odd" else sample_dir(request.param)


@pytest.fixture(scope="module")
def events(data_dir):
    null_client = dict.fromkeys(["platform", "version", "country"])
    return [
        event | (event["client"] or null_client)
        for event in read_table_rows(data_dir, "shop_events")
    ]


def test_device_reach_is_within_five_percent(spark, data_dir, events):
    days, devices = defaultdict(set), defaultdict(set)
    for event in events:
        day = event["event_time"].date()
        period_starts = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
        }
        for grain, start in period_starts.items():
            days[grain, start, event["country"]].add(day)
            devices[grain, start, event["country"]].add(event["device_id"])

    result = collect_rows(approx_device_reach(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in result], [(*key, len(dates)) for key, dates in days.items()]
    )
    for row in result:
        exact = len(devices[row[:3]])
        assert row[4] >= 1 and abs(row[4] - exact) <= max(0.05 * exact, 2)


def test_load_quantiles_are_within_rank_error_bound(spark, data_dir, events):
    load_times = defaultdict(list)
    for event in events:
        if event["load_ms"] is not None and event["load_ms"] >= 0:
            load_times[event["platform"], event["version"]].append(event["load_ms"])

    result = collect_rows(approx_load_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in result], [(*key, len(ms)) for key, ms in load_times.items()]
    )
    for platform, version, _, *estimates in result:
        values = np.array(load_times[platform, version])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            assert estimate in values
            assert (
                (values < estimate).mean() - 0.002
                <= quantile
                <= (values <= estimate).mean() + 0.002
            )


def test_heavy_hitters_match_exact_counts_above_threshold(spark, data_dir, events):
    expected = []
    for column in ["device_id", "account_id", "product_id"]:
        counts = Counter(event[column] for event in events if event[column] is not None)
        total = counts.total()
        expected += [
            (column, value, n, total) for value, n in counts.items() if n * 200 >= total
        ]
    assert_same_rows(approx_heavy_hitters(spark, data_dir), expected)
