"""Check jobs whose exact results are hard to express in SQL against pure Python references."""

import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise
from math import log
from statistics import fmean

import numpy as np
import pytest

from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.graphs import find_connected_components, solve_pagerank
from tests.support.plain_json import carrier_scan, parse_json_object, json_type
from tests.support.tables import (
    earliest_payment_notices,
    deduplicate_rows,
    read_table_rows,
    write_tables,
)
from tillworks.plans.accounts.identity import identity_groups
from tillworks.plans.catalogue.search import search_catalogue
from tillworks.plans.expected import expected_sql
from tillworks.plans.ingest.carrier_scans import load_carrier_csv, load_carrier_json
from tillworks.plans.payments.rings import payment_rings
from tillworks.plans.quality.profiles import event_property_census
from tillworks.plans.shipping.transit import order_to_door_times, parcel_transit_times
from tillworks.plans.traffic.interest import product_pagerank, search_term_report


@pytest.fixture
def events(any_dir):
    return deduplicate_rows(read_table_rows(any_dir, "shop_events"), "event_id")


def test_load_carrier_json(spark, any_dir):
    expected = [
        (line["line_id"], *carrier_scan(line["raw_line"]))
        for line in read_table_rows(any_dir, "carrier_feed")
        if line["file_name"].endswith(".jsonl") and line["raw_line"]
    ]
    assert_same_rows(load_carrier_json(spark, any_dir), expected)


def test_event_property_census(spark, any_dir, events):
    received_times = defaultdict(list)
    for event in events:
        props = parse_json_object(event["props"])
        if props is None and event["props"] is not None:
            received_times[event["event_type"], None, "invalid"].append(
                event["received_at"]
            )
        for key, value in (props or {}).items():
            received_times[event["event_type"], key, json_type(value)].append(
                event["received_at"]
            )
    expected = [
        (*key, len(times), min(times), max(times))
        for key, times in received_times.items()
    ]
    assert_same_rows(event_property_census(spark, any_dir), expected)


def test_search_term_report(spark, any_dir, events):
    devices = defaultdict(list)
    hits = defaultdict(list)
    for event in events:
        props = parse_json_object(event["props"]) or {}
        if event["event_type"] == "search" and isinstance(props.get("q"), str):
            term = re.sub(r"[ \t\r\n]+", " ", props["q"]).strip(" ").lower()
            devices[term].append(event["device_id"])
            if json_type(props.get("hits")) == "number":
                hits[term].append(props["hits"])
    mean_hits = {term: fmean(hit_counts) for term, hit_counts in hits.items()}
    expected = [
        (term, len(ids), len(set(ids)), hits[term].count(0), mean_hits.get(term))
        for term, ids in devices.items()
        if term
    ]
    assert_same_rows(search_term_report(spark, any_dir), expected)


def test_identity_groups(spark, any_dir, events):
    edges = [(("device", event["device_id"]),) * 2 for event in events] + [
        (("device", event["device_id"]), ("account", event["account_id"]))
        for event in events
        if event["account_id"] is not None
    ]
    expected = []
    for group in find_connected_components(edges):
        devices = [node_id for kind, node_id in group if kind == "device"]
        summary = (min(devices), len(devices), len(group) - len(devices))
        expected += [(device, *summary) for device in devices]
    assert_same_rows(identity_groups(spark, any_dir), expected)


def test_payment_rings(spark, any_dir):
    purchases = {
        row["purchase_id"]: row for row in read_table_rows(any_dir, "purchases")
    }
    edges = []
    declines = Counter()
    chargebacks = Counter()
    for payment in earliest_payment_notices(read_table_rows(any_dir, "payments")):
        attempt = purchases.get(payment["purchase_id"], {}) | payment
        account = attempt.get("account_id")
        if account is not None and attempt["kind"] in ("capture", "decline"):
            identifiers = [(name, attempt[name]) for name in ("card_ref", "device_id")]
            edges += [
                (account, identifier)
                for identifier in identifiers
                if identifier[1] is not None
            ]
            declines[account] += attempt["kind"] == "decline"
            chargebacks[account] += attempt["chargeback"] == 1
    expected = []
    for ring in find_connected_components(edges):
        accounts = [member for member in ring if isinstance(member, int)]
        summary = (min(accounts), len(accounts), len(ring) - len(accounts))
        if len(accounts) > 1:
            expected += [
                (key, *summary, declines[key], chargebacks[key]) for key in accounts
            ]
    assert expected
    assert_same_rows(payment_rings(spark, any_dir), expected)


@pytest.fixture
def parcels(any_dir):
    """Map each tracking number to its earliest scan time per status."""
    scans = [
        row[1:4]
        for row in collect_rows(run_sql(expected_sql(load_carrier_csv), any_dir))
    ] + [
        carrier_scan(line["raw_line"])[:3]
        for line in read_table_rows(any_dir, "carrier_feed")
        if line["file_name"].endswith(".jsonl")
    ]
    parcels = defaultdict(dict)
    for tracking_no, time, status in sorted(scan for scan in scans if scan[0]):
        parcels[tracking_no].setdefault(status, time)
    return parcels


def test_order_to_door_times(spark, any_dir, parcels):
    pick_times = defaultdict(list)
    tracking_nos = defaultdict(set)
    expected = []
    for move in read_table_rows(any_dir, "stock_moves"):
        if move["kind"] == "pick" and move["units"] > 0:
            pick_times[move["purchase_id"]].append(move["moved_at"])
    for shipment in read_table_rows(any_dir, "shipments"):
        tracking_nos[shipment["purchase_id"]] |= {
            (shipment["tracking_no"] or "").strip(" ")
        } - {""}
    for purchase in read_table_rows(any_dir, "purchases"):
        purchase_id, placed_at = purchase["purchase_id"], purchase["placed_at"]
        delivery_times = [
            parcels[tracking_no].get("delivered")
            for tracking_no in tracking_nos[purchase_id]
        ]
        picked_at = max(pick_times[purchase_id], default=None)
        delivered_at = (
            max(delivery_times, default=None) if all(delivery_times) else None
        )
        intervals = [
            (placed_at, picked_at),
            (picked_at, delivered_at),
            (placed_at, delivered_at),
        ]
        hours = [
            start and end and (end - start) / timedelta(hours=1)
            for start, end in intervals
        ]
        counts = len(delivery_times), sum(map(bool, delivery_times))
        if purchase["status"] != "cancelled":
            expected.append(
                (purchase_id, placed_at, picked_at, delivered_at, *counts, *hours)
            )
    assert any(row[3] for row in expected)
    assert_same_rows(order_to_door_times(spark, any_dir), expected)


def test_search_catalogue(spark, any_dir, events):
    def count_terms(*texts):
        return Counter(re.findall(r"[^\W_]+", " ".join(filter(None, texts)).lower()))

    products = {
        row["product_id"]: count_terms(row["title"], row["brand"], *row["tags"] or [])
        for row in read_table_rows(any_dir, "products")
    }
    doc_freqs = Counter(term for term_freqs in products.values() for term in term_freqs)
    mean_length = fmean(term_freqs.total() for term_freqs in products.values())

    def bm25_score(term, term_freqs):
        idf = log(1 + (len(products) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        return (
            idf
            * 2.2
            * term_freqs[term]
            / (term_freqs[term] + 0.3 + 0.9 * term_freqs.total() / mean_length)
        )

    searches = (
        parse_json_object(e["props"]) or {}
        for e in events
        if e["event_type"] == "search"
    )
    expected = []
    for query_terms in {
        frozenset(count_terms(s["q"])) for s in searches if isinstance(s.get("q"), str)
    }:
        scores = {
            product: sum(bm25_score(term, term_freqs) for term in query_terms)
            for product, term_freqs in products.items()
            if query_terms and query_terms <= term_freqs.keys()
        }
        top_products = sorted(
            scores, key=lambda product: (-round(scores[product], 6), product)
        )[:10]
        expected += [
            (" ".join(sorted(query_terms)), rank, p, scores[p])
            for rank, p in enumerate(top_products, 1)
        ]
    assert_same_rows(search_catalogue(spark, any_dir), expected)


def test_parcel_transit_times(spark, any_dir, parcels):
    parcels_by_week = defaultdict(list)
    for parcel in parcels.values():
        if collected_at := parcel.get("collected"):
            parcels_by_week[
                collected_at.date() - timedelta(collected_at.weekday())
            ].append(parcel)
    expected = []
    for week, week_parcels in parcels_by_week.items():
        hours = [
            int((parcel["delivered"] - parcel["collected"]).total_seconds()) / 3600
            for parcel in week_parcels
            if "delivered" in parcel and parcel["delivered"] >= parcel["collected"]
        ]
        percentiles = np.percentile(hours, [50, 90]).tolist() if hours else [None, None]
        n_failed = sum("failed" in parcel for parcel in week_parcels)
        expected.append((week, len(week_parcels), len(hours), n_failed, *percentiles))
    assert_same_rows(parcel_transit_times(spark, any_dir), expected)


def test_parcel_transit_times_combines_csv_and_json_scans(spark, tmp_path):
    lines = [
        ("a.csv", "P1,2024-03-04 10:00:00,collected,,,"),
        ("a.csv", "P1,2024-03-04 12:00:00,Failed,,,"),
        (
            "a.jsonl",
            '{"tracking_no":"P1","status":"delivered","epoch_ms":1709632800000}',
        ),
        ("a.csv", "P2,2024-03-06 10:00:00,collected,,,"),
        ("a.csv", "P2,2024-03-05 10:00:00,delivered,,,"),
        ("a.csv", "P3,2024-03-05 10:00:00,delivered,,,"),
    ]
    feed = [{"file_name": name, "raw_line": line} for name, line in lines * 2]
    result = parcel_transit_times(spark, write_tables(tmp_path, carrier_feed=feed))
    assert_same_rows(result, [(date(2024, 3, 4), 2, 1, 1, 24.0, 24.0)])


def test_product_pagerank(spark, any_dir, events):
    views = sorted(
        (
            event["device_id"],
            event["event_time"],
            event["event_id"],
            event["product_id"],
        )
        for event in events
        if event["event_type"] == "product_view" and event["product_id"] is not None
    )
    weights = Counter(
        (source, target)
        for (device, time, _, source), (next_device, next_time, _, target) in pairwise(
            views
        )
        if device == next_device
        and source != target
        and next_time - time <= timedelta(minutes=30)
    )
    result = collect_rows(product_pagerank(spark, any_dir))
    scores = {product: score for product, _, score in result}
    assert scores == pytest.approx(solve_pagerank(weights), rel=1e-3)
    out_weights = Counter(source for source, _ in weights.elements())
    assert Counter({product: weight for product, weight, _ in result}) == out_weights
