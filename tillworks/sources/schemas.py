"""Declared schemas of the source tables.

Timestamps are TIMESTAMP_NTZ in UTC. Monetary amounts in the shop's own tables are in cents.
"""

SCHEMAS = {
    # Clickstream event log. Rows with the same event_id are exact duplicates.
    "shop_events": """
        event_id BIGINT, event_time TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, device_id BIGINT,
        account_id BIGINT, event_type STRING, product_id BIGINT, url STRING, load_ms INT,
        client STRUCT<platform: STRING, version: STRING, country: STRING>,
        experiments ARRAY<STRUCT<name: STRING, arm: STRING>>, props STRING""",
    # A snapshot with one row per account.
    "accounts": """
        account_id BIGINT, email STRING, country STRING, tier STRING, time_zone STRING,
        referred_by BIGINT, created_at TIMESTAMP_NTZ""",
    # CDC records since the snapshot. Rows with the same change_id are exact duplicates.
    "account_updates": """
        change_id BIGINT, account_id BIGINT, op STRING, changed_at TIMESTAMP_NTZ,
        received_at TIMESTAMP_NTZ, email STRING, country STRING, tier STRING""",
    "categories": "category_id BIGINT, parent_id BIGINT, name STRING",
    "products": """
        product_id BIGINT, title STRING, brand STRING, category_id BIGINT, tags ARRAY<STRING>,
        box STRUCT<length_mm: INT, width_mm: INT, height_mm: INT, weight_g: INT>,
        description STRING, listed_at TIMESTAMP_NTZ""",
    # A price is valid until the product's next price change; null means withdrawn from sale.
    "price_changes": """
        price_id BIGINT, product_id BIGINT, valid_from TIMESTAMP_NTZ, price_cents BIGINT""",
    "promotions": """
        promo_id BIGINT, product_id BIGINT, starts_at TIMESTAMP_NTZ, ends_at TIMESTAMP_NTZ,
        percent_off INT""",
    "purchases": """
        purchase_id BIGINT, placed_at TIMESTAMP_NTZ, account_id BIGINT, device_id BIGINT,
        channel STRING, status STRING, ship_country STRING, total_cents BIGINT""",
    "purchase_lines": """
        purchase_id BIGINT, line_no INT, product_id BIGINT, quantity INT, unit_cents BIGINT""",
    # Payment provider notifications. Delivery is at-least-once, so duplicates can occur.
    "payments": """
        payment_id BIGINT, purchase_id BIGINT, paid_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ,
        kind STRING, pay_method STRING, amount_cents BIGINT, card_ref STRING,
        card_country STRING, chargeback INT""",
    # Warehouse inventory ledger. Rows with the same move_id are exact duplicates.
    "stock_moves": """
        move_id BIGINT, moved_at TIMESTAMP_NTZ, warehouse STRING, product_id BIGINT, kind STRING,
        units INT, unit_cost_cents BIGINT, purchase_id BIGINT""",
    "carrier_feed": "line_id BIGINT, file_name STRING, received_at TIMESTAMP_NTZ, raw_line STRING",
    # Shipping labels: a many-to-many mapping between purchases and carrier tracking numbers.
    "shipments": """
        shipment_id BIGINT, purchase_id BIGINT, tracking_no STRING, labelled_at TIMESTAMP_NTZ""",
    # Wholesale order tables.
    "region": "r_regionkey INT, r_name STRING",
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "customer": """
        c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING""",
    "orders": """
        o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE,
        o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING""",
    "lineitem": """
        l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT,
        l_quantity DOUBLE, l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE,
        l_returnflag STRING, l_linestatus STRING, l_shipdate TIMESTAMP_NTZ""",
    # Application telemetry.
    "events": """
        event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE,
        props STRING""",
}
