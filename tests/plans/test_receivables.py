from datetime import date

import pytest

from tests.support.compare import assert_same_rows
from tests.support.shop_rows import day, purchase, table
from tests.support.tables import write_tables
from tillworks.plans.payments.receivables import (
    ReconciliationError,
    close_monthly_receivables,
)

PURCHASES = [
    purchase(1, 0, account_id=7, total_cents=100),
    purchase(2, 40, total_cents=50),
]
PAYMENTS = table(
    "payment_id purchase_id kind amount_cents paid_at received_at",
    (1, 1, "capture", 30, day(30), day(32)),
    (1, 1, "capture", 30, day(30), day(61)),
    (2, 2, "capture", 80, day(95), day(95)),
    (3, 1, "refund", 30, day(70), day(70)),
)
JANUARY, FEBRUARY, APRIL = (date(2024, month, 1) for month in (1, 2, 4))
STATEMENTS = [
    (7, JANUARY, 0, 100, 0, 100, 100, 0, 0, 0),
    (7, FEBRUARY, 100, 0, 30, 70, 0, 70, 0, 0),
    (7, APRIL, 70, 0, 0, 70, 0, 0, 70, 0),
    (None, FEBRUARY, 0, 50, 0, 50, 50, 0, 0, 0),
    (None, APRIL, 50, 0, 80, -30, 0, 0, 0, -30),
]


@pytest.fixture
def close(spark, tmp_path):
    def run_close(purchases, **options):
        data_dir = write_tables(tmp_path, purchases=purchases, payments=PAYMENTS)
        return close_monthly_receivables(spark, data_dir, f"{data_dir}/out", **options)

    return run_close


def test_late_payment_posts_to_later_month_without_rewriting_closed_partitions(close):
    january_df = close(PURCHASES, through=JANUARY)
    assert_same_rows(january_df, STATEMENTS[:1])
    all_months_df = close(PURCHASES)
    assert_same_rows(all_months_df, STATEMENTS)
    january_files = {
        path for path in all_months_df.inputFiles() if "month_start=2024-01" in path
    }
    assert january_files == set(january_df.inputFiles())


def test_changed_purchase_in_closed_month_blocks_next_close(close):
    close(PURCHASES, through=JANUARY)
    with pytest.raises(ReconciliationError, match="2024-02-01"):
        close([PURCHASES[0] | {"total_cents": 101}, PURCHASES[1]])
    assert_same_rows(close(PURCHASES, through=JANUARY), STATEMENTS[:1])
