from datetime import date, datetime

import pytest

from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.tables import create_df
from tillworks.cli import STREAM_JOBS, main
from tillworks.plans.accounts.master_data import build_account_history
from tillworks.plans.expected import expected_sql
from tillworks.plans.registry import discover_batch_jobs
from tillworks.sources.feeds import Feed


def test_list_describes_every_job(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == 2 * (
        len(discover_batch_jobs()) + len(STREAM_JOBS)
    )


def test_run_commits_table_and_saves_result(spark, odd_dir, tmp_path):
    path_args = [
        "--data",
        odd_dir,
        "--out",
        f"{tmp_path}/out",
        "--save",
        f"{tmp_path}/result",
    ]
    main(["run", "build_account_history", *path_args])
    saved_df = spark.read.parquet(f"{tmp_path}/result")
    assert_matches_sql(saved_df, expected_sql(build_account_history), odd_dir)
    assert (tmp_path / "out/account_history/commits").is_dir()


def test_run_forwards_job_parameters(spark, odd_dir, tmp_path):
    command = [
        "run",
        "daily_price_series",
        "--data",
        odd_dir,
        "--save",
        f"{tmp_path}/result",
    ]
    main([*command, "--set", "period=2024-03-09,2024-03-10"])
    days_df = spark.read.parquet(f"{tmp_path}/result").select("price_day").distinct()
    assert_same_rows(days_df, [(date(2024, 3, 9),), (date(2024, 3, 10),)])
    with pytest.raises(SystemExit, match="no parameter days"):
        main([*command, "--set", "days=2"])


def test_run_rejects_out_dir_for_job_without_stored_tables(spark, odd_dir, tmp_path):
    with pytest.raises(SystemExit, match="--save"):
        main(["run", "top_orders", "--data", odd_dir, "--out", str(tmp_path)])


def test_stream_reads_landing_directory(spark, tmp_path, capsys):
    timestamp = datetime(2024, 1, 1)
    payment = {"payment_id": 4711, "paid_at": timestamp, "received_at": timestamp}
    feed = Feed.of_rows(spark, f"{tmp_path}/feeds/payments", "payments")
    feed.deliver(create_df(spark, "payments", [payment, payment]))
    main(
        [
            "stream",
            "unique_payments",
            "--feeds",
            f"{tmp_path}/feeds",
            "--out",
            f"{tmp_path}/out",
        ]
    )
    assert capsys.readouterr().out.count("4711") == 1
