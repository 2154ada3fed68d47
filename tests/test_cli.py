"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from fundsieve.cli import build_parser, main
from tests.comparison import assert_rows_equal
from tests.tables import amounts, make_cash_deposits, write_parquet_file

pytestmark = pytest.mark.usefixtures("spark")


def test_options_are_typed_and_can_be_unset():
    cli_args = (
        "--min-amount 7.5 --date-from 2024-02-03 --date-to none --no-flagged-only"
    )
    options = build_parser().parse_args(
        ["filter_transactions", "in", *cli_args.split()]
    )
    assert (options.min_amount, options.date_from) == (Decimal("7.5"), date(2024, 2, 3))
    assert (options.date_to, options.flagged_only) == (None, False)
    options = build_parser().parse_args(
        "alert_latency_run in --pause-seconds 0.5".split()
    )
    assert options.pause_seconds == 0.5


@pytest.mark.parametrize(
    "line", ["no_such_query in", "filter_transactions in --min-amount much"]
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit):
        build_parser().parse_args(line.split())


def test_query_uses_policy_file_and_saves_result(spark, tmp_path, folder):
    write_parquet_file(
        tmp_path / "bank_transactions.parquet",
        "bank_transactions",
        make_cash_deposits(9100, 9200),
    )
    policy_path = tmp_path / "policy.json"
    policy_path.write_text('{"structuring_band": 1000}')
    assert (
        main(
            [
                "detect_structuring",
                str(tmp_path),
                "--policy",
                str(policy_path),
                "--save",
                folder,
            ]
        )
        == 0
    )
    assert_rows_equal(spark.read.parquet(folder), [("C1", 2, 18300, 9150)])


def test_results_are_sorted_for_display(tmp_path, capsys):
    rows = make_cash_deposits(9600, 9600, customer_id="fewer") + make_cash_deposits(
        9600, 9600, 9600, customer_id="most"
    )
    write_parquet_file(
        tmp_path / "bank_transactions.parquet", "bank_transactions", rows
    )
    assert main(["detect_structuring", str(tmp_path), "--show", "1"]) == 0
    stdout = capsys.readouterr().out
    assert "most" in stdout and "fewer" not in stdout


def test_missing_input_exits_with_error_message(tmp_path, capsys):
    assert main(["drift_monitor_run", str(tmp_path)]) == 1
    assert "table incoming_batches was not found" in capsys.readouterr().err


def test_setting_one_filter_does_not_enable_others(spark, tmp_path, folder):
    write_parquet_file(
        tmp_path / "bank_transactions.parquet",
        "bank_transactions",
        amounts(99, 100, 101),
    )
    cli_args = [
        "filter_transactions",
        str(tmp_path),
        *"--min-amount 100 --page 1 --size 1".split(),
    ]
    assert main([*cli_args, "--save", folder]) == 0
    page_df = spark.read.parquet(folder).select(
        "total", "total_pages", "row_no", "amount_cad"
    )
    assert_rows_equal(page_df, [(2, 2, 2, 101)])


def test_dates_are_checked_against_today(spark, tmp_path, folder):
    rows = [{"transaction_date": date.today() + timedelta(days)} for days in (-2, 0, 2)]
    write_parquet_file(
        tmp_path / "bank_transactions.parquet", "bank_transactions", rows
    )
    write_parquet_file(tmp_path / "bank_customers.parquet", "bank_customers", [{}])
    assert main(["quality_issues", str(tmp_path), "--save", folder]) == 0
    assert_rows_equal(
        spark.read.parquet(folder), [("Future-dated transactions", 1, "Medium")]
    )


def test_baseline_drift_and_validation_commands_read_csv_export(
    spark, tmp_path, folder, capsys
):
    tables = {
        "bank_customers": [{}],
        "bank_transactions": amounts(5, 7),
        "aml_alerts": [],
    }
    for name, rows in tables.items():
        write_parquet_file(tmp_path / f"{name}.parquet", name, rows)
    export_args = [folder, "--from-export"]
    baseline_args = ["--baseline-dir", str(tmp_path / "baseline")]

    assert main(["baseline_set_run", *export_args, *baseline_args]) == 1
    assert "CSV dataset transactions was not found" in capsys.readouterr().err
    assert main(["export_csv_datasets", str(tmp_path), "--out-dir", folder]) == 0
    assert main(["baseline_set_run", *export_args, *baseline_args]) == 0
    assert (
        main(
            [
                "drift_monitor_run",
                *export_args,
                *baseline_args,
                "--save",
                str(tmp_path / "verdict"),
            ]
        )
        == 0
    )
    drift_report_df = spark.read.parquet(str(tmp_path / "verdict"))
    assert_rows_equal(
        drift_report_df.select("total_records", "healthy", "baseline_records"),
        [(2, True, 2)],
    )

    assert main(["validate_dataset", *export_args, "--expected-rows", "2"]) == 0
    assert main(["validate_dataset", *export_args, "--expected-rows", "3"]) == 1
    assert capsys.readouterr().err.endswith("failed assertions: count_ok\n")
