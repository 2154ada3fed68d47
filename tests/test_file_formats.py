"""Tests for CSV and JSON I/O. The malformed files and lines are synthetic test data."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal
from random import Random

import pytest

from fundsieve import Warehouse
from fundsieve.errors import InputError
from fundsieve.schemas import CUSTOMERS, TRANSACTIONS
from fundsieve.sources.csv_files import read_csv_inferred, read_csv_typed, write_csv
from fundsieve.sources.csv_lines import parse_transaction_lines
from fundsieve.sources.json_files import (
    get_asset_records,
    parse_assets,
    read_json_tables,
    rejected_assets,
)
from tests.comparison import assert_rows_equal
from tests.tables import MAX_AMOUNT

VALID_CSV_LINE = "T1,C1,2023-05-01,POS,ATM,12.5,Canada,TRUE,"


def test_missing_table_error_includes_name(spark, tmp_path):
    with pytest.raises(InputError, match="bank_customers"):
        Warehouse(spark, str(tmp_path)).table("bank_customers")


@pytest.mark.parametrize("read", [read_csv_typed, read_csv_inferred])
def test_csv_round_trip_preserves_arbitrary_text(spark, make, folder, read):
    rng = Random(1)

    def make_random_text() -> str:
        return "".join(rng.choices("a ,\"'\\\r\n\t\0#é😀\ufeff", k=rng.randint(1, 5)))

    transactions_df = make.transactions(
        *(
            {
                "transaction_id": make_random_text(),
                "channel": make_random_text(),
                "flag_reason": make_random_text(),
            }
            for _ in range(500)
        ),
        {
            "amount_cad": MAX_AMOUNT,
            "transaction_date": date(1, 1, 1),
            "channel": "x" * 100_000,
        },
        dict.fromkeys(TRANSACTIONS.names),
    )
    write_csv(transactions_df.repartition(3), folder, "transactions")
    assert_rows_equal(
        read(spark, folder, "transactions", TRANSACTIONS), transactions_df
    )


def test_schema_inference_preserves_strings_resembling_other_types(spark, make, folder):
    ambiguous_fields = {
        "segment": "true",
        "country_of_origin": "2024-01-01",
        "risk_rating": "1e3",
    }
    customers_df = make.customers(
        {"customer_id": "007", "monthly_income_est": 2**63 - 1, **ambiguous_fields},
        {"customer_id": "010", "is_pep": None, **ambiguous_fields},
    )
    write_csv(customers_df, folder, "customers")
    result_df = read_csv_inferred(spark, folder, "customers", CUSTOMERS)
    assert result_df.dtypes == customers_df.dtypes
    assert_rows_equal(result_df, customers_df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["unix", "windows"])
def test_schema_inference_resolves_external_csv_columns_by_name(
    spark, tmp_path, line_end
):
    lines = [
        ",".join(["note", *reversed(CUSTOMERS.names)]),
        "hi,900,Low,True,2020-01-02,Peru,Retail,C1",
    ]
    (tmp_path / "customers.csv").write_bytes(line_end.join([*lines, ""]).encode())
    result_df = read_csv_inferred(spark, str(tmp_path), "customers", CUSTOMERS)
    assert_rows_equal(
        result_df, [("C1", "Retail", "Peru", date(2020, 1, 2), True, "Low", 900)]
    )


def test_missing_column_or_dataset_error_includes_name(spark, make, folder):
    write_csv(make.customers({}).drop("is_pep"), folder, "customers")
    with pytest.raises(InputError, match="is_pep"):
        read_csv_inferred(spark, folder, "customers", CUSTOMERS)
    with pytest.raises(InputError, match="transactions"):
        read_csv_typed(spark, folder, "transactions", TRANSACTIONS)


def test_reports_first_validation_error_per_line(make):
    expected_errors = {
        VALID_CSV_LINE: None,
        '"T1","C1","2023-05-01","POS","a,""b""","1","","",""': None,
        VALID_CSV_LINE.replace("ATM", '"' + 'x""' * 50_000 + '"'): None,
        "": "malformed",
        VALID_CSV_LINE + ",": "malformed",
        VALID_CSV_LINE.replace("ATM", 'A"TM'): "malformed",
        VALID_CSV_LINE.replace("ATM", '"ATM" '): "malformed",
        VALID_CSV_LINE + '"': "malformed",
        '"",C1,never,,ATM,0,Canada,,': "missing_id",
        "T1,C1,2023-02-29,,ATM,0,Canada,,": "bad_date",
        "T1,C1,2023-05-01,,ATM,0.00,Canada,,": "bad_amount",
        VALID_CSV_LINE.replace("12.5", "1" * 17): "bad_amount",
        VALID_CSV_LINE.replace("12.5", "+12.5"): "bad_amount",
        VALID_CSV_LINE.replace("POS", ""): "missing_type",
    }
    lines_df = make.table(
        "csv_lines",
        {"line_no": 1, "raw_line": "header"},
        *({"raw_line": line} for line in expected_errors),
    )
    assert_rows_equal(
        parse_transaction_lines(lines_df).select("raw_line", "fault"),
        expected_errors.items(),
    )


def test_fields_are_unquoted_and_typed_but_not_trimmed(make):
    line = 'T1, C1 ,2023-05-01,POS,"a,""b""",012.5,"",yes,""""'
    parsed_df = parse_transaction_lines(make.table("csv_lines", {"raw_line": line}))
    assert_rows_equal(
        parsed_df.select(*TRANSACTIONS.names),
        [
            (
                "T1",
                " C1 ",
                date(2023, 5, 1),
                "POS",
                'a,"b"',
                Decimal("12.5"),
                None,
                None,
                '"',
            )
        ],
    )


def test_accepts_only_well_formed_json_arrays_of_objects(make):
    valid_payloads = ["[]", " [ {} ]\n", '[{"extra": {"deep": ["]"]}}, {}]']
    invalid_payloads = [
        None,
        "",
        "null",
        "{}",
        "[{}",
        "[{},]",
        "[{}] x",
        "[{}][]",
        "[{}, 1]",
        "[null]",
        "[{'a': 1}]",
    ]
    invalid_payloads += ['[{}], "more": []', '[{}], "complete": true}']
    invalid_payloads += ["[{}],null]", "[{}],null] junk", '[{}],[{"_seal":""}]]']
    parsed_df = parse_assets(
        make.table(
            "json_assets",
            *({"json_text": text} for text in valid_payloads + invalid_payloads),
        )
    )
    records_df = get_asset_records(parsed_df, "transactions")
    assert_rows_equal(
        records_df.select("asset_id", "record_no"), [(2, 1), (3, 1), (3, 2)]
    )
    assert rejected_assets(parsed_df).count() == len(invalid_payloads)


def test_json_type_mismatch_nulls_only_the_affected_field(make):
    json_text = """[
        {"transaction_id": "\\u00e9", "amount_cad": 9999999999999999.99, "flag_reason": ""},
        {"transaction_id": "b", "amount_cad": "12.5", "is_flagged": "true", "flag_reason": 7},
        {"transaction_id": "c", "amount_cad": 1e2, "is_flagged": true,
         "transaction_date": "2024-1-5"},
        {"transaction_id": "d", "amount_cad": 1e30, "is_flagged": 1, "flag_reason": {"a": 1}},
        {"Transaction_ID": "e", "amount_cad": [1], "transaction_date": "2024-01-05"}
    ]"""
    records_df = get_asset_records(
        parse_assets(make.table("json_assets", {"json_text": json_text})),
        "transactions",
    )
    assert_rows_equal(
        records_df.select(
            "transaction_id",
            "amount_cad",
            "is_flagged",
            "flag_reason",
            "transaction_date",
        ),
        [
            ("é", MAX_AMOUNT, None, "", None),
            ("b", None, None, None, None),
            ("c", 100, True, None, None),
            ("d", None, None, None, None),
            (None, None, None, None, date(2024, 1, 5)),
        ],
    )


def test_reads_tables_from_json_arrays_or_json_lines(spark, tmp_path):
    (tmp_path / "customers.json").write_text(
        json.dumps([{"customer_id": "C1"}] * 2, indent=2)
    )
    (tmp_path / "transactions.jsonl").write_text(
        '{"amount_cad": 1.5}\n{"amount_cad": 2}\n'
    )
    with pytest.raises(InputError, match="alerts"):
        read_json_tables(spark, str(tmp_path))
    (tmp_path / "alerts.json").write_text("[]")
    tables = read_json_tables(spark, str(tmp_path))
    assert_rows_equal(tables.customers.select("customer_id"), [("C1",), ("C1",)])
    assert_rows_equal(tables.transactions.select("amount_cad"), [(1.5,), (2,)])
    assert tables.alerts.isEmpty()
