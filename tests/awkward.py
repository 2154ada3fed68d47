"""Generator for a small bank dataset covering the edge cases that its schemas allow.

All data is synthetic, including the deliberately malformed CSV and JSON text. Values are sampled
from short lists, so nulls, ties, duplicates and boundary amounts are common.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import date
from decimal import Decimal
from pathlib import Path
from random import Random

from fundsieve.schemas import TRANSACTIONS
from tests.tables import MAX_AMOUNT, day, make_utc_timestamp, write_parquet_file

EDGE_STRINGS = [
    None,
    "",
    " ",
    "é",
    'a,"b"',
    "two\nlines",
    "cr\r\nlf",
    "\\",
    "null",
    "\uffff",
    "😀",
]
CUSTOMER_IDS = [f"C{n:02d}" for n in range(40)] + ["c01", "C01 ", "007", "\uffff", "😀"]
TYPES = ["Cash Deposit"] * 2 + [
    "Cash Withdrawal",
    "Wire Transfer",
    "Cheque Deposit",
    "POS",
]
COUNTRIES = ["Canada", "Canada", "Mexico", "Panama", "Nigeria", "Cayman Islands"]
REASONS = ["STRUCTURING", "ROUND_AMOUNT_CASH", "HIGH_RISK_JURISDICTION", None, ""]
STATUSES = ["Under Review", "Closed - No Action", "Escalated to FINTRAC"]
ANALYSTS = ["Analyst A", "Analyst B", "Analyst C"]
EDGE_AMOUNTS = "-7.05 0 0.01 1000 5000 5000.01 9000 9499.99 9500 9999.99 10000 10000.01 25000".split()
EDGE_DAYS = [
    None,
    date(1, 1, 9),
    date.max,
    *map(day, (0, 1, 91, 92, 182, 183, 366, 367, 368)),
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    """Generate all of the bank's tables and write them to ``folder`` as Parquet."""
    for name, rows in _BankDataGenerator(seed).tables().items():
        write_parquet_file(folder / f"{name}.parquet", name, rows)


class _BankDataGenerator(Random):
    def tables(self) -> dict[str, list[dict]]:
        transactions = self.with_copies(
            [self.transaction(self.randrange(2500)) for _ in range(1500)]
        )
        batches = [row for batch_id in range(1, 7) for row in self.batch(batch_id)]
        return {
            "bank_customers": [
                self.customer(customer_id) for customer_id in CUSTOMER_IDS + ["idle"]
            ],
            "bank_transactions": transactions,
            "aml_alerts": [
                self.alert(n, self.choice(transactions)) for n in range(400)
            ],
            "alert_updates": self.with_copies([self.update(n) for n in range(300)]),
            "txn_feed": self.with_copies([self.feed_row(n) for n in range(2300, 2900)]),
            "incoming_batches": batches,
            "batch_manifests": [
                {"batch_id": n, "declared_rows": 30} for n in (1, 1, 2, 2, 3, 5, 5, 9)
            ],
            "csv_lines": [
                {"line_no": n % 50 + 1, "raw_line": self.csv_line()} for n in range(400)
            ],
            "json_assets": [self.asset() for _ in range(60)],
            "customer_transfers": self.with_copies(
                [self.transfer(n) for n in range(220)]
            ),
            "screen_requests": [self.request() for _ in range(40)],
        }

    def mostly(self, common_values: list, edge_values: list = EDGE_STRINGS):
        return self.choice(common_values if self.random() < 0.85 else edge_values)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def amount(self) -> Decimal | None:
        edge_amount = Decimal(self.choice(EDGE_AMOUNTS))
        outliers = [None, edge_amount * 1000] * 10 + [MAX_AMOUNT, -MAX_AMOUNT]
        return self.mostly(
            [edge_amount, Decimal(self.randrange(1_200_000)) / 100], outliers
        )

    def date(self) -> date | None:
        return self.mostly(
            [day(self.randint(1, 366)), day(self.randint(175, 190))], EDGE_DAYS
        )

    def customer_id(self) -> str | None:
        return self.mostly(
            ["C01", *self.choices(CUSTOMER_IDS, k=2)], [None, "", "nobody"]
        )

    def flag(self) -> bool | None:
        return self.mostly([True, False], [None])

    def customer(self, customer_id: str | None) -> dict:
        return {
            "customer_id": customer_id,
            "segment": self.mostly(["Retail", "Commercial"]),
            "country_of_origin": self.mostly(COUNTRIES),
            "account_opened": self.date(),
            "is_pep": self.flag(),
            "risk_rating": self.mostly(["Low", "Medium", "High"]),
            "monthly_income_est": self.choice([None, -1, 0, 4000, 9000, 2**62 + 1]),
        }

    def unscreened(self, number: int) -> dict:
        return {
            "transaction_id": f"TXN{number}",
            "customer_id": self.customer_id(),
            "transaction_date": self.date(),
            "transaction_type": self.mostly(TYPES),
            "channel": self.mostly(["ATM", "Branch"]),
            "amount_cad": self.amount(),
            "counterparty_country": self.mostly(COUNTRIES),
        }

    def transaction(self, number: int) -> dict:
        flags = {"is_flagged": self.flag(), "flag_reason": self.mostly(REASONS)}
        return self.unscreened(number) | flags

    def alert(self, number: int, transaction: dict) -> dict:
        return {
            "alert_id": f"ALT{number}",
            "transaction_id": self.mostly(
                [transaction["transaction_id"]], ["lost", "TXN1"]
            ),
            "customer_id": self.mostly(
                [transaction["customer_id"]], [self.customer_id()]
            ),
            "alert_date": self.mostly([transaction["transaction_date"]], EDGE_DAYS),
            "flag_reason": self.mostly(REASONS),
            "amount_cad": self.mostly([transaction["amount_cad"]], [self.amount()]),
            "status": self.mostly(STATUSES),
            "assigned_to": self.mostly(ANALYSTS),
        }

    def update(self, update_id: int) -> dict:
        return {
            "update_id": update_id,
            "alert_id": f"ALT{self.randrange(330, 420)}",
            "changed_at": make_utc_timestamp(self.randint(367, 369)),
            "status": self.mostly([None, *STATUSES]),
            "assigned_to": self.mostly([None, *ANALYSTS]),
            "note_text": self.choice(EDGE_STRINGS),
        }

    def feed_row(self, number: int) -> dict:
        posted_day = self.randint(370, 390)
        txn_date = self.mostly(
            [day(posted_day - days_late) for days_late in (-1, 0, 0, 1, 5, 30, 31)],
            [None],
        )
        time_fields = {
            "transaction_date": txn_date,
            "posted_at": make_utc_timestamp(posted_day, self.choice([0, 23])),
        }
        return self.unscreened(number) | time_fields

    def batch(self, batch_id: int) -> list[dict]:
        rows = [self.transaction(n) | {"batch_id": batch_id} for n in range(60)]
        invalid_dates = [
            None,
            "",
            "2025-02-30",
            "2025-3-3",
            " 2025-03-03",
            "2025-03-03\n",
            "03/03/2025",
        ]
        for row in rows:
            row["transaction_date"] = "2025-03-03"
            if batch_id <= 3:
                row |= {
                    "amount_cad": self.randint(1, 20_000),
                    "transaction_type": "POS",
                }
            else:
                row["transaction_date"] = self.mostly(["2024-02-29"], invalid_dates)
                row["transaction_id"] = self.mostly(
                    [row["transaction_id"]], [None, "TXN1"]
                )
        return rows

    def csv_line(self) -> str:
        row = self.transaction(self.randrange(300))
        row["amount_cad"] = self.mostly(
            [row["amount_cad"]], ["1e3", "1.", ".5", " 5", "1.234", "٣"]
        )
        row["is_flagged"] = self.mostly(
            ["True", "false", "TRUE"], ["yes", "1", " true"]
        )
        row["transaction_id"] = self.mostly([row["transaction_id"]], [None])
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.DictWriter(buffer, TRANSACTIONS.names, quoting=quoting).writerow(row)
        text = buffer.getvalue().removesuffix("\r\n")
        return self.mostly([text], ["", f"{text},", text[:20], f'"{text}', f'x"{text}'])

    def asset(self) -> dict:
        dataset = self.choice(["customers", "transactions", "alerts"])
        make_record = {
            "customers": lambda: self.customer(self.customer_id()),
            "transactions": lambda: self.transaction(1),
            "alerts": lambda: self.alert(1, self.transaction(1)),
        }[dataset]
        records = [
            make_record() | {"extra": {"tags": ["]}"]}}
            for _ in range(self.randrange(12))
        ]
        text = json.dumps(
            records,
            indent=self.choice([None, 1]),
            default=lambda value: (
                float(value) if isinstance(value, Decimal) else str(value)
            ),
        )
        invalid_payloads = [
            None,
            "",
            "null",
            "{}",
            "[1]",
            "[null]",
            text[:-1],
            f"{text} x",
            f"[{text}]",
        ]
        return {
            "dataset": self.mostly([dataset], ["other"]),
            "json_text": self.mostly([text], invalid_payloads),
        }

    def transfer(self, transfer_id: int) -> dict:
        accounts = CUSTOMER_IDS + [f"X{n}" for n in range(20)] + [None, ""]
        return {
            "transfer_id": transfer_id,
            "from_customer_id": self.choice(accounts),
            "to_customer_id": self.choice(accounts),
            "transfer_date": self.date(),
            "amount_cad": self.amount(),
        }

    def request(self) -> dict:
        return {
            "date_from": self.choice([None, self.date()]),
            "date_to": self.choice([None, self.date()]),
            "flagged_only": self.flag(),
            "min_amount": self.choice([None, self.amount()]),
            "transaction_type": self.mostly([None, "All", "All", *TYPES]),
            "page_no": self.choice([None, -1, 0, 0, 1, 3, 2**31 - 1]),
            "page_size": self.choice([None, -5, 0, 1, 7, 100, 500]),
        }
