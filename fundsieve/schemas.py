"""Explicit schemas for the jobs' input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
SCORE = DecimalType(4, 1)


def record(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by ``columns`` as nullable fields."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


CUSTOMERS = record(
    customer_id=TEXT,
    segment=TEXT,
    country_of_origin=TEXT,
    account_opened=DATE,
    is_pep=BOOLEAN,
    risk_rating=TEXT,
    monthly_income_est=BIGINT,
)

UNSCREENED_TRANSACTIONS = record(
    transaction_id=TEXT,
    customer_id=TEXT,
    transaction_date=DATE,
    transaction_type=TEXT,
    channel=TEXT,
    amount_cad=MONEY,
    counterparty_country=TEXT,
)

TRANSACTIONS = record(*UNSCREENED_TRANSACTIONS, is_flagged=BOOLEAN, flag_reason=TEXT)

FEED = record(*UNSCREENED_TRANSACTIONS, posted_at=TIMESTAMP)

ALERTS = record(
    alert_id=TEXT,
    transaction_id=TEXT,
    customer_id=TEXT,
    alert_date=DATE,
    flag_reason=TEXT,
    amount_cad=MONEY,
    status=TEXT,
    assigned_to=TEXT,
)

ALERT_UPDATES = record(
    update_id=BIGINT,
    alert_id=TEXT,
    changed_at=TIMESTAMP,
    status=TEXT,
    assigned_to=TEXT,
    note_text=TEXT,
)

# Batch dates stay as raw strings so that the data quality checks can detect unparseable values.
BATCHES = record(
    batch_id=BIGINT,
    **{field.name: field.dataType for field in TRANSACTIONS}
    | {"transaction_date": TEXT},
)

MANIFESTS = record(
    manifest_id=BIGINT,
    batch_id=BIGINT,
    sender=TEXT,
    sent_at=TIMESTAMP,
    declared_rows=BIGINT,
)

CSV_LINES = record(line_id=BIGINT, file_name=TEXT, line_no=INT, raw_line=TEXT)

JSON_ASSETS = record(asset_id=BIGINT, dataset=TEXT, json_text=TEXT)

TRANSFERS = record(
    transfer_id=BIGINT,
    from_customer_id=TEXT,
    to_customer_id=TEXT,
    transfer_date=DATE,
    amount_cad=MONEY,
)

SCREEN_REQUESTS = record(
    request_id=BIGINT,
    date_from=DATE,
    date_to=DATE,
    flagged_only=BOOLEAN,
    min_amount=MONEY,
    transaction_type=TEXT,
    page_no=INT,
    page_size=INT,
)

RISK_SCORES = record(
    *CUSTOMERS,
    total_txns=BIGINT,
    flagged_txns=BIGINT,
    total_amount=MONEY_TOTAL,
    hrc_txn_count=BIGINT,
    escalations=BIGINT,
    score_base=INT,
    score_pep=INT,
    score_behaviour=DOUBLE,
    score_jurisdiction=INT,
    score_escalations=INT,
    composite_risk_score=SCORE,
    risk_tier=TEXT,
)

# Schemas of the three base tables, keyed by the dataset name used in exports, JSON files and SQL.
BASE_DATASETS = {"customers": CUSTOMERS, "transactions": TRANSACTIONS, "alerts": ALERTS}
