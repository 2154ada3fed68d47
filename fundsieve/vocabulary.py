"""Categorical values as they appear in the bank's tables. Strings are always matched exactly."""

# Transaction types used by the detection rules.
CASH_DEPOSIT = "Cash Deposit"
CASH_WITHDRAWAL = "Cash Withdrawal"
CHEQUE_DEPOSIT = "Cheque Deposit"
WIRE_TRANSFER = "Wire Transfer"
CASH_TYPES = (CASH_DEPOSIT, CASH_WITHDRAWAL)
DEPOSIT_TYPES = (CASH_DEPOSIT, CHEQUE_DEPOSIT)
OUTFLOW_TYPES = (WIRE_TRANSFER, CASH_WITHDRAWAL)

# Customer segments for businesses rather than individuals.
BUSINESS_SEGMENTS = ("Small Business", "Commercial")

# Transaction flag reasons.
STRUCTURING = "STRUCTURING"
ROUND_AMOUNT_CASH = "ROUND_AMOUNT_CASH"
HIGH_RISK_JURISDICTION = "HIGH_RISK_JURISDICTION"

# Alert statuses: open, followed by the two analyst dispositions.
UNDER_REVIEW = "Under Review"
CLOSED = "Closed - No Action"
ESCALATED = "Escalated to FINTRAC"

# Risk tiers from lowest to highest. The first three are also the onboarding ratings.
LOW = "Low"
MEDIUM = "Medium"
HIGH = "High"
CRITICAL = "Critical"
RISK_TIERS = (LOW, MEDIUM, HIGH, CRITICAL)

# UI filter value that matches all rows.
ALL = "All"
