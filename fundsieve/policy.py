"""Immutable configuration of the transaction monitoring thresholds."""

from __future__ import annotations

import json
from dataclasses import dataclass, fields
from decimal import Decimal

Number = int | Decimal


@dataclass(frozen=True)
class Policy:
    """Thresholds for detecting suspicious activity. Amounts are in Canadian dollars."""

    # Cash transactions at or above this amount must be reported; structuring stays just below it.
    reporting_threshold: Number = 10_000
    # Screening flags any transaction from this amount up to the reporting threshold.
    near_threshold_floor: Number = 9_000
    # Width of the band below the threshold, and the minimum number of cash transactions in that
    # band for a customer to be a structuring suspect.
    structuring_band: Number = 500
    structuring_min_hits: int = 2
    round_amounts: tuple[Number, ...] = (5_000, 10_000, 15_000, 20_000, 25_000, 50_000)

    high_risk_countries: tuple[str, ...] = ("Cayman Islands", "Panama", "Nigeria")
    # Above this amount a high-risk payment is flagged and an outflow or transfer is traced.
    large_amount: Number = 5_000
    high_value_amount: Number = 10_000

    # Window length in calendar days for velocity, smurfing and rapid movement detection.
    window_days: int = 7
    velocity_min_count: int = 5
    # Minimum fraction of a day's deposits that must flow out to count as rapid movement.
    pass_through_share: Number = Decimal("0.9")

    # IQR multipliers for the outlier fences; the upper is larger because amounts are right-skewed.
    lower_fence: Number = Decimal("1.5")
    upper_fence: Number = 3

    analysts: tuple[str, ...] = ("Analyst A", "Analyst B", "Analyst C")

    # Population Stability Index (PSI) bucket count and severity thresholds.
    psi_buckets: int = 10
    psi_investigate: Number = Decimal("0.1")
    psi_drift: Number = Decimal("0.2")
    psi_critical: Number = Decimal("0.3")

    # Relative change from the baseline that triggers a batch metric alert; None disables the check.
    flag_rate_limit: Number | None = Decimal("0.05")
    structuring_rate_limit: Number | None = Decimal("0.30")
    amount_mean_limit: Number | None = Decimal("0.20")
    hrc_rate_limit: Number | None = None

    def __post_init__(self) -> None:
        for name in ("structuring_min_hits", "window_days", "velocity_min_count"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        if self.psi_buckets < 2:
            raise ValueError("psi_buckets must be at least 2")
        if not self.analysts:
            raise ValueError("analysts must name at least one analyst")

    @classmethod
    def from_json(cls, text: str) -> Policy:
        """Build a policy from a JSON object of settings that override the defaults."""
        overrides = json.loads(text, parse_float=Decimal)
        unknown_keys = sorted(set(overrides) - {field.name for field in fields(cls)})
        if unknown_keys:
            raise ValueError(f"unknown policy settings: {', '.join(unknown_keys)}")
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in overrides.items()}
        )


DEFAULT_POLICY = Policy()
