"""Anti-money-laundering transaction monitoring on Apache Spark."""

from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.session import build_session
from fundsieve.sources.warehouse import Warehouse

__all__ = ["DEFAULT_POLICY", "Policy", "Warehouse", "build_session"]
