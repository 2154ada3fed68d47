"""Exceptions raised when a job's input validation or output reconciliation fails."""


class InputError(ValueError):
    """Raised when an input is missing or does not have the expected structure."""


class VerificationError(RuntimeError):
    """Raised when a job's written output does not reconcile with its input."""
