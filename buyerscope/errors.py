"""Exceptions for errors that callers can handle."""


class BuyerscopeError(Exception):
    """Base class for buyerscope exceptions."""


class ConfigurationError(BuyerscopeError):
    """Raised when a setting is unknown, missing or out of range."""


class DataQualityError(BuyerscopeError):
    """Raised in strict mode when rows violate a data quality rule."""

    def __init__(self, rule: str, violations: int):
        super().__init__(f"quality rule '{rule}' failed for {violations} row(s)")
        self.rule = rule
        self.violations = violations


class TableNotFoundError(BuyerscopeError):
    """Raised when an input table does not exist."""

    def __init__(self, path: str):
        super().__init__(f"there is no table at {path}")


class MissingColumnsError(BuyerscopeError):
    """Raised when an input is missing required columns."""


class ModelNotFoundError(BuyerscopeError):
    """Raised when no saved model is available for scoring."""
