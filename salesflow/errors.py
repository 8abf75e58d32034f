"""Custom exceptions raised by salesflow jobs."""


class SalesflowError(Exception):
    """Base class for all salesflow errors."""


class MissingColumnsError(SalesflowError):
    """Raised when an input is missing a column required by its schema."""


class BatchRejectedError(SalesflowError):
    """Raised when a batch violates a fact table constraint. No rows are loaded."""


class IncompleteWriteError(SalesflowError):
    """Raised when a target does not contain the rows that were written to it."""
