"""Exceptions that fail a job before it writes misleading output."""


class PresslakeError(Exception):
    """Base class for errors raised explicitly by this library."""


class MissingInputError(PresslakeError):
    """Raised when a table, upstream stage output or saved model does not exist."""


class InvalidInputError(PresslakeError):
    """Raised when an input exists but is invalid, for example because a column is missing."""
