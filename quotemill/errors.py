"""Custom exceptions raised by quotemill jobs."""


class QuotemillError(Exception):
    """Base class for all quotemill exceptions."""


class BadInputError(QuotemillError):
    """The input failed a validation rule that the job was asked to enforce. Not retryable."""


class MissingDataError(QuotemillError):
    """A required dataset does not exist."""


class ConcurrentWriteError(QuotemillError):
    """Another writer committed to the table first. No changes from the failed write are visible."""
