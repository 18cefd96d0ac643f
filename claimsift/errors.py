"""User-facing exceptions raised by claimsift jobs."""


class ClaimsiftError(Exception):
    """Base class for errors whose message tells the user what to fix."""


class MissingInputError(ClaimsiftError, FileNotFoundError):
    """An input path does not exist or holds no files."""


class InvalidDataError(ClaimsiftError, ValueError):
    """The data is invalid for the requested operation."""


class OutputConflictError(ClaimsiftError):
    """An output folder belongs to another run."""
