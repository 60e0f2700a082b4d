"""Exceptions for job failures that require user action."""


class JobError(Exception):
    """Base class for this library's exceptions."""


class MissingInputError(JobError):
    """A required file, column, season or model does not exist."""


class ValidationError(JobError):
    """A table failed validation and was not published."""


class WriteConflictError(JobError):
    """A concurrent job modified a table while this job was preparing a write."""
