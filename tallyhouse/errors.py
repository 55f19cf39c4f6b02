"""Exceptions that abort a job without publishing anything."""


class WarehouseError(Exception):
    """Base class for all table and data errors raised by the library."""


class MissingTableError(WarehouseError):
    """A required input table is missing from the directory."""


class DataQualityError(WarehouseError):
    """The data violates a quality rule enforced by the job."""


class ConcurrentChangeError(WarehouseError):
    """A concurrent job published the same table first. Retry the job."""


class StreamResetError(WarehouseError):
    """A stream tried to update aggregates that were written by a different stream."""
