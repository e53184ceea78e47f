"""Custom exceptions raised by stationflow jobs."""


class StationflowError(Exception):
    """Base class for all stationflow exceptions."""


class SchemaError(StationflowError):
    """Raised when a table is missing required columns or two tables have mismatched schemas."""


class DataQualityError(StationflowError):
    """Raised when rows fail a data quality check that blocks publishing."""


class NotEnoughDataError(StationflowError):
    """Raised when the input has insufficient data to compute the requested result."""


class AlreadyExistsError(StationflowError):
    """Raised when a destination already exists and must not be overwritten."""


class NotFoundError(StationflowError):
    """Raised when a required table or model has not been published."""
