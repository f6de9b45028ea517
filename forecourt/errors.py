"""Exceptions raised for expected job failures."""


class ForecourtError(Exception):
    """Base class for all errors raised by this package."""


class MissingColumnsError(ForecourtError, ValueError):
    """An input is missing required columns."""


class NoUsableOffersError(ForecourtError, ValueError):
    """No offers remain for training or scoring after validation and trimming."""


class ConcurrentUpdateError(ForecourtError, RuntimeError):
    """Another job published a version while this job was running."""
