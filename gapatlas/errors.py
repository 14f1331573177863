"""Exceptions raised for missing or invalid job inputs."""


class GapAtlasError(Exception):
    """Base class for this package's exceptions."""


class MissingTableError(GapAtlasError):
    """A required table does not exist."""


class SchemaError(GapAtlasError):
    """A table or file is missing a required column or has an unexpected one."""


class QualityError(GapAtlasError):
    """A data quality check failed in a run that requires all checks to pass."""
