"""Custom exceptions raised by jobs."""


class SchemaError(ValueError):
    """A declared column is missing from an input table or has the wrong type."""


class NotConvergedError(RuntimeError):
    """An iterative solver reached its iteration limit without converging."""


class TooManyIdsError(OverflowError):
    """The number of ids exceeds the range of a 32-bit index."""
