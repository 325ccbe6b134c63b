"""Exceptions raised to avoid returning incomplete results."""


class BadLineError(ValueError):
    """Raised when a line cannot be parsed in strict mode."""


class NotConvergedError(RuntimeError):
    """Raised when an iterative algorithm reaches its iteration limit without converging."""
