"""Exceptions that fail a job before it can produce incorrect results."""


class InputError(ValueError):
    """Raised when an input is missing, lacks a required column or is otherwise invalid."""


class OutputError(RuntimeError):
    """Raised when there is no safe output location to write to."""
