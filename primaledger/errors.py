"""Exceptions that abort a job before it modifies its target."""


class InputError(Exception):
    """Raised when the input is missing or contains no usable data."""
