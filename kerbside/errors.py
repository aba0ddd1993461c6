"""Exceptions that callers can handle."""


class InputError(ValueError):
    """The input is missing a required column or has no valid rows."""


class ModelError(ValueError):
    """A model is incomplete, is too large, has non-finite values, or was fitted with different parameters."""
