"""Exceptions that callers can handle."""


class LabelgroveError(ValueError):
    """Base class for errors raised by this library."""


class InputError(LabelgroveError):
    """Raised when an input cannot be read or does not match the expected schema."""


class NoTrainingRowsError(LabelgroveError):
    """Raised when the training set is empty."""

    def __init__(self, message: str = "there are no rows to train on") -> None:
        super().__init__(message)


class NotConvergedError(LabelgroveError):
    """Raised when a solver reaches its iteration limit without converging."""


class NoModelError(LabelgroveError):
    """Raised when scoring is requested but the model table contains no model."""


class TooLargeError(LabelgroveError):
    """Raised when data that must fit in memory, such as the list of classes, exceeds its size limit."""
