"""Custom exceptions raised by Tillwatch jobs."""


class TillwatchError(Exception):
    """Base class for errors with a user-facing message."""


class InputError(TillwatchError, ValueError):
    """An input or setting is invalid."""


class MissingInputError(InputError):
    """An input or one of its required columns is missing."""


class ModelError(TillwatchError):
    """A saved model is missing or unreadable."""


class StepError(TillwatchError):
    """A required pipeline step failed."""
