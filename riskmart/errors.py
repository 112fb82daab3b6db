"""Custom exceptions raised by jobs."""


class MissingSourceError(FileNotFoundError):
    """A required source extract has not been delivered."""


class DataCheckError(RuntimeError):
    """A job's output failed a data quality check that downstream steps rely on."""


class UntrainableError(RuntimeError):
    """A model cannot be trained on the labelled loans, for example because they all have the same label."""
