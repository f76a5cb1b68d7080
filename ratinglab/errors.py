"""Custom exceptions raised by ratinglab jobs."""


class DataCheckError(ValueError):
    """A table violates a constraint that downstream stages rely on."""


class TooLargeError(ValueError):
    """The input exceeds an operator's size limit."""


class ConvergenceError(RuntimeError):
    """An iterative job did not reach its tolerance within the allowed number of iterations."""


class StorageError(RuntimeError):
    """A file could not be read from storage. This does not imply that its content is invalid."""
