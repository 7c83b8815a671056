"""Exception types that callers can catch individually."""


class KentroError(Exception):
    """Base class of the errors raised by this library."""


class MalformedInputError(KentroError):
    """Raised in strict mode when a line does not match the expected file format."""


class EmptyModelError(KentroError):
    """Raised when a job requires at least one centroid but the model is empty."""


class ModelTooLargeError(KentroError):
    """Raised when a centroid list is too large for an in-memory operation."""


class ConvergenceError(KentroError):
    """Raised when an algorithm that is expected to converge exceeds its iteration limit."""


class OutputExistsError(KentroError):
    """Raised when the output directory already exists and the job does not overwrite results."""
