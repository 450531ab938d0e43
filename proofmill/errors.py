"""Exceptions raised by the library."""


class DataQualityError(ValueError):
    """Raised when data fails a quality check required for publishing."""


class MissingDecoderError(RuntimeError):
    """Raised when no installed decoder supports a valid image's format or size."""


class ThrottledError(OSError):
    """Raised when a host throttles a request. `retry_after` is the requested delay in seconds, if provided."""

    def __init__(self, message: str = "the host is throttling", retry_after: float = 0):
        super().__init__(message)
        self.retry_after = retry_after
