"""Input validation errors, raised before a job modifies any data."""


class InputError(ValueError):
    """Raised when a job cannot run with the given data or settings."""


class HeaderError(InputError):
    """Raised when a file's header does not match the expected column names."""


class ConstraintError(InputError):
    """Raised when rows to be written violate the target table's constraints."""
