"""Exceptions raised to prevent data loss or incorrect results."""


class RejectedInputError(RuntimeError):
    """Raised when a load quarantines input in strict mode."""


class CatalogIntegrityError(RuntimeError):
    """Raised when a catalog is empty or contains a null, a duplicate key or a dangling reference."""


class IncompletePackingError(RuntimeError):
    """Raised when a landing folder contains files that could not be packed."""


class InterruptedWriteError(RuntimeError):
    """Raised when a table is missing folders because a write has not completed."""
