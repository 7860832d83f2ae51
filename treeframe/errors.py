"""Exceptions raised for invalid input."""


class InputError(ValueError):
    """Base class for errors caused by invalid input."""


class SchemaError(InputError):
    """A header or domain table does not define a valid training schema."""


class InvalidRowsError(InputError):
    """Training in strict mode found rows with missing or undeclared values."""


class MalformedTreeError(InputError):
    """A node table does not contain the nodes required by its splits."""
