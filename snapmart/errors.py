"""Exceptions raised when a job cannot run or publish."""


class SnapmartError(Exception):
    """Base class for all errors that this package raises intentionally."""


class MissingInputError(SnapmartError):
    """An input file, directory or table does not exist."""


class ValidationError(SnapmartError):
    """Newly written tables violated a constraint or did not reconcile with their source."""


class IncompleteDataError(SnapmartError):
    """A job would have had to skip a file or, in strict mode, quarantine any data."""


class PublishConflictError(SnapmartError):
    """A concurrent job replaced a table while this one was preparing its own version of it."""


def reconcile(**counts: int) -> None:
    """Raise ``ValidationError`` unless all the named counts are equal."""
    if len(set(counts.values())) > 1:
        details = ", ".join(f"{name} = {count:,}" for name, count in counts.items())
        raise ValidationError(f"Row counts do not reconcile: {details}")
