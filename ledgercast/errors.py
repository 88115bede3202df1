"""Exceptions for expected job failures. The CLI converts them to a non-zero exit status."""

from collections.abc import Iterable, Mapping


class LedgercastError(Exception):
    """Base class for all expected failures."""


class MissingInputError(LedgercastError):
    """One or more inputs do not exist. The message lists all of them."""

    def __init__(self, names: Iterable[str], location: str):
        self.names = sorted(names)
        super().__init__(f"missing in {location}: {', '.join(self.names)}")


class DataQualityError(LedgercastError):
    """One or more data quality rules failed. ``violations`` maps each failed rule to its violation count."""

    def __init__(self, subject: str, violations: Mapping[str, int]):
        self.violations = dict(violations)
        summary = ", ".join(
            f"{rule} ({count})" for rule, count in sorted(self.violations.items())
        )
        super().__init__(f"{subject} failed its checks: {summary}")


class SchemaMismatchError(LedgercastError):
    """Declared columns, types or feature references do not match the actual schema."""


class PeriodError(LedgercastError):
    """The available months cannot be split into the requested periods."""


class RegistryError(LedgercastError):
    """A model version or alias is not registered."""


class SettingsError(LedgercastError):
    """A setting is unknown, missing or out of range."""


class CommitConflictError(LedgercastError):
    """A concurrent writer committed the same table or document first."""
