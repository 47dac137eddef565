"""Exceptions that fail a job before it can publish incorrect or partial results."""

from collections.abc import Sequence


class CohortWatchError(Exception):
    """Base class for all cohortwatch exceptions."""


class MissingColumnsError(CohortWatchError):
    """Raised when an input is missing required columns."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(f"missing required columns: {', '.join(columns)}")
        self.columns = tuple(columns)


class MissingArtifactError(CohortWatchError):
    """Raised when an artifact expected from an upstream job is missing."""

    def __init__(self, location: str, artifacts: Sequence[str]):
        super().__init__(f"missing in {location}: {', '.join(artifacts)}")
        self.artifacts = tuple(artifacts)


class UntrainableDataError(CohortWatchError):
    """Raised when the training data has no labels, no features or only one class."""


class SizeLimitError(CohortWatchError):
    """Raised when a result that must fit in a single process exceeds its size limit."""


class StoreError(CohortWatchError):
    """Raised when a table cannot be written safely or is missing rows that were just written."""
