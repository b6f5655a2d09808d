"""Exceptions raised by load jobs."""

from collections.abc import Mapping


class LoadError(Exception):
    """Base class for this package's exceptions."""


class SourceError(LoadError):
    """A source is missing, can't be fetched or has an unexpected file format."""


class MissingSourceError(SourceError):
    """A source does not exist or has not been published yet."""


class SchemaError(LoadError):
    """The columns of a file or batch don't match the target schema."""


class InvalidRecordError(LoadError):
    """A strict load encountered records that don't conform to the schema."""


class RowCountError(LoadError):
    """The number of rows written doesn't reconcile with the number of records read."""


class PartialFailure(LoadError):
    """One or more independent jobs failed. The rest ran to completion."""

    def __init__(
        self, failed: Mapping[object, BaseException], finished: Mapping[object, object]
    ):
        self.failed = dict(failed)
        self.finished = dict(finished)
        causes = "; ".join(
            f"{name}: {_summarize_error(error)}" for name, error in failed.items()
        )
        super().__init__(
            f"{len(failed)} of {len(failed) + len(finished)} jobs failed. {causes}"
        )


def _summarize_error(error: BaseException) -> str:
    return str(error).strip().partition("\n")[0] or type(error).__name__
