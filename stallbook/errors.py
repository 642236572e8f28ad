"""Exception and warning types."""


class StallbookError(Exception):
    """Base class for data errors that abort a job."""


class NoDataError(StallbookError):
    """A required input is missing or empty."""


class LoadRejectedError(StallbookError):
    """A batch was rejected by the Silver load. Nothing was written."""


class ConstraintViolationError(StallbookError):
    """Rows violate the target table's constraints. The table is left unchanged."""


class TooManyGroupsError(StallbookError):
    """An aggregation result that must fit in a single process exceeds its size limit."""


class ModelWarning(UserWarning):
    """A model was fitted, but deviates from its specification."""
