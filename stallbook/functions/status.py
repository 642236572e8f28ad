"""Order status classification: strict matching for the daily tables, lenient matching for the dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPLETED = "completed"

# The statuses that the dashboard shows as cancelled, and the labels of its two groups.
CANCELLED_STATUSES = (
    "cancelled",
    "canceled",
    "annulée",
    "annulee",
    "cancel",
    "refunded",
    "rejected",
)
CANCELLED_LABEL = "Commandes annulées"
VALIDATED_LABEL = "Commandes validées"

_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]*"
_CANCELLED_PATTERN = rf"(?iu)^{_WHITESPACE_PATTERN}(?:{'|'.join(CANCELLED_STATUSES)}){_WHITESPACE_PATTERN}\z"


def is_completed(status_col: str = "status") -> Column:
    """Check whether the order counts toward revenue. The match is case- and whitespace-sensitive."""
    return F.col(status_col) == COMPLETED


def is_cancelled(status_col: str = "status") -> Column:
    """Check whether the status is in `CANCELLED_STATUSES`, ignoring case and surrounding whitespace."""
    return F.col(status_col).rlike(_CANCELLED_PATTERN)


def status_group(status_col: str = "status") -> Column:
    """Map a status to its dashboard label. All non-cancelled orders, including pending ones, count as validated."""
    return F.when(
        ~is_completed(status_col) & is_cancelled(status_col), CANCELLED_LABEL
    ).otherwise(VALIDATED_LABEL)
