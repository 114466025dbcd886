"""Rules for flagging suspicious orders."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, hour, lit, sqrt

from millrace.functions.predicates import count_true

RISK_FLAGS = ("unusual_amount", "high_frequency", "unusual_time")
MAX_DEVIATIONS = 2
MAX_ORDERS = 10
NIGHT_HOURS = (2, 5)
RISK_PER_FLAG = 30
# Prevents floating-point error from flagging an amount exactly at the threshold.
_TOLERANCE = 0.0001


def risk_columns(
    amount_col: str, ts_col: str, count_col: str, sum_col: str, sum_squares_col: str
) -> dict[str, Column]:
    """Return an order's risk flags and ``risk_score`` from the count, sum and sum of squares of its history.

    The history includes the order itself. All amounts must be expressed as offsets from one amount in that
    history. Otherwise the variance of large, similar amounts is lost to catastrophic cancellation.
    """
    mean = col(sum_col) / col(count_col)
    stddev = sqrt(
        greatest(col(sum_squares_col) / col(count_col) - mean * mean, lit(0.0))
    )
    flags = [
        col(amount_col) - mean - MAX_DEVIATIONS * stddev > _TOLERANCE,
        col(count_col) > MAX_ORDERS,
        hour(ts_col).between(*NIGHT_HOURS),
    ]
    return dict(zip(RISK_FLAGS, flags)) | {
        "risk_score": RISK_PER_FLAG * count_true(flags)
    }
