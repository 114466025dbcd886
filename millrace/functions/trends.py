"""Window expressions over a gap-free series of buckets, such as a date histogram.

``window`` must be partitioned by series and ordered by bucket. Partition size depends on the time
range rather than the data volume, so a regular window function is sufficient.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, least, lit, row_number, try_divide

from millrace.functions.columns import or_zero, sum_columns


def cumulative_sum(metric: str, window: WindowSpec) -> Column:
    """Return the running total up to and including the current bucket."""
    return F.sum(metric).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def change(metric: str, window: WindowSpec) -> Column:
    """Return the difference from the previous bucket, or null for the first bucket."""
    return col(metric) - lag(metric).over(window)


def moving_average(metric: str, window: WindowSpec, size: int) -> Column:
    """Return the mean of up to ``size`` preceding buckets, excluding the current one."""
    return avg(metric).over(window.rowsBetween(-size, -1))


def weighted_moving_average(metric: str, window: WindowSpec, size: int) -> Column:
    """Like ``moving_average``, but with linear weights 1, 2, ... starting from the oldest bucket."""
    count = least(row_number().over(window) - 1, lit(size))
    weighted_sum = sum_columns(
        or_zero(lag(metric, offset + 1).over(window)) * (count - offset)
        for offset in range(size)
    )
    return try_divide(weighted_sum, count * (count + 1) / 2)


def aggregate_over_series(aggregate: Column, window: WindowSpec) -> Column:
    """Evaluate an aggregate over the entire series and return it for every bucket."""
    return aggregate.over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
