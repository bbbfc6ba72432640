"""Expressions for monetary sums, percentages, bucketing and distinct values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_sum(amount: str, places: int = 2, over: str = "") -> Column:
    """Sum a SQL expression, treating nulls as 0 and rounding half away from zero (to cents by default).

    A floating-point sum depends on row order, and therefore on partitioning and task retries.
    Summing decimals makes the total deterministic. Amounts that overflow the decimal type are summed
    as doubles, so an outlier is not dropped and does not fail the job. ``over`` is a SQL window clause.
    """
    decimal_sum = f"ifnull(sum(try_cast({amount} AS decimal(28, 9))) {over}, 0)"
    overflow_sum = f"ifnull(sum(if(abs({amount}) >= 1e19, {amount}, NULL)) {over}, 0)"
    return F.expr(f"double(round({decimal_sum}, {places})) + {overflow_sum}")


def money_subtotal(amount: str) -> Column:
    """Compute a :func:`money_sum` without rounding to cents, for subtotals that will be re-aggregated."""
    return money_sum(amount, places=9)


def percent(numerator: str, denominator: str) -> Column:
    """Return the ratio of two SQL expressions as a percentage, or null if ``denominator`` is 0."""
    return F.expr(f"try_divide(100D * ({numerator}), {denominator})")


def bucketize(
    value: Column, lowest_label: str, buckets: Sequence[tuple[float, str]]
) -> Column:
    """Label ``value`` using ascending ``(lower_bound, label)`` buckets, or ``lowest_label`` if below every bound."""
    case_expr = F.when(value.isNull(), None)
    for lower_bound, label in reversed(buckets):
        case_expr = case_expr.when(value >= lower_bound, label)
    return case_expr.otherwise(lowest_label)


def sorted_set(column: str) -> Column:
    """Collect a group's distinct non-null values, sorted. For low-cardinality columns such as entity names."""
    return F.sort_array(F.collect_set(column))


def distinct_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch of a group's values (2^14 registers, about 0.8% error)."""
    return F.hll_sketch_agg(column, 14)
