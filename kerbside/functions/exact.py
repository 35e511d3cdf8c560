"""Sums, means and percentages with deterministic rounding, regardless of partitioning.

Floating-point addition is order-dependent, so a mean such as 10.005 can round up on one run and
down on the next. These helpers sum fixed-point values (integer millionths) as decimals, which is
exact for any number of rows, and round once at the end.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bool_and,
    call_function,
    expr,
    greatest,
    least,
    lit,
    pmod,
    try_divide,
    try_multiply,
    try_sum,
    when,
)

from kerbside.functions.names import column, quoted

_SUBTOTAL_FIELDS = ("millionths", "excess", "count")


def int_div(dividend: Column, divisor: int) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return call_function("div", dividend, lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Return the integer quotient, rounded towards negative infinity."""
    return int_div(dividend - pmod(dividend, lit(divisor)), divisor)


def is_finite(col_name: str) -> Column:
    """Check that a value is neither NaN nor infinite. Null input yields null."""
    return expr(f"abs({quoted(col_name)}) < double('inf')")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col_name), column(col_name))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to ``[low, high]``."""
    return greatest(least(value, lit(high)), lit(low))


def cents(col_name: str) -> Column:
    """Convert to integer cents, rounding half away from zero; null if it doesn't fit a bigint."""
    return expr(
        f"try_cast(try_cast({quoted(col_name)} as decimal(19, 2)) * 100 as bigint)"
    )


def strict_integer_sum(amount: Column) -> Column:
    """Aggregate: sum integers, returning null if any input is null or the sum overflows."""
    return when(bool_and(amount.isNotNull()), try_sum(amount))


def rounded_sum(col_name: str, from_subtotals: bool = False) -> Column:
    """Aggregate: sum values exactly at six decimal places, then round to two."""
    millionths_sql, overflow_sql, _ = _totals(col_name, from_subtotals)
    return _divide_and_round(millionths_sql, overflow_sql, "1")


def rounded_mean(col_name: str, from_subtotals: bool = False) -> Column:
    """Aggregate: average non-null values exactly at six decimal places, then round to two."""
    return _divide_and_round(*_totals(col_name, from_subtotals))


def partial_aggregates(col_name: str) -> list[Column]:
    """Return partial aggregates to store and later sum or average with ``from_subtotals``."""
    return [
        expr(sql).alias(f"{col_name}_{field}")
        for field, sql in zip(_SUBTOTAL_FIELDS, _totals(col_name, False))
    ]


def rounded_percent(count_col: str, total_col: str) -> Column:
    """Return a count as a percentage of a total, to two decimals; null if the total is zero."""
    basis_points_sql = _rounded_div_sql(
        f"{quoted(count_col)} * 10000", quoted(total_col)
    )
    return expr(f"if({quoted(total_col)} > 0, {basis_points_sql} / 100, null)")


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator`` unrounded; null if the denominator is zero."""
    return try_divide(try_multiply(lit(100.0), numerator), denominator)


def _to_millionths_sql(value_sql: str) -> str:
    """Build SQL that converts a number to integer millionths, rounding half away from zero.

    Non-finite values and magnitudes of 10^19 or more yield null. Below 10^9 a double is precise to
    six decimal places, so those values skip the slow decimal cast.
    """
    double_sql = f"double({value_sql})"
    fast_path = f"bigint({double_sql} * 1e6 + signum({double_sql}) / 2)"
    slow_path = (
        f"cast(try_cast({value_sql} as decimal(25, 6)) * 1000000 as decimal(28))"
    )
    return f"if(abs({double_sql}) < 1e9, {fast_path}, {slow_path})"


def _rounded_div_sql(dividend: str, divisor: str) -> str:
    """Build SQL for integer division by a positive divisor, rounding half away from zero."""
    return f"((2 * ({dividend}) + if({dividend} < 0, -1, 1) * ({divisor})) div (2 * ({divisor})))"


def _totals(col_name: str, from_subtotals: bool) -> list[str]:
    """Build SQL aggregates for a column's sum in millionths, sum of overflow values and count."""
    if from_subtotals:
        return [
            "sum(" + quoted(f"{col_name}_{field}") + ")" for field in _SUBTOTAL_FIELDS
        ]
    value_sql = quoted(col_name)
    overflow_sql = f"if(abs(double({value_sql})) < 1e19, null, double({value_sql}))"
    return [
        f"sum({_to_millionths_sql(value_sql)})",
        f"sum({overflow_sql})",
        f"count({value_sql})",
    ]


def _divide_and_round(millionths_sql: str, overflow_sql: str, divisor: str) -> Column:
    # Subtracting the remainder first makes the division exact without changing the rounded result.
    exact_sql = (
        f"({millionths_sql} - {millionths_sql} % {divisor}) / {divisor} / 1000000"
    )
    approx_sql = (
        f"round({overflow_sql} / {divisor} + coalesce(double({exact_sql}), 0), 2)"
    )
    return expr(f"coalesce({approx_sql}, double(round({exact_sql}, 2)))")
