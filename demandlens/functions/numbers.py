"""Safe arithmetic that never raises, regardless of the session's ANSI mode.

Infinite ratios are preserved for filtering and ranking: an item with a forecast but no orders is
the worst case of over-forecasting, not a missing value. ``finite_or_null`` converts them to null
when a result is published. NaN is never produced, because Spark sorts it above every number.

Quantities are summed as scaled integers, so results do not depend on row order or partitioning,
and an item's orders net to exactly zero when fully offset by returns.
"""

import math
import operator
from collections.abc import Iterable
from functools import cache, reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

COMPARISON_DECIMALS = 9

# Quantities within this tolerance round to zero at comparison precision and are treated as zero.
ZERO_TOLERANCE = 0.5 / 10**COMPARISON_DECIMALS

# Each term of a sum is rounded to this many decimals, and to a double's significant digits.
_TERM_DECIMALS = 12
_TERM_DIGITS = 15
_REMAINDER_UNITS_PER_THOUSANDTH = 10.0 ** (_TERM_DECIMALS - 3)

# Scale factors for the two fixed-point parts of an ``exact_sum``.
PARTS_PER_UNIT = {"thousandths": 1000.0, "rest": 10.0**_TERM_DECIMALS}


def column(value: Column | str) -> Column:
    """Convert a column name or SQL expression to a Column. Columns are returned unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = column(value)
    return F.when(F.abs(value) < math.inf, value)


def fill_missing(value: Column | str) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return finite_or_null(value).otherwise(0.0)


def snap_to_zero(quantity: Column | str) -> Column:
    """Replace quantities within ``ZERO_TOLERANCE`` of zero with exactly zero."""
    quantity = column(quantity)
    return F.when(F.abs(quantity) <= ZERO_TOLERANCE, 0.0).otherwise(quantity)


def ratio(
    numerator: Column | str, denominator: Column | str, noise: float = ZERO_TOLERANCE
) -> Column:
    """Divide two values, returning infinity with the sign of x for ``x / 0`` and null for ``0 / 0``.

    ``noise`` is the zero tolerance. Set it to 0 for legitimately tiny values, such as shares.
    """
    numerator = column(numerator)
    denominator = column(denominator)
    zero_division_result = F.when(F.abs(numerator) > noise, numerator * math.inf)
    quotient = F.when(F.abs(denominator) <= noise, zero_division_result).otherwise(
        numerator / denominator
    )
    return F.nanvl(quotient, F.lit(None))


def divide_or_null(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two values, returning null if the denominator is within ``ZERO_TOLERANCE`` of zero."""
    denominator = column(denominator)
    return F.when(F.abs(denominator) > ZERO_TOLERANCE, column(numerator) / denominator)


def floor_at_zero(value: Column) -> Column:
    """Clamp negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < 0, 0.0).otherwise(value)


def round_for_comparison(value: Column | str) -> Column:
    """Round off floating-point error so that threshold comparisons are stable."""
    # Avoid ``bround``, which converts every number to a decimal string and back.
    scale = 10.0**COMPARISON_DECIMALS
    return F.rint(column(value) * scale) / scale


def round_sum(value: Column | str) -> Column:
    """Round a sum to remove the error accumulated from inexact terms such as thirds.

    Sums are rounded this way before ranking, comparison or truncation, so that equal sums tie.
    Only the fractional part is scaled, since scaling a large quantity would itself lose precision.
    """
    nearest_integer = F.rint(column(value))
    return nearest_integer + F.nanvl(
        round_for_comparison(column(value) - nearest_integer), F.lit(0.0)
    )


def exact_sum(value: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum quantities with a bitwise-identical result regardless of row order.

    Each term is rounded to the decimal it represents, which removes the error of a product such
    as ``3 * 0.1``, and is split into whole thousandths and a remainder. Both parts are integers, so
    they add exactly. They are stored as doubles, which are several times faster than decimals and
    cannot overflow: ordinary floating-point rounding applies only if a partial sum exceeds nine
    trillion units, or the remainders exceed 9,000 units. Returns null if there are no terms.
    """
    parts = (
        _cached_fixed_point_parts(value)
        if isinstance(value, str)
        else _split_fixed_point(value)
    )
    thousandths, remainder = (
        F.sum(part).over(over) if over else F.sum(part) for part in parts
    )
    return (thousandths + remainder / _REMAINDER_UNITS_PER_THOUSANDTH) / 1000.0


def exact_sum_parts(column_name: str) -> dict[str, Column]:
    """Split a column into the fixed-point parts of ``exact_sum``, for multi-stage aggregation."""
    return dict(zip(PARTS_PER_UNIT, _cached_fixed_point_parts(column_name)))


def total(value: Column | str) -> Column:
    """Return the ``exact_sum``, or 0 instead of null if there are no terms."""
    return F.coalesce(exact_sum(value), F.lit(0.0))


def sum_columns(column_names: Iterable[str]) -> list[Column]:
    """Return the ``total`` of each column, aliased to its original name."""
    return [_cached_aliased_total(name) for name in column_names]


def row_total(columns: Iterable[Column | str]) -> Column:
    """Sum the columns row-wise, treating nulls as 0."""
    return reduce(operator.add, map(F.zeroifnull, columns))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to limit expression depth."""
    conditions = list(conditions) or [F.lit(False)]
    if len(conditions) == 1:
        return conditions[0]
    return any_of(conditions[::2]) | any_of(conditions[1::2])


def _split_fixed_point(term: Column) -> tuple[Column, Column]:
    scaled = term * 1000.0
    thousandths = F.rint(scaled)
    excess_digits = F.floor(F.log10(F.abs(term))) + (1 + _TERM_DECIMALS - _TERM_DIGITS)
    step = F.pow(10.0, F.greatest(excess_digits, F.lit(0)))
    remainder = (
        F.rint((scaled - thousandths) * _REMAINDER_UNITS_PER_THOUSANDTH / step) * step
    )
    return thousandths, F.when(scaled == thousandths, 0.0).otherwise(remainder)


# Cache these expressions: each takes many JVM calls to build, and the same few are reused often.
_cached_fixed_point_parts = cache(lambda sql: _split_fixed_point(F.expr(sql)))
_cached_aliased_total = cache(lambda name: total(name).alias(name))
