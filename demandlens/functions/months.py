"""Calendar month arithmetic relative to the run month. All helpers are time zone independent."""

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandlens.functions.numbers import column


class MonthOffsetRange(NamedTuple):
    """An inclusive range of month offsets, with no lower bound if ``first`` is None."""

    first: int | None
    last: int

    def holds(self) -> Column:
        """Return whether a row's ``month_offset`` is in the range."""
        return F.expr(self._condition())

    def select(self, column_name: str) -> Column:
        """Return the column's value for rows in the range, and null otherwise."""
        return F.when(self.holds(), column(column_name))

    def select_sql(self, column_name: str) -> str:
        """Return the SQL expression equivalent to ``select``."""
        return f"CASE WHEN {self._condition()} THEN {column_name} END"

    def offsets(self) -> range:
        """Return all offsets in the range. Requires a lower bound."""
        return range(self.first, self.last + 1)

    def _condition(self) -> str:
        if self.first is None:
            return f"month_offset <= {self.last}"
        return f"month_offset >= {self.first} AND month_offset <= {self.last}"


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month ``offset`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


def month_range(start_date: date, end_date: date) -> list[date]:
    """Return the first day of each month from ``start_date`` to ``end_date``, inclusive."""
    num_months = (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month + 1
    )
    return [month_start(start_date, offset) for offset in range(num_months)]


def run_months(run_dates: Iterable[date]) -> list[date]:
    """Return the sorted, distinct month starts of the run dates."""
    return sorted({month_start(day) for day in run_dates})


def clock_time(text: str | None) -> Column:
    """Build a ``timestamp_ntz`` literal. Spark would read a ``datetime`` in the system time zone."""
    return F.lit(text).cast("timestamp_ntz")


def truncate_to_month(value: Column | str) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return F.trunc(column(value).cast("date"), "month")


def month_index(month: Column | str) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(month) * 12 + F.month(month)


def month_offset(month: Column | str, run_month: Column | date) -> Column:
    """Return the offset in calendar months from the run month; -1 is the last closed month."""
    return month_index(month) - month_index(F.lit(run_month))


def month_label(month: Column | str) -> Column:
    """Format a month as a label such as 'Aug-24', in English regardless of locale."""
    year = F.lpad((F.year(month) % 100).cast("string"), 2, "0")
    return F.concat(F.monthname(month), F.lit("-"), year)
