"""String helpers for parsing manually maintained lists and formatting report text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandlens.functions.numbers import COMPARISON_DECIMALS, column, finite_or_null


def empty_as_null(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    text = column(text)
    return F.when(text != "", text)


def is_one_of(column_name: str, values: Iterable[str]) -> Column:
    """Build an ``isin`` predicate for one or more strings without a JVM call per value."""
    literals = (f"string(X'{value.encode().hex()}')" for value in values)
    return F.expr(f"{column_name} IN ({', '.join(literals)})")


def decoded_path(uri: Column | str) -> Column:
    """Percent-decode a file URI, preserving plus signs."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def split_distinct_values(text: Column | str) -> Column:
    """Split a comma-separated list into distinct, untrimmed values in order of appearance."""
    values = F.array_distinct(F.split(empty_as_null(text), ","))
    return F.coalesce(values, F.array().cast("array<string>"))


def scope_label(text: Column | str, max_length: int, num_values: int) -> Column:
    """Format a list as a label, keeping only the first ``num_values`` if over ``max_length``."""
    text = column(text)
    return F.when(
        F.length(text) > max_length, F.substring_index(text, ",", num_values)
    ).otherwise(text)


def report_title() -> Column:
    """Build a subscription's report title, which identifies the report in usage events."""
    return F.concat("locations", F.lit(" - "), "products")


def number_text(value: Column | str, decimals: int = 0, grouped: bool = True) -> Column:
    """Format a number with half-even rounding, adding thousands separators if ``grouped``.

    A negative number that rounds to zero keeps its sign. Returns null for infinite values.
    """
    value = F.bround(finite_or_null(value), COMPARISON_DECIMALS)
    digits = F.format_number(F.bround(F.abs(value), decimals), decimals)
    if not grouped:
        digits = F.replace(digits, F.lit(","))
    return F.concat(F.when(value < 0, "-").otherwise(""), digits)


def percent_text(
    share: Column | str, decimals: int = 1, grouped: bool = False
) -> Column:
    """Format a fraction as a percentage, such as '12.5%'."""
    return F.concat(number_text(column(share) * 100, decimals, grouped), F.lit("%"))
