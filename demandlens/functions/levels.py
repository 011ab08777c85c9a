"""Look up a row's value at a hierarchy level specified in the data, e.g. by a subscription.

The level name is resolved to a position once, on the small side of a join. Selecting a column by
position is much faster than comparing names for every joined row.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandlens.schemas import LEVELS


def level_position(name_column: str) -> Column:
    """Return the 1-based position of the level in ``name_column``, or null if it is unknown."""
    return F.expr(f"nullif(int(array_position(array{LEVELS}, {name_column})), 0)")


def levels_at(positions: Collection[int]) -> tuple[str, ...]:
    """Return the level names at the given positions, in top-down hierarchy order."""
    return tuple(LEVELS[position - 1] for position in sorted(positions))


def value_at_level(position_column: str, allowed_levels: Collection[str]) -> Column:
    """Return a row's value at a ``level_position``, reading only the ``allowed_levels`` columns."""
    level_exprs = (level if level in allowed_levels else "NULL" for level in LEVELS)
    return F.expr(f"elt({position_column}, {', '.join(level_exprs)})")
