"""The periods and thresholds that define a forecast review."""

import tomllib
from dataclasses import dataclass

from demandlens.functions.months import MonthOffsetRange

# Offsets are relative to the run month: 0 is the open month, -1 is the last closed month.
SCORED_MONTHS = MonthOffsetRange(-12, 12)
VARIABILITY_MONTHS = MonthOffsetRange(-11, 0)
FIDELITY_MONTHS = MonthOffsetRange(0, 6)
FORWARD_MONTHS = MonthOffsetRange(0, 12)
LAST_TWO_YEARS = MonthOffsetRange(-24, -1)
LAST_YEAR = MonthOffsetRange(-12, -1)
LAST_QUARTER = MonthOffsetRange(-3, -1)
LAST_MONTH = MonthOffsetRange(-1, -1)
CLOSED_MONTHS = MonthOffsetRange(None, -1)


@dataclass(frozen=True)
class Settings:
    """Review thresholds and limits. Bias is orders minus forecast: negative means over-forecast."""

    # Scoring
    scored_items: int = 900
    min_level5_brands: int = 10
    zero_orders_are_accurate: bool = False

    # ABC/XYZ demand classification
    x_max_cv: float = 0.4
    y_max_cv: float = 1.0
    a_value_share: float = 0.8
    b_value_share: float = 0.95

    # Exception tables
    table_length: int = 10
    contributor_table_length: int = 20
    fallback_table_length: int = 3
    bias_pool: int = 80
    item_bias_limit: float = 0.05
    item_fva_limit: float = -0.005
    growth_min_volume: float = 300
    increase_min_volume: float = 50
    fidelity_min_total: int = 70

    # Brand summaries
    summary_length: int = 5
    growth_shift_limit: float = 0.09
    brand_fva_limit: float = -0.009
    brand_bias_limit: float = 0.1
    smallest_contributors_first: bool = True

    # Messages
    subject_tag: str = "Forecast Review"
    label_max_length: int = 55
    label_values: int = 4

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Load settings from a TOML file, using the defaults for omitted keys."""
        with open(path, "rb") as file:
            return cls(**tomllib.load(file))


DEFAULT_SETTINGS = Settings()
