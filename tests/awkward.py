"""Generate a full set of small input tables covering the edge cases that the schemas allow.

All data is synthetic, including the deliberately malformed CSV lines. Low cardinality makes ties,
zero totals and exact threshold values common.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from demandlens.schemas import (
    LEVELS,
    LOCATION_LEVELS,
    MEASURES,
    NUMERIC_COLUMNS,
    PRODUCT_LEVELS,
)
from demandlens.sources.inputs import Inputs
from tests.builders import make_arrow_table, month_timestamp

DATASETS = ("main", "Main ", "é/%=x", "")
# The last two sort differently by code point and by UTF-16 code unit.
TEXTS = ("a", "A", "a ", "", None, 'b,"c"', "～", "\U0001f600")
AMOUNTS = (
    0.0,
    0.0,
    10.0,
    20.0,
    95.0,
    100.0,
    100.0,
    110.0,
    2.5,
    1250.0,
    -100.0,
    -10.0,
    None,
)
NON_FINITE_VALUES = (math.nan, math.inf, -math.inf)
SECTIONS = (
    "growth",
    "FVA",
    "negBias",
    "posBias",
    "errInc",
    "errCont",
    "fidelity",
    None,
)


def write_tables(output_dir: Path, seed: int) -> None:
    """Write all eleven input tables to ``output_dir`` as Parquet files."""
    generator = _EdgeCaseGenerator(seed)
    for name in (
        name
        for name in vars(_EdgeCaseGenerator)
        if hasattr(Inputs, name) and name[0] != "_"
    ):
        table = make_arrow_table(
            getattr(Inputs, name).schema, getattr(generator, name)()
        )
        pq.write_table(table, output_dir / f"{name}.parquet")


def _to_csv_line(row: dict) -> str:
    text_fields = (
        '"' + (row.get(name) or "").replace('"', '""') + '"' for name in LEVELS
    )
    numeric_fields = (str(row.get(name) or "") for name in NUMERIC_COLUMNS)
    return ",".join([*text_fields, str(row["sales_date"].date()), *numeric_fields])


class _EdgeCaseGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.products = [self._product(key) for key in range(60)]
        self.sites = [
            {
                "location_key": key,
                **{level: self.choice(TEXTS[:5]) for level in LOCATION_LEVELS},
            }
            for key in range(8)
        ]
        self.portfolios = [self._subscription(key) for key in range(-2, 48)]
        self.portfolios += [
            {**row, "portfolio_id": 100 + i}
            for i, row in enumerate(self.portfolios[:4] * 2)
        ]

    def dim_product(self):
        return self.products

    def dim_location(self):
        return self.sites

    def dim_matrix(self):
        return [{"matrix_key": key} for key in (0, 1, 2, 2, 3, 3, 3)]

    def subscriptions(self):
        return self.portfolios

    def brand_overrides(self):
        return [
            {"country": c, "business_unit": u}
            for c in TEXTS[:4]
            for u in ("a", "a", "A")
        ]

    def extract_specs(self):
        level_by_dataset = {
            "main": "region",
            "Main ": "planet",
            "new": "country",
            "": "area",
        }
        return [
            {
                "dataset": dataset,
                "location_level": level,
                "locations": ["a", "a", "", "A", None],
                "franchises": ["a", "A", "A", None],
                "start_date": date(2023, 11, self.choice([1, 2])),
                "end_date": date(2024, 11, self.choice([1, 28])),
            }
            for dataset, level in level_by_dataset.items()
        ]

    def warehouse_facts(self):
        return self._with_copies(
            {
                "item_key": self.choice([*range(62), None, *[0] * 30]),
                "location_key": self.choice([*range(9), None]),
                "matrix_key": self.choice([0, 0, 1, 1, 2, 3, 4, None]),
                "sales_date": self._sales_date() if self.random() < 0.97 else None,
                "loaded_at": datetime(2024, 9, 3)
                + timedelta(seconds=self.randint(-99, 1)),
                **self._amounts(MEASURES),
            }
            for _ in range(1500)
        )

    def demand_extracts(self):
        seasonal_rows = [
            {
                "dataset": "seasons",
                "catalog_number": f"S{item}",
                "sales_date": month_timestamp(offset),
                "actual": 50.0 if offset % 12 == item % 5 else 10.0,
            }
            for item in range(9)
            for offset in range(item - 25, 0)
        ]
        return seasonal_rows + self._with_copies(
            {
                "dataset": self.choices(DATASETS, [60, 6, 2, 1])[0],
                **self.choice(self.sites),
                **self.choice(self.products),
                "sales_date": self._sales_date(),
                **self._amounts(MEASURES),
            }
            for _ in range(2200)
        )

    def item_history(self):
        return self._with_copies(
            {
                "portfolio_id": self.choice([0, 1, 2, 3, 999]),
                "sales_date": month_timestamp(self.randint(-11, -1))
                + timedelta(self.choice([0, 0, 9])),
                "item": self.choice(TEXTS),
                "country": self.choice(["a", None]),
                **self._amounts(["actual", "l2_df", "l2_stat", "fcst_df", "fcst_stat"]),
            }
            for _ in range(700)
        )

    def report_interactions(self):
        titles = [
            f"{row['locations']} - {row['products']}" for row in self.portfolios[:8]
        ]
        start_times = (
            datetime(2024, 8, 31, 12),
            datetime(2024, 9, 15, 22),
            datetime(2024, 9, 29),
        )
        return self._with_copies(
            {
                "event_id": event_id,
                "ts": self.choice(start_times)
                + timedelta(
                    minutes=15 * self.randrange(80), microseconds=self.choice([0, 0, 1])
                ),
                "event_type": self.choice(
                    ["click", "click", "copy", "copy", "Copy", None]
                ),
                "catalog_number": self.choice(self.products)["catalog_number"],
                "title": self.choice([*titles, *titles[:1] * 6, None]),
                "section_name": self.choice(SECTIONS),
                "click_x": self.choice([90, 91, 500, None]),
            }
            for event_id in range(2500)
        )

    def extract_csv_lines(self):
        well_formed_lines = [
            {
                "file_name": "extracts.csv",
                "line_no": line_no,
                "line_text": _to_csv_line(row),
            }
            for line_no, row in enumerate(self.demand_extracts()[::3], 1)
        ]
        return well_formed_lines + [
            {"file_name": file_name, "line_no": line_no, "line_text": self._csv_line()}
            for file_name in ("a.csv", "é b.csv")
            for line_no in range(1, 200)
        ]

    def _product(self, key: int) -> dict:
        return {
            "item_key": key,
            "item_id": self.choice([key // 2, key // 2, key // 2, None]),
            "global_item_id": self.choice([(key + 1) // 2, None]),
            **{level: self.choice(TEXTS[:5]) for level in PRODUCT_LEVELS[:4]},
            "level5": self.choice([*TEXTS, *"uvwxyz"]),
            "level6": self.choice(TEXTS),
            "level7": self.choice(TEXTS),
            "catalog_number": self.choice(TEXTS) if key % 4 == 0 else f"{key:03}",
            "uom": self.choice([1.0, 0.1, 1 / 3, 2.0, 0.25, 0.0, None, math.inf]),
        }

    def _subscription(self, portfolio_id: int) -> dict:
        def make_delimited_list() -> str:
            sampled = self.sample(TEXTS[:4], self.choice([1, 2, 4, 4]))
            return ",".join(
                [*sampled, *self.choice([[], [" A", sampled[0]], ["\U0001f600" * 48]])]
            )

        row = {
            "portfolio_id": portfolio_id,
            "sheet_name": self.choice(["planners", "leaders"]),
            "dataset": self.choices([*DATASETS[:3], "new"], [6, 2, 2, 1])[0],
            "location_level": self.choice([*LOCATION_LEVELS, "country", "country"]),
            "locations": make_delimited_list(),
            "product_level": self.choice([*PRODUCT_LEVELS, *["business_unit"] * 3]),
            "products": make_delimited_list(),
            "convert_uom": self.choice([0, 1, 2, None]),
            "report_level": self.choice(
                [None, None, "", "catalog_number", "level6", "franchise"]
            ),
            "planner": self.choice(["pat@example.com", "", " ", None]),
            "modeller": self.choice(["kim@example.com; lou@example.com", "", None]),
        }
        if portfolio_id % 5 == 4:
            row[self.choice(list(row)[2:7] + ["report_level"])] = self.choice(
                [None, "", "Region"]
            )
        return row

    def _sales_date(self) -> datetime:
        min_offset, max_offset = self.choice(
            [(-4, 1), (-4, 1), (-18, 15), (-18, 15), (-44, -43), (-30, -29)]
        )
        return month_timestamp(self.randint(min_offset, max_offset)) + timedelta(
            hours=self.choice([0, 0, 23, 671])
        )

    def _amounts(self, columns) -> dict:
        if self.random() < 0.1:
            return dict.fromkeys(columns, self.choice([0.0, None, 100.0]))
        return {
            name: self.choice(NON_FINITE_VALUES if self.random() < 0.03 else AMOUNTS)
            for name in columns
        }

    def _with_copies(self, rows) -> list[dict]:
        rows = list(rows)
        return rows + self.sample(rows, len(rows) // 10)

    def _csv_line(self) -> str:
        text_values = ("a", " 007 ", "", '""', '"b,""c"""', '""""', "é\\", "#x", "NaN")
        fields = [self.choice(text_values) for _ in LEVELS]
        fields.append(self.choice(["2024-02-29", '"2023-12-31"']))
        fields += [
            self.choice(["", '""', "NaN", "-0.25", "007", '"3"'])
            for _ in NUMERIC_COLUMNS
        ]
        if self.random() < 0.5:
            malformed_values = (
                '"open',
                'in"side',
                '"a" ',
                "a,b",
                "1e3",
                "+1",
                ".5",
                "1.",
                " 1",
                "nan",
                "٣",
            )
            invalid_dates = ("2023-02-29", "2024-2-1", "", "2024-02-01 ", "01/02/2024")
            position = self.choice([0, 13, 13, 14, 25])
            fields[position] = self.choice(
                invalid_dates if position == 13 else malformed_values
            )
        return self.choices(
            [",".join(fields), ",".join(fields[1:]), "", " "], [30, 1, 1, 1]
        )[0]
