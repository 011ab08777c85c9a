"""Collect rows into ordered records and serialize them as JSON."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}


def with_sort_keys(sort_keys: Sequence[str], fields: Sequence[str]) -> Column:
    """Build a struct of the sort keys followed by a nested ``record`` of the given fields."""
    return F.struct(*sort_keys, F.struct(*fields).alias("record"))


def collect_sorted_records(records: Column | str) -> Column:
    """Collect ``with_sort_keys`` records into a sorted array. Use only on groups of bounded size."""
    return F.sort_array(F.collect_list(records)).getField("record")


def to_json_string(value: Column | str) -> Column:
    """Serialize to JSON with explicit nulls and ISO-formatted dates."""
    return F.to_json(value, JSON_OPTIONS)
