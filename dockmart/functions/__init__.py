"""Column expressions: parsers, keys, cleaning and rounding."""

from dockmart.functions.cleaning import (
    city_label,
    clean_string_array,
    grid_cell,
    percent,
    round_half_even,
    station_label,
    trim_spaces,
)
from dockmart.functions.keys import shortest_float_text, station_key
from dockmart.functions.parsing import json_field_text, parse_flag, parse_timestamp

__all__ = [
    "city_label", "clean_string_array", "grid_cell", "json_field_text", "parse_flag",
    "parse_timestamp", "percent", "round_half_even", "shortest_float_text", "station_key",
    "station_label", "trim_spaces",
]
