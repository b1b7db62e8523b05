"""Cleaning, labelling and rounding expressions used by the mart and the cards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of the network/station label, which skips NULL parts.
STATION_LABEL_SEP = "/"
# Separator of the network-with-city label, which always stays.
CITY_LABEL_SEP = " — "


def trim_spaces(c: Column) -> Column:
    """Trim U+0020 spaces only; tabs and other blanks stay."""
    return F.trim(c)


def clean_string_array(arr: Column) -> Column:
    """Trim each element, keep order and duplicates; NULL becomes []."""
    return F.coalesce(F.transform(arr, lambda x: F.trim(x)), F.array().cast("array<string>"))


def station_label(network_name: Column, station_name: Column) -> Column:
    """``network/station``, skipping NULL parts; '' when both are NULL."""
    return F.concat_ws(STATION_LABEL_SEP, network_name, station_name)


def city_label(network_name: Column, city: Column) -> Column:
    """``network — city`` with NULL parts as ''; the separator always stays."""
    return F.concat(F.coalesce(network_name, F.lit("")), F.lit(CITY_LABEL_SEP),
                    F.coalesce(city, F.lit("")))


def round_half_even(x: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, halves to even, without -0.0.

    Scaling then ``rint`` rounds the scaled binary value, which is what a
    dashboard shows; ``bround`` works on the decimal expansion and differs
    at values such as 0.545.
    """
    m = float(10 ** places)
    return F.rint(x.cast("double") * F.lit(m)) / F.lit(m) + F.lit(0.0)


def percent(part: Column, whole: Column, places: int) -> Column:
    """``part * 100 / whole`` as a rounded double; NULL when ``whole`` is 0."""
    share = F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
    return round_half_even(F.when(whole.cast("double") != 0, share), places)


def grid_cell(coordinate: Column) -> Column:
    """Nearest tenth of a degree, halves to even; NULL stays NULL."""
    return round_half_even(coordinate, 1)
