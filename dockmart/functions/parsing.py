"""Tolerant parsers for the mixed value forms the feeds deliver.

All are plain column expressions, so they stay inside whole-stage code
generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms of a true and a false flag, after trimming and lower-casing.
TRUE_TEXTS = ["1", "true"]
FALSE_TEXTS = ["0", "false"]

# ISO 8601 with a date: yyyy-MM-dd, 'T' or space, HH:mm:ss, up to six
# fraction digits, optional 'Z' or +-HH:mm.
_ISO = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
# Day-first form with two-digit day and month.
_DAY_FIRST = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2}:\d{2})\z"
# Epoch values at or above this are milliseconds, below it seconds.
EPOCH_MILLIS_FROM = 100_000_000_000
# Last instant of year 9999, in seconds and in milliseconds.
_MAX_EPOCH_SECONDS = 253_402_300_799
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def parse_flag(value: Column) -> Column:
    """Three-valued boolean from text: '1'/'true' true, '0'/'false' false.

    Spaces around the value and letter case do not matter; anything else
    ('yes', 'closed', '', junk) is NULL. Not a boolean cast, which would
    accept 'yes'.
    """
    v = F.lower(F.trim(value))
    return F.when(v.isin(*TRUE_TEXTS), F.lit(True)).when(v.isin(*FALSE_TEXTS), F.lit(False))


def parse_timestamp(value: Column) -> Column:
    """UTC instant from ISO text, day-first text or epoch seconds/milliseconds.

    Spaces are trimmed and a broken trailing '+00:00Z' reads as '+00:00'.
    Digits only is an epoch: milliseconds from 1e11 up, else seconds. ISO
    text needs a date; no offset means UTC. Time-only text, 'NaN', '1e30',
    impossible dates, years outside 1-9999 and anything else give NULL.
    Every branch is rewritten to ISO text with an explicit offset, so the
    result does not depend on the session time zone.
    """
    s = F.regexp_replace(F.trim(value), r"\+00:00Z\z", "+00:00")
    digits = F.regexp_like(s, F.lit(r"^[0-9]+\z"))
    number = F.regexp_replace(s, r"^0+(?=[0-9])", "")
    epoch = F.when(digits & (F.length(number) <= 18), number.try_cast("bigint"))
    from_epoch = (
        F.when(epoch >= EPOCH_MILLIS_FROM,
               F.when(epoch <= _MAX_EPOCH_MILLIS, F.timestamp_millis(epoch)))
        .when(epoch <= _MAX_EPOCH_SECONDS, F.timestamp_seconds(epoch))
    )
    day_first = F.regexp_replace(s, _DAY_FIRST, "$3-$2-$1T$4")
    iso = F.when(F.regexp_like(s, F.lit(_ISO)), s).when(
        F.regexp_like(s, F.lit(_DAY_FIRST)), day_first)
    iso_utc = F.when(F.regexp_like(iso, F.lit(r"(Z|[+-]\d{2}:\d{2})\z")), iso).otherwise(
        F.concat(iso, F.lit("Z")))
    year_ok = F.substring(iso, 1, 4) != F.lit("0000")
    from_iso = F.when(year_ok, iso_utc.try_cast("timestamp"))
    return F.when(digits, from_epoch).otherwise(from_iso)


#: What stands before the next number of a JSON text, whole strings included, and the number.
_NUMBER = r'\G((?:[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?\d[\d.eE+-]*+)'


def json_field_text(json_text: Column, key: str) -> Column:
    """One top-level key of a JSON object as text.

    Strings come unquoted and untrimmed, booleans as true/false, numbers as
    written, arrays and objects as JSON text. NULL for an absent key, a JSON
    null or a NULL document. Lookup is case-sensitive.
    """
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    path = f"$['{escaped}']"
    value = F.get_json_object(json_text, path)
    # Spark gives 1.10 as 1.1; with its numbers in quotes, the document gives them as they are.
    quoted = F.get_json_object(F.regexp_replace(json_text, _NUMBER, '$1"$2"'), path)
    return F.when(value.rlike(r"^-?\d+[.eE]"), quoted).otherwise(value)
