"""Stable station keys.

A station keeps its native id when the feed gives one. Otherwise its key is
the MD5 of ``network|name|latitude|longitude``, with the raw name, ``None``
for a missing part, and each coordinate in the shortest round-trip decimal
form (``1`` and ``1.0`` both give ``1.0``; ``5e-05`` below 1e-4). Stored
keys were made with that text, so the text must match exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for a missing key part.
NULL_PART = "None"
KEY_SEPARATOR = "|"


def _digits_and_exponent(text: Column) -> tuple[Column, Column]:
    """Significant digits (no sign, point or trailing zeros) and decimal exponent.

    Reads both Spark's positional (``123.45``) and scientific (``1.2E-5``,
    ``1.2e-05``) text of a non-zero, finite double.
    """
    t = F.regexp_replace(F.lower(text), "^-", "")
    mantissa = F.substring_index(t, "e", 1)
    sci_exp = F.when(F.instr(t, "e") > 0, F.substring_index(t, "e", -1).cast("int")).otherwise(F.lit(0))
    whole = F.substring_index(mantissa, ".", 1)
    frac = F.when(F.instr(mantissa, ".") > 0, F.substring_index(mantissa, ".", -1)).otherwise(F.lit(""))
    all_digits = F.concat(whole, frac)
    leading = F.length(all_digits) - F.length(F.regexp_replace(all_digits, "^0+", ""))
    digits = F.regexp_replace(F.regexp_replace(all_digits, "^0+", ""), "0+$", "")
    # The first significant digit sits at position ``leading`` of whole+frac.
    exp = sci_exp + F.length(whole) - 1 - leading
    return digits, exp


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a lambda of one column)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _python_text(sign: Column, digits: Column, exp: Column) -> Column:
    """Positional text for exponents -4..15, ``de±nn`` otherwise, as Python writes floats."""
    n = F.length(digits)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    whole = F.concat(sign, digits, F.repeat(F.lit("0"), F.greatest(exp + 1 - n, F.lit(0))), F.lit(".0"))
    split = F.concat(sign, digits.substr(F.lit(1), exp + 1), F.lit("."),
                     digits.substr(exp + 2, F.lit(1000)))
    large = F.when(n <= exp + 1, whole).otherwise(split)
    mantissa = F.when(n == 1, digits).otherwise(
        F.concat(digits.substr(F.lit(1), F.lit(1)), F.lit("."), digits.substr(F.lit(2), F.lit(1000))))
    sci = F.concat(sign, mantissa, F.lit("e"),
                   F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
                   F.when(F.abs(exp) < 10, F.lit("0")).otherwise(F.lit("")),
                   F.abs(exp).cast("string"))
    return (F.when((exp >= -4) & (exp < 0), small)
            .when((exp >= 0) & (exp < 16), large)
            .otherwise(sci))


def shortest_float_text(x: Column) -> Column:
    """Double as its shortest round-trip decimal text, with a fractional part.

    Spark's double-to-text (Java's) gives the shortest digits for most
    values but switches to ``d.dddE±n`` below 1e-3 and from 1e7, and for a
    few values (powers of two among them) gives one or two digits too
    many. Values whose text has 16 or more digits are checked against
    15-, 16- and 17-digit renderings (Java's digits rounded and truncated),
    keeping the shortest that reads back as the same double; the digits
    are then written positionally for exponents -4..15 and as ``de±nn``
    otherwise. Every other value costs one cast. Intermediate values are
    bound once, so the expression stays small.
    """
    s = x.cast("string")

    def from_java(j: Column) -> Column:
        digits, exp = j["digits"], j["exp"]
        n = F.length(digits)
        a = F.abs(x)

        def rounded(k: int) -> Column:
            return F.format_string(f"%.{k - 1}e", a)

        def truncated(k: int) -> Column:
            return F.concat(digits.substr(F.lit(1), F.lit(1)), F.lit("."),
                            digits.substr(F.lit(2), F.lit(k - 1)), F.lit("e"), exp.cast("string"))

        better = F.lit(None).cast("string")
        for k in (17, 16, 15):
            for candidate in (truncated(k), rounded(k)):
                back = F.coalesce(candidate.try_cast("double") == a, F.lit(False))
                better = F.when((n > k) & back, candidate).otherwise(better)

        def from_better(b: Column) -> Column:
            bd, be = _digits_and_exponent(b)
            chosen = F.when(b.isNotNull(), F.struct(bd.alias("digits"), be.alias("exp"))).otherwise(j)
            return _let(chosen, lambda c: _python_text(
                F.when(x < 0, F.lit("-")).otherwise(F.lit("")), c["digits"], c["exp"]))

        return _let(F.when(n >= 16, better), from_better)

    java = F.struct(*[c.alias(nm) for c, nm in zip(_digits_and_exponent(s), ("digits", "exp"))])
    plain = (F.instr(s, "E") == 0) & (F.length(s) < 17)
    return (
        F.when(F.isnan(x), F.lit("nan"))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .when((x == 0) | plain, s)
        .otherwise(_let(java, from_java))
    )


def station_key(network_id: Column, native_id: Column, name: Column,
                latitude: Column, longitude: Column) -> Column:
    """The native id as text when present, else the MD5 hash key."""
    def part(c: Column) -> Column:
        return F.coalesce(c, F.lit(NULL_PART))

    hashed = F.md5(F.concat_ws(
        KEY_SEPARATOR,
        part(network_id), part(name),
        part(shortest_float_text(latitude)), part(shortest_float_text(longitude)),
    ))
    return F.coalesce(native_id, hashed)
