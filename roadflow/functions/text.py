"""Numbers and cells as display text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed(x, digits: int) -> Column:
    """A double as text with ``digits`` decimals, like JavaScript's ``toFixed``.

    Rounds the exact binary value, halves away from zero: 9.95 is stored as
    9.9499999... and gives ``9.9``; 0.25 is exact and gives ``0.3``. No grouping
    separators; NaN gives ``NaN``; null stays null.

    ``format_number`` rounds the exact binary value but sends exact halves to
    even, while ``format_string`` rounds the shortest decimal form half up. An
    exact half at ``digits`` decimals is an odd multiple of ``2**-(digits+1)``,
    so halves go to ``format_string`` and all other values to ``format_number``.
    """
    x = _col(x).cast("double")
    tie = F.abs(x * F.lit(float(2 ** (digits + 1)))) % F.lit(2.0) == F.lit(1.0)
    return (F.when(F.isnan(x), F.lit("NaN"))
            .when(tie, F.format_string(f"%.{digits}f", x))
            .otherwise(F.regexp_replace(F.format_number(x, digits), ",", "")))


def fixed_integer(x, digits: int) -> Column:
    """An integer as text with ``digits`` zero decimals (35 gives ``35.00``)."""
    return F.concat(_col(x).cast("string"), F.lit("." + "0" * digits)) if digits else _col(x).cast("string")


def _without_exponent(text: Column) -> Column:
    """``1.25E-12`` as ``0.00000000000125`` and ``1.25E7`` as ``12500000.0``."""
    sign, first, fraction, exponent = (F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i) for i in range(1, 5))
    digits = F.concat(first, F.regexp_replace(fraction, "0+$", ""))
    exponent = exponent.try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    rest = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(F.rpad(F.substring(digits, F.lit(1), exponent + 1), exponent + 1, F.lit("0")), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.concat(sign, F.when(exponent < 0, small).otherwise(large))


def search_text(c, floating: bool = False) -> Column:
    """The text a cell is searched by: Spark's string form of the value.

    Strings as stored, integers in decimal, doubles in their shortest round-trip
    form (``35.0``, ``NaN``), timestamps as ``yyyy-MM-dd HH:mm:ss`` with a fraction
    only when it is not zero. ``floating`` marks a double, whose text Spark would
    write with an exponent when it is small or large.
    """
    text = _col(c).cast("string")
    return F.when(text.contains("E"), _without_exponent(text)).otherwise(text) if floating else text
