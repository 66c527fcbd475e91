"""Column expressions for text-typed values: numbers, rounding, versions and tubes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, at most one point, at least one digit.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def strict_number(col: Column) -> Column:
    """The value as a double when its text is a plain decimal, else null.

    ``try_cast`` alone would accept ``1d``, ``NaN`` and exponents, so the text
    is checked against a decimal pattern first.
    """
    text = col.cast("string")
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def round_half_even(col: Column, places: int) -> Column:
    """Scale, round half to even, unscale: ``rint(x * 10^p) / 10^p``."""
    scale = float(10 ** places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def version_parts(version: Column) -> Column:
    """Dotted version text as an integer array; a missing version is 1.0.0."""
    return F.transform(
        F.split(F.coalesce(version, F.lit("1.0.0")), r"\."),
        lambda part: part.try_cast("int"),
    )


def version_at_least(parts: Column, version: str) -> Column:
    """True when the parsed version is at least ``version`` (compared part by part)."""
    return parts >= F.array(*[F.lit(int(p)) for p in version.split(".")])


def first_match(pairs: Iterable[tuple[Column, Column]], default: Column | None = None) -> Column:
    """A ``CASE WHEN`` chain: the value of the first true condition."""
    expr = None
    for cond, value in pairs:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        return default if default is not None else F.lit(None)
    return expr.otherwise(default) if default is not None else expr


def exact_recode(col: Column, mapping: dict[str, str | None]) -> Column:
    """Replace exact matches by their mapped value (which may be null); keep the rest."""
    expr = None
    for key, value in mapping.items():
        target = F.lit(value).cast("string")
        expr = F.when(col == key, target) if expr is None else expr.when(col == key, target)
    return col if expr is None else expr.otherwise(col)


def starts_with_any(col: Column, prefixes: Iterable[str]) -> Column:
    expr = None
    for prefix in prefixes:
        test = col.startswith(prefix)
        expr = test if expr is None else (expr | test)
    return expr if expr is not None else F.lit(False)


def equal_or_false(a: Column, b: Column) -> Column:
    """``a == b`` with a missing operand counted as not equal."""
    return F.coalesce(a == b, F.lit(False))


def tube_operator_code(tube: Column) -> Column:
    return F.when(F.length(tube) >= 2, F.substring(tube, 1, 2))


def tube_prefix(tube: Column) -> Column:
    return F.when(F.length(tube) >= 4, F.substring(tube, 1, 4))


def tube_date(tube: Column) -> Column:
    """Characters 6-11 read as ``yyMMdd`` (years 2000-2099); null if not a valid date."""
    digits = F.substring(tube, 6, 6)
    return F.when(
        (F.length(tube) >= 11) & digits.rlike(r"^[0-9]{6}$"),
        F.try_to_date(digits, "yyMMdd"),
    )


def tube_number(tube: Column) -> Column:
    """The integer between the second and third underscore, null unless all digits."""
    parts = F.split(tube, "_")
    piece = F.get(parts, 2)
    return F.when((F.size(parts) >= 4) & piece.rlike(r"^[0-9]+$"), piece.try_cast("int"))


def tube_team_number(tube: Column) -> Column:
    """The three characters before the last four, as an integer (the team number)."""
    piece = F.when(F.length(tube) >= 7, F.substring(tube, F.length(tube) - 6, 3))
    return F.when(piece.rlike(r"^[0-9]{3}$"), piece.try_cast("int"))


def in_ranges(value: Column, ranges: Iterable[tuple[int, int]]) -> Column:
    expr = None
    for lo, hi in ranges:
        test = value.between(lo, hi)
        expr = test if expr is None else (expr | test)
    return F.coalesce(expr, F.lit(False)) if expr is not None else F.lit(False)
