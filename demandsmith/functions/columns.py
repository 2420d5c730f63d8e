"""Column expressions shared by the operators.

Every helper returns a ``Column`` built from ``pyspark.sql.functions`` so that
the work stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meteorological seasons by calendar month.
WINTER_MONTHS = (12, 1, 2)
SPRING_MONTHS = (3, 4, 5)
SUMMER_MONTHS = (6, 7, 8)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: Column | str) -> Column:
    """NaN, +Infinity and -Infinity become null; every other value is kept."""
    x = col_of(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


# White space trimmed from product codes: space, tab, line feed, carriage return,
# form feed and vertical tab.
SKU_WHITESPACE = " \t\n\r\f\x0b"


def normalize_sku(c: Column | str) -> Column:
    """Product codes trimmed of surrounding white space and upper-cased."""
    return F.upper(F.btrim(col_of(c), F.lit(SKU_WHITESPACE)))


def on_one_line(text: Column | str) -> Column:
    """Text without line breaks: they become ``\\n`` and ``\\r``, and a backslash becomes two. For files that are read line by line."""
    return F.replace(F.replace(F.replace(col_of(text), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def with_line_breaks(text: Column | str) -> Column:
    """The text that ``on_one_line`` was given."""
    parts = F.split(col_of(text), r"\\\\")
    return F.array_join(F.transform(parts, lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))), "\\")


def season_of(date_col: Column | str) -> Column:
    m = F.month(col_of(date_col))
    return (
        F.when(m.isin(*WINTER_MONTHS), F.lit("Winter"))
        .when(m.isin(*SPRING_MONTHS), F.lit("Spring"))
        .when(m.isin(*SUMMER_MONTHS), F.lit("Summer"))
        .otherwise(F.lit("Fall"))
    )


def clip_between(x: Column, lo: Column, hi: Column) -> Column:
    """Clip that keeps a null value null and ignores null bounds.

    ``least(greatest(x, lo), hi)`` would turn a null ``x`` into ``lo``.
    """
    return F.when(x.isNull(), F.lit(None)).when(x < lo, lo).when(x > hi, hi).otherwise(x)


def floor_at_zero(x: Column) -> Column:
    """``max(0, x)`` that keeps null as null (``greatest`` skips nulls)."""
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(x, F.lit(0.0)))


def whole_number_half_even(x: Column) -> Column:
    """Integer text of ``x`` rounded half to even, as Python's ``%.0f`` / ``round``."""
    return F.bround(x, 0).cast("long").cast("string")


def whole_number_half_up(x: Column) -> Column:
    """Integer text of ``x`` rounded half towards +infinity, as JavaScript ``Math.round``."""
    return F.floor(x + F.lit(0.5)).cast("long").cast("string")


def shortest_float_text(x: Column | str) -> Column:
    """The shortest decimal text that reads back as the same double, as Python's ``repr``.

    Spark renders doubles with Java's ``Double.toString``, which uses the same
    shortest digits but switches to scientific notation outside ``[1e-3, 1e7)``.
    Python writes ``[1e-4, 1e16)`` positionally (``10000000.0``, ``0.0001``) and
    the rest as ``1e+16`` or ``2.5e-05``. The digits are rearranged with string
    functions only, so the expression stays in generated code.
    """
    x = col_of(x)
    s = x.cast("string")
    sci = s.rlike(r"^-?\d\.\d+E-?\d+$")
    sign = F.regexp_extract(s, r"^(-?)", 1)
    lead = F.regexp_extract(s, r"^-?(\d)\.", 1)
    frac = F.regexp_extract(s, r"\.(\d+)E", 1)
    frac = F.when(frac == "0", F.lit("")).otherwise(frac)
    exp = F.regexp_extract(s, r"E(-?\d+)$", 1).cast("int")
    digits = F.concat(lead, frac)
    int_len = exp + 1
    # Positive exponent: the decimal point moves right by ``exp`` places.
    big = F.when(
        F.length(digits) <= int_len,
        F.concat(sign, F.rpad(digits, int_len, "0"), F.lit(".0")),
    ).otherwise(
        F.concat(sign, F.substr(digits, F.lit(1), int_len), F.lit("."),
                 F.substr(digits, int_len + 1))
    )
    # Negative exponent: zeros between the point and the digits.
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    python_sci = F.concat(
        sign, lead, F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")),
        F.lit("e"), F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exp).cast("string"), 2, "0"),
    )
    absx = F.abs(x)
    positional_range = (absx >= F.lit(1e-4)) & (absx < F.lit(1e16))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(sci & positional_range & (exp >= 0), big)
        .when(sci & positional_range, small)
        .when(sci, python_sci)
        .otherwise(s)
    )
