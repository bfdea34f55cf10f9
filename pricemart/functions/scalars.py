"""Scalar column expressions used by the models.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run column-wise on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"

# size_quantity modes: ``guarded`` accepts only digits with at most one dot and
# concatenates the digits (so 2.5 reads 25); ``digits`` keeps every digit of
# any size text; ``decimal`` reads the first number with its fraction.
SIZE_MODES = ("guarded", "digits", "decimal")

_GUARD = r"^[0-9]*\.?[0-9]*\z"
_FIRST_NUMBER = r"[0-9]+(?:\.[0-9]+)?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    return _col(c).cast(MONEY)


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case MD5 hex of the parts' text joined by '-', a null part as ''."""
    return F.md5(F.concat_ws("-", *[F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts]))


def size_quantity(size: Column | str, mode: str = "guarded") -> Column:
    """Numeric quantity read from a free-text size such as '200g' or '2.5'."""
    s = _col(size)
    digits = F.regexp_replace(s, "[^0-9]", "")
    has_digit = s.rlike("[0-9]")
    if mode == "guarded":
        return F.when(s.rlike(_GUARD) & has_digit, digits.try_cast(MONEY))
    if mode == "digits":
        return F.when(has_digit, digits.try_cast(MONEY))
    if mode == "decimal":
        return F.when(has_digit, F.regexp_extract(s, _FIRST_NUMBER, 0).try_cast(MONEY))
    raise ValueError(f"unknown size mode {mode!r}; expected one of {SIZE_MODES}")


def _trim_spaces(c: Column) -> Column:
    return F.trim(c, F.lit(" "))


def size_unit(size: Column | str) -> Column:
    """Size text with every digit removed and spaces trimmed ('1.5kg' -> '.kg')."""
    return _trim_spaces(F.regexp_replace(_col(size), "[0-9]", ""))


def size_unit_decimal(size: Column | str) -> Column:
    """Unit text for the ``decimal`` mode: the first number goes with its dot."""
    without_first = F.regexp_replace(_col(size), r"^([^0-9]*)" + _FIRST_NUMBER, "$1")
    return _trim_spaces(F.regexp_replace(without_first, "[0-9]", ""))


def unit_price(price: Column | str, quantity: Column | str) -> Column:
    """Price per size unit to 4 places, halves away from zero; null on 0 or null."""
    q = _col(quantity)
    return F.round(F.try_divide(_col(price), F.when(q != 0, q)), 4).cast(MONEY)


def midnight(d: Column | str) -> Column:
    """A date as a timestamp without time zone at 00:00."""
    return _col(d).cast("timestamp_ntz")


# Reference SQL (DuckDB dialect, tables as views under their names).

SIZE_PARSE_MODES_SQL = """
SELECT size,
       CASE WHEN regexp_full_match(size, '[0-9]*\\.?[0-9]*') AND regexp_matches(size, '[0-9]')
            THEN TRY_CAST(regexp_replace(size, '[^0-9]', '', 'g') AS DECIMAL(18,4)) END AS quantity_guarded,
       CASE WHEN regexp_matches(size, '[0-9]')
            THEN TRY_CAST(regexp_replace(size, '[^0-9]', '', 'g') AS DECIMAL(18,4)) END AS quantity_digits,
       CASE WHEN regexp_matches(size, '[0-9]')
            THEN TRY_CAST(regexp_extract(size, '[0-9]+(\\.[0-9]+)?', 0) AS DECIMAL(18,4)) END AS quantity_decimal,
       trim(regexp_replace(size, '[0-9]', '', 'g'), ' ') AS size_unit,
       trim(regexp_replace(regexp_replace(size, '^([^0-9]*)[0-9]+(\\.[0-9]+)?', '\\1'), '[0-9]', '', 'g'), ' ')
         AS size_unit_decimal,
       CAST(COUNT(*) AS BIGINT) AS n_rows
FROM staging_rows WHERE size IS NOT NULL GROUP BY size
"""
