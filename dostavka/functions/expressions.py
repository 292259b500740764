"""Column expressions with the exact semantics the reports need.

Money stays decimal end to end: literals are ``Decimal``, never floats, and rounding is
half away from zero (Spark's decimal ``round``). Text joins use ``concat``, which yields
NULL when any part is NULL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: ColumnOrName, precision: int = 38) -> Column:
    """Cast to a decimal with two places (roubles and kopecks)."""
    return _col(c).cast(f"decimal({precision},2)")


def full_name(first: ColumnOrName, last: ColumnOrName, middle: ColumnOrName) -> Column:
    """``first last middle`` joined by single spaces; NULL when any part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last), F.lit(" "), _col(middle))


def contains_lower(c: ColumnOrName, needle: str) -> Column:
    """True when the full-Unicode lower-cased text contains ``needle``; NULL text gives NULL."""
    return F.lower(_col(c)).contains(needle)


def folded_text(c: ColumnOrName) -> Column:
    """Lower-cased text without outer white space and with single spaces for the rest;
    no-break spaces are white space too."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), r"(?U)\s+", " "))


def count_of_char(c: ColumnOrName, char: str) -> Column:
    """Number of occurrences of one character, case-sensitive; NULL text gives NULL."""
    text = _col(c)
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(char), F.lit("")))


def integer_divide(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Truncating division of integers, as SQL ``a div b``; exact for any size."""
    return F.call_function("div", _col(a), _col(b))


def percent_text(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``100 * part / whole`` truncated to an integer and followed by ``%``."""
    return F.concat(
        integer_divide(F.lit(100) * _col(part).cast("long"), _col(whole)).cast("string"),
        F.lit("%"),
    )


def line_value(price: ColumnOrName = "price", quantity: ColumnOrName = "quantity") -> Column:
    """Value of one order line, ``price * quantity``, exact in decimals."""
    return _col(price) * _col(quantity)


def round_money(c: ColumnOrName) -> Column:
    """Round to kopecks, half away from zero, typed ``decimal(38,2)``."""
    return F.round(_col(c), 2).cast("decimal(38,2)")


def round_to_whole(c: ColumnOrName) -> Column:
    """Round to a whole number, half away from zero, keeping the decimal type.

    This is what a cast of a decimal to an integer does in PostgreSQL (10.5 gives
    11), unlike Spark's cast, which truncates.
    """
    return F.round(_col(c), 0)


def rounded_mean_of_money(price: ColumnOrName) -> Column:
    """Aggregate: the exact mean of the non-NULL values of a two-place decimal, rounded to
    kopecks half away from zero, as ``decimal(38,2)``; NULL when no value is present.

    The mean is computed on whole kopecks with integer arithmetic,
    ``sign(s) * ((2|s| + n) div 2n)``, so no intermediate rounding can move the result.
    """
    cents = F.sum(_col(price) * F.lit(100)).cast("decimal(38,0)")
    n = F.count(_col(price)).cast("decimal(38,0)")
    rounded = F.signum(cents).cast("decimal(38,0)") * integer_divide(
        F.abs(cents) * F.lit(2) + n, n * F.lit(2)
    ).cast("decimal(38,0)")
    return F.when(n > 0, (rounded / F.lit(100)).cast("decimal(38,2)"))


def month_name_padded(ts: ColumnOrName) -> Column:
    """English month name right-padded with spaces to nine characters ('May      ')."""
    return F.rpad(F.date_format(_col(ts), "MMMM"), 9, " ")


def year_text(ts: ColumnOrName) -> Column:
    """Calendar year as decimal text."""
    return F.year(_col(ts)).cast("string")


def month_start(ts: ColumnOrName) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def _as_of_lit(as_of: _dt.date | str) -> Column:
    day = _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return F.lit(day)


def calendar_year_age(birthday: ColumnOrName, as_of: _dt.date | str) -> Column:
    """``year(as_of) - year(birthday)``, ignoring whether the birthday has passed."""
    return F.year(_as_of_lit(as_of)) - F.year(_col(birthday))


def completed_years_age(birthday: ColumnOrName, as_of: _dt.date | str) -> Column:
    """Whole years completed between ``birthday`` and ``as_of``."""
    b = _col(birthday)
    day = _as_of_lit(as_of)
    not_yet = (F.month(b) > F.month(day)) | (
        (F.month(b) == F.month(day)) & (F.dayofmonth(b) > F.dayofmonth(day))
    )
    return calendar_year_age(b, as_of) - F.when(not_yet, 1).otherwise(0)



def microseconds(ts: ColumnOrName) -> Column:
    """Microseconds from 1970 to a zone-free timestamp, whatever the session's time zone."""
    c = _col(ts)
    minutes = (F.unix_date(F.to_date(c)).cast("long") * 24 + F.hour(c)) * 60 + F.minute(c)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")


def hour_start(ts: ColumnOrName) -> Column:
    """The beginning of the clock hour of a zone-free timestamp."""
    c = _col(ts)
    return c - F.make_dt_interval(mins=F.minute(c), secs=F.extract(F.lit("SECOND"), c))
