"""Expressions for parsing hire dates and deriving calendar values from them."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25
MICROS_PER_DAY = 86_400_000_000

# Strict yyyy-MM-dd, excluding the invalid year 0000.
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Other common date formats, from manual entry or source systems.
_FALLBACK_DATE_FORMATS = (
    *("yyyy-M-d", "yyyy/M/d", "yyyy.M.d", "yyyyMMdd"),
    *("d-M-yyyy", "d/M/yyyy", "d.M.yyyy", "M-d-yyyy", "M/d/yyyy"),
    *("d-MMM-yyyy", "d MMM yyyy", "d MMMM yyyy", "MMM d, yyyy", "MMMM d, yyyy"),
)
_PADDING_OR_TIME = r"\A\s+|(?:[ T][0-9]{1,2}:[0-9:.]+Z?)?\s*\z"


def parse_iso_date(string_col: str) -> Column:
    """Parse a string column as a strict yyyy-MM-dd date, returning null for invalid values.

    A plain cast would also accept padding, one-digit months and a trailing time.
    """
    column = F.col(string_col)
    return F.when(column.rlike(_ISO_DATE_PATTERN), column.try_cast("date"))


def parse_candidate_dates(string_col: str) -> Column:
    """Parse a string column into an array of possible dates: 03/05/2020 has two, 27/11/2018 one."""
    date_str = F.regexp_replace(string_col, _PADDING_OR_TIME, "")

    def try_parse(date_format: str) -> Column:
        # Check the separators with a regex first, because a failed parse is far more expensive.
        pattern = re.sub("[yMd]+", "[0-9A-Za-z]+", re.escape(date_format))
        return F.when(
            date_str.rlike(rf"\A{pattern}\z"), F.try_to_date(date_str, date_format)
        )

    candidates = F.array(*map(try_parse, _FALLBACK_DATE_FORMATS))
    return F.array_distinct(F.filter(candidates, lambda d: F.year(d).between(1, 9999)))


def tenure_years(hire_date_col: str, as_of: date) -> Column:
    """Return the years from a hire date column to ``as_of``, rounded to one decimal place.

    No whole number of days lies halfway between two tenths of a year, so adding 0.5 and
    flooring is exact. This avoids a slow double-to-decimal conversion on every row.
    """
    tenths = f"floor(datediff(DATE '{as_of}', {hire_date_col}) * 10D / {DAYS_PER_YEAR}D + 0.5D)"
    return F.expr(f"CAST(CAST({tenths} AS decimal(6,0)) * 0.1 AS decimal(5,1))")


def date_key(date_col: str) -> Column:
    """Convert a date column to an integer yyyyMMdd key."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def padded_month_name(date_col: str) -> Column:
    """Return the English month name, right-padded to nine characters (the length of September)."""
    return F.rpad(F.date_format(date_col, "MMMM"), 9, " ")


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    micros = f"unix_micros({timestamp_col})"
    epoch_days = f"({micros} - pmod({micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY}"
    return F.expr(f"date_from_unix_date(CAST({epoch_days} AS int))")
