"""Date and time column expressions."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, floor, lit, pmod, trunc, weekday, when

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for anything else.

    A plain cast would also accept ``2018-10`` or a padded date, assigning the flight an inferred date.
    Four-digit years allow fewer than 3.7 million distinct dates, which bounds the size of every daily table.
    """
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def date_literal(day: date) -> Column:
    """Return a date literal. Unlike ``lit``, this supports the very early years found in mistyped dates."""
    return lit(day.isoformat()).cast("date")


def hour_from_hhmm(hhmm: Column) -> Column:
    """Extract the hour, modulo 24, from an HHMM time such as 1435. 2400 gives 0 and -1 gives 23."""
    return pmod(floor(hhmm / 100), lit(24)).cast("int")


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return date_sub(day, weekday(day))
