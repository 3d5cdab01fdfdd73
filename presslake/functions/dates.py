"""Publication date parsing for source feeds, and timestamp helpers independent of the session time zone.

Spark's datetime parser accepts different strings under its legacy and corrected policies and
throws on some almost-valid inputs, so each format is matched by regex and only calendar validation
is left to a cast.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    lit,
    month,
    pmod,
    substring,
    timestamp_seconds,
    try_element_at,
    unix_date,
    unix_micros,
    unix_seconds,
)

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Supported formats in order of precedence, each with a regex replacement that yields year-month-day.
DATE_FORMATS = (
    ("{name} {day}, {year}", "$3-$1-$2"),  # Mar 5, 2017 and March 5, 2017
    ("{year}-{month}-{day}", "$1-$2-$3"),  # 2017-03-05
    ("{day}/{month}/{year}", "$3-$2-$1"),  # 05/03/2017
    ("{month}-{day}-{year}", "$3-$1-$2"),  # 03-05-2017
    ("{month}/{day}/{year}", "$3-$1-$2"),  # 3/25/2017
    ("{day}-{short_name}-{short_year}", "20$3-$2-$1"),  # 5-Mar-17
)
DATE_PART_PATTERNS = {
    "day": r"(\d\d?)",
    "month": r"(0?\d|1[0-2])",
    "name": "([A-Za-z]+)",
    "short_name": "([A-Za-z]{3})",
    "year": r"((?!0000)\d{4})",
    "short_year": r"(\d\d)",
}

SECONDS_PER_DAY = 86_400
_MONTH_NUMBERS = ", ".join(
    f"'{variant}', '{number}'"
    for number, name in enumerate(MONTH_NAMES, 1)
    for variant in dict.fromkeys((name[:3].lower(), name.lower()))
)


def parse_date(column: str) -> Column:
    """Parse `column` with the first format that fully matches and gives a valid date, or return null.

    Leading and trailing spaces are ignored. Month names are English and case-insensitive.
    """
    return coalesce(
        *(
            expr(_build_date_parse_sql(f"`{column}`", date_format, replacement))
            for date_format, replacement in DATE_FORMATS
        )
    )


def _build_date_parse_sql(column_sql: str, date_format: str, replacement: str) -> str:
    pattern = rf"r'\A *{date_format.format(**DATE_PART_PATTERNS)} *\z'"
    date_sql = f"regexp_replace({column_sql}, {pattern}, '{replacement}')"
    if "name" in date_format:
        month_name_sql = f"regexp_extract({column_sql}, '[A-Za-z]+', 0)"
        month_number_sql = f"map({_MONTH_NUMBERS})[translate({month_name_sql}, '{ascii_uppercase}', '{ascii_lowercase}')]"
        date_sql = f"replace({date_sql}, {month_name_sql}, {month_number_sql})"
    return (
        f"CASE WHEN {column_sql} RLIKE {pattern} THEN try_cast({date_sql} AS date) END"
    )


def midnight_utc(date: Column) -> Column:
    """Return the timestamp of midnight UTC at the start of `date`."""
    return timestamp_seconds(unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def year_of(date: Column) -> Column:
    """Extract the year from a date or year-month string, e.g. '2017'."""
    return substring(date.cast("string"), 1, 4)


def month_of(date: Column) -> Column:
    """Extract the month from a date or year-month string, e.g. '03'."""
    return substring(date.cast("string"), 6, 2)


def year_month_of(date: Column) -> Column:
    """Extract the year and month from a date, e.g. '2017-03'."""
    return substring(date.cast("string"), 1, 7)


def month_name_of(date: Column) -> Column:
    """Return the English month name of a date, e.g. 'March'."""
    return try_element_at(lit(list(MONTH_NAMES)), month(date))


def format_iso_utc(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 in UTC, e.g. 2018-03-01T09:05:00.000000+00:00."""
    # Spark's formatters depend on the session time zone and parser policy, so compute the fields directly.
    seconds = unix_seconds(timestamp)
    date = date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int"))
    second_of_day = pmod(seconds, SECONDS_PER_DAY)
    time_parts = (
        floor(second_of_day / 3600),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
        pmod(unix_micros(timestamp), 1_000_000),
    )
    return concat(
        date.cast("string"), format_string("T%02d:%02d:%02d.%06d+00:00", *time_parts)
    )
