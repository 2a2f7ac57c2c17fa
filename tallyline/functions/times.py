"""Timestamp parsing for exported data. Results are timezone-naive, so the session time zone has no effect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions.text import WHITESPACE_PATTERN

_DAY_FIRST_PATTERN = rf"(?s)\A{WHITESPACE_PATTERN}*(\d\d)/(\d\d)/(\d\d\d\d){WHITESPACE_PATTERN}+(\d\d:\d\d).*"

_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_UTC_OFFSET_PATTERN = r" ?(?:Z|[+-]\d\d(?::?\d\d)?)"
_ISO_PATTERN = rf"\A{WHITESPACE_PATTERN}*({_DATE_PATTERN}(?:{_TIME_PATTERN}|(?!{_UTC_OFFSET_PATTERN})))(?:{_UTC_OFFSET_PATTERN})?{WHITESPACE_PATTERN}*\z"

MONTHS = (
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

# The 12 months in four formats: number, zero-padded number, full name and three-letter abbreviation.
_MONTH_ALIASES = ",".join(
    template.format(number, name.lower())
    for template in ("{0}", "{0:02}", "{1}", "{1:.3}")
    for number, name in enumerate(MONTHS, 1)
)
# The 24 hours in four formats: 24-hour and 12-hour, padded or not. Each is prefixed with 0; a bare 0 is midnight.
_HOURS = [(hour, "") for hour in range(24)] + [
    (hour or 12, am_pm) for am_pm in ("am", "pm") for hour in range(12)
]
_HOUR_ALIASES = ",".join(
    [*(f"0{hour:0{width}}{am_pm}" for width in (1, 2) for hour, am_pm in _HOURS), "0"]
)
_YEAR_PATTERN = r"(?!0000)\d\d\d\d"
_FALLBACK_TIMESTAMP_PATTERN = rf"""(?ix) \A {WHITESPACE_PATTERN}*+
    (?: (?<year1>{_YEAR_PATTERN}) (?<mark>[-/.]) (?<month1>\d\d?) \k<mark> (?<day1>\d\d?)
      | (?<year2>{_YEAR_PATTERN}) (?<month2>\d\d) (?<day2>\d\d)
      | (?<day3>\d\d?) {WHITESPACE_PATTERN}++ (?<month3>[a-z]++) {WHITESPACE_PATTERN}++ (?<year3>{_YEAR_PATTERN})
      | (?<month4>[a-z]++) {WHITESPACE_PATTERN}++ (?<day4>\d\d?) ,? {WHITESPACE_PATTERN}++ (?<year4>{_YEAR_PATTERN}) )
    (?: {WHITESPACE_PATTERN}++ (?<hour>\d\d?) : (?<minute>\d\d) (?: : (?<second>[0-5]\d) )? {WHITESPACE_PATTERN}*+ (?<half>[ap]m)? )?
    {WHITESPACE_PATTERN}*+ \z"""


def read_timestamp(text: Column | str) -> Column:
    """Parse a timestamp in any supported format with an unambiguous day and month; otherwise return null.

    Accepts the `parse_standard_timestamp` formats, plus `2024/3/5` (with slashes, dots or dashes),
    `20240305`, `5 Mar 2024` and `March 5, 2024`, each with an optional 24-hour or 12-hour time.
    """
    return F.coalesce(parse_standard_timestamp(text), _parse_fallback_timestamp(text))


def parse_standard_timestamp(text: Column | str) -> Column:
    """Parse an ISO or `DD/MM/YYYY HH:MM` timestamp, returning null for anything else.

    Text after a day-first timestamp is dropped, and an ISO UTC offset is ignored. Day and month are
    never swapped to fix an invalid date, since that would move sales between months.
    """
    iso_text = F.regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1 $4")
    return F.regexp_extract(iso_text, _ISO_PATTERN, 1).try_cast("timestamp_ntz")


def _parse_fallback_timestamp(text: Column | str) -> Column:
    def extract_field(replacement: str) -> Column:
        return F.lower(F.regexp_replace(text, _FALLBACK_TIMESTAMP_PATTERN, replacement))

    year, month, day = (
        extract_field("".join(f"${{{field}{variant}}}" for variant in "1234"))
        for field in ("year", "month", "day")
    )
    minute, second = (
        extract_field(f"0${{{field}}}").try_cast("int")
        for field in ("minute", "second")
    )
    month = (F.find_in_set(month, F.lit(_MONTH_ALIASES)) - 1) % 12 + 1
    hour = (
        F.find_in_set(extract_field("0${hour}${half}"), F.lit(_HOUR_ALIASES)) - 1
    ) % 24
    timestamp = F.try_make_timestamp_ntz(
        year.try_cast("int"), month, day.try_cast("int"), hour, minute, second
    )
    return F.when(F.regexp_like(text, F.lit(_FALLBACK_TIMESTAMP_PATTERN)), timestamp)


def is_day_first(text: Column | str) -> Column:
    """Return whether the text starts with the `DD/MM/YYYY HH:MM` format, without validating the date."""
    return F.regexp_like(text, F.lit(_DAY_FIRST_PATTERN))


def parse_date(text: Column | str) -> Column:
    """Parse the text with `read_timestamp` and cast the result to a date."""
    return read_timestamp(text).cast("date")


def year_month(date_col: Column | str) -> Column:
    """Format a date as `YYYY-MM`."""
    return F.substring(F.to_date(date_col).cast("string"), 1, 7)


def next_month(month: Column | str) -> Column:
    """Return the `YYYY-MM` month after the given one."""
    return year_month(F.add_months(F.concat(month, F.lit("-01")), 1))


def month_index(date_col: Column | str) -> Column:
    """Convert a date to an index that increases by one each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)
