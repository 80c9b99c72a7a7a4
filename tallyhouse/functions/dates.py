"""Column expressions for day-first dates and times of day. All timestamps are ``timestamp_ntz``."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat_ws,
    hour,
    lit,
    lpad,
    nullif,
    regexp_extract,
    rtrim,
    struct,
    substring,
    substring_index,
    trim,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.functions.text import zero_pad

# Pivot year for source dates: any later year is shifted back one century.
LATEST_YEAR = 2025

# Accepted formats: d/M/yy or d/M/yyyy (excluding year 0000), HHmmss, and HH:mm:ss.
DAY_FIRST_DATE_PATTERN = r"^ *[0-9]{1,2}/[0-9]{1,2}/(?:[0-9]{2}|(?!0000)[0-9]{4}) *\z"
COMPACT_TIME_PATTERN = r"^(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"
COLON_TIME_PATTERN = r"^(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# Regex for each date format field. Years have two or four digits, excluding 0000.
FORMAT_FIELD_PATTERNS = {
    "yyyy": "(?<year>(?!0000)[0-9]{4})",
    "yy": "(?<year>(?!0000)[0-9]{4}|[0-9]{2})",
    "MM": "(?<month>[0-9]{2})",
    "M": "(?<month>[0-9]{1,2})",
    "dd": "(?<day>[0-9]{2})",
    "d": "(?<day>[0-9]{1,2})",
    "HH": "(?:[01][0-9]|2[0-3])",
    "H": "(?:2[0-3]|[01]?[0-9])",
    "mm": "[0-5][0-9]",
}


def parse_day_first(text: ColumnOrName) -> Column:
    """Parse a day/month/year string as a date, interpreting a two-digit year as 20yy."""
    trimmed = trim(text)
    day = substring_index(trimmed, "/", 1)
    month = substring_index(substring_index(trimmed, "/", 2), "/", -1)
    iso_date = concat_ws("-", _extract_year(text), month, day)
    return when(
        as_column(text).rlike(DAY_FIRST_DATE_PATTERN), iso_date.try_cast("date")
    )


def roll_back_century(date: ColumnOrName, latest_year: int = LATEST_YEAR) -> Column:
    """Shift a date after ``latest_year`` back 100 years, once. 29 February becomes the 28th in a non-leap year."""
    return _subtract_century_if(F.year(date) > latest_year, date)


def read_date(text: ColumnOrName, latest_year: int = LATEST_YEAR) -> Column:
    """Parse a feed date: ``21/6/65`` is 1965-06-21, ``2/8/16`` is 2016-08-02 and ``31/2/16`` is null."""
    # Compare the year string instead of the parsed date so that Spark parses only once.
    return _subtract_century_if(
        _extract_year(text) > f"{latest_year:04d}", parse_day_first(text)
    )


def parse_by_format(text: ColumnOrName, date_format: str) -> Column:
    """Parse a date using a format of ``FORMAT_FIELD_PATTERNS`` keys and literals; a two-digit year is 20yy.

    Leading and trailing spaces are ignored. Time fields are validated, then discarded. Spark's built-in parser is
    avoided because it depends on the session's time parser policy and rejects a four-digit year for ``yy``.
    """
    tokens = re.findall("|".join([*FORMAT_FIELD_PATTERNS, "."]), date_format, re.DOTALL)
    pattern = (
        "^"
        + "".join(
            FORMAT_FIELD_PATTERNS.get(token) or f"\\x{{{ord(token):x}}}"
            for token in tokens
        )
        + r"\z"
    )
    if any(pattern.count(f"<{field}>") != 1 for field in ("year", "month", "day")):
        raise ValueError(
            f"the format {date_format!r} must have one year, one month and one day"
        )
    trimmed = trim(text)
    year, month, day = (
        _extract_date_field(trimmed, tokens, pattern, field)
        for field in ("year", "month", "day")
    )
    iso_date = concat_ws("-", _extract_year(year), month, day)
    return when(trimmed.rlike(pattern), iso_date.try_cast("date"))


def read_date_by_formats(
    text: ColumnOrName, formats: Sequence[str], latest_year: int = LATEST_YEAR
) -> Column:
    """Parse with the first matching format and return a (``date``, ``format``) struct, or null if none matches.

    Dates after ``latest_year`` are shifted back one century, as in ``read_date``.
    """
    candidates = [parse_by_format(text, fmt) for fmt in formats]
    null_date = lit(None).cast("date")
    null_format = lit(None).cast("string")
    date = roll_back_century(coalesce(*candidates, null_date), latest_year)
    matched_format = coalesce(
        *[when(parsed.isNotNull(), fmt) for parsed, fmt in zip(candidates, formats)],
        null_format,
    )
    # Subexpression elimination only applies outside conditional branches, so build the struct first, then null it out.
    result = struct(date.alias("date"), matched_format.alias("format"))
    return nullif(result, struct(null_date.alias("date"), null_format.alias("format")))


def clock_time(packed: ColumnOrName) -> Column:
    """Format HHmmss (leading zeros optional) as HH:mm:ss: ``91103`` is ``09:11:03``, ``240000`` is null."""
    digits = zero_pad(packed, 6)
    return when(
        digits.rlike(COMPACT_TIME_PATTERN),
        concat_ws(":", *[substring(digits, pos, 2) for pos in (1, 3, 5)]),
    )


def is_clock_time(text: ColumnOrName) -> Column:
    return as_column(text).rlike(COLON_TIME_PATTERN)


def packed_moment(date: ColumnOrName, packed: ColumnOrName) -> Column:
    """Combine a date and an HHmmss string into a timestamp; null unless both are valid."""
    digits = zero_pad(packed, 6)
    return when(
        digits.rlike(COMPACT_TIME_PATTERN),
        _build_timestamp(date, _parse_seconds_of_day(digits, (1, 3, 5))),
    )


def clock_moment(date: ColumnOrName, time_text: ColumnOrName) -> Column:
    """Combine a date and an HH:mm:ss string into a timestamp; null unless both are valid."""
    return when(
        is_clock_time(time_text),
        _build_timestamp(date, _parse_seconds_of_day(time_text, (1, 4, 7))),
    )


def start_of_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which applies the session time zone's DST rules."""
    return _build_timestamp(as_column(timestamp).cast("date"), hour(timestamp) * 3600)


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return whole wall-clock seconds since 1970-01-01 00:00:00."""
    return (as_column(timestamp) - timestamp_literal(datetime(1970, 1, 1))).cast("long")


def timestamp_literal(value: datetime) -> Column:
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def completed_years(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of full years between two dates, as when calculating an age."""
    before_anniversary = struct(F.month(end), F.day(end)) < struct(
        F.month(start), F.day(start)
    )
    return F.year(end) - F.year(start) - before_anniversary.cast("int")


def _extract_date_field(
    text: Column, tokens: Sequence[str], pattern: str, field: str
) -> Column:
    """Extract a field's digits from text that matches the format. Delimited fields skip a second regex match."""
    field_index = next(
        i
        for i, token in enumerate(tokens)
        if f"<{field}>" in FORMAT_FIELD_PATTERNS.get(token, "")
    )
    before = tokens[:field_index]
    after = tokens[field_index + 1 :]
    if any(
        neighbour in FORMAT_FIELD_PATTERNS or neighbour.isdigit()
        for neighbour in [*before[-1:], *after[:1]]
    ):
        return regexp_extract(
            text, pattern, re.findall(r"<(\w+)>", pattern).index(field) + 1
        )
    prefix = (
        substring_index(text, after[0], before.count(after[0]) + 1) if after else text
    )
    return substring_index(prefix, before[-1], -1) if before else prefix


def _extract_year(text: ColumnOrName) -> Column:
    return lpad(substring_index(rtrim(text), "/", -1), 4, "20")


def _subtract_century_if(condition: Column, date: ColumnOrName) -> Column:
    return add_months(date, when(condition, -100 * 12).otherwise(0))


def _parse_seconds_of_day(
    text: ColumnOrName, positions: tuple[int, int, int]
) -> Column:
    hours, minutes, seconds = (
        substring(text, pos, 2).try_cast("int") for pos in positions
    )
    return hours * 3600 + minutes * 60 + seconds


def _build_timestamp(date: ColumnOrName, seconds: Column) -> Column:
    return as_column(date).cast("timestamp_ntz") + seconds.cast("interval second")
