"""Column expressions for parsing and cleaning dirty source text.

All expressions use only Spark built-in functions. Unparseable text returns null instead of raising,
and results do not depend on ANSI mode, the time parser policy, the session time zone or the run date.
"""

from tallyhouse.functions.dates import (
    LATEST_YEAR,
    clock_moment,
    clock_time,
    completed_years,
    epoch_seconds,
    is_clock_time,
    packed_moment,
    parse_by_format,
    parse_day_first,
    read_date,
    read_date_by_formats,
    roll_back_century,
    start_of_hour,
    timestamp_literal,
)
from tallyhouse.functions.numbers import (
    MONEY,
    floor_divide,
    money_sum,
    read_dollars,
    read_money,
    share,
    stored_money,
)
from tallyhouse.functions.pseudonyms import hmac_sha256
from tallyhouse.functions.text import (
    cut_padding,
    empty_as_null,
    exceeds,
    names_where,
    recode,
    standard_spelling,
    zero_pad,
)

__all__ = [
    "LATEST_YEAR",
    "MONEY",
    "clock_moment",
    "clock_time",
    "completed_years",
    "cut_padding",
    "empty_as_null",
    "epoch_seconds",
    "exceeds",
    "floor_divide",
    "hmac_sha256",
    "is_clock_time",
    "money_sum",
    "names_where",
    "packed_moment",
    "parse_by_format",
    "parse_day_first",
    "read_date",
    "read_date_by_formats",
    "read_dollars",
    "read_money",
    "recode",
    "roll_back_century",
    "share",
    "standard_spelling",
    "start_of_hour",
    "stored_money",
    "timestamp_literal",
    "zero_pad",
]
