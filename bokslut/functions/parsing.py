"""Parse account codes, posting dates and split amounts from raw text and integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An account code is a decimal number: optional sign, digits, optional fraction.
CODE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# The two layouts a posting timestamp is stored in, with a real time of day.
_TIME = r"([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]"
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
COMPACT_PATTERN = r"^[0-9]{8}" + _TIME + r"\z"


def code_number(code: Column) -> Column:
    """Account code as a whole number, the fraction cut off toward zero.

    '0100' gives 100, '1930.5' gives 1930, '-12.7' gives -12; text that is not
    a number (or does not fit a long) gives NULL.
    """
    whole = F.regexp_extract(code, r"^([+-]?[0-9]+)", 1)
    return F.when(code.rlike(CODE_PATTERN), whole.try_cast("long"))


def code_reason(code: Column) -> Column:
    """'no_code' for an empty or missing code, 'bad_code' for one that does not parse."""
    return (F.when(code.isNull() | (code == ""), F.lit("no_code"))
            .when(code_number(code).isNull(), F.lit("bad_code")))


def posting_day(post_date: Column) -> Column:
    """Calendar day written in a posting timestamp, read as plain text.

    No time zone is applied, so the day is the one written. Impossible days
    or times (2024-04-31, 25:00) and other layouts give NULL.
    """
    iso_day = F.try_to_date(F.substring(post_date, 1, 10), "yyyy-MM-dd")
    compact_day = F.try_to_date(F.substring(post_date, 1, 8), "yyyyMMdd")
    return (F.when(post_date.rlike(ISO_PATTERN), iso_day)
            .when(post_date.rlike(COMPACT_PATTERN), compact_day))


def posting_time(post_date: Column) -> Column:
    """Posting timestamp normalised to 'YYYY-MM-DD HH:MM:SS' text.

    The text sorts in time order, so it serves as the full ordering key of the
    ledger without any time-zone conversion. NULL where the day is NULL.
    """
    def s(start: int, length: int) -> Column:
        return F.substring(post_date, start, length)

    compact = F.concat(s(1, 4), F.lit("-"), s(5, 2), F.lit("-"), s(7, 2), F.lit(" "),
                       s(9, 2), F.lit(":"), s(11, 2), F.lit(":"), s(13, 2))
    return (F.when(posting_day(post_date).isNull(), F.lit(None).cast("string"))
            .when(post_date.rlike(COMPACT_PATTERN), compact)
            .otherwise(post_date))


def date_reason(post_date: Column) -> Column:
    """'no_date' for a missing timestamp, 'bad_date' for one that does not parse."""
    return (F.when(post_date.isNull(), F.lit("no_date"))
            .when(posting_day(post_date).isNull(), F.lit("bad_date")))


def split_value(value_num: Column, quantity_denom: Column) -> Column:
    """Exact amount value_num / quantity_denom as DECIMAL(28,8), half-even at the 8th place.

    The divisor is quantity_denom, as the reports define it, even where
    value_denom differs. A zero divisor gives NULL.
    """
    quotient = F.try_divide(value_num.cast("decimal(38,18)"), quantity_denom.cast("decimal(19,0)"))
    return F.when(quantity_denom != 0, F.bround(quotient, 8).cast("decimal(28,8)"))
