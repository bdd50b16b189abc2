"""Helpers for ``yyyyMMdd`` dates in job arguments and columns."""

import calendar
import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

LOOKBACK_MONTHS = 12

# Validate dates with a regex, which rejects whitespace and signs and is far cheaper than parsing.
_MONTH_DAY_PATTERN = (
    "(0[1-9]|1[0-2])(0[1-9]|1[0-9]|2[0-8])|(0[13-9]|1[0-2])(29|30)|(0[13578]|1[02])31"
)
_LEAP_YEAR_PATTERN = (
    "[0-9][0-9](0[48]|[2468][048]|[13579][26])|([02468][048]|[13579][26])00"
)
_VALID_DATE_PATTERN = (
    rf"\A(?!0000)([0-9]{{4}}({_MONTH_DAY_PATTERN})|({_LEAP_YEAR_PATTERN})0229)\z"
)


def parse_date(text: str) -> date:
    """Parse a ``yyyyMMdd`` string, raising ``ValueError`` for any other input."""
    if not isinstance(text, str) or not re.fullmatch(r"[0-9]{8}", text):
        raise ValueError(f"{text!r} is not a yyyyMMdd date")
    try:
        return date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError as error:
        raise ValueError(f"{text!r} is not a yyyyMMdd date: {error}") from None


def format_date(day: date) -> str:
    """Format a date as ``yyyyMMdd``."""
    return day.isoformat().replace("-", "")


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive), both as ``yyyyMMdd``."""

    start: str
    end: str

    @classmethod
    def before(cls, run_date: str, months: int = LOOKBACK_MONTHS) -> "Period":
        """Return a run's lookback window. The start is clamped to the month's last day if that month is too short."""
        end = parse_date(run_date)
        if months < 1:
            raise ValueError(f"the look-back must be at least one month, not {months}")
        year, month = divmod(end.year * 12 + end.month - 1 - months, 12)
        day = min(end.day, calendar.monthrange(year, month + 1)[1])
        return cls(format_date(date(year, month + 1, day)), run_date)

    def days(self) -> list[str]:
        """Return every date in the period, in order."""
        start_date = parse_date(self.start)
        return [
            format_date(start_date + timedelta(n))
            for n in range((parse_date(self.end) - start_date).days)
        ]

    def contains(self, column: str = "stdr_de") -> Column:
        """Return a predicate that is true where the column exactly matches a date in the period.

        An IN list of literals rejects malformed dates without parsing and supports predicate pushdown.
        """
        date_literals = ", ".join(f"'{day}'" for day in self.days())
        return (
            F.expr(f"{column} IN ({date_literals})") if date_literals else F.lit(False)
        )


def is_date(column: str) -> Column:
    """Return true where the column is exactly eight ASCII digits that form a valid date, and false otherwise."""
    return F.col(column).isNotNull() & F.col(column).rlike(_VALID_DATE_PATTERN)


def date_key_sql(column: str) -> str:
    """Return SQL that casts ``yyyyMMdd`` to an integer key. Spark hash-aggregates numbers but must sort for strings."""
    return f"try_cast({column} AS int)"


def date_from_key_sql(date_key: str) -> str:
    """Return SQL that converts a key from ``date_key_sql`` to a date. The key must be a valid date or null."""
    return f"make_date(int({date_key} DIV 10000), int({date_key} DIV 100 % 100), {date_key} % 100)"


def weekday_name(column: str) -> Column:
    """Return the three-letter English weekday of a ``yyyyMMdd`` column in any locale, or null for invalid dates."""
    return F.dayname(
        F.when(is_date(column), F.expr(date_from_key_sql(date_key_sql(column))))
    )
