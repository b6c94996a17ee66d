"""Date keys (`yyyymmdd` integers) and date dimension attributes.

No expression converts to a timestamp, so results are independent of the session time zone.
Functions that derive several attributes return a dict of columns for use with `withColumns`.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import quotient

LAST_DAY_CONF_KEY = "spark.skyledger.lastDay"
SECONDS_PER_DAY = 86_400
MONTH_LENGTHS = (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)

# English names, in calendar order.
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
QUARTER_NAMES = "First Second Third Fourth".split()


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range supported by the warehouse."""

    first: date = date(1750, 1, 1)
    last: date = date(2023, 10, 17)

    @classmethod
    def of(cls, spark: SparkSession) -> "Calendar":
        """Return the session's calendar, using `spark.skyledger.lastDay` as the end date if set."""
        end_date = spark.conf.get(LAST_DAY_CONF_KEY, None)
        return cls(last=date.fromisoformat(end_date)) if end_date else cls()

    @property
    def days(self) -> int:
        """Return the number of days in the range."""
        return (self.last - self.first).days + 1

    def holds(self, key_col: str) -> Column:
        """Return whether a date key is a valid date within this range. The result is never null.

        This runs on every raw row, so it uses integer arithmetic instead of parsing. Keep the
        expression short: the JVM does not JIT-compile a scan whose generated method is too large.
        """
        key = f"`{key_col}`"
        month_length = (
            f"coalesce(get(array{(0, *MONTH_LENGTHS)}, int({key} % 10000 div 100)), 0)"
        )
        is_leap_day = f"{key} % IF({key} % 1000000 = 229, 4000000, 40000) = 229"
        return F.expr(
            f"{key} IS NOT NULL AND {key} BETWEEN {self.first:%Y%m%d} AND {self.last:%Y%m%d}"
            f" AND {key} % 100 > 0 AND ({key} % 100 <= {month_length} OR {is_leap_day})"
        )


def key_to_date(key_col: str) -> Column:
    """Convert a date key to a date. Invalid months and days roll over instead of raising."""
    key = f"`{key_col}`"
    months = f"int(({key} div 10000 - 1970) * 12 + {key} % 10000 div 100 - 1)"
    return F.expr(f"date_add(add_months(DATE '1970-01-01', {months}), {key} % 100 - 1)")


def date_key(date_col: Column | str) -> Column:
    """Return the date as a `yyyymmdd` integer."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.day(date_col)


def date_epoch(date_col: Column | str) -> Column:
    """Return the Unix epoch seconds at midnight on the date, negative before 1970-01-01."""
    return F.unix_date(date_col).cast("long") * SECONDS_PER_DAY


def day_ordinal(date_col: Column | str) -> Column:
    """Return the day of the month as an English ordinal: 1st, 11th, 22nd."""
    day = F.day(date_col)
    suffix = (
        F.when(day.isin(1, 21, 31), "st")
        .when(day.isin(2, 22), "nd")
        .when(day.isin(3, 23), "rd")
        .otherwise("th")
    )
    return F.concat(day.cast("string"), suffix)


def date_names(date_col: Column | str) -> dict[str, Column]:
    """Return the weekday name, month name and three-letter month abbreviation."""
    month_name = _name_at(MONTH_NAMES, F.month(date_col))
    return {
        "day_name": _name_at(DAY_NAMES, F.weekday(date_col) + 1),
        "month_name": month_name,
        "month_name_short": F.substring(month_name, 1, 3),
    }


def iso_week_parts(date_col: Column | str) -> dict[str, Column]:
    """Return the ISO 8601 weekday (Monday is 1) and week number."""
    return {
        "day_of_week": F.weekday(date_col) + 1,
        "week_of_year": F.weekofyear(date_col),
    }


def date_parts(date_col: Column | str) -> dict[str, Column]:
    """Extract the day of month, day of year, month, quarter and calendar year."""
    return {
        "day_of_month": F.day(date_col),
        "day_of_year": F.dayofyear(date_col),
        "month_actual": F.month(date_col),
        "quarter_actual": F.quarter(date_col),
        "year_actual": F.year(date_col),
    }


def day_of_quarter(date_col: Column | str) -> Column:
    """Return the 1-based day of the quarter."""
    return F.datediff(date_col, F.trunc(date_col, "quarter")) + 1


def week_of_month(date_col: Column | str) -> Column:
    """Return the week of the month, where days 1-7 are week 1 regardless of weekday."""
    return quotient(F.day(date_col) + 6, 7)


def quarter_name(date_col: Column | str) -> Column:
    """Return the quarter name, First through Fourth."""
    return _name_at(QUARTER_NAMES, F.quarter(date_col))


def week_start(date_col: Column | str) -> Column:
    """Return the Monday of the week containing the date."""
    return F.date_sub(date_col, F.weekday(date_col))


def week_bounds(date_col: Column | str) -> dict[str, Column]:
    """Return the Monday and Sunday of the week containing the date."""
    monday = week_start(date_col)
    return {"first_day_of_week": monday, "last_day_of_week": F.date_add(monday, 6)}


def month_bounds(date_col: Column | str) -> dict[str, Column]:
    """Return the first and last day of the month."""
    return _period_bounds(date_col, "month", months=1)


def quarter_bounds(date_col: Column | str) -> dict[str, Column]:
    """Return the first and last day of the quarter."""
    return _period_bounds(date_col, "quarter", months=3)


def year_bounds(date_col: Column | str) -> dict[str, Column]:
    """Return the first and last day of the year."""
    return _period_bounds(date_col, "year", months=12)


def date_labels(date_col: Column | str) -> dict[str, Column]:
    """Format the date as `mmyyyy` and `mmddyyyy` strings."""
    month, day, year = (
        F.lpad(part.cast("string"), width, "0")
        for part, width in (
            (F.month(date_col), 2),
            (F.day(date_col), 2),
            (F.year(date_col), 4),
        )
    )
    return {"mmyyyy": F.concat(month, year), "mmddyyyy": F.concat(month, day, year)}


def weekend_flag(date_col: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(date_col) >= 5


def _period_bounds(
    date_col: Column | str, period: str, months: int
) -> dict[str, Column]:
    start_date = F.trunc(date_col, period)
    end_date = F.date_sub(F.add_months(start_date, months), 1)
    return {f"first_day_of_{period}": start_date, f"last_day_of_{period}": end_date}


def _name_at(names: list[str], position: Column) -> Column:
    return F.element_at(F.lit(names), position)
