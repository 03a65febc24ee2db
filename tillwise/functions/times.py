"""Column expressions for calendar periods and times of day, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array,
    date_format,
    datediff,
    expr,
    inline,
    lit,
    lpad,
    make_date,
    month,
    struct,
    substring,
    timestamp_add,
    to_date,
    trunc,
    unix_date,
    when,
    year,
)

# H:mm:ss or HH:mm:ss in 24-hour format. The first capture group is the hour.
TIME_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

PERIODS = ("daily", "weekly", "monthly", "quarterly", "yearly")
_PERIOD_UNITS = {
    "weekly": "week",
    "monthly": "month",
    "quarterly": "quarter",
    "yearly": "year",
}


def period_start(date_col: Column | str, period: str) -> Column:
    """Truncate ``date_col`` to the start of its calendar period. Weeks start on Monday."""
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; choose from {', '.join(PERIODS)}")
    return (
        to_date(date_col)
        if period == "daily"
        else trunc(date_col, _PERIOD_UNITS[period])
    )


def explode_periods(date_col: Column | str, periods: tuple[str, ...]) -> Column:
    """Explode ``date_col`` into one (``period``, ``period_start``) row for each of ``periods``."""
    structs = [
        struct(lit(p).alias("period"), period_start(date_col, p).alias("period_start"))
        for p in periods
    ]
    return inline(array(*structs))


def month_label(date_col: Column | str) -> Column:
    """Format ``date_col`` as yyyy-MM."""
    return date_format(date_col, "yyyy-MM")


def month_number(date_col: Column | str) -> Column:
    """Return a month index that increases by one per calendar month, across years."""
    return year(date_col) * 12 + month(date_col)


def month_number_to_date(month_index: Column) -> Column:
    """Convert a :func:`month_number` index to the first day of that month."""
    return add_months(
        make_date(lit(1970), lit(1), lit(1)), month_index - (1970 * 12 + 1)
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end``."""
    return datediff(end, start).cast("long")


def is_time_of_day(text: Column) -> Column:
    """Check whether ``text`` is a valid H:mm:ss or HH:mm:ss time; null if the input is null."""
    return text.rlike(TIME_PATTERN)


def parse_time_of_day(text: Column) -> Column:
    """Normalise ``text`` to HH:mm:ss; null if it is not a valid time."""
    return when(is_time_of_day(text), lpad(text, 8, "0"))


def hour_of_day(text: Column) -> Column:
    """Extract the two-digit hour from ``text``; null if it is not a valid time."""
    return substring(parse_time_of_day(text), 1, 2)


def epoch_second(date_col: Column | str, time_text: Column) -> Column:
    """Combine a date and time into epoch seconds in the shop's local time; null if either is null or invalid."""
    padded_time = lpad(time_text, 8, "0")
    hours, minutes, seconds = (
        substring(padded_time, start, 2).try_cast("long") for start in (1, 4, 7)
    )
    epoch_seconds = (
        unix_date(date_col).cast("long") * 86400 + hours * 3600 + minutes * 60 + seconds
    )
    return when(is_time_of_day(time_text), epoch_seconds)


def epoch_second_to_timestamp(epoch_seconds: Column) -> Column:
    """Convert the result of :func:`epoch_second` to a timestamp without time zone."""
    return timestamp_add(
        "SECOND", epoch_seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
