"""Calendar rules of the finance pages.

Week numbers are ISO 8601, but the shop places week N of year Y at the Monday on
or before 1 January of Y plus 7(N-1) days, and pairs the number with the
calendar year. When 1 January falls on a Friday to Sunday, "this week" is then
the week before the ISO week. Both rules are offered; the shop's is the default.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Indonesian month names, January to December.
INDONESIAN_MONTHS = [
    "Januari", "Februari", "Maret", "April", "Mei", "Juni",
    "Juli", "Agustus", "September", "Oktober", "November", "Desember",
]

# Indonesian weekday names, Monday to Sunday.


def year_week_start(year: Column, week: Column) -> Column:
    """Monday on or before 1 January of `year`, plus 7(week-1) days."""
    jan1 = F.make_date(year, F.lit(1), F.lit(1))
    return F.date_add(F.trunc(jan1, "week"), (week - 1) * 7)


def iso_week_start(day: Column) -> Column:
    """The Monday on or before the date."""
    return F.trunc(day, "week")


def month_name_id(day: Column) -> Column:
    """Indonesian name of the date's month."""
    names = F.array(*[F.lit(m) for m in INDONESIAN_MONTHS])
    return F.element_at(names, F.month(day))


def week_label(week: Column) -> Column:
    return F.concat(F.lit("Minggu Ke-"), week.cast("string"))


def month_label(day: Column) -> Column:
    return F.concat(F.lit("Bulan "), month_name_id(day), F.lit(" "), F.year(day).cast("string"))


def year_label(day: Column) -> Column:
    return F.concat(F.lit("Tahun "), F.year(day).cast("string"))


def english_weekday(day: Column) -> Column:
    """Full English weekday name (`Monday`), as MySQL's DAYNAME gives."""
    return F.date_format(day, "EEEE")


# Python forms of the same rules, for parameters resolved before the plan is built.


def py_year_week_start(year: int, week: int) -> dt.date:
    jan1 = dt.date(year, 1, 1)
    return jan1 - dt.timedelta(days=jan1.weekday()) + dt.timedelta(days=7 * (week - 1))


def py_shop_week_start(day: dt.date, rule: str = "shop") -> dt.date:
    """Start of the week containing `day`: the shop's rule or `iso`."""
    if rule == "iso":
        return day - dt.timedelta(days=day.weekday())
    return py_year_week_start(day.year, day.isocalendar()[1])


def py_month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def py_next_month(day: dt.date) -> dt.date:
    return (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)


def py_months_back(day: dt.date, months: int = 1) -> dt.date:
    """Same day `months` earlier, clamped to that month's last day."""
    y, m = divmod(day.year * 12 + day.month - 1 - months, 12)
    first = dt.date(y, m + 1, 1)
    last = (py_next_month(first) - dt.timedelta(days=1)).day
    return first.replace(day=min(day.day, last))
