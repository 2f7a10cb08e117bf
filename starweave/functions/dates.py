"""Calendar expressions: yyyyMMdd keys, calendar and fiscal attributes, names.

Names are looked up by number from fixed lists instead of locale formatting,
so results do not depend on the JVM's locale data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names, Sunday first (index = dayofweek 1..7), in English, Spanish, French.
DAY_NAMES_EN = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
DAY_NAMES_ES = ["domingo", "lunes", "martes", "miércoles", "jueves", "viernes", "sábado"]
DAY_NAMES_FR = ["dimanche", "lundi", "mardi", "mercredi", "jeudi", "vendredi", "samedi"]

# Month names, January first, in English, Spanish, French.
MONTH_NAMES_EN = ["January", "February", "March", "April", "May", "June", "July",
                  "August", "September", "October", "November", "December"]
MONTH_NAMES_ES = ["enero", "febrero", "marzo", "abril", "mayo", "junio", "julio",
                  "agosto", "septiembre", "octubre", "noviembre", "diciembre"]
MONTH_NAMES_FR = ["janvier", "février", "mars", "avril", "mai", "juin", "juillet",
                  "août", "septembre", "octobre", "novembre", "décembre"]

FISCAL_OFFSET_MONTHS = 3

CALENDAR_COLUMNS = [
    "DateKey", "FullDateAlternateKey", "DayNumberOfWeek", "EnglishDayNameOfWeek",
    "SpanishDayNameOfWeek", "FrenchDayNameOfWeek", "DayNumberOfMonth", "DayNumberOfYear",
    "WeekNumberOfYear", "EnglishMonthName", "SpanishMonthName", "FrenchMonthName",
    "MonthNumberOfYear", "CalendarQuarter", "CalendarYear", "CalendarSemester",
    "FiscalQuarter", "FiscalYear", "FiscalSemester",
]


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(names: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), index.cast("int"))


def date_key(d) -> Column:
    """yyyyMMdd integer key of a date or timestamp; null stays null."""
    d = _as_col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def decode_date_key(k) -> Column:
    """The date of a yyyyMMdd key, or null when the key is not a real day.

    Year, month and day are taken arithmetically (key div 10000, ...), checked
    against the month's length, and only then assembled, so no bad key raises.
    """
    k = _as_col(k).cast("long")
    y = F.floor(k / 10000)
    m = F.pmod(F.floor(k / 100), F.lit(100))
    d = F.pmod(k, F.lit(100))
    month_ok = (k >= 0) & y.between(1, 9999) & m.between(1, 12)
    first = F.when(month_ok, F.make_date(y.cast("int"), m.cast("int"), F.lit(1)))
    day_ok = month_ok & (d >= 1) & (d <= F.dayofmonth(F.last_day(first)))
    return F.when(day_ok, F.make_date(y.cast("int"), m.cast("int"), d.cast("int")))


def semester(d) -> Column:
    return F.when(F.month(_as_col(d)) <= 6, F.lit(1)).otherwise(F.lit(2))


def fiscal_anchor(d, offset_months: int = FISCAL_OFFSET_MONTHS) -> Column:
    """The day whose calendar periods are this day's fiscal periods."""
    return F.add_months(_as_col(d), offset_months)


def calendar_row(d, offset_months: int = FISCAL_OFFSET_MONTHS) -> list[Column]:
    """All calendar dimension columns for a date column, in table order."""
    d = _as_col(d)
    dow = F.dayofweek(d)
    mon = F.month(d)
    fis = fiscal_anchor(d, offset_months)
    return [
        date_key(d).alias("DateKey"),
        d.alias("FullDateAlternateKey"),
        dow.alias("DayNumberOfWeek"),
        _lookup(DAY_NAMES_EN, dow).alias("EnglishDayNameOfWeek"),
        _lookup(DAY_NAMES_ES, dow).alias("SpanishDayNameOfWeek"),
        _lookup(DAY_NAMES_FR, dow).alias("FrenchDayNameOfWeek"),
        F.dayofmonth(d).alias("DayNumberOfMonth"),
        F.dayofyear(d).alias("DayNumberOfYear"),
        F.weekofyear(d).alias("WeekNumberOfYear"),
        _lookup(MONTH_NAMES_EN, mon).alias("EnglishMonthName"),
        _lookup(MONTH_NAMES_ES, mon).alias("SpanishMonthName"),
        _lookup(MONTH_NAMES_FR, mon).alias("FrenchMonthName"),
        mon.alias("MonthNumberOfYear"),
        F.quarter(d).alias("CalendarQuarter"),
        F.year(d).alias("CalendarYear"),
        semester(d).alias("CalendarSemester"),
        F.quarter(fis).alias("FiscalQuarter"),
        F.year(fis).alias("FiscalYear"),
        semester(fis).alias("FiscalSemester"),
    ]


def day_names(d) -> list[Column]:
    d = _as_col(d)
    dow = F.dayofweek(d)
    return [_lookup(DAY_NAMES_EN, dow), _lookup(DAY_NAMES_ES, dow), _lookup(DAY_NAMES_FR, dow)]


def month_names(d) -> list[Column]:
    mon = F.month(_as_col(d))
    return [_lookup(MONTH_NAMES_EN, mon), _lookup(MONTH_NAMES_ES, mon), _lookup(MONTH_NAMES_FR, mon)]


def month_start(d) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_as_col(d)), "month")


def midnight(d) -> Column:
    """A date as a timestamp without time zone at midnight."""
    return F.to_timestamp_ntz(F.date_format(_as_col(d), "yyyy-MM-dd"), F.lit("yyyy-MM-dd"))


def stamp_run_date(run_date, offset_days: int = 0) -> Column:
    """The run date (a literal, never the clock) shifted by ``offset_days``, as a date."""
    return F.date_add(F.to_date(F.lit(str(run_date))), int(offset_days))


def render_date(d, pattern: str = "yyyy-MM-dd") -> Column:
    """Dates as text, e.g. ``yyyy-MM-dd`` or ``yyyy-MM-dd'T'HH:mm:ss.SSSZ`` (UTC session)."""
    return F.date_format(_as_col(d), pattern)
