"""Intake calendar: month, season and academic year from intake names such as ``OCT-2016``.

Intake names use English or Spanish three-letter months. ``to_date(..., 'MMM-yyyy')`` knows
only the session locale's names (``ENE-2016`` parses to null), so the month comes from an
explicit table instead.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.functions.columns import col_of
from lakeshore.functions.text import strip_text

# Three-letter month abbreviations accepted in intake names, English then Spanish.
ENGLISH_MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]
SPANISH_MONTHS = ["ENE", "FEB", "MAR", "ABR", "MAY", "JUN", "JUL", "AGO", "SEP", "OCT", "NOV", "DIC"]

# The academic year starts on the first day of this month.
ACADEMIC_YEAR_START_MONTH = 9

_INTAKE_PATTERN = r"^([A-Z]{3})-([0-9]{4})$"


def _month_numbers() -> dict[str, int]:
    months: dict[str, int] = {}
    for names in (ENGLISH_MONTHS, SPANISH_MONTHS):
        for number, name in enumerate(names, start=1):
            months[name] = number
    return months


def month_lookup() -> Column:
    """Literal map from month abbreviation to month number."""
    pairs = _month_numbers()
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in pairs.items()))


def intake_date(name: Column | str) -> Column:
    """First day of the month named by an intake, or null when the name is not MMM-YYYY."""
    text = F.upper(strip_text(col_of(name)))
    valid = text.rlike(_INTAKE_PATTERN)
    month = F.try_element_at(month_lookup(), F.regexp_extract(text, _INTAKE_PATTERN, 1))
    year = F.regexp_extract(text, _INTAKE_PATTERN, 2).try_cast("int")
    return F.when(valid & month.isNotNull(), F.make_date(year, month, F.lit(1)))


def academic_year(day: Column | str, start_month: int = ACADEMIC_YEAR_START_MONTH) -> Column:
    """``'YYYY/YYYY'`` of the academic year containing ``day``; null for a null day."""
    d = col_of(day)
    first = F.when(F.month(d) >= start_month, F.year(d)).otherwise(F.year(d) - 1)
    return F.when(d.isNotNull(), F.concat(first.cast("string"), F.lit("/"), (first + 1).cast("string")))
