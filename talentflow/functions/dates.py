"""Date rules for text dates in the HR feeds.

Dates in ``employees.hire_date``, ``training_scores.training_date`` and the
``job_history`` periods are stored as text.  Most rows hold ISO dates, but a
few hold ``dd/MM/yyyy``, impossible dates or words.  Every analysis reads
them through :func:`iso_date`, which accepts only a valid calendar date
written as exactly ``yyyy-MM-dd`` and yields NULL for anything else, so a
junk value never fails a job and never sorts as text.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text into a date; NULL when absent or not a real date."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_REGEX), F.try_to_date(c, "yyyy-MM-dd"))


def as_of_column(as_of: _dt.date | str | None) -> Column:
    """The reporting date as a column: a fixed date, or the run date when None."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def month_start(c: Column | str) -> Column:
    """First day of the month of a date column."""
    return F.trunc(_col(c), "month")
