"""Text normalisation for course names and completion statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPLETED = "Completed"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def course_key(name: Column | str = "course_name") -> Column:
    """Course name with surrounding blanks removed and lower-cased."""
    return F.lower(F.trim(_col(name)))


def is_completed_exact(status: Column | str = "completion_status") -> Column:
    """True only for the exact text ``Completed`` (case and blanks matter)."""
    return _col(status) == F.lit(COMPLETED)


def is_completed_loose(status: Column | str = "completion_status") -> Column:
    """True when the status, trimmed, equals ``completed`` ignoring case; NULL counts as false."""
    return F.coalesce(F.lower(F.trim(_col(status))) == F.lit("completed"), F.lit(False))


def cleaned(text: Column | str) -> Column:
    """Text without leading and trailing white space, in lower case."""
    return F.lower(F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", ""))
