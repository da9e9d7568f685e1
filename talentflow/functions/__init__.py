"""Column expressions shared by the analyses."""

from talentflow.functions.dates import as_of_column, iso_date, month_start
from talentflow.functions.pay import total_comp
from talentflow.functions.ratings import RATING_POINTS, rating_points
from talentflow.functions.text import course_key, is_completed_exact, is_completed_loose

__all__ = [
    "RATING_POINTS",
    "as_of_column",
    "course_key",
    "is_completed_exact",
    "is_completed_loose",
    "iso_date",
    "month_start",
    "rating_points",
    "total_comp",
]
