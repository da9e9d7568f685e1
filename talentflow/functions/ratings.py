"""Bonus rating points.

The bonus feed carries a free-text ``performance_rating``.  Points follow an
exact, case-sensitive text match; any other spelling, and NULL, earns the
floor value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Points per rating text (exact match); anything else, NULL included, scores FLOOR_POINTS.
RATING_POINTS = {"Excellent": 5.0, "Good": 4.0, "Average": 3.0}
FLOOR_POINTS = 2.0


def rating_points(rating: Column | str = "performance_rating") -> Column:
    """Points for a rating text as a double."""
    r = F.col(rating) if isinstance(rating, str) else rating
    expr = None
    for text, points in RATING_POINTS.items():
        expr = (F.when(r == text, F.lit(points)) if expr is None
                else expr.when(r == text, F.lit(points)))
    return expr.otherwise(F.lit(FLOOR_POINTS))
