"""Pay rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_comp(salary: Column | str = "salary", commission_pct: Column | str = "commission_pct") -> Column:
    """Base salary plus commission, where ``commission_pct`` is a fraction (0.1 is 10%).

    A NULL commission adds nothing; a NULL salary gives NULL.
    """
    s = F.col(salary) if isinstance(salary, str) else salary
    c = F.col(commission_pct) if isinstance(commission_pct, str) else commission_pct
    return s + F.coalesce(c * s, F.lit(0.0))
