"""Portable SQL fragments used by the check SQL that verifies the analyses.

The fragments spell out, in plain SQL, the same rules the column functions
implement, so an independent engine can recompute a result from the raw
tables.
"""


def iso_date_sql(column: str) -> str:
    """SQL for: text column read as a yyyy-MM-dd date, NULL when not a valid date."""
    return (f"(CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({column} AS DATE) END)")


def rating_points_sql(column: str = "performance_rating") -> str:
    """SQL for the bonus rating point rule."""
    return (f"(CASE {column} WHEN 'Excellent' THEN 5.0::DOUBLE WHEN 'Good' THEN 4.0::DOUBLE "
            f"WHEN 'Average' THEN 3.0::DOUBLE ELSE 2.0::DOUBLE END)")


def total_comp_sql(salary: str = "salary", commission: str = "commission_pct") -> str:
    """SQL for salary plus commission, a NULL commission adding nothing."""
    return f"({salary} + COALESCE({commission} * {salary}, 0.0::DOUBLE))"


def round_half_up_sql(expr: str, places: int) -> str:
    """SQL that rounds a double half up on its shortest decimal text, as Spark does."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,20)), {places}) AS DOUBLE)"


def months_between_sql(later: str, earlier: str) -> str:
    """SQL for fractional months between two dates (31-day months, month ends whole), 8 places."""
    return (f"round((year({later}) - year({earlier})) * 12 + month({later}) - month({earlier}) + "
            f"CASE WHEN {later} = last_day({later}) AND {earlier} = last_day({earlier}) THEN 0 "
            f"ELSE CAST(day({later}) - day({earlier}) AS DOUBLE) / 31 END, 8)")
