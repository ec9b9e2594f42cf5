"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_parts(col: Column | str) -> dict[str, Column]:
    """Year, quarter, month, three-letter month name, ISO week, three-letter
    day name and a weekend flag."""
    d = F.col(col) if isinstance(col, str) else col
    day = F.dayname(d)
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "month_name": F.monthname(d),
        "week_of_year": F.weekofyear(d),
        "day_of_week": day,
        "is_weekend": day.isin("Sat", "Sun"),
    }
