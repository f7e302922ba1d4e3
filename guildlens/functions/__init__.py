"""Column-level building blocks (pure functions from Columns to a Column)."""

from .columns import (
    day_text,
    hour_text,
    games_of,
    on_dates,
    parse_run_stamp,
    sorted_distinct_join,
    utc_date,
    week_start,
)

__all__ = [
    "day_text",
    "games_of",
    "hour_text",
    "on_dates",
    "parse_run_stamp",
    "sorted_distinct_join",
    "utc_date",
    "week_start",
]
