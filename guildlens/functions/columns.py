"""Date, text and aggregation helpers used across the operators.

All of them assume the session time zone is UTC (see ``session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(c)


def week_start(c: Column | str) -> Column:
    """Monday (UTC date) of the week holding a timestamp or date."""
    return F.to_date(F.date_trunc("week", c))


def hour_text(ts: Column | str) -> Column:
    """'YYYY-MM-DD HH:00:00', the text of a timestamp truncated to its hour."""
    return F.date_format(F.date_trunc("hour", ts), "yyyy-MM-dd HH:00:00")


def day_text(ts: Column | str) -> Column:
    """'YYYY-MM-DD', the text of a timestamp's UTC date."""
    return F.date_format(ts, "yyyy-MM-dd")


def sorted_distinct_join(c: Column | str, sep: str) -> Column:
    """Aggregate: distinct non-NULL values sorted by code point and joined.

    Returns NULL when the group holds no non-NULL value (unlike a plain
    ``array_join(collect_set(...))``, which would give an empty string).
    ``collect_set`` aggregates partially on the map side, so a large group
    only ships its distinct values through the shuffle.
    """
    values = F.sort_array(F.collect_set(c))
    return F.when(F.size(values) > 0, F.array_join(values, sep))


def games_of(names: Column | str) -> Column:
    """Array of game names of a stored activity row.

    The collector joins names with ', '; splitting on that separator is the
    only way back (a game whose own name holds ', ' splits too). Parts are
    kept exactly; empty parts are dropped.
    """
    parts = F.split(names, ", ", -1)
    return F.filter(parts, lambda p: p != F.lit(""))


PARTITION_DATE = "snapshot_date"


def on_dates(df, lo=None, hi=None, ts: str = "datetime"):
    """Rows whose UTC date of ``ts`` lies in [lo, hi] (either bound optional).

    Stored fact tables are partitioned by ``snapshot_date``, the UTC date of
    ``datetime``; when that column is present the same bounds are applied to
    it, so Spark prunes whole partitions instead of reading all history.
    """
    day = utc_date(ts)
    cond = F.lit(True)
    for bound, op in ((lo, "ge"), (hi, "le")):
        if bound is None:
            continue
        b = bound if isinstance(bound, Column) else F.to_date(F.lit(str(bound)))
        cond = cond & (day >= b if op == "ge" else day <= b)
        if PARTITION_DATE in df.columns and ts == "datetime":
            part = F.col(PARTITION_DATE)
            cond = cond & (part >= b if op == "ge" else part <= b)
    return df.filter(cond)


# Run stamps as the collectors have written them: day first (one collector)
# or ISO order (the roster loader), both at minute precision.
RUN_STAMP_FORMATS = ("dd-MM-yyyy HH:mm", "yyyy-MM-dd HH:mm")


def parse_run_stamp(text: Column | str) -> Column:
    """A run stamp in either collector format to a UTC timestamp, else NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in RUN_STAMP_FORMATS])
