"""Time helpers that do not depend on the session time zone: log timestamps are UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callscope.functions.text import col_of

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_text(ts: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of a timestamp in UTC (seconds truncated), whatever the session time zone."""
    seconds = F.pmod(F.floor(F.unix_micros(col_of(ts)) / F.lit(1_000_000)), F.lit(86_400))
    return F.when(
        col_of(ts).isNotNull(),
        F.format_string(
            "%s %02d:%02d:%02d",
            utc_date(ts).cast("string"),
            (seconds / 3600).cast("int"),
            (F.pmod(seconds, F.lit(3600)) / 60).cast("int"),
            F.pmod(seconds, F.lit(60)).cast("int"),
        ),
    )
