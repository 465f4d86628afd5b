"""Time windows and once-per-key views of append-only logs.

A window keeps ``timestamp >= as_of - hours`` with no upper bound. ``as_of`` is
an explicit parameter (a datetime, an ISO string, or a Column); when it is
None the newest timestamp of the log is used, so a job is reproducible and
never depends on the wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.timefns import utc_date

MAX_HOURS = 720
DEFAULT_HOURS = 24
AsOf = dt.datetime | str | Column | None


def check_hours(hours: int) -> int:
    if not isinstance(hours, int) or not 1 <= hours <= MAX_HOURS:
        raise ValueError(f"hours must be an integer in 1..{MAX_HOURS}, got {hours!r}")
    return hours


def as_of_column(df: DataFrame, as_of: AsOf, ts_col: str = "timestamp") -> Column:
    """The window's end as a timestamp Column.

    None means the newest ``ts_col`` of ``df``, evaluated as a scalar subquery
    inside the same plan (no round trip through the driver).
    """
    if as_of is None:
        return df.select(F.max(ts_col)).scalar()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, dt.datetime):
        return F.lit(as_of).cast("timestamp")
    return F.lit(str(as_of)).cast("timestamp")


def within(df: DataFrame, as_of: AsOf = None, hours: int | None = DEFAULT_HOURS, ts_col: str = "timestamp") -> DataFrame:
    """Rows with ``ts_col >= as_of - hours``. ``hours`` None (or 0) keeps every row.

    With a literal ``as_of`` the bound is a constant and reaches the Parquet scan
    as a pushed filter.
    """
    if not hours:
        return df
    check_hours(hours)
    start = as_of_column(df, as_of, ts_col) - F.make_dt_interval(hours=F.lit(hours))
    cond = F.col(ts_col) >= start
    if "event_date" in df.columns:
        # A table landed by event date: the same bound on the partition column prunes folders.
        cond = cond & (F.col("event_date") >= utc_date(start))
    return df.where(cond)


def matching(df: DataFrame, **equals: object) -> DataFrame:
    """Exact equality filters; a None or empty value means no filter on that column."""
    for name, value in equals.items():
        if value is not None and value != "":
            df = df.where(F.col(name) == F.lit(value))
    return df


ONCE_MARK = "callscope.one_row_per_key"


def is_once(df: DataFrame, key: str = "id") -> bool:
    """Whether ``df`` was marked as already holding one row per ``key``."""
    return key in df.columns and bool(df.schema[key].metadata.get(ONCE_MARK))


def once(df: DataFrame, key: str | list[str] = "id") -> DataFrame:
    """One row per key. Repeated rows of these logs are identical copies, so any copy will do.

    Select the needed columns first: the key shuffle then moves narrow rows, and
    copies inside one input split collapse before the shuffle. The key column is
    marked in its metadata, so a later ``once`` on a projection or filter of the
    result costs nothing.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if len(keys) == 1 and is_once(df, keys[0]):
        return df
    deduped = df.dropDuplicates(keys)
    if len(keys) == 1:
        deduped = deduped.withMetadata(keys[0], {ONCE_MARK: True})
    return deduped


def requests_window(
    requests: DataFrame,
    columns: list[str],
    as_of: AsOf = None,
    hours: int | None = DEFAULT_HOURS,
    model_name: str | None = None,
) -> DataFrame:
    """The usual first step of a request-log query: window, model filter, prune, one row per id."""
    df = within(requests, as_of, hours)
    df = matching(df, model_name=model_name)
    cols = list(dict.fromkeys(["id", *columns]))
    return once(df.select(*cols), "id")


def spread(df: DataFrame, key: str) -> DataFrame:
    """Spread CPU-heavy row work over the cluster's cores when the input has too few splits.

    A table stored as a few large files reads as a few tasks; hash-partitioning by
    ``key`` then lets every core screen text. An input that already has at least
    the default parallelism is left as it is, so large scans pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


def running_number(df: DataFrame, keys: list[str], order_col: str, bucket_width: int = 1_000_000) -> DataFrame:
    """Add ``position``: each row's 1-based place within its key in ``order_col`` order.

    Rows are numbered inside (key, order bucket) and shifted by the row counts of the
    key's earlier buckets, so a key holding most rows is still numbered by many tasks.
    ``order_col`` is an integer column whose values are unique within a key.
    """
    staged = df.withColumn("_nb", F.floor(F.col(order_col) / F.lit(bucket_width)))
    counts = staged.groupBy(*keys, "_nb").agg(F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy(*keys).orderBy("_nb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_nb", F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*keys, "_nb").orderBy(order_col)
    numbered = staged.withColumn("_r", F.row_number().over(inside))
    return (
        numbered.join(offsets, [*keys, "_nb"])
        .withColumn("position", (F.col("_r") + F.col("_off")).cast("bigint"))
        .drop("_nb", "_r", "_off")
    )
