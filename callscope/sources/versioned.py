"""Tables that are replaced as a whole, safely even when the new rows are computed from the old ones.

Every version is a folder of its own; a small log beside them names the current one.
The log gets its entry only once the folder is complete, so a job that stops half-way
leaves the earlier version in place, and readers never see a part of a table. Earlier
versions stay until the storage's own retention removes them. One job at a time may
write a table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.sources.shared import shared_root

LOG_SCHEMA = "version bigint, folder string"


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for the output of one run, in the shared folder of the session."""
    return os.path.join(shared_root(spark), "jobs", f"{job}-{uuid.uuid4().hex[:12]}")


def parquet_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet. Other faults are raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _latest(spark: SparkSession, path: str) -> tuple[int, str] | None:
    log = parquet_or_none(spark, f"{path}/versions", LOG_SCHEMA)
    row = log.orderBy(F.desc("version")).first() if log is not None else None
    return (row["version"], row["folder"]) if row else None


def current_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of the table at ``path``, or None before the first."""
    latest = _latest(spark, path)
    return spark.read.parquet(f"{path}/{latest[1]}") if latest else None


def _make_current(spark: SparkSession, path: str, folder: str) -> None:
    latest = _latest(spark, path)
    entry = spark.createDataFrame([((latest[0] if latest else 0) + 1, folder)], LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{path}/versions")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the current version of the table at ``path`` and return it as stored."""
    spark, folder = df.sparkSession, f"data-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{path}/{folder}")
    _make_current(spark, path, folder)
    return spark.read.parquet(f"{path}/{folder}")


def current_tables(spark: SparkSession, path: str, names: Iterable[str]) -> dict[str, DataFrame] | None:
    """The current version of the tables kept together at ``path``, or None before the first."""
    latest = _latest(spark, path)
    return {name: spark.read.parquet(f"{path}/{latest[1]}/{name}") for name in names} if latest else None


def replace_tables(tables: dict[str, DataFrame], path: str, concurrency: int = 1) -> dict[str, DataFrame]:
    """Make ``tables`` current together, in one step, and return them as stored; ``concurrency`` are written at a time."""
    spark, folder = next(iter(tables.values())).sparkSession, f"data-{uuid.uuid4().hex[:12]}"
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        list(pool.map(lambda name: tables[name].write.parquet(f"{path}/{folder}/{name}"), tables))
    _make_current(spark, path, folder)
    return {name: spark.read.parquet(f"{path}/{folder}/{name}") for name in tables}
