"""Readers for the monitoring tables stored as Parquet under one base folder.

A table ``name`` lives at ``<base_dir>/<name>.parquet`` (a file or a folder of
part files). Reads always use the declared schema from :mod:`callscope.schemas`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callscope.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one table with its declared schema (columns missing from old files come back NULL)."""
    schema = schema or TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_stream(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a table folder as a file stream, oldest file first."""
    reader = spark.readStream.schema(schema or TABLES[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base_dir, name)
    if os.path.isfile(path):
        # A single-file table streams as the files of its folder matching its name.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: add missing columns as typed NULLs, cast, and order columns."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    partitions: int,
    properties: dict[str, str] | None = None,
    table: str | None = None,
    id_bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read a log table from a relational database in ``partitions`` parallel id ranges.

    ``name`` selects the declared schema; ``table`` is the database table (default
    ``name``). Without ``id_bounds`` the smallest and largest id are read first (one
    row). The result is projected onto the declared schema, so older databases
    without the newer columns read them as NULL.
    """
    props = dict(properties or {})
    source = table or name
    if id_bounds is None:
        row = spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {source}) bounds", properties=props).first()
        id_bounds = (int(row["lo"] or 0), int(row["hi"] or 0))
    lo, hi = id_bounds
    df = spark.read.jdbc(
        url,
        source,
        column="id",
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, partitions),
        properties=props,
    )
    return conform(df, TABLES[name])
