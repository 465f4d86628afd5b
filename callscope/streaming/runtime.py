"""Where streaming jobs keep checkpoints and tables, and how their bucket tables are read.

State goes under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``;
only a local session may leave it unset. Each run takes its own new subfolder unless the caller passes one, which
is how a stopped job is restarted from its checkpoint.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.sources.shared import shared_root


def run_dir(spark: SparkSession, job: str, given: str | None = None) -> str:
    """``given`` when restarting a job, else a new folder for this run."""
    if given:
        return given
    return os.path.join(shared_root(spark), "streams", f"{job}-{uuid.uuid4().hex[:12]}")


def latest_per_key(table: DataFrame, keys: list[str], version_col: str = "batch_id") -> DataFrame:
    """Current rows of an upsert log: for each key, the row written by the latest batch."""
    value_cols = [c for c in table.columns if c not in keys and c != version_col]
    latest = table.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(version_col)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols])


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own ``batch_id`` partition, replacing a previous attempt."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def run_available(query_builder, checkpoint: str) -> None:
    """Start a stream that processes everything available, then stops; wait for it."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
