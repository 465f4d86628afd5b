"""Silent changes of a model: days whose values are distributed differently from the week before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.timefns import utc_date
from callscope.operators.metrics import exact_sum
from callscope.operators.percentiles import value_bucket

MEASURES = ("latency_ms", "completion_tokens", "feedback_score")
BASE_DAYS = 7
# Two-sample Kolmogorov-Smirnov test at the 5 % level.
CRITICAL = 1.36


def model_drift(requests_once: DataFrame, measures: tuple[str, ...] = MEASURES, base_days: int = BASE_DAYS) -> DataFrame:
    """Per model, UTC day and measure: the largest distance between the day's distribution and its base's.

    The base is all values of the ``base_days`` days before. Only successful calls count. Equal values
    are counted together first. Running counts are taken within value buckets and
    continued from the totals of lower buckets, so a busy model is the work of many tasks.
    """
    samples = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    values = requests_once.where("NOT is_error").select("model_name", utc_date("timestamp").alias("date"), F.inline(samples))
    counted = values.where("value IS NOT NULL").groupBy("model_name", "measure", "date", "value").agg(
        F.count("*").alias("n"), exact_sum("value").alias("total")
    )
    # A value counts on its own day and in the base of each of the days after it.
    ago = F.explode(F.sequence(F.lit(0), F.lit(base_days))).alias("ago")
    dealt = counted.select("*", value_bucket(F.col("value")).alias("bucket"), ago).withColumn("day", F.date_add("date", F.col("ago")))

    def part(of_day: bool, name: str) -> Column:
        return F.sum(F.when((F.col("ago") == 0) == F.lit(of_day), F.col(name)).otherwise(0))

    key = ["model_name", "day", "measure"]
    points = dealt.groupBy(*key, "bucket", "value").agg(
        part(True, "n").alias("day_n"), part(False, "n").alias("base_n"),
        part(True, "total").alias("day_total"), part(False, "total").alias("base_total"),
    )
    sums = ["day_n", "base_n", "day_total", "base_total"]
    buckets = points.groupBy(*key, "bucket").agg(*[F.sum(c).alias(c) for c in sums])
    whole, lower = Window.partitionBy(*key), Window.partitionBy(*key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    placed = buckets.select(
        *key, "bucket",
        F.sum("day_n").over(whole).alias("day_count"), F.sum("base_n").over(whole).alias("base_count"),
        F.sum("day_total").over(whole).cast("double").alias("day_sum"), F.sum("base_total").over(whole).cast("double").alias("base_sum"),
        *[F.coalesce(F.sum(c).over(lower), F.lit(0)).alias(f"{c}_below") for c in ("day_n", "base_n")],
    ).where("day_count > 0 AND base_count > 0")
    upto = Window.partitionBy(*key, "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)

    def share(name: str, count: str) -> Column:
        return (F.col(f"{name}_below") + F.col(f"{name}_upto")) / F.col(count)

    running = points.select(*key, "bucket", *[F.sum(c).over(upto).alias(f"{c}_upto") for c in ("day_n", "base_n")])
    distance = F.max(F.abs(share("day_n", "day_count") - share("base_n", "base_count")))
    n, m = F.col("day_count").cast("double"), F.col("base_count").cast("double")
    compared = running.join(placed, [*key, "bucket"]).groupBy(*key, "day_count", "base_count", "day_sum", "base_sum").agg(distance.alias("distance"))
    return compared.select(
        *key, "day_count", "base_count",
        (F.col("day_sum") / n).alias("day_mean"), (F.col("base_sum") / m).alias("base_mean"),
        "distance", (F.col("distance") > CRITICAL * F.sqrt((n + m) / (n * m))).alias("shifted"),
    )
