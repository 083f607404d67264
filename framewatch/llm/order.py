"""Running totals within a key that may hold most of all rows, and samples of a bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 256


def running_total(df: DataFrame, key: str, order: list[str], value: Column, out: str, buckets: int = BUCKETS) -> DataFrame:
    """``df`` with ``out``, the sum of ``value`` over the earlier rows of the same key.

    Rows of a key are ordered by the hash bucket of their ``order`` columns, then
    by those columns, so one key is summed by many tasks. The order is the same on
    every run; rows with equal ``order`` columns must be interchangeable. Null is a
    key like any other. The buckets' sums are broadcast, ``buckets`` rows for each
    key, so the keys must be few: sources, or lengths up to a window.
    """
    rows = df.withColumn("_value", value.cast("bigint")).withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(F.col(key).alias("_key"), F.col("_bucket").alias("_of")).agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy("_key").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    base = sums.select("_key", "_of", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    inner = rows.withColumn("_inner", F.coalesce(F.sum("_value").over(before), F.lit(0)))
    joined = inner.join(F.broadcast(base), F.col(key).eqNullSafe(F.col("_key")) & (F.col("_bucket") == F.col("_of")))
    return joined.withColumn(out, F.col("_inner") + F.col("_base")).drop("_value", "_bucket", "_key", "_of", "_inner", "_base")


def in_sample(hash64: Column, wanted: int, total: int) -> Column:
    """Whether a row is one of about ``wanted`` of ``total`` rows, chosen by a 64-bit hash of its identity."""
    return hash64 <= F.lit(min((1 << 63) - 1, (wanted << 64) // max(total, 1) - (1 << 63)))
