"""Distributed dense indexing of 64-bit ids (for libraries that need int ids)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def dense_index(ids: DataFrame, col: str, out: str) -> DataFrame:
    """Map each distinct value of ``col`` to 0..n-1 without collecting it.

    Sorted distinct ids are numbered within their partition; per-partition
    counts (one row per partition) give each partition's offset.
    """
    ensure_checkpoint_dir(ids.sparkSession)
    ranked = (ids.select(col).distinct().orderBy(col)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_id", F.monotonically_increasing_id())
              .checkpoint())
    local = ranked.withColumn("_pos", F.col("_id") - F.col("_part").cast("long") * F.lit(1 << 33))
    offsets = local.groupBy("_part").agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_part")
            .select(col, (F.col("_off") + F.col("_pos")).cast("int").alias(out)))
