"""Stream sources, the run loop and replay-safe incremental tables.

Incremental tables follow one pattern. Each micro-batch writes its own
*partials* (a small aggregate of the batch) into a table partitioned by
(day, batch) with dynamic partition overwrite, so a replayed batch after a
restart replaces exactly its own files. The *result* is then recomputed
for the days the batch touched only, from all partials of those days, and
those day partitions of the result are overwritten. Late rows are just
partials of an older day; nothing is ever dropped, and restarting from the
checkpoint neither loses nor double-counts a batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import SCHEMAS, table_path


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists in the file system that Spark reads ``path`` from."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<base>/<name>.parquet`` as a stream of its files.

    A table stored as a folder streams its files as they land; a table kept
    as one file streams from its folder with a file-name filter.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base.rstrip("/"))


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None],
                  checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, batch by batch, then stop.

    Progress is kept in ``checkpoint``; running again resumes after the last
    committed batch.
    """
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _dynamic(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def _by_day_ranges(df: DataFrame) -> DataFrame:
    """Range-partition on (day, other columns) before a day-partitioned write.

    Each task then holds a run of days, so a batch spanning many days (a
    backfill) writes files growing with tasks plus days, not their product;
    the bounds come from a sample, so a busy day still splits across tasks.
    """
    order = ["day"] + [c for c, t in df.dtypes
                       if c != "day" and not t.startswith(("array", "map", "struct"))]
    return df.repartitionByRange(*order)


def write_partials(partials: DataFrame, path: str, batch_id: int) -> list:
    """Replace this batch's partials; returns the days they touch."""
    from pyspark.sql import Observation

    spark = partials.sparkSession
    _dynamic(spark)
    # The touched days are gathered while the partials are written, so the
    # batch is computed once; they are few (a batch spans hours or days, not
    # data volume), and a set is unchanged by a retried task.
    touched = Observation(f"partial_days_{int(batch_id)}")
    out = (_by_day_ranges(partials).withColumn("batch", F.lit(int(batch_id)))
           .observe(touched, F.collect_set("day").alias("days")))
    out.write.mode("overwrite").partitionBy("day", "batch").parquet(path)
    return sorted((touched.get or {}).get("days") or [])


def refresh_days(spark: SparkSession, partials_path: str, result_path: str, days: list,
                 combine: Callable[[DataFrame], DataFrame]) -> None:
    """Recompute the result's ``days`` partitions from all partials of those days."""
    if not days:
        return
    _dynamic(spark)
    partials = spark.read.parquet(partials_path).filter(F.col("day").isin(days))
    _by_day_ranges(combine(partials)).write.mode("overwrite").partitionBy("day").parquet(result_path)


def incremental_job(spark: SparkSession, stream: DataFrame, root: str,
                    partial: Callable[[DataFrame], DataFrame],
                    combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run a partials/result pair over a stream; return the result table."""
    partials_path, result_path = f"{root}/partials", f"{root}/result"

    def process(batch: DataFrame, batch_id: int) -> None:
        days = write_partials(partial(batch), partials_path, batch_id)
        refresh_days(spark, partials_path, result_path, days, combine)

    run_available(stream, process, f"{root}/checkpoint")
    return spark.read.parquet(result_path).drop("day")
